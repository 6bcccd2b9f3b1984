"""Where jobs keep what they write, and how partitions are sized.

Jobs that persist tables, models, manifests or CSV files write under one shared root:
the cluster's checkpoint directory when the session names one, else the SQL warehouse.
Both are cluster-wide locations, never a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for files written by jobs of this library."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/") + "/propensio"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Use the session's checkpoint directory; name one under the warehouse only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or (spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused location under the work root for one write."""
    return "/".join([work_root(spark), *parts, uuid.uuid4().hex])


def stored(df: DataFrame, *parts: str) -> DataFrame:
    """Write ``df`` once under the work root and read it back.

    For rows that several later steps must see alike, such as sampled bounds or positions
    in a sort: computed twice, they could differ, and a lost executor would compute them again.
    """
    path = fresh_path(df.sparkSession, *parts)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(df: DataFrame, name: str) -> str:
    """Write a job's side output as Parquet to a new folder under ``reports/<name>``; returns its path."""
    path = fresh_path(df.sparkSession, "reports", name)
    df.write.parquet(path)
    return path


MIB = 1024 * 1024


def scale_settings(
    input_bytes: int,
    total_cores: int,
    *,
    partition_bytes: int = 256 * MIB,
) -> dict[str, str]:
    """Session settings that keep scan and shuffle partitions near ``partition_bytes``.

    Scans split files into ``partition_bytes`` pieces. The first shuffle of a job gets one
    partition per ``partition_bytes`` of input, and at least two per core; adaptive execution then merges small partitions and
    splits skewed join partitions at run time, so a key holding a third of the rows is
    spread over several tasks.
    """
    wanted = -(-int(input_bytes) // int(partition_bytes))
    shuffle = max(2 * int(total_cores), wanted)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(int(partition_bytes)),
        "spark.sql.files.maxPartitionBytes": str(int(partition_bytes)),
        "spark.sql.shuffle.partitions": str(shuffle),
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set runtime SQL settings on a running session."""
    for key, value in settings.items():
        spark.conf.set(key, value)
