"""Reading the raw tables, stored datasets, SQL queries and filtered table scans."""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensio.functions.columns import normalize_nan

# The seven raw tables of the invitation data.
TABLES = (
    "invites",
    "creator_features",
    "request_lines",
    "tuning_trials",
    "model_candidates",
    "holdout_scores",
    "model_manifest",
)

# File-system schemes a stored dataset may live on; "" is the cluster's default file system.
DATASET_SCHEMES = ("", "file", "hdfs", "viewfs", "s3", "s3a", "gs", "abfs", "abfss", "wasb", "wasbs")


class UnknownLocationError(ValueError):
    """The dataset location names a store this library does not read."""


class DuplicateColumnError(ValueError):
    """A dataset has two columns of the same name."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def register_views(spark: SparkSession, tables_dir: str, names: Iterable[str] = TABLES) -> list[str]:
    """Expose raw tables as temporary views under their own names, for SQL."""
    names = list(names)
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    return names


def check_unique_columns(columns: list[str]) -> None:
    """Reject duplicate names; Spark resolves names without regard to case."""
    seen: dict[str, str] = {}
    for c in columns:
        k = c.lower()
        if k in seen:
            raise DuplicateColumnError(f"columns {seen[k]!r} and {c!r} share a name")
        seen[k] = c


def load_dataset(
    spark: SparkSession,
    location: str,
    fmt: str = "parquet",
    schemes: Iterable[str] = DATASET_SCHEMES,
) -> DataFrame:
    """Load a stored training dataset; NaN in float columns becomes NULL.

    The location's URI scheme names the store (no scheme means the default file system).
    An unknown scheme is an error rather than an empty result, and a dataset with two
    columns of the same name is rejected. Rows, column names, order and types are kept.
    """
    scheme = urlparse(location).scheme.lower()
    if len(scheme) == 1:
        scheme = ""
    if scheme not in set(schemes):
        raise UnknownLocationError(f"unknown dataset location {location!r}: scheme {scheme!r}")
    df = spark.read.format(fmt).load(location)
    check_unique_columns(df.columns)
    return normalize_nan(df)


def scan_query(spark: SparkSession, query: str) -> DataFrame:
    """Run a configured SQL query; names and types come from its result."""
    df = spark.sql(query)
    check_unique_columns(df.columns)
    return df


def scan_table(df: DataFrame, where: str | None = None, limit: int | None = None) -> DataFrame:
    """All columns of a table with an optional predicate; a limit of 0 or None means none."""
    if where:
        df = df.where(F.expr(where))
    if limit:
        if limit < 0:
            raise ValueError("limit must be >= 0")
        df = df.limit(limit)
    return df
