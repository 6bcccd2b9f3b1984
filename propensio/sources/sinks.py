"""Writing ranked predictions as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def export_csv(df: DataFrame, path: str, *, single_file: bool = False, mode: str = "errorifexists") -> str:
    """Write ``df`` as CSV with a header and no index column.

    Rows are written in the DataFrame's order: each part file holds one contiguous range
    of a sorted result. ``single_file`` funnels everything through one task and is meant
    for small outputs only.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).option("header", True).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV files written by :func:`export_csv` with a known schema."""
    return spark.read.option("header", True).schema(schema).csv(path)
