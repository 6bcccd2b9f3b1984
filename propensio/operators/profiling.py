"""Row counts, column profiles and table summaries.

A profile is one aggregate over the table (exact or HyperLogLog distinct counts, missing
and empty counts for every column); the one-row result is turned into one typed row per
column inside Spark.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensio.functions.columns import col, is_numeric, missing, present
from propensio.operators.sampling import preview_rows, sample_rows

MOSTLY_EMPTY = 0.95

PROFILE_SCHEMA = "column_name STRING, n BIGINT, n_unique BIGINT, cardinality_fraction DOUBLE, empty_fraction DOUBLE, mostly_empty BOOLEAN"


def count_rows(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, n_rows)``: exact counts of several tables in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("n_rows").cast("bigint"))


def _distinct_text(c, dtype: T.DataType):
    """A text form of the present value that is equal exactly when the values are equal
    (-0.0 and 0.0 are one value, as in Spark's grouping)."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return (present(c, dtype) + F.lit(0.0)).cast("string")
    if isinstance(dtype, T.BinaryType):
        return F.hex(c)
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c).cast("string")  # as local text, two instants can look alike when clocks go back
    return c.cast("string")


def exact_distinct_counts(df: DataFrame) -> DataFrame:
    """``(_i, _d)``: the number of distinct non-missing values of the i-th column.

    Every row becomes one narrow (column index, value text) pair per column; pairs are
    deduplicated map-side and then by a shuffle on the pair, so a column with few values
    costs little and no task holds a whole column.
    """
    pairs = F.array(
        *[F.struct(F.lit(i).alias("_i"), _distinct_text(col(f.name), f.dataType).alias("_v")) for i, f in enumerate(df.schema.fields)]
    )
    values = df.select(F.explode(pairs).alias("_p")).select("_p._i", "_p._v").where(F.col("_v").isNotNull())
    return values.distinct().groupBy("_i").agg(F.count(F.lit(1)).alias("_d"))


def profile_columns(df: DataFrame, *, approximate: bool = False, rsd: float = 0.02) -> DataFrame:
    """Per column: ``n``; ``n_unique`` counting missing (NULL, or NaN in floats) as one
    more value; ``cardinality_fraction`` = distinct non-missing / n and ``empty_fraction``
    = (missing, or 0 for numbers, or '' for text) / n, both rounded half-to-even to 3
    places; ``mostly_empty`` when the unrounded share is above 0.95. An empty table gives
    NULL fractions. With ``approximate`` distinct counts use HyperLogLog++ at ``rsd``.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, f in enumerate(fields):
        c = col(f.name)
        miss = missing(c, f.dataType)
        if is_numeric(f.dataType):
            empty = miss | (c == 0)
        elif isinstance(f.dataType, T.StringType):
            empty = miss | (c == "")
        else:
            empty = miss
        if approximate:
            aggs.append(F.approx_count_distinct(present(c, f.dataType), rsd).alias(f"_d{i}"))
        aggs += [F.count_if(miss).alias(f"_m{i}"), F.count_if(empty).alias(f"_e{i}")]
    one = df.agg(*aggs)
    if not approximate:
        # Distinct counts: one number per column, placed beside the other counts.
        distinct = {r["_i"]: r["_d"] for r in exact_distinct_counts(df).collect()}
        one = one.select("*", *[F.lit(int(distinct.get(i, 0))).alias(f"_d{i}") for i in range(len(fields))])
    n = F.col("_n")
    rows = []
    for i, f in enumerate(fields):
        d, m, e = F.col(f"_d{i}"), F.col(f"_m{i}"), F.col(f"_e{i}")
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                n.cast("bigint").alias("n"),
                (d + F.when(m > 0, 1).otherwise(0)).cast("bigint").alias("n_unique"),
                F.bround(F.try_divide(d.cast("double"), n), 3).alias("cardinality_fraction"),
                F.bround(F.try_divide(e.cast("double"), n), 3).alias("empty_fraction"),
                (F.try_divide(e.cast("double"), n) > F.lit(MOSTLY_EMPTY)).alias("mostly_empty"),
            )
        )
    return one.select(F.posexplode(F.array(*rows)).alias("_ord", "r")).orderBy("_ord").select("r.*")


@dataclass
class TableSummary:
    """Exact row count, a tail preview and the profile of a sample."""

    n_rows: int
    preview: DataFrame
    profile: DataFrame


def summarize_table(
    df: DataFrame,
    *,
    order_by: str,
    sample_size: int = 10_000,
    seed: int = 0,
    preview_size: int = 5,
    approximate: bool = False,
) -> TableSummary:
    """Count the table, preview its last rows by ``order_by`` and profile a random sample
    of at most ``sample_size`` rows (the whole table when it is no larger)."""
    n_rows = df.count()
    sample = sample_rows(df, sample_size, seed=seed, n_rows=n_rows)
    profile = profile_columns(sample, approximate=approximate).withColumn("n_rows", F.lit(n_rows).cast("bigint"))
    profile = profile.select(
        "column_name", "n_rows", "n", "n_unique", "cardinality_fraction", "empty_fraction", "mostly_empty"
    )
    return TableSummary(n_rows, preview_rows(df, order_by, preview_size), profile)


def profile_in_batches(df: DataFrame, batch: int = 32, *, approximate: bool = False) -> DataFrame:
    """Profile a wide table a few columns at a time, bounding how many (column, value)
    pairs each row turns into for the exact distinct counts."""
    names = df.columns
    parts: Sequence[DataFrame] = [profile_columns(df.select(*[col(c) for c in names[i : i + batch]]), approximate=approximate) for i in range(0, len(names), batch)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
