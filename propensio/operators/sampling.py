"""Previews, repeatable random samples and exact stratified splits."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensio.functions.columns import col

# Hash ranges used to place the split boundary; 2**16 ranges keep the one range that
# needs ranking at about n / 65,536 rows per class.
SPLIT_RANGES_BITS = 16


class SplitError(ValueError):
    """A class is too small to be split."""


def preview_rows(df: DataFrame, order_by: str, n: int = 5, descending: bool = True) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (last rows when ``descending``); a top-k, not a sort."""
    order = col(order_by).desc() if descending else col(order_by).asc()
    return df.orderBy(order).limit(n)


def _draws(df: DataFrame, seed: int) -> Column:
    """A number in [0, 1) for each row: by its file and place there, or by its values if it is not read from files."""
    place = ["_metadata.file_name", "_metadata.row_index"]
    try:
        df.select(*place)
    except AnalysisException:
        place = [col(c) for c in df.columns]
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *place), 11) * F.lit(2.0**-53)


def sample_rows(df: DataFrame, n: int, *, seed: int = 0, n_rows: int | None = None) -> DataFrame:
    """Keep each row with probability ``min(1, n / n_rows)``, then cap at ``n`` rows.

    A row's draw is a seeded hash of its file and place, so the same seed on the same files gives
    the same sample, however the scan is split. The cap keeps the ``n`` smallest draws, a top-k over rows that already passed
    the Bernoulli filter, so about ``n`` rows reach the final task whatever the table size.
    """
    if n <= 0:
        return df.where(F.lit(False))
    total = df.count() if n_rows is None else n_rows
    if total <= n:
        return df
    fraction = n / total
    drawn = df.withColumn("_u", _draws(df, seed)).where(F.col("_u") < F.lit(fraction))
    return drawn.orderBy("_u").limit(n).drop("_u")


def class_quotas(counts: dict, test_share: float) -> dict:
    """Test rows per class: T = ceil(share * n) shared by largest remainder, ties to the
    smaller label. Exact integer arithmetic."""
    n = sum(counts.values())
    share = Fraction(str(test_share))
    t = math.ceil(share * n)
    small = [c for c, k in counts.items() if k < 2]
    if small:
        raise SplitError(f"classes with a single row cannot be split: {sorted(small)}")
    quotas = {c: (t * k) // n for c, k in counts.items()}
    left = t - sum(quotas.values())
    by_remainder = sorted(counts, key=lambda c: (-((t * counts[c]) % n), c))
    for c in by_remainder[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    label: str,
    key: str,
    *,
    test_share: float = 0.2,
    seed: int = 42,
    split_col: str = "split",
) -> DataFrame:
    """Add ``split`` ('train' / 'test') with exactly each class's quota of test rows.

    Rows are ordered within their class by a seeded hash of the key. Counting rows per
    (class, hash range) shows which ranges fall entirely in the test or the training set;
    only the one boundary range per class is ranked, so no window spans a whole class.
    Repeated rows are separate rows; copies of one row are interchangeable.
    """
    counts = {r[label]: r["_n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("_n")).collect()}
    quotas = class_quotas(counts, test_share)
    spark = df.sparkSession

    h = F.xxhash64(F.lit(seed), col(key))
    hashed = df.withColumn("_h", h).withColumn("_r", F.shiftrightunsigned(F.col("_h"), 64 - SPLIT_RANGES_BITS))
    per_range = hashed.groupBy(label, "_r").agg(F.count(F.lit(1)).alias("_c"))
    quota_df = spark.createDataFrame([(c, q) for c, q in quotas.items()], f"{label} {df.schema[label].dataType.simpleString()}, _q long")
    before = Window.partitionBy(label).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        per_range.withColumn("_before", F.coalesce(F.sum("_c").over(before), F.lit(0)))
        .join(F.broadcast(quota_df), label, "inner")
        .select(
            label,
            "_r",
            F.when(F.col("_before") + F.col("_c") <= F.col("_q"), F.lit("test"))
            .when(F.col("_before") >= F.col("_q"), F.lit("train"))
            .otherwise(F.lit("boundary"))
            .alias("_side"),
            (F.col("_q") - F.col("_before")).alias("_need"),
        )
    )
    # At most 2**16 ranges per class, and the classes were counted above.
    placed = hashed.join(F.broadcast(ranges), [label, "_r"], "inner")
    settled = placed.where(F.col("_side") != "boundary").withColumn(split_col, F.col("_side"))
    edge = placed.where(F.col("_side") == "boundary")
    w = Window.partitionBy(label).orderBy("_h", col(key))
    edge = edge.withColumn(
        split_col, F.when(F.row_number().over(w) <= F.col("_need"), F.lit("test")).otherwise(F.lit("train"))
    )
    out = settled.unionByName(edge)
    return out.drop("_h", "_r", "_side", "_need")
