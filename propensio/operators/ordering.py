"""Order-dependent aggregates that stay parallel when one group is huge.

A window partitioned only by a group key puts the whole group in one task. These helpers
split each group into value ranges first, so that work is spread even when one group
(a model, a study, a label class) holds a third of all rows:

* ``running_totals``: cumulative sums over the distinct values of an ordering column,
  computed inside value ranges (from approximate quantiles) plus per-range offsets. The
  result is exact; the quantiles only decide how the work is cut.
* ``rank_rows``: 1-based row positions within groups under a total order, from a global
  range-partitioned sort and per-partition offsets.
* ``exact_median``: the exact median per group from value counts and running totals,
  never buffering a group's values in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensio.operators.joins import join_groups
from propensio.session import stored

DEFAULT_RANGES = 256


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    *,
    descending: bool = True,
    n_ranges: int = DEFAULT_RANGES,
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows of the same group whose ``order_col``
    is at or beyond this row's (>= for descending, <= for ascending).

    ``df`` must hold one row per (group, order value) with a non-null order value, which
    is what a ``groupBy(group, value)`` produces. The bounds table has at most
    ``n_ranges`` rows per group and is small.
    """
    group_cols = list(group_cols)
    pcts = [i / n_ranges for i in range(1, n_ranges)]
    accuracy = max(10_000, 20 * n_ranges)
    bounds = df.groupBy(*group_cols).agg(
        F.array_distinct(F.percentile_approx(F.col(order_col), pcts, accuracy)).alias("_bounds")
    )
    bounds = stored(bounds, "bounds")  # approximate, and used for two results that must agree
    ranged = join_groups(df, bounds, group_cols).withColumn(
        "_range", F.size(F.filter(F.col("_bounds"), lambda b: b < F.col(order_col)))
    ).drop("_bounds")

    sums = [F.sum(v).alias(f"_tot_{v}") for v in value_cols]
    totals = ranged.groupBy(*group_cols, "_range").agg(*sums)
    range_order = F.col("_range").desc() if descending else F.col("_range").asc()
    before = Window.partitionBy(*group_cols).orderBy(range_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols,
        "_range",
        *[F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in value_cols],
    )
    value_order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    upto = Window.partitionBy(*group_cols, "_range").orderBy(value_order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = join_groups(ranged, offsets, [*group_cols, "_range"])
    for v in value_cols:
        out = out.withColumn(f"{prefix}{v}", F.col(f"_off_{v}") + F.sum(v).over(upto))
    return out.drop("_range", *[f"_off_{v}" for v in value_cols])


def rank_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """Add ``rank_col``: 1, 2, 3, ... within each group under ``order``.

    ``order`` should be a total order within a group (end it with a key); rows that tie
    on every ordering column get consecutive positions in an unspecified order. A global
    sort range-partitions on the group and ordering columns, so a huge group is cut across
    many tasks; each row's rank is its position in its partition plus the number of rows
    of its group in earlier partitions. The statistics table has at most one row per
    (partition, group) pair, that is fewer than partitions + groups rows. The sorted rows
    are stored first: a second sort could cut them at other places.
    """
    group_cols = list(group_cols)
    keys = [F.col(g).asc() for g in group_cols] + list(order)
    placed = stored(
        df.orderBy(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id()),
        "sorted",
    )
    stats = placed.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.select(
        "_pid", *group_cols, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    joined = join_groups(placed, stats, ["_pid", *group_cols])
    ranked = joined.withColumn(
        rank_col, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("int")
    )
    return ranked.drop("_pid", "_pos", "_first", "_before")


def exact_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    out_col: str = "median",
    n_ranges: int = DEFAULT_RANGES,
) -> DataFrame:
    """Exact median of ``value_col`` per group (mean of the two middle values when the
    count is even), ignoring NULL and NaN. Groups without values are absent."""
    group_cols = list(group_cols)
    v = F.col(value_col)
    counts = (
        df.where(v.isNotNull() & ~F.isnan(v))
        .groupBy(*group_cols, value_col)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    totals = running_totals(counts, group_cols, value_col, ["_c"], descending=False, n_ranges=n_ranges)
    sizes = counts.groupBy(*group_cols).agg(F.sum("_c").alias("_n"))
    t = join_groups(totals, sizes, group_cols)
    k_low = F.floor((F.col("_n") + 1) / 2)
    k_high = F.floor(F.col("_n") / 2) + 1

    def covers(k: Column) -> Column:
        return (F.col("cum__c") - F.col("_c") < k) & (k <= F.col("cum__c"))

    return t.groupBy(*group_cols).agg(
        ((F.max(F.when(covers(k_low), v)) + F.max(F.when(covers(k_high), v))) / 2).alias(out_col)
    )
