"""How far the values of a table's columns have moved since an earlier one.

Both tables are reduced to counts per column and value first. Numbers are compared by the greatest
distance between their two distribution functions, from running totals over value ranges;
categories by the share of rows that would have to change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensio.functions.columns import category_label, col, present
from propensio.operators.ordering import running_totals


def _counts(before: DataFrame, after: DataFrame, columns: Sequence[str], numbers: bool) -> DataFrame:
    """``feature``, ``value`` (null if missing), and how many rows of either table have it."""

    def pairs(df: DataFrame, old: int) -> DataFrame:
        def value(c: str) -> Column:
            kind = df.schema[c].dataType
            return present(col(c), kind).cast("double") + 0.0 if numbers else category_label(present(col(c), kind), kind)

        both = F.array(*[F.struct(F.lit(c).alias("feature"), value(c).alias("value")) for c in columns])
        return df.select(F.explode(both).alias("pair")).select("pair.*", F.lit(old).alias("old"))

    rows = pairs(before, 1).unionByName(pairs(after, 0))
    return rows.groupBy("feature", "value").agg(F.sum("old").alias("n_before"), F.sum(1 - F.col("old")).alias("n_after"))


def column_drift(before: DataFrame, after: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """``feature, missing_before, missing_after, drift`` for each column that both tables have.

    Missing values (null or NaN) only count in the shares of missing rows. ``drift`` lies between 0 and 1, and is null
    when either table has no value in the column; so is the missing share of an empty table.
    """
    parts = []
    for columns, numbers in ((numeric, True), (categorical, False)):
        if not columns:
            continue
        counts = _counts(before, after, columns, numbers)
        sums = [
            F.coalesce(F.sum(F.when(F.col("value").isNull() == gone, F.col(f"n_{side}"))), F.lit(0)).alias(f"{name}_{side}")
            for gone, name in ((True, "lost"), (False, "had"))
            for side in ("before", "after")
        ]
        totals = counts.groupBy("feature").agg(*sums)  # one row for each column
        present_ = counts.where(F.col("value").isNotNull())
        if numbers:
            present_ = running_totals(present_, ["feature"], "value", ["n_before", "n_after"], descending=False)
        names = ("cum_n_before", "cum_n_after") if numbers else ("n_before", "n_after")
        shares = [F.try_divide(F.col(n), F.col(f"had_{side}")) for n, side in zip(names, ("before", "after"), strict=True)]
        apart = F.abs(shares[0] - shares[1])
        apart = F.max(apart) if numbers else F.sum(apart) / 2
        found = present_.join(F.broadcast(totals), "feature").groupBy("feature").agg(apart.alias("drift"))
        share = [
            F.try_divide(F.col(f"lost_{side}"), F.col(f"lost_{side}") + F.col(f"had_{side}")).alias(f"missing_{side}")
            for side in ("before", "after")
        ]
        parts.append(totals.join(found, "feature", "left").select("feature", *share, "drift"))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
