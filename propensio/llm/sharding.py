"""Shards of nearly equal size, cut from the rows in order of their content's hash.

A sample of the hashes, drawn in proportion to the rows' sizes, gives splitters, and the rows
are partitioned into the ranges between them. Sizes are summed exactly inside each range, and
the totals of the ranges tell where every shard begins and ends. The sample only decides how
the work is divided: the shards are equal whether it was good or bad.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensio.session import stored

#: Hashes drawn for each range.
_SAMPLES = 16


def splitters(hashes: np.ndarray, weights: np.ndarray, ranges: int) -> np.ndarray:
    """Ascending values that cut the weighted hashes into ``ranges`` equal ranges; a heavy hash is named repeatedly."""
    order = np.argsort(hashes, kind="stable")
    until = np.cumsum(weights[order])
    if not len(until):
        return np.zeros(0, np.int64)
    return hashes[order][np.searchsorted(until, until[-1] * np.arange(1, ranges) / ranges)]


def shard_rows(rows: DataFrame, shards: int, size: Column, content: Column) -> DataFrame:
    """All rows with ``shard`` (int, from 0) and ``slot`` (long, from 0 without gaps in each shard).

    ``size`` is a positive whole number for each row; the sizes of the shards are nearly equal. Rows with equal
    ``content`` share a shard, unless they fill more than a range, a fiftieth of a shard or less; such groups
    are subdivided. A missing ``content`` is one like any other. Input columns named ``shard`` and ``slot`` are
    replaced. Only the columns of ``rows`` move, so leave out texts that the result does not need.
    """
    rows = rows.drop("shard", "slot")
    every = [rows[c] for c in rows.columns]
    keyed = rows.select(
        F.struct(*every).alias("row"), size.cast("long").alias("size"), F.xxhash64(content).alias("hash"), F.xxhash64(*every).alias("own")
    )
    ranges = max(50 * shards, 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    total = keyed.agg(F.sum("size")).first()[0] or 1
    weight = F.col("size") * (_SAMPLES * ranges / total)
    chance = F.shiftrightunsigned(F.xxhash64("own", "hash"), 11) / float(1 << 53)
    # A bounded number of hashes for each range, as in any partitioning by range.
    drawn = keyed.where(chance < weight).select("hash", F.greatest(weight, F.lit(1.0)).alias("weight")).toPandas()
    cuts = splitters(drawn["hash"].to_numpy(np.int64), drawn["weight"].to_numpy(float), ranges)

    @F.pandas_udf("struct<range int, heavy boolean>")
    def find(hashes: pd.Series, own: pd.Series) -> pd.DataFrame:
        first = np.searchsorted(cuts, hashes.to_numpy(), "left")
        times = np.searchsorted(cuts, hashes.to_numpy(), "right") - first
        return pd.DataFrame({"range": first + own.to_numpy() % np.maximum(times, 1), "heavy": times > 1})

    in_range = Window.partitionBy("range").orderBy("hash", "own")
    until_here = in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    alike = Window.partitionBy("range", "hash")
    placed = keyed.withColumn("found", find("hash", "own")).select("row", "size", "hash", "own", "found.*")
    placed = placed.withColumns({"number": F.row_number().over(in_range), "end": F.sum("size").over(until_here)})
    placed = placed.withColumns({"first": F.min(F.col("end") - F.col("size")).over(alike), "last": F.max("end").over(alike)})
    middle = F.when(F.col("heavy"), F.col("end") - F.col("size") / 2).otherwise((F.col("first") + F.col("last")) / 2)
    placed = stored(placed.select("row", "range", "number", "end", middle.alias("middle")), "shards")
    # One row for each range: few, however many documents there are.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    bases = placed.groupBy("range").agg(F.max("number").alias("rows"), F.max("end").alias("bytes"))
    bases = bases.select(
        "range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("rows", "bytes")]
    )
    share = F.floor((F.col("bytes_before") + F.col("middle")) / total * shards)
    placed = placed.join(F.broadcast(bases), "range").select(
        "row", F.least(share, F.lit(shards - 1)).cast("int").alias("shard"), (F.col("rows_before") + F.col("number")).alias("place")
    )
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select("row.*", "shard", (F.col("place") - F.col("first")).alias("slot"))
