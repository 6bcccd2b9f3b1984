"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensio.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it reaches, for every node with a link to another.

    ``links`` has two columns of whole numbers. Links are rewired in turns towards the smallest
    neighbour of each node, as grouped minima and joins, until every component is a star
    around its smallest node. The number of turns grows with the logarithm of a component's
    size. Each turn is checkpointed; the driver sees a count and a checksum only.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    edges = _ordered(links.select(F.col(a).alias("u"), F.col(b).alias("v"))).checkpoint()
    before = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = _ordered(large).checkpoint()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = _ordered(small.unionByName(least.select("u", F.col("m").alias("v")))).checkpoint()
        after = _state(edges)
        if after == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            )
        before = after


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
