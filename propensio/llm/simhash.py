"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked through BK-trees.

Two fingerprints within the distance agree on whole blocks of bits: of ``distance + 2`` blocks
at least two hold no differing bit. So the distinct fingerprints are dealt out to shards once
for every pair of blocks, by the bits of these two blocks, and each link is found in some
shard. A shard is a BK-tree: children are keyed by their distance to the parent, and a
search follows only the edges that the triangle inequality leaves open.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensio.llm.components import connected_components
from propensio.llm.packed_rows import slices, texts_of
from propensio.session import ensure_checkpoint_dir

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_STEP = 1 << 16


def fingerprint(text: bytes, shingle: int = 4, seed: int = 42) -> int:
    """SimHash of a text's lower-cased words: a bit is set if over half the shingle hashes set it.

    Shingles are runs of ``shingle`` words joined by a space, repeats included; a shorter text
    is one shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    width = min(shingle, len(words))
    firsts = (ends - sizes)[: len(words) - width + 1]
    counts = np.zeros((8, 8), np.int64)
    for at in range(0, len(firsts), _STEP):
        spans = zip(firsts[at : at + _STEP].tolist(), ends[width - 1 :][at : at + _STEP].tolist(), strict=True)
        hashes = np.frombuffer(b"".join([xxhash.xxh64_digest(line[a:b], seed) for a, b in spans]), np.uint8)
        for place in range(8):
            counts[place] += np.bincount(hashes[place::8], minlength=256) @ _BITS_OF_BYTE
    return int.from_bytes(np.packbits(2 * counts > len(firsts)).tobytes())


def tree_links(values: np.ndarray, distance: int) -> np.ndarray:
    """For each of the distinct 64-bit values, the place of the value that stands for its group.

    Values are in one group if a chain of steps of at most ``distance`` differing bits joins them.
    The BK-tree is built top-down, and all values search it together.
    """
    groups = np.arange(len(values))
    everything = np.arange(len(values))
    nodes = [(everything, everything)]
    while nodes:
        members, searching = nodes.pop()
        root, members = members[0], members[1:]
        away = np.bitwise_count(values[searching] ^ values[root])
        near = np.unique(groups[searching[away <= distance]])
        if len(near) > 1:
            groups[np.isin(groups, near)] = near[0]
        if len(members):
            edges = np.bitwise_count(values[members] ^ values[root])
            for edge in np.unique(edges).astype(np.int64):
                open_to = searching[np.abs(away.astype(np.int64) - edge) <= distance]
                nodes.append((members[edges == edge], open_to))
    return groups


def fingerprint_groups(fingerprints: DataFrame, distance: int = 4) -> DataFrame:
    """``node``, ``root``: the fingerprints (long) that have a link to another one, with their group's root."""
    blocks = np.array_split(np.arange(64), distance + 2)
    masks = [sum(1 << int(bit) for block in pair for bit in block) for pair in combinations(blocks, 2)]
    keys = F.array(*(F.col("value").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)) for m in masks))
    shards = (
        fingerprints.toDF("value")
        .distinct()
        .select("value", F.posexplode(keys).alias("mask", "bits"))
        .repartition("mask", "bits")
        .sortWithinPartitions("mask", "bits", "value")
    )

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[column.to_numpy() for column in batch.columns] for batch in batches]
        if not parts:
            return
        values, mask, bits = (np.concatenate(column) for column in zip(*parts, strict=True))
        cuts = np.flatnonzero(np.r_[True, (mask[1:] != mask[:-1]) | (bits[1:] != bits[:-1])])
        for start, end in zip(cuts, np.append(cuts[1:], len(values)), strict=True):
            if end - start > 1:
                shard = values[start:end]
                groups = tree_links(shard.view(np.uint64), distance)
                linked = np.flatnonzero(groups != np.arange(len(shard)))
                if len(linked):
                    yield pa.RecordBatch.from_arrays([pa.array(shard[linked]), pa.array(shard[groups[linked]])], ["u", "v"])

    return connected_components(shards.mapInArrow(link, "u long, v long"))


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4
) -> DataFrame:
    """``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` for each row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest key that chains of links reach, the document's own
    included. Missing and empty texts have fingerprint 0 and are linked like any other. Rows with a
    missing key get their group's smallest key, or null if it has none. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = np.fromiter((fingerprint(t, shingle) for t in texts_of(batch, "text")), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(values.view(np.int64))], ["key", "value"])

    kind = docs.schema[key].dataType
    schema = T.StructType([T.StructField("key", kind), T.StructField("value", T.LongType())])
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(hashes, schema).checkpoint()
    first = found.groupBy("value").agg(F.min("key").alias("least"))
    roots = fingerprint_groups(first.select("value"), distance).toDF("value", "root")
    first = first.join(roots, "value", "left").withColumn("root", F.coalesce("root", "value"))
    least = first.groupBy("root").agg(F.min("least").alias("component_id"))
    of_value = first.join(least, "root").select("value", "component_id")
    return found.join(of_value, "value").select(
        F.col("key").alias(key), F.lpad(F.lower(F.hex("value")), 16, "0").alias("fingerprint"), "component_id"
    )
