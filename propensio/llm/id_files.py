"""Token ids in files of byte planes.

Ids are stored in ascending order of the documents' keys. A row of the file is a chunk of
whole documents. Its ids are cut into blocks of a fixed size, and the four bytes of a block's
ids are transposed into planes: all low bytes, then all second bytes, and so on. Bytes of one
plane resemble each other, so each plane compresses well on its own (zstandard). Each chunk has
an index: the documents and their lengths, the compressed size of every plane, and the number
of ids before the chunk in its part. The chunks are Parquet rows, so any storage that Spark
reaches can hold them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensio.llm.tokens import TextEncoder

BLOCK_IDS = 1 << 16
_CHUNK_IDS = 1 << 20


def pack_planes(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """Compressed byte planes of the ids, block after block, and the size of each plane."""
    packer, planes = zstandard.ZstdCompressor(level=1), []
    for first in range(0, len(ids), BLOCK_IDS):
        block = np.ascontiguousarray(ids[first : first + BLOCK_IDS], "<u4")
        planes += [packer.compress(plane.tobytes()) for plane in block.view(np.uint8).reshape(-1, 4).T]
    return b"".join(planes), [len(plane) for plane in planes]


def unpack_planes(planes: bytes, sizes: list[int]) -> np.ndarray:
    """The ids that ``pack_planes`` stored."""
    reader, ends, blocks = zstandard.ZstdDecompressor(), np.cumsum([0, *sizes]), []
    for first in range(0, len(sizes), 4):
        own = [reader.decompress(planes[a:b]) for a, b in zip(ends[first : first + 4], ends[first + 1 : first + 5], strict=True)]
        blocks.append(np.frombuffer(b"".join(own), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel())
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


def write_token_ids(
    docs: DataFrame, tokenizer: str, end_id: int, path: str, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode all texts with the tokenizer at ``tokenizer``, append ``end_id`` to each and write them to ``path``.

    A missing or empty text is ``end_id`` alone. Missing keys come first; documents that share a key
    follow each other in any order. Other columns are not stored.
    """
    encoder, end = TextEncoder(tokenizer), int(end_id).to_bytes(4, "little")
    schema = T.StructType(
        [
            T.StructField("part", T.IntegerType()),
            T.StructField("before", T.LongType()),
            T.StructField("n_ids", T.LongType()),
            T.StructField("keys", T.ArrayType(docs.schema[key].dataType)),
            T.StructField("lengths", T.ArrayType(T.LongType())),
            T.StructField("plane_sizes", T.ArrayType(T.IntegerType())),
            T.StructField("planes", T.BinaryType()),
        ]
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            texts, first, ids, lengths = pc.fill_null(batch["text"], ""), 0, [], []
            for start in range(0, len(batch), 1024):
                for one in encoder.encode(texts.slice(start, 1024).to_pylist()):
                    ids.append(one + end)
                    lengths.append(len(ids[-1]) // 4)
                if sum(lengths) >= _CHUNK_IDS or start + 1024 >= len(batch):
                    planes, sizes = pack_planes(np.frombuffer(b"".join(ids), "<u4"))
                    total = sum(lengths)
                    whole = pa.array([0, len(lengths)], pa.int32())
                    columns = [
                        pa.array([part], pa.int32()),
                        pa.array([before], pa.int64()),
                        pa.array([total], pa.int64()),
                        pa.ListArray.from_arrays(whole, batch["key"].slice(first, len(lengths))),
                        pa.array([lengths], pa.list_(pa.int64())),
                        pa.array([sizes], pa.list_(pa.int32())),
                        pa.array([planes], pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, schema.names)
                    before, first, ids, lengths = before + total, first + len(lengths), [], []

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text")).repartitionByRange("key")
    chunks = rows.sortWithinPartitions("key").mapInArrow(encode, schema)
    chunks.write.option("compression", "none").parquet(path)


def read_token_ids(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """``key``, ``start`` (ids of all documents before), ``n_tokens`` and ``ids`` (little-endian 32-bit) of each document."""
    chunks = spark.read.parquet(path)
    # One row for each part, that is for each task that wrote; its size does not depend on the documents.
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("part", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("base"))
    names = ("start", "n_tokens")
    schema = T.StructType(
        [
            T.StructField(key, chunks.schema["keys"].dataType.elementType),
            *(T.StructField(name, T.LongType()) for name in names),
            T.StructField("ids", T.BinaryType()),
        ]
    )

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch[name][i] for name in ("start", "lengths", "plane_sizes", "planes")}
                ids = unpack_planes(row["planes"].as_py(), row["plane_sizes"].as_py())
                lengths = np.array(row["lengths"].as_py(), np.int64)
                bounds = np.concatenate(([0], np.cumsum(lengths)))
                buffers = [None, pa.py_buffer(4 * bounds), pa.py_buffer(ids.tobytes())]
                found = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(pa.binary())
                columns = [batch["keys"][i].values, pa.array(bounds[:-1] + row["start"].as_py()), pa.array(lengths), found]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    placed = chunks.join(F.broadcast(bases), "part").withColumn("start", F.col("base") + F.col("before"))
    return placed.select("start", "keys", "lengths", "plane_sizes", "planes").mapInArrow(decode, schema)
