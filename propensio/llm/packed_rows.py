"""Rows of a table packed into blocks, so that a block's texts are stored, moved and hashed together.

A block holds about a megabyte of text as one compressed Arrow batch with all columns of its
rows. Results for single rows refer to their place in the block, so neither missing nor
repeated document ids matter, and the other columns need no join to come back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensio.session import ensure_checkpoint_dir

#: Kinds of messages about a block come before the block's own rows, which have this kind.
ROWS = 99
#: Order key of rows without an id: before all others, as Spark sorts nulls.
NO_ID = np.iinfo(np.int64).min


def pack_rows(docs: DataFrame, text: str, block_bytes: int = 1 << 20) -> DataFrame:
    """``block``, ``kind`` (always ROWS), ``data``: the table's rows in blocks of about ``block_bytes`` of text.

    The blocks are checkpointed: later steps refer to places in them, so they must never be
    cut anew, also not after an executor is lost.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    return _cut(docs, text, block_bytes).checkpoint()


def place_rows(docs: DataFrame, key: str, text: str, block_bytes: int = 1 << 20) -> DataFrame:
    """As ``pack_rows``, but stored by block number, so that ``answered`` need not move the blocks again."""
    ensure_checkpoint_dir(docs.sparkSession)
    # In a fixed order, a task that runs again while blocks are on their way cuts the same ones.
    blocks = _cut(docs.sortWithinPartitions(key, text), text, block_bytes)
    conf = docs.sparkSession.conf
    parts = int(conf.get("spark.sql.shuffle.partitions"))
    # A checkpoint remembers how its rows are partitioned only if its plan was fixed in advance. Once it
    # is written, the shuffled copy of all texts is of no more use.
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    before = {name: conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            conf.set(name, value)
        return blocks.repartition(parts, "block").checkpoint()
    finally:
        for name, value in before.items():
            conf.set(name, value)


def _cut(docs: DataFrame, text: str, block_bytes: int) -> DataFrame:
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
            first = 0
            while first < len(sizes):
                before = sizes[first - 1] if first else 0
                end = max(first + 1, int(np.searchsorted(sizes, before + block_bytes, "right")))
                yield message([(block, ROWS, write_rows(batch.slice(first, end - first)))])
                first, block = end, block + 1

    return docs.mapInArrow(pack, "block long, kind int, data binary")


def write_rows(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def read_rows(data: bytes) -> pa.RecordBatch:
    with pa.ipc.open_stream(data) as source:
        return source.read_next_batch()


def slices(batches: Iterable[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few texts are held as Python objects at once."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


def texts_of(rows: pa.RecordBatch, text: str) -> list[bytes]:
    """UTF-8 texts; a missing text is empty."""
    return [t or b"" for t in rows[text].cast(pa.binary()).to_pylist()]


def ids_of(rows: pa.RecordBatch, key: str) -> np.ndarray:
    return pc.fill_null(rows[key].cast(pa.int64()), int(NO_ID)).to_numpy(zero_copy_only=False)


def message(rows: list[tuple[int, int, bytes]], to: str = "block") -> pa.RecordBatch:
    """Messages ``(to, kind, data)`` as an Arrow batch."""
    where, kinds, data = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(where, pa.int64()), pa.array(kinds, pa.int32()), pa.array(data, pa.binary())], [to, "kind", "data"]
    )


def gathered(messages: DataFrame, to: str, read: Callable, schema) -> DataFrame:
    """Apply ``read(where, messages)`` to all messages with the same ``to``, lowest kind first.

    ``messages`` is an iterator of ``(kind, data)`` and must be used up; ``read`` yields Arrow batches.
    """

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (where.as_py(), kind.as_py(), data)
            for batch in batches
            for where, kind, data in zip(batch[to], batch["kind"], batch["data"], strict=True)
        )
        ahead = next(rows, None)

        def same(where: int) -> Iterator[tuple[int, bytes]]:
            nonlocal ahead
            while ahead is not None and ahead[0] == where:
                _, kind, data = ahead
                yield kind, data.as_py()
                ahead = next(rows, None)

        while ahead is not None:
            yield from read(ahead[0], same(ahead[0]))

    return messages.select(to, "kind", "data").repartition(to).sortWithinPartitions(to, "kind").mapInArrow(step, schema)


def answered(blocks: DataFrame, answers: DataFrame, read: Callable, schema) -> DataFrame:
    """Apply ``read(block, messages)`` to each block's answers and then its rows, as ``gathered`` does.

    Only the answers are moved, if the blocks come from ``place_rows``. ``read`` yields at least one Arrow batch.
    """

    def step(rows: pa.Table, found: pa.Table) -> pa.Table:
        where = rows["block"][0].as_py()
        messages = [(kind.as_py(), data.as_py()) for t in (found, rows) for kind, data in zip(t["kind"], t["data"], strict=True)]
        return pa.Table.from_batches(read(where, iter(messages)))

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(step, schema)


@cache
def _codec() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    return zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


def put(*columns: np.ndarray) -> bytes:
    """Columns of equal length as compressed bytes."""
    return _codec()[0].compress(b"".join(c.tobytes() for c in columns))


def get(data: bytes, *types: type) -> list[np.ndarray]:
    """The columns that ``put`` stored, given their types."""
    raw = _codec()[1].decompress(data)
    count, at, columns = len(raw) // sum(np.dtype(t).itemsize for t in types), 0, []
    for t in types:
        columns.append(np.frombuffer(raw, t, count, at))
        at += count * np.dtype(t).itemsize
    return columns


def send_blocks(blocks: DataFrame, *answers: DataFrame) -> DataFrame:
    """The blocks together with messages about them."""
    for answer in answers:
        blocks = blocks.unionByName(answer.select(F.col("block"), F.col("kind"), F.col("data")))
    return blocks


def bundle(block: int, numbers: bytes, rest: bytes) -> bytes:
    """A block's number and two byte strings as one."""
    return block.to_bytes(8, "little") + len(numbers).to_bytes(8, "little") + numbers + rest


def unbundle(data: bytes) -> tuple[int, bytes, bytes]:
    cut = 16 + int.from_bytes(data[8:16], "little")
    return int.from_bytes(data[:8], "little"), data[16:cut], data[cut:]
