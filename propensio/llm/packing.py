"""Pack documents into fixed token windows, in order, by dynamic programming.

The tokens of a task's documents form one stream. Windows may be cut after a document, after a
sentence or, inside long sentences, every few words. The cheapest series of cuts weighs padding
against a penalty for each document or sentence that is cut. The cost of ending a
window at one cut depends on its start only through a sum known in advance, so the best start
within reach is always at the head of a monotone queue.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from propensio.llm.tokens import TextEncoder

#: Cost of a cut in padding tokens: after a document, after a sentence, inside a sentence.
DOCUMENT_CUT, SENTENCE_CUT, INNER_CUT = 0, 4, 8
#: Sentences may be cut inside after each so many tokens.
_INNER_STEP = 16
_STREAM_TOKENS = 1 << 20


def best_cuts(places: np.ndarray, penalties: np.ndarray, window: int) -> np.ndarray:
    """Places that end the windows of the cheapest packing; the last place always does.

    ``places`` are the ascending positions that may be cut, at most ``window`` apart, from the start
    at 0. Each window costs its padding and the penalty of the cut that ends it.
    """
    before = [0] * len(places)
    queue = deque([(0, 0, -1)])  # cost plus position, position, number of the cut
    pop, push, left = queue.pop, queue.append, queue.popleft
    for at, (place, penalty) in enumerate(zip(places.tolist(), penalties.tolist(), strict=True)):
        while place - queue[0][1] > window:
            left()
        total, _, before[at] = queue[0]
        total += window + penalty
        while queue and queue[-1][0] >= total:
            pop()
        push((total, place, at))
    cuts, at = [], len(places) - 1
    while at >= 0:
        cuts.append(at)
        at = before[at]
    return places[cuts[::-1]]


def _candidates(ids: np.ndarray, ends: np.ndarray, closes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream may be cut and what a cut costs there."""
    cost = np.full(len(ids) + 1, -1, np.int64)
    cost[np.flatnonzero(closes[ids]) + 1] = SENTENCE_CUT
    cost[ends] = DOCUMENT_CUT
    known = np.concatenate(([0], np.flatnonzero(cost[1:] >= 0) + 1))
    gaps = np.diff(known)
    steps = (gaps - 1) // _INNER_STEP
    inner = np.repeat(known[:-1] - _INNER_STEP * (np.cumsum(steps) - steps), steps) + _INNER_STEP * np.arange(1, steps.sum() + 1)
    cost[inner] = INNER_CUT
    places = np.flatnonzero(cost[1:] >= 0) + 1
    return places, cost[places]


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    window: int = 1024,
    most_pieces: int = 800_000,
) -> DataFrame:
    """Pieces of documents with their places in sequences of at most ``window`` tokens.

    A document is the ids of its text by the tokenizer at the path ``tokenizer``, then ``end_id``; a missing
    or empty text is ``end_id`` alone. Each id lies in exactly one piece. Returns for each piece ``key``,
    ``start`` (ids of its document before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (its
    place in the sequence) and ``ids`` (little-endian 32-bit numbers). Rows with missing or
    repeated keys are packed like any other; other columns are ignored.

    Each task packs the rows it reads, without a shuffle; only its last sequence can be short. A Python
    worker remembers the ids of up to ``most_pieces`` words, about 200 bytes each.
    """
    encoder = TextEncoder(tokenizer, most_pieces)
    vocabulary = encoder.vocabulary()
    closes = np.zeros(max([end_id, *vocabulary.values()]) + 1, bool)
    # Byte-level vocabularies write a line end as a letter.
    closes[[number for token, number in vocabulary.items() if token.removesuffix("</w>").endswith((".", "!", "?", "Ċ"))]] = True
    end = int(end_id).to_bytes(4, "little")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        # Waiting documents: keys, bytes of ids, all ids of the document, ids already packed.
        keys, parts, totals, done, waiting = [], [], [], [], 0

        def cut(last: bool) -> pa.RecordBatch:
            nonlocal sequence, keys, parts, totals, done, waiting
            data = b"".join(parts)
            ids = np.frombuffer(data, np.uint32)
            sizes = np.array([len(p) // 4 for p in parts])
            ends = np.cumsum(sizes)
            cuts = best_cuts(*_candidates(ids, ends, closes), window)
            if not last:
                cuts = cuts[:-1]  # what follows may fill the last window
            stop = int(cuts[-1]) if len(cuts) else 0
            bounds = np.unique(np.concatenate(([0], ends[ends < stop], cuts)))
            starts, stops = bounds[:-1], bounds[1:]
            owner = np.searchsorted(ends, starts, "right")
            number = np.searchsorted(cuts, starts, "right")
            opened = np.concatenate(([0], cuts))[number]
            column = pa.concat_arrays(keys)
            ids_column = pa.Array.from_buffers(
                pa.large_binary(), len(starts), [None, pa.py_buffer(4 * bounds.astype(np.int64)), pa.py_buffer(data)]
            )
            batch = pa.RecordBatch.from_arrays(
                [
                    column.take(pa.array(owner)),
                    pa.array(starts - (ends - sizes)[owner] + np.array(done)[owner]),
                    pa.array(stops - starts),
                    pa.array(np.array(totals)[owner]),
                    pa.array(number + sequence),
                    pa.array(starts - opened),
                    ids_column.cast(pa.binary()),
                ],
                schema.names,
            )
            sequence += len(cuts)
            first = int(np.searchsorted(ends, stop, "right"))
            if first < len(parts):
                gone = stop - int(ends[first] - sizes[first])
                parts = [parts[first][4 * gone :], *parts[first + 1 :]]
                done = [done[first] + gone, *done[first + 1 :]]
            else:
                parts, done = [], []
            keys, totals, waiting = [column.slice(first)], totals[first:], len(ids) - stop
            return batch

        for batch in batches:
            texts = pc.fill_null(batch["text"], "")
            for first in range(0, len(batch), 1024):
                for at, ids in enumerate(encoder.encode(texts.slice(first, 1024).to_pylist()), first):
                    keys.append(batch["key"].slice(at, 1))
                    parts.append(ids + end)
                    totals.append(len(parts[-1]) // 4)
                    done.append(0)
                    waiting += totals[-1]
                    if waiting >= _STREAM_TOKENS:
                        yield cut(last=False)
        if parts:
            yield cut(last=True)

    whole = T.LongType()
    names = ("start", "length", "doc_tokens", "sequence_id", "offset")
    schema = T.StructType(
        [
            T.StructField("key", docs.schema[key].dataType),
            *(T.StructField(name, whole) for name in names),
            T.StructField("ids", T.BinaryType()),
        ]
    )
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return rows.mapInArrow(pack, schema).withColumnRenamed("key", key)
