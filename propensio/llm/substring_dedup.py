"""Remove passages that were already seen: relative Lempel-Ziv parsing of documents.

Each document is parsed greedily into factors copied from a reference, here all text that
comes earlier in the corpus. A factor of at least ``window`` words is a duplicate passage.

The reference is indexed in blocks of text around content-defined anchors (see
``shared_phrases``), dealt out over the cluster by anchor. A block that recurs as a whole is
one factor. Where only a part can recur, the block's words are factored one by one against
the reference blocks of the same anchor. After a factor, parsing resumes just early enough
to see every window across the factor's end, as such a window may copy another block.
Words around an anchor in very many surroundings are compared window by window instead, so
that they spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensio.llm.packed_rows import (
    ROWS,
    bundle,
    gathered,
    get,
    ids_of,
    message,
    pack_rows,
    put,
    read_rows,
    send_blocks,
    texts_of,
    unbundle,
)
from propensio.llm.shared_phrases import COPIED, COPIES, OPEN, PhraseFinder, settle, share_phrases, spread
from propensio.llm.word_arrays import WHITE_SPACE, joined, separator_table, word_bounds, word_symbols

_FACTOR = 3


class ReferenceIndex:
    """Reference blocks of words, found by any run of ``window`` words in them."""

    def __init__(self, window: int):
        self._window = window
        self._places: dict[tuple[bytes, ...], tuple[list[bytes], int]] = {}

    def factors(self, words: list[bytes]) -> list[tuple[int, int]]:
        """Word ranges of the greedy factors of at least ``window`` words."""
        window, at, found = self._window, 0, []
        while at + window <= len(words):
            place = self._places.get(tuple(words[at : at + window]))
            if place is None:
                at += 1
                continue
            source, start = place
            size = window
            most = min(len(words) - at, len(source) - start)
            while size < most and words[at + size] == source[start + size]:
                size += 1
            found.append((at, at + size))
            at += size - window + 1
        return found

    def add(self, words: list[bytes]) -> None:
        for at in range(len(words) - self._window + 1):
            self._places.setdefault(tuple(words[at : at + self._window]), (words, at))


def remove_repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 20, anchor: int = 8, crowd: int = 10_000
) -> DataFrame:
    """The documents without the words of passages that start earlier, too.

    A word goes if a run of ``window`` words that covers it also starts in a document with a
    smaller ``key``, or further up in the same document. Runs are judged on the input, not on
    what is left. White space between the words that stay is kept.

    Returns all columns of ``docs`` with the new text, and ``n_words`` and ``n_removed`` (long);
    input columns of these names are replaced. Missing and empty texts have no words and stay
    as they are. Rows with a missing ``key`` come first, rows that share one count as one
    document in any order. ``anchor`` (less than ``window``) and ``crowd``, the most phrases around one
    anchor that are compared in one task, only affect speed.
    """
    added = ("n_words", "n_removed")
    docs = docs.drop(*added)
    blocks = pack_rows(docs, text)

    def symbols_of(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        symbols, firsts = word_symbols(texts)
        return symbols, firsts[:-1], firsts[1:]

    shards = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    finder = PhraseFinder(key, text, symbols_of, window, anchor, within_document=True, crowd=crowd, shards=shards)
    answers = share_phrases(blocks, finder).checkpoint()

    def send_open(block: int, messages: Iterator[tuple[int, bytes]]) -> Iterator[pa.RecordBatch]:
        """Send the words of open phrases to the shard of their anchor, and the windows of crowded ones to their own."""
        answered = []
        for kind, data in messages:
            if kind != ROWS:
                answered.append((kind, data))
            elif any(kind == OPEN for kind, _ in answered):
                rows = read_rows(data)
                symbols, phrases, documents = finder.read(rows)
                opened, crowded = finder.unsettled(phrases, answered)
                out = finder.deal_windows(block, symbols, phrases.take(crowded), documents[crowded])
                words = [w for t in texts_of(rows, text) for w in t.split()]
                anchors = (phrases.anchors[opened] >> np.uint64(32)).astype(np.uint32)
                starts, counts, documents = phrases.starts[opened], phrases.counts[opened], documents[opened]
                where = anchors % np.uint32(shards)
                order = np.argsort(where, kind="stable")
                cuts = np.searchsorted(where[order], np.arange(shards + 1))
                for shard in np.flatnonzero(np.diff(cuts)):
                    part = order[cuts[shard] : cuts[shard + 1]]
                    spans = zip(starts[part].tolist(), counts[part].tolist(), strict=True)
                    lines = b"\n".join(b" ".join(words[s : s + n + window - 1]) for s, n in spans)
                    numbers = put(anchors[part], documents[part], starts[part].astype(np.uint32))
                    out.append((int(shard), OPEN, bundle(block, numbers, lines)))
                yield message(out, "shard")

    def factor(shard: int, messages: Iterator[tuple[int, bytes]]) -> Iterator[pa.RecordBatch]:
        """Parse the phrases of each anchor in corpus order."""
        if shard >= shards:
            yield from settle(messages, within_document=True)
            return
        phrases = []
        for _, data in messages:
            block, numbers, lines = unbundle(data)
            columns = (c.tolist() for c in get(numbers, np.uint32, np.int64, np.uint32))
            phrases += [(a, d, block, s, line) for a, d, s, line in zip(*columns, lines.split(b"\n"), strict=True)]
        phrases.sort(key=lambda p: p[:4])
        found: dict[int, list[tuple[int, int]]] = {}
        last, index = None, ReferenceIndex(window)
        for anchor_hash, _, block, start, line in phrases:
            if anchor_hash != last:
                last, index = anchor_hash, ReferenceIndex(window)
            words = line.split(b" ")
            factors = index.factors(words)
            index.add(words)
            if factors:
                found.setdefault(block, []).extend((start + a, start + b) for a, b in factors)
        for block, spans in found.items():
            yield message([(block, _FACTOR, put(*np.array(spans, np.uint32).T.copy()))])

    opened = gathered(send_blocks(blocks, answers), "block", send_open, "shard long, kind int, data binary")
    factors = gathered(opened, "shard", factor, "block long, kind int, data binary")

    def remove(_: int, messages: Iterator[tuple[int, bytes]]) -> Iterator[pa.RecordBatch]:
        starts, ends = [], []
        for kind, data in messages:
            if kind == COPIED:
                first, count = get(data, *COPIES)
                starts.append(first)
                ends.append(first + count + np.uint32(window - 1))
            elif kind == _FACTOR:
                first, end = get(data, np.uint32, np.uint32)
                starts.append(first)
                ends.append(end)
            else:
                none = [np.zeros(0, np.uint32)]
                yield _without(read_rows(data), text, np.concatenate(starts or none), np.concatenate(ends or none))

    fields = [*docs.schema.fields, *(T.StructField(name, T.LongType()) for name in added)]
    copied = answers.where(F.col("kind") == COPIED)
    return gathered(send_blocks(blocks, copied, factors), "block", remove, T.StructType(fields))


def _without(rows: pa.RecordBatch, text: str, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    """The rows with the words in the given ranges of the block taken out of their texts."""
    texts = texts_of(rows, text)
    data, offsets = joined(texts)
    begins, _ = word_bounds(data, separator_table(WHITE_SPACE))
    firsts = np.searchsorted(begins, offsets)
    gone = np.flatnonzero(np.diff(spread(starts, ends, len(begins)).astype(np.int8), prepend=0, append=0))
    runs = list(zip(gone[::2].tolist(), gone[1::2].tolist(), strict=True))
    new, removed, at = [], [], 0
    for i, old in enumerate(texts):
        first, end, start = int(firsts[i]), int(firsts[i + 1]), int(offsets[i])
        kept, done, count = [], 0, 0
        while at < len(runs) and runs[at][0] < end:
            a, b = max(runs[at][0], first), min(runs[at][1], end)
            kept.append(old[done : int(begins[a]) - start])
            done = int(begins[b]) - start if b < end else len(old)
            count += b - a
            if runs[at][1] > end:
                break
            at += 1
        new.append(b"".join([*kept, old[done:]]) if count else old)
        removed.append(count)
    column = pa.array(new, pa.binary(), mask=rows[text].is_null().to_numpy(zero_copy_only=False))
    names = rows.schema.names
    columns = [column.cast(pa.string()) if n == text else rows[n] for n in names]
    counts = [pa.array(np.diff(firsts), pa.int64()), pa.array(removed, pa.int64())]
    return pa.RecordBatch.from_arrays([*columns, *counts], [*names, "n_words", "n_removed"])
