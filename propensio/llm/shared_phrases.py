"""Find where documents share text, without comparing documents with each other.

Every window of ``window`` symbols (words or bytes) picks the run of ``anchor`` symbols with the
smallest hash inside it. Equal windows pick equal anchors, wherever they stand. Neighbouring
windows with the same anchor form a phrase, a few symbols longer than a window. So

* a phrase that occurred before is a copy as a whole,
* the first occurrence of a phrase can share a part with other phrases of its anchor only;
  it is left open, for a closer look at its text together with theirs,
* an anchor in very many surroundings is crowded: its open phrases are taken apart into
  single windows, and a window that occurred before is a copy,
* all other text occurs once.

Phrases and windows are dealt out by their own hashes, and a block names each of its anchors
once. So no task gets all surroundings of a crowded anchor. Copies inside a block are settled
there, so a passage with millions of copies sends one row for each block. Positions are
counted in symbols from the start of the block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from propensio.llm.packed_rows import gathered, get, ids_of, message, put, read_rows, texts_of
from propensio.llm.word_arrays import RunHash

#: Kinds of answers for a block: copied windows, anchors with several phrases, phrases with copies elsewhere.
COPIED, OPEN, REPEATED = 1, 2, 3
#: Columns of copies: first window, number of windows.
COPIES = (np.uint32, np.uint16)
#: Columns of runs of windows that may be copies: hash, document, first window, number of windows.
_RUNS = (np.uint64, np.int64, np.uint32, np.uint16)
#: Columns of a block's anchors: upper half of the hash, number of phrases.
_ANCHORS = (np.uint32, np.uint32)
#: Columns of phrases with copies elsewhere: first window, number of copies and itself.
_REPEATS = (np.uint32, np.uint32)


@dataclass(frozen=True)
class Phrases:
    """Phrases of a block, in text order."""

    anchors: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    def take(self, places: np.ndarray) -> Phrases:
        return Phrases(self.anchors[places], self.hashes[places], self.starts[places], self.counts[places])


def find_phrases(symbols: np.ndarray, begins: np.ndarray, ends: np.ndarray, window: int, anchor: int) -> Phrases:
    """Phrases of texts that span ``symbols[begins[i]:ends[i]]``; none crosses a text's end."""
    runs = RunHash(symbols, 1)
    grams = runs.windows(anchor)
    windows = max(0, len(symbols) - window + 1)
    long = ends - begins >= window
    steps = np.zeros(windows + 1, np.int8)
    np.add.at(steps, begins[long], 1)
    np.add.at(steps, ends[long] - window + 1, -1)
    inside = np.flatnonzero(np.cumsum(steps[:windows], dtype=np.int8))
    # The smallest hash of each window, with its place in the low bits: the first of equals wins.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    have, span = 1, window - anchor + 1
    while have < span and len(inside):
        step = min(have, span - have)
        least = np.minimum(least[: len(least) - step], least[step:])
        have += step
    places = (least[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(inside), bool)
    new[1:] = (places[1:] != places[:-1]) | (inside[1:] != inside[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(inside)) - 1 if len(first) else first
    starts, stops = inside[first], inside[last]
    return Phrases(grams[places[first]], runs.of(starts, stops + window), starts, stops - starts + 1)


@dataclass(frozen=True)
class PhraseFinder:
    """How to find the phrases of a block, and the shards that compare them.

    ``symbols_of(texts)`` gives the symbols, where each text starts in them and where it ends.
    Earlier means in a document with a smaller id, or, if ``within_document``, also further
    up in the same document. An anchor with more than ``crowd`` phrases is crowded.
    Shards from ``shards`` on compare runs of windows by hash (see ``settle``).
    """

    key: str
    text: str
    symbols_of: Callable[[Sequence[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray]]
    window: int
    anchor: int
    within_document: bool
    crowd: int
    shards: int

    def read(self, rows: pa.RecordBatch) -> tuple[np.ndarray, Phrases, np.ndarray]:
        """The symbols and phrases of a block's rows, and the document of each phrase."""
        symbols, begins, ends = self.symbols_of(texts_of(rows, self.text))
        found = find_phrases(symbols, begins, ends, self.window, self.anchor)
        return symbols, found, ids_of(rows, self.key)[np.searchsorted(begins, found.starts, "right") - 1]

    def anchor_keys(self, anchors: np.ndarray) -> np.ndarray:
        """The shard of each anchor, followed by the upper half of its hash."""
        return (anchors % np.uint64(self.shards)) << np.uint64(32) | anchors >> np.uint64(32)

    def deal(self, block: int, runs: Phrases, documents: np.ndarray) -> tuple[list[tuple[int, int, bytes]], np.ndarray]:
        """Messages to the shards that compare runs of windows, and flags for the runs that are not settled in the block."""
        copied, number = _later(runs.hashes, documents, runs.starts, self.within_document), block.to_bytes(8, "little")
        out = []
        if copied.any():
            settled = put(runs.starts[copied].astype(np.uint32), runs.counts[copied].astype(np.uint16))
            out.append((self.shards + (block ^ block >> 32) % self.shards, COPIED, number + settled))
        where = ((runs.anchors ^ runs.hashes) % np.uint64(self.shards)).astype(np.int64)
        rest = np.flatnonzero(~copied)
        for shard, part in _by_shard(where[rest], self.shards):
            part = rest[part]
            entries = put(
                runs.hashes[part],
                np.diff(documents[part], prepend=0),
                np.diff(runs.starts[part], prepend=0).astype(np.uint32),
                runs.counts[part].astype(np.uint16),
            )
            out.append((self.shards + shard, 0, number + entries))
        return out, ~copied

    def deal_windows(
        self, block: int, symbols: np.ndarray, phrases: Phrases, documents: np.ndarray
    ) -> list[tuple[int, int, bytes]]:
        """Messages to the shards that compare runs of windows, for every single window of the phrases."""
        counts = phrases.counts
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = np.repeat(phrases.starts, counts) + within
        hashes = RunHash(symbols, 1).of(starts, starts + self.window)
        windows = Phrases(np.repeat(phrases.anchors, counts), hashes, starts, np.ones(len(starts), np.int64))
        return self.deal(block, windows, np.repeat(documents, counts))[0]

    def unsettled(self, phrases: Phrases, answers: Sequence[tuple[int, bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Places of the open phrases of a block, and of those whose anchor is crowded."""
        copied = [get(data, *COPIES)[0] for kind, data in answers if kind == COPIED]
        repeats = [get(data, *_REPEATS) for kind, data in answers if kind == REPEATED]
        anchors = [(int.from_bytes(data[:8], "little"), *get(data[8:], *_ANCHORS)) for kind, data in answers if kind == OPEN]
        around = np.zeros(len(phrases.starts), np.int64)
        if anchors:
            named = np.concatenate([own.astype(np.uint64) | np.uint64(shard << 32) for shard, own, _ in anchors])
            around = _looked_up(self.anchor_keys(phrases.anchors), named, np.concatenate([n for _, _, n in anchors]))
        same = np.ones(len(phrases.starts), np.int64)
        if repeats:
            starts, numbers = (np.concatenate(c) for c in zip(*repeats, strict=True))
            same = np.maximum(same, _looked_up(phrases.starts, starts, numbers))
        # If all phrases of the anchor are copies of this one, no other can share a part of it.
        left = ~np.isin(phrases.starts, np.concatenate([np.zeros(0, np.uint32), *copied])) & (around > same)
        return np.flatnonzero(left & (around <= self.crowd)), np.flatnonzero(left & (around > self.crowd))


def share_phrases(blocks: DataFrame, finder: PhraseFinder) -> DataFrame:
    """Answers ``block``, ``kind`` (COPIED, OPEN or REPEATED), ``data`` about the phrases of each block."""

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch["block"].to_pylist(), batch["data"], strict=True):
                _, found, documents = finder.read(read_rows(data.as_py()))
                out, rest = finder.deal(block, found, documents)
                keys, numbers = np.unique(finder.anchor_keys(found.anchors[rest]), return_counts=True)
                for shard, part in _by_shard((keys >> np.uint64(32)).astype(np.int64), finder.shards):
                    entries = put(keys[part].astype(np.uint32), numbers[part].astype(np.uint32))
                    out.append((shard, 0, block.to_bytes(8, "little") + entries))
                yield message(out, "shard")

    def compare(shard: int, messages: Iterator[tuple[int, bytes]]) -> Iterator[pa.RecordBatch]:
        if shard >= finder.shards:
            yield from settle(messages, finder.within_document, repeated=True)
            return
        blocks, parts = _entries((data for _, data in messages), _ANCHORS)
        anchors, numbers = (np.concatenate(c) for c in zip(*parts, strict=True))
        _, which = np.unique(anchors, return_inverse=True)
        total = np.bincount(which, numbers)[which]
        at = 0
        for block, (own, _) in zip(blocks, parts, strict=True):
            phrases = total[at : at + len(own)]
            several = phrases > 1
            if several.any():
                entries = put(own[several], phrases[several].astype(np.uint32))
                yield message([(block, OPEN, shard.to_bytes(8, "little") + entries)])
            at += len(own)

    sent = blocks.mapInArrow(send, "shard long, kind int, data binary")
    return gathered(sent, "shard", compare, "block long, kind int, data binary")


def settle(
    messages: Iterator[tuple[int, bytes]], within_document: bool, repeated: bool = False
) -> Iterator[pa.RecordBatch]:
    """Tell each block which of its runs of windows (see ``PhraseFinder.deal``) occurred before.

    If ``repeated``, also tell which of the others have copies, and how many.
    """
    waiting = []
    for kind, data in messages:
        if kind == COPIED:
            yield message([(int.from_bytes(data[:8], "little"), COPIED, data[8:])])
        else:
            waiting.append(data)
    if not waiting:
        return
    blocks, parts = _entries(waiting, _RUNS)
    sizes = [len(p[0]) for p in parts]
    hashes = np.concatenate([p[0] for p in parts])
    documents = np.concatenate([np.cumsum(p[1]) for p in parts])
    starts = np.concatenate([np.cumsum(p[2], dtype=np.uint32) for p in parts])
    counts = np.concatenate([p[3] for p in parts])
    rank = np.repeat(np.argsort(np.argsort(blocks)), sizes).astype(np.int64) << 32 | starts
    copied = _later(hashes, documents, rank, within_document)
    if repeated:
        _, which, numbers = np.unique(hashes, return_inverse=True, return_counts=True)
        same = numbers[which].astype(np.uint32)
    at = 0
    for block, size in zip(blocks, sizes, strict=True):
        chosen = at + np.flatnonzero(copied[at : at + size])
        if len(chosen):
            yield message([(block, COPIED, put(starts[chosen], counts[chosen]))])
        if repeated:
            chosen = at + np.flatnonzero(~copied[at : at + size] & (same[at : at + size] > 1))
            if len(chosen):
                yield message([(block, REPEATED, put(starts[chosen], same[chosen]))])
        at += size


def _looked_up(keys: np.ndarray, named: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """The number of each key, 0 if it is not named."""
    order = np.argsort(named)
    named, numbers = named[order], numbers[order].astype(np.int64)
    at = np.minimum(np.searchsorted(named, keys), len(named) - 1)
    return np.where(named[at] == keys, numbers[at], 0)


def _entries(messages: Iterable[bytes], types: tuple[type, ...]) -> tuple[list[int], list[list[np.ndarray]]]:
    """The block that sent each message, and the columns in it."""
    blocks, parts = [], []
    for data in messages:
        blocks.append(int.from_bytes(data[:8], "little"))
        parts.append(get(data[8:], *types))
    return blocks, parts


def _by_shard(where: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places of each shard's entries, in their order."""
    order = np.argsort(where, kind="stable")
    cuts = np.searchsorted(where[order], np.arange(shards + 1))
    for shard in np.flatnonzero(np.diff(cuts)).tolist():
        yield shard, order[cuts[shard] : cuts[shard + 1]]


def _later(hashes: np.ndarray, documents: np.ndarray, places: np.ndarray, within_document: bool) -> np.ndarray:
    """Flags phrases with an equal phrase that comes earlier."""
    order = np.lexsort((places, documents, hashes)) if within_document else np.argsort(hashes)
    new = np.r_[True, hashes[order][1:] != hashes[order][:-1]][: len(order)]
    later = np.empty(len(order), bool)
    if within_document:
        later[order] = ~new
    elif len(order):
        groups, owners = np.flatnonzero(new), documents[order]
        first = np.minimum.reduceat(owners, groups)
        later[order] = owners != np.repeat(first, np.diff(np.append(groups, len(order))))
    return later


def spread(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Flags the positions covered by any of the ranges."""
    steps = np.zeros(size + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:size]) > 0
