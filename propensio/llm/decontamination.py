"""Find benchmark passages in documents with an FM-index over each shard of text.

A shard's words become numbers: one for each word that the benchmark uses and 0 for runs of
others, which no passage can cross. Suffixes are sorted into a Burrows-Wheeler transform,
held as a wavelet matrix. All test phrases are searched backwards at once, word by word, by
counting ranks; occurrences are located by walking to the nearest sampled suffix position.
Overlapping occurrences merge into spans to remove.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensio.llm.packed_rows import slices, texts_of
from propensio.llm.shared_phrases import spread
from propensio.llm.word_arrays import joined, separator_table, text_blocks, word_bounds, word_hashes

_LETTERS = b"abcdefghijklmnopqrstuvwxyz"
_DIGITS = b"0123456789"
_SEPARATORS = separator_table(bytes(set(range(128)) - set(_LETTERS + _LETTERS.upper() + _DIGITS)))
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_SAMPLE = 8


def _words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, start and end bytes of all words; each text's first word and first byte (and one more of both)."""
    data, offsets = joined(texts)
    starts, ends = word_bounds(data, _SEPARATORS)
    return word_hashes(_LOWER[data], starts, ends), starts, ends, np.searchsorted(starts, offsets), offsets


class WaveletMatrix:
    """Counts of a symbol before a position, in a sequence of numbers below ``2**bits``."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self._levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit) & 1
            before = np.concatenate(([0], np.cumsum(ones, dtype=np.int32))).astype(np.int32)
            zeros = len(symbols) - int(before[-1])
            self._levels.append((bit, before, zeros))
            symbols = np.concatenate((symbols[ones == 0], symbols[ones == 1]))

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its end."""
        starts = np.zeros(len(ends), np.int64)
        for bit, before, zeros in self._levels:
            one = (symbols >> bit) & 1 == 1
            a, b = before[starts], before[ends]
            starts, ends = np.where(one, zeros + a, starts - a), np.where(one, zeros + b, ends - b)
        return ends - starts


class ShardIndex:
    """FM-index of a sequence of word numbers that ends with 0; 0 separates texts and unknown words."""

    def __init__(self, symbols: np.ndarray, size: int):
        self._order = _sorted_suffixes(symbols)
        before = np.where(self._order > 0, symbols[self._order - 1], 0)
        self._before = before
        self._ranks = WaveletMatrix(before, max(1, size.bit_length()))
        self._firsts = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=size + 1))))
        # Every eighth position is kept, and each one after a separator, which no walk can cross.
        self._sampled = (self._order % _SAMPLE == 0) | (before == 0)
        self._places = self._order[self._sampled]
        self._which = np.cumsum(self._sampled) - 1
        del self._order

    def search(self, phrases: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of every phrase, as phrase number and position.

        Phrases are rows of word numbers, aligned to the right.
        """
        alive = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self._before))
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for step in range(1, phrases.shape[1] + 1):
            symbols = phrases[alive, -step]
            low = self._firsts[symbols] + self._ranks.rank(symbols, low)
            high = self._firsts[symbols] + self._ranks.rank(symbols, high)
            whole = (low < high) & (sizes[alive] == step)
            found.append((alive[whole], low[whole], high[whole]))
            more = (low < high) & (sizes[alive] > step)
            alive, low, high = alive[more], low[more], high[more]
            if not len(alive):
                break
        which, low, high = (np.concatenate(c) for c in zip(*found, strict=True))
        counts = high - low
        rows = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
        return np.repeat(which, counts), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        places, steps = np.zeros(len(rows), np.int64), 0
        walking = np.arange(len(rows))
        while len(walking):
            known = self._sampled[rows]
            places[walking[known]] = self._places[self._which[rows[known]]] + steps
            walking, rows = walking[~known], rows[~known]
            symbols = self._before[rows]
            rows = self._firsts[symbols] + self._ranks.rank(symbols, rows)
            steps += 1
        return places


def _sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by doubling; separators rank by position, so comparisons end at the next one."""
    separators = np.flatnonzero(symbols == 0)
    ranks = symbols + len(separators)
    ranks[separators] = np.arange(len(separators))
    longest = int(np.diff(separators, prepend=-1, append=len(symbols)).max(initial=1))
    reach = 1
    order = np.argsort(ranks, kind="stable")
    while reach < longest:
        after = np.zeros(len(ranks), np.int64)
        after[: len(ranks) - reach] = ranks[reach:] + 1
        keys = ranks * (int(ranks.max()) + 2) + after
        order = np.argsort(keys)
        keys = keys[order]
        new = np.concatenate(([0], np.cumsum(keys[1:] != keys[:-1])))
        ranks = np.empty(len(ranks), np.int64)
        ranks[order] = new
        reach *= 2
        if new[-1] == len(new) - 1:
            break
    return order


class TestPhrases:
    """All windows of the benchmark items, each with the items that hold it."""

    __test__ = False  # a class of phrases, not of tests

    def __init__(self, items: Sequence[tuple[str, str]], window: int):
        hashes, _, _, firsts, _ = _words([text.encode() for _, text in items])
        self.vocabulary = np.unique(hashes)
        numbers = np.searchsorted(self.vocabulary, hashes) + 1
        owners: dict[tuple[int, ...], set[str]] = {}
        for (item, _), a, b in zip(items, firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
            for start in range(a, max(b - window, a) + 1 if b > a else a):
                owners.setdefault(tuple(numbers[start : min(b, start + window)].tolist()), set()).add(item)
        self.items = [sorted(names) for names in owners.values()]
        self.sizes = np.array([len(phrase) for phrase in owners], np.int64)
        self.phrases = np.zeros((len(owners), window), np.int64)
        for row, phrase in zip(self.phrases, owners, strict=True):
            row[window - len(phrase) :] = phrase
        self._maybe = np.zeros(1 << 20, bool)
        self._maybe[self.vocabulary & np.uint64(len(self._maybe) - 1)] = True

    def numbered(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word; 0 for words that the benchmark does not use."""
        numbers = np.zeros(len(hashes), np.int64)
        likely = np.flatnonzero(self._maybe[hashes & np.uint64(len(self._maybe) - 1)])
        place = np.searchsorted(self.vocabulary, hashes[likely])
        known = self.vocabulary[np.minimum(place, len(self.vocabulary) - 1)] == hashes[likely]
        numbers[likely[known]] = place[known] + 1
        return numbers

    def find(self, hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase and first word of each occurrence in a shard of texts that start at the words ``firsts``."""
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.phrases) or not len(hashes):
            return nothing
        # A separator before each text; runs of known words shorter than every phrase count as unknown.
        symbols = np.insert(self.numbered(hashes), firsts[:-1], 0)
        words = np.insert(np.arange(len(hashes)), firsts[:-1], -1)
        edges = np.flatnonzero(np.diff(symbols > 0, prepend=False, append=False))
        long = edges[1::2] - edges[::2] >= self.sizes.min()
        kept = np.flatnonzero(spread(edges[::2][long] - 1, edges[1::2][long], len(symbols)))
        if not len(kept):
            return nothing
        symbols = symbols[kept]
        symbols[np.flatnonzero(np.diff(kept, prepend=-2) > 1)] = 0
        symbols = np.append(symbols, 0)
        which, places = ShardIndex(symbols, len(self.vocabulary)).search(self.phrases, self.sizes)
        return which, words[kept[places]]


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    shard_bytes: int = 1 << 21,
    benchmark_bytes: int = 1 << 23,
    cut: bool = False,
) -> DataFrame:
    """The documents with the benchmark passages found in them.

    Words are runs of letters and digits, compared without case. A passage is ``window`` consecutive
    words of an item, or all words of a shorter one. Adds ``n_words`` (long), ``hits`` (merged word ranges
    from ``start`` up to ``end``, in order) and ``items`` (distinct names of the items found, sorted); input
    columns of these names are replaced. Missing and empty texts have no words; items without words
    are never found, items without a name count as the empty name.

    With ``cut``, the result has the columns of ``docs`` instead, see ``cut_benchmark_passages``.

    The documents are not shuffled. The benchmark goes to all tasks in parts of about
    ``benchmark_bytes``; a larger benchmark takes one more step over the same rows for each part.
    """
    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    added = [
        T.StructField("n_words", T.LongType()),
        T.StructField("hits", T.ArrayType(span)),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
    found = docs if cut else docs.drop(*(field.name for field in added))
    found = found.withColumnsRenamed({field.name: f"own {field.name}" for field in added} if cut else {})
    schema = T.StructType([*found.schema.fields, *added])
    rows = benchmark.where(F.col(item_text) != "").select(
        F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.col(item_text).alias("text")
    )
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / benchmark_bytes))
    for part in range(parts):
        of_part = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        phrases = TestPhrases([tuple(r) for r in of_part.collect()], window)
        last = cut and part == parts - 1
        names = [name for name in schema.names if name not in ("n_words", "hits", "items")] if last else None
        step = _search(phrases, text, shard_bytes, names)
        found = found.mapInArrow(step, T.StructType([schema[name] for name in names or schema.names]))
    return found.toDF(*docs.columns) if cut else found


def _search(phrases: TestPhrases, text: str, shard_bytes: int, cut_names: Sequence[str] | None):
    """A step over Arrow batches that adds the hits or, given names of columns, cuts them out."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = texts_of(batch, text)
            for first, end in text_blocks(texts, shard_bytes):
                rows = _with_hits(batch.slice(first, end - first), texts[first:end], phrases)
                yield _cut(rows, cut_names, text) if cut_names else rows

    return search


def _with_hits(rows: pa.RecordBatch, texts: Sequence[bytes], phrases: TestPhrases) -> pa.RecordBatch:
    """The rows with this part's hits, added to those that an earlier part found."""
    parts = [_words(texts[a:b]) for a, b in text_blocks(texts)]  # small steps keep the arrays in cache
    hashes = np.concatenate([p[0] for p in parts])
    sizes = np.concatenate([np.diff(p[3]) for p in parts])
    firsts = np.concatenate(([0], np.cumsum(sizes)))
    which, starts = phrases.find(hashes, firsts)
    ends = starts + phrases.sizes[which] if len(which) else starts
    names: list[set[str]] = [set() for _ in texts]
    owners = np.searchsorted(firsts, starts, "right") - 1
    for row, phrase in np.unique(np.column_stack((owners, which)), axis=0).tolist():
        names[row].update(phrases.items[phrase])
    known = dict(zip(rows.schema.names, rows.columns, strict=True))
    if "hits" in known:
        earlier = known["hits"].to_pylist()
        spans = [(firsts[i] + h["start"], firsts[i] + h["end"]) for i, hits in enumerate(earlier) for h in hits]
        starts = np.concatenate((starts, np.array([s for s, _ in spans], np.int64)))
        ends = np.concatenate((ends, np.array([e for _, e in spans], np.int64)))
        for own, before in zip(names, known["items"].to_pylist(), strict=True):
            own.update(before)
    hits: list[list[dict[str, int]]] = [[] for _ in texts]
    edges = np.flatnonzero(np.diff(spread(starts, ends, len(hashes)).astype(np.int8), prepend=0, append=0))
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        row = int(np.searchsorted(firsts, a, "right")) - 1
        while a < b:  # hits of neighbouring texts can touch
            stop = min(b, int(firsts[row + 1]))
            if a < stop:
                hits[row].append({"start": a - int(firsts[row]), "end": stop - int(firsts[row])})
            a, row = stop, row + 1
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    known["n_words"] = pa.array(sizes, pa.int64())
    known["hits"] = pa.array(hits, pa.list_(span))
    known["items"] = pa.array([sorted(n) for n in names], pa.list_(pa.string()))
    return pa.RecordBatch.from_arrays(list(known.values()), list(known))


def cut_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents, all columns as before, with the benchmark passages cut out of their texts.

    Takes the options of ``find_benchmark_passages``. What stands between the passages stays as it is.
    """
    return find_benchmark_passages(docs, benchmark, text, cut=True, **options)


def _cut(rows: pa.RecordBatch, names: Sequence[str], text: str) -> pa.RecordBatch:
    """The named columns of rows with hits, without the hits in the text."""
    texts = texts_of(rows, text)
    for i, spans in enumerate(rows["hits"].to_pylist()):
        if spans:
            _, starts, ends, _, _ = _words([texts[i]])
            cuts = [0, *(int(x) for s in spans for x in (starts[s["start"]], ends[s["end"] - 1])), len(texts[i])]
            texts[i] = b"".join(texts[i][a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True))
    new = pa.array(texts, pa.binary(), mask=rows[text].is_null().to_numpy(zero_copy_only=False)).cast(pa.string())
    return pa.RecordBatch.from_arrays([new if name == text else rows[name] for name in names], list(names))
