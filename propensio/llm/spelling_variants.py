"""Words that are one edit apart, and the common form that a rare one probably stands for.

Letters are mapped to a few symbols, so that many words share a reduced form. Every reduced word is
joined with all reduced words one edit away: words that are near each other have reduced forms
that are near or equal, so no pair is missed. The words themselves are compared at the end.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensio.llm.packed_rows import slices, texts_of
from propensio.session import stored

#: Words that a task counts before it passes them on.
_COUNTED = 400_000
#: Base of the reduced words' keys, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def word_counts(docs: DataFrame, text: str = "text", pattern: str = "[A-Za-zÀ-ÿ]+") -> DataFrame:
    """``word`` and ``n``: the words of all texts with A-Z lower-cased, and how often each occurs. Missing texts have none."""

    def part(counts: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = re.compile(pattern), Counter()
        for batch in slices(batches, 64):
            for one in texts_of(batch, "text"):
                counts.update(words.findall(one.lower().decode()))
            if len(counts) > _COUNTED:
                yield part(counts)
                counts = Counter()
        yield part(counts)

    parts = docs.select(docs[text].alias("text")).mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def deal_letters(counts: dict[str, int], symbols: int) -> dict[str, int]:
    """A symbol from 1 for each letter, so that all symbols are about equally frequent."""
    loads, dealt = [0] * symbols, {}
    for letter in sorted(counts, key=lambda c: (-counts[c], c)):
        least = loads.index(min(loads))
        loads[least] += counts[letter]
        dealt[letter] = least + 1
    return dealt


def reduced_keys(words: np.ndarray) -> np.ndarray:
    """A 64-bit key for each row of symbols."""
    powers = np.array([pow(_BASE, i, 1 << 64) for i in range(words.shape[1])], np.uint64)
    return (words * powers).sum(axis=1, dtype=np.uint64)


def near_keys(words: np.ndarray, symbols: int) -> np.ndarray:
    """Keys of everything one edit away from each row of symbols, or equal to it; some occur more than once."""
    count, length = words.shape
    powers = np.array([pow(_BASE, i, 1 << 64) for i in range(length + 1)], np.uint64)
    parts = words * powers[:length]
    until = np.concatenate([np.zeros((count, 1), np.uint64), np.cumsum(parts, axis=1, dtype=np.uint64)], axis=1)
    whole = until[:, -1:]
    every = np.arange(1, symbols + 1, dtype=np.uint64)
    replaced = (whole - parts)[:, :, None] + powers[:length, None] * every
    deleted = until[:, :-1] + (whole - until[:, 1:]) * np.uint64(_INVERSE)
    inserted = (until + (whole - until) * np.uint64(_BASE))[:, :, None] + powers[:, None] * every
    return np.concatenate([whole, replaced.reshape(count, -1), deleted, inserted.reshape(count, -1)], axis=1)


def _by_length(reduced: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and symbols of the reduced words of each length."""
    words = reduced.to_pylist()
    lengths = np.array([len(word) for word in words], np.int64)
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        codes = "".join(words[i] for i in places).encode("utf-32-le")
        yield places, np.frombuffer(codes, np.uint32).reshape(-1, length).astype(np.uint64)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n`` for all pairs of words one inserted, deleted or replaced letter apart.

    ``vocabulary`` has distinct words of two letters or more, and their counts ``n``. Each pair appears both ways.
    """
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count()
    total, counts = vocabulary.count(), {row[0]: row[1] for row in letters.collect()}  # an alphabet is small
    # With ten times as many reduced words of ten letters as words, few words share one.
    symbols = max(2, math.ceil((10 * total) ** 0.1))
    dealt = deal_letters(counts, symbols)
    reduced = F.translate("word", "".join(dealt), "".join(map(chr, dealt.values())))

    def add_key(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.zeros(len(batch), np.uint64)
            for places, words in _by_length(batch["reduced"]):
                keys[places] = reduced_keys(words)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *batch.columns], ["key", *batch.schema.names])

    def surroundings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            for _, words in _by_length(batch["reduced"]):
                own, near = reduced_keys(words).view(np.int64), np.sort(near_keys(words, symbols).view(np.int64), axis=1)
                # Nearness holds both ways, so the smaller key of two finds the larger.
                wanted = near >= own[:, None]
                wanted[:, 1:] &= near[:, 1:] != near[:, :-1]
                owners = np.repeat(own, wanted.sum(axis=1))
                yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array(near[wanted])], ["own", "other"])

    schema = "key long, reduced string, word string, n long"
    words = stored(vocabulary.select(reduced.alias("reduced"), "word", "n").mapInArrow(add_key, schema), "spelling")
    forms = words.select("key", "reduced").distinct()
    met = forms.select("reduced").mapInArrow(surroundings, "own long, other long")
    met = met.join(words.select(F.col("key").alias("other")).distinct(), "other", "left_semi")
    one = words.select(F.col("key").alias("own"), F.col("word").alias("a"), F.col("n").alias("a_n"))
    two = words.select(F.col("key").alias("other"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    once = (F.col("own") < F.col("other")) | (F.col("a") < F.col("b"))
    pairs = met.join(one, "own").join(two, "other").where(once & (F.levenshtein("a", "b", 1) == 1))
    # Keys of different reduced words can agree by chance, and then a pair is met twice.
    pairs = stored(pairs.select("a", "a_n", "b", "b_n").distinct(), "spelling")
    names = ("word", "n", "near", "near_n")
    return pairs.toDF(*names).unionByName(pairs.select("b", "b_n", "a", "a_n").toDF(*names))


def group_spelling_variants(
    docs: DataFrame,
    text: str = "text",
    least_length: int = 7,
    least_count: int = 2,
    ratio: int = 10,
    pattern: str = "[A-Za-zÀ-ÿ]+",
) -> DataFrame:
    """One row for each word of the texts with ``least_length`` letters and ``least_count`` occurrences.

    ``word`` (A-Z lower-cased), ``n`` (occurrences), ``n_near`` (such words that are one inserted, deleted or
    replaced letter away), ``form`` and ``form_n`` (the most frequent of these, the first in alphabetical order among
    equals, and its occurrences, if it is ``ratio`` (over 1) times as frequent as the word; else null), and
    ``root`` (where a chain of forms ends, or the word itself). Missing and empty texts have no words;
    keys and other columns play no part.
    """
    counted = word_counts(docs, text, pattern)
    counted = stored(counted.where((F.length("word") >= least_length) & (F.col("n") >= least_count)), "spelling")
    near = near_words(counted).groupBy("word")
    near = near.agg(
        F.first("n").alias("own_n"), F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rarity"), "near")).alias("best")
    )
    common = -F.col("best.rarity") >= ratio * F.col("own_n")
    form, form_n = F.when(common, F.col("best.near")), F.when(common, -F.col("best.rarity"))
    near = stored(near.select("word", "n_near", form.alias("form"), form_n.alias("form_n")), "spelling")
    # Each form is `ratio` times as frequent as the one before, so chains are short; each turn doubles the reach.
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    most = counted.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(math.log(most, ratio) + 1))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        roots = stored(roots, "spelling")
    found = counted.join(near.join(roots, "word", "left"), "word", "left")
    return found.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        "form",
        "form_n",
        F.coalesce("root", "word").alias("root"),
    )
