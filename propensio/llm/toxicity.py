"""Toxicity by a weighted lexicon, matched in one pass with an Aho-Corasick automaton.

Texts are folded first: case, look-alike letters of other scripts, and digits or signs that
stand for letters. Terms are beginnings of words, so they cover inflected forms. Longer
exception phrases cancel the terms inside them. The weight of all matches, normalised by the
number of words, is calibrated to a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensio.llm.labelled import Logistic, training_sample
from propensio.llm.packed_rows import slices, texts_of

#: Letters of other scripts that look like Latin ones, as pairs.
LOOK_ALIKES = dict(
    zip(
        "абвеёзікмнорѕстухјԁһց" "αβεηικνορτυχω",
        "abbeeзikmhopsctyxjdhg" "abenikvoptuxw",
        strict=True,
    )
)
#: Digits and signs used in place of letters.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}

_INVISIBLE = "­​‌‍⁠﻿"
_OTHER_SCRIPTS = re.compile("[Ͱ-ԯ！-～­​-‍⁠﻿]")
_WIDE = {code: code - 0xFEE0 for code in range(0xFF01, 0xFF5F)}
_LETTERS = str.maketrans(LOOK_ALIKES) | dict.fromkeys(map(ord, _INVISIBLE))
_ASCII = bytes(
    ord(STAND_INS.get(chr(c), chr(c).lower() if chr(c).isalpha() else " ")) if c < 128 else c for c in range(256)
)


def fold(text: bytes) -> str:
    """Lower-case words with a space before and after each; look-alikes and stand-ins become plain letters."""
    line = text.decode("utf-8", "replace").lower()
    if _OTHER_SCRIPTS.search(line):
        line = line.translate(_WIDE).translate(_LETTERS)
    return f" {line.encode().translate(_ASCII).decode()} "


class ToxicityLexicon:
    """Weighted word beginnings, and exception phrases that cancel the terms inside them."""

    def __init__(self, weights: Mapping[str, float], exceptions: Sequence[str] = ()):
        self.weights, self.exceptions = dict(weights), list(exceptions)
        self._automaton = None
        self._calibration: Logistic | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}  # each worker builds its own

    def _matches(self, line: str) -> Iterator[tuple[int, tuple[int, float]]]:
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                self._automaton.add_word(f" {term}", (len(term) + 1, weight))
            for phrase in self.exceptions:
                self._automaton.add_word(f" {phrase} ", (len(phrase) + 2, 0.0))
            self._automaton.make_automaton()
        return self._automaton.iter(line) if len(self._automaton) else iter(())

    def features(self, texts: Sequence[bytes]) -> np.ndarray:
        """Logarithm of the matched weight in 1,000 words, for each text."""
        found = np.zeros(len(texts))
        for i, text in enumerate(texts):
            terms, spared = [], []
            for end, (size, weight) in self._matches(fold(text)):
                (terms if weight else spared).append((end - size + 1, end, weight))
            total = sum(w for a, b, w in terms if not any(c <= a and b <= d for c, d, _ in spared))
            if total:
                found[i] = np.log1p(1000 * total / max(1, len(text.split())))
        return found[:, None]

    def calibrate(self, features: np.ndarray, labels: np.ndarray) -> None:
        self._calibration = Logistic(features, labels)

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        return self._calibration.score(self.features(texts))


def fit_toxicity_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    key: str = "doc_id",
    text: str = "text",
    max_rows: int = 20_000,
    max_terms: int = 5_000,
    exceptions: Sequence[str] = (),
) -> ToxicityLexicon:
    """Learn terms, weights and calibration from at most ``max_rows`` labelled documents that are not held out.

    Terms are the word beginnings of 3 to 12 letters that mark toxic documents far beyond chance
    (log-likelihood ratio), at most ``max_terms``. Words that begin like a term and are common in clean
    documents become exceptions, beside the ``exceptions`` given.
    """
    sample = training_sample(docs, labels, label, key, text, max_rows)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """In how many documents of each label each word beginning occurs."""
        seen = (Counter(), Counter())
        for batch in slices(batches):
            for value, content in zip(batch["label"].to_pylist(), texts_of(batch, "text"), strict=True):
                words = set(fold(content).split())
                starts = {word[:size] for word in words for size in range(3, min(len(word), 12) + 1)}
                seen[value].update(starts)
                seen[value].update(f"{word} " for word in words)
        for value, counts in enumerate(seen):
            terms = pa.array(counts.keys(), pa.string())
            ones = pa.array([n * value for n in counts.values()], pa.int64())
            yield pa.RecordBatch.from_arrays([terms, pa.array(counts.values(), pa.int64()), ones], ["term", "n", "t"])

    sizes = dict(sample.groupBy("label").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    counts = sample.mapInArrow(count, "term string, n long, t long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("t").alias("t"))
    share = toxic / max(1, toxic + clean)
    surprise = F.expr("t * ln(t / (n * share)) + if(n > t, (n - t) * ln((n - t) / (n * (1 - share))), 0)")
    marked = (
        counts.withColumn("share", F.lit(share))
        .where("t >= 3 and t >= 0.9 * n and n * share < 0.5 * t and not endswith(term, ' ')")
        .withColumn("surprise", surprise)
        .where("surprise >= 15")
        .orderBy(F.desc("surprise"), "term")
        .limit(max_terms)
        .collect()
    )
    weights = _shortest({r.term: (r.t, r.n) for r in marked}, toxic, clean)
    stems = sorted(weights)
    spared = []
    if stems:
        common = counts.where(F.endswith("term", F.lit(" ")) & (F.col("n") - F.col("t") >= 3) & (F.col("t") < 0.5 * F.col("n")))
        begins = F.exists(F.sequence(F.lit(3), F.lit(12)), lambda size: F.col("term").substr(F.lit(1), size).isin(stems))
        spared = [r.term.strip() for r in common.where(begins).orderBy(F.desc("n"), "term").limit(max_terms).collect()]
    model = ToxicityLexicon(weights, [*exceptions, *spared])

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            weight = pa.array(model.features(texts_of(batch, "text"))[:, 0])
            yield pa.RecordBatch.from_arrays([batch["label"], weight], ["label", "weight"])

    rows = sample.mapInArrow(measure, "label int, weight double").toPandas()
    model.calibrate(rows[["weight"]].to_numpy(float), rows["label"].to_numpy(float))
    return model


def _shortest(marked: dict[str, tuple[int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Weights of the terms that stand for all marked ones: no term begins with another.

    A beginning is lengthened while nearly all its documents agree on the next letter, so
    that it names a word or stem rather than a chance syllable.
    """
    longer: dict[str, list[str]] = {}
    for term in marked:
        longer.setdefault(term[:-1], []).append(term)
    weights: dict[str, float] = {}
    for term in sorted(marked, key=lambda t: (len(t), t)):
        if any(term[:size] in weights for size in range(3, len(term))) or term[:-1] in marked:
            continue
        while True:
            best = max(longer.get(term, []), key=lambda t: marked[t][0], default=None)
            if best is None or marked[best][0] < 0.98 * marked[term][0]:
                break
            term = best
        hits, seen = marked[term]
        weights[term] = float(np.log((hits + 0.5) / (toxic + 1)) - np.log((seen - hits + 0.5) / (clean + 1)))
    return {term: weight for term, weight in weights.items() if weight > 0}
