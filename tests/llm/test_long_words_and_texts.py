"""Long words with regular letters, and wording that comes late in long texts."""

from __future__ import annotations

import random

from propensio.llm.decontamination import find_benchmark_passages
from propensio.llm.quality_classifier import fit_quality_classifier
from propensio.llm.substring_dedup import remove_repeated_passages
from propensio.llm.word_arrays import word_symbols


def regular_words(size: int = 1024) -> tuple[str, str]:
    """Two words of a and b, each the other with its letters exchanged, whose sums of powers agree."""
    first = "".join("ab"[at.bit_count() % 2] for at in range(size))
    return first, first.translate(str.maketrans("ab", "ba"))


def test_regular_long_words_differ(spark):
    one, two = regular_words()
    assert len(set(word_symbols([one.encode(), two.encode()])[0].tolist())) == 2
    rest = " ".join(f"w{i}" for i in range(19))
    docs = spark.createDataFrame([(1, f"{one} {rest}"), (2, f"{two} {rest}")], "doc_id long, text string")
    assert {r.n_removed for r in remove_repeated_passages(docs, window=20).collect()} == {0}
    items = spark.createDataFrame([("x", f"{one} {rest}")], "item_id string, text string")
    found = {r.doc_id: len(r["items"]) for r in find_benchmark_passages(docs, items, window=20).collect()}
    assert found == {1: 1, 2: 0}


def test_quality_learns_wording_that_comes_late(spark):
    pick = random.Random(3)
    common, good, bad = ([f"{letter}{pick.randrange(10**5)}" for _ in range(200)] for letter in "cgb")
    rows = []
    for key in range(400):
        start = " ".join(pick.choices(common, k=2700))  # over 16 KB that say nothing
        rows.append((key, f"{start} {' '.join(pick.choices(good if key % 2 else bad, k=400))}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    labels = spark.createDataFrame([(key, key % 2) for key in range(400)], "doc_id long, quality int")
    model = fit_quality_classifier(docs, labels)
    scores = [model.features([" ".join(pick.choices(words, k=300)).encode()])[0][0] for words in (good, bad)]
    assert scores[0] > 0.1 and scores[1] < -0.1
