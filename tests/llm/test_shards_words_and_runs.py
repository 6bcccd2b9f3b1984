"""Comparison of sharding, spelling variants and repeated stretches with direct versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from propensio.llm import jobs
from propensio.llm.periodic_runs import collapse_runs, periodic_runs
from propensio.llm.sharding import shard_rows, splitters
from propensio.llm.spelling_variants import deal_letters, group_spelling_variants, near_keys, reduced_keys
from tests.llm.corpus import SCHEMA, frame, invented_texts


def direct_runs(words, least=6, times=4):
    runs = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, times * period):
                runs.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in runs.items())


@pytest.mark.parametrize("letters", [1, 2, 3, 30])
def test_periodic_runs_match_a_direct_search(letters):
    pick, found = random.Random(letters), 0
    for _ in range(400):
        words = [b"%d" % pick.randrange(letters) for _ in range(pick.randint(0, 90))]
        for _ in range(pick.randint(0, 3)):
            start, period = pick.randint(0, 90), pick.randint(1, 12)
            for at in range(start + period, min(len(words), start + pick.randint(1, 70))):
                words[at] = words[at - period]
        expected = direct_runs(words)
        found += len(expected)
        assert periodic_runs(words) == expected
    assert found > 40


def test_periodic_runs_of_very_long_texts():
    assert periodic_runs([b"ru"] * 300_000) == [(0, 300_000, 1)]
    once = [b"%d" % at for at in range(40_000)]
    assert periodic_runs([b"x", *once * 5, b"y"]) == [(1, 200_000, 40_000)]


def test_one_period_of_each_run_is_left(spark):
    rows = [(1, "a b " * 5 + "c\tc\nc c c c d"), (2, None), (2, ""), (None, " x  y ")]
    found = collapse_runs(frame(spark, [(key or 0, text) for key, text in rows])).collect()
    result = {(r.text, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in found}
    assert result == {
        (rows[0][1], 17, ((0, 10, 2), (10, 6, 1)), "a b c d"),
        (None, 0, (), ""),
        ("", 0, (), ""),
        (" x  y ", 2, (), "x y"),
    }
    assert all(r.score == "kept" for r in found)


def direct_variants(texts, least_length, least_count, ratio):
    words = Counter(w for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    words = {w: n for w, n in words.items() if len(w) >= least_length and n >= least_count}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    partners = {a: [b for b in words if near(a, b)] for a in words}
    forms = {a: min(bs, key=lambda b: (-words[b], b)) for a, bs in partners.items() if bs}
    forms = {a: b for a, b in forms.items() if words[b] >= ratio * words[a]}
    expected = {}
    for word in words:
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        expected[word] = (words[word], len(partners[word]), form, words.get(form), root)
    return expected


def test_spelling_variants_match_a_direct_search(spark):
    pick = random.Random(4)
    common = ["".join(pick.choices("aeéinrst", k=pick.randint(3, 9))) for _ in range(30)]
    words = [word for word in common for _ in range(pick.choice([1, 3, 40]))]
    for word in common * 6:  # misspelt on purpose
        at = pick.randrange(len(word))
        words.append(word[:at] + pick.choice(["", "e", "É", "zz"]) + word[at + pick.randint(0, 1) :])
    words += ["inward"] * 200 + ["inwart"] * 15 + ["iwart"] * 1 + ["A" * 3000, "a" * 3001]
    pick.shuffle(words)
    texts = [" ".join(words[i::20]) for i in range(20)] + [None, "", "1 2, 3"]
    docs = frame(spark, list(enumerate(texts)))
    expected = direct_variants(texts, 3, 1, 4)
    found = group_spelling_variants(docs, least_length=3, least_count=1, ratio=4).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == expected
    assert len(found) == len(expected)
    assert expected["iwart"][2:] == ("inwart", 15, "inward")


def test_keys_of_one_edit_neighbourhoods():
    words = np.array([[1, 2, 2, 3], [3, 3, 3, 3]], np.uint64)
    for word, keys in zip(words.tolist(), near_keys(words, 3).tolist(), strict=True):
        near = {tuple(word)} | {(*word[:i], *word[i + 1 :]) for i in range(4)}
        near |= {(*word[:i], s, *word[i + cut :]) for s in (1, 2, 3) for cut in (0, 1) for i in range(5 - cut)}
        assert set(keys) == {int(reduced_keys(np.array([one], np.uint64))[0]) for one in near}
    assert deal_letters({"e": 9, "a": 5, "i": 4, "o": 1}, 2) == {"e": 1, "a": 2, "i": 2, "o": 1}


def test_shards_are_equal_and_keep_small_groups(spark):
    pick = random.Random(5)
    rows = [(key, pick.choice([1, 5, 30]), f"text {pick.randrange(4000)}") for key in range(9000)]
    rows += [(key, 20, "copied everywhere") for key in range(9000, 13_000)] + [(None, 7, None)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, weight long, text string").withColumn("Slot", F.lit("old")).repartition(5)
    found = shard_rows(docs, 5, F.col("weight"), F.col("text")).toPandas()
    assert len(found) == len(rows) and sorted(found.columns) == ["doc_id", "shard", "slot", "text", "weight"]
    sizes = found.groupby("shard")["weight"].sum()
    assert len(sizes) == 5 and sizes.max() - sizes.min() < 0.02 * sizes.mean()
    for _, slots in found.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    spread = found.fillna({"text": "missing"}).groupby("text")["shard"].nunique()
    assert spread.pop("copied everywhere") > 1 and (spread == 1).all()


def test_splitters_name_heavy_values_repeatedly():
    cuts = splitters(np.array([5, 1, 9, 3]), np.array([6.0, 1, 1, 2]), 5)
    assert cuts.tolist() == [3, 5, 5, 5]
    assert splitters(np.zeros(0, np.int64), np.zeros(0), 5).tolist() == []


def test_documents_are_dealt_into_eight_shards(spark, tmp_path):
    rows = invented_texts()
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in jobs.document_shards(spark, str(tmp_path)).collect()}
    assert {key: r["size"] for key, r in found.items()} == {key: len((text or "").encode()) + 1 for key, text in rows}
    assert {r.shard for r in found.values()} <= set(range(8)) and {r.law for r in found.values()} == {"bytes"}


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert collapse_runs(nothing).count() == 0
    assert group_spelling_variants(nothing).count() == 0
    assert shard_rows(nothing, 8, F.length("text"), F.col("text")).count() == 0
