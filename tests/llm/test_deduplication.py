"""Exact comparison of the three deduplication operators with direct versions."""

from __future__ import annotations

import re
import sys
import time
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from propensio.llm import shared_phrases
from propensio.llm.components import connected_components
from propensio.llm.packed_rows import gathered, place_rows, read_rows
from propensio.llm.simhash import near_duplicate_groups, tree_links
from propensio.llm.substring_dedup import remove_repeated_passages
from propensio.llm.suffix_arrays import common_prefixes, suffix_array
from propensio.llm.suffix_dedup import remove_shared_strings
from tests.llm.corpus import SCHEMA, frame, invented_texts

SPACE = r"[ \t-\r]+"


def direct_passages(rows, window):
    seen, kept = set(), {}
    for key, text in sorted(rows):
        words = [w for w in re.split(SPACE, text or "") if w]
        gone = set()
        for at in range(len(words) - window + 1):
            run = tuple(words[at : at + window])
            if run in seen:
                gone.update(range(at, at + window))
            seen.add(run)
        kept[key] = (len(words), len(gone), [w for i, w in enumerate(words) if i not in gone])
    return kept


@pytest.mark.parametrize("crowd", [10_000, 3, 0])
def test_repeated_passages_match_a_direct_search(spark, crowd):
    rows = invented_texts()
    found = remove_repeated_passages(frame(spark, rows), window=20, crowd=crowd).collect()
    expected = direct_passages(rows, 20)
    assert any(removed for _, removed, _ in expected.values())
    result = {r.doc_id: (r.n_words, r.n_removed, [w for w in re.split(SPACE, r.text or "") if w]) for r in found}
    assert result == expected
    texts = dict(rows)
    assert all(r.text == texts[r.doc_id] and r.score == "kept" for r in found if r.n_removed == 0)


@pytest.mark.parametrize("crowd", [10_000, 3, 0])
def test_shared_strings_match_a_direct_search(spark, crowd):
    rows = invented_texts(seed=8)
    first, expected = {}, {}
    for key, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if first.setdefault(data[at : at + 50], key) < key:
                gone[at : at + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        expected[key] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept)
    found = remove_shared_strings(frame(spark, rows), window=50, crowd=crowd).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected
    assert any(removed for _, removed, _, _ in expected.values())


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_shared_strings])
def test_surroundings_of_a_common_line_are_spread(spark, monkeypatch, remove):
    received = []

    def watched(messages, to, read, schema):
        if to == "shard":
            received.append(messages)
        return gathered(messages, to, read, schema)

    for module in (shared_phrases, sys.modules[remove.__module__]):
        monkeypatch.setattr(module, "gathered", watched)
    line = " ".join(f"w{i}" for i in range(19))
    docs = spark.range(12_000).select(F.col("id").alias("doc_id"), F.format_string(f"%x {line} %x", "id", "id").alias("text"))
    result = remove(docs)
    if remove is remove_repeated_passages:
        assert result.where("n_removed > 0").count() == 0
    assert len(received) == 2
    for messages in received:
        compared = messages.where(F.col("kind") != shared_phrases.COPIED)
        sizes = [r.size for r in compared.groupBy("shard").agg(F.sum(F.length("data")).alias("size")).collect()]
        assert max(sizes) < sum(sizes) / 4


def test_near_duplicates_match_a_direct_search(spark):
    rows = invented_texts(seed=9)
    prints = {}
    for key, text in rows:
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
        runs = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
        prints[key] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    groups = {key: {key} for key in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 4 and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for member in groups[b]:
                    groups[member] = groups[a]
    expected = {key: (f"{value:016x}", min(groups[key])) for key, value in prints.items()}
    found = near_duplicate_groups(frame(spark, rows), shingle=4, distance=4).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == expected


def test_tree_finds_all_chains():
    pick = np.random.default_rng(3)
    centres = pick.integers(0, 2**63, 20, dtype=np.uint64)
    flips = np.uint64(1) << pick.integers(0, 64, (20, 30, 3)).astype(np.uint64)
    values = np.unique(centres[:, None] ^ np.bitwise_xor.reduce(flips, axis=2))
    groups = tree_links(values, 4)
    near = np.bitwise_count(values[:, None] ^ values) <= 4
    least = np.arange(len(values))
    for _ in values:
        least = np.array([least[row].min() for row in near])
    assert len(np.unique(least)) > 15
    assert (np.unique(groups, return_index=True)[1][np.unique(groups, return_inverse=True)[1]] == least).all()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 201), (201, 200), (300, 300)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {**dict.fromkeys(range(101), 0), 200: 200, 201: 200}


@pytest.mark.parametrize("letters", [1, 2, 40])
def test_suffix_array_and_common_prefixes(letters):
    pick = np.random.default_rng(letters)
    for size in range(40):
        text = np.append(pick.integers(1, letters + 1, size), 0).astype(np.uint8)
        data = text.tobytes()
        order = sorted(range(len(data)), key=lambda at: data[at:])
        assert suffix_array(text).tolist() == order
        shared = common_prefixes(text, np.array(order), 9)
        for before, at in zip(order, order[1:], strict=False):
            pairs = zip(data[before:], data[at:], strict=False)
            expected = next((i for i, (a, b) in enumerate(pairs) if a != b), 9)
            assert shared[at] == min(expected, 9)


def test_deduplication_of_an_empty_table(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(nothing).count() == 0
    assert remove_shared_strings(nothing).count() == 0
    assert near_duplicate_groups(nothing).count() == 0


def test_rows_without_an_id_come_first(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(None, text), (1, text)], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in remove_repeated_passages(docs).collect()} == {None: 0, 1: 30}
    assert {r.component_id for r in near_duplicate_groups(docs).collect()} == {1}


def test_one_row_of_each_near_duplicate_group_stays(spark, tmp_path):
    text, other, third = (" ".join(f"{letter}{i}" for i in range(40)) for letter in "abc")
    rows = [(None, text), (5, text), (5, text), (9, text), (None, other), (None, other), (7, third)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents")
    kept = drop_near_duplicates(spark, spark.read.parquet(f"{tmp_path}/documents"), str(tmp_path)).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [(text, 5), (other, None), (third, 7)]


def test_placed_texts_are_not_kept_twice(spark, tmp_path):
    """Once the blocks are checkpointed, the shuffled copy of the texts goes."""
    docs = spark.createDataFrame([(n, f"text {n} " * 50) for n in range(200)], "doc_id long, text string")
    scratch, files = Path(spark.conf.get("spark.local.dir", "/tmp")), "blockmgr-*/*/shuffle_*.data"
    before = set(scratch.glob(files))
    blocks = place_rows(docs, "doc_id", "text")
    deadline = time.monotonic() + 20
    while (left := set(scratch.glob(files)) - before) and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not left
    assert sum(read_rows(row["data"]).num_rows for row in blocks.collect()) == 200
