"""URL rules, text rules, classifiers, benchmark passages, token files and packing on small made-up rows."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from propensio.llm import tokens
from propensio.llm.decontamination import cut_benchmark_passages, find_benchmark_passages
from propensio.llm.host_rules import judge_by_host, text_counts
from propensio.llm.id_files import pack_planes, read_token_ids, unpack_planes, write_token_ids
from propensio.llm.labelled import is_held_out
from propensio.llm.packing import best_cuts, pack_documents
from propensio.llm.quality_classifier import fit_quality_classifier, score_texts
from propensio.llm.toxicity import ToxicityLexicon, fit_toxicity_lexicon
from propensio.llm.url_filter import filter_urls
from tests.llm.corpus import SCHEMA, frame, invented_texts


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def direct_ids(path: str, texts: list[str | None], end: int) -> list[list[int]]:
    reader = Tokenizer.from_file(path)
    reader.encode_special_tokens = True
    return [one.ids + [end] for one in reader.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_url_rules(spark):
    rules = [("org", "/", "allow"), ("a.org", "/x/", "block"), ("a.org", "/x/y", "allow"), (None, "/", "block")]
    urls = {
        "http://A.org/x/1": ("a.org/x/", "block"),
        "http://b.a.org/x/y?q": ("a.org/x/y", "allow"),
        "http://aa.org/x/1": ("org/", "allow"),
        "http://org": (None, "keep"),
        "http://a.com/x/": (None, "keep"),
        "no address": (None, "keep"),
        None: (None, "keep"),
        "": (None, "keep"),
    }
    pages = spark.createDataFrame([*enumerate(urls), *enumerate(urls)], "page_id long, url string")
    found = filter_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), default="keep")
    rows = found.collect()
    assert len(rows) == 2 * len(urls)
    assert {r.page_id: (r.rule, r.verdict) for r in rows} == dict(enumerate(urls.values()))
    assert filter_urls(pages.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0


def test_text_counts(spark):
    rows = [(1, "a b c d e f a b c d e\na b\n \na b\n#%"), (2, None), (3, ""), (4, "z " * 9)]
    counts = {r.doc_id: tuple(r)[1:] for r in text_counts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert counts == {1: (16, 17, 2, 1, 10), 2: (0, 0, 0, 0, 0), 3: (0, 0, 0, 0, 0), 4: (9, 9, 0, 0, 9)}


def test_hosts_with_many_failures_lose_their_documents(spark):
    rows = [(i, "good words" if i % 10 == 0 else "", "bad") for i in range(200)]
    rows += [(1000 + i, "good words", f"host{i % 9}") for i in range(200)] + [(5000, "good words", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = judge_by_host(docs, F.col("n_words") < 1).collect()
    assert len(judged) == 401
    assert {r.doc_id for r in judged if r.kept} == {r[0] for r in rows if r[2] != "bad"}
    assert judge_by_host(docs.limit(0), F.col("n_words") < 1).count() == 0


def test_classifiers_learn_held_out_labels(spark):
    plain = invented_texts(seed=4, count=800)
    rows = [(key, f"{text} grobian Grob1ans" if key % 4 == 0 else text) for key, text in plain if text and text.strip()]
    rows = [(key, text.upper() if key % 3 == 0 else text) for key, text in rows]
    docs = frame(spark, rows)
    labels = spark.createDataFrame([(k, int(k % 4 == 0), int(k % 3 != 0)) for k, _ in rows], "doc_id long, toxic int, quality int")
    for fit, label in ((fit_toxicity_lexicon, "toxic"), (fit_quality_classifier, "quality")):
        scored = score_texts(docs, fit(docs, labels)).join(labels, "doc_id").where(is_held_out("doc_id"))
        right = [(r.score >= 0.5) == r[label] for r in scored.collect()]
        assert len(right) > 100 and np.mean(right) > 0.95
        empty = score_texts(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), fit(docs.limit(0), labels))
        assert all(0 <= r.score <= 1 for r in empty.collect())


def test_lexicon_folds_letters_and_spares_exceptions():
    lexicon = ToxicityLexicon({"grobi": 2.0}, ["grobian street"])
    texts = ["Ein GR0B1AN", "ein grоbian", "the grobian street", "agrobian", ""]
    assert (lexicon.features([t.encode() for t in texts])[:, 0] > 0).tolist() == [True, True, False, False, False]


@pytest.mark.parametrize("benchmark_bytes", [1 << 23, 300])
def test_benchmark_passages(spark, benchmark_bytes):
    rows = invented_texts(seed=5)
    find = lambda text: re.findall(r"[^\x00-/:-`{-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    sources = [text for _, text in rows if text and len(text.split()) > 30][:6]
    items = [(f"i{n}", " ".join(text.upper().replace("SS", "ß").split()[5:25])) for n, text in enumerate(sources)]
    items += [("short", "ru ru"), ("none", None), ("empty", "..."), (None, "no such words")]
    phrases = {}
    for name, text in items:
        words = find(text)
        for at in range(max(1, len(words) - 9) if words else 0):
            phrases.setdefault(tuple(words[at : at + 10]), set()).add(name or "")
    expected = {}
    for key, text in rows:
        words, hit, names = find(text), set(), set()
        for phrase, owners in phrases.items():
            for at in range(len(words) - len(phrase) + 1):
                if tuple(words[at : at + len(phrase)]) == phrase:
                    hit.update(range(at, at + len(phrase)))
                    names |= owners
        expected[key] = (len(words), hit, sorted(names))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = find_benchmark_passages(frame(spark, rows), benchmark, benchmark_bytes=benchmark_bytes)
    result = {r.doc_id: (r.n_words, {i for h in r.hits for i in range(h.start, h.end)}, r["items"]) for r in found.collect()}
    assert result == expected and any(hit for _, hit, _ in expected.values())
    rest = cut_benchmark_passages(frame(spark, rows), benchmark, benchmark_bytes=benchmark_bytes)
    assert rest.columns == frame(spark, rows).columns
    for row in rest.collect():
        assert row.n_words == row.doc_id  # the column that came with the documents
        count, hit, _ = expected[row.doc_id]
        assert len(find(row.text)) == count - len(hit)


def test_planes_round_trip():
    for size in (0, 1, 65_536, 65_537):
        ids = np.random.default_rng(size).integers(0, 2**32, size, dtype=np.uint32)
        assert (unpack_planes(*pack_planes(ids)) == ids).all()


def test_token_files_round_trip(spark, tmp_path):
    rows = sorted(invented_texts(seed=6))
    path = tokenizer("word_bpe_49k.json")
    write_token_ids(frame(spark, rows), path, 1, str(tmp_path / "ids"))
    found = read_token_ids(spark, str(tmp_path / "ids")).orderBy("start").collect()
    expected = direct_ids(path, [text for _, text in rows], 1)
    assert [r.doc_id for r in found] == [key for key, _ in rows]
    assert [np.frombuffer(r.ids, np.uint32).tolist() for r in found] == expected
    assert [r.start for r in found] == np.cumsum([0, *map(len, expected)])[:-1].tolist()


def test_packing_keeps_every_token_in_place(spark):
    rows = invented_texts(seed=6)
    path = tokenizer("byte_bpe_50k.json")
    pieces = pack_documents(frame(spark, rows), path, end_id=0, window=64).collect()
    documents, sequences = {}, {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == sequences.get(piece.sequence_id, 0)
        sequences[piece.sequence_id] = piece.offset + piece.length
    for piece in sorted(pieces, key=lambda p: p.start):
        assert piece.start == len(documents.setdefault(piece.doc_id, []))
        documents[piece.doc_id] += np.frombuffer(piece.ids, np.uint32).tolist()
    assert documents == {key: ids for (key, _), ids in zip(rows, direct_ids(path, [t for _, t in rows], 0), strict=True)}
    assert max(sequences.values()) <= 64 and sum(sequences.values()) > 0.8 * 64 * len(sequences)
    assert pack_documents(spark.createDataFrame([], SCHEMA), path, end_id=0).count() == 0


def test_cuts_are_the_cheapest():
    pick = np.random.default_rng(1)
    for _ in range(50):
        places = np.cumsum(pick.integers(1, 9, 25))
        penalties = pick.integers(0, 6, 25)
        cost = {0: 0}
        for place, penalty in zip(places.tolist(), penalties.tolist(), strict=True):
            cost[place] = min(c + 12 - (place - at) + penalty for at, c in cost.items() if place - at <= 12)
        cuts = best_cuts(places, penalties, 12)
        sizes = np.diff(cuts, prepend=0)
        assert sizes.max() <= 12 and cuts[-1] == places[-1]
        assert (12 - sizes).sum() + penalties[np.searchsorted(places, cuts)].sum() == cost[int(places[-1])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_new_words_share_texts_and_keep_their_own_ids(name, monkeypatch):
    sizes = []

    class Counting:
        def __init__(self, inner):
            self.inner = inner

        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return self.inner.encode_batch_fast(texts, **options)

    monkeypatch.setattr(tokens, "_readers", {})
    odd = ["İstanbul", "ΟΔΟΣ", "straße", "한국어", "ᄒ", "ᅡ", "日本", "ﬁn", "ǅ", "ªº", "don't", "0", "a0", "end.", "x\ny"]
    text = " ".join([*odd, *(a + b + c for a in "abcdefgh" for b in "äöüß" for c in "xyzXYZ")])
    encoder = tokens.TextEncoder(tokenizer(name))
    encoder.encode(["start"])
    (reader,) = tokens._readers.values()
    reader._tokenizer = Counting(reader._tokenizer)
    found = np.frombuffer(encoder.encode([text])[0], np.uint32).tolist()
    assert found == Tokenizer.from_file(tokenizer(name)).encode(text, add_special_tokens=False).ids
    assert sum(sizes) < 40
