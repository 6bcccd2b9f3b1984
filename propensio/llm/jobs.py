"""Jobs over the corpus tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensio.llm.decontamination import find_benchmark_passages
from propensio.llm.host_rules import judge_by_host
from propensio.llm.id_files import read_token_ids, write_token_ids
from propensio.llm.labelled import is_held_out
from propensio.llm.packing import pack_documents
from propensio.llm.quality_classifier import fit_quality_classifier, score_texts
from propensio.llm.sharding import shard_rows
from propensio.llm.simhash import near_duplicate_groups
from propensio.llm.substring_dedup import remove_repeated_passages
from propensio.llm.suffix_dedup import remove_shared_strings
from propensio.llm.toxicity import fit_toxicity_lexicon
from propensio.llm.url_filter import filter_urls
from propensio.session import fresh_path

#: Rules for page addresses: host, path and verdict.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A tokenizer definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without passages of 20 words that start earlier in the corpus."""
    found = remove_repeated_passages(_table(spark, tables, "documents").select("doc_id", "text"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "), F.lit(" "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near-duplicates, at 4 differing bits or fewer."""
    return near_duplicate_groups(_table(spark, tables, "documents"), shingle=4, distance=4)


def _scored(docs: DataFrame, model, threshold: float) -> DataFrame:
    scored = score_texts(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is of good quality, by compression against labelled examples."""
    docs = _table(spark, tables, "documents")
    return _scored(docs, fit_quality_classifier(docs, _table(spark, tables, "labels")), 0.3)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is toxic, by a weighted lexicon learned from labelled examples."""
    docs = _table(spark, tables, "documents")
    return _scored(docs, fit_toxicity_lexicon(docs, _table(spark, tables, "labels")), 0.5)


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document belong to passages of 10 words of a benchmark item, and which items."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, _table(spark, tables, "benchmark"), window=10)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, hit: total + hit["end"] - hit["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """The pieces of all documents, packed in order into sequences of 1024 tokens."""
    docs = _table(spark, tables, "documents")
    pieces = pack_documents(docs, _tokenizer("byte_bpe_50k.json"), end_id=0, window=1024)
    columns = ("doc_tokens", "sequence_id", "offset")
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), *columns)


def token_id_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token ids of all documents to files of byte planes and list what the files hold."""
    path = fresh_path(spark, "token_ids")
    write_token_ids(_table(spark, tables, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1, path=path)
    return read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def host_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents pass the text rules and come from sources whose documents mostly do."""
    docs = _table(spark, tables, "documents").select("doc_id", "source", "text")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judge_by_host(docs, failed).select("doc_id", *counts, "base_failed", "kept", "host_failure_rate")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages the rules for hosts and paths allow."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return filter_urls(_table(spark, tables, "pages"), rules)


def shared_strings(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that an earlier document has."""
    found = remove_shared_strings(_table(spark, tables, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Eight shards of nearly equal size, for as many readers; copies of a text share a shard where they fit in."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, tables, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("content"),
    )
    placed = shard_rows(docs, 8, F.col("size"), F.col("content"))
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)
