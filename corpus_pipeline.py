"""Turn raw documents into packed training sequences.

``run(spark, tables)`` applies the stages in order to the table ``documents``. Each stage is written as
Parquet before the next one reads it. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensio.llm.decontamination import cut_benchmark_passages
from propensio.llm.packing import pack_documents
from propensio.llm.quality_classifier import score_texts
from propensio.llm.simhash import near_duplicate_groups
from propensio.llm.substring_dedup import remove_repeated_passages
from propensio.llm.toxicity import fit_toxicity_lexicon
from propensio.session import fresh_path


def _with_size(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` counted anew after the text has changed."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = fit_toxicity_lexicon(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    score = "toxicity"
    while score in docs.columns:
        score += "_"
    return score_texts(docs, model, name=score).where(F.col(score) < 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one row of each near-duplicate group: one with the smallest id, or without an id if none has one.

    ``docs`` is read from files; a row's place in them tells rows with missing or repeated ids apart.
    """
    place = "place"
    while place in docs.columns:
        place += "_"
    order = (F.isnull("doc_id").alias("missing"), "doc_id", "_metadata.file_path", "_metadata.row_index")
    placed = docs.withColumn(place, F.struct(*order))
    groups = near_duplicate_groups(placed, place, shingle=4, distance=4)
    others = groups.where(F.col(place) != F.col("component_id")).select(place)
    return placed.join(others, place, "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages of 20 words that start earlier in the corpus."""
    return _with_size(remove_repeated_passages(docs, window=20), docs.columns)


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages of 10 words that a benchmark item holds."""
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    return _with_size(cut_benchmark_passages(docs, benchmark, window=10), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; workers that served other stages have less memory for words."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, tokenizer, end_id=0, window=1024, most_pieces=200_000)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", cut_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The packed sequences of the table ``documents``; every stage's result stays under the job's work folder."""
    docs, folder = spark.read.parquet(f"{tables}/documents.parquet"), fresh_path(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
