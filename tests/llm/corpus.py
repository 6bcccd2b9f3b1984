"""Small documents for the tests, made up from syllables, with copies and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, source string, n_words int, score string"


def invented_texts(seed: int = 7, count: int = 60) -> list[tuple[int, str | None]]:
    """Texts with shared passages, exact and near copies, white space of all kinds, empty and missing ones."""
    pick = random.Random(seed)
    words = ["".join(pick.choices(["ka", "lo", "mi", "Té", "ru", "ß", "na."], k=pick.randint(1, 3))) for _ in range(300)]
    passage = " ".join(pick.choices(words, k=45))
    texts: list[str | None] = []
    for number in range(count):
        text = pick.choice([" ", "\n", "  "]).join(pick.choices(words, k=pick.randint(1, 120)))
        if number % 4 == 0:
            text += " " + passage[pick.randint(0, 60) :] + "\t" + pick.choice(words)
        texts.append(text)
    texts += [texts[3], texts[3], f"{texts[5]} end", None, "", " \n ", "ru " * 400, "x" * 5000]
    order = list(range(len(texts)))
    pick.shuffle(order)
    return list(zip(order, texts, strict=True))


def frame(spark: SparkSession, rows: list[tuple[int, str | None]]) -> DataFrame:
    """The documents over several partitions, with columns whose names operators also use."""
    full = [(key, text, None if key % 5 == 0 else f"host{key % 3}", key, "kept") for key, text in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)
