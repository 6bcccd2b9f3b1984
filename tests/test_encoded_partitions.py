"""How training rows are cut for the learner."""

from __future__ import annotations

import json

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from propensio.operators.encoding import LevelVector, fit_levels, one_hot
from propensio.plans import training
from propensio.settings import FLAG_COLUMNS, TrainingSettings


def test_partitions_have_an_upper_limit(spark, monkeypatch):
    flags = [f"cast(id % 2 as int) as {flag}" for flag in FLAG_COLUMNS]
    rows = spark.range(400).selectExpr(
        "id as application_id",
        "cast(id % 3 = 0 as int) as is_accept",
        "if(id % 5 = 0, 'test', 'train') as split",
        "cast(id as double) as ccv_30_d",
        "concat('game ', id % 7) as most_played_game",
        "'NZ' as country",
        "'en' as language",
        *flags,
    )
    monkeypatch.setattr(training, "ROWS_PER_PARTITION", 1)
    enc = training.encode(rows, TrainingSettings())
    try:
        assert enc.train.rdd.getNumPartitions() == training.MOST_PARTITIONS
        assert enc.train.count() + enc.test.count() == 400
    finally:
        enc.train.unpersist()
        enc.test.unpersist()


def test_tasks_of_a_fit_do_not_carry_the_plan_of_the_split(spark, capsys):
    rows = spark.range(50).selectExpr("id as application_id", "cast(id % 3 = 0 as int) as is_accept", "cast(id as double) as ccv_30_d")
    split = training.split_rows(rows, TrainingSettings())
    split.explain()
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan and "Exchange" not in plan and "Join" not in plan
    assert split.where("split = 'test'").count() == 10 and split.count() == 50


def test_the_vector_of_levels_equals_a_column_for_each(spark):
    rows = spark.createDataFrame([(1, "b", None, "x"), (2, None, None, "y"), (3, "ä b", None, "x"), (4, "new", None, None)], "id int, a string, b string, c string")
    levels = fit_levels(rows.where("id < 4"), ["a", "b", "c"])
    vector = LevelVector(levelsJson=json.dumps(levels), outputCol="levels").transform(rows)
    found = {r["id"]: r["v"] for r in vector.select("id", vector_to_array("levels").alias("v")).collect()}
    assert found == {r["id"]: list(r[1:]) for r in one_hot(rows, levels).collect()}
    assert found[2] == [0.0, 0.0, 0.0, 1.0] and found[4] == [0.0] * 4


def test_rows_are_encoded_without_a_column_for_each_level(spark):
    flags = [f"cast(id % 2 as int) as {flag}" for flag in FLAG_COLUMNS]
    rows = spark.range(40).selectExpr(
        "id as application_id", "cast(id % 3 = 0 as int) as is_accept", "if(id % 5 = 0, 'test', 'train') as split",
        "cast(id as double) as ccv_30_d", "concat('game ', id % 7) as most_played_game", "'NZ' as country", "'en' as language", *flags,
    )
    enc = training.encode(rows, TrainingSettings())
    try:
        wide = enc.encoding.transform(rows)
        assert not set(enc.layout) & {c for c in wide.columns if "_bucket_" in c}
        sizes = enc.train.select(F.size(vector_to_array("features")).alias("n")).distinct().collect()
        assert [r["n"] for r in sizes] == [len(enc.layout)]
    finally:
        enc.train.unpersist()
        enc.test.unpersist()
