"""Splits, backtests, exchanged features and drift, on small rows."""

from __future__ import annotations

import datetime as dt

import pytest

from propensio.operators.drift import column_drift
from propensio.plans import training
from propensio.settings import TrainingSettings
from propensio.sources.tables import read_table

FEW_TREES = dict(maxIter=2, maxDepth=2)


def test_drift_of_numbers_and_categories(spark):
    schema = "x double, c string, gone string"
    before = spark.createDataFrame([(1.0, "a", None), (2.0, "a", "v"), (3.0, "b", "v"), (4.0, "b", "v")], schema)
    after = [(3.0, "a", None), (4.0, "a", None), (5.0, "a", None), (6.0, "c", None), (float("nan"), None, None)]
    found = column_drift(before, spark.createDataFrame(after, schema), ["x"], ["c", "gone"]).collect()
    assert {tuple(r) for r in found} == {("x", 0.0, 0.2, 0.5), ("c", 0.0, 0.2, 0.5), ("gone", 0.25, 1.0, None)}
    empty = column_drift(before.limit(0), before, ["x"], ["c"]).collect()
    assert {tuple(r) for r in empty} == {("x", None, 0.0, None), ("c", None, 0.0, None)}


def test_a_fit_does_not_depend_on_how_files_are_cut(spark, small_dir):
    s = TrainingSettings()
    rows = read_table(spark, small_dir, "invites")
    one, two = (
        {tuple(r) for r in training.fit_and_predict(df, s, 3.0, subsamplingRate=0.7, **FEW_TREES)[0].collect()}
        for df in (rows, rows.repartition(7, "country"))
    )
    assert one == two
    assert all(0.0 <= r[3] <= 1.0 for r in one)
