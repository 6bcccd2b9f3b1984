"""Training, publishing, serving and stream scoring end to end on the smallest tables."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F
from propensio.plans import training
from propensio.settings import TrainingSettings
from propensio.sources import registry
from propensio.sources.tables import read_table

PUBLISHED = dt.datetime(2026, 7, 1, 12, 30, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def run(spark, small_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("training")
    out = training.train_and_publish(
        spark,
        read_table(spark, small_dir, "invites"),
        kind="classifier",
        objectives=["AveragePrecisionScore", "LogLoss"],
        out_dir=str(root / "run"),
        models_root=str(root / "models"),
        manifest_path=str(root / "manifest"),
        s=TrainingSettings(n_trials=2),
        published_at=PUBLISHED,
        run_id=77,
    )
    return out, root


def test_publish_writes_trials_candidates_models_and_manifest(spark, run):
    out, root = run
    published = out.published.collect()
    assert published and all(r["precision"] > 0.1 for r in published)
    assert {r["model_name"] for r in published} <= {
        "classifier_model_AveragePrecisionScore_20260701_1230",
        "classifier_model_LogLoss_20260701_1230",
    }
    assert out.trials.count() == 4
    assert out.candidates.count() == 2
    manifest = registry.read_manifest(spark, str(root / "manifest")).collect()
    assert sorted(r["uri"] for r in manifest) == sorted(r["uri"] for r in published)
    assert {r["version"] for r in manifest} == {"20260701_1230"}


def test_early_stopping_curve_stop_round(spark, small_dir):
    s = TrainingSettings()
    curve = training.early_stopping_curve(
        read_table(spark, small_dir, "invites"), s, max_rounds=12, patience=3, stepSize=0.3, maxDepth=3
    ).orderBy("round").collect()
    assert [r["round"] for r in curve] == list(range(1, 13))
    best, best_round, stop = -1.0, 0, None
    for r in curve:
        if r["pr_auc"] > best:
            best, best_round = r["pr_auc"], r["round"]
        assert r["best_pr_auc"] == pytest.approx(best)
        if stop is None and r["round"] - best_round >= 3:
            stop = r["round"]
    assert {r["stop_round"] for r in curve} == {stop}


def test_baseline_trial_comes_first():
    drawn = training.draw_trials(TrainingSettings().search, 3, seed=1)
    assert drawn[0]["scale_pos_weight"] == 1 and len(drawn) == 3
    space = TrainingSettings().search
    for p in drawn:
        assert space.max_depth[0] <= p["max_depth"] <= space.max_depth[1]
        assert space.learning_rate[0] <= p["learning_rate"] <= space.learning_rate[1]
