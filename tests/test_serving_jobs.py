"""Jobs that serve stored models, and the reports that jobs write beside their results."""

from __future__ import annotations

import glob
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from propensio.operators.sampling import sample_rows
from propensio.plans import model_jobs, training
from propensio.session import work_root
from propensio.settings import SearchSpace
from propensio.sources import registry
from propensio.sources.tables import read_table


def _reports(spark, name: str) -> list[str]:
    return glob.glob(f"{work_root(spark)}/reports/{name}/*")


def test_requests_are_ranked_within_uploads_by_the_stored_model(spark, small_dir):
    rows = model_jobs.calibrated_request_scores(spark, small_dir).orderBy("upload_id", "rank").collect()
    assert rows
    for _, upload in groupby(rows, lambda r: r["upload_id"]):
        upload = list(upload)
        assert [r["rank"] for r in upload] == list(range(1, len(upload) + 1))
        order = [(-r["calibrated"], r["line_no"]) for r in upload]
        assert order == sorted(order)
    by_probability = sorted({(r["probability"], r["calibrated"]) for r in rows})
    calibrated = [c for _, c in by_probability]
    assert calibrated == sorted(calibrated) and 0 <= calibrated[0] and calibrated[-1] <= 1

    manifest = read_table(spark, small_dir, "model_manifest")
    path = registry.model_path(registry.serving_model_uri(manifest, "classifier"), work_root(spark))
    assert registry.is_stored(spark, path)
    plain = model_jobs.rank_requested_creators(spark, small_dir)
    key = ["upload_id", "line_no", "channel_id", "probability"]
    assert {tuple(r) for r in plain.select(key).collect()} == {tuple(r[c] for c in key) for r in rows}


def test_manifest_takes_each_uri_once(spark, small_dir, tmp_path):
    rows = read_table(spark, small_dir, "model_manifest")
    for _ in range(2):
        registry.append_manifest(rows, str(tmp_path / "manifest"))
    assert registry.read_manifest(spark, str(tmp_path / "manifest")).count() == rows.count()


def test_sample_does_not_depend_on_how_files_are_split(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(0, 50_000, 1, 2).select("id", F.lit("same").alias("text")).write.option("parquet.block.size", 20_000).parquet(path)
    seen = []
    for size in ("128m", "16k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        seen.append({r["id"] for r in sample_rows(spark.read.parquet(path), 1000, seed=3).collect()})
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert seen[0] == seen[1] and 1000 - 4 * 1000**0.5 <= len(seen[0]) <= 1000


def test_learner_gets_what_was_drawn():
    for drawn in training.draw_trials(SearchSpace(), 20, seed=5):
        fitted = training.mllib_params(drawn)
        names = {"maxIter": "n_estimators", "stepSize": "learning_rate", "maxDepth": "max_depth", "minInstancesPerNode": "min_child_weight"}
        assert all(fitted[a] == drawn[b] for a, b in names.items())
        assert float(fitted["featureSubsetStrategy"]) == pytest.approx(drawn["colsample_bytree"])
