"""Row-level operators: cleaning, encoding, sampling, splitting and the table catalog."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from propensio.operators import cleaning, encoding, sampling
from propensio.operators.joins import latest_rows
from propensio.operators.vocabulary import apply_buckets, collect_vocabularies, fit_vocabularies
from propensio.sources import catalog
from propensio.sources.tables import DuplicateColumnError, UnknownLocationError, load_dataset, scan_table


@pytest.fixture(scope="module")
def odd(spark):
    rows = [
        (1, 700.0, "GTA V", 1),
        (2, 700.5, "gta v ", 0),
        (3, None, None, None),
        (4, float("nan"), "GTA V", 1),
        (5, -1.0, "Chess", 0),
        (5, -1.0, "Chess", 0),
        (6, 3.0, "Chess", 1),
    ]
    return spark.createDataFrame(rows, "id long, ccv double, game string, flag int")


def test_filter_outliers_keeps_equal_and_missing(odd):
    kept = sorted(r["id"] for r in cleaning.filter_outliers(odd, [("ccv", 700.0, "above")]).collect())
    assert kept == [1, 3, 4, 5, 5, 6]
    below = sorted(r["id"] for r in cleaning.filter_outliers(odd, [("ccv", 0.0, "below")]).collect())
    assert below == [1, 2, 3, 4, 6]


def test_drop_columns_strict(odd):
    assert cleaning.drop_columns_strict(odd, ["game"]).columns == ["id", "ccv", "flag"]
    with pytest.raises(KeyError):
        cleaning.drop_columns_strict(odd, ["nope"])


def test_flags_and_narrowing(odd):
    labels = [r["flag"] for r in cleaning.flags_as_categories(odd, ["flag"]).orderBy("id").collect()]
    assert labels[:3] == ["1", "0", None]
    plan = cleaning.narrowing_plan(odd)
    narrowed = cleaning.narrow_integers(odd, plan)
    assert dict(narrowed.dtypes)["id"] == "tinyint" and dict(narrowed.dtypes)["flag"] == "tinyint"
    assert dict(narrowed.dtypes)["ccv"] == "double"
    with_floats = cleaning.narrow_integers(odd, cleaning.narrowing_plan(odd, floats=True))
    assert dict(with_floats.dtypes)["ccv"] == "float"
    assert with_floats.where("id = 2").first()["ccv"] == 700.5


def test_filter_in_empty_list(odd):
    assert cleaning.filter_in(odd, "game", []).count() == 0
    assert cleaning.filter_in(odd, "game", ["Chess"]).count() == 3


def test_bucket_top_k(odd):
    vocab = collect_vocabularies(fit_vocabularies(odd, [("game", 1)]))
    assert vocab == {"game": ["Chess"]}
    out = {r["id"]: r["game_bucket"] for r in apply_buckets(odd, vocab).collect()}
    assert out[1] == "Other" and out[3] is None and out[6] == "Chess"


def test_one_hot_and_align(spark):
    df = spark.createDataFrame([(1, "a b"), (2, "A-B"), (3, None)], "id int, c string")
    levels = encoding.fit_levels(df, ["c"])
    out = encoding.one_hot(df, levels)
    assert out.columns == ["id", "c_A_B", "c_a_b__2"]
    assert [tuple(r) for r in out.orderBy("id").collect()] == [(1, 0, 1), (2, 1, 0), (3, 0, 0)]
    aligned, filled = encoding.align_features(out, ["c_a_b__2", "c_new"], keep=["id"])
    assert aligned.columns == ["id", "c_a_b__2", "c_new"] and filled == ["c_new"]
    with pytest.raises(encoding.LayoutError):
        encoding.align_features(out, ["c_new"], strict=True)


def test_stratified_split_quotas(spark):
    rows = [(i, 1 if i % 5 == 0 else 0) for i in range(1, 1001)] + [(7, 0)]
    df = spark.createDataFrame(rows, "k long, y int")
    out = sampling.stratified_split(df, "y", "k", test_share=0.2, seed=42).collect()
    assert len(out) == len(rows)
    n = len(rows)
    test = [r for r in out if r["split"] == "test"]
    assert len(test) == math.ceil(0.2 * n)
    pos_test = sum(1 for r in test if r["y"] == 1)
    assert abs(pos_test - 0.2 * 200) <= 1
    again = sampling.stratified_split(df, "y", "k", test_share=0.2, seed=42)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in out)
    with pytest.raises(sampling.SplitError):
        sampling.stratified_split(spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "k long, y int"), "y", "k")


def test_sample_rows_is_repeatable_and_capped(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    a = sorted(r["k"] for r in sampling.sample_rows(df, 100, seed=3).collect())
    b = sorted(r["k"] for r in sampling.sample_rows(df, 100, seed=3).collect())
    assert a == b and 0 < len(a) <= 100
    assert sampling.sample_rows(df, 10_000).count() == 5000
    assert sampling.sample_rows(df, 0).count() == 0


def test_latest_rows_one_per_key(spark):
    df = spark.createDataFrame(
        [("a", 1, 1.0), ("a", 3, 2.0), ("a", 3, 2.0), ("b", 2, 5.0)], "channel_id string, updated_at int, v double"
    )
    got = sorted(tuple(r) for r in latest_rows(df, "channel_id", "updated_at").collect())
    assert got == [("a", 3, 2.0), ("b", 2, 5.0)]


def test_scan_table_and_dataset_locations(spark, tmp_path):
    df = spark.createDataFrame([(1, float("nan")), (2, 1.0)], "id int, x double")
    path = str(tmp_path / "ds")
    df.write.parquet(path)
    loaded = load_dataset(spark, path)
    assert sorted((r["id"], r["x"]) for r in loaded.collect()) == [(1, None), (2, 1.0)]
    with pytest.raises(UnknownLocationError):
        load_dataset(spark, "ftp://host/ds")
    assert scan_table(loaded, "id > 1").count() == 1
    assert scan_table(loaded, None, 0).count() == 2
    with pytest.raises(DuplicateColumnError):
        from propensio.sources.tables import check_unique_columns

        check_unique_columns(["a", "A"])


def test_materialize_table_modes(spark, tmp_path):
    name = "materialize_modes_check"
    catalog.drop_table_if_exists(spark, name)
    first = catalog.materialize_table(spark, name, "SELECT 1 AS v", location=str(tmp_path / "t1"))
    assert [r["v"] for r in first.collect()] == [1]
    kept = catalog.materialize_table(spark, name, "SELECT 2 AS v", drop_if_exists=False, skip_if_exists=True)
    assert [r["v"] for r in kept.collect()] == [1]
    with pytest.raises(catalog.TableExistsError):
        catalog.materialize_table(spark, name, "SELECT 3 AS v", drop_if_exists=False, skip_if_exists=False)
    replaced = catalog.materialize_table(spark, name, "SELECT 4 AS v", location=str(tmp_path / "t2"))
    assert [r["v"] for r in replaced.collect()] == [4]
    listed = {r["table_name"]: r["table_type"] for r in catalog.list_catalog_tables(spark).collect()}
    assert listed[name] == "BASE TABLE"
    assert catalog.drop_table_if_exists(spark, name) and not catalog.table_exists(spark, name)


def test_scale_settings():
    from propensio.session import MIB, scale_settings

    small = scale_settings(10 * MIB, total_cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = scale_settings(100 * 1024**4, total_cores=8000)
    assert big["spark.sql.shuffle.partitions"] == "409600"  # one for each 256 MiB
    mid = scale_settings(1024**4, total_cores=64)
    assert mid["spark.sql.shuffle.partitions"] == str(1024**4 // (256 * MIB))
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_profile_in_batches_equals_one_profile(odd):
    from propensio.operators.profiling import profile_columns, profile_in_batches

    whole = [tuple(r) for r in profile_columns(odd).collect()]
    batched = [tuple(r) for r in profile_in_batches(odd, batch=3).collect()]
    assert sorted(whole) == sorted(batched)
    by_name = {r[0]: r for r in whole}
    # ccv: values 700, 700.5, -1 (twice), 3 and NULL, NaN as missing; id 5 repeats.
    assert by_name["ccv"][1:3] == (7, 5)
    assert by_name["id"][2] == 6


def test_csv_export_round_trip(spark, tmp_path):
    from propensio.sources.sinks import export_csv, read_csv

    df = spark.createDataFrame([(3, "007", 0.5), (1, None, 0.25), (2, "a,b", None)], "k int, id string, p double")
    path = export_csv(df.orderBy("k"), str(tmp_path / "out"), single_file=True)
    parts = sorted(p for p in (tmp_path / "out").iterdir() if p.name.startswith("part-"))
    assert len(parts) == 1
    text = parts[0].read_text().splitlines()
    assert text[0] == "k,id,p" and text[1].startswith("1,")
    back = read_csv(spark, path, "k int, id string, p double").collect()
    assert [tuple(r) for r in back] == [(1, None, 0.25), (2, "a,b", None), (3, "007", 0.5)]
