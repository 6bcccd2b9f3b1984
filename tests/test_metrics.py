"""Holdout metrics against plain-Python brute force on small groups with ties and NULLs."""

from __future__ import annotations

import math
import random

import pytest

from propensio.functions import metrics as M
from propensio.operators.ordering import exact_median, rank_rows, running_totals
from pyspark.sql import functions as F


def brute_average_precision(pairs):
    pairs = [(s, y) for s, y in pairs if s is not None]
    total = sum(y for _, y in pairs)
    if total == 0:
        return None
    ap, tp, seen = 0.0, 0, 0
    for s in sorted({s for s, _ in pairs}, reverse=True):
        at = [y for x, y in pairs if x == s]
        tp += sum(at)
        seen += len(at)
        ap += (sum(at) / total) * (tp / seen)
    return ap


def brute_pr_auc(pairs):
    pairs = [(s, y) for s, y in pairs if s is not None]
    total = sum(y for _, y in pairs)
    if total == 0:
        return None
    area, tp, seen, prev_p = 0.0, 0, 0, None
    for s in sorted({s for s, _ in pairs}, reverse=True):
        at = [y for x, y in pairs if x == s]
        tp += sum(at)
        seen += len(at)
        p = tp / seen
        area += (sum(at) / total) * (p + (p if prev_p is None else prev_p)) / 2
        prev_p = p
    return area


def make_groups(seed=7):
    rng = random.Random(seed)
    rows = []
    for g in range(4):
        n = [300, 40, 5, 1][g]
        for i in range(n):
            s = None if rng.random() < 0.05 else round(rng.random(), 1)
            y = 1 if rng.random() < 0.3 + (0.4 * (s or 0)) else 0
            rows.append((g, i, s, y))
    # A group without positives, and one holding only NULL scores.
    rows += [(5, 0, 0.2, 0), (5, 1, 0.9, 0), (6, 0, None, 1)]
    return rows


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(make_groups(), "g int, i int, score double, is_accept int")


def by_group(rows):
    out = {}
    for g, _, s, y in rows:
        out.setdefault(g, []).append((s, y))
    return out


def test_average_precision_and_pr_auc(scored):
    groups = by_group(make_groups())
    ap = {r["g"]: r["average_precision"] for r in M.average_precision(scored, ["g"]).collect()}
    auc = {r["g"]: r["pr_auc"] for r in M.pr_auc(scored, ["g"]).collect()}
    for g, pairs in groups.items():
        if all(s is None for s, _ in pairs):
            assert g not in ap
            continue
        want = brute_average_precision(pairs)
        assert (ap[g] is None) == (want is None)
        if want is not None:
            assert ap[g] == pytest.approx(want, abs=1e-12)
            assert auc[g] == pytest.approx(brute_pr_auc(pairs), abs=1e-12)


def test_counts_and_errors(scored):
    groups = by_group(make_groups())
    counts = {r["g"]: r for r in M.confusion_counts(scored, ["g"]).collect()}
    errs = M.error_sums(scored, ["g"]).select(
        "g", M.rmse_expr().alias("rmse"), M.log_loss_expr().alias("ll"), M.r2_expr().alias("r2")
    )
    errs = {r["g"]: r for r in errs.collect()}
    for g, pairs in groups.items():
        pairs = [(s, y) for s, y in pairs if s is not None]
        if not pairs:
            continue
        tp = sum(1 for s, y in pairs if s > 0.5 and y == 1)
        fp = sum(1 for s, y in pairs if s > 0.5 and y == 0)
        assert (counts[g]["tp"], counts[g]["fp"]) == (tp, fp)
        n = len(pairs)
        sse = sum((y - s) ** 2 for s, y in pairs)
        assert errs[g]["rmse"] == pytest.approx(math.sqrt(sse / n))
        clip = [min(max(s, 1e-15), 1 - 1e-15) for s, _ in pairs]
        ll = -sum(y * math.log(q) + (1 - y) * math.log(1 - q) for q, (_, y) in zip(clip, pairs)) / n
        assert errs[g]["ll"] == pytest.approx(ll)
        mean = sum(y for _, y in pairs) / n
        sst = sum((y - mean) ** 2 for _, y in pairs)
        if sst > 0:
            assert errs[g]["r2"] == pytest.approx(1 - sse / sst)


def test_f_beta_zero_denominator(spark):
    df = spark.createDataFrame([(1, 0.1, 0), (1, 0.2, 0)], "g int, score double, is_accept int")
    row = M.confusion_counts(df, ["g"]).select(M.f_beta_expr(2.0).alias("f"), M.precision_expr().alias("p")).first()
    assert row["f"] == 0.0 and row["p"] == 0.0


def test_running_totals_exact_with_few_ranges(spark):
    rng = random.Random(3)
    rows = [(g, float(v), rng.randint(0, 3)) for g in range(3) for v in rng.sample(range(1000), 200 // (g + 1))]
    df = spark.createDataFrame(rows, "g int, v double, w int")
    out = running_totals(df, ["g"], "v", ["w"], descending=True, n_ranges=4).collect()
    for r in out:
        want = sum(w for g, v, w in rows if g == r["g"] and v >= r["v"])
        assert r["cum_w"] == want


def test_exact_median_matches_python(spark):
    rng = random.Random(5)
    rows = [(g, float(rng.randint(0, 20))) for g in range(3) for _ in range(7 + g)] + [(9, float("nan")), (9, None)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r["g"]: r["median"] for r in exact_median(df, ["g"], "v", n_ranges=3).collect()}
    for g in range(3):
        vals = sorted(v for h, v in rows if h == g)
        n = len(vals)
        want = (vals[(n - 1) // 2] + vals[n // 2]) / 2
        assert got[g] == want
    assert 9 not in got


def test_rank_rows_of_a_large_group_without_shuffle_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(2_000_000).select(
            F.when(F.col("id") % 3 == 0, 0).otherwise(1).alias("g"),
            (F.hash("id") % 1000).alias("s"),
            F.col("id").alias("k"),
            F.sha2(F.col("id").cast("string"), 256).alias("extra"),
        )
        ranked = rank_rows(df, ["g"], [F.col("s").desc(), F.col("k").asc()])
        found = ranked.groupBy("g").agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert {tuple(r) for r in found} == {(0, 666_667, 666_667, 1, 666_667), (1, 1_333_333, 1_333_333, 1, 1_333_333)}


def test_rank_rows_is_a_permutation_per_group(spark):
    rows = [(i % 3, float(i % 7), i) for i in range(200)]
    df = spark.createDataFrame(rows, "g int, s double, k int").repartition(5)
    ranked = rank_rows(df, ["g"], [F.col("s").desc(), F.col("k").asc()]).collect()
    for g in range(3):
        got = sorted((r["rank"], r["k"]) for r in ranked if r["g"] == g)
        want = sorted((x for x in rows if x[0] == g), key=lambda x: (-x[1], x[2]))
        assert [k for _, k in got] == [x[2] for x in want]


def test_groups_without_a_key_are_kept(spark):
    rows = [(None, 0.9, 1), (None, 0.2, 0), ("a", 0.7, 1)]
    df = spark.createDataFrame(rows, "g string, score double, is_accept int")
    ranked = rank_rows(df, ["g"], [F.col("score").desc()]).collect()
    assert {(r["g"], r["score"], r["rank"]) for r in ranked} == {(None, 0.9, 1), (None, 0.2, 2), ("a", 0.7, 1)}
    for metric in (M.average_precision, M.pr_auc):
        assert {tuple(r) for r in metric(df, ["g"]).collect()} == {(None, 1.0), ("a", 1.0)}
    assert {tuple(r) for r in exact_median(df, ["g"], "score").collect()} == {(None, 0.55), ("a", 0.7)}
