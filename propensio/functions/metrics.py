"""Holdout metrics as grouped aggregates.

Every metric takes a DataFrame with a 0/1 label and a score, plus grouping columns, so
that one job evaluates any number of models. Counting metrics are single-pass aggregates
with map-side combine. Curve metrics (average precision, PR-AUC) first collapse rows to
one per distinct score, then take running totals inside score ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensio.operators.joins import join_groups
from propensio.operators.ordering import running_totals

EPS = 1e-15


def scored_rows(df: DataFrame, label: str, score: str) -> DataFrame:
    """Rows with a score; NULL scores are left out of every metric."""
    return df.where(F.col(score).isNotNull())


def confusion_counts(
    df: DataFrame, group_cols: Sequence[str], label: str = "is_accept", score: str = "score", threshold: float = 0.5
) -> DataFrame:
    """tp, fp, fn, tn per group for the hard label ``score > threshold``."""
    h = F.col(score) > F.lit(threshold)
    y = F.col(label) == 1
    return scored_rows(df, label, score).groupBy(*group_cols).agg(
        F.count_if(h & y).cast("bigint").alias("tp"),
        F.count_if(h & ~y).cast("bigint").alias("fp"),
        F.count_if(~h & y).cast("bigint").alias("fn"),
        F.count_if(~h & ~y).cast("bigint").alias("tn"),
    )


def ratio_or_zero(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))


def precision_expr() -> Column:
    return ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fp"))


def recall_expr() -> Column:
    return ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fn"))


def f_beta_expr(beta: float) -> Column:
    """(1+b^2) tp / ((1+b^2) tp + b^2 fn + fp), 0 when the denominator is 0."""
    b2 = float(beta) ** 2
    num = (1.0 + b2) * F.col("tp")
    den = num + b2 * F.col("fn") + F.col("fp")
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def error_sums(df: DataFrame, group_cols: Sequence[str], label: str = "is_accept", score: str = "score") -> DataFrame:
    """Sums from which RMSE, R² and log loss follow, in one pass."""
    y = F.col(label).cast("double")
    p = F.col(score).cast("double")
    q = F.least(F.greatest(p, F.lit(EPS)), F.lit(1.0 - EPS))
    return scored_rows(df, label, score).groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum((y - p) * (y - p)).alias("_sse"),
        F.sum(y).alias("_sy"),
        F.sum(y * y).alias("_syy"),
        F.min(y).alias("_ymin"),
        F.max(y).alias("_ymax"),
        F.sum(-(y * F.log(q) + (1.0 - y) * F.log(1.0 - q))).alias("_ll"),
    )


def rmse_expr() -> Column:
    return F.sqrt(F.col("_sse") / F.col("_n"))


def log_loss_expr() -> Column:
    return F.col("_ll") / F.col("_n")


def r2_expr() -> Column:
    """1 - SSE/SST; with a constant label, 1 for a perfect fit and 0 otherwise."""
    sst = F.col("_syy") - F.col("_sy") * F.col("_sy") / F.col("_n")
    constant = F.col("_ymin") == F.col("_ymax")
    return (
        F.when(constant & (F.col("_sse") == 0), F.lit(1.0))
        .when(constant, F.lit(0.0))
        .otherwise(1.0 - F.col("_sse") / sst)
    )


def score_curve(
    df: DataFrame, group_cols: Sequence[str], label: str = "is_accept", score: str = "score", n_ranges: int = 256
) -> DataFrame:
    """One row per (group, distinct score), highest first, with

    ``pos``/``cnt`` (positives and rows at that score), ``cum_pos``/``cum_cnt`` (at or
    above it) and ``total_pos`` (positives in the group). Tied scores enter together.
    """
    group_cols = list(group_cols)
    rows = scored_rows(df, label, score)
    by_score = rows.groupBy(*group_cols, score).agg(
        F.sum(F.col(label).cast("bigint")).alias("pos"), F.count(F.lit(1)).alias("cnt")
    )
    curve = running_totals(by_score, group_cols, score, ["pos", "cnt"], descending=True, n_ranges=n_ranges)
    totals = by_score.groupBy(*group_cols).agg(F.sum("pos").alias("total_pos"))
    return join_groups(curve, totals, group_cols)


def average_precision(
    df: DataFrame, group_cols: Sequence[str], label: str = "is_accept", score: str = "score", out: str = "average_precision"
) -> DataFrame:
    """Σ (R_t − R_{t−1}) · P_t over distinct scores t, descending; NULL without positives."""
    curve = score_curve(df, group_cols, label, score)
    term = (F.col("pos") / F.col("total_pos")) * (F.col("cum_pos") / F.col("cum_cnt"))
    return curve.groupBy(*group_cols).agg(
        F.when(F.max("total_pos") > 0, F.sum(F.when(F.col("total_pos") > 0, term))).alias(out)
    )


def pr_auc(
    df: DataFrame, group_cols: Sequence[str], label: str = "is_accept", score: str = "score", out: str = "pr_auc"
) -> DataFrame:
    """Trapezoid area under (recall, precision) points over distinct scores, descending,
    with a first point (0, precision at the highest score); NULL without positives."""
    curve = score_curve(df, group_cols, label, score)
    p_here = F.col("cum_pos") / F.col("cum_cnt")
    prev_cnt = F.col("cum_cnt") - F.col("cnt")
    p_prev = F.when(prev_cnt > 0, (F.col("cum_pos") - F.col("pos")) / prev_cnt).otherwise(p_here)
    term = (F.col("pos") / F.col("total_pos")) * (p_here + p_prev) / 2.0
    return curve.groupBy(*group_cols).agg(
        F.when(F.max("total_pos") > 0, F.sum(F.when(F.col("total_pos") > 0, term))).alias(out)
    )


def hard_labels(df: DataFrame, score: str = "score", threshold: float = 0.5, out: str = "score") -> DataFrame:
    """Replace the score by the 0/1 decision ``score > threshold`` (NULL stays NULL)."""
    s = F.col(score)
    return df.withColumn(out, F.when(s.isNotNull(), (s > F.lit(threshold)).cast("double")))
