"""Jobs evaluating, ranking, tiering, calibrating and exporting model holdout scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensio.functions import metrics as M
from propensio.functions.columns import segment
from propensio.operators import calibration
from propensio.operators.ordering import rank_rows
from propensio.session import fresh_path
from propensio.sources.sinks import export_csv, read_csv
from propensio.sources.tables import read_table

MODEL = ["run_id", "model_name"]

# ------------------------------------------------------------------ curve metrics

_CURVE_CTE = """
s AS (
  SELECT run_id, model_name, {score} AS score, CAST(SUM(is_accept) AS BIGINT) AS pos, COUNT(*) AS cnt
  FROM holdout_scores WHERE score IS NOT NULL GROUP BY 1, 2, 3
),
c AS (
  SELECT *,
         SUM(pos) OVER w AS cum_pos, SUM(cnt) OVER w AS cum_cnt,
         SUM(pos) OVER (PARTITION BY run_id, model_name) AS total_pos
  FROM s
  WINDOW w AS (PARTITION BY run_id, model_name ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

AVERAGE_PRECISION_BY_MODEL_SQL = (
    "WITH " + _CURVE_CTE.format(score="score") + """
SELECT run_id, model_name,
       CASE WHEN MAX(total_pos) > 0 THEN SUM(pos / total_pos * (cum_pos / cum_cnt)) END AS average_precision
FROM c GROUP BY 1, 2"""
)


def average_precision_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average precision of each model's holdout scores, without interpolation."""
    return M.average_precision(read_table(spark, tables_dir, "holdout_scores"), MODEL)


AVERAGE_PRECISION_HARD_LABELS_BY_MODEL_SQL = (
    "WITH " + _CURVE_CTE.format(score="CAST(score > 0.5 AS DOUBLE)") + """
SELECT run_id, model_name,
       CASE WHEN MAX(total_pos) > 0 THEN SUM(pos / total_pos * (cum_pos / cum_cnt)) END AS average_precision
FROM c GROUP BY 1, 2"""
)


def average_precision_hard_labels_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average precision of the hard decisions ``score > 0.5``, as classifier tuning uses it."""
    hard = M.hard_labels(read_table(spark, tables_dir, "holdout_scores"), "score", 0.5)
    return M.average_precision(hard, MODEL)


PR_AUC_BY_MODEL_SQL = (
    "WITH " + _CURVE_CTE.format(score="score") + """
SELECT run_id, model_name,
       CASE WHEN MAX(total_pos) > 0 THEN SUM(
         pos / total_pos * ((cum_pos / cum_cnt)
           + CASE WHEN cum_cnt - cnt > 0 THEN (cum_pos - pos) / (cum_cnt - cnt) ELSE cum_pos / cum_cnt END) / 2.0)
       END AS pr_auc
FROM c GROUP BY 1, 2"""
)


def pr_auc_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trapezoid area under each model's precision-recall curve."""
    return M.pr_auc(read_table(spark, tables_dir, "holdout_scores"), MODEL)


# ---------------------------------------------------------------- counting metrics

_COUNTS_CTE = """
k AS (
  SELECT run_id, model_name,
         CAST(COUNT(*) FILTER (WHERE score > 0.5 AND is_accept = 1) AS BIGINT) AS tp,
         CAST(COUNT(*) FILTER (WHERE score > 0.5 AND is_accept <> 1) AS BIGINT) AS fp,
         CAST(COUNT(*) FILTER (WHERE NOT score > 0.5 AND is_accept = 1) AS BIGINT) AS fn,
         CAST(COUNT(*) FILTER (WHERE NOT score > 0.5 AND is_accept <> 1) AS BIGINT) AS tn
  FROM holdout_scores WHERE score IS NOT NULL GROUP BY 1, 2
)"""

PRECISION_RECALL_BY_MODEL_SQL = (
    "WITH " + _COUNTS_CTE + """
SELECT run_id, model_name, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall
FROM k"""
)


def precision_recall_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts, precision and recall at threshold 0.5."""
    c = M.confusion_counts(read_table(spark, tables_dir, "holdout_scores"), MODEL)
    return c.select(*MODEL, "tp", "fp", "fn", "tn", M.precision_expr().alias("precision"), M.recall_expr().alias("recall"))


def _fb(b: float) -> str:
    b2 = b * b
    return f"CASE WHEN (1 + {b2}) * tp + {b2} * fn + fp > 0 THEN (1 + {b2}) * tp / ((1 + {b2}) * tp + {b2} * fn + fp) ELSE 0.0 END"


F_BETA_BY_MODEL_SQL = (
    "WITH " + _COUNTS_CTE + f"\nSELECT run_id, model_name, {_fb(1.0)} AS f1, {_fb(2.0)} AS f2, {_fb(0.5)} AS f0_5 FROM k"
)


def f_beta_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """F1, F2 and F0.5 at threshold 0.5."""
    c = M.confusion_counts(read_table(spark, tables_dir, "holdout_scores"), MODEL)
    return c.select(*MODEL, M.f_beta_expr(1.0).alias("f1"), M.f_beta_expr(2.0).alias("f2"), M.f_beta_expr(0.5).alias("f0_5"))


# ------------------------------------------------------------------ error metrics

LOG_LOSS_BY_MODEL_SQL = """
SELECT run_id, model_name,
       AVG(-(is_accept * ln(least(greatest(score, 1e-15), 1 - 1e-15))
             + (1 - is_accept) * ln(1 - least(greatest(score, 1e-15), 1 - 1e-15)))) AS log_loss
FROM holdout_scores WHERE score IS NOT NULL GROUP BY 1, 2
"""


def _errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.error_sums(read_table(spark, tables_dir, "holdout_scores"), MODEL)


def log_loss_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean logistic loss of each model's holdout probabilities (clipped at 1e-15)."""
    return _errors(spark, tables_dir).select(*MODEL, M.log_loss_expr().alias("log_loss"))


RMSE_BY_MODEL_SQL = """
SELECT run_id, model_name, sqrt(AVG((is_accept - score) * (is_accept - score))) AS rmse
FROM holdout_scores WHERE score IS NOT NULL GROUP BY 1, 2
"""


def rmse_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root mean squared error of each model's holdout probabilities."""
    return _errors(spark, tables_dir).select(*MODEL, M.rmse_expr().alias("rmse"))


R2_BY_MODEL_SQL = """
WITH e AS (
  SELECT run_id, model_name, SUM((is_accept - score) * (is_accept - score)) AS sse,
         SUM((is_accept - m) * (is_accept - m)) AS sst, MIN(is_accept) AS ymin, MAX(is_accept) AS ymax
  FROM (SELECT *, AVG(is_accept) OVER (PARTITION BY run_id, model_name) AS m
        FROM holdout_scores WHERE score IS NOT NULL)
  GROUP BY 1, 2
)
SELECT run_id, model_name,
       CASE WHEN ymin = ymax AND sse = 0 THEN 1.0 WHEN ymin = ymax THEN 0.0 ELSE 1 - sse / sst END AS r2
FROM e
"""


def r2_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficient of determination of each model's holdout probabilities."""
    return _errors(spark, tables_dir).select(*MODEL, M.r2_expr().alias("r2"))


EVALUATE_MODELS_SQL = f"""
WITH {_COUNTS_CTE.strip()},
e AS (
  SELECT run_id, model_name, sqrt(AVG((is_accept - score) * (is_accept - score))) AS rmse,
         AVG(-(is_accept * ln(least(greatest(score, 1e-15), 1 - 1e-15))
               + (1 - is_accept) * ln(1 - least(greatest(score, 1e-15), 1 - 1e-15)))) AS log_loss
  FROM holdout_scores WHERE score IS NOT NULL GROUP BY 1, 2
),
r AS ({R2_BY_MODEL_SQL.strip()})
SELECT c.run_id, c.model_name, c.kind,
       CASE WHEN c.kind = 'regressor' THEN e.rmse END AS rmse,
       CASE WHEN c.kind = 'regressor' THEN r.r2 END AS r2,
       CASE WHEN c.kind = 'regressor' THEN e.log_loss END AS log_loss,
       CASE WHEN c.kind = 'classifier' THEN (CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END) END AS precision,
       CASE WHEN c.kind = 'classifier' THEN (CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END) END AS recall,
       CASE WHEN c.kind = 'classifier' THEN {_fb(2.0)} END AS f_beta
FROM model_candidates c
JOIN k USING (run_id, model_name) JOIN e USING (run_id, model_name) JOIN r USING (run_id, model_name)
"""


def evaluate_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each candidate's holdout metrics for its kind, from one pass over the scores."""
    scores = read_table(spark, tables_dir, "holdout_scores")
    cands = read_table(spark, tables_dir, "model_candidates").select(*MODEL, "kind")
    counts = M.confusion_counts(scores, MODEL)
    errors = M.error_sums(scores, MODEL)
    t = counts.join(errors, MODEL).join(cands, MODEL, "inner")
    reg = F.col("kind") == "regressor"
    cls = F.col("kind") == "classifier"
    return t.select(
        *MODEL,
        "kind",
        F.when(reg, M.rmse_expr()).alias("rmse"),
        F.when(reg, M.r2_expr()).alias("r2"),
        F.when(reg, M.log_loss_expr()).alias("log_loss"),
        F.when(cls, M.precision_expr()).alias("precision"),
        F.when(cls, M.recall_expr()).alias("recall"),
        F.when(cls, M.f_beta_expr(2.0)).alias("f_beta"),
    )


# --------------------------------------------------------------- ranks and tiers

RANK_PREDICTIONS_SQL = """
SELECT run_id, model_name, application_id, score,
       CAST(ROW_NUMBER() OVER (PARTITION BY run_id, model_name
                               ORDER BY score DESC NULLS LAST, application_id) AS INTEGER) AS rank
FROM holdout_scores
"""


def rank_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's holdout scores ranked from most to least likely to accept."""
    scores = read_table(spark, tables_dir, "holdout_scores").select(*MODEL, "application_id", "score")
    return rank_rows(scores, MODEL, [F.col("score").desc_nulls_last(), F.col("application_id").asc()], "rank")


SEGMENT_TIERS_SQL = """
SELECT run_id, model_name, application_id, score,
       CASE WHEN score IS NULL OR isnan(score) THEN NULL
            WHEN score >= 0 AND score <= 0.25 THEN 'Tier_4'
            WHEN score >= 0.25 AND score <= 0.5 THEN 'Tier_3'
            WHEN score >= 0.5 AND score <= 0.75 THEN 'Tier_2'
            WHEN score >= 0.75 AND score <= 1 THEN 'Tier_1' END AS segment
FROM holdout_scores
"""


def segment_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each holdout score's acceptance tier by fixed inclusive ranges."""
    scores = read_table(spark, tables_dir, "holdout_scores")
    return scores.select(*MODEL, "application_id", "score", segment(F.col("score")).alias("segment"))


TIER_OUTCOMES_BY_MODEL_SQL = f"""
WITH answers AS (SELECT DISTINCT application_id, is_accept AS answer FROM invites),
tiers AS ({SEGMENT_TIERS_SQL}),
kept AS (SELECT * FROM tiers JOIN answers USING (application_id) WHERE segment IS NOT NULL),
models AS (SELECT run_id, model_name, AVG(answer) AS share FROM kept GROUP BY ALL)
SELECT run_id, model_name, segment, COUNT(*) AS n, CAST(SUM(answer) AS BIGINT) AS n_accepted, ROUND(AVG(score), 12) AS mean_score,
       AVG(answer) AS accepted_share, AVG(answer) / NULLIF(ANY_VALUE(share), 0) AS lift
FROM kept JOIN models USING (run_id, model_name) GROUP BY run_id, model_name, segment
"""


def tier_outcomes_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do the tiers hold? For each model and tier: predicted probability, share accepted by now, and lift.

    Answers come from the invitations as they stand, not from the labels stored with the scores.
    """
    answers = read_table(spark, tables_dir, "invites").groupBy("application_id").agg(F.first("is_accept").alias("answer"))
    scores = read_table(spark, tables_dir, "holdout_scores").withColumn("segment", segment(F.col("score")))
    kept = scores.where(F.col("segment").isNotNull()).join(answers, "application_id")
    # Sums of floating-point terms depend on their order in the last digits.
    mean = F.round(F.avg("score"), 12).alias("mean_score")
    sums = [F.count("*").alias("n"), F.sum("answer").alias("n_accepted"), mean]
    tiers = kept.groupBy(*MODEL, "segment").agg(*sums)  # four rows for each model
    whole = Window.partitionBy(*MODEL)
    share = F.col("n_accepted") / F.col("n")
    lift = F.try_divide(share, F.sum("n_accepted").over(whole) / F.sum("n").over(whole))
    return tiers.select(*MODEL, "segment", "n", "n_accepted", "mean_score", share.alias("accepted_share"), lift.alias("lift"))


# ------------------------------------------------------------------- calibration


def calibrate_isotonic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Isotonic calibration of each model's scores, fitted on its holdout labels."""
    scores = read_table(spark, tables_dir, "holdout_scores")
    blocks = calibration.fit_isotonic(scores, MODEL)
    out = calibration.apply_isotonic(scores, blocks, MODEL)
    return out.select(*MODEL, "application_id", "score", "calibrated")


def calibrate_platt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sigmoid (Platt) calibration of each model's scores, fitted on its holdout labels."""
    scores = read_table(spark, tables_dir, "holdout_scores")
    coef = calibration.fit_platt(scores, MODEL)
    out = calibration.apply_platt(scores, coef, MODEL)
    return out.select(*MODEL, "application_id", "score", "calibrated")


# ---------------------------------------------------------------------- export

PREDICTIONS_CSV_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("application_id", T.LongType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("segment", T.StringType()),
        T.StructField("rank", T.IntegerType()),
    ]
)


def export_predictions_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every model's ranked, tiered holdout predictions as CSV and read them back."""
    scores = read_table(spark, tables_dir, "holdout_scores")
    ranked = rank_rows(
        scores.select(*MODEL, "application_id", F.col("score").alias("probability")),
        MODEL,
        [F.col("probability").desc_nulls_last(), F.col("application_id").asc()],
    )
    out = ranked.select(
        *MODEL, "application_id", "probability", segment(F.col("probability")).alias("segment"), "rank"
    ).orderBy(*MODEL, "rank")
    path = export_csv(out, fresh_path(spark, "exports", "predictions"))
    return read_csv(spark, path, PREDICTIONS_CSV_SCHEMA)
