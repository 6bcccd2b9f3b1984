"""Jobs that fit, tune, gate and publish boosted-tree acceptance models on the invitations.

Tree budgets are kept small by default (tens of trees) so that a job is affordable on
any cluster size; the settings dataclasses scale them up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensio.operators import calibration
from propensio.operators.boosting import BoostSettings
from propensio.operators.ordering import rank_rows
from propensio.plans import training, validation
from propensio.plans.scoring import plan_invitations, rank_requests, score_requests, score_rows
from propensio.session import fresh_path, work_root, write_report
from propensio.settings import TrainingSettings
from propensio.sources import registry
from propensio.sources.requests import parse_request_lines
from propensio.sources.tables import read_table
from propensio.streaming.scoring_stream import read_stream_output, score_stream

CLASSIFIER_TREES = dict(maxIter=20, stepSize=0.3, maxDepth=4, minInstancesPerNode=20, subsamplingRate=0.8)
CLASSIFIER_POSITIVE_WEIGHT = 3.0
#: Settings that are fitted side by side with early stopping.
STOPPING_SETTINGS = (
    BoostSettings(step_size=0.1, max_depth=4, min_rows=20, positive_weight=CLASSIFIER_POSITIVE_WEIGHT),
    BoostSettings(step_size=0.1, max_depth=4, min_rows=50),
    BoostSettings(step_size=0.2, max_depth=3, min_rows=20),
)


def _invites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invites")


def fit_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit boosted trees on the training rows and predict every kept invitation.

    The fitted pipeline (vocabularies, levels, imputation, layout, trees) is saved under
    the work root.
    """
    s = TrainingSettings()
    preds, model, _ = training.fit_and_predict(_invites(spark, tables_dir), s, CLASSIFIER_POSITIVE_WEIGHT, **CLASSIFIER_TREES)
    registry.save_model(model, fresh_path(spark, "models", "classifier"))
    return preds


def fit_rate_regressor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit boosted trees with logistic loss and predict the acceptance rate of every kept
    invitation; unweighted, so the predicted probability estimates the rate itself."""
    s = TrainingSettings()
    preds, model, _ = training.fit_and_predict(_invites(spark, tables_dir), s, 1.0, **CLASSIFIER_TREES)
    registry.save_model(model, fresh_path(spark, "models", "regressor"))
    return preds.withColumnRenamed("probability", "prediction")


def early_stopping_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout PR-AUC per boosting round of a 150-round model, with the patience-100 stop."""
    s = TrainingSettings()
    return training.early_stopping_curve(
        _invites(spark, tables_dir), s, max_rounds=150, patience=100, stepSize=0.1, maxDepth=3, minInstancesPerNode=20
    )


def train_with_validation_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does the acceptance classifier hold on invitations that neither training nor tuning has seen?

    Fits end after 100 rounds without a better validation score; the best one on the validation rows scores
    every invitation. All fits and the test figures are written as reports, the model is saved.
    """
    run = validation.train_validated(_invites(spark, tables_dir), TrainingSettings(), STOPPING_SETTINGS, patience=100)
    write_report(run.fits, "validated_fits")
    write_report(run.test_report, "test_figures")
    registry.save_model(run.model, fresh_path(spark, "models", "validated"))
    return run.predictions


def backtest_retraining(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well would retraining every quarter have predicted the next quarter's answers?"""
    s = TrainingSettings()
    return validation.backtest_by_quarter(_invites(spark, tables_dir), s, CLASSIFIER_POSITIVE_WEIGHT, **CLASSIFIER_TREES)


def rank_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which features does the acceptance classifier depend on, and how much?"""
    s = TrainingSettings()
    rows = training.split_rows(_invites(spark, tables_dir), s)
    enc = training.encode(rows, s)
    try:
        trees = training.fit_trees(enc, s, CLASSIFIER_POSITIVE_WEIGHT, **CLASSIFIER_TREES)
    finally:
        enc.train.unpersist()
        enc.test.unpersist()
    features = [*s.numeric_features, *[f for f, _ in s.bucket_features], *s.flag_columns]
    return validation.feature_importance(training.full_model(enc, trees), rows.where(F.col("split") == "test"), features, s)


def tune_hyperparameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded random search, one study per objective over shared fits: every trial's
    score on average precision, log loss and RMSE."""
    s = TrainingSettings()
    enc = training.encode(training.split_rows(_invites(spark, tables_dir), s), s)
    try:
        study = training.tune(spark, enc, s, ["AveragePrecisionScore", "LogLoss", "RMSE"], run_id=1, n_trials=4)
        path = fresh_path(spark, "trials")
        study.trials.write.parquet(path)
        return spark.read.parquet(path)
    finally:
        enc.train.unpersist()
        enc.test.unpersist()


def tune_with_rung_pruning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget rungs of 3, 9 and 27 trees: prune settings worse than the rung median."""
    s = TrainingSettings()
    enc = training.encode(training.split_rows(_invites(spark, tables_dir), s), s)
    try:
        study = training.tune_with_pruning(spark, enc, s, "AveragePrecisionScore", run_id=1, n_trials=6, budgets=(3, 9, 27))
        path = fresh_path(spark, "trials")
        study.trials.write.parquet(path)
        return spark.read.parquet(path)
    finally:
        enc.train.unpersist()
        enc.test.unpersist()


def _train_and_publish(spark: SparkSession, tables_dir: str, kind: str, objectives: list[str]) -> DataFrame:
    root = work_root(spark)
    run = training.train_and_publish(
        spark,
        _invites(spark, tables_dir),
        kind=kind,
        objectives=objectives,
        out_dir=fresh_path(spark, "runs", kind),
        models_root=f"{root}/models",
        manifest_path=f"{root}/manifest",
        published_at=dt.datetime.now(dt.timezone.utc),
    )
    return run.published


def train_classifier_and_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune classifiers on average precision, gate on holdout precision, publish survivors."""
    return _train_and_publish(spark, tables_dir, "classifier", ["AveragePrecisionScore"])


def _serving_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the classifier that the manifest names is stored; if no model is there yet, one is fitted and saved first."""
    manifest = read_table(spark, tables_dir, "model_manifest")
    path = registry.model_path(registry.serving_model_uri(manifest, "classifier"), work_root(spark))
    if not registry.is_stored(spark, path):
        invites = _invites(spark, tables_dir)
        _, model, _ = training.fit_and_predict(invites, TrainingSettings(), CLASSIFIER_POSITIVE_WEIGHT, **CLASSIFIER_TREES)
        registry.save_model(model, path)
    return path


def predict_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The served classifier's acceptance probability for every creator feature row, repeats included."""
    model = registry.load_model(_serving_path(spark, tables_dir))
    return score_rows(model, read_table(spark, tables_dir, "creator_features"), ["channel_id", "updated_at"])


def rank_requested_creators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which requested creators are most likely to accept, and in which tier?

    Scores every creator named in a valid upload with the served model and returns each upload's
    requests, most likely first: ``(upload_id, line_no, channel_id, probability, segment)``.
    """
    model = registry.load_model(_serving_path(spark, tables_dir))
    parsed = parse_request_lines(read_table(spark, tables_dir, "request_lines"))
    return rank_requests(parsed, read_table(spark, tables_dir, "creator_features"), model)


def plan_next_invitations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whom should the programme invite next, and is a weekday or the weekend better for each?

    Ranks every creator who has not accepted yet by the served model's probability on the better kind of day.
    """
    model = registry.load_model(_serving_path(spark, tables_dir))
    accepted = _invites(spark, tables_dir).where(F.col("is_accept") == 1)
    return plan_invitations(read_table(spark, tables_dir, "creator_features"), accepted, model)


def calibrated_request_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each upload's requested creators, ranked and tiered by calibrated acceptance probability.

    The calibration is isotonic, fitted on the served model's scores of its test rows and stored
    under the model's name. The ranked rows are also written as CSV files, one folder per upload.
    """
    path = _serving_path(spark, tables_dir)
    model, s = registry.load_model(path), TrainingSettings()
    test = training.split_rows(_invites(spark, tables_dir), s).where(F.col("split") == "test")
    one = F.lit(1).alias("model")
    holdout = score_rows(model, test, [s.label]).select(one, s.label, "probability")
    blocks_path = fresh_path(spark, "calibrations", path.rsplit("/", 1)[-1])
    calibration.fit_isotonic(holdout, ["model"], "probability", s.label).write.parquet(blocks_path)
    blocks = spark.read.parquet(blocks_path)

    def calibrate(scored: DataFrame) -> DataFrame:
        return calibration.apply_isotonic(scored.select("*", one), blocks, ["model"], "probability").drop("model")

    parsed = parse_request_lines(read_table(spark, tables_dir, "request_lines"))
    features = read_table(spark, tables_dir, "creator_features")
    scored = score_requests(parsed, features, model, keep=["upload_id", "line_no"], calibrate=calibrate)
    ranked = rank_rows(scored, ["upload_id"], [F.col("calibrated").desc(), F.col("line_no").asc()]).select(
        "upload_id", "line_no", "channel_id", "probability", "calibrated", "segment", "rank"
    )
    files = ranked.repartitionByRange("upload_id", "rank").sortWithinPartitions("upload_id", "rank")
    files.write.partitionBy("upload_id").option("header", True).csv(fresh_path(spark, "exports", "requests"))
    return ranked


def train_rate_regressor_and_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune rate regressors on three objectives, gate on R² and lowest log loss, publish."""
    return _train_and_publish(spark, tables_dir, "regressor", ["AveragePrecisionScore", "LogLoss", "RMSE"])


def score_request_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score request uploads as a stream: the request-lines file in ``tables_dir`` is read
    by a file stream source, each micro-batch is parsed, joined with the creators' current
    features, scored and tiered, and written once per batch id.

    Returns the written rows ``(upload_id, channel_id, probability, segment)``.
    The stream runs until the files present have been processed (``availableNow``).
    """
    model = registry.load_model(_serving_path(spark, tables_dir))
    out = fresh_path(spark, "streams", "scores")
    query = score_stream(
        spark,
        f"{tables_dir}/request_lines.parque[t]",  # a pattern fits a single file as well as a folder of part files
        read_table(spark, tables_dir, "creator_features"),
        model,
        f"{out}/scores",
        f"{out}/checkpoint",
        available_now=True,
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_stream_output(spark, f"{out}/scores")
