"""Training: prepare rows, fit the encoding and boosted trees, tune, gate and publish.

Order of work (the key stays on every row so the split can use it):
outlier filter → stratified split → fit vocabularies, category levels and imputation on
the training rows only → assemble one vector column → boosted trees (MLlib) → holdout
metrics → gates → publish. The fitted encoding and trees form one ``PipelineModel``, so
scoring applies exactly the training-time vocabularies and layout.

Trials share one cached, assembled training set; ``fitMultiple`` fits several settings
concurrently (each fit is itself distributed), and all trials are scored in one grouped
aggregate over their holdout predictions.
"""

from __future__ import annotations

import datetime as dt
import math
import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensio.functions import metrics as M
from propensio.functions.columns import col, normalize_nan
from propensio.operators.cleaning import drop_columns_strict, filter_outliers, flags_as_categories
from propensio.operators.encoding import FlagLabels, LevelVector, OneHotLevels, OneHotLevelsModel, assembler, numeric_stages
from propensio.operators.gating import gate_classifiers, gate_regressors, require_survivors
from propensio.operators.round_curves import pr_auc_by_round
from propensio.operators.row_bits import Boosted, boost
from propensio.operators.sampling import stratified_split
from propensio.operators.trials import best_trials, prune_trials
from propensio.operators.vocabulary import BucketTopK, apply_buckets, collect_vocabularies, fit_vocabularies
from propensio.session import ensure_checkpoint_dir, stored
from propensio.settings import OBJECTIVE_BETA, OBJECTIVE_DIRECTIONS, SearchSpace, TrainingSettings
from propensio.sources import registry

PARAMS_TYPE = T.StructType(
    [
        T.StructField("n_estimators", T.IntegerType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("min_child_weight", T.DoubleType()),
        T.StructField("scale_pos_weight", T.IntegerType()),
        T.StructField("subsample", T.DoubleType()),
        T.StructField("colsample_bytree", T.DoubleType()),
        T.StructField("alpha", T.DoubleType()),
        T.StructField("lambda", T.DoubleType()),
        T.StructField("gamma", T.DoubleType()),
    ]
)

TRIALS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("objective", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("trial", T.IntegerType()),
        T.StructField("rung", T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("params", PARAMS_TYPE),
        T.StructField("score", T.DoubleType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)

WEIGHT = "_weight"
#: Rows of a partition that trees are fitted on, as long as there are not too many partitions.
ROWS_PER_PARTITION = 50_000
#: Most partitions that trees are fitted on. Every partition reports to Spark's driver for each level of each tree.
MOST_PARTITIONS = 200
FEATURES = "features"


class UnknownObjectiveError(ValueError):
    pass


# ---------------------------------------------------------------------------- rows


def cleaned_rows(df: DataFrame, s: TrainingSettings) -> DataFrame:
    """Training rows: NaN made NULL, then the outlier rules in turn."""
    return filter_outliers(normalize_nan(df), s.outlier_rules)


def prepare_training_data(df: DataFrame, s: TrainingSettings = TrainingSettings()) -> DataFrame:
    """Outliers removed, bucket columns added with vocabularies counted after the removal,
    key and raw / non-feature columns dropped, flags as category text."""
    rows = cleaned_rows(df, s)
    vocab = collect_vocabularies(fit_vocabularies(rows, s.bucket_features))
    vocab = {f: vocab.get(f, []) for f, _ in s.bucket_features}
    bucketed = apply_buckets(rows, vocab)
    raw = [f for f, _ in s.bucket_features]
    dropped = drop_columns_strict(bucketed, [s.key, *raw, *[c for c in s.drop_columns if c in bucketed.columns]])
    return flags_as_categories(dropped, s.flag_columns)


def split_rows(df: DataFrame, s: TrainingSettings) -> DataFrame:
    """Cleaned rows with a ``split`` column, stratified on the label.

    They are written once: every task of a fit would otherwise carry the whole plan of the split, and report on it.
    """
    return stored(stratified_split(cleaned_rows(df, s), s.label, s.key, test_share=s.test_share, seed=s.seed), "splits")


# ---------------------------------------------------------------- encoding pipeline


def encoding_stages(s: TrainingSettings) -> list:
    feats = [f for f, _ in s.bucket_features]
    ks = [k for _, k in s.bucket_features]
    buckets = BucketTopK(features=feats, topK=ks)
    flags = FlagLabels(inputCols=list(s.flag_columns))
    levels = OneHotLevels(inputCols=[f + "_bucket" for f in feats] + list(s.flag_columns))
    numeric, _ = numeric_stages(s.numeric_features)
    return [buckets, flags, levels, *numeric]


def fit_encoding(train: DataFrame, s: TrainingSettings) -> tuple[PipelineModel, list[str]]:
    """Fit vocabularies, levels and imputation on training rows; returns the fitted stages
    and the ordered feature layout of the assembled vector."""
    prep = Pipeline(stages=encoding_stages(s)).fit(train)
    levels = next(st for st in prep.stages if isinstance(st, OneHotLevelsModel))
    _, numeric_out = numeric_stages(s.numeric_features)
    layout = numeric_out + levels.dummy_columns()
    return prep, layout


def vector_stages(prep: PipelineModel, s: TrainingSettings) -> list:
    """The fitted stages of ``prep``, then the feature vector in the order of its layout, without a column for each level."""
    levels = next(st for st in prep.stages if isinstance(st, OneHotLevelsModel))
    _, numeric_out = numeric_stages(s.numeric_features)
    vector = LevelVector(levelsJson=levels.getOrDefault("levelsJson"), outputCol="_levels")
    return [*[st for st in prep.stages if st is not levels], vector, assembler([*numeric_out, "_levels"], FEATURES)]


def with_weight(df: DataFrame, label: str, positive_weight: float) -> DataFrame:
    return df.withColumn(WEIGHT, F.when(col(label) == 1, F.lit(float(positive_weight))).otherwise(F.lit(1.0)))


@dataclass
class Encoded:
    """Training and holdout rows after the fitted encoding, ready for the learner."""

    encoding: PipelineModel
    layout: list[str]
    train: DataFrame
    test: DataFrame
    keep: list[str] = field(default_factory=list)


def encode(split: DataFrame, s: TrainingSettings, keep: Sequence[str] = ()) -> Encoded:
    """Fit the encoding on the training rows and assemble both sides; the assembled
    training rows are persisted for the fits that follow.

    ``test`` holds every row outside the training split. Rows are first put into partitions by their
    key, as MLlib samples by partition: the same rows then give the same model, however
    their files were cut.
    """
    keep = list(dict.fromkeys([s.key, s.label, "split", *keep]))
    # Boosting cuts its lineage every few rounds in the shared checkpoint folder, so a lost
    # executor late in a long fit does not recompute every earlier round.
    ensure_checkpoint_dir(split.sparkSession)
    # The split is read by every encoding fit and by both assemblies: compute it once.
    parts = min(-(-split.count() // ROWS_PER_PARTITION) or 1, MOST_PARTITIONS)
    split = split.repartition(parts, col(s.key)).sortWithinPartitions(col(s.key)).persist()
    try:
        train_raw = split.where(F.col("split") == "train")
        test_raw = split.where(F.col("split") != "train")
        prep, layout = fit_encoding(train_raw, s)
        encoding = PipelineModel(stages=vector_stages(prep, s))

        def assemble(df: DataFrame) -> DataFrame:
            return encoding.transform(df).select(*[col(c) for c in keep], FEATURES)

        train = assemble(train_raw).persist()
        test = assemble(test_raw).persist()
        train.count()
        test.count()
    finally:
        split.unpersist()
    return Encoded(encoding, layout, train, test, keep)


# ------------------------------------------------------------------ boosted trees


def gbt(s: TrainingSettings, **params) -> GBTClassifier:
    """Boosted trees with logistic loss; ``params`` are MLlib parameter names."""
    est = GBTClassifier(
        featuresCol=FEATURES,
        labelCol=s.label,
        weightCol=WEIGHT,
        lossType="logistic",
        seed=s.seed,
        maxBins=32,
        cacheNodeIds=False,
        checkpointInterval=10,
    )
    return est.setParams(**params) if params else est


DEFAULT_TREES = dict(maxIter=20, stepSize=0.2, maxDepth=4, minInstancesPerNode=20, subsamplingRate=0.8, featureSubsetStrategy="all")


def probability(model_or_df, df: DataFrame | None = None, out: str = "probability") -> DataFrame:
    """Positive-class probability of a fitted classifier (or of already-scored rows)."""
    scored = model_or_df.transform(df) if df is not None else model_or_df
    return scored.withColumn(out, vector_to_array(F.col("probability")).getItem(1))


def boost_rows(enc: Encoded, s: TrainingSettings, positive_weight: float = 1.0, **params) -> Boosted:
    """Shallow trees that look at all features, without MLlib's cost for each row; ``params`` are MLlib parameter names."""
    p = {**DEFAULT_TREES, **params}
    if p.pop("featureSubsetStrategy") != "all":
        raise ValueError("trees on some of the features are fitted by MLlib: use fit_trees")
    return boost(
        enc.train.select(FEATURES, col(s.label).cast("double").alias("label")),
        rounds=p.pop("maxIter"),
        step_size=p.pop("stepSize"),
        max_depth=p.pop("maxDepth"),
        min_rows=p.pop("minInstancesPerNode"),
        row_share=p.pop("subsamplingRate"),
        positive_weight=positive_weight,
        seed=s.seed,
        **p,
    )


def fit_trees(enc: Encoded, s: TrainingSettings, positive_weight: float = 1.0, **params):
    est = gbt(s, **{**DEFAULT_TREES, **params})
    return est.fit(with_weight(enc.train, s.label, positive_weight))


def full_model(enc: Encoded, trees) -> PipelineModel:
    """The saved model: fitted encoding, vector assembly and trees in one pipeline."""
    return PipelineModel(stages=[*enc.encoding.stages, trees])


def fit_and_predict(df: DataFrame, s: TrainingSettings, positive_weight: float = 1.0, **params):
    """Fit on the training rows of ``df`` and predict every kept row.

    Returns ``(predictions, model)`` where predictions hold key, label, split and
    ``probability``.
    """
    enc = encode(split_rows(df, s), s)
    trees = fit_trees(enc, s, positive_weight, **params)
    both = enc.train.unionByName(enc.test)
    preds = probability(trees, both).select(s.key, s.label, "split", "probability")
    return preds, full_model(enc, trees), enc


# -------------------------------------------------------------- early stopping curve


def early_stopping_curve(
    df: DataFrame, s: TrainingSettings, max_rounds: int = 150, patience: int = 100, **params
) -> DataFrame:
    """Holdout PR-AUC after each boosting round, and where patience stops training.

    One model is boosted for ``max_rounds``; each tree's output on the holdout rows is
    added up round by round (margins), turned into probabilities and scored as PR-AUC
    for each round. ``stop_round`` is the first round
    that follows ``patience`` rounds without a better PR-AUC, or NULL if patience never ran out.
    """
    enc = encode(split_rows(df, s), s)
    try:
        fitted = boost_rows(enc, s, 1.0, **{**params, "maxIter": max_rounds})
        curve = pr_auc_by_round(enc.test.select(FEATURES, col(s.label).alias("label")), fitted, s.seed)
    finally:
        enc.train.unpersist()
        enc.test.unpersist()
    ordered = curve.orderBy("round")
    upto = Window.orderBy("round").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    best = F.max(F.struct(F.col("pr_auc"), (-F.col("round")).alias("_neg"))).over(upto)
    # One row per round: at most max_rounds rows, so a single ordered window is fine.
    out = ordered.withColumn("_b", best).select(
        "round",
        "pr_auc",
        F.col("_b.pr_auc").alias("best_pr_auc"),
        (-F.col("_b._neg")).alias("best_round"),
    )
    # At most max_rounds rows, read twice below: keep them rather than re-score the trees.
    out = out.withColumn("rounds_since_best", F.col("round") - F.col("best_round")).persist()
    stop = out.where(F.col("rounds_since_best") >= patience).agg(F.min("round")).first()[0]
    return out.select(
        "round",
        "pr_auc",
        "best_pr_auc",
        "best_round",
        "rounds_since_best",
        F.lit(stop).cast("int").alias("stop_round"),
    )


# ------------------------------------------------------------------------- search


def baseline_trial(space: SearchSpace) -> dict:
    """The first trial of every study: the learner's usual defaults, clipped to the ranges.

    Starting from an unweighted, moderate setting gives each study one calibrated point,
    so probability-valued objectives (log loss, RMSE) always have a sensible candidate.
    """

    def clip(v, lo_hi):
        return min(max(v, lo_hi[0]), lo_hi[1])

    return dict(
        n_estimators=int(space.n_estimators[0]),
        learning_rate=float(clip(0.3, space.learning_rate)),
        max_depth=int(clip(6, space.max_depth)),
        min_child_weight=float(clip(1.0, space.min_child_weight)),
        scale_pos_weight=int(clip(1, space.scale_pos_weight)),
        subsample=float(clip(1.0, space.subsample)),
        colsample_bytree=float(clip(1.0, space.colsample_bytree)),
        alpha=None,
        **{"lambda": None},
        gamma=float(clip(0.0, space.gamma)),
    )


def draw_trials(space: SearchSpace, n: int, seed: int) -> list[dict]:
    """The baseline trial, then seeded random draws over the search ranges (log-uniform
    learning rate).

    ``alpha`` and ``lambda`` (leaf penalties) have no MLlib counterpart and are not drawn.
    """
    rng = np.random.default_rng(seed)
    out = [baseline_trial(space)] if n > 0 else []
    for _ in range(n - len(out)):
        lr_lo, lr_hi = space.learning_rate
        out.append(
            dict(
                n_estimators=int(rng.integers(space.n_estimators[0], space.n_estimators[1] + 1)),
                learning_rate=float(math.exp(rng.uniform(math.log(lr_lo), math.log(lr_hi)))),
                max_depth=int(rng.integers(space.max_depth[0], space.max_depth[1] + 1)),
                min_child_weight=float(rng.integers(space.min_child_weight[0], space.min_child_weight[1] + 1)),
                scale_pos_weight=int(rng.integers(space.scale_pos_weight[0], space.scale_pos_weight[1] + 1)),
                subsample=float(rng.uniform(*space.subsample)),
                colsample_bytree=float(rng.uniform(*space.colsample_bytree)),
                alpha=None,
                **{"lambda": None},
                gamma=float(rng.uniform(*space.gamma)),
            )
        )
    return out


def mllib_params(p: dict, budget: int | None = None) -> dict:
    """Drawn settings as ``GBTClassifier`` parameters; ``budget`` replaces the number of trees."""
    return dict(
        maxIter=p["n_estimators"] if budget is None else int(budget),
        stepSize=p["learning_rate"],
        maxDepth=p["max_depth"],
        minInstancesPerNode=int(p["min_child_weight"]),
        subsamplingRate=p["subsample"],
        featureSubsetStrategy=str(p["colsample_bytree"]),
        minInfoGain=p["gamma"],
    )


def objective_scores(preds: DataFrame, group_cols: Sequence[str], label: str, threshold: float, hard_ap: bool = False) -> DataFrame:
    """Every objective's holdout score per group of predictions, in one pass per metric."""
    group_cols = list(group_cols)
    counts = M.confusion_counts(preds, group_cols, label, "probability", threshold)
    counts = counts.select(*group_cols, *[M.f_beta_expr(b).alias(name) for name, b in OBJECTIVE_BETA.items()])
    errors = M.error_sums(preds, group_cols, label, "probability").select(
        *group_cols, M.log_loss_expr().alias("LogLoss"), M.rmse_expr().alias("RMSE")
    )
    ap_input = M.hard_labels(preds, "probability", threshold, "probability") if hard_ap else preds
    ap = M.average_precision(ap_input, group_cols, label, "probability", "AveragePrecisionScore")
    return counts.join(errors, group_cols).join(ap, group_cols)


@dataclass
class Study:
    trials: DataFrame
    models: dict


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _trial_rows(run_id, objectives, trial_ids, params, rung, states, scores, started, finished):
    rows = []
    for obj in objectives:
        for t in trial_ids:
            rows.append(
                (
                    int(run_id),
                    obj,
                    OBJECTIVE_DIRECTIONS[obj],
                    int(t),
                    int(rung),
                    states[(obj, t)],
                    params[t],
                    scores.get((obj, t)),
                    started[t],
                    finished[t],
                )
            )
    return rows


def _check_objectives(objectives: Sequence[str]) -> None:
    unknown = [o for o in objectives if o not in OBJECTIVE_DIRECTIONS]
    if unknown:
        raise UnknownObjectiveError(f"unknown objectives: {unknown}")


def _fit_trials(enc: Encoded, s: TrainingSettings, trial_ids, drawn, budgets: dict | None):
    """Fit several settings concurrently; returns {trial: fitted trees} and fit times.

    Settings sharing a positive-class weight share one weighted view of the cached
    training rows, and ``fitMultiple`` runs their fits on a small thread pool.
    """
    est = gbt(s)
    by_weight: dict[float, list[int]] = {}
    for t in trial_ids:
        by_weight.setdefault(float(drawn[t]["scale_pos_weight"]), []).append(t)
    models, started, finished = {}, {}, {}
    for w, ts in by_weight.items():
        data = with_weight(enc.train, s.label, w)
        maps = []
        for t in ts:
            p = mllib_params(drawn[t], None if budgets is None else budgets[t])
            maps.append({est.getParam(k): v for k, v in p.items()})
        t0 = _now()
        fits = est.fitMultiple(data, maps)
        with ThreadPoolExecutor(max_workers=max(1, s.parallelism)) as pool:
            for i, m in pool.map(lambda _: next(fits), range(len(maps))):
                models[ts[i]] = m
                started[ts[i]] = t0
                finished[ts[i]] = _now()
    return models, started, finished


def _score_trials(models: dict, enc: Encoded, s: TrainingSettings, hard_ap: bool) -> dict:
    preds = None
    for t, m in models.items():
        p = probability(m, enc.test).select(F.lit(int(t)).alias("trial"), s.label, "probability")
        preds = p if preds is None else preds.unionByName(p)
    table = objective_scores(preds, ["trial"], s.label, s.threshold, hard_ap).collect()
    return {r["trial"]: r.asDict() for r in table}


def tune(
    spark: SparkSession,
    enc: Encoded,
    s: TrainingSettings,
    objectives: Sequence[str],
    *,
    run_id: int,
    n_trials: int | None = None,
    hard_ap: bool = False,
) -> Study:
    """One study per objective over shared fits: every drawn setting is fitted once and
    scored on all objectives; the trials table records each trial's score per study."""
    _check_objectives(objectives)
    n = n_trials or s.n_trials
    drawn = draw_trials(s.search, n, s.seed)
    ids = list(range(n))
    models, started, finished = _fit_trials(enc, s, ids, drawn, None)
    scores = _score_trials(models, enc, s, hard_ap)
    flat = {(o, t): float(scores[t][o]) if scores[t][o] is not None else None for o in objectives for t in ids}
    states = {(o, t): "COMPLETE" for o in objectives for t in ids}
    rows = _trial_rows(run_id, objectives, ids, drawn, 0, states, flat, started, finished)
    trials = spark.createDataFrame(rows, TRIALS_SCHEMA)
    return Study(trials, models)


def tune_with_pruning(
    spark: SparkSession,
    enc: Encoded,
    s: TrainingSettings,
    objective: str = "AveragePrecisionScore",
    *,
    run_id: int,
    n_trials: int = 8,
    budgets: Sequence[int] = (3, 9, 27),
    hard_ap: bool = False,
) -> Study:
    """Successive budget rungs for one study: fit every setting with the smallest budget,
    keep those not worse than the rung median of completed trials, refit the survivors
    with the next budget. Pruning decisions use the same median rule as ``prune_trials``."""
    _check_objectives([objective])
    drawn = draw_trials(s.search, n_trials, s.seed)
    alive = list(range(n_trials))
    all_rows: list = []
    models: dict = {}
    pruned_at: dict[int, int] = {}
    history = None
    for rung, budget in enumerate(budgets):
        fitted, started, finished = _fit_trials(enc, s, alive, drawn, {t: budget for t in alive})
        scores = _score_trials(fitted, enc, s, hard_ap)
        flat = {(objective, t): (float(scores[t][objective]) if scores[t][objective] is not None else None) for t in alive}
        states = {(objective, t): "COMPLETE" for t in alive}
        rows = _trial_rows(run_id, [objective], alive, drawn, rung, states, flat, started, finished)
        step = spark.createDataFrame(rows, TRIALS_SCHEMA)
        history = step if history is None else history.unionByName(step)
        marks = prune_trials(step).where(F.col("pruned")).select("trial").collect()
        dropped = {r["trial"] for r in marks} if rung < len(budgets) - 1 else set()
        for t in dropped:
            pruned_at[t] = rung
        models.update({t: m for t, m in fitted.items()})
        all_rows.extend(rows)
        alive = [t for t in alive if t not in dropped]
        if not alive:
            break
    final = []
    for r in all_rows:
        state = "PRUNED" if r[3] in pruned_at else "COMPLETE"
        final.append((*r[:5], state, *r[6:]))
    trials = spark.createDataFrame(final, TRIALS_SCHEMA)
    return Study(trials, {t: m for t, m in models.items() if t not in pruned_at})


# --------------------------------------------------------------- train and publish


def evaluate_candidate(trees, enc: Encoded, s: TrainingSettings, kind: str) -> dict:
    preds = probability(trees, enc.test)
    if kind == "classifier":
        c = M.confusion_counts(preds, [], s.label, "probability", s.threshold)
        c = c.select(
            M.precision_expr().alias("precision"), M.recall_expr().alias("recall"), M.f_beta_expr(2.0).alias("f_beta")
        ).first()
        ap = M.average_precision(preds.withColumn("_g", F.lit(1)), ["_g"], s.label, "probability").first()
        return dict(c.asDict(), average_precision=ap["average_precision"])
    e = M.error_sums(preds.withColumn("_g", F.lit(1)), ["_g"], s.label, "probability")
    e = e.select(M.rmse_expr().alias("rmse"), M.r2_expr().alias("r2"), M.log_loss_expr().alias("log_loss")).first()
    return e.asDict()


CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("objective", T.StringType()),
        T.StructField("trial", T.IntegerType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("r2", T.DoubleType()),
        T.StructField("log_loss", T.DoubleType()),
        T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("f_beta", T.DoubleType()),
        T.StructField("average_precision", T.DoubleType()),
    ]
)


@dataclass
class TrainingRun:
    published: DataFrame
    trials: DataFrame
    candidates: DataFrame
    manifest_rows: DataFrame


def train_and_publish(
    spark: SparkSession,
    invites: DataFrame,
    *,
    kind: str,
    objectives: Sequence[str],
    out_dir: str,
    models_root: str,
    manifest_path: str,
    s: TrainingSettings = TrainingSettings(),
    published_at: dt.datetime | None = None,
    run_id: int | None = None,
    n_trials: int | None = None,
) -> TrainingRun:
    """Tune one study per objective, evaluate each study's best model on the holdout,
    gate, save every survivor at its uri and append it to the manifest.

    ``kind`` is ``classifier`` (gate: precision above the floor) or ``regressor``
    (the classifier's probability as the predicted rate; gate: R² above the floor, then
    the lowest log loss). No survivor raises :class:`GateError`.
    """
    if kind not in ("classifier", "regressor"):
        raise ValueError(f"kind must be 'classifier' or 'regressor', not {kind!r}")
    published_at = published_at or dt.datetime.now(dt.timezone.utc)
    run_id = int(run_id if run_id is not None else time.time())
    enc = encode(split_rows(invites, s), s)
    try:
        study = tune(spark, enc, s, objectives, run_id=run_id, n_trials=n_trials)
        study.trials.write.mode("errorifexists").parquet(f"{out_dir}/trials")
        trials = spark.read.parquet(f"{out_dir}/trials")
        best = best_trials(trials).select("objective", "trial").collect()
        rows = []
        for b in best:
            trees = study.models[b["trial"]]
            m = evaluate_candidate(trees, enc, s, kind)
            rows.append(
                (
                    run_id,
                    f"{kind}_model_{b['objective']}",
                    kind,
                    b["objective"],
                    int(b["trial"]),
                    m.get("rmse"),
                    m.get("r2"),
                    m.get("log_loss"),
                    m.get("precision"),
                    m.get("recall"),
                    m.get("f_beta"),
                    m.get("average_precision"),
                )
            )
        cands = spark.createDataFrame(rows, CANDIDATE_SCHEMA)
        cands.write.mode("errorifexists").parquet(f"{out_dir}/candidates")
        cands = spark.read.parquet(f"{out_dir}/candidates")
        survivors = gate_classifiers(cands, s.precision_floor) if kind == "classifier" else gate_regressors(cands, s.r2_floor)
        require_survivors(cands, survivors, kind)
        stamp = published_at.astimezone(dt.timezone.utc).strftime("%Y%m%d_%H%M")
        published = survivors.select(
            F.concat(F.col("model_name"), F.lit("_" + stamp)).alias("model_name"),
            "run_id",
            "kind",
            "objective",
            F.concat(F.lit(models_root.rstrip("/") + "/"), F.col("run_id").cast("string"), F.lit("/"), F.col("model_name"), F.lit("_" + stamp)).alias("uri"),
            "trial",
            *_metric_cols(kind),
        )
        published.write.mode("errorifexists").parquet(f"{out_dir}/published")
        published = spark.read.parquet(f"{out_dir}/published")
        # One row per surviving model: saving the models is driver work by nature.
        for r in published.select("uri", "trial").collect():
            registry.save_model(full_model(enc, study.models[r["trial"]]), r["uri"])
        manifest_new = published.select(
            "model_name",
            "run_id",
            "kind",
            F.col("objective").alias("metric"),
            F.lit(stamp).alias("version"),
            "uri",
            registry.utc_literal(published_at).alias("published_at"),
        )
        registry.append_manifest(manifest_new, manifest_path)
        result = published.select("model_name", "kind", "objective", "uri", *_metric_cols(kind))
        return TrainingRun(result, trials, cands, manifest_new)
    finally:
        enc.train.unpersist()
        enc.test.unpersist()


def _metric_cols(kind: str) -> list[str]:
    if kind == "classifier":
        return ["precision", "recall", "f_beta", "average_precision"]
    return ["rmse", "r2", "log_loss"]
