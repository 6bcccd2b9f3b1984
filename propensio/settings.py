"""Default settings of the invitation-acceptance model.

The column names below describe the invitation data this library was built for; every
operator takes them as arguments, so any table with a key and a binary label works.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Row key, label and creator key of the invitation data.
KEY = "application_id"
LABEL = "is_accept"
ENTITY = "channel_id"

# Columns that describe the row but are never model features.
NON_FEATURE_COLUMNS = ("channel_id", "invited_at", "loaded_at")

# The nine 0/1 flags that are treated as categories, in table order.
FLAG_COLUMNS = (
    "is_weekend_invite",
    "is_tipping_panel",
    "is_bot_command_usage",
    "is_overlay",
    "is_website_visit",
    "is_se_live",
    "is_alert_box_fired",
    "is_sesp_page_visit",
    "is_open_stream_report",
)

# Categorical features bucketed to their K most frequent values.
BUCKET_FEATURES = (("most_played_game", 25), ("country", 10), ("language", 10))

# Numeric features passed to the learner as numbers.
NUMERIC_FEATURES = ("ccv_30_d",)

# Outlier rules applied in turn to training rows only: (column, threshold, side).
OUTLIER_RULES = (("ccv_30_d", 700.0, "above"),)

# Label of the overflow bucket.
OTHER = "Other"

# Score tiers: first matching inclusive range wins.
TIERS = (
    (0.0, 0.25, "Tier_4"),
    (0.25, 0.5, "Tier_3"),
    (0.5, 0.75, "Tier_2"),
    (0.75, 1.0, "Tier_1"),
)

# Tuning objectives and the direction each one is optimised in.
OBJECTIVE_DIRECTIONS = {
    "AveragePrecisionScore": "maximize",
    "F1Score": "maximize",
    "RecallScore": "maximize",
    "PrecisionScore": "maximize",
    "LogLoss": "minimize",
    "RMSE": "minimize",
}

# F-beta used by each F-score objective (the recall objective weighs recall, beta 2;
# the precision objective weighs precision, beta 0.5).
OBJECTIVE_BETA = {"F1Score": 1.0, "RecallScore": 2.0, "PrecisionScore": 0.5}


@dataclass(frozen=True)
class SearchSpace:
    """Ranges of the boosted-tree hyper-parameter search, in the learner's own terms.

    What is drawn is fitted and recorded as it is: trees, step size, depth, rows per leaf, weight of
    positives, share of rows per tree, share of features per node, and least information gain (``gamma``).
    """

    n_estimators: tuple[int, int] = (5, 20)
    learning_rate: tuple[float, float] = (0.005, 0.5)
    max_depth: tuple[int, int] = (4, 20)
    min_child_weight: tuple[int, int] = (10, 1000)
    scale_pos_weight: tuple[int, int] = (1, 100)
    subsample: tuple[float, float] = (0.5, 1.0)
    colsample_bytree: tuple[float, float] = (0.3, 1.0)
    gamma: tuple[float, float] = (0.0, 0.01)


@dataclass(frozen=True)
class TrainingSettings:
    """Settings of one training run."""

    key: str = KEY
    label: str = LABEL
    outlier_rules: tuple = OUTLIER_RULES
    bucket_features: tuple = BUCKET_FEATURES
    flag_columns: tuple = FLAG_COLUMNS
    numeric_features: tuple = NUMERIC_FEATURES
    drop_columns: tuple = NON_FEATURE_COLUMNS
    test_share: float = 0.2
    seed: int = 42
    precision_floor: float = 0.1
    r2_floor: float = 0.0
    threshold: float = 0.5
    n_trials: int = 4
    parallelism: int = 2
    search: SearchSpace = field(default_factory=SearchSpace)
