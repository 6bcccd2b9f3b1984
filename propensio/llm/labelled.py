"""What the text classifiers share: a bounded training sample, held-out rows and score calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensio.session import ensure_checkpoint_dir


def is_held_out(key: str) -> Column:
    """True for about a fifth of all keys, chosen by a checksum; their labels are never learned."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, key: str, text: str, max_rows: int) -> DataFrame:
    """``order``, ``label`` (0 or 1) and ``text`` of at most ``max_rows`` labelled documents.

    Takes the rows with the smallest key hashes among those not held out, so the sample is the
    same in every run; copies of a text count once. The chosen labels are broadcast; their number is
    bounded by ``max_rows``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    chosen = (
        labels.where(~is_held_out(key) & F.col(label).isin(0, 1))
        .select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
        .distinct()
        .orderBy(F.xxhash64("key"), "key", "label")
        .limit(max_rows)
    )
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.col("text") != "")
    joined = texts.join(F.broadcast(chosen), "key")
    return joined.groupBy("text", "label").agg(F.min(F.xxhash64("key")).alias("order")).checkpoint()


class Logistic:
    """Logistic regression on a few standardised features, fitted by Newton steps with a small penalty."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, penalty: float = 0.1):
        width = features.shape[1]
        self._mean = features.mean(axis=0) if len(features) else np.zeros(width)
        spread = features.std(axis=0) if len(features) else np.ones(width)
        self._spread = np.where(spread > 0, spread, 1.0)
        # Half a row of either class keeps the intercept finite if the sample lacks one.
        rate = (labels.sum() + 0.5) / (len(labels) + 1)
        self._weights = np.zeros(width + 1)
        self._weights[0] = np.log(rate / (1 - rate))
        if labels.min(initial=1) == labels.max(initial=0):
            return
        x = self._design(features)
        shrink = np.diag([1e-6, *[penalty] * width])
        for _ in range(50):
            p = self._sigmoid(x @ self._weights)
            slope = x.T @ (labels - p) - shrink @ self._weights
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + shrink, slope)
            self._weights += step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
            if np.abs(step).max() < 1e-8:
                break

    def _design(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(features)), (features - self._mean) / self._spread])

    @staticmethod
    def _sigmoid(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x, -500, 500)))

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        return self._sigmoid(self._design(features) @ self._weights)
