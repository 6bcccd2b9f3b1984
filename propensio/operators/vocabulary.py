"""Most-frequent-value vocabularies and top-K bucketing.

``top_k_values`` counts values of several columns in one pass (unpivot, then a grouped
count with map-side combine). The top K per column is exact and found in two steps: the
top K within hash slices of the values, then the top K of those candidates, so no single
task ranks all distinct values of a column.

``BucketTopK`` is an MLlib estimator: fitting collects only the vocabularies (K values
per feature); the fitted model is a column expression per feature and saves with a
``PipelineModel``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propensio.functions.columns import col
from propensio.operators.ordering import rank_rows
from propensio.settings import OTHER

SLICES = 64


def top_k_values(
    df: DataFrame,
    columns: Sequence[str],
    k: int | Sequence[int | None] | None = 10,
    name_col: str = "column_name",
) -> DataFrame:
    """The K most frequent non-NULL values per column, ties by value ascending.

    Columns: ``<name_col>, value, rank, n, share`` with ``share = n / non-null count``.
    ``k`` may be one number for all columns or one per column; ``None`` keeps all values.
    Values are compared as exact text.
    """
    columns = list(columns)
    ks = list(k) if isinstance(k, (list, tuple)) else [k] * len(columns)
    pairs = F.array(*[F.struct(F.lit(c).alias(name_col), col(c).cast("string").alias("value")) for c in columns])
    long = df.select(F.explode(pairs).alias("_kv")).select("_kv.*").where(F.col("value").isNotNull())
    counts = long.groupBy(name_col, "value").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy(name_col).agg(F.sum("n").alias("_total"))

    limits = F.create_map(*[x for c, kk in zip(columns, ks) for x in (F.lit(c), F.lit(kk if kk is not None else -1))])
    order = [F.col("n").desc(), F.col("value").asc()]
    if all(kk is not None for kk in ks):
        limit = limits[F.col(name_col)]
        sliced = counts.withColumn("_slice", F.pmod(F.xxhash64("value"), F.lit(SLICES)))
        w_slice = Window.partitionBy(name_col, "_slice").orderBy(*order)
        candidates = sliced.withColumn("_r", F.row_number().over(w_slice)).where(F.col("_r") <= limit)
        w_all = Window.partitionBy(name_col).orderBy(*order)
        ranked = candidates.withColumn("rank", F.row_number().over(w_all)).where(F.col("rank") <= limit)
        ranked = ranked.drop("_slice", "_r")
    else:
        ranked = rank_rows(counts, [name_col], order, "rank")
        limit = limits[F.col(name_col)]
        ranked = ranked.where((limit < 0) | (F.col("rank") <= limit))
    out = ranked.join(F.broadcast(totals), name_col, "inner")
    return out.select(
        name_col,
        "value",
        F.col("rank").cast("int").alias("rank"),
        F.col("n").cast("bigint").alias("n"),
        (F.col("n") / F.col("_total")).alias("share"),
    )


def bucket_expr(column: str, vocabulary: Sequence[str]):
    """NULL stays NULL, a vocabulary value stays itself, anything else becomes 'Other'."""
    c = col(column)
    inside = c.isin(list(vocabulary)) if vocabulary else F.lit(False)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(inside, c).otherwise(F.lit(OTHER))


def apply_buckets(df: DataFrame, vocabularies: dict[str, list[str]], replace: bool = False, suffix: str = "_bucket"):
    """Bucket each feature by its vocabulary, adding ``<feature>_bucket`` or replacing it."""
    if replace:
        return df.select(
            *[bucket_expr(c, vocabularies[c]).alias(c) if c in vocabularies else col(c) for c in df.columns]
        )
    return df.select(*[col(c) for c in df.columns], *[bucket_expr(f, v).alias(f + suffix) for f, v in vocabularies.items()])


def fit_vocabularies(df: DataFrame, features: Sequence[tuple[str, int | None]]) -> DataFrame:
    """The vocabulary table ``(feature, value, rank, n, share)`` of the given features."""
    return top_k_values(df, [f for f, _ in features], [k for _, k in features], name_col="feature")


def collect_vocabularies(vocab: DataFrame, name_col: str = "feature") -> dict[str, list[str]]:
    """Vocabulary table to ``{feature: [values by rank]}``; at most K rows per feature."""
    out: dict[str, list[str]] = {}
    for r in vocab.orderBy(name_col, "rank").collect():
        out.setdefault(r[name_col], []).append(r["value"])
    return out


class _BucketParams(Params):
    features = Param(Params._dummy(), "features", "categorical features to bucket", TypeConverters.toListString)
    topK = Param(Params._dummy(), "topK", "vocabulary size per feature", TypeConverters.toListInt)
    replace = Param(Params._dummy(), "replace", "replace the feature instead of adding a bucket column", TypeConverters.toBoolean)
    suffix = Param(Params._dummy(), "suffix", "suffix of added bucket columns", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(features=[], topK=[], replace=False, suffix="_bucket")


class BucketTopK(Estimator, _BucketParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fit top-K vocabularies; the model keeps frequent values and maps the rest to 'Other'."""

    @keyword_only
    def __init__(self, *, features=None, topK=None, replace=False, suffix="_bucket"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "BucketTopKModel":
        feats = self.getOrDefault("features")
        ks = self.getOrDefault("topK")
        vocab = collect_vocabularies(fit_vocabularies(dataset, list(zip(feats, ks))))
        vocab = {f: vocab.get(f, []) for f in feats}
        model = BucketTopKModel(
            vocabularyJson=json.dumps(vocab),
            replace=self.getOrDefault("replace"),
            suffix=self.getOrDefault("suffix"),
        )
        return self._copyValues(model)


class BucketTopKModel(Model, _BucketParams, DefaultParamsReadable, DefaultParamsWritable):
    """Saved vocabularies applied as one projection."""

    vocabularyJson = Param(Params._dummy(), "vocabularyJson", "feature -> vocabulary, as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, vocabularyJson="{}", features=None, topK=None, replace=False, suffix="_bucket"):
        super().__init__()
        self._setDefault(vocabularyJson="{}")
        self._set(**self._input_kwargs)

    def vocabularies(self) -> dict[str, list[str]]:
        return json.loads(self.getOrDefault("vocabularyJson"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return apply_buckets(
            dataset, self.vocabularies(), replace=self.getOrDefault("replace"), suffix=self.getOrDefault("suffix")
        )
