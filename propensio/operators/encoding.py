"""Encoding the prepared table into a model matrix.

* ``OneHotLevels``: one 0/1 column ``<col>_<level>`` per level seen in training, none
  dropped; a missing or unseen value gives all zeros. Levels come from one distinct
  aggregate; dummy columns are one projection (``<=>`` comparisons, no Python UDF).
* ``LevelVector``: the same 0/1 values as one vector column, for learners.
* ``FlagLabels``: numeric flags as canonical category text.
* ``align_features``: impose a saved layout on new rows (absent columns become 0).
* ``feature_stages``: the full encoding as MLlib stages ending in one vector column.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.feature import Imputer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensio.functions.columns import col, quote
from propensio.operators.cleaning import flags_as_categories

MAX_LEVELS = 10_000
_WORD = re.compile(r"[^0-9A-Za-z_]")


class LayoutError(ValueError):
    """Encoded column names clash, or a strict alignment finds columns missing."""


def dummy_names(column: str, levels: Sequence[str]) -> list[str]:
    """Column names ``<column>_<level>`` for sorted levels.

    Characters other than letters, digits and ``_`` become ``_`` (so names never need
    quoting downstream), and names that would then clash, ignoring case as Spark does,
    get ``__2``, ``__3`` ... in level order. The level list order is the column order.
    """
    out: list[str] = []
    seen: set[str] = set()
    for level in levels:
        base = f"{column}_{_WORD.sub('_', level)}"
        name, k = base, 1
        while name.lower() in seen:
            k += 1
            name = f"{base}__{k}"
        seen.add(name.lower())
        out.append(name)
    return out


def fit_levels(df: DataFrame, columns: Sequence[str], max_levels: int = MAX_LEVELS) -> dict[str, list[str]]:
    """Sorted distinct non-NULL levels per column (one aggregate; only levels reach the driver)."""
    columns = list(columns)
    if not columns:
        return {}
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), col(c).cast("string").alias("v")) for c in columns])
    levels = df.select(F.explode(pairs).alias("_p")).select("_p.*").where(F.col("v").isNotNull()).distinct()
    rows = levels.limit(max_levels + 1).collect()
    if len(rows) > max_levels:
        raise LayoutError(f"more than {max_levels} levels; bucket the columns before one-hot encoding")
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in rows:
        out[r["c"]].append(r["v"])
    return {c: sorted(v) for c, v in out.items()}


def check_layout(names: Sequence[str]) -> None:
    """Column names must be unique even ignoring case, as Spark resolves them."""
    seen: dict[str, str] = {}
    for n in names:
        if n.lower() in seen:
            raise LayoutError(f"encoded columns {seen[n.lower()]!r} and {n!r} clash")
        seen[n.lower()] = n


def one_hot(df: DataFrame, levels: dict[str, list[str]], drop_source: bool = True) -> DataFrame:
    """Other columns first, then each column's dummies with its levels in sorted order."""
    keep = [col(c) for c in df.columns if not (drop_source and c in levels)]
    dummies = [
        F.coalesce((col(c).cast("string") == F.lit(v)).cast("int"), F.lit(0)).alias(name)
        for c, vs in levels.items()
        for v, name in zip(vs, dummy_names(c, vs))
    ]
    names = [c for c in df.columns if not (drop_source and c in levels)] + [n for c, vs in levels.items() for n in dummy_names(c, vs)]
    check_layout(names)
    return df.select(*keep, *dummies)


def align_features(
    df: DataFrame, layout: Sequence[str], keep: Sequence[str] = (), *, strict: bool = False
) -> tuple[DataFrame, list[str]]:
    """Impose ``layout``: absent columns become 0, extra ones go, the order is fixed.

    Returns the aligned rows (``keep`` columns first) and the names that were filled.
    With ``strict`` a missing column raises instead.
    """
    present = set(df.columns)
    filled = [c for c in layout if c not in present]
    if strict and filled:
        raise LayoutError(f"columns missing from the input: {filled}")
    cols = [col(c) for c in keep] + [col(c) if c in present else F.lit(0).alias(c) for c in layout]
    return df.select(*cols), filled


class _LevelParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "categorical columns", TypeConverters.toListString)
    maxLevels = Param(Params._dummy(), "maxLevels", "most levels accepted", TypeConverters.toInt)

    def __init__(self):
        super().__init__()
        self._setDefault(inputCols=[], maxLevels=MAX_LEVELS)


class OneHotLevels(Estimator, _LevelParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fit the observed levels of categorical columns."""

    @keyword_only
    def __init__(self, *, inputCols=None, maxLevels=MAX_LEVELS):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "OneHotLevelsModel":
        levels = fit_levels(dataset, self.getOrDefault("inputCols"), self.getOrDefault("maxLevels"))
        return self._copyValues(OneHotLevelsModel(levelsJson=json.dumps(levels)))


class OneHotLevelsModel(Model, _LevelParams, DefaultParamsReadable, DefaultParamsWritable):
    levelsJson = Param(Params._dummy(), "levelsJson", "column -> sorted levels, as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, levelsJson="{}", inputCols=None, maxLevels=MAX_LEVELS):
        super().__init__()
        self._setDefault(levelsJson="{}")
        self._set(**self._input_kwargs)

    def levels(self) -> dict[str, list[str]]:
        return json.loads(self.getOrDefault("levelsJson"))

    def dummy_columns(self) -> list[str]:
        return [n for c, vs in self.levels().items() for n in dummy_names(c, vs)]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return one_hot(dataset, self.levels())


def level_array(column: str, levels: Sequence[str]) -> Column:
    """The dummies of one column as an array: 1 at the place of the row's level, all 0 for a missing or unseen value."""
    n = len(levels)
    place = F.coalesce(F.array_position(F.array(*[F.lit(v) for v in levels]), col(column).cast("string")), F.lit(0))
    # A window of n values over n zeros, a one and n zeros: where it starts decides where the one lies, if inside at all.
    return F.slice(F.array(*[F.lit(float(at == n)) for at in range(2 * n + 1)]), (n + 2 - place).cast("int"), F.lit(n))


class LevelVector(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """The dummies of ``OneHotLevelsModel``, in its order, as one vector instead of a column each.

    A projection with a column for each level is too large for Spark to compile well; this one has a step for each source column.
    """

    levelsJson = Param(Params._dummy(), "levelsJson", "column -> sorted levels, as JSON", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "name of the vector column", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, levelsJson="{}", outputCol="levels"):
        super().__init__()
        self._setDefault(levelsJson="{}", outputCol="levels")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        levels = json.loads(self.getOrDefault("levelsJson"))
        arrays = [level_array(c, vs) for c, vs in levels.items() if vs]
        values = F.concat(*arrays) if arrays else F.array().cast("array<double>")
        name, size = self.getOrDefault("outputCol"), sum(map(len, levels.values()))
        # With its size in the metadata, an assembler need not read a row to find it.
        return dataset.select("*", array_to_vector(values).alias(name, metadata={"ml_attr": {"num_attrs": size}}))


class FlagLabels(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Numeric flags as category text ('0', '1'; NULL stays NULL)."""

    inputCols = Param(Params._dummy(), "inputCols", "flag columns", TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._setDefault(inputCols=[])
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return flags_as_categories(dataset, self.getOrDefault("inputCols"))


def missing_indicator_sql(numeric: Sequence[str]) -> str:
    """SQL adding ``<col>_missing`` (1 when NULL or NaN) for each numeric feature."""
    exprs = ", ".join(
        f"CAST(({quote(c)} IS NULL OR isnan({quote(c)})) AS INT) AS {quote(c + '_missing')}" for c in numeric
    )
    return f"SELECT *, {exprs} FROM __THIS__"


def numeric_stages(numeric: Sequence[str]) -> tuple[list, list[str]]:
    """Missing indicators, then median imputation in place (NULL and NaN both count)."""
    numeric = list(numeric)
    if not numeric:
        return [], []
    cast = SQLTransformer(
        statement="SELECT *, "
        + ", ".join(f"CAST({quote(c)} AS DOUBLE) AS {quote(c + '_num')}" for c in numeric)
        + " FROM __THIS__"
    )
    indicators = SQLTransformer(statement=missing_indicator_sql(numeric))
    imputer = Imputer(inputCols=[c + "_num" for c in numeric], outputCols=[c + "_imputed" for c in numeric], strategy="median")
    return [cast, indicators, imputer], [c + "_imputed" for c in numeric] + [c + "_missing" for c in numeric]


def assembler(inputs: Sequence[str], output: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(inputs), outputCol=output, handleInvalid="error")
