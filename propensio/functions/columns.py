"""Scalar column expressions: missing values, category labels, tiers and time stamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensio.settings import TIERS

FLOAT_TYPES = (T.FloatType, T.DoubleType)
INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
NUMERIC_TYPES = (*INTEGER_TYPES, *FLOAT_TYPES, T.DecimalType)


def is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, FLOAT_TYPES)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; NULL and numbers pass through."""
    return F.when(~F.isnan(c), c)


def missing(c: Column, dtype: T.DataType) -> Column:
    """True when the value is NULL, or NaN for floating-point columns."""
    if is_float(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(c: Column, dtype: T.DataType) -> Column:
    """The value when it is not missing, else NULL."""
    return nan_to_null(c) if is_float(dtype) else c


def normalize_nan(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every float and double column, keeping order and types."""
    cols = []
    for f in df.schema.fields:
        c = F.col(_quote(f.name))
        cols.append(nan_to_null(c).alias(f.name) if is_float(f.dataType) else c)
    return df.select(*cols)


def category_label(c: Column, dtype: T.DataType) -> Column:
    """Canonical text of a categorical value.

    Whole numbers print as integers ('1', never '1.0'), booleans as '1' / '0', text is
    kept as is and missing stays NULL.
    """
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("1")).when(~c, F.lit("0"))
    if isinstance(dtype, INTEGER_TYPES):
        return c.cast("string")
    if is_numeric(dtype):
        d = nan_to_null(c.cast("double"))
        whole = d == F.floor(d)
        return F.when(whole, F.floor(d).cast("decimal(38,0)").cast("string")).otherwise(d.cast("string"))
    return c.cast("string")


def segment(score: Column, tiers=TIERS) -> Column:
    """Tier of a probability by the first matching inclusive range; NULL outside all."""
    valid = score.isNotNull() & ~F.isnan(score)
    expr = None
    for low, high, name in tiers:
        cond = valid & (score >= F.lit(low)) & (score <= F.lit(high))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def format_utc(spark: SparkSession, ts: Column, pattern: str) -> Column:
    """Render a timestamp in UTC whatever the session time zone is."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    return F.date_format(F.to_utc_timestamp(ts, tz), pattern)


def quote(name: str) -> str:
    """Back-quote a column name so that dots and spaces are taken literally."""
    return _quote(name)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(_quote(name))
