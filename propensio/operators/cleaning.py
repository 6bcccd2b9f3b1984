"""Row filters, strict column drops, flag labels and integer narrowing."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensio.functions.columns import INTEGER_TYPES, category_label, col, is_float, is_numeric, present

# Signed integer types in widening order with the range each holds.
INTEGER_LADDER = (
    ("TINYINT", T.ByteType(), -(2**7), 2**7 - 1),
    ("SMALLINT", T.ShortType(), -(2**15), 2**15 - 1),
    ("INT", T.IntegerType(), -(2**31), 2**31 - 1),
    ("BIGINT", T.LongType(), -(2**63), 2**63 - 1),
)

SQL_TYPE_NAMES = {
    T.ByteType: "TINYINT",
    T.ShortType: "SMALLINT",
    T.IntegerType: "INT",
    T.LongType: "BIGINT",
    T.FloatType: "FLOAT",
    T.DoubleType: "DOUBLE",
}


def sql_type_name(dtype: T.DataType) -> str:
    for cls, name in SQL_TYPE_NAMES.items():
        if isinstance(dtype, cls):
            return name
    return dtype.simpleString().upper()


def filter_in(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Rows whose ``column`` equals a member of ``values`` exactly; an empty list keeps none.

    The list is a plan literal (Catalyst turns it into an ``InSet`` and pushes it into the
    scan); for very long lists use a semi join against a DataFrame of keys instead.
    """
    vals = list(dict.fromkeys(values))
    if not vals:
        return df.where(F.lit(False))
    return df.where(col(column).isin(vals))


def filter_outliers(df: DataFrame, rules: Sequence[tuple[str, float, str]]) -> DataFrame:
    """Apply outlier rules in turn: ``above`` drops values strictly greater than the
    threshold, ``below`` values strictly less. Equal, NULL and NaN values stay."""
    for column, threshold, side in rules:
        c = col(column)
        dtype = df.schema[column].dataType
        keep_missing = c.isNull() | F.isnan(c) if is_float(dtype) else c.isNull()
        if side == "above":
            keep = c <= F.lit(threshold)
        elif side == "below":
            keep = c >= F.lit(threshold)
        else:
            raise ValueError(f"outlier side must be 'above' or 'below', not {side!r}")
        df = df.where(keep_missing | keep)
    return df


def drop_columns_strict(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove the listed columns, keeping the others in order; unknown names raise."""
    columns = list(columns)
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise KeyError(f"columns not found: {unknown}")
    drop = set(columns)
    return df.select(*[col(c) for c in df.columns if c not in drop])


def flags_as_categories(df: DataFrame, flags: Iterable[str]) -> DataFrame:
    """Turn numeric flags into canonical text labels in place ('1', never '1.0')."""
    flags = set(flags)
    out = []
    for f in df.schema.fields:
        c = col(f.name)
        out.append(category_label(c, f.dataType).alias(f.name) if f.name in flags else c)
    return df.select(*out)


def column_ranges(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per numeric column: min and max ignoring NULL and NaN, and the narrowest
    type that holds them (integers only; floating columns keep their type).

    One aggregate over the table computes every range; the per-column rows are produced
    from that single row inside Spark.
    """
    fields = [f for f in df.schema.fields if is_numeric(f.dataType) and (columns is None or f.name in columns)]
    aggs = []
    for i, f in enumerate(fields):
        v = present(col(f.name), f.dataType).cast("double")
        aggs += [F.min(v).alias(f"_min{i}"), F.max(v).alias(f"_max{i}")]
    if not fields:
        raise ValueError("no numeric columns")
    one = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        lo, hi = F.col(f"_min{i}"), F.col(f"_max{i}")
        own = F.lit(sql_type_name(f.dataType))
        if isinstance(f.dataType, INTEGER_TYPES):
            narrowed = None
            for name, _, a, b in INTEGER_LADDER:
                fits = (lo >= F.lit(float(a))) & (hi <= F.lit(float(b)))
                narrowed = F.when(fits, F.lit(name)) if narrowed is None else narrowed.when(fits, F.lit(name))
            narrowed = F.when(lo.isNull(), own).otherwise(narrowed.otherwise(own))
        else:
            narrowed = own
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                lo.alias("min_value"),
                hi.alias("max_value"),
                narrowed.alias("narrowed_type"),
            )
        )
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# Largest finite single-precision value: doubles within it may be stored as FLOAT.
FLOAT32_MAX = 3.4028234663852886e38


def narrowing_plan(df: DataFrame, exclude: Iterable[str] = (), *, floats: bool = False) -> dict[str, T.DataType]:
    """Fit: the narrowest signed integer type for each integer column (one aggregate).

    With ``floats``, double columns whose finite range fits single precision become
    FLOAT as well; this is opt-in because it loses precision. Only the resulting type map
    reaches the driver; apply it with :func:`narrow_integers`. The choice is made once, on
    training data, and never re-derived on new data.
    """
    exclude = set(exclude)
    fields = [f for f in df.schema.fields if isinstance(f.dataType, INTEGER_TYPES) and f.name not in exclude]
    doubles = [f for f in df.schema.fields if floats and isinstance(f.dataType, T.DoubleType) and f.name not in exclude]
    if not fields and not doubles:
        return {}
    aggs = []
    for i, f in enumerate(fields):
        aggs += [F.min(col(f.name)).alias(f"_min{i}"), F.max(col(f.name)).alias(f"_max{i}")]
    for i, f in enumerate(doubles):
        v = present(col(f.name), f.dataType)
        aggs += [F.min(v).alias(f"_fmin{i}"), F.max(v).alias(f"_fmax{i}")]
    row = df.agg(*aggs).first()
    plan: dict[str, T.DataType] = {}
    for i, f in enumerate(fields):
        lo, hi = row[f"_min{i}"], row[f"_max{i}"]
        if lo is None:
            continue
        for _, dtype, a, b in INTEGER_LADDER:
            if a <= lo and hi <= b:
                if type(dtype) is not type(f.dataType):
                    plan[f.name] = dtype
                break
    for i, f in enumerate(doubles):
        lo, hi = row[f"_fmin{i}"], row[f"_fmax{i}"]
        if lo is not None and -FLOAT32_MAX <= lo and hi <= FLOAT32_MAX:
            plan[f.name] = T.FloatType()
    return plan


def narrow_integers(df: DataFrame, plan: dict[str, T.DataType]) -> DataFrame:
    """Apply a narrowing plan in one projection; other columns are untouched."""
    return df.select(*[col(c).cast(plan[c]).alias(c) if c in plan else col(c) for c in df.columns])
