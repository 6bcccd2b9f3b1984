"""Model registry: a Parquet manifest of published model versions and the saved models.

Publishing stores each model at ``<root>/<run_id>/<model_name>`` where the published
name is ``<candidate name>_<yyyyMMdd_HHmm>`` (UTC publish time), and appends one manifest
row per model. Serving resolves the model per kind from the manifest: the latest row,
or the row of an explicitly requested version.
"""

from __future__ import annotations

import datetime as dt
import warnings

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensio.functions.columns import format_utc

STAMP_PATTERN = "yyyyMMdd_HHmm"

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType(), False),
        T.StructField("run_id", T.LongType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("metric", T.StringType(), False),
        T.StructField("version", T.StringType(), False),
        T.StructField("uri", T.StringType(), False),
        T.StructField("published_at", T.TimestampType(), False),
    ]
)

MANIFEST_COLUMNS = [f.name for f in MANIFEST_SCHEMA.fields]


class NoModelError(LookupError):
    """No manifest row matches the requested kind and version."""


def utc_literal(when: dt.datetime) -> Column:
    """A timestamp literal for an aware (or UTC-naive) datetime."""
    if when.tzinfo is None:
        when = when.replace(tzinfo=dt.timezone.utc)
    micros = int(when.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def manifest_rows(
    spark: SparkSession,
    survivors: DataFrame,
    published_at: Column,
    root_uri: str,
    *,
    name_col: str = "model_name",
    metric_col: str = "objective",
    keep: list[str] | tuple = (),
) -> DataFrame:
    """One manifest row per surviving candidate, stamped with the publish time.

    ``keep`` names candidate columns carried along after the manifest columns.
    """
    stamp = format_utc(spark, published_at, STAMP_PATTERN)
    name = F.concat(F.col(name_col), F.lit("_"), stamp)
    return survivors.select(
        name.alias("model_name"),
        F.col("run_id").cast("bigint").alias("run_id"),
        F.col("kind"),
        F.col(metric_col).alias("metric"),
        stamp.alias("version"),
        F.concat(F.lit(root_uri.rstrip("/")), F.lit("/"), F.col("run_id").cast("string"), F.lit("/"), name).alias("uri"),
        published_at.alias("published_at"),
        *[F.col(c) for c in keep],
    )


def model_path(uri: str, root: str | None = None) -> str:
    """Where the model of a manifest row lies: relative uris are under ``root``."""
    return uri if root is None or "://" in uri or uri.startswith("/") else f"{root.rstrip('/')}/{uri}"


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a fitted pipeline was saved at ``path``."""
    return _exists(spark, f"{path}/metadata")


def store_published_models(published: DataFrame, root: str | None = None, path_col: str = "path") -> list[str]:
    """Copy each published candidate's saved model from its ``path`` to its ``uri``.

    Models already at their uri stay as they are. Returns the uris that have no model,
    because none was saved at the candidate's path.
    """
    spark, missing = published.sparkSession, []
    for r in published.select(path_col, "uri").collect():
        source, target = model_path(r[path_col], root), model_path(r["uri"], root)
        if is_stored(spark, target):
            continue
        if is_stored(spark, source):
            save_model(load_model(source), target)
        else:
            missing.append(r["uri"])
    if missing:
        warnings.warn(f"no stored model found for {len(missing)} published candidates: {missing}")
    return missing


def append_manifest(rows: DataFrame, manifest_path: str) -> None:
    """Append the rows whose uri the manifest lacks; earlier rows are never changed."""
    rows = rows.select(*MANIFEST_COLUMNS)
    if _exists(rows.sparkSession, manifest_path):
        rows = rows.join(read_manifest(rows.sparkSession, manifest_path), "uri", "left_anti").select(*MANIFEST_COLUMNS)
    rows.write.mode("append").parquet(manifest_path)


def read_manifest(spark: SparkSession, manifest_path: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path)


def resolve_serving_model(manifest: DataFrame, version: str | None = None) -> DataFrame:
    """One manifest row per kind: the latest ``published_at``, ties to the smallest uri.

    With ``version``, only rows of that version are considered, so a kind lacking it has
    no row. A single aggregate per kind, combined map-side.
    """
    rows = manifest if version is None else manifest.where(F.col("version") == F.lit(version))
    ordering = F.struct((-F.unix_micros(F.col("published_at"))).alias("_t"), F.col("uri").alias("_u"))
    payload = F.struct(*[F.col(c) for c in MANIFEST_COLUMNS if c != "kind"])
    best = rows.groupBy("kind").agg(F.min_by(payload, ordering).alias("_m"))
    return best.select("kind", *[F.col(f"_m.{c}").alias(c) for c in MANIFEST_COLUMNS if c != "kind"])


def save_model(model: PipelineModel, uri: str) -> str:
    """Persist a fitted pipeline; an existing uri is an error, never overwritten."""
    model.write().save(uri)
    return uri


def load_model(uri: str) -> PipelineModel:
    return PipelineModel.load(uri)


def serving_model_uri(manifest: DataFrame, kind: str, version: str | None = None) -> str:
    """The uri of the model to serve for ``kind``."""
    row = resolve_serving_model(manifest, version).where(F.col("kind") == F.lit(kind)).select("uri").first()
    if row is None:
        raise NoModelError(f"no published {kind} model" + (f" of version {version}" if version else ""))
    return row["uri"]
