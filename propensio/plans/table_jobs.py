"""Jobs over the raw tables: scans, loads, counts, previews, samples, profiles, builds.

Each job takes ``(spark, tables_dir)``, reads the tables stored there and returns a
DataFrame. Where the result is fully determined, a SQL constant beside the job states it
for DuckDB over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensio.operators import profiling, sampling
from propensio.operators.cleaning import column_ranges
from propensio.operators.vocabulary import top_k_values as top_k
from propensio.plans.tables import FEATURE_TABLES, build_in_order
from propensio.plans.tables import build_current_features as build_current
from propensio.session import write_report
from propensio.sources import catalog
from propensio.sources.tables import TABLES, load_dataset, read_table, register_views, scan_query, scan_table, table_path

INVITE_COLUMNS = (
    "application_id, channel_id, invited_at, loaded_at, ccv_30_d, most_played_game, country, language, "
    "is_weekend_invite, is_tipping_panel, is_bot_command_usage, is_overlay, is_website_visit, is_se_live, "
    "is_alert_box_fired, is_sesp_page_visit, is_open_stream_report, is_accept"
)

# ----------------------------------------------------------------------- counting

COUNT_TABLE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS n_rows FROM {t}" for t in TABLES
)


def count_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact row count of each of the seven raw tables, repeats included."""
    return profiling.count_rows(spark, {t: read_table(spark, tables_dir, t) for t in TABLES})


# -------------------------------------------------------------------------- scans

TRAINING_QUERY = "SELECT * FROM invites WHERE loaded_at < TIMESTAMP '2026-01-01 00:00:00 UTC'"

SCAN_TRAINING_QUERY_SQL = "SELECT * FROM invites WHERE loaded_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'"


def scan_training_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The configured training-set query over the invitations (late-landing rows out)."""
    register_views(spark, tables_dir, ["invites"])
    return scan_query(spark, TRAINING_QUERY)


SCAN_TABLE_WHERE_SQL = "SELECT * FROM invites WHERE country = 'US'"


def scan_table_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All invitation columns where ``country = 'US'`` exactly, no limit (limit 0)."""
    return scan_table(read_table(spark, tables_dir, "invites"), "country = 'US'", 0)


LOAD_TRAINING_DATASET_SQL = f"""
SELECT application_id, channel_id, invited_at, loaded_at,
       CASE WHEN isnan(ccv_30_d) THEN NULL ELSE ccv_30_d END AS ccv_30_d,
       most_played_game, country, language, is_weekend_invite, is_tipping_panel,
       is_bot_command_usage, is_overlay, is_website_visit, is_se_live, is_alert_box_fired,
       is_sesp_page_visit, is_open_stream_report, is_accept
FROM invites
"""


def load_training_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored invitation dataset, with NaN made NULL."""
    return load_dataset(spark, table_path(tables_dir, "invites"))


PREVIEW_ROWS_SQL = "SELECT * FROM invites ORDER BY application_id DESC LIMIT 5"


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five invitations with the greatest ``application_id``, greatest first."""
    return sampling.preview_rows(read_table(spark, tables_dir, "invites"), "application_id", 5)


def sample_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable random sample of about 10,000 invitations (seed 7)."""
    return sampling.sample_rows(read_table(spark, tables_dir, "invites"), 10_000, seed=7)


# ------------------------------------------------------------------------- profiles

NUMERIC_INVITE_COLUMNS = (
    "application_id",
    "ccv_30_d",
    "is_weekend_invite",
    "is_tipping_panel",
    "is_bot_command_usage",
    "is_overlay",
    "is_website_visit",
    "is_se_live",
    "is_alert_box_fired",
    "is_sesp_page_visit",
    "is_open_stream_report",
    "is_accept",
)

TEXT_INVITE_COLUMNS = ("channel_id", "most_played_game", "country", "language")
TIME_INVITE_COLUMNS = ("invited_at", "loaded_at")


def _profile_sql(
    table: str, columns: Sequence[str] = tuple(c.strip() for c in INVITE_COLUMNS.split(",")), named: bool = False
) -> str:
    label = f"'{table}' AS table_name, " if named else ""

    def one(c: str) -> str:
        if c == "ccv_30_d":
            miss = f"({c} IS NULL OR isnan({c}))"
            val = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"
            empty = f"({miss} OR {c} = 0)"
        elif c in (*NUMERIC_INVITE_COLUMNS, "n_invites", "n_accepted"):
            miss, val, empty = f"({c} IS NULL)", c, f"({c} IS NULL OR {c} = 0)"
        elif c in TEXT_INVITE_COLUMNS:
            miss, val, empty = f"({c} IS NULL)", c, f"({c} IS NULL OR {c} = '')"
        else:
            miss, val, empty = f"({c} IS NULL)", c, f"({c} IS NULL)"
        n = "COUNT(*)"
        d = f"COUNT(DISTINCT {val})"
        e = f"COUNT(*) FILTER (WHERE {empty})"
        return (
            f"SELECT {label}'{c}' AS column_name, CAST({n} AS BIGINT) AS n, "
            f"CAST({d} + CASE WHEN COUNT(*) FILTER (WHERE {miss}) > 0 THEN 1 ELSE 0 END AS BIGINT) AS n_unique, "
            f"round_even({d} / NULLIF({n}, 0), 3) AS cardinality_fraction, "
            f"round_even({e} / NULLIF({n}, 0), 3) AS empty_fraction, "
            f"({e} / NULLIF({n}, 0)) > 0.95 AS mostly_empty FROM {table}"
        )

    return "\nUNION ALL\n".join(one(c) for c in columns)


PROFILE_COLUMNS_SQL = _profile_sql("invites")


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact profile of every invitation column."""
    return profiling.profile_columns(read_table(spark, tables_dir, "invites"))


def profile_columns_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every invitation column with HyperLogLog distinct counts (2% rsd)."""
    return profiling.profile_columns(read_table(spark, tables_dir, "invites"), approximate=True, rsd=0.02)


def summarize_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact row count and the profile of a sample of at most 10,000 invitations.

    The five invitations with the greatest ``application_id`` are written to the report ``invites_preview``.
    """
    summary = profiling.summarize_table(read_table(spark, tables_dir, "invites"), order_by="application_id", seed=11)
    write_report(summary.preview, "invites_preview")
    return summary.profile


NUMERIC_COLUMN_RANGES_SQL = "\nUNION ALL\n".join(
    (
        f"SELECT 'ccv_30_d' AS column_name, MIN(CASE WHEN isnan(ccv_30_d) THEN NULL ELSE ccv_30_d END) AS min_value, "
        f"MAX(CASE WHEN isnan(ccv_30_d) THEN NULL ELSE ccv_30_d END) AS max_value, 'DOUBLE' AS narrowed_type FROM invites"
        if c == "ccv_30_d"
        else f"SELECT '{c}' AS column_name, CAST(MIN({c}) AS DOUBLE) AS min_value, CAST(MAX({c}) AS DOUBLE) AS max_value, "
        f"CASE WHEN MIN({c}) IS NULL THEN '{'BIGINT' if c == 'application_id' else 'INT'}' "
        f"WHEN MIN({c}) >= -128 AND MAX({c}) <= 127 THEN 'TINYINT' "
        f"WHEN MIN({c}) >= -32768 AND MAX({c}) <= 32767 THEN 'SMALLINT' "
        f"WHEN MIN({c}) >= -2147483648 AND MAX({c}) <= 2147483647 THEN 'INT' ELSE 'BIGINT' END AS narrowed_type FROM invites"
    )
    for c in NUMERIC_INVITE_COLUMNS
)


def numeric_column_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min, max and narrowest holding type of each numeric invitation column."""
    return column_ranges(read_table(spark, tables_dir, "invites"))


TOP_K_VALUES_SQL = """
WITH v AS (
  SELECT 'channel_id' AS column_name, channel_id AS value FROM invites
  UNION ALL SELECT 'most_played_game', most_played_game FROM invites
  UNION ALL SELECT 'country', country FROM invites
  UNION ALL SELECT 'language', language FROM invites
), c AS (
  SELECT column_name, value, COUNT(*) AS n FROM v WHERE value IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rank,
         SUM(n) OVER (PARTITION BY column_name) AS total
  FROM c
)
SELECT column_name, value, CAST(rank AS INTEGER) AS rank, CAST(n AS BIGINT) AS n, n / total AS share
FROM r WHERE rank <= 10
"""


def top_k_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent values of the invitation text columns."""
    return top_k(read_table(spark, tables_dir, "invites"), list(TEXT_INVITE_COLUMNS), 10)


# --------------------------------------------------------------------- table builds

MATERIALIZED_QUERY = "SELECT * FROM invites WHERE language = 'en'"
MATERIALIZE_TABLE_SQL = MATERIALIZED_QUERY


def materialize_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create ``invites_language_en`` from a query (drop mode) and return its rows."""
    register_views(spark, tables_dir, ["invites"])
    return catalog.materialize_table(spark, "invites_language_en", MATERIALIZED_QUERY, drop_if_exists=True)


def build_current_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``current_creator_features`` (latest row per creator) and return its rows.

    The written table's row count and column profile go to the report ``current_creator_features``.
    """
    build = build_current(spark, read_table(spark, tables_dir, "creator_features"))
    write_report(build.profile.withColumn("n_rows", F.lit(build.n_rows)), "current_creator_features")
    return build.table


def list_catalog_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the raw tables as views, build one stored table, and list the catalog."""
    register_views(spark, tables_dir)
    catalog.materialize_table(spark, "invites_language_en", MATERIALIZED_QUERY, drop_if_exists=True)
    return catalog.list_catalog_tables(spark)


_FEATURES = ("ccv_30_d", *TEXT_INVITE_COLUMNS[1:], *NUMERIC_INVITE_COLUMNS[2:-1])
_HISTORY = ("n_invites", "n_accepted", "last_invited_at")
BUILD_FEATURE_TABLES_SQL = f"""
WITH unique_invites AS (SELECT DISTINCT * FROM invites),
creator_history AS (
  SELECT channel_id, COUNT(*) AS n_invites, COUNT(*) FILTER (is_accept = 1) AS n_accepted, MAX(invited_at) AS last_invited_at
  FROM unique_invites GROUP BY channel_id),
features_with_history AS (SELECT * FROM creator_features LEFT JOIN creator_history USING (channel_id))
""" + "\nUNION ALL\n".join(
    _profile_sql(name, columns, named=True)
    for name, columns in {
        "unique_invites": tuple(c.strip() for c in INVITE_COLUMNS.split(",")),
        "creator_history": ("channel_id", *_HISTORY),
        "features_with_history": ("channel_id", "updated_at", *_FEATURES, *_HISTORY),
    }.items()
)


def build_feature_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build ``unique_invites``, ``creator_history`` and ``features_with_history``, each from the one before,
    and profile them: one row for each table and column. Five rows of each go to the report ``<table>_preview``."""
    given = {name: read_table(spark, tables_dir, name) for name in ("invites", "creator_features")}
    profiles = None
    for name, build in build_in_order(spark, FEATURE_TABLES, given).items():
        write_report(build.table.limit(5), f"{name}_preview")
        profile = build.profile.select(F.lit(name).alias("table_name"), "*")
        profiles = profile if profiles is None else profiles.unionByName(profile)
    return profiles
