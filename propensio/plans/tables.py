"""Feature-table builds: materialise a table, then report its row count and profile."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensio.operators.joins import latest_rows
from propensio.operators.profiling import profile_columns
from propensio.sources.catalog import materialize_table, table_exists


@dataclass
class TableBuild:
    table: DataFrame
    n_rows: int
    profile: DataFrame


def build_table(
    spark: SparkSession,
    name: str,
    source: str | DataFrame,
    *,
    drop_if_exists: bool = True,
    skip_if_exists: bool = True,
    approximate_profile: bool = False,
) -> TableBuild:
    """Create ``name`` from a query or DataFrame, then count and profile what was written."""
    table = materialize_table(spark, name, source, drop_if_exists=drop_if_exists, skip_if_exists=skip_if_exists)
    n_rows = table.agg(F.count(F.lit(1))).first()[0]
    return TableBuild(table, n_rows, profile_columns(table, approximate=approximate_profile))


def build_current_features(
    spark: SparkSession,
    features: DataFrame,
    name: str = "current_creator_features",
    *,
    key: str = "channel_id",
    version_col: str = "updated_at",
    drop_if_exists: bool = True,
    skip_if_exists: bool = True,
) -> TableBuild:
    """The latest row per creator, written as a table, with its count and profile."""
    current = latest_rows(features, key, version_col)
    return build_table(spark, name, current, drop_if_exists=drop_if_exists, skip_if_exists=skip_if_exists)


@dataclass(frozen=True)
class TableStep:
    """A table to build: ``make`` gets the tables built so far by name. With ``build`` off, the step is left out."""

    name: str
    make: Callable[[Mapping[str, DataFrame]], DataFrame]
    build: bool = True


def build_in_order(
    spark: SparkSession, steps: Sequence[TableStep], given: Mapping[str, DataFrame], *, replace: bool = True
) -> dict[str, TableBuild]:
    """Build the tables of ``steps`` one after another, each from ``given`` tables and earlier ones.

    Later steps read what earlier ones stored, so a table and what is derived from it always agree. A step
    that is switched off is read by later ones if its table exists. With ``replace`` off, existing tables are kept as they are.
    """
    known, built = dict(given), {}
    for step in steps:
        if step.build:
            # A kept table needs no plan for new rows.
            kept = not replace and table_exists(spark, step.name)
            source = spark.table(step.name) if kept else step.make(known)
            built[step.name] = build_table(spark, step.name, source, drop_if_exists=replace)
            known[step.name] = built[step.name].table
        elif table_exists(spark, step.name):
            known[step.name] = spark.table(step.name)
    return built


def unique_invites(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each invitation once, however often it was delivered."""
    return tables["invites"].dropDuplicates(["application_id"])


def creator_history(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Invitations and acceptances of each creator so far."""
    return tables["unique_invites"].groupBy("channel_id").agg(
        F.count("*").alias("n_invites"),
        F.count_if(F.col("is_accept") == 1).alias("n_accepted"),
        F.max("invited_at").alias("last_invited_at"),
    )


def features_with_history(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All creator feature rows with the creator's history, null for creators never invited."""
    return tables["creator_features"].join(tables["creator_history"], "channel_id", "left")


FEATURE_TABLES = (
    TableStep("unique_invites", unique_invites),
    TableStep("creator_history", creator_history),
    TableStep("features_with_history", features_with_history),
)
