"""Catalog tables: create-table-as-select with drop / skip / fail modes, listing, dropping.

A build never destroys the table it replaces before the new rows exist: the query result
is written to a fresh location first, and only then is the table name pointed at it.
A failed query therefore leaves any earlier table intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensio.session import fresh_path


class TableExistsError(RuntimeError):
    """The table exists and neither drop nor skip was requested."""


def _ident(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def table_exists(spark: SparkSession, name: str) -> bool:
    """True for tables and views, temporary ones included."""
    return spark.catalog.tableExists(name)


def drop_table_if_exists(spark: SparkSession, name: str) -> bool:
    """Drop a table or view when present; returns whether something was dropped."""
    if not table_exists(spark, name):
        return False
    if spark.catalog.dropTempView(name):
        return True
    kind = "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
    spark.sql(f"DROP {kind} IF EXISTS {_ident(name)}")
    return True


def materialize_table(
    spark: SparkSession,
    name: str,
    source: str | DataFrame,
    *,
    drop_if_exists: bool = True,
    skip_if_exists: bool = True,
    location: str | None = None,
) -> DataFrame:
    """Create table ``name`` from a SQL query or DataFrame and return its rows.

    Drop wins over skip: with ``drop_if_exists`` the table holds exactly the new result;
    with only ``skip_if_exists`` an existing table is returned unchanged; with neither an
    existing table raises :class:`TableExistsError`. A missing table is always created.
    The rows are written as Parquet under ``location`` (a fresh folder under the work root
    by default) before the name is swapped, so a failure leaves the earlier table as it was.
    """
    exists = table_exists(spark, name)
    if exists and not drop_if_exists:
        if skip_if_exists:
            return spark.table(name)
        raise TableExistsError(f"table {name} exists")
    df = spark.sql(source) if isinstance(source, str) else source
    path = location or fresh_path(spark, "tables", name.replace(".", "/"))
    df.write.mode("errorifexists").parquet(path)
    if exists:
        drop_table_if_exists(spark, name)
    spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def list_catalog_tables(spark: SparkSession, database: str | None = None) -> DataFrame:
    """``(table_name, table_type, is_temporary)`` for every table and view.

    Types follow the SQL standard: ``BASE TABLE`` for stored tables, ``VIEW`` for views.
    """
    tables = spark.catalog.listTables(database) if database else spark.catalog.listTables()
    rows = [
        (t.name, "VIEW" if t.tableType in ("VIEW", "TEMPORARY") else "BASE TABLE", bool(t.isTemporary))
        for t in tables
    ]
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType(), False),
            T.StructField("table_type", T.StringType(), False),
            T.StructField("is_temporary", T.BooleanType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema).orderBy(F.col("table_name"))
