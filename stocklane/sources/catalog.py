"""Decisions taken over a source listing: which files pass the column gate, which database
tables are daily sales tables, and which units have not landed yet.

The listing is a DataFrame with one row per object, table or sheet (``source_uri``,
``system``, ``container``, ``object_name``, ``size_bytes``, ``modified_at``, ``columns``),
as produced by ``stocklane.sources.files.list_source_files`` plus header extraction, or by
a database catalog query. All decisions are column expressions, so a listing of millions of
objects is processed on executors, never looped over on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklane.entities import ENTITIES

# A daily sales table is named sales_YYYY_MM_DD, with nothing before or after.
SALES_TABLE_PATTERN = r"^sales_([0-9]{4}_[0-9]{2}_[0-9]{2})$"
SALES_SCHEMA = "public"

GATED = [e for e in ENTITIES.values() if e.required]


def required_columns(entity: Column) -> Column:
    """The required column names of ``entity`` as an array (NULL for ungated entities)."""
    expr = None
    for e in GATED:
        arr = F.array(*[F.lit(c) for c in e.required])
        expr = F.when(entity == e.name, arr) if expr is None else expr.when(entity == e.name, arr)
    return expr


def missing_columns(entity: Column, columns: Column) -> Column:
    """Required names absent from ``columns`` after lower-casing, sorted ascending."""
    lowered = F.transform(columns, lambda c: F.lower(c))
    return F.array_sort(F.array_except(required_columns(entity), lowered))


def gate_catalog_files(catalog: DataFrame) -> DataFrame:
    """Per listed object of a gated entity: ``source_uri``, ``entity``, ``missing``, ``passed``."""
    gated = [e.name for e in GATED]
    files = catalog.where(
        (F.col("system") == "object_store")
        & F.col("columns").isNotNull()
        & F.col("container").isin(*gated)
    )
    return files.select(
        "source_uri",
        F.col("container").alias("entity"),
        missing_columns(F.col("container"), F.col("columns")).alias("missing"),
    ).withColumn("passed", F.size("missing") == 0)


def sales_table_date(name: Column) -> Column:
    return F.try_to_date(F.regexp_extract(name, SALES_TABLE_PATTERN, 1), "yyyy_MM_dd")


def is_sales_table(container: Column, name: Column, schema: str = SALES_SCHEMA) -> Column:
    return (container == F.lit(schema)) & name.rlike(SALES_TABLE_PATTERN)


def discover_sales_tables(catalog: DataFrame, schema: str = SALES_SCHEMA) -> DataFrame:
    """Daily sales tables of the database listing, in name order."""
    tables = catalog.where(
        (F.col("system") == "database") & is_sales_table(F.col("container"), F.col("object_name"), schema)
    )
    return tables.select(
        F.col("object_name").alias("table_name"),
        sales_table_date(F.col("object_name")).alias("sales_date"),
    ).orderBy("table_name")


def daily_candidates(catalog: DataFrame) -> DataFrame:
    """Daily source units the ingestion can see: ``entity``, ``unit``, ``source_uri``."""
    obj = F.col("object_name")
    files = catalog.where(
        (F.col("system") == "object_store") & (F.col("size_bytes") > 0)
    )
    inv = files.where((F.col("container") == "inventory") & obj.endswith(".csv")).select(
        F.lit("inventory").alias("entity"),
        F.regexp_replace(obj, r"\.csv$", "").alias("unit"),
        "source_uri",
    )
    shp = files.where((F.col("container") == "shipments") & obj.endswith(".json")).select(
        F.lit("shipments").alias("entity"),
        F.regexp_replace(obj, r"\.json$", "").alias("unit"),
        "source_uri",
    )
    sales = catalog.where(
        (F.col("system") == "database") & is_sales_table(F.col("container"), obj)
    ).select(F.lit("store_sales").alias("entity"), obj.alias("unit"), "source_uri")
    return inv.unionByName(shp).unionByName(sales)


def landed_units(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct (``entity``, ``unit``) already landed, from the lineage of raw tables."""
    parts = [df.select(F.col("_source").alias("entity"), F.col("_unit").alias("unit")) for df in raw.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def pending_units(catalog: DataFrame, raw: Mapping[str, DataFrame]) -> DataFrame:
    """Candidates whose exact (entity, unit) has not landed; never a substring match."""
    return daily_candidates(catalog).join(landed_units(raw), ["entity", "unit"], "left_anti")
