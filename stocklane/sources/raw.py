"""Read raw entity tables with their declared schema.

Two layouts are supported:

* an exported raw table per entity, ``{root}/{entity}.parquet`` (a file or a folder);
* the landing zone written by ``stocklane.sources.landing``:
  ``{root}/{entity}/load=…/ingested_at=YYYY-MM-DD/_unit=…/part-*.parquet``.

Both are read with the entity's declared schema, so a column missing from some files reads as
NULL and column order is fixed; filters on ``_ingested_at`` and ``_unit`` prune the landing
zone's partition folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocklane.entities import ENTITIES, SOURCE_CATALOG_SCHEMA
from stocklane.operators.incremental import high_water_filter


def read_raw_export(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """The raw table of ``entity`` from ``{root}/{entity}.parquet``."""
    schema = ENTITIES[entity].raw_schema
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{entity}.parquet")


def read_source_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The listing of every source unit the ingestion can see."""
    return spark.read.schema(SOURCE_CATALOG_SCHEMA).parquet(f"{root.rstrip('/')}/source_catalog.parquet")


def empty_raw(spark: SparkSession, entity: str) -> DataFrame:
    return spark.createDataFrame([], ENTITIES[entity].raw_schema)


class RawTables:
    """Lazy access to the seven raw tables under one root.

    ``RawTables(spark, root)`` reads exported tables; ``RawTables(spark, root, landing=True)``
    reads a landing zone. Each access or call builds a fresh lazy scan.
    """

    def __init__(self, spark: SparkSession, root: str, landing: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.landing = landing

    def __getitem__(self, entity: str) -> DataFrame:
        if self.landing:
            from stocklane.sources.landing import raw_scan

            return raw_scan(self.spark, self.root, entity)
        return read_raw_export(self.spark, self.root, entity)

    __call__ = __getitem__

    def since(self, entity: str, mark: dt.datetime | None) -> DataFrame:
        """Rows loaded after ``mark``, or all; of a landing zone, only later units are opened."""
        if self.landing:
            from stocklane.sources.landing import raw_scan

            return raw_scan(self.spark, self.root, entity, mark)
        return high_water_filter(self[entity], mark)


def with_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind ``df`` to ``schema`` by name: cast present columns, add absent ones as NULL,
    drop the rest, in the schema's order."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = present.get(f.name.lower())
        c = F.col(f"`{src}`") if src is not None else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)
