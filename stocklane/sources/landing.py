"""The landing zone: raw Parquet per entity, partitioned by load date and unit.

Layout: ``{landing}/{entity}/load=…/ingested_at=YYYY-MM-DD/_unit=…/part-*.parquet``. Every row
carries ``_ingested_at`` (one load time per unit) and ``_source`` (the entity). Each write gets a
folder of its own, and counts once the ledger (``stocklane.sources.ledger``) names its units: a
stopped write is never read, and a unit written again replaces its earlier rows, whatever their date.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocklane.entities import ENTITIES
from stocklane.session import drop_scratch, own_path, write_by
from stocklane.sources.files import has_folders, path_exists
from stocklane.sources.ledger import Ledger

PARTITION_DATE = "ingested_at"


@dataclass(frozen=True)
class SourceUnit:
    """A unit about to land: its name, and its source's size and time of change where known."""

    name: str
    size_bytes: int | None = None
    modified_at: dt.datetime | None = None


def load_time_literal(load_time: dt.datetime):
    """A load time as a zoneless timestamp literal, microseconds kept."""
    return F.lit(load_time.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def add_lineage(df: DataFrame, load_time: dt.datetime, entity: str) -> DataFrame:
    """Stamp every row with one load time and the entity name. The stamp is a parameter,
    not the clock, so reruns produce identical rows."""
    return df.withColumns({"_ingested_at": load_time_literal(load_time), "_source": F.lit(entity)})


def entity_path(landing_root: str, entity: str) -> str:
    return f"{landing_root.rstrip('/')}/{entity}"


def write_landing(df: DataFrame, landing_root: str, entity: str, units: Sequence[SourceUnit] = (), load_time: dt.datetime | None = None, gathered: bool = False, filled: bool = False) -> dict[str, int]:
    """Land rows (source columns, ``_ingested_at``, ``_source``, ``_unit``), each unit whole.

    ``units`` names what was read, so that a unit without rows counts as landed at ``load_time`` too.
    ``filled``: a unit without rows does not land. ``gathered``: each unit's rows already lie in few
    tasks, so they are written where they are.
    All units become visible together. Returns the rows of each."""
    spark = df.sparkSession
    load = uuid.uuid4().hex[:12]
    folder = own_path(f"{entity_path(landing_root, entity)}/load={load}")
    cols = ENTITIES[entity].column_names + ["_ingested_at", "_source"]
    out = df.select(*cols, F.to_date("_ingested_at").alias(PARTITION_DATE), "_unit")
    try:
        # rebalancing packs small units into few files and splits a unit with very many rows
        out = out if gathered else out.hint("rebalance", PARTITION_DATE, "_unit")
        write_by(out, [PARTITION_DATE, "_unit"], folder)
        if filled and not has_folders(spark, folder):
            drop_scratch(spark, folder)
            return {}
        written = spark.read.schema(landing_schema(entity)).parquet(folder)
        found = written.groupBy(F.col("_unit").alias("unit")).agg(F.count("*").alias("rows"), F.max("_ingested_at").alias("loaded_at"), F.max(PARTITION_DATE).alias(PARTITION_DATE))
        named = spark.createDataFrame([(u.name, u.size_bytes, u.modified_at) for u in units], "unit string, size_bytes bigint, modified_at timestamp_ntz")
        records = found.join(named, "unit", "left" if filled else "full").withColumns(
            {
                "load": F.when(F.col("rows") > 0, F.lit(load)),
                "rows": F.coalesce("rows", F.lit(0)),
                "loaded_at": F.coalesce("loaded_at", load_time_literal(load_time) if load_time else F.lit(None)),
                "withdrawn": F.lit(False),
            }
        )
        ledger = Ledger(spark, landing_root, entity)
        number = ledger.append(records)
    except Exception:
        drop_scratch(spark, folder)
        raise
    return {r["unit"]: r["rows"] for r in ledger.records().where(F.col("number") == number).select("unit", "rows").collect()}


def landing_schema(entity: str) -> T.StructType:
    raw = ENTITIES[entity].raw_schema
    return T.StructType(list(raw.fields) + [T.StructField(PARTITION_DATE, T.DateType())])


def rows_of(spark: SparkSession, landing_root: str, entity: str, records: DataFrame) -> DataFrame:
    """The landed rows that some ledger records stand for; only the folders of their loads are opened."""
    schema, path = landing_schema(entity), entity_path(landing_root, entity)
    records = records.where("load is not null")
    wanted = {r["load"]: r["units"] for r in records.groupBy("load").agg(F.collect_set("unit").alias("units")).collect()}
    if not wanted:
        return spark.createDataFrame([], schema)
    loads = Ledger(spark, landing_root, entity).records().where(F.col("load").isin(*wanted)).select("load", "unit").distinct()
    rest: dict[str, list[str]] = {}
    for r in loads.join(records, ["load", "unit"], "left_anti").collect():
        rest.setdefault(r["load"], []).append(r["unit"])
    rows = spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/load={load}" for load in wanted])
    for load, units in rest.items():
        chosen = F.col("_unit").isin(*wanted[load]) if len(wanted[load]) < len(units) else ~F.col("_unit").isin(*units)
        rows = rows.where((F.col("load") != load) | chosen)
    return rows.select(*schema.names)


def read_landing(spark: SparkSession, landing_root: str, entity: str, after: dt.datetime | None = None) -> DataFrame:
    """Landed rows with the declared raw schema plus the ``ingested_at`` partition date.

    With ``after``, only units loaded later, and only their folders are opened. A folder that has no
    ledger, because another tool filled it, is read whole."""
    ledger = Ledger(spark, landing_root, entity)
    if ledger.exists():
        units = ledger.units()
        return rows_of(spark, landing_root, entity, units if after is None else units.where(F.col("loaded_at") > load_time_literal(after)))
    path, schema = entity_path(landing_root, entity), landing_schema(entity)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", path).parquet(path)
    return rows if after is None else rows.where((F.col(PARTITION_DATE) >= F.lit(after.date())) & (F.col("_ingested_at") > load_time_literal(after)))


def raw_scan(spark: SparkSession, landing_root: str, entity: str, after: dt.datetime | None = None) -> DataFrame:
    """All landed units of ``entity`` as one raw table with the declared schema: every
    column in order and type, a column missing from a file read as NULL, the partition
    date dropped. An empty or missing folder gives zero rows with the same schema."""
    return read_landing(spark, landing_root, entity, after).select(*ENTITIES[entity].raw_schema.names)


def after_landed(spark: SparkSession, landing_root: str, load_time: dt.datetime) -> dt.datetime:
    """``load_time``, or just after the latest load already landed if that is not earlier.

    Stored tables take only rows stamped after their mark, so a retry with the time of the run
    before must not reuse its stamp."""
    for entity in ENTITIES:
        latest = Ledger(spark, landing_root, entity).records().agg(F.max("loaded_at")).first()[0]
        if latest is not None:
            load_time = max(load_time, latest + dt.timedelta(microseconds=1))
    return load_time
