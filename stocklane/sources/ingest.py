"""Landing jobs: bring new source units into the landing zone, once each.

For every entity the job lists the source units, skips those already landed (by exact unit
name; a load-once entity is skipped entirely once anything landed), applies the column gate
per file, reads the passing files bound by column name, stamps lineage and writes them with
``write_landing``. It returns a per-unit report: ``entity``, ``unit``, ``status`` ('landed',
'skipped', 'rejected' or 'failed'), ``missing`` (required columns a rejected file lacks,
lower-case, sorted), ``rows_landed`` and the ``error`` of a failed or unreadable one.

The driver only handles unit names and headers; rows move from source files to landing
files on executors. The report is materialized when the job ends, so it describes that run
even if the landing zone changes afterwards.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklane.entities import ENTITIES, STORE_LOCATIONS, STORE_SALES
from stocklane.sources import files as filesrc
from stocklane.sources.catalog import discover_sales_tables, missing_columns
from stocklane.sources.database import IngestionFailed, TableReader, land_sales_tables
from stocklane.sources.landing import SourceUnit, add_lineage, after_landed, write_landing
from stocklane.sources.ledger import Ledger
from stocklane.sources.raw import with_schema

REPORT_SCHEMA = "entity string, unit string, status string, missing array<string>, rows_landed bigint, error string"


@dataclass
class UnitStatus:
    entity: str
    unit: str
    status: str
    missing: list[str]
    rows_landed: int = 0
    error: str | None = None


def _landed(spark: SparkSession, landing_root: str, entity: str) -> dict[str, tuple]:
    """Landed units with the size and time of change of their sources."""
    rows = Ledger(spark, landing_root, entity).units().select("unit", "size_bytes", "modified_at").collect()
    return {r["unit"]: (r["size_bytes"], r["modified_at"]) for r in rows}


def _strip_extension(name: str, extension: str) -> str:
    return name[: -len(extension)] if extension and name.endswith(extension) else name


def ingest_file_entity(
    spark: SparkSession, source_root: str, landing_root: str, entity: str, load_time: dt.datetime, corrected: bool = False
) -> list[UnitStatus]:
    """Land the new CSV or JSON files of ``entity`` from ``{source_root}/{entity}``.

    With ``corrected``, a daily file whose size or time of change differs from the landed one's lands
    again in place of its old rows; if it is rejected, those stay."""
    spec = ENTITIES[entity]
    listing = filesrc.list_files(spark, f"{source_root.rstrip('/')}/{entity}")
    listing = listing.where(F.col("file_name").endswith(spec.extension))
    found = {
        r["path"]: SourceUnit(_strip_extension(r["file_name"], spec.extension), r["size_bytes"], r["modified_at"])
        for r in listing.collect()
    }
    landed = _landed(spark, landing_root, entity)
    blocked = spec.load_once and bool(landed)

    def done(unit: SourceUnit) -> bool:
        if blocked or unit.name not in landed:
            return blocked
        return not corrected or landed[unit.name] == (unit.size_bytes, unit.modified_at)

    report = [UnitStatus(entity, u.name, "skipped", []) for u in found.values() if done(u)]
    pending = {p: u for p, u in found.items() if not done(u)}
    # Spark reads no file whose name begins like those of unfinished writes
    for path in [p for p, u in pending.items() if u.name.startswith(("_", "."))]:
        report.append(UnitStatus(entity, pending.pop(path).name, "rejected", [], error="names that begin with _ or . cannot be read"))
    if not pending:
        return report

    def turned_away(paths: list[str]) -> dict[str, list[str]]:
        """Rejects the files that lack columns; returns the columns of the others."""
        if spec.source_format == "csv":
            gated = filesrc.csv_headers(spark.createDataFrame([(p,) for p in paths], "path string"))
        else:
            gated = filesrc.json_documents(spark, paths).select("path", filesrc.json_keys(F.col("records")).alias("columns"))
        passing = {}
        for r in gated.select("path", "columns", missing_columns(F.lit(entity), F.col("columns")).alias("missing")).collect():
            # a damaged document has no column list at all
            if r["missing"] is None:
                report.append(UnitStatus(entity, pending[r["path"]].name, "rejected", [], error="the file cannot be parsed"))
            elif r["missing"]:
                report.append(UnitStatus(entity, pending[r["path"]].name, "rejected", list(r["missing"])))
            else:
                passing[r["path"]] = list(r["columns"])
        return passing

    # one task reads a whole file, so rows are written where they are read
    if spec.source_format == "csv":
        passing = turned_away(list(pending))
        if passing:
            rows = filesrc.read_csv_files(spark, spark.createDataFrame(list(passing.items()), "path string, columns array<string>"), spec.source_schema)
            units = [pending[p] for p in passing]
            counts = write_landing(stamped(rows, load_time, entity), landing_root, entity, units, load_time, gathered=True)
            report += [UnitStatus(entity, u.name, "landed", [], counts[u.name]) for u in units]
        return report

    # Parsing documents is most of the work, and nearly all pass. So they are parsed once, with the gate on the way;
    # only those that left no row are read again, to tell why. Files of one name in several folders go first.
    names = Counter(u.name for u in pending.values())
    twins = [p for p, u in pending.items() if names[u.name] > 1]
    passing = turned_away(twins) if twins else {}
    units = {p: u for p, u in pending.items() if names[u.name] == 1 or p in passing}
    if units:
        whole = F.size(missing_columns(F.lit(entity), filesrc.json_keys(F.col("records")))) == 0
        rows = filesrc.read_json_records(filesrc.json_documents(spark, list(units)), spec.source_schema, whole)
        counts = write_landing(stamped(rows, load_time, entity), landing_root, entity, list(units.values()), load_time, gathered=True, filled=True)
        report += [UnitStatus(entity, u.name, "landed", [], counts[u.name]) for u in units.values() if u.name in counts]
        empty = [p for p, u in units.items() if u.name not in counts]
        if empty:
            turned_away(empty)
    return report


def stamped(rows: DataFrame, load_time: dt.datetime, entity: str) -> DataFrame:
    """Rows with lineage; the unit is the name of their ``source_file`` without its extension."""
    unit = F.regexp_replace("source_file", "\\" + ENTITIES[entity].extension + "$", "")
    return add_lineage(rows.withColumn("_unit", unit).drop("source_file"), load_time, entity)


def read_worksheet_export(spark: SparkSession, path: str) -> DataFrame:
    """A worksheet exported as CSV: the header row names the columns, every value is
    text, and a blank cell is NULL."""
    df = (
        spark.read.options(header="true", multiLine="true", escape='"', inferSchema="false")
        .csv(path)
    )
    df = df.select([F.when(F.col(f"`{c}`") == "", None).otherwise(F.col(f"`{c}`")).alias(c) for c in df.columns])
    return with_schema(df, STORE_LOCATIONS.source_schema)


def ingest_worksheet(
    spark: SparkSession,
    export_path: str,
    landing_root: str,
    load_time: dt.datetime,
    sheet: str = "store_locations",
) -> list[UnitStatus]:
    """Land the store register export once; no column gate. A header-only sheet lands
    nothing."""
    entity = STORE_LOCATIONS.name
    if _landed(spark, landing_root, entity):
        return [UnitStatus(entity, sheet, "skipped", [])]
    if not filesrc.path_exists(spark, export_path):
        return []
    rows = add_lineage(read_worksheet_export(spark, export_path), load_time, entity).withColumn("_unit", F.lit(sheet))
    counts = write_landing(rows, landing_root, entity, [SourceUnit(sheet)], load_time)
    return [UnitStatus(entity, sheet, "landed", [], counts[sheet])]


def sales_tables(spark: SparkSession, reader: TableReader) -> list[str]:
    """The daily sales tables that the database has now, in name order."""
    return [r["table_name"] for r in discover_sales_tables(reader.catalog(spark)).collect()]


def ingest_sales(
    spark: SparkSession,
    reader: TableReader,
    tables: Sequence[str],
    landing_root: str,
    load_time: dt.datetime,
) -> list[UnitStatus]:
    """Land every daily sales table in ``tables`` not yet landed."""
    entity = STORE_SALES.name
    landed = _landed(spark, landing_root, entity)
    outcomes = land_sales_tables(spark, reader, list(tables), landing_root, load_time, set(landed))
    return [UnitStatus(entity, o.table, o.status, [], o.rows, o.error) for o in outcomes]


def report_frame(spark: SparkSession, statuses: Sequence[UnitStatus]) -> DataFrame:
    return spark.createDataFrame(
        [(s.entity, s.unit, s.status, list(s.missing), int(s.rows_landed), s.error) for s in statuses], REPORT_SCHEMA
    )


def raise_on_failed(statuses: Sequence[UnitStatus]) -> None:
    failed = [s for s in statuses if s.status == "failed"]
    if failed:
        raise IngestionFailed("units failed to land: " + ", ".join(f"{s.entity}/{s.unit} ({s.error})" for s in failed))


@dataclass
class SourceLocations:
    """Where the daily landing job finds its sources. It names no units: files are listed and daily
    sales tables discovered in each run. ``corrected``: land files again that changed under their name."""

    file_root: str
    worksheet_export: str
    sales_reader: TableReader
    corrected: bool = False


def ingest_all_sources(
    spark: SparkSession, sources: SourceLocations, landing_root: str, load_time: dt.datetime
) -> tuple[DataFrame, list[UnitStatus]]:
    """Run the seven entity ingestions independently and report per unit.

    A failure in one entity does not stop the others; call ``raise_on_failed`` on the
    statuses to end the run with an error after everything else has landed. Rows are stamped
    later than any already landed, even if ``load_time`` is not."""
    load_time = after_landed(spark, landing_root, load_time)
    statuses: list[UnitStatus] = []
    jobs = [
        ("products", lambda: ingest_file_entity(spark, sources.file_root, landing_root, "products", load_time, sources.corrected)),
        ("suppliers", lambda: ingest_file_entity(spark, sources.file_root, landing_root, "suppliers", load_time, sources.corrected)),
        ("warehouses", lambda: ingest_file_entity(spark, sources.file_root, landing_root, "warehouses", load_time, sources.corrected)),
        ("store_locations", lambda: ingest_worksheet(spark, sources.worksheet_export, landing_root, load_time)),
        ("inventory", lambda: ingest_file_entity(spark, sources.file_root, landing_root, "inventory", load_time, sources.corrected)),
        ("shipments", lambda: ingest_file_entity(spark, sources.file_root, landing_root, "shipments", load_time, sources.corrected)),
        ("store_sales", lambda: ingest_sales(spark, sources.sales_reader, sales_tables(spark, sources.sales_reader), landing_root, load_time)),
    ]
    for entity, job in jobs:
        try:
            statuses += job()
        except Exception as e:  # entities are independent; record and go on
            statuses.append(UnitStatus(entity, "*", "failed", [], error=str(e)))
    return report_frame(spark, statuses), statuses
