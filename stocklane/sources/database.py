"""Daily sales tables from the source database.

Tables named ``sales_YYYY_MM_DD`` in schema ``public`` hold one business day each. Landing a
table reads it whole, turns identifier columns into text (UUIDs in canonical form), stamps
lineage and writes it under the ``store_sales`` entity with ``_unit`` = the table name.

Tables are read through a ``TableReader``. ``JdbcTableReader`` splits each table into
parallel range reads on a numeric column (or explicit predicates) with a large fetch size,
so one day's table is read by many executors at once. Any other reader (a replica export,
a test double) can stand in as long as it returns a DataFrame per table name.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocklane.entities import STORE_SALES
from stocklane.sources.landing import SourceUnit, add_lineage, write_landing
from stocklane.sources.raw import with_schema


class TableReader:
    """Returns the whole content of a source table as a DataFrame."""

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        raise NotImplementedError

    def catalog(self, spark: SparkSession) -> DataFrame:
        """The tables that the database has now: ``system``, ``container``, ``object_name``."""
        raise NotImplementedError

    def read_many(self, spark: SparkSession, tables: Sequence[str]) -> DataFrame:
        """Several whole tables as one DataFrame with ``_unit`` = table name."""
        parts = [
            with_schema(stringify_columns(self.read(spark, t)), STORE_SALES.source_schema).withColumn("_unit", F.lit(t))
            for t in tables
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


@dataclass
class JdbcTableReader(TableReader):
    """Parallel JDBC reads. ``partition_column`` with bounds splits a table into
    ``num_partitions`` range reads; ``predicates`` (one WHERE clause per split) is the
    alternative for tables without a numeric key."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    schema: str = "public"
    partition_column: str | None = None
    lower_bound: int | None = None
    upper_bound: int | None = None
    num_partitions: int = 16
    predicates: Sequence[str] | None = None
    fetch_size: int = 10_000
    catalog_query: str | None = None

    def catalog(self, spark: SparkSession) -> DataFrame:
        return jdbc_catalog(spark, self.url, self.properties, self.catalog_query)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        props = {"fetchsize": str(self.fetch_size), **self.properties}
        name = f"{self.schema}.{table}"
        if self.predicates:
            return spark.read.jdbc(self.url, name, predicates=list(self.predicates), properties=props)
        if self.partition_column is not None:
            return spark.read.jdbc(
                self.url,
                name,
                column=self.partition_column,
                lowerBound=self.lower_bound,
                upperBound=self.upper_bound,
                numPartitions=self.num_partitions,
                properties=props,
            )
        return spark.read.jdbc(self.url, name, properties=props)


def jdbc_catalog(spark: SparkSession, url: str, properties: dict[str, str], catalog_query: str | None = None) -> DataFrame:
    """The database's table listing as (``container``, ``object_name``), from
    ``information_schema`` unless another catalog query is given."""
    q = catalog_query or (
        "SELECT table_schema AS container, table_name AS object_name FROM information_schema.tables"
    )
    return spark.read.jdbc(url, f"({q}) AS catalog", properties=properties).withColumn(
        "system", F.lit("database")
    )


def uuid_text(b: Column) -> Column:
    """A 16-byte UUID as its canonical 36-character lower-case text; other lengths as hex."""
    h = F.lower(F.hex(b))
    canonical = F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
    return F.when(F.length(b) == 16, canonical).otherwise(h)


def stringify_columns(df: DataFrame) -> DataFrame:
    """Turn UUID (binary) and other object-typed columns into text; numbers, booleans,
    dates, timestamps and text are left as they are. NULL stays NULL."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.BinaryType):
            c = uuid_text(c)
        elif isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            c = F.to_json(c)
        elif isinstance(f.dataType, (T.NullType,)):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


@dataclass
class TableOutcome:
    table: str
    status: str
    rows: int = 0
    error: str | None = None


class IngestionFailed(RuntimeError):
    """Raised after all other units landed when at least one unit failed twice."""


def land_sales_table(
    spark: SparkSession,
    reader: TableReader,
    table: str,
    landing_root: str,
    load_time: dt.datetime,
    landed: set[str] | None = None,
    attempts: int = 2,
    on_attempt: Callable[[str, int], None] | None = None,
) -> TableOutcome:
    """Land one whole sales table unless already landed; retry a failed read once."""
    if landed is not None and table in landed:
        return TableOutcome(table, "skipped")
    last: Exception | None = None
    for attempt in range(1, attempts + 1):
        try:
            if on_attempt is not None:
                on_attempt(table, attempt)
            src = stringify_columns(reader.read(spark, table))
            rows = add_lineage(with_schema(src, STORE_SALES.source_schema), load_time, STORE_SALES.name)
            counts = write_landing(rows.withColumn("_unit", F.lit(table)), landing_root, STORE_SALES.name, [SourceUnit(table)], load_time)
            return TableOutcome(table, "landed", counts[table])
        except Exception as e:  # a failed read or write is retried on a fresh read
            last = e
    return TableOutcome(table, "failed", error=str(last))


def land_sales_tables(
    spark: SparkSession,
    reader: TableReader,
    tables: Sequence[str],
    landing_root: str,
    load_time: dt.datetime,
    landed: set[str] | None = None,
    on_attempt: Callable[[str, int], None] | None = None,
) -> list[TableOutcome]:
    """Land several tables, skipping those already landed.

    All pending tables are first landed together in one Spark job (each table's read is
    itself split across executors). If that job fails, each table is landed on its own
    with one retry, so one bad table cannot stop the others. Failures are returned, not
    raised."""
    done = set(landed or ())
    outcomes = [TableOutcome(t, "skipped") for t in tables if t in done]
    pending = [t for t in tables if t not in done]
    if not pending:
        return outcomes
    try:
        rows = add_lineage(reader.read_many(spark, pending), load_time, STORE_SALES.name)
        counts = write_landing(rows, landing_root, STORE_SALES.name, [SourceUnit(t) for t in pending], load_time)
        return outcomes + [TableOutcome(t, "landed", counts[t]) for t in pending]
    except Exception:  # fall back to one table at a time, with retries
        pass
    for t in pending:
        outcomes.append(land_sales_table(spark, reader, t, landing_root, load_time, None, on_attempt=on_attempt))
    return outcomes
