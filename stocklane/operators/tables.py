"""Stored tables that change together, or not at all.

All tables under one root are described by a small release file, ``_releases/{number}.json``; readers
follow the one with the highest number. A change writes new rows beside the current ones and becomes
visible with its release file, which appears whole under its final name. A run that stops before that
leaves every reader on the old tables.

Each table has two generations, ``g0`` and ``g1``, and each date partition in a generation two copies:

* a full rewrite goes to the generation that is not current;
* an upsert writes only the affected partitions, each to the copy that is not current.

So a query that began before a release still finds its files, storage stays below a few times the
table, and what a stopped run left is overwritten by the next change of the same place. One writer at
a time; a second one that publishes meanwhile makes the first fail.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocklane.operators.dedup import key_hash
from stocklane.operators.incremental import guard_schema, matches_key
from stocklane.session import CODEC, drop_scratch, file_system, own_path, write_by

RELEASES = "_releases"
NO_DATE = "__HIVE_DEFAULT_PARTITION__"
#: So many keys at most are sent to every task that searches a table for them.
KEYS_SENT_TO_ALL = 1_000_000
#: With more files than this for each partition, a merge packs them anew.
MOST_FILES = 8


@dataclass(frozen=True)
class StoredTable:
    """Where the current rows of a table lie. ``copies``: the current copy of each partition's date."""

    schema: str
    partition: str | None = None
    generation: int = 0
    copies: dict[str, int] = field(default_factory=dict)
    #: Up to where the source has been applied: a load time, and a number in the landing ledger.
    mark: str | None = None
    applied: int = 0
    #: The stream that wrote all rows, if nothing else did, and its latest micro-batch.
    stream: str | None = None
    epoch: int = -1

    @property
    def fields(self) -> T.StructType:
        return T.StructType.fromJson(json.loads(self.schema))

    @property
    def loaded_until(self) -> dt.datetime | None:
        return dt.datetime.fromisoformat(self.mark) if self.mark else None


class PublishedMeanwhile(RuntimeError):
    """Another run published a release after this change began."""


def _date_text(value: dt.date | None) -> str:
    return NO_DATE if value is None else value.isoformat()


class TableStore:
    """The stored tables under ``root``, by names such as ``analytics/fct_sales``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def number(self) -> int:
        """The number of the current release, 0 before the first."""
        fs, folder = file_system(self.spark, f"{self.root}/{RELEASES}")
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        return max((int(n[:-5]) for n in names if n.endswith(".json") and n[0].isdigit()), default=0)

    def release(self, number: int) -> dict[str, StoredTable]:
        if not number:
            return {}
        fs, path = file_system(self.spark, self.release_path(number))
        stream = fs.open(path)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return {name: StoredTable(**table) for name, table in json.loads(text).items()}

    def release_path(self, number: int) -> str:
        return f"{self.root}/{RELEASES}/{number:09d}.json"

    def tables(self) -> dict[str, StoredTable]:
        return self.release(self.number())

    def read(self, name: str) -> DataFrame | None:
        """The current rows of a table, or None if it was never stored."""
        return self.rows(name, self.tables().get(name))

    def rows(self, name: str, table: StoredTable | None, dates: Iterable[str] | None = None) -> DataFrame | None:
        """The rows of a table as a release describes it, or of some of its partitions."""
        if table is None:
            return None
        folder = f"{self.root}/{name}/g{table.generation}"
        if table.partition is None:
            return self.spark.read.schema(table.fields).parquet(folder)
        chosen = table.copies if dates is None else [d for d in dates if d in table.copies]
        paths = [f"{folder}/copy={table.copies[d]}/{table.partition}={d}" for d in chosen]
        if not paths:
            return self.spark.createDataFrame([], table.fields)
        found = self.spark.read.schema(table.fields).option("basePath", folder).parquet(*paths)
        return found.select(*table.fields.names)

    def size(self, name: str, table: StoredTable) -> int:
        """Bytes of the files of a table's generation."""
        fs, folder = file_system(self.spark, f"{self.root}/{name}/g{table.generation}")
        return fs.getContentSummary(folder).getLength()

    def change(self) -> Change:
        return Change(self)


class Change:
    """New versions of some tables, published together by ``publish``."""

    def __init__(self, store: TableStore):
        self.store, self.spark = store, store.spark
        self.number = store.number()
        self.current = store.release(self.number)
        self.staged: dict[str, StoredTable] = {}

    def table(self, name: str) -> StoredTable | None:
        return self.staged.get(name, self.current.get(name))

    def read(self, name: str) -> DataFrame | None:
        """A table as this change leaves it."""
        return self.store.rows(name, self.table(name))

    def replace(
        self, name: str, df: DataFrame, partition: str | None = None, mark: dt.datetime | None = None, applied: int = 0, gathered: bool = False
    ) -> None:
        """Rewrite a table in full. ``df`` may read the rows that it replaces.

        ``gathered``: each task's rows already lie in few partitions, so they are written where they are."""
        self._once(name)
        generation = 1 - self.current[name].generation if name in self.current else 0
        folder = f"{self.store.root}/{name}/g{generation}"
        # rebalancing packs small partitions into few files and splits a heavy one across tasks
        placed = df if partition is None else (df if gathered else df.hint("rebalance", partition)).withColumn("copy", F.lit(0))
        if partition is None:
            placed.write.mode("overwrite").parquet(folder, compression=CODEC)
        else:
            write_by(placed, ["copy", partition], folder, "overwrite", partitionOverwriteMode="static")
        copies = {}
        if partition is not None:
            fs, found = file_system(self.spark, f"{folder}/copy=0")
            names = [f.getPath().getName() for f in fs.listStatus(found)] if fs.exists(found) else []
            copies = {n.partition("=")[2]: 0 for n in names if n.startswith(f"{partition}=")}
        self.staged[name] = StoredTable(_nullable(df.schema).json(), partition, generation, copies, mark and mark.isoformat(), applied)

    def upsert(self, name: str, batch: DataFrame, keys: Sequence[str], partition: str | None = None, gone: DataFrame | None = None, mark: dt.datetime | None = None, applied: int = 0, held_on: set[str] | None = None, written: set[str] | None = None, gathered: bool = False) -> None:
        """Replace the rows whose keys are in ``batch``, and insert the rest.

        ``gone``: all keys whose rows go, if the batch does not hold each of them. ``held_on``: the dates of all
        partitions that may hold any of the keys; without it the stored keys are searched.
        ``written``: the dates of the batch's own rows, if they are known. ``gathered``: as for ``replace``, of
        the batch. Keys match null-safely. A
        batch with other columns than the table raises ``SchemaChanged`` before anything is written.
        ``batch`` and ``gone`` are read several times, so they should be stored or cached."""
        table = self.current.get(name)
        if table is None:
            self.replace(name, batch, partition, mark, applied)
            return
        guard_schema(table.fields, batch.schema, name)
        self._once(name)
        latest = max(filter(None, (table.mark, mark and mark.isoformat())), default=None)
        left = (batch if gone is None else gone).select(*keys)
        if partition is None:
            rows = self.store.rows(name, table)
            self.replace(name, rows.join(left, matches_key(rows, left, keys), "left_anti").unionByName(batch), applied=max(applied, table.applied))
            self.staged[name] = replace(self.staged[name], mark=latest)
            return
        if written is None:
            written = {_date_text(r[0]) for r in batch.select(partition).distinct().collect()}
        searched = set(table.copies) if held_on is None else held_on & set(table.copies)
        lost = self._lost(name, table, searched, left, keys)
        losses = {_date_text(r[0]): r[1] for r in lost.groupBy(partition).count().collect()}
        # of the partitions that only lose rows, those that keep some
        shrunk = set(losses) - written
        sizes = self._sizes(name, table, shrunk)
        kept = {d for d in shrunk if losses[d] < sizes.get(d, 0)}
        copies = {d: 1 - table.copies[d] if d in table.copies else 0 for d in written | kept}
        if copies:
            merged = self._merged(name, table, sorted(written | kept), lost.select(*keys), sum(losses.values()), batch, keys, gathered)
            ones = [d for d, copy in copies.items() if copy]
            copy = F.coalesce(F.col(partition).cast("string"), F.lit(NO_DATE)).isin(*ones).cast("int") if ones else F.lit(0)
            folder = f"{self.store.root}/{name}/g{table.generation}"
            write_by(merged.withColumn("copy", copy), ["copy", partition], folder, "overwrite", partitionOverwriteMode="dynamic")
        lost.unpersist()
        rest = {d: c for d, c in table.copies.items() if d not in losses and d not in written}
        self.staged[name] = replace(table, copies={**rest, **copies}, mark=latest, applied=max(applied, table.applied), stream=None)

    def _lost(self, name: str, table: StoredTable, dates: set[str], sought: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Key and date of the rows in some partitions that have one of the ``sought`` keys, cached.

        Of many keys, most are new. Hashes, which are small to shuffle, tell which may be stored; only those
        keys are compared whole."""
        columns = list(dict.fromkeys([*keys, table.partition]))
        if not dates:
            return self.spark.createDataFrame([], T.StructType([table.fields[c] for c in columns]))
        held = self.store.rows(name, table, sorted(dates)).select(*columns)
        common = None
        if sought.count() <= KEYS_SENT_TO_ALL:
            sought = F.broadcast(sought)
        else:
            hashed = sought.withColumn("key_hash", key_hash(keys))
            stored = held.select(key_hash(keys).alias("key_hash"))
            common = stored.join(hashed.select("key_hash"), "key_hash", "left_semi").distinct().persist()
            if common.count() <= KEYS_SENT_TO_ALL:
                sought = F.broadcast(hashed.join(F.broadcast(common), "key_hash", "left_semi").select(*keys))
        lost = held.join(sought, matches_key(held, sought, keys), "left_semi").persist()
        if common is not None:
            lost.count()  # fills the cache, which needs the hashes
            common.unpersist()
        return lost

    def _merged(self, name: str, table: StoredTable, dates: list[str], lost: DataFrame, number: int, batch: DataFrame, keys: Sequence[str], gathered: bool) -> DataFrame:
        """The rows of some partitions without the ``number`` lost ones, and the batch.

        Stored rows already lie by date, so they are copied by the tasks that read them. They are packed
        anew where many keys are lost, or where earlier merges left many files."""
        stored = self.store.rows(name, table, dates)
        few = number <= KEYS_SENT_TO_ALL and len(stored.inputFiles()) <= MOST_FILES * len(dates)
        lost = F.broadcast(lost) if few else lost
        rest = stored.join(lost, matches_key(stored, lost, keys), "left_anti") if number else stored
        if few:
            return rest.unionByName(batch if gathered else batch.hint("rebalance", table.partition))
        return rest.unionByName(batch).hint("rebalance", table.partition)

    def _sizes(self, name: str, table: StoredTable, dates: set[str]) -> dict[str, int]:
        if not dates:
            return {}
        rows = self.store.rows(name, table, sorted(dates))
        return {_date_text(r[0]): r[1] for r in rows.groupBy(table.partition).count().collect()}

    def set_stream(self, name: str, stream: str, epoch: int) -> None:
        """Note that all rows of a staged table come from one stream, up to the micro-batch ``epoch``."""
        self.staged[name] = replace(self.staged[name], stream=stream, epoch=epoch)

    def set_mark(self, name: str, mark: dt.datetime | None) -> None:
        """Note up to which load a staged table holds its source."""
        self.staged[name] = replace(self.staged[name], mark=mark and mark.isoformat())

    def _once(self, name: str) -> None:
        if name in self.staged:
            raise ValueError(f"{name} is already changed; publish first")

    def publish(self) -> None:
        """Make all staged tables visible at once."""
        if not self.staged:
            return
        if self.store.number() != self.number:
            raise PublishedMeanwhile(f"a release after {self.number} exists under {self.store.root}")
        text = json.dumps({name: asdict(table) for name, table in {**self.current, **self.staged}.items()})
        target = self.store.release_path(self.number + 1)
        part = own_path(f"{self.store.root}/{RELEASES}/_{uuid.uuid4().hex}")
        fs, unfinished = file_system(self.spark, part)
        stream = fs.create(unfinished, False)
        stream.write(bytearray(text.encode()))
        stream.close()
        if not fs.rename(unfinished, file_system(self.spark, target)[1]):
            drop_scratch(self.spark, part)
            raise PublishedMeanwhile(f"{target} could not be made")


def _nullable(schema: T.StructType) -> T.StructType:
    """Columns as Parquet gives them back."""
    return T.StructType([T.StructField(f.name, f.dataType) for f in schema])
