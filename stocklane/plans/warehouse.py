"""The stored star schema: build, catch up with the landing zone, rebuild in full, publish.

Tables are kept by ``stocklane.operators.tables`` under ``staging/{model}`` and ``analytics/{model}``.
Each run stages all its changes and publishes them in one release, so readers always see the 14 models
of one build. In a run:

* staging tables take the raw rows loaded after their own mark; where the landing ledger shows that a
  unit was withdrawn or landed again, the keys of its old rows return to their latest remaining version;
* dimensions are rewritten in full from staging;
* facts are rebuilt for exactly the keys that changed in staging.

Large tables are partitioned by a date, so a run rewrites only the days it touches (``_day`` is such a
date, which readers do not see). A run without changes publishes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklane.operators import marts, staging
from stocklane.operators.dedup import key_hash, repeated_keys
from stocklane.operators.incremental import high_water_filter, high_water_mark, matches_key
from stocklane.operators.tables import Change, TableStore
from stocklane.plans.models import StarSchema
from stocklane.session import CODEC, drop_scratch, scratch_path
from stocklane.sources.landing import raw_scan, rows_of
from stocklane.sources.ledger import Ledger
from stocklane.sources.raw import RawTables

RawLookup = Callable[[str], DataFrame] | RawTables


@dataclass(frozen=True)
class StoredModel:
    name: str
    namespace: str
    keys: tuple[str, ...]
    columns: tuple[str, ...]
    partition: str | None = None
    partition_of: str | None = None  # derive the partition as the date of this column
    seldom_restated: bool = False  # most keys occur in one raw row

    @property
    def path(self) -> str:
        return f"{self.namespace}/{self.name}"

    def placed(self, df: DataFrame) -> DataFrame:
        """``df`` with the partition column that it is stored by."""
        return df if self.partition_of is None else df.withColumn(self.partition, F.to_date(self.partition_of))


def _staging(name: str, partition: str | None = None, partition_of: str | None = None) -> StoredModel:
    return StoredModel(name, "staging", staging.STAGING[name][2], staging.COLUMNS[name], partition, partition_of)


STAGING_TABLES = {name: _staging(name) for name in staging.STAGING}
STAGING_TABLES["stg_inventory"] = _staging("stg_inventory", "snapshot_date")
STAGING_TABLES["stg_store_sales"] = replace(_staging("stg_store_sales", "_day", "transaction_timestamp"), seldom_restated=True)
STAGING_TABLES["stg_shipments"] = _staging("stg_shipments", "_day", "shipment_date")

FACT_TABLES = {
    "fct_sales": StoredModel("fct_sales", "analytics", ("transaction_id",), tuple(marts.FCT_SALES_COLUMNS), "sale_date"),
    "fct_shipments": StoredModel(
        "fct_shipments", "analytics", ("shipment_id",), tuple(marts.FCT_SHIPMENTS_COLUMNS), "_day", "shipment_date"
    ),
    "fct_inventory": StoredModel(
        "fct_inventory",
        "analytics",
        ("product_id", "warehouse_id", "snapshot_date"),
        tuple(marts.FCT_INVENTORY_COLUMNS),
        "snapshot_date",
    ),
}
FACT_SOURCES = {"fct_sales": "stg_store_sales", "fct_shipments": "stg_shipments", "fct_inventory": "stg_inventory"}

#: Dimensions with files of at most so many bytes are sent to every task that builds facts.
SENT_TO_ALL = 16 << 20
#: Up to so many hashes of restated keys are sent to every task that stages raw rows.
HASHES_SENT_TO_ALL = 5_000_000
#: Tasks store rows where they read them if the files get so many rows on average.
ROWS_IN_FILE = 5_000

DIMENSION_TABLES = ["dim_products", "dim_suppliers", "dim_warehouses", "dim_stores"]
#: The staging tables that each dimension is built from.
DIMENSION_SOURCES = ("stg_products", "stg_suppliers", "stg_warehouses", "stg_store_locations")

#: Staging tables of the star schema; purchase orders are stored on their own.
STAR_STAGING = [m for m in STAGING_TABLES if m != "stg_purchase_orders"]
ALL_MODELS = STAR_STAGING + DIMENSION_TABLES + list(FACT_TABLES)


def stored_path(model: str) -> str:
    return f"{'staging' if model.startswith('stg_') else 'analytics'}/{model}"


def published(model: str, df: DataFrame) -> DataFrame:
    """A stored model with exactly its published columns, in order."""
    spec = STAGING_TABLES.get(model) or FACT_TABLES.get(model)
    return df.select(*spec.columns) if spec else df


class Warehouse:
    """Readers' view of the stored models under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.root = self.store.root

    def stored(self, model: str) -> DataFrame | None:
        """The stored table without hidden partition columns (None if never built)."""
        df = self.store.read(stored_path(model))
        return None if df is None else df.drop("_day")

    def read(self, model: str) -> DataFrame:
        df = self.stored(model)
        if df is None:
            raise FileNotFoundError(f"{model} has not been built under {self.root}")
        return df

    def model_view(self, model: str) -> DataFrame:
        return published(model, self.read(model))

    def snapshot(self) -> dict[str, DataFrame]:
        """All stored models of one release, however long they are read."""
        tables = self.store.tables()
        return {m: published(m, self.store.rows(stored_path(m), tables[stored_path(m)])) for m in ALL_MODELS if stored_path(m) in tables}


class Refresh:
    """One run over stored models: rows staged on the way, and the release that ends it."""

    def __init__(self, spark: SparkSession, raw: RawLookup, root: str):
        self.spark, self.raw = spark, raw
        self.change: Change = TableStore(spark, root).change()
        #: Keys that changed in each staging table.
        self.touched: dict[str, DataFrame] = {}
        self._scratch: list[str] = []
        self._rows: dict[tuple[str, bool], DataFrame] = {}

    def once(self, df: DataFrame) -> DataFrame:
        """``df`` computed once, into the checkpoint folder, until the run ends."""
        path = scratch_path(self.spark, "refresh")
        self._scratch.append(path)
        df.write.parquet(path, compression=CODEC)
        return self.spark.read.schema(df.schema).parquet(path)

    def end(self) -> None:
        for path in self._scratch:
            drop_scratch(self.spark, path)
        self._scratch = []

    def rows_touched(self, name: str, before: bool = False) -> DataFrame | None:
        """A model's rows that this run rewrites: as they are now, or as they were. None if untouched.

        They are searched once; ask for them when the model's change is staged."""
        if (name, before) in self._rows:
            return self._rows[name, before]
        path = stored_path(name)
        df = self.change.store.rows(path, self.change.current.get(path) if before else self.change.table(path))
        if name in DIMENSION_TABLES:
            return df if path in self.change.staged else None
        keys = self.touched.get(FACT_SOURCES.get(name, name))
        if df is None or keys is None:
            return None
        spec = STAGING_TABLES.get(name) or FACT_TABLES[name]
        found = self._rows[name, before] = self.once(published(name, df.join(keys, matches_key(df, keys, spec.keys), "left_semi")))
        return found

    def model(self, name: str) -> DataFrame:
        df = self.change.read(stored_path(name))
        if df is None:
            raise FileNotFoundError(f"{name} has not been built under {self.change.store.root}")
        return published(name, df)

    def _since(self, entity: str, mark: dt.datetime | None) -> DataFrame:
        """Raw rows loaded after ``mark``; of a landing zone, only later units are opened."""
        if isinstance(self.raw, RawTables):
            return self.raw.since(entity, mark)
        return high_water_filter(self.raw(entity), mark)

    def _undone(self, entity: str, applied: int) -> tuple[int, DataFrame | None]:
        """The ledger's latest number, and rows of units withdrawn or replaced since ``applied``."""
        if not isinstance(self.raw, RawTables) or not self.raw.landing:
            return 0, None
        ledger = Ledger(self.spark, self.raw.root, entity)
        number = ledger.number()
        if not applied or number == applied:
            return number, None
        now = ledger.latest().where(F.col("number") > applied).select("unit")
        old = ledger.latest(until=applied).where("load is not null").join(now, "unit", "left_semi")
        return number, None if old.isEmpty() else rows_of(self.spark, self.raw.root, entity, old)

    def stage(self, name: str) -> bool:
        """Bring one staging table up to date; returns whether anything changed."""
        entity, transform, _ = staging.STAGING[name]
        spec = STAGING_TABLES[name]
        table = self.change.table(spec.path)
        mark, applied = (table.loaded_until, table.applied) if table else (None, 0)
        number, undone = self._undone(entity, applied)
        new, gone = self._since(entity, mark), None
        if undone is not None:
            # keys of old rows are rebuilt from all rows that remain, together with the new ones
            gone = self.once(transform(undone.unionByName(new, allowMissingColumns=True).select(*new.columns)).select(*spec.keys))
            remaining = raw_scan(self.spark, self.raw.root, entity)
            sought = gone.select(*[F.col(k).alias(f"sought_{k}") for k in spec.keys])
            same = [F.col(f"sought_{k}").eqNullSafe(raw) for k, raw in zip(spec.keys, staging.raw_key(name), strict=True)]
            batch = self._batch(spec, transform(remaining.join(sought, reduce(and_, same), "left_semi")))
        elif table is None:
            self.whole_stage(name, new, number)
            self.touched[name] = self.change.read(spec.path).select(*spec.keys)
            return True
        else:
            batch = self._batch(spec, transform(new))
        latest = high_water_mark(batch, "ingested_at")
        if latest is None and gone is None:
            return False
        self.change.upsert(spec.path, batch, spec.keys, spec.partition, gone, latest, number, gathered=True)
        self.touched[name] = batch.select(*spec.keys) if gone is None else gone
        self._rows[name, False] = published(name, batch)  # all rows that the touched keys have now
        return True

    def _batch(self, spec: StoredModel, rows: DataFrame) -> DataFrame:
        """Rows to merge, stored by date, so that neither the model nor its fact needs to sort them again."""
        rows = spec.placed(rows)
        return self.once(rows if spec.partition is None else rows.hint("rebalance", spec.partition))

    def whole_stage(self, name: str, raw: DataFrame, applied: int) -> None:
        """Build a staging table from all raw rows.

        Where most keys occur once, only rows of the others are compared; the rest need no shuffle,
        unless they lie in such an order that each task would write many small files."""
        transform, spec = staging.STAGING[name][1], STAGING_TABLES[name]
        keys, gathered = staging.raw_key(name), False
        rows = None
        if spec.seldom_restated:
            repeated = self.once(repeated_keys(raw, keys))
            if repeated.count() <= HASHES_SENT_TO_ALL:
                hashed, repeated = raw.withColumn("key_hash", key_hash(keys)), F.broadcast(repeated)
                single = spec.placed(transform(hashed.join(repeated, "key_hash", "left_anti").select(*raw.columns), staging.picked_before))
                several = spec.placed(transform(hashed.join(repeated, "key_hash", "left_semi").select(*raw.columns)))
                gathered = _in_few_files(spec.placed(transform(raw, staging.picked_before)), spec.partition)
                rows = single.unionByName(several.hint("rebalance", spec.partition) if gathered else several)
        self.change.replace(spec.path, spec.placed(transform(raw)) if rows is None else rows, spec.partition, applied=applied, gathered=gathered)
        self.change.set_mark(spec.path, high_water_mark(self.change.read(spec.path), "ingested_at"))

    def dimensions(self) -> None:
        """Rewrite the four dimensions in full from staging."""
        stg = {n: self.model(n) for n in DIMENSION_SOURCES}
        dims = {
            "dim_products": marts.dim_products(stg["stg_products"], stg["stg_suppliers"]),
            "dim_suppliers": marts.dim_suppliers(stg["stg_suppliers"]),
            "dim_warehouses": marts.dim_warehouses(stg["stg_warehouses"]),
            "dim_stores": marts.dim_stores(stg["stg_store_locations"]),
        }
        for name, df in dims.items():
            self.change.replace(stored_path(name), df)

    def _lookup(self, name: str) -> tuple[DataFrame, bool]:
        """A dimension, and whether it is small enough to be sent to every task."""
        path = stored_path(name)
        small = self.change.store.size(path, self.change.table(path)) <= SENT_TO_ALL
        return (F.broadcast(self.model(name)) if small else self.model(name)), small

    def _fact(self, name: str, staged: DataFrame) -> tuple[DataFrame, bool]:
        """A fact's rows, and whether they stay in the tasks that read ``staged``."""
        products, small = self._lookup("dim_products")
        places, few = self._lookup("dim_stores" if name == "fct_sales" else "dim_warehouses")
        return getattr(marts, name)(staged, products, places), small and few

    def whole_fact(self, name: str) -> None:
        """Build a fact from all staged rows. These are stored by the same date as the fact, so they
        need no shuffle unless a dimension is too large to be sent to all tasks."""
        spec = FACT_TABLES[name]
        rows, gathered = self._fact(name, self.model(FACT_SOURCES[name]))
        self.change.replace(spec.path, spec.placed(rows), spec.partition, gathered=gathered)

    def fact(self, name: str) -> None:
        """Rebuild the fact's rows whose keys changed in staging, or all if it was never built."""
        spec, source = FACT_TABLES[name], FACT_SOURCES[name]
        if self.change.table(spec.path) is None:
            self.whole_fact(name)
        elif source in self.touched:
            rows, gathered = self._fact(name, self.rows_touched(source))
            self.change.upsert(spec.path, self.once(spec.placed(rows)), spec.keys, spec.partition, self.touched[source], gathered=gathered)


def _in_few_files(rows: DataFrame, partition: str) -> bool:
    """Whether tasks that write ``rows`` where they read them make files of a fair size."""
    files = rows.groupBy(F.spark_partition_id().alias("task"), partition).count()
    return (files.agg(F.avg("count")).first()[0] or 0) >= ROWS_IN_FILE


def refresh(
    spark: SparkSession,
    raw: RawLookup,
    root: str,
    staging_models: list[str] | None = None,
    facts: list[str] | None = None,
    finish: Callable[[Refresh], None] = lambda run: None,
) -> dict[str, bool]:
    """Bring stored models up to date in one release; returns which staging tables changed.

    All models by default; otherwise the named ones, with the dimensions if their sources are stored.
    ``finish`` may add tables that follow from the others to the same release."""
    run = Refresh(spark, raw, root)
    try:
        changed = {name: run.stage(name) for name in (STAR_STAGING if staging_models is None else staging_models)}
        sources = [run.change.table(stored_path(n)) for n in DIMENSION_SOURCES]
        if all(sources) and (any(changed.get(n) for n in DIMENSION_SOURCES) or run.change.table(stored_path("dim_products")) is None):
            run.dimensions()
        for name in list(FACT_TABLES) if facts is None else facts:
            run.fact(name)
        finish(run)
        run.change.publish()
    finally:
        run.end()
    return changed


def build_star_schema(spark: SparkSession, raw: RawLookup, root: str) -> DataFrame:
    """Build or refresh the 14 stored models in dependency order; returns ``model``, ``rows``
    read back from storage."""
    refresh(spark, raw, root)
    return model_counts(Warehouse(spark, root))


def model_counts(wh: Warehouse) -> DataFrame:
    parts = [df.select(F.lit(m).alias("model")).groupBy("model").count() for m, df in wh.snapshot().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    counts = {r["model"]: r["count"] for r in out.collect()}
    return wh.spark.createDataFrame([(m, int(counts.get(m, 0))) for m in ALL_MODELS], "model string, rows bigint")


def full_refresh(spark: SparkSession, raw: RawLookup, root: str) -> None:
    """Rebuild every staging table, dimension and fact from all raw rows, so fact attributes
    follow the current dimensions. Readers keep the old 14 tables until all new ones are
    written; a run that stops before that changes nothing for them."""
    run = Refresh(spark, raw, root)
    try:
        for name in STAR_STAGING:
            entity = staging.STAGING[name][0]
            run.whole_stage(name, StarSchema(raw).raw(entity), run._undone(entity, 0)[0])
        run.dimensions()
        for name in FACT_TABLES:
            run.whole_fact(name)
        run.change.publish()
    finally:
        run.end()


def withdraw_unit(spark: SparkSession, landing_root: str, root: str, entity: str, unit: str) -> None:
    """Take back a landed unit: its rows leave the landing zone and the stored tables, and keys that
    it had restated return to their latest remaining version.

    The unit is pending again for the next landing run. Withdrawing an unknown unit changes nothing;
    withdrawing one again only finishes what a stopped run left."""
    Ledger(spark, landing_root, entity).withdraw(unit)
    tables = TableStore(spark, root).tables()
    models = [m for m, (e, _, _) in staging.STAGING.items() if e == entity and stored_path(m) in tables]
    facts = [f for f, source in FACT_SOURCES.items() if source in models and stored_path(f) in tables]
    refresh(spark, RawTables(spark, landing_root, landing=True), root, models, facts)


def materialize(spark: SparkSession, df: DataFrame, root: str, namespace: str, name: str, as_view: bool = False) -> str:
    """Publish a model as a fully rebuilt stored table ``{namespace}/{name}``, or as a session
    view named ``{namespace}_{name}``. Returns the table's or view's name."""
    if as_view:
        view = f"{namespace}_{name}"
        df.createOrReplaceTempView(view)
        return view
    change = TableStore(spark, root).change()
    change.replace(f"{namespace}/{name}", df)
    change.publish()
    return f"{namespace}/{name}"
