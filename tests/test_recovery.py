"""Runs that are repeated or stop midway lose no landed row, and never show half a result. All rows are made up."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stocklane.entities import ENTITIES
from stocklane.operators import dedup, incremental, staging, tables
from stocklane.operators.incremental import SchemaChanged
from stocklane.plans import warehouse
from stocklane.session import FOLDERS_AT_ONCE, write_by
from stocklane.sources import files
from stocklane.sources.files import arrow_uri, list_source_files
from stocklane.sources.ingest import ingest_file_entity
from stocklane.sources.landing import after_landed, raw_scan, read_landing, write_landing
from stocklane.sources.ledger import Ledger
from stocklane.sources.raw import RawTables

LOAD = dt.datetime(2026, 3, 13, 6, 0, 0)
HOUR = dt.timedelta(hours=1)
DAY = dt.timedelta(days=1)


def products(spark, *names, load=LOAD, unit="products"):
    rows = [(f"P{k}", n, "Food", "B", 1.0, "S1", load, "products", unit) for k, n in enumerate(names)]
    return spark.createDataFrame(rows, ENTITIES["products"].raw_schema)


def sales(spark, unit, load, *rows):
    """Rows of one day's table: id, product, amount, days since 2026-03-01."""
    day = 86_400_000_000
    first = 1_772_323_200_000_000
    found = [(i, p, "ST1", 1, a, a, 0.0, first + d * day, load, "store_sales", unit) for i, p, a, d in rows]
    return spark.createDataFrame(found, ENTITIES["store_sales"].raw_schema)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_retry_gets_a_later_stamp(spark, tmp_path):
    landing = str(tmp_path)
    assert after_landed(spark, landing, LOAD) == LOAD
    write_landing(products(spark, "Tea"), landing, "products")
    assert after_landed(spark, landing, LOAD) == LOAD + dt.timedelta(microseconds=1)
    assert after_landed(spark, landing, LOAD + DAY) == LOAD + DAY


def test_a_unit_written_again_on_a_later_date_replaces_its_rows(spark, tmp_path):
    landing = str(tmp_path)
    write_landing(products(spark, "Tea", "Mug").unionAll(products(spark, "Pan", unit="other")), landing, "products")
    write_landing(products(spark, "Cup", load=LOAD + DAY), landing, "products")
    found = {(r["product_name"], r["ingested_at"].day) for r in read_landing(spark, landing, "products").collect()}
    assert found == {("Cup", 14), ("Pan", 13)}
    assert [r["product_name"] for r in raw_scan(spark, landing, "products", after=LOAD).collect()] == ["Cup"]


def test_a_unit_of_a_stopped_write_is_never_read(spark, tmp_path, monkeypatch):
    landing = str(tmp_path)
    write_landing(products(spark, "Pan", unit="other"), landing, "products")

    def stops(self, records):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(Ledger, "append", stops)
        with pytest.raises(KeyboardInterrupt):
            write_landing(products(spark, "Tea", "Mug"), landing, "products")
    assert len(os.listdir(tmp_path / "products")) == 2  # the stopped write's rows are there
    assert [r["product_name"] for r in raw_scan(spark, landing, "products").collect()] == ["Pan"]
    write_landing(products(spark, "Tea", "Mug", load=LOAD + DAY), landing, "products")
    assert raw_scan(spark, landing, "products").count() == 3


def test_stored_tables_change_together_or_not_at_all(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    raw = {e: spark.createDataFrame([], ENTITIES[e].raw_schema) for e in ENTITIES} | {"products": products(spark, "Tea")}
    warehouse.full_refresh(spark, raw.__getitem__, root)
    before = warehouse.Warehouse(spark, root).model_view("dim_products")
    raw["products"] = products(spark, "Tea", "Mug", load=LOAD + HOUR)

    def stops(self):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(tables.Change, "publish", stops)
        for run in (warehouse.full_refresh, warehouse.refresh):
            with pytest.raises(KeyboardInterrupt):
                run(spark, raw.__getitem__, root)
    assert {m: df.count() for m, df in warehouse.Warehouse(spark, root).snapshot().items() if df.count()} == {"stg_products": 1, "dim_products": 1}
    assert warehouse.refresh(spark, raw.__getitem__, root)["stg_products"]
    assert warehouse.Warehouse(spark, root).read("dim_products").count() == 2
    assert before.count() == 1  # a reader from before the release still has its rows
    number = tables.TableStore(spark, root).number()
    assert not any(warehouse.refresh(spark, raw.__getitem__, root).values())
    assert tables.TableStore(spark, root).number() == number


def test_stored_tables_are_packed(spark, tmp_path):
    day = F.date_add(F.lit(dt.date(2026, 3, 1)), (F.col("id") % 5).cast("int"))
    rows, store = spark.range(100).withColumn("day", day), tables.TableStore(spark, str(tmp_path))
    for merge in (False, True):
        change = store.change()
        if merge:
            change.upsert("t", rows.where("id < 50"), ["id"], "day")
        else:
            change.replace("t", rows, "day")
        change.publish()
        files = store.read("t").inputFiles()
        codecs = {pq.ParquetFile(f.removeprefix("file://")).metadata.row_group(0).column(0).compression for f in files}
        assert codecs == {"ZSTD"}
    assert sorted(r["id"] for r in store.read("t").collect()) == list(range(100))


def test_of_many_merged_keys_only_those_that_may_be_stored_are_compared_whole(spark, tmp_path, monkeypatch):
    schema, day, compared = "k string, n long, day date", dt.date(2026, 3, 1), []
    store = tables.TableStore(spark, str(tmp_path))
    change = store.change()
    change.replace("t", spark.createDataFrame([("a", 0, day), ("b", 0, day), (None, 0, day)], schema), "day")
    change.publish()

    def matches_key(left, right, keys):
        compared.append(right.count())
        return incremental.matches_key(left, right, keys)

    monkeypatch.setattr(tables, "KEYS_SENT_TO_ALL", 5)
    monkeypatch.setattr(tables, "matches_key", matches_key)
    change = store.change()
    change.upsert("t", spark.createDataFrame([(k, 1, day) for k in ["a", None, *map(str, range(50))]], schema), ["k"], "day")
    change.publish()
    assert max(compared) == 2
    assert rows_of(store.read("t").groupBy("n").count()) == [(0, 1), (1, 52)]


def test_upserts_move_rows_between_days_and_refuse_other_columns(spark, tmp_path):
    store = tables.TableStore(spark, str(tmp_path))
    schema = "k long, v string, day date"

    def merge(rows, gone=None):
        change = store.change()
        change.upsert("t", spark.createDataFrame(rows, schema), ["k"], "day", None if gone is None else spark.createDataFrame(gone, "k long"))
        change.publish()
        return rows_of(store.read("t"))

    one, two = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    assert merge([(1, "a", one), (2, "b", one), (None, "n", None)]) == rows_of(spark.createDataFrame([(1, "a", one), (2, "b", one), (None, "n", None)], schema))
    assert merge([(1, "c", two), (None, "m", None)]) == rows_of(spark.createDataFrame([(1, "c", two), (2, "b", one), (None, "m", None)], schema))
    assert merge([(2, "d", two)]) == rows_of(spark.createDataFrame([(1, "c", two), (2, "d", two), (None, "m", None)], schema))
    assert merge([(3, "e", one)], [(2,), (9,)]) == rows_of(spark.createDataFrame([(1, "c", two), (3, "e", one), (None, "m", None)], schema))
    assert merge([], [(1,), (3,), (None,)]) == []
    with pytest.raises(SchemaChanged):
        store.change().upsert("t", spark.createDataFrame([(1,)], "k long"), ["k"], "day")


def test_a_second_writer_does_not_undo_the_first(spark, tmp_path):
    store = tables.TableStore(spark, str(tmp_path))
    late, first = store.change(), store.change()
    first.replace("a", spark.range(3))
    first.publish()
    late.replace("b", spark.range(1))
    with pytest.raises(tables.PublishedMeanwhile):
        late.publish()
    assert store.read("a").count() == 3 and store.read("b") is None


def test_a_withdrawn_unit_leaves_no_trace(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "stored")
    days = [
        sales(spark, "sales_1", LOAD, ("a", "P0", 1.0, 0), ("b", "P0", 2.0, 0), (None, "P0", 9.0, 0)),
        sales(spark, "sales_2", LOAD + DAY, ("a", "P0", 5.0, 4), ("c", "P0", 3.0, 1), (None, "P0", 8.0, 1)),
        sales(spark, "sales_3", LOAD + 2 * DAY, ("c", "P0", 4.0, 2), ("d", "P0", 7.0, 2)),
    ]
    for rows in days:
        write_landing(rows, landing, "store_sales")
    write_landing(products(spark, "Tea"), landing, "products")
    raw = RawTables(spark, landing, landing=True)
    warehouse.refresh(spark, raw, root)
    stored = warehouse.Warehouse(spark, root)
    assert stored.read("fct_sales").where("transaction_id = 'a'").first()["sale_amount"] == 5.0

    wanted = str(tmp_path / "wanted")
    warehouse.refresh(spark, lambda e: raw(e).where("_unit != 'sales_2'"), wanted)
    for _ in range(2):
        warehouse.withdraw_unit(spark, landing, root, "store_sales", "sales_2")
        for model in ("stg_store_sales", "fct_sales"):
            assert rows_of(stored.model_view(model)) == rows_of(warehouse.Warehouse(spark, wanted).model_view(model))
    warehouse.withdraw_unit(spark, landing, root, "store_sales", "never landed")
    assert {r["unit"] for r in Ledger(spark, landing, "store_sales").units().collect()} == {"sales_1", "sales_3"}
    write_landing(days[1].withColumn("_ingested_at", F.lit(LOAD + 3 * DAY).cast("timestamp_ntz")), landing, "store_sales")
    warehouse.refresh(spark, raw, root)
    assert stored.read("fct_sales").count() == 5


def inventory_file(folder, unit, *rows, columns=None):
    names = columns or ENTITIES["inventory"].column_names
    folder.mkdir(parents=True, exist_ok=True)
    (folder / f"{unit}.csv").write_text("\n".join([",".join(names), *(",".join(map(str, r)) for r in rows)]) + "\n")


def test_corrected_files_replace_their_rows_and_empty_ones_land_once(spark, tmp_path):
    files, landing, root = tmp_path / "inventory", str(tmp_path / "landing"), str(tmp_path / "stored")
    inventory_file(files, "one", ("P1", "W1", 5, 2, "2026-03-01"), ("P2", "W1", 6, 2, "2026-03-01"))
    inventory_file(files, "two", ("P1", "W1", 7, 2, "2026-03-01"), ("P3", "W1", 8, 2, "2026-03-02"))
    inventory_file(files, "empty")

    def run(load):
        report = ingest_file_entity(spark, str(tmp_path), landing, "inventory", load, corrected=True)
        warehouse.refresh(spark, RawTables(spark, landing, landing=True), root, ["stg_inventory"], [])
        stored = warehouse.Warehouse(spark, root).read("stg_inventory")
        return {s.unit: (s.status, s.rows_landed) for s in report}, {(r["product_id"], r["quantity_available"]) for r in stored.collect()}

    status, stored = run(LOAD)
    assert status == {"one": ("landed", 2), "two": ("landed", 2), "empty": ("landed", 0)}
    assert stored == {("P1", 7), ("P2", 6), ("P3", 8)}
    inventory_file(files, "two", ("P4", "W1", 10, 2, "2026-03-02"))
    status, stored = run(LOAD + HOUR)
    assert status == {"one": ("skipped", 0), "two": ("landed", 1), "empty": ("skipped", 0)}
    assert stored == {("P1", 5), ("P2", 6), ("P4", 10)}
    inventory_file(files, "two", (1, 2), columns=["product_id", "warehouse_id"])
    for _ in range(2):
        status, stored = run(LOAD + 2 * HOUR)
        assert status["two"] == ("rejected", 0) and stored == {("P1", 5), ("P2", 6), ("P4", 10)}


def test_files_of_any_name_are_listed_and_unreadable_ones_reported(spark, tmp_path):
    for name in ("_b", ".c", "d"):
        inventory_file(tmp_path / "inventory", name, ("P1", "W1", 5, 2, "2026-03-01"))
    (tmp_path / "inventory" / "none.csv").write_text("")
    listed = {r["path"] for r in list_source_files(spark, str(tmp_path), "inventory").collect()}
    assert listed == {"inventory/_b.csv", "inventory/.c.csv", "inventory/d.csv"}
    report = ingest_file_entity(spark, str(tmp_path), str(tmp_path / "landing"), "inventory", LOAD)
    assert {s.unit: s.status for s in report} == {"_b": "rejected", ".c": "rejected", "d": "landed"}


def shipment_file(folder, name, text=None):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(text or json.dumps([dict.fromkeys(ENTITIES["shipments"].column_names, "1")] * 2))


def test_a_damaged_document_is_rejected_with_a_reason(spark, tmp_path):
    shipment_file(tmp_path / "shipments", "shipments_2026_03_12.json", '[{"shipment_id": "S1", "product')
    (status,) = ingest_file_entity(spark, str(tmp_path), str(tmp_path / "landing"), "shipments", LOAD)
    assert (status.status, status.rows_landed) == ("rejected", 0)
    assert status.error


@pytest.mark.parametrize("entity", ["shipments", "inventory"])
def test_a_file_with_blanks_in_its_name_lands_once(spark, tmp_path, entity):
    spec = ENTITIES[entity]
    folder = tmp_path / entity
    folder.mkdir()
    names = spec.source_schema.names
    text = json.dumps([dict.fromkeys(names, "1")]) if spec.extension == ".json" else ",".join(names) + "\n" + ",".join("1" for _ in names) + "\n"
    (folder / f"late 50%+{spec.extension}").write_text(text)
    for expected in (("late 50%+", "landed", 1), ("late 50%+", "skipped", 0)):
        (status,) = ingest_file_entity(spark, str(tmp_path), str(tmp_path / "landing"), entity, LOAD)
        assert (status.unit, status.status, status.rows_landed) == expected


def test_headers_are_read_by_escaped_uris():
    assert arrow_uri("s3a://raw/inventory/a b.csv") == "s3://raw/inventory/a%20b.csv"
    assert arrow_uri("file:/raw/50%.csv") == "file:///raw/50%25.csv"
    assert arrow_uri("/raw/a b.csv") == "/raw/a b.csv"


def test_facts_are_built_where_staged_rows_lie_unless_dimensions_are_large(spark, tmp_path, monkeypatch):
    raw = {e: spark.createDataFrame([], ENTITIES[e].raw_schema) for e in ENTITIES}
    raw |= {"products": products(spark, "Tea"), "store_sales": sales(spark, "sales", LOAD, ("a", "P0", 1.0, 0), ("b", "P1", 2.0, 1))}
    warehouse.refresh(spark, raw.__getitem__, str(tmp_path))
    found, shuffled = [], []
    for most in (warehouse.SENT_TO_ALL, 0):
        monkeypatch.setattr(warehouse, "SENT_TO_ALL", most)
        run = warehouse.Refresh(spark, raw.__getitem__, str(tmp_path))
        rows, gathered = run._fact("fct_sales", run.model("stg_store_sales"))
        found.append(rows_of(rows.select("transaction_id", "product_name", "sale_date")))
        shuffled.append(not gathered)
    assert found[0] == found[1] == [("a", "Tea", dt.date(2026, 3, 1)), ("b", None, dt.date(2026, 3, 2))]
    assert shuffled == [False, True]


def test_first_builds_compare_only_rows_of_restated_keys(spark, tmp_path, monkeypatch):
    """The keys "a" and NULL come twice; all ways to store the rows give the latest of each key."""
    loads = sales(spark, "s1", LOAD, ("a", "P0", 1.0, 0), ("b", "P1", 2.0, 0), (None, "P1", 3.0, 1)).unionByName(
        sales(spark, "s2", LOAD + DAY, ("a", "P0", 5.0, 1), ("c", "P1", 6.0, 1), (None, "P2", 7.0, 0))
    )
    compared, pick = [], dedup.latest_per_key
    monkeypatch.setitem(
        staging.STAGING, "stg_store_sales",
        ("store_sales", lambda raw, how=pick: compared.append(raw.count() if how is pick else 0) or staging.stage_store_sales(raw, how), ("transaction_id",)),
    )
    for k, (hashes, rows) in enumerate([(9, 1), (9, 5000), (0, 1)]):
        monkeypatch.setattr(warehouse, "HASHES_SENT_TO_ALL", hashes)
        monkeypatch.setattr(warehouse, "ROWS_IN_FILE", rows)
        compared.clear()
        warehouse.refresh(spark, lambda e: loads, str(tmp_path / str(k)), ["stg_store_sales"], [])
        found = warehouse.Warehouse(spark, str(tmp_path / str(k))).read("stg_store_sales")
        assert rows_of(found.select("transaction_id", "sale_amount")) == [("a", 5.0), ("b", 2.0), ("c", 6.0), (None, 7.0)]
        assert sum(compared) == (4 if hashes else 6)


def test_merges_leave_other_rows_where_they_lie(spark, tmp_path, monkeypatch):
    """Only the batch is dealt out anew, unless many keys are lost or many files are left."""
    spec, store = warehouse.STAGING_TABLES["stg_store_sales"], tables.TableStore(spark, str(tmp_path))
    rows = [spec.placed(staging.stage_store_sales(sales(spark, "s", LOAD, *r))) for r in ([("a", "P", 1.0, 0), ("b", "P", 2.0, 0)], [("a", "P", 3.0, 1)])]
    change = store.change()
    change.upsert(spec.path, rows[0], spec.keys, spec.partition)
    change.publish()
    tops, merged = [], tables.Change._merged

    def noted(*args):
        found = merged(*args)
        tops.append(found._jdf.queryExecution().analyzed().nodeName())
        return found

    monkeypatch.setattr(tables.Change, "_merged", noted)
    for name, most in (("MOST_FILES", 8), ("MOST_FILES", 0), ("KEYS_SENT_TO_ALL", 0)):
        monkeypatch.setattr(tables, name, most)
        change = store.change()
        change.upsert(spec.path, rows[1], spec.keys, spec.partition)
        assert rows_of(change.read(spec.path).select("transaction_id", "sale_amount")) == [("a", 3.0), ("b", 2.0)]
    assert tops == ["Union", "RebalancePartitions", "RebalancePartitions"]


def test_files_land_without_moving_rows_between_tasks(spark, tmp_path, monkeypatch):
    """The file is made up for the test."""
    folder, hints = tmp_path / "files" / "warehouses", []
    folder.mkdir(parents=True)
    (folder / "w.csv").write_text("warehouse_id,city,state\nW1,Lagos,LA\nW2,Abuja,FC\n")
    hint = type(spark.range(1)).hint
    monkeypatch.setattr(type(spark.range(1)), "hint", lambda df, *args: hints.append(args) or hint(df, *args))
    report = ingest_file_entity(spark, str(tmp_path / "files"), str(tmp_path / "landing"), "warehouses", LOAD)
    assert [(s.status, s.rows_landed) for s in report] == [("landed", 2)]
    assert not hints
    assert raw_scan(spark, str(tmp_path / "landing"), "warehouses").count() == 2


def test_tasks_write_several_folders_without_sorting_their_rows(spark, tmp_path, monkeypatch):
    setting, used = "spark.sql.maxConcurrentOutputFileWriters", []
    usual, writer = spark.conf.get(setting), type(spark.range(1).write)
    parquet = writer.parquet
    monkeypatch.setattr(writer, "parquet", lambda *args, **kwargs: used.append(spark.conf.get(setting)) or parquet(*args, **kwargs))
    days = FOLDERS_AT_ONCE + 6  # more than a task writes at once
    rows = spark.range(0, 10 * days, 1, 1).select("id", (F.col("id") % days).alias("day"))
    write_by(rows, ["day"], str(tmp_path / "direct"))
    assert rows_of(spark.read.parquet(str(tmp_path / "direct"))) == rows_of(rows)
    change = tables.TableStore(spark, str(tmp_path / "stored")).change()
    change.replace("t", rows, "day")
    assert used == [str(FOLDERS_AT_ONCE)] * 2
    assert rows_of(change.read("t")) == rows_of(rows)
    assert spark.conf.get(setting) == usual


def test_only_rejected_documents_are_parsed_again(spark, tmp_path, monkeypatch):
    """The documents are made up for the test; two share a name, and one of these is damaged."""
    whole = json.dumps([dict.fromkeys(ENTITIES["shipments"].column_names, "1")] * 2)
    for place, text in {"a.json": whole, "b.json": whole, "short.json": '[{"shipment_id": "1"}]', "x/c.json": whole, "y/c.json": "[{"}.items():
        path = tmp_path / "shipments" / place
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    parsed, parse = [], files.json_documents
    monkeypatch.setattr(files, "json_documents", lambda spark, paths: parsed.append(sorted(os.path.basename(p) for p in paths)) or parse(spark, paths))
    report = ingest_file_entity(spark, str(tmp_path), str(tmp_path / "landing"), "shipments", LOAD)
    found = sorted((s.unit, s.status, s.rows_landed, bool(s.missing)) for s in report)
    assert found == [("a", "landed", 2, False), ("b", "landed", 2, False), ("c", "landed", 2, False), ("c", "rejected", 0, False), ("short", "rejected", 0, True)]
    assert parsed == [["c.json", "c.json"], ["a.json", "b.json", "c.json", "short.json"], ["short.json"]]
    assert raw_scan(spark, str(tmp_path / "landing"), "shipments").count() == 6
