"""The daily job over made-up sources that change between two runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stocklane.entities import ENTITIES
from stocklane.operators import quality
from stocklane.plans import daily
from stocklane.plans.warehouse import Warehouse
from stocklane.sources.database import IngestionFailed, TableReader
from stocklane.sources.ingest import SourceLocations
from stocklane.sources.landing import raw_scan

FIRST = dt.datetime(2026, 3, 1, 6, 0, 0)


class Tables(TableReader):
    """Tables by name; those in ``broken`` fail so many times."""

    def __init__(self, tables, broken=None):
        self.tables, self.broken = tables, broken or {}

    def catalog(self, spark):
        return spark.createDataFrame([("database", "public", t) for t in [*self.tables, "salespeople"]], "system string, container string, object_name string")

    def read(self, spark, table):
        if self.broken.get(table, 0):
            self.broken[table] -= 1
            raise ConnectionError(f"{table} was interrupted")
        rows = [(bytes(15) + bytes([k]), "P1", "ST1", 1, 2.0, 2.0, 0.0, 1_772_323_200_000_000) for k in self.tables[table]]
        return spark.createDataFrame(rows, ENTITIES["store_sales"].source_schema.simpleString()[7:-1].replace("transaction_id:string", "transaction_id:binary").replace(":", " "))


def write(folder, entity, name, *rows):
    path = folder / entity
    path.mkdir(parents=True, exist_ok=True)
    (path / name).write_text("\n".join([",".join(ENTITIES[entity].column_names), *rows]) + "\n")


def test_two_days(spark, tmp_path):
    files, landing, root = tmp_path / "files", str(tmp_path / "landing"), str(tmp_path / "stored")
    write(files, "products", "products.csv", "P1,Tea,Food,B,2.0,S1")
    write(files, "suppliers", "suppliers.csv", "S1,Acme,Food,US")
    write(files, "warehouses", "warehouses.csv", "W1,Austin,TX")
    write(files, "inventory", "inventory_1.csv", "P1,W1,5,2,2026-02-28")
    sheet = tmp_path / "sheet.csv"
    sheet.write_text("store_id,store_name,city,state,region,store_open_date\nST1,Main,,TX,South,5/3/2020\n")
    reader = Tables({"sales_2026_02_28": [1, 2]})
    sources = SourceLocations(str(files), str(sheet), reader)

    def run(load_time):
        """Status of each unit; made-up rows may fail checks, which is not what is tested."""
        found = daily.daily_run(spark, sources, landing, root, load_time, raise_on_failure=False)
        return {(r["entity"], r["unit"]): (r["status"], r["rows_landed"]) for r in found.landing_report.collect()}

    first = run(FIRST)
    assert set(first.values()) == {("landed", 1), ("landed", 2)} and len(first) == 6
    assert raw_scan(spark, landing, "store_locations").first()["city"] is None
    sale = Warehouse(spark, root).read("fct_sales").where("transaction_id like '%01'").first()
    assert (sale["transaction_id"], sale["product_name"], sale["store_region"]) == ("00000000-0000-0000-0000-000000000001", "Tea", "South")

    write(files, "suppliers", "more.csv", "S2,Other,Food,US")
    reader.tables |= {"sales_2026_03_01": [2, 3], "sales_2026_03_02": [4]}
    reader.broken = {"sales_2026_03_01": 2, "sales_2026_03_02": 9}
    with pytest.raises(IngestionFailed, match="sales_2026_03_02"):
        run(FIRST + dt.timedelta(days=1))
    reader.broken = {}
    last = run(FIRST + dt.timedelta(days=2))
    assert last["store_sales", "sales_2026_03_02"] == ("landed", 1) and last["suppliers", "more"] == ("skipped", 0)
    sales = Warehouse(spark, root).read("fct_sales")
    assert sales.count() == 4
    assert spark.table("analytics_analysis_regional_sales").agg(F.sum("total_transactions")).first()[0] == 4
    assert {s for s, _ in run(FIRST + dt.timedelta(days=3)).values()} == {"skipped"}
    write(files, "inventory", "inventory_2.csv", "P1,W1,5,2,")
    with pytest.raises(quality.QualityCheckFailed, match="snapshot_date"):
        daily.daily_run(spark, sources, landing, root, FIRST + dt.timedelta(days=4))
