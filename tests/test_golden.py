"""A small hand-worked dataset through the four reports and the quality checks.

The rows are made up for the test: two suppliers, two products, three warehouses, two
stores, five snapshots, six shipments and four sales, with NULLs, an unknown product, a
store missing from the register, an impossible opening date and a midnight-crossing delay.
"""

import datetime as dt

import pytest

from stocklane.entities import ENTITIES, SOURCE_CATALOG_SCHEMA
from stocklane.operators import dedup, quality, reports
from stocklane.plans.models import StarSchema
from stocklane.sources import catalog

LOAD = dt.datetime(2026, 3, 13, 6, 0, 0)


def _micros(text):
    t = dt.datetime.fromisoformat(text)
    return int((t - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000 + t.microsecond


ROWS = {
    "suppliers": [("SUP1", "Acme", "Food", "US"), ("SUP2", None, None, "DE")],
    "products": [("P1", "Tea", "Food", "B1", 2.5, "SUP1"), ("P2", "Mug", None, None, None, "SUP2")],
    "warehouses": [("W1", "Austin", "TX"), ("W2", "Reno", "NV"), ("W3", "Tampa", "FL")],
    "store_locations": [
        ("ST1", "Main", "Dallas", "TX", "South", "05/03/2020"),
        ("ST2", "Mall", "Waco", "TX", "South", "31/02/2020"),
    ],
    "inventory": [
        ("P1", "W1", 10, 10, "2026-03-10"),
        ("P1", "W1", 30, 10, "2026-03-11"),
        ("P1", "W1", None, 10, "2026-03-12"),
        ("P2", "W1", 5, 2, "2026-03-10"),
        ("P2", "W2", None, None, "2026-03-10"),
    ],
    "shipments": [
        ("SH1", "P1", "ST1", "W1", "UPS", 10, "2026-03-01", "2026-03-05", "2026-03-04"),
        ("SH2", "P1", "ST1", "W1", "DHL", 20, "2026-03-01", "2026-03-05 23:59:00", "2026-03-06 00:01:00"),
        ("SH3", "P1", "ST2", "W1", "UPS", None, "2026-03-01", "2026-03-05", None),
        ("SH4", "P2", "ST1", "W3", "FedEx", 5, "2026-03-01", "2026-03-05", "2026-03-08"),
        ("SH5", "P2", "ST2", "W3", "USPS", 5, "2026-03-01", "2026-03-05", "2026-03-05 18:00:00"),
        ("SH6", "P9", "ST1", "W1", None, 7, "2026-03-01", "2026-03-05", "2026-03-09"),
    ],
    "store_sales": [
        ("TX1", "P1", "ST1", 2, 2.5, 4.5, 0.1, _micros("2026-02-28 23:59:59.999999")),
        ("TX2", "P2", "ST2", 1, 8.0, 8.0, None, _micros("2026-02-10 12:00:00")),
        ("TX3", "P1", "ST1", 4, 2.5, 10.0, 0.0, _micros("2026-03-01 00:00:00")),
        ("TX4", None, None, 1, 3.0, 3.0, 0.0, _micros("2026-02-10 12:00:00")),
    ],
}


@pytest.fixture(scope="module")
def star(spark):
    frames = {}
    for entity, rows in ROWS.items():
        spec = ENTITIES[entity]
        full = [r + (LOAD, entity, entity) for r in rows]
        frames[entity] = spark.createDataFrame(full, spec.raw_schema)
    return StarSchema(frames.__getitem__)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_regional_sales(star):
    assert _rows(reports.regional_sales(star.fct_sales)) == [
        ("South", "TX", dt.date(2026, 2, 1), 2, 2, 3, 12.5, 6.25, 5.0, 2),
        ("South", "TX", dt.date(2026, 3, 1), 1, 1, 4, 10.0, 10.0, 0.0, 1),
        (None, None, dt.date(2026, 2, 1), 1, 1, 1, 3.0, 3.0, 0.0, 1),
    ]


def test_stockout_trends(star):
    assert _rows(reports.stockout_trends(star.fct_inventory)) == [
        ("P2", "Mug", "UNCATEGORISED", "W2", "Reno", 1, 1, 100.0, 0, 0.0),
        ("P1", "Tea", "Food", "W1", "Austin", 3, 2, 66.67, 0, 13.33),
        ("P2", "Mug", "UNCATEGORISED", "W1", "Austin", 1, 0, 0.0, 5, 5.0),
    ]


def test_supplier_performance(star):
    assert _rows(reports.supplier_performance(star.fct_shipments, star.dim_products)) == [
        (None, None, None, 1, 7, 4.0, 0, 0, 1, 0.0),
        ("SUP1", "Acme", "US", 3, 30, 0.0, 1, 1, 1, 33.33),
        ("SUP2", "UNKNOWN", "DE", 2, 10, 1.5, 1, 1, 0, 50.0),
    ]


def test_warehouse_efficiency(star):
    assert _rows(reports.warehouse_efficiency(star.fct_inventory, star.fct_shipments)) == [
        ("W2", "Reno", "NV", 1.0, 0.0, 1.0, None, None, None, None),
        ("W1", "Austin", "TX", 1.33, 15.0, 0.67, 4, 37, 1.33, 25.0),
    ]


def test_opening_dates(star):
    got = dict(_rows(star.dim_stores.select("store_id", "store_open_date")))
    assert got == {"ST1": dt.date(2020, 3, 5), "ST2": None}


def test_exactly_three_checks_fail(star):
    models = {n: star.model(n) for n in [
        "stg_products", "stg_suppliers", "stg_warehouses", "stg_store_locations", "stg_inventory",
        "stg_shipments", "stg_store_sales", "dim_products", "dim_suppliers", "dim_warehouses",
        "dim_stores", "fct_sales", "fct_shipments", "fct_inventory"]}
    report = quality.quality_report(models).collect()
    assert len(report) == 62
    failed = sorted((r["model"], r["column"], r["check"], r["failures"]) for r in report if not r["passed"])
    assert failed == [
        ("fct_sales", "product_id", "relationships", 1),
        ("fct_sales", "store_id", "relationships", 1),
        ("stg_shipments", "carrier", "accepted_values", 1),
    ]
    with pytest.raises(quality.QualityCheckFailed):
        quality.raise_on_failures(report)


def test_dimensions_and_facts(star):
    assert _rows(star.dim_products.select("product_id", "product_name", "supplier_name", "supplier_country").orderBy("product_id")) == [
        ("P1", "Tea", "Acme", "US"),
        ("P2", "Mug", "UNKNOWN", "DE"),
    ]
    assert _rows(star.fct_sales.select("transaction_id", "sale_date", "product_name", "store_region").orderBy("transaction_id")) == [
        ("TX1", dt.date(2026, 2, 28), "Tea", "South"),
        ("TX2", dt.date(2026, 2, 10), "Mug", "South"),
        ("TX3", dt.date(2026, 3, 1), "Tea", "South"),
        ("TX4", dt.date(2026, 2, 10), None, None),
    ]
    assert _rows(star.fct_shipments.select("shipment_id", "delivery_delay_days", "delivery_status", "warehouse_city").orderBy("shipment_id")) == [
        ("SH1", -1, "On Time", "Austin"),
        ("SH2", 1, "Slightly Late", "Austin"),
        ("SH3", None, "Late", "Austin"),
        ("SH4", 3, "Slightly Late", "Tampa"),
        ("SH5", 0, "On Time", "Tampa"),
        ("SH6", 4, "Late", "Austin"),
    ]
    assert _rows(star.fct_inventory.select("product_id", "warehouse_id", "quantity_available", "needs_reorder").orderBy("product_id", "warehouse_id", "snapshot_date")) == [
        ("P1", "W1", 10, True),
        ("P1", "W1", 30, False),
        ("P1", "W1", 0, True),
        ("P2", "W1", 5, False),
        ("P2", "W2", 0, True),
    ]


def test_store_sales_need_no_dimension(star):
    daily = reports.daily_store_sales(star.fct_sales)
    assert "Join" not in daily._jdf.queryExecution().optimizedPlan().toString()
    found = {(r["store_id"], r["sale_date"]): (r["total_transactions"], r["total_revenue"]) for r in daily.collect()}
    assert found == {
        ("ST1", dt.date(2026, 2, 28)): (1, 4.5),
        ("ST2", dt.date(2026, 2, 10)): (1, 8.0),
        ("ST1", dt.date(2026, 3, 1)): (1, 10.0),
        ("UNKNOWN", dt.date(2026, 2, 10)): (1, 3.0),
    }


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_reports_on_stock_and_deliveries(star):
    sales, ships, stock = star.fct_sales, star.fct_shipments, star.fct_inventory
    assert {(r["product_id"], r["warehouse_id"], r["shortfall"]) for r in reports.critical_stock_now(stock).collect()} == {("P1", "W1", 10), ("P2", "W2", 0)}
    quarter = dt.date(2026, 1, 1)
    assert rows(reports.supplier_failure_rate_quarterly(ships, star.dim_products)) == {
        ("SUP1", "Acme", quarter, 3, 1, 33.33), ("SUP2", "UNKNOWN", quarter, 2, 0, 0.0), (None, None, quarter, 1, 1, 100.0),
    }
    delayed = reports.delayed_shipments_by_region(ships, star.dim_stores, dt.datetime(2026, 4, 1))
    assert rows(delayed) == {("South", 1, 0, dt.datetime(2026, 3, 5))}
    assert rows(reports.carrier_performance(ships)) == {
        ("UPS", 2, 1, -1.0, 50.0, 1), ("DHL", 1, 1, 1.0, 0.0, 0), ("FedEx", 1, 1, 3.0, 0.0, 0), ("USPS", 1, 1, 0.0, 100.0, 0), ("UNKNOWN", 1, 1, 4.0, 0.0, 1),
    }
    assert rows(reports.product_sell_through(sales, ships, star.dim_products)) == {
        ("P1", "Tea", 6, 30, 20.0), ("P2", "Mug", 1, 10, 10.0), ("UNKNOWN", None, 1, 0, None), ("P9", None, 0, 7, 0.0),
    }
    cover = reports.days_of_cover(stock, sales, dt.date(2026, 3, 13))
    assert rows(cover) == {("P1", 0, 6 / 28, 0.0), ("P2", 5, 0.0, None)}
    assert rows(reports.shipment_delay_buckets(ships)) == {
        ("SH1", -1, False, "on_time"), ("SH2", 1, True, "1-3 days"), ("SH3", None, None, None),
        ("SH4", 3, True, "1-3 days"), ("SH5", 0, False, "on_time"), ("SH6", 4, True, "4-7 days"),
    }


def test_late_rows_null_keys_and_pending_units(spark):
    day = [(_micros(f"2026-03-0{d} 12:00:00"), unit) for d, unit in ((1, "sales_2026_03_04"), (3, "sales_2026_03_04"), (4, "sales_2026_03_04"), (5, "other"))]
    late = reports.late_arrivals(spark.createDataFrame([*day, (None, "sales_2026_03_04")], "transaction_timestamp long, _unit string"))
    assert rows(late) == {("sales_2026_03_04", 2, 3)}
    assert rows(dedup.drop_null_keys(spark.createDataFrame([(None, 1), ("", 2), ("a", None)], "k string, v long"), ["k"])) == {("", 2), ("a", None)}
    listed = [
        ("inventory", "inventory_1.csv", "object_store", 5), ("inventory", "inventory_10.csv", "object_store", 5), ("inventory", "Inventory_10.csv", "object_store", 5),
        ("inventory", "empty.csv", "object_store", 0), ("shipments", "s.json", "object_store", 5), ("shipments", "s.csv", "object_store", 5),
        ("public", "sales_2026_03_04", "database", None), ("public", "salesX2026_03_05", "database", None), ("audit", "sales_2026_03_05", "database", None),
    ]
    found = [(f"{c}/{n}", s, c, n, b, None, None) for c, n, s, b in listed]
    listing = spark.createDataFrame(found, SOURCE_CATALOG_SCHEMA)
    landed = spark.createDataFrame([("inventory", "inventory_10")], "_source string, _unit string")
    assert {r["source_uri"] for r in catalog.pending_units(listing, {"inventory": landed}).collect()} == {
        "inventory/inventory_1.csv", "inventory/Inventory_10.csv", "shipments/s.json", "public/sales_2026_03_04",
    }
