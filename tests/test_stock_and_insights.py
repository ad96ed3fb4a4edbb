"""Stock, purchasing and assortment reports against plain Python versions, on small made-up rows."""

import collections
import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from stocklane.entities import ENTITIES
from stocklane.operators import forecast, insights, staging
from stocklane.plans import jobs

LOAD = dt.datetime(2026, 1, 1, 6, 0, 0)
DAY = dt.timedelta(days=1)
FIRST = dt.date(2026, 1, 5)


def raw(spark, entity, rows):
    """Raw rows of source columns and the day of their load."""
    found = [(*r[:-1], LOAD + r[-1] * DAY, entity, f"{entity}_{r[-1]}") for r in rows]
    return spark.createDataFrame(found, ENTITIES[entity].raw_schema)


@pytest.fixture(scope="module")
def counted():
    """Counts as (product, warehouse, quantity, threshold, day, load), the latest load winning."""
    pick, rows = random.Random(1), []
    for day in range(40):
        for product in ("P1", "P2", None):
            for house in ("W1", "W2", "W3", "W4"):
                if pick.random() < 0.4:
                    rows.append((product, house, pick.choice([None, -1, *range(30)]), pick.choice([None, 5, 10]), str(FIRST + day * DAY), day))
                if pick.random() < 0.1:
                    rows.append((product, house, pick.randint(0, 30), 5, str(FIRST + day * DAY), day + 3))
    rows += [("P1", "W1", 3, 1, None, 1), *rows[:5]]
    latest = {}
    for r in sorted(rows, key=lambda r: r[-1]):
        latest[r[0], r[1], r[4]] = r
    pairs = collections.defaultdict(list)
    for (product, house, day), r in latest.items():
        if product and day and r[2] is not None and r[2] >= 0:
            pairs[product, house].append((dt.date.fromisoformat(day), r[2], r[3]))
    return rows, {pair: sorted(found) for pair, found in pairs.items()}


def test_assortment_gaps(spark):
    pick, products = random.Random(3), [f"P{k:02}" for k in range(40)]
    stores = [(f"S{k}", "East" if k % 2 else "West") for k in range(8)] + [("S8", "UNKNOWN"), (None, "East"), ("S9", "North")]
    sales = [(s, r, p, pick.randint(-2, 5)) for s, r in stores[:7] for p in pick.sample(products, pick.choice([2, 20, 35]))]
    shipped = [(pick.choice("ABS") + "1", p) for p in products[:9]] + [(None, "P01")]
    units = collections.Counter()
    for _, region, product, n in sales:
        units[region, product] += n
    known = set(products) - {"P03"}
    wanted = []
    for store, region in stores:
        if store and region != "UNKNOWN":
            carried = {p for s, _, p, _ in sales if s == store} | {p for s, p in shipped if s == store}
            best = sorted((-n, p) for (r, p), n in units.items() if r == region and n > 0 and p in known and p not in carried)[:10]
            wanted += [(store, region, i + 1, p, -n) for i, (n, p) in enumerate(best)]
    found = insights.assortment_gaps(
        spark.createDataFrame(sales, "store_id string, store_region string, product_id string, quantity_sold long"),
        spark.createDataFrame(shipped, "store_id string, product_id string"),
        spark.createDataFrame([(p,) for p in sorted(known)], "product_id string"),
        spark.createDataFrame(stores, "store_id string, region string"),
    )
    assert sorted(map(tuple, found.collect())) == sorted(wanted)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_revenue_since_a_month_was_closed(spark):
    """Closing is at noon of 1 February: days 31 (before it) and 32 of loads from 1 January."""
    january, february = (int(dt.datetime(2026, m, 10, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 for m in (1, 2))
    rows = [
        ("kept", "P", "S1", 1, 1.0, 10.0, 0.0, january, 9),
        ("raised", "P", "S1", 1, 1.0, 20.0, 0.0, january, 9),
        ("raised", "P", "S1", 1, 1.0, 25.5, 0.0, january, 33),
        ("late", "P", "S1", 1, 1.0, 7.0, 0.0, january, 40),
        ("moved", "P", "S1", 1, 1.0, 3.0, 0.0, january, 10),
        ("moved", "P", "S1", 1, 1.0, 3.0, 0.0, february, 45),
        ("none", "P", "S9", 1, 1.0, None, 0.0, january, 9),
        ("undated", "P", "S1", 1, 1.0, 99.0, 0.0, None, 9),
    ]
    stores = spark.createDataFrame([("S1", "East")], "store_id string, region string")
    found = set(map(tuple, insights.restated_revenue(raw(spark, "store_sales", rows + rows[:2]), stores).collect()))
    assert found == {
        (dt.date(2026, 1, 1), "East", 33.0, 7.0, 2.5, 42.5),
        (dt.date(2026, 2, 1), "East", 3.0, 0.0, 0.0, 3.0),
        (dt.date(2026, 1, 1), None, 0.0, 0.0, 0.0, 0.0),
    }


def test_orders_and_carriers(spark):
    orders = [
        (1, "P1", "W1", 10, "2026-01-01", "2026-01-10", None, None, 1),
        (1, "P1", "W1", 10, "2026-01-01", "2026-01-20", None, None, 5),
        (1, "P1", "W1", 10, "2026-01-01", "2026-01-20", 10, "2026-01-12", 12),
        (2, "P1", "W1", 10, "2026-01-01", "2026-01-10", 10, "2026-01-09", 9),
        (3, "P1", None, 5, "2026-01-01", "2026-01-10", 4, "2026-01-10", 10),
        (4, "PX", "W1", None, "2026-01-01", "2026-01-10", None, None, 1),
        (5, "P1", "W1", 5, "2026-01-01", "2026-04-10", None, None, 1),
    ]
    table = raw(spark, "purchase_orders", orders + orders[:3])
    lines = staging.stage_purchase_orders(table)
    assert sorted((r["po_line_id"], r["warehouse_id"], r["quantity_ordered"], r["quantity_received"], r["received_date"]) for r in lines.collect())[:3] == [
        (1, "W1", 10, 10, dt.date(2026, 1, 12)), (2, "W1", 10, 10, dt.date(2026, 1, 9)), (3, "UNKNOWN", 5, 4, dt.date(2026, 1, 10)),
    ]
    products = spark.createDataFrame([("P1", "S1", "Farm")], "product_id string, supplier_id string, supplier_name string")
    found = insights.supplier_order_fulfilment(table, lines, products, dt.date(2026, 4, 1))
    assert set(map(tuple, found.collect())) == {("S1", "Farm", 3, 1, 33.33, 96.0, 0.33), (None, None, 1, 0, 0.0, None, None)}

    shipments = raw(spark, "shipments", [
        ("a", "P", "S", "W", "DHL", 1, "2026-01-01", "2026-01-05", None, 1),
        ("a", "P", "S", "W", "DHL", 1, "2026-01-01", "2026-01-05", "2026-01-07 23:00:00", 9),
        ("a", "P", "S", "W", "DHL", 1, "2026-01-01", "2026-01-05", "2026-01-07 23:00:00", 20),
        ("b", "P", "S", "W", "DHL", 1, "2026-01-01", "2026-01-05", "2026-01-04", 4),
        (None, "P", "S", "W", "DHL", 1, "2026-01-01", "2026-01-05", "2026-01-04", 4),
    ])
    found = insights.carrier_reporting_lag(shipments, staging.stage_shipments(shipments))
    assert list(map(tuple, found.collect())) == [("DHL", 2, 2.5, 0.5, 2.0)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_demand_forecast_beats_the_last_four_weeks(spark, data_dir, scale):
    folder, cutoff = os.path.join(data_dir, scale), dt.date(2026, 3, 4)
    found = jobs.demand_forecast(spark, folder, cutoff).persist()
    naive = forecast._history(forecast._known_pairs(jobs.StarSchema(
        lambda e: jobs.RawTables(spark, folder)[e].where("_source != 'store_sales' or _ingested_at < timestamp_ntz'2026-03-04 12:00:00'")
    ).fct_sales), cutoff).select("store_region", "product_id", "recent")
    scores = found.join(naive, ["store_region", "product_id"]).agg(
        F.avg(F.abs(F.col("forecast_units") - F.col("actual_units"))), F.avg(F.abs(F.col("recent") - F.col("actual_units"))), F.count("*")
    ).first()
    assert scores[0] < scores[1] and scores[2] == found.count() > 0


def test_a_demand_forecast_reads_the_sales_once(spark):
    read = spark.sparkContext.accumulator(0)

    def row(n):
        read.add(1)
        return f"R{n % 4}", f"P{n % 50}", n % 7, dt.date(2026, 3, 3) - n % 140 * DAY

    sales = spark.sparkContext.range(2000, numSlices=2).map(row).toDF("store_region string, product_id string, quantity_sold long, sale_date date")
    assert forecast.demand_forecast(sales, dt.date(2026, 3, 4)).count() == len({(n % 4, n % 50) for n in range(2000)})
    assert read.value == 2000
