"""Unit tests of the operators on small rows built here, including odd ones."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from stocklane.functions.dates import day_first_date
from stocklane.functions.rounding import mean_r2, pct_r2, ratio_r2, sum_r2
from stocklane.operators import dedup, incremental
from stocklane.operators.tables import TableStore
from stocklane.plans import jobs
from stocklane.sources import catalog


def test_rounding_halves_away_from_zero(spark):
    df = spark.createDataFrame([(1.005, 1), (-1.005, 1), (2.675, 1), (1.0, 3), (-2.0, 3), (5.0, 0)], "n double, d long")
    got = [r[0] for r in df.select(ratio_r2(F.col("n"), F.col("d"))).collect()]
    assert got == [1.01, -1.01, 2.68, 0.33, -0.67, None]


def test_mean_and_pct(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (None,)], "x double")
    row = df.agg(mean_r2("x").alias("m"), pct_r2(F.count("x"), F.count(F.lit(1))).alias("p")).first()
    assert (row["m"], row["p"]) == (1.67, 75.0)


def test_day_first_dates(spark):
    texts = ["05/03/2020", "5/3/2020", "31/02/2019", "2019-03-05", "", None, " 5/3/2020", "29/02/2024", "1/13/2020"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(day_first_date(F.col("t"))).collect()]
    assert got == [dt.date(2020, 3, 5), dt.date(2020, 3, 5), None, None, None, None, None, dt.date(2024, 2, 29), None]


def test_latest_per_key_ties_and_null_key(spark):
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    rows = [
        ("A", "x", t1, "u1"),
        ("A", "y", t2, "u1"),
        ("B", None, t2, "u2"),
        ("B", "z", t2, "u2"),  # same stamp and unit: the greater value wins, NULL lowest
        ("B", "a", t2, "u1"),
        (None, "n1", t1, "u1"),
        (None, "n2", t1, "u1"),
    ]
    df = spark.createDataFrame(rows, "k string, v string, _ingested_at timestamp_ntz, _unit string")
    for parts in (1, 3, 7):
        got = sorted(dedup.latest_per_key(df.repartition(parts), ["k"]).collect(), key=repr)
        assert [(r.k, r.v) for r in got] == [("A", "y"), ("B", "z"), (None, "n2")]


def test_schema_changes(spark):
    a = spark.createDataFrame([], "id string, price double, brand string")
    b = spark.createDataFrame([], "price string, id string, size long")
    assert incremental.schema_changes(a.schema, b.schema) == (["size"], ["brand"], ["price"])
    assert incremental.schema_changes(a.schema, a.select("brand", "id", "price").schema) == ([], [], [])


def upsert(spark, path, batch):
    """Merge a batch by its column k into a table of days, and return the store."""
    store = TableStore(spark, path)
    change = store.change()
    change.upsert("t", batch, ["k"], "d")
    change.publish()
    return store


def test_upsert_moves_rows_between_partitions(spark, tmp_path):
    path = str(tmp_path)
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    first = spark.createDataFrame(
        [("a", dt.date(2026, 1, 1), 1, t0), ("b", dt.date(2026, 1, 1), 2, t0), (None, dt.date(2026, 1, 2), 3, t0)],
        "k string, d date, v long, ingested_at timestamp_ntz",
    )
    upsert(spark, path, first)
    batch = spark.createDataFrame(
        [("a", dt.date(2026, 1, 3), 10, t1), ("c", dt.date(2026, 1, 1), 4, t1), (None, dt.date(2026, 1, 2), 30, t1)],
        "k string, d date, v long, ingested_at timestamp_ntz",
    )
    for _ in range(2):
        store = upsert(spark, path, batch)
    got = [(r.k, r.d, r.v) for r in store.read("t").collect()]
    assert sorted(got, key=repr) == sorted(
        [("a", dt.date(2026, 1, 3), 10), ("b", dt.date(2026, 1, 1), 2), ("c", dt.date(2026, 1, 1), 4), (None, dt.date(2026, 1, 2), 30)],
        key=repr,
    )
    with pytest.raises(incremental.SchemaChanged):
        upsert(spark, path, batch.withColumn("extra", F.lit(1)))


def test_emptied_partition_is_cleared(spark, tmp_path):
    path = str(tmp_path)
    t0 = dt.datetime(2026, 1, 1)
    for day in (1, 5):
        store = upsert(spark, path, spark.createDataFrame([("a", dt.date(2026, 1, day), t0)], "k string, d date, ingested_at timestamp_ntz"))
    assert [(r.k, r.d) for r in store.read("t").collect()] == [("a", dt.date(2026, 1, 5))]


def test_high_water_filter(spark):
    t = [dt.datetime(2026, 1, d) for d in (1, 2, 3)]
    df = spark.createDataFrame([(x,) for x in t], "_ingested_at timestamp_ntz")
    assert incremental.high_water_filter(df, None).count() == 3
    assert [r[0] for r in incremental.high_water_filter(df, t[1]).collect()] == [t[2]]


def test_gate_and_discovery(spark):
    rows = [
        ("u1", "object_store", "warehouses", "w.csv", 5, dt.datetime(2026, 1, 1), ["WAREHOUSE_ID", "STATE", "CITY"]),
        ("u2", "object_store", "inventory", "i.csv", 5, dt.datetime(2026, 1, 1), ["product_id", "snapshot_date", "x"]),
        ("u3", "database", "public", "sales_2026_02_30", 5, dt.datetime(2026, 1, 1), None),
        ("u4", "database", "public", "salespeople", 5, dt.datetime(2026, 1, 1), None),
        ("u5", "database", "audit", "sales_2026_01_05", 5, dt.datetime(2026, 1, 1), None),
        ("u6", "database", "public", "sales_2026_01_05", 5, dt.datetime(2026, 1, 1), None),
        ("u7", "database", "public", "sales_2026_01_05_old", 5, dt.datetime(2026, 1, 1), None),
    ]
    cat = spark.createDataFrame(rows, "source_uri string, system string, container string, object_name string, size_bytes long, modified_at timestamp_ntz, columns array<string>")
    gate = {r.source_uri: (list(r.missing), r.passed) for r in catalog.gate_catalog_files(cat).collect()}
    assert gate == {"u1": ([], True), "u2": (["quantity_available", "reorder_threshold", "warehouse_id"], False)}
    found = [(r.table_name, r.sales_date) for r in catalog.discover_sales_tables(cat).collect()]
    assert found == [("sales_2026_01_05", dt.date(2026, 1, 5)), ("sales_2026_02_30", None)]


def test_approx_distinct_within_five_percent(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    approx = jobs.approx_regional_sales(spark, sf)
    exact = jobs.analysis_regional_sales(spark, sf)
    keys = ["store_region", "store_state", "sale_month"]
    joined = approx.join(exact, [approx[k].eqNullSafe(exact[k]) for k in keys], "full").collect()
    assert len(joined) == exact.count() == approx.count()
    for r in joined:
        for a, e in (("approx_active_stores", "active_stores"), ("approx_unique_products", "unique_products_sold")):
            assert abs(r[a] - r[e]) <= 0.05 * r[e]


def test_percentiles_rank_error_within_one_percent(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    got = {r.carrier: r for r in jobs.delivery_delay_percentiles(spark, sf).collect()}
    delays = {}
    for r in jobs.stg_shipments(spark, sf).where("delivery_delay_days is not null").select("carrier", "delivery_delay_days").collect():
        delays.setdefault(r[0], []).append(r[1])
    assert set(got) == set(delays)
    for carrier, values in delays.items():
        values.sort()
        n = len(values)
        assert got[carrier].n == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = math.ceil(q * n)
            v = got[carrier][col]
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert v in values
            assert lo - 0.01 * n - 1 <= exact_rank <= hi + 0.01 * n + 1


@pytest.mark.xfail(strict=True, reason="the trend projection shows no held-out lift on the bundled data yet")
def test_stockout_forecast_flags_pairs_that_run_low(spark, data_dir):
    """Held-out check: forecast from data before a cut-off, compare with later snapshots.

    Among pairs still above threshold at the cut-off, those flagged must reach it in the
    following two weeks far more often than those not flagged (lift over the base rate);
    plain accuracy would mostly reward predicting that nothing changes."""
    sf = os.path.join(data_dir, "sf0.1")
    cut = dt.date(2026, 3, 1)
    star = jobs.star(spark, sf)
    from stocklane.operators.forecast import stockout_forecast

    pred = stockout_forecast(star.fct_inventory, star.fct_shipments, star.fct_sales, cut)
    later = star.fct_inventory.where(
        (F.col("snapshot_date") >= F.lit(cut)) & (F.col("snapshot_date") < F.lit(cut + dt.timedelta(days=14)))
    )
    actual = later.groupBy("product_id", "warehouse_id").agg(F.max(F.col("needs_reorder").cast("int")).alias("hit"))
    rows = (
        pred.where(F.col("quantity_available") > F.col("reorder_threshold"))
        .join(actual, ["product_id", "warehouse_id"])
        .select(F.col("reaches_threshold").alias("flag"), "hit")
        .collect()
    )
    flagged = [r.hit for r in rows if r.flag]
    others = [r.hit for r in rows if not r.flag]
    assert flagged and others
    rate_flagged = sum(flagged) / len(flagged)
    rate_others = sum(others) / len(others)
    assert rate_flagged >= 2 * rate_others


def test_measures_lose_no_decimals(spark):
    good = spark.createDataFrame([(0.1 + 0.2,), (1234.5,), (-0.000001,), (None,)], "x double")
    assert good.agg(sum_r2("x")).first()[0] == 1234.8
    with pytest.raises(Exception, match="more than 6 decimals"):
        good.unionAll(spark.createDataFrame([(0.0000001,)], "x double")).agg(sum_r2("x")).collect()
