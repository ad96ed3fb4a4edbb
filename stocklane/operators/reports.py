"""Reports over the star schema.

Every report is a pure function of fact and dimension DataFrames. Aggregations are plain
``groupBy().agg()`` so Spark runs a partial aggregate on each map task before the shuffle:
a store or product holding a large share of the rows is reduced where it sits. Distinct
counts are exact unless the report's name says approximate. Measures rounded to two decimals
use the exact rounding of ``stocklane.functions.rounding``.

Sort orders follow the convention that NULL sorts as the largest value (last when ascending,
first when descending), with the group keys as tie-breakers so the order is total.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklane.functions.rounding import mean_r2, pct_r2, ratio_r2, sum_r2, exact
from stocklane.operators.dedup import latest_per_key


def _asc(*cols: str) -> list[Column]:
    return [F.asc_nulls_last(c) for c in cols]


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def regional_sales(fct_sales: DataFrame) -> DataFrame:
    """analysis_regional_sales: monthly sales per store region and state.

    Rows are summed up per store and product first, so the two distinct counts see few of them."""
    group = ("store_region", "store_state", "sale_month")
    summed = fct_sales.groupBy("store_region", "store_state", F.trunc("sale_date", "month").alias("sale_month"), "store_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("quantity_sold").alias("units"),
        F.sum(exact("sale_amount")).alias("amount"),
        F.count("sale_amount").alias("amounts"),
        F.sum(exact("discount_pct")).alias("discount"),
        F.count("discount_pct").alias("discounts"),
    )
    return (
        summed.groupBy(*group)
        .agg(
            F.countDistinct("store_id").alias("active_stores"),
            F.sum("n").alias("total_transactions"),
            F.sum("units").cast("long").alias("total_units_sold"),
            ratio_r2(F.sum("amount"), F.lit(1)).alias("total_revenue"),
            ratio_r2(F.sum("amount"), F.sum("amounts")).alias("avg_transaction_value"),
            ratio_r2(F.sum("discount") * F.lit(100), F.sum("discounts")).alias("avg_discount_pct"),
            F.countDistinct("product_id").alias("unique_products_sold"),
        )
        .orderBy(*_asc("store_region", "sale_month", "store_state"))
    )


def stockout_trends(fct_inventory: DataFrame) -> DataFrame:
    """analysis_stockout_trends: stockout risk per product and warehouse over all snapshots."""
    keys = ["product_id", "product_name", "category", "warehouse_id", "warehouse_city"]
    return (
        fct_inventory.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("total_days_tracked"),
            _count_if(F.col("needs_reorder")).alias("days_below_reorder"),
            F.min("quantity_available").alias("min_stock_recorded"),
            mean_r2("quantity_available").alias("avg_stock_level"),
        )
        .withColumn(
            "stockout_risk_pct", pct_r2(F.col("days_below_reorder"), F.col("total_days_tracked"))
        )
        .select(
            *keys,
            "total_days_tracked",
            "days_below_reorder",
            "stockout_risk_pct",
            "min_stock_recorded",
            "avg_stock_level",
        )
        .orderBy(F.desc_nulls_first("stockout_risk_pct"), *_asc(*keys))
    )


def _status_counts() -> list[Column]:
    status = F.col("delivery_status")
    return [
        _count_if(status == "On Time").alias("on_time_count"),
        _count_if(status == "Slightly Late").alias("slightly_late_count"),
        _count_if(status == "Late").alias("late_count"),
    ]


def supplier_performance(fct_shipments: DataFrame, dim_products: DataFrame) -> DataFrame:
    """analysis_supplier_performance: delivery performance per current supplier."""
    sup = dim_products.select("product_id", "supplier_id", "supplier_name", "supplier_country")
    keys = ["supplier_id", "supplier_name", "supplier_country"]
    return (
        fct_shipments.join(sup, "product_id", "left")
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("total_shipments"),
            F.sum("quantity_shipped").cast("long").alias("total_units_shipped"),
            mean_r2("delivery_delay_days").alias("avg_delivery_delay_days"),
            *_status_counts(),
        )
        .withColumn("on_time_rate_pct", pct_r2(F.col("on_time_count"), F.col("total_shipments")))
        .orderBy(F.asc_nulls_last("on_time_rate_pct"), *_asc(*keys))
    )


def warehouse_efficiency(fct_inventory: DataFrame, fct_shipments: DataFrame) -> DataFrame:
    """analysis_warehouse_efficiency: daily stock breadth, units and reorder needs averaged
    over days, with shipment volume, delay and on-time rate.

    Both sides are reduced to one row per warehouse before they meet, so the join is between
    two aggregates of warehouse cardinality.
    """
    keys = ["warehouse_id", "warehouse_city", "warehouse_state"]
    daily = fct_inventory.groupBy(*keys, "snapshot_date").agg(
        F.countDistinct("product_id").alias("products"),
        F.sum("quantity_available").alias("units"),
        _count_if(F.col("needs_reorder")).alias("reorder"),
    )
    stock = daily.groupBy(*keys).agg(
        mean_r2("products").alias("avg_products_stored"),
        mean_r2("units").alias("avg_units_stored"),
        mean_r2("reorder").alias("avg_products_needing_reorder"),
    )
    ships = fct_shipments.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        F.sum("quantity_shipped").cast("long").alias("total_units_shipped"),
        mean_r2("delivery_delay_days").alias("avg_delay_days"),
        _count_if(F.col("delivery_status") == "On Time").alias("on_time"),
    )
    return (
        stock.join(ships, "warehouse_id", "left")
        .select(
            *keys,
            "avg_products_stored",
            "avg_units_stored",
            "avg_products_needing_reorder",
            "total_shipments",
            "total_units_shipped",
            "avg_delay_days",
            pct_r2(F.col("on_time"), F.col("total_shipments")).alias("warehouse_on_time_rate_pct"),
        )
        .orderBy(F.desc_nulls_first("warehouse_on_time_rate_pct"), *_asc(*keys))
    )


def critical_stock_now(fct_inventory: DataFrame) -> DataFrame:
    """Product-warehouse pairs whose latest snapshot is at or below the reorder threshold."""
    cols = [
        "product_id",
        "warehouse_id",
        "snapshot_date",
        "quantity_available",
        "reorder_threshold",
        "needs_reorder",
        "product_name",
        "warehouse_city",
    ]
    latest = (
        fct_inventory.select(*cols)
        .groupBy("product_id", "warehouse_id")
        .agg(F.max(F.struct(*[c for c in cols[2:]])).alias("l"))
        .select("product_id", "warehouse_id", "l.*")
    )
    return latest.where(F.col("needs_reorder")).select(
        "product_id",
        "warehouse_id",
        "snapshot_date",
        "quantity_available",
        "reorder_threshold",
        (F.col("reorder_threshold") - F.col("quantity_available")).alias("shortfall"),
        "product_name",
        "warehouse_city",
    )


def supplier_failure_rate_quarterly(fct_shipments: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Late-delivery rate per supplier and calendar quarter of shipment."""
    sup = dim_products.select("product_id", "supplier_id", "supplier_name")
    return (
        fct_shipments.join(sup, "product_id", "left")
        .groupBy(
            "supplier_id",
            "supplier_name",
            F.trunc(F.to_date("shipment_date"), "quarter").alias("quarter_start"),
        )
        .agg(
            F.count(F.lit(1)).alias("total_shipments"),
            _count_if(F.col("delivery_status") == "Late").alias("late_count"),
        )
        .withColumn("late_rate_pct", pct_r2(F.col("late_count"), F.col("total_shipments")))
    )


def delayed_shipments_by_region(
    fct_shipments: DataFrame, dim_stores: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """Shipments still undelivered past their expected delivery time, per store region."""
    cutoff = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    open_late = fct_shipments.where(
        F.col("actual_delivery_date").isNull() & (F.col("expected_delivery_date") < cutoff)
    )
    regions = dim_stores.select("store_id", F.col("region").alias("store_region"))
    return (
        open_late.join(regions, "store_id", "left")
        .groupBy("store_region")
        .agg(
            F.count(F.lit(1)).alias("delayed_shipments"),
            F.sum("quantity_shipped").cast("long").alias("delayed_units"),
            F.min("expected_delivery_date").alias("oldest_expected"),
        )
    )


def carrier_performance(fct_shipments: DataFrame) -> DataFrame:
    """Delivery volume, delay and on-time rate per carrier value as stored."""
    return (
        fct_shipments.groupBy("carrier")
        .agg(
            F.count(F.lit(1)).alias("total_shipments"),
            F.count("actual_delivery_date").alias("delivered"),
            mean_r2("delivery_delay_days").alias("avg_delay_days"),
            _count_if(F.col("delivery_status") == "On Time").alias("on_time"),
            _count_if(F.col("delivery_status") == "Late").alias("late_count"),
        )
        .select(
            "carrier",
            "total_shipments",
            "delivered",
            "avg_delay_days",
            pct_r2(F.col("on_time"), F.col("total_shipments")).alias("on_time_rate_pct"),
            "late_count",
        )
    )


def product_sell_through(
    fct_sales: DataFrame, fct_shipments: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Units sold in stores against units shipped to stores, per product."""
    sold = fct_sales.groupBy("product_id").agg(F.sum("quantity_sold").cast("long").alias("units_sold"))
    shipped = fct_shipments.groupBy("product_id").agg(
        F.sum("quantity_shipped").cast("long").alias("units_shipped")
    )
    names = dim_products.select("product_id", "product_name")
    both = sold.join(shipped, "product_id", "full")
    units_sold = F.coalesce(F.col("units_sold"), F.lit(0).cast("long"))
    units_shipped = F.coalesce(F.col("units_shipped"), F.lit(0).cast("long"))
    return both.join(names, "product_id", "left").select(
        "product_id",
        "product_name",
        units_sold.alias("units_sold"),
        units_shipped.alias("units_shipped"),
        pct_r2(units_sold, units_shipped).alias("sell_through_pct"),
    )


def daily_store_sales(fct_sales: DataFrame) -> DataFrame:
    """Daily transactions, units and revenue per store."""
    return fct_sales.groupBy("store_id", "sale_date").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("quantity_sold").cast("long").alias("total_units_sold"),
        sum_r2("sale_amount").alias("total_revenue"),
    )


def late_arrivals(raw_store_sales: DataFrame) -> DataFrame:
    """Per daily sales unit, rows whose own business day is before the unit's day."""
    from stocklane.functions.dates import epoch_micros_to_timestamp

    unit_day = F.try_to_date(
        F.regexp_extract("_unit", r"^sales_([0-9]{4}_[0-9]{2}_[0-9]{2})$", 1), "yyyy_MM_dd"
    )
    event_day = F.to_date(epoch_micros_to_timestamp(F.col("transaction_timestamp")))
    lag = F.datediff(unit_day, event_day).cast("long")
    return (
        raw_store_sales.select(F.col("_unit").alias("unit"), lag.alias("lag"))
        .where(F.col("lag") > 0)
        .groupBy("unit")
        .agg(F.count(F.lit(1)).alias("late_rows"), F.max("lag").alias("max_lag_days"))
    )


def days_of_cover(fct_inventory: DataFrame, fct_sales: DataFrame, as_of: dt.date, window_days: int = 28) -> DataFrame:
    """Days of stock left per product at the average daily sales of the trailing window."""
    latest = latest_per_key(
        fct_inventory.select("product_id", "warehouse_id", "snapshot_date", "quantity_available"),
        ["product_id", "warehouse_id"],
        order=("snapshot_date",),
    )
    stock = latest.groupBy("product_id").agg(
        F.sum("quantity_available").cast("long").alias("stock_on_hand")
    )
    start = F.lit(as_of - dt.timedelta(days=window_days))
    end = F.lit(as_of)
    recent = (
        fct_sales.where((F.col("sale_date") >= start) & (F.col("sale_date") < end))
        .groupBy("product_id")
        .agg(F.sum("quantity_sold").cast("long").alias("units"))
    )
    units = F.coalesce(F.col("units"), F.lit(0).cast("long"))
    return stock.join(recent, "product_id", "left").select(
        "product_id",
        "stock_on_hand",
        (units.cast("double") / F.lit(float(window_days))).alias("avg_daily_units"),
        F.when(
            units > 0, ratio_r2(F.col("stock_on_hand") * F.lit(window_days), units)
        ).alias("days_of_cover"),
    )


def approx_regional_sales(fct_sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Monthly active stores and distinct products per region and state, estimated with
    HyperLogLog++ sketches (relative standard deviation ``rsd``) instead of exact sets."""
    return fct_sales.groupBy(
        "store_region", "store_state", F.trunc("sale_date", "month").alias("sale_month")
    ).agg(
        F.approx_count_distinct("store_id", rsd).cast("double").alias("approx_active_stores"),
        F.approx_count_distinct("product_id", rsd).cast("double").alias("approx_unique_products"),
    )


def delivery_delay_percentiles(stg_shipments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per carrier (rank error ≤ n/accuracy)."""
    q = F.percentile_approx("delivery_delay_days", [0.5, 0.9, 0.99], accuracy)
    return (
        stg_shipments.where(F.col("delivery_delay_days").isNotNull())
        .groupBy("carrier")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "carrier",
            "n",
            F.col("q")[0].cast("long").alias("p50"),
            F.col("q")[1].cast("long").alias("p90"),
            F.col("q")[2].cast("long").alias("p99"),
        )
    )


def shipment_delay_buckets(fct_shipments: DataFrame) -> DataFrame:
    """Flag delayed shipments and bucket each delay; a NULL delay stays NULL in both."""
    d = F.col("delivery_delay_days")
    bucket = (
        F.when(d <= 0, F.lit("on_time"))
        .when(d <= 3, F.lit("1-3 days"))
        .when(d <= 7, F.lit("4-7 days"))
        .when(d >= 8, F.lit("7+ days"))
    )
    return fct_shipments.select("shipment_id", d.alias("delivery_delay_days"), (d > 0).alias("is_delayed"), bucket.alias("delay_bucket"))
