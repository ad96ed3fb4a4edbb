"""Forecasts of stock and of demand.

Stockout: will a product-warehouse pair reach its reorder threshold soon?

For every pair, the latest stock snapshot before the reporting date is projected forward at
a daily net depletion rate:

* from the pair's own snapshots in a trailing window: the change from the first to the last
  snapshot per day (this nets out restocking, which shipments alone cannot see);
* when the window holds a single snapshot, from demand instead: the larger of the units
  shipped out of the warehouse for the product per day and the product's store sales per
  day apportioned by the warehouse's share of its shipments.

A pair is flagged when its stock already is at or below the threshold, or the projection
reaches it within the horizon. Everything is aggregates and joins on the pair or product
key; nothing is collected.

Demand: units of a product in a region over the next four weeks, by a regression on the four-week
periods before. Its weights are fitted on the latest period that is over, from those before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklane.operators.staging import UNKNOWN

#: Days that a demand forecast covers, and periods of that length that it looks back on.
PERIOD_DAYS, PERIODS = 28, 3
#: Pairs of a region and a product in each part of the data that the regression is fitted on.
FITTED_TOGETHER = 200_000
FEATURES = ("recent", "earlier", "expected")


def stockout_forecast(
    fct_inventory: DataFrame,
    fct_shipments: DataFrame,
    fct_sales: DataFrame,
    as_of: dt.date,
    horizon_days: int = 14,
    window_days: int = 28,
) -> DataFrame:
    start = F.lit(as_of - dt.timedelta(days=window_days))
    end = F.lit(as_of)
    w = float(window_days)

    snaps = fct_inventory.where(F.col("snapshot_date") < end)
    latest = snaps.groupBy("product_id", "warehouse_id").agg(
        F.max_by(F.struct("snapshot_date", "quantity_available", "reorder_threshold"), "snapshot_date").alias("l")
    ).select("product_id", "warehouse_id", "l.*")
    trend = (
        snaps.where(F.col("snapshot_date") >= start)
        .groupBy("product_id", "warehouse_id")
        .agg(
            F.min("snapshot_date").alias("first_day"),
            F.max("snapshot_date").alias("last_day"),
            F.min_by("quantity_available", "snapshot_date").alias("first_q"),
            F.max_by("quantity_available", "snapshot_date").alias("last_q"),
        )
        .select(
            "product_id",
            "warehouse_id",
            F.when(
                F.col("last_day") > F.col("first_day"),
                (F.col("first_q") - F.col("last_q")).cast("double") / F.datediff("last_day", "first_day"),
            ).alias("net_depletion"),
        )
    )

    ship_day = F.to_date("shipment_date")
    recent_ships = fct_shipments.where((ship_day >= start) & (ship_day < end))
    pair_out = recent_ships.groupBy("product_id", "warehouse_id").agg(F.sum("quantity_shipped").alias("pair_shipped"))
    product_out = recent_ships.groupBy("product_id").agg(F.sum("quantity_shipped").alias("product_shipped"))
    product_sold = (
        fct_sales.where((F.col("sale_date") >= start) & (F.col("sale_date") < end))
        .groupBy("product_id")
        .agg(F.sum("quantity_sold").alias("product_sold"))
    )
    pair_rate = F.coalesce(F.col("pair_shipped"), F.lit(0)).cast("double") / w
    share = F.when(
        F.col("product_shipped") > 0, F.col("pair_shipped").cast("double") / F.col("product_shipped")
    ).otherwise(F.lit(0.0))
    sales_rate = F.greatest(F.coalesce(F.col("product_sold"), F.lit(0)).cast("double"), F.lit(0.0)) / w * F.coalesce(share, F.lit(0.0))
    demand = F.greatest(pair_rate, sales_rate)
    rate = F.greatest(F.coalesce(F.col("net_depletion"), demand), F.lit(0.0))

    q = F.col("quantity_available").cast("double")
    t = F.col("reorder_threshold").cast("double")
    age = F.datediff(end, F.col("snapshot_date"))
    projected = q - F.col("daily_outflow") * (age + F.lit(horizon_days))
    return (
        latest.join(trend, ["product_id", "warehouse_id"], "left")
        .join(pair_out, ["product_id", "warehouse_id"], "left")
        .join(product_out, "product_id", "left")
        .join(product_sold, "product_id", "left")
        .withColumn("daily_outflow", F.round(rate, 4))
        .select(
            "product_id",
            "warehouse_id",
            "snapshot_date",
            "quantity_available",
            "reorder_threshold",
            "daily_outflow",
            F.round(projected, 2).alias("projected_quantity"),
            F.when(q <= t, F.lit(0.0))
            .when(F.col("daily_outflow") > 0, F.round((q - t) / F.col("daily_outflow"), 1))
            .alias("days_to_threshold"),
            ((q <= t) | (projected <= t)).alias("reaches_threshold"),
        )
    )


def _known_pairs(fct_sales: DataFrame) -> DataFrame:
    return fct_sales.where((F.col("store_region") != UNKNOWN) & (F.col("product_id") != UNKNOWN))


def _by_period(sales: DataFrame, cutoff: dt.date) -> DataFrame:
    """Sales before ``cutoff``, one row for each region, product and period; all that a forecast needs.

    Periods count back from the cutoff, and those too old to look back on are one."""
    age = F.floor((F.datediff(F.lit(cutoff), "sale_date") - 1) / PERIOD_DAYS)
    period = F.least(age, F.lit(PERIODS + 2)).alias("period")
    summed = sales.where(F.col("sale_date") < F.lit(cutoff)).groupBy("store_region", "product_id", period)
    return summed.agg(F.sum("quantity_sold").alias("quantity_sold"), F.max("sale_date").alias("sale_date"))


def _history(sales: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per region and product sold before ``cutoff``: units of the latest period, the mean of those
    before it, and the units that the region's share of the product's sales would give."""
    age = F.floor((F.datediff(F.lit(cutoff), "sale_date") - 1) / PERIOD_DAYS)

    def units(condition):
        return F.sum(F.when(condition, F.col("quantity_sold")).otherwise(0)).cast("double")

    pairs = sales.where(F.col("sale_date") < F.lit(cutoff)).groupBy("store_region", "product_id").agg(
        units(age == 0).alias("recent"), (units((age > 0) & (age <= PERIODS)) / PERIODS).alias("earlier")
    )
    level = (F.col("recent") + PERIODS * F.col("earlier")) / (PERIODS + 1)
    products = pairs.groupBy("product_id").agg(F.sum(level).alias("product_level"))
    regions = pairs.groupBy("store_region").agg(F.sum(level).alias("region_level"))
    total = pairs.agg(F.sum(level)).first()[0] or 0.0
    share = F.col("region_level") / F.lit(total) if total > 0 else F.lit(0.0)
    return pairs.join(products, "product_id").join(regions, "store_region").select("store_region", "product_id", "recent", "earlier", (F.col("product_level") * share).alias("expected"))


def _sold(sales: DataFrame, first: dt.date) -> DataFrame:
    days = F.datediff("sale_date", F.lit(first)).between(0, PERIOD_DAYS - 1)
    return sales.where(days).groupBy("store_region", "product_id").agg(F.sum("quantity_sold").alias("actual_units"))


def demand_forecast(known_sales: DataFrame, cutoff: dt.date) -> DataFrame:
    """``forecast_units`` of each region and product sold before ``cutoff``, for the 28 days from it.

    ``known_sales``: the sales fact built from rows loaded by then. With too little history to fit
    the regression, the latest period is the forecast. Unknown regions and products are left out."""
    sales = _by_period(_known_pairs(known_sales), cutoff).persist()
    features = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    before, now = cutoff - dt.timedelta(days=PERIOD_DAYS), _history(sales, cutoff)
    past = _history(sales, before).join(_sold(sales, before), ["store_region", "product_id"], "left").fillna(0, ["actual_units"])
    past = features.transform(past.withColumn("actual_units", F.col("actual_units").cast("double"))).persist()
    rows = past.count()
    if rows <= 10 * len(FEATURES):
        return now.select("store_region", "product_id", F.col("recent").alias("forecast_units"))
    # the absolute error counts, so few pairs with very large sales must not rule the fit
    regression = LinearRegression(labelCol="actual_units", predictionCol="forecast_units", loss="huber", maxIter=100)
    # each part answers the driver in each of the fit's many steps
    fitted = regression.fit(past.coalesce(1 + rows // FITTED_TOGETHER))
    past.unpersist()
    return fitted.transform(features.transform(now)).select("store_region", "product_id", "forecast_units")


def judged_demand(known_sales: DataFrame, all_sales: DataFrame, cutoff: dt.date) -> DataFrame:
    """The demand forecast next to the units that were sold in the end."""
    actual = _sold(_known_pairs(all_sales), cutoff)
    found = demand_forecast(known_sales, cutoff).join(actual, ["store_region", "product_id"], "left")
    return found.select("store_region", "product_id", "forecast_units", F.coalesce("actual_units", F.lit(0)).cast("long").alias("actual_units"))
