"""Reports that follow rows through their versions, or look for what is missing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklane.functions.dates import epoch_micros_to_timestamp
from stocklane.functions.rounding import exact, mean_r2, pct_r2, ratio_r2
from stocklane.operators.dedup import latest_per_key
from stocklane.operators.staging import UNKNOWN

GAPS = 10


def assortment_gaps(fct_sales: DataFrame, fct_shipments: DataFrame, dim_products: DataFrame, dim_stores: DataFrame, gaps: int = GAPS) -> DataFrame:
    """For each store, the products that sell best in its region but that it neither sells nor receives.

    Products are ranked once per region. A store's gaps are the ranks missing among those of the
    products that it carries, so stores are never paired with products that they lack."""
    stores = dim_stores.where((F.col("region") != UNKNOWN) & F.col("store_id").isNotNull()).select("store_id", F.col("region").alias("store_region"))
    carried = fct_sales.select("store_id", "product_id").unionByName(fct_shipments.select("store_id", "product_id")).distinct()
    units = fct_sales.where("store_region is not null").groupBy("store_region", "product_id").agg(F.sum("quantity_sold").alias("regional_units"))
    sold = units.where("regional_units > 0").join(dim_products.select("product_id"), "product_id", "left_semi")
    best = Window.partitionBy("store_region").orderBy(F.desc("regional_units"), "product_id")
    ranked = sold.withColumn("place", F.row_number().over(best))

    held = carried.join(stores, "store_id").join(ranked.select("store_region", "product_id", "place"), ["store_region", "product_id"])
    held = held.select("store_id", "store_region", "place").unionByName(stores.withColumn("place", F.lit(0)))
    by_place = Window.partitionBy("store_id").orderBy("place")
    # what lies between two carried ranks is missing; `before` counts the ranks missing so far
    free = held.withColumns({"next": F.lead("place").over(by_place), "before": F.col("place") - F.row_number().over(by_place) + 1})
    free = free.where(F.col("before") < gaps).withColumn("width", F.least(F.coalesce(F.col("next") - F.col("place") - 1, F.lit(gaps)), gaps - F.col("before")))
    wanted = free.where("width > 0").select("store_id", "store_region", "place", "before", F.explode(F.sequence(F.lit(1), "width")).alias("step"))
    wanted = wanted.select("store_id", "store_region", (F.col("place") + F.col("step")).alias("place"), (F.col("before") + F.col("step")).cast("long").alias("gap_rank"))
    return wanted.join(ranked, ["store_region", "place"]).select("store_id", "store_region", "gap_rank", "product_id", "regional_units")


def carrier_reporting_lag(raw_shipments: DataFrame, stg_shipments: DataFrame) -> DataFrame:
    """Days from expected delivery to the first load that reported it, split into delay and reporting lag."""
    reported = raw_shipments.where("shipment_id is not null and actual_delivery_date is not null")
    reported = reported.groupBy("shipment_id").agg(F.to_date(F.min("_ingested_at")).alias("reported"))
    days = stg_shipments.where("expected_delivery_date is not null and actual_delivery_date is not null").join(reported, "shipment_id").select(
        "carrier",
        F.datediff("reported", F.to_date("expected_delivery_date")).alias("total"),
        F.col("delivery_delay_days").alias("delay"),
        F.datediff("reported", F.to_date("actual_delivery_date")).alias("reporting"),
    )
    return days.groupBy("carrier").agg(
        F.count("*").alias("shipments"),
        mean_r2("total").alias("avg_total_lag_days"),
        mean_r2("delay").alias("avg_delivery_delay_days"),
        mean_r2("reporting").alias("avg_reporting_lag_days"),
    )


def restated_revenue(raw_sales: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Revenue per month and region when the month was closed, and how it has changed since.

    A month closes at noon on the first day of the next. Each transaction keeps one row for every
    closing period that brought a version of it, chosen before the shuffle, and those few rows tell
    which version was known when."""
    period = F.to_date(F.date_trunc("month", F.col("_ingested_at") - F.expr("interval 12 hours")))
    versions = latest_per_key(raw_sales.withColumn("period", period), ["transaction_id", "period"])
    order = Window.partitionBy("transaction_id").orderBy("period")
    sale = versions.select(
        F.coalesce("store_id", F.lit(UNKNOWN)).alias("store_id"),
        F.trunc(epoch_micros_to_timestamp(F.col("transaction_timestamp")), "month").alias("sale_month"),
        exact(F.coalesce("sale_amount", F.lit(0.0))).alias("amount"),
        "period",
        F.lead("period").over(order).alias("following"),
        F.min("period").over(Window.partitionBy("transaction_id")).alias("first"),
    ).where("sale_month is not null")
    month = F.col("sale_month")
    closed = (F.col("period") <= month) & (F.col("following").isNull() | (F.col("following") > month))
    now = F.col("following").isNull()
    counted = sale.withColumns({"closed": closed, "now": now}).where("closed or now")
    regions = dim_stores.select("store_id", F.col("region").alias("store_region"))

    def amount(cond):
        return F.sum(F.when(cond, F.col("amount")).otherwise(F.lit(0)))

    sums = counted.join(regions, "store_id", "left").groupBy("sale_month", "store_region").agg(
        amount(F.col("closed")).alias("at_close"), amount(F.col("now") & (F.col("first") > month)).alias("late"), amount(F.col("now")).alias("now")
    )

    def r2(value):
        return ratio_r2(value, F.lit(1))

    return sums.select(
        "sale_month",
        "store_region",
        r2(F.col("at_close")).alias("revenue_at_close"),
        r2(F.col("late")).alias("late_revenue"),
        r2(F.col("now") - F.col("at_close") - F.col("late")).alias("corrected_revenue"),
        r2(F.col("now")).alias("revenue_now"),
    )


def supplier_order_fulfilment(raw_orders: DataFrame, stg_purchase_orders: DataFrame, dim_products: DataFrame, before: dt.date) -> DataFrame:
    """How completely and punctually suppliers fill order lines first promised for before ``before``."""
    expected = F.col("expected_date").try_cast("date")
    promised = raw_orders.where(expected.isNotNull()).groupBy("po_line_id").agg(F.min(F.struct("_ingested_at", expected.alias("day")))["day"].alias("promised"))
    lines = stg_purchase_orders.join(promised, "po_line_id").where(F.col("promised") < F.lit(before))
    suppliers = dim_products.select("product_id", "supplier_id", "supplier_name")
    whole = (F.col("received_date") <= F.col("promised")) & (F.col("quantity_received") >= F.col("quantity_ordered"))
    late = F.datediff("received_date", "promised")
    ordered, fulfilled = F.sum("quantity_ordered"), F.count_if(whole)
    return lines.join(suppliers, "product_id", "left").groupBy("supplier_id", "supplier_name").agg(
        F.count("*").alias("due_lines"),
        fulfilled.alias("fulfilled_lines"),
        pct_r2(fulfilled, F.count("*")).alias("fulfilled_pct"),
        F.when(ordered > 0, pct_r2(F.sum("quantity_received"), ordered)).alias("fill_rate_pct"),
        mean_r2(late).alias("avg_days_late"),
    )
