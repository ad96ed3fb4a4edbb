"""Dimensions and facts of the star schema.

Dimensions are rebuilt in full each run; facts copy dimension attributes in at load time.
All joins are left equi-joins on exact text equality, so an unmatched row survives with NULL
attributes (an 'UNKNOWN' id matches nothing).

Join strategy is left to the planner on purpose: stores, warehouses and suppliers are small
and are broadcast because they fall under ``spark.sql.autoBroadcastJoinThreshold`` (AQE
re-checks that at runtime from the real size), while products grow with the data and fall
back to a shuffle join beyond the threshold, where AQE's skew-join handling splits the hot
products of the streamed side. No hint forces a broadcast whose size is not checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dim_products(stg_products: DataFrame, stg_suppliers: DataFrame) -> DataFrame:
    """One row per staged product with its supplier's name and country."""
    sup = stg_suppliers.select(
        "supplier_id",
        "supplier_name",
        F.col("country").alias("supplier_country"),
    )
    return stg_products.join(sup, "supplier_id", "left").select(
        "product_id",
        "product_name",
        "category",
        "brand",
        "unit_price",
        "supplier_id",
        "supplier_name",
        "supplier_country",
    )


def dim_suppliers(stg_suppliers: DataFrame) -> DataFrame:
    return stg_suppliers.select("supplier_id", "supplier_name", "category", "country")


def dim_warehouses(stg_warehouses: DataFrame) -> DataFrame:
    return stg_warehouses.select("warehouse_id", "city", "state")


def dim_stores(stg_store_locations: DataFrame) -> DataFrame:
    return stg_store_locations.select(
        "store_id", "store_name", "city", "state", "region", "store_open_date"
    )


FCT_SALES_COLUMNS = [
    "transaction_id",
    "product_id",
    "store_id",
    "quantity_sold",
    "unit_price",
    "sale_amount",
    "discount_pct",
    "transaction_timestamp",
    "sale_date",
    "product_name",
    "category",
    "brand",
    "store_name",
    "store_city",
    "store_state",
    "store_region",
]

FCT_SHIPMENTS_COLUMNS = [
    "shipment_id",
    "product_id",
    "store_id",
    "warehouse_id",
    "carrier",
    "quantity_shipped",
    "shipment_date",
    "expected_delivery_date",
    "actual_delivery_date",
    "delivery_delay_days",
    "delivery_status",
    "product_name",
    "category",
    "warehouse_city",
    "warehouse_state",
]

FCT_INVENTORY_COLUMNS = [
    "product_id",
    "warehouse_id",
    "snapshot_date",
    "quantity_available",
    "reorder_threshold",
    "needs_reorder",
    "product_name",
    "category",
    "brand",
    "warehouse_city",
    "warehouse_state",
]


def fct_sales(stg_store_sales: DataFrame, dim_prod: DataFrame, dim_store: DataFrame) -> DataFrame:
    """One row per staged sale with product and store attributes; keeps ``ingested_at``
    after the listed columns so the stored fact can find its own high-water mark."""
    p = dim_prod.select("product_id", "product_name", "category", "brand")
    s = dim_store.select(
        "store_id",
        "store_name",
        F.col("city").alias("store_city"),
        F.col("state").alias("store_state"),
        F.col("region").alias("store_region"),
    )
    return (
        stg_store_sales.withColumn("sale_date", F.to_date("transaction_timestamp"))
        .join(p, "product_id", "left")
        .join(s, "store_id", "left")
        .select(*FCT_SALES_COLUMNS, "ingested_at")
    )


def delivery_status(delay):
    """'On Time' for delay <= 0, 'Slightly Late' for 1 to 3 days, otherwise (including an
    undelivered shipment with a NULL delay) 'Late'."""
    return (
        F.when(delay <= 0, F.lit("On Time"))
        .when(delay <= 3, F.lit("Slightly Late"))
        .otherwise(F.lit("Late"))
    )


def fct_shipments(stg_shipments: DataFrame, dim_prod: DataFrame, dim_wh: DataFrame) -> DataFrame:
    """One row per staged shipment with its delivery status and attributes."""
    p = dim_prod.select("product_id", "product_name", "category")
    w = dim_wh.select(
        "warehouse_id",
        F.col("city").alias("warehouse_city"),
        F.col("state").alias("warehouse_state"),
    )
    return (
        stg_shipments.withColumn("delivery_status", delivery_status(F.col("delivery_delay_days")))
        .join(p, "product_id", "left")
        .join(w, "warehouse_id", "left")
        .select(*FCT_SHIPMENTS_COLUMNS, "ingested_at")
    )


def fct_inventory(stg_inventory: DataFrame, dim_prod: DataFrame, dim_wh: DataFrame) -> DataFrame:
    """One row per staged snapshot; ``needs_reorder`` is available <= threshold."""
    p = dim_prod.select("product_id", "product_name", "category", "brand")
    w = dim_wh.select(
        "warehouse_id",
        F.col("city").alias("warehouse_city"),
        F.col("state").alias("warehouse_state"),
    )
    return (
        stg_inventory.withColumn(
            "needs_reorder", F.col("quantity_available") <= F.col("reorder_threshold")
        )
        .join(p, "product_id", "left")
        .join(w, "warehouse_id", "left")
        .select(*FCT_INVENTORY_COLUMNS, "ingested_at")
    )
