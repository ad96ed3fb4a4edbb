"""Staging models: the latest version of each raw row, cleaned and defaulted.

Each model is a pure ``raw DataFrame → DataFrame`` function: deduplicate to the latest load
per key, apply defaults for missing values and convert types. Every model ends with
``ingested_at`` (the winner's load time) and ``source_system`` (its entity name). Text is kept
exactly as it came (case, blanks, accents).

Storing a model incrementally (high-water filter, schema guard, upsert) is done by
``stocklane.plans.warehouse``; the functions here are the transformation only, so the same
code serves full builds, incremental batches and streaming micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklane.functions.dates import (
    calendar_days_between,
    day_first_date,
    epoch_micros_to_timestamp,
    text_to_timestamp,
)
from stocklane.operators.dedup import latest_per_key

UNKNOWN = "UNKNOWN"
UNCATEGORISED = "UNCATEGORISED"

#: Picks the row of each key, given raw rows and their keys.
Pick = Callable[[DataFrame, Sequence[str | Column]], DataFrame]


def picked_before(raw: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """For raw rows that hold each key once."""
    return raw


def _text(c: str, default: str = UNKNOWN) -> Column:
    return F.coalesce(F.col(c), F.lit(default)).alias(c)


def _text_or_empty(c: str, default: str = UNKNOWN) -> Column:
    col = F.col(c)
    return F.when(col.isNull() | (col == F.lit("")), F.lit(default)).otherwise(col).alias(c)


def _long(c: str) -> Column:
    return F.coalesce(F.col(c).cast("long"), F.lit(0).cast("long")).alias(c)


def _double(c: str) -> Column:
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)


def _lineage() -> list[Column]:
    return [
        F.col("_ingested_at").cast("timestamp_ntz").alias("ingested_at"),
        F.col("_source").alias("source_system"),
    ]


def stage_products(raw: DataFrame, pick: Pick = latest_per_key) -> DataFrame:
    """stg_products: one row per product_id with names, brand and supplier defaulted."""
    w = pick(raw, ["product_id"])
    return w.select(
        "product_id",
        _text("product_name"),
        _text("category", UNCATEGORISED),
        _text("brand"),
        _double("unit_price"),
        _text("supplier_id"),
        *_lineage(),
    )


def stage_suppliers(raw: DataFrame, pick: Pick = latest_per_key) -> DataFrame:
    """stg_suppliers: one row per supplier_id."""
    w = pick(raw, ["supplier_id"])
    return w.select(
        "supplier_id",
        _text("supplier_name"),
        _text("category", UNCATEGORISED),
        _text("country"),
        *_lineage(),
    )


def stage_warehouses(raw: DataFrame, pick: Pick = latest_per_key) -> DataFrame:
    """stg_warehouses: one row per warehouse_id."""
    w = pick(raw, ["warehouse_id"])
    return w.select("warehouse_id", _text("city"), _text("state"), *_lineage())


def stage_store_locations(raw: DataFrame, pick: Pick = latest_per_key) -> DataFrame:
    """stg_store_locations: one row per store_id; blank cells and NULLs become 'UNKNOWN'."""
    w = pick(raw, ["store_id"])
    return w.select(
        "store_id",
        _text_or_empty("store_name"),
        _text_or_empty("city"),
        _text_or_empty("state"),
        _text_or_empty("region"),
        day_first_date(F.col("store_open_date")).alias("store_open_date"),
        *_lineage(),
    )


def inventory_key() -> list[Column]:
    return [
        F.coalesce(F.col("product_id"), F.lit(UNKNOWN)),
        F.coalesce(F.col("warehouse_id"), F.lit(UNKNOWN)),
        F.col("snapshot_date").try_cast("date"),
    ]


def stage_inventory(raw: DataFrame, pick: Pick = latest_per_key) -> DataFrame:
    """stg_inventory: one row per cleaned (product_id, warehouse_id, snapshot_date).

    The key is cleaned before deduplication so a NULL id and 'UNKNOWN' are one key.
    """
    w = pick(raw, inventory_key())
    return w.select(
        _text("product_id"),
        _text("warehouse_id"),
        F.col("snapshot_date").try_cast("date").alias("snapshot_date"),
        _long("quantity_available"),
        _long("reorder_threshold"),
        *_lineage(),
    )


def stage_shipments(raw: DataFrame, pick: Pick = latest_per_key) -> DataFrame:
    """stg_shipments: one row per shipment_id with timestamps and the signed delay in days."""
    w = pick(raw, ["shipment_id"])
    expected = text_to_timestamp(F.col("expected_delivery_date"))
    actual = text_to_timestamp(F.col("actual_delivery_date"))
    return w.select(
        "shipment_id",
        _text("product_id"),
        _text("store_id"),
        _text("warehouse_id"),
        _text("carrier"),
        _long("quantity_shipped"),
        text_to_timestamp(F.col("shipment_date")).alias("shipment_date"),
        expected.alias("expected_delivery_date"),
        actual.alias("actual_delivery_date"),
        calendar_days_between(expected, actual).alias("delivery_delay_days"),
        *_lineage(),
    )


def stage_store_sales(raw: DataFrame, pick: Pick = latest_per_key) -> DataFrame:
    """stg_store_sales: one row per transaction_id, epoch micros as a zoneless timestamp."""
    w = pick(raw, ["transaction_id"])
    return w.select(
        "transaction_id",
        _text("product_id"),
        _text("store_id"),
        _long("quantity_sold"),
        _double("unit_price"),
        _double("sale_amount"),
        _double("discount_pct"),
        epoch_micros_to_timestamp(F.col("transaction_timestamp")).alias("transaction_timestamp"),
        *_lineage(),
    )


def stage_purchase_orders(raw: DataFrame, pick: Pick = latest_per_key) -> DataFrame:
    """stg_purchase_orders: one row per po_line_id; a line without a received_date is still open."""
    w = pick(raw, ["po_line_id"])
    dates = {c: F.col(c).try_cast("date").alias(c) for c in ("order_date", "expected_date", "received_date")}
    return w.select(
        "po_line_id",
        _text("product_id"),
        _text("warehouse_id"),
        _long("quantity_ordered"),
        dates["order_date"],
        dates["expected_date"],
        _long("quantity_received"),
        dates["received_date"],
        *_lineage(),
    )


# Staging model name → (raw entity it reads, transformation, primary key of the output).
STAGING: dict[str, tuple[str, Callable[..., DataFrame], tuple[str, ...]]] = {
    "stg_products": ("products", stage_products, ("product_id",)),
    "stg_suppliers": ("suppliers", stage_suppliers, ("supplier_id",)),
    "stg_warehouses": ("warehouses", stage_warehouses, ("warehouse_id",)),
    "stg_store_locations": ("store_locations", stage_store_locations, ("store_id",)),
    "stg_inventory": (
        "inventory",
        stage_inventory,
        ("product_id", "warehouse_id", "snapshot_date"),
    ),
    "stg_shipments": ("shipments", stage_shipments, ("shipment_id",)),
    "stg_store_sales": ("store_sales", stage_store_sales, ("transaction_id",)),
    "stg_purchase_orders": ("purchase_orders", stage_purchase_orders, ("po_line_id",)),
}


def raw_key(model: str) -> list[Column]:
    """The key of a model's rows, from the raw columns."""
    return inventory_key() if model == "stg_inventory" else [F.col(k) for k in STAGING[model][2]]


_LINEAGE = ("ingested_at", "source_system")
#: The published columns of each model, in order.
COLUMNS: dict[str, tuple[str, ...]] = {
    "stg_products": ("product_id", "product_name", "category", "brand", "unit_price", "supplier_id", *_LINEAGE),
    "stg_suppliers": ("supplier_id", "supplier_name", "category", "country", *_LINEAGE),
    "stg_warehouses": ("warehouse_id", "city", "state", *_LINEAGE),
    "stg_store_locations": ("store_id", "store_name", "city", "state", "region", "store_open_date", *_LINEAGE),
    "stg_inventory": ("product_id", "warehouse_id", "snapshot_date", "quantity_available", "reorder_threshold", *_LINEAGE),
    "stg_shipments": (
        "shipment_id", "product_id", "store_id", "warehouse_id", "carrier", "quantity_shipped",
        "shipment_date", "expected_delivery_date", "actual_delivery_date", "delivery_delay_days", *_LINEAGE,
    ),
    "stg_store_sales": (
        "transaction_id", "product_id", "store_id", "quantity_sold", "unit_price", "sale_amount",
        "discount_pct", "transaction_timestamp", *_LINEAGE,
    ),
    "stg_purchase_orders": (
        "po_line_id", "product_id", "warehouse_id", "quantity_ordered", "order_date", "expected_date",
        "quantity_received", "received_date", *_LINEAGE,
    ),
}
