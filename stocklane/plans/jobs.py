"""Ready-to-run jobs: each takes a SparkSession and the folder holding the raw tables
(``{raw_dir}/{entity}.parquet``) and returns a lazy DataFrame.

These are the entry points a data team schedules or queries ad hoc. Each builds the models it
needs from the raw tables in one plan, so Spark leaves out models that no result needs. Raw columns are
all read, as the choice between rows of one load compares them. Reporting dates are explicit parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklane.operators import dedup, forecast, insights, quality, reports, stock
from stocklane.plans.models import StarSchema
from stocklane.sources import catalog
from stocklane.sources.raw import RawTables, read_raw_export, read_source_catalog

# Reporting date of the bundled reports: the day after the last covered sales day.
DEFAULT_AS_OF = dt.datetime(2026, 4, 1)


def star(spark: SparkSession, raw_dir: str) -> StarSchema:
    """The model graph over the raw tables in ``raw_dir``."""
    return StarSchema(RawTables(spark, raw_dir))


# Staging models -------------------------------------------------------------------------


def stg_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star(spark, raw_dir).stg_products


def stg_suppliers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star(spark, raw_dir).stg_suppliers


def stg_warehouses(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star(spark, raw_dir).stg_warehouses


def stg_store_locations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star(spark, raw_dir).stg_store_locations


def stg_inventory(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star(spark, raw_dir).stg_inventory


def stg_shipments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star(spark, raw_dir).stg_shipments


def stg_store_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star(spark, raw_dir).stg_store_sales


def dedup_latest_shipments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw shipments reduced to the latest loaded row per shipment_id, columns unchanged."""
    return dedup.latest_per_key(read_raw_export(spark, raw_dir, "shipments"), ["shipment_id"])


def store_sales_with_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged sales without the rows whose transaction_id is NULL."""
    return dedup.drop_null_keys(star(spark, raw_dir).stg_store_sales, ["transaction_id"])


# Dimensions and facts -------------------------------------------------------------------


def dim_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star(spark, raw_dir).dim_products


def dim_suppliers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star(spark, raw_dir).dim_suppliers


def dim_warehouses(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star(spark, raw_dir).dim_warehouses


def dim_stores(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star(spark, raw_dir).dim_stores


def fct_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star(spark, raw_dir).fct_sales


def fct_shipments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star(spark, raw_dir).fct_shipments


def fct_inventory(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star(spark, raw_dir).fct_inventory


def shipment_delay_buckets(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.shipment_delay_buckets(star(spark, raw_dir).fct_shipments)


# Reports ----------------------------------------------------------------------------------


def _published(name: str, report: DataFrame) -> DataFrame:
    """The report, which the session can also query as the view ``analytics_{name}``."""
    report.createOrReplaceTempView(f"analytics_{name}")
    return report


def analysis_regional_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _published("analysis_regional_sales", reports.regional_sales(star(spark, raw_dir).fct_sales))


def analysis_stockout_trends(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _published("analysis_stockout_trends", reports.stockout_trends(star(spark, raw_dir).fct_inventory))


def analysis_supplier_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star(spark, raw_dir)
    return _published("analysis_supplier_performance", reports.supplier_performance(s.fct_shipments, s.dim_products))


def analysis_warehouse_efficiency(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star(spark, raw_dir)
    return _published("analysis_warehouse_efficiency", reports.warehouse_efficiency(s.fct_inventory, s.fct_shipments))


def critical_stock_now(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.critical_stock_now(star(spark, raw_dir).fct_inventory)


def supplier_failure_rate_quarterly(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star(spark, raw_dir)
    return reports.supplier_failure_rate_quarterly(s.fct_shipments, s.dim_products)


def delayed_shipments_by_region(
    spark: SparkSession, raw_dir: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    s = star(spark, raw_dir)
    return reports.delayed_shipments_by_region(s.fct_shipments, s.dim_stores, as_of)


def carrier_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.carrier_performance(star(spark, raw_dir).fct_shipments)


def product_sell_through(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star(spark, raw_dir)
    return reports.product_sell_through(s.fct_sales, s.fct_shipments, s.dim_products)


def daily_store_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.daily_store_sales(star(spark, raw_dir).fct_sales)


def late_arrivals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.late_arrivals(read_raw_export(spark, raw_dir, "store_sales"))


def days_of_cover(spark: SparkSession, raw_dir: str, as_of: dt.date = DEFAULT_AS_OF.date()) -> DataFrame:
    s = star(spark, raw_dir)
    return reports.days_of_cover(s.fct_inventory, s.fct_sales, as_of)


def approx_regional_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.approx_regional_sales(star(spark, raw_dir).fct_sales)


def delivery_delay_percentiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.delivery_delay_percentiles(star(spark, raw_dir).stg_shipments)


def stockout_forecast(spark: SparkSession, raw_dir: str, as_of: dt.date = DEFAULT_AS_OF.date()) -> DataFrame:
    s = star(spark, raw_dir)
    return forecast.stockout_forecast(s.fct_inventory, s.fct_shipments, s.fct_sales, as_of)


def stg_purchase_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star(spark, raw_dir).stg_purchase_orders


def inventory_restock_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stock.restock_events(stock.stock_counts(read_raw_export(spark, raw_dir, "inventory")))


def stock_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star(spark, raw_dir)
    return stock.reconcile_stock(stock.stock_counts(s.raw("inventory")), s.stg_purchase_orders, s.stg_shipments)


def weekly_stock_transfers(
    spark: SparkSession, raw_dir: str, first: dt.date = dt.date(2025, 10, 13), last: dt.date = dt.date(2026, 3, 30)
) -> DataFrame:
    s = star(spark, raw_dir)
    return stock.plan_transfers(stock.stock_counts(s.raw("inventory")), s.stg_warehouses, first, last)


def assortment_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star(spark, raw_dir)
    return insights.assortment_gaps(s.fct_sales, s.fct_shipments, s.dim_products, s.dim_stores)


def late_shipment_lag_by_carrier(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star(spark, raw_dir)
    return insights.carrier_reporting_lag(s.raw("shipments"), s.stg_shipments)


def restated_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star(spark, raw_dir)
    return insights.restated_revenue(s.raw("store_sales"), s.dim_stores)


def supplier_order_fulfilment(spark: SparkSession, raw_dir: str, before: dt.date = DEFAULT_AS_OF.date()) -> DataFrame:
    s = star(spark, raw_dir)
    return insights.supplier_order_fulfilment(s.raw("purchase_orders"), s.stg_purchase_orders, s.dim_products, before)


def demand_forecast(spark: SparkSession, raw_dir: str, cutoff: dt.date = dt.date(2026, 3, 4)) -> DataFrame:
    """Four weeks of demand from ``cutoff``, learned from rows loaded before noon of that day."""
    raw = RawTables(spark, raw_dir)
    noon = F.lit(f"{cutoff} 12:00:00").cast("timestamp_ntz")
    known = StarSchema(lambda e: raw[e].where(F.col("_ingested_at") < noon) if e == "store_sales" else raw[e])
    return forecast.judged_demand(known.fct_sales, StarSchema(raw).fct_sales, cutoff)


# Quality checks ---------------------------------------------------------------------------


def _models(s: StarSchema) -> dict[str, DataFrame]:
    names = [
        "stg_products", "stg_suppliers", "stg_warehouses", "stg_store_locations",
        "stg_inventory", "stg_shipments", "stg_store_sales", "dim_products",
        "dim_suppliers", "dim_warehouses", "dim_stores", "fct_sales", "fct_shipments",
        "fct_inventory",
    ]
    return {n: s.model(n) for n in names}


def check_not_null_transaction_id(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged sales rows without a transaction_id."""
    return quality.not_null_violations(star(spark, raw_dir).stg_store_sales, "transaction_id")


def check_unique_raw_transaction_id(spark: SparkSession, raw_dir: str) -> DataFrame:
    """transaction_id values seen more than once in the raw sales table."""
    return quality.unique_violations(read_raw_export(spark, raw_dir, "store_sales"), "transaction_id")


def check_accepted_carriers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged carriers outside the accepted list, with their counts."""
    return quality.accepted_values_violations(
        star(spark, raw_dir).stg_shipments, "carrier", quality.CARRIERS
    )


def check_sales_store_relationship(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales whose store_id is not a store of the store dimension."""
    s = star(spark, raw_dir)
    return quality.relationship_violations(s.fct_sales, "store_id", s.dim_stores, "store_id").select(
        "transaction_id", "store_id"
    )


def check_all_foreign_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.all_foreign_keys(_models(star(spark, raw_dir)))


def quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.quality_report(_models(star(spark, raw_dir)))


# Source catalog ----------------------------------------------------------------------------


def required_columns_gate(spark: SparkSession, raw_dir: str) -> DataFrame:
    return catalog.gate_catalog_files(read_source_catalog(spark, raw_dir))


def discover_sales_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    return catalog.discover_sales_tables(read_source_catalog(spark, raw_dir))


def pending_inputs(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return catalog.pending_units(
        read_source_catalog(spark, raw_dir),
        {e: raw[e] for e in ("inventory", "shipments", "store_sales")},
    )
