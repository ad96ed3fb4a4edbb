"""The daily job: land new source units, build the star schema, publish the four reports,
run the 62 checks.

Each step reads what the previous one stored, so the run can be resumed at any step and a
rerun with no new source units changes no stored table. The checks run after publishing;
a failing check ends the run with ``QualityCheckFailed`` (published data is not rolled
back), and the error carries the report.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stocklane.operators import quality, reports
from stocklane.plans.warehouse import Warehouse, build_star_schema, materialize
from stocklane.sources.ingest import SourceLocations, ingest_all_sources, raise_on_failed
from stocklane.sources.raw import RawTables

REPORTS = [
    "analysis_regional_sales",
    "analysis_stockout_trends",
    "analysis_supplier_performance",
    "analysis_warehouse_efficiency",
]


class DailyRunFailed(quality.QualityCheckFailed):
    """The daily run finished publishing but at least one quality check failed."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


@dataclass
class DailyRunResult:
    landing_report: DataFrame
    model_counts: DataFrame
    quality: DataFrame


def publish_reports(spark: SparkSession, wh: Warehouse, root: str) -> dict[str, str]:
    """Publish the four reports as views over the stored facts."""
    stored = wh.snapshot()
    f_sales, f_ship, f_inv, dim_p = (stored[m] for m in ("fct_sales", "fct_shipments", "fct_inventory", "dim_products"))
    frames = {
        "analysis_regional_sales": reports.regional_sales(f_sales),
        "analysis_stockout_trends": reports.stockout_trends(f_inv),
        "analysis_supplier_performance": reports.supplier_performance(f_ship, dim_p),
        "analysis_warehouse_efficiency": reports.warehouse_efficiency(f_inv, f_ship),
    }
    return {name: materialize(spark, df, root, "analytics", name, as_view=True) for name, df in frames.items()}


def daily_run(
    spark: SparkSession,
    sources: SourceLocations,
    landing_root: str,
    warehouse_root: str,
    load_time: dt.datetime,
    raise_on_failure: bool = True,
) -> DailyRunResult:
    landing_report, statuses = ingest_all_sources(spark, sources, landing_root, load_time)
    raw = RawTables(spark, landing_root, landing=True)
    counts = build_star_schema(spark, raw, warehouse_root)
    wh = Warehouse(spark, warehouse_root)
    publish_reports(spark, wh, warehouse_root)
    rows = quality.quality_report(wh.snapshot()).collect()
    report = spark.createDataFrame(rows, quality.REPORT_SCHEMA)
    raise_on_failed(statuses)
    if raise_on_failure:
        try:
            quality.raise_on_failures(rows)
        except quality.QualityCheckFailed as e:
            raise DailyRunFailed(str(e), report) from None
    return DailyRunResult(landing_report, counts, report)
