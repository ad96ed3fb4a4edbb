"""Stored reports that a load changes only where it touched them.

``keep_reports`` ends a refresh (see ``warehouse.refresh``): the monthly sales report and the results of
the 62 checks are published in the same release as the tables that they describe.

* Of the sales report, the groups that hold a changed transaction, before or after, are computed again
  from the days of their months. All others are kept.
* Check results add up over rows, so the failures of rewritten rows are taken off as they were and added
  as they are now. Only where a dimension changed are all references to it looked up again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklane.operators import quality, reports
from stocklane.operators.incremental import matches_key
from stocklane.plans.warehouse import ALL_MODELS, DIMENSION_TABLES, Refresh, stored_path

SALES_REPORT = "analytics/analysis_regional_sales"
CHECK_RESULTS = "analytics/quality_report"
GROUP = ("store_region", "store_state", "sale_month")


def keep_reports(run: Refresh) -> None:
    """Bring both stored reports up to date with the tables that ``run`` changed."""
    _keep_sales_report(run)
    _keep_check_results(run)


def _keep_sales_report(run: Refresh) -> None:
    """``refreshed`` tells which groups the latest load touched."""
    change, sales = run.change, stored_path("fct_sales")
    if change.table(SALES_REPORT) is None:
        change.replace(SALES_REPORT, reports.regional_sales(run.model("fct_sales")).withColumn("refreshed", F.lit(True)))
        return
    parts = [run.rows_touched("fct_sales", before=True), run.rows_touched("fct_sales")]
    groups = [p.select(*GROUP[:2], F.trunc("sale_date", "month").alias(GROUP[2])) for p in parts if p is not None]
    if not groups:
        return
    touched = run.once(groups[0].unionByName(groups[-1]).distinct())
    months = {str(r[0])[:7] for r in touched.select("sale_month").distinct().collect()}
    table = change.table(sales)
    # a date's folder names its month; rows without a date have one too
    dates = [d for d in table.copies if d[:7] in months or (d.startswith("_") and "None" in months)]
    rows = change.store.rows(sales, table, dates).withColumn("sale_month", F.trunc("sale_date", "month"))
    fresh = reports.regional_sales(rows.join(touched, matches_key(rows, touched, GROUP), "left_semi").drop("sale_month"))
    stored = change.read(SALES_REPORT)
    kept = stored.join(touched, matches_key(stored, touched, GROUP), "left_anti").withColumn("refreshed", F.lit(False))
    change.replace(SALES_REPORT, kept.unionByName(fresh.withColumn("refreshed", F.lit(True))))


def _failures(run: Refresh, before: bool) -> DataFrame:
    """Failures per check among the rows that the run rewrites."""
    store, tables = run.change.store, run.change.current if before else {**run.change.current, **run.change.staged}
    whole = {m: store.rows(stored_path(m), tables[stored_path(m)]) for m in ALL_MODELS}
    parts = {m: run.rows_touched(m, before) for m in ALL_MODELS}
    empty = {m: run.spark.createDataFrame([], df.schema) for m, df in whole.items()}
    return quality.quality_report({m: empty[m] if p is None else p for m, p in parts.items()}, whole)


def _keep_check_results(run: Refresh) -> None:
    change = run.change
    stored = change.read(CHECK_RESULTS)
    if stored is None:
        change.replace(CHECK_RESULTS, quality.quality_report({m: run.model(m) for m in ALL_MODELS}))
        return
    if not change.staged:
        return
    # 62 rows each
    found = {(r["model"], r["column"], r["check"]): r["failures"] for r in stored.collect()}
    for sign, before in ((-1, True), (1, False)):
        for r in _failures(run, before).collect():
            found[r["model"], r["column"], r["check"]] += sign * r["failures"]
    if any(stored_path(d) in change.staged for d in DIMENSION_TABLES):
        for model, column, parent, field in quality.RELATIONSHIPS:
            found[model, column, "relationships"] = quality.relationship_violations(run.model(model), column, run.model(parent), field).count()
    rows = [(*check, n, n == 0) for check, n in found.items()]
    change.replace(CHECK_RESULTS, run.spark.createDataFrame(rows, quality.REPORT_SCHEMA))
