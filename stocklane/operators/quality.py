"""Data-quality checks on the built models.

A check returns its violations and passes when there are none:

* ``not_null``: rows where a column is NULL;
* ``unique``: non-NULL values seen more than once, with their count;
* ``accepted_values``: non-NULL values outside a list, with their count (exact comparison);
* ``relationships``: child rows whose non-NULL foreign key has no parent.

``quality_report`` runs the 62 declared checks and returns one row per check. It is planned
for scale: all not-null and accepted-values counts of a model come from one aggregate pass;
a uniqueness check is one partial+final aggregate on the column; a relationship check first
reduces the child to one row per foreign-key value (map-side combine, so a hot key costs
nothing) and only then anti-joins the parent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class QualityCheckFailed(RuntimeError):
    """Raised when a quality report has at least one failing check."""


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is NULL (empty text is not NULL)."""
    return df.where(F.col(column).isNull())


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value of ``column`` occurring more than once: ``value``, ``n``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def _outside(column: str, values: Sequence) -> F.Column:
    c = F.col(column)
    return c.isNotNull() & ~c.isin(*values)


def accepted_values_violations(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Each non-NULL value of ``column`` not exactly equal to an accepted one: ``value``, ``n``."""
    return (
        df.where(_outside(column, values))
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def relationship_violations(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` equals no ``parent.field`` (exact equality)."""
    keys = parent.select(F.col(field).alias("__parent_key")).distinct()
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("__parent_key"), "left_anti"
    )


def _missing_references(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """``value``, ``failures``: non-NULL foreign-key values with no parent, and how many
    child rows carry each. The child is reduced to one row per value before the join."""
    per_value = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    keys = parent.select(F.col(field).alias("value")).distinct()
    return per_value.join(keys, "value", "left_anti")


# The declared checks, as (model, column) lists in the order they are reported.
UNIQUE_AND_NOT_NULL = [
    ("stg_products", "product_id"),
    ("stg_warehouses", "warehouse_id"),
    ("stg_suppliers", "supplier_id"),
    ("stg_shipments", "shipment_id"),
    ("stg_store_locations", "store_id"),
    ("stg_store_sales", "transaction_id"),
    ("dim_products", "product_id"),
    ("dim_suppliers", "supplier_id"),
    ("dim_warehouses", "warehouse_id"),
    ("dim_stores", "store_id"),
    ("fct_sales", "transaction_id"),
    ("fct_shipments", "shipment_id"),
]

NOT_NULL_ONLY = [
    ("stg_products", "product_name"),
    ("stg_products", "category"),
    ("stg_products", "unit_price"),
    ("stg_warehouses", "city"),
    ("stg_warehouses", "state"),
    ("stg_suppliers", "supplier_name"),
    ("stg_suppliers", "country"),
    ("stg_inventory", "product_id"),
    ("stg_inventory", "warehouse_id"),
    ("stg_inventory", "quantity_available"),
    ("stg_inventory", "snapshot_date"),
    ("stg_shipments", "product_id"),
    ("stg_shipments", "carrier"),
    ("stg_store_locations", "store_name"),
    ("stg_store_locations", "region"),
    ("stg_store_sales", "product_id"),
    ("stg_store_sales", "store_id"),
    ("stg_store_sales", "quantity_sold"),
    ("stg_store_sales", "sale_amount"),
    ("dim_products", "product_name"),
    ("dim_products", "category"),
    ("dim_suppliers", "supplier_name"),
    ("dim_stores", "store_name"),
    ("dim_stores", "region"),
    ("fct_sales", "product_id"),
    ("fct_sales", "store_id"),
    ("fct_sales", "sale_amount"),
    ("fct_shipments", "product_id"),
    ("fct_shipments", "delivery_status"),
    ("fct_inventory", "product_id"),
    ("fct_inventory", "warehouse_id"),
    ("fct_inventory", "quantity_available"),
    ("fct_inventory", "needs_reorder"),
]

# Accepted carriers and delivery statuses, exactly as they must be spelled.
CARRIERS = ["UPS", "FedEx", "DHL", "USPS", "Amazon"]
DELIVERY_STATUSES = ["On Time", "Slightly Late", "Late"]

ACCEPTED_VALUES = [
    ("stg_shipments", "carrier", CARRIERS),
    ("fct_shipments", "delivery_status", DELIVERY_STATUSES),
    ("fct_inventory", "needs_reorder", [True, False]),
]

RELATIONSHIPS = [
    ("fct_sales", "product_id", "dim_products", "product_id"),
    ("fct_sales", "store_id", "dim_stores", "store_id"),
]

# Every product, warehouse, store and supplier reference of the star schema.
ALL_FOREIGN_KEYS = [
    ("fct_sales", "product_id", "dim_products", "product_id"),
    ("fct_sales", "store_id", "dim_stores", "store_id"),
    ("fct_shipments", "product_id", "dim_products", "product_id"),
    ("fct_shipments", "store_id", "dim_stores", "store_id"),
    ("fct_shipments", "warehouse_id", "dim_warehouses", "warehouse_id"),
    ("fct_inventory", "product_id", "dim_products", "product_id"),
    ("fct_inventory", "warehouse_id", "dim_warehouses", "warehouse_id"),
    ("dim_products", "supplier_id", "dim_suppliers", "supplier_id"),
]


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    check: str
    position: int


def declared_checks() -> list[Check]:
    """The 62 declared checks in report order."""
    out: list[Check] = []
    for model, column in UNIQUE_AND_NOT_NULL:
        out.append(Check(model, column, "unique", len(out)))
        out.append(Check(model, column, "not_null", len(out)))
    for model, column in NOT_NULL_ONLY:
        out.append(Check(model, column, "not_null", len(out)))
    for model, column, _ in ACCEPTED_VALUES:
        out.append(Check(model, column, "accepted_values", len(out)))
    for model, column, _, _ in RELATIONSHIPS:
        out.append(Check(model, column, "relationships", len(out)))
    return out


REPORT_SCHEMA = "model string, column string, check string, failures bigint, passed boolean"


def quality_report(models: Mapping[str, DataFrame], parents: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Run the 62 declared checks; one row per check with its failure count.

    ``parents``: the whole tables that references are looked up in, if ``models`` holds parts only."""
    parents = parents or models
    checks = declared_checks()
    pos = {(c.model, c.column, c.check): c.position for c in checks}
    parts: list[DataFrame] = []

    # One aggregate pass per model for all its not-null and accepted-values counts.
    per_model: dict[str, list[tuple[str, str, F.Column]]] = {}
    for c in checks:
        if c.check == "not_null":
            per_model.setdefault(c.model, []).append((c.column, c.check, F.col(c.column).isNull()))
    for model, column, values in ACCEPTED_VALUES:
        per_model.setdefault(model, []).append((column, "accepted_values", _outside(column, values)))
    for model, items in per_model.items():
        counts = models[model].agg(
            *[F.count_if(cond).cast("long").alias(f"c{i}") for i, (_, _, cond) in enumerate(items)]
        )
        stack = F.array(
            *[
                F.struct(
                    F.lit(model).alias("model"),
                    F.lit(column).alias("column"),
                    F.lit(check).alias("check"),
                    F.col(f"c{i}").alias("failures"),
                )
                for i, (column, check, _) in enumerate(items)
            ]
        )
        parts.append(counts.select(F.inline(stack)))

    for model, column in UNIQUE_AND_NOT_NULL:
        dup = unique_violations(models[model], column).agg(F.count(F.lit(1)).alias("failures"))
        parts.append(
            dup.select(
                F.lit(model).alias("model"),
                F.lit(column).alias("column"),
                F.lit("unique").alias("check"),
                F.col("failures").cast("long").alias("failures"),
            )
        )

    for model, column, parent, field in RELATIONSHIPS:
        miss = _missing_references(models[model], column, parents[parent], field)
        parts.append(
            miss.agg(F.coalesce(F.sum("failures"), F.lit(0)).cast("long").alias("failures")).select(
                F.lit(model).alias("model"),
                F.lit(column).alias("column"),
                F.lit("relationships").alias("check"),
                "failures",
            )
        )

    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    order = F.create_map(*[x for k, v in pos.items() for x in (F.lit("|".join(k)), F.lit(v))])
    return (
        report.withColumn("passed", F.col("failures") == 0)
        .withColumn("__pos", order[F.concat_ws("|", "model", "column", "check")])
        .orderBy("__pos")
        .drop("__pos")
    )


def raise_on_failures(report_rows: Sequence) -> None:
    """Raise ``QualityCheckFailed`` listing the failing checks of collected report rows.

    Takes the 62 collected rows (bounded by the number of declared checks), not data rows.
    """
    failed = [r for r in report_rows if not r["passed"]]
    if failed:
        desc = ", ".join(f"{r['model']}.{r['column']} {r['check']} ({r['failures']})" for r in failed)
        raise QualityCheckFailed(f"{len(failed)} quality check(s) failed: {desc}")


def all_foreign_keys(models: Mapping[str, DataFrame]) -> DataFrame:
    """Every dangling product, warehouse, store and supplier reference of the star schema:
    one row per reference and missing value with the number of child rows carrying it."""
    parts = []
    for child, column, parent, field in ALL_FOREIGN_KEYS:
        miss = _missing_references(models[child], column, models[parent], field)
        parts.append(
            miss.select(
                F.lit(child).alias("child_model"),
                F.lit(column).alias("child_column"),
                F.lit(parent).alias("parent_model"),
                F.col("value").cast(T.StringType()).alias("value"),
                F.col("failures").cast("long").alias("failures"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
