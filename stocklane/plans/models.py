"""The model graph: raw tables → staging → dimensions → facts, as lazy DataFrames.

``StarSchema`` wires the pure model functions together over any mapping from entity name to
raw DataFrame. Nothing is computed until an action runs, and then only the models that it needs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from stocklane.operators import marts, staging

RawLookup = Callable[[str], DataFrame]


class StarSchema:
    """Lazily built models over raw tables given by ``raw(entity)``."""

    def __init__(self, raw: RawLookup | object):
        self._raw = raw if callable(raw) else raw.__getitem__

    def raw(self, entity: str) -> DataFrame:
        return self._raw(entity)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stage_products(self.raw("products"))

    @cached_property
    def stg_suppliers(self) -> DataFrame:
        return staging.stage_suppliers(self.raw("suppliers"))

    @cached_property
    def stg_warehouses(self) -> DataFrame:
        return staging.stage_warehouses(self.raw("warehouses"))

    @cached_property
    def stg_store_locations(self) -> DataFrame:
        return staging.stage_store_locations(self.raw("store_locations"))

    @cached_property
    def stg_inventory(self) -> DataFrame:
        return staging.stage_inventory(self.raw("inventory"))

    @cached_property
    def stg_shipments(self) -> DataFrame:
        return staging.stage_shipments(self.raw("shipments"))

    @cached_property
    def stg_store_sales(self) -> DataFrame:
        return staging.stage_store_sales(self.raw("store_sales"))

    @cached_property
    def stg_purchase_orders(self) -> DataFrame:
        return staging.stage_purchase_orders(self.raw("purchase_orders"))

    @cached_property
    def dim_products(self) -> DataFrame:
        return marts.dim_products(self.stg_products, self.stg_suppliers)

    @cached_property
    def dim_suppliers(self) -> DataFrame:
        return marts.dim_suppliers(self.stg_suppliers)

    @cached_property
    def dim_warehouses(self) -> DataFrame:
        return marts.dim_warehouses(self.stg_warehouses)

    @cached_property
    def dim_stores(self) -> DataFrame:
        return marts.dim_stores(self.stg_store_locations)

    @cached_property
    def fct_sales_stored(self) -> DataFrame:
        """fct_sales with its ``ingested_at`` lineage column (the stored form)."""
        return marts.fct_sales(self.stg_store_sales, self.dim_products, self.dim_stores)

    @cached_property
    def fct_shipments_stored(self) -> DataFrame:
        return marts.fct_shipments(self.stg_shipments, self.dim_products, self.dim_warehouses)

    @cached_property
    def fct_inventory_stored(self) -> DataFrame:
        return marts.fct_inventory(self.stg_inventory, self.dim_products, self.dim_warehouses)

    @property
    def fct_sales(self) -> DataFrame:
        return self.fct_sales_stored.select(*marts.FCT_SALES_COLUMNS)

    @property
    def fct_shipments(self) -> DataFrame:
        return self.fct_shipments_stored.select(*marts.FCT_SHIPMENTS_COLUMNS)

    @property
    def fct_inventory(self) -> DataFrame:
        return self.fct_inventory_stored.select(*marts.FCT_INVENTORY_COLUMNS)

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)

