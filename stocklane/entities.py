"""The source entities of the supply chain and what the engine knows about each.

One spec per entity drives landing (format, column gate, load-once or daily) and staging
(declared raw schema, primary key). Every raw row carries three lineage columns:
``_ingested_at`` (load time of its unit), ``_source`` (entity name) and ``_unit`` (file name
without extension, database table name or worksheet name).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LINEAGE_FIELDS = (
    T.StructField("_ingested_at", T.TimestampNTZType()),
    T.StructField("_source", T.StringType()),
    T.StructField("_unit", T.StringType()),
)

S = T.StringType()
L = T.LongType()
D = T.DoubleType()


@dataclass(frozen=True)
class EntitySpec:
    """Static description of one source entity."""

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...]
    required: tuple[str, ...]
    load_once: bool
    source_format: str
    extension: str

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def source_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t) for c, t in self.columns])

    @property
    def raw_schema(self) -> T.StructType:
        return T.StructType(list(self.source_schema.fields) + list(LINEAGE_FIELDS))


# Columns a source file must carry before it may land, lower-case, per entity. Worksheets
# and database tables are not gated; brand and the shipment dates are optional.
PRODUCTS = EntitySpec(
    name="products",
    columns=(
        ("product_id", S),
        ("product_name", S),
        ("category", S),
        ("brand", S),
        ("unit_price", D),
        ("supplier_id", S),
    ),
    key=("product_id",),
    required=("product_id", "product_name", "category", "unit_price", "supplier_id"),
    load_once=True,
    source_format="csv",
    extension=".csv",
)

SUPPLIERS = EntitySpec(
    name="suppliers",
    columns=(("supplier_id", S), ("supplier_name", S), ("category", S), ("country", S)),
    key=("supplier_id",),
    required=("supplier_id", "supplier_name", "category", "country"),
    load_once=True,
    source_format="csv",
    extension=".csv",
)

WAREHOUSES = EntitySpec(
    name="warehouses",
    columns=(("warehouse_id", S), ("city", S), ("state", S)),
    key=("warehouse_id",),
    required=("warehouse_id", "city", "state"),
    load_once=True,
    source_format="csv",
    extension=".csv",
)

STORE_LOCATIONS = EntitySpec(
    name="store_locations",
    columns=(
        ("store_id", S),
        ("store_name", S),
        ("city", S),
        ("state", S),
        ("region", S),
        ("store_open_date", S),
    ),
    key=("store_id",),
    required=(),
    load_once=True,
    source_format="worksheet",
    extension="",
)

INVENTORY = EntitySpec(
    name="inventory",
    columns=(
        ("product_id", S),
        ("warehouse_id", S),
        ("quantity_available", L),
        ("reorder_threshold", L),
        ("snapshot_date", S),
    ),
    key=("product_id", "warehouse_id", "snapshot_date"),
    required=("product_id", "warehouse_id", "quantity_available", "reorder_threshold", "snapshot_date"),
    load_once=False,
    source_format="csv",
    extension=".csv",
)

SHIPMENTS = EntitySpec(
    name="shipments",
    columns=(
        ("shipment_id", S),
        ("product_id", S),
        ("store_id", S),
        ("warehouse_id", S),
        ("carrier", S),
        ("quantity_shipped", L),
        ("shipment_date", S),
        ("expected_delivery_date", S),
        ("actual_delivery_date", S),
    ),
    key=("shipment_id",),
    required=("shipment_id", "product_id", "store_id", "warehouse_id", "carrier", "quantity_shipped"),
    load_once=False,
    source_format="json",
    extension=".json",
)

STORE_SALES = EntitySpec(
    name="store_sales",
    columns=(
        ("transaction_id", S),
        ("product_id", S),
        ("store_id", S),
        ("quantity_sold", L),
        ("unit_price", D),
        ("sale_amount", D),
        ("discount_pct", D),
        ("transaction_timestamp", L),
    ),
    key=("transaction_id",),
    required=(),
    load_once=False,
    source_format="database",
    extension="",
)

# Order lines of the purchasing system, which sends them apart from the other sources.
PURCHASE_ORDERS = EntitySpec(
    name="purchase_orders",
    columns=(
        ("po_line_id", L),
        ("product_id", S),
        ("warehouse_id", S),
        ("quantity_ordered", L),
        ("order_date", S),
        ("expected_date", S),
        ("quantity_received", L),
        ("received_date", S),
    ),
    key=("po_line_id",),
    required=("po_line_id", "product_id", "warehouse_id", "quantity_ordered"),
    load_once=False,
    source_format="csv",
    extension=".csv",
)

ENTITIES: dict[str, EntitySpec] = {
    e.name: e
    for e in (PRODUCTS, SUPPLIERS, WAREHOUSES, STORE_LOCATIONS, INVENTORY, SHIPMENTS, STORE_SALES, PURCHASE_ORDERS)
}

# Columns of the source catalog: one row per object, table or sheet the ingestion can see.
SOURCE_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("source_uri", S),
        T.StructField("system", S),
        T.StructField("container", S),
        T.StructField("object_name", S),
        T.StructField("size_bytes", L),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("columns", T.ArrayType(S)),
    ]
)
