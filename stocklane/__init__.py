"""stocklane: supply-chain analytics on Spark.

Lands product, supplier, warehouse, store, inventory, shipment and sales data as partitioned
Parquet; keeps a star schema current by deduplicating, defaulting and upserting by key;
checks it for nulls, duplicates, invalid values and broken references; and reports on
regional sales, stockout risk, supplier and carrier delivery performance and warehouse
efficiency. Everything is a DataFrame transformation that Spark plans and distributes.
"""

__version__ = "0.1.0"
