"""The landing ledger: one record for each source unit that landed whole, or was withdrawn.

Records are appended to ``{landing}/_ledger/{entity}`` once a unit's rows are written; the latest
record of a unit counts. Rows without a record belong to a run that stopped and are never read, so a
unit lands whole or not at all, and a unit that landed again or was withdrawn leaves no row behind. A
record also holds the source's size and time of change, by which a corrected file is found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocklane.session import file_system

#: ``number`` grows with each write; ``load`` names the folder that holds the unit's rows, if it has any.
RECORD = (
    "number bigint, unit string, load string, ingested_at date, loaded_at timestamp_ntz, rows bigint, "
    "size_bytes bigint, modified_at timestamp_ntz, withdrawn boolean"
)


class Ledger:
    """The records of one entity."""

    def __init__(self, spark: SparkSession, landing_root: str, entity: str):
        self.spark = spark
        self.path = f"{landing_root.rstrip('/')}/_ledger/{entity}"

    def exists(self) -> bool:
        fs, path = file_system(self.spark, self.path)
        return fs.exists(path)

    def records(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], RECORD)
        return self.spark.read.schema(RECORD).parquet(self.path)

    def latest(self, until: int | None = None) -> DataFrame:
        """The record that counts for each unit, now or as of record ``until``."""
        records = self.records()
        if until is not None:
            records = records.where(F.col("number") <= until)
        order = Window.partitionBy("unit").orderBy(F.desc("number"))
        return records.withColumn("place", F.row_number().over(order)).where("place = 1").drop("place")

    def units(self) -> DataFrame:
        """Units that are landed now, those without rows included."""
        return self.latest().where("not withdrawn")

    def number(self) -> int:
        """The number of the latest record, 0 before the first."""
        return self.records().agg(F.max("number")).first()[0] or 0

    def append(self, records: DataFrame) -> int:
        """Record units (all columns but ``number``) in one step; returns their number."""
        number = self.number() + 1
        rows = records.withColumn("number", F.lit(number).cast("bigint"))
        fields = self.spark.createDataFrame([], RECORD).schema
        # one file, which appears whole or not at all
        rows.select(*[F.col(f.name).cast(f.dataType) for f in fields]).coalesce(1).write.mode("append").parquet(self.path)
        return number

    def withdraw(self, unit: str) -> None:
        """Record that a landed unit no longer counts; an unknown or withdrawn one stays as it is."""
        landed = self.units().where(F.col("unit") == unit)
        if not landed.isEmpty():
            self.append(landed.withColumns({"withdrawn": F.lit(True), "load": F.lit(None), "rows": F.lit(0)}))
