"""Decisions of incremental loads: which rows are new, and whether their columns still fit.

* ``high_water_filter``: rows loaded strictly after a table's mark; no mark selects all.
* ``schema_changes`` / ``guard_schema``: refuse a batch whose columns were added, dropped or
  retyped (nullability and column order do not count).

Tables are stored and merged by ``stocklane.operators.tables``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaChanged(ValueError):
    """A batch's columns differ from the stored table's."""


def high_water_mark(target: DataFrame | None, column: str = "ingested_at") -> dt.datetime | None:
    """The latest ``column`` value of the stored table, or None when it is empty."""
    if target is None:
        return None
    return target.agg(F.max(column)).first()[0]


def high_water_filter(
    rows: DataFrame,
    mark: dt.datetime | None,
    column: str = "_ingested_at",
    partition_date: str | None = None,
) -> DataFrame:
    """Rows whose ``column`` is strictly after ``mark`` (all rows when ``mark`` is None).

    With ``partition_date`` (the landing zone's load-date partition), an extra filter on it
    lets Spark skip whole partition folders older than the mark."""
    if mark is None:
        return rows
    lit = F.lit(mark.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    out = rows.where(F.col(column) > lit)
    if partition_date is not None:
        out = out.where(F.col(partition_date) >= F.lit(mark.date()))
    return out


def _type_key(t: T.DataType) -> str:
    return t.simpleString()


def schema_changes(target: T.StructType, batch: T.StructType) -> tuple[list[str], list[str], list[str]]:
    """(added, dropped, retyped) column names of ``batch`` relative to ``target``, sorted."""
    tt = {f.name: _type_key(f.dataType) for f in target.fields}
    bt = {f.name: _type_key(f.dataType) for f in batch.fields}
    added = sorted(set(bt) - set(tt))
    dropped = sorted(set(tt) - set(bt))
    retyped = sorted(n for n in set(tt) & set(bt) if tt[n] != bt[n])
    return added, dropped, retyped


def guard_schema(target: T.StructType, batch: T.StructType, table: str = "table") -> None:
    added, dropped, retyped = schema_changes(target, batch)
    if added or dropped or retyped:
        raise SchemaChanged(f"{table}: added {added}, dropped {dropped}, retyped {retyped}")


def matches_key(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Whether rows of two tables have the same key; NULL equals NULL."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond
