"""Latest-version-per-key deduplication of raw rows.

The winner for a key is the row with the latest ``_ingested_at``; ties go to the greatest
``_unit``, then to the row greatest in the remaining columns compared left to right, NULL
lowest. That order is total over distinct rows, so the result does not depend on partitioning
or row order.

The operator is one aggregation, ``max(struct(order…, row…))`` per key, rather than a
window over the key: Spark runs it as a partial aggregate before the shuffle, so a hot key
(a NULL id, a key holding a third of the rows) is reduced on every map task and never lands
whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOAD_ORDER = ("_ingested_at", "_unit")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[str] = LOAD_ORDER,
    also: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Keep, whole, the most recently loaded row per key (NULL is one key value).

    ``keys`` may be column names or expressions (for keys cleaned before deduplication);
    expressions are evaluated only for grouping, and the output has the input's columns.
    ``also`` names further aggregates over all versions of a key, added as columns.
    """
    also = also or {}
    cols = df.columns
    # versions of a key share its columns, so these are not carried twice
    rest = [c for c in cols if c not in order and c not in [k for k in keys if isinstance(k, str)]]
    ordered = [F.col(c) for c in order] + [F.col(c) for c in rest]
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    key_names = [f"__k{i}" for i in range(len(key_cols))]
    winners = df.groupBy(*[k.alias(n) for k, n in zip(key_cols, key_names)]).agg(
        F.max(F.struct(*ordered)).alias("__w"), *[a.alias(name) for name, a in also.items()]
    )
    # A key column comes from the grouping, so Spark knows that it is unique and leaves out
    # joins to this table that no result needs.
    grouped = {k: n for k, n in zip(keys, key_names) if isinstance(k, str)}
    return winners.select(*[F.col(grouped.get(c, f"__w.{c}")).alias(c) for c in cols], *also)


def repeated_keys(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """``key_hash`` of each key that several rows hold. A key that one row holds may share such a hash.

    Only hashes are shuffled, so where most keys occur once this finds the few others cheaply."""
    hashes = df.select(key_hash(keys).alias("key_hash"))
    return hashes.groupBy("key_hash").count().where("count > 1").select("key_hash")


def key_hash(keys: Sequence[str | Column]) -> Column:
    return F.xxhash64(*keys)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove rows whose primary key is NULL (empty text is a key like any other)."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond) if cond is not None else df
