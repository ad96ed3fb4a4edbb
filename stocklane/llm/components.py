"""Connected components of a graph whose links are a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklane.llm.columns import settled


def local_roots(linked: np.ndarray) -> np.ndarray:
    """The lowest index reachable from each, for a symmetric matrix of links."""
    roots = np.arange(len(linked))
    while True:
        lower = np.minimum(roots, np.where(linked, roots[None, :], len(roots)).min(axis=1, initial=len(roots)))
        lower = lower[lower]
        if (lower == roots).all():
            return roots
        roots = lower


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (the least node reachable) for every node that has a link.

    Large and small stars alternate: each node passes its least neighbour to its greater
    neighbours, then to its lesser ones, until every component is a star around its least node.
    A node's neighbours are only ever aggregated to their minimum, never collected. Each step is
    written to the checkpoint folder.
    """
    a, b = F.col(left), F.col(right)
    pairs = links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    pairs, before = settled(pairs), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = state
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = settled(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
