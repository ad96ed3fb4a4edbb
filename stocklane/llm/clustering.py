"""Exact k-means over whole-numbered vectors, with bounds that spare most distances.

A vector that was compared with all centroids keeps the distance to its own centroid and to the
next one, and the round of that comparison. All earlier centroids are retained, so later rounds
loosen both bounds by how far each centroid lies from where it was in that round: the norm of its
total displacement, which is never more than the sum of its steps. Where the bounds still part,
the vector stays in its cluster unseen. All others are compared with every centroid again, in whole
numbers that float64 holds exactly, so the result equals that of plain k-means.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklane.session import drop_scratch, scratch_path

DIMENSIONS = 64
CENTROIDS = 40
ROUNDS = 5
#: A component x becomes the whole number floor(SCALE * x).
SCALE = 256
#: Scaled components stay below this, so that squared distances are exact in float64.
LARGEST = 1 << 22


def _whole(vectors: DataFrame, vector: str, dimensions: int) -> DataFrame:
    """Sound vectors as ``vector_id`` and ``place``, an array of whole numbers."""
    sound = (F.size(vector) == dimensions) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def scaled(x):
        y = x.cast("double") * SCALE
        return F.when(F.abs(y) < LARGEST, F.floor(y)).otherwise(F.raise_error(F.lit(f"components must stay below {LARGEST // SCALE}"))).cast("int")

    return vectors.where(F.coalesce(sound, F.lit(False))).select("vector_id", F.transform(vector, scaled).alias("place"))


def _first_centroids(whole: DataFrame, count: int, seed: str) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in the order of these."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vector_id").cast("string")), 256)
    rows = whole.where("vector_id is not null").select(digest.alias("digest"), "place").orderBy("digest", "place").limit(count).collect()
    return np.array([r["place"] for r in rows], dtype=np.int64)


def _squares(places: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of all vectors to all centroids."""
    return (places**2).sum(axis=1)[:, None] - 2 * (places @ centroids.T) + (centroids**2).sum(axis=1)


def _without_own(drift: np.ndarray) -> np.ndarray:
    """For each round and cluster, the largest drift among the other clusters."""
    if drift.shape[1] < 2:
        return np.zeros_like(drift)
    order = np.argsort(drift, axis=1)
    rounds = np.arange(len(drift))
    largest = np.repeat(drift[rounds, order[:, -1]][:, None], drift.shape[1], axis=1)
    largest[rounds, order[:, -1]] = drift[rounds, order[:, -2]]
    return largest


def assign(places: np.ndarray, cluster: np.ndarray, own: np.ndarray, following: np.ndarray, seen: np.ndarray, history: np.ndarray) -> np.ndarray:
    """Move vectors to the nearest of the last centroids in ``history``, in place.

    ``own`` and ``following`` are the distances to a vector's own and to the next centroid in
    round ``seen`` (-1: never). Returns which vectors had to be compared with all centroids.
    """
    centroids = history[-1].astype(np.float64)
    drift = np.sqrt(((history - history[-1]) ** 2).sum(axis=2))
    rival = _without_own(drift)
    # the margin covers the rounding of square roots
    stays = (seen >= 0) & ((own + drift[seen, cluster]) * (1 + 1e-9) + 1e-6 < following - rival[seen, cluster])
    again = np.flatnonzero(~stays)
    if len(again):
        squares = _squares(places[again], centroids)
        nearest = squares.argmin(axis=1)
        cluster[again], seen[again] = nearest, len(history) - 1
        own[again] = np.sqrt(squares[np.arange(len(again)), nearest])
        squares[np.arange(len(again)), nearest] = np.inf
        following[again] = np.sqrt(squares.min(axis=1))
    return again


def _assigned(table: DataFrame, history: np.ndarray, last: bool) -> DataFrame:
    """``table`` after one more assignment; distances are measured in the last one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            places = batch.column("place").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.float64)
            cluster, own, following, seen = (batch.column(c).to_numpy(zero_copy_only=False).copy() for c in ("cluster", "own", "next", "seen"))
            assign(places, cluster, own, following, seen, history)
            distance = ((places - history[-1][cluster]) ** 2).sum(axis=1).astype(np.int64) if last else np.zeros(len(cluster), dtype=np.int64)
            columns = [batch.column("vector_id"), batch.column("place"), *map(pa.array, (cluster, own, following, seen, distance))]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return table.mapInArrow(run, table.schema)


def _means(table: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids moved to their vectors' means, rounded down; those without vectors stay."""
    sums = [F.sum(F.get("place", F.lit(i))).alias(f"s{i}") for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for row in table.groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():
        moved[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(centroids.shape[1])]
    return moved


def cluster_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    dimensions: int = DIMENSIONS,
    count: int = CENTROIDS,
    rounds: int = ROUNDS,
    seed: str = "2",
) -> DataFrame:
    """The cluster of each vector after ``rounds`` rounds of k-means from ``count`` centroids.

    Returns ``key``, ``cluster``, the squared ``distance`` to its centroid, its sums over the
    cluster (``cluster_inertia``) and over all (``inertia``), and ``centroid_sha256``, the digest of
    the final centroid's components. Equally near centroids: the smaller number wins.

    Vectors that are null, of another length, or hold null or non-finite components are left out;
    components of 16,384 or more raise an error. Repeated rows count each. A vector without a key
    is placed but never a first centroid. With fewer vectors than centroids each vector starts one;
    an empty table gives no rows. Only centroids reach the driver. Each round rewrites one table of
    whole numbers in the checkpoint folder and removes the one before.
    """
    spark = vectors.sparkSession
    id_type = vectors.schema[key].dataType
    source = vectors.select(vectors[key].alias("vector_id"), vectors[vector].alias("__vector"))
    whole = _whole(source, "__vector", dimensions)
    centroids = _first_centroids(whole, count, seed)
    if not len(centroids):
        none = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        return spark.createDataFrame([], none).select(F.lit(None).cast(id_type).alias(key), "*")
    table = whole.selectExpr("*", "0 as cluster", "0D as own", "0D as next", "-1 as seen", "0L as distance")
    history, before = centroids[None], None
    for step in range(rounds + 1):
        path = scratch_path(spark, "clusters")
        _assigned(table, history, last=step == rounds).write.parquet(path)
        if before is not None:
            drop_scratch(spark, before)
        table, before = spark.read.parquet(path), path
        if step < rounds:
            history = np.concatenate([history, _means(table, history[-1])[None]])
    sums = {r["cluster"]: r["inertia"] for r in table.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    total = sum(sums.values())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in history[-1].tolist()]
    clusters = spark.createDataFrame(
        [(c, n, total, digests[c]) for c, n in sums.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    )
    found = table.select(F.col("vector_id").alias(key), "cluster", "distance")
    return found.join(F.broadcast(clusters), "cluster").select(key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
