"""Links vectors whose cosine is 0.95 or more, by random planes and then by neighbours.

Vectors meet, and all that meet at one place are compared. First they meet on the same side of
some random planes, where most links are found; the number of such tables grows with the rows, so that
a pair at the threshold meets as surely in a large table as in a small one. Each vector keeps a list of its nearest
neighbours, and vectors that name the same neighbour meet at it, so neighbours of neighbours become
neighbours.

The lists are short, but links are not lost with what they leave out: every meeting also says which
of its vectors links join, however many there are. The vectors of a component are then compared in
blocks, in double precision, and their links counted there. An audit compares a sample of vectors
with all rows by brute force; rounds with new planes follow until the target recall is reached.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocklane.llm.columns import settled
from stocklane.llm.components import components, local_roots

THRESHOLD = 0.95
NEIGHBOURS = 10
#: Vectors that meet at one place; more are divided into blocks.
MEETING = 512
RECALL = 0.995
MOST_ROUNDS = 8
#: Vectors that the audit takes. While fewer than LINKED of them have links it takes more, up to MOST_AUDITED.
AUDITED = 2048
MOST_AUDITED = 16384
LINKED = 200
#: Rows that one task call compares, as many small meetings.
ROWS_A_CALL = 16384

LISTS = "id long, near array<struct<cosine:float,id:long>>, joined array<long>"


def _unit(vectors: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    """Rows scaled to length 1; all have the same number of components."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    found = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    found /= np.abs(found).max(axis=1, keepdims=True)  # so that no square overflows or vanishes
    return (found / np.linalg.norm(found, axis=1, keepdims=True)).astype(kind)


def _joined(unit: np.ndarray, near: np.ndarray, threshold: float) -> np.ndarray:
    """The first row that links reach from each."""
    linked = near >= threshold
    # single precision may err by a little: those at the threshold are compared anew
    a, b = np.nonzero(np.abs(near - threshold) < 1e-5)
    linked[a, b] = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
    roots, some = np.arange(len(near)), np.flatnonzero(linked.any(axis=1))
    if len(some):
        roots[some] = some[local_roots(linked[np.ix_(some, some)])]
    return roots


def _meet(neighbours: int, threshold: float):
    """For each meeting in a table, every vector's nearest others there, and the least that links join it to."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("dims", "place", "block", "id")])
        ids = table.column("id").to_numpy()
        keys = np.stack([table.column(c).to_numpy() for c in ("dims", "place", "block")])
        cuts = np.append(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, len(ids))
        owners, others, cosines, sizes, least, first = [], [], [], [], [], 0
        for last in cuts.tolist():
            if last - first > 1:
                unit = _unit(table.column("vector").slice(first, last - first), np.float64)
                single = unit.astype(np.float32)
                near = single @ single.T
                np.fill_diagonal(near, -2)
                width = min(neighbours, last - first - 1)
                best = np.argpartition(-near, width - 1, axis=1)[:, :width]
                owners.append(ids[first:last])
                others.append(ids[first + best].reshape(-1))
                cosines.append(np.take_along_axis(near, best, axis=1).reshape(-1))
                sizes.append(np.full(last - first, width))
                least.append(ids[first + _joined(unit, near, threshold)])
            first = last
        joined = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, dtype=kind)
        entries = pa.StructArray.from_arrays([pa.array(joined(cosines, np.float32)), pa.array(joined(others, np.int64))], ["cosine", "id"])
        offsets = np.append(0, np.cumsum(joined(sizes, np.int32))).astype(np.int32)
        owned, roots = joined(owners, np.int64), joined(least, np.int64)
        linked = owned != roots
        reached = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(linked)).astype(np.int32)), pa.array(roots[linked]))
        return pa.table({"id": owned, "near": pa.ListArray.from_arrays(pa.array(offsets), entries), "joined": reached})

    return run


def _compare(rows: DataFrame, n: int, neighbours: int, threshold: float) -> DataFrame:
    """Neighbour lists from all meetings. rows: id, vector, dims, place."""
    crowded = rows.groupBy("dims", "place").agg(F.ceil(F.count("*") / MEETING).alias("blocks")).where("blocks > 1")
    rows = rows.join(crowded, ["dims", "place"], "left").withColumn("block", F.pmod(F.xxhash64("id", "place"), F.coalesce("blocks", F.lit(1))))
    calls = max(1, math.ceil(n / ROWS_A_CALL))
    called = rows.select("id", "vector", "dims", "place", "block", F.pmod(F.xxhash64("dims", "place", "block"), F.lit(calls)).alias("call"))
    return called.groupBy("call").applyInArrow(_meet(neighbours, threshold), LISTS)


def _nearest(lists: DataFrame, neighbours: int) -> DataFrame:
    """One list for each vector: the nearest of all its lists, each neighbour once; and all that it is joined to."""
    merged = F.slice(F.sort_array(F.array_distinct(F.flatten(F.collect_list("near"))), asc=False), 1, neighbours)
    return lists.groupBy("id").agg(merged.alias("near"), F.array_distinct(F.flatten(F.collect_list("joined"))).alias("joined"))


def _recall(nodes: DataFrame, found: DataFrame, n: int, threshold: float) -> float:
    """The share of true links that lie within components, for a sample of vectors compared with all rows.

    Of the share of all links and the mean share of each vector's, the lower one counts, so that
    neither large groups nor lone pairs hide the other's losses.
    """
    grouped = nodes.join(found.withColumnRenamed("node", "id"), "id", "left").select("id", "vector", "dims", F.coalesce("component", "id").alias("component"))
    sample = AUDITED
    while True:
        part = max(1, n // sample)
        seen, links, reached, mean = _audit(grouped, grouped.where(F.pmod(F.xxhash64("id", F.lit("audit")), F.lit(part)) == 0), threshold)
        if seen >= LINKED or part == 1 or sample >= MOST_AUDITED:
            return min(reached / links, mean) if seen else 1.0
        sample *= 8


def _audit(grouped: DataFrame, chosen: DataFrame, threshold: float) -> tuple:
    """How many of the chosen vectors have links, their links, those within components, and the mean share of these."""
    taken = chosen.toArrow()
    sizes, by_size = taken.column("dims").to_numpy(), {}
    for size in np.unique(sizes).tolist():
        rows = taken.take(pa.array(np.flatnonzero(sizes == size)))
        by_size[size] = rows.column("id").to_numpy(), rows.column("component").to_numpy(), _unit(rows.column("vector"), np.float32)
    shared = grouped.sparkSession.sparkContext.broadcast(by_size)

    def run(batches):
        totals = {size: np.zeros((2, len(ids)), dtype=np.int64) for size, (ids, _, _) in shared.value.items()}
        for batch in batches:
            sizes = batch.column("dims").to_numpy()
            for size, (queries, components, sought) in shared.value.items():
                at, width = np.flatnonzero(sizes == size), max(64, (1 << 22) // len(queries))
                for k in range(0, len(at), width):
                    part = batch.take(pa.array(at[k : k + width]))
                    # single precision cannot tell what lies at the threshold, so that does not count
                    linked = sought @ _unit(part.column("vector"), np.float32).T >= threshold + 1e-5
                    a, b = np.nonzero(linked)
                    other = queries[a] != part.column("id").to_numpy()[b]
                    within = other & (components[a] == part.column("component").to_numpy()[b])
                    totals[size] += np.stack([np.bincount(a[some], minlength=len(queries)) for some in (other, within)])
        for size, (queries, _, _) in shared.value.items():
            some = totals[size][0] > 0
            yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (queries, *totals[size])], ["id", "links", "reached"])

    counted = grouped.mapInArrow(run, "id long, links long, reached long").groupBy("id").agg(F.sum("links").alias("links"), F.sum("reached").alias("reached"))
    return tuple(counted.agg(F.count("*"), F.sum("links"), F.sum("reached"), F.avg(F.col("reached") / F.col("links"))).first())


def _sides(bits: int, tables: int, planes):
    """Each vector once for every table, placed by the sides of the table's planes on which it lies."""

    def run(batches):
        for batch in batches:
            for size in np.unique(batch.column("dims").to_numpy()).tolist():
                part = batch.take(pa.array(np.flatnonzero(batch.column("dims").to_numpy() == size)))
                above = _unit(part.column("vector"), np.float32) @ planes.value[:size] > 0
                for table in range(tables):
                    code = above[:, table * bits : (table + 1) * bits] @ (1 << np.arange(bits, dtype=np.int64))
                    places = pa.array(code * tables + table)
                    yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("id", "vector", "dims")), places], ["id", "vector", "dims", "place"])

    return run


def plane_tables(n: int, threshold: float, recall: float) -> tuple[int, int]:
    """Planes of a table, and how many tables ``n`` vectors need.

    A plane divides two vectors with a chance of their angle by pi. A pair at the threshold misses
    all tables with half the chance that the recall leaves.
    """
    bits = max(1, min(40, round(math.log2(max(2, n / 64)))))
    together = min(0.999, (1 - math.acos(threshold) / math.pi) ** bits)
    return bits, max(1, math.ceil(math.log((1 - recall) / 2) / math.log1p(-together)))


def linked_groups(nodes: DataFrame, threshold: float = THRESHOLD, neighbours: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """``node`` and ``component``, the least id that links reach, of each vector with links.

    nodes: id, vector, dims. Raises when the target recall is not reached.
    """
    n, dims = nodes.agg(F.count("*"), F.max("dims")).first()
    if not n:
        return nodes.select(F.col("id").alias("node"), F.col("id").alias("component"))
    bits, tables = plane_tables(n, threshold, recall)
    first, near, reached = nodes.select("id", "vector", "dims"), None, 0.0
    for turn in range(MOST_ROUNDS):
        planes = nodes.sparkSession.sparkContext.broadcast(np.random.default_rng([17, turn]).standard_normal((dims, tables * bits), dtype=np.float32))
        placed = first.mapInArrow(_sides(bits, tables, planes), T.StructType([*first.schema, T.StructField("place", T.LongType())]))
        lists = _compare(placed, n * tables, neighbours, threshold)
        near = settled(_nearest(lists.unionByName(near) if near else lists, neighbours))
        hubs = first.join(near, "id", "left").select("id", "vector", "dims", F.explode(F.concat(F.array("id"), F.coalesce(F.col("near.id"), F.array().cast("array<long>")))).alias("place"))
        near = settled(_nearest(_compare(hubs, n * (neighbours + 1), neighbours, threshold).unionByName(near), neighbours))
        found = settled(components(near.select("id", F.explode("joined").alias("other")), "id", "other"))
        reached = _recall(first, found, n, threshold)
        if reached >= recall:
            return found
    raise RuntimeError(f"vector links reach a recall of {reached:.4f} after {MOST_ROUNDS} rounds, not {recall}")


COUNTED = "id long, links long"


def _count_links(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        unit = _unit(table.column("vector"), np.float64)
        linked = unit @ unit.T >= threshold
        np.fill_diagonal(linked, False)
        if table.column("low")[0] != table.column("high")[0]:
            block = table.column("block").to_numpy()
            linked &= block[:, None] != block[None, :]
        return pa.table({"id": ids, "links": linked @ copies})

    return run


def embedding_links(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = THRESHOLD, neighbours: int = NEIGHBOURS, recall: float = RECALL
) -> DataFrame:
    """One row per vector: its key, ``n_links``, ``component_id`` and ``kept``.

    Two vectors link when their cosine is ``threshold`` or more. ``component_id`` is the least
    key that links reach from the vector, itself included, and the vector with that key is kept.
    Null, empty and zero vectors, vectors that hold null or a value that is not finite, and those
    with a null key link with nothing. Vectors of different lengths never link. Equal vectors,
    repeated rows too, link with each other. Other columns are ignored.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = F.col("id").isNotNull() & F.coalesce(~odd, F.lit(False)) & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("vector", F.when(sound, F.col("vector")))
    nodes = settled(rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).withColumn("dims", F.size("vector")))
    found = linked_groups(nodes.select("id", "vector", "dims"), threshold, neighbours, recall)
    blocks = found.groupBy("component").agg(F.ceil(F.count("*") / (2 * MEETING)).cast("int").alias("blocks"))
    members = found.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    paired = members.withColumn("mate", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.col("node").alias("id"), "component", "block", F.least("block", "mate").alias("low"), F.greatest("block", "mate").alias("high")
    )
    counted = paired.join(nodes.select("id", "vector", "copies"), "id").groupBy("component", "low", "high").applyInArrow(_count_links(threshold), COUNTED)
    totals = counted.groupBy("id").agg(F.sum("links").alias("links"))
    info = (
        nodes.join(totals, "id", "left")
        .join(found.select(F.col("node").alias("id"), "component"), "id", "left")
        .select("vector", F.coalesce("component", "id").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
        .where("links > 0")
    )
    component = F.coalesce("component", "id")
    return rows.join(info, "vector", "left").select(
        F.col("id").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )
