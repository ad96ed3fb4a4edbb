"""Places documents in shards by a hierarchical weighted hash tree.

A document descends from regions to racks to shards. On each level every child draws a number
from a hash of the document's key and the child's name, on a scale that its weight sets, and
the least draw wins. A child whose weight grows wins more keys and loses none, so rows move only
into or out of subtrees whose weights change.

A layout is planned once; each shard that is added to it later begins a region of its own, so
that rows move only into the new shard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stocklane.llm.spans import let

#: Pieces of a shard that are numbered side by side.
PIECES = 256


@dataclass(frozen=True)
class Node:
    """A region, a rack or a shard. ``shard`` is set on shards only."""

    name: str
    weight: float = 1.0
    children: tuple[Node, ...] = ()
    shard: int | None = None

    @property
    def total(self) -> float:
        return sum(c.total for c in self.children) if self.children else self.weight


def shard_tree(shards: int, racks: int = 2, shards_in_rack: int = 4) -> Node:
    """Shards 0 to ``shards`` - 1 in regions of ``racks`` racks; the last ones may be smaller."""
    leaves = [Node(f"shard {s}", shard=s) for s in range(shards)]
    rows = [Node(f"rack {k}", children=tuple(leaves[a : a + shards_in_rack])) for k, a in enumerate(range(0, shards, shards_in_rack))]
    regions = [Node(f"region {k}", children=tuple(rows[a : a + racks])) for k, a in enumerate(range(0, len(rows), racks))]
    return Node("all", children=tuple(regions))


def grown(tree: Node, shard: int, weight: float = 1.0) -> Node:
    """``tree`` with one more shard in a region of its own."""
    rack = Node(f"rack of shard {shard}", children=(Node(f"shard {shard}", weight, shard=shard),))
    return Node(tree.name, children=(*tree.children, Node(f"region of shard {shard}", children=(rack,))))


def _levels(tree: Node) -> list[list[Node]]:
    levels = [[tree]]
    while levels[-1][0].children:
        levels.append([child for node in levels[-1] for child in node.children])
    return levels


def descend(tree: Node, key: Column) -> Column:
    """The shard that ``key`` falls to. All branches of the tree have the same depth."""
    levels, place = _levels(tree), F.lit(1)
    for above, level in zip(levels, levels[1:]):
        number = {id(node): k for k, node in enumerate(level, start=1)}
        known = [F.array(*[F.struct(F.lit(c.name).alias("name"), F.lit(c.total).alias("weight"), F.lit(number[id(c)]).alias("place")) for c in node.children]) for node in above]
        place = let(place, lambda p: F.array_min(F.transform(F.element_at(F.array(*known), p), lambda c: _draw(key, c)))["place"])
    return F.element_at(F.array(*[F.lit(leaf.shard) for leaf in levels[-1]]), place)


def _draw(key: Column, child: Column) -> Column:
    """An exponential draw whose rate is the child's weight, with the child's place."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 0.5) / float(1 << 53)
    return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["place"].alias("place"))


def place(documents: DataFrame, tree: Node, key: str = "doc_id", *measures: Column) -> DataFrame:
    """The key, the ``measures`` of each document, its ``shard`` and its ``slot`` there.

    Slots count from 0 without gaps, by pieces of a shard that are numbered side by side, so no
    task sorts a whole shard. All rows with one key, null included, fall to the same shard; each
    has a slot of its own.
    """
    hashed = F.pmod(F.xxhash64(F.lit("piece"), key), F.lit(PIECES))
    placed = documents.select(F.col(key), descend(tree, F.col(key)).alias("shard"), hashed.alias("piece"), *measures)
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("shard", "piece").count().select("shard", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("shard", "piece").orderBy(key)
    numbered = placed.withColumn("within", F.row_number().over(within))
    # the tree and PIECES bound the table of sizes
    return numbered.join(F.broadcast(sizes), ["shard", "piece"]).withColumn("slot", F.col("before") + F.col("within") - 1).drop("piece", "before", "within")
