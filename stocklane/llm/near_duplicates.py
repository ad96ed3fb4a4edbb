"""Joins documents whose sets of word shingles have a Jaccard similarity of 0.8 or more.

Candidates come from tables of MinHash values. Documents that agree in all values of a row meet. The
length of a row is the longest with which two documents at the threshold itself meet in some table
with the target recall; more similar ones meet more surely. The shingles of documents that meet are
then compared exactly.

Documents with the same words form one class and are compared once. A group that holds
more than a task should is cut into blocks, whose pairs are compared one by one, so no group is
too large and no link is lost; links are counted where they are found and not written out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocklane.llm.columns import settled, with_text_columns
from stocklane.llm.components import components, local_roots
from stocklane.llm.words import mix, shingle_hashes, word_hashes

SHINGLE = 5
THRESHOLD = 0.8
TREES = 20
LONGEST_PREFIX = 8
RECALL = 0.999
#: Words that a block of a trie node holds; a document counts as at least 256.
BLOCK_WORDS = 1 << 18

SIGNED = T.StructType(
    [
        T.StructField("words_id", T.BinaryType()),
        T.StructField("n_words", T.LongType()),
        T.StructField("prefixes", T.ArrayType(T.LongType())),
    ]
)


def prefix_length(trees: int, threshold: float, recall: float, longest: int = LONGEST_PREFIX) -> int:
    """The longest prefix by which documents at the threshold meet with the target recall."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def _word_ids(words: np.ndarray, offsets: np.ndarray) -> list[bytes | None]:
    """128 bits that stand for each text's sequence of words; None for a text without words."""
    place = (np.arange(len(words)) - np.repeat(offsets[:-1], np.diff(offsets))).astype(np.uint64)
    full = np.flatnonzero(np.diff(offsets))
    out: list[bytes | None] = [None] * (len(offsets) - 1)
    if len(full):
        sums = [np.add.reduceat(mix(words ^ mix(place + np.uint64(salt))), offsets[full]) for salt in (1 << 40, 1 << 41)]
        for row, a, b in zip(full.tolist(), *(s.tolist() for s in sums), strict=True):
            out[row] = a.to_bytes(8, "big") + b.to_bytes(8, "big")
    return out


def _shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, repeated ones included, and where each text's begin."""
    counts = np.diff(offsets)
    if len(words) and counts[counts > 0].min() < size:
        return shingle_hashes(words, offsets, size)
    total = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for k in range(size):
        total += words[k : k + len(total)] * (mix(np.array([k + 1], dtype=np.uint64))[0] | np.uint64(1))
    numbers = np.where(counts > 0, counts - size + 1, 0)
    starts = np.cumsum(numbers) - numbers
    at = np.repeat(offsets[:-1] - starts, numbers) + np.arange(int(numbers.sum()))
    return mix(total[at]), np.append(starts, len(at))


def min_prefixes(shingles: np.ndarray, offsets: np.ndarray, trees: int, length: int) -> np.ndarray:
    """For each text and trie, a hash of the first ``length`` values of its signature."""
    full = np.flatnonzero(np.diff(offsets))
    out = np.zeros((len(offsets) - 1, trees), dtype=np.int64)
    if not len(full):
        return out
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    starts = offsets[full]
    factors = (mix(np.arange(1, trees * length + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    room = np.empty_like(low)
    for tree in range(trees):
        key = np.full(len(full), tree, dtype=np.uint64)
        for factor in factors[tree * length : (tree + 1) * length]:
            np.multiply(low, factor, out=room)
            room ^= room >> np.uint32(15)
            key = mix(key ^ np.minimum.reduceat(room, starts).astype(np.uint64))
        out[full, tree] = key.view(np.int64)
    return out


def sign(documents: DataFrame, text: str, keep: list[str], trees: int, length: int, size: int) -> DataFrame:
    def run(texts: pa.Array) -> list[pa.Array]:
        words, offsets = word_hashes(texts)
        # each text on a scale of its own: short texts change how shingles are cut
        counts = np.diff(offsets)
        keys = np.zeros((len(counts), trees), dtype=np.int64)
        for group in (np.flatnonzero(counts >= size), np.flatnonzero((counts > 0) & (counts < size))):
            if len(group):
                at = np.repeat(offsets[group] - np.cumsum(counts[group]) + counts[group], counts[group]) + np.arange(int(counts[group].sum()))
                part = np.append(0, np.cumsum(counts[group]))
                keys[group] = min_prefixes(*_shingles(words[at], part, size), trees, length)
        prefixes = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, trees, dtype=np.int32), keys.reshape(-1))
        return [pa.array(_word_ids(words, offsets), pa.binary()), pa.array(counts), prefixes]

    return with_text_columns(documents, text, SIGNED, run, keep)


def similar_pairs(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which of some sorted sets have a Jaccard similarity of ``threshold`` or more."""
    sizes = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    values, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    number = np.cumsum(shared) - 1
    rows, columns = rows[shared[columns]], number[columns[shared[columns]]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float64)
    width = 4096
    for first in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(columns, [first, first + width])
        has = np.zeros((len(sets), width), dtype=np.float32)
        has[rows[a:b], columns[a:b] - first] = 1
        common += has @ has.T
    return common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-9


COMPARED = T.StructType(
    [T.StructField("words_id", T.BinaryType()), T.StructField("links", T.LongType()), T.StructField("root", T.BinaryType())]
)


def _compare(threshold: float):
    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids = group.column("words_id").to_pylist()
        if len(set(ids)) < len(ids):  # the same document row may be stored twice
            _, one = np.unique(np.array(ids, dtype="S16"), return_index=True)
            group = group.take(pa.array(one))
            ids = group.column("words_id").to_pylist()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in group.column("shingles").to_pylist()]
        tree, first, second = (group.column(c)[0].as_py() for c in ("tree", "low", "high"))
        linked = similar_pairs(sets, threshold)
        np.fill_diagonal(linked, False)
        keys = np.array(group.column("prefixes").to_pylist(), dtype=np.int64)
        for earlier in range(tree):  # a pair counts in the first trie where it meets
            linked &= keys[:, earlier, None] != keys[None, :, earlier]
        if first != second:  # pairs inside a block count where it is paired with itself
            block = group.column("block").to_numpy()
            linked &= block[:, None] != block[None, :]
        links = linked @ group.column("copies").to_numpy()
        found = np.flatnonzero(links)
        roots = local_roots(linked)
        return pa.table({"words_id": [ids[k] for k in found], "links": links[found], "root": [ids[roots[k]] for k in found]}, schema=pa.schema([("words_id", pa.binary()), ("links", pa.int64()), ("root", pa.binary())]))

    return run


def near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    threshold: float = THRESHOLD,
    size: int = SHINGLE,
    trees: int = TREES,
    recall: float = RECALL,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """One row per document: its key, ``n_links``, ``class_id`` and ``kept``.

    ``n_links`` counts the other documents whose shingles of ``size`` words have a Jaccard
    similarity of ``threshold`` or more; ``class_id`` is the least key reachable by links, and
    one document of each class is ``kept``, the one with that key. A text of fewer than ``size``
    words, but not none, is one shingle. Documents without words link with nothing, nor do they
    with each other. Repeated rows are copies of each other, of which all with the least key
    are kept. A document with a null key takes no part: it has no class and no links, and is
    kept. Other columns are ignored.
    """
    documents = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    signed = sign(documents, "text", ["key"], trees, prefix_length(trees, threshold, recall), size)
    signed = settled(signed.withColumn("words_id", F.when(F.col("key").isNotNull(), F.col("words_id"))))
    classes = settled(
        signed.where(F.col("words_id").isNotNull())
        .groupBy("words_id")
        .agg(F.count("*").alias("copies"), F.min("key").alias("least"), F.first("n_words").alias("n_words"), F.first("prefixes").alias("prefixes"))
    )
    postings = classes.select("words_id", F.greatest("n_words", F.lit(256)).alias("weight"), F.posexplode("prefixes").alias("tree", "prefix"))
    # nodes of several tries with the same documents are compared once, in the first trie
    nodes = (
        postings.groupBy("tree", "prefix")
        .agg(F.count("*").alias("n"), F.sum("weight").alias("weight"), F.bit_xor(F.xxhash64("words_id")).alias("x"), F.bit_xor(F.hash("words_id")).alias("y"))
        .where("n > 1")
        .groupBy("n", "x", "y")
        .agg(F.min(F.struct("tree", "prefix", "weight")).alias("node"))
        .select("node.tree", "node.prefix", F.ceil(F.col("node.weight") / block_words).cast("int").alias("blocks"))
    )
    members = settled(postings.select("words_id", "tree", "prefix").join(nodes, ["tree", "prefix"]))
    wanted = members.select("words_id").distinct().join(classes.select("words_id", "least", "copies", "prefixes"), "words_id")
    sets = _sets(documents, wanted, size)
    paired = (
        members.withColumn("block", F.pmod(F.xxhash64("words_id", "tree"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("words_id", "tree", "prefix", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    compared = settled(paired.join(sets, "words_id").groupBy("tree", "prefix", "low", "high").applyInArrow(_compare(threshold), COMPARED))
    links = compared.groupBy("words_id").agg(F.sum("links").alias("links"))
    found = components(compared, "words_id", "root")
    least = found.join(classes.select(F.col("words_id").alias("node"), "least"), "node").groupBy("component").agg(F.min("least").alias("class"))
    labels = found.join(least, "component").select(F.col("node").alias("words_id"), "class")
    info = (
        classes.select("words_id", "least", "copies")
        .join(labels, "words_id", "left")
        .join(links, "words_id", "left")
        .select("words_id", F.coalesce("class", "least").alias("class"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
        .where("links > 0")
    )
    joined = signed.select("key", "words_id").join(info, "words_id", "left")
    label = F.when(F.col("links").isNull(), F.col("key")).otherwise(F.col("class"))
    return joined.select(
        F.col("key").alias(key),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        label.alias("class_id"),
        F.col("key").eqNullSafe(label).alias("kept"),
    )


def _sets(documents: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The sorted shingles of one document of each wanted class."""
    added = T.StructType([T.StructField("found", T.BinaryType()), T.StructField("shingles", T.BinaryType())])

    def run(texts: pa.Array) -> list[pa.Array]:
        words, offsets = word_hashes(texts)
        shingles, starts = shingle_hashes(words, offsets, size)
        packed = [shingles[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)]
        return [pa.array(_word_ids(words, offsets), pa.binary()), pa.array(packed, pa.binary())]

    texts = documents.join(wanted, F.col("key") == F.col("least")).select("text", "words_id", "copies", "prefixes")
    found = with_text_columns(texts, "text", added, run, ["words_id", "copies", "prefixes"])
    return found.where("found = words_id").drop("found")


def drop_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with one document of each class of near duplicates, by ``near_duplicates``."""
    found = near_duplicates(documents, key, text).where("not kept").select(F.col(key).alias("__key")).distinct()
    return documents.join(found, documents[key] == found["__key"], "left_anti")
