"""Ranks all documents for each item of a query set by the words that they share.

Scores are whole numbers: the weight of each word in an item times its impact in a document. Both
sides become dense tiles, a block of documents by a tile of the items' vocabulary, and that tile by
a block of items, which BLAS multiplies in float64. A tile of vocabulary ends before a sum could
reach 2**53, so every product is exact, and whole numbers add up the tiles. Each task keeps
the best documents of each item, ties by the smaller key, and Spark merges these lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocklane.llm.columns import with_text_columns
from stocklane.llm.words import text_slices, word_hashes

TOP = 10
#: Words of the query set that tasks hold at a time; an item is never divided.
BLOCK_WORDS = 1 << 20
#: Sides of the dense tiles.
DOCUMENTS, VOCABULARY, ITEMS = 1024, 2048, 512
#: No impact is larger: a word's share of a document, in millionths.
LARGEST_IMPACT = 1_000_000
NO_KEY = np.iinfo(np.int64).max


@dataclass
class QueryBlock:
    """Items as (item, word, times) triples, sorted by item; words number the vocabulary."""

    ids: list
    vocabulary: np.ndarray
    items: np.ndarray
    words: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, ids: list, texts: list[np.ndarray]) -> QueryBlock:
        vocabulary, words = np.unique(np.concatenate(texts), return_inverse=True)
        items = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        pairs, times = np.unique(items * len(vocabulary) + words, return_counts=True)
        return cls(ids, vocabulary, pairs // len(vocabulary), pairs % len(vocabulary), times)


@dataclass
class WordCounts:
    """Words of the vocabulary in documents: document, word, times; and each document's words."""

    rows: np.ndarray
    words: np.ndarray
    times: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: np.ndarray) -> WordCounts:
        found, offsets = word_hashes(texts)
        at = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
        known = np.flatnonzero(vocabulary[at] == found)
        rows = np.searchsorted(offsets, known, side="right") - 1
        pairs, times = np.unique(rows * len(vocabulary) + at[known], return_counts=True)
        return cls(pairs // len(vocabulary), pairs % len(vocabulary), times, np.diff(offsets))


def _query_blocks(items: DataFrame, item: str, text: str, block_words: int) -> Iterator[QueryBlock]:
    """The query set in blocks of about ``block_words`` words, each item whole."""
    added = T.StructType([T.StructField("words", T.BinaryType()), T.StructField("n_words", T.LongType())])

    def words(texts: pa.Array) -> list[pa.Array]:
        found, offsets = word_hashes(texts)
        return [pa.array([found[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary()), pa.array(np.diff(offsets))]

    source = items.select(items[item].alias("item"), items[text].alias("text")).distinct()
    hashed = with_text_columns(source, "text", added, words, keep=["item"]).where("n_words > 0")
    blocks = math.ceil((hashed.agg(F.sum("n_words")).first()[0] or 0) / block_words)
    for block in range(blocks):
        rows = hashed.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block).select("item", "words").collect()
        if rows:
            yield QueryBlock.of([r["item"] for r in rows], [np.frombuffer(r["words"], dtype=np.uint64) for r in rows])


def _document_counts(documents: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with words, all their words, and the documents that hold each word."""
    size = len(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size + 2, dtype=np.int64)
        for batch in batches:
            texts = batch.column("text")
            for first, last in text_slices(texts):
                found = WordCounts.of(texts.slice(first, last - first), vocabulary)
                totals[:size] += np.bincount(found.words, minlength=size)
                totals[size:] += [np.count_nonzero(found.sizes), found.sizes.sum()]
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals[place])], names=["place", "total"])

    parts = documents.select("text").mapInArrow(run, "place long, total long")
    totals = np.zeros(size + 2, dtype=np.int64)
    for row in parts.groupBy("place").agg(F.sum("total").alias("total")).collect():
        totals[row["place"]] = row["total"]
    return int(totals[size]), int(totals[size + 1]), totals[:size]


def _weights(documents: int, holding: np.ndarray) -> np.ndarray:
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], dtype=np.int64)


def _tiles(query: QueryBlock, weights: np.ndarray) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """``first item, first word, last word`` and the dense weights of that vocabulary in the items.

    The weights of any item in a tile, times the largest impact, sum up to less than 2**53.
    """
    worth = weights[query.words] * query.times
    for first in range(0, len(query.ids), ITEMS):
        here = np.flatnonzero((query.items >= first) & (query.items < first + ITEMS))
        here = here[np.argsort(query.words[here], kind="stable")]
        low = 0
        while low < len(here):
            words = query.words[here[low:]]
            high = low + int(np.searchsorted(words, words[0] + VOCABULARY))
            while high - low > 1 and int(worth[here[low:high]].sum()) * LARGEST_IMPACT >= 1 << 53:
                middle = int(np.searchsorted(words, words[(high - low) // 2]))
                if not middle:
                    break
                high = low + middle
            part = here[low:high]
            start, end = int(query.words[part[0]]), int(query.words[part[-1]]) + 1
            tile = np.zeros((end - start, min(ITEMS, len(query.ids) - first)))
            tile[query.words[part] - start, query.items[part] - first] = worth[part]
            yield first, start, end, tile
            low = high


class BestDocuments:
    """The best documents of each item so far: highest score first, then the smallest key."""

    def __init__(self, items: int, top: int):
        self.top, self.least = top, np.ones(items, dtype=np.int64)
        self.items, self.scores, self.keys = (np.zeros(0, dtype=np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, keys: np.ndarray) -> None:
        """``scores`` of documents (rows) for items (columns). An equal score may still win."""
        row, item = np.nonzero(scores >= self.least)
        items, found, keys = np.append(self.items, item), np.append(self.scores, scores[row, item]), np.append(self.keys, keys[row])
        order = np.lexsort((keys, -found, items))
        items = items[order]
        kept = np.arange(len(items)) - np.searchsorted(items, items) < self.top
        order, self.items = order[kept], items[kept]
        self.scores, self.keys = found[order], keys[order]
        full = np.flatnonzero(np.bincount(self.items, minlength=len(self.least)) == self.top)
        self.least[full] = self.scores[np.searchsorted(self.items, full, side="right") - 1]


def _scores(found: WordCounts, rows: np.ndarray, impacts: np.ndarray, first: int, tiles: Iterator[tuple[int, int, int, np.ndarray]], items: int) -> np.ndarray:
    """Exact scores of up to DOCUMENTS documents from row ``first`` on for all items."""
    low, high = np.searchsorted(found.rows, [rows[first], rows[min(first + DOCUMENTS, len(rows)) - 1] + 1])
    place, words, impacts = np.searchsorted(rows, found.rows[low:high]) - first, found.words[low:high], impacts[low:high]
    scores = np.zeros((min(DOCUMENTS, len(rows) - first), items), dtype=np.int64)
    for first_item, start, end, tile in tiles:
        here = (words >= start) & (words < end)
        dense = np.zeros((len(scores), end - start))
        dense[place[here], words[here] - start] = impacts[here]
        scores[:, first_item : first_item + tile.shape[1]] += (dense @ tile).astype(np.int64)
    return scores


def _ranked(documents: DataFrame, query: QueryBlock, top: int) -> DataFrame:
    """``place`` (of the item in the block), ``key`` and ``score`` of each task's best documents."""
    n, length, holding = _document_counts(documents, query.vocabulary)
    weights = _weights(n, holding)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(len(query.ids), top)
        for batch in batches:
            texts, keys = batch.column("text"), pc.fill_null(batch.column("key"), NO_KEY).to_numpy(zero_copy_only=False)
            for first, last in text_slices(texts):
                found = WordCounts.of(texts.slice(first, last - first), query.vocabulary)
                rows = np.unique(found.rows)
                spread = 25 + 75 * found.sizes * n // max(length, 1)
                impacts = 1_000_000_000 * found.times // (1000 * found.times + 8 * spread[found.rows])
                for start in range(0, len(rows), DOCUMENTS):
                    scores = _scores(found, rows, impacts, start, _tiles(query, weights), len(query.ids))
                    best.add(scores, keys[first + rows[start : start + DOCUMENTS]])
        columns = [pa.array(best.items), pa.array(best.keys, mask=best.keys == NO_KEY), pa.array(best.scores)]
        yield pa.RecordBatch.from_arrays(columns, names=["place", "key", "score"])

    return documents.mapInArrow(run, "place long, key long, score long")


def rank_documents(
    documents: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    top: int = TOP,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """The ``top`` documents of each item with a score above 0: item, ``rank``, key, ``score``.

    Words are runs of digits, letters and characters outside ASCII, A-Z folded to lower case. A rare
    word weighs more; repeats in a document add less and less, and less in a long document; repeats
    in an item count each. Equal scores are ranked by the smaller key.

    The key must be a whole number; a null key comes last among equals. Null and empty texts have no
    words and no rank. Repeated documents are ranked each; repeated items count once, and different
    texts under one item id are ranked apart. Documents are read twice for each block of items (a
    million words), and only the best of each task are shuffled. Exact while 75 times a document's
    words times the number of documents stays below 2**63, and no item repeats a word 100,000 times.
    """
    spark = documents.sparkSession
    source = documents.select(documents[key].cast("long").alias("key"), documents[text].alias("text"))
    names = T.StructType([T.StructField("place", T.LongType()), T.StructField("item", items.schema[item].dataType)])
    longs = [T.StructField(c, T.LongType()) for c in ("block", "place", "key", "score")]
    found = spark.createDataFrame([], T.StructType([names["item"], *longs]))
    for number, query in enumerate(_query_blocks(items, item, item_text, block_words)):
        ids = spark.createDataFrame(list(enumerate(query.ids)), names)
        best = _ranked(source, query, top).join(F.broadcast(ids), "place")
        found = found.unionByName(best.withColumn("block", F.lit(number).cast("long")))
    order = Window.partitionBy("block", "place").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(F.col("item").alias(item), "rank", F.col("key").alias(key), "score")
