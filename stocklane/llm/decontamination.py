"""Removal of documents that contain passages of a benchmark.

Tasks build a suffix array over the words of each shard of documents (some megabytes of text)
and binary-search every test suffix in it. A search narrows a range of the array word by word:
the range at the length of a window holds all places where that window occurs, and each place
that leaves the range later has its longest verbatim match there.

A search can only reach suffixes made of words that occur in the test set, so the array leaves
out the others, and runs of test words shorter than the shortest window.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocklane.llm.columns import drop_clashes, with_text_columns
from stocklane.llm.words import word_hashes
from stocklane.session import file_system, scratch_path
from stocklane.sources.files import arrow_uri

#: Consecutive words that count as a passage; an item of fewer words counts whole.
WINDOW = 13
#: A document is contaminated when at least one word in so many lies in a passage.
ONE_WORD_IN = 20
#: Words of the test set that a task holds at a time; an item is never divided.
BLOCK_WORDS = 1 << 20

OVERLAP = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("longest_match", T.LongType()),
        T.StructField("longest_item", T.StringType()),
        T.StructField("longest_at", T.LongType()),
    ]
)


@dataclass
class TestBlock:
    """Items of the test set, with one query for each place where a window begins."""

    names: list[str]
    words: np.ndarray  # numbers of the words in `vocabulary`, from 1, items one after another
    vocabulary: np.ndarray
    items: np.ndarray  # of each query: its item, its first word, the words up to the item's end
    starts: np.ndarray
    rests: np.ndarray
    windows: np.ndarray

    @classmethod
    def of(cls, names: list[str], texts: list[np.ndarray], window: int) -> TestBlock:
        vocabulary, words = np.unique(np.concatenate(texts), return_inverse=True)
        sizes = np.array([len(t) for t in texts])
        ends = np.cumsum(sizes)
        width = np.minimum(sizes, window)
        counts = sizes - width + 1
        items = np.repeat(np.arange(len(texts)), counts)
        starts = (ends - sizes)[items] + _places(counts)
        return cls(names, words + 1, vocabulary, items, starts, ends[items] - starts, width[items])

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Numbers of document words in the vocabulary; 0 for words that the test set lacks."""
        mask = np.uint64((1 << 20) - 1)
        known = np.zeros(1 << 20, dtype=bool)
        known[self.vocabulary & mask] = True
        maybe = np.flatnonzero(known[words & mask])
        at = np.minimum(np.searchsorted(self.vocabulary, words[maybe]), len(self.vocabulary) - 1)
        out = np.zeros(len(words), dtype=np.int64)
        out[maybe] = np.where(self.vocabulary[at] == words[maybe], at + 1, 0)
        return out


def _places(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each count, one after another."""
    return np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes of ``words``, sorted by their first ``depth`` words at least."""
    rank, size = words.astype(np.int64), 1
    while True:
        order = np.argsort(rank, kind="stable")
        ranked = rank[order]
        new = np.ones(len(rank), dtype=np.int64)
        new[1:] = ranked[1:] != ranked[:-1]
        dense = np.empty_like(rank)
        dense[order] = np.cumsum(new)
        if size >= depth or dense[order[-1]] == len(rank):
            return order
        after = np.zeros_like(dense)
        after[: len(rank) - size] = dense[size:]
        rank, size = dense * (len(rank) + 1) + after, 2 * size


def _bound(words: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int, sought: np.ndarray, after: bool) -> np.ndarray:
    """By binary search, where suffixes whose word at ``depth`` is ``sought`` begin, or end."""
    low, high = low.copy(), high.copy()
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) >> 1
        found = words[order[middle] + depth]
        left = found <= sought[active] if after else found < sought[active]
        low[active[left]] = middle[left] + 1
        high[active[~left]] = middle[~left]
    return low


class StoredBlocks:
    """Blocks in the checkpoint folder. Each iteration loads one at a time, and a single one stays."""

    def __init__(self, spark: SparkSession, blocks: Iterator[TestBlock]):
        folder = scratch_path(spark, "benchmark")
        self.paths = []
        for k, block in enumerate(blocks):
            fs, path = file_system(spark, f"{folder}/{k}")
            stream = fs.create(path)
            stream.write(bytearray(pickle.dumps(block)))
            stream.close()
            self.paths.append(arrow_uri(str(fs.makeQualified(path).toString())))
        self.only: TestBlock | None = None

    def __iter__(self) -> Iterator[TestBlock]:
        for path in self.paths:
            block = self.only or self._load(path)
            if len(self.paths) == 1:
                self.only = block
            yield block

    @staticmethod
    def _load(path: str) -> TestBlock:
        filesystem, name = FileSystem.from_uri(path)
        with filesystem.open_input_stream(name) as stream:
            return pickle.loads(stream.read())


@dataclass
class Matches:
    """Places in a shard. hits: window, range; longest: place, words, query."""

    hits: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    longest: list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def search(words: np.ndarray, order: np.ndarray, test: TestBlock) -> Matches:
    """Binary-search every test suffix in a shard's suffix array."""
    found = Matches([], [])
    padded = np.append(words, np.zeros(int(test.rests.max()) + 1, dtype=np.int64))
    active = np.arange(len(test.starts))
    low, high = np.zeros(len(active), dtype=np.int64), np.full(len(active), len(order))
    depth = 0
    while len(active):
        going = test.rests[active] > depth
        sought = np.where(going, test.words[np.minimum(test.starts[active] + depth, len(test.words) - 1)], -1)
        new_low = _bound(padded, order, low, high, depth, sought, False)
        new_high = np.where(going, _bound(padded, order, new_low, high, depth, sought, True), new_low)
        empty = new_high <= new_low
        new_low[empty], new_high[empty] = low[empty], low[empty]
        if len(past := np.flatnonzero(test.windows[active] <= depth)):
            # equal queries leave the same places behind; one of them reports these
            ranges = np.stack([low, new_low, new_high, high], axis=1)[past]
            _, one = np.unique(ranges, axis=0, return_index=True)
            for a, b in ((0, 1), (2, 3)):
                counts = ranges[one, b] - ranges[one, a]
                at = order[np.repeat(ranges[one, a], counts) + _places(counts)]
                found.longest.append((at, np.full(len(at), depth), np.repeat(active[past[one]], counts)))
        depth += 1
        low, high, active = new_low[~empty], new_high[~empty], active[~empty]
        if len(now := np.flatnonzero(test.windows[active] == depth)):
            found.hits.append((active[now], low[now], high[now]))
    return found


def _overlap(texts: pa.Array, blocks: Iterable[TestBlock]) -> list[pa.Array]:
    words, offsets = word_hashes(texts)
    n = len(texts)
    cover = np.zeros(len(words) + 1, dtype=np.int64)
    names: list[set[str]] = [set() for _ in range(n)]
    best, best_at, best_name = np.zeros(n, dtype=np.int64), np.full(n, -1), [None] * n
    for test in blocks:
        numbers = test.numbers(words)
        known = np.flatnonzero(numbers)
        if not len(known):
            continue
        first = np.zeros(len(words) + 1, dtype=bool)
        first[offsets] = True
        breaks = np.flatnonzero((np.diff(known) > 1) | first[known[1:]]) + 1
        begins = np.append(0, breaks)
        sizes = np.diff(np.append(begins, len(known)))
        long = sizes >= test.windows.min()
        if not long.any():
            continue
        # runs of test words, each followed by a 0 that no search passes
        begins, sizes = known[begins[long]], sizes[long] + 1
        place = _places(sizes)
        origin = np.repeat(begins, sizes) + place
        run = np.where(place == np.repeat(sizes - 1, sizes), 0, numbers[np.minimum(origin, len(words) - 1)])
        order = suffix_array(run, int(test.rests.max()))
        found = search(run, order, test)
        for query, low, high in found.hits:
            ranges, group = np.unique(np.stack([low, high], axis=1), axis=0, return_inverse=True)
            group = group.reshape(-1)
            counts = ranges[:, 1] - ranges[:, 0]
            at = origin[order[np.repeat(ranges[:, 0], counts) + _places(counts)]]
            width = int(test.windows[query[0]])
            np.add.at(cover, at, 1)
            np.add.at(cover, at + width, -1)
            rows = np.searchsorted(offsets, at, side="right") - 1
            of_group: dict[int, set[str]] = {}
            for g, item in np.unique(np.stack([group, test.items[query]], axis=1), axis=0).tolist():
                of_group.setdefault(g, set()).add(test.names[item])
            for row, g in np.unique(np.stack([rows, np.repeat(np.arange(len(ranges)), counts)], axis=1), axis=0).tolist():
                names[row] |= of_group[g]
        for at, size, query in found.longest:
            rows = np.searchsorted(offsets, origin[at], side="right") - 1
            for k in np.flatnonzero(size > best[rows]):
                row = rows[k]
                if size[k] > best[row]:
                    best[row], best_at[row] = size[k], origin[at[k]] - offsets[row]
                    best_name[row] = test.names[test.items[query[k]]]
    hit = np.append(0, np.cumsum(np.cumsum(cover[:-1]) > 0)) if len(words) else np.zeros(1, dtype=np.int64)
    return [
        pa.array(np.diff(offsets)),
        pa.array(hit[offsets[1:]] - hit[offsets[:-1]]),
        pa.array([sorted(x) for x in names], pa.list_(pa.string())),
        pa.array(best),
        pa.array(best_name, pa.string()),
        pa.array(best_at, mask=best_at < 0),
    ]


def test_blocks(benchmark: DataFrame, item: str, text: str, window: int, block_words: int) -> Iterator[TestBlock]:
    """The test set in blocks of a bounded size, read one partition at a time."""
    hashed = T.StructType([T.StructField("words", T.BinaryType())])

    def words(texts: pa.Array) -> list[pa.Array]:
        found, offsets = word_hashes(texts)
        return [pa.array([found[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary())]

    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("name"), F.col(text).alias("text"))
    names, texts, size = [], [], 0
    for row in with_text_columns(items, "text", hashed, words, keep=["name"]).toLocalIterator():
        found = np.frombuffer(row["words"], dtype=np.uint64)
        if not len(found):
            continue
        if texts and size + len(found) > block_words:
            yield TestBlock.of(names, texts, window)
            names, texts, size = [], [], 0
        names.append(row["name"])
        texts.append(found)
        size += len(found)
    if texts:
        yield TestBlock.of(names, texts, window)


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_words: int = BLOCK_WORDS,
    keep: list[str] | None = None,
) -> DataFrame:
    """What each document shares with the benchmark.

    Adds ``n_words``; ``n_hit``, the words inside a window of ``window`` words (or a whole
    shorter item) that the benchmark has; ``items``, the sorted ids of items with such windows;
    the words of the ``longest_match``, its item and its first word in the document; and
    ``contaminated``, true when at least one word in 20 is hit.

    Documents are read once and never shuffled; a task holds one block of the benchmark at a time. A null or empty text has no words and no hits;
    a null item id counts as an empty one; repeated rows are judged each on its own; columns
    named like the results are replaced. An empty benchmark hits nothing.
    """
    blocks = StoredBlocks(documents.sparkSession, test_blocks(benchmark, item, item_text, window, block_words))

    def run(texts: pa.Array) -> list[pa.Array]:
        return _overlap(texts, blocks)

    found = with_text_columns(drop_clashes(documents, ["contaminated"]), text, OVERLAP, run, keep)
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * ONE_WORD_IN >= F.col("n_words")))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id") -> DataFrame:
    """The documents that ``benchmark_overlap`` does not call contaminated, with their columns."""
    marked = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("document"), documents[text].alias("text"))
    found = benchmark_overlap(marked, benchmark, item=item, keep=["document"])
    return found.where(~F.col("contaminated")).select("document.*")
