"""Finds lines that many documents share, and keeps each in one document only.

Hashes of long lines are dealt out by ranges, each range cut into blocks of documents, so that a
line which stands in a third of all documents is spread over many tasks. Inside a task rows are
sorted by hash, then document, then line, and each document's first occurrence is counted as it
streams by. The blocks' counts add up to each line's number of documents. What comes back is a
bitmap of kept lines for each document that loses some; no text is shuffled to find them. Only
built-in functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklane.llm.columns import drop_clashes, settled

#: Shorter lines are never dropped.
LEAST_CHARACTERS = 40
#: A line is dropped when so many documents hold it.
LEAST_DOCUMENTS = 5
#: Ranges of hashes are 2**RANGE_BITS in number; a block holds 2**BLOCK_BITS document ids.
RANGE_BITS, BLOCK_BITS = 20, 10
#: More shared lines than this are joined by a shuffle.
SENT_TO_ALL = 500_000

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _version(text: Column) -> Column:
    """Tells different texts under one id apart."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _folded(line: Column) -> Column:
    """A-Z in lower case, and nothing else. Lines of ASCII alone take the faster way."""
    return F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(F.translate(line, UPPER, LOWER))


def _long_lines(documents: DataFrame, key: str, text: str, least: int) -> DataFrame:
    """``doc``, ``version``, ``line`` (its place) and two hashes of each line that may be dropped."""
    lines = documents.select(documents[key].alias("doc"), _version(documents[text]).alias("version"), F.posexplode(split_lines(documents[text])).alias("line", "words"))
    bare = lines.where(F.length("words") >= least).withColumn("words", F.btrim("words", F.lit(BLANKS)))
    folded = bare.where(F.length("words") >= least).withColumn("words", _folded(F.col("words")))
    return folded.select("doc", "version", "line", F.xxhash64("words").alias("h1"), F.xxhash64(F.lit(1), "words").alias("h2"))


def _shared_lines(lines: DataFrame, least: int) -> DataFrame:
    """Hashes of lines in at least ``least`` documents, with the largest document id, ``last``."""
    placed = lines.select(
        "h1", "h2", "doc", "line", F.shiftright("h1", 64 - RANGE_BITS).alias("range"), F.shiftright(F.col("doc").cast("long"), BLOCK_BITS).alias("block")
    ).repartition("range", "block")
    sorted_rows = Window.partitionBy("range", "block", "h1", "h2").orderBy(F.desc("doc"), "line")
    first = ~F.col("doc").eqNullSafe(F.lag("doc").over(sorted_rows)) | (F.row_number().over(sorted_rows) == 1)
    counted = placed.withColumn("first", first).where("first").groupBy("range", "block", "h1", "h2").agg(F.count("*").alias("n"), F.max("doc").alias("last"))
    return counted.groupBy("h1", "h2").agg(F.sum("n").alias("n"), F.max("last").alias("last")).where(F.col("n") >= least).select("h1", "h2", "last")


def line_bitmaps(documents: DataFrame, key: str = "doc_id", text: str = "text", characters: int = LEAST_CHARACTERS, holders: int = LEAST_DOCUMENTS) -> DataFrame:
    """Which lines to keep in each document that loses some: ``doc``, ``version``, ``keep``.

    Bit i % 64 of ``keep[i div 64]`` is set if line i stays; words after the last dropped line are
    left out. Lines are equal if they are so without blanks at both ends and with A-Z in lower case.
    One of at least ``characters`` characters in at least ``holders`` documents stays only in the
    document with the largest id, there as often as it occurs.

    The key must be a whole number. Rows with one key count as one document, each with a bitmap of
    its own text (``version`` is the text's hash); null keys count as one document, the smallest.
    """
    lines = _long_lines(documents, key, text, characters)
    shared = settled(_shared_lines(lines, holders))
    shared = F.broadcast(shared) if shared.count() <= SENT_TO_ALL else shared
    dropped = lines.join(shared, ["h1", "h2"]).where(~F.col("doc").eqNullSafe(F.col("last")))
    bit = F.expr("shiftleft(1L, cast(line % 64 as int))")
    words = dropped.groupBy("doc", "version", F.floor(F.col("line") / 64).cast("int").alias("word")).agg(F.bit_or(bit).alias("lost"))
    words = words.groupBy("doc", "version").agg(F.map_from_entries(F.collect_list(F.struct("word", F.bitwise_not("lost").alias("kept")))).alias("words"))
    every = F.sequence(F.lit(0), F.array_max(F.map_keys("words")))
    return words.select("doc", "version", F.transform(every, lambda w: F.coalesce(F.try_element_at("words", w), F.lit(-1).cast("long"))).alias("keep"))


def drop_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text", **limits: int) -> DataFrame:
    """``documents`` with their repeated lines removed, as ``line_bitmaps`` finds them.

    Adds ``n_lines`` (before) and ``n_dropped``; columns of these names are replaced. The lines left
    are joined by newlines; a text that loses all lines becomes empty, a null text too. Repeated
    rows stay, and an empty table gives no rows.
    """
    kept = line_bitmaps(documents, key, text, **limits)
    source = drop_clashes(documents, ["n_lines", "n_dropped"])
    source = source.select(F.struct(*source.columns).alias("document"), source[key].alias("id"), _version(source[text]).alias("hash"))
    joined = source.join(kept, source["id"].eqNullSafe(kept["doc"]) & (source["hash"] == kept["version"]), "left")
    lines = split_lines(F.col("document")[text])

    def stays(_: Column, i: Column) -> Column:
        word = F.get("keep", F.floor(i / 64).cast("int"))
        return F.coalesce(F.getbit(word, i % 64) == 1, F.lit(True))

    left = F.when(F.col("keep").isNull(), lines).otherwise(F.filter(lines, stays))
    found = joined.select("document.*", F.size(lines).cast("long").alias("n_lines"), F.explode(F.array(left)).alias("__left"))
    return found.withColumns({text: F.array_join("__left", "\n"), "n_dropped": F.col("n_lines") - F.size("__left")}).drop("__left")
