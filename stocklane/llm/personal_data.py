"""Finds personal data in texts: by its form, and by the words that stand before it.

E-mail addresses, IP addresses, payment cards and phone numbers are found by form and seed a
bootstrap. The two words before a seed are a lexical pattern. Patterns and the values that follow
them anywhere in the corpus make a graph, which Spark scores in turns: a pattern is as good as the
values that follow it, a value as good as the best pattern before it. What else follows a pattern
counts against it, so words that stand before anything score low. Good patterns then mark
identifiers of unknown form, by a join on the two words, so there may be any number of them. Only
built-in functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklane.llm.columns import drop_clashes, settled
from stocklane.llm.spans import SPAN, count_kind, covered, find, let, with_once, written

KINDS = ("email", "ip", "card", "phone", "context")
#: The lookbehind keeps the search linear: a match begins where a run or the last match ends.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: An identifier of unknown form: a word with at least four digits.
IDENTIFIER = r"(?=(?:[A-Za-z_/-]*+[0-9]){4})[A-Za-z0-9_/-]{6,}+"
#: The two words before an identifier, with few marks between.
CONTEXT = r"([\p{L}\p{N}]++)[^\p{L}\p{N}]{1,5}+([\p{L}\p{N}]++)[^\p{L}\p{N}]{1,5}+$"

#: A pattern needs so many different seeds, however large the corpus is.
LEAST_SEEDS = 5
#: More patterns than this are joined by a shuffle.
SENT_TO_ALL = 500_000
#: Longs in the bitmap that patterns are first looked up in.
BITMAP_WORDS = 1 << 14
TURNS = 3
GOOD = 0.8
#: Unscored values added to each pattern's, so that few occurrences prove little.
DOUBT = 2.0


def _digits(span: Column) -> Column:
    return F.regexp_replace(span["text"], "[^0-9]", "")


def _is_card(span: Column) -> Column:
    """13 to 19 digits whose Luhn sum is a multiple of 10."""

    def luhn(digits: Column) -> Column:
        def add(total: Column, i: Column) -> Column:
            digit = F.substring(digits, -i, F.lit(1)).cast("int")
            twice = digit * 2
            return total + F.when(i % 2 == 0, F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(digit)

        return F.when(F.length(digits).between(13, 19), F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0).otherwise(F.lit(False))

    return let(_digits(span), luhn)


def _is_address(span: Column) -> Column:
    """No part is over 255; a part of more than three digits may be zeros before it."""
    return F.forall(F.split(span["text"], r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike("^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _by_form(text: Column) -> Column:
    spans = F.concat(
        find(text, EMAIL, 0),
        F.filter(find(text, IP, 1), _is_address),
        F.filter(find(text, CARD, 2), _is_card),
        F.filter(find(text, PHONE, 3), lambda s: F.length(_digits(s)).between(9, 15)),
    )
    return F.array_sort(spans, lambda a, b: _order(a, b))


def _order(a: Column, b: Column) -> Column:
    """By kind, then start."""
    by_kind, by_start = a["kind"] - b["kind"], a["start"] - b["start"]
    return F.when(by_kind != 0, by_kind).otherwise(by_start)


def _words(text: Column) -> Column:
    """Lower-case words without the marks around them."""
    return F.transform(F.split(F.lower(text), r"\s+"), lambda w: F.regexp_replace(w, r"^[^\p{L}\p{N}+]+|[^\p{L}\p{N}]+$", ""))


def _sized(patterns: DataFrame) -> DataFrame:
    """Patterns that are few enough go to all tasks, so that a common one burdens none."""
    return F.broadcast(patterns) if patterns.count() <= SENT_TO_ALL else patterns


def context_patterns(documents: DataFrame, seeds: DataFrame, text: str = "text") -> DataFrame:
    """``pattern``: pairs of words after which personal data stands. seeds: spans, one array a row."""
    found = seeds.select(F.explode("spans").alias("s")).select(
        F.regexp_extract(F.lower("s.before"), r"([\p{L}\p{N}]+)[^\p{L}\p{N}]+([\p{L}\p{N}]+)[^\p{L}\p{N}]*$", 1).alias("first"),
        F.regexp_extract(F.lower("s.before"), r"([\p{L}\p{N}]+)[^\p{L}\p{N}]+([\p{L}\p{N}]+)[^\p{L}\p{N}]*$", 2).alias("second"),
        F.xxhash64("s.text").alias("value"),
    )
    supported = (
        found.where("first != ''")
        .select(F.concat_ws(" ", "first", "second").alias("pattern"), "value")
        .distinct()
        .groupBy("pattern")
        .count()
        .where(F.col("count") >= LEAST_SEEDS)
        .select("pattern")
    )
    supported = settled(supported)
    if supported.isEmpty():
        return supported
    words = with_once(documents.select(text), "words", _words(F.coalesce(F.col(text), F.lit(""))))
    pairs = words.where(F.size("words") > 2).select(
        F.explode(F.transform(F.sequence(F.lit(3), F.size("words")), lambda i: F.struct(F.concat_ws(" ", F.element_at("words", i - 2), F.element_at("words", i - 1)).alias("pattern"), F.element_at("words", i).alias("value")))).alias("p")
    )
    return settled(_good_patterns(pairs.select("p.pattern", "p.value"), supported))


def _listed(pattern: Column, patterns: DataFrame) -> Column:
    """Whether a pattern may be one of ``patterns``, by a bitmap of a fixed size.

    Most pairs of words thus go where they are read, before anything is joined or shuffled."""

    def place(p: Column) -> tuple[Column, Column]:
        h = F.xxhash64(p)
        return F.pmod(F.shiftright(h, 6), F.lit(BITMAP_WORDS)).cast("int"), F.pmod(h, F.lit(64)).cast("int")

    word, bit = place(F.col("pattern"))
    placed = patterns.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bit"))
    words = dict(placed.groupBy("word").agg(F.bit_or("bit")).collect())
    bitmap = F.split(F.lit(",".join(str(words.get(w, 0)) for w in range(BITMAP_WORDS))), ",").cast("array<long>")
    word, bit = place(pattern)
    return F.getbit(F.get(bitmap, word), bit) == 1


def _good_patterns(pairs: DataFrame, supported: DataFrame) -> DataFrame:
    """The ``supported`` patterns that mostly personal data follows. pairs: all patterns and the values after them.

    Values of a known form always score 1 and ordinary words 0, so both are only counted. What
    remains is a graph of patterns and identifiers of unknown form, which pass scores on."""
    seed = F.col("value").rlike(r"^[^@]+@[a-z0-9-]+(\.[a-z0-9-]+)+$|^[0-9]+(\.[0-9]+){3}$|^[0-9]{13,19}$|^\+[0-9]")
    unknown = ~seed & F.col("value").rlike("^" + IDENTIFIER + "$")
    marked = pairs.where(_listed(F.col("pattern"), supported)).select("pattern", seed.alias("seed"), F.when(unknown, F.col("value")).alias("value"))
    edges = marked.groupBy("pattern", "value").agg(F.count("*").alias("times"), F.count_if("seed").alias("seeds"))
    edges = settled(edges.join(_sized(supported), "pattern"))
    counted = edges.groupBy("pattern").agg(F.sum("times").alias("total"), F.sum("seeds").alias("seeds"))

    def judged(scored: DataFrame) -> DataFrame:
        known = scored.groupBy("pattern").agg(F.sum(F.col("times") * F.col("score")).alias("known"))
        share = (F.col("seeds") + F.coalesce("known", F.lit(0.0))) / (F.col("total") + DOUBT)
        return counted.join(known, "pattern", "left").select("pattern", share.alias("good"))

    scored = edges.where("value is not null").select("pattern", "value", "times", F.lit(0.0).alias("score"))
    for _ in range(TURNS):
        best = scored.join(judged(scored), "pattern").groupBy("value").agg(F.max("good").alias("score"))
        scored = settled(scored.drop("score").join(best, "value").select("pattern", "value", "times", "score"))
    return judged(scored).where(F.col("good") >= GOOD).select("pattern")


def _identifiers(text: Column, by_form: Column) -> Column:
    """Identifiers of unknown form where no other span lies, each with the two words before it."""

    def paired(found: Column) -> Column:
        def one(s: Column, i: Column) -> Column:
            # what stands before a match ends at the match before it, which may hold one of the words
            last = F.get(found, i - 1)
            before = F.lower(F.concat(F.coalesce(F.concat(last["before"], last["text"]), F.lit("")), s["before"]))
            return F.struct(F.concat_ws(" ", F.regexp_extract(before, CONTEXT, 1), F.regexp_extract(before, CONTEXT, 2)).alias("pattern"), s.alias("span"))

        return F.filter(F.transform(found, one), lambda x: (x["pattern"] != " ") & ~covered(x["span"], by_form))

    return let(find(text, r"(?<![\p{L}\p{N}_/-])" + IDENTIFIER, KINDS.index("context")), paired)


def _searched(documents: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """``row``, ``document`` (the columns ``keep``), ``spans`` found by form, and ``identifiers``."""
    whole = F.coalesce(documents[text], F.lit(""))
    found = with_once(documents.select(F.struct(*keep).alias("document"), whole.alias("whole")), "spans", _by_form(F.col("whole")).cast(f"array<{SPAN}>"))
    found = with_once(found, "identifiers", _identifiers(F.col("whole"), F.col("spans")))
    return settled(found.select(F.monotonically_increasing_id().alias("row"), "document", "spans", "identifiers"))


def _with_contexts(searched: DataFrame, patterns: DataFrame) -> DataFrame:
    """``searched`` with the identifiers after one of ``patterns`` among its spans."""
    marked = searched.select("row", F.explode("identifiers").alias("i")).select("row", "i.pattern", "i.span").join(_sized(patterns), "pattern")
    marked = marked.groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("marked"))
    return searched.join(marked, "row", "left").withColumn("spans", F.when(F.col("marked").isNull(), F.col("spans")).otherwise(F.concat("spans", "marked")))


def find_personal_data(documents: DataFrame, patterns: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``personal``, an array of spans sorted by kind and start.

    A span has ``start`` and ``end`` in characters (end exclusive), ``kind`` (its place in
    KINDS), the matched ``text`` and up to 60 characters ``before`` it. Identifiers after one of
    ``patterns`` (as from ``context_patterns``) count where no other span lies. A null or empty text
    has none; repeated rows are searched each on its own; a column named ``personal`` is replaced.
    """
    found = _with_contexts(_searched(documents, text, documents.columns), patterns).select("document.*", F.col("spans").alias("__personal"))
    return drop_clashes(found, ["personal"]).withColumnRenamed("__personal", "personal")


def personal_data_report(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts and places of the personal data of each document, contexts learnt from all."""
    searched = _searched(documents, text, [key]).select("row", F.col("document")[key].alias(key), "spans", "identifiers")
    found = _with_contexts(searched, context_patterns(documents, searched, text))
    by_form = F.filter("spans", lambda s: s["kind"] < 4)
    return found.select(
        key,
        *[count_kind(F.col("spans"), k).alias(f"n_{KINDS[k]}") for k in range(4)],
        F.sha2(written(by_form, KINDS), 256).alias("base_sha256"),
        written(F.col("spans"), KINDS).alias("spans"),
    )
