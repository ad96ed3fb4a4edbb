"""Judges urls by rules for hosts and paths, and by token combinations mined from labels.

Tokens that always stand on the same labelled pages count as one item, and an item that is sure
enough alone is a rule by itself. FP-growth finds sets of the other items that bad pages share; rules
from such a set to the label "bad" stay if they are frequent and sure enough. An inverted index lists
each rule under its rarest item; a url meets only the rules of its own items, and one whose items all
occur blocks it. Listed rules for hosts and paths go first. Only built-in functions run.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklane.llm.columns import settled

SUPPORT = 0.002
CONFIDENCE = 0.8
#: A rule needs so many bad pages, however few are labelled.
LEAST_PAGES = 5
#: Stands for the label among a page's tokens; no url token has a blank.
BAD = "label bad"


@dataclass(frozen=True)
class Rule:
    """``prefix`` is a host and the beginning of a path, such as ``example.org/es/``."""

    verdict: str
    prefix: str


#: The folders of the crawl that are decided by hand.
RULES = (Rule("allow", "org/"), Rule("block", "example.org/es/"), Rule("block", "example.org/en/1"), Rule("allow", "com/fr/"), Rule("block", "com/de/"))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case;
    empty for null and for urls without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct parts of host and path; a host part is marked, a number stands for all."""
    hosts = F.transform(F.split(host, r"\."), lambda t: F.concat(F.lit("host:"), t))
    paths = F.transform(F.split(path, r"[/._-]+"), lambda t: F.regexp_replace(F.lower(t), "^[0-9]+$", "0"))
    return F.filter(F.array_distinct(F.concat(hosts, paths)), lambda t: ~t.isin("", "host:"))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits: its host is the url's or a parent domain, its path a prefix."""
    found = F
    for rule in sorted(rules, key=lambda r: -len(r.prefix)):
        own, slash, rest = rule.prefix.partition("/")
        fits = ((host == own) | F.endswith(host, F.lit("." + own))) & F.startswith(path, F.lit(slash + rest))
        found = found.when(fits, F.struct(F.lit(rule.prefix).alias("rule"), F.lit(rule.verdict).alias("verdict")))
    return found if rules else F.lit(None).cast("struct<rule:string,verdict:string>")


def frequent_items(pages: DataFrame, least: int) -> DataFrame:
    """``token``, ``item``, ``sure`` for tokens on at least ``least`` bad pages. pages: page, tokens, bad.

    Tokens on the same pages share an item, so a long url that repeats is one item, not a set whose
    subsets are all frequent. ``sure`` is the share of bad pages among the item's."""
    page = F.xxhash64("page")
    tokens = pages.select("page", "bad", F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count("*").alias("n"), F.count_if("bad").alias("bad"), F.bit_xor(page).alias("a"), F.sum(F.pmod(page, F.lit(1 << 31))).alias("b")
    )
    same = Window.partitionBy("n", "a", "b")
    return tokens.where(F.col("bad") >= least).select("token", F.min("token").over(same).alias("item"), (F.col("bad") / F.col("n")).alias("sure"))


def with_items(pages: DataFrame, items: DataFrame, *keys: str) -> DataFrame:
    """The ``keys`` and ``items`` of pages that have any. pages: keys, tokens."""
    found = pages.select(*keys, F.explode("tokens").alias("token")).join(items.select("token", "item"), "token")
    return found.groupBy(*keys).agg(F.collect_set("item").alias("items"))


def mine_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE, least: int = LEAST_PAGES) -> tuple[DataFrame, DataFrame]:
    """The items of tokens, and ``items`` and ``confidence`` of the rules. labelled: tokens, bad.

    FP-growth sees only items that are not sure alone: a larger set with a sure one would block no
    further page. Its work still doubles with each item that the same bad pages have besides."""
    pages = settled(labelled.where("bad is not null").select(F.monotonically_increasing_id().alias("page"), "tokens", "bad"))
    total = pages.count()
    least = max(least, math.ceil(support * total))
    items = settled(frequent_items(pages, least))
    alone = items.where(F.col("sure") >= confidence).select(F.array("item").alias("items"), F.col("sure").alias("confidence")).distinct()
    unsure = with_items(pages, items.where(F.col("sure") < confidence), "page", "bad")
    baskets = settled(unsure.select(F.when(F.col("bad"), F.array_append("items", F.lit(BAD))).otherwise(F.col("items")).alias("items")))
    found = baskets.count()
    if not found:
        return items, alone
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / found), minConfidence=confidence).fit(baskets)
    rules = model.associationRules.where(F.array_contains("consequent", BAD)).select(F.col("antecedent").alias("items"), "confidence")
    return items, alone.unionByName(rules)


def judge_urls(
    pages: DataFrame, labelled: DataFrame, key: str = "page_id", url: str = "url", rules: tuple[Rule, ...] = RULES, support: float = SUPPORT, confidence: float = CONFIDENCE
) -> DataFrame:
    """The key of each page, ``host``, ``path``, ``rule``, ``verdict`` and ``confidence``.

    labelled: ``url`` and ``bad``. ``rule`` is the listed rule that decides, or null; then the
    verdict is block if a mined rule matches, with its confidence, and allow if none does.
    Repeated rows are judged each on its own, and so are rows with null keys.
    """
    def parts(table: DataFrame, column: str, *rest: str) -> DataFrame:
        return table.select(*rest, url_host(F.col(column)).alias("host"), url_path(F.col(column)).alias("path"))

    items, mined = mine_rules(parts(labelled, "url", "bad").select(url_tokens(F.col("host"), F.col("path")).alias("tokens"), "bad"), support, confidence)
    judged = parts(pages.select(F.col(key).alias("key"), F.col(url).alias("url")), "url", "key")
    # each host and path is matched once, however many pages share it
    found = judged.select("host", "path").distinct().withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    found = with_items(found, items, "host", "path")
    counts = found.select(F.explode("items").alias("item")).groupBy("item").count()
    listed = mined.withColumn("rule_id", F.xxhash64("items")).select("*", F.explode("items").alias("item")).join(counts, "item")
    index = listed.groupBy("rule_id").agg(F.min(F.struct("count", "item")).alias("rarest"), F.first("items").alias("needed"), F.first("confidence").alias("confidence"))
    index = index.select(F.col("rarest.item").alias("item"), "needed", "confidence")
    matched = (
        found.select("host", "path", "items", F.explode("items").alias("item"))
        .join(index, "item")
        .where(F.size(F.array_except("needed", "items")) == 0)
        .groupBy("host", "path")
        .agg(F.max("confidence").alias("confidence"))
    )
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return (
        judged.join(matched, ["host", "path"], "left")
        .withColumn("listed", rule)
        .select(
            F.col("key").alias(key),
            "host",
            "path",
            "listed.rule",
            F.coalesce("listed.verdict", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")).alias("verdict"),
            "confidence",
        )
    )
