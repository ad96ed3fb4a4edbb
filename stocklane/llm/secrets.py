"""Finds secrets in texts: by their form, and by the entropy of what looks random.

Besides assignments of passwords and tokens, access keys and long hexadecimal numbers, runs of
characters with letters and digits are candidates. A window slides over each candidate; the
counts of its characters, and with them its Shannon entropy, change only by the character that
enters and the one that leaves. Windows over the limit of the candidate's character class mark a
secret, unless an allowed form explains it. Only built-in functions run.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklane.llm.columns import drop_clashes
from stocklane.llm.spans import SPAN, count_kind, covered, find, let, with_once, written

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: Runs that hold a digit and a letter, whole.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}+"
#: Forms that look random but are no secrets: UUIDs, dates with times, and names of words and numbers.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T_-].*",
    r"(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]{1,4}+)(?:[/_=-]++|$))++",
)


@dataclass(frozen=True)
class CharacterClass:
    characters: str  # pattern of a whole candidate
    bits: float  # entropy from which a window counts as random


WINDOW = 20
#: The first class that a candidate belongs to judges it. The fewer characters an alphabet has, the
#: more often they repeat: of random windows of one letter case and digits, 99 in 100 reach 3.4 bits.
CLASSES = (
    CharacterClass("[0-9A-Fa-f]+", 3.1),
    CharacterClass("[a-z0-9]+", 3.4),
    CharacterClass("[A-Z0-9]+", 3.4),
    CharacterClass("[A-Za-z0-9+/_=-]+", 3.8),
)


def _information(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))


def random_part(candidate: Column, window: int, bits: Column) -> Column:
    """``start`` and ``end`` of the part that windows of high entropy cover, or null."""
    letters = F.transform(F.split(candidate, ""), F.ascii)

    def slide(codes: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            enters = F.element_at(codes, i)
            leaves = F.when(i > window, F.element_at(codes, F.greatest(i - window, F.lit(1)))).otherwise(F.lit(-1))
            return let(F.struct(enters.alias("enters"), leaves.alias("leaves")), lambda c: _move(state, i, c, window, bits))

        start = F.struct(
            F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("information"), F.lit(None).cast("int").alias("start"), F.lit(None).cast("int").alias("end")
        )
        moved = F.aggregate(F.sequence(F.lit(1), F.size(codes)), start, step)
        return let(moved, lambda m: F.when(m["start"].isNotNull(), F.struct(m["start"].alias("start"), m["end"].alias("end"))))

    return let(letters, slide)


def _move(state: Column, i: Column, c: Column, window: int, bits: Column) -> Column:
    same = c["enters"] == c["leaves"]
    more = F.element_at(state["counts"], c["enters"] + 1)
    less = F.when(c["leaves"] >= 0, F.element_at(state["counts"], F.greatest(c["leaves"], F.lit(0)) + 1)).otherwise(F.lit(0))
    change = _information(more + 1) - _information(more) + F.when(less > 0, _information(less - 1) - _information(less)).otherwise(F.lit(0.0))
    information = state["information"] + F.when(same, F.lit(0.0)).otherwise(change)
    counts = F.transform(state["counts"], lambda n, k: n + (k == c["enters"]).cast("int") - (k == c["leaves"]).cast("int"))

    def judged(information: Column) -> Column:
        high = (i >= window) & (F.lit(math.log2(window)) - information / window >= bits)
        return F.struct(
            counts.alias("counts"),
            information.alias("information"),
            F.when(high & state["start"].isNull(), i - window).otherwise(state["start"]).cast("int").alias("start"),
            F.when(high, i).otherwise(state["end"]).cast("int").alias("end"),
        )

    return let(information, judged)


def _random_spans(text: Column, base: Column, allowed: tuple[str, ...]) -> Column:
    plain = "^(?:" + "|".join(allowed or ["(?!)"]) + ")$"

    def judge(span: Column) -> Column:
        limit = F.lit(None).cast("double")
        for c in reversed(CLASSES):
            limit = F.when(span["text"].rlike(f"^{c.characters}$"), F.lit(c.bits)).otherwise(limit)
        return let(
            let(limit, lambda bits: random_part(span["text"], WINDOW, bits)),
            lambda p: F.when(
                p.isNotNull(),
                F.struct(
                    (span["start"] + p["start"]).alias("start"),
                    (span["start"] + p["end"]).alias("end"),
                    span["kind"].alias("kind"),
                    F.substring(span["text"], p["start"] + 1, p["end"] - p["start"]).alias("text"),
                    span["before"].alias("before"),
                ),
            ),
        )

    candidates = F.filter(find(text, CANDIDATE, KINDS.index("random")), lambda s: ~covered(s, base) & ~s["text"].rlike(plain))
    return F.filter(F.transform(candidates, judge), lambda s: s.isNotNull())


def find_secrets(documents: DataFrame, text: str = "text", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``documents`` with ``secrets``, an array of spans sorted by start and kind.

    A span has ``start`` and ``end`` in characters (end exclusive), ``kind`` (its place in
    KINDS), the matched ``text`` and up to 60 characters ``before`` it. Random runs that overlap
    another secret are left out. A null or empty text has none; repeated rows are searched each
    on its own; a column named ``secrets`` is replaced.
    """
    whole = F.coalesce(documents[text], F.lit(""))
    assign = F.filter(find(whole, ASSIGN, 0), lambda s: F.length(F.regexp_extract(s["text"], ASSIGN, 2)) >= 12)
    base = F.concat(assign, find(whole, ACCESS, 1), find(whole, HEX, 2))
    found = let(base, lambda b: F.array_sort(F.concat(b, _random_spans(whole, b, allowed))))
    return with_once(drop_clashes(documents, ["secrets"] if text != "secrets" else []), "secrets", found.cast(f"array<{SPAN}>"))


def mask_secrets(documents: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in the text replaced by ``mask``; other texts stay as
    they are, null ones too. An assignment loses its name as well as its value."""
    columns = documents.columns
    found = find_secrets(documents.select(F.struct(*[documents[c] for c in columns]).alias("document"), documents[text].alias("text")))

    def joined(spans: Column) -> Column:
        # spans that overlap or touch become one
        empty = F.array().cast("array<struct<start:int,end:int>>")

        def add(parts: Column, s: Column) -> Column:
            last = F.element_at(parts, -1)
            new = F.struct(s["start"].alias("start"), s["end"].alias("end"))
            longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
            return F.when((F.size(parts) > 0) & (F.try_element_at(parts, F.lit(-1))["end"] >= s["start"]), F.concat(F.slice(parts, F.lit(1), F.size(parts) - 1), F.array(longer))).otherwise(F.concat(parts, F.array(new)))

        return F.aggregate(spans, empty, add)

    def kept(parts: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), F.transform(parts, lambda p: p["end"]))
        ends = F.concat(F.transform(parts, lambda p: p["start"]), F.array(F.length("text")))
        return F.array_join(F.zip_with(starts, ends, lambda a, b: F.substring(F.col("text"), a + 1, b - a)), mask)

    masked = F.when(F.size("secrets") > 0, let(joined(F.col("secrets")), kept)).otherwise(F.col("text"))
    return found.withColumn("__masked", masked).select(*[F.col("__masked").alias(c) if c == text else F.col("document")[c].alias(c) for c in columns])


def secret_report(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts and places of the secrets of each document."""
    found = find_secrets(documents.select(key, text), text)
    base = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select(
        key,
        *[count_kind(F.col("secrets"), k).alias(f"n_{KINDS[k]}") for k in range(3)],
        F.sha2(written(base, KINDS), 256).alias("base_sha256"),
        written(F.col("secrets"), KINDS).alias("spans"),
    )
