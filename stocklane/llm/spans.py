"""Places of regular-expression matches in texts, by built-in functions only.

Spark gives the matches of a pattern and what lies between them, but not their positions. These
are running sums of lengths, taken block by block so that the work on a text with very many
matches stays far below the square of their number.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,kind:int,text:string,before:string>"
#: Characters kept of the text before a match.
BEFORE = 60


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def with_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a column that is computed once for each row, however often it is read later."""
    return df.withColumn(name, F.explode(F.array(value)))


def find(text: Column, pattern: str, kind: int) -> Column:
    """All matches, leftmost first and never overlapping, as an array of SPAN.

    Positions count characters from 0, ends exclusive. A pattern must not match an empty text.
    """
    regex = F.lit(pattern)
    found = F.regexp_extract_all(text, regex, F.lit(0))
    return let(found, lambda f: F.when(F.size(f) > 0, _placed(f, F.split(text, pattern, -1), kind)).otherwise(F.array().cast(f"array<{SPAN}>")))


def _placed(found: Column, gaps: Column, kind: int) -> Column:
    pieces = F.zip_with(
        found,
        F.slice(gaps, 1, F.size(found)),
        lambda m, g: F.struct(F.length(g).alias("gap"), F.length(m).alias("size"), m.alias("text"), F.right(g, F.lit(BEFORE)).alias("before")),
    )
    return let(pieces, lambda p: let(F.ceil(F.sqrt(F.size(p))).cast("int"), lambda width: _summed(p, width, kind)))


def _length(pieces: Column) -> Column:
    return F.aggregate(pieces, F.lit(0), lambda total, x: total + x["gap"] + x["size"])


def _summed(pieces: Column, width: Column, kind: int) -> Column:
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / width).cast("int")), lambda b: F.slice(pieces, b * width + 1, width))

    def place(block: Column, offset: Column) -> Column:
        def one(x: Column, i: Column) -> Column:
            start = offset + _length(F.slice(block, F.lit(1), i)) + x["gap"]
            return let(start, lambda s: F.struct(s.alias("start"), (s + x["size"]).alias("end"), F.lit(kind).alias("kind"), x["text"].alias("text"), x["before"].alias("before")))

        return F.transform(block, one)

    def all_blocks(blocks: Column) -> Column:
        return let(
            F.transform(blocks, _length),
            lambda sums: F.flatten(F.transform(blocks, lambda block, b: let(F.aggregate(F.slice(sums, F.lit(1), b), F.lit(0), lambda t, x: t + x), lambda o: place(block, o)))),
        )

    return let(blocks, all_blocks)


def written(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def covered(span: Column, spans: Column) -> Column:
    """Whether a span overlaps one of ``spans``."""
    return F.exists(spans, lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))
