"""Columns computed by Arrow functions inside tasks, and tables that cut a plan's lineage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stocklane.llm.words import text_slices
from stocklane.session import checkpoint_root


def drop_clashes(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """``df`` without the columns that results named ``names`` replace, in whatever case."""
    taken = {n.lower() for n in names}
    return df.drop(*[c for c in df.columns if c.lower() in taken])


def with_text_columns(
    df: DataFrame, text: str, added: T.StructType, function: Callable[[pa.Array], list[pa.Array]], keep: list[str] | None = None
) -> DataFrame:
    """``df`` with the columns ``added`` that ``function`` computes from the text column.

    The function gets some megabytes of texts at a time (a longer text comes alone), so a
    task's memory does not depend on the table. ``keep`` names the input columns to return,
    all by default; those named like an added column are replaced.
    """
    names = {f.name.lower() for f in added}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in names]
    source = df.select(*kept, df[text].alias("__text"))
    out = T.StructType([source.schema[c] for c in kept] + list(added))
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_slices(batch.column("__text")):
                part = batch.slice(first, last - first)
                new = function(part.column("__text"))
                columns = [part.column(c) for c in kept] + new
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return source.mapInArrow(run, out)


def settled(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder and read from there.

    Lost executors then cost a reread, not the work before it. The folder is the one that
    ``spark.checkpoint.dir`` names; a session without one raises.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint()
