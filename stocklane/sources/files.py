"""File sources: listing, CSV and JSON reads bound by column name, and the column gate.

* ``list_source_files`` lists non-empty files under a folder at any depth (folder markers
  and empty objects never appear), with paths relative to the storage root.
* ``read_csv_files`` reads many CSV files whose headers differ in case, order or extra
  columns. A multi-file CSV read binds by position, so files are grouped by header layout
  and each group is read with its own header as schema, then bound to the entity by name.
  Headers come from a distributed first-line read: one small read per file on executors.
* ``read_json_documents`` reads whole JSON documents (an array of objects or a lone object)
  as text and parses them with ``from_json`` into maps, so keys bind by lower-cased name.

Values are bound by name, absent columns are NULL and extra columns dropped; an empty CSV
field reads as NULL; other text is kept exactly.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import sys
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark import cloudpickle

from stocklane.session import file_system

# The header reader runs in Python workers; ship this module's functions by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = "path string, size_bytes bigint, modified_at timestamp_ntz, file_name string"


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def has_folders(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds others, as a partitioned table with rows does."""
    fs, p = file_system(spark, path)
    return any(f.isDirectory() for f in fs.listStatus(p))


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as the fully qualified URI Spark reports for files below it."""
    fs, p = file_system(spark, path)
    return str(fs.makeQualified(p).toString()).rstrip("/")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty files anywhere below ``folder``: full ``path``, ``size_bytes``,
    ``modified_at`` (UTC), ``file_name``. A missing folder gives no rows.

    The file system lists them, as Spark's own listing leaves out names that begin with _ or a dot."""
    fs, root = file_system(spark, folder)
    found = []
    if fs.exists(root):
        files = fs.listFiles(root, True)
        while files.hasNext():
            status = files.next()
            if status.getLen() > 0:
                changed = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=status.getModificationTime())
                found.append((status.getPath().toString(), status.getLen(), changed, status.getPath().getName()))
    return spark.createDataFrame(found, LISTING_SCHEMA)


def list_source_files(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Files below ``root/folder`` with ``path`` relative to ``root`` and ``size_bytes``."""
    base = qualified(spark, root)
    files = list_files(spark, f"{root.rstrip('/')}/{folder}")
    rel = F.substring(F.col("path"), len(base) + 2, 1 << 30)
    return files.select(rel.alias("path"), "size_bytes")


def arrow_uri(path: str) -> str:
    """A listed path as the escaped URI that Arrow expects: file:/a b is file:///a%20b there,
    and s3a:// is s3://."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return path
    root = "" if rest.startswith("//") else "//"
    return f"{'s3' if scheme == 's3a' else scheme}:{root}{quote(rest, safe='/:@')}"


def _first_record(path: str) -> list[str]:
    """The first CSV record of a file (its header), read in 64 KiB chunks.

    A record ends at a newline outside quotes, so text is parsed up to the last newline
    read so far; an open quoted field there means the header continues in the next chunk.
    """
    from pyarrow import fs as pafs

    filesystem, inner = pafs.FileSystem.from_uri(arrow_uri(path))
    data = b""
    with filesystem.open_input_stream(inner) as f:
        while True:
            chunk = f.read(1 << 16)
            data += chunk
            text = data.decode("utf-8-sig", errors="replace")
            cut = text.rfind("\n")
            if chunk and cut < 0:
                continue
            candidate = text[: cut + 1] if chunk else text
            try:
                return next(csv.reader(io.StringIO(candidate, newline=""), strict=True))
            except StopIteration:
                return []
            except csv.Error:
                if not chunk:
                    return []


def _headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        yield pd.DataFrame({"path": pdf["path"], "columns": [_first_record(p) for p in pdf["path"]]})


def csv_headers(files: DataFrame) -> DataFrame:
    """Adds ``columns``, each file's header names in file order (read on executors)."""
    heads = files.select("path").mapInPandas(_headers, "path string, columns array<string>")
    return files.join(heads, "path")


def _unescaped(name: str) -> Column:
    """A file's name or path as listed. Spark's metadata escapes blanks, but not plus signs."""
    return F.url_decode(F.replace(F.col(name), F.lit("+"), F.lit("%2B")))


def _bind(values: dict[str, Column], spec_schema: T.StructType) -> list[Column]:
    out = []
    for f in spec_schema.fields:
        v = values.get(f.name)
        c = v.try_cast(f.dataType) if v is not None else F.lit(None).cast(f.dataType)
        out.append(c.alias(f.name))
    return out


def read_csv_files(spark: SparkSession, files: DataFrame, schema: T.StructType) -> DataFrame:
    """Read the CSV files of ``files`` (``path``, ``columns``) bound by name to ``schema``,
    plus ``source_file`` (the file name). Files are read in one scan per header layout."""
    groups: dict[tuple[str, ...], list[str]] = {}
    for r in files.select("path", "columns").collect():
        groups.setdefault(tuple(r["columns"] or ()), []).append(r["path"])
    parts = []
    for layout, paths in groups.items():
        if not layout:
            continue
        raw_names = [f"c{i}" for i in range(len(layout))]
        read_schema = T.StructType([T.StructField(n, T.StringType()) for n in raw_names])
        df = (
            spark.read.schema(read_schema)
            .options(header="true", multiLine="true", escape='"', mode="PERMISSIVE", encoding="UTF-8")
            .csv(paths)
        )
        by_name: dict[str, Column] = {}
        for n, name in zip(raw_names, layout):
            by_name.setdefault(name.lower(), F.col(n))
        parts.append(
            df.select(*_bind(by_name, schema), _unescaped("_metadata.file_name").alias("source_file"))
        )
    if not parts:
        return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField("source_file", T.StringType())]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def json_documents(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row per document: ``path``, ``file_name`` and ``records``, an array of maps from
    key to value text. A lone object becomes a one-element array."""
    return parsed_documents(spark.read.text(paths, wholetext=True))


def parsed_documents(text: DataFrame) -> DataFrame:
    """``json_documents`` of texts read whole, from a batch or a stream: ``value`` and file metadata."""
    doc = F.trim(F.col("value"))
    arr = F.when(doc.startswith("["), doc).otherwise(F.concat(F.lit("["), doc, F.lit("]")))
    records = F.transform(
        F.from_json(arr, "array<map<string,string>>"),
        lambda m: F.transform_keys(m, lambda k, v: F.lower(k)),
    )
    return text.select(
        _unescaped("_metadata.file_path").alias("path"),
        _unescaped("_metadata.file_name").alias("file_name"),
        records.alias("records"),
    )


def json_keys(records: Column) -> Column:
    """Distinct lower-cased keys used by a document's records."""
    return F.array_distinct(F.flatten(F.transform(records, lambda m: F.map_keys(m))))


def read_json_records(docs: DataFrame, schema: T.StructType, only: Column | None = None) -> DataFrame:
    """Explode documents to one row per record, bound by name to ``schema``, plus
    ``source_file``. ``only`` tells which documents to take (all by default)."""
    records = F.col("records") if only is None else F.when(only, F.col("records"))
    rec = docs.select(F.col("file_name").alias("source_file"), F.explode(records).alias("m"))
    values = {f.name: F.col("m")[f.name] for f in schema.fields}
    return rec.select(*_bind(values, schema), "source_file")


def read_json_documents(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """Read whole JSON documents bound by key name to ``schema``, plus ``source_file``."""
    if not paths:
        return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField("source_file", T.StringType())]))
    return read_json_records(json_documents(spark, paths), schema)
