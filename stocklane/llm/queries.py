"""The corpus operators applied to whole tables of a folder.

The folder holds ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding), each
as Parquet. Page n is the page that document n was taken from.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklane.llm import (
    bpe,
    clustering,
    decontamination,
    embedding_links,
    lexical_search,
    licenses,
    near_duplicates,
    personal_data,
    repeated_lines,
    secrets,
    sharding,
    toxicity,
    url_filter,
)

SHARDS = 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page. Pages of documents of low quality or toxic ones teach the rules."""
    pages, labels = _table(spark, folder, "pages"), _table(spark, folder, "labels")
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labelled = pages.join(labels, pages["page_id"] == labels["doc_id"]).select("url", bad.alias("bad"))
    return url_filter.judge_urls(pages, labelled)


def secret_places(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and random strings."""
    return secrets.secret_report(_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence of each document. Its path is that of its page, or else its source's folder."""
    own = licenses.own_licenses(_table(spark, folder, "documents"), keep=["doc_id", "source"])
    pages = _table(spark, folder, "pages").groupBy("page_id").agg(F.min("url").alias("url"))
    path = F.concat(url_filter.url_host(F.col("url")), url_filter.url_path(F.col("url")))
    path = F.coalesce(F.nullif(path, F.lit("")), F.concat_ws("/", "source", "doc_id"))
    return licenses.inherit_licenses(own.join(pages, F.col("doc_id") == F.col("page_id"), "left").withColumn("path", path), "doc_id")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark."""
    found = decontamination.benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
        "longest_item",
        "longest_at",
    )


def token_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of each document's tokens and of the text that they decode to."""
    vocabulary = vocabulary or default_vocabulary()
    encoded = bpe.encode_texts(_table(spark, folder, "documents"), vocabulary, keep=["doc_id"])
    hashed = encoded.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), "tokens")
    decoded = bpe.decode_tokens(hashed, vocabulary, keep=["doc_id", "n_tokens", "ids_sha256"])
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def severity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """The expected severity of each document's toxicity."""
    documents = _table(spark, folder, "documents")
    model = toxicity.fit_severity(documents, _table(spark, folder, "labels"))
    return toxicity.grade_severity(documents, model, keep=["doc_id"])


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of each document, and its number of links."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document among 24, and among 25."""
    documents, tree = _table(spark, folder, "documents"), sharding.shard_tree(SHARDS)
    content = F.coalesce(F.col("text"), F.lit(""))
    measures = [
        (F.octet_length(content) + 8).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        sharding.descend(sharding.grown(tree, SHARDS), F.col("doc_id")).alias("grown_shard"),
    ]
    placed = sharding.place(documents, tree, "doc_id", *measures)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def personal_data_places(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds addresses, numbers and other identifiers of people."""
    return personal_data.personal_data_report(_table(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near-equal vectors of each vector, and its number of links."""
    return embedding_links.embedding_links(_table(spark, folder, "embeddings"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each vector, and how closely the clusters lie."""
    return clustering.cluster_vectors(_table(spark, folder, "embeddings"))


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most words with each benchmark item."""
    return lexical_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to others that repeat them, and a digest of the rest."""
    found = repeated_lines.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
