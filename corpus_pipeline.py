"""Cleans a corpus of documents and turns it into tokens.

Each stage takes the documents that the one before kept and returns those that it keeps: toxic
documents go, one document of each group of near duplicates stays, documents that contain benchmark
passages go, secrets are masked, and the texts are encoded. Between stages the documents are stored
in the session's checkpoint folder, so a stage that fails is repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklane.llm.bpe import encode_texts
from stocklane.llm.decontamination import remove_contaminated
from stocklane.llm.near_duplicates import drop_near_duplicates
from stocklane.llm.queries import default_vocabulary
from stocklane.llm.secrets import mask_secrets
from stocklane.llm.toxicity import fit_severity, remove_toxic
from stocklane.session import scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the severity model, fitted on the labelled ones, does not call toxic."""
    labels, labelled = spark.read.parquet(f"{sf_dir}/labels.parquet"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_toxic(docs, fit_severity(labelled, labels))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and all others."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not contain passages of the benchmark."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their secrets masked and ``n_chars`` counted anew."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with its id, language and source."""
    return encode_texts(docs, default_vocabulary(), keep=[c for c in ("doc_id", "lang", "source") if c in docs.columns])


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("secrets", without_secrets),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
