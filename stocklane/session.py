"""Session helpers: a configured local session for tools and tests, and the shared folder
for intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "stocklane") -> SparkSession:
    """A session with adaptive execution on, the UI off and zoneless UTC timestamps."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Intermediate tables written to cut lineage go below it, so every executor can read
    them after a restart. Raises when the session has none: a machine-local fallback would
    break on a cluster.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return d.rstrip("/")


#: Files and folders that this process named, and may remove again.
_OWN: set[str] = set()


def own_path(path: str) -> str:
    """``path``, remembered as one that this process is about to make."""
    _OWN.add(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path below the checkpoint root, unique to this call."""
    return own_path(f"{checkpoint_root(spark)}/stocklane-{name}-{uuid.uuid4().hex[:12]}")


def drop_scratch(spark: SparkSession, path: str) -> None:
    """Remove what this process made under a path that it named; any other path raises."""
    _OWN.remove(path)
    fs, found = file_system(spark, path)
    fs.delete(found, True)


#: Ids are random text, which this codec packs a third smaller than the default does.
CODEC = "zstd"
#: A task writes into so many folders at once; only if its rows belong to more does it sort them.
FOLDERS_AT_ONCE = 64


def write_by(df: DataFrame, columns: list[str], path: str, mode: str = "error", **options: str) -> None:
    """Store ``df`` as Parquet, in one folder for each combination of some columns' values.

    By default Spark sorts all rows of a task first, which spills to disk where they are many."""
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    usual = conf.get(setting)
    conf.set(setting, str(FOLDERS_AT_ONCE))
    try:
        df.write.mode(mode).options(compression=CODEC, **options).partitionBy(*columns).parquet(path)
    finally:
        conf.set(setting, usual)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as its object."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found
