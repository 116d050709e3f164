"""Session helpers: time zone, checkpoint folder and per-run scratch space.

Jobs cut lineage and keep streaming state in the shared folder the cluster
names in ``spark.checkpoint.dir``. Only when that is unset (a laptop or a
test) is a private folder created and registered.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Render and parse zone-less times as UTC, as all stored times are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, created privately only when unset."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not re.match(r"local(\[[^]]*\])?$", master):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors of {master} share")
    local = tempfile.mkdtemp(prefix="ridewatch-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint folder for one run's tables."""
    return f"{checkpoint_dir(spark)}/ridewatch/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table once and read it back: later steps neither recompute it nor lose it with an executor."""
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_for_now(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``stored``, for a large table that is deleted once the block that uses it ends.

    Whatever is derived from the table has to be written within the block.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    yield df.sparkSession.read.schema(df.schema).parquet(path)
    folder = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


# Settings for large clusters: start with many shuffle partitions and let AQE
# coalesce them to ~256 MB each, split skewed join partitions, read files in
# 256 MB splits, and keep streaming state in RocksDB with changelog
# checkpoints so large state neither lives on the JVM heap nor is rewritten
# whole at every commit.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "ridewatch", master: str | None = None,
                  shuffle_partitions: int | None = None, cluster: bool = False) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE on, no UI).

    ``cluster=True`` adds ``CLUSTER_SETTINGS`` for runs over very large
    tables; settings already given to the builder's environment win.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if cluster:
        for key, value in CLUSTER_SETTINGS.items():
            builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
