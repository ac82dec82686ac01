"""Spark session settings the jobs are tuned for, and shared folders."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins from
# runtime sizes (broadcasting a side only when its measured size is under
# the threshold), splits skewed join partitions, and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", app: str = "ordermart", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session for local runs and tests; clusters configure their own."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


@contextmanager
def join_in_place(spark: SparkSession) -> Iterator[None]:
    """Let joins leave rows where they are if both sides are dealt alike by some of the join keys.

    Spark moves them once more by default, since few keys can mean uneven tasks. For
    joins on keys that are known to be even.
    """
    name = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def warehouse_dir(spark: SparkSession) -> str:
    """Folder under the session's warehouse where published tables live."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/ordermart"


def shared_scratch_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, else a scratch folder in the warehouse."""
    ckpt = spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/")
    return warehouse_dir(spark) + "/_scratch"


def stream_root(spark: SparkSession) -> str:
    """Where streams keep their folders: the same in every application, unlike the checkpoint folder that Spark names anew."""
    ckpt = spark.sparkContext.getCheckpointDir()
    return (ckpt.rstrip("/").rpartition("/")[0] if ckpt else shared_scratch_dir(spark)) + "/streams"
