"""A keyed table maintained as an append-only change log.

Every micro-batch writes the new values of the keys it touched into its own
partition (``_batch=<id>``) with a partition overwrite, so replaying a
batch after a failure produces the same files. The current table is the
newest row per key, taken at read time; writes cost only the batch, never
the whole table. ``shorten`` completes a batch with all keys, so that
readers can start there, however long the log has grown.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.sources import sinks

BATCH = "_batch"
COMPLETE = "_complete"  # names the batches that hold every key


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    (df.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(path))


def _batches(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(n.removeprefix(f"{BATCH}=")) for n in sinks.names_in(spark, path) if n.startswith(f"{BATCH}="))


def _newest(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return log.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def current(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Newest row of every key."""
    complete = sinks.names_in(spark, f"{path}/{COMPLETE}")
    log = spark.read.parquet(path)
    return _newest(log.filter(F.col(BATCH) >= int(complete[-1])) if complete else log, keys).drop(BATCH)


def shorten(spark: SparkSession, path: str, keys: Sequence[str], longest: int = 50) -> None:
    """Where readers would need more than ``longest`` batches, complete the last but one with all keys.

    The last batch may still be repeated after a failure, the one before it never.
    Its missing keys are added as new files, so a stream that reads the log and
    has fallen behind finds the newest row of every key from there on. A stop on the way leaves
    rows that are right, and the next run goes on.
    """
    complete = sinks.names_in(spark, f"{path}/{COMPLETE}")
    batches = [b for b in _batches(spark, path) if not complete or b >= int(complete[-1])]
    if len(batches) <= max(longest, 1):
        return
    last = batches[-2]
    older = _newest(spark.read.parquet(path).filter(F.col(BATCH).between(batches[0], last)), keys).filter(F.col(BATCH) < last)
    older.withColumn(BATCH, F.lit(last).cast("long")).write.mode("append").partitionBy(BATCH).parquet(path)
    sinks.write_file(spark, f"{path}/{COMPLETE}/{last:020d}", "")
