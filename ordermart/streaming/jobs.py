"""Streaming jobs over the source tables.

``read_stream`` opens a source as a stream of files; each ``*_state``
function declares the stateful aggregation; ``run`` drives it into a keyed
change log; each ``*_result`` turns the current log into the published
shape.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.config import DEFAULT, Settings
from ordermart.functions import to_local
from ordermart.operators.orders import HEADER_COLUMNS, LINE_COLUMNS
from ordermart.sources.schemas import SCHEMAS
from ordermart.streaming import changelog


def read_stream(spark: SparkSession, path: str, table: str, base_path: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A source table read as a stream of Parquet files with its declared schema.

    ``path`` is a folder of files, or a glob naming them; ``base_path`` is
    the folder a glob is relative to.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run(state: DataFrame, table: str, checkpoint: str, keys: Sequence[str], on_batch=None) -> None:
    """Process everything available into the keyed change log, then stop.

    Resumes from ``checkpoint`` when it exists. ``on_batch(df, batch_id)``
    runs extra idempotent side effects per batch.
    """
    def sink(df: DataFrame, batch_id: int) -> None:
        changelog.write_batch(df, batch_id, table)
        if on_batch is not None:
            on_batch(df, batch_id)

    q = (state.writeStream.outputMode("update").foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    changelog.shorten(state.sparkSession, table, keys)


def _nulls_last(*cols: str) -> list[Column]:
    """Sort keys that order NULLs after values when compared inside a struct."""
    return [F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(f"k_{c}") for c in cols]


# --------------------------------------------------------- latest entity state

def entity_state(log: DataFrame) -> DataFrame:
    timed = log.filter(F.col("created_at").isNotNull())
    return timed.groupBy("entity_type", "entity_id").agg(
        F.max(F.struct("created_at", "new_state")).alias("latest"),
        F.collect_set(F.struct("new_state", "created_at")).alias("rows"),
        F.min("created_at").alias("first_at"))


def entity_state_result(current: DataFrame) -> DataFrame:
    return current.select("entity_type", "entity_id", F.col("latest.new_state").alias("state"),
                          F.col("latest.created_at").alias("state_at"),
                          F.size("rows").cast("long").alias("transitions"), "first_at")


# ------------------------------------------------------------- hourly orders

def order_hours_state(headers: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Per order: every (local hour, buyer) it was seen with, and its current live header."""
    hour = F.date_trunc("hour", to_local("created_at", cfg.local_offset_seconds)).cast("timestamp_ntz")
    live = F.col("current_active") == 1
    header = F.struct(*_nulls_last("order_status", "buyer_id", "seller_id", "order_type",
                                   "total_order_sp_paise", "extra_data"),
                      hour.alias("hour"), F.col("total_order_sp_paise").alias("value"))
    return headers.groupBy("order_id").agg(
        F.collect_set(F.struct(hour.alias("hour"), F.col("buyer_id").alias("buyer_id"))).alias("seen"),
        F.min(F.when(live, header)).alias("header"))


def order_hours_result(current: DataFrame) -> DataFrame:
    seen = current.select("order_id", F.explode("seen").alias("s")).select(
        "order_id", "s.hour", "s.buyer_id")
    counts = seen.groupBy("hour").agg(F.count_distinct("order_id").alias("orders"),
                                      F.count_distinct("buyer_id").alias("buyers"))
    value = (current.filter(F.col("header").isNotNull())
             .groupBy(F.col("header.hour").alias("hour"))
             .agg((F.sum("header.value") / F.lit(100.0)).alias("__value")))
    return counts.join(value, "hour", "left").select(
        "hour", "orders", "buyers", F.coalesce("__value", F.lit(0.0)).alias("live_value"))


# --------------------------------------------------------------- SLA breaches

def transit_state(log: DataFrame) -> DataFrame:
    timed = log.filter((F.col("entity_type") == "SHIPMENT_GROUP") & F.col("created_at").isNotNull())
    return timed.groupBy(F.col("entity_id").alias("shipment_group_id")).agg(
        F.min(F.when(F.col("new_state") == "SHIPMENT_IN_TRANSIT", F.col("created_at"))).alias("first_in_transit"),
        F.min(F.when(F.col("new_state") == "SHIPMENT_DELIVERED", F.col("created_at"))).alias("first_delivered"))


def sla_breaches(state: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    hours = (F.unix_micros("first_delivered") - F.unix_micros("first_in_transit")) / F.lit(3_600_000_000.0)
    return (state.filter(F.col("first_in_transit").isNotNull() & F.col("first_delivered").isNotNull())
            .withColumn("hours", hours).filter(F.col("hours") > F.lit(cfg.sla_hours))
            .select("shipment_group_id", "first_in_transit", "first_delivered", "hours"))


def alert_new_breaches(alerts: str, cfg: Settings = DEFAULT):
    """A per-batch side effect appending shipments that breach for the first time."""
    def on_batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        breaches = sla_breaches(df, cfg)
        if batch_id > 0:
            # a declared schema, since no earlier batch may have had a breach
            seen = (spark.read.schema(f"shipment_group_id string, {changelog.BATCH} long").parquet(alerts)
                    .filter(F.col(changelog.BATCH) < batch_id))
            breaches = breaches.join(seen.select("shipment_group_id"), "shipment_group_id", "left_anti")
        changelog.write_batch(breaches, batch_id, alerts)
    return on_batch


# ------------------------------------------------------------------ upserts

def current_version_state(rows: DataFrame, key: str, sort_cols: Sequence[str],
                          columns: Sequence[str]) -> DataFrame:
    """Per key, the smallest live row by ``sort_cols`` (NULLs last), all columns kept."""
    live = rows.filter(F.col("current_active") == 1)
    best = F.struct(*_nulls_last(*sort_cols), F.struct(*columns).alias("row"))
    return live.groupBy(key).agg(F.min(best).alias("best"))


def current_version_result(current: DataFrame, columns: Sequence[str]) -> DataFrame:
    return current.select(*[F.col(f"best.row.{c}").alias(c) for c in columns])


LINE_SORT = ["order_line_sp_paise", "units", "per_unit_sp_paise", "created_at", "listing_id",
             "order_line_status", "properties", "seller_order_id", "sales_unit_id"]
HEADER_SORT = ["order_status", "buyer_id", "seller_id", "order_type", "total_order_sp_paise",
               "extra_data", "created_at"]
STREAM_LINE_COLUMNS = LINE_COLUMNS
STREAM_HEADER_COLUMNS = HEADER_COLUMNS
