"""Streaming jobs resume from their checkpoint and tolerate replayed batches."""

import os
from dataclasses import replace

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import compare
from ordermart import jobs
from ordermart.config import DEFAULT
from ordermart.session import stream_root
from ordermart.sources import Sources
from ordermart.streaming import changelog
from ordermart.streaming import jobs as sjobs

KEYS = ["entity_type", "entity_id"]


def _split_log(spark, sample, folder):
    """Write the state log as two files, the second held back for a later run."""
    log = Sources(spark, sample)["state_transitions"]
    part = F.pmod(F.xxhash64("entity_id", "new_state"), F.lit(2))
    first, second = log.filter(part == 0), log.filter(part == 1)
    first.coalesce(1).write.parquet(os.path.join(folder, "held", "a"))
    second.coalesce(1).write.parquet(os.path.join(folder, "held", "b"))
    return log


def _move_in(folder, name):
    """Expose one held-back file to the stream's source folder."""
    src_dir = os.path.join(folder, "held", name)
    os.makedirs(os.path.join(folder, "source"), exist_ok=True)
    for f in os.listdir(src_dir):
        if f.endswith(".parquet"):
            os.link(os.path.join(src_dir, f), os.path.join(folder, "source", f"{name}-{f}"))


def test_resume_from_checkpoint_equals_one_run(spark, sample, scratch):
    log = _split_log(spark, sample, scratch)
    ckpt, table = os.path.join(scratch, "ckpt"), os.path.join(scratch, "table")
    stream = lambda: sjobs.entity_state(sjobs.read_stream(spark, os.path.join(scratch, "source"), "state_transitions"))
    _move_in(scratch, "a")
    sjobs.run(stream(), table, ckpt, KEYS)
    _move_in(scratch, "b")
    sjobs.run(stream(), table, ckpt, KEYS)
    want = compare.spark_rows(sjobs.entity_state_result(sjobs.entity_state(log)))
    got = lambda: compare.spark_rows(sjobs.entity_state_result(changelog.current(spark, table, KEYS)))
    assert got() == want
    # A run with no new files changes nothing.
    sjobs.run(stream(), table, ckpt, KEYS)
    assert got() == want


def test_replayed_batch_writes_the_same_rows(spark, scratch):
    table = os.path.join(scratch, "log")
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    changelog.write_batch(df, 0, table)
    changelog.write_batch(spark.createDataFrame([("a", 3)], "k string, v int"), 1, table)
    changelog.write_batch(spark.createDataFrame([("a", 3)], "k string, v int"), 1, table)   # replay
    rows = sorted(tuple(r) for r in changelog.current(spark, table, ["k"]).collect())
    assert rows == [("a", 3), ("b", 2)]


def test_jobs_resume_with_new_files(spark, sample, scratch):
    """Two runs with new rows between them equal one run over all rows."""
    log = spark.read.parquet(f"{sample}/state_transitions.parquet")
    first = F.xxhash64("entity_id", "created_at") % 2 == 0
    twice, once = f"{scratch}/twice", f"{scratch}/once"
    log.write.parquet(f"{once}/state_transitions.parquet")
    streams = [jobs.order_state_stream_latest, jobs.shipment_sla_breach_stream]
    for part in (first, ~first | first.isNull()):
        log.where(part).write.mode("append").parquet(f"{twice}/state_transitions.parquet")
        resumed = [sorted(map(str, job(spark, twice).collect())) for job in streams]
    assert resumed == [sorted(map(str, job(spark, once).collect())) for job in streams]


def test_replaced_file_and_changed_settings_start_over(spark, sample, scratch):
    """A table replaced under the same name is read again, and other settings don't meet old state."""
    rows = spark.read.parquet(f"{sample}/seller_orders.parquet").toArrow()
    path = f"{scratch}/seller_orders.parquet"
    pq.write_table(rows, path)
    hours = lambda cfg=DEFAULT: {r.hour for r in jobs.hourly_order_stream(spark, scratch, cfg).collect()}
    local = hours()
    assert hours(replace(DEFAULT, local_offset_seconds=0)) != local
    assert jobs.order_headers_upsert_stream(spark, scratch).count() > 10
    pq.write_table(rows.slice(0, 10), path)
    assert jobs.order_headers_upsert_stream(spark, scratch).count() <= 10
    assert len(hours()) <= 10 < len(local)


def test_streams_stay_where_they_are_after_a_restart(spark):
    """Setting the checkpoint folder makes Spark draw a new subfolder, as each application does."""
    before, drawn = stream_root(spark), spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    assert spark.sparkContext.getCheckpointDir() != drawn and stream_root(spark) == before
