"""Clean-up of old table versions and shortening of change logs, with readers at work."""

import os

import pytest

from ordermart.sources import sinks
from ordermart.streaming import changelog


def test_clean_up_keeps_latest_held_and_shared_files(spark, scratch):
    target = f"{scratch}/wh/t"
    for month in (1, 2, 3, 4):
        sinks.publish(spark.range(month).selectExpr("id", f"{month} AS ym"), target, part_col="ym", keep=lambda m, month=month: m < month)
    sinks.publish(spark.range(9).selectExpr("id", "5 AS ym"), target, part_col="ym")  # uses none of the earlier files
    names = sinks.versions(spark, target)
    with sinks.hold(spark, target, names[1]) as reader:
        assert sinks.clean_up(spark, target, keep=1) == []
        assert sinks.versions(spark, target) == [names[1], names[4]]
        assert reader.count() == 3  # months 1 and 2, listed but not read before the clean-up
    assert sinks.read_table(spark, target).count() == 9
    sinks.clean_up(spark, target, keep=1)
    assert sinks.versions(spark, target) == names[4:]
    files = [f for _, _, fs in os.walk(target) for f in fs if f.endswith(".parquet")]
    assert files and sinks.read_table(spark, target).count() == 9
    assert len([d for d, _, _ in os.walk(target) if "/ym=" in d]) == 1


def test_clean_up_reports_what_other_runs_wrote(spark, scratch, monkeypatch):
    target = f"{scratch}/wh/t"
    for n in (1, 2):
        sinks.publish(spark.range(n), target)
    monkeypatch.setattr(sinks, "_OWN", set())
    left = sinks.clean_up(spark, target, keep=1)
    assert len(left) == 1 and os.path.isdir(left[0])
    assert sinks.read_table(spark, target).count() == 2


def test_shortened_log(spark, scratch):
    log = f"{scratch}/log"

    def write(batch, *rows):
        changelog.write_batch(spark.createDataFrame(list(rows), "k string, v long"), batch, log)

    def now():
        return sorted((r.k, r.v) for r in changelog.current(spark, log, ["k"]).collect())

    for batch in range(6):
        write(batch, ("all", batch), (f"k{batch}", batch))
    want = now()
    for _ in range(2):
        changelog.shorten(spark, log, ["k"], longest=3)
        assert now() == want
    # Readers start at the completed batch; a stream that has read nothing yet gets every key from there on.
    later = spark.read.parquet(log).where("_batch >= 4")
    assert {r.k for r in later.collect()} == {k for k, _ in want}
    write(5, ("all", 50), ("k5", 5))  # the last batch is repeated after a failure
    write(6, ("k0", 60))
    assert now() == sorted({**dict(want), "all": 50, "k0": 60}.items())


@pytest.mark.parametrize("longest", [1, 50])
def test_short_logs_stay_as_they_are(spark, scratch, longest):
    changelog.write_batch(spark.createDataFrame([("a", 1)], "k string, v long"), 0, f"{scratch}/log")
    changelog.shorten(spark, f"{scratch}/log", ["k"], longest)
    assert os.listdir(f"{scratch}/log") and not os.path.exists(f"{scratch}/log/{changelog.COMPLETE}")
