"""Published tables: full rebuilds, the trailing-window refresh, and their layout."""

import dataclasses
import datetime as dt
import os
import re
import shutil
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

import compare
from ordermart import jobs, session
from ordermart.config import DEFAULT
from ordermart.plans import builds
from ordermart.sources import Sources, sinks
from ordermart.sources.schemas import SCHEMAS
from ordermart.sources.sinks import publish, read_table, served


def _rows(df):
    return compare.spark_rows(df.select(*sorted(df.columns)))


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_refresh_equals_rebuild_and_is_idempotent(spark, request, scratch, tables):
    """Also on the odd tables, where an order may have two live header versions with different times."""
    src = Sources(spark, request.getfixturevalue(tables))
    wh = os.path.join(scratch, "warehouse")
    builds.build_order_line_base(spark, src, wh)
    built = builds.build_order_line_fact(spark, src, wh)
    full = _rows(built)
    base_full = _rows(read_table(spark, f"{wh}/{builds.BASE}"))
    # The default cutoff falls inside a month, so the boundary month keeps some old rows.
    assert DEFAULT.refresh_cutoff.day > 1
    for _ in range(2):
        refreshed = builds.refresh_order_lines(spark, src, wh)
        assert _rows(refreshed) == full
        assert _rows(read_table(spark, f"{wh}/{builds.BASE}")) == base_full


def test_both_facts_share_one_move_of_the_lines(spark, sample, scratch):
    src = Sources(spark, sample)
    with builds.both_facts(spark, src, f"{scratch}/a") as (base, fact, lines):
        with session.join_in_place(spark):
            plan = lines._jdf.queryExecution().executedPlan().toString()
    # Nothing lies between the join and the lines that are kept: they don't move again.
    assert "Join" in plan.split("InMemoryTableScan")[0] and "Exchange" not in plan.split("InMemoryTableScan")[0]
    builds.build_order_line_base(spark, src, f"{scratch}/b")
    assert _rows(fact) == _rows(builds.build_order_line_fact(spark, src, f"{scratch}/b"))
    assert _rows(base) == _rows(read_table(spark, f"{scratch}/b/{builds.BASE}"))


def test_billing_mart_moves_wide_lines_once(spark, sample, scratch, monkeypatch):
    src, plans = Sources(spark, sample), []
    with builds.both_facts(spark, src, scratch) as (_, fact, _):
        pass
    monkeypatch.setattr(sinks, "publish", lambda df, path, **kw: plans.append(df._jdf.queryExecution().executedPlan().toString()) or publish(df, path, **kw))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        builds.build_monetization(spark, src, scratch, fact=fact)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(re.findall(r"Exchange hashpartitioning.*\n.*Project .*listing_title", plans[-1])) == 1


def _copy(src_folder, scratch):
    """A folder of sources in which tables are folders of files, so that files can be added."""
    folder = os.path.join(scratch, "sources")
    for name in SCHEMAS:
        os.makedirs(f"{folder}/{name}.parquet")
        source = f"{src_folder}/{name}.parquet"
        if os.path.isdir(source):
            shutil.copytree(source, f"{folder}/{name}.parquet", dirs_exist_ok=True)
        else:
            shutil.copy(source, f"{folder}/{name}.parquet/part-0.parquet")
    return folder


def _rebuilt(spark, folder, wh, cfg):
    builds.build_order_line_base(spark, Sources(spark, folder), wh, cfg)
    return _rows(builds.build_order_line_fact(spark, Sources(spark, folder), wh, cfg))


def _drop(spark, folder, wh, cfg):
    _rebuilt(spark, folder, wh, cfg)
    return read_table(spark, f"{wh}/{builds.FACT}").drop("partition_date")


def test_refresh_drops_rows_that_left_the_window(spark, sample, scratch):
    """A line whose order disappears from the sources vanishes from the refreshed window."""
    src = Sources(spark, sample)
    wh = os.path.join(scratch, "warehouse")
    builds.build_order_line_base(spark, src, wh)
    builds.build_order_line_fact(spark, src, wh)
    cutoff = DEFAULT.refresh_cutoff
    fact = read_table(spark, f"{wh}/{builds.FACT}")
    old_before = _rows(fact.filter(F.to_date("order_date") < F.lit(cutoff)))
    victim = (fact.filter(F.to_date("order_date") >= F.lit(cutoff))
              .agg(F.min("order_id")).first()[0])
    assert victim is not None
    headers = src["seller_orders"].filter(F.col("order_id") != victim)
    refreshed = builds.refresh_order_lines(spark, src.with_frames(seller_orders=headers), wh)
    assert refreshed.filter(F.col("order_id") == victim).count() == 0
    # Rows before the cutoff are never touched.
    assert _rows(refreshed.filter(F.to_date("order_date") < F.lit(cutoff))) == old_before


def test_fact_is_partitioned_by_month(spark, sample, scratch):
    src = Sources(spark, sample)
    wh = os.path.join(scratch, "warehouse")
    base = builds.build_order_line_base(spark, src, wh)
    parts = served(spark, f"{wh}/{builds.BASE}")["folders"]
    assert parts and all(re.fullmatch(rf"version=\w+/{builds.PART}=\d{{6}}", p) for p in parts)
    bad = base.filter(F.col(builds.PART) != F.year(F.to_date("order_date")) * 100 + F.month(F.to_date("order_date")))
    assert bad.count() == 0


def test_wide_lines_move_once(spark, sample, scratch, monkeypatch):
    """Completing the lines and laying them out by month is one move, by parts of months."""
    src, wh = Sources(spark, sample), os.path.join(scratch, "warehouse")
    plans, write = {}, sinks.publish

    def noted(df, target, *args, **kw):
        plans[os.path.basename(target)] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, target, *args, **kw)

    monkeypatch.setattr(sinks, "publish", noted)
    option = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(option)
    monkeypatch.setattr(builds, "join_in_place", lambda s: _without_broadcasts(s, session.join_in_place(s)))
    base = builds.build_order_line_base(spark, src, wh)
    fact = builds.build_order_line_fact(spark, src, wh, base=base)
    builds.build_full_fact(spark, src, wh, fact)
    for name in (builds.FACT, builds.FULL_FACT):
        moves = re.findall(r"\bExchange (\w+\(\w+)", plans[name])
        assert sorted(m.rpartition("(")[2] for m in moves) == ["__found_slot", "__slot"], plans[name]
    assert "rangepartitioning" not in plans[builds.BASE]
    assert spark.conf.get(option) == before


@contextmanager
def _without_broadcasts(spark, context):
    """Plan joins as for large tables."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with context:
        yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_date_filter_prunes_months(spark, sample, scratch):
    src = Sources(spark, sample)
    wh = os.path.join(scratch, "warehouse")
    builds.build_order_line_base(spark, src, wh)
    cfg = dataclasses.replace(DEFAULT, as_of=dt.date(2026, 3, 1))
    plan = (read_table(spark, f"{wh}/{builds.BASE}")
            .filter(F.col(builds.PART) >= F.lit(cfg.refresh_cutoff.year * 100 + cfg.refresh_cutoff.month))
            ._jdf.queryExecution().executedPlan().toString())
    assert "PartitionFilters: [isnotnull(order_ym" in plan


def _files(path):
    return sorted(os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet"))


def test_downstream_build_reuses_fact_only_for_equal_sources_and_settings(spark, sample, scratch):
    folder = os.path.join(scratch, "sources")
    shutil.copytree(sample, folder)
    target = f"{jobs._warehouse(spark, folder)}/{builds.FACT}"
    jobs.order_line_full_fact(spark, folder)
    first = served(spark, target)
    summary = _rows(jobs.org_summary_build(spark, folder))
    assert served(spark, target) == first
    # Other settings build their own fact, and the first settings don't get it back.
    other = dataclasses.replace(DEFAULT, as_of=dt.date(2025, 1, 1))
    jobs.order_line_full_fact(spark, folder, other)
    assert _rows(jobs.org_summary_build(spark, folder)) == summary
    # A changed source file makes the next downstream build rebuild the fact.
    second = served(spark, target)
    some_file = next(f for f in _files(folder) if "tax_lines.parquet" in f)
    os.utime(some_file, (os.path.getatime(some_file), os.path.getmtime(some_file) + 60))
    jobs.monetization_mart_build(spark, folder)
    assert served(spark, target) != second


def _months(spark, months, value):
    return spark.createDataFrame([(m, dt.datetime(m // 100, m % 100, d), value) for m in months for d in (5, 20)],
                                 "order_ym int, day timestamp_ntz, value string")


def test_full_publish_drops_vanished_months(spark, scratch):
    target = f"{scratch}/t"
    publish(_months(spark, [202401, 202402], "old"), target, part_col="order_ym")
    publish(_months(spark, [202402], "new"), target, part_col="order_ym")
    assert {(r.order_ym, r.value) for r in read_table(spark, target).collect()} == {(202402, "new")}
    assert publish(_months(spark, [202402], "new").limit(0), target, part_col="order_ym").collect() == []


def test_window_after_a_stopped_build(spark, scratch, monkeypatch):
    """A build that stops before it switches readers leaves no trace in later results."""
    target = f"{scratch}/t"
    publish(_months(spark, [202401, 202402, 202403], "old"), target, part_col="order_ym")
    with monkeypatch.context() as stopped:
        stopped.setattr(sinks, "_serve", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            publish(_months(spark, [202401, 202402, 202403], "stopped"), target, part_col="order_ym")
    reader = read_table(spark, target)
    for _ in range(2):
        sinks.replace_window(_months(spark, [202402], "new"), target, "order_ym", "day", dt.date(2024, 2, 10))
        got = sorted((r.order_ym, r.day.day, r.value) for r in read_table(spark, target).collect())
        assert got == [(202401, 5, "old"), (202401, 20, "old"), (202402, 5, "old"), (202402, 20, "new")]
    assert reader.count() == 6  # a reader keeps the version it started with


def test_a_release_shows_all_its_tables_or_none(spark, scratch):
    tables = [f"{scratch}/{name}" for name in "ab"]
    for target in tables:
        publish(spark.range(1), target)
    with pytest.raises(ZeroDivisionError), sinks.release(spark, scratch):
        publish(spark.range(2), tables[0])
        1 / 0
    assert [read_table(spark, t).count() for t in tables] == [1, 1]
    with sinks.release(spark, scratch):
        assert publish(spark.range(3), tables[0]).count() == 3
        with ThreadPoolExecutor(1) as others:
            assert others.submit(lambda: read_table(spark, tables[0]).count()).result() == 1
        publish(spark.range(3), tables[1])
    assert [read_table(spark, t).count() for t in tables] == [3, 3]


def test_builds_at_once(spark, sample):
    names = ["order_line_base_build", "order_line_fact_build", "order_line_refresh"]
    with ThreadPoolExecutor(3) as pool:
        made = list(pool.map(lambda name: getattr(jobs, name)(spark, sample).count(), names))
    assert len(set(made)) == 1


def test_plain_table_helpers(spark, scratch):
    rows = spark.range(3)
    for _ in range(2):
        sinks.create_table(rows, f"{scratch}/p")
    sinks.append_rows(rows, f"{scratch}/p")
    table = spark.read.parquet(f"{scratch}/p")
    assert table.count() == 6 and sinks.keep_rows(table, F.col("id") == 1).count() == 4
    assert not sinks.drop_staging(spark, f"{scratch}/p") and table.count() == 6


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_built_fact_agrees_with_the_standalone_jobs(spark, request, tables):
    """Each column of the published fact equals the job that computes it alone (those match DuckDB)."""
    folder = request.getfixturevalue(tables)
    fact = jobs.order_line_full_fact(spark, folder)
    pieces = {
        "exclusion_flags": ["include"],
        "true_category_buyer": ["true_category_buyer"],
        "new_repeat_weekly": ["buyer_overall_newrep", "buyer_seller_newrep", "seller_overall_newrep"],
        "new_repeat_monthly": ["buyer_month_newrep", "buyer_cat_month_newrep"],
        "invoice_reconciliation": ["invoice_amount", "invoiced_qty"],
        "shipment_value_allocation": ["invoiced_value", "logistics_charge"],
    }
    for name, cols in pieces.items():
        alone = getattr(jobs, name)(spark, folder).select("order_line_id", *cols)
        assert compare.spark_rows(fact.select("order_line_id", *cols)) == \
            compare.spark_rows(alone.join(fact.select("order_line_id"), "order_line_id", "left_semi")), name
