"""Refreshes of the organisation summary and the billing mart, and the run that publishes all tables."""

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

import compare
from ordermart import jobs
from ordermart.config import DEFAULT
from ordermart.plans import builds
from ordermart.sources import Sources, sinks

LATER = dataclasses.replace(DEFAULT, as_of=dt.date(2027, 1, 20))


@pytest.fixture(scope="module")
def built(spark, odd, tmp_path_factory):
    """The published tables of the odd sources, the sources, and their warehouse."""
    wh = str(tmp_path_factory.mktemp("warehouse"))
    src = Sources(spark, odd)
    totals = builds.build_all(spark, src, wh, lambda: "one")
    return src, wh, totals


def rows(df):
    return compare.spark_rows(df.select(*sorted(df.columns)))


def table(spark, wh, name):
    return sinks.read_table(spark, f"{wh}/{name}")


def test_all_tables_at_once(spark, built):
    src, wh, totals = built
    found = {r.table_name: r for r in totals.collect()}
    assert set(found) == {"org_profile", "order_line_base", "order_line_fact", "org_summary", "monetization_mart"}
    base = table(spark, wh, builds.BASE)
    paise = base.where("include IS NULL").agg(F.sum("total_line_paise")).first()[0]
    assert found["order_line_base"][1:] == found["order_line_fact"][1:] == (base.count(), base.count(), paise / 100)
    assert found["monetization_mart"].included_gmv == paise / 100
    orgs = src["orgs"].select("org_id").distinct().count()
    assert found["org_profile"][1:] == (orgs, None, None) and found["org_summary"].row_count == orgs


def test_nothing_appears_when_totals_disagree_or_sources_change(spark, built, monkeypatch):
    src, wh, _ = built
    before = {name: sinks.served(spark, f"{wh}/{name}") for name in (builds.BASE, builds.FACT, builds.PROFILE, builds.SUMMARY, builds.MART)}
    versions = iter("ab")
    with pytest.raises(RuntimeError):
        builds.build_all(spark, src, wh, lambda: next(versions))
    with monkeypatch.context() as wrong:
        wrong.setattr(builds, "monetization_mart", lambda fact, *_: fact.limit(1))
        with pytest.raises(builds.TotalsDisagree):
            builds.build_all(spark, src, wh, lambda: "same")
    assert before == {name: sinks.served(spark, f"{wh}/{name}") for name in before}


def test_summary_refresh_replaces_recent_activity_only(spark, built):
    src, wh, _ = built
    fact, full = table(spark, wh, builds.FACT), table(spark, wh, builds.SUMMARY)
    assert full.where("buyer_orders_last_30days IS NOT NULL").count() > 0
    want = rows(builds.org_summary(table(spark, wh, builds.PROFILE), fact, src["listings"], LATER).drop("gstin_value"))
    for _ in range(2):
        got = builds.refresh_org_summary(spark, wh, fact, LATER)
        assert got.columns == full.columns
        assert rows(got.drop("buyer_tag", "top60_mapped_city", "top60_tag", "gstin_value")) == want
    # Half a year on nobody has recent orders: NULL, neither 0 nor the old figures.
    idle = builds.refresh_org_summary(spark, wh, fact, dataclasses.replace(DEFAULT, as_of=dt.date(2027, 7, 1)))
    assert idle.where("buyer_orders_last_30days IS NOT NULL OR seller_gmv_last_30days IS NOT NULL").count() == 0
    assert rows(idle.select("org_id", "buyer_gmv_till_date")) == rows(full.select("org_id", "buyer_gmv_till_date"))


def test_mart_refresh_equals_rebuild(spark, built):
    src, wh, _ = built
    fact, full = table(spark, wh, builds.FACT), rows(table(spark, wh, builds.MART))
    for _ in range(2):
        assert rows(builds.refresh_monetization(spark, src, wh, fact)) == full


def test_mart_refresh_drops_excluded_lines_in_the_window_only(spark, built):
    src, wh, _ = built
    fact, mart = table(spark, wh, builds.FACT), table(spark, wh, builds.MART)
    recent = F.to_date("order_date") >= F.lit(DEFAULT.refresh_cutoff)
    assert mart.where(recent).count() > 0 and mart.where(~recent).count() > 0
    old = rows(mart.where(~recent))
    got = builds.refresh_monetization(spark, src, wh, fact.withColumn("include", F.lit("NO")))
    assert rows(got) == old


def test_line_refresh_writes_rows_where_they_are(spark, built, monkeypatch):
    """The wide rows of the window aren't moved once more just to lay out their files."""
    src, wh, _ = built
    plans, publish = [], sinks.publish

    def noted(df, *args, **kw):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return publish(df, *args, **kw)

    monkeypatch.setattr(sinks, "publish", noted)
    builds.refresh_order_lines(spark, src, wh)
    assert len(plans) >= 2
    assert not [p for p in plans if "rangepartitioning" in p]


@pytest.mark.parametrize("name", ["monetization_mart_refresh", "org_summary_refresh"])
def test_refresh_without_published_tables_builds_them(spark, sample, name):
    full = {"monetization_mart_refresh": jobs.monetization_mart_build, "org_summary_refresh": jobs.org_summary_build}[name]
    got = getattr(jobs, name)(spark, sample).drop("order_date")
    assert rows(got) == rows(full(spark, sample))
    assert rows(getattr(jobs, name)(spark, sample).drop("order_date")) == rows(got)
