"""Approximate reports against exact answers computed independently in DuckDB."""

import math
import os

import pytest

import compare
from ordermart import jobs
from ordermart.sql_checks import BULK_RETAIL_ORDERS_SQL, FACT

DATA = os.environ["TEST_DATA_DIR"]
WITH_FACT = "WITH " + ",\n".join(FACT) + "\n"


@pytest.fixture(scope="module")
def medium():
    return os.path.join(DATA, "sf0.01")


@pytest.fixture(scope="module")
def duck_medium(medium):
    return compare.duck(medium)


def _close(est, exact, tol):
    return abs(est - exact) <= tol * exact + 1e-9


def test_distinct_buyers_daily(spark, medium, duck_medium):
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duck_medium.sql(WITH_FACT + """
        SELECT CAST(order_date AS DATE), category, count(DISTINCT buyer_org_id), count(*)
        FROM inc GROUP BY 1, 2""").fetchall()}
    got = {(r["day"], r["category"]): (r["buyers_est"], r["lines"])
           for r in jobs.approx_distinct_buyers_daily(spark, medium).collect()}
    assert set(got) == set(exact)
    for k, (buyers, lines) in exact.items():
        assert got[k][1] == lines
        assert _close(got[k][0], buyers, 0.05), (k, got[k], buyers)


def test_distinct_buyers_per_seller(spark, medium, duck_medium):
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duck_medium.sql(WITH_FACT + """
        SELECT seller_org_id, order_month, count(DISTINCT buyer_org_id), count(DISTINCT order_id)
        FROM inc WHERE seller_org_id IS NOT NULL GROUP BY 1, 2""").fetchall()}
    got = {(r["seller_org_id"], r["order_month"]): (r["buyers_est"], r["orders"])
           for r in jobs.approx_distinct_buyers_per_seller(spark, medium).collect()}
    assert set(got) == set(exact)
    for k, (buyers, orders) in exact.items():
        assert got[k][1] == orders
        assert _close(got[k][0], buyers, 0.05), (k, got[k], buyers)


def test_order_value_quantiles(spark, medium, duck_medium):
    rows = duck_medium.sql(WITH_FACT + "SELECT DISTINCT order_month, order_id FROM inc").fetchall()
    values = {r[0]: r[1] for r in duck_medium.sql(BULK_RETAIL_ORDERS_SQL).fetchall()}
    by_month = {}
    for month, order_id in rows:
        by_month.setdefault(month, []).append(values[order_id])
    got = {r["order_month"]: r for r in jobs.approx_order_value_quantiles(spark, medium).collect()}
    assert set(got) == set(by_month)
    for month, vals in by_month.items():
        vals.sort()
        assert got[month]["orders"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = vals[max(0, math.ceil(q * len(vals)) - 1)]
            assert _close(got[month][col], exact, 0.02), (month, col, got[month][col], exact)
