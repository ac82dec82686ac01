"""First and last orders per buyer and seller grain, new or repeat flags, bulk or retail.

All seven grains are functions of (buyer, seller, category, business unit),
so included lines are reduced once to that key with a partial aggregation;
each grain is then a small aggregation of the reduced table. Lines get
their grains back through one join with the distinct key table, instead of
seven windows, which could not split the largest sellers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.config import DEFAULT, Settings
from ordermart.functions import week_label
from ordermart.sources.sinks import materialize

KEY = ["buyer_org_id", "seller_org_id", "category", "business_unit"]
# (grain, first key, second key or None, column prefix in the fact)
GRAINS = [
    ("buyer", "buyer_org_id", None, "buyer"),
    ("buyer_seller", "buyer_org_id", "seller_org_id", "buyer_seller"),
    ("buyer_category", "buyer_org_id", "category", "buyer_cat"),
    ("buyer_bu", "buyer_org_id", "business_unit", "buyer_bu"),
    ("seller", "seller_org_id", None, "seller"),
    ("seller_category", "seller_org_id", "category", "seller_cat"),
    ("seller_bu", "seller_org_id", "business_unit", "seller_bu"),
]
WEEKLY_FLAGS = {"buyer": "buyer_overall_newrep", "buyer_seller": "buyer_seller_newrep",
                "buyer_category": "buyer_cat_newrep", "buyer_bu": "buyer_bu_newrep",
                "seller": "seller_overall_newrep", "seller_category": "seller_cat_newrep",
                "seller_bu": "seller_bu_newrep"}
MONTHLY_FLAGS = {"buyer": "buyer_month_newrep", "buyer_seller": "buyer_seller_month_newrep",
                 "buyer_category": "buyer_cat_month_newrep", "buyer_bu": "buyer_bu_month_newrep"}


def _reduced(included: DataFrame, ts: str) -> DataFrame:
    return included.groupBy(*KEY).agg(F.min(ts).alias("__first"), F.max(ts).alias("__last"))


def _grain(reduced: DataFrame, first: str, second: str | None) -> DataFrame:
    keys = [first] + ([second] if second else [])
    rows = reduced
    for k in keys:
        rows = rows.filter(F.col(k).isNotNull())
    return rows.groupBy(*keys).agg(F.min("__first").alias("first_order_at"),
                                   F.max("__last").alias("last_order_at"))


def first_last_order_dates(included: DataFrame, ts: str = "order_date_time") -> DataFrame:
    """Long table (grain, org_id, other_key, first_order_at, last_order_at) over included lines."""
    reduced = _reduced(included, ts)
    parts = []
    for grain, first, second, _ in GRAINS:
        g = _grain(reduced, first, second)
        parts.append(g.select(
            F.lit(grain).alias("grain"), F.col(first).alias("org_id"),
            (F.col(second) if second else F.lit(None).cast("string")).alias("other_key"),
            "first_order_at", "last_order_at"))
    return reduce(DataFrame.unionByName, parts)


def with_first_last(lines: DataFrame, included: DataFrame, ts: str = "order_date_time",
                    grains: tuple[str, ...] | None = None) -> DataFrame:
    """Attach <prefix>_first_order_date / <prefix>_last_order_date of the grains to every line.

    NULL key parts never match, so such lines get NULL dates. ``grains``
    limits the work to some grains (all seven by default). The reduced table is
    written once, since every grain reads it.
    """
    chosen = [g for g in GRAINS if grains is None or g[0] in grains]
    key = [k for k in KEY if any(k in (g[1], g[2]) for g in chosen)]
    reduced = materialize(included.groupBy(*key).agg(F.min(ts).alias("__first"), F.max(ts).alias("__last")), "order-groups")
    keys = lines.select(*key).distinct()
    for grain, first, second, prefix in chosen:
        g = _grain(reduced, first, second).withColumnsRenamed(
            {"first_order_at": f"{prefix}_first_order_date", "last_order_at": f"{prefix}_last_order_date"})
        keys = keys.join(g, [first] + ([second] if second else []), "left")
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__k_{k}")) for k in key])
    keyed = keys.withColumnsRenamed({k: f"__k_{k}" for k in key})
    return lines.join(keyed, cond, "left").drop(*[f"__k_{k}" for k in key])


def newrep_columns(ts: str = "order_date_time", grains: tuple[str, ...] | None = None) -> dict[str, Column]:
    """Weekly flags for all seven grains and monthly flags for the four buyer grains.

    Weeks are calendar year plus ISO week without overrides. A missing group
    makes buyer grains 'New' and seller grains 'Repeat'.
    """
    cols: dict[str, Column] = {}
    line_wk = week_label(ts)
    line_month = F.trunc(F.to_date(ts), "month")
    for grain, _, _, prefix in GRAINS:
        if grains is not None and grain not in grains:
            continue
        first = F.col(f"{prefix}_first_order_date")
        missing = "New" if grain.startswith("buyer") else "Repeat"
        cols[WEEKLY_FLAGS[grain]] = (F.when(first.isNull(), F.lit(missing))
                                     .when(week_label(first) == line_wk, F.lit("New"))
                                     .otherwise(F.lit("Repeat")))
        if grain in MONTHLY_FLAGS:
            cols[MONTHLY_FLAGS[grain]] = (F.when(first.isNull(), F.lit("New"))
                                          .when(F.trunc(F.to_date(first), "month") == line_month, F.lit("New"))
                                          .otherwise(F.lit("Repeat")))
    return cols


def order_bulk_retail(lines: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Per order: order_gmv over all its lines and 'Bulk' above the threshold, decided in paise."""
    per_order = lines.groupBy("order_id").agg(F.sum("total_line_paise").alias("__paise"))
    return per_order.select(
        "order_id", (F.col("__paise") / F.lit(100.0)).alias("order_gmv"),
        F.when(F.col("__paise") > F.lit(cfg.bulk_threshold_paise), F.lit("Bulk"))
        .otherwise(F.lit("Retail")).alias("bulk_retail"))
