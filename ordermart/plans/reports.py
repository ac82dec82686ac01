"""Marketplace reports over fact lines.

Each report takes fact lines (see ``plans.facts.fact_lines``) and returns
one grouped table. Money is summed in integer paise and divided once, so
totals are exact and independent of summation order. Distinct order counts
first reduce lines to one row per (group, order), which keeps at most one
distinct aggregate per aggregation and avoids an Expand of the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.config import DEFAULT, Settings
from ordermart.functions import epoch_seconds, period_label
from ordermart.operators.orders import CANCEL_STATUSES


def _rupees(paise: Column | str) -> Column:
    p = F.col(paise) if isinstance(paise, str) else paise
    return p / F.lit(100.0)


def _per_order(lines: DataFrame, keys: list[str], **aggs: Column) -> DataFrame:
    """Reduce lines to one row per (keys, order_id), with line counts and paise sums."""
    return lines.groupBy(*keys, "order_id").agg(
        F.count(F.lit(1)).alias("__lines"),
        F.sum("total_line_paise").alias("__paise"),
        *[agg.alias(name) for name, agg in aggs.items()])


def _join_groups(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join two group tables on keys where NULL is a group value of its own."""
    r = right.withColumnsRenamed({k: f"__r_{k}" for k in keys})
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left").drop(*[f"__r_{k}" for k in keys])


def _safe_ratio(num: Column | str, den: Column | str) -> Column:
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d != 0, n.cast("double") / d)


def monthly_gmv_new_repeat(lines: DataFrame) -> DataFrame:
    """GMV, orders, buyers and lines by (order_month, category, buyer_month_newrep)."""
    keys = ["order_month", "category", "buyer_month_newrep"]
    per_order = _per_order(lines, keys, __buyer=F.first("buyer_org_id", ignorenulls=True))
    return per_order.groupBy(*keys).agg(
        _rupees(F.sum("__paise")).alias("gmv"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("__buyer").alias("buyers"),
        F.sum("__lines").alias("lines"))


def daily_gmv_by_category(lines: DataFrame) -> DataFrame:
    keys = ["day", "category"]
    df = lines.withColumn("day", F.to_date("order_date"))
    new_paise = F.when(F.col("new_total_line_amount") == 0, F.lit(0)).otherwise(F.col("total_line_paise"))
    per_order = _per_order(df, keys, __new=F.sum(new_paise), __units=F.sum("units"))
    return per_order.groupBy(*keys).agg(
        _rupees(F.sum("__paise")).alias("gmv"), _rupees(F.sum("__new")).alias("new_gmv"),
        F.count(F.lit(1)).alias("orders"), F.sum("__lines").alias("lines"),
        F.sum("__units").alias("units"))


def seller_weekly_scorecard(lines: DataFrame) -> DataFrame:
    """Needs the shipment columns (first_rto) on the lines."""
    keys = ["seller_org_id", "order_wk"]
    per_order = _per_order(lines, keys, __status=F.first("order_status"))
    orders = per_order.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"), _rupees(F.sum("__paise")).alias("gmv"),
        F.sum(F.col("__status").isin(*CANCEL_STATUSES).cast("long")).alias("cancelled_orders"),
        F.sum((F.col("__status") == "SELLER_ORDER_DELIVERED").cast("long")).alias("delivered_orders"))
    rto = (lines.filter(F.col("shipment_group_id").isNotNull() & F.col("first_rto").isNotNull())
           .groupBy(*keys).agg(F.count_distinct("shipment_group_id").alias("rto_shipments")))
    return _join_groups(orders, rto, keys).select(
        *keys, "orders", "gmv", "cancelled_orders", "delivered_orders",
        F.coalesce("rto_shipments", F.lit(0)).cast("long").alias("rto_shipments"),
        (F.col("cancelled_orders") / F.col("orders")).alias("cancel_rate"))


def buyer_cohort_retention(lines: DataFrame) -> DataFrame:
    """Needs buyer_first_order_date (buyer grain of the first/last table) on the lines."""
    df = lines.filter(F.col("buyer_org_id").isNotNull()).select(
        "buyer_org_id", "total_line_paise",
        period_label("buyer_first_order_date", "yyyy-MM").alias("cohort_month"),
        F.trunc(F.to_date("buyer_first_order_date"), "month").alias("__cohort_day"),
        F.trunc(F.to_date("order_date_time"), "month").alias("__month_day"))
    df = df.withColumn("months_since",
                       F.months_between("__month_day", "__cohort_day").cast("int"))
    # Activity per (cohort, months_since, buyer) first, so the hot buyer is one row per month.
    per_buyer = df.groupBy("cohort_month", "months_since", "buyer_org_id").agg(
        F.sum("total_line_paise").alias("__paise"))
    sizes = (df.select("cohort_month", "buyer_org_id").distinct()
             .groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_buyers")))
    activity = per_buyer.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_buyers"), _rupees(F.sum("__paise")).alias("gmv"))
    return activity.join(sizes, "cohort_month", "left").select(
        "cohort_month", "months_since", "cohort_buyers", "active_buyers", "gmv")


def delivery_lead_times(lines: DataFrame) -> DataFrame:
    hours = (epoch_seconds("delivered") - epoch_seconds("order_date_time")) / F.lit(3600.0)
    ships = (lines.filter(F.col("shipment_group_id").isNotNull() & F.col("delivered").isNotNull())
             .select("shipment_group_id", "seller_org_id", "order_month", hours.alias("hours"))
             .distinct())
    return ships.groupBy("seller_org_id", "order_month").agg(
        F.count(F.lit(1)).alias("delivered_shipments"),
        F.avg("hours").alias("avg_hours"), F.max("hours").alias("max_hours"))


def rto_rate_by_seller(lines: DataFrame) -> DataFrame:
    ships = (lines.filter(F.col("shipment_group_id").isNotNull() & F.col("first_shipped").isNotNull())
             .select("shipment_group_id", "seller_org_id", "order_month",
                     F.col("first_rto").isNotNull().alias("__returned"))
             .distinct())
    return ships.groupBy("seller_org_id", "order_month").agg(
        F.count(F.lit(1)).alias("shipped"),
        F.sum(F.col("__returned").cast("long")).alias("returned")).withColumn(
        "rto_rate", F.col("returned") / F.col("shipped"))


def cancellation_reasons_by_month(orders: DataFrame) -> DataFrame:
    """``orders``: live headers with order_date_time and cancel_reason."""
    cancelled = orders.filter(F.col("order_status").isin(*CANCEL_STATUSES))
    return cancelled.groupBy(
        period_label("order_date_time", "yyyy/MM").alias("month"), "order_status",
        F.col("cancel_reason").alias("reason"),
    ).agg(F.count(F.lit(1)).alias("orders"), _rupees(F.sum("total_order_sp_paise")).alias("value"))


def top_sellers_by_category_month(lines: DataFrame, top: int = 10) -> DataFrame:
    keys = ["order_month", "category", "seller_org_id"]
    per_order = _per_order(lines.filter(F.col("seller_org_id").isNotNull()), keys)
    sellers = per_order.groupBy(*keys).agg(
        F.sum("__paise").alias("__paise"), F.count(F.lit(1)).alias("orders"))
    w = Window.partitionBy("order_month", "category").orderBy(
        F.col("__paise").desc(), F.col("seller_org_id").asc())
    ranked = sellers.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("order_month", "category", F.col("rank").cast("int"), "seller_org_id",
                         _rupees("__paise").alias("gmv"), "orders")


def promoted_gmv_share(lines: DataFrame) -> DataFrame:
    promoted = F.col("is_promoted") == 1
    out = lines.groupBy("order_month").agg(
        F.sum("total_line_paise").alias("__paise"),
        F.coalesce(F.sum(F.when(promoted, F.col("total_line_paise"))), F.lit(0)).alias("__promoted"),
        F.sum(promoted.cast("long")).alias("promoted_lines"))
    return out.select("order_month", _rupees("__paise").alias("gmv"),
                      _rupees("__promoted").alias("promoted_gmv"), "promoted_lines",
                      _safe_ratio("__promoted", "__paise").alias("share"))


def payment_mode_mix(lines: DataFrame) -> DataFrame:
    keys = ["order_month", "payment_mode"]
    per_order = _per_order(lines, keys, __tag=F.max(F.col("prepayment_tag") == "PREPAYMENT"))
    return per_order.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.coalesce(F.col("__tag"), F.lit(False)).cast("long")).alias("prepaid_orders"),
        _rupees(F.sum("__paise")).alias("gmv"))


def gmv_by_buyer_state(lines: DataFrame) -> DataFrame:
    keys = ["order_month", "buyer_state"]
    per_order = _per_order(lines, keys, __buyer=F.first("buyer_org_id", ignorenulls=True))
    return per_order.groupBy(*keys).agg(
        _rupees(F.sum("__paise")).alias("gmv"), F.count(F.lit(1)).alias("orders"),
        F.count_distinct("__buyer").alias("buyers"))


def gst_summary_by_month(lines: DataFrame) -> DataFrame:
    out = lines.groupBy("order_month", "seller_state").agg(
        F.sum("order_line_sp_paise").alias("__taxable"),
        F.sum(F.coalesce(F.col("tax_paise"), F.lit(0))).alias("__tax"),
        F.sum(F.col("tax_paise").isNull().cast("long")).alias("untaxed_lines"),
        F.count(F.lit(1)).alias("lines"))
    return out.select("order_month", "seller_state", _rupees("__taxable").alias("taxable_value"),
                      _rupees("__tax").alias("tax"), "untaxed_lines", "lines",
                      _safe_ratio("__tax", "__taxable").alias("effective_rate"))


def approx_distinct_buyers_daily(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ sketches merge map-side, so large groups cost one sketch per task."""
    return lines.groupBy(F.to_date("order_date").alias("day"), "category").agg(
        F.approx_count_distinct("buyer_org_id", rsd).cast("double").alias("buyers_est"),
        F.count(F.lit(1)).alias("lines"))


def approx_distinct_buyers_per_seller(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    keys = ["seller_org_id", "order_month"]
    per_order = lines.filter(F.col("seller_org_id").isNotNull()).groupBy(*keys, "order_id").agg(
        F.first("buyer_org_id", ignorenulls=True).alias("__buyer"))
    return per_order.groupBy(*keys).agg(
        F.approx_count_distinct("__buyer", rsd).cast("double").alias("buyers_est"),
        F.count(F.lit(1)).alias("orders"))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """``orders``: one row per order with order_month and order_gmv."""
    q = F.percentile_approx("order_gmv", [0.5, 0.9, 0.99], accuracy)
    out = orders.groupBy("order_month").agg(F.count(F.lit(1)).alias("orders"), q.alias("__q"))
    return out.select("order_month", "orders", F.col("__q")[0].alias("p50"),
                      F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99"))


def heavy_hitter_listings(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Listings with at least ``min_share`` of a month's lines.

    Counts are exact: a grouped count combines map-side, so even the hottest
    listing costs one partial row per task.
    """
    df = lines.filter(F.col("listing_id").isNotNull())
    pairs = df.groupBy("order_month", "listing_id").agg(F.count(F.lit(1)).alias("__n"))
    months = pairs.groupBy("order_month").agg(F.sum("__n").alias("month_lines"))
    out = pairs.join(months, "order_month").filter(F.col("__n") >= F.col("month_lines") * F.lit(min_share))
    return out.select("order_month", "listing_id", F.col("__n").cast("double").alias("lines_est"),
                      "month_lines", (F.col("__n") / F.col("month_lines")).alias("share_est"))


def buyer_reorder_gaps(lines: DataFrame) -> DataFrame:
    """Order count, span and gaps between consecutive orders per buyer.

    Gaps are found inside (buyer, local day) windows, then between days over
    one row per (buyer, day), so no window ever holds all of a large
    buyer's orders. Together these are exactly the consecutive gaps.
    """
    orders = (lines.filter(F.col("buyer_org_id").isNotNull())
              .select("buyer_org_id", "order_id", "order_date_time").distinct()
              .withColumn("__day", F.to_date("order_date_time")))
    secs = epoch_seconds("order_date_time")
    w_day = Window.partitionBy("buyer_org_id", "__day").orderBy("order_date_time", "order_id")
    inner = orders.withColumn("__gap", secs - F.lag(secs).over(w_day))
    days = inner.groupBy("buyer_org_id", "__day").agg(
        F.count(F.lit(1)).alias("__n"), F.min("order_date_time").alias("__first"),
        F.max("order_date_time").alias("__last"), F.max("__gap").alias("__max_inner"))
    w_buyer = Window.partitionBy("buyer_org_id").orderBy("__day")
    days = days.withColumn(
        "__cross", epoch_seconds("__first") - F.lag(epoch_seconds("__last")).over(w_buyer))
    out = days.groupBy("buyer_org_id").agg(
        F.sum("__n").alias("orders"), F.min("__first").alias("first_order_at"),
        F.max("__last").alias("last_order_at"),
        F.greatest(F.max("__max_inner"), F.max("__cross")).alias("__max_gap"))
    span = epoch_seconds("last_order_at") - epoch_seconds("first_order_at")
    return out.select(
        "buyer_org_id", "orders", "first_order_at", "last_order_at",
        F.when(F.col("orders") > 1, span / F.lit(86400.0) / (F.col("orders") - 1)).alias("mean_gap_days"),
        F.when(F.col("orders") > 1, F.col("__max_gap") / F.lit(86400.0)).alias("max_gap_days"))


def unshipped_order_backlog(lines: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Ready-to-ship orders none of whose included lines has shipped yet."""
    per_order = lines.groupBy("order_id").agg(
        F.first("seller_org_id").alias("seller_org_id"), F.first("order_status").alias("__status"),
        F.first("rts").alias("rts"), F.count(F.lit(1)).alias("lines"),
        F.max(F.col("first_shipped").isNotNull()).alias("__shipped"))
    todo = per_order.filter((F.col("__status") == "SELLER_ORDER_RTS") & F.col("rts").isNotNull()
                            & ~F.col("__shipped"))
    return todo.select("order_id", "seller_org_id", "rts",
                       F.datediff(F.lit(cfg.as_of), F.to_date("rts")).cast("int").alias("age_days"),
                       "lines")


def commission_take_rate(commission_lines: DataFrame) -> DataFrame:
    """Commission over invoiced goods value per seller and creation month."""
    status = F.col("commission_line_status")
    live = commission_lines.filter(status.isNull() | ~status.isin("CANCELLED", "SUPERSEDED"))
    out = live.groupBy("sellerorgid", F.substring("createdat", 1, 7).alias("month")).agg(
        F.sum("commissionpaise").alias("commission_paise"),
        F.sum("invoicedamountinpaise").alias("invoiced_paise"),
        F.count(F.lit(1)).alias("lines"))
    return out.withColumn("take_rate", _safe_ratio("commission_paise", "invoiced_paise"))


def logistics_cost_share(lines: DataFrame, roles: DataFrame) -> DataFrame:
    """Logistics charges per month and paying party against the month's included GMV.

    ``lines``: included lines with order_month, shipment_group_id and
    total_line_paise; ``roles``: their logistics billing rows.
    """
    charges = (roles.filter(F.col("log_billed_to").isNotNull())
               .join(lines.select("order_line_id", "order_month", "shipment_group_id"), "order_line_id")
               .select("order_month", "shipment_group_id", "log_billed_to", "log_billed_by",
                       "logistics_billed_to", "order_level_logistics_charge").distinct())
    per_party = charges.groupBy("order_month", "logistics_billed_to").agg(
        F.sum("order_level_logistics_charge").alias("charge"),
        F.count_distinct("shipment_group_id").alias("shipments"))
    gmv = lines.groupBy("order_month").agg(F.sum("total_line_paise").alias("__paise"))
    out = per_party.join(gmv, "order_month", "left")
    return out.select("order_month", "logistics_billed_to", "charge", "shipments",
                      _rupees("__paise").alias("gmv"),
                      F.when(F.col("__paise") != 0, F.col("charge") / _rupees("__paise")).alias("share"))


def charged_lines(commission_lines: DataFrame) -> DataFrame:
    """Commission lines that are billed: neither cancelled nor superseded."""
    status = F.col("commission_line_status")
    return commission_lines.filter(status.isNull() | ~status.isin("CANCELLED", "SUPERSEDED"))


def commission_exceptions(lines: DataFrame, commission_lines: DataFrame) -> DataFrame:
    """Lines whose commission needs a look before invoices go out, one row per line and issue.

    'missing': a delivered line that neither its own nor an order-level charge
    covers; 'repeated': two charges or more; 'excluded': charged, but not among ``lines``,
    the included ones, or not known at all. ``lines`` holds order_line_id, order_id and delivered.
    """
    charged = charged_lines(commission_lines)
    per_line = charged.filter(F.col("orderlineid").isNotNull()).groupBy(F.col("orderlineid").alias("order_line_id")).agg(
        F.count(F.lit(1)).alias("charges"), F.sum("totalcommissionpaise").alias("__paise"))
    whole_orders = charged.filter(F.col("orderlineid").isNull()).select(
        F.col("orderid").alias("order_id"), F.lit(True).alias("__order_charged")).distinct()
    known = lines.join(whole_orders, "order_id", "left").select(
        "order_line_id", F.lit(True).alias("__included"), F.col("delivered").isNotNull().alias("__delivered"), "__order_charged")
    both = known.join(per_line, "order_line_id", "full")
    issues = F.array_compact(F.array(
        F.when(F.col("__delivered") & F.col("charges").isNull() & F.col("__order_charged").isNull(), F.lit("missing")),
        F.when(F.col("charges") > 1, F.lit("repeated")), F.when(F.col("__included").isNull(), F.lit("excluded"))))
    return both.select("order_line_id", F.explode(issues).alias("issue"), F.coalesce("charges", F.lit(0)).cast("long").alias("charges"),
                       F.coalesce(_rupees("__paise"), F.lit(0.0)).alias("amount"))


def freight_cost_by_lane(lines: DataFrame) -> DataFrame:
    """Freight per month and pair of states, and its cost per kilogram over shipments whose weight is known in full.

    ``lines`` are shipped lines with order_month, shipfrom_state, shipto_state,
    logistics_charge, units and unit_weight_gms. Lines are first summed per shipment
    and lane, so the look at the whole shipment sees one row per lane.
    """
    lane = ["order_month", "shipfrom_state", "shipto_state"]
    kg = F.col("units") * F.col("unit_weight_gms") / F.lit(1000.0)
    parts = lines.groupBy("shipment_group_id", *lane).agg(
        F.sum("logistics_charge").alias("__charge"), F.sum(kg).alias("__kg"), F.min(kg.isNotNull()).alias("__whole"))
    shipment = Window.partitionBy("shipment_group_id")
    weighed = F.min("__whole").over(shipment) & F.max(F.col("__charge").isNotNull()).over(shipment)
    sums = parts.withColumn("__weighed", weighed).groupBy(*lane).agg(
        F.count(F.lit(1)).alias("shipments"), F.sum("__charge").alias("charge"),
        F.count_if("__weighed").alias("weighed_shipments"), F.sum(F.when(F.col("__weighed"), F.col("__kg"))).alias("weight_kg"),
        F.sum(F.when(F.col("__weighed"), F.col("__charge"))).alias("__weighed_charge"))
    return sums.select(*lane, "shipments", "charge", "weighed_shipments", "weight_kg",
                       F.try_divide("__weighed_charge", "weight_kg").alias("charge_per_kg"))


UNIT_IDENTITY = ["legal_name", "trade_name", "gstin", "state_name"]


def seller_settlement_statement(mart: DataFrame, commission_lines: DataFrame) -> DataFrame:
    """What each seller unit is owed per month of delivery: goods less the commission and freight billed to it.

    Read from the billing mart, whose rows repeat a line per charge, so goods count
    once per order and shipment and freight once per issuer as well. An order-level
    commission takes the place of the line-level ones.
    """
    paise = F.round(F.col("mis_order_level_invoice") * 100).cast("long")
    goods = mart.filter(F.col("delivered_date").isNotNull()).select("order_id", "shipment_group_id", paise.alias("paise")).distinct()
    charge = F.round(F.col("order_level_logistics_charge") * 100).cast("long")
    freight = mart.filter(F.col("logistics_billed_to") == "Seller").select(
        "order_id", "shipment_group_id", "log_billed_by", charge.alias("paise")).distinct()
    whole_order = F.col("orderlineid").isNull()
    commission = charged_lines(commission_lines).groupBy(F.col("orderid").alias("order_id")).agg(
        F.when(F.max(whole_order), F.sum(F.when(whole_order, F.col("totalcommissionpaise"))))
        .otherwise(F.sum("totalcommissionpaise")).alias("commission"))
    unit = ["seller_org_unit_id", *UNIT_IDENTITY, F.col("unit_city").alias("city")]
    orders = mart.groupBy("order_id", "seller_org_id", *unit).agg(F.max("delivered_month").alias("month")).filter("month is not null")
    for name, part in (("goods", goods), ("logistics", freight)):
        orders = orders.join(part.groupBy("order_id").agg(F.sum("paise").alias(name)), "order_id", "left")
    orders = orders.join(commission, "order_id", "left").fillna(0, ["goods", "logistics", "commission"])
    totals = orders.groupBy("month", "seller_org_id", "seller_org_unit_id", *UNIT_IDENTITY, "city").agg(
        F.count(F.lit(1)).alias("orders"), *[F.sum(c).alias(c) for c in ("goods", "logistics", "commission")])
    return totals.select("month", "seller_org_id", "seller_org_unit_id", *UNIT_IDENTITY, "city", "orders",
                         *[_rupees(c).alias(c) for c in ("goods", "logistics", "commission")],
                         ((F.col("goods") - F.col("logistics") - F.col("commission")) / F.lit(100.0)).alias("net"))


def buyer_segment_activity(summary: DataFrame) -> DataFrame:
    """Organisations, buyers and their orders' value per buyer tag and top-city tier, untagged ones included."""
    def rupees(gmv: str) -> Column:
        return F.coalesce(F.sum(F.round(F.col(gmv) * 100).cast("long")) / F.lit(100.0), F.lit(0.0))

    return summary.groupBy("buyer_tag", "top60_tag").agg(
        F.count(F.lit(1)).alias("orgs"), F.count("first_buyer_order").alias("buyers"),
        F.count("buyer_orders_last_30days").alias("active_buyers"), rupees("buyer_gmv_till_date").alias("gmv_till_date"),
        rupees("buyer_gmv_last_30days").alias("gmv_last_30days"))
