"""Published tables: full rebuilds, the trailing-window refresh, and their layouts.

Table layout under a warehouse folder:

* ``order_line_base`` and ``order_line_fact``: Parquet, partitioned by the
  local order month (``order_ym``, an integer yyyyMM), and ordered by order
  date inside each task. The join that completes the lines deals them by parts
  of months, so each task writes few, well-filled files whose row groups carry
  narrow date ranges (date filters prune both partitions and row groups). The
  refresh rewrites only the months its window touches.
* ``monetization_mart``: Parquet, partitioned by the same month.
* ``org_profile``: ORC; ``org_summary``: Parquet.
* Each build adds a version and switches readers to it once it is complete
  (``ordermart/sources/sinks.py``). ``build_all`` switches all five tables at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.config import DEFAULT, Settings
from ordermart.functions import epoch_ms_to_local_date
from ordermart.operators import cohorts, descriptions, integrity, invoices, monetization, orgs, shipments
from ordermart.operators.orders import amount_columns, live_order_headers
from ordermart.operators.relational import left_join_on_key
from ordermart.plans import facts, history
from ordermart.session import join_in_place
from ordermart.sources import sinks

BASE, FACT, PROFILE, SUMMARY, MART = (
    "order_line_base", "order_line_fact", "org_profile", "org_summary", "monetization_mart")
FULL_FACT, LISTS, REJECTED, SOURCE_CHECKS, LOGISTICS, CONTROL_TOTALS = (
    "order_line_full_fact", "mapping_lists", "mapping_lists_rejected", "source_checks", "logistics_totals", "control_totals")
PART = "order_ym"
# The sources that the base and enriched facts are built from.
FACT_SOURCES = ["order_lines", "seller_orders", "orgs", "listings", "state_transitions", "tax_lines",
                "fulfillment_items", "shipment_groups", "invoices", "invoice_lines"]


def _path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def _with_part(df: DataFrame) -> DataFrame:
    day = F.to_date("order_date")
    return df.withColumn(PART, F.year(day) * F.lit(100) + F.month(day))


def _by_date(df: DataFrame) -> DataFrame:
    """Order each task's rows by month and date where they are; lines of an order stay together."""
    return df.sortWithinPartitions(PART, "order_date", "order_id", "order_line_id")


def _publish_lines(lines: DataFrame, path: str, built_from: str | None = None) -> DataFrame:
    """Publish lines by month. They come from ``facts.with_line_columns``, so they are dealt by month already."""
    with join_in_place(lines.sparkSession):
        return sinks.publish(_by_date(lines.drop(facts.SLOT)), path, part_col=PART, built_from=built_from)


# ------------------------------------------------------------------ base fact

def order_line_base(src, cfg: Settings = DEFAULT, **kw) -> DataFrame:
    """Every column of the base fact, one row per base line."""
    return _with_part(facts.fact_lines(src, cfg, shipments=True, category_buyer=True, **kw))


def report_source_defects(src, warehouse: str) -> DataFrame:
    return sinks.publish(integrity.source_integrity_checks(src), _path(warehouse, SOURCE_CHECKS))


def build_order_line_base(spark: SparkSession, src, warehouse: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Report the defects of the sources, then build the base fact."""
    report_source_defects(src, warehouse)
    return _publish_lines(order_line_base(src, cfg), _path(warehouse, BASE))


# --------------------------------------------------------------- enriched fact

NARROW = ["order_line_id", "order_id", "order_date", "buyer_org_id", "seller_org_id", "category", "business_unit",
          "order_date_time", "include", "total_line_paise", "num_of_items", "lines_in_shipment",
          "invoiced_value"]
FACT_ONLY_DROP = ["seller_bu_first_order_date"]


def enrichment(base: DataFrame, invoice_lines: DataFrame, cfg: Settings = DEFAULT,
               history: DataFrame | None = None) -> DataFrame:
    """Per-line enrichment columns computed on a narrow projection of the base.

    ``history``: the lines first and last orders are taken from (``base`` by
    default). Steps shuffle only the narrow columns: once by order, for invoice
    totals, bulk/retail and the invoice-line count, and once for the
    join with the distinct (buyer, seller, category, unit) keys for the seven
    first/last grains.
    """
    narrow = base.select(*NARROW)
    df = with_invoice_totals(narrow, invoices.invoice_line_totals(invoice_lines))
    order_paise = F.sum("total_line_paise").over(Window.partitionBy("order_id"))
    df = df.withColumns(invoices.reconciliation_columns()).withColumn(
        "bulk_retail", F.when(order_paise > F.lit(cfg.bulk_threshold_paise), F.lit("Bulk"))
        .otherwise(F.lit("Retail")))
    hist = history if history is not None else narrow
    df = cohorts.with_first_last(df, facts.included(hist))
    df = df.withColumns(cohorts.newrep_columns())
    return df.drop(*[c for c in NARROW if c not in ("order_line_id", "order_id", "order_date")], "amount", "qty", "__has_totals",
                   *FACT_ONLY_DROP)


def with_invoice_totals(lines: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach ``amount``, ``qty`` and ``__has_totals``; ``totals`` has one row per order line.

    The totals go to the lines of their order, not the lines to the totals: lines that
    lie beside others of their order take far less room on the way. An order has at most a few
    hundred lines.
    """
    found = lines.select("order_line_id", "order_id").join(totals, "order_line_id")
    of_order = found.groupBy("order_id").agg(F.map_from_entries(F.collect_list(
        F.struct("order_line_id", F.struct("amount", "qty")))).alias("__totals"))
    own = F.try_element_at("__totals", F.col("order_line_id"))
    return lines.join(of_order, "order_id", "left").withColumns({
        "amount": own["amount"], "qty": own["qty"], "__has_totals": own.isNotNull()}).drop("__totals")


def order_line_fact(base: DataFrame, invoice_lines: DataFrame, cfg: Settings = DEFAULT,
                    history: DataFrame | None = None, in_place: DataFrame | None = None) -> DataFrame:
    """The enriched fact: every base column plus the enrichment, one row per line.

    The enrichment is written first: its joins must not share the plan of a join in place.
    ``in_place``: the lines of ``base`` as ``facts.kept_in_place`` holds them, to be completed there.
    """
    return facts.with_line_columns(in_place if in_place is not None else base, sinks.materialize(enrichment(base, invoice_lines, cfg, history), "enrichment"))


def build_order_line_fact(spark: SparkSession, src, warehouse: str, cfg: Settings = DEFAULT,
                          base: DataFrame | None = None, built_from: str | None = None) -> DataFrame:
    """Enrich ``base``, by default the published one; ``built_from`` is stored with the table."""
    base = base if base is not None else sinks.read_table(spark, _path(warehouse, BASE))
    fact = order_line_fact(base, src["invoice_lines"], cfg)
    return _publish_lines(fact, _path(warehouse, FACT), built_from)


@contextmanager
def both_facts(spark: SparkSession, src, warehouse: str, cfg: Settings = DEFAULT,
               built_from: str | None = None) -> Iterator[tuple[DataFrame, DataFrame, DataFrame]]:
    """Build the base and the enriched fact; the wide lines move once for both.

    Gives both published tables, and until the block ends the enriched lines in place, for
    further columns.
    """
    with facts.kept_in_place(order_line_base(src, cfg, by_slot=True)) as lines:
        base = _publish_lines(lines.withColumns(amount_columns()), _path(warehouse, BASE))
        enriched = order_line_fact(base, src["invoice_lines"], cfg, in_place=lines)
        yield base, _publish_lines(enriched, _path(warehouse, FACT), built_from), enriched


# --------------------------------------------------------- descriptive columns

def build_mapping_lists(spark: SparkSession, src, warehouse: str) -> DataFrame:
    """Publish the valid entries of the hand-kept lists, one partition per list, and the rejected rows."""
    entries, rejected = descriptions.mapping_entries(src["mappings"])
    sinks.publish(rejected, _path(warehouse, REJECTED))
    return sinks.publish(entries, _path(warehouse, LISTS), part_col="mapping")


def build_full_fact(spark: SparkSession, src, warehouse: str, fact: DataFrame, in_place: DataFrame | None = None) -> DataFrame:
    """The enriched fact with every descriptive column attached; ``in_place``: its lines as ``both_facts`` gives them."""
    described = descriptions.line_descriptions(
        fact, build_mapping_lists(spark, src, warehouse),
        descriptions.order_routes(src["fulfillment_lines"], src["org_units"]),
        descriptions.latest_weights(src["logistics_catalogue"]))
    full = facts.with_line_columns(in_place if in_place is not None else fact, sinks.materialize(described, "descriptions"))
    return _publish_lines(full, _path(warehouse, FULL_FACT))


# ------------------------------------------------------------------ refresh

def _window_sources(src, cfg: Settings, since: dt.date):
    """Sources restricted to orders whose local order day is on or after ``since``.

    The order time is that of the live header version the fact uses, so an
    order with several live versions is placed in the window exactly as a
    full rebuild places it. All versions of those orders and of their lines are
    kept, since the choice of the current version reads them. The ids are written
    once, and every other table is cut down to them before it is grouped or sorted.
    """
    start = cfg.local_midnight_as_utc(since)
    orders = sinks.materialize(live_order_headers(src["seller_orders"]).filter(
        F.col("created_at") >= _utc_literal(start)).select("order_id"), "window-orders")

    def rows(table: str, column: str, ids: DataFrame) -> DataFrame:
        return src[table].join(ids.toDF(column), column, "left_semi").select(src[table].columns)

    lines = sinks.materialize(rows("order_lines", "seller_order_id", orders).select("order_line_id").distinct(), "window-lines")
    items = rows("fulfillment_items", "order_line_id", lines)
    shipped = sinks.materialize(items.select("shipment_group_id").distinct(), "window-shipments")
    return src.with_frames(
        seller_orders=rows("seller_orders", "order_id", orders), order_lines=rows("order_lines", "order_line_id", lines),
        tax_lines=rows("tax_lines", "taxable_entity_id", lines), fulfillment_items=items,
        shipment_groups=rows("shipment_groups", "shipment_group_id", shipped), invoices=rows("invoices", "shipment_group_id", shipped),
        state_transitions=rows("state_transitions", "entity_id", orders.union(shipped)))


def _utc_literal(naive_utc: dt.datetime):
    """A timestamp literal for a UTC instant, whatever the session time zone."""
    return F.expr(f"TIMESTAMP'{naive_utc.isoformat(sep=' ')}+00:00'")


def refresh_order_lines(spark: SparkSession, src, warehouse: str, cfg: Settings = DEFAULT,
                        built_from: str | None = None) -> DataFrame:
    """Recompute the trailing window of the base and enriched facts and swap it in.

    One local-date rule decides both what is deleted and what is inserted, and
    both facts change together. History aggregates (first orders per category,
    first and last per grain, lines per shipment) cover all orders: those before the
    window come from the last run, see ``ordermart/plans/history.py``.
    ``built_from`` names the inputs; it is kept with the fact if that was built from the same.
    """
    cutoff = cfg.refresh_cutoff
    files = history.source_files(spark, src)
    published = served_from(spark, warehouse, FACT)
    past = history.stored(spark, src, warehouse, cfg, files, sinks.read_table(spark, _path(warehouse, BASE)))
    if past is None and built_from and published == built_from:
        past = history.of_lines(sinks.read_table(spark, _path(warehouse, FACT)), cutoff)
    past = past or history.from_sources(src, cfg, cutoff)
    older = sinks.materialize(past.order_times(cfg), "older-orders")
    fresh = sinks.materialize(order_line_base(_window_sources(src, cfg, past.before), cfg, older=older,
                                              older_shipments=past.shipments), "window")
    all_times = fresh.select(older.columns).unionByName(older)
    with sinks.release(spark, warehouse):
        sinks.replace_window(fresh, _path(warehouse, BASE), PART, "order_date", cutoff, arrange=_by_date)
        window = fresh.filter(F.to_date("order_date") >= F.lit(cutoff))
        fact = sinks.replace_window(order_line_fact(window, src["invoice_lines"], cfg, history=all_times), _path(warehouse, FACT),
                                    PART, "order_date", cutoff, arrange=_by_date,
                                    built_from=built_from if published == built_from else None)
        if files is not None and not past.kept:
            history.store(spark, warehouse, past if past.before == cutoff else past.with_lines(fresh, cutoff), files, cfg)
    return fact


def served_from(spark: SparkSession, warehouse: str, table: str) -> str | None:
    """What a published table was built from, if that is known."""
    return (sinks.served(spark, _path(warehouse, table)) or {}).get("built_from")


# ------------------------------------------------------------ organisations

def org_profile(src, cfg: Settings = DEFAULT) -> DataFrame:
    attrs = orgs.org_attributes(src["orgs"], cfg)
    addr = orgs.head_office_addresses(src["orgs"]).select("org_id", "city", "state", "pincode")
    status = orgs.selling_status(src["org_prefs"])
    category = orgs.selling_category(status, cfg)
    product = orgs.product_category(attrs, src["org_prefs"]).select(
        "org_id", "inferred_product_category", "product_category")
    return (attrs.join(addr, "org_id", "left").join(status, "org_id", "left")
            .join(category, "org_id", "left").join(product, "org_id", "left"))


def build_org_profile(spark: SparkSession, src, warehouse: str, cfg: Settings = DEFAULT) -> DataFrame:
    return sinks.publish(org_profile(src, cfg), _path(warehouse, PROFILE), fmt="orc")


def org_lifetime_activity(orgs_df: DataFrame, included: DataFrame) -> DataFrame:
    """Lifetime buyer and seller activity per org; NULL (not 0) without activity."""
    per_order = included.groupBy("order_id", "buyer_org_id", "seller_org_id").agg(
        F.min("order_date_time").alias("__t"), F.sum("total_line_paise").alias("__paise"),
        F.min("rts").alias("__rts"))
    buyer = per_order.groupBy(F.col("buyer_org_id").alias("org_id")).agg(
        F.min("__t").alias("first_buyer_order"), F.max("__t").alias("last_buyer_order"),
        F.count(F.lit(1)).alias("buyer_orders_till_date"),
        (F.sum("__paise") / F.lit(100.0)).alias("buyer_gmv_till_date"))
    seller = per_order.groupBy(F.col("seller_org_id").alias("org_id")).agg(
        F.min("__t").alias("first_seller_order"), F.max("__t").alias("last_seller_order"),
        F.count(F.lit(1)).alias("seller_orders_till_date"),
        (F.sum("__paise") / F.lit(100.0)).alias("seller_gmv_till_date"),
        F.min("__rts").alias("first_seller_rts"))
    return orgs_df.select("org_id").join(buyer, "org_id", "left").join(seller, "org_id", "left")


def org_recent_activity(orgs_df: DataFrame, included: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Orders and GMV per org over lines strictly after as_of minus ``recent_days`` (local)."""
    since = cfg.as_of_local_midnight - dt.timedelta(days=cfg.recent_days)
    recent = included.filter(F.col("order_date_time") > F.lit(since).cast("timestamp_ntz"))
    per_order = recent.groupBy("order_id", "buyer_org_id", "seller_org_id").agg(
        F.sum("total_line_paise").alias("__paise"))
    out = orgs_df.select("org_id")
    for role in ("buyer", "seller"):
        agg = per_order.groupBy(F.col(f"{role}_org_id").alias("org_id")).agg(
            F.count(F.lit(1)).alias(f"{role}_orders_last_30days"),
            (F.sum("__paise") / F.lit(100.0)).alias(f"{role}_gmv_last_30days"))
        out = out.join(agg, "org_id", "left")
    return out


SUMMARY_PROFILE_COLUMNS = ["org_id", "org_name", "status", "city", "state", "is_selling_enabled"]


def org_summary(profile: DataFrame, fact: DataFrame, listings: DataFrame,
                cfg: Settings = DEFAULT) -> DataFrame:
    inc = facts.included(fact)
    life = org_lifetime_activity(profile, inc)
    recent = org_recent_activity(profile, inc, cfg)
    stats = orgs.listing_stats(listings)
    base = profile.drop("pref_product_category", "inferred_product_category").withColumn(
        "selling_enabled_date", epoch_ms_to_local_date("selling_enabled_time", cfg.local_offset_seconds))
    return (base.join(life, "org_id", "left").join(recent, "org_id", "left")
            .join(stats, "org_id", "left"))


def build_org_summary(spark: SparkSession, src, warehouse: str, cfg: Settings = DEFAULT,
                      fact: DataFrame | None = None, profile: DataFrame | None = None) -> DataFrame:
    """Summarise ``profile`` and ``fact``, by default the published ones, and tag organisations by the mapping lists."""
    profile = profile if profile is not None else sinks.read_table(spark, _path(warehouse, PROFILE))
    fact = fact if fact is not None else sinks.read_table(spark, _path(warehouse, FACT))
    summary = descriptions.with_org_tags(org_summary(profile, fact, src["listings"], cfg), build_mapping_lists(spark, src, warehouse))
    return sinks.publish(summary, _path(warehouse, SUMMARY))


def refresh_org_summary(spark: SparkSession, warehouse: str, fact: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Replace the recent activity in the published summary by that in ``fact``; every other column stays.

    Organisations without recent orders get NULLs. Only the months that reach
    into the recent days are read.
    """
    published = sinks.read_table(spark, _path(warehouse, SUMMARY))
    since = cfg.as_of - dt.timedelta(days=cfg.recent_days + 1)
    recent = org_recent_activity(published, facts.included(fact.filter(F.col(PART) >= since.year * 100 + since.month)), cfg)
    kept = published.drop(*[c for c in recent.columns if c != "org_id"])
    return sinks.publish(kept.join(recent, "org_id", "left").select(published.columns), _path(warehouse, SUMMARY))


# --------------------------------------------------------------- monetization

def monetization_mart(fact: DataFrame, commissions: DataFrame, logistics: DataFrame,
                      invoice_lines: DataFrame, units: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Commission and logistics billing rows of included lines.

    The included line count per order is taken on the line grain, before
    the commission and logistics joins can repeat lines. ``units`` has the
    identity of each order's ship-from unit.
    """
    inc = facts.included(fact).withColumn("total_lines", monetization.included_lines_per_order())
    orders_with_lines = invoice_lines.select("order_id").distinct().withColumn("__tag", F.lit(True))
    inc = inc.join(orders_with_lines, "order_id", "left").withColumn(
        "platform_invoice_tag", F.when(F.col("__tag"), F.lit("Yes")).otherwise(F.lit("No"))).drop("__tag")
    inc = inc.withColumns(monetization.billing_context_columns())
    resolved = monetization.commission_resolution(inc, commissions)
    roles = billing_roles(inc, logistics, cfg, "order_id")
    combos = resolved.join(roles, "order_line_id", "inner")
    carried = inc.select(
        "order_line_id", "order_id", "platform_invoice_tag", "total_lines",
        "order_month",
        "delivered_month", "bulk_retail", "category", "total_line_amount", "invoiced_value",
        F.col("sg_amount").alias("mis_order_level_invoice"),
        F.col("logistics_charge").alias("line_level_logistics_charge"),
        "order_status", "order_line_status", "order_date", "first_shipped_date", "delivered_date",
        "listing_id", "listing_title", "business_unit", "brand", "shipment_group_id",
        "buyer_org_id", "seller_org_id", PART)
    # By order too: the lines lie by order already, so only the narrower side moves.
    return carried.join(units, "order_id", "left").join(combos, ["order_id", "order_line_id"], "inner")


def billing_roles(inc: DataFrame, logistics: DataFrame, cfg: Settings = DEFAULT, *carried: str) -> DataFrame:
    """One row per (included line, logistics party pair of its shipment); NULLs without one. ``carried``: columns to keep."""
    lines = inc.select("order_line_id", "shipment_group_id", "buyer_org_id", "seller_org_id", *carried)
    df = left_join_on_key(lines, "shipment_group_id", logistics)
    return df.withColumns(monetization.billing_role_columns(cfg)).select(
        "order_line_id", "log_billed_to", "log_billed_by", "logistics_issued_by", "logistics_billed_to",
        F.col("logistics_amount").alias("order_level_logistics_charge"), *carried)


def stage_logistics_totals(src, warehouse: str) -> DataFrame:
    """Publish the live logistics charges per shipment, payer and issuer."""
    return sinks.publish(shipments.logistics_by_party(src["shipment_groups"], src["invoices"]), _path(warehouse, LOGISTICS))


def _staged_mart(spark: SparkSession, src, warehouse: str, cfg: Settings, fact: DataFrame,
                 write: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Stage logistics totals and exploded commissions, write the mart of ``fact``, drop the exploded lines."""
    staged = sinks.stage(monetization.commission_lines(src["order_commissions"], cfg), "commission-lines")
    units = descriptions.ship_from_units(descriptions.order_routes(src["fulfillment_lines"], src["org_units"]), src["org_units"])
    mart = monetization_mart(fact, spark.read.parquet(staged), stage_logistics_totals(src, warehouse), src["invoice_lines"], units, cfg)
    with join_in_place(spark):
        out = write(mart)
    sinks.drop_staging(spark, staged)
    return out


def build_monetization(spark: SparkSession, src, warehouse: str, cfg: Settings = DEFAULT,
                       fact: DataFrame | None = None) -> DataFrame:
    """Build the mart from ``fact``, by default the published one."""
    fact = fact if fact is not None else sinks.read_table(spark, _path(warehouse, FACT))
    return _staged_mart(spark, src, warehouse, cfg, fact, lambda mart: sinks.publish(mart, _path(warehouse, MART), part_col=PART))


def refresh_monetization(spark: SparkSession, src, warehouse: str, fact: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Replace all mart rows of the lines in the trailing window by those that ``fact`` gives now.

    A line has one row per commission and logistics party, so whole days are
    replaced, not single rows; lines that no longer count as real business lose theirs.
    """
    cutoff = cfg.refresh_cutoff
    window = fact.filter((F.col(PART) >= cutoff.year * 100 + cutoff.month) & (F.to_date("order_date") >= F.lit(cutoff)))
    return _staged_mart(spark, src, warehouse, cfg, window, lambda mart: sinks.replace_window(
        mart, _path(warehouse, MART), PART, "order_date", cutoff))


# ------------------------------------------------------------- all tables at once

class TotalsDisagree(ValueError):
    """Tables built from the same sources don't have the same lines or value."""


def control_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct lines and included value of each table; money is compared in whole paise."""
    def paise(amount: str) -> Column:
        return F.round(F.col(amount) * 100).cast("long")

    totals = []
    for name, df in tables.items():
        if "order_line_id" in df.columns:
            counts = F.col("include").isNull() if "include" in df.columns else F.lit(True)
            df = df.groupBy("order_line_id").agg(F.count(F.lit(1)).alias("rows"), F.max(F.when(counts, paise("total_line_amount"))).alias("paise"))
            row = df.agg(F.sum("rows"), F.count("order_line_id"), F.coalesce(F.sum("paise"), F.lit(0)))
        else:
            gmv = F.coalesce(F.sum(paise("seller_gmv_till_date")), F.lit(0)) if "seller_gmv_till_date" in df.columns else F.lit(None)
            row = df.agg(F.count(F.lit(1)), F.lit(None).cast("long"), gmv)
        rows, lines, value = row.columns
        totals.append(row.select(F.lit(name).alias("table_name"), F.coalesce(F.col(f"`{rows}`"), F.lit(0)).cast("long").alias("row_count"),
                                 F.col(f"`{lines}`").cast("long").alias("order_lines"), (F.col(f"`{value}`").cast("long") / F.lit(100.0)).alias("included_gmv")))
    return reduce(DataFrame.unionByName, totals)


def check_totals(totals: DataFrame) -> None:
    """Base and enriched fact must agree in everything, and the mart with both in value."""
    found = {row.table_name: row for row in totals.collect()}
    if found[BASE][1:] != found[FACT][1:] or found[MART].included_gmv != found[BASE].included_gmv:
        raise TotalsDisagree(str(found))


def build_all(spark: SparkSession, src, warehouse: str, source_version: Callable[[], str], cfg: Settings = DEFAULT) -> DataFrame:
    """Rebuild all five tables, publish them together with their control totals, and return the totals.

    The report on source defects comes first and stays, whatever happens next. If
    the totals disagree, or ``source_version`` differs after the builds, nothing is
    published and readers keep the former tables.
    """
    report_source_defects(src, warehouse)
    with sinks.release(spark, warehouse):
        version = source_version()
        profile = build_org_profile(spark, src, warehouse, cfg)
        with both_facts(spark, src, warehouse, cfg, version) as (base, fact, _):
            pass
        summary = build_org_summary(spark, src, warehouse, cfg, fact, profile)
        mart = build_monetization(spark, src, warehouse, cfg, fact)
        totals = sinks.publish(control_totals({PROFILE: profile, BASE: base, FACT: fact, SUMMARY: summary, MART: mart}),
                               _path(warehouse, CONTROL_TOTALS))
        check_totals(totals)
        if source_version() != version:
            raise RuntimeError("the sources changed during the run; nothing was published")
    return totals
