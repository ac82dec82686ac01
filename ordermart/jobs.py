"""Runnable jobs: one function per published table or report.

Every job takes a Spark session and the folder holding the raw source
tables (``<name>.parquet``), reads what it needs with declared schemas, and
returns the result as a DataFrame. Build jobs also write their tables (see
``plans.builds``); the rest are read-only.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.config import DEFAULT, Settings
from ordermart.functions import to_local
from ordermart.operators import (clusters, cohorts, descriptions, integrity, invoices, listings, monetization,
                                 orders, orgs, shipments)
from ordermart.plans import builds, facts, reports
from ordermart.session import stream_root, warehouse_dir
from ordermart.sources import Sources
from ordermart.sources import sinks
from ordermart.streaming import changelog
from ordermart.streaming import jobs as sjobs


def _src(spark: SparkSession, folder: str) -> Sources:
    return Sources(spark, folder)


# ---------------------------------------------------------------- order level

def live_order_headers(spark: SparkSession, folder: str) -> DataFrame:
    return orders.live_order_headers(_src(spark, folder)["seller_orders"])


def _base_lines(src: Sources) -> DataFrame:
    return orders.base_order_lines(orders.current_lines(src["order_lines"]),
                                   orders.live_order_headers(src["seller_orders"]))


def base_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _base_lines(_src(spark, folder))


def line_amounts(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    df = orders.with_line_amounts(_base_lines(src), orders.tax_per_line(src["tax_lines"]))
    return df.select("order_line_id", "per_unit_price", "order_line_amount", "tax_line_amount",
                     "total_line_amount", "new_total_line_amount")


def order_calendar(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    cal = orders.calendar_columns(cfg)
    return _base_lines(_src(spark, folder)).select(
        "order_line_id", *[cal[c].alias(c) for c in (
            "order_line_created_at", "order_line_created_date", "order_date_time", "order_date",
            "order_wk", "order_month", "partition_date")])


def order_milestones(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    return orders.order_milestones(_src(spark, folder)["state_transitions"], cfg)


def cancelled_order_gmv(spark: SparkSession, folder: str) -> DataFrame:
    return orders.cancelled_order_gmv(_src(spark, folder)["seller_orders"])


def _headers_with_milestones(src: Sources, cfg: Settings) -> DataFrame:
    headers = orders.live_order_headers(src["seller_orders"])
    return headers.join(orders.order_milestones(src["state_transitions"], cfg), "order_id", "left")


def payment_flags(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    df = _headers_with_milestones(_src(spark, folder), cfg)
    cols = orders.payment_columns()
    return df.select("order_id", cols["payment_mode"].alias("payment_mode"),
                     cols["prepayment_tag"].alias("prepayment_tag"))


def cancellation_details(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    df = _headers_with_milestones(_src(spark, folder), cfg)
    cols = orders.cancellation_columns()
    return df.select("order_id", *[cols[c].alias(c) for c in (
        "cancel_reason", "buyer_remarks", "cancellation_time", "cancelation_day")])


def promotion_flags(spark: SparkSession, folder: str) -> DataFrame:
    cols = orders.promotion_columns()
    return _base_lines(_src(spark, folder)).select(
        "order_line_id", cols["ad_group_id"].alias("ad_group_id"), cols["is_promoted"].alias("is_promoted"))


def cancellation_reasons_by_month(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    df = _headers_with_milestones(_src(spark, folder), cfg)
    df = df.withColumns({
        "order_date_time": to_local("created_at", cfg.local_offset_seconds),
        "cancel_reason": orders.cancellation_columns()["cancel_reason"]})
    return reports.cancellation_reasons_by_month(df)


def bulk_retail_orders(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    src = _src(spark, folder)
    df = orders.with_line_amounts(_base_lines(src), orders.tax_per_line(src["tax_lines"]))
    return cohorts.order_bulk_retail(df, cfg)


# ------------------------------------------------------------- listing / orgs

def line_listing_attributes(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    df = _base_lines(src).join(listings.listing_attributes(src["listings"]), "listing_id", "left")
    return df.select("order_line_id", *listings.LISTING_COLUMNS)


def head_office_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return orgs.head_office_addresses(_src(spark, folder)["orgs"])


def party_details(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    df = orgs.with_party_details(_base_lines(src), orgs.org_party(src["orgs"]))
    return df.select("order_line_id", *[f"{r}_{f}" for r in ("buyer", "seller")
                                        for f in ("org_name", "city", "state", "pincode", "phone")])


def org_attributes(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    return orgs.org_attributes(_src(spark, folder)["orgs"], cfg)


def selling_status(spark: SparkSession, folder: str) -> DataFrame:
    return orgs.selling_status(_src(spark, folder)["org_prefs"])


def strict_selling_status(spark: SparkSession, folder: str) -> DataFrame:
    return orgs.strict_selling_status(_src(spark, folder)["org_prefs"])


def selling_category(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    return orgs.selling_category(orgs.selling_status(_src(spark, folder)["org_prefs"]), cfg)


def product_category(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    src = _src(spark, folder)
    return orgs.product_category(orgs.org_attributes(src["orgs"], cfg), src["org_prefs"])


def listing_stats(spark: SparkSession, folder: str) -> DataFrame:
    return orgs.listing_stats(_src(spark, folder)["listings"])


# ------------------------------------------------------------------ shipments

def latest_fulfillment_item(spark: SparkSession, folder: str) -> DataFrame:
    return shipments.latest_fulfillment_item(_src(spark, folder)["fulfillment_items"])


def primary_goods_invoice(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    src = _src(spark, folder)
    return shipments.primary_goods_invoice(src["shipment_groups"], src["invoices"], cfg)


def shipment_logistics_charge(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return shipments.shipment_logistics_charge(src["shipment_groups"], src["invoices"])


def shipment_milestones(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    return shipments.shipment_milestones(_src(spark, folder)["state_transitions"], cfg)


def logistics_charge_by_party(spark: SparkSession, folder: str) -> DataFrame:
    return builds.stage_logistics_totals(_src(spark, folder), _warehouse(spark, folder))


def _shipped_base_lines(src: Sources, cfg: Settings, invoice_totals: bool = False) -> DataFrame:
    """Base lines with shipment columns and rts; no parties, listings or exclusions."""
    lines = facts.line_inputs(src, fulfilment=True, invoice_totals=invoice_totals)
    headers = orders.placed_headers(orders.live_order_headers(src["seller_orders"])).select(
        "order_id", F.col("buyer_id").alias("buyer_org_id"), "order_status", F.col("created_at").alias("order_created_at"))
    headers = headers.join(orders.order_milestones(src["state_transitions"], cfg).select("order_id", "rts"),
                           "order_id", "left")
    return facts.attach_shipments(lines.join(headers, "order_id", "inner"), src, cfg)


SHIPMENT_DETAIL_COLUMNS = [
    "fulfillment_line_items_id", "fulfillment_id", "shipment_group_id", "shipment_status",
    "awb_number", "seller_invoice_id", "sg_amount", "num_of_items", "invoice_date", "rts",
    "first_shipped", "last_shipped", "first_rto", "last_rto_delivered", "delivered"]


def line_shipment_details(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    df = _shipped_base_lines(_src(spark, folder), cfg)
    return df.select("order_line_id", *SHIPMENT_DETAIL_COLUMNS)


def free_shipping(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    df = _shipped_base_lines(_src(spark, folder), cfg)
    return df.select("order_line_id", "free_shipping", "logistics_amount")


def shipment_value_allocation(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    df = _shipped_base_lines(_src(spark, folder), cfg)
    return df.select("order_line_id", "shipment_group_id", "invoiced_value", "logistics_charge")


def invoice_line_totals(spark: SparkSession, folder: str) -> DataFrame:
    return invoices.invoice_line_totals(_src(spark, folder)["invoice_lines"])


def invoice_reconciliation(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    df = _shipped_base_lines(_src(spark, folder), cfg, invoice_totals=True)
    cols = invoices.reconciliation_columns()
    return df.select("order_line_id", cols["invoice_amount"].alias("invoice_amount"),
                     cols["invoiced_qty"].alias("invoiced_qty"))


def freight_cost_by_lane(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Monthly freight and its cost per kilogram between states."""
    src = _src(spark, folder)
    lines = _shipped_base_lines(src, cfg).filter(F.col("shipment_group_id").isNotNull()).withColumn(
        "order_month", orders.calendar_columns(cfg)["order_month"])
    return reports.freight_cost_by_lane(lines.join(_routes(src), "order_id", "left").join(
        descriptions.latest_weights(src["logistics_catalogue"]), "sales_unit_id", "left"))


def missing_goods_invoices(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    src = _src(spark, folder)
    return shipments.missing_goods_invoices(src["shipment_groups"], src["invoices"],
                                            src["state_transitions"], cfg)


# --------------------------------------------- mapping lists, routes and weights

def _entries(src: Sources) -> DataFrame:
    return sinks.materialize(descriptions.mapping_entries(src["mappings"])[0], "mapping-entries")


def _routes(src: Sources) -> DataFrame:
    return descriptions.order_routes(src["fulfillment_lines"], src["org_units"])


def sku_unit_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Latest catalogue weight of each line's SKU."""
    src = _src(spark, folder)
    return _base_lines(src).select("order_line_id", "sales_unit_id").join(
        descriptions.latest_weights(src["logistics_catalogue"]), "sales_unit_id", "left").select(
        "order_line_id", "sales_unit_id", "unit_weight_gms")


def latest_fulfillment_route(spark: SparkSession, folder: str) -> DataFrame:
    """Fulfilment centre and addresses of each order's latest live route."""
    return _routes(_src(spark, folder)).select("order_id", *[c for c in DESCRIPTION_COLUMNS if c in ROUTE_COLUMNS])


def segment_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tags of each line's buyer, seller and order."""
    src = _src(spark, folder)
    return descriptions.with_segment_tags(_base_lines(src), _entries(src)).select("order_line_id", *descriptions.SEGMENT_TAGS)


def geo_tags(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Zone, top city and district of each line."""
    src = _src(spark, folder)
    described = descriptions.line_descriptions(facts.fact_lines(src, cfg), _entries(src), _routes(src),
                                               descriptions.latest_weights(src["logistics_catalogue"]))
    return described.select("order_line_id", "zone", "top60_mapped_city", "top60_tag", "shipto_district")


def token_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a token amount was asked for each live order."""
    src = _src(spark, folder)
    return descriptions.with_token_flag(orders.live_order_headers(src["seller_orders"]).select("order_id"), _entries(src))


def org_tags(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Buyer tag, top-city tier and tax id of each organisation, as in the published summary."""
    src = _src(spark, folder)
    return descriptions.with_org_tags(builds.org_profile(src, cfg).select("org_id", "city", "state", "gstin_value"), _entries(src))


# ------------------------------------------------------------ fact and reports

def exclusion_flags(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    return facts.fact_lines(_src(spark, folder), cfg).select("order_line_id", "include")


def true_category_buyer(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    src = _src(spark, folder)
    lines = _base_lines(src).join(listings.listing_attributes(src["listings"]).select(
        "listing_id", "category"), "listing_id", "left")
    return listings.true_category_buyer(lines).select("order_line_id", "true_category_buyer")


def first_last_order_dates(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    lines = facts.fact_lines(_src(spark, folder), cfg, reuse=True)
    return cohorts.first_last_order_dates(facts.included(lines))


def _lines_with_flags(src: Sources, cfg: Settings, grains=None, **kw) -> DataFrame:
    lines = facts.fact_lines(src, cfg, reuse=True, **kw)
    lines = cohorts.with_first_last(lines, facts.included(lines), grains=grains)
    return lines.withColumns(cohorts.newrep_columns(grains=grains))


def new_repeat_weekly(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    df = _lines_with_flags(_src(spark, folder), cfg)
    return df.select("order_line_id", *cohorts.WEEKLY_FLAGS.values())


def new_repeat_monthly(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    df = _lines_with_flags(_src(spark, folder), cfg,
                           grains=("buyer", "buyer_seller", "buyer_category", "buyer_bu"))
    return df.select("order_line_id", *cohorts.MONTHLY_FLAGS.values())


def monthly_gmv_new_repeat(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    df = _lines_with_flags(_src(spark, folder), cfg, grains=("buyer",))
    return reports.monthly_gmv_new_repeat(facts.included(df))


def _included(spark: SparkSession, folder: str, cfg: Settings, **kw) -> DataFrame:
    return facts.included(facts.fact_lines(_src(spark, folder), cfg, **kw))


def daily_gmv_by_category(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    return reports.daily_gmv_by_category(_included(spark, folder, cfg))


def seller_weekly_scorecard(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    return reports.seller_weekly_scorecard(_included(spark, folder, cfg, shipments=True))


def buyer_cohort_retention(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    df = _lines_with_flags(_src(spark, folder), cfg, grains=("buyer",))
    return reports.buyer_cohort_retention(facts.included(df))


def delivery_lead_times(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    return reports.delivery_lead_times(_included(spark, folder, cfg, shipments=True))


def rto_rate_by_seller(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    return reports.rto_rate_by_seller(_included(spark, folder, cfg, shipments=True))


def top_sellers_by_category_month(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    return reports.top_sellers_by_category_month(_included(spark, folder, cfg))


def promoted_gmv_share(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    return reports.promoted_gmv_share(_included(spark, folder, cfg))


def payment_mode_mix(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    return reports.payment_mode_mix(_included(spark, folder, cfg))


def gmv_by_buyer_state(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    return reports.gmv_by_buyer_state(_included(spark, folder, cfg))


def gst_summary_by_month(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    return reports.gst_summary_by_month(_included(spark, folder, cfg))


def approx_distinct_buyers_daily(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    return reports.approx_distinct_buyers_daily(_included(spark, folder, cfg))


def approx_distinct_buyers_per_seller(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    return reports.approx_distinct_buyers_per_seller(_included(spark, folder, cfg))


def approx_order_value_quantiles(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    lines = facts.fact_lines(_src(spark, folder), cfg)
    per_order = lines.groupBy("order_id").agg(
        F.first("order_month").alias("order_month"),
        (F.sum("total_line_paise") / F.lit(100.0)).alias("order_gmv"),
        F.max(F.col("include").isNull()).alias("__has_included"))
    return reports.approx_order_value_quantiles(per_order.filter("__has_included"))


def heavy_hitter_listings(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    return reports.heavy_hitter_listings(_included(spark, folder, cfg))


def buyer_reorder_gaps(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    return reports.buyer_reorder_gaps(_included(spark, folder, cfg))


def unshipped_order_backlog(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    return reports.unshipped_order_backlog(_included(spark, folder, cfg, shipments=True), cfg)


# ------------------------------------------------------------- published tables

def _folder_name(folder: str) -> str:
    """A short name that tells source folders apart."""
    return f"{os.path.basename(folder.rstrip('/'))}-{hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:10]}"


def _warehouse(spark: SparkSession, folder: str) -> str:
    """Where this source folder's published tables live: under the session's warehouse."""
    return f"{warehouse_dir(spark)}/{_folder_name(folder)}"


BASE_BUILD_COLUMNS = [
    "order_id", "order_line_id", "order_status", "order_line_status", "order_type", "buyer_org_id",
    "seller_org_id", "listing_id", "order_date_time", "order_date", "order_wk", "order_month",
    "partition_date", "total_line_amount", "new_total_line_amount", "category", "business_unit",
    "include", "true_category_buyer", "payment_mode", "prepayment_tag", "shipment_group_id",
    "free_shipping", "is_promoted"]
FACT_BUILD_COLUMNS = [
    "order_line_id", "buyer_first_order_date", "buyer_last_order_date", "seller_first_order_date",
    "seller_last_order_date", "bulk_retail", "invoiced_value", "logistics_charge", "invoice_amount",
    "invoiced_qty", "buyer_overall_newrep", "buyer_seller_newrep", "buyer_cat_newrep", "buyer_bu_newrep",
    "seller_overall_newrep", "seller_cat_newrep", "seller_bu_newrep", "buyer_month_newrep",
    "buyer_seller_month_newrep", "buyer_cat_month_newrep", "buyer_bu_month_newrep"]


def order_line_base_build(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    out = builds.build_order_line_base(spark, _src(spark, folder), _warehouse(spark, folder), cfg)
    return out.select(*BASE_BUILD_COLUMNS)


def _inputs(spark: SparkSession, folder: str, cfg: Settings) -> str:
    """What a fact built now depends on: the source files as they are, and the settings."""
    return f"{sinks.source_version(spark, [f'{folder.rstrip("/")}/{t}.parquet' for t in builds.FACT_SOURCES])} {cfg}"


def _built_fact(spark: SparkSession, folder: str, cfg: Settings) -> DataFrame:
    src, wh = _src(spark, folder), _warehouse(spark, folder)
    inputs = _inputs(spark, folder, cfg)
    builds.report_source_defects(src, wh)
    with builds.both_facts(spark, src, wh, cfg, inputs) as (_, fact, _):
        return fact


def _current_fact(spark: SparkSession, folder: str, cfg: Settings) -> DataFrame:
    """The published fact where it was built from the same source files and settings, else a new one."""
    target = f"{_warehouse(spark, folder)}/{builds.FACT}"
    published = sinks.served(spark, target)
    if published and published["built_from"] == _inputs(spark, folder, cfg):
        return sinks.read_table(spark, target)
    return _built_fact(spark, folder, cfg)


def order_line_fact_build(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    return _built_fact(spark, folder, cfg).select(*FACT_BUILD_COLUMNS)


def order_line_full_fact(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    """The enriched fact with every descriptive column."""
    src, wh = _src(spark, folder), _warehouse(spark, folder)
    inputs = _inputs(spark, folder, cfg)
    builds.report_source_defects(src, wh)
    with builds.both_facts(spark, src, wh, cfg, inputs) as (_, fact, lines):
        return builds.build_full_fact(spark, src, wh, fact, lines).drop(builds.PART)


DESCRIPTION_COLUMNS = [
    "order_line_id", "buyer_tag", "seller_tag", "order_tag", "distribution", "dts_tag", "zone", "unit_weight_gms",
    "fulfillment_center", "buyer_org_unit_id", "shipto_address", "shipto_city", "shipto_state", "shipto_pincode",
    "shipto_org_unit_name", "shipto_district", "seller_org_unit_id", "shipfrom_address", "shipfrom_city",
    "shipfrom_state", "shipfrom_pincode", "shipfrom_org_unit_name", "top60_mapped_city", "top60_tag", "token_taken"]


ROUTE_COLUMNS = {"fulfillment_center", "buyer_org_unit_id", "seller_org_unit_id", *(
    f"{side}_{part}" for side in ("shipto", "shipfrom") for part in ("address", "city", "state", "pincode", "org_unit_name"))}


def order_line_descriptions_build(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Descriptive columns of each fact line, published together with the enriched fact."""
    fact = _current_fact(spark, folder, cfg)
    full = builds.build_full_fact(spark, _src(spark, folder), _warehouse(spark, folder), fact)
    return full.select(*DESCRIPTION_COLUMNS)


def mapping_tables_load(spark: SparkSession, folder: str) -> DataFrame:
    """Valid entries of the hand-kept mapping lists, one per list and key."""
    return builds.build_mapping_lists(spark, _src(spark, folder), _warehouse(spark, folder)).select(
        "mapping", "key_1", "key_2", "value_1", "value_2", "row_id")


def order_line_refresh(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    src, wh = _src(spark, folder), _warehouse(spark, folder)
    if not all(sinks.served(spark, f"{wh}/{table}") for table in (builds.BASE, builds.FACT)):
        _built_fact(spark, folder, cfg)
    fact = builds.refresh_order_lines(spark, src, wh, cfg, _inputs(spark, folder, cfg))
    return fact.select("order_line_id", "order_date", *FACT_BUILD_COLUMNS[1:10],
                       "buyer_overall_newrep", "buyer_month_newrep")


PROFILE_COLUMNS = [
    "org_id", "org_name", "owner_user_id", "owner_user_name", "owner_phone", "status", "created_at",
    "registration_week", "pref_category", "pref_product_category", "org_type", "gstin", "gstin_value",
    "city", "state", "pincode", "is_selling_enabled", "selling_enabled_time", "pref_selling_categories",
    "selling_category", "inferred_product_category", "product_category"]
SUMMARY_COLUMNS = [
    "org_id", "org_name", "status", "city", "state", "is_selling_enabled", "selling_enabled_date",
    "first_buyer_order", "last_buyer_order", "buyer_orders_till_date", "buyer_gmv_till_date",
    "buyer_orders_last_30days", "buyer_gmv_last_30days", "first_seller_order", "last_seller_order",
    "seller_orders_till_date", "seller_gmv_till_date", "seller_orders_last_30days",
    "seller_gmv_last_30days", "first_seller_rts", "active_listing_count", "last_listing_created_at_ts",
    "selling_category", "product_category"]


def org_profile_build(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    out = builds.build_org_profile(spark, _src(spark, folder), _warehouse(spark, folder), cfg)
    return out.select(*PROFILE_COLUMNS)


def org_summary_build(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    src, wh = _src(spark, folder), _warehouse(spark, folder)
    profile = builds.build_org_profile(spark, src, wh, cfg)
    fact = _current_fact(spark, folder, cfg)
    return builds.build_org_summary(spark, src, wh, cfg, fact, profile).select(*SUMMARY_COLUMNS)


def _refreshed_fact(spark: SparkSession, folder: str, cfg: Settings) -> DataFrame:
    """The published fact with a current trailing window; built in full if there is none."""
    wh, inputs = _warehouse(spark, folder), _inputs(spark, folder, cfg)
    if not all(sinks.served(spark, f"{wh}/{table}") for table in (builds.BASE, builds.FACT)):
        return _built_fact(spark, folder, cfg)
    if builds.served_from(spark, wh, builds.FACT) == inputs:
        return sinks.read_table(spark, f"{wh}/{builds.FACT}")
    return builds.refresh_order_lines(spark, _src(spark, folder), wh, cfg, inputs)


def org_summary_refresh(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Bring the recent activity in the published summary up to the day of the run."""
    wh = _warehouse(spark, folder)
    if not sinks.served(spark, f"{wh}/{builds.SUMMARY}"):
        return org_summary_build(spark, folder, cfg)
    return builds.refresh_org_summary(spark, wh, _refreshed_fact(spark, folder, cfg), cfg).select(*SUMMARY_COLUMNS)


def buyer_segment_activity(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Buying activity per buyer tag and top-city tier, from the newly published summary."""
    org_summary_build(spark, folder, cfg)
    return reports.buyer_segment_activity(sinks.read_table(spark, f"{_warehouse(spark, folder)}/{builds.SUMMARY}"))


MART_COLUMNS = [
    "order_line_id", "line_commission_line_id", "order_commission_line_id", "log_billed_to",
    "log_billed_by", "order_id", "platform_invoice_tag", "total_lines", "order_month",
    "delivered_month", "bulk_retail", "category", "total_line_amount", "invoiced_value",
    "mis_order_level_invoice", "line_level_logistics_charge", "order_level_logistics_charge",
    "logistics_issued_by", "logistics_billed_to", "rate_type", "rate", "commissionpaise",
    "totalcommissionpaise", "receivable_id"]


def monetization_mart_build(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    src, wh = _src(spark, folder), _warehouse(spark, folder)
    fact = _current_fact(spark, folder, cfg)
    return builds.build_monetization(spark, src, wh, cfg, fact).select(*MART_COLUMNS)


def monetization_mart_refresh(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Replace the trailing window of the published mart."""
    src, wh = _src(spark, folder), _warehouse(spark, folder)
    if sinks.served(spark, f"{wh}/{builds.MART}"):
        mart = builds.refresh_monetization(spark, src, wh, _refreshed_fact(spark, folder, cfg), cfg)
    else:
        mart = builds.build_monetization(spark, src, wh, cfg, _current_fact(spark, folder, cfg))
    return mart.select("order_line_id", "order_date", *MART_COLUMNS[1:])


def marketplace_daily_run(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Rebuild and publish all five tables together; returns their control totals."""
    return builds.build_all(spark, _src(spark, folder), _warehouse(spark, folder), lambda: _inputs(spark, folder, cfg), cfg)


# ------------------------------------------------------- org activity, clusters

def _included_with_rts(spark: SparkSession, folder: str, cfg: Settings) -> tuple[Sources, DataFrame]:
    src = _src(spark, folder)
    return src, facts.included(facts.fact_lines(src, cfg))


def org_lifetime_activity(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    src, inc = _included_with_rts(spark, folder, cfg)
    return builds.org_lifetime_activity(orgs.org_attributes(src["orgs"], cfg), inc)


def org_recent_activity(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    src, inc = _included_with_rts(spark, folder, cfg)
    return builds.org_recent_activity(orgs.org_attributes(src["orgs"], cfg), inc, cfg)


def linked_org_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return clusters.linked_org_clusters(spark, _src(spark, folder)["orgs"])


def source_integrity_checks(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.source_integrity_checks(_src(spark, folder))


# --------------------------------------------------------------- monetization

def commission_lines_explode(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    return monetization.commission_lines(_src(spark, folder)["order_commissions"], cfg)


def _included_shipped(spark: SparkSession, folder: str, cfg: Settings) -> tuple[Sources, DataFrame]:
    src = _src(spark, folder)
    return src, facts.included(facts.fact_lines(src, cfg, shipments=True))


def commission_resolution(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    src = _src(spark, folder)
    inc = facts.included(facts.fact_lines(src, cfg))
    return monetization.commission_resolution(inc, monetization.commission_lines(src["order_commissions"], cfg))


def logistics_billing_roles(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    src, inc = _included_shipped(spark, folder, cfg)
    return builds.billing_roles(inc, shipments.logistics_by_party(src["shipment_groups"], src["invoices"]), cfg)


def order_billing_context(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    src, inc = _included_shipped(spark, folder, cfg)
    inc = inc.withColumn("total_lines", monetization.included_lines_per_order())
    tagged = src["invoice_lines"].select("order_id").distinct().withColumn("__tag", F.lit(True))
    df = inc.join(tagged, "order_id", "left").withColumns(monetization.billing_context_columns())
    return df.select(
        "order_line_id", "order_id",
        F.when(F.col("__tag"), F.lit("Yes")).otherwise(F.lit("No")).alias("platform_invoice_tag"),
        "total_lines", "order_date", "order_month", F.col("first_shipped_date").alias("first_shipped"),
        F.col("delivered_date").alias("delivered"), "delivered_month")


def seller_unit_identity(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Tax identity of the unit that each included line ships from."""
    src = _src(spark, folder)
    units = descriptions.ship_from_units(_routes(src), src["org_units"])
    return facts.included(facts.fact_lines(src, cfg)).select("order_line_id", "order_id").join(units, "order_id", "left").select(
        "order_line_id", "seller_org_unit_id", *reports.UNIT_IDENTITY, F.col("unit_city").alias("city"))


def seller_settlement_statement(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    """What each seller unit is owed per month, from the newly published billing mart."""
    src, wh = _src(spark, folder), _warehouse(spark, folder)
    mart = builds.build_monetization(spark, src, wh, cfg, _current_fact(spark, folder, cfg))
    return reports.seller_settlement_statement(mart, monetization.commission_lines(src["order_commissions"], cfg))


def commission_exceptions(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Missing, repeated and unfounded commissions."""
    src, inc = _included_shipped(spark, folder, cfg)
    return reports.commission_exceptions(inc, monetization.commission_lines(src["order_commissions"], cfg))


def commission_take_rate(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    lines = monetization.commission_lines(_src(spark, folder)["order_commissions"], cfg)
    return reports.commission_take_rate(lines)


def logistics_cost_share(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    src, inc = _included_shipped(spark, folder, cfg)
    roles = builds.billing_roles(inc, shipments.logistics_by_party(src["shipment_groups"], src["invoices"]), cfg)
    return reports.logistics_cost_share(inc, roles)


# ------------------------------------------------------------------ streams

@contextmanager
def _stream_dirs(spark: SparkSession, folder: str, source: str, name: str, *settings: float) -> Iterator[tuple[str, str]]:
    """Checkpoint and change-log folders of a source table's stream; ``settings`` are those its state depends on."""
    root = f"{stream_root(spark)}/{_folder_name(folder)}/{'-'.join([name, *map(str, settings)])}"
    with sinks.stream_folder(spark, f"{folder.rstrip('/')}/{source}.parquet", root) as current:
        yield f"{current}/checkpoint", f"{current}/table"


def _source_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return sjobs.read_stream(spark, f"{folder.rstrip('/')}/{table}.parque[t]", table, base_path=folder)


def order_state_stream_latest(spark: SparkSession, folder: str) -> DataFrame:
    keys = ["entity_type", "entity_id"]
    with _stream_dirs(spark, folder, "state_transitions", "entity_state") as (ckpt, table):
        sjobs.run(sjobs.entity_state(_source_stream(spark, folder, "state_transitions")), table, ckpt, keys)
    return sjobs.entity_state_result(changelog.current(spark, table, keys))


def hourly_order_stream(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    with _stream_dirs(spark, folder, "seller_orders", "order_hours", cfg.local_offset_seconds) as (ckpt, table):
        sjobs.run(sjobs.order_hours_state(_source_stream(spark, folder, "seller_orders"), cfg),
                  table, ckpt, ["order_id"])
    return sjobs.order_hours_result(changelog.current(spark, table, ["order_id"]))


def shipment_sla_breach_stream(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> DataFrame:
    with _stream_dirs(spark, folder, "state_transitions", "transit", cfg.sla_hours) as (ckpt, table):
        sjobs.run(sjobs.transit_state(_source_stream(spark, folder, "state_transitions")), table, ckpt,
                  ["shipment_group_id"], on_batch=sjobs.alert_new_breaches(table + "_alerts", cfg))
    return sjobs.sla_breaches(changelog.current(spark, table, ["shipment_group_id"]), cfg)


def order_lines_upsert_stream(spark: SparkSession, folder: str) -> DataFrame:
    state = sjobs.current_version_state(_source_stream(spark, folder, "order_lines"), "order_line_id",
                                        sjobs.LINE_SORT, sjobs.STREAM_LINE_COLUMNS)
    with _stream_dirs(spark, folder, "order_lines", "current_lines") as (ckpt, table):
        sjobs.run(state, table, ckpt, ["order_line_id"])
    return sjobs.current_version_result(changelog.current(spark, table, ["order_line_id"]),
                                        sjobs.STREAM_LINE_COLUMNS)


def order_headers_upsert_stream(spark: SparkSession, folder: str) -> DataFrame:
    state = sjobs.current_version_state(_source_stream(spark, folder, "seller_orders"), "order_id",
                                        sjobs.HEADER_SORT, sjobs.STREAM_HEADER_COLUMNS)
    with _stream_dirs(spark, folder, "seller_orders", "current_orders") as (ckpt, table):
        sjobs.run(state, table, ckpt, ["order_id"])
    return sjobs.current_version_result(changelog.current(spark, table, ["order_id"]),
                                        sjobs.STREAM_HEADER_COLUMNS)
