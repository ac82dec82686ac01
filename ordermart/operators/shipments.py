"""Fulfilment items, shipments, goods and logistics invoices, and shipment milestones.

A line reaches its shipment through its latest live fulfilment item. The
shipment-level tables here are all keyed by ``shipment_group_id``, so lines
are shuffled by shipment once and every shipment table joins without a
further exchange of the line side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.config import DEFAULT, Settings
from ordermart.functions import to_local
from ordermart.operators.relational import asc_last, current_rows, first_last_by_state, top1_per_key


def latest_fulfillment_item(fulfillment_items: DataFrame) -> DataFrame:
    """Per order line, the live item with the largest id."""
    live = current_rows(fulfillment_items)
    top = top1_per_key(live, ["order_line_id"], [F.col("fulfillment_line_items_id").desc()])
    return top.select("order_line_id", "fulfillment_line_items_id", "fulfillment_id",
                      "shipment_group_id", F.col("status").alias("item_status"),
                      F.col("created_at").alias("item_created_at"))


def live_shipments(shipment_groups: DataFrame) -> DataFrame:
    """One live row per shipment; several live rows resolve to the smallest status and waybill."""
    live = current_rows(shipment_groups).select("shipment_group_id", "shipment_status", "awb_number")
    return top1_per_key(live, ["shipment_group_id"], asc_last("shipment_status", "awb_number"))


def primary_goods_invoice(shipment_groups: DataFrame, invoices: DataFrame,
                          cfg: Settings = DEFAULT) -> DataFrame:
    """Per live shipment, its largest live goods invoice (ties by smallest invoice id)."""
    goods = current_rows(invoices).filter(F.col("invoice_type") == "GOODS")
    top = top1_per_key(goods, ["shipment_group_id"],
                       [F.col("amount_in_paisa").desc(), F.col("invoice_id").asc()])
    return live_shipments(shipment_groups).join(top, "shipment_group_id", "inner").select(
        "shipment_group_id", "shipment_status", "awb_number", "invoice_id",
        F.col("invoice_ref_id").alias("seller_invoice_id"),
        (F.col("amount_in_paisa") / F.lit(100.0)).alias("sg_amount"),
        "num_of_items",
        to_local("created_at", cfg.local_offset_seconds).alias("invoice_date"))


def _live_shipment_ids(shipment_groups: DataFrame) -> DataFrame:
    return current_rows(shipment_groups).select("shipment_group_id").distinct()


def shipment_logistics_charge(shipment_groups: DataFrame, invoices: DataFrame) -> DataFrame:
    """Logistics charge of each live shipment and the one payer chosen for it.

    All logistics invoices count, superseded ones too. The payer with the
    largest total wins; ties go to the smallest payer id, NULL last.
    """
    logistics = invoices.filter(F.col("invoice_type") == "LOGISTIC_SERVICE")
    per_payer = logistics.groupBy("shipment_group_id", "buyer_org_id").agg(
        F.sum("amount_in_paisa").alias("__paise"))
    per_payer = per_payer.join(_live_shipment_ids(shipment_groups), "shipment_group_id", "left_semi")
    top = top1_per_key(per_payer, ["shipment_group_id"],
                       [F.col("__paise").desc(), F.col("buyer_org_id").asc_nulls_last()])
    return top.select("shipment_group_id",
                      (F.col("__paise") / F.lit(100.0)).alias("logistics_amount"),
                      F.col("buyer_org_id").alias("payer_org_id"))


def logistics_by_party(shipment_groups: DataFrame, invoices: DataFrame) -> DataFrame:
    """Live logistics charges of live shipments per (payer, issuer) pair."""
    logistics = current_rows(invoices).filter(F.col("invoice_type") == "LOGISTIC_SERVICE")
    logistics = logistics.join(_live_shipment_ids(shipment_groups), "shipment_group_id", "left_semi")
    return logistics.groupBy(
        "shipment_group_id",
        F.col("buyer_org_id").alias("log_billed_to"),
        F.col("seller_org_id").alias("log_billed_by"),
    ).agg((F.sum("amount_in_paisa") / F.lit(100.0)).alias("logistics_amount"))


SHIPMENT_MILESTONES = [
    ("first_shipped", "IN_TRANSIT", "first"), ("last_shipped", "IN_TRANSIT", "last"),
    ("first_attempt_undelivered", "ATTEMPTED_UNDELIVERED", "first"),
    ("last_attempt_undelivered", "ATTEMPTED_UNDELIVERED", "last"),
    ("first_rto", "RTO", "first"), ("last_rto", "RTO", "last"),
    ("first_rto_delivered", "RTO_DELIVERED", "first"),
    ("last_rto_delivered", "RTO_DELIVERED", "last"),
    ("rto_absorbed", "RTO_ABSORBED", "last"), ("rto_to_seller", "RTO_TO_SELLER", "last"),
    ("delivered_event", "DELIVERED", "last"),
]


def shipment_milestones(state_transitions: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Eleven first/last logistics milestone times per shipment, in local time."""
    log = state_transitions.filter(F.col("entity_type") == "SHIPMENT_GROUP")
    specs = [(name, [f"SHIPMENT_{state}"], which) for name, state, which in SHIPMENT_MILESTONES]
    pivot = first_last_by_state(log, "entity_id", "new_state", "created_at", specs)
    return pivot.select(F.col("entity_id").alias("shipment_group_id"),
                        *[to_local(name, cfg.local_offset_seconds).alias(name) for name, _, _ in specs])


def lines_per_shipment(lines: DataFrame) -> DataFrame:
    """Number of fact lines (excluded included) travelling in each shipment."""
    return (lines.filter(F.col("shipment_group_id").isNotNull())
            .groupBy("shipment_group_id").agg(F.count(F.lit(1)).alias("lines_in_shipment")))


def shipment_line_columns() -> dict[str, Column]:
    """Per-line columns derived once shipment tables are attached.

    Needs order_status, buyer_org_id, delivered_event, payer_org_id,
    sg_amount, logistics_amount, and lines_in_shipment.
    """
    payer, buyer = F.col("payer_org_id"), F.col("buyer_org_id")
    n = F.col("lines_in_shipment")
    return {
        "delivered": F.when(F.col("order_status") == "SELLER_ORDER_DELIVERED", F.col("delivered_event")),
        "free_shipping": F.when(F.coalesce(payer != buyer, F.lit(False)), F.lit("Yes")).otherwise(F.lit("No")),
        "invoiced_value": F.try_divide(F.col("sg_amount"), n),
        "logistics_charge": F.try_divide(F.col("logistics_amount"), n),
    }


def missing_goods_invoices(shipment_groups: DataFrame, invoices: DataFrame,
                           state_transitions: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Delivered live shipments without a live goods invoice, with superseded goods counts."""
    live = live_shipments(shipment_groups).select("shipment_group_id", "shipment_status")
    delivered = shipment_milestones(state_transitions, cfg).select(
        "shipment_group_id", "delivered_event").filter(F.col("delivered_event").isNotNull())
    has_live_goods = current_rows(invoices).filter(F.col("invoice_type") == "GOODS").select(
        "shipment_group_id")
    superseded = (invoices.filter((F.col("invoice_type") == "GOODS") & (F.col("current_active") == 0))
                  .groupBy("shipment_group_id").agg(F.count(F.lit(1)).alias("superseded_goods")))
    out = (live.join(delivered, "shipment_group_id", "inner")
           .join(has_live_goods, "shipment_group_id", "left_anti")
           .join(superseded, "shipment_group_id", "left"))
    return out.select("shipment_group_id", "shipment_status", "delivered_event",
                      F.coalesce("superseded_goods", F.lit(0)).cast("long").alias("superseded_goods"))
