"""Order headers, order lines and their order-level attributes.

Order headers and lines arrive as version histories. The current version is
the live row; exact repeats count once and several different live rows are
resolved by a fixed column order, so every entity has exactly one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.config import DEFAULT, Settings
from ordermart.functions import (
    is_positive_integer_text,
    json_field,
    local_date_label,
    local_midnight,
    period_label,
    remove_chars,
    to_local,
    week_label,
)
from ordermart.operators.relational import asc_last, current_rows, first_last_by_state, top1_per_key

HEADER_COLUMNS = ["order_id", "buyer_id", "seller_id", "order_status", "order_type",
                  "total_order_sp_paise", "extra_data", "created_at"]
LINE_COLUMNS = ["order_line_id", "seller_order_id", "order_line_status", "listing_id",
                "sales_unit_id", "units", "per_unit_sp_paise", "order_line_sp_paise",
                "properties", "created_at"]
# Order statuses of orders that were never placed.
UNPLACED_STATUSES = ("SELLER_ORDER_DRAFT", "SELLER_ORDER_RESERVED")
# Line statuses whose amount does not count as ordered value.
UNPLACED_LINE_STATUSES = ("SELLER_ORDER_LINE_DRAFT", "SELLER_ORDER_LINE_RESERVED")
CANCEL_STATUSES = ("SELLER_ORDER_BUYER_CANCEL", "SELLER_ORDER_SELLER_CANCEL")


def live_order_headers(seller_orders: DataFrame) -> DataFrame:
    """One current header per order with a live version."""
    live = current_rows(seller_orders).select(*HEADER_COLUMNS)
    order = asc_last("order_status", "buyer_id", "seller_id", "order_type",
                     "total_order_sp_paise", "extra_data", "created_at")
    return top1_per_key(live, ["order_id"], order)


def current_lines(order_lines: DataFrame) -> DataFrame:
    """One current version per order line with a live row."""
    live = current_rows(order_lines).select(*LINE_COLUMNS)
    order = asc_last("order_line_sp_paise", "units", "per_unit_sp_paise", "created_at",
                     "listing_id", "order_line_status", "properties", "seller_order_id",
                     "sales_unit_id")
    return top1_per_key(live, ["order_line_id"], order)


def placed_headers(headers: DataFrame) -> DataFrame:
    """Headers of orders that were placed (status known and not draft or reserved)."""
    status = F.col("order_status")
    return headers.filter(status.isNotNull() & ~status.isin(*UNPLACED_STATUSES))


def base_order_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Live lines of live, placed orders with their header fields: the fact's grain.

    ``lines`` are current lines, ``headers`` live headers. The join is on
    order id, which is also how the fact is partitioned afterwards.
    """
    h = placed_headers(headers).select(
        F.col("order_id"),
        F.col("buyer_id").alias("buyer_org_id"),
        F.col("seller_id").alias("seller_org_id"),
        "order_status", "order_type", "extra_data",
        F.col("created_at").alias("order_created_at"),
    )
    l = lines.select(
        F.col("seller_order_id").alias("order_id"), "order_line_id", "listing_id",
        "sales_unit_id", "order_line_status", "units", "per_unit_sp_paise",
        "order_line_sp_paise", "properties", F.col("created_at").alias("line_created_at"),
    )
    return l.join(h, "order_id", "inner").select(
        "order_id", "order_line_id", "listing_id", "sales_unit_id", "order_line_status",
        "units", "per_unit_sp_paise", "order_line_sp_paise", "properties", "line_created_at",
        "buyer_org_id", "seller_org_id", "order_status", "order_type", "extra_data",
        "order_created_at",
    )


def tax_per_line(tax_lines: DataFrame) -> DataFrame:
    """Live tax summed per taxed entity: (order_line_id, tax_paise).

    Exact repeats count once. Rows move once, by entity, which serves both the distinct and the sum.
    """
    live = current_rows(tax_lines).repartition("taxable_entity_id").distinct()
    return live.groupBy(F.col("taxable_entity_id").alias("order_line_id")).agg(
        F.sum("tax_amount_paise").alias("tax_paise"))


def amount_columns(tax_paise: Column | str = "tax_paise") -> dict[str, Column]:
    """Rupee amounts of a line given ``order_line_sp_paise`` and its summed tax."""
    tax = F.col(tax_paise) if isinstance(tax_paise, str) else tax_paise
    total_paise = F.col("order_line_sp_paise") + F.coalesce(tax, F.lit(0))
    status = F.col("order_line_status")
    unplaced = status.isNull() | status.isin(*UNPLACED_LINE_STATUSES)
    total = total_paise / F.lit(100.0)
    return {
        "per_unit_price": F.col("per_unit_sp_paise") / F.lit(100.0),
        "order_line_amount": F.col("order_line_sp_paise") / F.lit(100.0),
        "tax_line_amount": tax / F.lit(100.0),
        "total_line_amount": total,
        "new_total_line_amount": F.when(unplaced, F.lit(0.0)).otherwise(total),
        "total_line_paise": total_paise,
    }


def with_line_amounts(lines: DataFrame, tax: DataFrame) -> DataFrame:
    """Attach ``tax_paise`` and the rupee amounts to lines keyed by order_line_id."""
    return lines.join(tax, "order_line_id", "left").withColumns(amount_columns())


def calendar_columns(cfg: Settings = DEFAULT) -> dict[str, Column]:
    """Local times, day, week, month and the age flag of a line and its order."""
    off = cfg.local_offset_seconds
    order_local = to_local("order_created_at", off)
    utc_day = F.to_date(to_local("order_created_at", 0))
    return {
        "order_line_created_at": to_local("line_created_at", off),
        "order_line_created_date": local_midnight(to_local("line_created_at", off)),
        "order_date_time": order_local,
        "order_date": local_midnight(order_local),
        "order_wk": week_label(order_local, cfg.week_overrides),
        "order_month": period_label(order_local, "yyyy/MM"),
        "partition_date": F.when(F.datediff(F.lit(cfg.as_of), utc_day) > cfg.age_flag_days, 1)
        .otherwise(0).cast("int"),
    }


def order_milestones(state_transitions: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Ready-to-ship, hold, expiry and cancellation times of each order, plus ``prepaid``."""
    log = state_transitions.filter(F.col("entity_type") == "SELLER_ORDER")
    specs = [
        ("rts", ["SELLER_ORDER_RTS"], "first"),
        ("hold_date", ["SELLER_ORDER_HOLD"], "last"),
        ("expired_date", ["SELLER_ORDER_EXPIRED"], "last"),
        ("cancel_time", list(CANCEL_STATUSES), "last"),
    ]
    pivot = first_last_by_state(
        log, "entity_id", "new_state", "created_at", specs,
        extra=[F.max(F.coalesce(F.col("new_state") == "SELLER_ORDER_PAYMENT_OPEN", F.lit(False)))
               .alias("prepaid")])
    off = cfg.local_offset_seconds
    return pivot.select(
        F.col("entity_id").alias("order_id"),
        *[to_local(name, off).alias(name) for name, _, _ in specs],
        "prepaid",
    )


def payment_columns(prepaid: Column | str = "prepaid") -> dict[str, Column]:
    """payment_mode from the header document; prepayment_tag from the state log."""
    p = F.col(prepaid) if isinstance(prepaid, str) else prepaid
    return {
        "payment_mode": json_field("extra_data", "$.selected_payment_method"),
        "prepayment_tag": F.when(F.coalesce(p, F.lit(False)), F.lit("PREPAYMENT")),
    }


def cancellation_columns() -> dict[str, Column]:
    """Cleaned cancellation text and the local cancellation day (needs ``cancel_time``)."""
    return {
        "cancel_reason": remove_chars(json_field("extra_data", "$.cancel_reason"), "\r\n\t"),
        "buyer_remarks": remove_chars(json_field("extra_data", "$.buyer_remarks"), "\r\n\t"),
        "cancellation_time": F.col("cancel_time"),
        "cancelation_day": local_date_label("cancel_time"),
    }


def promotion_columns() -> dict[str, Column]:
    """Advertising group of a line and whether it was promoted."""
    ad = json_field("properties", "$.promotion_info.ad_group_id")
    return {
        "ad_group_id": ad,
        "is_promoted": F.when(is_positive_integer_text(ad), 1).otherwise(0).cast("int"),
    }


def cancelled_order_gmv(seller_orders: DataFrame) -> DataFrame:
    """Value of every buyer-cancelled header row per order, all versions counted."""
    rows = seller_orders.filter(F.col("order_status") == "SELLER_ORDER_BUYER_CANCEL")
    return rows.groupBy("order_id").agg(
        (F.sum("total_order_sp_paise") / F.lit(100.0)).alias("gmv"))
