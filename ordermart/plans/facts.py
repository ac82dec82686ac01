"""The order-line fact: one row per live line of a placed order.

Assembly order is chosen to shuffle the large line table as few times as
possible:

1. line-keyed inputs (current line version, summed tax, latest fulfilment
   item, invoice-line totals) are all hash-partitioned by order_line_id and
   join without moving the lines again;
2. lines move once to order_id and meet a per-order context table that was
   built at order grain (header, milestones, cancelled value, party
   details, order-level exclusion rules);
3. lines move once to listing_id for listing attributes (the one very hot
   listing is split by adaptive skew-join handling);
4. shipped lines move once to shipment_group_id for all shipment tables;
   unshipped lines (NULL shipment) bypass that shuffle.

Where every column is wanted, only the keys go through steps 3 and 4. The
columns found there meet the wide lines at the end, in the one move that also
brings the lines of a month together for writing. ``kept_in_place`` holds the lines
as they are after it, so that later columns join them without another move.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.config import DEFAULT, Settings
from ordermart.operators.exclusions import RULE_PARTS, include_column, order_rule_columns
from ordermart.operators.invoices import invoice_line_totals
from ordermart.operators.listings import listing_attributes, true_category_buyer
from ordermart.operators.orders import (
    amount_columns,
    calendar_columns,
    cancellation_columns,
    cancelled_order_gmv,
    current_lines,
    live_order_headers,
    order_milestones,
    payment_columns,
    placed_headers,
    promotion_columns,
    tax_per_line,
)
from ordermart.operators.orgs import org_party, with_party_details
from ordermart.operators.shipments import (
    latest_fulfillment_item,
    primary_goods_invoice,
    shipment_line_columns,
    shipment_logistics_charge,
    shipment_milestones,
)
from ordermart.session import join_in_place
from ordermart.sources.sinks import materialize

# What listings, shipments and the category flag of a line depend on, besides the exclusion rules.
LINE_KEYS = ["order_line_id", "order_id", "order_date", "listing_id", "shipment_group_id", "buyer_org_id", "order_status",
             "order_created_at"]
SLOT = "__slot"  # names the part of a month that a line was dealt by
ORDER_CALENDAR = ["order_date_time", "order_date", "order_wk", "order_month", "partition_date"]


def order_context(src, cfg: Settings = DEFAULT) -> DataFrame:
    """One row per live, placed order with every order-level column of the fact."""
    headers = placed_headers(live_order_headers(src["seller_orders"])).select(
        "order_id", F.col("buyer_id").alias("buyer_org_id"),
        F.col("seller_id").alias("seller_org_id"), "order_status", "order_type",
        "extra_data", F.col("created_at").alias("order_created_at"), "total_order_sp_paise")
    milestones = order_milestones(src["state_transitions"], cfg)
    cancelled = cancelled_order_gmv(src["seller_orders"]).withColumnRenamed("gmv", "cancelled_gmv")
    ctx = headers.join(milestones, "order_id", "left").join(cancelled, "order_id", "left")
    ctx = with_party_details(ctx, org_party(src["orgs"]))
    cal = calendar_columns(cfg)
    ctx = ctx.withColumns({c: cal[c] for c in ORDER_CALENDAR})
    ctx = ctx.withColumns(payment_columns()).withColumns(cancellation_columns())
    return ctx.withColumns(order_rule_columns(cfg))


def line_inputs(src, *, fulfilment: bool = False, invoice_totals: bool = False) -> DataFrame:
    """Current lines with their line-keyed inputs (all partitioned by order_line_id)."""
    lines = current_lines(src["order_lines"]).withColumnsRenamed(
        {"seller_order_id": "order_id", "created_at": "line_created_at"})
    lines = lines.join(tax_per_line(src["tax_lines"]), "order_line_id", "left")
    if fulfilment:
        lines = lines.join(latest_fulfillment_item(src["fulfillment_items"]), "order_line_id", "left")
    if invoice_totals:
        totals = invoice_line_totals(src["invoice_lines"]).withColumn("__has_totals", F.lit(True))
        lines = lines.join(totals, "order_line_id", "left").withColumn(
            "__has_totals", F.coalesce("__has_totals", F.lit(False)))
    return lines


def month_slot(spark: SparkSession) -> Column:
    """The part of its month that an order belongs to: some slots per month, so that a task holds few months."""
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 12)
    day = F.to_date("order_date")
    return F.coalesce((F.year(day) * 12 + F.month(day)) * parts + F.pmod(F.hash("order_id"), F.lit(parts)), F.lit(0))


def dealt(lines: DataFrame) -> DataFrame:
    """Bring the lines of a month slot together, and name the slot."""
    spark = lines.sparkSession
    return lines.withColumn(SLOT, month_slot(spark)).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), SLOT)


@contextmanager
def kept_in_place(lines: DataFrame) -> Iterator[DataFrame]:
    """Keep dealt lines on the executors' disks until the block ends, so that joins by slot find them in place.

    Amounts in rupees are left out, like in every move of the lines.
    """
    with join_in_place(lines.sparkSession):
        kept = lines.drop(*amount_columns()).persist(StorageLevel.DISK_ONLY)
    try:
        yield kept
    finally:
        kept.unpersist()


def with_line_columns(lines: DataFrame, found: DataFrame) -> DataFrame:
    """Attach the columns in ``found`` that ``lines`` lack; both name each line, its order and the order's date.

    Rows are dealt by month slot. Under ``session.join_in_place`` that is the only
    move of the wide lines, and the result can be written by month as it is. Amounts
    in rupees are derived after the move. Lines that have a ``SLOT`` are dealt already;
    they stay where they are and keep it.
    """
    slot, amounts = month_slot(lines.sparkSession), amount_columns()
    lines = lines.drop(*amounts)
    extra = [c for c in found.columns if c not in lines.columns and c not in amounts]
    left = lines if SLOT in lines.columns else dealt(lines)
    right = found.select(slot.alias("__found_slot"), F.col("order_line_id").alias("__found_line"), *extra).repartition("__found_slot")
    same = (F.col(SLOT) == F.col("__found_slot")) & F.col("order_line_id").eqNullSafe(F.col("__found_line"))
    return left.join(right, same, "left").select(*lines.columns, *extra).withColumns(amounts)


def fact_lines(src, cfg: Settings = DEFAULT, *, shipments: bool = False,
               category_buyer: bool = False, orders: DataFrame | None = None,
               older: DataFrame | None = None, older_shipments: DataFrame | None = None,
               reuse: bool | None = None, by_slot: bool = False) -> DataFrame:
    """Base-fact lines with amounts, calendar, parties, listing and ``include``.

    ``shipments`` attaches fulfilment, goods invoice, logistics and shipment
    milestone columns; ``category_buyer`` adds true_category_buyer. The
    flags keep reports from paying for joins they do not read. For a partial
    rebuild, ``older`` (lines with buyer, category and order time) and
    ``older_shipments`` (lines per shipment) stand for the lines that ``src``
    lacks, so that those aggregates cover all of history.

    ``reuse`` writes the lines once (after ``include``) to the shared
    scratch folder, for callers that read them several times; it defaults
    to on when shipments or true_category_buyer are attached, since both
    read the lines more than once. With both, the lines are written before
    the listings are attached, and ``by_slot`` gives the lines with their ``SLOT``.
    """
    lines = line_inputs(src, fulfilment=shipments)
    ctx = orders if orders is not None else order_context(src, cfg)
    df = lines.join(ctx, "order_id", "inner")
    cal = calendar_columns(cfg)
    df = df.withColumns({c: cal[c] for c in ("order_line_created_at", "order_line_created_date")})
    df = df.withColumns(amount_columns()).withColumns(promotion_columns())
    wide = None
    if shipments and category_buyer:
        wide = materialize(df.drop(*amount_columns()), "fact_lines")
        df = wide.select(*LINE_KEYS, *RULE_PARTS)
    df = df.join(listing_attributes(src["listings"]), "listing_id", "left")
    df = df.withColumn("include", include_column(cfg)).drop(*RULE_PARTS)
    if wide is None and (reuse or (reuse is None and (shipments or category_buyer))):
        df = materialize(df, "fact_lines")
    if category_buyer:
        times = ["buyer_org_id", "category", "order_created_at"]
        df = true_category_buyer(df, None if older is None else df.select(times).unionByName(older.select(times)))
    if shipments:
        df = attach_shipments(df, src, cfg, older_shipments)
    if wide is None:
        return df
    wide = wide.drop(*RULE_PARTS)
    return with_line_columns(dealt(wide) if by_slot else wide, df)


def included(lines: DataFrame) -> DataFrame:
    """Lines that count as real business."""
    return lines.filter(F.col("include").isNull())


def shipment_tables(src, cfg: Settings = DEFAULT) -> list[DataFrame]:
    sg, inv = src["shipment_groups"], src["invoices"]
    return [primary_goods_invoice(sg, inv, cfg), shipment_logistics_charge(sg, inv),
            shipment_milestones(src["state_transitions"], cfg)]


def attach_shipments(lines: DataFrame, src, cfg: Settings = DEFAULT,
                     older_shipments: DataFrame | None = None) -> DataFrame:
    """Join all shipment-keyed tables, count lines per shipment, derive line columns.

    Lines without a shipment skip the shuffle and get NULL shipment columns.
    The per-shipment line count is a window over the already
    shipment-partitioned rows, so it adds no exchange. ``older_shipments``
    counts lines that travel in the same shipments but aren't in ``lines``.
    """
    key = "shipment_group_id"
    dims = shipment_tables(src, cfg)
    shipped = lines.filter(F.col(key).isNotNull())
    for d in dims:
        shipped = shipped.join(d, key, "left")
    shipped = shipped.withColumn("lines_in_shipment", F.count(F.lit(1)).over(Window.partitionBy(key)))
    if older_shipments is not None:
        shipped = shipped.join(older_shipments.withColumnRenamed("lines_in_shipment", "__older"), key, "left").withColumn(
            "lines_in_shipment", F.col("lines_in_shipment") + F.coalesce("__older", F.lit(0))).drop("__older")
    extra = [c for c in shipped.columns if c not in lines.columns]
    types = dict(shipped.dtypes)
    unshipped = lines.filter(F.col(key).isNull()).select(
        *lines.columns, *[F.lit(None).cast(types[c]).alias(c) for c in extra])
    both = shipped.select(*lines.columns, *extra).unionByName(unshipped)
    return both.withColumns(shipment_line_columns())
