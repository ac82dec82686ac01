"""Platform invoice lines and how they reconcile with order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import json_field, json_in_json, json_number
from ordermart.operators.relational import current_rows

BILLABLE_TYPES = ("TAX_INVOICE", "BILL_OF_SUPPLY")


def billable_invoice_lines(invoice_lines: DataFrame) -> DataFrame:
    """Live, active tax-invoice and bill-of-supply lines with their nested order line id."""
    rows = current_rows(invoice_lines).filter(
        (F.col("state") == "ACTIVE") & F.col("type").isin(*BILLABLE_TYPES))
    return rows.withColumn("__line_id", json_in_json("metadata", "$.metadata", "$.orderLineId"))


def invoice_line_totals(invoice_lines: DataFrame) -> DataFrame:
    """Invoiced amount (rupees) and quantity per order line."""
    rows = billable_invoice_lines(invoice_lines).filter(F.col("__line_id").isNotNull())
    return rows.groupBy(F.col("__line_id").alias("order_line_id")).agg(
        (F.sum("total_line_price_in_paise") / F.lit(100.0)).alias("amount"),
        F.sum(json_number(json_field("qty_details", "$.qty"))).alias("qty"))


def reconciliation_columns() -> dict[str, Column]:
    """invoice_amount and invoiced_qty of a line.

    Needs per line: amount and qty from ``invoice_line_totals`` (NULL without
    a row), a ``__has_totals`` flag, invoiced_value, num_of_items and
    lines_in_shipment. Lines are grouped by order_id, which has at most a few
    hundred lines, so the window stays small.
    """
    k = F.sum(F.col("__has_totals").cast("int")).over(Window.partitionBy("order_id"))
    own = k > 0
    return {
        "invoice_amount": F.when(own, F.coalesce(F.col("amount"), F.lit(0.0)))
        .otherwise(F.col("invoiced_value")),
        "invoiced_qty": F.when(own, F.coalesce(F.col("qty"), F.lit(0.0)))
        .otherwise(F.try_divide(F.col("num_of_items").cast("double"), F.col("lines_in_shipment"))),
    }
