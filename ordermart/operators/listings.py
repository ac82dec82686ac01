"""Listing attributes of order lines and the buyer's first order per category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LISTING_COLUMNS = ["listing_title", "vertical", "sub_category", "category", "business_unit",
                   "brand", "listing_unit_price", "listing_unit_price_tax",
                   "listing_created_at", "tax"]


def listing_attributes(listings: DataFrame) -> DataFrame:
    """One row per listing with the columns a fact line carries.

    The business unit is only trusted alongside a category; without one
    both are unknown.
    """
    one = listings.dropDuplicates(["listing_id"])
    return one.select(
        "listing_id",
        F.col("title").alias("listing_title"), "vertical", "sub_category", "category",
        F.when(F.col("category").isNotNull(), F.col("business_unit")).alias("business_unit"),
        "brand",
        F.col("unit_price").alias("listing_unit_price"),
        F.col("unit_price_wth_tax").alias("listing_unit_price_tax"),
        F.col("created_at").alias("listing_created_at"),
        F.col("tax_details").alias("tax"),
    )


def true_category_buyer(lines: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """'Yes' when the buyer's first order in the line's category is its first order of all.

    Needs buyer_org_id, category and order_created_at on ``lines`` (and on
    ``history``, the lines the first orders are taken from; ``lines``
    itself by default). NULL buyers and categories group together. Computed as two partial
    aggregations and a join back instead of windows, so the largest buyer
    is spread over many tasks rather than one window partition.
    """
    pairs = (lines if history is None else history).groupBy("buyer_org_id", "category").agg(
        F.min("order_created_at").alias("__pair_first"))
    buyers = pairs.groupBy("buyer_org_id").agg(F.min("__pair_first").alias("__buyer_first"))
    p = pairs.alias("p").join(
        buyers.alias("b"), F.col("p.buyer_org_id").eqNullSafe(F.col("b.buyer_org_id")), "inner")
    flags = p.select(
        F.col("p.buyer_org_id").alias("__b"), F.col("p.category").alias("__c"),
        F.when(F.col("__pair_first") == F.col("__buyer_first"), F.lit("Yes"))
        .otherwise(F.lit("NO")).alias("true_category_buyer")).repartition("__b", "__c")  # not by buyer alone: some are very large
    out = lines.join(
        flags,
        F.col("buyer_org_id").eqNullSafe(F.col("__b")) & F.col("category").eqNullSafe(F.col("__c")),
        "left")
    return out.drop("__b", "__c")
