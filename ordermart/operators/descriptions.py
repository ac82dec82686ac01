"""Descriptive columns of order lines: hand-kept mapping lists, fulfilment route, unit weight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.orgs import address_columns
from ordermart.operators.relational import current_rows, top1_per_key

ONE_KEY_LISTS = ["buyer_mapping", "seller_mapping", "cohort_mapping", "order_mapping", "dts_mapping", "seller_gstin",
                 "city_district", "token_expectation"]
TWO_KEY_LISTS = ["zone_mapping", "top60city"]


def rejected_because(two_keys: Column) -> Column:
    """Why an entry of the mapping lists can't be used; NULL for a valid one."""
    known = F.coalesce(F.col("mapping").isin(ONE_KEY_LISTS + TWO_KEY_LISTS), F.lit(False))
    return (F.when(~known, "unknown list").when(F.col("key_1").isNull(), "key_1 is missing")
            .when(two_keys & F.col("key_2").isNull(), "key_2 is missing"))


def mapping_entries(mappings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The latest valid entry per list and key, and the rejected rows with their ``reason``.

    Ties on the time go to the largest row id. A newer NULL value replaces an older one.
    """
    two_keys = F.col("mapping").isin(TWO_KEY_LISTS)
    checked = mappings.withColumn("reason", rejected_because(two_keys))
    latest = F.max(F.struct("updated_at", "row_id", "value_1", "value_2")).alias("latest")
    entries = (checked.where("reason is null").groupBy("mapping", "key_1", F.when(two_keys, F.col("key_2")).alias("key_2"))
               .agg(latest).select("mapping", "key_1", "key_2", "latest.value_1", "latest.value_2", "latest.row_id"))
    return entries, checked.where("reason is not null")


def order_routes(fulfillment_lines: DataFrame, units: DataFrame) -> DataFrame:
    """Fulfilment centre and both addresses of each order's latest live route."""
    live = current_rows(fulfillment_lines).where("seller_order_id is not null")
    route = top1_per_key(live, ["seller_order_id"], [F.desc_nulls_last("updated_at"), F.desc("fulfillment_line_id")])
    parsed = address_columns("unit_address")
    for role, name in (("buyer", "shipto"), ("seller", "shipfrom")):
        side = units.select(F.col("org_unit_id").alias(f"{role}_org_unit_id"),
                            *(column.alias(f"{name}_{part}") for part, column in parsed.items()),
                            F.col("unit_name").alias(f"{name}_org_unit_name"))
        route = route.join(side, F.col(f"{name}_address_id") == F.col(f"{role}_org_unit_id"), "left")
    return route.withColumnRenamed("seller_order_id", "order_id").drop(
        "fulfillment_line_id", "shipto_address_id", "shipfrom_address_id", "updated_at", "current_active")


def latest_weights(catalogue: DataFrame) -> DataFrame:
    """Latest weight of each SKU; of weights taken at the same time, the heaviest."""
    return (catalogue.groupBy(F.substring("item_id", 33, 28).alias("sales_unit_id"))
            .agg(F.max(F.struct("updated_at", "unit_weight_in_gm")).alias("latest"))
            .select("sales_unit_id", F.col("latest.unit_weight_in_gm").alias("unit_weight_gms")))


def ship_from_units(routes: DataFrame, units: DataFrame) -> DataFrame:
    """Tax identity of the unit that each order ships from; NULL without a route or a known unit."""
    identity = units.select(F.col("org_unit_id").alias("seller_org_unit_id"), "legal_name", "trade_name", "gstin", "state_name")
    return routes.select("order_id", "seller_org_unit_id", F.col("shipfrom_city").alias("unit_city")).join(identity, "seller_org_unit_id", "left")


def attach_list(df: DataFrame, entries: DataFrame, name: str, keys: list[str], **values: str) -> DataFrame:
    """Left join with one mapping list on its one or two keys; ``values`` names the columns to take."""
    found = entries.where(F.col("mapping") == name).select(
        *(F.col(f"key_{i}").alias(key) for i, key in enumerate(keys, 1)), *(F.col(v).alias(c) for c, v in values.items()))
    return df.join(found, keys, "left")


SEGMENT_TAGS = ["buyer_tag", "seller_tag", "order_tag", "distribution", "dts_tag"]


def with_segment_tags(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the tags of a line's buyer, seller and order."""
    df = attach_list(lines, entries, "buyer_mapping", ["buyer_org_id"], buyer_tag="value_1")
    df = attach_list(df, entries, "cohort_mapping", ["buyer_org_id"], __cohort="value_1")
    df = attach_list(df, entries, "seller_mapping", ["seller_org_id"], seller_tag="value_1", __seller_kind="value_2")
    df = attach_list(df, entries, "order_mapping", ["order_id"], __order_kind="value_1")
    df = attach_list(df, entries, "dts_mapping", ["order_id"], dts_tag="value_1")
    return df.withColumns({
        "order_tag": F.when(F.col("__cohort").contains("cohort"), F.col("__cohort")).otherwise(F.col("__order_kind")),
        "distribution": F.when(F.col("__seller_kind") == "Distribution", F.col("__seller_kind")),
    }).drop("__cohort", "__seller_kind", "__order_kind")


def with_token_flag(orders: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``token_taken``: was a token amount asked for the order?"""
    df = attach_list(orders, entries, "token_expectation", ["order_id"], __token="row_id")
    return df.withColumn("token_taken", F.when(F.col("__token").isNotNull(), "YES").otherwise("NO")).drop("__token")


def with_org_tags(orgs: DataFrame, entries: DataFrame) -> DataFrame:
    """Add an organisation's buyer tag and top-city tier, and replace its tax id where the lists have an entry, even a NULL one."""
    df = attach_list(orgs, entries, "buyer_mapping", ["org_id"], buyer_tag="value_1")
    df = attach_list(df, entries, "top60city", ["state", "city"], top60_mapped_city="value_1", top60_tag="value_2")
    df = attach_list(df, entries, "seller_gstin", ["org_id"], __entry="row_id", __gstin="value_1")
    own = F.when(F.col("__entry").isNull(), F.col("gstin_value")).otherwise(F.col("__gstin"))
    return df.withColumn("gstin_value", own).select(*orgs.columns, "buyer_tag", "top60_mapped_city", "top60_tag")


def line_descriptions(lines: DataFrame, entries: DataFrame, routes: DataFrame, weights: DataFrame) -> DataFrame:
    """One row per line with its order, tags, zone, weight, route and token flag; NULL where nothing matches."""
    df = lines.select("order_line_id", "order_id", "order_date", "buyer_org_id", "seller_org_id", "category", "buyer_state", "sales_unit_id")
    df = df.join(weights, "sales_unit_id", "left").join(routes, "order_id", "left")
    df = with_token_flag(with_segment_tags(df, entries), entries)
    df = attach_list(df, entries, "zone_mapping", ["category", "buyer_state"], zone="value_1")
    df = attach_list(df, entries, "top60city", ["shipto_state", "shipto_city"], top60_mapped_city="value_1", top60_tag="value_2")
    df = attach_list(df, entries, "city_district", ["shipto_pincode"], shipto_district="value_1")
    return df.select(
        "order_line_id", "order_id", "order_date", *SEGMENT_TAGS, "zone",
        "unit_weight_gms", "fulfillment_center", "buyer_org_unit_id", "shipto_address", "shipto_city", "shipto_state",
        "shipto_pincode", "shipto_org_unit_name", "shipto_district", "seller_org_unit_id", "shipfrom_address",
        "shipfrom_city", "shipfrom_state", "shipfrom_pincode", "shipfrom_org_unit_name", "top60_mapped_city", "top60_tag",
        "token_taken")
