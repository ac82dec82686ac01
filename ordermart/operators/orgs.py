"""Organisation attributes, head offices, selling preferences and categories.

``orgs`` and ``listings`` repeat some rows; all rows of one id are copies,
so one row per id is kept with ``dropDuplicates`` on the id alone, which
plans as a partial aggregation rather than a sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.config import DEFAULT, Settings
from ordermart.functions import epoch_ms_to_local, json_field, remove_chars, week_label
from ordermart.operators.relational import asc_last, top1_per_key


def distinct_orgs(orgs: DataFrame) -> DataFrame:
    """One row per organisation."""
    return orgs.dropDuplicates(["org_id"])


def address_columns(doc: str = "head_office_address") -> dict[str, Column]:
    """City, state, pincode and the comma-joined six-part address of an address document."""
    city, state, pin = (json_field(doc, f"$.{k}") for k in ("city", "state", "pincode"))
    parts = [json_field(doc, f"$.address_line{i}") for i in (1, 2, 3)] + [city, state, pin]
    joined = parts[0]
    for p in parts[1:]:
        joined = F.concat(joined, F.lit(","), p)  # concat is NULL when any part is
    return {"address": joined, "city": city, "state": state, "pincode": pin}


def head_office_addresses(orgs: DataFrame) -> DataFrame:
    cols = address_columns()
    return distinct_orgs(orgs).select(
        "org_id", F.col("head_office_org_unit_ref").alias("org_unit_id"),
        cols["address"].alias("address"), cols["city"].alias("city"),
        cols["state"].alias("state"), cols["pincode"].alias("pincode"))


def org_party(orgs: DataFrame) -> DataFrame:
    """Per org: cleaned name, head-office city, state, pincode and owner phone."""
    cols = address_columns()
    return distinct_orgs(orgs).select(
        "org_id",
        remove_chars("display_name", "\n").alias("org_name"),
        cols["city"].alias("city"), cols["state"].alias("state"),
        cols["pincode"].alias("pincode"),
        remove_chars("owner_phone", "-").alias("phone"))


def with_party_details(df: DataFrame, party: DataFrame) -> DataFrame:
    """Attach buyer_* and seller_* party columns by buyer_org_id and seller_org_id."""
    fields = ["org_name", "city", "state", "pincode", "phone"]
    out = df
    for role in ("buyer", "seller"):
        p = party.select(F.col("org_id").alias(f"{role}_org_id"),
                         *[F.col(f).alias(f"{role}_{f}") for f in fields])
        out = out.join(p, f"{role}_org_id", "left")
    return out


def org_attributes(orgs: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Parsed identity and registration attributes of each organisation."""
    local = epoch_ms_to_local("created_at", cfg.local_offset_seconds)
    return distinct_orgs(orgs).select(
        "org_id",
        remove_chars("display_name", "\n").alias("org_name"),
        F.col("user_id_owner").alias("owner_user_id"),
        remove_chars("owner_name", "\n").alias("owner_user_name"),
        remove_chars("owner_phone", "-").alias("owner_phone"),
        "status", "created_at",
        week_label(local).alias("registration_week"),
        json_field("data", "$.pref_category").alias("pref_category"),
        F.lower(json_field("data", "$.pref_category[0]")).alias("pref_product_category"),
        json_field("data", "$.org_type").alias("org_type"),
        json_field("data", "$.identity[0].type").alias("gstin"),
        json_field("data", "$.identity[0].value").alias("gstin_value"),
    )


def selling_status(org_prefs: DataFrame) -> DataFrame:
    """Earliest preference row that mentions selling, whatever its flag."""
    data = F.col("data")
    rows = org_prefs.filter(data.contains("isSellingEnabled") | data.contains("sellingCategories"))
    rows = rows.select(
        "org_id",
        json_field("data", "$.isSellingEnabled").alias("is_selling_enabled"),
        F.col("created_at").alias("selling_enabled_time"),
        json_field("data", "$.sellingCategories").alias("pref_selling_categories"),
    )
    return top1_per_key(rows, ["org_id"], asc_last(
        "selling_enabled_time", "is_selling_enabled", "pref_selling_categories"))


def strict_selling_status(org_prefs: DataFrame) -> DataFrame:
    """Earliest enabled selling-conditions row stating both the flag and the categories."""
    data = F.col("data")
    rows = org_prefs.filter(
        (F.col("section") == "selling") & (F.col("sub_section") == "conditions")
        & (F.col("status") == "ENABLED")
        & data.contains("isSellingEnabled") & data.contains("sellingCategories"))
    rows = rows.select(
        "org_id",
        json_field("data", "$.isSellingEnabled").alias("selling"),
        "created_at",
        json_field("data", "$.sellingCategories").alias("categories"),
        json_field("data", "$.sellingCategories[0]").alias("pref_cat"),
    )
    return top1_per_key(rows, ["org_id"], asc_last("created_at", "selling", "categories"))


def selling_category_column(text: Column | str, cfg: Settings = DEFAULT) -> Column:
    """First reporting category whose substring occurs in the raw category list."""
    t = F.col(text) if isinstance(text, str) else text
    out = None
    for fragments, label in cfg.selling_category_rules:
        cond = None
        for frag in fragments:
            c = t.contains(frag)
            cond = c if cond is None else (cond | c)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def selling_category(status: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    return status.select("org_id", selling_category_column("pref_selling_categories", cfg)
                         .alias("selling_category"))


def inferred_product_category(org_prefs: DataFrame) -> DataFrame:
    """Smallest insight category name per org over enabled insight preferences."""
    rows = org_prefs.filter((F.col("section") == "insights")
                            & (F.col("sub_section") == "categories")
                            & (F.col("status") == "ENABLED"))
    return rows.groupBy("org_id").agg(
        F.min(json_field("data", "$.categories[0].categoryName")).alias("inferred_product_category"))


def product_category(attributes: DataFrame, org_prefs: DataFrame) -> DataFrame:
    inferred = inferred_product_category(org_prefs)
    return attributes.select("org_id", "pref_product_category").join(
        inferred, "org_id", "left").select(
        "org_id", "inferred_product_category",
        F.coalesce("inferred_product_category", "pref_product_category").alias("product_category"))


def listing_stats(listings: DataFrame) -> DataFrame:
    """Active listing count and latest active listing creation per org."""
    active = listings.filter(F.col("status") == "ACTIVE")
    return active.groupBy("org_id").agg(
        F.count_distinct("listing_id").alias("active_listing_count"),
        F.max("created_at").alias("last_listing_created_at_ts"))
