"""Exclusion rules: which order lines are real marketplace business.

``include`` is NULL for a real line and 'NO' for an excluded one; excluded
lines stay in the fact. Rules are tried in order and the first that holds
decides; a rule whose test is NULL does not hold. Every rule except the
packaging-category one depends only on the order, so the rules are
evaluated once per order and combined with the line's category afterwards.

Rule order:
  1 order type EXCHANGE; 2 buyer name has an internal company name;
  3-4 buyer or seller name has the platform's name; 5-6 buyer or seller
  name has a test marker; 7 seller on the allow-list: included, later
  rules skipped; 8 seller deny-list; 9 buyer deny-list; 10 order deny-list;
  11 TERMINATED on or after terminated_since; 12 payment was opened and
  the buyer cancelled; 13 first-party buyer on or after first_party_since
  unless exempt; 14 still PAYMENT_OPEN; 15 packaging category;
  16 buyer-cancelled value above fake_cancel_gmv.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.config import DEFAULT, Settings


def _holds(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _contains_any(text: str, fragments: tuple[str, ...]) -> Column:
    if not fragments:
        return F.lit(False)
    out = None
    for frag in fragments:
        c = _holds(F.col(text).contains(frag))
        out = c if out is None else out | c
    return out


def _in(col: str, values: tuple[str, ...]) -> Column:
    return _holds(F.col(col).isin(*values)) if values else F.lit(False)


def order_rule_columns(cfg: Settings = DEFAULT) -> dict[str, Column]:
    """Order-level parts of the rules.

    Needs on each order row: order_type, order_status, order_id,
    buyer_org_id, seller_org_id, buyer_org_name, seller_org_name, order_date
    (local midnight), prepaid and cancelled_gmv.
    """
    day = F.to_date("order_date")
    before = (
        _holds(F.col("order_type") == "EXCHANGE")
        | _contains_any("buyer_org_name", cfg.internal_company_names)
        | _contains_any("buyer_org_name", cfg.platform_names)
        | _contains_any("seller_org_name", cfg.platform_names)
        | _contains_any("buyer_org_name", cfg.test_markers)
        | _contains_any("seller_org_name", cfg.test_markers)
    )
    allowed = _in("seller_org_id", cfg.seller_allow_list)
    after = (
        _in("seller_org_id", cfg.seller_deny_list)
        | _in("buyer_org_id", cfg.buyer_deny_list)
        | _in("order_id", cfg.order_deny_list)
        | _holds((F.col("order_status") == "SELLER_ORDER_TERMINATED") & (day >= F.lit(cfg.terminated_since)))
        | _holds(F.col("prepaid") & (F.col("order_status") == "SELLER_ORDER_BUYER_CANCEL"))
        | (_in("buyer_org_id", cfg.first_party_buyers) & _holds(day >= F.lit(cfg.first_party_since))
           & ~_in("order_id", cfg.first_party_exempt_orders))
        | _holds(F.col("order_status") == "SELLER_ORDER_PAYMENT_OPEN")
    )
    fake_cancel = _holds(F.col("cancelled_gmv") > F.lit(cfg.fake_cancel_gmv))
    return {"__excl_before": before, "__excl_allowed": allowed,
            "__excl_after": after, "__excl_fake": fake_cancel}


def include_column(cfg: Settings = DEFAULT) -> Column:
    """Combine the order-level parts with the line's category into ``include``."""
    packaging = _holds(F.col("category") == cfg.packaging_category)
    return (F.when(F.col("__excl_before"), F.lit("NO"))
            .when(F.col("__excl_allowed"), F.lit(None).cast("string"))
            .when(F.col("__excl_after") | packaging | F.col("__excl_fake"), F.lit("NO")))


RULE_PARTS = ["__excl_before", "__excl_allowed", "__excl_after", "__excl_fake"]
