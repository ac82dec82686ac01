"""Physical plans stay on the JVM and never pair rows wholesale.

Build and streaming jobs write as a side effect, so only the read-only jobs
are planned here.
"""

import pytest

from ordermart import jobs

READ_ONLY = [
    "approx_distinct_buyers_daily", "approx_distinct_buyers_per_seller", "approx_order_value_quantiles",
    "base_order_lines", "bulk_retail_orders", "buyer_cohort_retention", "buyer_reorder_gaps",
    "cancellation_details", "cancellation_reasons_by_month", "cancelled_order_gmv", "commission_lines_explode",
    "commission_resolution", "commission_take_rate", "daily_gmv_by_category", "delivery_lead_times",
    "exclusion_flags", "free_shipping", "gmv_by_buyer_state", "gst_summary_by_month", "head_office_addresses",
    "heavy_hitter_listings", "invoice_line_totals", "invoice_reconciliation", "latest_fulfillment_item",
    "line_amounts", "line_listing_attributes", "line_shipment_details", "linked_org_clusters", "listing_stats",
    "live_order_headers", "logistics_billing_roles", "logistics_charge_by_party", "logistics_cost_share",
    "missing_goods_invoices", "monthly_gmv_new_repeat", "order_billing_context", "order_calendar",
    "order_milestones", "org_attributes", "org_lifetime_activity", "org_recent_activity", "party_details",
    "payment_flags", "payment_mode_mix", "primary_goods_invoice", "product_category", "promoted_gmv_share",
    "promotion_flags", "rto_rate_by_seller", "seller_unit_identity", "seller_weekly_scorecard",
    "selling_category", "selling_status", "shipment_logistics_charge", "shipment_milestones",
    "shipment_value_allocation", "source_integrity_checks", "strict_selling_status",
    "top_sellers_by_category_month", "true_category_buyer", "unshipped_order_backlog",
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_python_or_pairing_operators(spark, sample, name):
    plan = _plan(getattr(jobs, name)(spark, sample))
    assert not [op for op in FORBIDDEN if op in plan]


def test_live_filter_reaches_the_line_scan(spark, sample):
    plan = _plan(jobs.base_order_lines(spark, sample))
    assert "PushedFilters: [IsNotNull(current_active), EqualTo(current_active,1)" in plan
