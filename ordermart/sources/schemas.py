"""Declared schemas of the raw marketplace tables.

Sources are read with these schemas rather than inferred ones, so a drifting
upstream file fails loudly or reads as NULL instead of silently changing a
column's type. ``ts`` columns are UTC instants (TimestampType); ``ms``
columns are epoch milliseconds; money is integer paise.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, T = StringType(), LongType(), IntegerType(), DoubleType(), TimestampType()

ORGS = _struct(
    ("org_id", S), ("display_name", S), ("user_id_owner", S), ("owner_name", S),
    ("owner_phone", S), ("status", S), ("head_office_org_unit_ref", S),
    ("head_office_address", S), ("created_at", L), ("data", S),
)
ORG_PREFS = _struct(
    ("org_id", S), ("section", S), ("sub_section", S), ("status", S), ("data", S),
    ("created_at", L),
)
LISTINGS = _struct(
    ("listing_id", S), ("org_id", S), ("status", S), ("title", S), ("tax_details", S),
    ("vertical", S), ("sub_category", S), ("category", S), ("business_unit", S),
    ("brand", S), ("unit_price", D), ("unit_price_wth_tax", D), ("created_at", L),
)
SELLER_ORDERS = _struct(
    ("order_id", S), ("buyer_id", S), ("seller_id", S), ("order_status", S),
    ("order_type", S), ("total_order_sp_paise", L), ("extra_data", S),
    ("created_at", T), ("current_active", I),
)
ORDER_LINES = _struct(
    ("order_line_id", S), ("seller_order_id", S), ("order_line_status", S),
    ("listing_id", S), ("sales_unit_id", S), ("units", L), ("per_unit_sp_paise", L),
    ("order_line_sp_paise", L), ("properties", S), ("created_at", T),
    ("current_active", I),
)
TAX_LINES = _struct(
    ("tax_line_id", S), ("taxable_entity_id", S), ("tax_amount_paise", L),
    ("current_active", I),
)
STATE_TRANSITIONS = _struct(
    ("entity_id", S), ("entity_type", S), ("new_state", S), ("created_at", T),
)
FULFILLMENT_ITEMS = _struct(
    ("fulfillment_line_items_id", L), ("order_line_id", S), ("fulfillment_id", S),
    ("shipment_group_id", S), ("status", S), ("created_at", T), ("current_active", I),
)
SHIPMENT_GROUPS = _struct(
    ("shipment_group_id", S), ("shipment_status", S), ("awb_number", S),
    ("shipment_type", S), ("created_at", T), ("current_active", I),
)
INVOICES = _struct(
    ("invoice_id", S), ("invoice_ref_id", S), ("invoice_type", S),
    ("amount_in_paisa", L), ("num_of_items", L), ("buyer_org_id", S),
    ("seller_org_id", S), ("shipment_group_id", S), ("created_at", T),
    ("current_active", I),
)
INVOICE_LINES = _struct(
    ("invoice_line_id", S), ("order_id", S), ("type", S), ("state", S),
    ("total_line_price_in_paise", L), ("metadata", S), ("qty_details", S),
    ("current_active", I),
)
COMMISSION_LINE = _struct(
    ("commissionLineId", S), ("orderLineId", S), ("listingId", S), ("invoiceLineId", S),
    ("invoiceLineDescription", S), ("invoicedAmountInPaise", L), ("commissionPaise", L),
    ("commissionTaxPaise", L), ("totalCommissionPaise", L), ("rate", D),
    ("entity", _struct(("type", S))),
)
ORDER_COMMISSIONS = _struct(
    ("id", S), ("orderId", S), ("shipmentGroupId", S), ("status", S),
    ("goodsInvoiceId", S), ("goodsInvoiceRefId", S), ("sellerChargesInvoiceId", S),
    ("sellerChargesInvoiceRefId", S), ("sellerGSTN", S), ("sellerOrgId", S),
    ("buyerOrgId", S), ("platformGSTN", S), ("platformOrgId", S), ("receivableId", S),
    ("invoiceAmountPaise", L), ("goodsInvoiceCreatedAt", L), ("createdAt", L),
    ("updatedAt", L), ("deliveryTimestamp", L), ("defaultCommission", D),
    ("flags", ArrayType(S)), ("orderCommissionLines", ArrayType(COMMISSION_LINE)),
)

ORG_UNITS = _struct(
    ("org_unit_id", S), ("org_id", S), ("unit_name", S), ("unit_address", S), ("legal_name", S),
    ("trade_name", S), ("gstin", S), ("state_name", S),
)
FULFILLMENT_LINES = _struct(
    ("fulfillment_line_id", S), ("seller_order_id", S), ("fulfillment_center", S),
    ("shipfrom_address_id", S), ("shipto_address_id", S), ("updated_at", T), ("current_active", I),
)
LOGISTICS_CATALOGUE = _struct(("item_id", S), ("unit_weight_in_gm", D), ("updated_at", T))
MAPPINGS = _struct(
    ("row_id", S), ("mapping", S), ("key_1", S), ("key_2", S), ("value_1", S), ("value_2", S), ("updated_at", T),
)

SCHEMAS: dict[str, StructType] = {
    "orgs": ORGS,
    "org_prefs": ORG_PREFS,
    "listings": LISTINGS,
    "seller_orders": SELLER_ORDERS,
    "order_lines": ORDER_LINES,
    "tax_lines": TAX_LINES,
    "state_transitions": STATE_TRANSITIONS,
    "fulfillment_items": FULFILLMENT_ITEMS,
    "shipment_groups": SHIPMENT_GROUPS,
    "invoices": INVOICES,
    "invoice_lines": INVOICE_LINES,
    "order_commissions": ORDER_COMMISSIONS,
    "org_units": ORG_UNITS,
    "fulfillment_lines": FULFILLMENT_LINES,
    "logistics_catalogue": LOGISTICS_CATALOGUE,
    "mappings": MAPPINGS,
}
