"""Independent DuckDB statements of what the jobs return.

Each statement reads the raw tables as DuckDB views named like the source
tables (``seller_orders``, ``order_lines`` ...). They restate the table
definitions in plain SQL, without the Spark code's plan choices, and the
tests compare every job that has one with its statement. Timestamps read
by DuckDB are TIMESTAMPTZ; local time is UTC plus 5:30, cut to seconds.
"""

from __future__ import annotations


def _loc(x: str) -> str:
    return f"date_trunc('second', ({x} AT TIME ZONE 'UTC') + INTERVAL 19800 SECOND)"


def _ms_loc(x: str) -> str:
    return f"(TIMESTAMP '1970-01-01' + to_milliseconds({x} + 19800000))"


def _js(doc: str, path: str) -> str:
    """JSON value as text, NULL for NULL or malformed documents."""
    return f"(CASE WHEN json_valid({doc}) THEN json_extract_string({doc}, '{path}') END)"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


HDR = """hdr AS (
  SELECT order_id, buyer_id, seller_id, order_status, order_type, total_order_sp_paise, extra_data, created_at
  FROM seller_orders WHERE current_active = 1
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_status NULLS LAST, buyer_id NULLS LAST,
    seller_id NULLS LAST, order_type NULLS LAST, total_order_sp_paise NULLS LAST, extra_data NULLS LAST,
    created_at NULLS LAST) = 1)"""
CL = """cl AS (
  SELECT order_line_id, seller_order_id, order_line_status, listing_id, sales_unit_id, units,
         per_unit_sp_paise, order_line_sp_paise, properties, created_at
  FROM order_lines WHERE current_active = 1
  QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY order_line_sp_paise NULLS LAST,
    units NULLS LAST, per_unit_sp_paise NULLS LAST, created_at NULLS LAST, listing_id NULLS LAST,
    order_line_status NULLS LAST, properties NULLS LAST, seller_order_id NULLS LAST,
    sales_unit_id NULLS LAST) = 1)"""
BASE = """base AS (
  SELECT l.seller_order_id AS order_id, l.order_line_id, l.listing_id, l.sales_unit_id, l.order_line_status,
         l.units, l.per_unit_sp_paise, l.order_line_sp_paise, l.properties, l.created_at AS line_created_at,
         h.buyer_id AS buyer_org_id, h.seller_id AS seller_org_id, h.order_status, h.order_type,
         h.extra_data, h.created_at AS order_created_at
  FROM cl l JOIN hdr h ON l.seller_order_id = h.order_id
  WHERE h.order_status IS NOT NULL AND h.order_status NOT IN ('SELLER_ORDER_DRAFT', 'SELLER_ORDER_RESERVED'))"""
TAX = """tax AS (
  SELECT taxable_entity_id AS order_line_id, sum(tax_amount_paise) AS tax_paise
  FROM (SELECT DISTINCT * FROM tax_lines WHERE current_active = 1) GROUP BY 1)"""
OM = f"""om AS (
  SELECT entity_id AS order_id,
    {_loc("min(CASE WHEN new_state = 'SELLER_ORDER_RTS' THEN created_at END)")} AS rts,
    {_loc("max(CASE WHEN new_state = 'SELLER_ORDER_HOLD' THEN created_at END)")} AS hold_date,
    {_loc("max(CASE WHEN new_state = 'SELLER_ORDER_EXPIRED' THEN created_at END)")} AS expired_date,
    {_loc("max(CASE WHEN new_state IN ('SELLER_ORDER_BUYER_CANCEL', 'SELLER_ORDER_SELLER_CANCEL') THEN created_at END)")} AS cancel_time,
    bool_or(new_state = 'SELLER_ORDER_PAYMENT_OPEN') AS prepaid
  FROM state_transitions WHERE entity_type = 'SELLER_ORDER' GROUP BY entity_id)"""
ORGN = f"""orgn AS (
  SELECT org_id, any_value(replace(display_name, chr(10), '')) AS org_name,
    any_value({_js("head_office_address", "$.city")}) AS city,
    any_value({_js("head_office_address", "$.state")}) AS state,
    any_value({_js("head_office_address", "$.pincode")}) AS pincode,
    any_value(replace(owner_phone, '-', '')) AS phone
  FROM orgs GROUP BY org_id)"""
LST = """lst AS (
  SELECT listing_id, any_value(category) AS category,
         any_value(CASE WHEN category IS NOT NULL THEN business_unit END) AS business_unit
  FROM listings GROUP BY listing_id)"""
CGMV = """cgmv AS (
  SELECT order_id, sum(total_order_sp_paise) / 100.0 AS gmv
  FROM seller_orders WHERE order_status = 'SELLER_ORDER_BUYER_CANCEL' GROUP BY order_id)"""
# Fact lines with include, calendar and amounts (excluded lines kept).
FL = f"""fl AS (
  SELECT b.*, t.tax_paise,
    b.order_line_sp_paise + coalesce(t.tax_paise, 0) AS total_paise,
    (b.order_line_sp_paise + coalesce(t.tax_paise, 0)) / 100.0 AS total_line_amount,
    {_loc("b.order_created_at")} AS order_date_time,
    CAST(CAST({_loc("b.order_created_at")} AS DATE) AS TIMESTAMP) AS order_date,
    strftime({_loc("b.order_created_at")}, '%Y/%m') AS order_month,
    ls.category, ls.business_unit,
    bo.org_name AS buyer_org_name, so.org_name AS seller_org_name, bo.state AS buyer_state, so.state AS seller_state,
    CASE
      WHEN b.order_type = 'EXCHANGE' THEN 'NO'
      WHEN contains(bo.org_name, 'KESTREL LABS') THEN 'NO'
      WHEN contains(bo.org_name, 'Tradewell') THEN 'NO'
      WHEN contains(so.org_name, 'Tradewell') THEN 'NO'
      WHEN contains(bo.org_name, 'Test-QA') THEN 'NO'
      WHEN contains(so.org_name, 'Test-QA') THEN 'NO'
      WHEN b.seller_org_id = 'ORG964XV0ESP60J' THEN NULL
      WHEN b.seller_org_id = 'ORGJ1S8W1P75E8V' THEN 'NO'
      WHEN b.buyer_org_id = 'ORG0TG3636T0XV5' THEN 'NO'
      WHEN b.order_status = 'SELLER_ORDER_TERMINATED'
           AND CAST({_loc("b.order_created_at")} AS DATE) >= DATE '2019-02-01' THEN 'NO'
      WHEN om.prepaid AND b.order_status = 'SELLER_ORDER_BUYER_CANCEL' THEN 'NO'
      WHEN b.buyer_org_id = 'ORGQQAW04PDGF9Z'
           AND CAST({_loc("b.order_created_at")} AS DATE) >= DATE '2019-05-01' THEN 'NO'
      WHEN b.order_status = 'SELLER_ORDER_PAYMENT_OPEN' THEN 'NO'
      WHEN ls.category = 'Fullfilment Material' THEN 'NO'
      WHEN cg.gmv > 1000000 THEN 'NO'
    END AS include
  FROM base b
  LEFT JOIN tax t USING (order_line_id)
  LEFT JOIN lst ls ON ls.listing_id = b.listing_id
  LEFT JOIN orgn bo ON bo.org_id = b.buyer_org_id
  LEFT JOIN orgn so ON so.org_id = b.seller_org_id
  LEFT JOIN om ON om.order_id = b.order_id
  LEFT JOIN cgmv cg ON cg.order_id = b.order_id)"""
INC = "inc AS (SELECT * FROM fl WHERE include IS NULL)"
FACT = [HDR, CL, BASE, TAX, OM, ORGN, LST, CGMV, FL, INC]

LIVE_ORDER_HEADERS_SQL = _with(HDR) + "SELECT * FROM hdr"

BASE_ORDER_LINES_SQL = _with(HDR, CL, BASE) + "SELECT * FROM base"

LINE_AMOUNTS_SQL = _with(HDR, CL, BASE, TAX) + """
SELECT order_line_id, per_unit_sp_paise / 100.0 AS per_unit_price, order_line_sp_paise / 100.0 AS order_line_amount,
  tax_paise / 100.0 AS tax_line_amount,
  (order_line_sp_paise + coalesce(tax_paise, 0)) / 100.0 AS total_line_amount,
  CASE WHEN order_line_status IS NULL OR order_line_status IN ('SELLER_ORDER_LINE_DRAFT', 'SELLER_ORDER_LINE_RESERVED')
       THEN 0.0 ELSE (order_line_sp_paise + coalesce(tax_paise, 0)) / 100.0 END AS new_total_line_amount
FROM base LEFT JOIN tax USING (order_line_id)"""

ORDER_CALENDAR_SQL = _with(HDR, CL, BASE) + f"""
SELECT order_line_id,
  {_loc("line_created_at")} AS order_line_created_at,
  CAST(CAST({_loc("line_created_at")} AS DATE) AS TIMESTAMP) AS order_line_created_date,
  {_loc("order_created_at")} AS order_date_time,
  CAST(CAST({_loc("order_created_at")} AS DATE) AS TIMESTAMP) AS order_date,
  CASE CAST({_loc("order_created_at")} AS DATE)
    WHEN DATE '2018-12-31' THEN '2019/1' WHEN DATE '2019-12-30' THEN '2019/53' WHEN DATE '2019-12-31' THEN '2019/53'
    ELSE CAST(year({_loc("order_created_at")}) AS VARCHAR) || '/' || CAST(weekofyear({_loc("order_created_at")}) AS VARCHAR)
  END AS order_wk,
  strftime({_loc("order_created_at")}, '%Y/%m') AS order_month,
  CAST(CASE WHEN DATE '2027-01-01' - CAST(order_created_at AT TIME ZONE 'UTC' AS DATE) > 44 THEN 1 ELSE 0 END AS INTEGER) AS partition_date
FROM base"""

ORDER_MILESTONES_SQL = _with(OM) + "SELECT * FROM om"

CANCELLED_ORDER_GMV_SQL = _with(CGMV) + "SELECT * FROM cgmv"

PAYMENT_FLAGS_SQL = _with(HDR, OM) + f"""
SELECT h.order_id, {_js("h.extra_data", "$.selected_payment_method")} AS payment_mode,
  CASE WHEN om.prepaid THEN 'PREPAYMENT' END AS prepayment_tag
FROM hdr h LEFT JOIN om USING (order_id)"""

CANCELLATION_DETAILS_SQL = _with(HDR, OM) + f"""
SELECT h.order_id,
  regexp_replace({_js("h.extra_data", "$.cancel_reason")}, '[\\r\\n\\t]', '', 'g') AS cancel_reason,
  regexp_replace({_js("h.extra_data", "$.buyer_remarks")}, '[\\r\\n\\t]', '', 'g') AS buyer_remarks,
  om.cancel_time AS cancellation_time, strftime(om.cancel_time, '%Y-%m-%d') AS cancelation_day
FROM hdr h LEFT JOIN om USING (order_id)"""

PROMOTION_FLAGS_SQL = _with(HDR, CL, BASE) + f"""
SELECT order_line_id, {_js("properties", "$.promotion_info.ad_group_id")} AS ad_group_id,
  CAST(CASE WHEN regexp_matches(coalesce({_js("properties", "$.promotion_info.ad_group_id")}, ''), '^\\s*\\+?0*[1-9][0-9]*\\s*$')
       THEN 1 ELSE 0 END AS INTEGER) AS is_promoted
FROM base"""

LINE_LISTING_ATTRIBUTES_SQL = _with(HDR, CL, BASE) + """,
l1 AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY listing_id) = 1)
SELECT b.order_line_id, l.title AS listing_title, l.vertical, l.sub_category, l.category,
  CASE WHEN l.category IS NOT NULL THEN l.business_unit END AS business_unit, l.brand,
  l.unit_price AS listing_unit_price, l.unit_price_wth_tax AS listing_unit_price_tax,
  l.created_at AS listing_created_at, l.tax_details AS tax
FROM base b LEFT JOIN l1 l ON l.listing_id = b.listing_id"""

HEAD_OFFICE_ADDRESSES_SQL = f"""
WITH o AS (SELECT * FROM orgs QUALIFY row_number() OVER (PARTITION BY org_id) = 1)
SELECT org_id, head_office_org_unit_ref AS org_unit_id,
  {_js("head_office_address", "$.address_line1")} || ',' || {_js("head_office_address", "$.address_line2")} || ','
  || {_js("head_office_address", "$.address_line3")} || ',' || {_js("head_office_address", "$.city")} || ','
  || {_js("head_office_address", "$.state")} || ',' || {_js("head_office_address", "$.pincode")} AS address,
  {_js("head_office_address", "$.city")} AS city, {_js("head_office_address", "$.state")} AS state,
  {_js("head_office_address", "$.pincode")} AS pincode
FROM o"""

PARTY_DETAILS_SQL = _with(HDR, CL, BASE, ORGN) + """
SELECT b.order_line_id, bo.org_name AS buyer_org_name, bo.city AS buyer_city, bo.state AS buyer_state,
  bo.pincode AS buyer_pincode, bo.phone AS buyer_phone, so.org_name AS seller_org_name, so.city AS seller_city,
  so.state AS seller_state, so.pincode AS seller_pincode, so.phone AS seller_phone
FROM base b LEFT JOIN orgn bo ON bo.org_id = b.buyer_org_id LEFT JOIN orgn so ON so.org_id = b.seller_org_id"""

EXCLUSION_FLAGS_SQL = _with(*FACT) + "SELECT order_line_id, include FROM fl"

TRUE_CATEGORY_BUYER_SQL = _with(HDR, CL, BASE, LST) + """,
x AS (SELECT b.*, l.category FROM base b LEFT JOIN lst l ON l.listing_id = b.listing_id),
y AS (SELECT order_line_id,
  min(order_created_at) OVER (PARTITION BY buyer_org_id) AS b_first,
  min(order_created_at) OVER (PARTITION BY buyer_org_id, category) AS c_first FROM x)
SELECT order_line_id, CASE WHEN c_first = b_first THEN 'Yes' ELSE 'NO' END AS true_category_buyer FROM y"""

_GRAINS = [("buyer", "buyer_org_id", None), ("buyer_seller", "buyer_org_id", "seller_org_id"),
           ("buyer_category", "buyer_org_id", "category"), ("buyer_bu", "buyer_org_id", "business_unit"),
           ("seller", "seller_org_id", None), ("seller_category", "seller_org_id", "category"),
           ("seller_bu", "seller_org_id", "business_unit")]


def _grain_select(grain: str, first: str, second: str | None) -> str:
    other = second or "CAST(NULL AS VARCHAR)"
    keys = first + (f", {second}" if second else "")
    cond = f"{first} IS NOT NULL" + (f" AND {second} IS NOT NULL" if second else "")
    return (f"SELECT '{grain}' AS grain, {first} AS org_id, {other} AS other_key, "
            f"min(order_date_time) AS first_order_at, max(order_date_time) AS last_order_at "
            f"FROM inc WHERE {cond} GROUP BY {keys}")


FIRST_LAST_ORDER_DATES_SQL = _with(*FACT) + "\nUNION ALL\n".join(_grain_select(*g) for g in _GRAINS)

FLD = "fld AS (\n" + "\nUNION ALL\n".join(_grain_select(*g) for g in _GRAINS) + ")"


def _wk(x: str) -> str:
    return f"(CAST(year({x}) AS VARCHAR) || '/' || CAST(weekofyear({x}) AS VARCHAR))"


def _flag_join(alias: str, grain: str, first: str, second: str | None) -> str:
    cond = f"{alias}.grain = '{grain}' AND {alias}.org_id = f.{first}"
    cond += f" AND {alias}.other_key = f.{second}" if second else ""
    return f"LEFT JOIN fld {alias} ON {cond}"


_WEEKLY = {"buyer": "buyer_overall_newrep", "buyer_seller": "buyer_seller_newrep",
           "buyer_category": "buyer_cat_newrep", "buyer_bu": "buyer_bu_newrep",
           "seller": "seller_overall_newrep", "seller_category": "seller_cat_newrep",
           "seller_bu": "seller_bu_newrep"}
_MONTHLY = {"buyer": "buyer_month_newrep", "buyer_seller": "buyer_seller_month_newrep",
            "buyer_category": "buyer_cat_month_newrep", "buyer_bu": "buyer_bu_month_newrep"}


def _newrep_sql(monthly: bool) -> str:
    grains = [g for g in _GRAINS if not monthly or g[0] in _MONTHLY]
    cols, joins = [], []
    for i, (grain, first, second) in enumerate(grains):
        a = f"g{i}"
        joins.append(_flag_join(a, grain, first, second))
        if monthly:
            cols.append(f"CASE WHEN {a}.first_order_at IS NULL THEN 'New' WHEN date_trunc('month', {a}.first_order_at) "
                        f"= date_trunc('month', f.order_date_time) THEN 'New' ELSE 'Repeat' END AS {_MONTHLY[grain]}")
        else:
            missing = "New" if grain.startswith("buyer") else "Repeat"
            cols.append(f"CASE WHEN {a}.first_order_at IS NULL THEN '{missing}' WHEN {_wk(a + '.first_order_at')} "
                        f"= {_wk('f.order_date_time')} THEN 'New' ELSE 'Repeat' END AS {_WEEKLY[grain]}")
    return _with(*FACT, FLD) + "SELECT f.order_line_id,\n  " + ",\n  ".join(cols) + "\nFROM fl f\n" + "\n".join(joins)


NEW_REPEAT_WEEKLY_SQL = _newrep_sql(False)
NEW_REPEAT_MONTHLY_SQL = _newrep_sql(True)

MONTHLY_GMV_NEW_REPEAT_SQL = _with(*FACT, FLD) + """,
flagged AS (
  SELECT f.*, CASE WHEN g.first_order_at IS NULL THEN 'New'
    WHEN date_trunc('month', g.first_order_at) = date_trunc('month', f.order_date_time) THEN 'New'
    ELSE 'Repeat' END AS buyer_month_newrep
  FROM inc f LEFT JOIN fld g ON g.grain = 'buyer' AND g.org_id = f.buyer_org_id)
SELECT order_month, category, buyer_month_newrep, sum(total_paise) / 100.0 AS gmv,
  count(DISTINCT order_id) AS orders, count(DISTINCT buyer_org_id) AS buyers, count(*) AS lines
FROM flagged GROUP BY ALL"""

DAILY_GMV_BY_CATEGORY_SQL = _with(*FACT) + """
SELECT CAST(order_date AS DATE) AS day, category, sum(total_paise) / 100.0 AS gmv,
  sum(CASE WHEN order_line_status IS NULL OR order_line_status IN ('SELLER_ORDER_LINE_DRAFT', 'SELLER_ORDER_LINE_RESERVED')
      THEN 0 ELSE total_paise END) / 100.0 AS new_gmv,
  count(DISTINCT order_id) AS orders, count(*) AS lines, sum(units) AS units
FROM inc GROUP BY ALL"""

BULK_RETAIL_ORDERS_SQL = _with(HDR, CL, BASE, TAX) + """
SELECT order_id, sum(order_line_sp_paise + coalesce(tax_paise, 0)) / 100.0 AS order_gmv,
  CASE WHEN sum(order_line_sp_paise + coalesce(tax_paise, 0)) > 20000000 THEN 'Bulk' ELSE 'Retail' END AS bulk_retail
FROM base LEFT JOIN tax USING (order_line_id) GROUP BY order_id"""

PROMOTED_GMV_SHARE_SQL = _with(*FACT) + f""",
p AS (SELECT *, regexp_matches(coalesce({_js("properties", "$.promotion_info.ad_group_id")}, ''),
  '^\\s*\\+?0*[1-9][0-9]*\\s*$') AS promoted FROM inc)
SELECT order_month, sum(total_paise) / 100.0 AS gmv,
  coalesce(sum(CASE WHEN promoted THEN total_paise END), 0) / 100.0 AS promoted_gmv,
  count(*) FILTER (WHERE promoted) AS promoted_lines,
  CASE WHEN sum(total_paise) <> 0 THEN coalesce(sum(CASE WHEN promoted THEN total_paise END), 0) / sum(total_paise) END AS share
FROM p GROUP BY order_month"""

PAYMENT_MODE_MIX_SQL = _with(*FACT) + f"""
SELECT order_month, {_js("extra_data", "$.selected_payment_method")} AS payment_mode,
  count(DISTINCT order_id) AS orders,
  count(DISTINCT CASE WHEN om.prepaid THEN order_id END) AS prepaid_orders,
  sum(total_paise) / 100.0 AS gmv
FROM inc LEFT JOIN om USING (order_id) GROUP BY ALL"""

GMV_BY_BUYER_STATE_SQL = _with(*FACT) + """
SELECT order_month, buyer_state, sum(total_paise) / 100.0 AS gmv, count(DISTINCT order_id) AS orders,
  count(DISTINCT buyer_org_id) AS buyers
FROM inc GROUP BY ALL"""

GST_SUMMARY_BY_MONTH_SQL = _with(*FACT) + """
SELECT order_month, seller_state, sum(order_line_sp_paise) / 100.0 AS taxable_value,
  sum(coalesce(tax_paise, 0)) / 100.0 AS tax, count(*) FILTER (WHERE tax_paise IS NULL) AS untaxed_lines,
  count(*) AS lines,
  CASE WHEN sum(order_line_sp_paise) <> 0 THEN sum(coalesce(tax_paise, 0)) / sum(order_line_sp_paise) END AS effective_rate
FROM inc GROUP BY ALL"""

TOP_SELLERS_BY_CATEGORY_MONTH_SQL = _with(*FACT) + """,
s AS (SELECT order_month, category, seller_org_id, sum(total_paise) AS paise, count(DISTINCT order_id) AS orders
      FROM inc WHERE seller_org_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY order_month, category ORDER BY paise DESC, seller_org_id) AS rank FROM s)
SELECT order_month, category, CAST(rank AS INTEGER) AS rank, seller_org_id, paise / 100.0 AS gmv, orders
FROM r WHERE rank <= 10"""

CANCELLATION_REASONS_BY_MONTH_SQL = _with(HDR) + f"""
SELECT strftime({_loc("created_at")}, '%Y/%m') AS month, order_status,
  regexp_replace({_js("extra_data", "$.cancel_reason")}, '[\\r\\n\\t]', '', 'g') AS reason,
  count(*) AS orders, sum(total_order_sp_paise) / 100.0 AS value
FROM hdr WHERE order_status IN ('SELLER_ORDER_BUYER_CANCEL', 'SELLER_ORDER_SELLER_CANCEL') GROUP BY ALL"""

BUYER_REORDER_GAPS_SQL = _with(*FACT) + """,
o AS (SELECT DISTINCT buyer_org_id, order_id, order_date_time FROM inc WHERE buyer_org_id IS NOT NULL),
g AS (SELECT *, epoch(order_date_time) - lag(epoch(order_date_time)) OVER (PARTITION BY buyer_org_id
      ORDER BY order_date_time, order_id) AS gap FROM o)
SELECT buyer_org_id, count(*) AS orders, min(order_date_time) AS first_order_at, max(order_date_time) AS last_order_at,
  avg(gap) / 86400.0 AS mean_gap_days, max(gap) / 86400.0 AS max_gap_days
FROM g GROUP BY buyer_org_id"""

SM_STATES = [("first_shipped", "IN_TRANSIT", "min"), ("last_shipped", "IN_TRANSIT", "max"),
             ("first_attempt_undelivered", "ATTEMPTED_UNDELIVERED", "min"),
             ("last_attempt_undelivered", "ATTEMPTED_UNDELIVERED", "max"),
             ("first_rto", "RTO", "min"), ("last_rto", "RTO", "max"),
             ("first_rto_delivered", "RTO_DELIVERED", "min"), ("last_rto_delivered", "RTO_DELIVERED", "max"),
             ("rto_absorbed", "RTO_ABSORBED", "max"), ("rto_to_seller", "RTO_TO_SELLER", "max"),
             ("delivered_event", "DELIVERED", "max")]
SM = ("sm AS (SELECT entity_id AS shipment_group_id, "
      + ", ".join(_loc(f"{fn}(CASE WHEN new_state = 'SHIPMENT_{st}' THEN created_at END)") + f" AS {name}"
                  for name, st, fn in SM_STATES)
      + " FROM state_transitions WHERE entity_type = 'SHIPMENT_GROUP' GROUP BY entity_id)")

SHIPMENT_MILESTONES_SQL = _with(SM) + "SELECT * FROM sm"

LIVE_SG = """lsg AS (
  SELECT shipment_group_id, shipment_status, awb_number FROM shipment_groups WHERE current_active = 1
  QUALIFY row_number() OVER (PARTITION BY shipment_group_id ORDER BY shipment_status NULLS LAST, awb_number NULLS LAST) = 1)"""
PGI = f"""pgi AS (
  SELECT s.shipment_group_id, s.shipment_status, s.awb_number, i.invoice_id, i.invoice_ref_id AS seller_invoice_id,
    i.amount_in_paisa / 100.0 AS sg_amount, i.num_of_items, {_loc("i.created_at")} AS invoice_date
  FROM lsg s JOIN (
    SELECT * FROM invoices WHERE current_active = 1 AND invoice_type = 'GOODS'
    QUALIFY row_number() OVER (PARTITION BY shipment_group_id ORDER BY amount_in_paisa DESC, invoice_id) = 1
  ) i USING (shipment_group_id))"""
SLC = """slc AS (
  SELECT shipment_group_id, paise / 100.0 AS logistics_amount, buyer_org_id AS payer_org_id FROM (
    SELECT shipment_group_id, buyer_org_id, sum(amount_in_paisa) AS paise FROM invoices
    WHERE invoice_type = 'LOGISTIC_SERVICE'
      AND shipment_group_id IN (SELECT shipment_group_id FROM shipment_groups WHERE current_active = 1)
    GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY shipment_group_id ORDER BY paise DESC, buyer_org_id NULLS LAST) = 1)"""
LFI = """lfi AS (
  SELECT order_line_id, fulfillment_line_items_id, fulfillment_id, shipment_group_id, status AS item_status,
    created_at AS item_created_at
  FROM fulfillment_items WHERE current_active = 1
  QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY fulfillment_line_items_id DESC) = 1)"""

PRIMARY_GOODS_INVOICE_SQL = _with(LIVE_SG, PGI) + "SELECT * FROM pgi"
SHIPMENT_LOGISTICS_CHARGE_SQL = _with(SLC) + "SELECT * FROM slc"
LATEST_FULFILLMENT_ITEM_SQL = _with(LFI) + "SELECT * FROM lfi"

LOGISTICS_CHARGE_BY_PARTY_SQL = """
SELECT shipment_group_id, buyer_org_id AS log_billed_to, seller_org_id AS log_billed_by,
  sum(amount_in_paisa) / 100.0 AS logistics_amount
FROM invoices WHERE invoice_type = 'LOGISTIC_SERVICE' AND current_active = 1
  AND shipment_group_id IN (SELECT shipment_group_id FROM shipment_groups WHERE current_active = 1)
GROUP BY ALL"""

SHIPPED = """shp AS (
  SELECT b.*, f.fulfillment_line_items_id, f.fulfillment_id, f.shipment_group_id,
    p.shipment_status, p.awb_number, p.seller_invoice_id, p.sg_amount, p.num_of_items, p.invoice_date,
    om.rts, sm.first_shipped, sm.last_shipped, sm.first_rto, sm.last_rto_delivered,
    CASE WHEN b.order_status = 'SELLER_ORDER_DELIVERED' THEN sm.delivered_event END AS delivered,
    c.logistics_amount, c.payer_org_id,
    count(f.shipment_group_id) OVER (PARTITION BY f.shipment_group_id) AS n
  FROM base b
  LEFT JOIN lfi f USING (order_line_id)
  LEFT JOIN pgi p ON p.shipment_group_id = f.shipment_group_id
  LEFT JOIN slc c ON c.shipment_group_id = f.shipment_group_id
  LEFT JOIN sm ON sm.shipment_group_id = f.shipment_group_id
  LEFT JOIN om ON om.order_id = b.order_id)"""
SHIP = [HDR, CL, BASE, OM, SM, LIVE_SG, PGI, SLC, LFI, SHIPPED]

LINE_SHIPMENT_DETAILS_SQL = _with(*SHIP) + """
SELECT order_line_id, fulfillment_line_items_id, fulfillment_id, shipment_group_id, shipment_status, awb_number,
  seller_invoice_id, sg_amount, num_of_items, invoice_date, rts, first_shipped, last_shipped, first_rto,
  last_rto_delivered, delivered
FROM shp"""

FREE_SHIPPING_SQL = _with(*SHIP) + """
SELECT order_line_id, CASE WHEN payer_org_id IS NOT NULL AND buyer_org_id IS NOT NULL AND payer_org_id <> buyer_org_id
  THEN 'Yes' ELSE 'No' END AS free_shipping, logistics_amount
FROM shp"""

SHIPMENT_VALUE_ALLOCATION_SQL = _with(*SHIP) + """
SELECT order_line_id, shipment_group_id,
  CASE WHEN shipment_group_id IS NOT NULL THEN sg_amount / n END AS invoiced_value,
  CASE WHEN shipment_group_id IS NOT NULL THEN logistics_amount / n END AS logistics_charge
FROM shp"""

ILT = f"""ilt AS (
  SELECT {_js(_js("metadata", "$.metadata"), "$.orderLineId")} AS order_line_id,
    sum(total_line_price_in_paise) / 100.0 AS amount,
    sum(CASE WHEN regexp_matches(coalesce({_js("qty_details", "$.qty")}, ''), '^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$')
        THEN CAST(trim({_js("qty_details", "$.qty")}) AS DOUBLE) END) AS qty
  FROM invoice_lines
  WHERE current_active = 1 AND state = 'ACTIVE' AND type IN ('TAX_INVOICE', 'BILL_OF_SUPPLY')
    AND {_js(_js("metadata", "$.metadata"), "$.orderLineId")} IS NOT NULL
  GROUP BY 1)"""

INVOICE_LINE_TOTALS_SQL = _with(ILT) + "SELECT * FROM ilt"

INVOICE_RECONCILIATION_SQL = _with(*SHIP, ILT) + """,
r AS (SELECT s.*, t.amount, t.qty, (t.order_line_id IS NOT NULL) AS has_t,
  sum(CASE WHEN t.order_line_id IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY s.order_id) AS k
  FROM shp s LEFT JOIN ilt t USING (order_line_id))
SELECT order_line_id,
  CASE WHEN k > 0 THEN coalesce(amount, 0.0) WHEN shipment_group_id IS NOT NULL THEN sg_amount / n END AS invoice_amount,
  CASE WHEN k > 0 THEN coalesce(qty, 0.0) WHEN shipment_group_id IS NOT NULL THEN num_of_items / n END AS invoiced_qty
FROM r"""

MISSING_GOODS_INVOICES_SQL = _with(LIVE_SG, SM) + """
SELECT s.shipment_group_id, s.shipment_status, sm.delivered_event,
  (SELECT count(*) FROM invoices i WHERE i.shipment_group_id = s.shipment_group_id AND i.invoice_type = 'GOODS'
   AND i.current_active = 0) AS superseded_goods
FROM lsg s JOIN sm USING (shipment_group_id)
WHERE sm.delivered_event IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM invoices i WHERE i.shipment_group_id = s.shipment_group_id
                  AND i.invoice_type = 'GOODS' AND i.current_active = 1)"""



# ------------------------------------------------------------ organisations

ORG1 = "org1 AS (SELECT * FROM orgs QUALIFY row_number() OVER (PARTITION BY org_id) = 1)"
OATTR = f"""oattr AS (
  SELECT org_id, replace(display_name, chr(10), '') AS org_name, user_id_owner AS owner_user_id,
    replace(owner_name, chr(10), '') AS owner_user_name, replace(owner_phone, '-', '') AS owner_phone,
    status, created_at,
    CASE WHEN created_at IS NOT NULL THEN CAST(year({_ms_loc("created_at")}) AS VARCHAR) || '/'
         || CAST(weekofyear({_ms_loc("created_at")}) AS VARCHAR) END AS registration_week,
    CASE WHEN json_valid(data) THEN CAST(json_extract(data, '$.pref_category') AS VARCHAR) END AS pref_category,
    lower({_js("data", "$.pref_category[0]")}) AS pref_product_category,
    {_js("data", "$.org_type")} AS org_type,
    {_js("data", "$.identity[0].type")} AS gstin,
    {_js("data", "$.identity[0].value")} AS gstin_value
  FROM org1)"""
ORG_ATTRIBUTES_SQL = _with(ORG1, OATTR) + "SELECT * FROM oattr"

SELL = f"""sell AS (
  SELECT org_id, {_js("data", "$.isSellingEnabled")} AS is_selling_enabled, created_at AS selling_enabled_time,
    CASE WHEN json_valid(data) THEN CAST(json_extract(data, '$.sellingCategories') AS VARCHAR) END AS pref_selling_categories
  FROM org_prefs WHERE contains(data, 'isSellingEnabled') OR contains(data, 'sellingCategories')
  QUALIFY row_number() OVER (PARTITION BY org_id ORDER BY created_at NULLS LAST, is_selling_enabled NULLS LAST,
    pref_selling_categories NULLS LAST) = 1)"""
SELLING_STATUS_SQL = _with(SELL) + "SELECT * FROM sell"

STRICT_SELLING_STATUS_SQL = f"""
SELECT org_id, {_js("data", "$.isSellingEnabled")} AS selling, created_at,
  CASE WHEN json_valid(data) THEN CAST(json_extract(data, '$.sellingCategories') AS VARCHAR) END AS categories,
  {_js("data", "$.sellingCategories[0]")} AS pref_cat
FROM org_prefs
WHERE section = 'selling' AND sub_section = 'conditions' AND status = 'ENABLED'
  AND contains(data, 'isSellingEnabled') AND contains(data, 'sellingCategories')
QUALIFY row_number() OVER (PARTITION BY org_id ORDER BY created_at NULLS LAST, selling NULLS LAST, categories NULLS LAST) = 1"""

SCAT = """scat AS (
  SELECT org_id, CASE
    WHEN contains(pref_selling_categories, 'appliances') OR contains(pref_selling_categories, 'electronics')
      OR contains(pref_selling_categories, 'computers') THEN 'Acc & CE'
    WHEN contains(pref_selling_categories, 'mobiles') THEN 'Phones'
    WHEN contains(pref_selling_categories, 'clothing') OR contains(pref_selling_categories, 'fashion') THEN 'Clothing'
    WHEN contains(pref_selling_categories, 'fmcg') THEN 'Food-FMCG'
    WHEN contains(pref_selling_categories, 'home_and_kitchen') THEN 'Home & Kitchen'
    WHEN contains(pref_selling_categories, 'stationary') THEN 'Stationery & Office Supplies'
    WHEN contains(pref_selling_categories, 'toy_and_babycare') THEN 'Toys & Baby Care'
    WHEN contains(pref_selling_categories, 'footwear') THEN 'Footwear'
  END AS selling_category FROM sell)"""
SELLING_CATEGORY_SQL = _with(SELL, SCAT) + "SELECT * FROM scat"

PCAT = f"""pcat AS (
  SELECT a.org_id, i.inferred_product_category,
    coalesce(i.inferred_product_category, a.pref_product_category) AS product_category
  FROM oattr a LEFT JOIN (
    SELECT org_id, min({_js("data", "$.categories[0].categoryName")}) AS inferred_product_category
    FROM org_prefs WHERE section = 'insights' AND sub_section = 'categories' AND status = 'ENABLED'
    GROUP BY org_id) i USING (org_id))"""
PRODUCT_CATEGORY_SQL = _with(ORG1, OATTR, PCAT) + "SELECT * FROM pcat"

LSTATS = """lstats AS (
  SELECT org_id, count(DISTINCT listing_id) AS active_listing_count, max(created_at) AS last_listing_created_at_ts
  FROM listings WHERE status = 'ACTIVE' GROUP BY org_id)"""
LISTING_STATS_SQL = _with(LSTATS) + "SELECT * FROM lstats"

ADDR = f"""addr AS (SELECT org_id, {_js("head_office_address", "$.city")} AS city,
  {_js("head_office_address", "$.state")} AS state, {_js("head_office_address", "$.pincode")} AS pincode FROM org1)"""
PROFILE = """profile AS (
  SELECT a.*, d.city, d.state, d.pincode, s.is_selling_enabled, s.selling_enabled_time, s.pref_selling_categories,
    c.selling_category, p.inferred_product_category, p.product_category
  FROM oattr a LEFT JOIN addr d USING (org_id) LEFT JOIN sell s USING (org_id) LEFT JOIN scat c USING (org_id)
  LEFT JOIN pcat p USING (org_id))"""
ORG_PROFILE_BUILD_SQL = _with(ORG1, OATTR, SELL, SCAT, PCAT, ADDR, PROFILE) + "SELECT * FROM profile"

INCR = "incr AS (SELECT i.*, om.rts FROM inc i LEFT JOIN om USING (order_id))"
LIFE = """life AS (
  SELECT a.org_id, b.first_buyer_order, b.last_buyer_order, b.buyer_orders_till_date, b.buyer_gmv_till_date,
    s.first_seller_order, s.last_seller_order, s.seller_orders_till_date, s.seller_gmv_till_date, s.first_seller_rts
  FROM oattr a
  LEFT JOIN (SELECT buyer_org_id AS org_id, min(order_date_time) AS first_buyer_order, max(order_date_time) AS last_buyer_order,
      count(DISTINCT order_id) AS buyer_orders_till_date, sum(total_paise) / 100.0 AS buyer_gmv_till_date
    FROM incr GROUP BY 1) b USING (org_id)
  LEFT JOIN (SELECT seller_org_id AS org_id, min(order_date_time) AS first_seller_order, max(order_date_time) AS last_seller_order,
      count(DISTINCT order_id) AS seller_orders_till_date, sum(total_paise) / 100.0 AS seller_gmv_till_date,
      min(rts) AS first_seller_rts
    FROM incr GROUP BY 1) s USING (org_id))"""
ORG_LIFETIME_ACTIVITY_SQL = _with(*FACT, ORG1, OATTR, INCR, LIFE) + "SELECT * FROM life"

RECENT = """recent AS (
  SELECT a.org_id, b.buyer_orders_last_30days, b.buyer_gmv_last_30days, s.seller_orders_last_30days, s.seller_gmv_last_30days
  FROM oattr a
  LEFT JOIN (SELECT buyer_org_id AS org_id, count(DISTINCT order_id) AS buyer_orders_last_30days,
      sum(total_paise) / 100.0 AS buyer_gmv_last_30days FROM inc
    WHERE order_date_time > TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 30 DAY GROUP BY 1) b USING (org_id)
  LEFT JOIN (SELECT seller_org_id AS org_id, count(DISTINCT order_id) AS seller_orders_last_30days,
      sum(total_paise) / 100.0 AS seller_gmv_last_30days FROM inc
    WHERE order_date_time > TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 30 DAY GROUP BY 1) s USING (org_id))"""
ORG_RECENT_ACTIVITY_SQL = _with(*FACT, ORG1, OATTR, RECENT) + "SELECT * FROM recent"

ORG_SUMMARY_BUILD_SQL = _with(*FACT, ORG1, OATTR, SELL, SCAT, PCAT, ADDR, PROFILE, INCR, LIFE, RECENT, LSTATS) + f"""
SELECT p.org_id, p.org_name, p.status, p.city, p.state, p.is_selling_enabled,
  CAST({_ms_loc("p.selling_enabled_time")} AS DATE) AS selling_enabled_date,
  l.first_buyer_order, l.last_buyer_order, l.buyer_orders_till_date, l.buyer_gmv_till_date,
  r.buyer_orders_last_30days, r.buyer_gmv_last_30days, l.first_seller_order, l.last_seller_order,
  l.seller_orders_till_date, l.seller_gmv_till_date, r.seller_orders_last_30days, r.seller_gmv_last_30days,
  l.first_seller_rts, s.active_listing_count, s.last_listing_created_at_ts, p.selling_category, p.product_category
FROM profile p LEFT JOIN life l USING (org_id) LEFT JOIN recent r USING (org_id) LEFT JOIN lstats s USING (org_id)"""

# ------------------------------------------------------------- monetization

def _ms_day(x: str) -> str:
    return f"strftime({_ms_loc(x)}, '%Y-%m-%d')"


CLX = f"""clx AS (
  SELECT id, orderId AS orderid, shipmentGroupId AS shipmentgroupid, status AS commission_line_status,
    goodsInvoiceId AS goodsinvoiceid, goodsInvoiceRefId AS goodsinvoicerefid,
    sellerChargesInvoiceId AS sellerchargesinvoiceid, sellerChargesInvoiceRefId AS sellerchargesinvoicerefid,
    sellerOrgId AS sellerorgid, buyerOrgId AS buyerorgid, receivableId AS receivableid,
    invoiceAmountPaise AS invoiceamountpaise,
    {_ms_day("goodsInvoiceCreatedAt")} AS goodsinvoicecreatedat, {_ms_day("createdAt")} AS createdat,
    {_ms_day("updatedAt")} AS updatedat, {_ms_day("deliveryTimestamp")} AS deliverytime,
    e.commissionLineId AS commissionlineid, e.orderLineId AS orderlineid, e.listingId AS listingid,
    e.invoiceLineId AS invoicelineid, e.invoiceLineDescription AS invoicelinedescription,
    e.invoicedAmountInPaise AS invoicedamountinpaise, e.commissionPaise AS commissionpaise,
    e.commissionTaxPaise AS commissiontaxpaise, e.totalCommissionPaise AS totalcommissionpaise,
    e.rate AS rate, e.entity.type AS rate_type
  FROM (SELECT *, unnest(orderCommissionLines) AS e FROM order_commissions))"""
COMMISSION_LINES_EXPLODE_SQL = _with(CLX) + "SELECT * FROM clx"

RES = """res AS (
  SELECT i.order_line_id, L.commissionlineid AS line_commission_line_id, O.commissionlineid AS order_commission_line_id,
    CASE WHEN O.id IS NOT NULL THEN O.receivableid ELSE L.receivableid END AS receivable_id,
    CASE WHEN O.id IS NOT NULL THEN O.invoiceamountpaise ELSE L.invoiceamountpaise END AS order_level_invoice,
    CASE WHEN O.id IS NOT NULL THEN O.invoicedamountinpaise ELSE L.invoicedamountinpaise END AS line_level_invoice,
    CASE WHEN O.id IS NOT NULL THEN O.rate_type ELSE L.rate_type END AS rate_type,
    CASE WHEN O.id IS NOT NULL THEN O.rate ELSE L.rate END AS rate,
    CASE WHEN O.id IS NOT NULL THEN O.commission_line_status ELSE L.commission_line_status END AS commission_line_status,
    CASE WHEN O.id IS NOT NULL THEN O.commissionpaise ELSE L.commissionpaise END AS commissionpaise,
    CASE WHEN O.id IS NOT NULL THEN O.commissiontaxpaise ELSE L.commissiontaxpaise END AS commissiontaxpaise,
    CASE WHEN O.id IS NOT NULL THEN O.totalcommissionpaise ELSE L.totalcommissionpaise END AS totalcommissionpaise,
    CASE WHEN O.sellerchargesinvoiceid IS NOT NULL THEN O.sellerchargesinvoiceid ELSE L.sellerchargesinvoiceid END AS sellerchargesinvoiceid,
    CASE WHEN O.sellerchargesinvoiceid IS NOT NULL THEN O.sellerchargesinvoicerefid ELSE L.sellerchargesinvoicerefid END AS sellerchargesinvoicerefid,
    coalesce(O.goodsinvoiceid, L.goodsinvoiceid) AS goodsinvoiceid,
    coalesce(O.goodsinvoicerefid, L.goodsinvoicerefid) AS goodsinvoicerefid
  FROM inc i
  LEFT JOIN clx L ON L.orderlineid = i.order_line_id
  LEFT JOIN (SELECT * FROM clx WHERE orderlineid IS NULL) O ON O.orderid = i.order_id)"""
COMMISSION_RESOLUTION_SQL = _with(*FACT, CLX, RES) + "SELECT * FROM res"

LBP = """lbp AS (
  SELECT shipment_group_id, buyer_org_id AS log_billed_to, seller_org_id AS log_billed_by,
    sum(amount_in_paisa) / 100.0 AS logistics_amount
  FROM invoices WHERE invoice_type = 'LOGISTIC_SERVICE' AND current_active = 1
    AND shipment_group_id IN (SELECT shipment_group_id FROM shipment_groups WHERE current_active = 1)
  GROUP BY ALL)"""
ROLES = """roles AS (
  SELECT i.order_line_id, p.log_billed_to, p.log_billed_by,
    CASE p.log_billed_by WHEN 'ORGEW7582PHEDBQ' THEN 'SWL' WHEN 'ORG5GKAQDEKV52E' THEN 'NBC'
      WHEN 'ORGQZVGD3YWXNKW' THEN 'Platform' ELSE p.log_billed_by END AS logistics_issued_by,
    CASE WHEN p.log_billed_to IS NULL THEN NULL WHEN p.log_billed_to = 'ORGQZVGD3YWXNKW' THEN 'Platform'
      WHEN p.log_billed_to = i.seller_org_id THEN 'Seller' WHEN p.log_billed_to = i.buyer_org_id THEN 'Buyer'
      ELSE p.log_billed_to END AS logistics_billed_to,
    p.logistics_amount AS order_level_logistics_charge
  FROM inc i LEFT JOIN lfi f USING (order_line_id) LEFT JOIN lbp p ON p.shipment_group_id = f.shipment_group_id)"""
LOGISTICS_BILLING_ROLES_SQL = _with(*FACT, LFI, LBP, ROLES) + "SELECT * FROM roles"

BCTX = """bctx AS (
  SELECT i.order_line_id, i.order_id,
    CASE WHEN i.order_id IN (SELECT order_id FROM invoice_lines) THEN 'Yes' ELSE 'No' END AS platform_invoice_tag,
    count(*) OVER (PARTITION BY i.order_id) AS total_lines, i.order_date, strftime(i.order_date, '%Y-%m') AS order_month,
    CAST(s.first_shipped AS DATE) AS first_shipped, CAST(s.delivered AS DATE) AS delivered,
    strftime(s.delivered, '%Y-%m') AS delivered_month
  FROM inc i LEFT JOIN shp s USING (order_line_id))"""
ORDER_BILLING_CONTEXT_SQL = _with(*FACT, SM, LIVE_SG, PGI, SLC, LFI, SHIPPED, BCTX) + "SELECT * FROM bctx"

# ------------------------------------------- mapping lists, routes and weights

MAP = """map AS (
  SELECT mapping, key_1, CASE WHEN mapping IN ('zone_mapping', 'top60city') THEN key_2 END AS key_2, value_1, value_2, row_id
  FROM mappings WHERE key_1 IS NOT NULL AND (key_2 IS NOT NULL OR mapping NOT IN ('zone_mapping', 'top60city'))
  QUALIFY row_number() OVER (PARTITION BY mapping, key_1, CASE WHEN mapping IN ('zone_mapping', 'top60city') THEN key_2 END
    ORDER BY updated_at DESC, row_id DESC) = 1)"""
UNIT = f"""unit AS (
  SELECT *, {_js("unit_address", "$.city")} AS city, {_js("unit_address", "$.state")} AS state FROM org_units)"""
ROUTE = """route AS (
  SELECT r.seller_order_id AS order_id, r.fulfillment_center, t.org_unit_id AS buyer_org_unit_id, t.city AS shipto_city,
    t.state AS shipto_state, f.org_unit_id AS seller_org_unit_id, f.city AS shipfrom_city, f.state AS shipfrom_state
  FROM (SELECT * FROM fulfillment_lines WHERE current_active = 1
        QUALIFY row_number() OVER (PARTITION BY seller_order_id ORDER BY updated_at DESC, fulfillment_line_id DESC) = 1) r
  LEFT JOIN unit t ON t.org_unit_id = r.shipto_address_id LEFT JOIN unit f ON f.org_unit_id = r.shipfrom_address_id)"""
WEIGHT = """weight AS (
  SELECT substr(item_id, 33, 28) AS sales_unit_id, unit_weight_in_gm AS unit_weight_gms FROM logistics_catalogue
  QUALIFY row_number() OVER (PARTITION BY substr(item_id, 33, 28) ORDER BY updated_at DESC, unit_weight_in_gm DESC NULLS LAST) = 1)"""

SKU_UNIT_WEIGHT_SQL = _with(HDR, CL, BASE, WEIGHT) + """
SELECT order_line_id, sales_unit_id, unit_weight_gms FROM base LEFT JOIN weight USING (sales_unit_id)"""

SEGMENT_TAGS_SQL = _with(HDR, CL, BASE, MAP) + """
SELECT order_line_id, b.value_1 AS buyer_tag, s.value_1 AS seller_tag,
  CASE WHEN contains(c.value_1, 'cohort') THEN c.value_1 ELSE o.value_1 END AS order_tag,
  CASE WHEN s.value_2 = 'Distribution' THEN s.value_2 END AS distribution, d.value_1 AS dts_tag
FROM base
LEFT JOIN map b ON b.mapping = 'buyer_mapping' AND b.key_1 = buyer_org_id
LEFT JOIN map c ON c.mapping = 'cohort_mapping' AND c.key_1 = buyer_org_id
LEFT JOIN map s ON s.mapping = 'seller_mapping' AND s.key_1 = seller_org_id
LEFT JOIN map o ON o.mapping = 'order_mapping' AND o.key_1 = order_id
LEFT JOIN map d ON d.mapping = 'dts_mapping' AND d.key_1 = order_id"""

TOKEN_FLAG_SQL = _with(HDR, MAP) + """
SELECT order_id, CASE WHEN row_id IS NULL THEN 'NO' ELSE 'YES' END AS token_taken
FROM hdr LEFT JOIN map ON mapping = 'token_expectation' AND key_1 = order_id"""

SELLER_UNIT_IDENTITY_SQL = _with(*FACT, UNIT, ROUTE) + """
SELECT order_line_id, seller_org_unit_id, legal_name, trade_name, gstin, state_name, shipfrom_city AS city
FROM inc LEFT JOIN route USING (order_id) LEFT JOIN unit ON org_unit_id = seller_org_unit_id"""

CHARGED = """charged AS (SELECT * FROM clx WHERE coalesce(commission_line_status, '') NOT IN ('CANCELLED', 'SUPERSEDED'))"""

COMMISSION_EXCEPTIONS_SQL = _with(*FACT, SM, LIVE_SG, PGI, SLC, LFI, SHIPPED, CLX, CHARGED) + """,
n AS (SELECT orderlineid, count(*) AS charges, coalesce(sum(totalcommissionpaise), 0) / 100.0 AS amount
      FROM charged WHERE orderlineid IS NOT NULL GROUP BY 1),
d AS (SELECT order_line_id, inc.order_id FROM inc JOIN shp USING (order_line_id) WHERE shp.delivered IS NOT NULL)
SELECT order_line_id, 'missing' AS issue, 0 AS charges, 0.0 AS amount FROM d
WHERE NOT EXISTS (FROM charged WHERE orderlineid = order_line_id)
  AND NOT EXISTS (FROM charged WHERE orderlineid IS NULL AND orderid = d.order_id)
UNION ALL SELECT orderlineid, 'repeated', charges, amount FROM n WHERE charges > 1
UNION ALL SELECT orderlineid, 'excluded', charges, amount FROM n WHERE NOT EXISTS (FROM inc WHERE order_line_id = orderlineid)"""

FREIGHT_COST_BY_LANE_SQL = _with(*SHIP, UNIT, ROUTE, WEIGHT) + f""",
l AS (SELECT shipment_group_id, strftime({_loc("order_created_at")}, '%Y/%m') AS order_month, shipfrom_state, shipto_state,
        logistics_amount / n AS logistics_charge, units * unit_weight_gms / 1000 AS kg
      FROM shp LEFT JOIN route USING (order_id) LEFT JOIN weight USING (sales_unit_id) WHERE shipment_group_id IS NOT NULL),
w AS (SELECT shipment_group_id FROM l GROUP BY 1 HAVING count(*) = count(kg) AND count(logistics_charge) > 0)
SELECT order_month, shipfrom_state, shipto_state, count(DISTINCT l.shipment_group_id) AS shipments, sum(logistics_charge) AS charge,
  count(DISTINCT w.shipment_group_id) AS weighed_shipments, sum(kg) FILTER (w.shipment_group_id IS NOT NULL) AS weight_kg,
  sum(logistics_charge) FILTER (w.shipment_group_id IS NOT NULL) / nullif(sum(kg) FILTER (w.shipment_group_id IS NOT NULL), 0) AS charge_per_kg
FROM l LEFT JOIN w USING (shipment_group_id) GROUP BY 1, 2, 3"""

COMMISSION_TAKE_RATE_SQL = _with(CLX) + """
SELECT sellerorgid, substr(createdat, 1, 7) AS month, sum(commissionpaise) AS commission_paise,
  sum(invoicedamountinpaise) AS invoiced_paise, count(*) AS lines,
  CASE WHEN sum(invoicedamountinpaise) <> 0 THEN sum(commissionpaise) / sum(invoicedamountinpaise) END AS take_rate
FROM clx WHERE commission_line_status IS NULL OR commission_line_status NOT IN ('CANCELLED', 'SUPERSEDED')
GROUP BY ALL"""

LOGISTICS_COST_SHARE_SQL = _with(*FACT, LFI, LBP, ROLES) + """,
ch AS (SELECT DISTINCT i.order_month, f.shipment_group_id, r.log_billed_to, r.log_billed_by, r.logistics_billed_to,
         r.order_level_logistics_charge
       FROM roles r JOIN inc i USING (order_line_id) LEFT JOIN lfi f USING (order_line_id)
       WHERE r.log_billed_to IS NOT NULL),
g AS (SELECT order_month, sum(total_paise) / 100.0 AS gmv FROM inc GROUP BY 1)
SELECT c.order_month, c.logistics_billed_to, sum(c.order_level_logistics_charge) AS charge,
  count(DISTINCT c.shipment_group_id) AS shipments, any_value(g.gmv) AS gmv,
  CASE WHEN any_value(g.gmv) <> 0 THEN sum(c.order_level_logistics_charge) / any_value(g.gmv) END AS share
FROM ch c LEFT JOIN g USING (order_month) GROUP BY ALL"""

# ------------------------------------------------------- shipment reports

SHIP_INC = """si AS (
  SELECT i.order_line_id, i.order_id, i.seller_org_id, i.order_month, i.order_date_time, i.total_paise, i.order_status,
    i.order_wk_label AS order_wk, s.shipment_group_id, s.first_shipped, s.first_rto, s.delivered, s.rts
  FROM (SELECT *, CASE CAST(order_date_time AS DATE)
      WHEN DATE '2018-12-31' THEN '2019/1' WHEN DATE '2019-12-30' THEN '2019/53' WHEN DATE '2019-12-31' THEN '2019/53'
      ELSE CAST(year(order_date_time) AS VARCHAR) || '/' || CAST(weekofyear(order_date_time) AS VARCHAR) END AS order_wk_label
    FROM inc) i
  LEFT JOIN shp s USING (order_line_id))"""
SHIPR = [*FACT, SM, LIVE_SG, PGI, SLC, LFI, SHIPPED, SHIP_INC]

SELLER_WEEKLY_SCORECARD_SQL = _with(*SHIPR) + """
SELECT seller_org_id, order_wk, count(DISTINCT order_id) AS orders, sum(total_paise) / 100.0 AS gmv,
  count(DISTINCT CASE WHEN order_status IN ('SELLER_ORDER_BUYER_CANCEL', 'SELLER_ORDER_SELLER_CANCEL') THEN order_id END) AS cancelled_orders,
  count(DISTINCT CASE WHEN order_status = 'SELLER_ORDER_DELIVERED' THEN order_id END) AS delivered_orders,
  count(DISTINCT CASE WHEN first_rto IS NOT NULL THEN shipment_group_id END) AS rto_shipments,
  count(DISTINCT CASE WHEN order_status IN ('SELLER_ORDER_BUYER_CANCEL', 'SELLER_ORDER_SELLER_CANCEL') THEN order_id END)
    / count(DISTINCT order_id) AS cancel_rate
FROM si GROUP BY ALL"""

DELIVERY_LEAD_TIMES_SQL = _with(*SHIPR) + """
SELECT seller_org_id, order_month, count(*) AS delivered_shipments, avg(hours) AS avg_hours, max(hours) AS max_hours
FROM (SELECT DISTINCT shipment_group_id, seller_org_id, order_month,
        (epoch(delivered) - epoch(order_date_time)) / 3600.0 AS hours
      FROM si WHERE shipment_group_id IS NOT NULL AND delivered IS NOT NULL)
GROUP BY ALL"""

RTO_RATE_BY_SELLER_SQL = _with(*SHIPR) + """
SELECT seller_org_id, order_month, count(*) AS shipped, count(*) FILTER (WHERE returned) AS returned,
  count(*) FILTER (WHERE returned) / count(*) AS rto_rate
FROM (SELECT DISTINCT shipment_group_id, seller_org_id, order_month, first_rto IS NOT NULL AS returned
      FROM si WHERE shipment_group_id IS NOT NULL AND first_shipped IS NOT NULL)
GROUP BY ALL"""

UNSHIPPED_ORDER_BACKLOG_SQL = _with(*SHIPR) + """
SELECT order_id, any_value(seller_org_id) AS seller_org_id, any_value(rts) AS rts,
  CAST(DATE '2027-01-01' - CAST(any_value(rts) AS DATE) AS INTEGER) AS age_days, count(*) AS lines
FROM si GROUP BY order_id
HAVING any_value(order_status) = 'SELLER_ORDER_RTS' AND any_value(rts) IS NOT NULL
   AND count(first_shipped) = 0"""

BUYER_COHORT_RETENTION_SQL = _with(*FACT, FLD) + """,
c AS (SELECT i.buyer_org_id, i.total_paise, strftime(g.first_order_at, '%Y-%m') AS cohort_month,
        (year(i.order_date_time) - year(g.first_order_at)) * 12 + month(i.order_date_time) - month(g.first_order_at) AS months_since
      FROM inc i JOIN fld g ON g.grain = 'buyer' AND g.org_id = i.buyer_org_id),
sz AS (SELECT cohort_month, count(DISTINCT buyer_org_id) AS cohort_buyers FROM c GROUP BY 1)
SELECT c.cohort_month, CAST(months_since AS INTEGER) AS months_since, any_value(sz.cohort_buyers) AS cohort_buyers,
  count(DISTINCT buyer_org_id) AS active_buyers, sum(total_paise) / 100.0 AS gmv
FROM c JOIN sz USING (cohort_month) GROUP BY c.cohort_month, months_since"""

HEAVY_HITTER_LISTINGS_SQL = _with(*FACT) + """,
p AS (SELECT order_month, listing_id, count(*) AS n FROM inc WHERE listing_id IS NOT NULL GROUP BY ALL),
m AS (SELECT order_month, sum(n) AS month_lines FROM p GROUP BY 1)
SELECT order_month, listing_id, CAST(n AS DOUBLE) AS lines_est, month_lines, n / month_lines AS share_est
FROM p JOIN m USING (order_month) WHERE n >= 0.01 * month_lines"""

# ------------------------------------------------------------- integrity

SOURCE_INTEGRITY_CHECKS_SQL = f"""
SELECT 'seller_orders' AS table_name, 'repeated_rows' AS check_name,
  (SELECT count(*) FROM seller_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM seller_orders)) AS violations
UNION ALL SELECT 'order_lines', 'repeated_rows',
  (SELECT count(*) FROM order_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines))
UNION ALL SELECT 'state_transitions', 'repeated_rows',
  (SELECT count(*) FROM state_transitions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM state_transitions))
UNION ALL SELECT 'orgs', 'repeated_rows', (SELECT count(*) FROM orgs) - (SELECT count(*) FROM (SELECT DISTINCT * FROM orgs))
UNION ALL SELECT 'listings', 'repeated_rows',
  (SELECT count(*) FROM listings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM listings))
UNION ALL SELECT 'seller_orders', 'no_live_row',
  (SELECT count(*) FROM (SELECT order_id FROM seller_orders GROUP BY 1 HAVING NOT bool_or(coalesce(current_active = 1, false))))
UNION ALL SELECT 'seller_orders', 'several_live_rows',
  (SELECT count(*) FROM (SELECT order_id FROM (SELECT DISTINCT order_id, buyer_id, seller_id, order_status, order_type,
     total_order_sp_paise, extra_data, created_at FROM seller_orders WHERE current_active = 1) GROUP BY 1 HAVING count(*) >= 2))
UNION ALL SELECT 'order_lines', 'several_live_rows',
  (SELECT count(*) FROM (SELECT order_line_id FROM (SELECT DISTINCT order_line_id, seller_order_id, order_line_status,
     listing_id, sales_unit_id, units, per_unit_sp_paise, order_line_sp_paise, properties, created_at
     FROM order_lines WHERE current_active = 1) GROUP BY 1 HAVING count(*) >= 2))
UNION ALL SELECT 'order_lines', 'orphan_lines',
  (SELECT count(DISTINCT order_line_id) FROM order_lines WHERE current_active = 1
     AND (seller_order_id IS NULL OR seller_order_id NOT IN (SELECT order_id FROM seller_orders WHERE current_active = 1)))
UNION ALL SELECT 'tax_lines', 'split_tax',
  (SELECT count(*) FROM (SELECT taxable_entity_id FROM tax_lines WHERE current_active = 1 GROUP BY 1 HAVING count(*) >= 2))
UNION ALL SELECT 'state_transitions', 'null_time', (SELECT count(*) FROM state_transitions WHERE created_at IS NULL)
UNION ALL SELECT 'invoice_lines', 'unreadable_line_id',
  (SELECT count(*) FROM invoice_lines WHERE current_active = 1 AND state = 'ACTIVE' AND type IN ('TAX_INVOICE', 'BILL_OF_SUPPLY')
     AND {_js(_js("metadata", "$.metadata"), "$.orderLineId")} IS NULL)"""

SELLER_SETTLEMENT_STATEMENT_SQL = _with(*FACT, SM, LIVE_SG, PGI, SLC, LFI, SHIPPED, LBP, ROLES, CLX, CHARGED, UNIT, ROUTE) + """,
l AS (SELECT i.order_line_id, i.order_id, i.seller_org_id, s.shipment_group_id, s.delivered, s.sg_amount
      FROM inc i JOIN shp s USING (order_line_id)),
o AS (SELECT order_id, any_value(seller_org_id) AS seller_org_id, strftime(max(delivered), '%Y-%m') AS month
      FROM l GROUP BY 1 HAVING max(delivered) IS NOT NULL),
g AS (SELECT order_id, sum(sg_amount) AS goods FROM
      (SELECT DISTINCT order_id, shipment_group_id, sg_amount FROM l WHERE delivered IS NOT NULL) GROUP BY 1),
f AS (SELECT order_id, sum(charge) AS logistics FROM
      (SELECT DISTINCT l.order_id, l.shipment_group_id, log_billed_by, order_level_logistics_charge AS charge
       FROM l JOIN roles USING (order_line_id) WHERE logistics_billed_to = 'Seller') GROUP BY 1),
c AS (SELECT orderid AS order_id, coalesce(CASE WHEN count(*) > count(orderlineid)
        THEN sum(totalcommissionpaise) FILTER (orderlineid IS NULL) ELSE sum(totalcommissionpaise) END, 0) / 100.0 AS commission
      FROM charged GROUP BY 1)
SELECT month, seller_org_id, seller_org_unit_id, any_value(legal_name) AS legal_name, any_value(trade_name) AS trade_name,
  any_value(gstin) AS gstin, any_value(state_name) AS state_name, any_value(shipfrom_city) AS city, count(*) AS orders,
  sum(coalesce(goods, 0)) AS goods, sum(coalesce(logistics, 0)) AS logistics, sum(coalesce(commission, 0)) AS commission,
  sum(coalesce(goods, 0) - coalesce(logistics, 0) - coalesce(commission, 0)) AS net
FROM o LEFT JOIN g USING (order_id) LEFT JOIN f USING (order_id) LEFT JOIN c USING (order_id) LEFT JOIN route USING (order_id)
LEFT JOIN unit ON org_unit_id = seller_org_unit_id GROUP BY 1, 2, 3"""

BUYER_SEGMENT_ACTIVITY_SQL = _with(*FACT, ORG1, OATTR, SELL, SCAT, PCAT, ADDR, PROFILE, INCR, LIFE, RECENT, MAP) + """
SELECT b.value_1 AS buyer_tag, t.value_2 AS top60_tag, count(*) AS orgs, count(first_buyer_order) AS buyers,
  count(buyer_orders_last_30days) AS active_buyers, coalesce(sum(buyer_gmv_till_date), 0) AS gmv_till_date,
  coalesce(sum(buyer_gmv_last_30days), 0) AS gmv_last_30days
FROM profile p LEFT JOIN life USING (org_id) LEFT JOIN recent USING (org_id)
LEFT JOIN map b ON b.mapping = 'buyer_mapping' AND b.key_1 = p.org_id
LEFT JOIN map t ON t.mapping = 'top60city' AND t.key_1 = p.state AND t.key_2 = p.city GROUP BY 1, 2"""

# ----------------------------------------------------------------- streams

ORDER_STATE_STREAM_LATEST_SQL = """
WITH t AS (SELECT DISTINCT * FROM state_transitions WHERE created_at IS NOT NULL)
SELECT entity_type, entity_id, arg_max(new_state, (created_at, new_state)) AS state, max(created_at) AS state_at,
  count(*) AS transitions, min(created_at) AS first_at
FROM t GROUP BY ALL"""

HOURLY_ORDER_STREAM_SQL = _with(HDR) + f""",
s AS (SELECT date_trunc('hour', {_loc("created_at")}) AS hour, order_id, buyer_id FROM seller_orders),
v AS (SELECT date_trunc('hour', {_loc("created_at")}) AS hour, sum(total_order_sp_paise) / 100.0 AS live_value FROM hdr GROUP BY 1)
SELECT hour, count(DISTINCT order_id) AS orders, count(DISTINCT buyer_id) AS buyers, coalesce(any_value(v.live_value), 0.0) AS live_value
FROM s LEFT JOIN v USING (hour) GROUP BY hour"""

SHIPMENT_SLA_BREACH_STREAM_SQL = """
WITH t AS (SELECT entity_id AS shipment_group_id,
  min(CASE WHEN new_state = 'SHIPMENT_IN_TRANSIT' THEN created_at END) AS first_in_transit,
  min(CASE WHEN new_state = 'SHIPMENT_DELIVERED' THEN created_at END) AS first_delivered
  FROM state_transitions WHERE entity_type = 'SHIPMENT_GROUP' AND created_at IS NOT NULL GROUP BY 1)
SELECT *, (epoch_us(first_delivered) - epoch_us(first_in_transit)) / 3600000000.0 AS hours FROM t
WHERE first_in_transit IS NOT NULL AND first_delivered IS NOT NULL
  AND (epoch_us(first_delivered) - epoch_us(first_in_transit)) / 3600000000.0 > 168"""

ORDER_LINES_UPSERT_STREAM_SQL = _with(CL) + "SELECT * FROM cl"
ORDER_HEADERS_UPSERT_STREAM_SQL = _with(HDR) + "SELECT * FROM hdr"


def all_statements() -> dict[str, str]:
    """Query name -> DuckDB statement, for every job that has one."""
    suffix = "_SQL"
    return {name[: -len(suffix)].lower(): value for name, value in globals().items()
            if name.endswith(suffix) and isinstance(value, str)}
