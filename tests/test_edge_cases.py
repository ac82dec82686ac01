"""Small hand-built tables for the rules the definitions spell out."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import line, order, org, rows, sources, table, ts
from ordermart.config import Settings
from ordermart.operators import cohorts, orders, orgs, shipments
from ordermart.operators.invoices import invoice_line_totals
from ordermart.plans import builds, facts


def test_live_header_picks_smallest_live_version(spark):
    so = table(spark, "seller_orders", [
        order("OD1", status="SELLER_ORDER_RTS"), order("OD1", status="SELLER_ORDER_HOLD"),
        order("OD1", status="SELLER_ORDER_HOLD"), order("OD1", status="SELLER_ORDER_DRAFT", live=0),
        order("OD2", live=0)])
    assert rows(orders.live_order_headers(so), "order_id", "order_status") == [("OD1", "SELLER_ORDER_HOLD")]


def test_null_status_sorts_last(spark):
    so = table(spark, "seller_orders", [order("OD1", status=None), order("OD1", status="SELLER_ORDER_RTS")])
    assert rows(orders.live_order_headers(so), "order_status") == [("SELLER_ORDER_RTS",)]


def test_split_tax_is_summed(spark):
    src = sources(spark, seller_orders=[order("OD1")], order_lines=[line("OL1", "OD1", paise=10_000)],
                  tax_lines=[{"tax_line_id": "T1", "taxable_entity_id": "OL1", "tax_amount_paise": 900, "current_active": 1},
                             {"tax_line_id": "T2", "taxable_entity_id": "OL1", "tax_amount_paise": 900, "current_active": 1},
                             {"tax_line_id": "T3", "taxable_entity_id": "OL1", "tax_amount_paise": 5, "current_active": 0}])
    df = facts.line_inputs(src).withColumns(orders.amount_columns())
    assert rows(df, "total_line_amount", "tax_line_amount") == [(118.0, 18.0)]


def test_draft_line_counts_zero_in_new_total(spark):
    src = sources(spark, seller_orders=[order("OD1")],
                  order_lines=[line("OL1", "OD1", status="SELLER_ORDER_LINE_DRAFT"), line("OL2", "OD1", status=None)])
    df = facts.line_inputs(src).withColumns(orders.amount_columns())
    assert rows(df, "new_total_line_amount", "total_line_amount") == [(0.0, 100.0), (0.0, 100.0)]


def test_calendar_example(spark):
    src = sources(spark, seller_orders=[order("OD1", created="2019-03-31 18:30:00.900000")],
                  order_lines=[line("OL1", "OD1", created="2019-03-31 18:30:00.900000")])
    df = facts.fact_lines(src)
    assert rows(df, "order_date_time", "order_date", "order_month") == [
        (dt.datetime(2019, 4, 1), dt.datetime(2019, 4, 1), "2019/04")]


def test_week_overrides_apply_only_to_order_week(spark):
    src = sources(spark, seller_orders=[order("OD1", created="2019-12-30 10:00:00")],
                  order_lines=[line("OL1", "OD1")])
    df = facts.fact_lines(src).withColumn("wk_plain", F.concat_ws("/", F.year("order_date"), F.weekofyear("order_date")))
    assert rows(df, "order_wk", "wk_plain") == [("2019/53", "2019/1")]


def test_age_flag(spark):
    cfg = Settings(as_of=dt.date(2025, 3, 1))
    src = sources(spark, seller_orders=[order("OD1", created="2025-01-15 10:00:00"),
                                        order("OD2", created="2025-01-16 10:00:00")],
                  order_lines=[line("OL1", "OD1"), line("OL2", "OD2")])
    assert rows(facts.fact_lines(src, cfg), "order_id", "partition_date") == [("OD1", 1), ("OD2", 0)]


def test_promotion_flag_values(spark):
    props = {"A": '{"promotion_info": {"ad_group_id": 12}}', "B": '{"promotion_info": {"ad_group_id": " 7 "}}',
             "C": '{"promotion_info": {"ad_group_id": 0}}', "D": '{"promotion_info": {"ad_group_id": -3}}',
             "E": '{"promotion_info": {"ad_group_id": "abc"}}', "F": None, "G": '{"promotion_info": {"ad_gr'}
    src = sources(spark, seller_orders=[order("OD1")],
                  order_lines=[line(k, "OD1", props=v) for k, v in props.items()])
    df = facts.line_inputs(src).withColumns(orders.promotion_columns())
    assert dict(rows(df, "order_line_id", "is_promoted")) == {"A": 1, "B": 1, "C": 0, "D": 0, "E": 0, "F": 0, "G": 0}


def test_exclusion_rule_order(spark):
    cfg = Settings(seller_allow_list=("ORGALLOW",), buyer_deny_list=("ORGBAD",))
    src = sources(
        spark,
        orgs=[org("ORGTEST", name="Shop Test-QA"), org("ORGBAD"), org("ORGOK"), org("ORGLOW", name="shop test-qa"),
              org("ORGALLOW")],
        seller_orders=[order("OD1", buyer="ORGTEST", seller="ORGALLOW"),   # test buyer wins over the allow-list
                       order("OD2", buyer="ORGBAD", seller="ORGALLOW"),    # allow-list skips the deny-list
                       order("OD3", buyer="ORGBAD", seller="ORGOK"),
                       order("OD4", buyer="ORGLOW", seller="ORGOK"),       # marker is case-sensitive
                       order("OD5", buyer="ORGOK", seller="ORGOK", order_type="EXCHANGE"),
                       order("OD6", buyer=None, seller="ORGOK")],
        order_lines=[line(f"OL{i}", f"OD{i}") for i in range(1, 7)])
    got = dict(rows(facts.fact_lines(src, cfg), "order_id", "include"))
    assert got == {"OD1": "NO", "OD2": None, "OD3": "NO", "OD4": None, "OD5": "NO", "OD6": None}


def test_prepaid_then_cancelled_and_fake_cancel_value(spark):
    src = sources(
        spark,
        seller_orders=[order("OD1", status="SELLER_ORDER_BUYER_CANCEL"),
                       order("OD2", status="SELLER_ORDER_BUYER_CANCEL", paise=60_000_000),
                       order("OD2", status="SELLER_ORDER_BUYER_CANCEL", paise=60_000_000, live=0),
                       order("OD3", status="SELLER_ORDER_BUYER_CANCEL", paise=60_000_000)],
        order_lines=[line("OL1", "OD1"), line("OL2", "OD2"), line("OL3", "OD3")],
        state_transitions=[{"entity_id": "OD1", "entity_type": "SELLER_ORDER",
                            "new_state": "SELLER_ORDER_PAYMENT_OPEN", "created_at": None}])
    # OD2 has two buyer-cancelled versions of 600,000 each: 1,200,000 in all.
    assert dict(rows(facts.fact_lines(src), "order_id", "include")) == {"OD1": "NO", "OD2": "NO", "OD3": None}


def test_goods_invoice_ties_take_smallest_id(spark):
    sg = table(spark, "shipment_groups", [{"shipment_group_id": "S1", "shipment_status": "SHIPMENT_CREATED",
                                           "shipment_type": "F", "created_at": ts("2025-01-01 00:00:00"),
                                           "current_active": 1}])
    inv = table(spark, "invoices", [
        {"invoice_id": i, "invoice_ref_id": "R" + i, "invoice_type": "GOODS", "amount_in_paisa": a,
         "num_of_items": 1, "buyer_org_id": "B", "seller_org_id": "S", "shipment_group_id": "S1",
         "created_at": ts("2025-01-01 00:00:00"), "current_active": 1}
        for i, a in (("I3", 50_000), ("I2", 90_000), ("I1", 90_000))])
    assert rows(shipments.primary_goods_invoice(sg, inv), "invoice_id", "sg_amount") == [("I1", 900.0)]


def _logistics(spark, specs):
    return table(spark, "invoices", [
        {"invoice_id": f"I{n}", "invoice_ref_id": "R", "invoice_type": "LOGISTIC_SERVICE", "amount_in_paisa": a,
         "num_of_items": 1, "buyer_org_id": payer, "seller_org_id": "CARRIER", "shipment_group_id": "S1",
         "created_at": ts("2025-01-01 00:00:00"), "current_active": live}
        for n, (a, payer, live) in enumerate(specs)])


def test_logistics_charge_counts_superseded_and_breaks_ties(spark):
    sg = table(spark, "shipment_groups", [{"shipment_group_id": "S1", "shipment_status": "X", "shipment_type": "F",
                                           "created_at": ts("2025-01-01 00:00:00"), "current_active": 1}])
    one = _logistics(spark, [(4000, "P1", 1), (3000, "P1", 0)])
    assert rows(shipments.shipment_logistics_charge(sg, one), "logistics_amount", "payer_org_id") == [(70.0, "P1")]
    assert rows(shipments.logistics_by_party(sg, one), "logistics_amount") == [(40.0,)]
    tie = _logistics(spark, [(4000, None, 1), (4000, "P2", 1), (4000, "P3", 1)])
    assert rows(shipments.shipment_logistics_charge(sg, tie), "payer_org_id") == [("P2",)]


def _shipped_order(spark, n_lines, excluded_seller=None, invoiced=None):
    cfg = Settings(seller_deny_list=(excluded_seller,) if excluded_seller else ())
    lines = [line(f"OL{i}", "OD1") for i in range(1, n_lines + 1)]
    items = [{"fulfillment_line_items_id": i, "order_line_id": f"OL{i}", "fulfillment_id": "F1",
              "shipment_group_id": "S1", "status": "X", "created_at": ts("2025-01-01 00:00:00"), "current_active": 1}
             for i in range(1, n_lines + 1)]
    il = [{"invoice_line_id": f"IL{k}", "order_id": "OD1", "type": "TAX_INVOICE", "state": "ACTIVE",
           "total_line_price_in_paise": v, "metadata": '{"metadata": "{\\"orderLineId\\": \\"%s\\"}"}' % k,
           "qty_details": None, "current_active": 1} for k, v in (invoiced or {}).items()]
    src = sources(
        spark, seller_orders=[order("OD1", seller="ORGS")], order_lines=lines, fulfillment_items=items,
        shipment_groups=[{"shipment_group_id": "S1", "shipment_status": "X", "shipment_type": "F",
                          "created_at": ts("2025-01-01 00:00:00"), "current_active": 1}],
        invoices=[{"invoice_id": "I1", "invoice_ref_id": "R1", "invoice_type": "GOODS", "amount_in_paisa": 30_000,
                   "num_of_items": 2, "buyer_org_id": "ORGB", "seller_org_id": "ORGS", "shipment_group_id": "S1",
                   "created_at": ts("2025-01-02 00:00:00"), "current_active": 1}],
        invoice_lines=il)
    return src, cfg


def test_shipment_value_split_equally_over_all_lines(spark):
    src, cfg = _shipped_order(spark, 3)
    df = facts.fact_lines(src, cfg, shipments=True)
    assert rows(df, "invoiced_value") == [(100.0,)] * 3


def test_invoice_reconciliation_examples(spark):
    src, cfg = _shipped_order(spark, 2, invoiced={"OL1": 12_000})
    base = facts.fact_lines(src, cfg, shipments=True, category_buyer=True)
    fact = builds.order_line_fact(base, src["invoice_lines"], cfg)
    assert rows(fact, "order_line_id", "invoice_amount", "invoiced_qty") == [("OL1", 120.0, 0.0), ("OL2", 0.0, 0.0)]
    src, cfg = _shipped_order(spark, 2)
    base = facts.fact_lines(src, cfg, shipments=True, category_buyer=True)
    fact = builds.order_line_fact(base, src["invoice_lines"], cfg)
    assert rows(fact, "invoice_amount", "invoiced_qty") == [(150.0, 1.0), (150.0, 1.0)]


def test_invoice_line_id_nested_as_object_or_string(spark):
    il = table(spark, "invoice_lines", [
        {"invoice_line_id": "A", "order_id": "OD1", "type": "TAX_INVOICE", "state": "ACTIVE",
         "total_line_price_in_paise": 1000, "metadata": '{"metadata": {"orderLineId": "OL1"}}',
         "qty_details": '{"qty": "2"}', "current_active": 1},
        {"invoice_line_id": "B", "order_id": "OD1", "type": "BILL_OF_SUPPLY", "state": "ACTIVE",
         "total_line_price_in_paise": 500, "metadata": '{"metadata": "{\\"orderLineId\\": \\"OL1\\"}"}',
         "qty_details": '{"qty": "abc"}', "current_active": 1},
        {"invoice_line_id": "C", "order_id": "OD1", "type": "TAX_INVOICE", "state": "ACTIVE",
         "total_line_price_in_paise": 700, "metadata": '{"orderLineId": "OL2"}', "qty_details": None,
         "current_active": 1}])
    assert rows(invoice_line_totals(il), "order_line_id", "amount", "qty") == [("OL1", 15.0, 2.0)]


def test_bulk_threshold_is_exclusive(spark):
    src = sources(spark, seller_orders=[order("OD1"), order("OD2")],
                  order_lines=[line("OL1", "OD1", paise=20_000_000), line("OL2", "OD2", paise=20_000_001)])
    df = facts.line_inputs(src).withColumns(orders.amount_columns())
    assert rows(cohorts.order_bulk_retail(df), "order_id", "bulk_retail") == [("OD1", "Retail"), ("OD2", "Bulk")]


def test_true_category_buyer_example(spark):
    src = sources(
        spark,
        listings=[{"listing_id": "LA", "org_id": "ORGS", "status": "ACTIVE", "title": "a", "tax_details": "{}",
                   "vertical": "v", "sub_category": "s", "category": "A", "brand": "b", "created_at": 1},
                  {"listing_id": "LB", "org_id": "ORGS", "status": "ACTIVE", "title": "b", "tax_details": "{}",
                   "vertical": "v", "sub_category": "s", "category": "B", "brand": "b", "created_at": 1}],
        seller_orders=[order("OD1", created="2025-01-01 10:00:00"), order("OD2", created="2025-07-20 10:00:00")],
        order_lines=[line("OL1", "OD1", listing="LA"), line("OL2", "OD2", listing="LB"),
                     line("OL3", "OD2", listing="LA")])
    df = facts.fact_lines(src, category_buyer=True)
    assert dict(rows(df, "order_line_id", "true_category_buyer")) == {"OL1": "Yes", "OL2": "NO", "OL3": "Yes"}


def test_weekly_flags_for_missing_groups(spark):
    src = sources(spark, seller_orders=[order("OD1", created="2024-12-30 10:00:00")],
                  order_lines=[line("OL1", "OD1", listing=None)])
    lines = facts.fact_lines(src)
    df = cohorts.with_first_last(lines, facts.included(lines)).withColumns(cohorts.newrep_columns())
    got = rows(df, "buyer_overall_newrep", "buyer_cat_newrep", "seller_cat_newrep", "seller_overall_newrep")
    assert got == [("New", "New", "Repeat", "New")]


def test_selling_status_and_category(spark):
    prefs = table(spark, "org_prefs", [
        {"org_id": "O1", "section": "selling", "sub_section": "conditions", "status": "DISABLED",
         "data": '{"isSellingEnabled": false, "sellingCategories": ["footwear", "mobiles"]}', "created_at": 1},
        {"org_id": "O1", "section": "selling", "sub_section": "conditions", "status": "ENABLED",
         "data": '{"isSellingEnabled": true, "sellingCategories": ["fmcg"]}', "created_at": 2},
        {"org_id": "O2", "section": "notifications", "sub_section": "channels", "status": "ENABLED",
         "data": '{"note": "ask about sellingCategories", "x": ["FMCG"]}', "created_at": 5}])
    status = orgs.selling_status(prefs)
    assert rows(status, "org_id", "is_selling_enabled", "pref_selling_categories") == [
        ("O1", "false", '["footwear","mobiles"]'), ("O2", None, None)]
    assert rows(orgs.selling_category(status), "org_id", "selling_category") == [("O1", "Phones"), ("O2", None)]


def test_head_office_address_needs_every_part(spark):
    full = '{"address_line1": "1 Road", "address_line2": "Area", "address_line3": "Near", "city": " Pune", "state": "MH", "pincode": 411001}'
    partial = '{"address_line1": "1 Road", "city": "Pune", "state": "MH", "pincode": "411001"}'
    o = table(spark, "orgs", [org("O1", address=full), org("O2", address=partial), org("O3", address="{bad")])
    got = rows(orgs.head_office_addresses(o), "org_id", "address", "city", "pincode")
    assert got == [("O1", "1 Road,Area,Near, Pune,MH,411001", " Pune", "411001"),
                   ("O2", None, "Pune", "411001"), ("O3", None, None, None)]
