"""Mapping lists and descriptive columns against DuckDB over the same tables."""

import duckdb
import pytest

from ordermart import jobs

LISTS = """
select mapping, key_1, k2 as key_2, value_1, value_2, row_id from (
  select *, row_number() over (partition by mapping, key_1, k2 order by updated_at desc, row_id desc) as place from (
    select *, case when mapping in ('zone_mapping', 'top60city') then key_2 end as k2 from mappings
    where key_1 is not null and (mapping in ('buyer_mapping', 'seller_mapping', 'cohort_mapping', 'order_mapping',
      'dts_mapping', 'seller_gstin', 'city_district', 'token_expectation')
      or mapping in ('zone_mapping', 'top60city') and key_2 is not null)))
where place = 1
"""
ROUTES = """
select f.seller_order_id as order_id, f.fulfillment_center, t.org_unit_id as ship_to, s.org_unit_id as ship_from from (
  select *, row_number() over (partition by seller_order_id order by updated_at desc, fulfillment_line_id desc) as place
  from fulfillment_lines where current_active = 1) f
left join org_units t on t.org_unit_id = f.shipto_address_id
left join org_units s on s.org_unit_id = f.shipfrom_address_id
where place = 1
"""
DESCRIBED = f"""
with lists as ({LISTS}), routes as ({ROUTES}), weights as (
  select substring(item_id, 33, 28) as sku, unit_weight_in_gm from logistics_catalogue
  qualify row_number() over (partition by sku order by updated_at desc, unit_weight_in_gm desc nulls last) = 1)
select l.order_line_id, b.value_1 as buyer_tag, s.value_1 as seller_tag,
  case when s.value_2 = 'Distribution' then s.value_2 end as distribution,
  case when c.value_1 like '%cohort%' then c.value_1 else o.value_1 end as order_tag, w.unit_weight_in_gm,
  r.fulfillment_center, r.ship_to, r.ship_from, case when t.row_id is null then 'NO' else 'YES' end as token_taken
from lines l
left join lists b on b.mapping = 'buyer_mapping' and b.key_1 = l.buyer_org_id
left join lists c on c.mapping = 'cohort_mapping' and c.key_1 = l.buyer_org_id
left join lists s on s.mapping = 'seller_mapping' and s.key_1 = l.seller_org_id
left join lists o on o.mapping = 'order_mapping' and o.key_1 = l.order_id
left join lists t on t.mapping = 'token_expectation' and t.key_1 = l.order_id
left join weights w on w.sku = l.sales_unit_id
left join routes r on r.order_id = l.order_id
"""


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_equals_duckdb(spark, request, tables):
    folder = request.getfixturevalue(tables)
    duck = duckdb.connect()
    for name in ("mappings", "org_units", "fulfillment_lines", "logistics_catalogue"):
        duck.execute(f"create view {name} as select * from '{folder}/{name}.parquet'")
    got = jobs.mapping_tables_load(spark, folder)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, duck.execute(LISTS).fetchall()))

    full = jobs.order_line_full_fact(spark, folder)
    lines = full.select("order_line_id", "order_id", "buyer_org_id", "seller_org_id", "sales_unit_id").toArrow()
    duck.register("lines", lines)
    described = full.select("order_line_id", "buyer_tag", "seller_tag", "distribution", "order_tag", "unit_weight_gms",
                            "fulfillment_center", "buyer_org_unit_id", "seller_org_unit_id", "token_taken")
    assert sorted(map(str, map(tuple, described.collect()))) == sorted(map(str, duck.execute(DESCRIBED).fetchall()))
    assert full.where("zone is not null").count() > 0 and full.where("top60_tag is not null").count() > 0
