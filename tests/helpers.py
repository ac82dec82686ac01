"""Hand-built source tables for edge-case tests."""

from __future__ import annotations

import datetime as dt

from ordermart.sources import Sources
from ordermart.sources.schemas import SCHEMAS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC instant from 'YYYY-MM-DD HH:MM:SS[.ffffff]'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def table(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    names = schema.fieldNames()
    for r in rows:
        unknown = set(r) - set(names)
        assert not unknown, f"{name}: unknown columns {unknown}"
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def sources(spark, **tables: list[dict]) -> Sources:
    """Sources where every table not given is empty."""
    frames = {name: table(spark, name, tables.get(name, [])) for name in SCHEMAS}
    return Sources(spark, frames=frames)


def order(order_id, buyer="ORGB", seller="ORGS", status="SELLER_ORDER_CONFIRMED", paise=10_000,
          created="2025-03-01 10:00:00", live=1, order_type="FORWARD", extra=None):
    return {"order_id": order_id, "buyer_id": buyer, "seller_id": seller, "order_status": status,
            "order_type": order_type, "total_order_sp_paise": paise, "extra_data": extra,
            "created_at": ts(created), "current_active": live}


def line(line_id, order_id, paise=10_000, units=1, listing="L1", status="SELLER_ORDER_LINE_CONFIRMED",
         created="2025-03-01 10:00:00", live=1, props=None):
    return {"order_line_id": line_id, "seller_order_id": order_id, "order_line_status": status,
            "listing_id": listing, "sales_unit_id": "SKU", "units": units, "per_unit_sp_paise": paise,
            "order_line_sp_paise": paise, "properties": props, "created_at": ts(created),
            "current_active": live}


def org(org_id, name="Some Traders", owner="USR1", data=None, address=None, phone="55-1"):
    return {"org_id": org_id, "display_name": name, "user_id_owner": owner, "owner_name": "Owner",
            "owner_phone": phone, "status": "ACTIVE", "head_office_org_unit_ref": "OU1",
            "head_office_address": address, "created_at": 1_700_000_000_000, "data": data}


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)
