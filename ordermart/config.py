"""Run settings shared by every job.

Everything a job would otherwise read from the wall clock or hard-code lives
here, so a run is reproducible: one ``as_of`` date for the whole run, the
local time offset, thresholds, and the organisation and order lists that
drive the exclusion and billing rules.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Local time of the marketplace is UTC plus 5:30 (19,800 seconds).
LOCAL_OFFSET_SECONDS = 19_800


@dataclass(frozen=True)
class Settings:
    """Parameters of one run. The defaults describe the production marketplace."""

    # The run's notion of "today", a local date. Age flags, trailing windows
    # and the refresh cutoff are all measured from it.
    as_of: dt.date = dt.date(2027, 1, 1)
    local_offset_seconds: int = LOCAL_OFFSET_SECONDS

    # Trailing-window refresh length in days, and the recent-activity window.
    refresh_days: int = 180
    recent_days: int = 30
    # partition_date is 1 for orders whose UTC date is more than this many days old.
    age_flag_days: int = 44

    # An order is Bulk when its lines sum to more than this, in paise (200,000 rupees).
    bulk_threshold_paise: int = 20_000_000
    # Buyer-cancelled order value (rupees) above which an order is treated as fake.
    fake_cancel_gmv: float = 1_000_000.0

    # Exclusion rules: case-sensitive name fragments and organisation lists.
    internal_company_names: tuple[str, ...] = ("KESTREL LABS",)
    platform_names: tuple[str, ...] = ("Tradewell",)
    test_markers: tuple[str, ...] = ("Test-QA",)
    # Sellers whose orders always count as real business (skip the later rules).
    seller_allow_list: tuple[str, ...] = ("ORG964XV0ESP60J",)
    seller_deny_list: tuple[str, ...] = ("ORGJ1S8W1P75E8V",)
    buyer_deny_list: tuple[str, ...] = ("ORG0TG3636T0XV5",)
    order_deny_list: tuple[str, ...] = ()
    # The platform's own buying arm; its orders from first_party_since on are internal.
    first_party_buyers: tuple[str, ...] = ("ORGQQAW04PDGF9Z",)
    first_party_exempt_orders: tuple[str, ...] = ()
    terminated_since: dt.date = dt.date(2019, 2, 1)
    first_party_since: dt.date = dt.date(2019, 5, 1)
    # Packaging material sold to sellers is not marketplace business (spelling as stored).
    packaging_category: str = "Fullfilment Material"

    # order_wk overrides for local dates where calendar year plus ISO week is wrong.
    week_overrides: tuple[tuple[dt.date, str], ...] = (
        (dt.date(2018, 12, 31), "2019/1"),
        (dt.date(2019, 12, 30), "2019/53"),
        (dt.date(2019, 12, 31), "2019/53"),
    )

    # Billing parties: the platform's organisation and the named logistics entities.
    platform_org_id: str = "ORGQZVGD3YWXNKW"
    logistics_entities: tuple[tuple[str, str], ...] = (
        ("ORGEW7582PHEDBQ", "SWL"),
        ("ORG5GKAQDEKV52E", "NBC"),
    )

    # Selling category rules, first match wins: substrings of the raw category list.
    selling_category_rules: tuple[tuple[tuple[str, ...], str], ...] = (
        (("appliances", "electronics", "computers"), "Acc & CE"),
        (("mobiles",), "Phones"),
        (("clothing", "fashion"), "Clothing"),
        (("fmcg",), "Food-FMCG"),
        (("home_and_kitchen",), "Home & Kitchen"),
        (("stationary",), "Stationery & Office Supplies"),
        (("toy_and_babycare",), "Toys & Baby Care"),
        (("footwear",), "Footwear"),
    )

    # Shipments slower than this from first transit to delivery breach the SLA.
    sla_hours: float = 168.0

    @property
    def refresh_cutoff(self) -> dt.date:
        """First local order date replaced by a trailing-window refresh."""
        return self.as_of - dt.timedelta(days=self.refresh_days)

    @property
    def as_of_local_midnight(self) -> dt.datetime:
        return dt.datetime.combine(self.as_of, dt.time())

    def local_midnight_as_utc(self, day: dt.date) -> dt.datetime:
        """The UTC instant (naive) at which local ``day`` begins."""
        return dt.datetime.combine(day, dt.time()) - dt.timedelta(seconds=self.local_offset_seconds)


DEFAULT = Settings()
