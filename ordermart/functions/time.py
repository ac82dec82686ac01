"""Local wall-clock time and calendar labels.

Source instants are UTC. Local time is a fixed offset from UTC (no daylight
saving), so it is computed arithmetically from epoch seconds and returned
as ``timestamp_ntz``. This makes every result independent of the Spark
session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.config import LOCAL_OFFSET_SECONDS



def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_local(ts: Column | str, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """UTC instant -> local wall-clock ``timestamp_ntz``, cut to whole seconds."""
    return F.timestamp_add("SECOND", F.unix_seconds(_col(ts)) + F.lit(offset_seconds), _epoch_ntz())


def epoch_ms_to_local(ms: Column | str, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Epoch milliseconds -> local wall-clock ``timestamp_ntz`` (milliseconds kept)."""
    return F.timestamp_add("MILLISECOND", _col(ms) + F.lit(offset_seconds * 1000), _epoch_ntz())


def epoch_ms_to_local_date(ms: Column | str, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Epoch milliseconds -> local calendar date."""
    return F.to_date(epoch_ms_to_local(ms, offset_seconds))


def epoch_seconds(ntz: Column | str) -> Column:
    """Whole seconds of a ``timestamp_ntz`` since 1970-01-01 00:00:00, zone-free."""
    return F.timestamp_diff("SECOND", _epoch_ntz(), _col(ntz))


def local_midnight(local_ts: Column | str) -> Column:
    """Local ``timestamp_ntz`` -> the ``timestamp_ntz`` of its day's midnight."""
    return F.to_date(_col(local_ts)).cast("timestamp_ntz")


def local_date_label(local: Column | str) -> Column:
    """'yyyy-MM-dd' of a local time or date."""
    return F.date_format(F.to_date(_col(local)), "yyyy-MM-dd")


def period_label(local: Column | str, fmt: str) -> Column:
    """Formatted period of a local time or date, e.g. 'yyyy/MM' or 'yyyy-MM'."""
    return F.date_format(F.to_date(_col(local)), fmt)


def week_label(local: Column | str, overrides: tuple[tuple[dt.date, str], ...] = ()) -> Column:
    """Calendar year, '/', unpadded ISO week, with optional per-date overrides.

    Calendar year plus ISO week mislabels the days around new year
    (2024-12-30 is '2024/1'); reports keep that definition, and
    ``overrides`` patch specific local dates.
    """
    day = F.to_date(_col(local))
    label = F.concat(F.year(day).cast("string"), F.lit("/"), F.weekofyear(day).cast("string"))
    if not overrides:
        return label
    out = None
    for when_day, text in overrides:
        cond = day == F.lit(when_day)
        out = F.when(cond, F.lit(text)) if out is None else out.when(cond, F.lit(text))
    return out.otherwise(label)
