"""Column functions: local time, period labels, JSON extraction and text cleaning.

All are built from Spark's JVM-side expressions, so they stay inside
whole-stage code generation and never call Python per row.
"""

from ordermart.functions.json import json_field, json_in_json, json_number, is_positive_integer_text
from ordermart.functions.text import remove_chars
from ordermart.functions.time import (
    epoch_ms_to_local,
    epoch_ms_to_local_date,
    epoch_seconds,
    local_date_label,
    local_midnight,
    period_label,
    to_local,
    week_label,
)

__all__ = [
    "epoch_ms_to_local",
    "epoch_ms_to_local_date",
    "epoch_seconds",
    "is_positive_integer_text",
    "json_field",
    "json_in_json",
    "json_number",
    "local_date_label",
    "local_midnight",
    "period_label",
    "remove_chars",
    "to_local",
    "week_label",
]
