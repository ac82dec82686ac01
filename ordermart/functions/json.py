"""JSON extraction from text columns.

Documents are stored as text and may be NULL, truncated or carry extra
keys; every extractor returns NULL for anything it cannot read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# A strictly positive integer: optional '+', leading zeros, then a non-zero digit.
_POSITIVE_INTEGER = r"^\s*\+?0*[1-9][0-9]*\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_field(doc: Column | str, path: str) -> Column:
    """Value at a JSONPath as text; objects and arrays come back as compact JSON."""
    return F.get_json_object(_col(doc), path)


def json_in_json(doc: Column | str, outer: str, inner: str) -> Column:
    """Two-step extraction for a value whose container may be an object or a JSON string."""
    return F.get_json_object(F.get_json_object(_col(doc), outer), inner)


def json_number(text: Column | str) -> Column:
    """Text -> double when it is a plain decimal number, else NULL (no NaN or Infinity)."""
    t = _col(text)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def is_positive_integer_text(text: Column | str) -> Column:
    """True when text is an integer above zero (sign and padding allowed), never NULL."""
    return F.coalesce(_col(text).rlike(_POSITIVE_INTEGER), F.lit(False))
