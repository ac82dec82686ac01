"""Text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def remove_chars(text: Column | str, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``; other text is kept as is."""
    t = F.col(text) if isinstance(text, str) else text
    return F.translate(t, chars, "")
