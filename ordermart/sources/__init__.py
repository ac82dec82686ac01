"""Source tables (declared schemas, readers) and table sinks."""

from ordermart.sources.catalog import Sources, read_sources
from ordermart.sources.schemas import SCHEMAS

__all__ = ["SCHEMAS", "Sources", "read_sources"]
