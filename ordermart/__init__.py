"""ordermart: order-line, organisation and billing marts of a B2B marketplace on Spark.

The library is a set of DataFrame -> DataFrame functions built from Spark's
built-in expressions. Raw source tables go in through ``ordermart.sources``;
``ordermart.operators`` holds the business operators; ``ordermart.plans``
composes them into the published tables and reports; ``ordermart.streaming``
keeps a few tables current from streams.
"""

from ordermart.config import Settings

__all__ = ["Settings"]
