"""Relational building blocks that add behaviour beyond a single built-in.

Conventions used throughout the library:

* A *live* row is the current version of an entity (``current_active = 1``).
* Top-1 per key always has a total tie-break, so results never depend on
  row order or partitioning.
* Lookups on skewed or NULL keys: NULL keys never match an equi-join, yet
  Spark would hash them all to one partition. ``left_join_on_key`` sends
  NULL-key rows around the shuffle so they cannot pile up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def current_rows(df: DataFrame, flag: str = "current_active") -> DataFrame:
    """Keep the live version of each row."""
    return df.filter(F.col(flag) == 1)


def asc_last(*cols: str) -> list[Column]:
    """Ascending sort keys with NULLs last."""
    return [F.col(c).asc_nulls_last() for c in cols]


def top1_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order``.

    Planned as a partial ``WindowGroupLimit`` before the shuffle and a final
    one after it, so at most one row per key and task crosses the network.
    """
    rn = "__rn"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


def left_join_on_key(fact: DataFrame, key: str, *dims: DataFrame) -> DataFrame:
    """Left equi-join of ``fact`` with one or more dimensions sharing one key.

    NULL keys never match, so NULL-key fact rows skip the joins and are
    unioned back with NULL dimension columns instead of all being hashed
    into a single partition. Every dimension is joined on the same key, so
    the fact side is shuffled once for all of them. Dimension columns must
    not repeat fact columns.
    """
    extra: list[str] = []
    types: dict[str, str] = {}
    matched = fact.filter(F.col(key).isNotNull())
    for dim in dims:
        matched = matched.join(dim, key, "left")
        for name, dtype in dim.dtypes:
            if name != key:
                extra.append(name)
                types[name] = dtype
    unmatched = fact.filter(F.col(key).isNull()).select(
        *fact.columns, *[F.lit(None).cast(types[c]).alias(c) for c in extra])
    return matched.select(*fact.columns, *extra).unionByName(unmatched)


def first_last_by_state(log: DataFrame, key: str, state: str, ts: str,
                        specs: Sequence[tuple[str, Sequence[str], str]],
                        extra: Sequence[Column] = ()) -> DataFrame:
    """Pivot a state log into one column per (state set, first or last).

    ``specs`` holds (output column, states, 'first' | 'last'); ``extra`` adds
    further aggregates of the same pass. One partial aggregation per key;
    NULL times are ignored.
    """
    aggs = []
    for name, states, which in specs:
        picked = F.when(F.col(state).isin(*states), F.col(ts))
        aggs.append((F.min(picked) if which == "first" else F.max(picked)).alias(name))
    return log.groupBy(key).agg(*aggs, *extra)


def exists_flag(df: DataFrame, other: DataFrame, key: str, other_key: str, name: str) -> DataFrame:
    """Add boolean ``name``: does ``other`` have a row with this key? Never NULL."""
    keys = other.select(F.col(other_key).alias(key)).distinct().withColumn(name, F.lit(True))
    return df.join(keys, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))
