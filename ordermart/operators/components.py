"""Connected components of a graph given as a table of links.

Alternating star rounds: the large star hangs every larger neighbour of a node
on the smallest neighbour, the small star does the same for smaller neighbours.
Paths halve each time, so rounds grow with the logarithm of the longest chain.
Minimums are partial aggregates, so a node with many links costs one row per
task, and joins hand them back. Each round is written to the shared scratch
folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.sources.sinks import materialize


def _hang(links: DataFrame, keep) -> DataFrame:
    """Link the chosen neighbours of each node, and the node itself, to its smallest neighbour."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return (links.join(least, "node").where(keep)
            .select(F.col("other").alias("node"), F.col("least").alias("other")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node but the smallest of each component, which names it.

    ``links`` has two columns of one orderable type. Loops and null ends are
    ignored; repeated and reversed links change nothing.
    """
    a, b = links.columns
    pairs = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("other"))).distinct())
    pairs = materialize(pairs, "links")
    seen = None
    while True:
        mark = tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first())
        if mark == seen or not mark[0]:
            return pairs.select("node", F.col("other").alias("component"))
        seen = mark
        both = pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _hang(both, F.col("other") > F.col("node")).where("node != other").distinct()
        smallest = large.groupBy("node").agg(F.min("other").alias("other"))
        small = _hang(large, F.lit(True)).where("node != other").unionByName(smallest).distinct()
        pairs = materialize(small, "links")
