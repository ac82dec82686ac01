"""Mixing sources over the course of training: how much to take of each document, and when.

Each source has a weight that changes over training, given as straight lines
between steps. The area under it, beside the areas of all sources, says how many
tokens the source owes; the area up to a moment says how many it owes by then. A
source's documents stand in a fixed shuffled order, one pass after another, and each
gets the moment at which the demand reaches it. Sorting all placements by that
moment gives the training order.

Only built-in functions are used. The running totals within a source come from many
small slices, so a source that holds most documents is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.sources.sinks import materialize

MAX_PASSES = 3
ROWS_PER_SLICE = 5_000
STEPS = "array<struct<at:double,weight:double>>"
PLACEMENT = "struct<pass:int,position:double,taken:long>"


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def token_targets(sizes: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Add ``target``: the tokens to take of each source, as many in all as the sources hold.

    ``sizes`` has one row per source: its size and its ``weight``. Sources share by
    weight, but none gives more than ``max_passes`` times its size; the others share
    what it can't give. With sources ordered by the share at which they run out, one
    running total gives the level at which all targets add up. One task sees all
    sources, one short row each.
    """
    limited = sizes.withColumn("__limit", F.when(F.col("weight") > 0, F.col("source_size") * F.lit(float(max_passes))).otherwise(0.0))
    ordered = limited.withColumn("__runs_out", F.coalesce(F.try_divide("__limit", "weight"), F.lit(0.0)))
    before = Window.orderBy("__runs_out", "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    owed = F.sum("source_size").over(everything) - F.coalesce(F.sum("__limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    # Were more or fewer sources at their limit, the others would reach a lower level.
    levels = ordered.withColumn("__level", F.try_divide(owed, weight_left))
    target = F.least("__limit", F.col("weight") * F.max("__level").over(everything))
    return levels.withColumn("target", F.coalesce(target, F.lit(0.0))).drop("__limit", "__runs_out", "__level")


def _areas(steps: str) -> Column:
    """The pieces between steps, each with the area under the weights before it."""
    return F.expr(f"""aggregate(slice({steps}, 2, size({steps})), named_struct(
            'last', {steps}[0], 'area', 0D, 'pieces', array_repeat(named_struct('at', 0D, 'width', 0D, 'low', 0D, 'high', 0D, 'before', 0D), 0)),
        (s, step) -> named_struct(
            'last', step, 'area', s.area + (step.at - s.last.at) * (step.weight + s.last.weight) / 2,
            'pieces', s.pieces || array(named_struct('at', s.last.at, 'width', step.at - s.last.at,
                'low', s.last.weight, 'high', step.weight, 'before', s.area))))""")


def _position(start: str) -> str:
    """The moment at which the demand for a source reaches ``start`` tokens.

    In the piece where that area is reached, it is the root of a quadratic, written so that level pieces work too.
    """
    return f"""transform(array({start} / target * areas.area), area -> transform(
        slice(filter(areas.pieces, p -> p.before <= area AND p.width > 0), -1, 1), p -> p.at + coalesce(try_divide(
            2 * (area - p.before), p.low + sqrt(greatest(0D, p.low * p.low + 2 * (p.high - p.low) / p.width * (area - p.before)))), 0D))[0])[0]"""


def place_documents(docs: DataFrame, schedule: DataFrame, size_col: str = "size", id_col: str = "doc_id",
                    source_col: str = "source", max_passes: int = MAX_PASSES) -> DataFrame:
    """Add to each row its ``source_size``, its source's ``target`` and its ``placements``, one per pass that takes it.

    ``schedule`` has one row per source: ``source`` (null for documents without
    one) and ``steps``, two or more of (``at``, ``weight``), ascending, weights not
    negative. Documents of a source that it lacks aren't taken. A placement says which
    pass it is, the position in training from the first to the last step, and how many
    tokens are taken: all, but for the one document per source at which the demand is
    met. Null, zero and negative sizes take nothing. Rows with the same id and size are
    interchangeable. The result holds the columns of ``docs`` named here and the added
    ones, and is the same in every run.
    """
    rows = docs.select(F.col(id_col).alias("__id"), F.col(source_col).alias("source"),
                       F.greatest(F.coalesce(F.col(size_col), F.lit(0)), F.lit(0)).cast("long").alias("size"))
    shuffled = F.xxhash64(F.col("__id"), F.lit("order"))
    rows = materialize(rows.withColumn("__order", shuffled), "sizes")

    planned = schedule.select("source", _areas("steps").alias("areas"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("__rows"))
    sizes = sizes.join(planned.withColumnRenamed("source", "__s"), F.col("source").eqNullSafe(F.col("__s")), "left").drop("__s")
    weighed = sizes.withColumn("weight", F.coalesce("areas.area", F.lit(0.0)))
    targets = materialize(token_targets(weighed, max_passes).withColumn(
        "__slices", F.ceil(F.col("__rows") / ROWS_PER_SLICE)).drop("__rows", "weight"), "targets")

    def with_targets(part: DataFrame) -> DataFrame:
        """Targets are a written table of one short row per source, so Spark knows their size when it picks the join."""
        return part.join(targets.withColumnRenamed("source", "__s"), F.col("source").eqNullSafe(F.col("__s"))).drop("__s")

    sliced = with_targets(rows).withColumn("__slice", F.pmod("__order", "__slices"))
    slices = sliced.groupBy("source", "__slice").agg(F.sum("size").alias("__size"))
    earlier = Window.partitionBy("source").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(slices.select(
        F.col("source").alias("__s"), F.col("__slice").alias("__part"),
        F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__offset")), "offsets")
    within = Window.partitionBy("source", "__slice").orderBy("__order", "__id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sliced.join(offsets, F.col("source").eqNullSafe(F.col("__s")) & (F.col("__slice") == F.col("__part"))).withColumn(
        "__offset", F.col("__offset") + F.coalesce(F.sum("size").over(within), F.lit(0)))
    placements = F.expr(f"""transform(filter(transform(sequence(0, {max_passes - 1}), n -> named_struct(
            'pass', n, 'start', n * source_size + __offset,
            'taken', least(size, bigint(round(target)) - n * source_size - __offset))), p -> p.taken > 0),
        p -> named_struct('pass', p.pass, 'position', {_position('p.start')}, 'taken', p.taken))""")
    return placed.select(F.col("__id").alias(id_col), F.col("source").alias(source_col), F.col("size").alias(size_col),
                         "source_size", "target", placements.cast(f"array<{PLACEMENT}>").alias("placements"))


def training_order(placed: DataFrame) -> DataFrame:
    """One row per placement, sorted by position over all files: document, pass, position and tokens taken."""
    kept = [c for c in placed.columns if c != "placements"]
    return placed.select(*kept, F.inline("placements")).orderBy("position", *[c for c in kept if c != "target"], "pass")


def rising_and_falling(sources: DataFrame, weights: int = 3) -> DataFrame:
    """A schedule for ``source``: weights 1, 2, 3, repeating, by code point, null last.

    Over training every other source falls from 1.5 times its weight to half of it, and the rest rise likewise.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = (rank % weights + 1).cast("double")
    slope = F.when(rank % 2 == 0, 0.5).otherwise(-0.5)
    steps = F.array(*[F.struct(F.lit(at).alias("at"), (weight * (1 + sign * slope)).alias("weight"))
                      for at, sign in ((0.0, 1), (1.0, -1))])
    return sources.select("source").distinct().select("source", steps.alias("steps"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's share in a mix as large as all documents, in the order in which training first meets them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sized = docs.select("doc_id", "source", word_count("text").alias("size"))
    placed = place_documents(sized, rising_and_falling(docs))
    taken = F.aggregate("placements", F.lit(0).cast("long"), lambda total, p: total + p.taken)
    return placed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), F.size("placements").alias("passes"),
                         F.get("placements", F.lit(0)).position.alias("first_position")).orderBy(F.col("first_position").asc_nulls_last(), "doc_id")
