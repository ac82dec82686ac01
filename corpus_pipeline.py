"""Prepare a text corpus for training: from raw documents to packed sequences of token ids.

``run`` applies the stages in order. Each is written as Parquet to the shared
scratch folder before the next one reads it, so a lost executor repeats at most
one stage's tasks.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.leaks import find_leaks
from ordermart.llm.near_copies import near_copies
from ordermart.llm.packing import pack_documents
from ordermart.llm.repetition import drop_repetitive
from ordermart.llm.surrogates import replace_personal_data, surrogate_key
from ordermart.sources.sinks import materialize

ROW = "_row"  # names the rows of a stage's input, since document ids may repeat or be null


def _named(docs: DataFrame) -> DataFrame:
    """Rows named by file and place in it, which stay the same however many executors read the files.

    Rows that don't come from files get numbers that are written down before their first use.
    """
    try:
        return docs.withColumn(ROW, F.struct("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:
        return materialize(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows of named ``docs`` that aren't in ``dropped``, which is written first so that its true size decides the join."""
    return docs.join(materialize(dropped.select(ROW).distinct(), "dropped"), ROW, "left_anti").drop(ROW)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    return drop_repetitive(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    docs = _named(docs)
    groups = near_copies(docs, size=5, percent=80, id_col=ROW)
    return _without(docs, groups.where(F.col(ROW) != F.col("component_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat items of the benchmark."""
    docs = _named(docs)
    return _without(docs, find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), id_col=ROW))


def replace_identities(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by surrogates; ``n_chars`` follows the new text."""
    n_chars = F.coalesce(F.length("text"), F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return replace_personal_data(docs, surrogate_key(spark)).withColumn("n_chars", n_chars)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise and pack into sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", replace_identities),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
