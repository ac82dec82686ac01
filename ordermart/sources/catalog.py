"""Reading the raw source tables.

A ``Sources`` object maps table names to DataFrames. It is lazy: a table is
opened (not read) the first time a job asks for it, with its declared schema,
so Catalyst can push filters and column pruning into each Parquet scan.
Tests and callers may also build one from DataFrames they already hold.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ordermart.sources.schemas import SCHEMAS


class Sources(Mapping):
    """Name -> DataFrame mapping over a folder of ``<name>.parquet`` tables."""

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None, fmt: str = "parquet"):
        self.spark = spark
        self._given = set(frames or {})
        self.folder = folder.rstrip("/") if folder else None
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(name)
            self._frames[name] = scan_table(self.spark, self.path(name), name, self.fmt)
        return self._frames[name]

    def __iter__(self):
        return iter(SCHEMAS if self.folder else self._frames)

    def __len__(self) -> int:
        return len(list(iter(self)))

    def with_frames(self, **frames: DataFrame) -> "Sources":
        """A copy in which some tables are replaced, e.g. by a filtered version."""
        given = {name: df for name, df in self._frames.items() if name in self._given}
        return Sources(self.spark, self.folder, {**given, **frames}, self.fmt)

    def path(self, name: str) -> str | None:
        """Where a table's files lie; None for a table given as a DataFrame."""
        return None if name in self._given or not self.folder else f"{self.folder}/{name}.{self.fmt}"


def scan_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Open one source table with its declared schema (columns not declared are not read)."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).format(fmt).load(path)


def read_sources(spark: SparkSession, folder: str) -> Sources:
    return Sources(spark, folder)
