"""Writing published tables.

A published table is a folder with one subfolder per build, ``version=<id>``,
and a small list of the folders that serve it now. Builds write their own new
folder and then add a new list under a later name, in one rename. Readers keep
the files they started with, builds running at once don't touch each other, and a
build that stops early leaves the served table as it was. A trailing-window
refresh writes the months it recomputes and lists older months where they are.

Tables published inside a ``release`` appear together: their lists name the release,
and count once it is complete.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.session import shared_scratch_dir

LISTS = "_served"  # folder of served lists; Spark skips names that start with an underscore
RELEASES = "_releases"  # one empty file per complete release, beside the tables
_release: ContextVar[str | None] = ContextVar("release", default=None)

CODEC = "zstd"  # about a fifth smaller than Spark's default, for Parquet and ORC alike
HELD = "_held"  # one file per reader that holds a version of a table
# A reader that never ends, because its process was lost, holds its version for this long.
LONGEST_HOLD = dt.timedelta(days=2)

# Files and folders written by this process in this run; only these may be removed.
_OWN: set[str] = set()


def _writer(df: DataFrame, mode: str, partition_by: list[str] | None):
    w = df.write.mode(mode).option("compression", CODEC)
    return w.partitionBy(*partition_by) if partition_by else w


def create_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Create a plain table unless it exists (then leave it as it is)."""
    df.write.mode("ignore").format(fmt).save(path)
    return path


def append_rows(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> str:
    """Add rows to a plain table."""
    _writer(df, "append", partition_by).format(fmt).save(path)
    return path


def keep_rows(df: DataFrame, delete_when) -> DataFrame:
    """Rows that survive ``DELETE ... WHERE delete_when``; a NULL test keeps the row."""
    return df.filter(~F.coalesce(delete_when, F.lit(False)))


# ------------------------------------------------------------ published tables

def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return hadoop_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder, in order; none if it is missing."""
    fs, hadoop_path = _file_system(spark, folder)
    if not fs.exists(hadoop_path(folder)):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path(folder)))


def _lists(spark: SparkSession, target: str) -> list[str]:
    """A table's lists that count, oldest first: those of no release, of complete ones, and of the one under way here."""
    names = [n.removesuffix(".json") for n in names_in(spark, f"{target}/{LISTS}") if n.endswith(".json")]
    complete = {"", _release.get()}
    if any("@" in n for n in names):
        complete |= set(names_in(spark, f"{target.rpartition('/')[0]}/{RELEASES}"))
    return [n for n in names if n.partition("@")[2] in complete]


def _read_list(spark: SparkSession, target: str, name: str) -> dict:
    return json.loads(spark.read.text(f"{target}/{LISTS}/{name}.json", wholetext=True).first()[0])


def served(spark: SparkSession, target: str) -> dict | None:
    """The list that serves a table: its folders, format, schema and what it was built from."""
    names = _lists(spark, target)
    return _read_list(spark, target, names[-1]) if names else None


def write_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file under a temporary name, then rename it, so that it is there whole or not at all."""
    fs, hadoop_path = _file_system(spark, path)
    out = fs.create(hadoop_path(f"{path}.tmp"))
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(hadoop_path(f"{path}.tmp"), hadoop_path(path)):
        raise OSError(f"could not write {path}")
    _OWN.add(path)


def _serve(spark: SparkSession, target: str, entry: dict) -> None:
    """Switch readers over to a new list, at once or when the release under way is complete."""
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex}" + (f"@{_release.get()}" if _release.get() else "")
    write_file(spark, f"{target}/{LISTS}/{name}.json", json.dumps(entry))


@contextmanager
def release(spark: SparkSession, warehouse: str) -> Iterator[None]:
    """Publish several tables of a warehouse in one step.

    Tables published inside the block are visible to it at once, and to everyone
    else when it ends. If it fails, readers keep the former tables.
    """
    outer = _release.get()
    if outer:  # part of a larger release
        yield
        return
    name = uuid.uuid4().hex
    token = _release.set(name)
    try:
        yield
        write_file(spark, f"{warehouse}/{RELEASES}/{name}", "")
    finally:
        _release.reset(token)


def read_table(spark: SparkSession, target: str) -> DataFrame:
    """The published table as it is now; later builds don't change the result."""
    entry = served(spark, target)
    if entry is None:
        raise FileNotFoundError(f"nothing is published at {target}")
    return _read_entry(spark, target, entry)


def _read_entry(spark: SparkSession, target: str, entry: dict) -> DataFrame:
    schema = StructType.fromJson(entry["schema"])
    if not entry["folders"]:
        return spark.createDataFrame([], schema)
    return (spark.read.format(entry["format"]).schema(schema).option("basePath", target)
            .load([f"{target}/{folder}" for folder in entry["folders"]]).select(schema.names))


def publish(df: DataFrame, target: str, fmt: str = "parquet", part_col: str | None = None,
            keep: Callable[[int], bool] | None = None, built_from: str | None = None) -> DataFrame:
    """Write ``df`` as a new version of a table, serve it, and return the table as read back.

    The new version replaces the whole table, or, where ``keep`` is given, all
    partitions of ``part_col`` but those it accepts. ``built_from`` names the inputs.
    """
    spark, version = df.sparkSession, f"version={uuid.uuid4().hex}"
    with ExitStack() as reading:
        before = None
        if keep and (names := versions(spark, target)):
            reading.enter_context(hold(spark, target, names[-1]))
            before = _read_list(spark, target, names[-1])
        _writer(df, "error", [part_col] if part_col else None).format(fmt).save(f"{target}/{version}")
        folders = [version]
        if part_col:
            folders = [f"{version}/{n}" for n in names_in(spark, f"{target}/{version}") if n.startswith(f"{part_col}=")]
        _OWN.update(f"{target}/{f}" for f in folders)
        if before:
            folders = [f for f in before["folders"] if keep(int(f.rpartition("=")[2]))] + folders
        _serve(spark, target, {"folders": folders, "format": fmt, "schema": df.schema.jsonValue(), "built_from": built_from})
    return read_table(spark, target)


def replace_window(fresh: DataFrame, target: str, part_col: str, date_col: str, cutoff: dt.date,
                   arrange: Callable[[DataFrame], DataFrame] | None = None, built_from: str | None = None) -> DataFrame:
    """Swap the trailing window of a month-partitioned table for freshly computed rows.

    ``fresh`` holds the recomputed rows of every date on or after ``cutoff``
    (rows before it are ignored); ``part_col`` is the integer yyyyMM month of
    ``date_col``. The cutoff's month keeps its served rows dated before it. Earlier
    months stay where they are, and months of the window without rows vanish.
    Readers see all months change at once. ``arrange`` lays out the rows for writing,
    ``built_from`` names the inputs of the table as it then is.
    """
    first = cutoff.year * 100 + cutoff.month
    since = F.to_date(F.col(date_col)) >= F.lit(cutoff)
    kept = read_table(fresh.sparkSession, target).filter((F.col(part_col) == F.lit(first)) & ~since)
    rows = fresh.filter(since).unionByName(kept.select(*fresh.columns))
    return publish(arrange(rows) if arrange else rows, target, part_col=part_col, keep=lambda month: month < first,
                   built_from=built_from)


# ----------------------------------------------------------------- old versions

def versions(spark: SparkSession, target: str) -> list[str]:
    """Names of the versions of a table that can be read, oldest first."""
    return _lists(spark, target)


@contextmanager
def hold(spark: SparkSession, target: str, version: str) -> Iterator[DataFrame]:
    """Read a version of a table that no clean-up touches until the block ends."""
    mark = f"{target}/{HELD}/{version}~{uuid.uuid4().hex}"
    write_file(spark, mark, "")
    try:
        yield _read_entry(spark, target, _read_list(spark, target, version))
    finally:
        _remove(spark, mark)


def _held(spark: SparkSession, target: str) -> set[str]:
    """Versions with a reader that began less than ``LONGEST_HOLD`` ago."""
    fs, hadoop_path = _file_system(spark, target)
    folder = hadoop_path(f"{target}/{HELD}")
    marks = fs.listStatus(folder) if fs.exists(folder) else []
    since = (time.time() - LONGEST_HOLD.total_seconds()) * 1000
    return {m.getPath().getName().partition("~")[0] for m in marks if m.getModificationTime() >= since}


def clean_up(spark: SparkSession, target: str, keep: int = 3) -> list[str]:
    """Remove all versions of a table but the latest ``keep`` and those that a reader holds.

    Files that a remaining version still uses stay. Lists go before files and the
    latest versions are never touched, so a stop at any point does no harm.
    Removes only what this process wrote in this run, and returns the outdated folders
    that other runs left, for the storage's own retention rules.
    """
    names, held = versions(spark, target), _held(spark, target)
    outdated = [n for n in names[:-keep] if n not in held]
    pending = [n.removesuffix(".json") for n in names_in(spark, f"{target}/{LISTS}") if n.endswith(".json")]
    needed = {f for n in pending if n not in outdated for f in _read_list(spark, target, n)["folders"]}
    unused = sorted({f for n in outdated for f in _read_list(spark, target, n)["folders"]} - needed)
    for name in outdated:
        _remove(spark, f"{target}/{LISTS}/{name}.json")
    return [f"{target}/{f}" for f in unused if not _remove(spark, f"{target}/{f}")]


# ---------------------------------------------------------------- intermediates

def stage(df: DataFrame, name: str) -> str:
    """Write an intermediate result to a new folder in the shared scratch folder."""
    path = f"{shared_scratch_dir(df.sparkSession)}/intermediate/{name}-{uuid.uuid4().hex}"
    _OWN.add(path)
    df.write.parquet(path, compression=CODEC)
    return path


def _remove(spark: SparkSession, path: str) -> bool:
    """Remove a file or folder, but only one this process wrote in this run."""
    if path not in _OWN:
        return False
    fs, hadoop_path = _file_system(spark, path)
    fs.delete(hadoop_path(path), True)
    _OWN.discard(path)
    return True


def drop_staging(spark: SparkSession, path: str) -> bool:
    """Remove a staging folder, but only one this process wrote in this run."""
    return _remove(spark, path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result once as Parquet in the shared scratch folder and read it back.

    Steps that use the result several times then scan only the columns they
    need instead of recomputing the joins behind it, and a lost executor
    recomputes from these files rather than from the sources. The folder is
    the session's checkpoint folder (``spark.checkpoint.dir``), which must be
    shared storage on a cluster; every call writes a new subfolder.
    """
    return df.sparkSession.read.parquet(stage(df, name))


def source_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Name, size and modification time of every file under ``paths``, taken by Spark without reading them."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return found.select("path", "length", "modificationTime")


def source_version(spark: SparkSession, paths: list[str]) -> str:
    """A digest of every file under ``paths`` (name, size, modification time)."""
    files = source_files(spark, paths)
    count, digest = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{count}:{digest}"


# ------------------------------------------------------------------- streams

@contextmanager
def stream_folder(spark: SparkSession, source: str, root: str) -> Iterator[str]:
    """The folder under ``root`` for the checkpoint and change log of a stream that reads ``source``.

    It stays the same while files are only added to the source, so that a run
    resumes where the last one stopped. A file stream never reads a path twice;
    once a file has changed or is gone, the stream starts over in a new folder.
    Files are noted before and after the run, so a change during it counts too.
    """
    def noted() -> DataFrame:
        return spark.read.schema("path string, length long, modificationTime timestamp").parquet(f"{folder}/files")

    def note() -> None:
        source_files(spark, [source]).coalesce(1).write.mode("append").parquet(f"{folder}/files")

    last = max(map(int, names_in(spark, root)), default=0)
    folder = f"{root}/{last}"
    if last == 0 or not noted().join(source_files(spark, [source]), ["path", "length", "modificationTime"], "left_anti").isEmpty():
        folder = f"{root}/{last + 1}"
    note()
    yield folder
    note()
