"""Periodic runs: stretches of a text that say the same phrase three times or more in a row.

A run of period q repeats its q words at least three times, so each of its words
occurs three times or more in it. Words that are rarer than that within their
segment of the text can't belong to a run and split the segment; the parts are
counted anew until nothing splits. What survives is scanned at each lag.

The scan of a segment of n words takes about n log n comparisons: equal words at
lag q reach over 2q words or more, so it is enough to compare blocks of q words
that start at multiples of q. Blocks are compared by exact numbers of their
windows, not by hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_REPEATS = 3
MIN_WORDS = 24
# Splitting only saves work for the scan, which is exact on any segment. A text made
# so that each round frees a few words would otherwise need as many rounds as words.
MAX_ROUNDS = 50

Run = tuple[int, int, int]  # first word, words, period


def frequent_segments(ids: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of the stretches that can hold runs: each word occurs three times or more in its stretch."""
    at, segment = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    for _ in range(MAX_ROUNDS):
        _, which, counts = np.unique(segment * len(ids) + ids[at], return_inverse=True, return_counts=True)
        left = at[counts[which] >= MIN_REPEATS]
        segment = np.cumsum(np.diff(left, prepend=left[:1]) > 1)
        long_enough = np.bincount(segment)[segment] >= MIN_WORDS if len(left) else np.zeros(0, bool)
        left, segment = left[long_enough], segment[long_enough]
        if len(left) in (0, len(at)):
            break
        at = left
    edges = np.flatnonzero(np.diff(left) > 1)
    starts, ends = np.append(left[:1], left[edges + 1]), np.append(left[edges], left[-1:]) + 1
    return list(zip(starts.tolist(), ends.tolist()))


def _agreeing(one: np.ndarray, other: np.ndarray) -> int:
    """How many leading entries are equal."""
    done, step, total = 0, 64, min(len(one), len(other))
    while done < total:
        differ = one[done:min(done + step, total)] != other[done:min(done + step, total)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + len(differ), step * 2
    return total


def lag_scan(ids: np.ndarray) -> list[Run]:
    """All runs of a segment, each with its smallest period."""
    n, found = len(ids), []
    reach = np.zeros(n, np.int64)  # where the furthest run that starts at or before a word ends
    windows, width = np.unique(ids, return_inverse=True)[1], 1
    while True:
        # Equal words at lag q reach over max(24, 3q) - q words, so over one whole block.
        lags = np.arange(1 if width == 8 else width, min(2 * width - 1, n // MIN_REPEATS) + 1) if width >= 8 else []
        if len(lags):
            block = np.where(lags < 8, (MIN_WORDS + 1 - lags) // 2, lags)
            blocks = np.maximum((n - lags) // block, 0)
            lag, size = np.repeat(lags, blocks), np.repeat(block, blocks)
            start = (np.arange(len(lag)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * size
            last = start + size - width
            equal = (windows[start] == windows[start + lag]) & (windows[last] == windows[last + lag])
            equal &= reach[start] < start + size + lag  # else a run of a shorter period explains it
            lag, start, size = lag[equal], start[equal], size[equal]
            for q in np.unique(lag).tolist():
                these = slice(*np.searchsorted(lag, (q, q + 1)))
                left, need = start[these], int(size[these][0]) + q
                while len(left := left[reach[left] < left + need]):
                    first = int(left[0])
                    begin = first - _agreeing(ids[:first][::-1], ids[:first + q][::-1])
                    end = first + q + _agreeing(ids[first:], ids[first + q:])
                    if end - begin >= max(MIN_WORDS, MIN_REPEATS * q):
                        found.append((begin, end - begin, q))
                        np.maximum(reach[begin:], end, out=reach[begin:])
                    left = left[left + need > end]
        if 2 * width > n // MIN_REPEATS and width >= 8:
            return found
        pairs = windows[:len(windows) - width] * np.int64(n) + windows[width:]
        windows, width = np.unique(pairs, return_inverse=True)[1], 2 * width


def find_runs(words: list[bytes]) -> list[Run]:
    """All runs of a text by first word, then period."""
    if len(words) < MIN_WORDS:
        return []
    seen: dict[bytes, int] = {}
    ids = np.fromiter(map(seen.setdefault, words, count()), np.int64, len(words))
    return sorted(((begin + start, length, period) for begin, end in frequent_segments(ids)
                   for start, length, period in lag_scan(ids[begin:end])), key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that a run repeats: of each run only the first period stays."""
    if not runs:
        return words
    steps = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        steps[start + period] += 1
        steps[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``runs`` (start, length, period; in words) and the ``collapsed`` text.

    A run is a longest stretch whose words repeat at a smallest period q, over at
    least 24 words and three periods. Words are separated by ASCII white space. The
    collapsed text joins the words left by single spaces. A null or empty text has
    no runs and collapses to an empty one. Repeated ids give one row each. Other
    columns of ``docs`` are not read.
    """
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch.column(1):
                words = (text.as_py() or b"").split()
                found = find_runs(words)
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                texts.append(b" ".join(collapse(words, found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(runs, pa.list_(run)), pa.array(texts, pa.binary())],
                names=[id_col, "runs", "collapsed"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(id_col, F.col(text_col).cast("binary"))
            .mapInArrow(scan, f"`{id_col}` {id_type}, runs array<struct<start:long,length:long,period:long>>, collapsed binary")
            .withColumn("collapsed", F.col("collapsed").cast("string")))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the one with most repetitions, and digests of all runs and of the collapsed text."""
    most = F.expr("""get(array_sort(runs, (a, b) -> CASE
        WHEN a.length * b.period != b.length * a.period THEN int(sign(b.length * a.period - a.length * b.period))
        WHEN a.start != b.start THEN int(sign(a.start - b.start)) ELSE int(sign(a.period - b.period)) END), 0)""")
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return collapse_runs(docs).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
