"""Repetition coverage: how much of a text lies inside repeated phrases and lines.

Words are runs of characters other than ASCII white space. Each word is hashed
once; rolling hashes then give every n-gram of each length in ``coverage_limits``.
An n-gram can only repeat where its (n-1)-gram prefix repeats, so each length
looks only at the positions the previous one left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass(frozen=True)
class RepetitionRules:
    """Limits beyond which a text is rejected.

    ``coverage_limits``: n-gram length to the largest share of word characters
    that may lie inside n-grams occurring twice or more, all occurrences counted.
    The limits let a short text say one sentence twice.
    """

    min_words: int = 20
    base_window: int = 8
    max_base_percent: int = 30
    coverage_limits: dict[int, float] = field(default_factory=lambda: {
        5: 0.40, 6: 0.38, 7: 0.36, 8: 0.34, 9: 0.32, 10: 0.30})
    max_duplicate_line_chars: float = 0.20


COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean, dup_line_chars long, dup_ngram_chars map<int,long>")


def repeated(values: np.ndarray) -> np.ndarray:
    """Which entries occur twice or more in ``values``."""
    ordered = np.sort(values)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(twice, values), len(twice) - 1)
    return twice[at] == values


def covered_words(hashes: np.ndarray, lengths: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each n-gram length, ascending: which words lie inside an n-gram that occurs twice or more."""
    n_words, size = len(hashes), 0
    at = np.arange(n_words)
    rolling = np.zeros(n_words, np.uint64)
    for n in lengths:
        while size < n:
            fits = at + size < n_words
            at, rolling = at[fits], rolling[fits]
            rolling = rolling * MULTIPLIER + hashes[at + size]
            size += 1
        again = repeated(rolling)
        at, rolling = at[again], rolling[again]
        steps = np.zeros(n_words + 1, np.int64)
        steps[at] += 1
        steps[at + n] -= 1
        yield n, np.cumsum(steps[:-1]) > 0


def measure(text: bytes, rules: RepetitionRules) -> dict:
    """The measures and the verdict for one UTF-8 text."""
    raw = np.frombuffer(text, np.uint8)
    chars_before = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    edges = np.flatnonzero(np.diff(np.concatenate(([True], IS_SPACE[raw], [True])).view(np.int8)))
    word_chars = chars_before[edges[1::2]] - chars_before[edges[::2]]
    words = text.split()
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    total = int(word_chars.sum())

    seen, dup_lines, dup_line_chars = set(), 0, 0
    for line in text.split(b"\n"):
        if line in seen:
            dup_lines += 1
            dup_line_chars += len(b"".join(line.split()).decode("utf-8", "replace"))
        elif line.strip():
            seen.add(line)

    repeat_words, dup_chars = 0, {}
    for n, inside in covered_words(hashes, sorted({rules.base_window, *rules.coverage_limits})):
        if n == rules.base_window:
            repeat_words = int(inside.sum())
        if n in rules.coverage_limits:
            dup_chars[n] = int(word_chars[inside].sum())
    base_failed = len(words) < rules.min_words or 100 * repeat_words > rules.max_base_percent * len(words)
    repetitive = (dup_line_chars > rules.max_duplicate_line_chars * total
                  or any(dup_chars[n] > limit * total for n, limit in rules.coverage_limits.items()))
    return {"n_words": len(words), "word_chars": total, "n_symbols": int(IS_SYMBOL[raw].sum()),
            "n_dup_lines": dup_lines, "n_repeat_words": repeat_words, "base_failed": base_failed,
            "kept": not (base_failed or repetitive), "dup_line_chars": dup_line_chars,
            "dup_ngram_chars": list(dup_chars.items())}


def repetition_coverage(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        rules: RepetitionRules | None = None) -> DataFrame:
    """One row per document: its id, the repetition measures and whether it is kept.

    A null or empty text has no words and fails the base rules. Repeated ids
    give one row each. Other columns of ``docs`` are not read.
    """
    rules = rules or RepetitionRules()
    id_type = docs.schema[id_col].dataType.simpleString()
    out = pa.schema([("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
                     ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()),
                     ("kept", pa.bool_()), ("dup_line_chars", pa.int64()),
                     ("dup_ngram_chars", pa.map_(pa.int32(), pa.int64()))])

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(text.as_py() or b"", rules) for text in batch.column(1)]
            made = pa.RecordBatch.from_pylist(rows, schema=out)
            yield pa.RecordBatch.from_arrays([batch.column(0), *made.columns], names=[id_col, *out.names])

    return (docs.select(id_col, F.col(text_col).cast("binary"))
            .mapInArrow(profile, f"`{id_col}` {id_type}, {COLUMNS}"))


def drop_repetitive(docs: DataFrame, text_col: str = "text", rules: RepetitionRules | None = None) -> DataFrame:
    """The rows of ``docs``, all columns, whose text passes the rules; null and empty texts don't."""
    rules, at = rules or RepetitionRules(), docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [measure((text.as_py() or "").encode(), rules)["kept"] for text in batch.column(at)]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return repetition_coverage(spark.read.parquet(f"{folder}/documents.parquet"))
