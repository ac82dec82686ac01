"""Removal of passages that occur more than once, within a text or between texts.

1. Every text names the anchors of its windows: of the short phrases in a window,
   that with the smallest hash. Equal windows name equal anchors, so a count of
   anchors confirms which phrases can lie in a recurring passage.
2. Texts are dealt over shards of bounded size. Each shard compiles the confirmed
   phrases of its own texts into an Aho-Corasick automaton, streams the texts
   through it and counts the windows around every occurrence.
3. Words covered by a window that was counted twice or more are removed.

Shards count before they share, so a passage found everywhere costs one row per
shard.
"""

from __future__ import annotations

from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.words import rolling, word_hashes

PHRASE = 8  # words in an anchor
SHARD_BYTES = 16 << 20


def _sliding(values: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` neighbours."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values, span = pick(values[:-step], values[step:]), span + step
    return values


def anchors(phrases: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the minimum of some run of ``width`` phrases."""
    if len(phrases) < width:
        return np.zeros(0, np.int64)
    edge = np.zeros(width - 1, np.uint64)
    least = np.concatenate((edge, _sliding(phrases, width, np.minimum), edge))
    return np.flatnonzero(_sliding(least, width, np.maximum) == phrases)


def around_phrases(words: list[bytes], automaton: ahocorasick.Automaton, phrase: int, size: int) -> np.ndarray:
    """Starts of the windows of ``size`` words that hold a phrase of the automaton."""
    n_windows = len(words) - size + 1
    if n_windows < 1:
        return np.zeros(0, np.int64)
    stream = b" ".join([b"", *words, b""]).decode("latin-1")
    found = np.fromiter((end for end, _ in automaton.iter(stream)), np.int64)
    gaps = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    first = np.searchsorted(gaps, found) - phrase + 1
    steps = np.zeros(len(words) + 2, np.int64)
    np.add.at(steps, np.maximum(first - size + phrase, 0), 1)
    np.add.at(steps, first + 1, -1)
    return np.flatnonzero(np.cumsum(steps)[:n_windows] > 0)


def remove_repeated_passages(docs: DataFrame, size: int = 35, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_removed`` and ``text``, the kept words joined by one space.

    A word goes when a window of ``size`` words over it also starts anywhere
    else, in the same or another row. Windows are judged on the input. Words are
    runs of characters other than ASCII white space; null and empty texts have
    none. Rows with equal ids count as documents of their own.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    phrase = min(PHRASE, size)
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    n_bytes = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shard = F.pmod(F.xxhash64(id_col, text_col), F.lit(n_bytes // SHARD_BYTES + 1))
    docs = docs.select(shard.alias("shard"), F.col(id_col).alias("id"), text.alias("text"))

    def name_anchors(batches):
        for batch in batches:
            found = {}
            for shard, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                phrases = rolling(word_hashes(text), phrase)
                at = anchors(phrases, size - phrase + 1)
                words = text.split() if len(at) else []
                for i, anchor in zip(at.tolist(), phrases[at].view(np.int64).tolist()):
                    entry = found.get((shard, anchor))
                    if entry:
                        entry[0] += 1
                    else:
                        found[shard, anchor] = [1, b" ".join(words[i:i + phrase])]
            yield pa.RecordBatch.from_arrays([
                pa.array([s for s, _ in found], pa.int64()), pa.array([a for _, a in found], pa.int64()),
                pa.array([n for n, _ in found.values()], pa.int64()), pa.array([p for _, p in found.values()], pa.binary())],
                names=["shard", "anchor", "n", "phrase"])

    def recurring(counted: DataFrame, key: str, value: str) -> DataFrame:
        total = F.sum("n").over(Window.partitionBy(key))
        return counted.select("shard", value, total.alias("total")).where("total > 1").select("shard", value)

    def count_windows(texts: pa.Table, phrases: pa.Table) -> pa.Table:
        automaton, found = ahocorasick.Automaton(), [np.zeros(0, np.uint64)]
        for known in phrases.column("phrase").unique().to_pylist():
            automaton.add_word(f" {known.decode('latin-1')} ", 0)
        if len(automaton) and len(texts):
            automaton.make_automaton()
            for text in texts.column("text"):
                text = text.as_py()
                at = around_phrases(text.split(), automaton, phrase, size)
                if len(at):
                    found.append(rolling(word_hashes(text), size)[at])
        windows, n = np.unique(np.concatenate(found), return_counts=True)
        shard = np.full(len(n), texts.column("shard")[0].as_py() if len(texts) else 0)
        return pa.table({"shard": shard, "window": windows.view(np.int64), "n": n})

    def remove(texts: pa.Table, windows: pa.Table) -> pa.Table:
        again = np.sort(windows.column("window").to_numpy().view(np.uint64))
        n_words, n_removed, kept = [], [], []
        for text in texts.column("text"):
            text = text.as_py()
            words = text.split()
            steps = np.zeros(len(words) + 1, np.int64)
            if len(again) and len(words) >= size:
                hashes = rolling(word_hashes(text), size)
                at = np.flatnonzero(again[np.minimum(np.searchsorted(again, hashes), len(again) - 1)] == hashes)
                steps[at] += 1
                steps[at + size] -= 1
                covered = np.cumsum(steps[:-1]) > 0
                left = [words[i] for i in np.flatnonzero(~covered)]
            else:
                left = words
            n_words.append(len(words))
            n_removed.append(len(words) - len(left))
            kept.append(b" ".join(left))
        return pa.table([texts.column("id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                         pa.array(kept, pa.binary())], names=["id", "n_words", "n_removed", "text"])

    named = docs.select("shard", "text").mapInArrow(name_anchors, "shard long, anchor long, n long, phrase binary")
    phrases = recurring(named, "anchor", "phrase")
    counted = (docs.groupBy("shard").cogroup(phrases.groupBy("shard"))
               .applyInArrow(count_windows, "shard long, window long, n long"))
    windows = recurring(counted, "window", "window")
    return (docs.groupBy("shard").cogroup(windows.groupBy("shard"))
            .applyInArrow(remove, f"id {id_type}, n_words long, n_removed long, text binary")
            .select(F.col("id").alias(id_col), "n_words", "n_removed", F.col("text").cast("string").alias(text_col)))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in repeated passages, and a digest of the words that stay."""
    left = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
