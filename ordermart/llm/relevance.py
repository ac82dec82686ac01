"""Cross-entropy difference: how much better a target model predicts a text than a background model does.

Both are bigram models with the same smoothing and one shared vocabulary. The
background counts every document, the target those marked as such, scaled up to
the size of the background so that rare words cost the same in both. Texts are
dealt over shards of bounded size. Each shard counts its own n-grams and sends
them, packed, to ranges of hashes. These add up the counts of all shards and
answer in the same order. A text's own words are taken out of both models before
it is scored.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.words import rolling, word_hashes
from ordermart.sources.sinks import materialize

SHARD_BYTES = 16 << 20
ADDED = 0.5  # to the count of each word of the vocabulary
WEIGHT = 4.0  # of the word's own probability, in counts of its context


def _words_and_pairs(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    words = word_hashes(text)
    return rolling(words, 1), rolling(words, 2)


def count_grams(grams: list[np.ndarray], target: list[bool]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of some texts, with their counts in all of them and in the target ones."""
    sizes = [len(g) for g in grams]
    found, place = np.unique(np.concatenate([np.zeros(0, np.uint64), *grams]), return_inverse=True)
    in_target = np.bincount(place, np.repeat(np.array(target, float), sizes), len(found)).astype(np.int64)
    return found, np.bincount(place, minlength=len(found)), in_target


def losses(words: np.ndarray, pairs: np.ndarray, count: Callable, total: float, vocabulary: int) -> float:
    """Mean negative log probability of the words; ``count`` and ``total`` leave this text out."""
    alone = (count(words) + ADDED) / (total + ADDED * vocabulary)
    after = (count(pairs) + WEIGHT * alone[1:]) / (count(words[:-1]) + WEIGHT)
    return float(-np.log(np.concatenate((alone[:1], np.minimum(after, 1.0)))).mean())


def _packed(counts: np.ndarray) -> bytes:
    """Counts in the fewest bytes that hold the largest; ``_unpacked`` infers the width."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0)))).tobytes()


def _unpacked(raw: bytes, n: int) -> np.ndarray:
    return np.frombuffer(raw, f"u{len(raw) // n}").astype(np.int64)


def _pack_grams(grams: np.ndarray, start: np.uint64) -> tuple[bytes, bytes]:
    """Sorted n-grams from ``start`` on: the lower half of each, and the step from one upper half to the next."""
    half = np.uint64(32)
    return grams.astype(np.uint32).tobytes(), _packed(np.diff(grams >> half, prepend=start >> half))


def _unpack_grams(lower: bytes, steps: bytes) -> np.ndarray:
    """The n-grams less the upper half of their start."""
    low = np.frombuffer(lower, np.uint32).astype(np.uint64)
    return np.cumsum(_unpacked(steps, len(low))).astype(np.uint64) << np.uint64(32) | low


def mark_targets(rows: pa.Table) -> pa.Table:
    """The texts of a shard; rows without text name the ids of target texts."""
    marks = rows.filter(pc.is_null(rows["text"]))
    if not len(marks):
        return rows
    texts = rows.filter(pc.is_valid(rows["text"]))
    return texts.set_column(texts.column_names.index("target"), "target", pc.is_in(texts["id"], value_set=marks["id"].combine_chunks()))


def cross_entropy_difference(docs: DataFrame, vocabulary: int = 1_000_000, id_col: str = "doc_id", text_col: str = "text",
                             target_col: str = "target", targets: DataFrame | None = None) -> DataFrame:
    """One row per document: ``n_words``, ``target_loss``, ``background_loss`` and their ``difference``.

    The lower the difference, the more a text resembles the rows where the
    boolean ``target_col`` is true. Both models expect ``vocabulary`` words. Texts
    without words, null ones included, have no losses. Rows with equal ids count
    as documents of their own.

    ``targets`` may name the target documents by id in place of ``target_col``. The
    ids are then sent to the texts, so that these move only once.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    text, target = F.coalesce(F.col(text_col), F.lit("")), F.lit(False)
    n_words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    hashed = [id_col]
    if targets is None:
        target, hashed = F.coalesce(F.col(target_col), F.lit(False)), [id_col, text_col]
    sizes = docs.select(F.col(id_col).alias("id"), F.octet_length(text).alias("bytes"), n_words.alias("words"), target.alias("target"))
    if targets is not None:
        targets = targets.select(F.col(id_col).cast(id_type).alias("id")).where("id is not null").distinct()
        sizes = sizes.drop("target").join(targets.withColumn("target", F.lit(True)), "id", "left")
    n_bytes, total, total_target = (x or 0 for x in sizes.agg(F.sum("bytes"), F.sum("words"), F.sum(F.when(F.col("target"), F.col("words")))).first())
    n_shards = n_bytes // SHARD_BYTES + 1
    shift = np.uint64(64 - max(1, n_shards.bit_length() - 1))
    docs = docs.select(F.pmod(F.xxhash64(*hashed), F.lit(n_shards)).alias("shard"),
                       F.col(id_col).alias("id"), text.cast("binary").alias("text"), target.alias("target"))
    if targets is not None:
        docs = docs.unionByName(targets.select(F.pmod(F.xxhash64("id"), F.lit(n_shards)).alias("shard"), "id",
                                               F.lit(None).cast("binary").alias("text"), F.lit(True).alias("target")))

    def count_shard(rows: pa.Table) -> pa.Table:
        texts = mark_targets(rows)
        grams = [np.concatenate(_words_and_pairs(t.as_py())) for t in texts.column("text")]
        found, n, n_target = count_grams(grams, texts.column("target").to_pylist())
        ranges, starts = np.unique(found >> shift, return_index=True)
        parts = list(zip(starts.tolist(), [*starts[1:].tolist(), len(found)]))
        packed = [_pack_grams(found[i:j], r << shift) for (i, j), r in zip(parts, ranges)]
        return pa.table({
            "shard": np.full(len(parts), rows.column("shard")[0].as_py()), "range": ranges.astype(np.int64),
            "grams": pa.array([low for low, _ in packed], pa.binary()),
            "steps": pa.array([steps for _, steps in packed], pa.binary()),
            "n": pa.array([_packed(n[i:j]) for i, j in parts], pa.binary()),
            "n_target": pa.array([_packed(n_target[i:j]) for i, j in parts], pa.binary())})

    def add_up(parts: pa.Table) -> pa.Table:
        grams = [_unpack_grams(low.as_py(), steps.as_py()) for low, steps in zip(parts.column("grams"), parts.column("steps"))]
        sizes = [len(g) for g in grams]
        _, place = np.unique(np.concatenate(grams), return_inverse=True)
        answers = {}
        for name in ("n", "n_target"):
            counts = np.concatenate([_unpacked(c.as_py(), k) for c, k in zip(parts.column(name), sizes)])
            everywhere = np.bincount(place, counts)[place].astype(np.int64)
            answers[name] = pa.array([_packed(c) for c in np.split(everywhere, np.cumsum(sizes)[:-1])], pa.binary())
        return pa.table({"shard": parts.column("shard"), "range": parts.column("range"),
                         "size": pa.array(sizes, pa.int64()), **answers})

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        texts = mark_targets(texts)
        grams = [_words_and_pairs(t.as_py()) for t in texts.column("text")]
        keys = np.unique(np.concatenate([np.zeros(0, np.uint64), *(g for pair in grams for g in pair)]))
        answers = answers.sort_by("range")
        everywhere, in_target = (np.concatenate([np.zeros(0, np.int64), *(
            _unpacked(c.as_py(), k) for c, k in zip(answers.column(name), answers.column("size").to_pylist()))])
            for name in ("n", "n_target"))
        rows = []
        for (words, pairs), is_target in zip(grams, texts.column("target").to_pylist()):
            if not len(words):
                rows.append((0, None, None))
                continue
            own, n_own = np.unique(np.concatenate((words, pairs)), return_counts=True)
            at = np.searchsorted(keys, own)

            def others(counts: np.ndarray, n_mine: np.ndarray, scale: float) -> Callable:
                left = (counts[at] - n_mine) * scale
                return lambda grams: left[np.searchsorted(own, grams)]

            rest, rest_target = total - len(words), total_target - len(words) * is_target
            rows.append((len(words),
                         losses(words, pairs, others(in_target, n_own * is_target, rest / max(rest_target, 1)), rest, vocabulary),
                         losses(words, pairs, others(everywhere, n_own, 1.0), rest, vocabulary)))
        n_words, target_loss, background_loss = zip(*rows) if rows else ([], [], [])
        return pa.table([texts.column("id"), pa.array(n_words, pa.int64()), pa.array(target_loss, pa.float64()),
                         pa.array(background_loss, pa.float64())], names=["id", "n_words", "target_loss", "background_loss"])

    counted = docs.groupBy("shard").applyInArrow(
        count_shard, "shard long, range long, grams binary, steps binary, n binary, n_target binary")
    answers = counted.groupBy("range").applyInArrow(
        add_up, "shard long, range long, size long, n binary, n_target binary")
    return (docs.groupBy("shard").cogroup(answers.groupBy("shard"))
            .applyInArrow(score, f"id {id_type}, n_words long, target_loss double, background_loss double")
            .select(F.col("id").alias(id_col), "n_words", "target_loss", "background_loss",
                    (F.col("target_loss") - F.col("background_loss")).alias("difference")))


def document_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document resembles those labelled good, against the corpus as a whole."""
    good = (spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1 and toxic = 0")
            .select("doc_id").distinct())
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return cross_entropy_difference(docs, targets=materialize(good, "good-documents"))
