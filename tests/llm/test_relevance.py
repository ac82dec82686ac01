"""Losses against a plain computation by dictionaries, and ranking of held-out documents."""

import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordermart.llm import relevance
from ordermart.llm.relevance import cross_entropy_difference, document_relevance


def plain(rows):
    def grams(text):
        words = (text or "").split()
        return Counter(words) + Counter(zip(words, words[1:]))

    def size(counts):
        return sum(n for g, n in counts.items() if isinstance(g, str))

    def loss(text, others, total):
        scale = total / max(size(others), 1)
        others = Counter({g: n * scale for g, n in others.items()})
        words = text.split()
        p = [(others[w] + 0.5) / (total + 0.5 * 1_000_000) for w in words]
        for i in range(1, len(words)):
            p[i] = (others[words[i - 1], words[i]] + 4 * p[i]) / (others[words[i - 1]] + 4)
        return -sum(map(math.log, p)) / len(p)

    found = []
    for i, (key, text, _) in enumerate(rows):
        if (text or "").split():
            rest = rows[:i] + rows[i + 1:]
            background = sum((grams(t) for _, t, _ in rest), Counter())
            target = sum((grams(t) for _, t, good in rest if good), Counter())
            found.append((key, len(text.split()), loss(text, target, size(background)), loss(text, background, size(background))))
        else:
            found.append((key, 0, None, None))
    return found


@pytest.mark.parametrize("shard_bytes", [16 << 20, 300])
def test_equals_plain_losses(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(relevance, "SHARD_BYTES", shard_bytes)
    pick = random.Random(6)
    rows = [(i // 2, " ".join(pick.choices("abcdefghijk", k=pick.randrange(1, 40))), pick.choice([True, False, None]))
            for i in range(40)] + [(50, None, True), (51, "", None), (52, "once", True), (53, "x x x", False)]
    docs = spark.createDataFrame([(*r, 1, "s") for r in rows], "doc_id int, text string, target boolean, n int, shard string")

    def listed(found):
        return sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in r[:4]) for r in found), key=str)

    assert listed(cross_entropy_difference(docs).collect()) == listed(plain(rows))


@pytest.mark.parametrize("shard_bytes", [16 << 20, 30])
def test_targets_named_by_id_equal_marked_rows(spark, monkeypatch, shard_bytes):
    """Some ids name no document, and some documents share an id."""
    monkeypatch.setattr(relevance, "SHARD_BYTES", shard_bytes)
    docs = spark.createDataFrame([(1, "a b a"), (1, "b c"), (2, None), (3, "a c c b"), (None, "b b"), (4, "c a")], "doc_id long, text string")
    targets = spark.createDataFrame([(1,), (1,), (2,), (4,), (None,), *((n,) for n in range(70, 90))], "doc_id int")
    by_id = cross_entropy_difference(docs, targets=targets)
    marked = cross_entropy_difference(docs.withColumn("target", F.col("doc_id").isin(1, 2, 4)))
    assert sorted(by_id.collect(), key=str) == sorted(marked.collect(), key=str)
    # Texts move to their shard only, not to the ids as well.
    assert "Join" not in by_id._jdf.queryExecution().executedPlan().toString()


def test_good_documents_score_lower(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = document_relevance(spark, folder).where("n_words >= 20").join(labels, "doc_id").collect()
    good, bad = ([r.difference for r in scored if r.quality == q] for q in (1, 0))
    assert sum(g < b for g in good for b in bad) > 0.7 * len(good) * len(bad)


def test_empty_table_and_no_target(spark):
    docs = spark.createDataFrame([(1, "a b", None)], "doc_id long, text string, target boolean")
    assert cross_entropy_difference(docs.limit(0)).collect() == []
    assert cross_entropy_difference(docs).first().difference == 0
