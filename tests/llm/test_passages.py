"""Removal of repeated passages against a plain count of all windows."""

import random
import re
from collections import Counter

import pytest

from ordermart.llm import passages
from ordermart.llm.passages import remove_repeated_passages


def plain(rows, size):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    count = Counter(tuple(w[i:i + size]) for w in words for i in range(len(w) - size + 1))
    made = []
    for (key, _), w in zip(rows, words):
        gone = {j for i in range(len(w) - size + 1) if count[tuple(w[i:i + size])] > 1 for j in range(i, i + size)}
        made.append((key, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return sorted(made)


@pytest.mark.parametrize("size, shard_bytes", [(35, 16 << 20), (35, 3000), (10, 3000), (5, 10_000)])
def test_equals_plain_count(spark, monkeypatch, size, shard_bytes):
    monkeypatch.setattr(passages, "SHARD_BYTES", shard_bytes)
    pick = random.Random(size)
    vocabulary = [f"w{i}" for i in range(300)] + ["é", "the", "a\x85b", "x y"]
    shared = [[pick.choice(vocabulary) for _ in range(n)] for n in (4, 9, 10, 34, 35, 36, 80)]
    texts = [None, "", " \n", "a b", "x " * 500, "p q " * 40]
    for _ in range(70):
        words = []
        for _ in range(pick.randrange(4)):
            words += [pick.choice(vocabulary) for _ in range(pick.randrange(60))] + pick.choice(shared)
        texts += [pick.choice([" ", "\n", "\t "]).join(words)] * pick.choice([1, 1, 1, 2])
    rows = [(i // 2, t) for i, t in enumerate(texts)]  # ids repeat
    docs = spark.createDataFrame([(i, t, 1, "s") for i, t in rows], "doc_id int, text string, n int, shard string")
    assert sorted(tuple(r) for r in remove_repeated_passages(docs, size).collect()) == plain(rows, size)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
