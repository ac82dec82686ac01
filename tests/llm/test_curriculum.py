"""Mixing by schedule against a plain version that fills targets step by step."""

import re
from collections import defaultdict

import pytest

from ordermart.llm.curriculum import mixed_documents, place_documents, rising_and_falling, token_targets, training_order


def plain_targets(sizes, weights, passes=3):
    """Share by weight; sources that reach their limit stop and the others share the excess."""
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(passes * sizes[s] for s in full)
        weight = sum(weights[s] for s in sizes if s not in full)
        share = {s: passes * sizes[s] if s in full else rest * weights[s] / weight for s in sizes}
        over = {s for s in sizes if s not in full and share[s] > passes * sizes[s]}
        if not over:
            return share
        full |= over


@pytest.mark.parametrize("sizes", [[10, 10, 10, 10], [1000, 5, 5, 0], [1, 2, 3000, 4, 5, 6, 900], [7], [0, 0], [1, 100, 1, 100]])
def test_targets_equal_step_by_step_filling(spark, sizes):
    rows = [(f"s{i}", n, float(i % 3 + 1)) for i, n in enumerate(sizes)]
    got = {r.source: r.target for r in token_targets(spark.createDataFrame(
        rows, "source string, source_size long, weight double")).collect()}
    want = plain_targets({s: n for s, n, _ in rows}, {s: w for s, _, w in rows}) if sum(sizes) else dict.fromkeys(got, 0.0)
    assert got == pytest.approx(want)


def test_demand_is_met_in_time(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], 10, "x") for i in range(4000)], "doc_id long, source string, size int, position string")
    schedule = spark.createDataFrame([("a", [(0.0, 0.0), (0.5, 0.0), (1.0, 4.0)]), ("b", [(0.0, 1.0), (1.0, 1.0)])],
                                     "source string, steps array<struct<at:double,weight:double>>")
    order = training_order(place_documents(docs, schedule)).collect()
    assert [r.position for r in order] == sorted(r.position for r in order)
    assert sum(r.taken for r in order) == 40_000
    for moment in (0.25, 0.5, 0.75, 0.9):
        done = defaultdict(int)
        for r in order:
            done[r.source] += r.taken * (r.position < moment)
        assert done["a"] == pytest.approx(20_000 * max(0.0, 2 * moment - 1) ** 2, abs=11)
        assert done["b"] == pytest.approx(20_000 * moment, abs=11)


def test_odd_rows(spark):
    rows = [(1, None, 5), (1, None, 5), (None, "a", 7), (3, "a", None), (4, "a", 0), (5, "b", -2), (6, "unplanned", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    schedule = rising_and_falling(docs.where("source IS NULL OR source != 'unplanned'"))
    placed = place_documents(docs, schedule).collect()
    assert len(placed) == len(rows)
    taken = defaultdict(int)
    for r in placed:
        assert sum(p.taken for p in r.placements) <= 3 * r.size
        taken[r.source] += sum(p.taken for p in r.placements)
    # 26 tokens by weight 1 (a) and 3 (null, last): 6.5 and 19.5, rounded up.
    assert taken == {None: 20, "a": 7, "b": 0, "unplanned": 0}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, size long")
    assert training_order(place_documents(docs, rising_and_falling(docs))).collect() == []


def test_documents(spark, sample):
    got = mixed_documents(spark, sample)
    rows = got.collect()
    docs = spark.read.parquet(f"{sample}/documents.parquet").collect()
    words = {d.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", d.text or "")) for d in docs}
    assert {r.doc_id: r["size"] for r in rows} == words
    source = {d.doc_id: d.source for d in docs}
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert r.taken <= 3 * r["size"]
    ordered = sorted(sizes, key=lambda s: (s is None, s))
    want = plain_targets(sizes, {s: i % 3 + 1 for i, s in enumerate(ordered)})
    assert target == pytest.approx(want)
    assert taken == pytest.approx(want, abs=0.51)
    again = {r.doc_id: r for r in mixed_documents(spark, sample).collect()}
    assert again == {r.doc_id: r for r in rows}
    assert "Python" not in got._jdf.queryExecution().toString()
