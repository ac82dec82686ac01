"""Connected components against union-find, and the number of rounds on a long chain."""

import random

from ordermart.operators import components
from ordermart.operators.components import connected_components


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def test_random_graph_hub_loops_and_nulls(spark):
    pick = random.Random(4)
    pairs = [(pick.randint(0, 300), pick.randint(0, 300)) for _ in range(160)]
    pairs += [(1000, x) for x in range(1001, 1400)] + [(5, 5), (7, 8), (8, 7), (7, 8)]
    want = {x: c for x, c in union_find(pairs).items() if x != c}
    got = connected_components(spark.createDataFrame([*pairs, (None, 3), (4, None)], "a int, b int"))
    assert {r.node: r.component for r in got.collect()} == want
    assert got.count() == len(want)


def test_rounds_grow_with_the_logarithm(spark, monkeypatch):
    rounds, write = [], components.materialize
    monkeypatch.setattr(components, "materialize", lambda df, name: rounds.append(name) or write(df, name))
    order = random.Random(1).sample(range(1000), 1000)
    got = connected_components(spark.createDataFrame(list(zip(order, order[1:])), "a int, b int"))
    assert {r.component for r in got.collect()} == {0}
    assert len(rounds) <= 14


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
