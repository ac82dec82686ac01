"""Periodic runs against a plain search over every start and period."""

import hashlib
import random

import pytest

from ordermart.llm.periodic_runs import collapse_runs, find_runs, run_report


def plain_runs(words):
    """Every longest stretch of period q with at least max(24, 3q) words and no smaller period."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(24, 3 * q):
                found.setdefault((start, end - start), q)
            start = end - q + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda run: (run[0], run[2]))


def texts():
    pick = random.Random(3)
    made = []
    for _ in range(400):
        words = []
        while len(words) < pick.choice([10, 60, 300]):
            phrase = [pick.choice("abcdefgh"[:pick.randint(1, 8)]) for _ in range(pick.randint(1, 30))]
            words += (phrase * pick.randint(1, 6))[:pick.randint(1, 200)]
            words += [f"x{pick.randint(0, 40)}" for _ in range(pick.choice([0, 0, 1, 5]))]
        made.append(words)
    fibonacci = ["a", "b"]
    for _ in range(12):
        fibonacci = [fibonacci[0] + fibonacci[1], fibonacci[0]]
    return made + [list(fibonacci[0]), ["a"] * 24, ["a"] * 23, ["a"] * 700, list("abcdefgh") * 3, list("abcdefghi") * 3,
                   list("abcdefghi") * 3 + ["a"], list("abcdefghi" * 3)[:-1], ["a", "b"] * 50 + ["b", "a"] * 50]


def test_runs_equal_plain_search():
    for words in texts():
        assert find_runs([w.encode() for w in words]) == plain_runs(words), words


def test_long_texts_take_seconds():
    pick = random.Random(4)
    same = find_runs([b"a"] * 300_000)
    assert same == [(0, 300_000, 1)]
    phrase = [str(pick.randint(0, 99)).encode() for _ in range(50_000)]
    assert find_runs(phrase * 4) == [(0, 200_000, 50_000)]


@pytest.mark.parametrize("text", [None, "", " \n ", "a b c"])
def test_texts_without_runs(spark, text):
    docs = spark.createDataFrame([(7, text, "clash"), (7, text, None)], "doc_id long, text string, runs string")
    kept = " ".join((text or "").split())
    assert [tuple(r) for r in collapse_runs(docs).collect()] == [(7, [], kept)] * 2
    none = hashlib.sha256(b"").hexdigest()
    assert [tuple(r) for r in run_report(docs).collect()] == [
        (7, 0, None, None, None, None, none, hashlib.sha256(kept.encode()).hexdigest())] * 2


def test_report(spark):
    # Period 2 over 25 words after "x": 12.5 repetitions; then "y" 24 times: 24 repetitions.
    text = "x\t" + "é b\n" * 12 + "é " + "y " * 24
    row = run_report(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert tuple(row)[:6] == (1, 2, 26, 24, 1, 24_000)
    assert row.runs_sha256 == hashlib.sha256(b"1,25,2\n26,24,1\n").hexdigest()
    assert row.collapsed_sha256 == hashlib.sha256("x é b y".encode()).hexdigest()


def test_equal_exponents_take_the_first_run(spark):
    text = "a " * 30 + "z " + "b " * 30
    assert tuple(run_report(spark.createDataFrame([(1, text)], "doc_id int, text string")).first())[2:6] == (0, 30, 1, 30_000)


def test_empty_table(spark):
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
