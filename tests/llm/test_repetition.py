"""Repetition measures against a plain count of every window."""

import random
import re
from collections import Counter

import pytest

from ordermart.llm.repetition import RepetitionRules, repetition_coverage

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text, rules):
    """The same measures by counting windows as tuples of words."""
    text = text or ""
    words = WORD.findall(text)
    inside = {}
    for n in {rules.base_window, *rules.coverage_limits}:
        count = Counter(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
        inside[n] = {j for i in range(len(words) - n + 1) if count[tuple(words[i:i + n])] > 1 for j in range(i, i + n)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    repeat = len(inside[rules.base_window])
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            repeat, len(words) < 20 or 100 * repeat > 30 * len(words),
            {n: sum(len(words[j]) for j in inside[n]) for n in rules.coverage_limits})


@pytest.fixture()
def texts():
    pick = random.Random(5)
    made = [" ".join(pick.choice(["aa", "b", "é", "日本", "##x"]) for _ in range(n)) for n in (1, 7, 8, 30, 400)]
    return [None, "", " \n\t ", "one", "a b\na b\n a b\n\n\n", "x y z \x1c \x85 end", "w " * 5000,
            "\n".join(f"line {i % 7} of {i}" for i in range(60)), *made, made[-1]]


def test_measures_equal_plain_counts(spark, texts):
    docs = spark.createDataFrame([(i % 12, t, "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_words string")
    rules = RepetitionRules()
    got = sorted((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed,
                  tuple(sorted(r.dup_ngram_chars.items()))) for r in repetition_coverage(docs).collect())
    want = sorted((i % 12, *p[:-1], tuple(sorted(p[-1].items())))
                  for i, t in enumerate(texts) for p in [plain(t, rules)])
    assert got == want


def test_verdict(spark):
    clean = " ".join(f"word{i}" for i in range(100))
    stutter = " ".join(f"w{i // 7}" for i in range(140))  # repeats five-word runs but no eight-word run
    docs = spark.createDataFrame([(1, clean), (2, stutter), (3, "short text"), (4, None)], "doc_id int, text string")
    got = {r.doc_id: (r.base_failed, r.kept) for r in repetition_coverage(docs).collect()}
    assert got == {1: (False, True), 2: (False, False), 3: (True, False), 4: (True, False)}


def test_empty_table(spark):
    assert repetition_coverage(spark.createDataFrame([], "doc_id long, text string")).collect() == []
