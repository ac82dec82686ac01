"""Retrieval against scoring every item, and leaks planted in made-up texts."""

import random

import pytest

from ordermart.llm import leaks
from ordermart.llm.leaks import ItemIndex, find_leaks, overlap

pick = random.Random(8)
VOCABULARY = [f"w{i}" for i in range(500)] + ["the", "of", "a"] * 60


def words(n):
    return [pick.choice(VOCABULARY) for _ in range(n)]


def test_search_equals_scoring_all_items():
    items = [(i, " ".join(words(pick.randrange(5, 40))), None) for i in range(400)]
    for threshold in (0.2, 0.5, 0.9):
        index = ItemIndex(items, threshold)
        for k in range(60):
            passage = set(words(60) + items[k][1].split()[:pick.randrange(30)])
            scores = [0.0] * len(items)
            for word in passage & set(index.postings):
                for item, score in index.postings[word]:
                    scores[item] += score
            want = {i: round(s, 9) for i, s in enumerate(scores) if s >= threshold - 1e-9}
            assert {i: round(s, 9) for i, s in index.search(passage)} == want


def test_overlap():
    assert overlap("a b c d".split(), "x a b c y".split()) == 0.75
    assert overlap(["a"], ["a"]) == 1 and overlap([], ["a"]) == 1 and overlap(["a", "b"], ["b", "a"]) == 0


@pytest.mark.parametrize("index_bytes", [4 << 20, 400])
def test_planted_leaks(spark, monkeypatch, index_bytes):
    monkeypatch.setattr(leaks, "INDEX_BYTES", index_bytes)
    items = [(i, " ".join(words(n))) for i, n in enumerate([12, 20, 35, 60, 150, 20])] + [(90, None), (91, ""), (92, "the of")]
    rows, want = [(1, None), (2, ""), (3, "the of " * 9000)], set()
    for i, (item, text) in enumerate(items[:6] * 4, 10):
        before, after = words(pick.randrange(400)), words(pick.randrange(400))
        leak = text.upper().replace(" ", ", ").split(" ")
        if i % 4 == 1:
            leak[4] = "edited"
        if i % 4 == 3:
            leak = leak[:len(leak) // 3]  # only a part of the question
        else:
            want.add((i, item))
        rows.append((i, " ".join(before + leak + after)))
    rows += [(100 + i, " ".join(words(300))) for i in range(40)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id int, text string, item_id int")
    found = find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want


def test_items_without_answer_match_as_a_whole(spark):
    item = [f"q{i}" for i in range(20)]
    items = spark.createDataFrame([(1, " ".join(item))], "item_id int, text string")
    edited = item[:17] + ["edited"] + item[18:]
    docs = spark.createDataFrame([(1, " ".join(item[:15])), (2, " ".join(edited)), (3, " ".join(item[:8]))], "doc_id int, text string")
    assert sorted(r.doc_id for r in find_leaks(docs, items).collect()) == [1, 2]


def test_scores_do_not_depend_on_the_number_of_indexes(spark, monkeypatch):
    texts = [words(n) for n in (12, 20, 35, 60, 150, 20)]
    items = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "item_id int, text string")
    docs = spark.createDataFrame([(i, " ".join(t[:len(t) * 4 // 5])) for i, t in enumerate(texts)], "doc_id int, text string")
    one = {(r.doc_id, r.item_id): round(r.score, 9) for r in find_leaks(docs, items).collect()}
    monkeypatch.setattr(leaks, "INDEX_BYTES", 400)
    assert one and {(r.doc_id, r.item_id): round(r.score, 9) for r in find_leaks(docs, items).collect()} == one


def test_own_answer_column_and_empty_tables(spark):
    items = spark.createDataFrame([(1, "one two three four five", "six seven")], "item_id int, q string, a string")
    docs = spark.createDataFrame([(1, "one two three four five six seven"), (2, "one two three four five")], "doc_id int, text string")
    found = find_leaks(docs, items, question_col="q", answer_col="a")
    assert [r.doc_id for r in found.collect()] == [1]
    assert find_leaks(docs.limit(0), items, question_col="q").collect() == []
    assert find_leaks(docs, items.limit(0), question_col="q").collect() == []


def test_short_items_and_scripts_without_spaces(spark):
    items = spark.createDataFrame([(1, "水は何度で沸騰しますか"), (2, "name three rivers")], "item_id int, text string")
    docs = spark.createDataFrame([(1, "問題:水は何度で沸騰しますか。答え"), (2, "Now name three rivers."), (3, "水を飲みますか")],
                                 "doc_id int, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {(1, 1)}
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items, min_words=3).collect()} == {(1, 1), (2, 2)}
