"""Benchmark decontamination: documents that repeat test items.

The test items form a BM25 inverted index, and every passage of every document
is a query against it. Block-max WAND returns all items above a threshold and
skips those whose upper bounds can't reach it. Scores are shares of the item's own
best score, so that one threshold serves short and long items. A match counts
once the passage also holds the item's words in order, those of question and
answer each where an item has an answer of its own.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Scripts written without spaces (Thai to Khmer, kana, Chinese characters): each character is a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD = re.compile(f"[{UNSPACED}]|[^\\W{UNSPACED}]+")
K1, B = 1.2, 0.75
POSTING_BLOCK = 32
INDEX_BYTES = 4 << 20  # item text in one index; more items are searched index by index


def _item_words(items: Iterable[tuple], min_words: int) -> Iterator[tuple]:
    """Id and words of question and answer of each item that is long enough."""
    for key, question, answer in items:
        parts = [WORD.findall((part or "").lower()) for part in (question, answer)]
        if sum(map(len, parts)) >= max(min_words, 1):
            yield key, parts


class ItemStatistics:
    """What the scores of one item take from all others: how many there are, their lengths and word frequencies."""

    def __init__(self, items: Iterable[tuple], min_words: int = 5):
        self.items, self.words, self.longest, self.found_in = 0, 0, 0, Counter()
        for _, (question, answer) in _item_words(items, min_words):
            length = len(question) + len(answer)
            self.items, self.words, self.longest = self.items + 1, self.words + length, max(self.longest, length)
            self.found_in.update({*question, *answer})


class ItemIndex:
    """Postings of test items in blocks that know their largest impact."""

    def __init__(self, items: list[tuple], threshold: float, statistics: ItemStatistics | None = None,
                 min_words: int = 5):
        """``items``: (id, question, answer or None); without an answer, the question is the whole item.

        ``statistics`` are those of all items, where these are only some of them.
        """
        self.threshold, self.ids, self.parts = threshold, [], []
        for key, parts in _item_words(items, min_words):
            self.ids.append(key)
            self.parts.append(parts)
        statistics = statistics or ItemStatistics(items, min_words)
        self.longest, found_in = statistics.longest, statistics.found_in
        counts = [Counter(q + a) for q, a in self.parts]
        mean = statistics.words / max(statistics.items, 1)
        self.postings: dict[str, list[tuple[int, float]]] = {}
        for item, count in enumerate(counts):
            norm = K1 * (1 - B + B * count.total() / mean)
            impact = {w: math.log(1 + (statistics.items - found_in[w] + 0.5) / (found_in[w] + 0.5)) * n * (K1 + 1) / (n + norm)
                      for w, n in count.items()}
            best = sum(impact.values())
            for word, score in impact.items():
                self.postings.setdefault(word, []).append((item, score / best))
        self.most = {w: max(s for _, s in p) for w, p in self.postings.items()}
        self.blocks = {w: [(p[i:i + POSTING_BLOCK][-1][0], max(s for _, s in p[i:i + POSTING_BLOCK]))
                           for i in range(0, len(p), POSTING_BLOCK)] for w, p in self.postings.items()}
        self.telling = self._telling_words(found_in)
        self.telling_set = frozenset(self.telling)

    def _telling_words(self, found_in: Counter) -> dict[str, list[tuple[int, float]]]:
        """Postings of each item's rarest words: without half the threshold from these it can't reach the whole."""
        telling: dict[str, list[tuple[int, float]]] = {}
        scores: list[list[tuple[int, str, float]]] = [[] for _ in self.ids]
        for word, postings in self.postings.items():
            for item, score in postings:
                scores[item].append((found_in[word], word, score))
        for item, words in enumerate(scores):
            common = 0.0  # weight of the words left out, the most frequent ones
            for _, word, score in sorted(words, reverse=True):
                if common + score < self.threshold / 2:
                    common += score
                else:
                    telling.setdefault(word, []).append((item, score))
        return telling

    def may_hold_item(self, words: set[str]) -> bool:
        """Whether the telling words leave any item within reach of the threshold."""
        reached: dict[int, float] = {}
        for word in self.telling_set & words:
            for item, score in self.telling[word]:
                reached[item] = reached.get(item, 0.0) + score
        return max(reached.values(), default=0.0) >= self.threshold / 2 - 1e-9

    def search(self, words: set[str]) -> Iterator[tuple[int, float]]:
        """All items that score at least the threshold for a passage with these words."""
        cursors = [[self.postings[w][0][0], 0, w] for w in words if w in self.postings]  # item, position, word

        def advance(cursor: list, item: int) -> None:
            postings, at, blocks = self.postings[cursor[2]], cursor[1], self.blocks[cursor[2]]
            while at < len(postings) and blocks[at // POSTING_BLOCK][0] < item:
                at = (at // POSTING_BLOCK + 1) * POSTING_BLOCK
            while at < len(postings) and postings[at][0] < item:
                at += 1
            cursor[0], cursor[1] = (postings[at][0] if at < len(postings) else len(self.ids)), at

        def block(cursor: list, item: int) -> tuple[int, float]:
            """Last item and largest impact of the block that would hold ``item``."""
            return next((b for b in self.blocks[cursor[2]][cursor[1] // POSTING_BLOCK:] if b[0] >= item), (len(self.ids), 0.0))

        enough = self.threshold - 1e-9
        while True:
            cursors = sorted(c for c in cursors if c[0] < len(self.ids))
            bound, pivot = 0.0, None
            for cursor in cursors:
                bound += self.most[cursor[2]]
                if bound >= enough:
                    pivot = cursor[0]
                    break
            if pivot is None:
                return
            reached = [c for c in cursors if c[0] <= pivot]
            blocks = [block(c, pivot) for c in reached]
            if sum(most for _, most in blocks) < enough:
                later = [c[0] for c in cursors if c[0] > pivot]
                target = min([last + 1 for last, _ in blocks] + later)
            elif reached[0][0] == pivot:
                score = sum(self.postings[c[2]][c[1]][1] for c in reached)
                if score >= enough:
                    yield pivot, score
                target = pivot + 1
            else:
                target = pivot
            for cursor in reached:
                advance(cursor, target)

    def matches(self, text: str, least_overlap: float) -> dict[int, tuple[float, float, float]]:
        """Item number to its best score and the overlaps of question and answer, over all passages of a text."""
        words = WORD.findall(text.lower())
        step, found = max(64, self.longest), {}
        for start in range(0, max(1, len(words) - step), step):
            passage = words[start:start + 2 * step]
            distinct = set(passage)
            if not self.may_hold_item(distinct):
                continue
            for item, score in self.search(distinct):
                question, answer = (overlap(part, passage) for part in self.parts[item])
                if min(question, answer) >= least_overlap and score > found.get(item, (0.0,))[0]:
                    found[item] = (score, question, answer)
        return found


def overlap(part: list[str], passage: list[str], n: int = 3) -> float:
    """Share of the words of ``part`` inside runs of ``n`` words that the passage has too."""
    if not part:
        return 1.0
    n = min(n, len(part))
    known = set(zip(*(passage[i:] for i in range(n))))
    covered = {i + j for i in range(len(part) - n + 1) if tuple(part[i:i + n]) in known for j in range(n)}
    return len(covered) / len(part)


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.5, least_overlap: float = 0.5,
               id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               question_col: str = "text", answer_col: str | None = None, min_words: int = 5) -> DataFrame:
    """One row per document and test item that it repeats: both ids, score, overlap of question and answer.

    Without an answer, the question's overlap is that of the whole item and the answer's is 1.
    Case and punctuation don't matter. Null and empty texts match nothing; items
    of fewer than ``min_words`` words are ignored, since they say too little. In scripts
    without spaces, such as Chinese, each character counts as a word. Rows with
    equal ids are searched one by one. Items beyond ``INDEX_BYTES`` of text go
    into further indexes, each sent to all tasks, so none outgrows a task; scores
    don't depend on the split.
    """
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    items = items.select(F.col(item_col).alias("id"), F.col(question_col).alias("question"), answer.alias("answer"))
    names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
    id_type, item_type = (frame.schema[c].dataType.simpleString() for frame, c in ((docs, id_col), (items, "id")))
    schema = f"doc_id {id_type}, item_id {item_type}, score double, question_overlap double, answer_overlap double"
    size = items.agg(F.sum(F.octet_length(F.concat_ws(" ", "question", "answer")))).first()[0] or 0
    n_indexes = size // INDEX_BYTES + 1
    number = F.pmod(F.xxhash64("id", "question"), F.lit(n_indexes))

    def search(index: ItemIndex, item_type: pa.DataType) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(i, index.ids[item], *scores) for i, text in enumerate(batch.column(1))
                        for item, scores in index.matches(text.as_py() or "", least_overlap).items()]
                at, *rest = zip(*rows) if rows else [()] * 5
                types = [item_type, *[pa.float64()] * 3]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at, pa.int64())), *map(pa.array, rest, types)], names=names)

        return docs.select(id_col, text_col).mapInArrow(run, schema)

    def rows(part: pa.Table) -> list[tuple]:
        return list(zip(*(c.to_pylist() for c in part.columns)))

    parts = [items.where(number == k).toArrow() for k in range(n_indexes)]
    statistics = ItemStatistics(chain.from_iterable(map(rows, parts)), min_words)
    found = [search(ItemIndex(rows(part), threshold, statistics, min_words), part.schema.field("id").type) for part in parts]
    return reduce(DataFrame.unionByName, found).withColumnsRenamed({"doc_id": id_col})


def leaked_test_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat items of the benchmark."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
