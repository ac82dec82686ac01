"""Packing of tokenised documents into training sequences of one fixed length.

Every task tokenises its own documents and packs them at once, so token ids are
never shuffled. Documents at least one sequence long fill whole sequences by
themselves. Their remainders and the shorter documents gather in a pool of
bounded size that is split over windows by Karmarkar-Karp differencing: partial
partitions merge largest window with smallest, so their imbalances cancel out.
Where a window still exceeds the capacity, the excess is cut off and fills
windows with room; what then remains raises the number of windows.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WIDTH = 4  # bytes of a stored token id, unsigned and little-endian
BREAK = "0"  # parts the words of one call; words that hold it are tokenised one by one


class WordTokenizer:
    """Token ids of texts, for tokenizers that split at white space and drop it.

    Ids are remembered per word, for at most ``max_words`` words at a time.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.break_id, = self.tokenizer.encode(BREAK, add_special_tokens=False).ids
        self.known: dict[bytes, bytes] = {}
        self.max_words = max_words

    def _learn(self, words: list[bytes]) -> None:
        """Tokenise new words, many to a call."""
        alone = [w for w in words if BREAK.encode() in w]
        words = [w for w in words if BREAK.encode() not in w]
        groups = [words[i:i + 64] for i in range(0, len(words), 64)] + [[w] for w in alone]
        joined = [f" {BREAK} ".join(w.decode("utf-8", "replace") for w in g) for g in groups]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends = np.flatnonzero(ids == self.break_id).tolist() if len(group) > 1 else []
            raw, start = ids.tobytes(), 0
            for word, end in zip(group, [*ends, len(ids)]):
                self.known[word] = raw[start * WIDTH:end * WIDTH]
                start = end + 1

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each UTF-8 text as bytes."""
        split = [t.split() for t in texts]
        if len(self.known) > self.max_words:
            self.known.clear()
        new = set().union(*split).difference(self.known)
        self._learn(list(new))
        for words in split:
            yield b"".join(map(self.known.__getitem__, words))


def difference(sizes: list[int], n_windows: int) -> list[list[int]]:
    """Split items over windows of nearly equal sums; returns the item numbers in each window."""
    partial = []
    for item, size in enumerate(sizes):
        windows = [(0, [])] * (n_windows - 1) + [(size, [item])]
        partial.append((-size, item, windows))
    heapq.heapify(partial)
    made = len(sizes)
    while len(partial) > 1:
        (_, _, a), (_, _, b) = heapq.heappop(partial), heapq.heappop(partial)
        merged = sorted(((x + y, p + q) for (x, p), (y, q) in zip(a, reversed(b))), key=itemgetter(0))
        heapq.heappush(partial, (merged[0][0] - merged[-1][0], made, merged))
        made += 1
    return [items for _, items in partial[0][2]]


Piece = tuple[int, int, int]  # number of the document in the pool, first token, number of tokens


def share_out(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Windows of at most ``capacity`` tokens; all but the last are full."""
    total = sum(n for _, _, n in pieces)
    windows = [[pieces[i] for i in items]
               for items in difference([n for _, _, n in pieces], max(1, total // capacity))]
    excess: list[Piece] = []
    for window in windows:
        over = sum(n for _, _, n in window) - capacity
        while over > 0:
            doc, start, n = window.pop()
            cut = min(over, n)
            if n > cut:
                window.append((doc, start, n - cut))
            excess.append((doc, start + n - cut, cut))
            over -= cut
    windows.append([])
    for window in windows:
        room = capacity - sum(n for _, _, n in window)
        while room and excess:
            doc, start, n = excess.pop()
            window.append((doc, start, min(room, n)))
            if n > room:
                excess.append((doc, start + room, n - room))
            room -= min(room, n)
    return [w for w in windows if w]


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 2048, end_id: int = 1,
                   pool_tokens: int = 131_072, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: where it starts there, its ids and its place in a sequence.

    ``ids`` holds unsigned little-endian 32-bit token ids; each document ends
    with ``end_id``. A null or empty text has only that id. Each row of ``docs``
    is packed once, repeated ids and texts included. Only the last sequence of
    each task is not full. ``tokenizer_file`` must name a tokenizer that splits
    at white space; it defaults to word_bpe_49k.json in $TOKENIZER_DIR.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    names = [id_col, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        tokenizer, end = _tokenizer(path), np.array([end_id], "<u4").tobytes()
        next_id = TaskContext.get().partitionId() << 40
        ids_type = None
        pool: list[tuple] = []  # document id, its token bytes
        pieces: list[Piece] = []

        def rows(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal next_id
            made = []
            for window in windows:
                offset = 0
                for doc, start, n in window:
                    key, raw = pool[doc]
                    made.append((key, start, n, len(raw) // WIDTH, next_id, offset,
                                 raw[start * WIDTH:(start + n) * WIDTH]))
                    offset += n
                next_id += 1
            types = [ids_type, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), types)], names=names)

        pooled = 0
        for batch in batches:
            ids_type = batch.schema.field(0).type
            keys = batch.column(0).to_pylist()
            for at in range(0, len(keys), 500):
                texts = [t.as_py() or b"" for t in batch.column(1)[at:at + 500]]
                for key, raw in zip(keys[at:at + 500], tokenizer.encode(texts)):
                    pool.append((key, raw + end))
                    n = len(raw) // WIDTH + 1
                    whole = n - n % capacity
                    if whole:
                        yield rows([[(len(pool) - 1, s, capacity)] for s in range(0, whole, capacity)])
                    if n > whole:
                        pieces.append((len(pool) - 1, whole, n - whole))
                        pooled += n - whole
                    if pooled >= pool_tokens:
                        *full, last = share_out(pieces, capacity)
                        yield rows(full)
                        pool = [pool[doc] for doc, _, _ in last]
                        pieces = [(i, start, n) for i, (_, start, n) in enumerate(last)]
                        pooled = sum(n for _, _, n in pieces)
        if pieces:
            yield rows(share_out(pieces, capacity))

    return (docs.select(id_col, F.col(text_col).cast("binary"))
            .mapInArrow(pack, f"`{id_col}` {id_type}, start long, length long, doc_tokens long, "
                              "sequence_id long, offset long, ids binary"))


_TOKENIZERS: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process, so that later tasks know its words."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens, with a checksum of its ids."""
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
