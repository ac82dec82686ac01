"""Packed pieces put together again must give every document's own token ids."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ordermart.llm.packing import difference, pack_documents, share_out

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", "   \n", "Hello World, don't stop!", "ÉCOLE İstanbul ΣΑΣ é ́x", "a\x85b c d \x1c e",
       "<|endoftext|> x<|startoftext|>y", "日本語のテキスト 123456", "word " * 9000, "x" * 30_000, "!!! ... ?! it's We'll"]


@pytest.mark.parametrize("capacity", [7, 2048])
def test_round_trip(spark, capacity):
    pick = random.Random(3)
    texts = [*ODD, *(" ".join(pick.choice(["the", "Of", "ering", "x1", "né"]) for _ in range(pick.randint(1, 900)))
                     for _ in range(150)), ODD[3]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, start int")
    rows = pack_documents(docs.repartition(3), PATH, capacity, pool_tokens=20_000).collect()

    parts, windows = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        parts[r.doc_id].append((r.start, ids, r.doc_tokens))
        windows[r.sequence_id].append((r.offset, r.length))
    plain = Tokenizer.from_file(PATH)
    for i, text in enumerate(texts):
        ids = [x for _, piece, _ in sorted(parts[i]) for x in piece]
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert {n for _, _, n in parts[i]} == {len(ids)}
    for places in windows.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    unfilled = [w for w in windows.values() if sum(n for _, n in w) < capacity]
    assert len(unfilled) <= 3


def test_differencing_balances():
    pick = random.Random(1)
    sizes = [pick.randint(1, 1000) for _ in range(200)]
    sums = [sum(sizes[i] for i in w) for w in difference(sizes, 20)]
    assert sum(sums) == sum(sizes) and max(sums) - min(sums) < 100
    assert sorted(i for w in difference(sizes, 20) for i in w) == list(range(200))


def test_share_out_keeps_every_token():
    pieces = [(i, 0, n) for i, n in enumerate([5, 5, 5, 9, 1, 1])]
    windows = share_out(pieces, 10)
    assert [sum(n for _, _, n in w) for w in windows] == [10, 10, 6]
    tokens = [(d, s + k) for w in windows for d, s, n in w for k in range(n)]
    assert sorted(tokens) == [(d, k) for d, _, n in pieces for k in range(n)]


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []
