"""Packed sequences against the tokenizers library, and the size of plans."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from msgledger.llm.pack_plan import plan
from msgledger.llm.packing import pack


def check_plan(histogram, capacity):
    runs = plan(histogram, capacity)
    for length, count in histogram.items():
        own = sorted((r.first, r.first + r.count) for r in runs if r.length == length)
        assert [a for a, _ in own] == [0, *(b for _, b in own[:-1])] and own[-1][1] == count
    end = max(r.at + (r.count - 1) * r.step + r.length for r in runs)
    tokens = sum(length * count for length, count in histogram.items())
    assert end - tokens <= 0.0101 * end + capacity
    return runs


def test_plans_stay_small_whatever_the_number_of_documents():
    for each in (1, 1000, 1_000_000):
        runs = check_plan({length: each for length in range(1, 1024)}, 1024)
        assert len(runs) < 4000
    check_plan({600: 10**9, 3: 5}, 1024)
    check_plan({512: 1001, 513: 10, 1: 7}, 1024)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder with vocabulary files")
def test_pieces_hold_every_id_once_and_without_gaps(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    rng = random.Random(1)
    # Odd texts: none, empty, long, repeated rows, many of one length.
    texts = [None, "", "é€😀 \n\n  x", "word " * 3000, *(" ".join(rng.choices("abcdefgh", k=rng.randrange(200))) for _ in range(150)),
             *(["same text here"] * 60)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, start string")
    rows = pack(docs.repartition(4), path, capacity=64).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist() == ids
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces[:-1])]).tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == np.cumsum([0, *(n for _, n in pieces[:-1])]).tolist()
    tokens = sum(r.length for r in rows)
    assert tokens <= 64 * len(sequences) <= 1.02 * tokens + 64


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder with vocabulary files")
def test_no_documents(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json").count() == 0
