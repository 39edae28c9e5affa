"""Repeated byte runs against a plain search over all windows."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from msgledger.llm.repeated_bytes import _edge_runs, _find_anchors, cut_repeated_bytes
from msgledger.llm.text_hashes import text_bytes


def _expected(docs, size):
    texts = [(i, (text or "").encode()) for i, text in docs]
    seen = Counter(t[a:a + size] for _, t in texts for a in range(len(t) - size + 1))
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for a in range(len(t) - size + 1):
            if seen[t[a:a + size]] > 1:
                gone[a:a + size] = b"\1" * size
        spans = sum(1 for a in range(len(t)) if gone[a] and not (a and gone[a - 1]))
        out.append((i, len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out)


def test_matches_plain_search(spark):
    rng = random.Random(4)

    def noise(n):
        return "".join(rng.choices("abcdé fg", k=n))
    passages = [noise(n) for n in (150, 190, 200, 260, 700)]
    docs = [(i, "".join(rng.choice([rng.choice(passages), noise(rng.randrange(90))])
                        for _ in range(rng.randrange(7)))) for i in range(60)]
    docs += [(60, None), (61, ""), (62, "x" * 200), (63, "yz" * 300), (64, docs[5][1]), (65, docs[5][1]),
             (66, "w" * 199), (67, "w" * 199), (68, passages[4][100:420]), (69, passages[4][:-1])]
    got = cut_repeated_bytes(spark.createDataFrame(docs, "doc_id long, text string").repartition(5)).collect()
    found = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got)
    assert found == _expected(docs, 200)


def test_windows_travel_in_runs():
    rng = random.Random(5)
    docs = pa.record_batch({"_row": [7], "text": ["".join(rng.choices("abcdefg", k=5000))]})
    halves = np.unique(_find_anchors(*text_bytes(docs["text"]), 200).half).view(np.int64).tolist()
    runs = pa.Table.from_batches(_edge_runs(iter([docs.append_column("halves", pa.array([halves]))]), 200)).to_pylist()
    assert sum(len(run["bytes"]) - 199 for run in runs) == 4801
    assert len(runs) < 250


def test_long_periods_are_cut_whole(spark):
    docs = spark.createDataFrame([(1, "ab" * 900), (2, "q" + "ab" * 300 + "r")], "doc_id long, text string")
    assert {r.doc_id: (r.n_removed, r.n_spans) for r in cut_repeated_bytes(docs).collect()} == {1: (1800, 1), 2: (600, 1)}


def test_empty_table_and_other_columns(spark):
    assert cut_repeated_bytes(spark.createDataFrame([], "doc_id long, text string, half int")).collect() == []
    rows = cut_repeated_bytes(spark.createDataFrame([(None, "ab", 7, 1)], "doc_id long, text string, n_bytes int, n int"))
    assert [tuple(row) for row in rows.collect()] == [(None, "ab", 1, bytearray(b"ab"), 2, 0, 0)]
