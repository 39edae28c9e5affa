"""Best inner products against a comparison with all rows."""

import numpy as np

from msgledger.llm import vector_search


def test_matches_all_rows(spark):
    rng = np.random.default_rng(4)
    near = np.repeat(rng.standard_normal((12, 8)), 60, axis=0) + rng.standard_normal((720, 8)) * 0.02
    near[300:420] = near[300]
    rows = [(i, v.tolist()) for i, v in enumerate(near)]
    odd = [(900, None), (950, []), (1000, [None] * 8), (1050, [float("inf")] * 8), (1100, [1.0, 2.0])]
    got = vector_search.top_products(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"),
                                     "vec_id % 50 = 0").collect()
    whole = np.floor(near * 256).astype(np.int64)
    expected = []
    for query in range(0, 720, 50):
        scores = whole @ whole[query]
        others = sorted((-int(s), i) for i, s in enumerate(scores) if i != query)[:5]
        expected += [(query, rank, i, -s) for rank, (s, i) in enumerate(others, 1)]
    assert sorted(map(tuple, got)) == expected


def test_pruned_search_equals_whole_search():
    rng = np.random.default_rng(6)
    data = (np.repeat(rng.standard_normal((9, 5)), 200, axis=0) * 900 + rng.standard_normal((1800, 5)) * 9).astype(np.int64)
    ids = np.stack([np.arange(1800)] * 2, axis=1)
    query, at, score = vector_search.search_blocks(data[::7], ids[::7, 1], data, ids, np.full(len(data[::7]), -np.inf), 3)
    for i, row in enumerate(data[::7]):
        best = sorted((-int(s), j) for j, s in enumerate(data @ row) if j != i * 7)[:3]
        assert [(-s, j) for s, j in zip(score[query == i].tolist(), at[query == i].tolist())] == best
