"""Vector links against a comparison of all pairs."""

import numpy as np
import pytest

from msgledger.llm.near_vectors import TABLES, cells, link_vectors


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((20, 64))
    vectors = [(b + rng.standard_normal(64) * rng.choice([0, 0.05, 0.1])).tolist() for b in base for _ in range(6)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    rows += [(200, None, 1), (201, [0.0] * 64, 1), (202, [float("nan")] * 64, 1), (203, vectors[0], None), (204, [None], 0)]
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (units @ units.T >= 0.98) & (np.arange(120)[:, None] % 2 == np.arange(120) % 2)
    expected = links.sum(axis=1) - 1
    got = {r.vec_id: r for r in link_vectors(spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int")).collect()}
    found = np.array([got[i].n_links for i in range(120)])
    assert (found <= expected).all() and found.sum() >= 0.97 * expected.sum()
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in range(200, 205))


@pytest.mark.parametrize("size", [8, 16, 64, 768])
def test_cells_suit_vectors_of_any_length(size):
    rng = np.random.default_rng(5)
    units, apart = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in rng.standard_normal((2, 2000, size)))
    apart -= (apart * units).sum(axis=1, keepdims=True) * units
    apart /= np.linalg.norm(apart, axis=1, keepdims=True)
    own, near = cells(units)
    own_near, _ = cells(units * 0.981 + apart * (1 - 0.981 ** 2) ** 0.5)
    own_far, _ = cells(rng.permutation(units))

    def met(other):
        keys = np.concatenate([own, near], axis=1)
        return np.any([(keys == other[:, [table]]).any(axis=1) for table in range(TABLES)], axis=0).mean()
    assert met(own_near) >= 0.9
    assert met(own_far) <= 0.05
