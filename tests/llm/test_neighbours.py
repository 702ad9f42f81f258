"""Nearest neighbours, against all distances."""

import numpy as np
import pytest

from shoplytics.llm.neighbours import chi_square_limit, nearest_neighbours


def _table(spark, ids, vectors):
    rows = [(int(i), None if v is None else [None if x is None else float(x) for x in v], "x", 0.5) for i, v in zip(ids, vectors)]
    return spark.createDataFrame(rows, "id long, vector array<float>, rank string, distance double").repartition(4)


def _by_hand(ids, vectors, queries, k):
    """All distances in double precision, ties to the lower id."""
    out = {}
    for q in queries:
        far = np.sqrt(((vectors - vectors[list(ids).index(q)]) ** 2).sum(axis=1))
        out[q] = [(int(ids[i]), far[i]) for i in np.lexsort([ids, far]) if ids[i] != q][:k]
    return out


def _found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        assert r.rank == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.id, r.distance))
    return out


@pytest.mark.parametrize("clusters", [None, 30])
def test_most_neighbours_are_found(spark, clusters):
    source = np.random.default_rng(1)
    vectors = source.standard_normal((6000, 24))
    if clusters:
        vectors = source.standard_normal((clusters, 24))[source.integers(clusters, size=6000)] * 3 + vectors * 0.3
    vectors, ids = vectors.astype(np.float32).astype(float), source.permutation(6000) * 3
    table = _table(spark, ids, vectors)
    found, real = _found(nearest_neighbours(table, table.where("id % 100 = 0"))), _by_hand(ids, vectors, [i for i in ids if i % 100 == 0], 10)
    assert found.keys() == real.keys() and all(len(f) == 10 for f in found.values())
    same = sum(len({i for i, _ in found[q]} & {i for i, _ in real[q]}) for q in real)
    assert same >= 0.95 * 10 * len(real)
    far = {q: dict(_by_hand(ids, vectors, [q], 6000)[q]) for q in list(real)[:5]}
    assert all(d == pytest.approx(far[q][i], rel=1e-12) for q in far for i, d in found[q])


def test_copies_and_ties_go_to_the_lowest_ids(spark):
    source = np.random.default_rng(2)
    # A third of all vectors are equal, and the others lie on a small grid with many equal distances.
    vectors = np.concatenate([np.tile([1.0, 2.0, 0.0], (2500, 1)), source.integers(1, 9, (5000, 3)).astype(float)])
    ids = source.permutation(7500)
    table = _table(spark, ids, vectors)
    found, real = _found(nearest_neighbours(table, table.where("id % 500 = 0"), certainty=1 - 1e-12)), _by_hand(ids, vectors, range(0, 7500, 500), 10)
    assert found == real


def test_vectors_that_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1, 0], [0, 1], [3, 0], None, [0, 0], [nan, 1], [inf, 1], [None, 1], [1, 0], [], [-1, 0]]
    table = _table(spark, range(11), vectors)
    found = _found(nearest_neighbours(table, table))
    assert found.keys() == {0, 1, 2, 8, 10}
    assert found[0] == [(8, 0), (1, pytest.approx(2 ** 0.5)), (2, 2), (10, 2)]
    assert _found(nearest_neighbours(table.limit(0), table)) == {}
    assert _found(nearest_neighbours(table, table.limit(0))) == {}
    assert _found(nearest_neighbours(table.where("id = 0"), table.where("id = 0"))) == {}
    assert len(_found(nearest_neighbours(table.unionByName(table), table.unionByName(table)))[0]) == 8


def test_chi_square_limits():
    # Values from published tables.
    assert chi_square_limit(0.95, 8) == pytest.approx(15.507, abs=1e-3)
    assert chi_square_limit(0.99, 2) == pytest.approx(9.210, abs=1e-3)
