import numpy as np
import pytest

from tierhouse.llm import nearest_vectors as N

ASKED = "vec_id % 5 = 0"


def brute_force(rows, k):
    good = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    width = max((len(v) for _, v in good), default=0)
    good = [(i, np.pad(v, (0, width - len(v)))) for i, v in good]
    out = {}
    for q, x in good:
        if q % 5 == 0:
            for i, y in good:
                if i != q:
                    out.setdefault(q, {})[i] = max(float((x * y).sum()), out.get(q, {}).get(i, -np.inf))
    return {q: sorted(((-s, i) for i, s in found.items()))[:k] for q, found in out.items()}


def check(got, want, k):
    by = {}
    for r in got:
        by.setdefault(r.query_id, []).append(r)
    assert set(by) == {q for q, w in want.items() if w}
    for q, rows in by.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(want[q]) + 1))
        assert [r.score for r in rows] == pytest.approx([-s for s, _ in want[q]], abs=1e-12)
        assert [r.vec_id for r in rows] == [i for _, i in want[q]], q


def vectors_of(spark, rows):
    return spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id long, embedding array<float>, slab int, key0 int")


def test_hilbert_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = N.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    path = grid[np.argsort(keys)]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    # Small whole numbers give exact products, so that ties are real.
    rows = [(i, rng.integers(-3, 4, 6).tolist()) for i in range(300)]
    rows += [(1000 + i, [3, 1, 0, 2, 0, 1]) for i in range(200)]  # a large group of copies
    rows += [(10, rows[10][1])] * 3 + [(2000, None), (2005, [0] * 6), (2010, [1, None, 1, 1, 1, 1]), (2015, [float("nan")] * 6),
                                       (2020, [float("inf"), 1, 1, 1, 1, 1]), (2025, []), (None, [1] * 6), (2030, [2, 2])]
    got = N.nearest_vectors(vectors_of(spark, [(i, v and [None if x is None else float(x) for x in v]) for i, v in rows]), ASKED, 7).collect()
    check(got, brute_force(rows, 7), 7)


def test_few_vectors_and_empty_table(spark):
    rows = [(0, [1.0, 0.0]), (5, [0.5, 0.5]), (6, [-1.0, 0.0])]
    check(N.nearest_vectors(vectors_of(spark, rows), ASKED, 20).collect(), brute_force(rows, 20), 20)
    assert N.nearest_vectors(vectors_of(spark, []), ASKED).collect() == []


def test_curves_find_clustered_neighbours(spark):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((400, 24))
    rows = [(i, (centres[i % 400] + 0.15 * rng.standard_normal(24)).tolist()) for i in range(12_000)]
    vectors = spark.createDataFrame([(i, (np.array(v) / np.linalg.norm(v)).tolist()) for i, v in rows], "vec_id long, embedding array<double>")
    asked = "vec_id % 100 = 0"
    whole = {(r.query_id, r.vec_id) for r in N.nearest_vectors(vectors, asked).collect()}
    curves = {(r.query_id, r.vec_id) for r in N.nearest_vectors(vectors, asked, complete=False).collect()}
    assert len(whole) == 120 * 20 and len(whole & curves) >= 0.9 * len(whole)
