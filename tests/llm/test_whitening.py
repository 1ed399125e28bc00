"""Whitening against a dense eigendecomposition, with tied, flat and missing directions."""

import math

import numpy as np
import pytest

from skyrow.llm.whitening import bidiagonalise, fit, on_grid, whiten, whitening_report

COLUMNS = "vec_id long, embedding array<float>, x int"


def check(rows, table, most=16):
    """Compare whitened rows with exact sums and numpy's eigenvectors of the distinct grid points."""
    points = {i: [math.floor(64 * float(c)) + 1_000_000 for c in v] for i, v in table
              if v and all(c is not None and math.isfinite(c) for c in v)}
    distinct = sorted(set(map(tuple, points.values())))
    n, sums = len(distinct), [sum(col) for col in zip(*distinct)]
    x = np.array([[n * a - s for a, s in zip(v, sums)] for v in distinct]) / n
    values, vectors = np.linalg.eigh(x.T @ x / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    k = min(most, int((values > 1e-12 * values[0]).sum()))
    assert {(r.vec_id, r.component) for r in rows} == {(i, c + 1) for i in points for c in range(k)}
    got = {(r.vec_id, r.component): r for r in rows}
    for c in range(k):
        white = np.array([got[i, c + 1].whitened for i in points])
        centred = np.array([[n * a - s for a, s in zip(points[i], sums)] for i in points]) / n
        if min([abs(values[c] - v) for j, v in enumerate(values) if j != c], default=1) > 1e-6 * values[0]:
            want = centred @ vectors[:, c] / np.sqrt(values[c])
            assert min(abs(white - want).max(), abs(white + want).max()) < 1e-8, c
        row = got[next(iter(points)), c + 1]
        assert row.n == n and row.explained == pytest.approx(values[c] / values.sum(), rel=1e-9) and row.identity_error < 1e-9
    for i, p in points.items():
        assert got[i, 1].deviation == sum((n * a - s) ** 2 for a, s in zip(p, sums))


def test_whitened_table_matches_eigenvectors(spark, data_root):
    folder = f"{data_root}/sf0.001"
    table = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    check(whitening_report(spark, folder).collect(), table)


def run(spark, table):
    vectors = on_grid(spark.createDataFrame([(i, v, 5) for i, v in table], COLUMNS), "embedding")
    return whiten(vectors, fit(vectors)).collect()


def test_odd_vectors_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(50, None), (51, [1.0, None, 0.0]), (52, [nan, 1.0, 1.0]), (53, [1.0, -inf, 1.0]), (54, [])]
    corners = [(i, [float(s) if j == i // 2 else 0.0 for j in range(3)]) for i, s in enumerate([1, -1] * 3)]  # equal variances
    check(run(spark, corners + odd + [(60, corners[0][1])]), corners + [(60, corners[0][1])])
    line = [(i, [i * 1.0, 2.0 * i, 7.0]) for i in range(9)]  # all variance on one component
    check(run(spark, line), line)


def test_tables_without_variance(spark):
    assert run(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]) == []
    assert run(spark, [(1, None)]) == []
    assert {r.vec_id for r in run(spark, [(1, [1.0, 2.0]), (2, [3.0, 2.0]), (3, [4.0])])} == {1, 2}


@pytest.mark.parametrize("spectrum", [np.ones(12), 10.0 ** -np.arange(12.0), [5, 5, 5, 1, 1, 0, 0, 0, 0, 0, 0, 0]])
def test_bidiagonal_form_keeps_singular_values(spectrum):
    rng = np.random.default_rng(3)
    x = np.linalg.qr(rng.normal(size=(40, 12)))[0] * spectrum @ np.linalg.qr(rng.normal(size=(12, 12)))[0]
    right, small = bidiagonalise(lambda w: ((x @ w) @ (x @ w), x.T @ (x @ w)), 12)
    assert np.allclose(right.T @ right, np.eye(right.shape[1]), atol=1e-12)
    found = np.linalg.svd(small, compute_uv=False)
    kept = np.sort([s for s in spectrum if s > 1e-9])[::-1]
    assert np.allclose(found[: len(kept)], kept, rtol=1e-5, atol=1e-9 * max(kept))
