import math
import os

import numpy as np
import pytest

from tessera.llm import whitening


def _plain(rows, most=16):
    """The same by exact integers and one dense covariance."""
    kept = [(i, [math.floor(64 * float(x)) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    fit = sorted({tuple(v) for _, v in kept})
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = np.array([[x - s / n for x, s in zip(v, sums)] for v in fit])
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
    out = {}
    for i, v in kept:
        deviation = sum((n * x - s) ** 2 for x, s in zip(v, sums))
        out[i] = n, deviation, np.array([x - s / n for x, s in zip(v, sums)]) @ vectors / np.sqrt(values), values / np.trace(covariance)
    return out


@pytest.mark.parametrize("top", [1, 50, 3_000, 2**40, 2**60])
def test_cross_products_are_exact(top):
    rng = np.random.default_rng(top)
    rows = rng.integers(-top, top + 1, (rng.integers(1, 200), 5))
    whole = rows.astype(object)
    assert (whitening.cross_products(rows) == whole.T @ whole).all()


def test_equal_to_a_dense_covariance(spark, odd):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(os.path.join(odd, "embeddings.parquet")).collect()]
    want, found = _plain(rows), {}
    for r in whitening.whitened_embeddings(spark, odd).collect():
        found.setdefault(r.vec_id, {})[r.component] = r
        assert r.identity_error < 1e-9
    assert set(found) == set(want)
    signs = None
    for i, (n, deviation, whitened, explained) in want.items():
        got = [found[i][c + 1] for c in range(16)]
        assert {(r.n, r.deviation) for r in got} == {(n, deviation)}
        w = np.array([r.whitened for r in got])
        signs = np.sign(w * whitened) if signs is None else signs
        assert np.allclose(w * signs, whitened, atol=1e-7)
        assert np.allclose([r.explained for r in got], explained, rtol=1e-9)


def test_odd_vectors_and_small_tables(spark):
    schema = "vec_id long, vector array<double>, n int"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, None, 0), (2, [], 0)], schema)).count() == 0
    one = whitening.whiten(spark.createDataFrame([(1, [3.0, 4.0], 0), (1, [3.0, 4.0], 0)], schema)).collect()
    assert [(r.component, r.n, int(r.deviation), r.whitened) for r in sorted(one, key=lambda r: r.component)] == [(c, 1, 0, None) for c in (1, 1, 2, 2)]
    # far apart, of different lengths, repeated and without an id
    rows = [(1, [2.0**50, 1.0], 0), (2, [-(2.0**50), 5.0], 0), (None, [7.0], 0), (2, [-(2.0**50), 5.0], 0)]
    found = whitening.whiten(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == 8 and {r.n for r in found} == {3} and found[0].identity_error < 1e-6
    sums = (7, 6)
    assert {int(r.deviation) for r in found if r.vec_id == 1} == {(3 * 2**50 - sums[0]) ** 2 + (3 - sums[1]) ** 2}
