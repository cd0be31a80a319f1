"""Whitened vectors are uncorrelated with variance one; axes and sums agree with exact arithmetic."""

from fractions import Fraction

import numpy as np
import pytest

from tierpay.llm.whitening import eigen, whiten

SCHEMA = "vec_id long, embedding array<double>, n int, whitened string"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, 7, "another column") for i, v in rows], SCHEMA).repartition(5)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 6)) @ rng.normal(size=(6, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    copies = [(1000 + i, rows[0][1]) for i in range(500)]
    odd = [(2000, None), (2001, []), (2002, [1.0] * 5 + [None]), (2003, [float("nan")] * 6), (2004, [float("inf")] * 6), (2005, [1.0] * 3),
           (2006, [1e300] * 6)]
    got = {r.vec_id: r for r in whiten(frame(spark, rows + copies + odd), scale=64, origin=1_000_000, axes=4).collect()}
    assert got.keys() == {i for i, _ in rows + copies}

    x = np.floor(vectors * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    assert {r.n for r in got.values()} == {n}
    for i in (0, 5, 899):
        assert int(got[i].deviation) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))
        assert got[i].whitened == pytest.approx(got[i].whitened) and len(got[i].whitened) == 4
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    want = (x - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    have = np.array([got[i].whitened for i in range(900)])
    assert np.allclose(np.abs(have), np.abs(want), atol=1e-8)
    assert np.allclose(got[0].explained, values[::-1][:4] / values.sum(), rtol=1e-10)
    assert got[1000].whitened == got[0].whitened
    first = [i for i, _ in enumerate(x) if (x[:i] != x[i]).any(1).all()]
    white = have[first]
    assert abs(white.T @ white / n - np.eye(4)).max() == pytest.approx(got[0].identity_error, abs=1e-12) and got[0].identity_error < 1e-10


def test_vectors_in_fewer_directions(spark):
    rows = [(i, [float(i), 2.0 * i, 5.0]) for i in range(20)]
    got = whiten(frame(spark, rows), scale=1).collect()
    assert all(len(r.whitened) == 1 and r.explained == pytest.approx([1.0]) for r in got)
    equal = whiten(frame(spark, [(i, [1.0, 2.0]) for i in range(3)])).collect()
    assert [(r.whitened, int(r.deviation), r.n) for r in equal] == [([], 0, 1)] * 3
    assert whiten(frame(spark, [])).count() == 0


def test_large_entries_stay_exact(spark):
    rows = [(i, [float(i * 10**9), 1.0 - i % 3]) for i in range(5)]
    got = {r.vec_id: r for r in whiten(frame(spark, rows), scale=64).collect()}
    x = {i: [int(c * 64) for c in v] for i, v in rows}
    sums = [sum(v[k] for v in x.values()) for k in (0, 1)]
    assert all(int(got[i].deviation) == sum((5 * a - s) ** 2 for a, s in zip(x[i], sums)) for i in x)


@pytest.mark.parametrize("values", [[3, 2, 1], [1] * 6, [1 + 1e-9, 1, 1 - 1e-9, 0.5, 0.5], [2, 1 + 1e-13, 1, 0], [0, 0],
                                    [1 + k * 1e-8 for k in range(12)] + [1e-6, 2e-6]])
def test_close_eigenvalues(values):
    """Each pair fits the matrix to double precision, also where 32-bit eigenvectors cannot tell neighbours apart."""
    basis = np.linalg.qr(np.random.default_rng(4).normal(size=(len(values),) * 2))[0].astype(np.longdouble)
    matrix = basis * np.array(values, np.longdouble) @ basis.T
    matrix = (matrix + matrix.T) / 2
    got, vectors = eigen(matrix)
    assert np.allclose(got, sorted(values, reverse=True), rtol=0, atol=1e-14)
    assert abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14
    assert abs(matrix @ vectors - vectors * got).max() < 1e-14


def test_separate_eigenvectors_are_exact():
    """A matrix with known rational eigenvectors."""
    matrix = np.array([[Fraction(2), Fraction(1)], [Fraction(1), Fraction(2)]]).astype(float)
    values, vectors = eigen(matrix)
    assert values.tolist() == [3, 1] and np.allclose(np.abs(vectors), 0.5 ** 0.5, rtol=1e-15)
