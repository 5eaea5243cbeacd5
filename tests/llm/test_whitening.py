"""Whitening against exact sums and eigenvectors that are known beforehand."""

import math
from fractions import Fraction

import numpy as np
import pytest

from corpusmill.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


def known_matrix(values, seed=0):
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values),) * 2))[0].astype(np.longdouble)
    return q, ((q * np.array(values)) @ q.T).astype(float)


@pytest.mark.parametrize("values", [
    [9.0, 4.0, 1.0, 0.25], [3.0 + 1e-8 * i for i in range(9, 0, -1)] + [1.0], [5.0, 5.0, 5.0, 1.0, 1.0], [1e12, 1.0, 1e-3], [0.0, 0.0], [7.0]])
def test_eigenpairs_to_double_precision(values):
    _, matrix = known_matrix(values)
    found, vectors = whitening.eigenpairs(matrix)
    wide = vectors.astype(np.longdouble)
    assert np.allclose(found, values, rtol=1e-14, atol=1e-15 * max(values))
    assert np.abs(wide.T @ wide - np.eye(len(values))).max() < 1e-15
    assert np.abs(matrix @ wide - wide * found).max() <= 1e-15 * max(values)


def test_close_eigenvalues_are_told_apart():
    q, matrix = known_matrix([1 + 1e-7, 1.0, 0.5])
    _, vectors = whitening.eigenpairs(matrix)
    assert np.abs(np.abs(np.diag(vectors.T @ q.astype(float))) - 1).max() < 1e-15


def expected(rows, components):
    """Exact integers and fractions for the sums, a library's eigenvectors for the rest."""
    kept = [(i, [math.floor(256 * float(np.float32(c))) for c in v]) for i, v, _ in rows
            if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    distinct = sorted({tuple(x) for _, x in kept})
    n, sums = len(distinct), [sum(c) for c in zip(*distinct)]
    centred = np.array([[float(Fraction(c) - Fraction(s, n)) for c, s in zip(x, sums)] for x in distinct])
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    out = {}
    for i, x in kept:
        places = (np.array(x) - np.array(sums) / n) @ vectors / np.sqrt(values)
        out[i] = (n, sum((n * c - s) ** 2 for c, s in zip(x, sums)), np.abs(places), values / np.trace(centred.T @ centred / n))
    return out


def test_whitened_vectors_equal_plain_version(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=6) * [3, 2, 1.5, 1, 0.5, 0.3] - 0.2).tolist(), "clash") for i in range(200)]
    rows += [(1000 + i, rows[3][1], None) for i in range(300)]  # copies weigh once
    rows += [(2000, None, ""), (2001, [1.0, None] + [0.0] * 4, ""), (2002, [float("nan")] * 6, ""), (2003, [float("-inf")] + [0.0] * 5, ""), (None, [-0.0] * 6, "")]
    plain = expected(rows, 4)
    found = {}
    for row in whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect():
        found.setdefault(row["vec_id"], []).append(row)
    assert found.keys() == plain.keys()
    for key, (n, deviation, places, shares) in plain.items():
        own = sorted(found[key], key=lambda r: r["component"])
        assert [r["component"] for r in own] == [1, 2, 3, 4]
        assert {(r["n"], r["deviation"]) for r in own} == {(n, deviation)}
        assert np.allclose([abs(r["whitened"]) for r in own], places, atol=1e-11)
        assert np.allclose([r["explained"] for r in own], shares, rtol=1e-12)
        assert own[0]["identity_error"] < 1e-12


@pytest.mark.parametrize("vectors, rows, n", [
    ([], 0, None), ([None], 0, None), ([[]], 0, None), ([[1.0, 2.0]] * 3, 6, 1), ([[0.0], [1.0]], 2, 2),
    ([[1.0], [1.0, 0.0], [2.0, 5.0]], 6, 3), ([[3e38, 0.0], [-3e38, 1.0]], 4, 2)])
def test_odd_vectors(spark, vectors, rows, n):
    found = whitening.whiten(spark.createDataFrame([(i, v, "") for i, v in enumerate(vectors)], SCHEMA)).collect()
    assert len(found) == rows and {r["n"] for r in found} == ({n} if rows else set())
    if n == 1:  # no variance
        assert {(r["whitened"], r["explained"], r["deviation"]) for r in found} == {(None, None, 0)}


def test_deviation_beyond_64_bits():
    fit = whitening.Fit(2**31, [0, 0], np.eye(2), np.ones(2))
    assert whitening.deviations(np.array([[1, 1], [2**20, 0]]), fit) == [None, None]
    assert whitening.deviations(np.array([[1, 0], [2**20, 0]]), fit) == [2**62, None]
