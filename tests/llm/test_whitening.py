import math

import numpy as np
import pytest

from ledgerspark.llm.whitening import leading_components, polar_factor, whiten

SCHEMA = "vec_id long, embedding array<float>, component string, x long, n string"


def with_spectrum(values, seed):
    basis, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    a = basis * values @ basis.T
    return (a + a.T) / 2


@pytest.mark.parametrize("values", [
    np.geomspace(1, 1e-12, 40), np.arange(1, 34.0), np.array([5, 5, 5, 1, 1, 0, 0, 0.0]), np.ones(6), np.zeros(3),
    np.array([1.0]), np.array([3, 1.0]), np.r_[1 + 1e-13, np.ones(9)], np.random.default_rng(1).random(150)])
def test_components_are_eigenvectors(values):
    a = with_spectrum(values, 7)
    found, axes = leading_components(a, 5)
    size = max(np.abs(values).max(), 1e-300)
    assert np.allclose(found, np.sort(values)[::-1][:5], rtol=0, atol=1e-13 * size * len(values))
    assert np.allclose(axes.T @ axes, np.eye(len(found)), atol=1e-13)
    assert np.abs(a @ axes - axes * found).max() <= 1e-13 * size * len(values)


def test_polar_factor_holds_the_signs():
    a = with_spectrum(np.array([4, 1e-9, -1e-7, -3.0]), 2)
    values, vectors = np.linalg.eigh(a)
    assert np.allclose(polar_factor(a), vectors * np.sign(values) @ vectors.T, atol=1e-6)
    assert polar_factor(np.diag([1.0, 0, 2])) is None


def brute_force(rows, components, d):
    grid = [(i, tuple(math.floor(256 * float(np.float32(c))) for c in v)) for i, v in rows
            if v and len(v) == d and all(c is not None and math.isfinite(c) for c in v)]
    distinct = sorted({x for _, x in grid})
    n, sums = len(distinct), [sum(c) for c in zip(*distinct)]
    centred = np.array(distinct, float) - np.array(sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    for i, x in grid:
        deviation = sum((n * a - s)**2 for a, s in zip(x, sums))
        yield i, n, deviation, (np.array(x) - np.array(sums) / n) @ vectors / np.sqrt(values), values / np.trace(centred.T @ centred / n)


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_whitened_vectors_match_brute_force(spark, scale):
    rng = np.random.default_rng(4)
    made = (rng.standard_normal((300, 7)) * scale * [3, 2, 1.5, 1, .7, .5, .2] + 5).tolist()
    rows = list(enumerate(made)) + [(1000 + i, made[0]) for i in range(200)]  # a third are copies of one vector
    rows += [(None, made[1]), (2000, None), (2001, []), (2002, [None] + made[0][1:]), (2003, [float("nan")] + made[0][1:]),
             (2004, [float("inf")] + made[0][1:]), (2005, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v, "c", 1, "n") for i, v in rows], SCHEMA).repartition(5)
    found = {}
    for r in whiten(table, 4).collect():
        found.setdefault(r["vec_id"], []).append(r)
    want = list(brute_force(rows, 4, 7))
    assert len(found) == len(want) == 501
    signs = None
    for i, n, deviation, whitened, explained in want:
        own = sorted(found[i], key=lambda r: r["component"])
        assert [r["component"] for r in own] == [1, 2, 3, 4]
        assert all(r["n"] == n and int(r["deviation"]) == deviation and r["identity_error"] < 1e-9 for r in own)
        got = np.array([r["whitened"] for r in own])
        signs = np.sign(got * whitened) if signs is None else signs
        assert np.allclose(got * signs, whitened, atol=1e-9)
        assert np.allclose([r["explained"] for r in own], explained)


def test_vectors_without_variance_or_no_vectors(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, None, None, 1, "n")], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(i, [1.0, 2.0], "c", 1, "n") for i in range(5)], SCHEMA)).count() == 0
    line = whiten(spark.createDataFrame([(i, [float(i), 2.0 * i], "c", 1, "n") for i in range(5)], SCHEMA)).collect()
    assert len(line) == 5 and {r["component"] for r in line} == {1} and abs(line[0]["explained"] - 1) < 1e-12
