"""Whitened components against numpy, and the exact parts against plain integer arithmetic."""

import math

import numpy as np
import pytest

from touchline.llm.exact_spectrum import components, enough_primes, join_residues, largest_roots, polynomial_modulo, roots_above
from touchline.llm.whitening import exact_products, whiten

SCHEMA = "vec_id long, embedding array<double>, n string, x int"


def test_products_are_exact():
    x = np.random.default_rng(0).integers(-(1 << 54), 1 << 54, (50, 4))
    assert (exact_products(x) == x.astype(object).T @ x.astype(object)).all()


def test_polynomial_and_roots_of_known_matrices():
    for values in ([7, 7, 3, 0], [5, 0, 0], [1 << 70, 2, 1]):
        matrix = np.diag(np.array(values, dtype=object))
        turn = np.eye(len(values), dtype=int)[::-1]
        matrix = turn @ matrix @ turn
        sums = join_residues({p: polynomial_modulo(matrix, p) for p in enough_primes(sum(values), len(values))})
        assert [(-1) ** k * c for k, c in enumerate(sums)] == [int(c) for c in _product(values)]
        assert roots_above(sums, 2, 0) == sum(v > 2 for v in values)
        roots = largest_roots(sums, 4)
        assert [math.isclose(a / 2**b, v) for (a, b), v in zip(roots, values)] == [True] * sum(v > 0 for v in values)
        found = components(matrix, roots)
        assert np.allclose(found @ found.T, np.eye(len(roots)), atol=1e-15)


def _product(values):
    """Coefficients of the product of (x - value)."""
    out = [1]
    for v in values:
        out = [a - v * b for a, b in zip(out + [0], [0] + out)]
    return out


@pytest.mark.parametrize("dimensions", [3, 24])
def test_components_equal_numpy(spark, dimensions):
    random = np.random.default_rng(dimensions)
    vectors = random.normal(size=(700, dimensions)) * np.linspace(2, 1, dimensions)
    vectors[100:400] = vectors[100]  # copies count once
    odd = [(9001, None), (9002, [float("nan")] * dimensions), (9003, [None] * dimensions), (9004, [1.0]), (9005, []), (9006, [1e300] * dimensions), (None, vectors[0].tolist())]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    found = whiten(spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)).toPandas()
    x = np.floor(256 * vectors).astype(np.int64)
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    kept = min(4, dimensions)
    variances, axes = variances[::-1][:kept], axes[:, ::-1][:, :kept]
    want = (x - fit.mean(axis=0)) @ axes / np.sqrt(variances)
    assert len(found) == 701 * kept and set(found.n) == {len(fit)} and found.identity_error.max() < 1e-9
    known = found[found.vec_id.notna()].sort_values(["vec_id", "component"])
    assert np.allclose(np.abs(known.whitened.to_numpy().reshape(-1, kept)), np.abs(want), atol=1e-9)
    assert np.allclose(known.explained.to_numpy()[:kept], variances / np.trace(centred.T @ centred / len(fit)))
    deviation = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(d) for d in known.deviation[::kept]] == deviation.tolist()


def test_without_variance_nothing_is_returned(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], "", 1), (2, [1.0, 2.0], "", 1)], SCHEMA)
    assert whiten(table).count() == 0 and whiten(table.limit(0)).count() == 0
