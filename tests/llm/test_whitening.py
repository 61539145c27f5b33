"""Whitened vectors against an eigenvalue decomposition of made-up vectors."""

import math

import numpy as np

from tillhouse.llm.whitening import whitened_vectors

SCHEMA = "vec_id long, embedding array<float>, component string"


def rows_of(spark, vectors):
    return whitened_vectors(spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], SCHEMA)).collect()


def test_matches_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(3)
    made = (rng.standard_normal((300, 24)) * np.linspace(3, 0.2, 24)).astype(np.float32).tolist()
    odd = [None, [math.nan] * 24, [None] + [1.0] * 23, [math.inf] * 24, [1.0], []]
    got = rows_of(spark, made + made[:40] * 3 + odd)

    x = np.floor(64 * np.array(made)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    want = (x - sums / n) @ axes[:, :16] / np.sqrt(values[:16])
    assert len(got) == 16 * (300 + 120)
    signs = {r["component"]: np.sign(r["whitened"] * want[0, r["component"] - 1]) for r in got if r["vec_id"] == 0}
    for r in got:
        i, c = (r["vec_id"] if r["vec_id"] < 300 else (r["vec_id"] - 300) % 40), r["component"]
        assert r["n"] == n and r["deviation"] == ((n * x[i] - sums) ** 2).sum()
        assert abs(r["whitened"] * signs[c] - want[i, c - 1]) < 1e-9
        assert abs(r["explained"] - values[c - 1] / values.sum()) < 1e-12
        assert r["identity_error"] < 1e-9


def test_equal_deviations_are_all_found(spark):
    corners = [[float(s * (i == j)) for j in range(5)] for i in range(5) for s in (1, -1)]
    got = rows_of(spark, corners)
    assert {r["component"] for r in got} == {1, 2, 3, 4, 5}
    assert all(abs(r["explained"] - 0.2) < 1e-12 and r["identity_error"] < 1e-9 for r in got)


def test_tables_without_variance_give_no_rows(spark):
    assert rows_of(spark, []) == rows_of(spark, [None]) == rows_of(spark, [[1.0, 2.0]] * 3) == []
    assert {r["component"] for r in rows_of(spark, [[1.0, 2.0], [2.0, 2.0]])} == {1}
