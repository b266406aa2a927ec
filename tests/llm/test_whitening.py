"""Whitened components against an eigenvalue decomposition of all rows."""

from __future__ import annotations

import numpy as np

from habitat.llm import whitening

NAN, INF = float("nan"), float("inf")
ROW = "vec_id bigint, embedding array<double>, components string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], ROW)


def test_components_deviations_and_unusable_rows(spark):
    random = np.random.default_rng(5)
    # Spreads from 1 to 1000, one column that is a copy and one that never varies.
    values = random.normal(size=(300, 6)) * [1000, 200, 40, 8, 3, 1]
    values = np.column_stack([values, values[:, 0], np.full(300, 7.0)])
    odd = [None, [], [1.0], [None] * 8, [NAN] * 8, [1.0] * 7 + [INF], [1e30] * 8]
    table = frame(spark, [*values.tolist(), *odd])
    grid = whitening.on_grid(table, "embedding", steps=64, offset=1_000_000)
    model = whitening.fit_whitening(grid, "embedding", components=32)
    found = grid.select("vec_id", whitening.whitened(model, "embedding").alias("w"), "components").orderBy("vec_id").collect()
    assert [r["vec_id"] for r in found] == list(range(300))

    whole = np.floor(64 * values).astype(np.int64) + 1_000_000
    apart = 300 * whole - whole.sum(0)
    centred = apart / 300
    variances, directions = np.linalg.eigh(centred.T @ centred / 300)
    variances, directions = variances[::-1][:6], directions[:, ::-1][:, :6]
    expected = centred @ directions / np.sqrt(variances)
    got = np.array([r["w"]["components"] for r in found])
    assert got.shape == (300, 6)
    assert np.abs(got * np.sign((got * expected).sum(0)) - expected).max() < 1e-7
    assert [r["w"]["deviation"] for r in found] == (apart**2).sum(1).tolist()
    assert np.allclose(model.variances, variances, rtol=1e-9)
    assert whitening.identity_error(grid, "embedding", model) < 1e-9


def test_tables_without_variance(spark):
    for vectors in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5):
        grid = whitening.on_grid(frame(spark, vectors), "embedding")
        model = whitening.fit_whitening(grid, "embedding")
        rows = grid.select(whitening.whitened(model, "embedding").alias("w")).collect()
        assert [(r["w"]["components"], r["w"]["deviation"]) for r in rows] == [([], 0)] * sum(v is not None for v in vectors)
        assert whitening.identity_error(grid, "embedding", model) == 0


def test_steps_of_the_factorisation():
    random = np.random.default_rng(1)
    rows = random.normal(size=(50, 4)) @ np.diag([1e6, 1, 1, 1e-3])
    factor = whitening.triangular_factor(rows.T @ rows, 0.0)
    assert np.allclose(whitening.solve_rows(rows, factor) @ factor, rows)
    assert whitening.triangular_factor(np.ones((3, 3)), 0.0).shape == (3, 3)
