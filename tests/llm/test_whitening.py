"""Whitening against the eigenvectors of the full covariance matrix."""

import os

import numpy as np
import pytest

from eventide.llm.whitening import fit_whitening, whitened, whitened_embeddings

SCHEMA = "vec_id long, embedding array<double>"


def compare(rows, vectors):
    """Check all columns against a dense solution over ``vectors`` (by vec_id)."""
    ids = sorted(vectors)
    x = np.array([[int(np.floor(1024 * c)) + 100000 for c in vectors[i]] for i in ids])
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    rank = min(8, int((values > 1e-9 * values[0]).sum()))
    assert len(rows) == n * rank and {r.component for r in rows} == set(range(1, rank + 1))
    found = np.zeros((n, rank))
    at = {v: k for k, v in enumerate(ids)}
    for r in rows:
        k = at[r.vec_id]
        found[k, r.component - 1] = r.whitened
        assert r.n == n and r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[k], sums))
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
    want = centred @ axes[:, :rank] / np.sqrt(values[:rank])
    signs = np.sign((found * want).sum(axis=0))
    np.testing.assert_allclose(found * signs, want, atol=1e-6)


def write(spark, rows, path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(path / "embeddings.parquet"))
    return whitened_embeddings(spark, str(path)).collect()


def test_small_rows_with_unusable_vectors(spark, tmp_path):
    random = np.random.default_rng(3)
    good = {i: list(map(float, random.standard_normal(12) * np.arange(1, 13) / 9)) for i in range(60)}
    good |= {100: good[1], 101: good[1], 102: [0.0] * 12}
    odd = [(200, None), (201, [1.0] * 11 + [None]), (202, [float("nan")] * 12), (203, [float("inf")] + [0.0] * 11)]
    compare(write(spark, [*good.items(), *odd], tmp_path), good)


def test_fewer_dimensions_than_components_and_equal_variances(spark, tmp_path):
    # The corners of a cube in 5 of 9 dimensions: every direction among them has the same variance.
    corners = np.array(np.meshgrid(*[[-1, 1]] * 5)).reshape(5, -1).T
    rows = spark.createDataFrame([([*map(float, c), 7.0, 7.0, 7.0, 7.0],) for c in corners], "v array<double>")
    model = fit_whitening(rows, "v")
    assert model.components.shape == (9, 5) and model.variances == pytest.approx([1.0] * 5) and model.error < 1e-12
    assert np.abs(model.components[5:]).max() < 1e-12
    got = np.array([r.white for r in whitened(rows, "v", model, "white").collect()])
    np.testing.assert_allclose(got.T @ got / len(got), np.eye(5), atol=1e-12)


def test_short_vectors_constant_rows_and_empty_tables(spark, tmp_path):
    rows = write(spark, [(1, [0.5]), (2, [0.5, 1.0]), (3, []), (None, [0.25, 0.5])], tmp_path)
    assert len(rows) == 8 and max(r.identity_error for r in rows) < 1e-9
    for name, table in {"same": [(1, [0.1, 0.7]), (2, [0.1, 0.7])], "none": [], "void": [(1, None), (2, [])]}.items():
        (tmp_path / name).mkdir()
        assert write(spark, table, tmp_path / name) == []


def test_whole_table(spark, root_small):
    table = spark.read.parquet(os.path.join(root_small, "embeddings.parquet")).collect()
    compare(whitened_embeddings(spark, root_small).collect(), {r.vec_id: r.embedding for r in table})
