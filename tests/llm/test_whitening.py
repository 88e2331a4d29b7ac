"""Whitening against numpy on small made-up vectors."""

import numpy as np

from reelspark.llm import jobs, whitening
from tests.conftest import rows_of

SCHEMA = "vec_id long, embedding array<double>, n string, x string, whitened string"


def _store(spark, tmp_path, rows):
    frame = spark.createDataFrame([(i, v, "a", None, "b") for i, v in rows], SCHEMA)
    frame.write.parquet(str(tmp_path / "embeddings.parquet"))
    return str(tmp_path)


def _vectors(n=300, size=7):
    # Made-up correlated vectors; the last component repeats the first, so one direction has no variance.
    rng = np.random.default_rng(3)
    v = rng.normal(size=(n, size)) @ rng.normal(size=(size, size))
    v[:, -1] = v[:, 0]
    return v


def test_equals_eigenvectors_of_the_covariance(spark, tmp_path):
    v = _vectors()
    odd = [(900, None), (901, []), (902, [float("nan")] * 7), (903, [None] * 7), (904, [float("inf")] * 7), (905, [1.0, 2.0])]
    rows = [(i, row.tolist()) for i, row in enumerate(v)] + [(7, v[7].tolist())]
    out = rows_of(jobs.whitened_embeddings(spark, _store(spark, tmp_path, rows + odd)))
    x = np.floor(64 * np.array([r for _, r in rows])).astype(np.int64) + 1_000_000
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1][:6], vectors[:, ::-1][:, :6]
    expected = centred @ vectors / np.sqrt(values)
    assert len(out) == len(rows) * 6
    got = {(r["vec_id"], r["component"]): r for r in out}
    for c in range(6):
        column = np.array([got[i, c + 1]["whitened"] for i, _ in rows])
        sign = np.sign(column @ expected[:, c])
        np.testing.assert_allclose(column, sign * expected[:, c], atol=1e-8)
        assert abs(got[0, c + 1]["explained"] - values[c] / np.trace(centred.T @ centred / len(x))) < 1e-10
    deviations = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert [got[i, 1]["deviation"] for i, _ in rows] == deviations.tolist()
    assert {r["n"] for r in out} == {len(x)}
    assert max(r["identity_error"] for r in out) < 1e-9


def test_without_variance_there_are_no_components(spark, tmp_path):
    assert rows_of(jobs.whitened_embeddings(spark, _store(spark, tmp_path / "none", []))) == []
    assert rows_of(jobs.whitened_embeddings(spark, _store(spark, tmp_path / "equal", [(1, [0.5, 2.0]), (2, [0.5, 2.0])]))) == []


def test_rotation_ends_with_orthogonal_columns():
    v = _vectors(50, 9)
    f = whitening._orthogonal(whitening._cholesky(v.T @ v))
    products = f.T @ f
    assert np.abs(products - np.diag(products.diagonal())).max() < 1e-12 * products.max()
    np.testing.assert_allclose(f @ f.T, v.T @ v, atol=1e-10)


def test_deviations_beyond_64_bits_are_null():
    model = whitening.Whitening(1 << 31, (0, 0), np.empty(0), np.empty((2, 0)), 0.0)
    assert model.deviations(np.array([[1, 0], [3, 1]])) == [1 << 62, None]
