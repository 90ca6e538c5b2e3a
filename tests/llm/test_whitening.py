"""Whitening against numpy's eigenvectors. All vectors are made up for the tests."""

import numpy as np
import pytest

from wordmill.llm import whitening


def _table(spark, rows):
    return spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, vector int").repartition(3)


def _expected(x, k=8):
    x = np.array(x, np.float32).astype(float)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(-values)[:k]
    return x - x.mean(axis=0), values[order], vectors[:, order]


def _fitted(spark, x):
    return whitening.fit_whitening(whitening.usable_vectors(_table(spark, enumerate(x)), "vec_id", "embedding"))


@pytest.mark.parametrize("spectrum", [np.ones(12), 0.5 ** np.arange(12), np.repeat([9.0, 3.0, 1.0], 4)])
def test_components_equal_eigenvectors(spark, spectrum):
    x = (np.random.default_rng(3).normal(size=(300, 12)) * spectrum + 70).tolist()
    centred, values, vectors = _expected(x)
    fitted = _fitted(spark, x)
    assert np.allclose(fitted.deviations**2, values, rtol=1e-9) and np.allclose(fitted.explained, values / centred.var(axis=0).sum(), rtol=1e-9)
    assert np.allclose(np.abs(np.sum(fitted.components.T * vectors, axis=0)), 1, atol=1e-9)
    got = {r.vec_id: r.whitened for r in whitening.whiten_vectors(_table(spark, enumerate(x))).collect()}
    want = centred @ vectors / np.sqrt(values)
    signs = np.sign(np.sum(fitted.components.T * vectors, axis=0))
    assert np.allclose([got[i] for i in range(300)], want * signs, atol=1e-7)


def test_components_of_equal_variance_are_all_found(spark):
    x = np.vstack([np.eye(10), -np.eye(10)]) * np.repeat([4, 3, 1], [3, 4, 3])  # variances repeat exactly
    fitted = _fitted(spark, x.tolist())
    assert np.allclose(fitted.deviations**2 * 20, np.repeat([32, 18, 2], [3, 4, 1]))
    assert np.allclose(fitted.components @ fitted.components.T, np.eye(8), atol=1e-12)


def test_fewer_components_than_asked_for(spark):
    line = [[float(i), 2.0 * i, 5.0] for i in range(10)]
    odd = [(None, None), (1, []), (2, [1.0, None, 2.0]), (3, [1.0, float("nan"), 2.0]), (4, [float("inf"), 0.0, 0.0]), (5, [1.0])]
    got = whitening.whiten_vectors(_table(spark, [*((7, v) for v in line), *odd])).collect()
    assert len(got) == 10 and np.allclose(sorted(abs(r.whitened[0]) for r in got), np.repeat([0.5, 1.5, 2.5, 3.5, 4.5], 2) / np.std(range(10)))
    assert {len(r.whitened) for r in got} == {1}
    assert [r.whitened for r in whitening.whiten_vectors(_table(spark, [(1, [3.0, 4.0])] * 2)).collect()] == [[], []]
    assert whitening.whiten_vectors(_table(spark, odd[:1])).collect() == []


def test_whitened_embeddings(spark, sf0001):
    got = whitening.whitened_embeddings(spark, sf0001).toPandas()
    rows = spark.read.parquet(f"{sf0001}/embeddings.parquet").select("vec_id", "embedding").toPandas().set_index("vec_id")["embedding"]
    x = np.floor(1024 * np.stack(rows).astype(float)).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    assert len(got) == 8 * n and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    exact = dict(zip(rows.index, ((n * x - sums) ** 2).sum(axis=1).tolist()))
    assert (got["deviation"] == got["vec_id"].map(exact)).all()
    assert np.allclose(got.groupby("component")["whitened"].agg(lambda w: np.mean(w**2)), 1)
