"""Whitened embeddings against a dense eigendecomposition."""

import numpy as np
import pytest

from shopstream.llm import whitening
from shopstream.llm.spectrum import Spectrum

SCHEMA = "vec_id bigint, embedding array<float>, x string, component string"


@pytest.mark.parametrize("width, rows, change", [
    (1, 9, None), (12, 5, None), (12, 900, None), (6, 50, lambda x: x * 0 + 7),
    (8, 300, lambda x: x[:, [0, 1, 2, 2, 4, 4, 4, 7]]), (9, 400, lambda x: x * 10 ** np.arange(9))])
def test_merged_spectra_equal_the_whole_scatter(width, rows, change):
    x = np.random.default_rng(4).integers(-90, 90, (rows, width))
    x = x if change is None else change(x)
    halves = [Spectrum.empty(width), Spectrum.empty(width)]
    for row in x[:rows // 2]:
        halves[0].add_rows(row[None, :])  # one update for each row
    halves[1].add_rows(x[rows // 2:])  # as many updates as dimensions
    halves[0].merge(halves[1])
    centred = x - x.mean(0)
    scatter, found = centred.T @ centred, halves[0]
    size = max(1, np.abs(scatter).max())
    assert np.abs(found.vectors @ np.diag(found.values) @ found.vectors.T - scatter).max() < 1e-11 * size
    assert np.abs(found.vectors.T @ found.vectors - np.eye(width)).max() < 1e-12
    assert found.count == rows and (found.sums == x.sum(0)).all()


def test_whitening_equals_a_dense_decomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MERGED_AT_ONCE", 2)
    rng = np.random.default_rng(1)
    vectors = (rng.normal(0, 1, (300, 6)) * [5, 4, 3, 2, 1, 1]).astype(np.float32)
    vectors[200:] = vectors[0]  # a third are copies
    odd = [(900, None), (901, [None] * 6), (902, [1.0] * 5 + [float("nan")]), (903, [float("-inf")] * 6)]
    rows = [(i, v.tolist(), "own", "column") for i, v in enumerate(vectors)] + [(i, v, None, None) for i, v in odd]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(7)).orderBy("vec_id", "component").collect()
    x = np.floor(vectors.astype(float) * 256).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, basis = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - sums / n) @ basis[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.array([r.whitened for r in got]).reshape(-1, 4)
    assert np.abs(found * np.sign((found * want).sum(0)) - want).max() < 1e-9
    assert [r.vec_id for r in got] == [i for i in range(300) for _ in range(4)]
    assert {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9
    assert [r.deviation for r in got[::4]] == ((n * x - sums) ** 2).sum(1).tolist()
    assert np.allclose([r.explained for r in got[:4]], values[::-1][:4] / values.sum())


def test_vectors_without_variance_and_of_other_lengths(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id bigint, embedding array<float>")
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained) for r in whitening.whiten(same).where("vec_id = 1").collect()] == [(1, 1, 0, 0, 0), (2, 1, 0, 0, 0)]
    short = spark.createDataFrame([(1, [1.0]), (None, [0.0, 2.0]), (3, [])], "vec_id bigint, embedding array<float>")
    assert whitening.whiten(short).count() == 6
    far = spark.createDataFrame([(1, [1e12]), (2, [0.0])], "vec_id bigint, embedding array<float>")
    assert {r.deviation for r in whitening.whiten(far).collect()} == {None}
    assert whitening.whiten(same.where("false")).collect() == []
