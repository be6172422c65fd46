"""Whitening against numpy's eigenvalues of the whole covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from promolens.llm import whitening
from promolens.llm.spectra import Spectrum


@pytest.mark.parametrize("vectors", [
    np.random.default_rng(1).normal(size=(400, 12)) * np.arange(1, 13) + 1e6,
    np.random.default_rng(2).integers(0, 3, (60, 5)).astype(float),
    np.repeat(np.random.default_rng(3).normal(size=(80, 2)), 3, axis=1),
    np.ones((20, 4)), np.ones((1, 3)), np.random.default_rng(4).normal(size=(9, 1))],
    ids=["far from zero", "whole numbers", "repeated dimensions", "all equal", "one vector", "one dimension"])
def test_spectra_of_parts_give_the_scatter_of_all(vectors):
    parts = []
    for part in np.array_split(vectors, min(3, len(vectors))):
        parts.append(Spectrum.empty(part[0]))
        for block in (part[:1], part[1:4], part[4:]):  # one vector, fewer than dimensions, and many
            if len(block):
                parts[-1].add(block)
    for other in parts[1:]:
        parts[0].merge(other)
    found, centred = parts[0], vectors - vectors.mean(axis=0)
    assert np.allclose(found.directions.T @ found.directions, np.eye(vectors.shape[1]), atol=1e-12)
    scatter = centred.T @ centred
    assert np.allclose(found.directions * found.values @ found.directions.T, scatter, atol=1e-9 * max(1, scatter.max()))


def test_report_of_whole_numbers(spark):
    """Made-up vectors with unusable ones, a repeated row and one of another length among them."""
    x = np.random.default_rng(5).integers(-40, 40, (300, 6)) * np.arange(1, 7) + 1_000_000
    rows = [(i, v) for i, v in enumerate(x.tolist())] + [(7, x[7].tolist())]
    odd = [(900, None), (901, [1, 2, None, 4, 5, 6]), (902, [1, 2]), (903, []), (None, x[0].tolist())]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<long>").repartition(20)
    got = whitening.whitening_report(vectors, 4).collect()
    x = np.array([v for _, v in rows] + [x[0].tolist()])
    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    white = (x - sums / n) @ directions[:, :4] / np.sqrt(values[:4])
    assert len(got) == 4 * n
    by_key = {(r.vec_id, r.component): r for r in got}
    for k in range(4):
        ours = np.array([by_key[i, k + 1].whitened for i in range(300)])
        assert min(abs(ours - white[:300, k]).max(), abs(ours + white[:300, k]).max()) < 1e-9
    for r in got:
        assert r.n == n and r.identity_error < 1e-9 and abs(r.explained - values[r.component - 1] / values.sum()) < 1e-12
        if r.vec_id is not None:
            assert r.deviation == sum((n * int(v) - int(s)) ** 2 for v, s in zip(x[r.vec_id], sums))


def test_tables_without_anything_to_whiten(spark):
    schema = "vec_id long, embedding array<double>, n long"
    assert whitening.whitening_report(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whitening_report(spark.createDataFrame([(1, [float("nan")], 1), (2, None, 1)], schema)).count() == 0
    assert whitening.whitening_report(spark.createDataFrame([(1, [2.0, 3.0], 1)] * 3, schema)).count() == 0
