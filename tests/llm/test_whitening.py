"""Whitening against numpy's own eigenvectors, on built vectors."""

from __future__ import annotations

import numpy as np
import pytest

from streamtherm.llm.whitening import Spectrum, fit_whitening, identity_error, whiten


def scatter(rows: np.ndarray) -> np.ndarray:
    apart = rows - rows.mean(axis=0)
    return apart.T @ apart


@pytest.mark.parametrize("rows", [
    np.random.default_rng(1).normal(size=(300, 12)) * np.arange(1, 13) + 1e6,
    np.random.default_rng(2).integers(0, 3, (200, 8)).astype(float),
    np.repeat(np.eye(6), 5, axis=0),  # equal eigenvalues
    np.outer(np.arange(40.0), np.ones(5)),  # one direction
    np.full((30, 4), 7.0),  # no variance
])
def test_updates_and_merges_give_the_scatter_matrix(rows):
    whole = Spectrum(rows.shape[1])
    for part in np.array_split(rows, 3):
        other = Spectrum(rows.shape[1])
        for row in part:
            other.add(row)
        whole.merge(other)
    wanted = scatter(rows)
    tolerance = 1e-10 * max(np.abs(wanted).max(), 1)
    assert np.abs(whole.axes * whole.values @ whole.axes.T - wanted).max() < tolerance
    assert np.abs(whole.axes.T @ whole.axes - np.eye(len(whole.values))).max(initial=0) < 1e-12


def test_whitened_vectors_equal_those_of_numpy(spark):
    rows = np.floor(np.random.default_rng(3).normal(size=(500, 10)) * np.arange(1, 11) * 9) + 1e6
    # odd rows: no vector, a gap in one, no number, an infinite entry
    odd = [(-1, None), (-2, [1.0, None]), (-3, [float("nan")] * 10), (-4, [float("inf")] * 10)]
    frame = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)] + odd,
                                  "whitened long, vector array<double>").withColumnRenamed("whitened", "id")
    whitening = fit_whitening(frame.repartition(20), 4)
    got = {r.id: r.whitened for r in whiten(frame, whitening).collect()}
    assert [got[i] for i, _ in odd] == [None] * 4
    values, axes = np.linalg.eigh(scatter(rows) / len(rows))
    wanted = (rows - rows.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.array([got[i] for i in range(len(rows))])
    assert np.abs(np.abs(found) - np.abs(wanted)).max() < 1e-9
    assert np.abs(whitening.explained - values[::-1][:4] / values.sum()).max() < 1e-12
    assert identity_error(frame, whitening) < 1e-12


def test_short_equal_and_missing_vectors(spark):
    rows = [([2.0],), ([2.0, 0.0],), ([0.0, 4.0],), ([],)]
    frame = spark.createDataFrame(rows, "vector array<double>")
    found = [r.whitened for r in whiten(frame, fit_whitening(frame, 9)).collect()]
    assert [len(x) for x in found] == [2, 2, 2, 2] and np.allclose(found[0], found[1])
    same = spark.createDataFrame([([3.0, 1.0],)] * 5, "vector array<double>")
    assert [r.whitened for r in whiten(same, fit_whitening(same, 2)).collect()] == [[]] * 5
    none = frame.limit(0)
    assert whiten(none, fit_whitening(none, 2)).count() == 0 and identity_error(none, fit_whitening(none, 2)) == 0
