"""Near-duplicate vectors against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from streamtherm.llm import near_vectors as module
from streamtherm.llm.near_vectors import hadamard, near_vectors


def all_pairs(rows: list[tuple], threshold: float) -> dict[int, tuple[int, int]]:
    """Links and smallest connected id of each row, by brute force; ids are unique."""
    usable = [(i, label, np.array(v, float) / np.abs(v).max()) for i, label, v in rows
              if label is not None and v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    near = {i: [] for i, _, _ in rows}
    for k, (i, label, v) in enumerate(usable):
        for j, other, w in usable[:k]:
            size = max(len(v), len(w))
            v2, w2 = np.pad(v, (0, size - len(v))), np.pad(w, (0, size - len(w)))
            if label == other and v2 @ w2 / np.linalg.norm(v2) / np.linalg.norm(w2) >= threshold:
                near[i].append(j)
                near[j].append(i)
    low = {i: i for i in near}
    for i in sorted(near):
        todo = [i] if low[i] == i else []
        while todo:
            for j in near[todo.pop()]:
                if low[j] > i:
                    low[j] = i
                    todo.append(j)
    return {i: (len(near[i]), low[i]) for i in near}


@pytest.mark.parametrize("functions", [1, 2])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, functions):
    monkeypatch.setattr(module, "BLOCK_VECTORS", 30)
    monkeypatch.setattr(module, "TASK_ROWS", 300)
    monkeypatch.setattr(module, "BUCKET_VECTORS", 2_000 if functions == 1 else 1)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(40, 24))
    rows = [(i, int(i % 3), c.tolist()) for i, c in enumerate(centres)]
    for k in range(260):  # near and exact copies, a third of them of one vector
        centre = 0 if k % 3 == 0 else int(draw.integers(40))
        noise = draw.normal(size=24) * draw.choice([0, 0.05, 0.25])
        rows.append((100 + k, centre % 3, (centres[centre] * draw.choice([1, 7]) + noise).tolist()))
    rows += [(900, None, rows[0][2]), (901, 0, None), (902, 0, [0.0] * 24), (903, 0, [float("nan")] * 24), (904, 0, []),
             (905, 0, [None, 1.0]), (906, 1, [1e-200, 0.0]), (907, 1, [3e200]), (908, 2, [3.0])]
    frame = spark.createDataFrame(rows, "id long, label int, vector array<double>")
    got = {r.id: (r.n_links, r.component_id) for r in near_vectors(frame, 0.93, 1e-9).collect()}
    assert got == all_pairs(rows, 0.93)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(5, "a", [1.0, 2.0]), (5, "a", [1.0, 2.0]), (3, "a", [2.0, 4.0]), (1, "b", [1.0, 2.0])]
    frame = spark.createDataFrame(rows, "id long, label string, vector array<float>")
    assert sorted(map(tuple, near_vectors(frame).collect())) == [(1, 0, 1), (3, 2, 3), (5, 2, 3), (5, 2, 3)]
    assert near_vectors(frame.limit(0)).count() == 0


def test_hadamard_keeps_products():
    rows = np.random.default_rng(0).normal(size=(5, 16))
    assert np.allclose(hadamard(rows) @ hadamard(rows).T, rows @ rows.T)
    assert np.allclose(hadamard(hadamard(rows)), rows)
