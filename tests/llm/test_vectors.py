"""Near-duplicate vectors on small made-up rows against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from shoplens.llm import vectors


def brute_links(ids, rows):
    unit = rows / np.sqrt(np.square(rows).sum(axis=1, keepdims=True))
    linked = (unit @ unit.T >= 0.95) & ~np.eye(len(rows), dtype=bool)
    label = np.array(ids)
    while True:
        low = np.array([min([label[i], *label[linked[i]]]) for i in range(len(rows))])
        if (low == label).all():
            return {i: (int(n), int(part)) for i, n, part in zip(ids, linked.sum(axis=1), label)}
        label = low


def made_up_vectors(seed: int) -> np.ndarray:
    """Clusters of different width, chains of near vectors, copies, and vectors without company."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 1, (9, 12))
    spread = np.repeat([0.02, 0.1, 0.2], 3)
    clusters = np.concatenate([c + rng.normal(0, s, (30, 12)) for c, s in zip(centres, spread)])
    angle = np.arange(40) * 0.25
    chain = np.zeros((40, 12))
    chain[:, 0], chain[:, 1], chain[:, 2] = np.cos(angle), np.sin(angle), angle / 20
    return np.concatenate([clusters, chain, np.repeat(centres[:1], 20, axis=0), rng.normal(0, 1, (80, 12))]).astype(np.float32).astype(float)


@pytest.mark.parametrize("tile_values", [600, 1 << 19])
def test_links_equal_brute_force(spark, monkeypatch, tile_values):
    monkeypatch.setattr(vectors, "TILE_VALUES", tile_values)
    monkeypatch.setattr(vectors, "STRIPE", 16)
    rows = made_up_vectors(4)
    ids = np.random.default_rng(1).permutation(len(rows)).tolist()
    odd = [(9001, None), (9002, [0.0] * 12), (9003, [float("nan")] + [1.0] * 11), (9004, [None] + [1.0] * 11), (9005, []),
           (9006, [1.0, 2.0]), (9007, [2.0, 4.0]), (9008, [1e38] * 5), (None, rows[0].tolist())]
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in zip(ids, rows)] + [(*o, 0) for o in odd],
                                  "vec_id long, embedding array<float>, row int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(table).collect()}
    expected = brute_links(ids, rows) | {i: (0, i) for i, _ in odd}
    expected |= {9006: (1, 9006), 9007: (1, 9006)}
    assert found == expected


def test_far_cells_are_not_compared(spark):
    # Ten tight clusters in different directions: nearly all pairs of cells lie apart.
    rng = np.random.default_rng(3)
    rows = np.concatenate([np.eye(16)[i] + rng.normal(0, 0.01, (100, 16)) for i in range(10)])
    unit = rows / np.sqrt(np.square(rows).sum(axis=1, keepdims=True))
    space = vectors.Space(unit, 16)
    leading = space.leading(unit)
    cell = space.cells(leading)
    table = spark.createDataFrame([(16, int(c), int((cell == c).sum()), leading[cell == c].min(axis=0).tolist(), leading[cell == c].max(axis=0).tolist())
                                   for c in set(cell)], "size int, cell int, n long, low array<double>, high array<double>")
    compared = {(a, b) for _, a, b, _, _ in vectors._touching(table)}
    linked = np.nonzero(unit @ unit.T >= 0.95)
    assert {(int(cell[i]), int(cell[j])) for i, j in zip(*linked)} <= compared
    assert len(compared) < len(set(cell)) ** 2 / 2


def test_repeated_rows_and_empty_table(spark):
    table = spark.createDataFrame([(5, [1.0, 0.0]), (5, [1.0, 0.0]), (3, [1.0, 0.01]), (4, [0.0, 1.0])], "vec_id long, embedding array<double>")
    found = sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in vectors.near_vectors(table).collect())
    assert found == [(3, 2, 3, True), (4, 0, 4, True), (5, 2, 3, False), (5, 2, 3, False)]
    assert vectors.near_vectors(table.limit(0)).count() == 0
