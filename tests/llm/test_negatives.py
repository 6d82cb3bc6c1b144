"""Hard negatives against a plain version that scores every row."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import negatives
from fleetlens.llm.negatives import bounds, hard_negatives, hilbert, to_read


def plain(rows, every, positives=5, count=3):
    """All rows scored for each anchor; ``rows`` are (id, label, vector) with sound values."""
    ids = np.array([r[0] for r in rows])
    labels = np.array([r[1] for r in rows])
    vectors = np.floor(256 * np.array([r[2] for r in rows], np.float32).astype(float)).astype(np.int64)
    out = []
    for a in np.flatnonzero(ids % every == 0):
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        same = [i for i in order if labels[i] == labels[a] and i != a][:positives]
        for p in same:
            fit = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]][:count]
            out += [(ids[a], ids[p], k, ids[i], scores[p], scores[i]) for k, i in enumerate(fit, 1)]
    return sorted(tuple(map(int, r)) for r in out)


def found(spark, rows, every=5):
    df = spark.createDataFrame([(*r, "x", 0.5) for r in rows], "vec_id long, label int, embedding array<float>, place string, score double")
    return sorted(tuple(r) for r in hard_negatives(df.repartition(4), F.col("vec_id") % every == 0).collect())


@pytest.mark.parametrize("scale", [1, 100, 10_000])
def test_equals_scoring_all_rows(spark, monkeypatch, scale):
    monkeypatch.setattr(negatives, "BLOCK", 16)
    monkeypatch.setattr(negatives, "ANCHORS", 8)
    monkeypatch.setattr(negatives, "ZONES", 6)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 10))
    rows = [(i, int(rng.integers(3)), (scale * (centres[i % 6] + 0.2 * rng.normal(size=10))).tolist()) for i in range(300)]
    rows += [(i, i % 2, rows[0][2]) for i in range(300, 400)]
    assert found(spark, rows) == plain(rows, 5)


def test_odd_rows(spark):
    one, two = [1.0, 0.0], [0.6, 0.1]
    rows = [(0, 1, one), (5, 1, one), (1, 2, two), (2, 2, two), (3, 2, [0.1, 0.0]), (6, 3, [-1.0, 0.0])]
    odd = [
        (7, None, one), (8, 2, None), (9, 2, []), (11, 2, [1.0, None]), (12, 2, [float("nan"), 1.0]), (13, 2, [float("inf"), 0.0]),
        (14, 2, [0.7]), (None, 2, two), (1, 2, two), (15, 2, [3e38, 0.0]),
    ]
    assert found(spark, rows + odd) == plain(rows, 5) != []
    assert found(spark, []) == found(spark, odd[:2]) == []
    assert found(spark, [(0, 1, one)]) == []


def test_bounds_hold_and_leave_blocks_out():
    rng = np.random.default_rng(3)
    rows, anchors = rng.integers(-99, 99, (50, 7)), rng.integers(-99, 99, (9, 7))
    least, greatest = bounds(anchors, rows.min(axis=0)[None], rows.max(axis=0)[None])
    scores = anchors @ rows.T
    assert (least[:, 0] <= scores.min(axis=1)).all() and (scores.max(axis=1) <= greatest[:, 0]).all()
    read = to_read(np.array([[5.0, 1.0, -9.0]]), np.array([[9.0, 4.0, 20.0]]), np.array([3, 9, 9]), np.array([0]), np.array([10]), 3)
    assert read.tolist() == [[True, False, True]]


def test_hilbert_steps_to_a_neighbour():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    place = hilbert(cells, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()
