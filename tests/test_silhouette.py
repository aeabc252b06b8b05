"""Silhouettes by tile pairs equal those from all distances."""

import numpy as np
import pytest

from playlens.operators import silhouette
from playlens.operators.metrics import mean_silhouette
from playlens.operators.silhouette import distances, mean_silhouettes


def plain(x, labels):
    far = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    scores = []
    for i, own in enumerate(labels):
        means = {label: far[i, labels == label].sum() / ((labels == label).sum() - (label == own) or 1) for label in set(labels)}
        within, nearest = means.pop(own), min(means.values())
        alone = (labels == own).sum() == 1
        scores.append(0.0 if alone or max(within, nearest) == 0 else (nearest - within) / max(within, nearest))
    return np.mean(scores)


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 3)) + rng.integers(0, 3, (400, 1)) * 4 + 1000
    x[50:90] = x[50]
    labels = np.stack([rng.integers(0, 3, 400) * 2, (x[:, 0] > 1004).astype(int), np.arange(400) % 7], 1)
    labels[0, 0] = 9
    return x, labels


def test_several_labellings_at_once(spark, data):
    x, labels = data
    points = spark.createDataFrame([(f"p{i}", labels[i].tolist(), x[i].tolist()) for i in range(400)],
                                   "id string, labels array<int>, x array<double>").repartition(3)
    sizes = [dict(zip(*map(np.ndarray.tolist, np.unique(own, return_counts=True)))) for own in labels.T]
    assert mean_silhouettes(points, sizes, 3) == pytest.approx([plain(x, own) for own in labels.T], abs=1e-9)


def test_sample_is_scored_against_all_points(spark, data):
    x, labels = data
    points = spark.createDataFrame([(f"p{i}", int(labels[i, 1]), x[i].tolist()) for i in range(400)],
                                   "id string, label int, x array<double>")
    exact, n = mean_silhouette(points)
    assert n == 400 and exact == pytest.approx(plain(x, labels[:, 1]), abs=1e-9)
    nearly, n = mean_silhouette(points, sample=399)
    assert n == 399 and nearly == pytest.approx(exact, abs=0.01)


def test_short_distances_keep_their_digits(monkeypatch):
    monkeypatch.setattr(silhouette, "ROWS", 3)
    x = np.array([[1e6, 1.0], [1e6, 1.0], [1e6, 1.001], [0.0, 0.0], [5.0, 1e-9]])
    assert distances(x, x) == pytest.approx(np.sqrt(((x[:, None] - x[None]) ** 2).sum(2)), rel=1e-9, abs=0)


def test_every_pair_of_tiles_meets_once(spark, data, monkeypatch):
    x, labels = data
    met = spark.sparkContext.accumulator(0)

    class Counted(silhouette.Clusters):
        def members(self, labels):
            met.add(1)
            return super().members(labels)

    monkeypatch.setattr(silhouette, "Clusters", Counted)
    points = spark.createDataFrame([(f"p{i}", [int(labels[i, 2])], x[i].tolist()) for i in range(400)],
                                   "id string, labels array<int>, x array<double>")
    sizes = [dict(zip(*map(np.ndarray.tolist, np.unique(labels[:, 2], return_counts=True))))]
    assert mean_silhouettes(points, sizes, 3) == pytest.approx([plain(x, labels[:, 2])], abs=1e-9)
    tiles = silhouette.LEAST_TILES
    assert met.value <= tiles * (tiles + 1)  # once for each side of a pair
