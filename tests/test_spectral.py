"""Singular vectors found block by block equal NumPy's."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlens.operators import cocluster as CC
from playlens.operators import spectral


def scaled(counts):
    rows, columns = counts.sum(1), counts.sum(0)
    return counts / np.sqrt(np.outer(rows, columns)), np.sqrt(columns / counts.sum())


@pytest.mark.parametrize("most", [spectral.MOST, 34])
def test_equals_dense_decomposition(spark, monkeypatch, most):
    """A matrix without clear blocks, also when the basis must be condensed again and again."""
    monkeypatch.setattr(spectral, "MOST", most)
    monkeypatch.setattr(spectral, "TOLERANCE", 1e-6)
    rng = np.random.default_rng(3)
    counts = rng.poisson(0.3, (90, 70)) + (rng.random((90, 70)) < 0.02) * 9 + np.eye(90, 70)
    counts[70:, 0] += 1
    dense, first = scaled(counts)
    cells = spark.createDataFrame([(int(u), int(a), float(dense[u, a])) for u, a in zip(*np.nonzero(counts))],
                                  "u long, a long, an double")
    columns = spark.createDataFrame([(a, float(first[a]), f"n{a}") for a in range(70)], "a long, first double, name string")
    vectors, values = spectral.singular_vectors(cells, columns, 3)
    _, expected, right = np.linalg.svd(dense)
    assert values == pytest.approx(expected[1:4], rel=1e-8)
    found = np.array([row["v"] for row in vectors.orderBy("a").collect()])
    assert np.abs(right[1:4] @ found) == pytest.approx(np.eye(3), abs=1e-3)


def test_separate_parts_are_told_apart(spark):
    """Two groups without a common play: the leading singular value occurs twice."""
    rows = [(f"u{part}{u}", f"a{part}{a}", 1 + (u + a) % 3) for part in range(2) for u in range(8) for a in range(6)]
    fit = CC.cocluster_fit(spark.createDataFrame(rows, "user_id string, artist string, play_count long"), k=2)
    assert fit.where(F.substring("id", 2, 1).cast("int") != F.col("bicluster")).count() == 0
    assert fit.count() == 28


def test_more_groups_than_points_is_an_error(spark):
    cells = spark.createDataFrame([("u1", "a", 1)], "user_id string, artist string, play_count long")
    with pytest.raises(ValueError, match="distinct points"):
        CC.cocluster_fit(cells, k=4)


def test_too_few_artists_for_the_embedding(spark):
    rows = [("u1", "a", 1), ("u2", "a", 2), ("u3", "b", 1)]
    fit = CC.cocluster_fit(spark.createDataFrame(rows, "user_id string, artist string, play_count long"), k=2)
    assert {row["id"]: row["bicluster"] for row in fit.collect()} == {"u1": 0, "u2": 0, "a": 0, "u3": 1, "b": 1}


def test_a_multiplication_moves_columns_not_cells(spark):
    """However many rows there are, each block gets and returns one entry a column."""
    dense = np.random.default_rng(5).random((600, 7)) + 0.1
    cells = spark.createDataFrame([(u, a, float(dense[u, a])) for u in range(600) for a in range(7)], "u long, a long, an double")
    vectors = np.random.default_rng(6).random((7, 2))
    sent = spark.createDataFrame([(a, vectors[a].tolist()) for a in range(7)], "a long, v array<double>")
    blocks = spectral.RowBlocks(cells)
    assert blocks.places.select(F.explode("blocks")).count() == 7 * spectral.LEAST_BLOCKS
    there = {row["u"]: row["w"] for row in blocks.times(sent, 2).collect()}
    assert np.array([there[u] for u in range(600)]) == pytest.approx(dense @ vectors)
    back = {row["a"]: row["w"] for row in blocks.there_and_back(sent, 2).collect()}
    assert np.array([back[a] for a in range(7)]) == pytest.approx(dense.T @ dense @ vectors)
    blocks.unpersist()
