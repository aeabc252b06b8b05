"""Mean silhouettes with plain Euclidean distance.

The exact form needs the distance of every pair of points, so points are dealt into
tiles and every pair of tiles is met once: one block of distances, found by a matrix
product, serves the points of both tiles and all labellings at the same time.  What
leaves a pair is, for each point, the sum of its distances to every cluster.

The sampled form sends a sample of bounded size to all points instead and needs one pass.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.vectors import collect_partials, matrix
from ..sources.sinks import materialize

#: A task holds two tiles; every point is sent once for each tile, so few large ones move less.
TILE_POINTS = 65536
#: Few points are still dealt into this many tiles, so that several tasks share the work.
LEAST_TILES = 12
#: Distances are found in blocks of so many rows and columns, which stay in a core's cache.
ROWS = 256
COLUMNS = 512


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Euclidean distances by a matrix product; those too short for it are taken apart."""
    lengths, others = np.einsum("nd,nd->n", x, x)[:, None], np.einsum("nd,nd->n", y, y)[:, None]
    squares = np.hstack([-2 * x, lengths, np.ones_like(lengths)]) @ np.hstack([y, np.ones_like(others), others]).T
    # Points this close are about equally far from the origin, so one of the two lengths is enough.
    near = np.nonzero(squares <= 2.1e-6 * lengths)
    for part in range(0, len(near[0]), 1 << 16):
        i, j = near[0][part:part + (1 << 16)], near[1][part:part + (1 << 16)]
        squares[i, j] = ((x[i] - y[j]) ** 2).sum(1)
    return np.sqrt(squares, out=squares)


class Clusters:
    """The clusters of several labellings side by side, one column each."""

    def __init__(self, sizes: list[dict[int, int]]):
        self.labels = [np.array(sorted(own)) for own in sizes]
        self.firsts = np.cumsum([0] + [len(own) for own in sizes])
        self.sizes = np.array([own[label] for own in sizes for label in sorted(own)], float)

    def columns(self, labels: np.ndarray) -> np.ndarray:
        """The columns that points with these labels (one for each labelling) belong to."""
        return np.stack([first + np.searchsorted(own, labels[:, j])
                         for j, (own, first) in enumerate(zip(self.labels, self.firsts))], 1)

    def members(self, labels: np.ndarray) -> np.ndarray:
        """A row per point with a 1 in each of its columns."""
        held = np.zeros((len(labels), len(self.sizes)))
        np.put_along_axis(held, self.columns(labels), 1.0, 1)
        return held

    def scores(self, labels: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Each point's silhouette in each labelling, from its summed distances to all clusters."""
        found = np.zeros(labels.shape)
        columns = self.columns(labels)
        rows = np.arange(len(labels))
        for j, (low, high) in enumerate(zip(self.firsts, self.firsts[1:])):
            own = columns[:, j]
            within = sums[rows, own] / np.maximum(self.sizes[own] - 1, 1)
            others = sums[:, low:high] / self.sizes[low:high]
            others[rows, own - low] = np.inf
            nearest = others.min(1)
            longest = np.maximum(within, nearest)
            scored = (self.sizes[own] > 1) & (longest > 0)
            found[scored, j] = (nearest - within)[scored] / longest[scored]
        return found


def mean_silhouettes(points: DataFrame, sizes: list[dict[int, int]], dim: int) -> list[float]:
    """The mean silhouette of every labelling of ``(id, labels array<int>, x)`` points.

    ``sizes`` gives each labelling's clusters (two or more) with their point counts.
    """
    clusters = Clusters(sizes)
    count = int(clusters.sizes[:clusters.firsts[1]].sum())
    tiles = max(LEAST_TILES, math.ceil(count / TILE_POINTS))
    own = F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    dealt = points.select("id", "labels", "x", own.alias("tile"), others.alias("other")).withColumn(
        "pair", F.array_sort(F.array("tile", "other")))
    width = len(clusters.sizes)

    def meet(pdf: pd.DataFrame) -> pd.DataFrame:
        low, high = pdf["pair"].iloc[0]
        first, second = pdf[pdf["tile"] == low], pdf[pdf["tile"] == high]
        sides = (first,) if low == high else (first, second)
        x, y = matrix(first["x"], dim), matrix(second["x"], dim)
        held, met = (clusters.members(np.vstack(side["labels"])) if len(side) else np.zeros((0, width))
                     for side in (first, second))
        sums = [np.zeros((len(side), width)) for side in sides]
        for column in range(0, len(y), COLUMNS):
            to = slice(column, column + COLUMNS)
            for row in range(0, len(x), ROWS):
                at = slice(row, row + ROWS)
                block = distances(x[at], y[to])
                sums[0][at] += block @ met[to]
                if low != high:
                    sums[1][to] += block.T @ held[at]
        return pd.DataFrame({"id": np.concatenate([side["id"].to_numpy() for side in sides]),
                             "labels": [labels for side in sides for labels in side["labels"]],
                             "sums": list(np.vstack(sums))})

    schema = f"id {points.schema['id'].dataType.simpleString()}, labels array<int>, sums array<double>"
    total = (dealt.groupBy("pair").applyInPandas(meet, schema).groupBy("id")
                  .agg(F.first("labels").alias("labels"), *(F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)))
                  .select("labels", F.array(*(f"s{i}" for i in range(width))).alias("sums")))

    def score(pdf: pd.DataFrame) -> dict[str, np.ndarray]:
        return {"s": clusters.scores(np.vstack(pdf["labels"]), matrix(pdf["sums"], width)).sum(0)}

    # Stored first: counting the partitions of the sums already computes every distance.
    return (collect_partials(materialize(total), score)["s"] / count).tolist()


def sampled_silhouette(points: DataFrame, sample: pd.DataFrame, sizes: dict[int, int], dim: int) -> float:
    """The mean silhouette of the ``sample`` (its ``label`` and ``x``) against all ``(id, label, x)`` points."""
    clusters = Clusters([sizes])
    chosen = matrix(sample["x"], dim)

    def fn(pdf: pd.DataFrame) -> dict[str, np.ndarray]:
        x, held = matrix(pdf["x"], dim), clusters.members(pdf["label"].to_numpy()[:, None])
        sums = np.zeros((len(chosen), len(clusters.sizes)))
        for start in range(0, len(x), ROWS):
            sums += distances(chosen, x[start:start + ROWS]) @ held[start:start + ROWS]
        return {"s": sums.reshape(-1)}

    sums = collect_partials(points, fn)["s"].reshape(len(chosen), -1)
    return float(clusters.scores(sample["label"].to_numpy()[:, None], sums).mean())
