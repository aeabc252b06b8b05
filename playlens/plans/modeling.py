"""Model inputs and fitted models as DataFrames.

The model input is the standardised feature table as ``(id, x)`` points:
the eleven model features (age left out when no listener has one), listeners
with any other missing value left out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.vectors import to_points
from ..operators import features as FE
from ..operators import kmeans as KM
from ..operators import metrics as M


@dataclass
class ModelInput:
    points: DataFrame          # (id, x)
    columns: list[str]         # features used, in order
    stats: dict                # per feature mean / sd / min / max of the raw values


def model_columns(stats: dict, columns: list[str] = FE.MODEL_FEATURES) -> list[str]:
    return [c for c in columns if not (c == "age" and stats[c]["mean"] is None)]


def model_input(features: DataFrame, columns: list[str] = FE.MODEL_FEATURES) -> ModelInput:
    stats = FE.feature_stats(features, columns)
    used = model_columns(stats, columns)
    scaled = FE.scale_standard(features, used, stats)
    complete = scaled.dropna(subset=used)
    return ModelInput(to_points(complete, "user_id", used), used, stats)


def labelled_points(points: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Points joined to labels by id (both present): ``(id, label, x)``."""
    lab = labels.select(F.col("user_id").alias("id"), F.col(label_col).cast("int").alias("label"))
    return points.join(lab, "id").select("id", "label", "x")


@dataclass
class KMeansModel:
    labels: DataFrame          # (id, cluster)
    centres: np.ndarray        # k x d, in label order
    inertia: float
    columns: list[str]

    def centres_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(int(c), f, float(self.centres[c, j])) for c in range(len(self.centres))
                for j, f in enumerate(self.columns)]
        return spark.createDataFrame(rows, "cluster int, feature string, value double")


def fit_kmeans(points: DataFrame, columns: list[str], k: int = 5, n_starts: int = 10,
               max_iter: int = 300, seed: int = 42) -> KMeansModel:
    labelled, fit = KM.fit_one(points, k, n_starts, max_iter, seed)
    labels, centres = KM.labels_of(labelled, fit)
    return KMeansModel(labels=labels, centres=centres, inertia=fit.inertia, columns=columns)


def sweep(points: DataFrame, ks: list[int], n_starts: int = 10, max_iter: int = 300,
          seed: int = 42) -> list[dict]:
    """Inertia and the three quality metrics of the best fit for each k.

    All fits share their passes, and all labellings are scored together."""
    prepared = KM.prepare_points(points)
    pts = prepared[0]
    fits = KM.fit_many(points, ks, n_starts, max_iter, seed, prepared)
    fitted = [k for k in ks if k in fits]
    metrics: dict[int, dict] = {}
    if fitted:
        labelled = KM.assign_many(pts, [fits[k].centres for k in fitted]).checkpoint(eager=True)
        for k, row in zip(fitted, M.evaluate_many(labelled, len(fitted))):
            metrics[k] = row
    rows = []
    for k in ks:
        m = metrics.get(k)
        rows.append({"k": k, "inertia": fits[k].inertia if m else None,
                     "silhouette": m["silhouette"] if m else None,
                     "davies_bouldin": m["davies_bouldin"] if m else None,
                     "calinski_harabasz": m["calinski_harabasz"] if m else None})
    pts.unpersist()
    return rows


def centres_from_labels(points: DataFrame) -> dict[int, np.ndarray]:
    """Mean point per label of ``(id, label, x)`` (k rows of partial sums)."""
    summary = M.ClusterSummary(points)
    return {lab: summary.means[i] for i, lab in enumerate(summary.labels)}


def predict(points: DataFrame, centres: dict[int, np.ndarray]) -> DataFrame:
    """Nearest of the given labelled centres (lowest label on a tie): (id, cluster, distance)."""
    order = sorted(centres)
    mat = np.array([centres[c] for c in order])
    mapping = F.create_map(*[x for i, lab in enumerate(order) for x in (F.lit(i), F.lit(lab))])
    return (KM.assign(points, mat)
              .select("id", mapping[F.col("cluster")].cast("int").alias("cluster"), "distance"))


@dataclass
class MiniBatchResult:
    history: DataFrame         # (step, inertia, center_shift)
    labels: DataFrame          # (id, cluster)
    centres: np.ndarray


def minibatch(points: DataFrame, k: int = 5, steps: int = 25, batch_size: int = 256,
              seed: int = 42) -> MiniBatchResult:
    """Mini-batch k-means: k-means++ start, one random batch per step, running
    mean updates; full-data inertia of every step's centres in one pass."""
    spark = points.sparkSession
    pts, n, dim = KM.prepare_points(points)
    start = KM.Model(key="minibatch", k=k)
    KM.kmeans_pp(pts, [start], seed, dim)
    batches = KM.minibatch_batches(pts, steps, batch_size, seed)
    history, shifts, _ = KM.minibatch_updates(start.centres, batches)
    inertias = KM.inertia_of_many(pts, history, dim)
    hist = spark.createDataFrame([(i + 1, inertias[i], shifts[i]) for i in range(len(history))],
                                 "step int, inertia double, center_shift double")
    final = history[-1] if history else start.centres
    labels, _ = KM.renumber(KM.assign(pts, final).select("id", "cluster"))
    return MiniBatchResult(history=hist, labels=labels, centres=final)
