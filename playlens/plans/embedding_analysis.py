"""The segmentation toolkit applied to a table of fixed-length vectors.

Rows whose vector is missing, holds a null or NaN, or has the wrong length are
left out by one filter expression; the same k-means, metrics and PCA code as
for listeners then runs on ``(id, label, x)`` points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import kmeans as KM
from ..operators import metrics as M
from ..operators import pca as PCA

DIM = 64


def valid_vectors(embeddings: DataFrame, dim: int = DIM, need_label: bool = False) -> DataFrame:
    """``(id, label, x)`` for well-formed vectors (as doubles)."""
    e = F.col("embedding")
    ok = e.isNotNull() & (F.size(e) == dim) & ~F.exists(e, lambda v: v.isNull() | F.isnan(v))
    if need_label:
        ok = ok & F.col("label").isNotNull()
    return embeddings.where(ok).select(F.col("vec_id").alias("id"), F.col("label").cast("int").alias("label"),
                                       F.transform(e, lambda v: v.cast("double")).alias("x"))


def cluster_quality(embeddings: DataFrame, dim: int = DIM) -> DataFrame:
    pts = valid_vectors(embeddings, dim, need_label=True).checkpoint(eager=True)
    row = M.evaluation_row(pts, "embeddings")
    row["n_points"] = int(pts.count())
    cols = ["model", "n_points"] + [f.name for f in M.EVALUATION_SCHEMA.fields if f.name != "model"]
    types = {f.name: f.dataType.simpleString() for f in M.EVALUATION_SCHEMA.fields}
    types["n_points"] = "bigint"
    spark = embeddings.sparkSession
    return spark.createDataFrame([tuple(row[c] for c in cols)], ", ".join(f"{c} {types[c]}" for c in cols))


def kmeans_labels(embeddings: DataFrame, k: int = 10, n_starts: int = 10, seed: int = 42,
                  dim: int = DIM) -> tuple[DataFrame, dict]:
    """``(vec_id, cluster)`` numbered by smallest vec_id, and the fit's record:
    inertia plus agreement with the given labels (rows with a label)."""
    pts = valid_vectors(embeddings, dim).checkpoint(eager=True)
    labelled, fit = KM.fit_one(pts.select("id", "x"), k, n_starts, 300, seed)
    labels, _ = KM.labels_of(labelled, fit)
    pairs = labels.join(pts.select("id", "label"), "id").where(F.col("label").isNotNull())
    table = M.contingency(pairs, "cluster", "label")
    record = {"inertia": fit.inertia, "adjusted_rand": M.adjusted_rand_from(table),
              "normalized_mutual_info": M.normalized_mutual_info_from(table)}
    return labels.select(F.col("id").alias("vec_id"), "cluster"), record


def project(embeddings: DataFrame, dim: int = DIM) -> DataFrame:
    pts = valid_vectors(embeddings, dim).checkpoint(eager=True)
    mean, comps, ratios = PCA.principal_components(pts, dim)
    return (PCA.project(pts, mean, comps, ratios).join(pts.select("id", "label"), "id")
               .select(F.col("id").alias("vec_id"), "pc1", "pc2", "explained_1", "explained_2", "label"))
