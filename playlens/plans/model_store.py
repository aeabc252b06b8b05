"""Saving a fitted segmentation as tables and scoring listeners from them.

The saved model is four small Parquet tables: scaler statistics (mean and
population sd per feature), k-means centres in standardised space, and the
listener and artist label tables.  Scoring reads only the statistics and the
centres (k x d numbers) and runs as one narrow projection: each feature is
scaled with literals and the nearest centre is the minimum of a small array
of (distance, cluster) structs, so ties go to the lower cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import sinks


def save_model(spark: SparkSession, model_dir: str, stats: dict, columns: list[str], centres_frame: DataFrame,
               kmeans_labels: DataFrame, cocluster_labels: DataFrame | None = None) -> dict[str, str]:
    """Write the model tables under ``model_dir`` (a fresh folder)."""
    scaler = spark.createDataFrame(
        [(c, stats[c]["mean"], stats[c]["sd"]) for c in columns], "feature string, mean double, sd double")
    paths = {
        "scaler": sinks.write_table(scaler, f"{model_dir}/scaler"),
        "centres": sinks.write_table(centres_frame, f"{model_dir}/centres"),
        "kmeans_labels": sinks.write_table(kmeans_labels, f"{model_dir}/kmeans_labels"),
    }
    if cocluster_labels is not None:
        paths["cocluster_labels"] = sinks.write_table(cocluster_labels, f"{model_dir}/cocluster_labels")
    return paths


def score(spark: SparkSession, model_dir: str, features: DataFrame) -> DataFrame:
    """``(user_id, cluster)`` for every row of ``features`` from the saved model."""
    return _nearest(spark, model_dir, features).select("user_id", "cluster")


def score_complete(spark: SparkSession, model_dir: str, features: DataFrame) -> DataFrame:
    """``(user_id, cluster, distance)`` for the rows that lack none of the model's features."""
    used = [row["feature"] for row in spark.read.parquet(f"{model_dir}/scaler").select("feature").collect()]
    return _nearest(spark, model_dir, features.dropna(subset=used))


def _nearest(spark: SparkSession, model_dir: str, features: DataFrame) -> DataFrame:
    scaler = {r["feature"]: (r["mean"], r["sd"]) for r in spark.read.parquet(f"{model_dir}/scaler").collect()}
    centres: dict[int, dict[str, float]] = {}
    for r in spark.read.parquet(f"{model_dir}/centres").collect():
        centres.setdefault(int(r["cluster"]), {})[r["feature"]] = float(r["value"])
    columns = [c for c in scaler]
    scaled = {}
    for c in columns:
        mean, sd = scaler[c]
        x = F.col(c).cast("double")
        scaled[c] = F.lit(0.0) if not sd else (x - F.lit(mean)) / F.lit(sd)
    dists = []
    for k in sorted(centres):
        sq = None
        for c in columns:
            term = F.pow(F.coalesce(scaled[c] - F.lit(centres[k][c]), F.lit(0.0)), 2)
            sq = term if sq is None else sq + term
        dists.append(F.struct(sq.alias("d"), F.lit(k).alias("cluster")))
    best = F.array_min(F.array(*dists))
    return features.select("user_id", best["cluster"].cast("int").alias("cluster"), F.sqrt(best["d"]).alias("distance"))
