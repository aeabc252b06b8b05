"""The batch run: load, clean, build features, fit k-means and co-clusters,
compare them and write every result.

Stages follow one another as in the service's nightly run; each stage's
output is a written table, so a failed run can be inspected and a later stage
never recomputes an earlier one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import clean as C
from ..operators import cluster_analysis as CA
from ..operators import cocluster as CC
from ..operators import features as FE
from ..operators import metrics as M
from ..operators import pca as PCA
from ..operators import segments as SG
from ..sources import sinks
from . import model_store
from .modeling import fit_kmeans, model_input, sweep

DATASET_STATS = T.StructType([
    T.StructField("n_plays", T.LongType()), T.StructField("n_users", T.LongType()),
    T.StructField("n_artists", T.LongType()), T.StructField("n_tracks", T.LongType()),
    T.StructField("first_play", T.TimestampType()), T.StructField("last_play", T.TimestampType()),
])
COCLUSTER_METRICS = T.StructType([
    T.StructField("n_biclusters", T.IntegerType()), T.StructField("mean_density", T.DoubleType()),
    T.StructField("mean_size", T.DoubleType()), T.StructField("user_coverage", T.DoubleType()),
    T.StructField("artist_coverage", T.DoubleType()), T.StructField("user_balance", T.DoubleType()),
])
COMPARISON = T.StructType([
    T.StructField("adjusted_rand", T.DoubleType()), T.StructField("normalized_mutual_info", T.DoubleType()),
])
SWEEP = T.StructType([T.StructField("k", T.IntegerType())] + [
    T.StructField(name, T.DoubleType()) for name in ("inertia", "silhouette", "davies_bouldin", "calinski_harabasz")])
METRICS_DOCUMENT = T.StructType([
    T.StructField("dataset_stats", DATASET_STATS),
    T.StructField("kmeans_metrics", M.EVALUATION_SCHEMA),
    T.StructField("bicluster_metrics", COCLUSTER_METRICS),
    T.StructField("comparison_metrics", COMPARISON),
    T.StructField("optimal_k", T.IntegerType()),
    T.StructField("n_biclusters", T.IntegerType()),
])


def metrics_document(spark: SparkSession, stats_row, km: dict, bc: dict, agreement: dict,
                     k: int, n_blocks: int) -> DataFrame:
    """The one-row nested metrics table."""
    row = (
        tuple(stats_row[f.name] for f in DATASET_STATS.fields),
        tuple(km[f.name] for f in M.EVALUATION_SCHEMA.fields),
        tuple(bc[f.name] for f in COCLUSTER_METRICS.fields),
        (agreement["adjusted_rand"], agreement["normalized_mutual_info"]),
        k, n_blocks,
    )
    return spark.createDataFrame([row], METRICS_DOCUMENT)


def write_metrics(df: DataFrame, path: str) -> str:
    """Write the metrics row as one JSON document (a single file)."""
    row = df.first().asDict(recursive=True)
    return sinks.write_json_document(df.sparkSession, path, row)


def write_results(tables: dict[str, DataFrame], run_dir: str) -> DataFrame:
    """Write each result table under ``run_dir``; ``(table_name, rows)`` of what was written."""
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, df in tables.items():
        path = f"{run_dir}/{name}"
        sinks.write_table(df, path)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, rows bigint")


@dataclass
class Options:
    """What a batch run reads and fits.  ``rows`` and ``listeners`` limit the input for
    a trial run; by default everything is read."""

    rows: int | None = None
    listeners: int | None = None
    min_artist_plays: int = C.DEFAULT_MIN_ARTIST_PLAYS
    min_user_plays: int = C.DEFAULT_MIN_USER_PLAYS
    k: int = 5
    n_blocks: int = 4
    seed: int = 42
    #: Numbers of clusters to compare; none skips the comparison.
    sweep: Sequence[int] = ()


def run_analysis(spark: SparkSession, plays: DataFrame, profiles: DataFrame, run_dir: str,
                 options: Options = Options()) -> DataFrame:
    """The whole run on fitted models; returns ``(table_name, rows)`` per written table."""
    k, n_blocks, seed = options.k, options.n_blocks, options.seed
    if options.rows is not None:
        plays = C.scan_prefix(plays, options.rows)
    if options.listeners is not None:
        plays = C.sample_users(plays, options.listeners, seed)
    clean = sinks.write_and_read(C.clean_plays(plays, options.min_artist_plays, options.min_user_plays),
                                 f"{run_dir}/clean_plays")
    stats_row = C.dataset_stats(clean).first()
    cells = sinks.write_and_read(FE.interaction_counts(clean), f"{run_dir}/interactions")
    features = sinks.write_and_read(FE.user_features(clean, profiles), f"{run_dir}/user_features")

    mi = model_input(features)
    km_model = fit_kmeans(mi.points, mi.columns, k, 10, 300, seed)
    km_labels = sinks.write_and_read(km_model.labels.select(F.col("id").alias("user_id"), "cluster"),
                                     f"{run_dir}/kmeans_labels")
    lp = km_labels.select(F.col("user_id").alias("id"), F.col("cluster").alias("label")).join(mi.points, "id")
    km_eval = M.evaluation_row(lp, "K-Means Clustering")

    fit = sinks.write_and_read(CC.cocluster_fit(cells, n_blocks, 10, seed), f"{run_dir}/cocluster_labels")
    users, artists = CC.fitted_block_labels(fit)
    stats = CC.cocluster_stats(cells, users, artists, n_blocks)
    bc_eval = CC.evaluate_coclustering(stats, users, artists)

    labels = (km_labels.withColumnRenamed("cluster", "kmeans_cluster")
                       .join(users, "user_id"))
    table = M.contingency(labels, "kmeans_cluster", "bicluster")
    agreement = {"adjusted_rand": M.adjusted_rand_from(table),
                 "normalized_mutual_info": M.normalized_mutual_info_from(table)}
    groups = SG.behavior_groups(features)
    results = {
        "cluster_sizes": CA.cluster_sizes(features, labels),
        "cocluster_stats": stats,
        "migration": labels.select("user_id", "kmeans_cluster", "bicluster"),
        "assignments": labels.select("user_id", "kmeans_cluster", "bicluster"),
        "crosstab": M.migration_crosstab(labels),
        "segments": SG.segment_export(features, labels, groups),
    }
    results["cluster_profile"] = CA.cluster_profile(features, labels)
    results["discriminative_features"] = CA.discriminative_features(results["cluster_profile"])
    mean, components, ratios = PCA.principal_components(mi.points, len(mi.columns))
    results["projection"] = PCA.project(mi.points, mean, components, ratios).withColumnRenamed("id", "user_id").join(
        km_labels, "user_id")
    if options.sweep:
        rows = sweep(mi.points, list(options.sweep), 10, 300, seed)
        results["k_sweep"] = spark.createDataFrame([tuple(row[name] for name in SWEEP.fieldNames()) for row in rows], SWEEP)
    written = write_results(results, f"{run_dir}/results")
    doc = metrics_document(spark, stats_row, km_eval, bc_eval, agreement, k, n_blocks)
    write_metrics(doc, f"{run_dir}/analysis_results.json")
    model_store.save_model(spark, f"{run_dir}/model", mi.stats, mi.columns, km_model.centres_frame(spark),
                           km_labels, fit)
    return written
