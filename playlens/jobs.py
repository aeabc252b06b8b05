"""Runnable jobs: each takes a session and the folder holding the service's
tables and returns the job's result as a DataFrame.

The jobs wire the typed sources to the operators with the service's default
parameters (thresholds 5 and 20, k = 5, four co-clusters, seed 42).  Jobs that
persist results write them under a fresh run folder of the session's output
root (see :mod:`playlens.session`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import clean as C
from .operators import artist_taste as TA
from .operators import cocluster as CC
from .operators import cluster_analysis as CA
from .operators import features as FE
from .operators import listening as LI
from .operators import metrics as M
from .operators import pca as PCA
from .operators import recommend as RC
from .operators import saved as SV
from .operators.recommendation_hits import recommendation_hits as count_hits
from .operators.saved_periods import saved_track_periods as periods_of
from .operators import search as SR
from .operators import segments as SG
from .operators.similar_artists import similar_artists as artists_alike
from .plans import analysis as AN
from .plans import embedding_analysis as EA
from .plans import model_store as MS
from .plans import modeling as MD
from .sources import results as RS
from .streaming import ingest as ING
from .streaming import kmeans_stream as KS
from .streaming import saved_tracks as SST
from .session import cut_shuffles, new_run_dir, output_root as sinks_root, path_exists, prepare, source_dir
from .sources import sinks
from .sources import tables as T
from .sources.manifest import keep, kept_paths, read_kept
from .sources.log_lines import split_lines


# ----------------------------------------------------------------- sources
def scan_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the raw play log with its fixed schema and write the plays table."""
    prepare(spark)
    plays = T.read_plays(spark, tables_dir)
    return sinks.write_and_read(plays, new_run_dir(spark, "plays"))


def scan_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read profiles (key, age, gender), reject repeated ids, write the table."""
    prepare(spark)
    profiles = T.read_profile_table(spark, tables_dir, validate=True)
    return sinks.write_and_read(profiles, new_run_dir(spark, "profiles"))


def scan_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 1,000,000 plays of the log in file (seq) order."""
    prepare(spark)
    return C.scan_prefix(T.read_plays(spark, tables_dir))


def sample_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All plays of 500 listeners chosen uniformly and repeatably (seed 42)."""
    prepare(spark)
    return C.sample_users(T.read_plays(spark, tables_dir))


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse save times; the rows that do not parse are written aside."""
    prepare(spark)
    parsed, rejected = C.parse_committed_at(T.read_actions(spark, tables_dir))
    sinks.write_table(rejected, new_run_dir(spark, "rejected_save_times"))
    return parsed


def import_raw_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw log's lines into the plays table; damaged lines are written aside with the reason."""
    prepare(spark)
    plays, damaged = split_lines(T.read_log_lines(spark, tables_dir))
    run = new_run_dir(spark, "import_raw_log")
    sinks.write_table(damaged, f"{run}/quarantine")
    return sinks.write_and_read(plays, f"{run}/plays")


# ----------------------------------------------------------------- listening over time
def _all_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_plays(spark, tables_dir).unionByName(T.read_recent_plays(spark, tables_dir))


def listening_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listener's sittings: plays with no pause of more than half an hour between them."""
    prepare(spark)
    return LI.listening_sessions(_all_plays(spark, tables_dir))


def weekly_artist_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top 100 artists of every week, with last week's position, weeks on the chart and peak."""
    prepare(spark)
    return LI.weekly_artist_chart(_all_plays(spark, tables_dir))


# ----------------------------------------------------------------- cleaning
def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    cut_shuffles(spark, T.table_path(tables_dir, "play_log"))
    return C.clean_plays(T.read_plays(spark, tables_dir))


def filter_min_artist_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays of artists with at least 5 plays in the whole log."""
    prepare(spark)
    return C.filter_min_artist_plays(T.plays_view(T.read_plays(spark, tables_dir)))


def filter_min_user_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays of listeners with at least 20 plays."""
    prepare(spark)
    return C.filter_min_user_plays(T.plays_view(T.read_plays(spark, tables_dir)))


def clean_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned plays and their dataset statistics; return the plays."""
    prepare(spark)
    run = new_run_dir(spark, "clean_plays")
    cleaned = sinks.write_and_read(_clean(spark, tables_dir), f"{run}/plays")
    sinks.write_table(C.dataset_stats(cleaned), f"{run}/dataset_stats")
    return cleaned


def dataset_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays, listeners, artists, titles and time range of the cleaned log."""
    prepare(spark)
    return C.dataset_stats(_clean(spark, tables_dir))


def user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listener's first 500 plays in file order."""
    prepare(spark)
    return C.user_history(T.read_plays(spark, tables_dir))


def list_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The known listeners: sorted saved ids, else the first ids seen in the log."""
    prepare(spark)
    return C.list_users(T.read_label_table(spark, tables_dir), T.read_plays(spark, tables_dir))


def account_user_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each account's source listener id names a known listener exactly."""
    prepare(spark)
    return C.account_user_check(T.read_accounts(spark, tables_dir), T.read_label_table(spark, tables_dir),
                                T.read_plays(spark, tables_dir))


# ----------------------------------------------------------------- features
def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.interaction_counts(_clean(spark, tables_dir))


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.user_features(_clean(spark, tables_dir), T.read_profile_table(spark, tables_dir))


def _retained(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir).select("user_id").distinct()


def interaction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per (listener, artist) over the cleaned log: the non-zero matrix cells."""
    prepare(spark)
    return _cells(spark, tables_dir)


def interaction_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zero-filled listener-by-artist count matrix in long form."""
    prepare(spark)
    return FE.interaction_matrix(_cells(spark, tables_dir))


def normalize_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's artist counts as shares of the listener's plays."""
    prepare(spark)
    return FE.normalize_rows(_cells(spark, tables_dir))


def similar_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten artists most like each artist by who listens to them and how much."""
    prepare(spark)
    return artists_alike(FE.normalize_rows(_cells(spark, tables_dir)))


def artist_recommender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty artists for every listener to discover, from tastes learned from all play counts.

    The learned factors are kept as ``listener_tastes`` and ``artist_tastes``.  How many
    picks listeners went on to play, beside those of a plain popularity list, is kept as
    ``taste_hits``.
    """
    prepare(spark)
    cells = _cells(spark, tables_dir).checkpoint()
    folder = new_run_dir(spark, "artist_tastes")
    tastes = [sinks.write_and_read(table, f"{folder}/{name}")
              for table, name in zip(TA.learn_tastes(cells), ("listeners", "artists"))]
    picks = sinks.write_and_read(TA.unplayed_artists(*tastes, cells), f"{folder}/picks")
    popular = TA.unplayed_artists(*TA.popularity(cells), cells)
    both = (picks.withColumn("model", F.lit("tastes"))
            .unionByName(popular.withColumn("model", F.lit("popularity"))))
    sinks.write_table(TA.count_hits(both, T.read_recent_plays(spark, tables_dir)), f"{folder}/hits")
    keep(spark, tables_dir, {"listener_tastes": f"{folder}/listeners", "artist_tastes": f"{folder}/artists",
                             "taste_hits": f"{folder}/hits"})
    return picks


def matrix_sparsity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape and emptiness of the listener-by-artist matrix and the fill of its corner."""
    prepare(spark)
    return FE.matrix_sparsity(_cells(spark, tables_dir))


def user_diversity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener: plays, distinct artists and titles, and the two diversity ratios."""
    prepare(spark)
    return FE.user_diversity(_clean(spark, tables_dir))


def user_temporal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener: first and last play, whole elapsed days and plays per day."""
    prepare(spark)
    return FE.user_temporal(_clean(spark, tables_dir))


def top_artist_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener: the share of plays of its most-played artist."""
    prepare(spark)
    return FE.top_artist_concentration(_cells(spark, tables_dir))


def impute_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retained listeners' ages, gaps filled with the median of retained listeners."""
    prepare(spark)
    return FE.impute_age(_retained(spark, tables_dir), T.read_profile_table(spark, tables_dir))


def gender_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retained listeners' 0/1 male and female flags from the exact profile code."""
    prepare(spark)
    return FE.gender_flags(_retained(spark, tables_dir), T.read_profile_table(spark, tables_dir))


def user_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the feature table; return it as written."""
    prepare(spark)
    path = new_run_dir(spark, "user_features")
    features = sinks.write_and_read(_features(spark, tables_dir), path)
    keep(spark, tables_dir, {"user_features": path})
    return features


def scale_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven model features standardised by mean and population sd."""
    prepare(spark)
    return FE.scale_standard(_features(spark, tables_dir))


def scale_minmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven model features rescaled to 0..1 by minimum and maximum."""
    prepare(spark)
    return FE.scale_minmax(_features(spark, tables_dir))


def feature_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sd, minimum, quartiles and maximum of each model feature."""
    prepare(spark)
    return FE.feature_describe(_features(spark, tables_dir))


def feature_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of model features."""
    prepare(spark)
    return FE.feature_correlation(_features(spark, tables_dir))


def top_artists_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's ten most-played artists."""
    prepare(spark)
    return FE.top_artists_per_user(_cells(spark, tables_dir))


# ----------------------------------------------------------------- segments
def behavior_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based listener segments from the 0.33 / 0.66 quantiles of plays and diversity."""
    prepare(spark)
    return SG.behavior_groups(_features(spark, tables_dir))


def behavior_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which kinds of listener there are and how much each kind plays."""
    prepare(spark)
    feats = sinks.materialize(_features(spark, tables_dir))
    return SG.behavior_summary(SG.behavior_groups(feats), feats)


def attach_behavior_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account with its source listener's segment ('N/A' if none)."""
    prepare(spark)
    return SG.attach_behavior_group(T.read_accounts(spark, tables_dir),
                                    SG.behavior_groups(_features(spark, tables_dir)))


def segment_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five representative accounts per segment plus the custom account."""
    prepare(spark)
    return SG.segment_panel(SG.behavior_groups(_features(spark, tables_dir)))


def cluster_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled listener's labels, segment and first twenty members of both clusters."""
    prepare(spark)
    return SG.cluster_neighbors(T.read_label_table(spark, tables_dir),
                                SG.behavior_groups(_features(spark, tables_dir)))


def segment_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The segments table: features, saved k-means label and segment; written."""
    prepare(spark)
    feats = sinks.materialize(_features(spark, tables_dir))
    out = SG.segment_export(feats, T.read_label_table(spark, tables_dir), SG.behavior_groups(feats))
    return sinks.write_and_read(out, new_run_dir(spark, "segments"))


# ----------------------------------------------------------------- models

K_DEFAULT = 5
SEED = 42


def _model_input(spark: SparkSession, tables_dir: str) -> MD.ModelInput:
    return MD.model_input(sinks.materialize(_features(spark, tables_dir)))


def _saved_points(spark: SparkSession, tables_dir: str, label_col: str = "kmeans_cluster") -> DataFrame:
    mi = _model_input(spark, tables_dir)
    return sinks.materialize(MD.labelled_points(mi.points, T.read_label_table(spark, tables_dir), label_col))


def kmeans_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best of 10 k-means starts (k = 5); keeps the model for scoring, and its quality metrics."""
    prepare(spark)
    mi = _model_input(spark, tables_dir)
    model = MD.fit_kmeans(mi.points, mi.columns, K_DEFAULT, 10, 300, SEED)
    labels = model.labels.select(F.col("id").alias("user_id"), "cluster")
    run = new_run_dir(spark, "kmeans_fit")
    saved = MS.save_model(spark, run, mi.stats, mi.columns, model.centres_frame(spark), labels)
    written = spark.read.parquet(saved["kmeans_labels"])
    lp = written.select(F.col("user_id").alias("id"), F.col("cluster").alias("label")).join(
        mi.points, "id")
    ev = M.evaluation_row(lp, "K-Means Clustering")
    metrics = M.scalar_frame(spark, {"inertia": model.inertia, "silhouette": ev["silhouette"],
                                     "davies_bouldin": ev["davies_bouldin"],
                                     "calinski_harabasz": ev["calinski_harabasz"]},
                             {"inertia": "double", "silhouette": "double", "davies_bouldin": "double",
                              "calinski_harabasz": "double"})
    saved["kmeans_metrics"] = sinks.write_table(metrics, f"{run}/metrics")
    keep(spark, tables_dir, saved | {"model": run})
    return written


def _sweep_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    mi = _model_input(spark, tables_dir)
    rows = MD.sweep(mi.points, list(range(2, 11)), 10, 300, SEED)
    return spark.createDataFrame(
        [(r["k"], r["inertia"], r["silhouette"], r["davies_bouldin"], r["calinski_harabasz"]) for r in rows],
        "k int, inertia double, silhouette double, davies_bouldin double, calinski_harabasz double")


def kmeans_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inertia and quality metrics of the best k-means fit for k = 2..10."""
    prepare(spark)
    return _sweep_frame(spark, tables_dir)


def kmeans_best_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The k of the sweep with the highest silhouette."""
    prepare(spark)
    return M.best_k(_sweep_frame(spark, tables_dir))


def kmeans_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centres of the kept k-means fit, coordinate by coordinate, in standardised space."""
    return _kept_or_made(spark, tables_dir, "centres", kmeans_fit)


def _kept_or_made(spark: SparkSession, tables_dir: str, name: str,
                  job: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
    """A table that an earlier job kept; ``job`` makes it if there is none yet."""
    prepare(spark)
    if name not in kept_paths(spark, tables_dir):
        job(spark, tables_dir)
    return read_kept(spark, tables_dir, name)


def kmeans_minibatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mini-batch k-means history; labels and their metrics are written."""
    prepare(spark)
    mi = _model_input(spark, tables_dir)
    result = MD.minibatch(mi.points, K_DEFAULT, steps=25, batch_size=256, seed=SEED)
    run = new_run_dir(spark, "kmeans_minibatch")
    labels = sinks.write_and_read(result.labels.select(F.col("id").alias("user_id"), "cluster"), f"{run}/labels")
    lp = labels.select(F.col("user_id").alias("id"), F.col("cluster").alias("label")).join(mi.points, "id")
    ev = M.evaluation_row(lp, "Mini-Batch K-Means")
    sinks.write_table(M.scalar_frame(spark, {k: ev[k] for k in ("silhouette", "davies_bouldin", "calinski_harabasz")},
                                     {"silhouette": "double", "davies_bouldin": "double",
                                      "calinski_harabasz": "double"}), f"{run}/metrics")
    return result.history


def kmeans_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener assigned to the nearest centre of the saved k-means labels."""
    prepare(spark)
    mi = _model_input(spark, tables_dir)
    pts = sinks.materialize(mi.points)
    lp = MD.labelled_points(pts, T.read_label_table(spark, tables_dir), "kmeans_cluster")
    centres = MD.centres_from_labels(lp)
    return MD.predict(pts, centres).select(F.col("id").alias("user_id"), "cluster", "distance")


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, sample sd and count of each unscaled feature per saved k-means cluster."""
    prepare(spark)
    return CA.cluster_profile(_features(spark, tables_dir), T.read_label_table(spark, tables_dir))


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listeners per saved k-means cluster, as count and percentage."""
    prepare(spark)
    return CA.cluster_sizes(_features(spark, tables_dir), T.read_label_table(spark, tables_dir))


def discriminative_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features whose cluster means vary most, with those means."""
    prepare(spark)
    prof = CA.cluster_profile(_features(spark, tables_dir), T.read_label_table(spark, tables_dir))
    return CA.discriminative_features(prof)


def pca_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listeners projected on the first two principal components, with their saved cluster."""
    prepare(spark)
    mi = _model_input(spark, tables_dir)
    pts = sinks.materialize(mi.points)
    mean, comps, ratios = PCA.principal_components(pts, len(mi.columns))
    lab = T.read_label_table(spark, tables_dir).select(F.col("user_id").alias("id"), "kmeans_cluster")
    return (PCA.project(pts, mean, comps, ratios).join(lab, "id", "left")
               .select(F.col("id").alias("user_id"), "pc1", "pc2", "explained_1", "explained_2",
                       F.col("kmeans_cluster").alias("cluster")))


# ----------------------------------------------------------------- metrics on saved labels
def inertia(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of squared distances to the saved labels' cluster means."""
    prepare(spark)
    s = M.ClusterSummary(_saved_points(spark, tables_dir))
    return M.scalar_frame(spark, {"inertia": s.inertia()}, {"inertia": "double"})


def silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact mean silhouette (Euclidean) of the saved k-means labels."""
    prepare(spark)
    value, _ = M.mean_silhouette(_saved_points(spark, tables_dir))
    return M.scalar_frame(spark, {"silhouette": value}, {"silhouette": "double"})


def silhouette_sampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean silhouette of 10,000 sampled listeners scored against all listeners."""
    prepare(spark)
    value, n = M.mean_silhouette(_saved_points(spark, tables_dir), sample=10_000, seed=SEED)
    return M.scalar_frame(spark, {"silhouette": value, "sample_size": n},
                          {"silhouette": "double", "sample_size": "bigint"})


def davies_bouldin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Davies-Bouldin index of the saved k-means labels."""
    prepare(spark)
    s = M.ClusterSummary(_saved_points(spark, tables_dir))
    return M.scalar_frame(spark, {"davies_bouldin": s.davies_bouldin()}, {"davies_bouldin": "double"})


def calinski_harabasz(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calinski-Harabasz index of the saved k-means labels."""
    prepare(spark)
    s = M.ClusterSummary(_saved_points(spark, tables_dir))
    return M.scalar_frame(spark, {"calinski_harabasz": s.calinski_harabasz()}, {"calinski_harabasz": "double"})


def evaluate_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row evaluation of the saved k-means labels: metrics, sizes and balance."""
    prepare(spark)
    return M.evaluate_clustering(_saved_points(spark, tables_dir), "K-Means Clustering")


def _assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.user_assignments(_retained(spark, tables_dir), T.read_label_table(spark, tables_dir))


def adjusted_rand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjusted Rand index between the saved k-means and co-cluster labels."""
    prepare(spark)
    table = M.contingency(_assignments(spark, tables_dir), "kmeans_cluster", "bicluster")
    return M.scalar_frame(spark, {"adjusted_rand": M.adjusted_rand_from(table)}, {"adjusted_rand": "double"})


def normalized_mutual_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised mutual information between the saved k-means and co-cluster labels."""
    prepare(spark)
    table = M.contingency(_assignments(spark, tables_dir), "kmeans_cluster", "bicluster")
    return M.scalar_frame(spark, {"normalized_mutual_info": M.normalized_mutual_info_from(table)},
                          {"normalized_mutual_info": "double"})


def user_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retained listeners' two labels; written as the migration and assignment tables."""
    prepare(spark)
    run = new_run_dir(spark, "user_assignments")
    out = sinks.write_and_read(_assignments(spark, tables_dir), f"{run}/migration")
    sinks.write_table(out, f"{run}/assignments")
    return out


def migration_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contingency of the two labellings with margins; written as the crosstab table."""
    prepare(spark)
    out = M.migration_crosstab(_assignments(spark, tables_dir))
    return sinks.write_and_read(out, new_run_dir(spark, "crosstab"))


# ----------------------------------------------------------------- co-clustering
N_BLOCKS = 4


def cocluster_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the co-clustering; keep both label tables and its evaluation."""
    prepare(spark)
    cells = sinks.materialize(_cells(spark, tables_dir))
    run = new_run_dir(spark, "cocluster_fit")
    fit = sinks.write_and_read(CC.cocluster_fit(cells, N_BLOCKS, n_starts=10, seed=SEED), f"{run}/labels")
    users, artists = CC.fitted_block_labels(fit)
    ev = CC.evaluate_coclustering(CC.cocluster_stats(cells, users, artists, N_BLOCKS), users, artists)
    keep(spark, tables_dir, {
        "cocluster_users": sinks.write_table(users, f"{run}/user_labels"),
        "cocluster_artists": sinks.write_table(artists, f"{run}/artist_labels"),
        "cocluster_evaluation": sinks.write_table(M.scalar_frame(spark, ev, COCLUSTER_EVAL_TYPES), f"{run}/evaluation")})
    return fit


def cocluster_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listener to co-cluster membership from the kept co-clustering fit."""
    return _kept_or_made(spark, tables_dir, "cocluster_users", cocluster_fit)


def cocluster_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist to co-cluster membership from the kept co-clustering fit."""
    return _kept_or_made(spark, tables_dir, "cocluster_artists", cocluster_fit)


def _saved_blocks(spark: SparkSession, tables_dir: str):
    cells = sinks.materialize(_cells(spark, tables_dir))
    users, artists = CC.saved_block_labels(cells, T.read_label_table(spark, tables_dir))
    return cells, sinks.materialize(users), sinks.materialize(artists)


def cocluster_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per co-cluster of the saved labels: members, in-block plays and density."""
    prepare(spark)
    cells, users, artists = _saved_blocks(spark, tables_dir)
    return CC.cocluster_stats(cells, users, artists, N_BLOCKS)


def cocluster_top_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each co-cluster's top artists by plays from its own listeners."""
    prepare(spark)
    return CC.cocluster_top_artists(*_saved_blocks(spark, tables_dir))


def cocluster_submatrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The non-zero cells of co-cluster 0."""
    prepare(spark)
    return CC.cocluster_submatrix(*_saved_blocks(spark, tables_dir), block=0)


def cocluster_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listeners and artists per co-cluster label."""
    prepare(spark)
    _, users, artists = _saved_blocks(spark, tables_dir)
    return CC.cocluster_distribution(users, artists)


def cocluster_reordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sampled 100 x 100 grid ordered by co-cluster label (heat-map data)."""
    prepare(spark)
    return CC.cocluster_reordered(*_saved_blocks(spark, tables_dir), n=100, seed=SEED)


COCLUSTER_EVAL_TYPES = {"n_biclusters": "int", "mean_density": "double", "mean_size": "double",
                        "user_coverage": "double", "artist_coverage": "double", "user_balance": "double"}


def _cocluster_evaluation(spark: SparkSession, tables_dir: str) -> dict:
    cells, users, artists = _saved_blocks(spark, tables_dir)
    return CC.evaluate_coclustering(CC.cocluster_stats(cells, users, artists, N_BLOCKS), users, artists)


def evaluate_coclustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block count, mean density and size, coverage and balance of the co-clusters."""
    prepare(spark)
    return M.scalar_frame(spark, _cocluster_evaluation(spark, tables_dir), COCLUSTER_EVAL_TYPES)


def _both_evaluations(spark: SparkSession, tables_dir: str) -> tuple[dict, dict]:
    return M.evaluation_row(_saved_points(spark, tables_dir), "K-Means Clustering"), \
        _cocluster_evaluation(spark, tables_dir)


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A printable two-row comparison of the k-means and co-clustering models."""
    prepare(spark)
    km, bc = _both_evaluations(spark, tables_dir)
    return M.comparison_table(spark, km, bc)


def metrics_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scalar metric of both models and their agreement as (model, metric, value)."""
    prepare(spark)
    km, bc = _both_evaluations(spark, tables_dir)
    table = M.contingency(_assignments(spark, tables_dir), "kmeans_cluster", "bicluster")
    agreement = {"adjusted_rand": M.adjusted_rand_from(table),
                 "normalized_mutual_info": M.normalized_mutual_info_from(table)}
    return M.summary_rows(spark, km, bc, agreement)


# ----------------------------------------------------------------- saved tracks
def saved_tracks_commit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current saved lists; the lists and the rejected commits are written."""
    prepare(spark)
    lists, rejected = SV.saved_lists(T.read_actions(spark, tables_dir))
    run = new_run_dir(spark, "saved_tracks")
    out = sinks.write_and_read(lists, f"{run}/lists")
    sinks.write_table(rejected, f"{run}/rejected")
    return out


def saved_tracks_clear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that cleared their list: last clear and tracks accepted since."""
    prepare(spark)
    return SV.clear_summary(T.read_actions(spark, tables_dir))


def saved_tracks_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's saved-list length and newest save."""
    prepare(spark)
    actions = T.read_actions(spark, tables_dir)
    lists, _ = SV.saved_lists(actions)
    return SV.list_summary(T.read_accounts(spark, tables_dir), actions, lists)


# ----------------------------------------------------------------- search
def search_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every search request with its first 300 matching plays."""
    prepare(spark)
    return SR.search_plays(T.read_plays(spark, tables_dir), T.read_requests(spark, tables_dir), 300)


# ----------------------------------------------------------------- recommendations
LIMIT = 20


def _lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    lists, _ = SV.saved_lists(T.read_actions(spark, tables_dir))
    return sinks.materialize(lists)


def peer_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener and model: itself, then the first seven others with its label."""
    prepare(spark)
    return RC.peer_users(T.read_label_table(spark, tables_dir))


def peer_top_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate tracks from each listener's peers' first 400 plays (top 120)."""
    prepare(spark)
    cut_shuffles(spark, T.table_path(tables_dir, "play_log"))
    return RC.peer_top_tracks(T.read_plays(spark, tables_dir), T.read_label_table(spark, tables_dir))


def exclude_saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means peer candidates per account without blank, saved or repeated tracks."""
    prepare(spark)
    lists = _lists(spark, tables_dir)
    accounts = T.read_accounts(spark, tables_dir)
    peers = RC.peer_top_tracks(T.read_plays(spark, tables_dir), T.read_label_table(spark, tables_dir),
                               listeners=accounts.select("user_id"))
    cands = (accounts.select("account_id", "user_id")
              .join(peers.where(F.col("model") == "kmeans"), "user_id")
              .select("account_id", F.struct(F.col("rank").alias("pos")).alias("ord"), "artist", "track"))
    return RC.walk(cands, SV.saved_keys(lists), None, []).select("account_id", "rank", "artist", "track")


def recommend_own(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier 1: the account's source listener's most-played tracks."""
    prepare(spark)
    lists = _lists(spark, tables_dir)
    cands = RC.own_candidates(T.read_accounts(spark, tables_dir), T.read_plays(spark, tables_dir))
    return RC.walk(cands, SV.saved_keys(lists), LIMIT, ["plays"]).select("account_id", "rank", "artist", "track",
                                                                        "plays")


def recommend_saved_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier 2: tracks found by searching the log for each saved track's artist."""
    prepare(spark)
    lists = _lists(spark, tables_dir)
    cands = RC.saved_artist_candidates(T.read_plays(spark, tables_dir), lists)
    return RC.walk(cands, SV.saved_keys(lists), LIMIT, ["saved_position"]).select(
        "account_id", "rank", "artist", "track", F.col("saved_position").cast("int"))


def recommend_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier 3: the most-played tracks of the log's first 500 rows, for every account."""
    prepare(spark)
    lists = _lists(spark, tables_dir)
    cands = RC.default_candidates(T.read_accounts(spark, tables_dir), T.read_plays(spark, tables_dir))
    return RC.walk(cands, SV.saved_keys(lists), LIMIT, []).select("account_id", "rank", "artist", "track")


def _fallback(spark: SparkSession, tables_dir: str, lists: DataFrame, limit: int,
              served: DataFrame | None = None) -> DataFrame:
    """Model-free recommendations, without the accounts that are ``served`` already."""
    accounts, wanted = T.read_accounts(spark, tables_dir), lists
    if served is not None:
        accounts, wanted = (rows.join(served, "account_id", "left_anti") for rows in (accounts, lists))
    return RC.fallback(accounts, T.read_plays(spark, tables_dir), wanted, SV.saved_keys(lists), limit)


def recommend_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-free recommendations: tiers 1, 2 and 3, de-duplicated, 20 per account."""
    prepare(spark)
    return _fallback(spark, tables_dir, _lists(spark, tables_dir), LIMIT).select(
        "account_id", "rank", "artist", "track", F.col("tier").cast("int"))


def _by_models(spark: SparkSession, tables_dir: str, models: list[str]) -> list[DataFrame]:
    """Each model's recommendations.  The fallback is found for the accounts that lack peer tracks in some model."""
    cut_shuffles(spark, T.table_path(tables_dir, "play_log"))
    lists = _lists(spark, tables_dir)
    saved = SV.saved_keys(lists)
    accounts = T.read_accounts(spark, tables_dir)
    peers = RC.peer_top_tracks(T.read_plays(spark, tables_dir), T.read_label_table(spark, tables_dir),
                               listeners=accounts.select("user_id"))
    peers = sinks.materialize(peers.where(F.col("model").isin(models)))
    picks = [sinks.materialize(RC.peer_picks(accounts, peers, model, saved, LIMIT)) for model in models]
    served = picks[0].where(F.col("rank") == LIMIT).select("account_id")
    for others in picks[1:]:
        served = served.join(others.where(F.col("rank") == LIMIT), "account_id", "left_semi")
    top_up = sinks.materialize(_fallback(spark, tables_dir, lists, 2 * LIMIT, served))
    return [RC.by_model(own, top_up, saved, LIMIT) for own in picks]


def recommend_by_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendations from k-means cluster peers, topped up from the fallback."""
    prepare(spark)
    return _by_models(spark, tables_dir, ["kmeans"])[0]


def recommend_by_cocluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendations from co-cluster peers, topped up from the fallback."""
    prepare(spark)
    return _by_models(spark, tables_dir, ["bicluster"])[0]


def recommendations_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nightly job: both models' recommendations for every account,
    published as a new version of the recommendations table."""
    prepare(spark)
    by_cluster, by_cocluster = _by_models(spark, tables_dir, ["kmeans", "bicluster"])
    both = (by_cluster.withColumn("model", F.lit("clustering"))
            .unionByName(by_cocluster.withColumn("model", F.lit("biclustering")))
            .select("model", "account_id", "rank", "artist", "track", "tier"))
    version = sinks.publish_version(both, f"{sinks_root(spark)}/recommendations")
    keep(spark, tables_dir, {"recommendations": version})
    return spark.read.parquet(version)


def recommendation_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both models' published recommendations judged by what the listeners played afterwards."""
    published = _kept_or_made(spark, tables_dir, "recommendations", recommendations_table)
    return count_hits(published, T.read_accounts(spark, tables_dir),
                      T.read_plays(spark, tables_dir), T.read_recent_plays(spark, tables_dir))


def saved_track_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each track of the large libraries entered its list, and when and why it left."""
    prepare(spark)
    return periods_of(T.read_library_actions(spark, tables_dir))


# ----------------------------------------------------------------- results and models
def scan_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved labels with a fixed schema; an empty typed table when absent or malformed."""
    prepare(spark)
    return RS.read_results(spark, T.table_path(tables_dir, "saved_assignments"))


def write_result_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the run's six result tables (on saved labels); report their row counts.

    Later jobs find them by name (``results/<table>``); a rerun replaces all six at once.
    """
    prepare(spark)
    feats = sinks.materialize(_features(spark, tables_dir))
    labels = T.read_label_table(spark, tables_dir)
    cells, users, artists = _saved_blocks(spark, tables_dir)
    assignments = sinks.materialize(_assignments(spark, tables_dir))
    tables = {
        "cluster_sizes": CA.cluster_sizes(feats, labels),
        "cocluster_stats": CC.cocluster_stats(cells, users, artists, N_BLOCKS),
        "migration": assignments,
        "assignments": assignments,
        "crosstab": M.migration_crosstab(assignments),
        "segments": SG.segment_export(feats, labels, SG.behavior_groups(feats)),
    }
    run = new_run_dir(spark, "results")
    written = AN.write_results(tables, run)
    keep(spark, tables_dir, {f"results/{name}": f"{run}/{name}" for name in tables})
    return written


def write_metrics_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested metrics row, also written as one JSON document."""
    prepare(spark)
    stats_row = C.dataset_stats(_clean(spark, tables_dir)).first()
    km, bc = _both_evaluations(spark, tables_dir)
    table = M.contingency(_assignments(spark, tables_dir), "kmeans_cluster", "bicluster")
    agreement = {"adjusted_rand": M.adjusted_rand_from(table),
                 "normalized_mutual_info": M.normalized_mutual_info_from(table)}
    doc = AN.metrics_document(spark, stats_row, km, bc, agreement, K_DEFAULT, N_BLOCKS)
    AN.write_metrics(doc, f"{new_run_dir(spark, 'metrics')}/analysis_results.json")
    return doc


def model_save_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and keep both models and the feature table, then score listeners from what was kept."""
    for job in (user_features, kmeans_fit, cocluster_fit):
        job(spark, tables_dir)
    return score_kept_features(spark, tables_dir)


def score_kept_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the kept feature table with the kept model; reads none of the service's tables."""
    prepare(spark)
    kept = kept_paths(spark, tables_dir)
    missing = {"user_features", "model"} - kept.keys()
    if missing:
        raise ValueError(f"nothing to score with: no job has kept {sorted(missing)} for {tables_dir}")
    return MS.score(spark, kept["model"], spark.read.parquet(kept["user_features"]))


def save_segments(spark: SparkSession, tables_dir: str) -> str:
    """Save the scaling and the centres of the saved segments as tables; returns their folder."""
    prepare(spark)
    mi = _model_input(spark, tables_dir)
    labels = T.read_label_table(spark, tables_dir).select("user_id", F.col("kmeans_cluster").alias("cluster"))
    centres = MD.centres_from_labels(MD.labelled_points(mi.points, labels, "cluster"))
    rows = [(int(label), feature, float(value)) for label, centre in centres.items()
            for feature, value in zip(mi.columns, centre)]
    model_dir = new_run_dir(spark, "segment_model")
    MS.save_model(spark, model_dir, mi.stats, mi.columns,
                  spark.createDataFrame(rows, "cluster int, feature string, value double"), labels)
    return model_dir


def score_new_plays(spark: SparkSession, tables_dir: str, model_dir: str) -> DataFrame:
    """Score all listeners, new plays included, with the segments saved in ``model_dir``."""
    prepare(spark)
    feats = FE.user_features(C.clean_plays(_all_plays(spark, tables_dir)), T.read_profile_table(spark, tables_dir))
    saved = spark.read.parquet(f"{model_dir}/kmeans_labels").withColumnRenamed("cluster", "saved_cluster")
    return (MS.score_complete(spark, model_dir, feats).join(saved, "user_id", "left")
            .select("user_id", "saved_cluster", "cluster", "distance"))


def rescore_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which segment every listener belongs to once the new plays count, without refitting."""
    return score_new_plays(spark, tables_dir, save_segments(spark, tables_dir))


def analysis_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch run on fitted models; lists the result tables written."""
    prepare(spark)
    return AN.run_analysis(spark, T.read_plays(spark, tables_dir), T.read_profile_table(spark, tables_dir),
                           new_run_dir(spark, "analysis"), AN.Options(k=K_DEFAULT, n_blocks=N_BLOCKS, seed=SEED))


# ----------------------------------------------------------------- vector tables
def embedding_cluster_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality metrics of the vector table's given labels."""
    prepare(spark)
    return EA.cluster_quality(T.read_embeddings(spark, tables_dir))


def embedding_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k = 10 on the raw vectors; labels, inertia and agreement with the given labels are written."""
    prepare(spark)
    labels, record = EA.kmeans_labels(T.read_embeddings(spark, tables_dir), 10, 10, SEED)
    run = new_run_dir(spark, "embedding_kmeans")
    out = sinks.write_and_read(labels, f"{run}/labels")
    sinks.write_table(M.scalar_frame(spark, record, {"inertia": "double", "adjusted_rand": "double",
                                                     "normalized_mutual_info": "double"}), f"{run}/record")
    return out


def embedding_pca(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vector table projected on its first two principal components."""
    prepare(spark)
    return EA.project(T.read_embeddings(spark, tables_dir))


# ----------------------------------------------------------------- streams
def _single_table_source(tables_dir: str, name: str) -> tuple[str, str]:
    """A file-stream source for one table file of ``tables_dir`` (glob + base path)."""
    base = tables_dir.rstrip("/")
    return f"{base}/{name}.parque[t]", base


def ingest_play_log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the play log's new files to the plays table through an exactly-once file-sink stream."""
    prepare(spark)
    source, base = _single_table_source(tables_dir, "play_log")
    run = source_dir(spark, "ingest", source)
    return ING.ingest(spark, source, f"{run}/plays", f"{run}/checkpoint", base_path=base)


def saved_tracks_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep saved lists current from the action stream's new files; returns all lists."""
    prepare(spark)
    source, base = _single_table_source(tables_dir, "saved_actions")
    run = source_dir(spark, "saved_tracks_stream", source)
    return SST.run(spark, source, f"{run}/checkpoint", base_path=base)


def kmeans_stream(spark: SparkSession, tables_dir: str, parts: int = 8) -> DataFrame:
    """Mini-batch k-means over feature rows as they arrive; returns its history.

    Listeners who are new, or whose features changed, since the last call are
    delivered in ``parts`` files and learnt from; without any the model stays.
    """
    prepare(spark)
    run = source_dir(spark, "kmeans_stream", tables_dir)
    points = _model_input(spark, tables_dir).points
    delivered = f"{run}/source"
    if path_exists(spark, delivered):
        points = points.join(spark.read.parquet(delivered).select("id", "x"), ["id", "x"], "left_anti")
    points = sinks.materialize(points)
    if not points.isEmpty():
        points.repartition(parts, F.xxhash64("id")).write.mode("append").parquet(delivered)
    return KS.run(spark, delivered, f"{run}/history", f"{run}/checkpoint", K_DEFAULT, SEED)
