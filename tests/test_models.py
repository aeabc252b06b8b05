"""Saved models, saved-label reading, PCA and vector-table laws."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlens import jobs
from playlens.operators import clean as C
from playlens.operators import pca as PCA
from playlens.plans import embedding_analysis as EA
from playlens.plans import model_store as MS
from playlens.plans import modeling as MD
from playlens.session import prepare
from playlens.sources import results as RS
from playlens.sources import tables as T


def test_scan_results_missing_or_malformed(spark):
    prepare(spark)
    scratch = tempfile.mkdtemp(prefix="playlens-results-")
    missing = RS.read_results(spark, os.path.join(scratch, "absent"))
    assert missing.count() == 0 and missing.columns == ["user_id", "kmeans_cluster", "bicluster"]
    bad = os.path.join(scratch, "bad")
    spark.createDataFrame([("u1", 1)], "user_id string, kmeans_cluster int").write.parquet(bad)
    assert RS.read_results(spark, bad).count() == 0


def test_schema_mismatch_is_rejected(spark):
    scratch = tempfile.mkdtemp(prefix="playlens-schema-")
    path = os.path.join(scratch, "play_log.parquet")
    spark.createDataFrame([(1, "u")], "seq int, user_id string").write.parquet(path)
    with pytest.raises(T.SchemaMismatch):
        T.read_play_log(spark, path)


def test_repeated_profile_ids_fail(spark):
    scratch = tempfile.mkdtemp(prefix="playlens-profiles-")
    path = os.path.join(scratch, "listener_profiles.parquet")
    spark.createDataFrame([("u1", "m", 20.0), ("u1", "f", 30.0)],
                          "user_id string, gender string, age double").write.parquet(path)
    with pytest.raises(Exception):
        T.read_profiles(spark, path).collect()


def test_parse_timestamps_sets_aside_bad_text(spark):
    # save times made up for the test, valid and invalid
    actions = spark.createDataFrame(
        [(1, "2026-02-28T23:59:59"), (2, "2026-02-30T10:00:00"), (3, " 2026-01-01T00:00:00"),
         (4, "2026-01-01 00:00:00"), (5, "2026-01-01T24:00:00")], "seq long, committed_at string")
    parsed, rejected = C.parse_committed_at(actions)
    got = {r["seq"]: r["committed_ts"] for r in parsed.collect()}
    assert got[1] is not None and all(got[i] is None for i in (2, 3, 4, 5))
    assert sorted(r["seq"] for r in rejected.collect()) == [2, 3, 4, 5]


def test_saved_model_scores_training_listeners_with_their_labels(spark, sf001):
    prepare(spark)
    feats = jobs._features(spark, sf001).checkpoint()
    mi = MD.model_input(feats)
    model = MD.fit_kmeans(mi.points, mi.columns, 5, 10, 300, 42)
    model_dir = os.path.join(tempfile.mkdtemp(prefix="playlens-model-"), "model")
    labels = model.labels.select(F.col("id").alias("user_id"), "cluster")
    MS.save_model(spark, model_dir, mi.stats, mi.columns, model.centres_frame(spark), labels)
    scored = MS.score(spark, model_dir, feats)
    joined = scored.join(labels.withColumnRenamed("cluster", "fit"), "user_id")
    assert scored.count() == feats.count()
    assert joined.where(F.col("cluster") != F.col("fit")).count() == 0


def test_pca_centred_and_signed(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(200, 4)) * np.array([5.0, 2.0, 1.0, 0.5])
    pts = spark.createDataFrame([(f"p{i}", base[i].tolist()) for i in range(200)], "id string, x array<double>")
    mean, comps, ratios = PCA.principal_components(pts, 4)
    cov = np.cov(base.T, bias=True)
    vals = np.sort(np.linalg.eigvalsh(cov))[::-1]
    assert ratios == pytest.approx(vals[:2] / vals.sum())
    assert all(c[np.argmax(np.abs(c))] > 0 for c in comps)
    proj = PCA.project(pts, mean, comps, ratios).toPandas()
    assert abs(proj["pc1"].mean()) < 1e-9 and abs(proj["pc2"].mean()) < 1e-9


def test_embedding_filters_invalid_vectors(spark):
    good = [float(i) for i in range(4)]
    rows = [(1, good, 0), (2, None, 0), (3, [1.0, None, 2.0, 3.0], 1), (4, [1.0, float("nan"), 2.0, 3.0], 1),
            (5, [1.0, 2.0], 1), (6, good, None)]
    emb = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert sorted(r["id"] for r in EA.valid_vectors(emb, 4).collect()) == [1, 6]
    assert sorted(r["id"] for r in EA.valid_vectors(emb, 4, need_label=True).collect()) == [1]


def test_tsv_sources_are_verbatim_and_ordered(spark, tmp_path):
    from playlens.sources import text_files as TF
    # rows made up for the test: quotes, 'NA', an empty field and a repeated play
    log = tmp_path / "log"
    log.mkdir()
    (log / "part-1.tsv").write_text(
        "user_1\t2009-05-04T23:08:57Z\tid1\tNA\tt1\t\"Heroes\n"
        "user_1\t2009-05-04T13:54:10Z\t\tBand (live)\tt2\t12\" Mix\n"
        "user_1\t2009-05-04T13:54:10Z\t\tBand (live)\tt2\t12\" Mix\n", encoding="utf-8")
    (log / "part-2.tsv").write_text("user_2\t\tid3\tnull\t\t \n", encoding="utf-8")
    plays = TF.read_play_log_tsv(spark, str(log)).orderBy("seq").collect()
    assert [r["seq"] for r in plays] == [0, 1, 2, 3]
    assert plays[0]["artist"] == "NA" and plays[0]["track"] == '"Heroes'
    assert plays[1]["track"] == '12" Mix' and plays[1]["artist_id"] is None
    assert plays[3]["ts"] is None and plays[3]["artist"] == "null" and plays[3]["track"] == " "
    prof = tmp_path / "profiles.tsv"
    prof.write_text("#id\tgender\tage\tcountry\nuser_1\tm\t23\tX\nuser_2\t\t\tY\n", encoding="utf-8")
    got = {r["user_id"]: (r["age"], r["gender"]) for r in TF.read_profiles_tsv(spark, str(prof)).collect()}
    assert got == {"user_1": (23.0, "m"), "user_2": (None, None)}


def test_result_tables_round_trip(spark, sf0001):
    prepare(spark)
    written = {r["table_name"]: r["rows"] for r in jobs.write_result_tables(spark, sf0001).collect()}
    assert set(written) == {"cluster_sizes", "cocluster_stats", "migration", "assignments", "crosstab", "segments"}
    assert written["cocluster_stats"] == 4
    assert written["migration"] == written["assignments"] == jobs.user_assignments(spark, sf0001).count()
    assert written["crosstab"] == jobs.migration_crosstab(spark, sf0001).count()
    assert written["segments"] == jobs.segment_export(spark, sf0001).count()


def test_metrics_document_round_trip(spark, sf0001):
    import json
    from playlens.plans import analysis as AN
    prepare(spark)
    doc = jobs.write_metrics_json(spark, sf0001)
    row = doc.first().asDict(recursive=True)
    path = os.path.join(tempfile.mkdtemp(prefix="playlens-doc-"), "metrics.json")
    AN.write_metrics(doc, path)
    with open(path, encoding="utf-8") as fh:
        back = json.load(fh)
    assert back["optimal_k"] == 5 and back["n_biclusters"] == 4
    assert back["dataset_stats"]["n_plays"] == row["dataset_stats"]["n_plays"]
    assert back["kmeans_metrics"]["silhouette"] == pytest.approx(row["kmeans_metrics"]["silhouette"])
    assert back["comparison_metrics"]["adjusted_rand"] == pytest.approx(row["comparison_metrics"]["adjusted_rand"])
    assert {int(k): v for k, v in back["kmeans_metrics"]["sizes"].items()} == row["kmeans_metrics"]["sizes"]


def test_comparison_table_format(spark):
    from playlens.operators import metrics as M
    km = {"silhouette": 0.191066, "davies_bouldin": 1.162245, "calinski_harabasz": 10.269786, "n_clusters": 5,
          "balance": None}
    bc = {"mean_density": 0.589462, "n_biclusters": 4, "user_coverage": 1.0, "artist_coverage": 0.98765}
    rows = {r["model"]: r for r in M.comparison_table(spark, km, bc).collect()}
    k, b = rows["K-Means Clustering"], rows["Bi-Clustering"]
    assert (k["silhouette"], k["davies_bouldin"], k["calinski_harabasz"], k["n_clusters"], k["cluster_balance"]) == \
        ("0.1911", "1.1622", "10.3", "5", "-")
    assert (b["avg_density"], b["n_biclusters"], b["user_coverage"], b["artist_coverage"], b["silhouette"]) == \
        ("0.5895", "4", "100.00%", "98.77%", "-")


def test_published_versions_replace_rows_without_deleting(spark):
    from playlens.sources import sinks
    table = os.path.join(tempfile.mkdtemp(prefix="playlens-publish-"), "recommendations")
    first = sinks.publish_version(spark.createDataFrame([("a", 1)], "account_id string, rank int"), table)
    assert [r["account_id"] for r in sinks.read_latest(spark, table).collect()] == ["a"]
    second = sinks.publish_version(spark.createDataFrame([("b", 1)], "account_id string, rank int"), table)
    assert [r["account_id"] for r in sinks.read_latest(spark, table).collect()] == ["b"]
    assert first != second and os.path.exists(first)
    assert sinks.read_latest(spark, os.path.join(table, "absent")) is None


def test_sweep_gives_nulls_for_more_clusters_than_distinct_points(spark):
    from playlens.plans.modeling import fit_kmeans, sweep
    rows = [(f"u{i}", [float(i % 3), 0.0]) for i in range(9)]
    points = spark.createDataFrame(rows, "id string, x array<double>")
    found = {row["k"]: row for row in sweep(points, [2, 3, 5, 20], n_starts=2)}
    assert found[2]["silhouette"] is not None and found[3]["inertia"] == 0.0
    assert all(found[k][name] is None for k in (5, 20) for name in ("inertia", "silhouette", "davies_bouldin"))
    with pytest.raises(ValueError, match="distinct points"):
        fit_kmeans(points, ["a", "b"], k=5, n_starts=1)
