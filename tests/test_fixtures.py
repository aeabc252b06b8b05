"""Hand-sized inputs with known answers, built in the tests themselves.

Listener ids, artists and titles below are made up for the tests.
"""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlens.functions.vectors import to_points
from playlens.operators import clean as C
from playlens.operators import cocluster as CC
from playlens.operators import features as FE
from playlens.operators import kmeans as KM
from playlens.operators import metrics as M
from playlens.operators import segments as SG
from playlens.plans import modeling as MD
from playlens.session import prepare

PLAY_SCHEMA = "seq long, user_id string, ts timestamp, artist string, track string"


def plays_df(spark, rows):
    return spark.createDataFrame(rows, PLAY_SCHEMA)


def t(h, m=0, day=1):
    return dt.datetime(2008, 1, day, h, m)


@pytest.fixture(scope="module", autouse=True)
def _prepared(spark):
    prepare(spark)


# ----------------------------------------------------------------- metrics

def four_points(spark):
    rows = [("p0", 0, [0.0]), ("p1", 0, [1.0]), ("p2", 1, [4.0]), ("p3", 1, [6.0])]
    return spark.createDataFrame(rows, "id string, label int, x array<double>")


def test_four_point_metrics(spark):
    pts = four_points(spark)
    s = M.ClusterSummary(pts)
    assert s.inertia() == pytest.approx(2.5)
    assert s.davies_bouldin() == pytest.approx(1 / 3, abs=1e-6)
    assert s.calinski_harabasz() == pytest.approx(16.2)
    sil, n = M.mean_silhouette(pts, s)
    assert sil == pytest.approx(0.653734, abs=1e-6)
    assert n == 4


def test_silhouette_renumbering_and_sample(spark):
    pts = four_points(spark).withColumn("label", 7 - F.col("label"))
    sil, _ = M.mean_silhouette(pts)
    assert sil == pytest.approx(0.653734, abs=1e-6)
    sampled, n = M.mean_silhouette(pts, sample=10, seed=42)
    assert sampled == pytest.approx(sil) and n == 4


def test_degenerate_labels_give_null(spark):
    one = spark.createDataFrame([("a", 0, [0.0]), ("b", 0, [1.0]), ("c", 0, [3.0])],
                                "id string, label int, x array<double>")
    each = spark.createDataFrame([("a", 0, [0.0]), ("b", 1, [1.0]), ("c", 2, [3.0])],
                                 "id string, label int, x array<double>")
    for pts in (one, each):
        s = M.ClusterSummary(pts)
        assert s.davies_bouldin() is None and s.calinski_harabasz() is None
        assert M.mean_silhouette(pts, s)[0] is None


def test_contingency_agreement_and_balance():
    table = np.array([[0, 0, 1, 0], [4, 0, 0, 1], [9, 1, 0, 2], [9, 0, 0, 1], [13, 0, 0, 0]], dtype=float)
    assert M.adjusted_rand_from(table) == pytest.approx(0.043863, abs=1e-6)
    assert M.normalized_mutual_info_from(table) == pytest.approx(0.195872, abs=1e-6)
    assert M.size_balance([1, 5, 12, 10, 13]) == pytest.approx(0.552965, abs=1e-6)
    assert M.size_balance(table.sum(axis=0)) == pytest.approx(1.399201, abs=1e-6)
    assert M.adjusted_rand_from(table) == pytest.approx(M.adjusted_rand_from(table.T))
    assert M.adjusted_rand_from(np.array([[3.0]])) == 1.0
    assert M.normalized_mutual_info_from(np.array([[3.0]])) == 1.0
    assert M.normalized_mutual_info_from(np.array([[3.0, 2.0]])) == 0.0


# ----------------------------------------------------------------- cleaning and features

def test_filter_order_is_one_pass_each(spark):
    rows = [(1, "u1", t(1), "A", "x"), (2, "u1", t(2), "A", "y"), (3, "u1", t(3), "B", "z"),
            (4, "u2", t(4), "B", "x"), (5, "u2", t(5), "C", "x")]
    out = C.clean_plays(plays_df(spark, rows), 2, 2).orderBy("seq").collect()
    assert [r["seq"] for r in out] == [1, 2, 3]


def test_day_span_counts_elapsed_days(spark):
    rows = [(1, "u", t(23, 0, 1), "A", "x"), (2, "u", t(1, 0, 2), "A", "y")]
    r = FE.user_temporal(plays_df(spark, rows)).first()
    assert r["listening_span_days"] == 0 and r["plays_per_day"] == pytest.approx(2.0)


def test_all_null_times_give_null_temporal(spark):
    rows = [(1, "u", None, "A", "x"), (2, "u", None, "A", "y")]
    r = FE.user_temporal(plays_df(spark, rows)).first()
    assert r["first_listen"] is None and r["listening_span_days"] is None and r["plays_per_day"] is None


def test_age_fill_uses_retained_listeners_only(spark):
    retained = spark.createDataFrame([("u1",), ("u2",), ("u3",)], "user_id string")
    profiles = spark.createDataFrame(
        [("u1", 20.0, "m"), ("u2", 25.0, None), ("u3", None, "M"), ("u4", 90.0, "f")],
        "user_id string, age double, gender string")
    ages = {r["user_id"]: r["age"] for r in FE.impute_age(retained, profiles).collect()}
    assert ages == {"u1": 20.0, "u2": 25.0, "u3": 22.5}
    flags = {r["user_id"]: (r["is_male"], r["is_female"]) for r in FE.gender_flags(retained, profiles).collect()}
    assert flags == {"u1": (1, 0), "u2": (0, 0), "u3": (0, 0)}


def test_constant_feature(spark):
    feats = spark.createDataFrame([("a", 7.0, 1.0), ("b", 7.0, 2.0), ("c", 7.0, 4.0)],
                                  "user_id string, c double, v double")
    std = FE.scale_standard(feats, ["c", "v"]).collect()
    mm = FE.scale_minmax(feats, ["c", "v"]).collect()
    assert all(r["c"] == 0.0 for r in std) and all(r["c"] == 0.0 for r in mm)
    assert sorted(r["v"] for r in mm) == [0.0, pytest.approx(1 / 3), 1.0]
    corr = {(r["feature_a"], r["feature_b"]): r["correlation"]
            for r in FE.feature_correlation(feats, ["c", "v"]).collect()}
    assert corr[("c", "v")] is None and corr[("c", "c")] is None and corr[("v", "v")] == 1.0


def test_segment_ties_all_power_explorers(spark):
    feats = spark.createDataFrame([(f"u{i}", 10, 0.5) for i in range(6)],
                                  "user_id string, total_plays long, artist_diversity double")
    assert {r["behavior_group"] for r in SG.behavior_groups(feats).collect()} == {"Power Explorers"}


def test_interaction_matrix_is_zero_filled(spark):
    cells = spark.createDataFrame([("u1", "A", 2), ("u2", "B", 1)], "user_id string, artist string, play_count long")
    m = {(r["user_id"], r["artist"]): r["play_count"] for r in FE.interaction_matrix(cells).collect()}
    assert m == {("u1", "A"): 2, ("u1", "B"): 0, ("u2", "A"): 0, ("u2", "B"): 1}


# ----------------------------------------------------------------- co-cluster blocks

def test_block_statistics(spark):
    cells = spark.createDataFrame([("u1", "A", 3), ("u1", "B", 1), ("u2", "C", 2), ("u3", "C", 5)],
                                  "user_id string, artist string, play_count long")
    users = spark.createDataFrame([("u1", 0), ("u2", 0), ("u3", 1)], "user_id string, bicluster int")
    artists = spark.createDataFrame([("A", 0), ("B", 0), ("C", 1)], "artist string, bicluster int")
    stats = {r["bicluster"]: r for r in CC.cocluster_stats(cells, users, artists, 3).collect()}
    assert stats[0]["total_plays"] == 4 and stats[0]["avg_plays_per_user"] == 2 and stats[0]["density"] == 0.5
    assert stats[1]["total_plays"] == 5 and stats[1]["density"] == 1.0
    assert stats[2]["density"] == 0.0 and stats[2]["avg_plays_per_user"] is None
    ev = CC.evaluate_coclustering(CC.cocluster_stats(cells, users, artists, 3), users, artists)
    assert ev["mean_density"] == pytest.approx(0.75)


@pytest.mark.parametrize("blocks", [3, 4])
def test_planted_blocks_are_recovered(spark, blocks):
    rng = np.random.default_rng(blocks)
    rows = []
    for bu in range(blocks):
        for ba in range(blocks):
            for u in range(30):
                for a in range(20):
                    if bu == ba:
                        rows.append((f"u{bu}_{u:02d}", f"a{ba}_{a:02d}", 10))
                    elif rng.random() < 0.05:
                        rows.append((f"u{bu}_{u:02d}", f"a{ba}_{a:02d}", 1))
    cells = spark.createDataFrame(rows, "user_id string, artist string, play_count long")
    fit = CC.cocluster_fit(cells, k=blocks).toPandas()
    fit["truth"] = fit["id"].str.slice(1, 2).astype(int)
    for side in ("user", "artist"):
        f = fit[fit.side == side]
        table = np.zeros((blocks, blocks))
        for a, b in zip(f.truth, f.bicluster):
            table[a, b] += 1
        assert M.adjusted_rand_from(table) == 1.0


# ----------------------------------------------------------------- k-means

def blobs(spark, per=40, k=5, dim=5, seed=0):
    rng = np.random.default_rng(seed)
    rows = []
    for c in range(k):
        centre = np.zeros(dim)
        centre[c] = 20.0
        for i in range(per):
            rows.append((f"p{c}_{i:03d}", (centre + rng.normal(size=dim)).tolist()))
    return spark.createDataFrame(rows, "id string, x array<double>")


def test_kmeans_recovers_planted_blobs_and_is_a_local_optimum(spark):
    pts = blobs(spark)
    model = MD.fit_kmeans(pts, [f"f{i}" for i in range(5)], k=5, n_starts=10, seed=42)
    labels = model.labels.toPandas()
    truth = labels["id"].str.slice(1, 2).astype(int)
    table = np.zeros((5, 5))
    for a, b in zip(truth, labels["cluster"]):
        table[a, b] += 1
    assert M.adjusted_rand_from(table) == 1.0
    # every point is nearest to its own cluster's mean, and the centres are those means
    x = pts.toPandas().set_index("id").loc[labels["id"], "x"]
    mat = np.vstack(x.values)
    means = np.vstack([mat[labels["cluster"].values == c].mean(axis=0) for c in range(5)])
    assert np.allclose(means, model.centres)
    nearest = ((mat[:, None, :] - means[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels["cluster"].values).all()
    # numbering follows the smallest id of each cluster
    firsts = labels.groupby("cluster")["id"].min().sort_index().tolist()
    assert firsts == sorted(firsts)
    again = MD.fit_kmeans(pts, [], k=5, n_starts=10, seed=42).labels.toPandas()
    assert again.sort_values("id")["cluster"].tolist() == labels.sort_values("id")["cluster"].tolist()


def test_sweep_picks_planted_k(spark):
    rows = MD.sweep(blobs(spark), list(range(2, 8)), n_starts=10, seed=42)
    sweep = spark.createDataFrame([(r["k"], r["inertia"], r["silhouette"], r["davies_bouldin"],
                                    r["calinski_harabasz"]) for r in rows],
                                  "k int, inertia double, silhouette double, davies_bouldin double, "
                                  "calinski_harabasz double")
    assert M.best_k(sweep).first()["best_k"] == 5


def test_minibatch_history_laws(spark):
    res = MD.minibatch(blobs(spark), k=5, steps=6, batch_size=32, seed=42)
    hist = res.history.orderBy("step").collect()
    assert [r["step"] for r in hist] == list(range(1, 7))
    assert hist[0]["center_shift"] == 0.0 and all(r["center_shift"] >= 0 and r["inertia"] >= 0 for r in hist)
    assert res.labels.count() == 200


def test_predict_ties_go_to_lower_label(spark):
    pts = spark.createDataFrame([("a", [0.0]), ("b", [2.0])], "id string, x array<double>")
    out = {r["id"]: (r["cluster"], r["distance"]) for r in
           MD.predict(pts, {3: np.array([1.0]), 1: np.array([3.0])}).collect()}
    assert out == {"a": (3, 1.0), "b": (1, 1.0)}


# ----------------------------------------------------------------- saved tracks

ACTION_SCHEMA = "seq long, account_id string, action string, artist string, track string, committed_at string"


def actions_df(spark, rows):
    return spark.createDataFrame(rows, ACTION_SCHEMA)


# ----------------------------------------------------------------- recommendations


# ----------------------------------------------------------------- search and awkward text


def test_points_helper(spark):
    df = spark.createDataFrame([("a", 1, 2.0)], "user_id string, p long, q double")
    r = to_points(df, "user_id", ["p", "q"]).first()
    assert r["id"] == "a" and r["x"] == [1.0, 2.0]
    assert KM.renumber(spark.createDataFrame([("b", 4), ("a", 9)], "id string, cluster int"))[1] == {9: 0, 4: 1}


def simulate_saved(rows, cap):
    """Plain-Python application of the saved-track rules, for comparison."""
    lists = {}
    for seq, acc, action, artist, track, at in sorted(rows):
        cur = lists.setdefault(acc, [])
        if action == "clear":
            lists[acc] = []
            continue
        a, t = (artist or "").strip(), (track or "").strip()
        if not a or not t or any(e[0].lower() == a.lower() and e[1].lower() == t.lower() for e in cur):
            continue
        cur.insert(0, (a, t, at, seq))
        del cur[cap:]
    return {acc: cur for acc, cur in lists.items() if cur}
