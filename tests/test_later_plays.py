"""Jobs on what follows the log: list periods, recommendation hits, rescoring and resumed streams."""

import os
import random
import shutil

from playlens import jobs
from playlens.operators.recommendation_hits import recommendation_hits
from playlens.operators.saved_periods import saved_track_periods
from playlens.sources import tables as T

ACTIONS = "seq long, account_id string, action string, artist string, track string, committed_at string"


def periods(actions, cap):
    """The rules applied one action at a time."""
    lists, out = {}, {}
    for seq, account, action, artist, track, _ in actions:
        held = lists.setdefault(account, {})
        if action == "clear":
            for saved in held.values():
                out[saved] = (seq, "clear")
            held.clear()
            continue
        key = ((artist or "").strip().lower(), (track or "").strip().lower())
        if "" in key or key in held:
            continue
        held[key] = seq
        out[seq] = (None, None)
        if len(held) > cap:
            out[held.pop(next(iter(held)))] = (seq, "cap")
    return out


def test_periods_follow_the_list_rules(spark):
    rng = random.Random(3)
    rows = [(seq, rng.choice("ab"), "clear" if rng.random() < 0.04 else "commit", rng.choice(["X", " x", "y", "z", None, ""]),
             rng.choice(["t", "u ", "v"]), "") for seq in range(400)]
    for cap in (2, 5, 1000):
        found = saved_track_periods(spark.createDataFrame(rows, ACTIONS), cap).collect()
        assert {row["saved_seq"]: (row["removed_seq"], row["reason"]) for row in found} == periods(rows, cap)
    assert saved_track_periods(spark.createDataFrame([], ACTIONS)).count() == 0


def test_hits_of_recommendations(spark):
    given = spark.createDataFrame(
        [("clustering", "a", 1, "X", "one"), ("clustering", "a", 2, "Y", "two"), ("clustering", "a", 3, "Z", "three"),
         ("biclustering", "b", 1, "Y", "two"), ("clustering", "c", 1, "Y", "two")],
        "model string, account_id string, rank int, artist string, track string")
    accounts = spark.createDataFrame([("a", "u"), ("b", "u"), ("c", "away"), ("d", None)], "account_id string, user_id string")
    before = spark.createDataFrame([("u", "z", "THREE")], "user_id string, artist string, track string")
    after = spark.createDataFrame([("u", " y ", "Two"), ("u", "y", "two"), ("u", "Z", "three"), ("away", None, "two"),
                                   (None, "y", "two")], "user_id string, artist string, track string")
    found = {row[0]: tuple(row[1:]) for row in recommendation_hits(given, accounts, before, after).collect()}
    assert found == {"clustering": (2, 3, 2, 1, 2 / 3, 0.5, 0.25), "biclustering": (2, 1, 1, 1, 1.0, 0.5, 0.5)}
    nobody = recommendation_hits(given, accounts, before, after.where("false")).collect()
    assert {tuple(row[1:]) for row in nobody} == {(0, 0, 0, 0, None, None, None)}


def test_rescoring_without_new_plays_changes_nothing(spark, sf0001, tmp_path):
    for name in ("play_log", "listener_profiles", "saved_assignments"):
        os.symlink(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    T.read_recent_plays(spark, sf0001).where("false").write.parquet(str(tmp_path / "recent_plays.parquet"))
    known = {row["user_id"]: row for row in jobs.kmeans_predict(spark, sf0001).collect()}
    found = jobs.rescore_listeners(spark, str(tmp_path)).collect()
    assert len(found) == len(known) > 0
    for row in found:
        assert row["cluster"] == known[row["user_id"]]["cluster"]
        assert abs(row["distance"] - known[row["user_id"]]["distance"]) < 1e-6


def test_ingest_continues_with_new_files(spark, sf0001, tmp_path):
    folder = tmp_path / "play_log.parquet"
    folder.mkdir()
    shutil.copy(f"{sf0001}/play_log.parquet", folder / "first.parquet")
    rows = T.read_plays(spark, sf0001).count()
    assert jobs.ingest_play_log_stream(spark, str(tmp_path)).count() == rows
    assert jobs.ingest_play_log_stream(spark, str(tmp_path)).count() == rows
    shutil.copy(f"{sf0001}/play_log.parquet", folder / "second.parquet")
    assert jobs.ingest_play_log_stream(spark, str(tmp_path)).count() == 2 * rows
