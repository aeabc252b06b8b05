"""Streams equal their batch counterparts across batch boundaries and restarts."""

import glob
import json
import os
import random
import shutil
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F
from playlens.session import prepare
from playlens.sources import tables as T
from playlens.streaming import ingest as ING
from playlens.streaming import kmeans_stream as KS
from playlens.streaming import saved_tracks as SST


def split_into_files(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` Parquet files in ``order_col`` order, oldest first."""
    os.makedirs(folder, exist_ok=True)
    bounds = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(order_col) > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col(order_col) <= edges[i + 1])
        chunk = tempfile.mkdtemp(dir=os.path.dirname(folder), prefix=f"chunk{i:03d}-")
        df.where(cond).coalesce(1).write.mode("append").parquet(chunk)
        [name] = [n for n in os.listdir(chunk) if n.endswith(".parquet")]
        target = os.path.join(folder, f"part-{i:03d}.parquet")
        os.rename(os.path.join(chunk, name), target)
        os.utime(target, (1_000_000 + i, 1_000_000 + i))


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def scratch():
    return tempfile.mkdtemp(prefix="playlens-streams-")


def test_ingest_resumes_without_loss_or_duplicates(spark, sf001, scratch):
    prepare(spark)
    plays = T.read_plays(spark, sf001)
    staged = os.path.join(scratch, "plays_all")
    split_into_files(plays, staged, 3, "seq")
    source = os.path.join(scratch, "plays_src")
    os.makedirs(source)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    os.link(os.path.join(staged, files[0]), os.path.join(source, files[0]))
    table, ckpt = os.path.join(scratch, "plays_table"), os.path.join(scratch, "plays_ckpt")
    first = ING.ingest(spark, source, table, ckpt, max_files_per_trigger=1).count()
    for f in files[1:]:
        os.link(os.path.join(staged, f), os.path.join(source, f))
    ING.ingest(spark, source, table, ckpt, max_files_per_trigger=1)
    final = ING.ingest(spark, source, table, ckpt, max_files_per_trigger=1)
    assert 0 < first < plays.count()
    assert final.count() == plays.count() == final.select("seq").distinct().count()
    assert final.exceptAll(plays).isEmpty() and plays.exceptAll(final).isEmpty()


def test_kmeans_stream_keeps_history_per_batch(spark, scratch):
    prepare(spark)
    # points made up for the test: two well separated groups
    pts = spark.createDataFrame([(f"a{i}", [float(i % 3), 0.0]) for i in range(30)]
                                + [(f"b{i}", [100.0 + i % 3, 0.0]) for i in range(30)],
                                "id string, x array<double>")
    source = os.path.join(scratch, "points")
    split_into_files(pts.withColumn("o", F.xxhash64("id")), source, 3, "o")
    hist = KS.run(spark, source, os.path.join(scratch, "km_state"), os.path.join(scratch, "km_ckpt"), k=2)
    again = KS.run(spark, source, os.path.join(scratch, "km_state"), os.path.join(scratch, "km_ckpt"), k=2)
    h = hist.orderBy("batch_id").collect()
    assert [r["batch_id"] for r in h] == [0, 1, 2]
    assert sum(r["n_points"] for r in h) == 60 and h[0]["center_shift"] == 0.0
    assert again.count() == 3


def test_saved_tracks_state_follows_the_rules_in_any_batches(spark, scratch):
    """Few names, a short list and many clears, so that tracks are pushed out and saved again."""
    rng = random.Random(3)
    actions = [(k, f"account {rng.randint(0, 4)}", rng.choices(["commit", "clear", "other"], [30, 1, 1])[0],
                rng.choice([" A", "a", "B", None]), rng.choice(["x", "X ", "y", "z", "v", " "]), f"time {k}")
               for k in range(900)]
    expected = {}
    for seq, account, action, artist, track, time in actions:
        held = expected.setdefault(account, [])
        artist, track = (artist or "").strip(), track.strip()
        if action == "clear":
            held.clear()
        elif action == "commit" and artist and track and \
                (artist.lower(), track.lower()) not in [(a.lower(), t.lower()) for a, t, _, _ in held]:
            held.insert(0, (artist, track, time, seq))
            del held[3:]
    frame = spark.createDataFrame(actions, "seq long, account_id string, action string, artist string, track string, "
                                           "committed_at string")
    source = os.path.join(scratch, "short_lists")
    split_into_files(frame, source, 7, "seq")
    found = SST.run(spark, source, os.path.join(scratch, "short_ckpt"), cap=3, max_files_per_trigger=2)
    assert rows(found, ["account_id", "position", "artist", "track", "committed_at", "seq"]) == sorted(
        (account, place + 1, *track) for account, held in expected.items() for place, track in enumerate(held))


def test_kmeans_stream_makes_up_missing_centres(spark, scratch):
    first = spark.createDataFrame([(f"a{i}", [0.0, 0.0]) for i in range(5)], "id string, x array<double>")
    later = spark.createDataFrame([(f"b{i}", [float(i % 2) * 9, 5.0]) for i in range(20)], "id string, x array<double>")
    source, table = os.path.join(scratch, "late_points"), os.path.join(scratch, "late_history")
    for points in (first, later):
        points.coalesce(1).write.mode("append").parquet(source)
        KS.run(spark, source, table, os.path.join(scratch, "late_ckpt"), k=3)
    centres, counts = KS.state_before(spark, table)
    assert sorted(centres.tolist()) == [[0.0, 0.0], [0.0, 5.0], [9.0, 5.0]]
    assert sorted(counts.tolist()) == [5.0, 10.0, 10.0]


SESSION = """
import json, sys
from playlens import jobs
from playlens.session import build_session
tables, shared = sys.argv[1:]
spark = build_session("local[4]", "restart", 4, {"spark.checkpoint.dir": shared})
found = {job.__name__: sorted(map(str, job(spark, tables).collect()))
         for job in (jobs.ingest_play_log_stream, jobs.saved_tracks_stream, jobs.kmeans_stream)}
print(json.dumps(found))
"""


def test_second_session_reads_only_new_files(sf0001, scratch):
    """Two sessions that share nothing but ``spark.checkpoint.dir``."""
    tables, shared = os.path.join(scratch, "tables"), os.path.join(scratch, "shared")
    shutil.copytree(sf0001, tables)
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

    def session():
        # Started elsewhere, as on a cluster: Python finds the package only in the main process.
        code = f"import sys; sys.path.insert(0, {root!r})\n{SESSION}"
        done = subprocess.run([sys.executable, "-c", code, tables, shared], capture_output=True, text=True, cwd=scratch,
                              check=True)
        batches = {path: len([name for name in os.listdir(path) if name.isdigit()])
                   for path in glob.glob(f"{shared}/playlens-results/*/source-*/checkpoint/commits")}
        return json.loads(done.stdout.splitlines()[-1]), batches

    found, batches = session()
    assert len(batches) == 3 and all(found.values())
    assert session() == (found, batches)
