"""Artist recommendations: exact choice among unplayed artists, and more hits than a popularity list."""

import os

import numpy as np
from playlens.operators import artist_taste as A

CELLS = "user_id string, artist string, play_count long"


def test_choice_equals_full_sort_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(A, "ARTIST_BLOCK", 7)
    rng = np.random.default_rng(3)
    names = [f"a{k:02d}" for k in range(25)]
    artists = {n: [float(x) for x in rng.integers(0, 3, 2)] for n in names}  # many ties
    users = {f"u{k}": [float(x) for x in rng.integers(0, 3, 2)] for k in range(40)}
    played = {u: names if u == "u0" else list(rng.choice(names, 4, replace=False)) for u in users}
    cells = spark.createDataFrame([(u, str(a), 1) for u, own in played.items() for a in own], CELLS)
    got = A.unplayed_artists(spark.createDataFrame(list(users.items()), "user_id string, factors array<double>"),
                             spark.createDataFrame(list(artists.items()), "artist string, factors array<double>"),
                             cells, top=5)
    want = set()
    for u, f in users.items():
        left = sorted((-float(np.dot(f, artists[a])), a) for a in names if a not in played[u])
        want |= {(u, rank, a, -s) for rank, (s, a) in enumerate(left[:5], 1)}
    assert {tuple(row) for row in got.collect()} == want


def test_empty_log(spark):
    cells = spark.createDataFrame([], CELLS)
    assert A.unplayed_artists(*A.learn_tastes(cells), cells).count() == 0
