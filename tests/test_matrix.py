"""The zero-filled listener-by-artist matrix."""

import pytest

from playlens.operators import features


@pytest.fixture()
def large_tables(spark):
    """Joins as they are planned for tables too large to send to every task."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def test_the_zeros_are_never_shuffled(spark, large_tables, monkeypatch, capsys):
    monkeypatch.setattr(features, "MATRIX_BLOCK", 3)
    played = {(f"u{i}", f"a{i * j % 17}"): i + j for i in range(1, 9) for j in range(1, 6)}
    cells = spark.createDataFrame([(*pair, n) for pair, n in played.items()], "user_id string, artist string, play_count long")
    matrix = features.interaction_matrix(cells)
    users, artists = ({pair[k] for pair in played} for k in (0, 1))
    want = sorted((u, a, played.get((u, a), 0)) for u in users for a in artists)
    assert sorted(map(tuple, matrix.collect())) == want
    capsys.readouterr()
    matrix.explain()
    plan = capsys.readouterr().out
    assert 0 < plan.index("Generate explode") < plan.index("Exchange")


def test_no_plays_give_an_empty_matrix(spark):
    assert features.interaction_matrix(spark.createDataFrame([], "user_id string, artist string, play_count long")).count() == 0
