"""Cleaning, prefixes, samples and per-listener histories of the play log.

Threshold filters are an aggregate (with map-side partial counts, so a hot
artist or listener costs one partial row per task) followed by a semi join on
the surviving keys; AQE turns the semi join into a broadcast when the key set
is small at run time and splits skewed partitions when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import nth_smallest
from ..sources.tables import PLAY_COLUMNS

DEFAULT_MIN_ARTIST_PLAYS = 5
DEFAULT_MIN_USER_PLAYS = 20


def filter_min_artist_plays(plays: DataFrame, m: int = DEFAULT_MIN_ARTIST_PLAYS) -> DataFrame:
    """Plays of artists (exact text) with at least ``m`` rows; null artists drop out."""
    kept = (plays.where(F.col("artist").isNotNull())
                 .groupBy("artist").agg(F.count(F.lit(1)).alias("n"))
                 .where(F.col("n") >= m).select("artist"))
    return plays.join(kept, "artist", "left_semi").select(*plays.columns)


def filter_min_user_plays(plays: DataFrame, m: int = DEFAULT_MIN_USER_PLAYS) -> DataFrame:
    """Plays of listeners with at least ``m`` rows of the given input."""
    kept = (plays.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
                 .where(F.col("n") >= m).select("user_id"))
    return plays.join(kept, "user_id", "left_semi").select(*plays.columns)


def clean_plays(plays: DataFrame, min_artist_plays: int = DEFAULT_MIN_ARTIST_PLAYS,
                min_user_plays: int = DEFAULT_MIN_USER_PLAYS) -> DataFrame:
    """Rare artists out, then light listeners out, one pass each, in that order."""
    base = plays.select(*PLAY_COLUMNS)
    return filter_min_user_plays(filter_min_artist_plays(base, min_artist_plays), min_user_plays)


def dataset_stats(clean: DataFrame) -> DataFrame:
    """Plays, listeners, artists, distinct titles and the time range, one row."""
    return clean.agg(
        F.count(F.lit(1)).alias("n_plays"),
        F.countDistinct("user_id").alias("n_users"),
        F.countDistinct("artist").alias("n_artists"),
        F.countDistinct("track").alias("n_tracks"),
        F.min("ts").alias("first_play"),
        F.max("ts").alias("last_play"),
    )


def scan_prefix(plays: DataFrame, n: int = 1_000_000) -> DataFrame:
    """The first ``n`` rows of the log by ``seq`` (unique).

    The place of the n-th row is found by counting, so taking the rows is a filter
    that the scan can use, and nothing is sorted or moved.
    """
    last = nth_smallest(plays, "seq", n)
    rows = plays.select(*PLAY_COLUMNS)
    if last is not None:
        return rows.where(F.col("seq") <= last)
    return rows if n > 0 else rows.limit(0)


def user_sample_key(seed: int):
    """Repeatable per-listener random key: md5 of 'seed:user_id'."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("user_id")))


def sample_users(plays: DataFrame, n: int = 500, seed: int = 42) -> DataFrame:
    """Exactly min(n, listeners) listeners, uniformly and repeatably chosen,
    with all of their plays.  The choice depends only on the ids and the seed."""
    chosen = (plays.select("user_id").distinct()
                   .withColumn("k", user_sample_key(seed))
                   .orderBy("k", "user_id").limit(n).select("user_id"))
    return plays.select(*PLAY_COLUMNS).join(chosen, "user_id", "left_semi").select(*PLAY_COLUMNS)


def user_history(plays: DataFrame, limit: int = 500) -> DataFrame:
    """Every listener's first ``limit`` plays in file order, ranked 1.. by seq.

    ``row_number() <= limit`` is planned as a WindowGroupLimit, so each map
    task forwards at most ``limit`` rows per listener, even for a listener that
    holds a large share of the log.
    """
    w = Window.partitionBy("user_id").orderBy("seq")
    return (plays.withColumn("rank", F.row_number().over(w))
                 .where(F.col("rank") <= limit)
                 .select("user_id", "rank", "seq", "ts", "artist", "track"))


def known_user_ids(labels: DataFrame, plays: DataFrame) -> DataFrame:
    """Distinct ids of the saved labels if there are any, else of the play log."""
    source = plays if labels.isEmpty() else labels
    return source.select("user_id").where(F.col("user_id").isNotNull()).distinct()


def list_users(labels: DataFrame, plays: DataFrame, limit: int = 1000) -> DataFrame:
    """Sorted saved ids, or the first ``limit`` ids seen in the log, numbered 1.."""
    if labels.isEmpty():
        ids = (plays.groupBy("user_id").agg(F.min("seq").alias("first_seq"))
                    .orderBy("first_seq").limit(limit).select("user_id"))
    else:
        ids = labels.select("user_id").distinct().orderBy("user_id").limit(limit)
    return (ids.withColumn("position", F.row_number().over(Window.orderBy("user_id")))
               .select(F.col("position").cast("int"), "user_id"))


def account_user_check(accounts: DataFrame, labels: DataFrame, plays: DataFrame) -> DataFrame:
    """Flags each account whose source listener id exactly names a known listener."""
    known = known_user_ids(labels, plays).withColumn("_known", F.lit(True))
    return (accounts.select("account_id", "user_id")
                    .join(known, "user_id", "left")
                    .select("account_id", "user_id",
                            (F.coalesce(F.col("_known"), F.lit(False))
                             & (F.coalesce(F.col("user_id"), F.lit("")) != "")).alias("is_valid")))


TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_committed_at(actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Wall-clock save times as UTC timestamps, and the rows that do not parse.

    Only the exact form YYYY-MM-DDTHH:MM:SS with a real date and time parses;
    anything else yields null and is listed among the rejected rows.
    """
    parsed_ts = F.when(F.col("committed_at").rlike(TIME_TEXT),
                       F.try_to_timestamp(F.col("committed_at"), F.lit("yyyy-MM-dd'T'HH:mm:ss")))
    parsed = actions.select("seq", "committed_at", parsed_ts.alias("committed_ts"))
    rejected = parsed.where(F.col("committed_ts").isNull()).select("seq", "committed_at")
    return parsed.select("seq", "committed_ts"), rejected


CLEAN_PLAYS_SQL = """
WITH a AS (
  SELECT artist FROM play_log WHERE artist IS NOT NULL GROUP BY artist HAVING count(*) >= 5
), p1 AS (
  SELECT seq, user_id, ts, artist, track FROM play_log WHERE artist IN (SELECT artist FROM a)
), u AS (
  SELECT user_id FROM p1 GROUP BY user_id HAVING count(*) >= 20
)
SELECT * FROM p1 WHERE user_id IN (SELECT user_id FROM u)
"""

DATASET_STATS_SQL = f"""
WITH c AS ({CLEAN_PLAYS_SQL})
SELECT count(*)::BIGINT AS n_plays, count(DISTINCT user_id)::BIGINT AS n_users,
       count(DISTINCT artist)::BIGINT AS n_artists, count(DISTINCT track)::BIGINT AS n_tracks,
       min(ts) AS first_play, max(ts) AS last_play
FROM c
"""

FILTER_MIN_ARTIST_PLAYS_SQL = """
SELECT seq, user_id, ts, artist, track FROM play_log
WHERE artist IN (SELECT artist FROM play_log WHERE artist IS NOT NULL GROUP BY artist HAVING count(*) >= 5)
"""

FILTER_MIN_USER_PLAYS_SQL = """
SELECT seq, user_id, ts, artist, track FROM play_log
WHERE user_id IN (SELECT user_id FROM play_log GROUP BY user_id HAVING count(*) >= 20)
"""

SCAN_PREFIX_SQL = "SELECT seq, user_id, ts, artist, track FROM play_log ORDER BY seq LIMIT 1000000"

SAMPLE_USERS_SQL = """
WITH u AS (
  SELECT user_id FROM (SELECT DISTINCT user_id FROM play_log)
  ORDER BY md5('42:' || user_id), user_id LIMIT 500
)
SELECT seq, user_id, ts, artist, track FROM play_log WHERE user_id IN (SELECT user_id FROM u)
"""

USER_HISTORY_SQL = """
SELECT user_id, rank::INTEGER AS rank, seq, ts, artist, track FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS rank FROM play_log
) WHERE rank <= 500
"""

LIST_USERS_SQL = """
WITH ids AS (
  SELECT user_id FROM (SELECT DISTINCT user_id FROM saved_assignments) ORDER BY user_id LIMIT 1000
)
SELECT (row_number() OVER (ORDER BY user_id))::INTEGER AS position, user_id FROM ids
"""

ACCOUNT_USER_CHECK_SQL = """
WITH known AS (
  SELECT DISTINCT user_id FROM saved_assignments
  UNION
  SELECT DISTINCT user_id FROM play_log WHERE NOT EXISTS (SELECT 1 FROM saved_assignments)
)
SELECT a.account_id, a.user_id,
       (a.user_id IS NOT NULL AND a.user_id <> '' AND a.user_id IN (SELECT user_id FROM known)) AS is_valid
FROM accounts a
"""

PARSE_TIMESTAMPS_SQL = r"""
SELECT seq,
       CASE WHEN regexp_full_match(committed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(committed_at, '%Y-%m-%dT%H:%M:%S') END AS committed_ts
FROM saved_actions
"""

SCAN_PLAYS_SQL = "SELECT seq, user_id, ts, artist_id, artist, track_id, track FROM play_log"

SCAN_PROFILES_SQL = "SELECT user_id, age, gender FROM listener_profiles"

SCAN_RESULTS_SQL = "SELECT user_id, kmeans_cluster, bicluster FROM saved_assignments"
