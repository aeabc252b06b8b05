"""What listeners played when: sittings and weekly charts.

Both take the log in any order and spread busy keys: sittings are first built per
listener and day, and only their ends are compared across days; chart counts are
summed per (week, artist, listener) before artists are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAUSE_SECONDS = 1800
CHART_SIZE = 100


def _opens(start: Column, last: Column, pause: int) -> Column:
    """1 where more than ``pause`` seconds lie between the last play and this one."""
    gap = F.unix_micros(start) - F.unix_micros(last)
    return F.when(gap > pause * 1_000_000, 1).otherwise(0)


def listening_sessions(plays: DataFrame, pause: int = PAUSE_SECONDS) -> DataFrame:
    """Each listener's plays split wherever they paused for more than ``pause`` seconds.

    Plays without a time are left out.  ``artists`` lists the distinct names in order.
    """
    day = Window.partitionBy("user_id", "day").orderBy("ts")
    parts = (plays.where("ts is not null").select("user_id", "ts", "artist", F.to_date("ts").alias("day"))
             .withColumn("opens", _opens(F.col("ts"), F.lag("ts").over(day), pause))
             .withColumn("part", F.sum("opens").over(day))
             .groupBy("user_id", "day", "part")
             .agg(F.min("ts").alias("start"), F.max("ts").alias("end"), F.count(F.lit(1)).alias("plays"),
                  F.collect_set("artist").alias("artists")))
    listener = Window.partitionBy("user_id").orderBy("start")
    return (parts.withColumn("opens", _opens(F.col("start"), F.lag("end").over(listener), pause))
            .withColumn("session", F.sum("opens").over(listener) + 1)
            .groupBy("user_id", "session")
            .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"),
                 F.sum("plays").alias("plays"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("artists")))).alias("artists"))
            .select("user_id", "session", "session_start", "session_end",
                    F.floor((F.unix_micros("session_end") - F.unix_micros("session_start")) / 1_000_000)
                    .alias("duration_seconds"), "plays", "artists"))


def weekly_artist_chart(plays: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """The ``size`` most played artists of every week (from Monday, UTC), with each one's history.

    Ties go to the artist with more listeners, then to the first name.  Plays without
    a time or an artist are left out.
    """
    counts = (plays.where("ts is not null and artist is not null")
              .groupBy(F.date_trunc("week", "ts").cast("date").alias("week_start"), "artist", "user_id")
              .agg(F.count(F.lit(1)).alias("plays"))
              .groupBy("week_start", "artist").agg(F.sum("plays").alias("plays"), F.count("user_id").alias("listeners")))
    week = Window.partitionBy("week_start").orderBy(F.desc("plays"), F.desc("listeners"), "artist")
    charts = counts.withColumn("position", F.row_number().over(week)).where(F.col("position") <= size)
    artist = Window.partitionBy("artist").orderBy("week_start")
    follows = F.lag("week_start").over(artist) == F.date_sub("week_start", 7)
    return charts.select(
        "week_start", "position", "artist", "plays", "listeners",
        F.when(follows, F.lag("position").over(artist)).alias("last_position"),
        F.row_number().over(artist).cast("long").alias("weeks_on_chart"),
        F.min("position").over(artist).alias("peak_position"))


LISTENING_SESSIONS_SQL = """
WITH plays AS (
  SELECT user_id, ts, artist FROM play_log WHERE ts IS NOT NULL
  UNION ALL SELECT user_id, ts, artist FROM recent_plays WHERE ts IS NOT NULL),
gaps AS (
  SELECT *, CASE WHEN epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS opens
  FROM plays WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (
  SELECT *, 1 + sum(opens) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM gaps)
SELECT user_id, session::BIGINT AS session, min(ts) AS session_start, max(ts) AS session_end,
       (epoch_us(max(ts)) - epoch_us(min(ts))) // 1000000 AS duration_seconds, count(*) AS plays,
       coalesce(list_sort(list(DISTINCT artist) FILTER (artist IS NOT NULL)), []) AS artists
FROM numbered GROUP BY user_id, session
"""

WEEKLY_ARTIST_CHART_SQL = """
WITH plays AS (SELECT user_id, ts, artist FROM play_log UNION ALL SELECT user_id, ts, artist FROM recent_plays),
counts AS (
  SELECT date_trunc('week', ts)::DATE AS week_start, artist, count(*) AS plays, count(DISTINCT user_id) AS listeners
  FROM plays WHERE ts IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2),
charts AS (
  SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, listeners DESC, artist)::INT AS position
  FROM counts QUALIFY position <= 100)
SELECT c.week_start, c.position, c.artist, c.plays, c.listeners, p.position AS last_position,
       (SELECT count(*) FROM charts e WHERE e.artist = c.artist AND e.week_start <= c.week_start) AS weeks_on_chart,
       (SELECT min(e.position) FROM charts e WHERE e.artist = c.artist AND e.week_start <= c.week_start) AS peak_position
FROM charts c LEFT JOIN charts p ON p.artist = c.artist AND p.week_start = c.week_start - 7
"""
