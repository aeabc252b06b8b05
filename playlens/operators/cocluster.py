"""Spectral co-clustering of listeners and artists, and block statistics.

Fitting (Dhillon's bipartite spectral partitioning): the cells are scaled by
the inverse square roots of their row and column sums with two joins, and
:mod:`.spectral` finds the leading singular vectors block by block, so
neither side's vectors are ever gathered.  Listeners and artists are then
stacked into one point set and labelled by one k-means (best of several starts).

Block statistics take labels as input, so they work for fitted and saved
labels alike.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import materialize
from . import kmeans as KM
from .metrics import size_balance
from .spectral import RowBlocks, singular_vectors


# --------------------------------------------------------------- block labels


def artist_labels_from_users(cells: DataFrame, user_labels: DataFrame) -> DataFrame:
    """Each artist's label: the one whose labelled listeners play it most
    (lowest label on a tie).  Artists played only by unlabelled listeners
    get none."""
    per = (cells.join(user_labels, "user_id")
                .groupBy("artist", "bicluster").agg(F.sum("play_count").alias("plays")))
    return per.groupBy("artist").agg(
        F.max_by("bicluster", F.struct("plays", (-F.col("bicluster")).alias("neg"))).alias("bicluster"))


def saved_block_labels(cells: DataFrame, saved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Listener labels from saved co-cluster labels, artist labels derived."""
    users = (cells.select("user_id").distinct()
                  .join(saved.select("user_id", F.col("bicluster").cast("int")), "user_id"))
    return users, artist_labels_from_users(cells, users)


def _in_block(cells: DataFrame, users: DataFrame, artists: DataFrame) -> DataFrame:
    """Cells whose listener and artist carry the same label, with that label."""
    return (cells.join(users.withColumnRenamed("bicluster", "ub"), "user_id")
                 .join(artists.withColumnRenamed("bicluster", "ab"), "artist")
                 .where(F.col("ub") == F.col("ab"))
                 .select("user_id", "artist", "play_count", F.col("ub").alias("bicluster")))


def cocluster_stats(cells: DataFrame, users: DataFrame, artists: DataFrame, k: int = 4) -> DataFrame:
    """Per block id 0..k-1: members, in-block plays and density."""
    spark = cells.sparkSession
    ids = spark.range(k).select(F.col("id").cast("int").alias("bicluster"))
    nu = users.groupBy("bicluster").agg(F.count(F.lit(1)).alias("n_users"))
    na = artists.groupBy("bicluster").agg(F.count(F.lit(1)).alias("n_artists"))
    blk = _in_block(cells, users, artists).groupBy("bicluster").agg(
        F.sum("play_count").cast("double").alias("total_plays"), F.count(F.lit(1)).alias("cells"))
    j = (ids.join(nu, "bicluster", "left").join(na, "bicluster", "left").join(blk, "bicluster", "left")
            .select("bicluster",
                    F.coalesce("n_users", F.lit(0).cast("long")).alias("n_users"),
                    F.coalesce("n_artists", F.lit(0).cast("long")).alias("n_artists"),
                    F.coalesce("total_plays", F.lit(0.0)).alias("total_plays"),
                    F.coalesce("cells", F.lit(0).cast("long")).alias("cells")))
    area = F.col("n_users") * F.col("n_artists")
    return j.select(
        "bicluster", "n_users", "n_artists", "total_plays",
        F.when(F.col("n_users") > 0, F.col("total_plays") / F.col("n_users")).alias("avg_plays_per_user"),
        F.when(F.col("n_artists") > 0, F.col("total_plays") / F.col("n_artists")).alias("avg_plays_per_artist"),
        F.when(area > 0, F.col("cells") / area).otherwise(F.lit(0.0)).alias("density"))


def cocluster_top_artists(cells: DataFrame, users: DataFrame, artists: DataFrame, n: int = 10) -> DataFrame:
    """Each block's artists by plays from the block's own listeners (0 if none)."""
    inb = _in_block(cells, users, artists).groupBy("artist").agg(F.sum("play_count").alias("plays"))
    scored = artists.join(inb, "artist", "left").withColumn("plays", F.coalesce("plays", F.lit(0).cast("long")))
    w = Window.partitionBy("bicluster").orderBy(F.desc("plays"), F.asc("artist"))
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
                  .select("bicluster", F.col("rank").cast("int"), "artist", "plays"))


def cocluster_submatrix(cells: DataFrame, users: DataFrame, artists: DataFrame, block: int = 0) -> DataFrame:
    """Non-zero cells whose listener and artist both carry label ``block``."""
    return (_in_block(cells, users.where(F.col("bicluster") == block), artists.where(F.col("bicluster") == block))
            .select("user_id", "artist", "play_count"))


def cocluster_distribution(users: DataFrame, artists: DataFrame) -> DataFrame:
    u = users.groupBy("bicluster").agg(F.count(F.lit(1)).alias("members")).withColumn("side", F.lit("user"))
    a = artists.groupBy("bicluster").agg(F.count(F.lit(1)).alias("members")).withColumn("side", F.lit("artist"))
    return u.unionByName(a).select("side", "bicluster", "members")


def cocluster_reordered(cells: DataFrame, users: DataFrame, artists: DataFrame,
                        n: int = 100, seed: int = 42) -> DataFrame:
    """A sampled grid ordered by (label, id) on both axes, zeros included.

    Each axis is a repeatable random top-n (md5 of seed:id); the chosen
    artists (at most ``n``) are carried as one array so each chosen listener
    expands to its grid row without a join of the two samples."""
    key = lambda c: F.md5(F.concat(F.lit(f"{seed}:"), F.col(c)))
    su = users.withColumn("k", key("user_id")).orderBy("k", "user_id").limit(n)
    sa = artists.withColumn("k", key("artist")).orderBy("k", "artist").limit(n)
    chosen = sa.select("artist", "bicluster").collect()
    ordered = sorted(chosen, key=lambda r: (r["bicluster"], r["artist"]))
    grid_cols = F.array(*[F.struct(F.lit(i + 1).alias("col_pos"), F.lit(r["artist"]).alias("artist"),
                                   F.lit(int(r["bicluster"])).alias("artist_label"))
                          for i, r in enumerate(ordered)]) if ordered else F.array()
    rows = su.select("user_id", F.col("bicluster").alias("user_label"),
                     F.row_number().over(Window.orderBy("bicluster", "user_id")).alias("row_pos"))
    grid = rows.select("row_pos", "user_id", "user_label", F.explode(grid_cols).alias("c")) \
               .select("row_pos", "c.col_pos", "user_id", "c.artist", "user_label", "c.artist_label")
    return (grid.join(cells, ["user_id", "artist"], "left")
                .select(F.col("row_pos").cast("int"), F.col("col_pos").cast("int"), "user_id", "artist",
                        F.col("user_label").cast("int"), F.col("artist_label").cast("int"),
                        F.coalesce("play_count", F.lit(0).cast("long")).alias("play_count")))


def evaluate_coclustering(stats: DataFrame, users: DataFrame, artists: DataFrame) -> dict:
    """Block count, mean density and size over non-empty blocks, coverage and
    listener balance (computed from the k-row statistics)."""
    rows = stats.collect()
    max_u = users.agg(F.max("bicluster")).first()[0]
    max_a = artists.agg(F.max("bicluster")).first()[0]
    highs = [v for v in (max_u, max_a) if v is not None]
    all_users = sum(r["n_users"] for r in rows)
    all_artists = sum(r["n_artists"] for r in rows)
    full = [r for r in rows if r["n_users"] > 0 and r["n_artists"] > 0]
    out = {"n_biclusters": (max(highs) + 1) if highs else None, "mean_density": None, "mean_size": None,
           "user_coverage": None, "artist_coverage": None,
           "user_balance": size_balance([r["n_users"] for r in rows])}
    if full:
        out["mean_density"] = float(np.mean([r["density"] for r in full]))
        out["mean_size"] = float(np.mean([r["n_users"] * r["n_artists"] for r in full]))
        out["user_coverage"] = sum(r["n_users"] for r in full) / all_users if all_users else None
        out["artist_coverage"] = sum(r["n_artists"] for r in full) / all_artists if all_artists else None
    return out


# --------------------------------------------------------------- fitting


def spectral_points(cells: DataFrame, k: int) -> DataFrame:
    """Stacked listener and artist embeddings ``(id, side, name, x)``.

    The first singular pair needs no search: its vectors are the roots of the row
    and column sums.  The embedding takes the pairs after it.
    """
    count = math.ceil(math.log2(k)) if k > 1 else 1
    number = F.monotonically_increasing_id()
    plays = F.sum("play_count").cast("double")
    users = materialize(cells.groupBy("user_id").agg(plays.alias("d1")).withColumn("u", number))
    artists = materialize(cells.groupBy("artist").agg(plays.alias("d2")).withColumn("a", number))
    total = users.agg(F.sum("d1")).first()[0] or 1.0
    scaled = RowBlocks(materialize(cells.join(users, "user_id").join(artists, "artist").select(
        "u", "a", (F.col("play_count") / F.sqrt(F.col("d1") * F.col("d2"))).alias("an"))))
    vectors, values = singular_vectors(
        scaled, artists.select("a", F.sqrt(F.col("d2") / total).alias("first"), F.col("artist").alias("name")), count)
    width = len(values)
    shares = F.array(*(F.lit(1 / float(value)) for value in values)).cast("array<double>")
    user_vectors = scaled.times(vectors, width).select(
        "u", F.zip_with("w", shares, lambda x, share: x * share).alias("v")) if width else users.select(
        "u", F.array().cast("array<double>").alias("v"))

    def points(side: str, rows: DataFrame, name: str, weight: str) -> DataFrame:
        # One more coordinate, the same for all, keeps points of an empty embedding valid.
        x = F.concat(F.array(F.lit(0.0)), F.transform("v", lambda value: value / F.sqrt(F.col(weight))))
        return rows.select(F.concat(F.lit(side[0] + ":"), name).alias("id"), F.lit(side).alias("side"),
                           F.col(name).alias("name"), x.alias("x"))

    found = materialize(points("user", user_vectors.join(users, "u"), "user_id", "d1")
                        .unionByName(points("artist", vectors.join(artists, "a"), "artist", "d2")))
    scaled.unpersist()
    return found


def cocluster_fit(cells: DataFrame, k: int = 4, n_starts: int = 10, seed: int = 42,
                  max_iter: int = 300) -> DataFrame:
    """``(side, id, bicluster)`` for every listener and artist of the cells,
    labels numbered by the smallest id (listener id or artist name) of each
    group."""
    labels, _ = KM.fit_one(spectral_points(cells, k).select("id", "x"), k, n_starts, max_iter, seed)
    side = F.when(F.col("id").startswith("u:"), F.lit("user")).otherwise(F.lit("artist"))
    named = labels.select(side.alias("side"), F.expr("substring(id, 3)").alias("name"), "cluster")
    firsts = named.groupBy("cluster").agg(F.min("name").alias("first")).collect()
    mapping = {r["cluster"]: i for i, r in enumerate(sorted(firsts, key=lambda r: r["first"]))}
    expr = F.create_map(*[x for old, new in mapping.items() for x in (F.lit(old), F.lit(new))])
    return named.select("side", F.col("name").alias("id"), expr[F.col("cluster")].cast("int").alias("bicluster"))


def fitted_block_labels(fit: DataFrame) -> tuple[DataFrame, DataFrame]:
    users = fit.where(F.col("side") == "user").select(F.col("id").alias("user_id"), "bicluster")
    artists = fit.where(F.col("side") == "artist").select(F.col("id").alias("artist"), "bicluster")
    return users, artists


# --------------------------------------------------------------- DuckDB cross-check SQL, saved labels

def _blocks_sql() -> str:
    from .features import FEATURES_CTE
    return FEATURES_CTE + """, ul AS (
  SELECT c.user_id, s.bicluster FROM (SELECT DISTINCT user_id FROM cells) c JOIN saved_assignments s USING (user_id)
), ap AS (
  SELECT c.artist, ul.bicluster, sum(c.play_count) AS plays FROM cells c JOIN ul USING (user_id)
  GROUP BY c.artist, ul.bicluster
), al AS (
  SELECT artist, bicluster FROM (
    SELECT *, row_number() OVER (PARTITION BY artist ORDER BY plays DESC, bicluster) AS r FROM ap) WHERE r = 1
), inb AS (
  SELECT c.user_id, c.artist, c.play_count, ul.bicluster FROM cells c JOIN ul USING (user_id)
  JOIN al ON al.artist = c.artist AND al.bicluster = ul.bicluster
), ids AS (SELECT range::INTEGER AS bicluster FROM range(4)),
st AS (
  SELECT ids.bicluster, coalesce(nu.n, 0)::BIGINT AS n_users, coalesce(na.n, 0)::BIGINT AS n_artists,
         coalesce(b.tp, 0.0) AS total_plays, coalesce(b.nc, 0) AS nc
  FROM ids LEFT JOIN (SELECT bicluster, count(*) AS n FROM ul GROUP BY bicluster) nu USING (bicluster)
  LEFT JOIN (SELECT bicluster, count(*) AS n FROM al GROUP BY bicluster) na USING (bicluster)
  LEFT JOIN (SELECT bicluster, sum(play_count)::DOUBLE AS tp, count(*) AS nc FROM inb GROUP BY bicluster) b
    USING (bicluster)
), stats AS (
  SELECT bicluster, n_users, n_artists, total_plays,
         CASE WHEN n_users > 0 THEN total_plays / n_users END AS avg_plays_per_user,
         CASE WHEN n_artists > 0 THEN total_plays / n_artists END AS avg_plays_per_artist,
         CASE WHEN n_users * n_artists > 0 THEN nc / (n_users * n_artists) ELSE 0.0 END AS density
  FROM st
)
"""


BLOCKS_CTE = _blocks_sql()

COCLUSTER_STATS_SQL = BLOCKS_CTE + "SELECT * FROM stats"

COCLUSTER_TOP_ARTISTS_SQL = BLOCKS_CTE + """, sc AS (
  SELECT al.bicluster, al.artist, coalesce(x.p, 0)::BIGINT AS plays
  FROM al LEFT JOIN (SELECT artist, sum(play_count) AS p FROM inb GROUP BY artist) x USING (artist)
)
SELECT bicluster, rank::INTEGER AS rank, artist, plays FROM (
  SELECT *, row_number() OVER (PARTITION BY bicluster ORDER BY plays DESC, artist) AS rank FROM sc
) WHERE rank <= 10
"""

COCLUSTER_SUBMATRIX_SQL = BLOCKS_CTE + "SELECT user_id, artist, play_count FROM inb WHERE bicluster = 0"

COCLUSTER_DISTRIBUTION_SQL = BLOCKS_CTE + """
SELECT 'user' AS side, bicluster, count(*)::BIGINT AS members FROM ul GROUP BY bicluster
UNION ALL SELECT 'artist', bicluster, count(*)::BIGINT FROM al GROUP BY bicluster
"""

COCLUSTER_REORDERED_SQL = BLOCKS_CTE + """, su AS (
  SELECT * FROM ul ORDER BY md5('42:' || user_id), user_id LIMIT 100
), sa AS (SELECT * FROM al ORDER BY md5('42:' || artist), artist LIMIT 100),
ru AS (SELECT *, row_number() OVER (ORDER BY bicluster, user_id) AS row_pos FROM su),
ra AS (SELECT *, row_number() OVER (ORDER BY bicluster, artist) AS col_pos FROM sa)
SELECT row_pos::INTEGER AS row_pos, col_pos::INTEGER AS col_pos, ru.user_id, ra.artist,
       ru.bicluster::INTEGER AS user_label, ra.bicluster::INTEGER AS artist_label,
       coalesce(c.play_count, 0)::BIGINT AS play_count
FROM ru CROSS JOIN ra LEFT JOIN cells c ON c.user_id = ru.user_id AND c.artist = ra.artist
"""

EVALUATE_COCLUSTERING_SQL = BLOCKS_CTE + """, fb AS (SELECT * FROM stats WHERE n_users > 0 AND n_artists > 0)
SELECT (greatest((SELECT max(bicluster) FROM ul), (SELECT max(bicluster) FROM al)) + 1)::INTEGER AS n_biclusters,
       (SELECT avg(density) FROM fb) AS mean_density,
       (SELECT avg(n_users * n_artists) FROM fb)::DOUBLE AS mean_size,
       (SELECT sum(n_users) FROM fb) / (SELECT sum(n_users) FROM stats) AS user_coverage,
       (SELECT sum(n_artists) FROM fb) / (SELECT sum(n_artists) FROM stats) AS artist_coverage,
       (SELECT stddev_pop(n_users) / avg(n_users) FROM stats WHERE n_users > 0) AS user_balance
"""
