"""Listener-by-artist cells and per-listener features.

The cell table ``(user_id, artist, play_count)`` is the sparse long form of the
interaction matrix.  Per-listener features roll the cells up, so the play log
is shuffled once on (user_id, artist) with map-side partial counts; a listener
holding a large share of the log therefore contributes at most one partial row
per artist per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import exact_quantiles

MODEL_FEATURES = [
    "total_plays", "unique_artists", "unique_tracks", "artist_diversity", "track_diversity",
    "listening_span_days", "plays_per_day", "top_artist_concentration", "age", "is_male", "is_female",
]

MATRIX_BLOCK = 500


def interaction_counts(clean: DataFrame) -> DataFrame:
    """Plays per (user_id, artist) that occur; null artists never form a group."""
    return (clean.where(F.col("artist").isNotNull())
                 .groupBy("user_id", "artist").agg(F.count(F.lit(1)).alias("play_count")))


def _cells_with_times(clean: DataFrame) -> DataFrame:
    return (clean.where(F.col("artist").isNotNull())
                 .groupBy("user_id", "artist")
                 .agg(F.count(F.lit(1)).alias("play_count"),
                      F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def interaction_matrix(cells: DataFrame) -> DataFrame:
    """The zero-filled matrix in long form: every (listener, artist) pair.

    Artists are dealt into blocks of about ``MATRIX_BLOCK`` names.  Each listener has one row
    per block with the played cells in it, which is all that is shuffled; the rows are
    filled up with zeros only at the end.  The output has n_users * n_artists rows by
    definition; where only the played cells matter, :func:`interaction_counts` is the
    sparse form.
    """
    cells = cells.where(F.col("artist").isNotNull())
    n_artists = cells.agg(F.countDistinct("artist")).first()[0]
    blocks = -(-n_artists // MATRIX_BLOCK) or 1
    block = F.pmod(F.xxhash64("artist"), F.lit(blocks)).cast("int").alias("block")
    played = (cells.groupBy("user_id", block)
                   .agg(F.map_from_entries(F.collect_list(F.struct("artist", "play_count"))).alias("played")))
    every = cells.select("user_id").distinct().select(
        "user_id", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    names = cells.select("artist").distinct().groupBy(block).agg(F.collect_list("artist").alias("artists"))
    count = lambda artist: F.coalesce(F.col("played")[artist], F.lit(0).cast("long"))
    return (every.join(played, ["user_id", "block"], "left").join(names, "block")
                 .select("user_id", F.explode(F.transform("artists", lambda artist: F.struct(
                     artist.alias("artist"), count(artist).alias("play_count")))).alias("c"))
                 .select("user_id", "c.artist", "c.play_count"))


def normalize_rows(cells: DataFrame) -> DataFrame:
    """Each non-zero cell as a share of its listener's plays."""
    total = F.sum("play_count").over(Window.partitionBy("user_id"))
    return cells.select("user_id", "artist", (F.col("play_count") / total).alias("share"))


def matrix_sparsity(cells: DataFrame, corner: int = 100) -> DataFrame:
    """Shape, emptiness and the fill of the top-left ``corner`` x ``corner``.

    The corner keys are two distributed top-n lists (bounded by ``corner``)
    broadcast into the single aggregate over the cells.
    """
    top_users = cells.select("user_id").distinct().orderBy("user_id").limit(corner).withColumn("_u", F.lit(1))
    top_artists = cells.select("artist").distinct().orderBy("artist").limit(corner).withColumn("_a", F.lit(1))
    marked = (cells.join(F.broadcast(top_users), "user_id", "left")
                   .join(F.broadcast(top_artists), "artist", "left"))
    agg = marked.agg(
        F.countDistinct("user_id").alias("n_users"),
        F.countDistinct("artist").alias("n_artists"),
        F.count(F.lit(1)).alias("nonzero_cells"),
        F.count(F.when((F.col("_u") == 1) & (F.col("_a") == 1), 1)).alias("corner_nonzero"),
    )
    sparsity = 1.0 - F.col("nonzero_cells") / (F.col("n_users") * F.col("n_artists"))
    return agg.select("n_users", "n_artists", "nonzero_cells",
                      F.when(F.col("n_users") * F.col("n_artists") > 0, sparsity).alias("sparsity"),
                      "corner_nonzero")


def _activity(clean: DataFrame) -> DataFrame:
    """Per listener: plays, distinct artists, top-artist plays and time range."""
    cells = _cells_with_times(clean)
    per_user = cells.groupBy("user_id").agg(
        F.sum("play_count").alias("total_plays"),
        F.count(F.lit(1)).alias("unique_artists"),
        F.max("play_count").alias("top_plays"),
        F.min("first_ts").alias("first_listen"),
        F.max("last_ts").alias("last_listen"),
    )
    tracks = (clean.where(F.col("track").isNotNull()).select("user_id", "track").distinct()
                   .groupBy("user_id").agg(F.count(F.lit(1)).alias("unique_tracks")))
    return (per_user.join(tracks, "user_id", "left")
                    .withColumn("unique_tracks", F.coalesce("unique_tracks", F.lit(0).cast("long"))))


def _span_days(first, last):
    return ((F.unix_seconds(last) - F.unix_seconds(first)) / 86400).cast("long")


def _with_derived(df: DataFrame) -> DataFrame:
    span = _span_days(F.col("first_listen"), F.col("last_listen"))
    return (df.withColumn("artist_diversity", F.col("unique_artists") / F.col("total_plays"))
              .withColumn("track_diversity", F.col("unique_tracks") / F.col("total_plays"))
              .withColumn("listening_span_days", span)
              .withColumn("plays_per_day", F.col("total_plays") / (F.col("listening_span_days") + 1))
              .withColumn("top_artist_concentration", F.col("top_plays") / F.col("total_plays")))


def user_diversity(clean: DataFrame) -> DataFrame:
    return _with_derived(_activity(clean)).select(
        "user_id", "total_plays", "unique_artists", "unique_tracks", "artist_diversity", "track_diversity")


def user_temporal(clean: DataFrame) -> DataFrame:
    return _with_derived(_activity(clean)).select(
        "user_id", "first_listen", "last_listen", "listening_span_days", "plays_per_day")


def top_artist_concentration(cells: DataFrame) -> DataFrame:
    return (cells.groupBy("user_id")
                 .agg((F.max("play_count") / F.sum("play_count")).alias("top_artist_concentration")))


def impute_age(retained: DataFrame, profiles: DataFrame) -> DataFrame:
    """Profile age by exact id, gaps filled with the median age of the retained
    listeners only (profiles of other ids do not count)."""
    ages = retained.select("user_id").join(profiles.select("user_id", "age"), "user_id", "left")
    median = exact_quantiles(ages, ["age"], [0.5])["age"][0.5]
    fill = F.lit(median).cast("double")
    return ages.select("user_id", F.coalesce(F.col("age"), fill).alias("age"))


def gender_flags(retained: DataFrame, profiles: DataFrame) -> DataFrame:
    """is_male / is_female from the exact codes 'm' / 'f'; anything else is 0, 0."""
    g = retained.select("user_id").join(profiles.select("user_id", "gender"), "user_id", "left")
    return g.select("user_id",
                    F.col("gender").eqNullSafe("m").cast("int").alias("is_male"),
                    F.col("gender").eqNullSafe("f").cast("int").alias("is_female"))


def user_features(clean: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per retained listener: activity, diversity, time span,
    concentration, imputed age and gender flags."""
    base = _with_derived(_activity(clean))
    prof = profiles.select("user_id", "age", "gender")
    # One row per retained listener: checkpointed so the median's passes and
    # the final projection do not recompute the aggregation over the log.
    joined = base.join(prof, "user_id", "left").checkpoint(eager=True)
    median = exact_quantiles(joined.select("age"), ["age"], [0.5])["age"][0.5]
    return joined.select(
        "user_id", "total_plays", "unique_artists", "unique_tracks", "artist_diversity", "track_diversity",
        "listening_span_days", "first_listen", "last_listen", "plays_per_day", "top_artist_concentration",
        F.coalesce(F.col("age"), F.lit(median).cast("double")).alias("age"),
        F.col("gender").eqNullSafe("m").cast("int").alias("is_male"),
        F.col("gender").eqNullSafe("f").cast("int").alias("is_female"),
    )


def feature_stats(features: DataFrame, columns: list[str]) -> dict[str, dict[str, float | None]]:
    """Mean, population sd, min and max of each column over its non-null
    values: one aggregate, one row brought back (4 numbers per column)."""
    exprs = []
    for c in columns:
        x = F.col(c).cast("double")
        exprs += [F.avg(x).alias(f"{c}__mean"), F.stddev_pop(x).alias(f"{c}__sd"),
                  F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    row = features.agg(*exprs).first()
    return {c: {s: row[f"{c}__{s}"] for s in ("mean", "sd", "min", "max")} for c in columns}


def _standard_expr(c: str, st: dict) -> F.Column:
    x = F.col(c).cast("double")
    if st["mean"] is None:
        return F.lit(None).cast("double").alias(c)
    if not st["sd"]:
        return F.when(x.isNotNull(), F.lit(0.0)).alias(c)
    return ((x - F.lit(st["mean"])) / F.lit(st["sd"])).alias(c)


def scale_standard(features: DataFrame, columns: list[str] = MODEL_FEATURES,
                   stats: dict | None = None) -> DataFrame:
    """(x - mean) / population sd per column; a constant column gives 0."""
    st = stats or feature_stats(features, columns)
    return features.select("user_id", *[_standard_expr(c, st[c]) for c in columns])


def scale_minmax(features: DataFrame, columns: list[str] = MODEL_FEATURES) -> DataFrame:
    """(x - min) / (max - min) per column; a constant column gives 0."""
    st = feature_stats(features, columns)
    out = []
    for c in columns:
        x = F.col(c).cast("double")
        lo, hi = st[c]["min"], st[c]["max"]
        if lo is None:
            out.append(F.lit(None).cast("double").alias(c))
        elif hi == lo:
            out.append(F.when(x.isNotNull(), F.lit(0.0)).alias(c))
        else:
            out.append(((x - F.lit(lo)) / F.lit(hi - lo)).alias(c))
    return features.select("user_id", *out)


def _long_features(features: DataFrame, columns: list[str]) -> DataFrame:
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns]))
    return features.select(pairs.alias("p")).select("p.feature", "p.value")


def feature_describe(features: DataFrame, columns: list[str] = MODEL_FEATURES) -> DataFrame:
    """count, mean, sample sd, min, quartiles (exact, interpolated) and max per feature."""
    spark = features.sparkSession
    long = _long_features(features, columns)
    basic = long.groupBy("feature").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_quantiles(features, columns, [0.25, 0.5, 0.75])
    qdf = spark.createDataFrame([(c, q[c][0.25], q[c][0.5], q[c][0.75]) for c in columns],
                                "feature string, p25 double, p50 double, p75 double")
    names = spark.createDataFrame([(c,) for c in columns], "feature string")
    return (names.join(basic, "feature", "left").join(qdf, "feature", "left")
                 .select("feature", F.coalesce("count", F.lit(0).cast("long")).alias("count"),
                         "mean", "std", "min", "p25", "p50", "p75", "max"))


def feature_correlation(features: DataFrame, columns: list[str] = MODEL_FEATURES) -> DataFrame:
    """Pearson correlation of every ordered pair over listeners where both
    values are present; null (not an error) for a constant side.  One
    aggregate pass computes all pairs."""
    exprs, pairs = [], []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j < i:
                continue
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a).cast("double"))
            xb = F.when(both, F.col(b).cast("double"))
            name = f"c_{i}_{j}"
            if i == j:
                corr = F.when(F.stddev_pop(xa) > 0, F.lit(1.0))
            else:
                raw = F.try_divide(F.covar_pop(xa, xb), F.stddev_pop(xa) * F.stddev_pop(xb))
                corr = F.when(raw.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))
            exprs.append(corr.alias(name))
            pairs.append((a, b, name))
            if i != j:
                pairs.append((b, a, name))
    wide = features.agg(*exprs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), F.col(n).alias("correlation"))
        for a, b, n in pairs]))
    return wide.select(rows.alias("r")).select("r.feature_a", "r.feature_b", "r.correlation")


def top_artists_per_user(cells: DataFrame, n: int = 10) -> DataFrame:
    """Each listener's ``n`` most-played artists, ties by name."""
    w = Window.partitionBy("user_id").orderBy(F.desc("play_count"), F.asc("artist"))
    return (cells.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
                 .select("user_id", F.col("rank").cast("int"), "artist", "play_count"))


FEATURES_CTE = """
WITH a AS (SELECT artist FROM play_log WHERE artist IS NOT NULL GROUP BY artist HAVING count(*) >= 5),
p1 AS (SELECT seq, user_id, ts, artist, track FROM play_log WHERE artist IN (SELECT artist FROM a)),
u AS (SELECT user_id FROM p1 GROUP BY user_id HAVING count(*) >= 20),
clean AS (SELECT * FROM p1 WHERE user_id IN (SELECT user_id FROM u)),
cells AS (SELECT user_id, artist, count(*)::BIGINT AS play_count FROM clean GROUP BY user_id, artist),
act AS (
  SELECT user_id, count(*)::BIGINT AS total_plays, count(DISTINCT artist)::BIGINT AS unique_artists,
         count(DISTINCT track)::BIGINT AS unique_tracks, min(ts) AS first_listen, max(ts) AS last_listen
  FROM clean GROUP BY user_id
),
conc AS (SELECT user_id, max(play_count) / sum(play_count) AS top_artist_concentration FROM cells GROUP BY user_id),
prof AS (SELECT p.user_id, p.age, p.gender FROM listener_profiles p WHERE p.user_id IN (SELECT user_id FROM act)),
med AS (SELECT quantile_cont(age, 0.5) AS m FROM prof),
feat AS (
  SELECT a.user_id, a.total_plays, a.unique_artists, a.unique_tracks,
         a.unique_artists / a.total_plays AS artist_diversity, a.unique_tracks / a.total_plays AS track_diversity,
         ((epoch_us(a.last_listen) - epoch_us(a.first_listen)) // 86400000000)::BIGINT AS listening_span_days,
         a.first_listen, a.last_listen,
         a.total_plays / (((epoch_us(a.last_listen) - epoch_us(a.first_listen)) // 86400000000) + 1) AS plays_per_day,
         c.top_artist_concentration,
         coalesce(p.age, (SELECT m FROM med)) AS age,
         (coalesce(p.gender = 'm', false))::INTEGER AS is_male,
         (coalesce(p.gender = 'f', false))::INTEGER AS is_female
  FROM act a JOIN conc c USING (user_id) LEFT JOIN listener_profiles p USING (user_id)
)
"""

INTERACTION_COUNTS_SQL = FEATURES_CTE + "SELECT user_id, artist, play_count FROM cells"

INTERACTION_MATRIX_SQL = FEATURES_CTE + """
SELECT u.user_id, a.artist, coalesce(c.play_count, 0)::BIGINT AS play_count
FROM (SELECT DISTINCT user_id FROM cells) u, (SELECT DISTINCT artist FROM cells) a
LEFT JOIN cells c ON c.user_id = u.user_id AND c.artist = a.artist
"""

NORMALIZE_ROWS_SQL = FEATURES_CTE + """
SELECT user_id, artist, play_count / sum(play_count) OVER (PARTITION BY user_id) AS share FROM cells
"""

MATRIX_SPARSITY_SQL = FEATURES_CTE + """
, tu AS (SELECT DISTINCT user_id FROM cells ORDER BY user_id LIMIT 100),
ta AS (SELECT DISTINCT artist FROM cells ORDER BY artist LIMIT 100)
SELECT count(DISTINCT user_id)::BIGINT AS n_users, count(DISTINCT artist)::BIGINT AS n_artists,
       count(*)::BIGINT AS nonzero_cells,
       1 - count(*) / (count(DISTINCT user_id) * count(DISTINCT artist)) AS sparsity,
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM tu) AND artist IN (SELECT artist FROM ta))::BIGINT
         AS corner_nonzero
FROM cells
"""

USER_DIVERSITY_SQL = FEATURES_CTE + """
SELECT user_id, total_plays, unique_artists, unique_tracks, artist_diversity, track_diversity FROM feat
"""

USER_TEMPORAL_SQL = FEATURES_CTE + """
SELECT user_id, first_listen, last_listen, listening_span_days, plays_per_day FROM feat
"""

TOP_ARTIST_CONCENTRATION_SQL = FEATURES_CTE + "SELECT user_id, top_artist_concentration FROM conc"

IMPUTE_AGE_SQL = FEATURES_CTE + "SELECT user_id, age FROM feat"

GENDER_FLAGS_SQL = FEATURES_CTE + "SELECT user_id, is_male, is_female FROM feat"

USER_FEATURES_SQL = FEATURES_CTE + "SELECT * FROM feat"

def _per_feature_sql(template: str) -> str:
    return " UNION ALL ".join(template.format(f=f) for f in MODEL_FEATURES)


SCALE_STANDARD_SQL = FEATURES_CTE + ", st AS (SELECT " + ", ".join(
    f"avg({f}) AS m_{f}, stddev_pop({f}) AS s_{f}" for f in MODEL_FEATURES) + " FROM feat) SELECT user_id, " + ", ".join(
    f"CASE WHEN {f} IS NULL THEN NULL WHEN s_{f} = 0 THEN 0.0 ELSE ({f} - m_{f}) / s_{f} END AS {f}"
    for f in MODEL_FEATURES) + " FROM feat, st"

SCALE_MINMAX_SQL = FEATURES_CTE + ", st AS (SELECT " + ", ".join(
    f"min({f})::DOUBLE AS lo_{f}, max({f})::DOUBLE AS hi_{f}" for f in MODEL_FEATURES) + " FROM feat) SELECT user_id, " + ", ".join(
    f"CASE WHEN {f} IS NULL THEN NULL WHEN hi_{f} = lo_{f} THEN 0.0 ELSE ({f} - lo_{f}) / (hi_{f} - lo_{f}) END AS {f}"
    for f in MODEL_FEATURES) + " FROM feat, st"

FEATURE_DESCRIBE_SQL = FEATURES_CTE + _per_feature_sql(
    "SELECT '{f}' AS feature, count({f})::BIGINT AS count, avg({f}::DOUBLE) AS mean, stddev_samp({f}::DOUBLE) AS std, "
    "min({f})::DOUBLE AS min, quantile_cont({f}::DOUBLE, 0.25) AS p25, quantile_cont({f}::DOUBLE, 0.5) AS p50, "
    "quantile_cont({f}::DOUBLE, 0.75) AS p75, max({f})::DOUBLE AS max FROM feat")

FEATURE_CORRELATION_SQL = FEATURES_CTE + " UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
    + (f"CASE WHEN stddev_pop({a}) > 0 THEN 1.0 END" if a == b else
       f"CASE WHEN stddev_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND stddev_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0 "
       f"THEN greatest(-1.0, least(1.0, corr({a}, {b}))) END")
    + " AS correlation FROM feat"
    for a in MODEL_FEATURES for b in MODEL_FEATURES)

TOP_ARTISTS_PER_USER_SQL = FEATURES_CTE + """
SELECT user_id, rank::INTEGER AS rank, artist, play_count FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY play_count DESC, artist) AS rank FROM cells
) WHERE rank <= 10
"""
