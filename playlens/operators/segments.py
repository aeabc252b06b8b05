"""Rule-based listener segments and the tables built on them.

Segments come from exact 0.33 / 0.66 quantiles of plays and artist diversity
(computed by a distributed sort, four numbers brought back) and an ordered
``when`` chain, so labelling is a narrow projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import exact_quantiles
from ..functions.text import slug

LOW_Q, HIGH_Q = 0.33, 0.66



def behavior_groups(features: DataFrame) -> DataFrame:
    """user_id, total_plays, artist_diversity and the segment of each listener."""
    q = exact_quantiles(features, ["total_plays", "artist_diversity"], [LOW_Q, HIGH_Q])
    p33, p66 = q["total_plays"][LOW_Q], q["total_plays"][HIGH_Q]
    d33, d66 = q["artist_diversity"][LOW_Q], q["artist_diversity"][HIGH_Q]
    plays, div = F.col("total_plays"), F.col("artist_diversity")
    heavy, light = plays >= F.lit(p66), plays <= F.lit(p33)
    high, low = div >= F.lit(d66), div <= F.lit(d33)
    group = (F.when(heavy & high, "Power Explorers")
              .when(heavy & low, "Power Focused")
              .when(light & high, "Casual Explorers")
              .when(light & low, "Casual Focused")
              .otherwise("Balanced Listeners"))
    return features.select("user_id", "total_plays", "artist_diversity", group.alias("behavior_group"))


def behavior_summary(groups: DataFrame, features: DataFrame) -> DataFrame:
    """Members and plain means per segment, largest first (ties by name)."""
    per = (groups.select("user_id", "behavior_group")
                 .join(features.select("user_id", "total_plays", "unique_artists", "artist_diversity"), "user_id")
                 .groupBy("behavior_group")
                 .agg(F.count(F.lit(1)).alias("n_users"),
                      F.avg("total_plays").alias("avg_total_plays"),
                      F.avg("unique_artists").alias("avg_unique_artists"),
                      F.avg("artist_diversity").alias("avg_artist_diversity")))
    # At most five rows reach this window.
    w = Window.orderBy(F.desc("n_users"), F.asc("behavior_group"))
    return per.select("behavior_group", F.row_number().over(w).cast("int").alias("position"),
                      "n_users", "avg_total_plays", "avg_unique_artists", "avg_artist_diversity")


def attach_behavior_group(accounts: DataFrame, groups: DataFrame) -> DataFrame:
    """Each account with the segment of the listener it starts from, 'N/A' if none."""
    g = groups.select("user_id", "behavior_group")
    return (accounts.select("account_id", "user_id")
                    .join(g, "user_id", "left")
                    .select("account_id", "user_id",
                            F.coalesce("behavior_group", F.lit("N/A")).alias("behavior_group")))


def segment_panel(groups: DataFrame, slots: int = 5) -> DataFrame:
    """Five representative accounts per segment plus the custom account.

    A segment can hold a large share of all listeners, so only its size (an
    aggregate) and its first ``slots`` members (a window limit, cut before the
    shuffle) are computed; slot i then picks member ``i mod size``.
    """
    spark = groups.sparkSession
    w = Window.partitionBy("behavior_group").orderBy("user_id")
    distinct = groups.select("behavior_group", "user_id").where(F.col("user_id").isNotNull()).distinct()
    members = (distinct.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= slots)
                       .select("behavior_group", "user_id", (F.col("rn") - 1).alias("member")))
    sizes = distinct.groupBy("behavior_group").agg(F.count(F.lit(1)).alias("size"))
    slot_rows = sizes.select("behavior_group", "size",
                             F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"))
    picked = (slot_rows.withColumn("member", F.pmod(F.col("slot"), F.col("size")))
                       .join(members, ["behavior_group", "member"]))
    n = (F.col("slot") + 1).cast("string")
    panel = picked.select(
        F.concat(F.lit("group::"), slug(F.col("behavior_group")), F.lit("::"), n).alias("account_id"),
        "behavior_group", F.col("slot").cast("int").alias("slot"), "user_id",
        F.concat(F.col("behavior_group"), F.lit(" #"), n, F.lit(" ("), F.col("user_id"), F.lit(")")).alias("label"))
    custom = spark.createDataFrame(
        [("custom::me", "Custom", None, None, "My Custom Account")],
        "account_id string, behavior_group string, slot int, user_id string, label string")
    return panel.unionByName(custom)


def cluster_neighbors(labels: DataFrame, groups: DataFrame, n: int = 20) -> DataFrame:
    """For every labelled listener and model, the first ``n`` ids of its cluster.

    The top ``n`` per label is cut first (a per-label window limit), so the
    label join fans out to at most ``n`` rows per listener and model, however
    large a cluster is.
    """
    lab = labels.select("user_id", "kmeans_cluster", "bicluster")
    by_model = lab.select("user_id", F.explode(F.array(
        F.struct(F.lit("kmeans").alias("model"), F.col("kmeans_cluster").alias("label")),
        F.struct(F.lit("bicluster").alias("model"), F.col("bicluster").alias("label")))).alias("m")
    ).select("user_id", "m.model", "m.label")
    w = Window.partitionBy("model", "label").orderBy("user_id")
    firsts = (by_model.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
                      .select("model", "label", F.col("rank").cast("int"), F.col("user_id").alias("neighbor_id")))
    seg = groups.select("user_id", "behavior_group")
    return (by_model.join(firsts, ["model", "label"])
                    .join(lab, "user_id")
                    .join(seg, "user_id", "left")
                    .select("user_id", "model", "rank", "neighbor_id", "kmeans_cluster", "bicluster",
                            F.coalesce("behavior_group", F.lit("N/A")).alias("behavior_group")))


def segment_export(features: DataFrame, labels: DataFrame, groups: DataFrame) -> DataFrame:
    """Every retained listener's features with its saved k-means label and segment."""
    return (features.join(labels.select("user_id", "kmeans_cluster"), "user_id", "left")
                    .join(groups.select("user_id", "behavior_group"), "user_id", "left")
                    .select(*features.columns, "kmeans_cluster", "behavior_group"))


def segments_sql(feature_sql: str) -> str:
    """Segment rules in SQL over a ``feat`` CTE (used by the tests)."""
    return feature_sql + """
, qs AS (
  SELECT quantile_cont(total_plays, 0.33) AS p33, quantile_cont(total_plays, 0.66) AS p66,
         quantile_cont(artist_diversity, 0.33) AS d33, quantile_cont(artist_diversity, 0.66) AS d66 FROM feat
), groups AS (
  SELECT user_id, total_plays, artist_diversity,
    CASE WHEN total_plays >= p66 AND artist_diversity >= d66 THEN 'Power Explorers'
         WHEN total_plays >= p66 AND artist_diversity <= d33 THEN 'Power Focused'
         WHEN total_plays <= p33 AND artist_diversity >= d66 THEN 'Casual Explorers'
         WHEN total_plays <= p33 AND artist_diversity <= d33 THEN 'Casual Focused'
         ELSE 'Balanced Listeners' END AS behavior_group
  FROM feat, qs
)
"""


def _groups_sql() -> str:
    from .features import FEATURES_CTE
    return segments_sql(FEATURES_CTE)


GROUPS_CTE = _groups_sql()

BEHAVIOR_GROUPS_SQL = GROUPS_CTE + "SELECT user_id, total_plays, artist_diversity, behavior_group FROM groups"

BEHAVIOR_SUMMARY_SQL = GROUPS_CTE + """, summ AS (
  SELECT g.behavior_group, count(*)::BIGINT AS n_users, avg(f.total_plays) AS avg_total_plays,
         avg(f.unique_artists) AS avg_unique_artists, avg(f.artist_diversity) AS avg_artist_diversity
  FROM groups g JOIN feat f USING (user_id) GROUP BY g.behavior_group
)
SELECT behavior_group, (row_number() OVER (ORDER BY n_users DESC, behavior_group))::INTEGER AS position,
       n_users, avg_total_plays, avg_unique_artists, avg_artist_diversity FROM summ
"""

ATTACH_BEHAVIOR_GROUP_SQL = GROUPS_CTE + """
SELECT a.account_id, a.user_id, coalesce(g.behavior_group, 'N/A') AS behavior_group
FROM accounts a LEFT JOIN groups g ON g.user_id = a.user_id
"""

SEGMENT_PANEL_SQL = GROUPS_CTE + r""", mem AS (
  SELECT behavior_group, user_id, row_number() OVER (PARTITION BY behavior_group ORDER BY user_id) - 1 AS m,
         count(*) OVER (PARTITION BY behavior_group) AS size FROM groups
), slots AS (SELECT DISTINCT behavior_group, size, s.range AS slot FROM mem, range(5) s),
picked AS (SELECT s.behavior_group, s.slot, m.user_id FROM slots s JOIN mem m
           ON m.behavior_group = s.behavior_group AND m.m = s.slot % s.size)
SELECT 'group::' || regexp_replace(regexp_replace(regexp_replace(lower(trim(behavior_group)),
         '[^\p{L}\p{N}]', '_', 'g'), '_+', '_', 'g'), '^_+|_+$', '', 'g') || '::' || (slot + 1) AS account_id,
       behavior_group, slot::INTEGER AS slot, user_id,
       behavior_group || ' #' || (slot + 1) || ' (' || user_id || ')' AS label
FROM picked
UNION ALL SELECT 'custom::me', 'Custom', NULL, NULL, 'My Custom Account'
"""

CLUSTER_NEIGHBORS_SQL = GROUPS_CTE + """, bm AS (
  SELECT user_id, 'kmeans' AS model, kmeans_cluster AS label FROM saved_assignments
  UNION ALL SELECT user_id, 'bicluster' AS model, bicluster AS label FROM saved_assignments
), firsts AS (
  SELECT model, label, user_id AS neighbor_id, row_number() OVER (PARTITION BY model, label ORDER BY user_id) AS rank
  FROM bm
)
SELECT b.user_id, b.model, f.rank::INTEGER AS rank, f.neighbor_id, s.kmeans_cluster, s.bicluster,
       coalesce(g.behavior_group, 'N/A') AS behavior_group
FROM bm b JOIN firsts f ON f.model = b.model AND f.label = b.label AND f.rank <= 20
JOIN saved_assignments s ON s.user_id = b.user_id LEFT JOIN groups g ON g.user_id = b.user_id
"""

SEGMENT_EXPORT_SQL = GROUPS_CTE + """
SELECT f.*, s.kmeans_cluster, g.behavior_group
FROM feat f LEFT JOIN saved_assignments s USING (user_id) LEFT JOIN groups g USING (user_id)
"""
