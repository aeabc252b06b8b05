"""Describing clusters in the listeners' own (unscaled) units."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .features import MODEL_FEATURES

PROFILE_FEATURES = MODEL_FEATURES + ["first_listen", "last_listen"]


def _as_double(c: str) -> F.Column:
    if c in ("first_listen", "last_listen"):
        return F.unix_micros(F.col(c)).cast("double") / 1e6
    return F.col(c).cast("double")


def cluster_profile(features: DataFrame, labels: DataFrame, label_col: str = "kmeans_cluster",
                    columns: list[str] = PROFILE_FEATURES) -> DataFrame:
    """Mean, sample sd and non-null count per (cluster, feature); time columns
    as seconds since the epoch.  One unpivot and one aggregate."""
    lab = labels.select("user_id", F.col(label_col).cast("int").alias("cluster"))
    joined = features.join(lab, "user_id")
    long = joined.select("cluster", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), _as_double(c).alias("value")) for c in columns])).alias("p"))
    return (long.select("cluster", "p.feature", "p.value")
                .groupBy("cluster", "feature")
                .agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
                     F.count("value").alias("count")))


def cluster_sizes(features: DataFrame, labels: DataFrame, label_col: str = "kmeans_cluster") -> DataFrame:
    """Listeners per cluster and their percentage of all labelled listeners."""
    lab = labels.select("user_id", F.col(label_col).cast("int").alias("cluster"))
    sizes = features.select("user_id").join(lab, "user_id").groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    # At most k rows reach this window.
    total = F.sum("size").over(Window.partitionBy())
    return sizes.select("cluster", "size", (F.lit(100.0) * F.col("size") / total).alias("percentage"))


def discriminative_features(profile: DataFrame, top_n: int = 10,
                            columns: list[str] = MODEL_FEATURES) -> DataFrame:
    """Features ranked by the sample variance of their cluster means."""
    prof = profile.where(F.col("feature").isin(columns)).where(F.col("mean").isNotNull())
    var = (prof.groupBy("feature").agg(F.var_samp("mean").alias("variance"))
               .where(F.col("variance").isNotNull() & (F.col("variance") > 0)))
    # One row per feature (at most eleven) reaches this window.
    ranked = (var.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("variance"), F.asc("feature"))))
                 .where(F.col("rank") <= top_n))
    return (prof.join(ranked, "feature")
                .select("feature", "cluster", F.col("rank").cast("int"), "variance", "mean"))


def _profile_sql() -> str:
    from .features import FEATURES_CTE
    parts = []
    for f in PROFILE_FEATURES:
        v = f"epoch_us({f}) / 1e6" if f in ("first_listen", "last_listen") else f"{f}::DOUBLE"
        parts.append(f"SELECT cluster, '{f}' AS feature, {v} AS value FROM lab")
    return FEATURES_CTE + f""", lab AS (
  SELECT f.*, a.kmeans_cluster AS cluster FROM feat f JOIN saved_assignments a USING (user_id)
), longf AS ({" UNION ALL ".join(parts)}),
cprof AS (SELECT cluster, feature, avg(value) AS mean, stddev_samp(value) AS std, count(value)::BIGINT AS count
         FROM longf GROUP BY cluster, feature)
"""


PROFILE_CTE = _profile_sql()

CLUSTER_PROFILE_SQL = PROFILE_CTE + "SELECT cluster, feature, mean, std, count FROM cprof"

CLUSTER_SIZES_SQL = PROFILE_CTE + """, sz AS (SELECT cluster, count(*)::BIGINT AS size FROM lab GROUP BY cluster)
SELECT cluster, size, 100.0 * size / sum(size) OVER () AS percentage FROM sz
"""

DISCRIMINATIVE_FEATURES_SQL = PROFILE_CTE + """, v AS (
  SELECT feature, var_samp(mean) AS variance FROM cprof
  WHERE feature NOT IN ('first_listen', 'last_listen') AND mean IS NOT NULL GROUP BY feature
), r AS (
  SELECT feature, variance, row_number() OVER (ORDER BY variance DESC, feature) AS rank FROM v
  WHERE variance IS NOT NULL AND variance > 0
)
SELECT p.feature, p.cluster, r.rank::INTEGER AS rank, r.variance, p.mean
FROM cprof p JOIN r USING (feature) WHERE r.rank <= 10 AND p.mean IS NOT NULL
"""
