"""How well recommendations foresaw what listeners played afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_or_empty

MODELS = ["clustering", "biclustering"]
_KEY = ["user_id", "k_artist", "k_track"]


def _keyed(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.select(*columns, F.lower(strip_or_empty(F.col("artist"))).alias("k_artist"),
                       F.lower(strip_or_empty(F.col("track"))).alias("k_track"))


def _tracks(plays: DataFrame) -> DataFrame:
    """The distinct tracks that each listener played; plays without both names are left out."""
    return _keyed(plays, "user_id").where("k_artist != '' and k_track != ''").distinct()


def recommendation_hits(recommendations: DataFrame, accounts: DataFrame, plays: DataFrame,
                        later_plays: DataFrame) -> DataFrame:
    """Per model, how many recommended tracks the accounts' listeners played later.

    Only accounts whose listener has later plays count.  A new hit is a track that
    the listener had not played before.  Without accounts the ratios are null.
    """
    later = _tracks(later_plays)
    judged = accounts.select("account_id", "user_id").join(later.select("user_id").distinct(), "user_id", "left_semi")
    given = _keyed(recommendations, "model", "account_id", "rank").join(judged, "account_id")
    hits = given.join(later, _KEY, "left_semi")
    known = _tracks(plays).withColumn("known", F.lit(True))
    found = (hits.join(known, _KEY, "left").groupBy("model", "account_id")
             .agg(F.count(F.lit(1)).alias("hits"), F.count(F.when(F.col("known").isNull(), 1)).alias("new_hits"),
                  (1 / F.min("rank")).alias("reciprocal")))
    totals = found.groupBy("model").agg(F.sum("hits").alias("hits"), F.sum("new_hits").alias("new_hits"),
                                        F.count(F.lit(1)).alias("lucky"), F.sum("reciprocal").alias("reciprocal"))
    models = recommendations.sparkSession.createDataFrame([(model,) for model in MODELS], "model string")
    count = F.broadcast(judged.agg(F.count(F.lit(1)).alias("accounts")))  # one row
    zero = F.lit(0).cast("long")
    return (models.crossJoin(count)
            .join(given.groupBy("model").agg(F.count(F.lit(1)).alias("recommended")), "model", "left")
            .join(totals, "model", "left")
            .select("model", "accounts", F.coalesce("recommended", zero).alias("recommended"),
                    F.coalesce("hits", zero).alias("hits"), F.coalesce("new_hits", zero).alias("new_hits"),
                    F.coalesce("lucky", zero).alias("lucky"), F.coalesce("reciprocal", F.lit(0.0)).alias("reciprocal"))
            .select("model", "accounts", "recommended", "hits", "new_hits",
                    F.try_divide("hits", "recommended").alias("precision"),
                    F.try_divide("lucky", "accounts").alias("hit_rate"),
                    F.try_divide("reciprocal", "accounts").alias("mean_reciprocal_rank")))
