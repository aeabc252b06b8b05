"""Recommend artists from tastes learned from everyone's play counts.

An implicit-feedback factor model gives every listener and every artist a short
vector; their product is the score.  Listeners are scored where their rows lie.
Artists are sent there in blocks of a fixed number, so neither a task nor the
driver ever holds more than one block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.indexing import dense_index

#: Artists sent to the tasks at once, and listeners scored at once against them.
ARTIST_BLOCK = 1 << 17
LISTENER_BLOCK = 32


def learn_tastes(cells: DataFrame, rank: int = 16, rounds: int = 8, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Factors of the listeners (user_id, factors) and artists (artist, factors) of ``cells``.

    The weight of an artist grows with the logarithm of the play count.
    """
    cells = cells.checkpoint()
    users, artists = dense_index(cells, "user_id", "u").checkpoint(), dense_index(cells, "artist", "i").checkpoint()
    if cells.isEmpty():
        none = F.array().cast("array<float>").alias("factors")
        return users.select("user_id", none), artists.select("artist", none)
    ratings = (cells.join(users, "user_id").join(artists, "artist")
               .select(F.col("u").cast("int").alias("u"), F.col("i").cast("int").alias("i"),
                       F.log1p("play_count").cast("float").alias("weight"))
               .repartition("u").sortWithinPartitions("u", "i"))
    model = ALS(rank=rank, maxIter=rounds, regParam=0.1, alpha=1.0, implicitPrefs=True, seed=seed,
                userCol="u", itemCol="i", ratingCol="weight").fit(ratings)
    return (users.join(model.userFactors.withColumnRenamed("id", "u"), "u").select("user_id", F.col("features").alias("factors")),
            artists.join(model.itemFactors.withColumnRenamed("id", "i"), "i").select("artist", F.col("features").alias("factors")))


def popularity(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The same tables for a model in which everyone likes an artist by the number of listeners."""
    one = F.array(F.lit(1.0))
    return (cells.select("user_id").distinct().select("user_id", one.alias("factors")),
            cells.groupBy("artist").agg(F.array(F.count(F.lit(1)).cast("double")).alias("factors")))


def _best(scores: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` highest scores; the first of equal ones go first."""
    if len(scores) > top:
        places = np.flatnonzero(scores >= np.partition(scores, -top)[-top])
    else:
        places = np.arange(len(scores))
    places = places[np.isfinite(scores[places])]
    return places[np.argsort(-scores[places], kind="stable")][:top]


def unplayed_artists(users: DataFrame, artists: DataFrame, cells: DataFrame, top: int = 20) -> DataFrame:
    """For every listener the ``top`` artists with the highest scores among those not in the listener's ``cells``.

    Scores are rounded to six decimals; ties go to the first name.  Listeners who have
    played all artists get no row.
    """
    numbered = artists.join(dense_index(artists, "artist", "i"), "artist").checkpoint()
    played = (cells.join(numbered.select("artist", "i"), "artist")
              .groupBy("user_id").agg(F.collect_set("i").alias("played")))
    listeners = users.join(played, "user_id").checkpoint()

    def scored(first: int, factors: np.ndarray):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for low in range(0, len(batch), LISTENER_BLOCK):
                    part = batch.iloc[low:low + LISTENER_BLOCK]
                    scores = np.round(np.stack(part["factors"]).astype(float) @ factors.T, 6)
                    found = []
                    for row, known in zip(scores, part["played"]):
                        known = np.asarray(known) - first
                        row[known[(known >= 0) & (known < len(row))]] = -np.inf
                        found.append(_best(row, top))
                    sizes = [len(places) for places in found]
                    yield pd.DataFrame({"user_id": np.repeat(part["user_id"].to_numpy(), sizes),
                                        "i": np.concatenate(found) + first,
                                        "score": np.concatenate([row[p] for row, p in zip(scores, found)])})

        return run

    picks = None
    for first in range(0, numbered.count(), ARTIST_BLOCK):
        block = numbered.where(F.col("i").between(first, first + ARTIST_BLOCK - 1)).select("i", "factors").toPandas()
        factors = np.stack(block.sort_values("i")["factors"]).astype(float)
        own = listeners.mapInPandas(scored(first, factors), "user_id string, i long, score double")
        picks = own if picks is None else picks.unionByName(own)
    if picks is None:
        return users.select("user_id", F.lit(1).alias("rank"), F.lit("").alias("artist"), F.lit(0.0).alias("score")).limit(0)
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "i")
    return (picks.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(numbered.select("i", "artist"), "i").select("user_id", "rank", "artist", "score"))


def count_hits(picks: DataFrame, later_plays: DataFrame) -> DataFrame:
    """How many picked artists their listeners play later, for each ``model`` of ``picks``."""
    later = later_plays.select("user_id", "artist", F.lit(1).alias("hit")).distinct()
    return (picks.join(later, ["user_id", "artist"], "left").groupBy("model")
            .agg(F.count(F.lit(1)).alias("recommended"), F.count("hit").alias("hits")))
