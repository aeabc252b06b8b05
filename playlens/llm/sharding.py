"""Even shards of a corpus by vector bin packing.

Documents with equal texts form a group.  Every group weighs in three ways: bytes,
words and rows.  The heaviest group is placed first, always in the shard where the
dot product of its weights with the room left is highest.  Only a group's sums
matter for this, so Spark adds them up, puts light groups together in a fixed
number of bundles, and the driver packs a table whose size does not depend on the
corpus.  A group is spread over shards only as far as even shards need it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.llm.textblocks import stored

#: Groups lighter than a shard's ``PARTS``-th part are packed in this many bundles.
BUNDLES = 1 << 14
#: A heavier group can be cut into pieces of about this part of a shard.
PARTS = 64
#: How far the fullest and the emptiest shard may differ in bytes before more groups are cut.
TOLERANCE = 0.002
#: Every shard is numbered in this many independent runs.
RUNS = 64
ROW_BYTES = 16
WEIGHTS = ["size", "words", "n_rows"]


def pack(weights: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item, given its weights as shares of one shard's capacity."""
    room = np.ones((shards, weights.shape[1]))
    places = np.zeros(len(weights), np.int64)
    for item in np.argsort(-weights.max(1), kind="stable").tolist():
        place = int(np.argmax(room @ weights[item]))
        places[item] = place
        room[place] -= weights[item]
    return places


def _spread(weights: np.ndarray, places: np.ndarray, shards: int) -> float:
    """The difference in bytes between the fullest and the emptiest shard, as a part of the mean."""
    loads = np.bincount(places, weights[:, 0], shards)
    return float(loads.max() - loads.min())


def pack_groups(weights: np.ndarray, groups: np.ndarray, shards: int) -> np.ndarray:
    """Pack pieces so that those of one group stay together where even shards allow it.

    Groups heavier than a whole shard are cut first, then those above a half, a
    quarter and so on, until the shards differ by at most ``TOLERANCE``.  A finer cut
    counts only if it at least halves the difference.
    """
    best, lowest = np.zeros(len(weights), np.int64), np.inf
    _, members = np.unique(groups, return_inverse=True)
    whole = np.stack([np.bincount(members, column) for column in weights.T], 1)
    for cut in 1 / 2.0 ** np.arange(0, 1 + np.log2(PARTS)):
        apart = whole.max(1)[members] > cut
        _, items = np.unique(np.where(apart, len(whole) + np.arange(len(members)), members), return_inverse=True)
        places = pack(np.stack([np.bincount(items, column) for column in weights.T], 1), shards)[items]
        spread = _spread(weights, places, shards)
        if spread < lowest / 2:
            best, lowest = places, spread
        if lowest <= TOLERANCE:
            break
    return best


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in WEIGHTS]


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal all documents into ``shards`` shards of nearly equal bytes, words and rows.

    Returns one row per input row: ``id_col``, ``size`` (UTF-8 bytes of the text and
    16 more), ``text_crc32``, ``shard`` from 0 on and ``slot``, the row's place in
    its shard, without gaps from 0 on.  A null text counts as empty.  Rows with the
    same text stay in one shard unless that would make the shards uneven.  Repeated
    rows and null ids are dealt like any other.  Other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    size = F.octet_length(text).cast("long")
    rows = stored(docs.select(
        F.col(id_col).alias("id"), (size + ROW_BYTES).alias("size"),
        (size - F.octet_length(F.replace(text, F.lit(" "), F.lit(""))) + 1).alias("words"),
        F.lit(1).cast("long").alias("n_rows"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group"),
        F.xxhash64(F.col(id_col), F.lit(1)).alias("draw")))
    total = rows.agg(*_sums()).first()
    capacity = np.array([total[name] or 1 for name in WEIGHTS]) / shards

    share = F.greatest(*(F.col(name) / float(full) for name, full in zip(WEIGHTS, capacity)))
    heavy = share > 1 / PARTS
    sums = rows.groupBy("group").agg(*_sums()).groupBy(
        F.when(heavy, F.col("group")).alias("group"),
        F.when(~heavy, F.pmod("group", F.lit(BUNDLES))).alias("bundle"),
        F.when(heavy, F.least(F.ceil(share * PARTS), "n_rows")).alias("pieces")).agg(*_sums()).collect()
    # At most 3 * PARTS * shards heavy groups exist, with twice as many pieces.
    bundles = [row for row in sums if row["group"] is None]
    cut, first = [], BUNDLES
    for row in sorted((row for row in sums if row["group"] is not None), key=lambda row: row["group"]):
        cut.append((row["group"], first, row["pieces"]))
        first += row["pieces"]
    heavy_groups = F.broadcast(spark.createDataFrame(cut, "group long, first long, pieces long"))
    items = rows.join(heavy_groups, "group", "left").withColumn(
        "item", F.coalesce(F.col("first") + F.pmod("draw", "pieces"), F.pmod("group", F.lit(BUNDLES))))
    pieces = items.where("first IS NOT NULL").groupBy("item", "first").agg(*_sums()).collect()

    numbers = [row["bundle"] for row in bundles] + [row["item"] for row in pieces]
    groups = [row["bundle"] for row in bundles] + [row["first"] for row in pieces]
    weights = np.array([[row[name] for name in WEIGHTS] for row in (*bundles, *pieces)], float).reshape(-1, len(WEIGHTS))
    order = np.argsort(numbers)
    places = pack_groups((weights / capacity)[order], np.array(groups, np.int64)[order], shards)
    found = spark.createDataFrame(list(zip(np.array(numbers, np.int64)[order].tolist(), places.tolist())),
                                  "item long, shard int")

    dealt = items.join(F.broadcast(found), "item").withColumn("run", F.pmod(F.hash("draw"), F.lit(RUNS)))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "run").count().select(
        "shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy("id", "text_crc32", "size"))
    return dealt.withColumn("place", place).join(F.broadcast(starts), ["shard", "run"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("start") + F.col("place") - 1).alias("slot"))
