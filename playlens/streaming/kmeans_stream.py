"""Mini-batch k-means kept up to date as feature rows arrive.

The history table is the model: one row per micro-batch with the centres and their
running counts after it (k x d numbers).  A batch assigns its points to the nearest
centre of the row before it and moves every centre that received m points to
(w * c + sum) / (w + m).  A replayed batch computes the same row again, and readers
take each batch once, so a restart changes nothing and goes on where it stopped.
The first points seed the centres with k-means++.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from ..functions.vectors import collect_partials, matrix, sq_distances
from ..operators import kmeans as KM
from ..session import path_exists

HISTORY = ("batch_id bigint, n_points bigint, batch_inertia double, center_shift double, "
           "centres array<array<double>>, counts array<double>")


def _history(spark: SparkSession, table: str) -> DataFrame:
    rows = spark.read.schema(HISTORY).parquet(table) if path_exists(spark, table) else spark.createDataFrame([], HISTORY)
    return rows.dropDuplicates(["batch_id"])


def state_before(spark: SparkSession, table: str, batch_id: int | None = None) -> tuple[np.ndarray, np.ndarray] | None:
    """The centres and their counts after the last batch (before ``batch_id``, if given)."""
    rows = _history(spark, table)
    if batch_id is not None:
        rows = rows.where(F.col("batch_id") < batch_id)
    last = rows.orderBy(F.desc("batch_id")).limit(1).collect()
    return (np.array(last[0]["centres"]), np.array(last[0]["counts"])) if last else None


def update(points: DataFrame, centres: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, int, float, float]:
    """One mini-batch step over a (distributed) batch of points."""
    cents = centres.copy()
    k, dim = cents.shape

    def fn(pdf: pd.DataFrame) -> dict[str, np.ndarray]:
        x = matrix(pdf["x"], dim)
        d2 = sq_distances(x, cents)
        lab = d2.argmin(axis=1)
        sums = np.zeros((k, dim))
        np.add.at(sums, lab, x)
        return {"s": np.concatenate([np.bincount(lab, minlength=k), sums.reshape(-1),
                                     [d2[np.arange(len(x)), lab].sum()]])}
    parts = collect_partials(points, fn)["s"]
    m = parts[:k]
    sums = parts[k:k + k * dim].reshape(k, dim)
    new = centres.copy()
    hit = m > 0
    new[hit] = (counts[hit, None] * centres[hit] + sums[hit]) / (counts[hit] + m[hit])[:, None]
    shift = float(np.sqrt(((new - centres) ** 2).sum()))
    return new, counts + m, int(m.sum()), float(parts[-1]), shift


def seeded(points: DataFrame, known: np.ndarray | None, k: int, seed: int) -> np.ndarray:
    """``known`` centres, made up to ``k`` by k-means++ draws as far as the points are distinct."""
    model = KM.Model(key="stream", k=k, centres=known)
    KM.kmeans_pp(points.select("id", F.xxhash64("id").alias("h"), "x"), [model], seed, len(points.first()["x"]))
    return model.centres


def _process(table: str, k: int, seed: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        points = batch.select("id", "x").checkpoint(eager=True)
        if points.isEmpty():
            return
        state = state_before(spark, table, batch_id)
        centres, counts = state or (None, np.zeros(0))
        if len(counts) < k:
            centres = seeded(points, centres, k, seed)
            counts = np.append(counts, np.zeros(len(centres) - len(counts)))
        new, new_counts, n, inertia, shift = update(points, centres, counts)
        row = (int(batch_id), n, inertia, shift if state else 0.0, new.tolist(), new_counts.tolist())
        spark.createDataFrame([row], HISTORY).coalesce(1).write.mode("append").parquet(table)
    return handle


def start(spark: SparkSession, source: str, table: str, checkpoint: str, k: int = 5, seed: int = 42,
          max_files_per_trigger: int | None = 1) -> StreamingQuery:
    """Learn from all feature rows that arrived since the last run, then stop."""
    reader = spark.readStream.schema("id string, x array<double>")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return (reader.parquet(source).writeStream.foreachBatch(_process(table, k, seed))
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def history(spark: SparkSession, table: str) -> DataFrame:
    """One row per processed batch: points, batch inertia and centre shift."""
    return _history(spark, table).select("batch_id", "n_points", "batch_inertia", "center_shift")


def run(spark: SparkSession, source: str, table: str, checkpoint: str, k: int = 5, seed: int = 42,
        max_files_per_trigger: int | None = 1) -> DataFrame:
    """Learn from what is new and return the history."""
    start(spark, source, table, checkpoint, k, seed, max_files_per_trigger).awaitTermination()
    return history(spark, table)
