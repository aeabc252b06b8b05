"""Saved-track lists kept current as actions stream in.

Spark's state store is the table of record: it maps every account's match keys to
the tracks now in its list.  A micro-batch changes only the entries that its actions
add or push out, the store commits them together with the batch's number, and the
lists are read straight from the newest committed state.  A batch replayed after a
failure starts from the state before it, so it changes nothing twice, and a new
session goes on where the last one stopped.
"""

from __future__ import annotations

import sys
from collections import OrderedDict
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.query import StreamingQuery

from ..functions.text import strip_or_empty
from ..operators.saved import CAP
from ..session import path_exists
from ..sources.tables import SAVED_ACTIONS

# Spark also loads the processor in a helper process that does not have this package on its path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
LISTS = "account_id string, position int, artist string, track string, committed_at string, seq bigint"
#: Files of about this size together make one micro-batch (a larger file is one of its own).
BATCH_BYTES = 64 << 20


def prepared_actions(actions: DataFrame) -> DataFrame:
    """Actions with trimmed names and lower-cased match keys, as in the batch reduction."""
    artist, track = strip_or_empty(F.col("artist")), strip_or_empty(F.col("track"))
    return actions.select("seq", "account_id", "action", "committed_at", artist.alias("artist"),
                          track.alias("track"), F.lower(artist).alias("k_artist"), F.lower(track).alias("k_track"))


class SavedTracks(StatefulProcessor):
    """Applies an account's actions of one micro-batch, in ``seq`` order, to its list.

    Reports per changed account how many commits were accepted and rejected and how
    long the list is now.
    """

    REPORT = "account_id string, accepted bigint, rejected bigint, n_saved bigint"

    def __init__(self, cap: int):
        self.cap = cap

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.tracks = handle.getMapState("tracks", "k_artist string, k_track string",
                                         "artist string, track string, committed_at string, seq bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        before = {tuple(name): tuple(track) for name, track in self.tracks.iterator()}
        held = OrderedDict(sorted(before.items(), key=lambda entry: entry[1][3]))
        accepted = rejected = 0
        actions = pd.concat(list(rows), ignore_index=True).sort_values("seq", kind="stable")
        for row in actions.itertuples(index=False):
            if row.action == "clear":
                held.clear()
            elif row.action == "commit":
                name = (row.k_artist, row.k_track)
                if not row.artist or not row.track or name in held:
                    rejected += 1
                    continue
                accepted += 1
                held[name] = (row.artist, row.track, row.committed_at, int(row.seq))
                if len(held) > self.cap:
                    held.popitem(last=False)
        if held:
            for name in before.keys() - held.keys():
                self.tracks.removeKey(name)
        elif before:
            self.tracks.clear()
        for name, track in held.items():
            if before.get(name) != track:
                self.tracks.updateValue(name, track)
        yield pd.DataFrame({"account_id": [key[0]], "accepted": [accepted], "rejected": [rejected], "n_saved": [len(held)]})

    def close(self) -> None:
        pass


def start(spark: SparkSession, source: str, checkpoint: str, cap: int = CAP, base_path: str | None = None,
          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Apply all actions that arrived since the last run, then stop.

    The number of shuffle partitions of the first run stays that of the state.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STORE)
    reader = spark.readStream.schema(SAVED_ACTIONS)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    changes = prepared_actions(reader.parquet(source)).groupBy("account_id").transformWithStateInPandas(
        SavedTracks(cap), SavedTracks.REPORT, "Update", "None")
    return (changes.writeStream.outputMode("update").format("noop")
                   .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_lists(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Every account's current list (position 1 = newest), read from the state."""
    if not path_exists(spark, f"{checkpoint}/state"):
        return spark.createDataFrame([], LISTS)
    state = spark.read.format("statestore").option("stateVarName", "tracks").load(checkpoint)
    tracks = state.select("key.account_id", "user_map_value.*")
    newest = F.row_number().over(Window.partitionBy("account_id").orderBy(F.desc("seq")))
    return tracks.select("account_id", newest.alias("position"), "artist", "track", "committed_at", "seq")


def run(spark: SparkSession, source: str, checkpoint: str, cap: int = CAP, base_path: str | None = None,
        max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply what is new and return the lists."""
    start(spark, source, checkpoint, cap, base_path, max_files_per_trigger).awaitTermination()
    return current_lists(spark, checkpoint)
