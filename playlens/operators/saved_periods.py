"""When each saved track entered its account's list, and when and why it left.

The list rules are those of :mod:`playlens.operators.saved`.  A ``clear`` ends
everything before it, so the stretches between clears are independent tasks; within
one, actions are folded in order, holding only the current list.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import strip_or_empty
from .saved import CAP

PERIODS = "saved_seq long, account_id string, artist string, track string, removed_seq long, reason string"
_COLUMNS = ["saved_seq", "account_id", "artist", "track", "removed_seq", "reason"]
_STAYS = -1


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=_COLUMNS)
    return frame.astype({"saved_seq": "int64", "removed_seq": "Int64"})


def saved_track_periods(actions: DataFrame, cap: int = CAP) -> DataFrame:
    """One row per accepted save: ``removed_seq`` is the action that took the track off
    the list and ``reason`` says how ('cap' or 'clear'); both are null while it is there."""
    later = Window.partitionBy("account_id").orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, 0)
    artist, track = strip_or_empty(F.col("artist")), strip_or_empty(F.col("track"))
    commits = (actions
               .withColumn("cleared", F.coalesce(F.min(F.when(F.col("action") == "clear", F.col("seq"))).over(later),
                                                 F.lit(_STAYS)))
               .where("action = 'commit'")
               .select("account_id", "cleared", "seq", artist.alias("artist"), track.alias("track"))
               .where("artist != '' and track != ''")
               .withColumns({"k_artist": F.lower("artist"), "k_track": F.lower("track")}))

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stretch, held = None, OrderedDict()

        def end() -> list[tuple]:
            gone = (None, None) if stretch is None or stretch[1] == _STAYS else (stretch[1], "clear")
            return [(*save, *gone) for save in held.values()]

        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                if (row.account_id, row.cleared) != stretch:
                    rows += end()
                    stretch, held = (row.account_id, row.cleared), OrderedDict()
                key = (row.k_artist, row.k_track)
                if key in held:
                    continue
                held[key] = (row.seq, row.account_id, row.artist, row.track)
                if len(held) > cap:
                    rows.append((*held.popitem(last=False)[1], row.seq, "cap"))
            yield _frame(rows)
        yield _frame(end())

    return (commits.repartition("account_id", "cleared").sortWithinPartitions("account_id", "cleared", "seq")
            .mapInPandas(fold, PERIODS))
