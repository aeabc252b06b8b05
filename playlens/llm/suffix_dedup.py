"""Remove passages that stand earlier in the corpus, by comparing runs of windows.

A passage is repeated where a window of ``LENGTH`` bytes also starts earlier.  Windows
are not compared one by one but in runs, which are cut up only where they differ:

1. *Name.*  Every position is named by a hash of its next ``NAME`` bytes.  A window's
   anchor is the position of its smallest name, so equal windows have equal anchors at
   the same distance.  Windows in a row with the same anchor form a run; there is one
   run for about 35 bytes.
2. *Compare.*  Runs with the same name at their anchor are compared by all of their
   bytes.  Of equal runs the earliest stays and the others are repeats.  A run that
   meets no other is done.
3. *Cut.*  Runs that meet others and differ from them are cut at fixed distances from
   the anchor, into pieces of ``PIECE`` windows and at last into single windows, and
   compared again.  Pieces meet only if they agree in the bytes that all of their
   windows share, so that few are left after the first cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.llm.textblocks import flatten, mix, row_blocks, span_hashes, stored, window_hashes

LENGTH = 100
NAME = 32
PIECE = 8
_RUN = "first long, more short, ahead short, key long, whole long"
_PLACE = np.uint64((1 << 31) - 1)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def _runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """(row, first, more, ahead, key, whole): runs of windows with one anchor, within texts."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none, none.view(np.uint64), none.view(np.uint64)
    names = window_hashes(data, NAME)
    places = np.arange(len(names), dtype=np.uint64)
    sample = (_smallest((names & ~_PLACE) | places, LENGTH - NAME + 1) & _PLACE).astype(np.int64)
    change = np.ones(len(sample), bool)
    change[1:] = sample[1:] != sample[:-1]
    opening = bounds[:-1]
    change[opening[opening < len(sample)]] = True
    first = np.flatnonzero(change)
    row = np.searchsorted(bounds, first, side="right") - 1
    last = np.minimum(np.r_[first[1:], len(sample)] - 1, bounds[row + 1] - LENGTH)
    held = last >= first
    row, first, last = row[held], first[held], last[held]
    anchor = sample[first]
    return (row, first - bounds[row], last - first, anchor - first, names[anchor],
            span_hashes(data, first, last + LENGTH))


def _anchored_runs(texts: DataFrame, id_type: str) -> DataFrame:
    """All runs of (id, text): the first window, how many more follow, how far ahead of
    the first the anchor lies, the name there (key) and a hash of the whole run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = flatten(batch.column(1))
            for low, high in row_blocks(bounds):
                row, *columns = _runs(data[bounds[low]:bounds[high]], bounds[low:high + 1] - bounds[low])
                yield _record(batch.column(0), row + low, *columns)

    return texts.mapInArrow(run, f"id {id_type}, {_RUN}")


def _record(ids: pa.Array, row: np.ndarray, first: np.ndarray, more: np.ndarray, ahead: np.ndarray,
            key: np.ndarray, whole: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(row)), pa.array(first), pa.array(more.astype(np.int16)), pa.array(ahead.astype(np.int16)),
         pa.array(key.view(np.int64)), pa.array(whole.view(np.int64))],
        names=["id", "first", "more", "ahead", "key", "whole"])


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``span_hashes`` for starts in any order."""
    order = np.argsort(starts, kind="stable")
    out = np.empty(len(starts), np.uint64)
    out[order] = span_hashes(data, starts[order], ends[order])
    return out


def _pieces(texts: DataFrame, runs: DataFrame, width: int, id_type: str) -> DataFrame:
    """Cut runs at every ``width`` windows from their anchor.  A piece's key stands for
    the bytes that all windows between its two cuts share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = flatten(batch.column(1))
            for low, high in row_blocks(bounds):
                lists = batch.column(2).slice(low, high - low)
                row = np.repeat(np.arange(low, high), lists.value_lengths().to_numpy())
                first, more, ahead = (lists.flatten().field(name).to_numpy().astype(np.int64)
                                      for name in ("first", "more", "ahead"))
                first += bounds[row]
                last = np.minimum(first + more, bounds[row + 1] - LENGTH)
                held = first <= last
                row, first, last, anchor = row[held], first[held], last[held], (first + ahead)[held]
                nearest = (anchor - last) // width
                counts = (anchor - first) // width - nearest + 1
                run_of = np.repeat(np.arange(len(row)), counts)
                near = (nearest[run_of] + np.arange(len(run_of)) - (np.cumsum(counts) - counts)[run_of]) * width
                row, anchor = row[run_of], anchor[run_of]
                opening, closing = anchor - near - width + 1, anchor - near
                first, last = np.maximum(first[run_of], opening), np.minimum(last[run_of], closing)
                key = mix(_hashes(data, closing, opening + LENGTH) + near.astype(np.uint64))
                whole = _hashes(data, first, last + LENGTH) if width > 1 else key
                yield _record(batch.column(0), row, first - bounds[row], last - first, anchor - first, key, whole)

    own = runs.groupBy("id").agg(F.collect_list(F.struct("first", "more", "ahead")).alias("runs"))
    return texts.join(own, "id").select("id", "text", "runs").mapInArrow(run, f"id {id_type}, {_RUN}")


def _compared(runs: DataFrame) -> DataFrame:
    """The runs that repeat an earlier one whole (``repeat``), and of those that differ
    from others with their key the earliest of each kind."""
    place, alike, met = F.struct("id", "first"), Window.partitionBy("key", "whole"), Window.partitionBy("key")
    return stored(runs.repartition("key")
                  .withColumn("repeat", place != F.min(place).over(alike))
                  .withColumn("differs", F.min("whole").over(met) != F.max("whole").over(met))
                  .where("repeat or differs").select("id", "first", "more", "ahead", "repeat"))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(id, first, last) for runs of windows of (id, text) that stand earlier: in a text of
    smaller id, or further ahead in the same one."""
    id_type = texts.schema["id"].dataType.simpleString()
    compared = [_compared(_anchored_runs(texts, id_type))]
    for width in (PIECE, 1):
        compared.append(_compared(_pieces(texts, compared[-1].where("not repeat"), width, id_type)))
    return reduce(DataFrame.union, compared).where("repeat").select("id", "first", (F.col("first") + F.col("more")).alias("last"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """Remove every byte covered by a 100-byte string that also starts earlier.

    Earlier means in a document of smaller id, or further ahead in the same one.
    Strings are judged on the input, and overlapping ones count.  Returns one row per
    input row: ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs),
    ``kept_sha256`` and, with ``keep_text``, ``kept`` (the bytes that stay, which may
    cut a character).  Null texts count as empty; texts under 100 bytes stay whole.
    Rows that repeat an id are one document.  Rows with a null id are left alone.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    spans = (repeated_spans(texts.where("id is not null"))
             .groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("spans")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                data, _ = flatten(batch.column(1).slice(k, 1))
                edge = np.zeros(len(data) + 1, np.int64)
                if batch.column(2)[k].is_valid:
                    found = batch.column(2)[k].values
                    np.add.at(edge, np.minimum(found.field("first").to_numpy(), len(data)), 1)
                    np.add.at(edge, np.minimum(found.field("last").to_numpy() + LENGTH, len(data)), -1)
                gone = np.cumsum(edge[:-1]) > 0
                kept = data[~gone].tobytes()
                starts = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                columns = [batch.column(0).slice(k, 1), pa.array([len(data)], pa.int64()),
                           pa.array([int(gone.sum())], pa.int64()), pa.array([starts], pa.int64()),
                           pa.array([hashlib.sha256(kept).hexdigest()])]
                names = ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
                if keep_text:
                    columns.append(pa.array([kept], pa.binary()))
                    names.append("kept")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * keep_text
    return texts.join(spans, "id", "left").select("id", "text", "spans").mapInArrow(run, schema).withColumnRenamed("id", id_col)
