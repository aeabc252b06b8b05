"""Exact de-duplication with counting quotient filters.

A text's 64-bit fingerprint splits into a quotient (its high bits, which name a
slot) and a remainder.  Every task builds a filter of the texts it reads: per
block of slots the sorted remainders with their counts.  Filters merge without
loss, because equal fingerprints have equal slots and remainders and counts add
up.  A fingerprint counted once is a unique text.  The few others go on to byte
verification, where the texts themselves are compared, so that colliding
fingerprints never join different texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 16


def _merge(remainders: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct remainders and the sums of their counts."""
    order = np.argsort(remainders, kind="stable")
    remainders, counts = remainders[order], counts[order]
    first = np.flatnonzero(np.r_[True, remainders[1:] != remainders[:-1]])
    return remainders[first], np.add.reduceat(counts, first)


def _filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One counting quotient filter per batch of fingerprints, a row per block of slots."""
    for batch in batches:
        if not len(batch):
            continue
        prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        prints, counts = _merge(prints, np.ones(len(prints), np.int64))
        blocks = (prints >> np.uint64(64 - BLOCK_BITS)).astype(np.int32)
        cuts = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1]])
        offsets = pa.array(np.r_[cuts, len(prints)], pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array(blocks[cuts]), pa.ListArray.from_arrays(offsets, pa.array(prints.view(np.int64))),
             pa.ListArray.from_arrays(offsets, pa.array(counts))], names=["block", "prints", "counts"])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the filters of each block, which arrive together; give fingerprints counted twice or more."""
    rows = ((row["block"], row) for batch in batches for row in _rows(batch))
    for _, parts in groupby(rows, key=lambda pair: pair[0]):
        prints, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        waiting, held = [], 0
        for _, row in parts:
            waiting.append(row)
            held += len(row["prints"])
            if held > max(len(prints), 1 << 20):
                prints, counts = _fold(prints, counts, waiting)
                waiting, held = [], 0
        prints, counts = _fold(prints, counts, waiting)
        yield pa.RecordBatch.from_arrays([pa.array(prints[counts > 1].view(np.int64))], names=["print"])


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for i, block in enumerate(batch.column(0).to_pylist()):
        yield {"block": block, "prints": batch.column(1)[i].values.to_numpy(zero_copy_only=False).view(np.uint64),
               "counts": batch.column(2)[i].values.to_numpy(zero_copy_only=False)}


def _fold(prints: np.ndarray, counts: np.ndarray, rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    if not rows:
        return prints, counts
    return _merge(np.concatenate([prints, *(row["prints"] for row in rows)]),
                  np.concatenate([counts, *(row["counts"] for row in rows)]))


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """The values that occur at least twice in a frame of one ``long`` column."""
    filters = fingerprints.mapInArrow(_filters, "block int, prints array<long>, counts array<long>")
    return (filters.repartition("block").sortWithinPartitions("block")
            .mapInArrow(_repeated, "print long"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group identical texts; of each group the row with the largest id stays.

    Returns one row per input row: ``id_col``, ``keep_id`` (id of the row that
    stays), ``group_size``, ``kept`` and ``text_sha256``.  A null text counts as
    empty, so null and empty texts form one group.  Rows that repeat an id are one
    document and share its fate.  A null id is smaller than any other.  Other
    columns of ``docs`` are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    prints = texts.select("id", "text", F.xxhash64("text").alias("print"))
    repeated = repeated_fingerprints(prints.select("print"))
    groups = (prints.join(repeated, "print", "left_semi")
              .groupBy("text").agg(F.max("id").alias("keep"), F.count(F.lit(1)).alias("size"))
              .where("size > 1").select(F.sha2("text", 256).alias("sha"), "keep", "size"))
    rows = texts.select("id", F.sha2("text", 256).alias("text_sha256"))
    joined = rows.join(groups, rows["text_sha256"] == groups["sha"], "left")
    keep = F.when(F.col("sha").isNull(), F.col("id")).otherwise(F.col("keep"))
    return joined.select(F.col("id").alias(id_col), keep.alias("keep_id"),
                         F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
                         F.col("id").eqNullSafe(keep).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text a row of larger id repeats; columns unchanged."""
    dropped = (exact_duplicates(docs, id_col, text_col).where(~F.col("kept"))
               .select(F.col(id_col).alias("_dropped_id")).distinct())
    return docs.join(dropped, docs[id_col].eqNullSafe(dropped["_dropped_id"]), "left_anti")
