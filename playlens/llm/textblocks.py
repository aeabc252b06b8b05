"""Arrow text columns as flat byte arrays, with vectorised hashes.

Spark hands a task its texts as Arrow arrays whose characters already lie in one
contiguous buffer.  The helpers here hash words and windows of that buffer with a
few NumPy passes, in blocks of bounded size however long a single text is.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from playlens.session import checkpoint_dir, prepare

BLOCK_BYTES = 1 << 19
BATCH_BYTES = 8 << 20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def text_session(spark: SparkSession) -> SparkSession:
    """The library's session settings, with Arrow batches bounded in bytes so
    that a run of very long texts cannot exhaust a Python worker."""
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return text_session(spark).read.parquet(f"{tables_dir}/{name}.parquet")


def stored(rows: DataFrame) -> DataFrame:
    """Write ``rows`` as a table in the session's shared folder and read them back.

    This cuts the lineage as a checkpoint does, in a compressed columnar form.  The
    shuffle files behind the rows are of no more use then, and Spark removes them.
    """
    spark = rows.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(rows.schema).parquet(path)


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, bounds): text i is ``bytes[bounds[i]:bounds[i + 1]]``; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[bounds[0]:bounds[-1]], bounds - bounds[0]


def row_blocks(bounds: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about ``size`` bytes each; a longer text is alone."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
        last = min(rows, max(last, first + 1))
        yield first, last
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    """base ** 0 .. base ** (count - 1) modulo 2 ** 64."""
    known = _POWERS.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, BLOCK_BYTES + 1), base, np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if count <= 2 * BLOCK_BYTES:
            _POWERS[base] = known
    return known[:count]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every ``data[start:end]``; starts must ascend."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        low = int(starts[first])
        last = max(first + 1, int(np.searchsorted(starts, low + BLOCK_BYTES)))
        high = int(ends[first:last].max())
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * _powers(_BASE, high - low), out=sums[1:])
        s, e = starts[first:last] - low, ends[first:last] - low
        out[first:last] = (sums[e] - sums[s]) * _powers(_INVERSE, high - low + 1)[s]
        first = last
    return mix(out ^ (ends - starts).astype(np.uint64))


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first): the white-space separated words of every text;
    those of text i have the numbers ``first[i]`` up to ``first[i + 1]``."""
    solid = ~_SPACE[data]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    held = bounds[:-1][bounds[1:] > bounds[:-1]]
    opens[held] = solid[held]
    held = bounds[1:][bounds[1:] > bounds[:-1]] - 1
    closes[held] = solid[held]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For every text, the sorted distinct hashes of its ``size``-word shingles.

    A-Z is lower-cased.  A text of fewer words is one shingle; one without words
    has none.
    """
    data = LOWER[data]
    starts, ends, first = words(data, bounds)
    hashes = span_hashes(data, starts, ends)
    factor = np.uint64(_BASE)
    rolled = hashes[:max(0, len(hashes) - size + 1)].copy()
    for k in range(1, size):
        rolled = mix(rolled * factor + hashes[k:k + len(rolled)])
    for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
        if high - low >= size:
            yield np.unique(rolled[low:high - size + 1])
        elif high > low:
            own = hashes[low:low + 1]
            for k in range(low + 1, high):
                own = mix(own * factor + hashes[k:k + 1])
            yield mix(own + np.uint64(high - low))
        else:
            yield rolled[:0]


TABLE_BLOCK = 1 << 12


def corpus_table(rows: DataFrame, add: Callable[[pa.RecordBatch, np.ndarray], None], size: int,
                 kind: type = np.int64, join: np.ufunc = np.add) -> np.ndarray:
    """Sum a table of fixed ``size`` over all rows.

    ``add`` adds a batch's share to the table of its task.  The tasks' tables are
    summed (or joined by another operation) block by block in Spark; only the one
    total comes to the driver.
    """
    schema = "block int, sums binary"

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, kind)
        for batch in batches:
            add(batch, total)
        cuts = [low for low in range(0, size, TABLE_BLOCK) if total[low:low + TABLE_BLOCK].any()]
        yield _sums({low // TABLE_BLOCK: total[low:low + TABLE_BLOCK] for low in cuts})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = np.frombuffer(part, kind)
                sums[block] = join(sums[block], own) if block in sums else own
        yield _sums(sums)

    table = np.zeros(size, kind)
    for row in rows.mapInArrow(own, schema).repartition("block").mapInArrow(merge, schema).collect():
        low = row["block"] * TABLE_BLOCK
        table[low:low + TABLE_BLOCK] = np.frombuffer(row["sums"], kind)
    return table


def _sums(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(blocks), pa.int32()),
                                       pa.array([part.tobytes() for part in blocks.values()], pa.binary())],
                                      names=["block", "sums"])


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from every position on."""
    count = len(data) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[length:] - sums[:count]) * _powers(_INVERSE, count))
