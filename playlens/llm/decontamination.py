"""Find benchmark passages in documents by q-gram filtering and banded alignment.

*Filter.*  By the q-gram lemma, a passage of m bytes that suffered at most k edits
still shares m - q + 1 - k * q q-grams with the original, and all of them lie on
neighbouring diagonals (position in the document minus position in the item).
Shared q-grams are counted in overlapping diagonal bands, wide enough that one of
them holds any such passage whole.

*Verification.*  Only bands that reach the bound are aligned, by an edit distance
restricted to the band.

Runs of one repeated byte are first shortened to what the longest item could reach
into, which changes no distance, and shared q-grams are counted in portions, so that
common q-grams cannot fill the memory.

Letters A-Z match in either case and any white space matches a space.  Edits are
counted in bytes of UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from playlens.llm.textblocks import BLOCK_BYTES, LOWER, flatten, row_blocks

Q = 8
EDIT_RATE = 0.1
INDEX_BYTES = 4 << 20
ALIGNED = 512
#: Shared q-grams counted at once.
PORTION = 1 << 21
_FOLD = LOWER.copy()
_FOLD[0x09:0x0E] = 0x20
_FILTER_BITS = 22


def _grams(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one integer."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    codes = data.astype(np.uint64)
    for size in (1, 2, 4):
        codes = codes[:-size] | codes[size:] << np.uint64(8 * size)
    return codes


def _slot(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _FILTER_BITS)


@dataclass
class Index:
    """The q-grams of a block of benchmark items."""

    ids: list
    texts: list[bytes]
    budgets: np.ndarray
    bounds: np.ndarray
    codes: np.ndarray
    first: np.ndarray
    items: np.ndarray
    places: np.ndarray
    filter: np.ndarray


def build_index(items: list[tuple]) -> Index:
    """Index (id, text) pairs."""
    ids, texts, codes, owners, places = [], [], [], [], []
    for item, text in items:
        folded = _FOLD[np.frombuffer((text or "").strip().encode(), np.uint8)]
        if len(folded) < Q:
            continue
        found = _grams(folded)
        codes.append(found)
        owners.append(np.full(len(found), len(ids)))
        places.append(np.arange(len(found)))
        ids.append(item)
        texts.append(folded.tobytes())
    lengths = np.array([len(text) for text in texts], np.int64)
    # Short items allow fewer edits, so that one q-gram at least must survive.
    budgets = np.minimum((lengths * EDIT_RATE).astype(np.int64), (lengths - Q) // Q)
    joined = np.concatenate(codes) if codes else np.zeros(0, np.uint64)
    order = np.argsort(joined, kind="stable")
    joined = joined[order]
    cuts = np.flatnonzero(np.r_[True, joined[1:] != joined[:-1]]) if len(joined) else np.zeros(0, np.int64)
    seen = np.zeros(1 << _FILTER_BITS, bool)
    seen[_slot(joined)] = True
    return Index(ids, texts, budgets, lengths - Q + 1 - budgets * Q, joined[cuts], np.r_[cuts, len(joined)],
                 np.concatenate(owners)[order] if codes else order, np.concatenate(places)[order] if codes else order,
                 seen)


def banded_distances(items: list[bytes], windows: list[tuple[bytes, int]], width: int) -> np.ndarray:
    """For every item the least edit distance to a part of its window.

    A window is (bytes, skew): the alignment stays on the ``width`` diagonals from
    ``-skew`` on.  All pairs are aligned together, one byte of the items at a time.
    """
    longest = max(map(len, items))
    a = np.full((longest, len(items)), 257, np.int16)  # 257 and 256: no byte, equal to nothing
    b = np.full((len(items), longest + width), 256, np.int16)
    for k, (item, (window, skew)) in enumerate(zip(items, windows)):
        a[:len(item), k] = np.frombuffer(item, np.uint8)
        held = np.frombuffer(window, np.uint8)[:longest + width - skew]
        b[k, skew:skew + len(held)] = held
    lengths = np.array([len(item) for item in items])
    steps = np.arange(width, dtype=np.int32)
    row = np.zeros((len(items), width), np.int32)
    distances = np.zeros(len(items), np.int64)
    for i in range(longest):
        best = row + (b[:, i:i + width] != a[i][:, None])
        np.minimum(best[:, :-1], row[:, 1:] + 1, out=best[:, :-1])
        row = np.minimum.accumulate(best - steps, axis=1) + steps
        done = lengths == i + 1
        if done.any():
            distances[done] = row[done].min(axis=1)
    return distances


def _shortened(data: np.ndarray, bounds: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts with every run of one byte cut to ``limit`` bytes.

    A part of a text that an item can match is shorter than ``limit``, so it never
    spans a run that was cut, and what it holds of one end of the run is still there.
    """
    change = data[1:] != data[:-1]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    change[inner - 1] = True
    starts = np.r_[0, np.flatnonzero(change) + 1]
    lengths = np.diff(np.r_[starts, len(data)])
    if not len(data) or lengths.max() <= limit:
        return data, bounds
    long = np.flatnonzero(lengths > limit)
    keep = np.ones(len(data), bool)
    for k in long.tolist():
        keep[starts[k] + limit:starts[k] + lengths[k]] = False
    cut = np.r_[0, np.cumsum(lengths[long] - limit)]
    return data[keep], bounds - cut[np.searchsorted(starts[long], bounds)]


def _hits(index: Index, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, q-gram, text) of every q-gram that some item holds too."""
    at, hit = [], []
    for start in range(0, len(data), BLOCK_BYTES):
        codes = _grams(data[start:start + BLOCK_BYTES + Q - 1])
        near = np.flatnonzero(index.filter[_slot(codes)])
        place = np.minimum(np.searchsorted(index.codes, codes[near]), len(index.codes) - 1)
        true = index.codes[place] == codes[near]
        at.append(near[true] + start)
        hit.append(place[true])
    at, hit = np.concatenate(at or [bounds[:0]]), np.concatenate(hit or [bounds[:0]])
    row = np.searchsorted(bounds, at, side="right") - 1
    inside = at + Q <= bounds[row + 1]
    return at[inside], hit[inside], row[inside]


def _bands(index: Index, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text, item, band) wherever enough q-grams are shared, in portions.

    Bands are counted to their end: what later q-grams may still add to is carried over.
    """
    at, hit, row = _hits(index, data, bounds)
    times = index.first[hit + 1] - index.first[hit]
    total = np.r_[0, np.cumsum(times)]
    count, steps = len(index.ids), index.budgets + 1
    last = np.array([len(text) - Q for text in index.texts])
    keys, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
    start = 0
    while start < len(at):
        stop = max(start + 1, int(np.searchsorted(total, total[start] + PORTION, side="right")) - 1)
        k = np.repeat(np.arange(start, stop), times[start:stop])
        entry = index.first[hit[k]] + np.arange(total[start], total[stop]) - total[k]
        item = index.items[entry]
        band = (at[k] - bounds[row[k]] - index.places[entry]) // steps[item]
        owner = ((row[k] * count + item) << 32) + (1 << 31)
        new, found = np.unique(np.concatenate([owner + band, owner + band - 1]), return_counts=True)
        keys, where = np.unique(np.concatenate([keys, new]), return_inverse=True)
        sums = np.bincount(where, np.concatenate([sums, found])).astype(np.int64)
        text, item, band = (keys >> 32) // count, (keys >> 32) % count, (keys & 0xFFFFFFFF) - (1 << 31)
        done = np.ones(len(keys), bool)
        if stop < len(at):
            place = at[stop] - bounds[row[stop]]
            done = (text < row[stop]) | ((band + 2) * steps[item] <= place - last[item])
        enough = done & (sums >= index.bounds[item])
        yield text[enough], item[enough], band[enough]
        keys, sums = keys[~done], sums[~done]
        start = stop


def _matches(index: Index, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
    """(row, item, edits) of every item found in the texts, the nearest place for each."""
    flat, offsets = flatten(texts)
    limit = max(map(len, index.texts)) + int(index.budgets.max()) + 1
    for low, high in row_blocks(offsets):
        data, bounds = _shortened(_FOLD[flat[offsets[low]:offsets[high]]], offsets[low:high + 1] - offsets[low], limit)
        best: dict[tuple[int, int], int] = {}
        for rows, items, bands in _bands(index, data, bounds):
            waiting: dict[tuple[int, int, bytes, int], None] = {}  # equal windows are aligned once
            for r, i, band in zip(rows.tolist(), items.tolist(), bands.tolist()):
                if best.get((r, i)) == 0:
                    continue
                step = int(index.budgets[i]) + 1
                first = band * step
                window = data[bounds[r] + max(0, first):min(bounds[r + 1], bounds[r] + first + 2 * step + len(index.texts[i]))]
                window = window.tobytes()
                if index.texts[i] in window:
                    best[r, i] = 0
                else:
                    waiting[r, i, window, max(0, -first)] = None
            windows = [w for w in waiting if best.get(w[:2]) != 0]
            for start in range(0, len(windows), ALIGNED):
                part = windows[start:start + ALIGNED]
                width = 2 * int(max(index.budgets[i] for _, i, _, _ in part)) + 2
                edits = banded_distances([index.texts[i] for _, i, _, _ in part], [w[2:] for w in part], width)
                for (r, i, _, _), found in zip(part, edits.tolist()):
                    if found <= index.budgets[i]:
                        best[r, i] = min(found, best.get((r, i), found))
        yield from ((r + low, i, edits) for (r, i), edits in best.items())


def _indexes(items: DataFrame, item_col: str, text_col: str) -> Iterator[Index]:
    """The benchmark in blocks of bounded size, each sent to the tasks on its own."""
    held, size = [], 0
    rows = items.select(F.col(item_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    for row in rows.toLocalIterator():
        held.append((row["id"], row["text"]))
        size += len(row["text"])
        if size >= INDEX_BYTES:
            yield build_index(held)
            held, size = [], 0
    if held:
        yield build_index(held)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id",
               text_col: str = "text") -> DataFrame:
    """Every (document, benchmark item) pair where the whole item stands in the document
    with edits to at most a tenth of its bytes.

    Returns ``id_col``, ``item_col`` and ``edits``, one row per input row and item.
    Null and empty texts contain nothing; items of fewer than eight bytes are no
    passages and match nothing.  Other columns of both tables are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    item_type = benchmark.schema[item_col].dataType
    schema = f"id {id_type}, item {item_type.simpleString()}, edits int"

    def scan(index: Index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(_matches(index, batch.column(1))) if index.ids else []
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([f[0] for f in found], pa.int64())),
                     pa.array([index.ids[f[1]] for f in found], to_arrow_type(item_type)),
                     pa.array([f[2] for f in found], pa.int32())],
                    names=["id", "item", "edits"])

        return texts.mapInArrow(run, schema)

    leaks = None
    for index in _indexes(benchmark, item_col, text_col):
        leaks = scan(index) if leaks is None else leaks.union(scan(index))
    if leaks is None:
        leaks = texts.sparkSession.createDataFrame([], schema)
    return leaks.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "edits")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that contain a benchmark item; columns unchanged."""
    column = docs.columns.index(text_col)

    def clean(index: Index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                keep[[f[0] for f in _matches(index, batch.column(column))] if index.ids else []] = False
                yield batch.filter(pa.array(keep))

        return run

    for index in _indexes(benchmark, item_col, text_col):
        docs = docs.mapInArrow(clean(index), docs.schema)
    return docs
