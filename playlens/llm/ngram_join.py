"""Similarity self-join of documents by the Jaccard index of their word shingles.

Overlaps come from the product of the document-by-shingle incidence matrix with
its own transpose, taken only where the result can matter:

- *Size-derived bounds.*  Two sets that reach the threshold share a shingle among
  the few that come first in any fixed order, and their sizes lie close together.
  Only those prefixes form columns.  Shingles are ordered by their corpus
  frequency, so that passages shared by many documents hardly ever enter one, and
  the place of a shared shingle in that order bounds the overlap.
- *Parities.*  Each row carries 256 bits: whether an odd number of its shingles falls
  into each of 256 classes.  A shingle that only one of two sets holds turns one bit,
  so two rows whose bits differ in more places than linked sets may differ in
  shingles are no pair.
- *Blocks.*  A block multiplies one pivot document's row with the rows that share
  a prefix column with it, which costs one pair per row instead of all pairs of a
  column.  What a block links is one component and needs no further comparison
  within itself.  After the first pivots further ones follow until the pairs left to
  compare are at most four times the rows that the matrix began with.  These are compared one by one, so
  no link between components is missed.

Equal shingle sets are one class with one row in the matrix, however many copies
there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.components import components
from playlens.llm.textblocks import corpus_table, flatten, mix, row_blocks, shingle_sets, stored

SLOT_BITS = 19
FLAG_BITS = 22
_HASH_BITS = 43
_PARITIES = 256


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    data, bounds = flatten(texts)
    for low, high in row_blocks(bounds):
        yield from shingle_sets(data[bounds[low]:bounds[high]], bounds[low:high + 1] - bounds[low], size)


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def shingle_frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """Documents per hashed shingle slot, over all texts: a table of fixed size."""

    def add(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for shingles in _sets(batch.column(1), size):
            np.add.at(total, _slots(shingles), 1)

    return corpus_table(texts, add, 1 << SLOT_BITS)


def _parities(shingles: np.ndarray) -> np.ndarray:
    """Bit c tells whether an odd number of the shingles belongs to class c."""
    counts = np.bincount((shingles & np.uint64(_PARITIES - 1)).astype(np.int64), minlength=_PARITIES)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _prints(texts: DataFrame, size: int, percent: int, id_type: str) -> DataFrame:
    """Per document: the size, two hashes and the parities of its shingle set, and the set's prefix."""
    frequency = np.minimum(shingle_frequencies(texts, size), (1 << 63 - _HASH_BITS) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second, prefixes, bits = [], [], [], [], []
            for shingles in _sets(batch.column(1), size):
                n = len(shingles)
                keep = n - (percent * n + 99) // 100 + 1 if n else 0
                # Rare shingles first; what one key stands for may only grow by a collision.
                keys = frequency[_slots(shingles)] << _HASH_BITS | (shingles >> np.uint64(64 - _HASH_BITS)).astype(np.int64)
                sizes.append(n)
                bits.append(_parities(shingles))
                first.append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
                second.append(int(mix(shingles).sum(dtype=np.uint64).view(np.int64)))
                prefixes.append(np.sort(np.partition(keys, keep - 1)[:keep]) if keep else keys)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()),
                 pa.array(second, pa.int64()), pa.array(prefixes, pa.list_(pa.int64())),
                 pa.array(bits, pa.list_(pa.int64()))],
                names=["id", "n", "s1", "s2", "prefix", "bits"])

    return stored(texts.mapInArrow(run, f"id {id_type}, n long, s1 long, s2 long, prefix array<long>, bits array<long>"))


def _flagged(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop most texts whose id is not among ``ids``, by a table of hashed ids of fixed
    size, so that they need not be shuffled to find out."""
    slot = (F.xxhash64("id").bitwiseAND((1 << FLAG_BITS) - 1)).alias("slot")

    def add(batch: pa.RecordBatch, total: np.ndarray) -> None:
        total[batch.column(0).to_numpy()] = 1

    flags = np.packbits(corpus_table(ids.select(slot), add, 1 << FLAG_BITS, np.uint8, np.bitwise_or))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column(2).to_numpy()
            held = flags[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1
            yield batch.select([0, 1]).filter(pa.array(held.astype(bool)))

    return texts.select("id", "text", slot).mapInArrow(run, texts.schema)


def _rows_of(texts: DataFrame, ids: DataFrame, size: int, id_type: str) -> DataFrame:
    """The whole shingle sets of some documents: their rows of the incidence matrix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                sets = [shingles.view(np.int64) for shingles in _sets(part.column(1), size)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))],
                                                 names=["id", "shingles"])

    return _flagged(texts, ids).join(ids, "id", "left_semi").mapInArrow(run, f"id {id_type}, shingles array<long>")


def _within_bounds(pairs: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """Drop the pairs whose prefixes alone show that too few shingles are shared.

    A shingle of one prefix that the other set would list in its own prefix, and does
    not, is missing from that set.
    """
    a = prefixes.select(F.col("id").alias("a"), F.col("n").alias("na"), F.col("prefix").alias("pa"))
    b = prefixes.select(F.col("id").alias("b"), F.col("n").alias("nb"), F.col("prefix").alias("pb"))

    def shared_at_most(n: str, own: str, other: str) -> Column:
        last = F.element_at(other, -1)
        return F.col(n) - F.size(F.filter(F.array_except(own, other), lambda key: key < last))

    needed = (F.col("na") + F.col("nb")) * percent
    return (pairs.join(b, "b").join(a, "a")
            .where((shared_at_most("na", "pa", "pb") * (100 + percent) >= needed)
                   & (shared_at_most("nb", "pb", "pa") * (100 + percent) >= needed))
            .select("a", "b", "ra", "rb"))


def _links(pairs: DataFrame, texts: DataFrame, size: int, percent: int, id_type: str) -> DataFrame:
    """The pairs (a, b) whose sets reach the threshold, by their exact overlap."""
    pairs = stored(pairs)
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    rows = stored(_rows_of(texts, ids, size, id_type))
    a = rows.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    b = rows.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    return (pairs.join(b, "b").join(a, "a")
            .withColumn("both", F.size(F.array_intersect("sa", "sb")))
            .where(F.col("both") * 100 >= (F.size("sa") + F.size("sb") - F.col("both")) * percent))


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Group the documents that are linked, directly or through others, by a
    Jaccard index of at least ``percent`` / 100 over their ``size``-word shingles.

    Returns one row per input row: ``id_col``, ``n_shingles`` and ``component_id``,
    the smallest id of the group.  A text of fewer than ``size`` words is a single
    shingle.  Null texts, empty texts and texts without words have no shingle and
    are linked with nothing.  Rows that repeat an id are one document; rows with a
    null id are linked with nothing.  Other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    prints = _prints(texts, size, percent, id_type)
    classes = stored(prints.where("n > 0 and id is not null").groupBy("s1", "s2", "n")
                     .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("prefix").alias("prefix"),
                          F.first("bits").alias("bits")))
    columns = stored(_columns(classes, percent).withColumn("root", F.col("id")))
    roots = _resolve(texts, columns, classes.select("id", "n", "prefix"), size, percent, id_type)
    marked = (classes.select("s1", "s2", "n", "id", "copies").join(roots, "id", "left")
              .where("copies > 1 or root is not null")
              .select("s1", "s2", "n", F.coalesce("root", "id").alias("root")))
    joined = prints.select("id", "n", "s1", "s2").join(marked, ["s1", "s2", "n"], "left")
    root = F.when(F.col("id").isNotNull(), F.coalesce("root", "id"))
    return joined.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), root.alias("component_id"))


def _columns(classes: DataFrame, percent: int) -> DataFrame:
    """The matrix columns (g, id, n, reach, bits) in which some two rows may reach the threshold.

    ``reach`` is the largest set that a row can be linked with if g is the first shingle
    they share, because all that they share then comes from g on.  Of two linked rows the
    smaller one reaches its own size at least.  Different sets that are too small to reach
    the threshold have no rows.
    """
    postings = (classes.where(F.col("n") * (100 - percent) >= percent)
                .select("id", "n", F.posexplode(F.array_distinct("prefix")).alias("before", "g"))
                .select("g", "id", "n", F.expr(f"(n - before) * {100 + percent} div {percent} - n").alias("reach"))
                .where(F.col("reach") * 100 >= F.col("n") * percent))
    shared = (postings.groupBy("g").agg(F.count(F.lit(1)).alias("docs"),
                                        F.min(F.when(F.col("reach") >= F.col("n"), F.col("n"))).alias("least"))
              .where("docs > 1 and least is not null").select("g", "least"))
    # Most postings end here, so the parities follow only now.
    kept = postings.join(shared, "g").where("reach >= least").drop("least")
    return kept.join(classes.select("id", "bits"), "id")


def _resolve(texts: DataFrame, columns: DataFrame, prefixes: DataFrame, size: int, percent: int,
             id_type: str) -> DataFrame:
    """(id, root) of the documents that some link joins to a smaller id.

    ``columns`` has the rows (g, id, n, reach, bits, root) of the matrix columns to compare.
    """
    roots = columns.select("id", "root").limit(0)
    turned = sum((F.bit_count(F.col("bits")[k].bitwiseXOR(F.col("m_bits")[k])) for k in range(_PARITIES // 64)), F.lit(0))
    near = ((F.least("n", "m") * 100 >= F.greatest("n", "m") * percent)
            & (F.col("n") <= F.col("m_reach")) & (F.col("m") <= F.col("reach"))
            & (turned * (100 + percent) <= (F.col("n") + F.col("m")) * (100 - percent)))
    rows = None
    while True:
        # Rows of a column that one component holds whole need no comparison.
        parts = columns.groupBy("g", "root").agg(F.count(F.lit(1)).alias("k"))
        left = (parts.groupBy("g").agg(F.sum("k").alias("k"), F.sum(F.col("k") * F.col("k")).alias("own"))
                .where("k * k > own"))
        sums = left.agg(F.sum("k"), F.sum((F.col("k") * F.col("k") - F.col("own")) / 2)).first()
        if not sums[0]:
            return roots
        columns = columns.join(left.select("g"), "g", "left_semi")
        # Near copies must meet a pivot first, or each would be compared with all others of its group.
        last = rows is not None and sums[1] <= 4 * rows
        rows = rows or sums[0]
        if last:
            other = columns.select("g", F.col("id").alias("a"), F.col("n").alias("m"),
                                   F.col("reach").alias("m_reach"), F.col("bits").alias("m_bits"),
                                   F.col("root").alias("ra"))
            pairs = columns.join(other, "g").where((F.col("root") < F.col("ra")) & near)
        else:
            # The row with the fewest rarer shingles is the least edited copy, which links most others.
            first = F.min(F.struct((F.col("n") - F.col("reach")).alias("c"), F.xxhash64("id").alias("h"),
                                   F.col("id").alias("a"), F.col("n").alias("m"), F.col("reach").alias("m_reach"),
                                   F.col("bits").alias("m_bits"), F.col("root").alias("ra"))).alias("pivot")
            pivots = columns.groupBy("g").agg(first).select("g", "pivot.a", "pivot.m", "pivot.m_reach", "pivot.m_bits", "pivot.ra")
            met = columns.join(pivots, "g")
            pairs = met.where((F.col("root") != F.col("ra")) & near)
            columns = met.where("id != a").select("g", "id", "n", "reach", "bits", "root")
        pairs = pairs.select("a", F.col("id").alias("b"), "ra", F.col("root").alias("rb")).distinct()
        links = _links(_within_bounds(pairs, prefixes, percent), texts, size, percent, id_type).select("ra", "rb")
        joined = components(links).select(F.col("node").alias("root"), F.col("root").alias("top"))
        moved = columns.select("id", "root").distinct().join(joined, "root").select("id", F.col("top").alias("root"))
        roots = stored(_relabel(roots, joined).unionByName(moved).unionByName(
            joined.select(F.col("root").alias("id"), F.col("top").alias("root"))).distinct())
        if last:
            return roots
        columns = stored(_relabel(columns, joined))


def _relabel(rows: DataFrame, joined: DataFrame) -> DataFrame:
    return (rows.join(joined, "root", "left").withColumn("root", F.coalesce("top", "root"))
            .select(*rows.columns))


def drop_similar(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each similar group, that of the smallest id; columns unchanged."""
    dropped = (similar_groups(docs, size, percent, id_col, text_col)
               .where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_dropped_id")).distinct())
    return docs.join(dropped, docs[id_col] == dropped["_dropped_id"], "left_anti")
