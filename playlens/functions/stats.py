"""Exact order statistics by distributed radix selection.

Spark's exact ``percentile`` keeps a map of every distinct value in one aggregation
buffer, and a global sort moves every value to find a few of them.  Here values are
only counted: first by the leading bits of their binary form, then, within the few
buckets that hold a wanted rank, by the next bits, until each bucket holds a single
value.  A pass moves a bounded number of counts, and six passes settle every double.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 12
#: Buckets with this many rows in all are settled in one more pass.
FEW = 1 << 16
_LOW_BITS = (1 << 63) - 1


def ordered_bits(value: Column) -> Column:
    """A double's bits as a long that sorts as the doubles do; both zeros are equal."""
    bits = F.java_method(F.lit("java.lang.Double"), F.lit("doubleToLongBits"), value + F.lit(0.0)).cast("long")
    return F.when(value.isNotNull(), F.when(bits < 0, bits.bitwiseXOR(F.lit(_LOW_BITS))).otherwise(bits))


def _double(key: int) -> float:
    return struct.unpack("<d", struct.pack("<q", key if key >= 0 else key ^ _LOW_BITS))[0]


def _positions(n: int, q: float) -> tuple[int, int, float]:
    pos = q * (n - 1)
    lo = math.floor(pos)
    return lo, min(lo + 1, n - 1), pos - lo


def _select(keys: DataFrame, ranks: Callable[[int], set[int]]) -> tuple[dict[str, int], dict[tuple[str, int], int]]:
    """The row count n of each column ``f`` in ``keys`` (f, k), and its keys at the ranks wanted for n."""
    spark = keys.sparkSession
    counts: dict[str, int] = {}
    found: dict[tuple[str, int], int] = {}
    open_ranks: dict[tuple[str, int], tuple[int, int]] = {}  # (column, rank) -> bucket, rank within the bucket
    shift, left = 64, math.inf
    while shift == 64 or open_ranks:
        rows, last = keys, shift
        shift = max(0, shift - BITS) if left > FEW else 0
        if open_ranks:
            buckets = spark.createDataFrame(sorted({(f, bucket) for (f, _), (bucket, _) in open_ranks.items()}),
                                            "f string, bucket long")
            rows = keys.withColumn("bucket", F.shiftright("k", last)).join(F.broadcast(buckets), ["f", "bucket"])
        held: dict[tuple[str, int | None], list] = {}
        digit = F.shiftright("k", shift)
        for row in rows.groupBy("f", digit.alias("digit")).agg(
                F.count("k").alias("n"), F.min("k").alias("low"), F.max("k").alias("high")).collect():
            held.setdefault((row["f"], row["digit"] >> (last - shift) if last < 64 else None), []).append(row)
        if last == 64:
            counts = {f: sum(row["n"] for row in own) for (f, _), own in held.items()}
            open_ranks = {(f, rank): (None, rank) for f, n in counts.items() for rank in ranks(n)}
        sizes = {}
        for (f, rank), (bucket, place) in list(open_ranks.items()):
            for row in sorted(held[f, bucket], key=lambda row: row["digit"]):
                if place < row["n"]:
                    break
                place -= row["n"]
            if row["low"] == row["high"] or place in (0, row["n"] - 1):
                found[f, rank] = row["high"] if place else row["low"]
                del open_ranks[f, rank]
            else:
                open_ranks[f, rank] = (row["digit"], place)
                sizes[f, row["digit"]] = row["n"]
        left = sum(sizes.values())
    return counts, found


def exact_quantiles(df: DataFrame, columns: list[str], qs: list[float]) -> dict[str, dict[float, float | None]]:
    """Linearly interpolated quantiles (position q * (n - 1) of the ascending
    non-null values) of each column; ``None`` for a column without values.

    ``df`` is read up to six times, mostly two or three: pass a stored table.
    """
    pairs = F.array(*(F.struct(F.lit(c).alias("f"), F.col(c).cast("double").alias("v")) for c in columns))
    keys = df.select(F.inline(pairs)).where("v IS NOT NULL").select("f", ordered_bits(F.col("v")).alias("k"))
    counts, found = _select(keys, lambda n: {rank for q in qs for rank in _positions(n, q)[:2]})
    out: dict[str, dict[float, float | None]] = {c: dict.fromkeys(qs) for c in columns}
    for c, n in counts.items():
        for q in qs:
            lo, hi, part = _positions(n, q)
            a, b = _double(found[c, lo]), _double(found[c, hi])
            out[c][q] = a + (b - a) * part if b != a else a
    return out


def nth_smallest(df: DataFrame, column: str, n: int) -> int | None:
    """The ``n``-th smallest whole number of a column (from 1), or None if it has fewer."""
    keys = df.select(F.lit(column).alias("f"), F.col(column).cast("long").alias("k")).where("k IS NOT NULL")
    _, found = _select(keys, lambda count: {n - 1} if 0 < n <= count else set())
    return found.get((column, n - 1))
