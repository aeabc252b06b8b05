"""Language identification by rank-order n-gram profiles.

A language is its most frequent letter n-grams (one to three letters, with word
ends) in order of frequency, counted over all of its training texts.  A document
gets the language whose order its own most frequent n-grams disturb least: the
out-of-place distance sums how far each n-gram stands from its place in the
profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE = 300
UNKNOWN = "und"
_SHIFT = np.uint64(21)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(n-grams, counts) of a text in lower case.

    An n-gram is up to three code points of 21 bits each, with 0 for a word end;
    the end of a word stands only at the edge of an n-gram.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    points = np.where(_letters()[points], points, 0)
    points = np.concatenate([[0], points, [0]])
    points = points[np.r_[True, (points[1:] > 0) | (points[:-1] > 0)]]
    alphabet, ranks = np.unique(points, return_inverse=True)
    one, base = ranks[1:-1], len(alphabet)
    two = ranks[:-1] * base + ranks[1:]
    middle = one > 0
    three = (two[:-1] * base + ranks[2:])[middle]
    grams, counts = [], []
    for size, codes in ((1, one[middle]), (2, two), (3, three)):
        if base ** size <= 8 * len(codes) + 4096:
            found = np.bincount(codes, minlength=1)
            codes = np.flatnonzero(found)
            found = found[codes]
        else:
            codes, found = np.unique(codes, return_counts=True)
        packed = np.zeros(len(codes), np.uint64)
        for place in range(size):
            packed |= alphabet[codes // base ** place % base].astype(np.uint64) << (_SHIFT * np.uint64(place))
        # The spare top bit marks single letters.
        grams.append(packed | (np.uint64(1) << np.uint64(63) if size == 1 else np.uint64(0)))
        counts.append(found)
    return np.concatenate(grams), np.concatenate(counts)


def ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, most frequent first; ties in order of their code."""
    return grams[np.lexsort((grams, -counts))[:PROFILE]]


def language_profiles(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict[str, np.ndarray]:
    """The profile of every language in ``docs``; rows without language or text teach nothing.

    Counts cover all texts.  At most ``PROFILE`` n-grams per language reach the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own: dict[str, list[str]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own.setdefault(lang, []).append(text)
            for lang, texts in own.items():
                grams, counts = ngram_counts("\n".join(texts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)),
                     pa.array(counts, pa.int64())], names=["lang", "gram", "seen"])

    rows = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    counts = (rows.where("lang is not null and text is not null").mapInArrow(run, "lang string, gram long, seen long")
              .groupBy("lang", "gram").agg(F.sum("seen").alias("seen")))
    order = Window.partitionBy("lang").orderBy(F.desc("seen"), "gram")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= PROFILE)
    found: dict[str, list] = {}
    for row in top.orderBy("lang", "place").collect():
        found.setdefault(row["lang"], []).append(row["gram"])
    return {lang: np.array(grams, np.int64).view(np.uint64) for lang, grams in found.items()}


def out_of_place(own: np.ndarray, profiles: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Mean distance per n-gram to each profile, from 0 (same order) to 1 (nothing shared)."""
    places = np.arange(len(own))
    distances = []
    for codes, ranks in profiles:
        at = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
        distances.append(np.where(codes[at] == own, np.abs(ranks[at] - places), PROFILE).sum())
    return np.array(distances) / (PROFILE * len(own))


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``lang_pred`` and ``score``.

    ``score`` is 1 for a text that follows its profile exactly and 0 for one that
    shares nothing with it.  A null text or one without letters gives ``und`` with
    score 0, as does every text when there is no profile.  Of equally near
    languages the first by name is taken.  Other columns of ``docs`` are ignored.
    """
    names = sorted(profiles)
    sorted_profiles = [(profiles[n][order], order) for n in names for order in [np.argsort(profiles[n])]]

    def predict(text: str | None) -> tuple[str, float]:
        if not text or not names:
            return UNKNOWN, 0.0
        grams, counts = ngram_counts(text)
        if not len(grams) or not counts.sum() or not (grams >> np.uint64(63)).any():
            return UNKNOWN, 0.0
        distances = out_of_place(ranked(grams, counts), sorted_profiles)
        best = int(distances.argmin())
        return names[best], 1.0 - float(distances[best])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [predict(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], names=["id", "lang_pred", "score"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, lang_pred string, score double"
    return texts.mapInArrow(run, schema).withColumnRenamed("id", id_col)
