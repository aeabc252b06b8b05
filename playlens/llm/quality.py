"""Document quality from random-indexing word vectors and a small network.

*Word vectors.*  Every token type owns a sparse random index vector, drawn from
its hash.  A type's word vector is the sum of the index vectors of its neighbours
over the whole corpus, so it grows by plain addition and needs no vocabulary:
types share a fixed number of hashed rows.

*Documents* are the mean and spread of their tokens' vectors, over whole texts.

*Classifier.*  A two-layer network in NumPy, trained on a bounded sample of the
labelled documents; its probabilities are calibrated by a temperature fitted on
documents that the training held back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.textblocks import BLOCK_BYTES, corpus_table, flatten, mix, row_blocks, span_hashes

ROW_BITS = 14
DIMENSIONS = 48
NONZERO = 4
WINDOW = 2
SAMPLE = 20_000
HIDDEN = 32
FEATURES = 2 * DIMENSIONS + 3
POOL_BYTES = BLOCK_BYTES // 8  # every token takes a whole vector while its text is pooled

_KIND = np.full(256, 2, np.uint8)  # 0 white space, 1 letters, digits and all non-ASCII, 2 punctuation
_KIND[[0x20, *range(0x09, 0x0E)]] = 0
_KIND[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """(positions, signs) of the non-zero entries of every row's index vector."""
    drawn = mix(np.arange(1, (1 << ROW_BITS) * NONZERO + 1, dtype=np.uint64)).reshape(-1, NONZERO)
    signs = np.where(drawn >> np.uint64(63), 1.0, -1.0)
    return (drawn % np.uint64(DIMENSIONS)).astype(np.int64), signs


def _tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(rows, first): the hashed row of every token and each text's first token."""
    kind = _KIND[data]
    opens = kind > 0
    opens[1:] &= kind[1:] != kind[:-1]
    held = bounds[:-1][bounds[1:] > bounds[:-1]]
    opens[held] = kind[held] > 0
    starts = np.flatnonzero(opens)
    stops = np.flatnonzero(np.r_[kind[1:] != kind[:-1], True]) + 1
    ends = np.minimum(stops[np.searchsorted(stops, starts, side="right")],
                      bounds[np.searchsorted(bounds, starts, side="right")]) if len(starts) else starts
    hashes = span_hashes(data, starts, ends)
    return (hashes >> np.uint64(64 - ROW_BITS)).astype(np.int64), np.searchsorted(starts, bounds)


def _blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    data, bounds = flatten(texts)
    for low, high in row_blocks(bounds, size):
        yield _tokens(data[bounds[low]:bounds[high]], bounds[low:high + 1] - bounds[low])


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Learn the word vectors from every text of (id, text): rows x DIMENSIONS, of unit length."""
    positions, signs = _index_vectors()
    size = (1 << ROW_BITS) * DIMENSIONS

    def add(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for rows, first in _blocks(batch.column(1)):
            text = np.repeat(np.arange(len(first) - 1), np.diff(first))
            for step in range(1, WINDOW + 1):
                near = np.flatnonzero(text[step:] == text[:-step])
                for a, b in ((rows[near], rows[near + step]), (rows[near + step], rows[near])):
                    for k in range(NONZERO):
                        total += np.bincount(a * DIMENSIONS + positions[b, k], signs[b, k], size)

    vectors = corpus_table(texts, add, size, np.float64).reshape(-1, DIMENSIONS)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    vectors -= vectors.mean(axis=0)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row per text: mean and spread of its word vectors, the shares of tokens that
    repeat the last one or the one before it, and the length on a log scale."""
    parts = []
    for rows, first in _blocks(texts, POOL_BYTES):
        out = np.zeros((len(first) - 1, FEATURES), np.float32)
        counts = np.diff(first)
        full = np.flatnonzero(counts)
        if len(full):
            own = vectors[rows]
            mean = np.add.reduceat(own, first[full]) / counts[full, None]
            square = np.add.reduceat(own * own, first[full]) / counts[full, None]
            out[full, :DIMENSIONS] = mean
            out[full, DIMENSIONS:2 * DIMENSIONS] = np.sqrt(np.maximum(square - mean * mean, 0))
            text = np.repeat(np.arange(len(counts)), counts)
            for back in (1, 2):
                same = (rows[back:] == rows[:-back]) & (text[back:] == text[:-back])
                out[:, -1 - back] = np.bincount(text[back:], same, len(counts)) / np.maximum(counts, 1)
            out[full, -1] = np.log1p(counts[full])
        parts.append(out)
    return np.concatenate(parts) if parts else np.zeros((0, FEATURES), np.float32)


@dataclass
class Network:
    """Standardisation, two layers and a temperature."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum((x - self.centre) / self.scale @ w1 + b1, 0) @ w2 + b2

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x).astype(np.float64) / self.temperature, -500, 500)))


def _log_loss(logits: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, -logits * (2 * y - 1))))


def train(x: np.ndarray, y: np.ndarray, epochs: int = 30, batch: int = 128, rate: float = 2e-3,
          decay: float = 1e-4) -> Network:
    """Fit the network by Adam steps on four fifths of the rows and its temperature on the rest.

    Without rows of both labels every probability is the share of label 1 (one half without rows).
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    rng = np.random.default_rng(7)
    w = [rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
         rng.normal(0, np.sqrt(1 / HIDDEN), HIDDEN), np.array(np.log(share / (1 - share)))]
    if len(np.unique(y)) < 2:
        w[2][:] = 0
        return Network(np.zeros(x.shape[1]), np.ones(x.shape[1]), w)
    order = rng.permutation(len(x))
    held, used = order[:len(x) // 5], order[len(x) // 5:]
    net = Network(x[used].mean(axis=0), x[used].std(axis=0) + 1e-6, w)
    z = (x - net.centre) / net.scale
    first, second, step = [np.zeros_like(p) for p in w], [np.zeros_like(p) for p in w], 0
    for _ in range(epochs):
        order = rng.permutation(used)
        for low in range(0, len(order), batch):
            rows = order[low:low + batch]
            hidden = np.maximum(z[rows] @ w[0] + w[1], 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ w[2] + w[3], -50, 50))) - y[rows]) / len(rows)
            back = np.outer(error, w[2]) * (hidden > 0)
            grads = [z[rows].T @ back + decay * w[0], back.sum(axis=0), hidden.T @ error + decay * w[2], error.sum()]
            step += 1
            for k, g in enumerate(grads):
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                w[k] = w[k] - rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    net.weights = w
    if len(held):
        logits = net.logits(x[held])
        net.temperature = float(min(np.geomspace(0.25, 16, 61), key=lambda t: _log_loss(logits / t, y[held])))
    return net


@dataclass
class QualityModel:
    vectors: np.ndarray
    network: Network


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                text_col: str = "text", sample: int = SAMPLE) -> QualityModel:
    """Learn word vectors from all of ``docs`` and the classifier from ``labels``.

    ``labels`` has ``id_col`` and ``label_col`` (1 good, 0 bad; rows with a null are
    ignored).  At most ``sample`` labelled documents, drawn by a hash of their id,
    train the network.
    """
    texts = _texts(docs, id_col, text_col)
    vectors = word_vectors(texts)
    drawn = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
             .where("id is not null and label in (0, 1)").orderBy(F.xxhash64("id"), "id", "label").limit(sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pooled(batch.column(1), vectors)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r.tobytes() for r in rows], pa.binary())],
                                             names=["label", "features"])

    rows = (texts.join(F.broadcast(drawn), "id").select("label", "text")
            .mapInArrow(run, "label int, features binary").orderBy("features", "label").collect())
    x = np.array([np.frombuffer(row["features"], np.float32) for row in rows], np.float64)
    y = np.array([row["label"] for row in rows], np.float64)
    return QualityModel(vectors, train(x.reshape(len(rows), FEATURES), y))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``score`` (probability of good quality) and
    ``predicted`` (1 from a score of 0.5).

    Null and empty texts have no vectors and get the score of a text without words.
    Other columns of ``docs`` are ignored, whatever their names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.network.probabilities(pooled(batch.column(1), model.vectors))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32))],
                names=["id", "score", "predicted"])

    texts = _texts(docs, id_col, text_col)
    schema = f"id {texts.schema['id'].dataType.simpleString()}, score double, predicted int"
    return texts.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that the model rejects; columns unchanged."""
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(columns.index(text_col))
            yield batch.filter(pa.array(model.network.probabilities(pooled(texts, model.vectors)) >= 0.5))

    return docs.mapInArrow(run, docs.schema)
