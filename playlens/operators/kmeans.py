"""Euclidean k-means over ``(id, x array<double>)`` points.

Many models (several k, several starts) are fitted together: every pass over
the points evaluates all still-running models, and each task returns only
per-(model, cluster) partial sums.  The driver keeps the centres (models x k x
d numbers) and nothing that grows with the points.

* Initialisation is k-means++ (D^2 sampling).  A pass per centre draws, for
  every model at once, the point minimising ``-log(u) / D^2`` with ``u`` a hash
  of (seed, model, pass, id): a weighted draw that depends only on ids, not
  on partitioning.
* Lloyd iterations run until no point changes cluster (every cluster keeps its
  size and the checksums of its ids) or ``max_iter``.
* An empty cluster is re-seeded with the point farthest from its centre.
* Labels are renumbered 0..k-1 by the smallest id in each cluster.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.vectors import collect_partials, matrix, sq_distances
from ..sources.sinks import materialize


@dataclass
class Model:
    key: str
    k: int
    centres: np.ndarray | None = None
    members: np.ndarray | None = None  # per cluster: size and two checksums of the ids in it
    inertia: float | None = None
    n_iter: int = 0
    converged: bool = False
    sizes: np.ndarray | None = None


@dataclass
class FitResult:
    k: int
    centres: np.ndarray
    inertia: float
    n_iter: int
    start: int
    labels: DataFrame = field(repr=False, default=None)


def _salt(seed: int, model: str, step: int) -> np.uint64:
    h = hashlib.blake2b(f"{seed}|{model}|{step}".encode(), digest_size=8).digest()
    return np.uint64(int.from_bytes(h, "big"))


def _u01(base: np.ndarray, salt: np.uint64) -> np.ndarray:
    """Deterministic uniforms in (0, 1): splitmix64 of the id hash and a salt."""
    with np.errstate(over="ignore"):
        z = base.astype(np.uint64) ^ salt
        z = z + np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        z = z ^ (z >> np.uint64(31))
    return ((z >> np.uint64(11)).astype(np.float64) + 0.5) / float(2 ** 53)


POINTS_PER_PARTITION = 50_000


def prepare_points(points: DataFrame, partitions: int | None = None) -> tuple[DataFrame, int, int]:
    """Checkpoint the points (they are re-read every pass), sized at about
    ``POINTS_PER_PARTITION`` per partition, and count them."""
    sc = points.sparkSession.sparkContext
    staged = materialize(points.select("id", F.xxhash64("id").alias("h"), "x"))
    n = staged.count()
    target = partitions or max(1, min(sc.defaultParallelism * 4, -(-n // POINTS_PER_PARTITION)))
    pts = materialize(staged.repartition(target)) if staged.rdd.getNumPartitions() != target else staged
    # Every pass re-reads the points: keep them in memory too; the checkpoint
    # above still restores them if an executor is lost.
    pts = pts.persist(StorageLevel.MEMORY_AND_DISK)
    dim = pts.select(F.size("x").alias("d")).first()["d"] if n else 0
    return pts, n, int(dim)


_DRAW_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("key", T.DoubleType()),
    T.StructField("id", T.StringType()),
    T.StructField("x", T.ArrayType(T.DoubleType())),
])


def _draw(points: DataFrame, models: list[Model], seed: int, step: int, dim: int) -> dict[str, np.ndarray]:
    """One k-means++ draw for every model that still needs a centre."""
    active = {m.key: (None if m.centres is None else m.centres.copy()) for m in models}
    salts = {m.key: _salt(seed, m.key, step) for m in models}

    def per_partition(batches):
        best: dict[str, tuple[float, str, list]] = {}
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = matrix(pdf["x"], dim)
            ids = pdf["id"].to_numpy()
            base = pdf["h"].values.astype(np.int64).view(np.uint64)
            for key, cents in active.items():
                u = _u01(base, salts[key])
                if cents is None:
                    score = -np.log(u)
                else:
                    d2 = sq_distances(x, cents).min(axis=1)
                    with np.errstate(divide="ignore"):
                        score = np.where(d2 > 0, -np.log(u) / d2, np.inf)
                i = int(np.argmin(score))
                if np.isfinite(score[i]) and (key not in best or score[i] < best[key][0]):
                    best[key] = (float(score[i]), str(ids[i]), x[i].tolist())
        if best:
            yield pd.DataFrame({"model": list(best), "key": [v[0] for v in best.values()],
                                "id": [v[1] for v in best.values()], "x": [v[2] for v in best.values()]})

    rows = (points.mapInPandas(per_partition, _DRAW_SCHEMA)
                  .groupBy("model").agg(F.min_by(F.struct("id", "x"), F.struct("key", "id")).alias("w"))
                  .collect())
    return {r["model"]: np.asarray(r["w"]["x"], dtype=np.float64) for r in rows}


def kmeans_pp(points: DataFrame, models: list[Model], seed: int, dim: int) -> None:
    """k-means++ seeding of every model in max(k) passes."""
    for step in range(max(m.k for m in models)):
        need = [m for m in models if m.centres is None or len(m.centres) < m.k]
        if not need:
            break
        drawn = _draw(points, need, seed, step, dim)
        for m in need:
            if m.key not in drawn:
                continue
            c = drawn[m.key][None, :]
            m.centres = c if m.centres is None else np.vstack([m.centres, c])


def nearest_centres(x: np.ndarray, centres: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre in every model, and its squared distance to it.

    ``firsts`` gives the first row of each model in ``centres`` and ends with their count.  A
    matrix product compares the centres; points for which rounding could decide are measured
    in full, so the lowest of equally near centres is taken.
    """
    sizes, ranges = np.diff(firsts), list(zip(firsts, firsts[1:]))
    lengths = np.einsum("kd,kd->k", centres, centres)
    apart = lengths - 2 * (x @ centres.T)  # less the point's own length, which is the same for all centres
    nearest = np.stack([low + apart[:, low:high].argmin(1) for low, high in ranges], 1)
    rounding = 16 * (x.shape[1] + 4) * np.finfo(float).eps * (np.einsum("nd,nd->n", x, x) + lengths.max())
    bound = np.take_along_axis(apart, nearest, 1) + rounding[:, None]
    unclear = np.nonzero((apart <= np.repeat(bound, sizes, 1)).sum(1) != len(sizes))[0]
    if len(unclear):
        full = sq_distances(x[unclear], centres)
        nearest[unclear] = np.stack([low + full[:, low:high].argmin(1) for low, high in ranges], 1)
    d2 = np.empty(nearest.shape)
    for model, chosen in enumerate(nearest.T):
        away = x - centres[chosen]
        d2[:, model] = np.einsum("nd,nd->n", away, away)
    return nearest, d2


def _lloyd_pass(points: DataFrame, models: list[Model], dim: int) -> dict[str, np.ndarray]:
    """Per model, a row for each cluster: count, two checksums of its ids (sums of
    whole numbers, so exact in any order), coordinate sums and squared distances."""
    keys = [m.key for m in models]
    cents = np.vstack([m.centres for m in models])
    firsts = np.cumsum([0] + [len(m.centres) for m in models])

    def fn(pdf: pd.DataFrame) -> dict[str, np.ndarray]:
        x, h = matrix(pdf["x"], dim), pdf["h"].to_numpy()
        rows = np.column_stack([np.ones(len(x)), h & 0xFFFFF, (h >> 20) & 0xFFFFF, x])
        sums = np.zeros((len(cents), dim + 4))
        for start in range(0, len(x), 1024):
            part = slice(start, start + 1024)
            nearest, d2 = nearest_centres(x[part], cents, firsts)
            held = np.zeros((len(nearest), len(cents)))
            np.put_along_axis(held, nearest, 1.0, 1)
            sums[:, :-1] += held.T @ rows[part]
            sums[:, -1] += np.bincount(nearest.reshape(-1), d2.reshape(-1), len(cents))
        return {key: sums[low:high].reshape(-1) for key, low, high in zip(keys, firsts, firsts[1:])}
    return collect_partials(points, fn)


def _farthest(points: DataFrame, model: Model, dim: int) -> np.ndarray:
    """The point farthest from its nearest centre (for re-seeding)."""
    cents = model.centres.copy()

    def per_partition(batches):
        best = None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = matrix(pdf["x"], dim)
            d2 = sq_distances(x, cents).min(axis=1)
            i = int(np.argmax(d2))
            if best is None or d2[i] > best[0]:
                best = (float(d2[i]), str(pdf["id"].values[i]), x[i].tolist())
        if best:
            yield pd.DataFrame({"model": [model.key], "key": [-best[0]], "id": [best[1]], "x": [best[2]]})
    r = (points.mapInPandas(per_partition, _DRAW_SCHEMA)
               .agg(F.min_by(F.struct("id", "x"), F.struct("key", "id")).alias("w")).first())
    return np.asarray(r["w"]["x"], dtype=np.float64)


def lloyd(points: DataFrame, models: list[Model], dim: int, max_iter: int = 300) -> None:
    """Run Lloyd iterations for all models until each is stable."""
    for _ in range(max_iter + 1):
        active = [m for m in models if not m.converged]
        if not active:
            return
        parts = _lloyd_pass(points, active, dim)
        for m in active:
            k = m.k
            v = parts[m.key].reshape(k, dim + 4)
            counts, members, sums = v[:, 0], v[:, :3], v[:, 3:-1]
            m.inertia = float(v[:, -1].sum())
            m.sizes = counts
            same = m.members is not None and np.array_equal(m.members, members)
            if (same and (counts > 0).all()) or m.n_iter >= max_iter:
                m.converged = True
                continue
            new = m.centres.copy()
            nonempty = counts > 0
            new[nonempty] = sums[nonempty] / counts[nonempty, None]
            m.members = members
            m.centres = new
            m.n_iter += 1
            for j in np.where(~nonempty)[0]:
                m.centres[j] = _farthest(points, m, dim)
                m.members = None


def assign(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Nearest centre (lowest index on a tie) and its distance, per point.

    A narrow map: the centres travel with the task, nothing is shuffled.
    """
    cents = np.asarray(centres, dtype=np.float64).copy()
    dim = cents.shape[1]
    id_type = points.schema["id"].dataType.simpleString()

    def per_partition(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = matrix(pdf["x"], dim)
            d2 = sq_distances(x, cents)
            lab = d2.argmin(axis=1)
            yield pd.DataFrame({"id": pdf["id"].values, "cluster": lab.astype(np.int32),
                                "distance": np.sqrt(d2[np.arange(len(x)), lab])})
    return points.select("id", "x").mapInPandas(per_partition, f"id {id_type}, cluster int, distance double")


def assign_many(points: DataFrame, centre_sets: list[np.ndarray]) -> DataFrame:
    """``(id, labels, x)``: the nearest centre of every centre set, per point."""
    sets = [np.asarray(c, dtype=np.float64).copy() for c in centre_sets]
    dim = sets[0].shape[1]
    id_type = points.schema["id"].dataType.simpleString()

    def per_partition(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = matrix(pdf["x"], dim)
            labs = np.stack([sq_distances(x, c).argmin(axis=1) for c in sets], axis=1).astype(np.int32)
            yield pd.DataFrame({"id": pdf["id"].values, "labels": list(labs), "x": pdf["x"].values})
    return points.select("id", "x").mapInPandas(per_partition,
                                                f"id {id_type}, labels array<int>, x array<double>")


def renumber(labels: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Renumber clusters 0..k-1 by the smallest id in each (k rows to the driver)."""
    firsts = labels.groupBy("cluster").agg(F.min("id").alias("first")).collect()
    order = sorted(firsts, key=lambda r: r["first"])
    mapping = {r["cluster"]: i for i, r in enumerate(order)}
    expr = F.create_map(*[x for old, new in mapping.items() for x in (F.lit(old), F.lit(new))])
    return labels.withColumn("cluster", expr[F.col("cluster")].cast("int")), mapping


def fit_many(points: DataFrame, ks: list[int], n_starts: int = 10, max_iter: int = 300,
             seed: int = 42, prepared: tuple[DataFrame, int, int] | None = None) -> dict[int, FitResult]:
    """Best-of-``n_starts`` k-means for every k in ``ks``, all in shared passes.

    Returns, per k, the start with the lowest inertia (centres in the original
    numbering; use :func:`labels_of` for renumbered labels).  A k above the number
    of distinct points has no fit and is absent from the result.
    """
    pts, n, dim = prepared or prepare_points(points)
    ks = [k for k in ks if 1 <= k <= n]
    models = [Model(key=f"k{k}s{s}", k=k) for k in ks for s in range(n_starts)]
    if not models:
        return {}
    kmeans_pp(pts, models, seed, dim)
    models = [m for m in models if m.centres is not None and len(m.centres) == m.k]
    ks = [k for k in ks if any(m.k == k for m in models)]
    lloyd(pts, models, dim, max_iter)
    out: dict[int, FitResult] = {}
    for k in ks:
        cands = [m for m in models if m.k == k]
        best = min(cands, key=lambda m: (m.inertia, int(m.key.split("s")[1])))
        out[k] = FitResult(k=k, centres=best.centres, inertia=best.inertia, n_iter=best.n_iter,
                           start=int(best.key.split("s")[1]))
    return out


def fit_one(points: DataFrame, k: int, n_starts: int = 10, max_iter: int = 300,
            seed: int = 42) -> tuple[DataFrame, FitResult]:
    """The best fit for one ``k`` and every point's stored label ``(id, cluster)``."""
    prepared = prepare_points(points)
    try:
        fit = fit_many(points, [k], n_starts, max_iter, seed, prepared).get(k)
        if fit is None:
            raise ValueError(f"{k} clusters need at least {k} distinct points")
        return materialize(assign(prepared[0], fit.centres).select("id", "cluster")), fit
    finally:
        prepared[0].unpersist()


def labels_of(labelled: DataFrame, fit: FitResult) -> tuple[DataFrame, np.ndarray]:
    """Renumbered labels ``(id, cluster)`` and the centres in that numbering."""
    renum, mapping = renumber(labelled)
    centres = np.zeros_like(fit.centres)
    for old, new in mapping.items():
        centres[new] = fit.centres[old]
    return renum, centres


# --------------------------------------------------------------- mini-batch


def minibatch_batches(points: DataFrame, steps: int, batch_size: int, seed: int) -> dict[int, np.ndarray]:
    """All steps' random batches in one job: per step, the ``batch_size`` points
    with the smallest md5(seed:step:id) (a per-step window limit)."""
    from pyspark.sql import Window
    step_rows = points.select("id", "x", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"))
    key = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("step").cast("string"), F.col("id").cast("string")))
    w = Window.partitionBy("step").orderBy("k", "id")
    picked = (step_rows.withColumn("k", key).withColumn("r", F.row_number().over(w))
                       .where(F.col("r") <= batch_size).select("step", "r", "x").collect())
    out: dict[int, list] = {}
    for row in sorted(picked, key=lambda r: (r["step"], r["r"])):
        out.setdefault(row["step"], []).append(row["x"])
    return {s: np.asarray(v, dtype=np.float64) for s, v in out.items()}


def minibatch_updates(centres: np.ndarray, batches: dict[int, np.ndarray], counts: np.ndarray | None = None):
    """Apply the running-mean updates; returns the centres after each step and
    the centre shift of each step (0 at step 1), plus the final counts."""
    c = centres.copy()
    w = np.zeros(len(c)) if counts is None else counts.copy()
    history, shifts = [], []
    for step in sorted(batches):
        x = batches[step]
        old = c.copy()
        if len(x):
            lab = sq_distances(x, c).argmin(axis=1)
            for j in np.unique(lab):
                pts = x[lab == j]
                m = len(pts)
                c[j] = (w[j] * c[j] + pts.sum(axis=0)) / (w[j] + m)
                w[j] += m
        history.append(c.copy())
        shifts.append(0.0 if step == min(batches) and counts is None else float(np.sqrt(((c - old) ** 2).sum())))
    return history, shifts, w


def inertia_of_many(points: DataFrame, centre_sets: list[np.ndarray], dim: int) -> list[float]:
    """Full-data inertia of several centre sets in one pass."""
    sets = [c.copy() for c in centre_sets]

    def fn(pdf: pd.DataFrame) -> dict[str, np.ndarray]:
        x = matrix(pdf["x"], dim)
        return {"i": np.array([sq_distances(x, c).min(axis=1).sum() for c in sets])}
    parts = collect_partials(points, fn)
    return [float(v) for v in parts.get("i", np.zeros(len(sets)))]
