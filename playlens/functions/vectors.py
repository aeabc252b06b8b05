"""Points as ``array<double>`` rows and per-partition partial sums.

Model fitting and evaluation share one pattern: each task turns its Arrow
batch into a NumPy matrix, reduces it to a few numbers per group (per cluster,
per model), and emits those partials; Spark then sums the partials with a
small aggregate.  Only group-sized results (k x d numbers) reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTIAL_SCHEMA = T.StructType([
    T.StructField("g", T.StringType()),
    T.StructField("vals", T.ArrayType(T.DoubleType())),
])


def to_points(df: DataFrame, id_col: str, columns: list[str], label_col: str | None = None) -> DataFrame:
    """``(id, [label,] x)`` with x the listed columns as ``array<double>``."""
    cols = [F.col(id_col).alias("id")]
    if label_col:
        cols.append(F.col(label_col).cast("int").alias("label"))
    cols.append(F.array(*[F.col(c).cast("double") for c in columns]).alias("x"))
    return df.select(*cols)


def matrix(series: pd.Series, dim: int | None = None) -> np.ndarray:
    """Stack an Arrow list column into an (n, d) float64 matrix."""
    if len(series) == 0:
        return np.zeros((0, dim or 0))
    rows = series.to_numpy()
    return np.concatenate(rows).astype(np.float64, copy=False).reshape(len(rows), len(rows[0]))


def _partials(points: DataFrame, fn: Callable[[pd.DataFrame], dict[str, np.ndarray]]) -> DataFrame:
    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[str, np.ndarray] = {}
        for pdf in batches:
            if len(pdf) == 0:
                continue
            for key, vec in fn(pdf).items():
                acc[key] = acc[key] + vec if key in acc else np.array(vec, dtype=np.float64)
        if acc:
            yield pd.DataFrame({"g": list(acc.keys()), "vals": [v.tolist() for v in acc.values()]})

    return points.mapInPandas(per_partition, PARTIAL_SCHEMA)


def map_partials(points: DataFrame, fn: Callable[[pd.DataFrame], dict[str, np.ndarray]]) -> DataFrame:
    """Run ``fn`` on every Arrow batch; it returns {group key: vector of partial
    sums}.  Returns the sums as ``(g, pos, v)``: one row per key and position."""
    return (_partials(points, fn).select("g", F.posexplode("vals").alias("pos", "v"))
                                 .groupBy("g", "pos").agg(F.sum("v").alias("v")))


DIRECT_PARTITIONS = 64


def collect_partials(points: DataFrame, fn: Callable[[pd.DataFrame], dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """Summed partials on the driver (group-sized, never row-sized).

    With few partitions the per-partition partials (one vector per group and
    partition) are summed on the driver directly, saving a shuffle per pass;
    beyond ``DIRECT_PARTITIONS`` they are reduced by Spark first.
    """
    if points.rdd.getNumPartitions() <= DIRECT_PARTITIONS:
        out: dict[str, np.ndarray] = {}
        for r in _partials(points, fn).collect():
            v = np.asarray(r["vals"], dtype=np.float64)
            out[r["g"]] = out[r["g"]] + v if r["g"] in out else v
        return out
    rows = map_partials(points, fn).collect()
    sizes: dict[str, int] = {}
    for r in rows:
        sizes[r["g"]] = max(sizes.get(r["g"], 0), r["pos"] + 1)
    out = {g: np.zeros(n) for g, n in sizes.items()}
    for r in rows:
        out[r["g"]][r["pos"]] = r["v"]
    return out


def sq_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """(n, k) squared Euclidean distances, computed without cancellation."""
    found = np.zeros((len(x), len(centres)))
    for start in range(0, len(x), 1024):  # few enough rows to stay in a core's cache
        part = found[start:start + 1024]
        for column, places in zip(x[start:start + 1024].T, centres.T):
            apart = column[:, None] - places
            apart *= apart
            part += apart
    return found
