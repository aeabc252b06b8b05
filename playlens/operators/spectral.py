"""Leading singular vectors of a large sparse matrix by block subspace iteration.

The matrix is a table of cells, packed into blocks of whole rows that stay in place; its
vectors are tables with a short array per row or column.  A multiplication sends each
block the vector entries of the columns in it and adds up what the blocks return, so that
a step moves entries of columns but never the cells.  Every step multiplies one
block of vectors by A^T A and adds what is new in the result to an orthonormal basis;
the wanted vectors are the best combinations of the whole basis.  The driver sees
only inner products of basis vectors, never anything as long as a side of the matrix.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.vectors import collect_partials, matrix
from ..sources.sinks import materialize

BLOCK = 16
#: The basis is condensed to one block when it would grow beyond this.
MOST = 16 * BLOCK
STEPS = 60
#: A vector is settled when A^T A turns it by no more than this part of its length.
TOLERANCE = 1e-4


#: Cells in a block of rows, and the blocks that even a small matrix is dealt into.
BLOCK_CELLS = 1 << 20
LEAST_BLOCKS = 8


def _pack(pdf: pd.DataFrame) -> pd.DataFrame:
    """The cells of one block as arrays: its rows and columns, and for each cell their places."""
    rows, row = np.unique(pdf["u"].to_numpy(), return_inverse=True)
    columns, column = np.unique(pdf["a"].to_numpy(), return_inverse=True)
    arrays = {"rows": rows, "columns": columns, "row": row.astype(np.int32), "col": column.astype(np.int32),
              "an": pdf["an"].to_numpy()}
    return pd.DataFrame({"block": pdf["block"].iloc[:1].to_numpy(), **{k: [v.tobytes()] for k, v in arrays.items()}})


class RowBlocks:
    """The matrix of ``cells`` (u, a, an), dealt into blocks of whole rows."""

    def __init__(self, cells: DataFrame):
        count = max(LEAST_BLOCKS, -(-cells.count() // BLOCK_CELLS))
        dealt = cells.select(F.pmod(F.xxhash64("u"), F.lit(count)).cast("int").alias("block"), "u", "a", "an")
        self.packed = (dealt.groupBy("block").applyInPandas(
            _pack, "block int, rows binary, columns binary, row binary, col binary, an binary")
            .repartition(count, "block").persist(StorageLevel.MEMORY_AND_DISK))
        self.places = (dealt.groupBy("a").agg(F.collect_set("block").alias("blocks"))
                            .persist(StorageLevel.MEMORY_AND_DISK))

    def _meet(self, vectors: DataFrame, width: int, back: bool) -> DataFrame:
        def fn(held: pd.DataFrame, sent: pd.DataFrame) -> pd.DataFrame:
            block = held.iloc[0]
            rows, columns = (np.frombuffer(block[name], np.int64) for name in ("rows", "columns"))
            row, column = (np.frombuffer(block[name], np.int32) for name in ("row", "col"))
            an = np.frombuffer(block["an"])
            v = np.zeros((width, len(columns)))
            v[:, np.searchsorted(columns, sent["a"].to_numpy())] = matrix(sent["v"], width).T
            found = [np.bincount(row, an * one[column], len(rows)) for one in v]
            if back:
                found = [np.bincount(column, an * one[row], len(columns)) for one in found]
            return pd.DataFrame({"id": columns if back else rows, "w": list(np.stack(found, 1))})

        sent = self.places.join(vectors, "a").select(F.explode("blocks").alias("block"), "a", "v")
        return self.packed.groupBy("block").cogroup(sent.groupBy("block")).applyInPandas(fn, "id long, w array<double>")

    def times(self, vectors: DataFrame, width: int) -> DataFrame:
        """``(u, w)``: A times ``vectors`` (``a``, ``v``)."""
        return self._meet(vectors, width, False).withColumnRenamed("id", "u")

    def there_and_back(self, vectors: DataFrame, width: int) -> DataFrame:
        """``(a, w)``: A^T A times ``vectors`` (``a``, ``v``)."""
        sums = [F.sum(F.col("w")[i]).alias(f"w{i}") for i in range(width)]
        return (self._meet(vectors, width, True).groupBy(F.col("id").alias("a")).agg(*sums)
                    .select("a", F.array(*(f"w{i}" for i in range(width))).alias("w")))

    def unpersist(self) -> None:
        self.packed.unpersist()
        self.places.unpersist()


def _inner_products(rows: DataFrame, widths: tuple[int, int]) -> np.ndarray:
    """The products of all columns of ``q`` and ``w`` with those of ``w``."""
    def fn(pdf: pd.DataFrame) -> dict[str, np.ndarray]:
        w = matrix(pdf["w"], widths[1])
        return {"g": (np.hstack([matrix(pdf["q"], widths[0]), w]).T @ w).reshape(-1)}
    return collect_partials(rows, fn)["g"].reshape(sum(widths), widths[1])


def _combine(rows: DataFrame, weights: np.ndarray) -> DataFrame:
    """``(a, q)``: the columns of ``q`` and ``w`` combined by ``weights``."""
    def fn(batches):
        for pdf in batches:
            if len(pdf):
                yield pd.DataFrame({"a": pdf["a"], "q": list(np.hstack([matrix(pdf["q"]), matrix(pdf["w"])]) @ weights)})
    return rows.mapInPandas(fn, "a long, q array<double>")


def singular_vectors(cells: DataFrame | RowBlocks, columns: DataFrame, count: int) -> tuple[DataFrame, np.ndarray]:
    """The ``count`` leading right singular vectors that are orthogonal to a known one.

    ``cells`` holds (u, a, an) or their blocks, ``columns`` for each ``a`` the known vector's entry
    ``first`` and a ``name`` from which the starting vectors are drawn.  Returns
    ``(a, v)`` and the singular values; fewer than ``count`` if the matrix has fewer.
    """
    blocks = cells if isinstance(cells, RowBlocks) else RowBlocks(cells)
    drawn = [F.xxhash64("name", F.lit(i)) / float(1 << 63) for i in range(BLOCK)]
    rows = materialize(columns.select("a", F.array("first").alias("q"), F.array(*drawn).alias("w")))
    size, fresh, products = 1, 0, np.zeros((0, 0))
    for step in range(STEPS + 1):
        width = fresh or BLOCK
        inner = _inner_products(rows, (size, width))
        own, rest = inner[:size], inner[size:] - inner[:size].T @ inner[:size]
        if fresh:  # ``w`` is A^T A times the last block of the basis
            grown = np.zeros((size - 1, size - 1))
            grown[:len(products), :len(products)] = products
            grown[:, -fresh:] = own[1:]
            grown[-fresh:, :] = own[1:].T
            products = grown
            values, turns = np.linalg.eigh(products)
            values, turns = values[::-1], turns[:, ::-1]
            misses = np.einsum("ij,ik,kj->j", turns[-fresh:], rest, turns[-fresh:])[:count]
            settled = np.sqrt(np.maximum(misses, 0)) <= TOLERANCE * np.maximum(values[:count], 1e-12)
            if settled.all() and len(values) >= count or step == STEPS:
                break
        lengths, axes = np.linalg.eigh(rest)
        kept = lengths > 1e-12 * max(1e-6, float(np.trace(inner[size:])))
        if not kept.any():
            break
        if size + kept.sum() > MOST:
            weights = np.zeros((size + width, 1 + BLOCK))
            weights[0, 0] = 1
            weights[1:size, 1:] = turns[:, :BLOCK]
            size, fresh, products = 1 + BLOCK, BLOCK, np.zeros((0, 0))
        else:
            new = axes[:, kept] / np.sqrt(lengths[kept])
            weights = np.vstack([np.hstack([np.eye(size), -own @ new]),
                                 np.hstack([np.zeros((width, size)), new])])
            fresh = int(kept.sum())
            size += fresh
        basis = _combine(rows, weights)
        last = basis.select("a", F.slice("q", -fresh, fresh).alias("v"))
        rows = materialize(basis.join(blocks.there_and_back(last, fresh), "a"))
    if not fresh:
        values, turns = np.zeros(0), np.zeros((0, 0))
    found = int((values[:count] > 1e-12).sum())
    weights = np.zeros((size + width, found))
    weights[1:size] = turns[:, :found]
    vectors = materialize(_combine(rows, weights).withColumnRenamed("q", "v"))
    if blocks is not cells:
        blocks.unpersist()
    return vectors, np.sqrt(values[:found])
