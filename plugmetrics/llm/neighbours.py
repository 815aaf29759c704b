"""Approximate nearest neighbours through low-dimensional stable projections.

Gaussian projections to a few dimensions keep distances up to a factor whose
square follows a chi-square law. The projected vectors are indexed by kd-trees,
one for each block of rows. A query takes its projected neighbours leaf by leaf,
nearest first, verifies them on the original vectors, and stops when the
chi-square test says that a closer vector hardly hides behind the next leaf.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

#: Projected dimensions; even, so that the chi-square tail is a finite sum.
PROJECTED = 10
LEAF = 32
RESULT = "query_id long, vec_id long, score double"


def _tail(x: np.ndarray) -> np.ndarray:
    """Probability that a chi-square variable of ``PROJECTED`` degrees exceeds x."""
    half = np.minimum(x, 1400.0) / 2
    terms = sum(half**j / math.factorial(j) for j in range(PROJECTED // 2))
    return np.exp(-half) * terms


class ProjectionTree:
    """A kd-tree over projected unit vectors; its leaves are visited by distance of their boxes."""

    def __init__(self, units: np.ndarray) -> None:
        self.projection = np.random.default_rng(7).standard_normal((units.shape[1], PROJECTED))
        points = units @ self.projection
        leaves, todo = [], [np.arange(len(points))]
        while todo:
            rows = todo.pop()
            if len(rows) <= LEAF:
                leaves.append(rows)
                continue
            axis = int(np.argmax(np.ptp(points[rows], axis=0)))
            half = len(rows) // 2
            rows = rows[np.argpartition(points[rows, axis], half)]
            todo += [rows[:half], rows[half:]]
        self.leaves = leaves
        self.low = np.array([points[rows].min(axis=0) for rows in leaves])
        self.high = np.array([points[rows].max(axis=0) for rows in leaves])

    def search(self, unit: np.ndarray, units: np.ndarray, k: int, miss: float, step: int = 4) -> np.ndarray:
        """Rows that may be among the ``k`` nearest of a unit vector, best first."""
        at = unit @ self.projection
        apart = ((np.maximum(self.low - at, 0) + np.maximum(at - self.high, 0)) ** 2).sum(axis=1)
        order = np.argsort(apart, kind="stable")
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        for i in range(0, len(order), step):
            if len(rows) >= k:
                reach = max(2 - 2 * scores[k - 1], 1e-12)  # squared distance of the k-th best
                if _tail(apart[order[i]] / reach) <= miss:
                    break
            new = np.concatenate([self.leaves[leaf] for leaf in order[i : i + step]])
            rows = np.concatenate([rows, new])
            scores = np.concatenate([scores, units[new] @ unit])
            best = np.argsort(-scores, kind="stable")[: 2 * k]
            rows, scores = rows[best], scores[best]
        return rows


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def _search_block(k: int, miss: float, queries: pa.Table, rows: pa.Table) -> pa.Table:
    """The ``k`` best rows of one block for every query of one pack."""
    found: list[tuple[int, int, float]] = []
    if queries.num_rows and rows.num_rows:
        ids, vectors = rows["vec_id"].to_numpy(), _matrix(rows["embedding"])
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        # Equal vectors are searched once; of each, the smallest ids answer.
        distinct, group = np.unique(vectors, axis=0, return_inverse=True)
        members = np.argsort(group.ravel(), kind="stable")
        starts = np.searchsorted(group.ravel()[members], np.arange(len(distinct) + 1))
        norms = np.sqrt((distinct**2).sum(axis=1))
        units = distinct / norms[:, None]
        tree = ProjectionTree(units)
        for query, own in zip(queries["vec_id"].to_pylist(), _matrix(queries["embedding"]), strict=True):
            length = math.sqrt((own**2).sum())
            near = tree.search(own / length, units, k + 1, miss)
            scores = (distinct[near] * own).sum(axis=1) / (norms[near] * length)
            hits = [
                (-score, int(ids[i]))
                for row, score in zip(near, scores, strict=True)
                for i in members[starts[row] : min(starts[row + 1], starts[row] + k + 1)]
                if ids[i] != query
            ]
            found += [(query, vec_id, -score) for score, vec_id in sorted(hits)[:k]]
    columns = zip(*found, strict=True) if found else ([], [], [])
    types = (pa.int64(), pa.int64(), pa.float64())
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["query_id", "vec_id", "score"])


def usable(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of rows whose vector is finite, complete and not zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.select("vec_id", "embedding").filter(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )


def nearest(
    queries: DataFrame, embeddings: DataFrame, k: int = 5, miss: float = 0.02, block_rows: int = 16_384, pack_rows: int = 4_096
) -> DataFrame:
    """The ``k`` rows of largest cosine found for every query, as ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and ``embedding``. A query's own id is no
    answer. Ties go to the smaller id. Null, zero and non-finite vectors take
    no part; vectors of different lengths are never compared. ``miss`` is the
    accepted chance, for each block, that a nearer vector stays unseen.
    Packs of queries meet blocks of rows, so a task holds one of each.
    """
    queries, rows = usable(queries), usable(embeddings)
    blocks = max(1, -(-rows.count() // block_rows))
    packs = max(1, -(-queries.count() // pack_rows))

    def dealt(table: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return table.select(
            "*",
            F.size("embedding").alias("dim"),
            F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other),
        ).groupBy("dim", "block", "pack")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        return _search_block(k, miss, left, right)

    found = dealt(queries, "pack", packs, "block", blocks).cogroup(dealt(rows, "block", blocks, "pack", packs)).applyInArrow(search, RESULT)
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
