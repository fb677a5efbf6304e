"""Approximate nearest neighbours through a low-dimensional projection.

Gaussian projections turn a distance d into d times a chi-distributed factor. A kd-tree over
the projected points yields candidates by growing projected distance; their true distances are
computed until the chi-square distribution says that a nearer point would have been met.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one index, and queries that search it at a time.
SHARD, BLOCK = 16_384, 4_096
_DIMENSIONS, _LEAF, _STEP = 8, 64, 8


def _chi_square(x: float) -> float:
    """Distribution function for _DIMENSIONS (an even number of) degrees of freedom."""
    half = x / 2
    return 1 - math.exp(-half) * sum(half ** i / math.factorial(i) for i in range(_DIMENSIONS // 2))


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    """Leaves of a kd-tree: rows of ``points`` halved along the widest side."""
    out, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= _LEAF:
            out.append(rows)
        else:
            own = points[rows]
            order = np.argpartition(own[:, np.argmax(np.ptp(own, axis=0))], len(rows) // 2)
            todo += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return out


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
           k: int, confidence: float) -> list[tuple[int, int, float]]:
    """(query, id, inner product) of the ``k`` largest products found for each query, its own row left out."""
    distinct, group = np.unique(vectors, axis=0, return_inverse=True)
    members = np.split(ids[np.lexsort((ids, group))], np.cumsum(np.bincount(group))[:-1])
    # One more coordinate gives all vectors the same length, so that the nearest have the largest product.
    squares = (distinct ** 2).sum(1)
    longest = squares.max()
    axes = np.random.default_rng(5).standard_normal((distinct.shape[1] + 1, _DIMENSIONS))
    points = np.column_stack([distinct, np.sqrt(np.maximum(0, longest - squares))]) @ axes
    leaves = _leaves(points)
    low, high = (np.array([f(points[rows], axis=0) for rows in leaves]) for f in (np.min, np.max))
    out = []
    for query, vector in zip(query_ids, queries, strict=True):
        scale = math.sqrt(longest / (vector ** 2).sum())
        point = np.append(vector * scale, 0) @ axes
        gaps = (np.maximum(0, np.maximum(low - point, point - high)) ** 2).sum(1)
        order = np.argsort(gaps)
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        for at in range(0, len(order), _STEP):
            if len(scores) > k:
                # Squared distance of the worst kept; its own row may be among the k + 1.
                worst = 2 * longest - 2 * scale * scores.min()
                reached = gaps[order[at]]
                if reached > 0 and (worst <= 0 or _chi_square(reached / worst) >= confidence):
                    break
            new = np.concatenate([leaves[leaf] for leaf in order[at:at + _STEP]])
            rows, scores = np.append(rows, new), np.append(scores, (distinct[new] * vector).sum(1))
            if len(scores) > k + 1:
                best = scores >= np.partition(scores, -(k + 1))[-(k + 1)]
                rows, scores = rows[best], scores[best]
        own = sorted((-score, int(i)) for row, score in zip(rows, scores, strict=True)
                     for i in members[row][:k + 1] if i != query)
        out += [(query, i, -score) for score, i in own[:k]]
    return out


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, confidence: float = 0.97) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product found for each of ``queries``.

    Both have ``vec_id`` and ``embedding``; results are ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``,
    ties to smaller ids. Vectors that are NULL, all zero or hold NULL or non-finite numbers take
    no part; only vectors of equal length are compared, and ids are expected to be unique. Every row is indexed, in
    shards of bounded size, and blocks of queries search each shard.
    """
    def usable(df: DataFrame) -> DataFrame:
        return (df.where("vec_id is not null and size(embedding) > 0")
                .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.size("embedding").alias("dims"))
                .where(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                       & F.exists("embedding", lambda x: x != 0)))

    base, asked = usable(vectors), usable(queries)
    shards, blocks = (max(1, math.ceil(df.count() / n)) for df, n in ((base, SHARD), (asked, BLOCK)))
    left = (base.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    right = (asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))))

    def pair(rows: pa.Table, own: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(own):
            dims = rows.column("dims")[0].as_py()
            ids, points, query_ids, query_points = (
                x for t in (rows, own) for x in (t.column("vec_id").to_numpy(), t.column("embedding").combine_chunks().flatten().to_numpy().reshape(-1, dims)))
            found = search(ids, points, query_ids, query_points, k, confidence)
        query, near, score = zip(*found, strict=True) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(near, pa.int64()), "score": pa.array(score, pa.float64())})

    key = ["dims", "shard", "block"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(pair, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
