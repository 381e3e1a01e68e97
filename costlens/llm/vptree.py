"""Nearest neighbours by cosine with a vantage-point tree per shard.

On unit vectors the straight-line distance is a metric and orders pairs as the
cosine does. A tree node splits its vectors at the median distance from a
vantage point; by the triangle inequality a side can be skipped when the query
is further from the split than its k-th neighbour found so far. That margin is
multiplied by ``factor``: one gives exact results, less skips more.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

VECTORS_PER_SHARD = 8192
QUERIES_PER_BLOCK = 65536
_QUERIES_AT_ONCE = 4096
_LEAF = 256
# Rounding error that distances of unit vectors may carry: the root of what their cosine may.
_SLACK = 1e-7
# Rounding error between two ways to work out a cosine.
_ROUGH = 1e-11


def build_tree(ids: np.ndarray, vectors: np.ndarray, k: int) -> dict:
    """A tree over the rows of ``vectors``; of equal vectors the ``k`` + 1 smallest ids are kept, as no more can rank."""
    order = np.lexsort((ids, *vectors.T[::-1]))
    ids, vectors = ids[order], vectors[order]
    new = np.r_[True, (vectors[1:] != vectors[:-1]).any(axis=1)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))
    few = np.arange(len(ids)) - first <= k
    ids, vectors = ids[few], vectors[few]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    def grow(rows: np.ndarray) -> tuple:
        if len(rows) <= _LEAF:
            return (rows,)
        point = unit[rows[len(rows) // 2]]
        away = np.linalg.norm(unit[rows] - point, axis=1)
        split = float(np.median(away))
        near = away <= split
        if near.all():
            return (rows,)
        return point, split, grow(rows[near]), grow(rows[~near])

    return {"ids": ids, "vectors": vectors, "unit": unit, "root": grow(np.random.default_rng(0).permutation(len(ids)))}


def search_tree(tree: dict, ids: np.ndarray, vectors: np.ndarray, k: int, factor: float) -> pd.DataFrame:
    """(``query_id``, ``vec_id``, ``score``): up to ``k`` nearest of the tree for each query, its own id left out."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    square, squares = (np.einsum("ij,ij->i", v, v) for v in (vectors, tree["vectors"]))
    score = np.full((len(ids), k), -np.inf)
    best = np.full((len(ids), k), -1)

    def visit(node: tuple, at: np.ndarray) -> None:
        if not len(at):
            return
        if len(node) == 1:
            rows = node[0]
            # A quick product finds the pairs that may rank; only these are scored exactly.
            rough = unit[at] @ tree["unit"][rows].T
            least = score[at, -1]
            new = np.isneginf(least)
            if len(rows) > k + 1 and new.any():  # one more than k, as the query itself may be among them
                least[new] = np.partition(rough[new], -k - 1, axis=1)[:, -k - 1]
            q, j = np.nonzero(rough >= least[:, None] - _ROUGH)
            other = tree["ids"][rows[j]] != ids[at[q]]
            q, j = at[q[other]], rows[j[other]]
            # Sums in a fixed order, unlike a matrix product, give equal vectors equal scores.
            near = np.einsum("id,id->i", vectors[q], tree["vectors"][j]) / np.sqrt(square[q] * squares[j])
            met = np.unique(q)
            q, j = np.r_[np.repeat(met, k), q], np.r_[best[met].ravel(), j]
            near = np.r_[score[met].ravel(), near]
            order = np.lexsort((tree["ids"][j], -near, q))
            q, j, near = q[order], j[order], near[order]
            nth = np.arange(len(q)) - np.searchsorted(q, q)
            first = nth < k
            score[q[first], nth[first]], best[q[first], nth[first]] = near[first], j[first]
            return
        point, split, inside, outside = node
        away = np.linalg.norm(unit[at] - point, axis=1)
        near = away <= split
        visit(inside, at[near])
        visit(outside, at[~near])
        far = np.sqrt(np.maximum(0, 2 - 2 * score[at, -1]))
        crosses = np.abs(away - split) <= factor * far + _SLACK
        visit(outside, at[near & crosses])
        visit(inside, at[~near & crosses])

    visit(tree["root"], np.arange(len(ids)))
    q, nth = np.nonzero(np.isfinite(score))
    return pd.DataFrame({"query_id": ids[q], "vec_id": tree["ids"][best[q, nth]], "score": score[q, nth]})


def _packed(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return rows["vec_id"].to_numpy("int64"), np.stack(rows["v"].to_numpy()).astype("float64")


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5, factor: float = 1.0) -> DataFrame:
    """Each query's ``k`` nearest vectors: ``query_id``, ``rank`` from 1, ``vec_id``, ``score`` (the cosine).

    Both tables need ``vec_id`` and ``embedding``; other columns are ignored.
    Ties go to the smaller ``vec_id``. A query is not its own neighbour; with fewer candidates there are
    fewer rows. Vectors that are NULL, empty, zero or hold NULL or non-finite
    components take no part, nor do rows without an id; vectors of different
    length are never compared. Of queries sharing an id the smallest vector counts.
    Every block of queries meets every shard of vectors in a group of its own, whose size is bounded;
    neither side is ever broadcast.
    """

    def usable(df: DataFrame) -> DataFrame:
        cast = df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
        bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return cast.where(F.col("vec_id").isNotNull() & ~bad & F.exists("v", lambda x: x != 0)).withColumn("dim", F.size("v"))

    n_shards = max(1, -(-vectors.count() // VECTORS_PER_SHARD))
    n_blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        tree, (ids, wanted) = build_tree(*_packed(rows), k), _packed(asked)
        steps = (slice(i, i + _QUERIES_AT_ONCE) for i in range(0, len(ids), _QUERIES_AT_ONCE))
        return pd.concat([search_tree(tree, ids[at], wanted[at], k, factor) for at in steps])

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def met(df: DataFrame) -> GroupedData:
        # A number of its own keeps small but costly groups from being put into a few tasks.
        return df.repartition(n_shards * n_blocks, "dim", "shard", "block").groupBy("dim", "shard", "block")

    shard = F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).cast("int")
    block = F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(n_blocks)).cast("int")
    asked = usable(queries).groupBy("vec_id").agg(F.min("v").alias("v")).withColumn("dim", F.size("v"))
    shards = usable(vectors).withColumn("shard", shard).withColumn("block", every(n_blocks))
    blocks = asked.withColumn("block", block).withColumn("shard", every(n_shards))
    found = met(shards).cogroup(met(blocks)).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
