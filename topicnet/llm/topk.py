"""Exact search for the vectors with the highest inner products, by Fagin's threshold algorithm.

Each block of vectors keeps one sorted list per dimension. A query goes down all
lists at once, from the end that its sign favours, and scores each vector that it meets. The values
at the depth reached bound the score of every vector not met yet; when that
bound is under the k-th best score, the search stops.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicnet.llm.common import stored

VECTOR_BLOCK, QUERY_BLOCK = 4_096, 2_048
FIRST_DEPTH = 16


def sorted_lists(vectors: np.ndarray) -> np.ndarray:
    """Each dimension's vectors by ascending value, a column for each; then the same lists from their other ends."""
    order = np.argsort(vectors, axis=0, kind="stable").astype(np.int32)
    return np.hstack([order, order[::-1]])


def threshold_search(query: np.ndarray, own: int, ids: np.ndarray, vectors: np.ndarray, lists: np.ndarray, k: int):
    """(ids, scores) of the ``k`` best vectors, ties by smaller id, without the vector ``own``.

    ``lists`` are the :func:`sorted_lists` of ``vectors``. The search also ends when every vector has been met.
    """
    n, used = len(ids), np.flatnonzero(query)
    ends = used + np.where(query[used] > 0, len(query), 0)
    unmet, found, scores = np.ones(n, bool), np.zeros(0, int), np.zeros(0)
    start, depth = 0, FIRST_DEPTH
    while True:
        reached = lists[start:depth].take(ends, axis=1)
        new = np.zeros(n, bool)
        new[reached] = True
        # A query of zeros has no list to go down and scores every vector the same.
        new = np.flatnonzero(new & unmet if len(used) else unmet)
        unmet[new] = False
        new = new[ids[new] != own]
        found, scores = np.append(found, new), np.append(scores, vectors[new] @ query)
        if len(found) > k:
            high = scores >= np.partition(scores, -k)[-k]
            found, scores = found[high], scores[high]
        best = np.lexsort((ids[found], -scores))[:k]
        found, scores = found[best], scores[best]
        if not unmet.any() or len(found) == k and scores[-1] > query[used] @ vectors[reached[-1], used]:
            return ids[found], scores
        start, depth = depth, depth * 2


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    rows = column.to_pylist()
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` best vectors other than its own row.

    Both inputs have (``vec_id``, ``vector``) with whole numbers as components. Vectors that are null
    or hold a null take no part; shorter ones count as ending in zeros.
    Equal scores rank by smaller id; repeated rows each take a rank; an empty
    input gives an empty result. Every block of queries meets every block of vectors in a task of its own.
    """
    usable = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    vectors, queries = (stored(df.select("vec_id", "vector").where(usable)) for df in (vectors, queries))
    blocks = [-(-df.count() // most) or 1 for df, most in ((vectors, VECTOR_BLOCK), (queries, QUERY_BLOCK))]

    def dealt(df: DataFrame, own: int) -> DataFrame:
        names = ("vector_block", "query_block")
        every = F.explode(F.sequence(F.lit(0), F.lit(blocks[1 - own] - 1)))
        mine = F.pmod(F.xxhash64("vec_id"), F.lit(blocks[own])).cast("int")
        return df.withColumn(names[own], mine).withColumn(names[1 - own], every)

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(block) and len(asked):
            width = max(len(v) for table in (block, asked) for v in table["vector"])
            ids, matrix = block["vec_id"].to_numpy(), _matrix(block["vector"], width)
            lists = sorted_lists(matrix)
            for own, query in zip(asked["vec_id"].to_numpy(), _matrix(asked["vector"], width)):
                found, scores = threshold_search(query, own, ids, matrix, lists, k)
                out["query_id"] += [own] * len(found)
                out["vec_id"] += found.tolist()
                out["score"] += scores.astype(np.int64).tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})

    keys = ["vector_block", "query_block"]
    found = (
        dealt(vectors, 0)
        .groupBy(*keys)
        .cogroup(dealt(queries, 1).groupBy(*keys))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
