"""Triangles, wedges and local clustering on the undirected simple graph.

Triangles are listed in groups of vertices (Suri & Vassilvitskii 2011): vertices
are dealt into classes, and each group gets the edges among up to three of them.
A triangle is listed in the one group that is made of its corners' classes. So each
edge travels once per class, and paths of two edges, of which there may be
hundreds for each edge, never leave their task. Within a group every edge runs from the
end of lower degree to the higher one, so hub vertices never expand
their full neighbourhood.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicnet.functions.stats import half_up_ratio

GROUP_EDGES = 4_000_000  # about as many edges are searched in one task
PATHS = 2_000_000  # paths of two edges looked at together


def simple_edges(edges: DataFrame) -> DataFrame:
    """(u, v) with u < v: undirected, loops and repeats dropped."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
        .distinct()
    )


def _simple_degrees(simple: DataFrame) -> DataFrame:
    ends = simple.select(F.explode(F.array("u", "v")).alias("id"))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("m"))


def closed_paths(u: np.ndarray, v: np.ndarray, score: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every triangle of a list of edges once, in parts: rows of three ascending ids, and the least of their edges' scores.

    An edge may be listed repeatedly and either way round; its greatest score counts.
    """
    ids, ends = np.unique(np.concatenate([u, v]), return_inverse=True)
    n = len(ids)
    u, v = ends[: len(u)], ends[len(u) :]
    edges = np.minimum(u, v) * n + np.maximum(u, v)
    order = np.lexsort((-score, edges))
    edges, first = np.unique(edges[order], return_index=True)
    score = score[order][first]
    low, high = edges // n, edges % n
    by_degree = np.argsort(np.bincount(low, minlength=n) + np.bincount(high, minlength=n), kind="stable")
    rank = np.empty(n, np.int64)
    rank[by_degree] = np.arange(n)
    ids = ids[by_degree]
    edges = np.minimum(rank[low], rank[high]) * n + np.maximum(rank[low], rank[high])
    order = np.argsort(edges)
    edges, score = edges[order], score[order]
    low, high = edges // n, edges % n
    starts = np.searchsorted(low, np.arange(n + 1))
    onward = np.diff(starts)[high]
    ahead = np.cumsum(onward)
    at = 0
    while at < len(edges):
        end = max(at + 1, int(np.searchsorted(ahead, (ahead[at - 1] if at else 0) + PATHS, "right")))
        first = np.repeat(np.arange(at, end), onward[at:end])
        second = np.arange(len(first)) - np.repeat(ahead[at:end] - onward[at:end] - (ahead[at - 1] if at else 0), onward[at:end])
        second += starts[high[first]]
        closing = low[first] * n + high[second]
        place = np.minimum(np.searchsorted(edges, closing), len(edges) - 1)
        found = edges[place] == closing
        first, second, place = first[found], second[found], place[found]
        corners = np.sort(np.stack([ids[low[first]], ids[high[first]], ids[high[second]]], axis=1), axis=1)
        yield corners, np.minimum(np.minimum(score[first], score[second]), score[place])
        at = end


def weakest_links(edges: DataFrame, score: str = "chi_sq", group_edges: int = GROUP_EDGES) -> DataFrame:
    """(a, b, c, weakest) with a < b < c: every triangle once, with the least score of its edges.

    A triangle stands above a threshold exactly when its weakest edge does, so one listing serves all thresholds.
    """
    edges = edges.where(F.col("src") != F.col("dst")).select("src", "dst", F.col(score).cast("double").alias("score"))
    # Three classes share about 6 / classes**2 of all edges.
    classes = max(1, math.ceil(math.sqrt(6 * edges.count() / group_edges)))
    own = [F.pmod(name, F.lit(classes)).cast("int") for name in ("src", "dst")]
    groups = F.transform(F.sequence(F.lit(0), F.lit(classes - 1)), lambda third: F.array_sort(F.array(*own, third)))
    dealt = edges.select(F.explode(groups).alias("g"), "src", "dst", "score")
    dealt = dealt.select(((F.col("g")[0] * classes + F.col("g")[1]) * classes + F.col("g")[2]).alias("group"), "src", "dst", "score")

    def listed(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches)
        src, dst, scores = (group[name].to_numpy() for name in ("src", "dst", "score"))
        for corners, weakest in closed_paths(src.astype(np.int64), dst.astype(np.int64), scores):
            of = np.sort(corners % classes, axis=1)
            own = (of[:, 0] * classes + of[:, 1]) * classes + of[:, 2] == key[0].as_py()
            yield pa.RecordBatch.from_arrays([*map(pa.array, corners[own].T), pa.array(weakest[own])], ["a", "b", "c", "weakest"])

    found = dealt.groupBy("group").applyInArrow(listed, "a long, b long, c long, weakest double")
    kind = edges.schema["src"].dataType
    return found.select(*[F.col(corner).cast(kind).alias(corner) for corner in "abc"], "weakest")


def triangle_list(edges: DataFrame, group_edges: int = GROUP_EDGES) -> DataFrame:
    """(a, b, c) with a < b < c: every triangle once."""
    return weakest_links(edges.select("src", "dst", F.lit(0).alias("score")), "score", group_edges).drop("weakest")


def triangle_counts(vertices: DataFrame, triangles: DataFrame) -> DataFrame:
    """(id, triangles) for every vertex, 0 when it is in none."""
    per = (
        triangles.select(F.explode(F.array("a", "b", "c")).alias("id"))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("triangles"))
    )
    return (
        vertices.select("id")
        .join(per, "id", "left")
        .select("id", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles"))
    )


def wedge_counts(edges: DataFrame, counts: DataFrame) -> DataFrame:
    """(id, wedges, closed, open_wedges) for vertices with at least two neighbours."""
    m = _simple_degrees(simple_edges(edges)).where(F.col("m") >= 2)
    return (
        m.join(counts, "id")
        .select(
            "id",
            (F.col("m") * (F.col("m") - 1) / 2).cast("long").alias("wedges"),
            F.col("triangles").alias("closed"),
        )
        .withColumn("open_wedges", F.col("wedges") - F.col("closed"))
    )


def clustering(degree: DataFrame, counts: DataFrame) -> DataFrame:
    """(id, degree, triangles, coefficient) for vertices of degree >= 2.

    ``degree`` counts edge ends with loops twice; the coefficient is
    triangles / (k(k-1)/2), rounded half up to three decimals.
    """
    return (
        degree.where(F.col("degree") >= 2)
        .join(counts, "id")
        .select(
            "id",
            F.col("degree").cast("long").alias("degree"),
            "triangles",
            half_up_ratio(F.col("triangles") * 2, F.col("degree") * (F.col("degree") - 1)).alias("coefficient"),
        )
    )
