"""Approximate figures for loads too large for the exact jobs.

Each estimator has a budget parameter; when the data fits within it the
estimate is computed on everything and is exact, beyond it work is cut by
sampling, with the error shrinking as the budget grows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicnet.operators.cooccur import pair_occurrences
from topicnet.operators.triangles import simple_edges, triangle_list


def distinct_estimate(values: DataFrame, col: str, rsd: float = 0.01) -> DataFrame:
    """One row ``estimate``: HyperLogLog++ count of distinct values of ``col``.

    The sketch is a fixed-size aggregation buffer merged across tasks, so the
    cost is one pass and no shuffle of the values themselves.
    """
    return values.agg(F.approx_count_distinct(col, rsd).cast("double").alias("estimate"))


def top_pairs_estimate(topics: DataFrame, k: int = 20, candidates: int = 200,
                       tracked: int = 100_000) -> DataFrame:
    """(topic_a, topic_b, estimate): the ``k`` most frequent pairs without a full pair count.

    Pass one keeps a frequent-items sketch of bounded size (``tracked``
    counters) over all pair occurrences and takes its ``candidates`` best
    pairs. Pass two counts those candidates exactly: the candidate list has a
    fixed size, so it is broadcast to the tasks that scan the pairs.
    """
    spark = topics.sparkSession
    pairs = pair_occurrences(topics)
    # Length-prefixed text key: distinct pairs always give distinct keys.
    key = F.concat(F.octet_length("topic_a").cast("string"), F.lit(":"), F.col("topic_a"), F.col("topic_b"))
    keyed = pairs.select(key.alias("pair_key"), "topic_a", "topic_b")
    keyed.select("pair_key").createOrReplaceTempView("_topicnet_pair_occurrences")
    sketch = spark.sql(
        f"SELECT approx_top_k(pair_key, {int(candidates)}, {int(tracked)}) AS top FROM _topicnet_pair_occurrences")
    cand = sketch.select(F.explode("top").alias("t")).select(F.col("t.item").alias("pair_key"))
    counted = (
        keyed.join(F.broadcast(cand), "pair_key", "left_semi")
        .groupBy("topic_a", "topic_b")
        .agg(F.count(F.lit(1)).cast("double").alias("estimate"))
    )
    return counted.orderBy(F.col("estimate").desc(), "topic_a", "topic_b").limit(k)


def triangle_total_estimate(edges: DataFrame, edge_budget: int = 20_000_000, seed: int = 17) -> DataFrame:
    """One row ``estimate``: triangles counted on a colour-sampled subgraph.

    Colourful sampling (Pagh & Tsourakakis 2012): vertices get one of ``c``
    colours by hash and only single-colour edges are kept, about 1/c of them;
    a triangle survives with probability 1/c^2, so the count is scaled by c^2.
    ``c`` is the smallest number that brings the kept edges within
    ``edge_budget``; with ``c = 1`` the count is exact.
    """
    simple = simple_edges(edges)
    m = simple.count()
    colours = max(1, math.ceil(m / edge_budget))
    if colours > 1:
        def colour(c: str) -> F.Column:
            return F.pmod(F.xxhash64(F.col(c), F.lit(seed)), F.lit(colours))
        simple = simple.where(colour("u") == colour("v"))
    kept = simple.select(F.col("u").alias("src"), F.col("v").alias("dst"))
    return triangle_list(kept).agg((F.count(F.lit(1)) * F.lit(float(colours * colours))).alias("estimate"))


def average_clustering_estimate(edges: DataFrame, degree: DataFrame, trials: int = 20_000,
                                vertex_budget: int = 1_000_000, seed: int = 29) -> DataFrame:
    """One row ``estimate``: mean local clustering coefficient by wedge sampling.

    Seshadhri, Pinar & Kolda (2013): for a vertex with ``m`` distinct
    neighbours, the share of closed wedges among random neighbour pairs
    estimates triangles / (m(m-1)/2). Vertices of degree >= 2 (``degree``
    counts loops twice, as the coefficient does) are sampled by hash, at most
    about ``vertex_budget`` of them, and each gets enough trials that all
    sampled vertices share about ``trials`` wedge checks in total. A trial
    picks its two neighbours as the ones with the smallest hash for that
    trial: a partial min-by aggregate, so a hub's neighbour list is never
    gathered in one place. The per-vertex closed share is scaled to the
    coefficient's denominator k(k-1), which differs from m(m-1) by loops.
    """
    simple = simple_edges(edges).select(F.col("u").alias("lo"), F.col("v").alias("hi"))
    arcs = simple.select(F.col("lo").alias("v"), F.col("hi").alias("n")).unionByName(
        simple.select(F.col("hi").alias("v"), F.col("lo").alias("n")))
    m = arcs.groupBy("v").agg(F.count(F.lit(1)).alias("m"))
    eligible = degree.where(F.col("degree") >= 2).select(F.col("id").alias("v"), F.col("degree").alias("k"))
    total = eligible.count()
    if total == 0:
        return degree.sparkSession.createDataFrame([(None,)], "estimate double")
    fraction = min(1.0, vertex_budget / total)
    if fraction < 1.0:
        bucket = F.pmod(F.xxhash64(F.col("v"), F.lit(seed)), F.lit(1_000_000))
        eligible = eligible.where(bucket < F.lit(int(fraction * 1_000_000)))
    per_vertex = max(32, math.ceil(trials / max(1, int(total * fraction))))
    wedged = eligible.join(m.where(F.col("m") >= 2), "v")
    picks = (
        arcs.join(wedged.select("v"), "v")
        .select("v", "n", F.explode(F.sequence(F.lit(0), F.lit(per_vertex - 1))).alias("trial"))
        .groupBy("v", "trial")
        .agg(
            F.min_by("n", F.xxhash64("v", "trial", "n", F.lit(seed))).alias("x"),
            F.min_by("n", F.xxhash64("v", "trial", "n", F.lit(seed + 1))).alias("y"),
        )
        .where(F.col("x") != F.col("y"))
    )
    closing = simple.select(F.col("lo").alias("_a"), F.col("hi").alias("_b"), F.lit(1).alias("closed"))
    checked = picks.join(
        closing,
        (F.least("x", "y") == F.col("_a")) & (F.greatest("x", "y") == F.col("_b")),
        "left",
    )
    share = checked.groupBy("v").agg((F.count(F.col("closed")) / F.count(F.lit(1))).alias("share"))
    coefficient = wedged.join(share, "v").select(
        "v", (F.col("share") * F.col("m") * (F.col("m") - 1) / (F.col("k") * (F.col("k") - 1))).alias("c"))
    # Sampled vertices without a wedge (fewer than two distinct neighbours) have coefficient 0.
    return (
        eligible.join(coefficient, "v", "left")
        .agg(F.avg(F.coalesce(F.col("c"), F.lit(0.0))).alias("estimate"))
    )
