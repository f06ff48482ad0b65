"""Connected components by alternating large-star / small-star contraction.

The method of Kiveris et al. (2014), "Connected Components in MapReduce and
Beyond": it works on an edge set, each round links vertices to the smallest
id in their neighbourhood, and it ends with one star per component centred on
the component's smallest id. It needs O(log^2 n) rounds, so a long chain
converges in a few rounds rather than one per link. Every step is an
aggregate (partial, so hub vertices are combined before the shuffle) and a
join on the vertex key (split by adaptive skew handling when one vertex holds
many edges).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected simple edges as (a, b) with a > b, loops dropped."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
        .distinct()
    )


def large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour larger than u to the smallest of u's closed neighbourhood."""
    sym = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v")))
    low = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        sym.where(F.col("v") > F.col("u"))
        .join(low, "u")
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def small_star(e: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    low = e.groupBy("a").agg(F.min("b").alias("m"))
    moved = (
        e.join(low, "a")
        .where(F.col("b") != F.col("m"))
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
    )
    centre = low.select(F.col("a"), F.col("m").alias("b"))
    return moved.unionByName(centre).distinct()


def is_star_forest(e: DataFrame) -> bool:
    """True when every vertex has at most one smaller partner and partners are centres."""
    stats = e.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("a").alias("children")).first()
    if stats["n"] != stats["children"]:
        return False
    centres = e.select(F.col("b").alias("a")).distinct()
    return e.join(centres, "a", "left_semi").limit(1).count() == 0


def connected_components(vertices: DataFrame, edges: DataFrame, store, max_rounds: int = 200) -> DataFrame:
    """(id, component): component = smallest id joined to the vertex by a path.

    ``vertices`` has an ``id`` column (isolated vertices label themselves;
    labels have the type of ``id``, so composite long keys work as well);
    ``edges`` has ``src`` and ``dst``, direction ignored. ``store`` keeps the
    rounds (see :mod:`topicnet.operators.rounds`) and is where a stopped run
    resumes.
    """
    resumed = store.last()
    if resumed is None:
        step, e = 0, store.save(0, _canonical(edges))
    else:
        step, e = resumed
    # Steps alternate: odd steps store a large-star result, which the small-star
    # step reads three times, even steps a small-star result (a whole round).
    while True:
        if step % 2 == 1:
            step += 1
            e = store.save(step, small_star(e))
            continue
        if is_star_forest(e):
            break
        if step // 2 >= max_rounds:
            raise RuntimeError(f"components did not converge in {max_rounds} rounds")
        step += 1
        e = store.save(step, large_star(e))
    labels = e.select(F.col("a").alias("id"), F.col("b").alias("component"))
    id_type = vertices.schema["id"].dataType
    return (
        vertices.select("id")
        .join(labels, "id", "left")
        .select("id", F.coalesce("component", "id").cast(id_type).alias("component"))
    )


def component_sizes(labels: DataFrame) -> DataFrame:
    return labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))


def largest_component(sizes: DataFrame) -> DataFrame:
    """One row: the component with the greatest size, ties by smaller label."""
    return sizes.orderBy(F.col("size").desc(), F.col("component").asc()).limit(1)
