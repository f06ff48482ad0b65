"""Communities: groups of vertices with many edges inside and few between, by modularity.

The method of Blondel et al. (2008), run for all vertices at once: in each round
every vertex finds the neighbouring community whose choice raises modularity
most, and half of the vertices, drawn anew each round, move there (if all moved, neighbours would
trade places for ever). When few still move, communities become the vertices of a
smaller graph and the rounds start again. Every round is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from topicnet.operators.components import connected_components
from topicnet.operators.graph import degrees
from topicnet.operators.triangles import simple_edges

# A level of the graph ends when fewer than one in so many vertices move, or after so many rounds.
STILL, MOST_ROUNDS = 200, 20


def both_ways(edges: DataFrame) -> DataFrame:
    """(u, v, weight): simple edges from both ends."""
    e = simple_edges(edges)
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).withColumn("weight", F.lit(1).cast("long"))


def alone(arcs: DataFrame) -> DataFrame:
    """(id, community, weight): every vertex of ``arcs`` as a community of its own, with its edges' weight."""
    return arcs.groupBy(F.col("u").alias("id")).agg(F.sum("weight").alias("weight")).select("id", F.col("id").alias("community"), "weight")


def moved(arcs: DataFrame, nodes: DataFrame, total: int, turn: int) -> DataFrame:
    """``nodes`` after one round; ``moves`` tells which vertices changed their community.

    Moving vertex u into community C is worth w - d * D / total: w is the weight of u's edges into C,
    d that of all its edges, D that of C without u, and total that of all edges from both ends.
    """
    where = nodes.select(F.col("id").alias("v"), "community")
    own = nodes.select(F.col("id").alias("u"), "community", F.lit(0).cast("long").alias("weight"))
    links = arcs.where("u != v").join(where, "v").select("u", "community", "weight").unionByName(own)
    links = links.groupBy("u", "community").agg(F.sum("weight").alias("links"))
    sizes = nodes.groupBy("community").agg(F.sum("weight").alias("size"))
    options = links.join(sizes, "community").join(nodes.select(F.col("id").alias("u"), F.col("community").alias("now"), "weight"), "u")
    stays = F.col("community") == F.col("now")
    rest = F.col("size") - F.when(stays, F.col("weight")).otherwise(0)
    worth = F.col("links") - F.col("weight") * rest / F.lit(float(total))
    best = options.groupBy("u").agg(
        F.max(F.struct(worth.alias("worth"), stays.alias("stays"), (-F.col("community")).alias("community"))).alias("best"),
        F.first("now").alias("now"), F.first("weight").alias("weight"))
    goes = ~F.col("best.stays") & (F.pmod(F.xxhash64("u", F.lit(turn)), F.lit(2)) == 0)
    return best.select(F.col("u").alias("id"), F.when(goes, -F.col("best.community")).otherwise(F.col("now")).alias("community"),
                       "weight", goes.alias("moves"))


def contracted(arcs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``arcs`` between communities; those inside one become a loop."""
    ends = nodes.select("id", "community")
    u, v = (ends.select(F.col("id").alias(end), F.col("community").alias(f"new_{end}")) for end in "uv")
    return arcs.join(u, "u").join(v, "v").groupBy(F.col("new_u").alias("u"), F.col("new_v").alias("v")).agg(F.sum("weight").alias("weight"))


def communities(vertices: DataFrame, edges: DataFrame, store) -> DataFrame:
    """(id, community): each vertex's community, named by its smallest id; vertices without edges are alone.

    ``edges`` (src, dst) count once, both ways, without loops. Communities are connected. ``store`` gives the stores of
    rounds (see :mod:`topicnet.operators.rounds`) by name.
    """
    fine = arcs = store("arcs").save(0, both_ways(edges))
    total = arcs.agg(F.sum("weight")).first()[0]
    if not total:
        return vertices.select("id", F.col("id").alias("community"))
    members, level, turn = None, 0, 0
    while True:
        rounds = store(f"level{level}")
        nodes = rounds.save(0, alone(arcs))
        count, any_moves = nodes.count(), False
        for step in range(1, MOST_ROUNDS + 1):
            turn += 1
            seen = Observation()
            result = moved(arcs, nodes, total, turn).observe(seen, F.count(F.when(F.col("moves"), 1)).alias("moves"))
            nodes = rounds.save(step, result)
            moves = seen.get["moves"]
            any_moves |= moves > 0
            # Half of the vertices sit a round out, so a small graph gets a second look.
            if moves * STILL < count and (moves or step > 3):
                break
        if not any_moves:
            break
        now = nodes.select("id", "community")
        if members is not None:
            now = members.withColumnRenamed("community", "group").join(now.withColumnRenamed("id", "group"), "group").select("id", "community")
        members = store("members").save(level, now)
        arcs = store("arcs").save(level + 1, contracted(arcs, nodes))
        level += 1
    if members is None:
        members = alone(fine).select("id", "community")
    # A community may have lost the vertex that held it together; its connected parts are better on their own.
    u, v = (members.select(F.col("id").alias(end), F.col("community").alias(f"of_{end}")) for end in ("src", "dst"))
    inside = fine.where("u < v").select(F.col("u").alias("src"), F.col("v").alias("dst")).join(u, "src").join(v, "dst").where("of_src = of_dst")
    return connected_components(vertices, inside, store("parts")).withColumnRenamed("component", "community")


def modularity(edges: DataFrame, labels: DataFrame) -> float | None:
    """Share of the edges inside communities, beyond what their vertices' degrees would give by chance; null without edges."""
    e = simple_edges(edges).select(F.col("u").alias("src"), F.col("v").alias("dst"))
    m = e.count()
    a, b = (labels.select(F.col("id").alias(end), F.col("community").alias(f"of_{end}")) for end in ("src", "dst"))
    inside = e.join(a, "src").join(b, "dst").where("of_src = of_dst").count()
    sizes = degrees(e).join(labels, "id").groupBy("community").agg(F.sum("degree").alias("size"))
    chance = sizes.agg(F.sum((F.col("size") / F.lit(2.0 * m)) ** 2)).first()[0] if m else None
    return inside / m - chance if m else None
