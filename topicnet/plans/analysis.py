"""Analyses of one topic network, each returning a DataFrame.

Every function takes a :class:`~topicnet.plans.network.TopicNetwork`, so the
same analysis runs on citation topics, parts of orders or words of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicnet.operators import cooccur as co
from topicnet.operators import graph as g
from topicnet.operators import paths as bfs
from topicnet.operators import triangles as tri
from topicnet.operators.distances import distance_counts
from topicnet.operators.summary import distribution_summary
from topicnet.plans.network import TopicNetwork, names_of

# Texts looked up by the topic search by default.
SEARCH_PATTERNS = ["Conotoxins", "Sodium Channel", "Antagonists"]
# Degree above which a topic counts as a general, hub topic.
HUB_BOUND = 2000


def ranked(top: DataFrame, order: list, cols: list[str]) -> DataFrame:
    """Add ``rank`` 1..k to an already limited top-k frame (k rows, one task)."""
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def topic_assignments(net: TopicNetwork) -> DataFrame:
    return co.assignments(net.topics()).withColumnRenamed("record", "pmid")


def topic_frequency(net: TopicNetwork) -> DataFrame:
    return net.vertices().select("topic", "cnt")


def top_topics(net: TopicNetwork, k: int = 20) -> DataFrame:
    top = co.top_by_count(topic_frequency(net), k, ["topic"])
    return ranked(top, [F.col("cnt").desc(), F.col("topic")], ["topic", "cnt"])


def topic_total(net: TopicNetwork) -> DataFrame:
    return net.vertices().agg(F.count(F.lit(1)).alias("topics")).select(
        "topics", F.lit(net.records()).cast("long").alias("records"))


def frequency_of_frequency(net: TopicNetwork) -> DataFrame:
    return co.frequency_of_frequency(topic_frequency(net))


def pair_frequency(net: TopicNetwork) -> DataFrame:
    return net.pairs().select("topic_a", "topic_b", "cnt")


def top_pairs(net: TopicNetwork, k: int = 20) -> DataFrame:
    top = co.top_by_count(pair_frequency(net), k, ["topic_a", "topic_b"])
    return ranked(top, [F.col("cnt").desc(), F.col("topic_a"), F.col("topic_b")], ["topic_a", "topic_b", "cnt"])


def pair_total(net: TopicNetwork) -> DataFrame:
    n = net.vertex_count()
    return net.edges().agg(
        F.lit(n).cast("long").alias("topics"),
        F.lit(n * (n - 1) // 2).cast("long").alias("possible_pairs"),
        F.count(F.lit(1)).alias("pairs"),
        F.count(F.when(F.col("src") == F.col("dst"), 1)).alias("loops"),
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("long").alias("occurrences"),
    )


def topic_postings(net: TopicNetwork) -> DataFrame:
    return co.postings(net.topics())


def topic_vertex_ids(net: TopicNetwork) -> DataFrame:
    return net.vertices().select("id", "topic")


def vertex_id_audit(net: TopicNetwork) -> DataFrame:
    return net.vertices().agg(
        F.count(F.lit(1)).alias("vertices"),
        F.countDistinct("id").alias("distinct_ids"),
        F.countDistinct("topic").alias("distinct_topics"),
        F.min("id").cast("int").alias("min_id"),
        F.max("id").cast("int").alias("max_id"),
    )


def topic_edges(net: TopicNetwork) -> DataFrame:
    return net.edges().select("src", "dst", "cnt")


def edge_triplets(net: TopicNetwork) -> DataFrame:
    return g.triplets(net.edges(), net.vertices()).select(
        "src", "dst", "cnt", "src_topic", "src_cnt", "dst_topic", "dst_cnt")


def degrees_named(net: TopicNetwork, which: str) -> DataFrame:
    return net.degrees(which).join(names_of(net.vertices()), "id").select("id", "topic", "degree")


def degree_distribution(net: TopicNetwork, which: str, out: str | None = None) -> DataFrame:
    """(degree, cnt); written to ``out`` (or the network's folder) for plotting."""
    dist = g.degree_distribution(net.degrees(which))
    table = net.table(f"{which}_degree_distribution") if out is None else None
    if out is not None:
        from topicnet.storage import VersionedTable
        table = VersionedTable(net.spark, out)
    return table.write(dist)


def degree_summary(net: TopicNetwork, which: str) -> DataFrame:
    return distribution_summary(g.degree_distribution(net.degrees(which)), "degree")


def hub_topics(net: TopicNetwork, bound: int = HUB_BOUND) -> DataFrame:
    return degrees_named(net, "count").where(F.col("degree") > F.lit(bound))


def top_hubs(net: TopicNetwork, which: str, k: int = 3) -> DataFrame:
    top = net.degrees(which).orderBy(F.col("degree").desc(), F.col("id")).limit(k)
    named = ranked(top, [F.col("degree").desc(), F.col("id")], ["id", "degree"])
    return named.join(names_of(net.vertices()), "id").select("rank", "id", "topic", "degree")


def isolated_topics(net: TopicNetwork, which: str) -> DataFrame:
    return g.isolated(net.vertices(), net.edge_set(which)).select("id", "topic")


def non_isolated_vertices(net: TopicNetwork) -> DataFrame:
    return g.non_isolated(net.vertices(), net.edges()).select("id", "topic", "cnt")


def chi_square_edges(net: TopicNetwork) -> DataFrame:
    return net.scored_edges().select("src", "dst", "cnt", "chi_sq")


def removed_pairs(net: TopicNetwork) -> DataFrame:
    return g.with_names(net.removed_edges(), net.vertices()).select(
        "src", "dst", "topic_a", "topic_b", "cnt", "chi_sq")


def significant_edges_named(net: TopicNetwork) -> DataFrame:
    return g.with_names(net.significant_edges(), net.vertices()).select(
        "src", "dst", "topic_a", "topic_b", "cnt", "chi_sq")


def graph_comparison(net: TopicNetwork) -> DataFrame:
    counts = net.scored_edges().agg(
        F.count(F.lit(1)).alias("edges"),
        F.count(F.when(F.col("chi_sq") > F.lit(net.threshold), 1)).alias("significant_edges"),
    ).first()
    connected = g.connected_vertex_ids(net.edges()).count()
    sig_connected = g.connected_vertex_ids(net.significant_edges()).count()
    row = {
        "vertices": net.vertex_count(),
        "edges": counts["edges"],
        "significant_edges": counts["significant_edges"],
        "removed_edges": counts["edges"] - counts["significant_edges"],
        "connected_vertices": connected,
        "significant_connected_vertices": sig_connected,
    }
    return one_row(net, row, "vertices long, edges long, significant_edges long, removed_edges long, "
                             "connected_vertices long, significant_connected_vertices long")


def one_row(net: TopicNetwork, row: dict, schema: str) -> DataFrame:
    """A one-row result frame of figures already computed by Spark."""
    names = [part.strip().split(" ")[0] for part in schema.split(",")]
    return net.spark.createDataFrame([tuple(row[n] for n in names)], schema)


def components(net: TopicNetwork, which: str) -> DataFrame:
    return net.components(which).select("id", "component")


def component_sizes(net: TopicNetwork, which: str) -> DataFrame:
    return net.component_sizes(which).select(F.col("component").cast("int"), "size")


def largest_component_topics(net: TopicNetwork, which: str) -> DataFrame:
    ids = net.largest_component_ids(which)
    return (
        net.components(which).join(ids, "id", "left_semi")
        .join(names_of(net.vertices()), "id")
        .select("id", "topic", "component")
    )


def small_component_samples(net: TopicNetwork, which: str, picks: int = 3, per_component: int = 10,
                            fraction: float = 0.01) -> DataFrame:
    """Up to ``per_component`` smallest-id vertices of the ``picks`` largest small components.

    Small means size < ``fraction`` x the largest size. The per-component limit
    is a window over the few picked components only.
    """
    sizes = net.component_sizes(which)
    largest = sizes.agg(F.max("size").alias("largest")).first()["largest"] or 0
    candidates = sizes.where(F.col("size") < F.lit(largest * fraction))
    picked = candidates.orderBy(F.col("size").desc(), F.col("component")).limit(picks).select("component", "size")
    members = net.components(which).join(picked, "component")
    w = Window.partitionBy("component").orderBy("id")
    return (
        members.withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") <= per_component)
        .join(names_of(net.vertices()), "id")
        .select(F.col("component").cast("int"), "size", "id", "topic")
    )


def topic_search(net: TopicNetwork, which: str, patterns: list[str] | None = None) -> DataFrame:
    """(pattern, id, topic, component) for topics containing a pattern, case-sensitive."""
    pats = patterns or SEARCH_PATTERNS
    spark = net.spark
    pattern_df = spark.createDataFrame([(p,) for p in pats], "pattern string")
    hits = (
        net.vertices().select("id", "topic")
        .join(F.broadcast(pattern_df), F.col("topic").contains(F.col("pattern")))
    )
    return hits.join(net.components(which), "id").select("pattern", "id", "topic", "component")


def component_summary(net: TopicNetwork) -> DataFrame:
    parts = []
    for which, label in (("count", "count"), ("significant", "significant")):
        sizes = net.component_sizes(which)
        parts.append(sizes.agg(
            F.lit(label).alias("graph"),
            F.count(F.lit(1)).alias("components"),
            F.max("size").cast("long").alias("largest"),
            F.count(F.when(F.col("size") == 1, 1)).alias("singletons"),
            F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("vertices"),
        ))
    return parts[0].unionByName(parts[1])


def triangle_counts(net: TopicNetwork) -> DataFrame:
    return net.triangle_counts()


def triangle_list(net: TopicNetwork) -> DataFrame:
    v = names_of(net.vertices())
    t = net.triangles()
    for corner in ("a", "b", "c"):
        t = t.join(v.select(F.col("id").alias(corner), F.col("topic").alias(f"topic_{corner}")), corner)
    return t.select("a", "b", "c", "topic_a", "topic_b", "topic_c")


def wedge_counts(net: TopicNetwork) -> DataFrame:
    return tri.wedge_counts(net.significant_edges(), net.triangle_counts())


def clustering_coefficients(net: TopicNetwork) -> DataFrame:
    return net.clustering().select("id", "degree", "triangles", "coefficient")


def clustering_distribution(net: TopicNetwork) -> DataFrame:
    return net.clustering().groupBy("coefficient").agg(F.count(F.lit(1)).alias("cnt"))


def clustering_average(net: TopicNetwork) -> DataFrame:
    per_vertex = net.clustering().agg(
        F.avg("coefficient").alias("average"), F.count(F.lit(1)).alias("vertices")).first()
    dist = clustering_distribution(net).agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.min("coefficient").alias("min_value"),
        F.max("coefficient").alias("max_value"),
        F.avg("cnt").alias("mean_cnt"),
    ).first()
    row = {**per_vertex.asDict(), **dist.asDict()}
    return one_row(net, row, "average double, vertices long, distinct_values long, min_value double, "
                             "max_value double, mean_cnt double")


def largest_component_subgraph(net: TopicNetwork) -> DataFrame:
    return net.main_subgraph().select("src", "dst", "cnt", "chi_sq")


def avg_path(net: TopicNetwork, scope: str = "main", rounds: int = 10) -> DataFrame:
    return net.average_path(scope, rounds)


def avg_path_summary(net: TopicNetwork) -> DataFrame:
    """n, mean, sample stddev, min, max and the count of positive values, in one aggregate."""
    values = net.average_path("main")
    row = values.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("avg_path").alias("mean"),
        F.when(F.count(F.lit(1)) >= 2, F.stddev_samp("avg_path")).alias("stddev"),
        F.min("avg_path").alias("min"),
        F.max("avg_path").alias("max"),
        F.count(F.when(F.col("avg_path") > 0, 1)).alias("positive"),
    )
    return row.select(F.col("n").cast("long"), F.col("mean").cast("double"), F.col("stddev").cast("double"),
                      F.col("min").cast("double"), F.col("max").cast("double"), F.col("positive").cast("long"))


def paths_between(net: TopicNetwork, start: str, target: str, directed: bool = True, max_len: int = 10) -> DataFrame:
    """(length, path): all shortest paths from one named topic to another over significant edges.

    Empty when a name is unknown or the target is not reached within ``max_len`` edges.
    """
    names = names_of(net.vertices())
    first = names.where(F.col("topic") == F.lit(start)).select(F.lit(1).alias("request_id"), F.col("id").alias("start"))
    last = names.where(F.col("topic") == F.lit(target)).select(F.lit(1).alias("request_id"), F.col("id").alias("target"))
    arcs = (bfs.directed_arcs if directed else bfs.undirected_arcs)(net.significant_edges())
    return bfs.shortest_paths(arcs, first.join(last, "request_id"), names, max_len).select("length", "path")


def main_distances(net: TopicNetwork, sources: DataFrame) -> DataFrame:
    """Totals of the undirected distances from each source inside the main significant component."""
    return bfs.distance_totals(bfs.undirected_arcs(net.main_subgraph()), sources)


def mean_distance(net: TopicNetwork, which: str = "significant") -> DataFrame:
    """Exact mean and largest undirected distance inside the largest component."""
    inside = net.largest_component_ids(which)
    n = inside.count()
    counts = distance_counts(bfs.undirected_arcs(net.main_subgraph(which)), inside) if n > 1 else {}
    mean = sum(d * pairs for d, pairs in counts.items()) / sum(counts.values()) if counts else None
    row = {"vertices": n, "mean_distance": mean, "diameter": max(counts, default=0)}
    return one_row(net, row, "vertices long, mean_distance double, diameter int")
