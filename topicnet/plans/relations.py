"""How topics relate: connections between two of them, related topics, and relations that no article shows yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicnet.operators.paths import count_shortest_paths, undirected_arcs
from topicnet.plans.citations import network
from topicnet.plans.network import TopicNetwork, names_of
from topicnet.schemas import PATH_REQUEST

# Neighbours of one topic that a task pairs with all its others.
HUB_PIECE = 1000


def connections(net: TopicNetwork, requests: DataFrame) -> DataFrame:
    """``requests`` (from_topic, to_topic and others) with how their topics are related.

    ``relation`` is 'same', 'direct' (a significant edge), 'indirect' (a longer path), 'none', or
    'unknown' when a name is no topic. ``shared`` counts the articles that list both,
    ``distance`` and ``paths`` are the length and the number of the shortest paths. Edges are walked both ways.
    """
    names = names_of(net.vertices())
    for end in ("from", "to"):
        requests = requests.join(names.select(F.col("id").alias(end), F.col("topic").alias(f"{end}_topic")), f"{end}_topic", "left")
    requests = requests.withColumns({"low": F.least("from", "to"), "high": F.greatest("from", "to")})
    known = F.col("from").isNotNull() & F.col("to").isNotNull()
    pairs = requests.where(known).select("low", "high").distinct()

    part = net.components("significant")
    for end in ("low", "high"):
        pairs = pairs.join(part.select(F.col("id").alias(end), F.col("component").alias(f"{end}_part")), end)
    # Only pairs in one component are searched, so every search ends by finding its target.
    joined = pairs.where("low != high and low_part = high_part").select(F.col("low").alias("start"), F.col("high").alias("target"))
    found = count_shortest_paths(undirected_arcs(net.significant_edges()), joined)
    found = found.select(F.col("start").alias("low"), F.col("target").alias("high"), F.col("distance").alias("far"), F.col("paths").alias("ways"))
    shared = net.edges().select(F.col("src").alias("low"), F.col("dst").alias("high"), F.col("cnt"))
    answers = pairs.select("low", "high").join(found, ["low", "high"], "left").join(shared, ["low", "high"], "left")

    same = F.col("low") == F.col("high")
    relation = (
        F.when(~known, "unknown").when(same, "same").when(F.col("far") == 1, "direct").when(F.col("far") > 1, "indirect").otherwise("none")
    )
    return requests.join(answers, ["low", "high"], "left").withColumns({
        "relation": relation,
        "shared": F.when(known, F.coalesce("cnt", F.lit(0))),
        "distance": F.when(known & same, 0).otherwise(F.col("far")).cast("int"),
        "paths": F.when(known & same, 1).otherwise(F.col("ways")).cast("long"),
    }).drop("low", "high", "from", "to", "far", "ways", "cnt")


def connection_between(net: TopicNetwork, one: str, other: str) -> DataFrame:
    """One row: how two named topics are related (see :func:`connections`)."""
    return connections(net, net.spark.createDataFrame([(one, other)], "from_topic string, to_topic string"))


def topic_connection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every requested pair of topics, whether and how they are related."""
    requests = spark.read.schema(PATH_REQUEST).parquet(f"{data_dir}/path_requests.parquet")
    found = connections(network(spark, data_dir), requests.select("request_id", "from_topic", "to_topic"))
    return found.select("request_id", "relation", "shared", "distance", "paths")


def _first(df: DataFrame, key: str, order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each key, numbered by ``rank``; Spark drops later rows before it shuffles."""
    return df.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col("rank") <= k)


def _within(tree: DataFrame) -> DataFrame:
    """(topic, node) for each tree position of a topic and every position above it."""
    steps = F.split("tree", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.array_join(F.slice(steps, 1, i), "."))
    return tree.select("topic", F.explode(above).alias("node")).distinct()


def related(net: TopicNetwork, descriptors: DataFrame, k: int = 10) -> DataFrame:
    """Each topic's ``k`` neighbours with the highest scores that are no broader or narrower terms of it.

    ``descriptors`` (descriptor_name, tree_numbers) is the vocabulary. Scores that agree to six decimals tie; the smaller id goes first.
    """
    tree = descriptors.select(F.col("descriptor_name").alias("topic"), F.explode("tree_numbers").alias("tree")).where("tree is not null").distinct()
    ids = names_of(net.vertices())
    at = tree.join(ids, "topic").select("id", F.col("tree").alias("node"))
    within = _within(tree).join(ids, "topic").select("id", "node")
    e = net.significant_edges().where("src != dst").select("src", "dst", "cnt", "chi_sq")
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "cnt", "chi_sq"))
    # dst stands at or above src; turned round, the same pairs are those where it stands below.
    above = both.select("src", "dst").join(within.withColumnRenamed("id", "src"), "src").join(at.withColumnRenamed("id", "dst"), ["dst", "node"])
    above = above.select("src", "dst").distinct()
    kin = above.unionByName(above.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    top = _first(both.join(kin, ["src", "dst"], "left_anti"), "src", [F.round("chi_sq", 6).desc(), "dst"], k)
    named = top.join(ids.select(F.col("id").alias("src"), "topic"), "src").join(ids.select(F.col("id").alias("dst"), F.col("topic").alias("related_topic")), "dst")
    return named.select(F.col("src").alias("id"), "topic", "rank", F.col("dst").alias("related_id"), "related_topic", "cnt", "chi_sq")


def related_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each citation topic, its ten most strongly related topics outside its own branch of the vocabulary."""
    return related(network(spark, data_dir), spark.read.parquet(f"{data_dir}/descriptors.parquet"))


def hidden_links(net: TopicNetwork, k: int = 10) -> DataFrame:
    """For each topic, the ``k`` topics that share no record with it but the most significant neighbours.

    Ties go to the partner with fewer neighbours, then to the smaller id. A hub's neighbours are paired piece by piece,
    so its work is spread over tasks.
    """
    arcs = undirected_arcs(net.significant_edges())
    degree = arcs.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
    spokes = arcs.join(degree, "src").select(
        F.col("src").alias("bridge"), F.col("dst").alias("end"), F.ceil(F.col("degree") / HUB_PIECE).cast("int").alias("pieces"))
    one = spokes.select("bridge", F.col("end").alias("a"), F.pmod(F.xxhash64("end"), F.col("pieces")).cast("int").alias("piece"))
    other = spokes.select("bridge", F.col("end").alias("b"), F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"))
    bridged = one.join(other, ["bridge", "piece"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("bridges"))
    shown = net.edges().select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
    hidden = bridged.join(shown, ["a", "b"], "left_anti")
    both = hidden.select(F.col("a").alias("id"), F.col("b").alias("linked_id"), "bridges").unionByName(
        hidden.select(F.col("b").alias("id"), F.col("a").alias("linked_id"), "bridges"))
    both = both.join(degree.withColumnRenamed("src", "linked_id"), "linked_id")
    top = _first(both, "id", [F.desc("bridges"), "degree", "linked_id"], k).drop("degree")

    ids = names_of(net.vertices())
    over = top.join(arcs.select(F.col("src").alias("id"), F.col("dst").alias("bridge")), "id")
    over = over.join(arcs.select(F.col("src").alias("linked_id"), F.col("dst").alias("bridge")), ["linked_id", "bridge"])
    over = over.join(ids.select(F.col("id").alias("bridge"), F.col("topic").alias("name")), "bridge")
    listed = over.groupBy("id", "rank", "linked_id", "bridges").agg(F.sort_array(F.collect_list("name")).alias("bridge_topics"))
    named = listed.join(ids, "id").join(ids.select(F.col("id").alias("linked_id"), F.col("topic").alias("linked_topic")), "linked_id")
    return named.select("id", "topic", "rank", "linked_id", "linked_topic", "bridges", "bridge_topics")


def hidden_topic_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each citation topic, ten likely relations that no article documents yet."""
    return hidden_links(network(spark, data_dir))
