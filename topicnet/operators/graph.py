"""The weighted topic graph and its simple structural operators."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicnet.operators.cooccur import pair_frequency, topic_frequency
from topicnet.operators.ids import dense_ids


@dataclass
class Graph:
    """Vertices (id INT, topic STRING, cnt BIGINT) and edges (src INT, dst INT, cnt BIGINT, ...).

    Edges run from the byte-smaller topic to the larger (``src <= dst``); a
    loop ``src = dst`` stands for a topic repeated inside a record.
    ``records`` is the number of records the graph was counted over.
    """

    vertices: DataFrame
    edges: DataFrame
    records: int


def vertex_table(topics: DataFrame) -> DataFrame:
    """(id, topic, cnt): ids are ranks of the topics in byte order."""
    return dense_ids(topic_frequency(topics), "topic").select("id", "topic", "cnt")


def encode_pairs(pairs: DataFrame, vertices: DataFrame) -> DataFrame:
    """Replace topic names of (topic_a, topic_b, cnt) by vertex ids (src, dst, cnt).

    The vertex table is far smaller than the pair table; adaptive execution
    turns these joins into broadcast joins when its measured size allows.
    """
    names = vertices.select("id", "topic")
    a = names.select(F.col("topic").alias("topic_a"), F.col("id").alias("src"))
    b = names.select(F.col("topic").alias("topic_b"), F.col("id").alias("dst"))
    return pairs.join(a, "topic_a").join(b, "topic_b").select("src", "dst", "cnt")


def degrees(edges: DataFrame) -> DataFrame:
    """(id, degree): edge ends per vertex, a loop counting twice; no row without edges."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


def connected_vertex_ids(edges: DataFrame) -> DataFrame:
    """Distinct ids that are an end of some edge (loops included)."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def isolated(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices that are no end of any edge."""
    return vertices.join(connected_vertex_ids(edges), "id", "left_anti")


def non_isolated(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices that are an end of some edge."""
    return vertices.join(connected_vertex_ids(edges), "id", "left_semi")


def triplets(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Edges with both end vertices' topic and frequency as flat columns."""
    s = vertices.select(F.col("id").alias("src"), F.col("topic").alias("src_topic"), F.col("cnt").alias("src_cnt"))
    d = vertices.select(F.col("id").alias("dst"), F.col("topic").alias("dst_topic"), F.col("cnt").alias("dst_cnt"))
    return edges.join(s, "src").join(d, "dst")


def with_names(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Edges with ``topic_a`` / ``topic_b`` = names of src / dst."""
    s = vertices.select(F.col("id").alias("src"), F.col("topic").alias("topic_a"))
    d = vertices.select(F.col("id").alias("dst"), F.col("topic").alias("topic_b"))
    return edges.join(s, "src").join(d, "dst")


def degree_distribution(deg: DataFrame) -> DataFrame:
    """(degree, cnt): number of vertices with each degree."""
    return deg.groupBy("degree").agg(F.count(F.lit(1)).alias("cnt"))


def subgraph(vertex_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges with both ends in ``vertex_ids`` (a frame with an ``id`` column)."""
    ids = vertex_ids.select("id")
    return (
        edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
        .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
    )


def count_graph_tables(topics: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vertex and edge tables of the co-occurrence graph of ``topics``.

    The vertex table is materialised by the id assignment; the caller stores
    both tables before using them more than once.
    """
    vertices = vertex_table(topics)
    edges = encode_pairs(pair_frequency(topics), vertices)
    return vertices, edges
