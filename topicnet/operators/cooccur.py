"""Counting topics and topic pairs over records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicnet.functions.pairs import (
    LIST_PIECE,
    counted_cross_pairs,
    counted_pairs,
    cross_pairs,
    list_pieces,
    position_pairs,
)


def assignments(topics: DataFrame, record: str = "record") -> DataFrame:
    """One row per topic occurrence: (record, topic); repeats are kept."""
    if "labels" in topics.columns:
        counted = topics.select(record, F.inline("labels"))
        return counted.select(record, F.explode(F.array_repeat("topic", F.col("cnt").cast("int"))).alias("topic"))
    return topics.select(F.col(record), F.explode("topics").alias("topic"))


def topic_frequency(topics: DataFrame) -> DataFrame:
    """(topic, cnt): occurrences over all lists; partial counts before the shuffle."""
    if "labels" in topics.columns:
        return topics.select(F.inline("labels")).groupBy("topic").agg(F.sum("cnt").alias("cnt"))
    return assignments(topics).groupBy("topic").agg(F.count(F.lit(1)).alias("cnt"))


def frequency_of_frequency(freq: DataFrame) -> DataFrame:
    """(dist, cnt): how many topics occur exactly ``dist`` times."""
    return freq.groupBy(F.col("cnt").alias("dist")).agg(F.count(F.lit(1)).alias("cnt"))


def piece_pairs(pieces: DataFrame, labels: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """(first, second, *keep): the lists of every two pieces of one record.

    ``pieces`` has a row for each piece with its number ``piece`` out of ``pieces``. The join key names both
    pieces, so each key holds one row of either side and one record spreads over as many tasks as it has piece pairs.
    """
    long = pieces.where(F.col("pieces") > 1)
    later = F.explode(F.sequence(F.col("piece") + 1, F.col("pieces") - 1))
    earlier = F.explode(F.sequence(F.lit(0), F.col("piece") - 1))
    first = long.where(F.col("piece") < F.col("pieces") - 1).select(
        "record", F.col("piece").alias("p1"), later.alias("p2"), F.col(labels).alias("first"), *keep)
    second = long.where(F.col("piece") > 0).select(
        "record", earlier.alias("p1"), F.col("piece").alias("p2"), F.col(labels).alias("second"))
    return first.join(second, ["record", "p1", "p2"]).select("first", "second", *keep)


def pair_occurrences(topics: DataFrame, piece: int = LIST_PIECE, keep: tuple[str, ...] = ()) -> DataFrame:
    """(*keep, topic_a, topic_b): one row per position pair i < j of every record's list.

    ``topics`` holds one list per record. A list longer than ``piece`` is cut inside its row. Pairs inside a piece
    come from the row that holds it, pairs across two pieces from a join in which only long records take part.
    ``keep`` names record columns (such as a group key) copied onto every pair.
    """
    rows = topics.select(
        "record", *keep, F.posexplode(list_pieces(F.col("topics"), piece)).alias("piece", "part"),
        F.ceil(F.size("topics") / F.lit(piece)).cast("int").alias("pieces"))
    inside = rows.select(*keep, F.inline(position_pairs(F.col("part"))))
    across = piece_pairs(rows, "part", keep).select(*keep, F.inline(cross_pairs(F.col("first"), F.col("second"))))
    return inside.unionByName(across)


def pair_frequency(topics: DataFrame, piece: int = LIST_PIECE) -> DataFrame:
    """(topic_a, topic_b, cnt) over all position pairs of all records.

    Pairs are produced inside each record's task and combined per task before
    the shuffle, so a very frequent pair costs one shuffled row per task.
    Records with counted ``labels`` (see :func:`topicnet.sources.records.item_records`)
    give each pair of different labels once, with its weight.
    """
    if "labels" not in topics.columns:
        pairs = pair_occurrences(topics, piece)
        return pairs.groupBy("topic_a", "topic_b").agg(F.count(F.lit(1)).alias("cnt"))
    inside = topics.select(F.inline(counted_pairs(F.col("labels"))))
    across = piece_pairs(topics, "labels").select(F.inline(counted_cross_pairs(F.col("first"), F.col("second"))))
    return inside.unionByName(across).groupBy("topic_a", "topic_b").agg(F.sum("cnt").alias("cnt"))


def postings(topics: DataFrame, record: str = "record") -> DataFrame:
    """(topic, pmids): sorted record ids of every occurrence of a topic.

    The list of a topic is its full posting list and is the output itself.
    """
    return (
        assignments(topics, record)
        .groupBy("topic")
        .agg(F.sort_array(F.collect_list(record)).alias("pmids"))
    )


def top_by_count(df: DataFrame, k: int, ties: list[str], count: str = "cnt") -> DataFrame:
    """The ``k`` rows with the largest ``count``; ties broken by ``ties`` ascending.

    ``orderBy`` + ``limit`` plans as a take-ordered: each task keeps its own
    top ``k`` and only those reach the final merge.
    """
    ordered = df.orderBy(F.col(count).desc(), *[F.col(c).asc() for c in ties]).limit(k)
    return ordered
