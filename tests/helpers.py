"""Small builders shared by the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from topicnet.plans.network import TopicNetwork
from topicnet.sources.records import Records


def records_of(spark, rows, total=None):
    """Records from ``(record, [topics])`` rows; lists that are null or empty are left out."""
    df = spark.createDataFrame(rows, "record long, topics array<string>")
    total = len(rows) if total is None else total
    return Records(
        topics=df.where(F.size("topics") > 0),
        total=spark.createDataFrame([(total,)], "records long"),
    )


def network_of(spark, rows, total=None, threshold=19.5):
    return TopicNetwork.of_records(spark, records_of(spark, rows, total), threshold)


def edges_of(spark, pairs):
    return spark.createDataFrame([(a, b, 1) for a, b in pairs], "src int, dst int, cnt long")


def vertices_of(spark, ids):
    return spark.createDataFrame([(i, f"t{i:03d}", 1) for i in ids], "id int, topic string, cnt long")


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}
