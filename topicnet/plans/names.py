"""Topic names as delivered, matched to the vocabulary's headings."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicnet.plans.citations import network
from topicnet.plans.network import TopicNetwork
from topicnet.storage import VersionedTable, work_root


def plain_name(name: Column) -> Column:
    """The name composed (NFC), in lower case, with single spaces inside and none around. Names with one plain form are alike."""

    def plain(names: pa.Array) -> pa.Array:
        return pa.array([None if n is None else " ".join(unicodedata.normalize("NFC", n).lower().split()) for n in names.to_pylist()], pa.string())

    return F.arrow_udf(plain, "string")(name)


def matched_names(topics: DataFrame, descriptors: DataFrame) -> DataFrame:
    """``topics`` (topic, cnt) with ``descriptor_name`` and how it was found in ``match``.

    'exact' when the vocabulary has this very name; else 'alike' when exactly one of its names has
    the same plain form; else 'ambiguous' or 'none', both without a name.
    """
    vocabulary = descriptors.select(F.col("descriptor_name").alias("name")).where("name is not null").distinct()
    alike = vocabulary.groupBy(plain_name(F.col("name")).alias("plain")).agg(F.count(F.lit(1)).alias("names"), F.min("name").alias("only"))
    found = (
        topics.join(vocabulary.select(F.col("name").alias("topic"), F.lit(True).alias("exact")), "topic", "left")
        .withColumn("plain", plain_name(F.col("topic")))
        .join(alike, "plain", "left")
    )
    match = F.when(F.col("exact"), "exact").when(F.col("names") == 1, "alike").when(F.col("names") > 1, "ambiguous").otherwise("none")
    name = F.when(F.col("exact"), F.col("topic")).when(F.col("names") == 1, F.col("only"))
    return found.select("topic", "cnt", name.alias("descriptor_name"), match.alias("match"))


def repaired_topics(net: TopicNetwork, matched: DataFrame) -> DataFrame:
    """Each record's topics in order, those with a match under their heading's name."""
    names = matched.where("descriptor_name is not null").select("topic", "descriptor_name")
    said = net.topics().select("record", F.posexplode("topics").alias("at", "topic")).join(names, "topic", "left")
    placed = F.sort_array(F.collect_list(F.struct("at", F.coalesce("descriptor_name", "topic").alias("topic"))))
    return said.groupBy("record").agg(placed.alias("placed")).select("record", F.col("placed.topic").alias("topics"))


def topic_name_repair(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each delivered topic name with its vocabulary heading.

    The articles' topic lists with repaired names are written to ``out`` (by default under the shared checkpoint folder).
    """
    net = network(spark, data_dir)
    matched = net.table("matched_names").write(
        matched_names(net.vertices().select("topic", "cnt"), spark.read.parquet(f"{data_dir}/descriptors.parquet")))
    repaired = repaired_topics(net, matched).withColumnRenamed("record", "pmid")
    VersionedTable(spark, out or f"{work_root(spark)}/topicnet/repaired_topics").write(repaired)
    return matched
