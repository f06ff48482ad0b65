"""From raw documents to padded training batches, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and the
folder of input tables. ``run`` writes each stage's result as Parquet and hands
the written rows to the next; so each stage begins by deleting the working tables of the one before. A row is a document with the columns of the
``documents`` table: null and empty texts fail the quality rules, and an empty table
gives no batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicnet.llm import mixing, neardups, packing, privacy, quality
from topicnet.llm.common import discard_stored
from topicnet.storage import work_root


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, from hosts that mostly pass them."""
    discard_stored(spark)
    return quality.judge(docs).where("kept").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    discard_stored(spark)
    return neardups.group_near_duplicates(docs).where("kept").select("doc.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data and the terms that reveal it hidden in their texts."""
    discard_stored(spark)
    found = privacy.find_personal_data(docs)
    hidden = found.select("doc.*", privacy.hide(F.col("doc.text"), F.concat("base", "terms")).alias("_hidden"))
    text = {"text": F.col("_hidden")} | ({"n_chars": F.length("_hidden").cast("long")} if "n_chars" in docs.columns else {})
    return hidden.withColumns(text).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources' documents in proportion to their weights; some come twice."""
    discard_stored(spark)
    sized, taken = mixing.mix(docs)
    return taken.select("row").join(sized.select("row", "doc"), "row").select("doc.*")


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's text with its length bucket, batch and place in the batch."""
    discard_stored(spark)
    packed = packing.pack(docs, keep=["doc_id", "text"])
    return packed.select("doc.doc_id", "doc.text", "length", "bucket", "padded", "batch", "slot")


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = f"{work_root(spark)}/corpus/pipeline-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        path = f"{results}/{name.replace(' ', '_')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
