"""The corpus operators applied to whole tables, each as a function of (spark, folder)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicnet.llm import codes, leaks, mixing, neardups, packing, privacy, quality, sharding, tokens, topk, toxicity, urls
from topicnet.llm.common import stored
from topicnet.storage import work_root


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's word counts, whether it fails a rule of its own, and whether it stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return quality.judge(docs, keep=["doc_id"]).select(
        "doc.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host_failed",
        "host_rate",
    )


def length_bucketed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's length bucket, batch and place in the batch."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return packing.pack(docs, keep=["doc_id"]).select("doc.doc_id", "length", "bucket", "padded", "batch", "slot")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in forty shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return sharding.shard(docs, keep=["doc_id"]).select(
        "doc.doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many of its words each document gives to a mix of its sources by weight."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    sized, taken = mixing.mix(docs, keep=["doc_id"])
    words = taken.groupBy("row").agg(F.sum("size").alias("taken"))
    return sized.join(words, "row", "left").select(
        "doc.doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates (three-word shingles, 85 % shared) and whether it stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    groups = neardups.group_near_duplicates(docs, keep=["doc_id"], size=3, similarity=85)
    return groups.select("doc.doc_id", "n_shingles", "component_id", "kept")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's personal data: how much of each kind, and where."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = privacy.find_personal_data(docs, keep=["doc_id"])

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc.doc_id",
        *[count(kind) for kind in ("email", "ip", "card", "phone")],
        F.sha2(privacy.listed(F.col("base")), 256).alias("base_sha256"),
        privacy.listed(F.concat("base", "terms")).alias("spans"),
        F.size(F.concat("base", "terms")).cast("long").alias("n_spans"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector, the five others with the highest inner product, in steps of 1/256."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    finite = ~F.exists("embedding", lambda x: F.isnan(x) | (F.abs(x) == float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = vectors.where(finite).select("vec_id", steps.alias("vector"))
    return topk.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids lie in the corpus's token files, and their checksum."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    path = f"{work_root(spark)}/corpus/tokens-{uuid.uuid4().hex}"
    tokens.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokens.token_positions(spark.read.schema("doc_id long, ids array<int>").orc(path))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's host and path, the rule that fits, and whether the page is allowed."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    judged = urls.judge_urls(pages, keep=["page_id"])
    return judged.select("doc.page_id", "host", "path", "rule", "verdict", "block_score")


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity; a fifth of the labelled documents is held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    learned = labels.where(~_held_out(F.col("doc_id")))
    scored = toxicity.score_toxicity(docs, learned, keep=["doc_id"]).select("doc.doc_id", "score")
    return scored.select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's code of eight bytes, in steps of 1/4096, and what it loses, alone and over its label."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(4096 * x.cast("double")))
    vectors = stored(vectors.where(finite).select("vec_id", "label", steps.alias("vector")))
    books = codes.train_codebooks(vectors)
    numbers = "" if books is None else ",".join(map(str, books.ravel().tolist()))
    named = stored(codes.encode(vectors, books).select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error"))
    labels = named.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return named.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.sha2(F.lit(numbers), 256).alias("codebooks_sha256")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words that stand in a run of ten words of the benchmark, and the items they come from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = leaks.find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), keep=["doc_id"])
    return found.select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
