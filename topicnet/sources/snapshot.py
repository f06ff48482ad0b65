"""Current citation snapshot: revisions, repeats and deletions folded per article.

The fold is a join-semilattice per ``pmid``: the state of an article is its best
row (greatest ``date_revised``, then greatest ``loaded_at``, then the greatest row
column by column) and the latest deletion notice seen for it.
Merging is associative, commutative and idempotent, so applying deliveries
one by one in any order, applying one twice, or folding everything at once
gives the same table. An article is current when it has a row and no notice
later than that row's ``loaded_at``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicnet.functions.topics import major_topic_names
from topicnet.operators.marks import marked, marks_of, unmarked
from topicnet.schemas import CITATION, CITATION_COLUMNS
from topicnet.storage import exists, list_dirs, work_root

STATE = T.StructType([
    T.StructField("pmid", T.LongType()),
    T.StructField("row", CITATION),
    T.StructField("deleted_at", T.TimestampNTZType()),
    T.StructField("file_name", T.StringType()),
])
STATE_COLUMNS = STATE.names


def as_state(citations: DataFrame | None, deletions: DataFrame | None) -> DataFrame:
    """Rows and deletion notices in one layout: an article's row or its notice, and the delivering file."""
    parts = []
    if citations is not None:
        row = F.struct(*CITATION_COLUMNS).cast(CITATION).alias("row")
        no_notice = F.lit(None).cast("timestamp_ntz").alias("deleted_at")
        parts.append(citations.where(F.col("date_revised").isNotNull()).select("pmid", row, no_notice, "file_name"))
    if deletions is not None:
        parts.append(deletions.select("pmid", F.lit(None).cast(CITATION).alias("row"), "deleted_at", "file_name"))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def fold_state(state: DataFrame) -> DataFrame:
    """(pmid, row, deleted_at): each article's best row and latest deletion notice.

    Rows that tie on both times are compared column by column, headings included: null is
    below any value, texts compare by bytes, lists element by element. ``max`` is a plain
    aggregate with partial aggregation, so articles with many versions, and repeated rows,
    are combined before the shuffle; it ignores the nulls of notices.
    """
    ranked = F.when(F.col("row").isNotNull(), F.struct("row.date_revised", "row.loaded_at", "row"))
    folded = state.groupBy("pmid").agg(F.max(ranked).alias("best"), F.max("deleted_at").alias("deleted_at"))
    return folded.select("pmid", F.col("best.row").alias("row"), "deleted_at")


def current_rows(state: DataFrame) -> DataFrame:
    """Current articles from folded state, in the delivered column layout."""
    alive = state.where(
        F.col("row").isNotNull()
        & (F.col("deleted_at").isNull() | (F.col("deleted_at") <= F.col("row.loaded_at")))
    )
    return alive.select(*[F.col(f"row.{c}").alias(c) for c in CITATION_COLUMNS])


def current_snapshot(citations: DataFrame, deletions: DataFrame) -> DataFrame:
    """One current row per article from all deliveries and deletion notices."""
    return current_articles(as_state(citations, deletions))


def current_articles(state: DataFrame) -> DataFrame:
    """The current articles from rows and notices that are not folded yet.

    Most articles have a single row and no notice. Such a row is current as it stands and stays where it
    lies; only the rows of other articles are brought together and folded.
    """
    several = marks_of(state.groupBy("pmid").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1), "pmid")
    return current_rows(unmarked(state, "pmid", several)).unionByName(current_rows(fold_state(marked(state, "pmid", several))))


def topic_lists(state: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """What folding topics needs of each row or notice: its times, its topics, and the row's columns ``keep``."""
    row = [F.col(f"row.{name}") for name in ("date_revised", "loaded_at", *keep)]
    return state.select("pmid", "deleted_at", F.col("row").isNotNull().alias("has_row"), *row, major_topic_names(F.col("row.mesh_headings")).alias("topics"))


def current_topics(state: DataFrame, lists: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """(pmid, topics, *keep) of the current articles, stored; ``topics`` is null or empty without major topics.

    Rows are folded by their times and topic lists alone, as whole rows are many times larger. Only articles whose
    latest rows tie on both times and differ in what is returned are folded by whole rows. ``lists`` are the
    :func:`topic_lists` of the articles wanted, by default of all; ``state`` has all their rows.
    """
    spark = state.sparkSession
    path = f"{work_root(spark)}/topicnet/current_topics-{uuid.uuid4().hex}"
    slim = topic_lists(state, keep) if lists is None else lists
    digest = F.xxhash64("topics", *keep)
    best = F.max(F.when(F.col("has_row"), F.struct("date_revised", "loaded_at", digest.alias("digest"), "topics", *keep))).alias("best")
    # The greatest complement is the least digest: both agree unless topics differ.
    least = F.max(F.when(F.col("has_row"), F.struct("date_revised", "loaded_at", F.bitwise_not(digest).alias("digest")))).alias("least")
    folded = slim.groupBy("pmid").agg(best, least, F.max("deleted_at").alias("deleted_at"))
    alive = folded.where(F.col("best").isNotNull() & (F.col("deleted_at").isNull() | (F.col("deleted_at") <= F.col("best.loaded_at"))))
    tied = F.col("best.digest") != F.bitwise_not(F.col("least.digest"))
    alive.select("pmid", "best.topics", *[f"best.{name}" for name in keep], tied.alias("tied")).write.partitionBy("tied").parquet(f"{path}/all")
    layout = T.StructType([T.StructField("pmid", T.LongType()), T.StructField("topics", T.ArrayType(T.StringType())), *[CITATION[name] for name in keep]])
    # Each part is read from its own folder, so joins are planned by the size of that part alone: with few ties, whole rows stay where they are.
    certain, unsure = (f"{path}/all/tied={part}" for part in ("false", "true"))
    certain = spark.read.schema(layout).parquet(certain) if exists(spark, certain) else spark.createDataFrame([], layout)
    if not exists(spark, unsure):
        return certain
    unsure = spark.read.schema("pmid long").parquet(unsure).withColumnRenamed("pmid", "_pmid")
    # A null article number is a number like any other here.
    rows = state.join(unsure, F.col("pmid").eqNullSafe(F.col("_pmid")), "left_semi")
    settled = current_rows(fold_state(rows)).select("pmid", major_topic_names(F.col("mesh_headings")).alias("topics"), *keep)
    settled.write.parquet(f"{path}/tied")
    return certain.unionByName(spark.read.schema(layout).parquet(f"{path}/tied"))


class SnapshotTable:
    """Deliveries and notices as merged so far, folded whenever they are read.

    Each delivery has a folder of its own, named by what it holds. A merge writes the
    deliveries that the table lacks and leaves all others untouched, so its cost is
    that of the new rows. Merging a delivery again writes nothing. A merge that stops midway doesn't count and
    can simply be run again. One job may merge at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def merges(self) -> list[str]:
        """Names of the completed merges."""
        found = [name.partition("=")[2] for name in list_dirs(self.spark, self.path) if name.startswith("merge=")]
        return [name for name in found if exists(self.spark, f"{self.path}/merge={name}/_SUCCESS")]

    def deliveries(self) -> set[str]:
        """Names of the deliveries that the table holds."""
        folders = [name for merge in self.merges() for name in list_dirs(self.spark, f"{self.path}/merge={merge}")]
        return {name.partition("=")[2] for name in folders}

    def state(self, deliveries: list[str] | None = None) -> DataFrame:
        """All rows and notices merged so far, or those of some deliveries, not folded."""
        merges = self.merges()
        if not merges:
            return self.spark.createDataFrame([], STATE)
        layout = T.StructType([*STATE.fields, T.StructField("merge", T.StringType()), T.StructField("delivery", T.StringType())])
        stored = self.spark.read.schema(layout).parquet(self.path).where(F.col("merge").isin(merges))
        if deliveries is not None:
            stored = stored.where(F.col("delivery").isin(deliveries))
        return stored.select(*STATE_COLUMNS)

    def merge(self, citations: DataFrame | None = None, deletions: DataFrame | None = None) -> list[str]:
        """Merge delivered rows, deletion notices, or both; returns the names of their deliveries."""
        return self.merge_state(as_state(citations, deletions))

    def merge_state(self, incoming: DataFrame, name: str | None = None) -> list[str]:
        """Merge rows in the layout of :func:`as_state` as the merge ``name``."""
        incoming = incoming.select(*STATE_COLUMNS)
        found = deliveries_of(incoming)
        held = self.deliveries()
        new = [row for row in found if row["delivery"] not in held]
        if new:
            names = self.spark.createDataFrame(new, "file string, delivery string")
            rows = incoming.join(F.broadcast(names), F.col("file_name").eqNullSafe(F.col("file"))).drop("file")
            rows.write.partitionBy("delivery").parquet(f"{self.path}/merge={name or uuid.uuid4().hex}")
        return [row["delivery"] for row in found]

    def current(self, deliveries: list[str] | None = None) -> DataFrame:
        """The current articles by everything merged so far, or by some deliveries alone."""
        return current_articles(self.state(deliveries))

    def current_topics(self, deliveries: list[str] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
        """(pmid, topics, *keep) of the articles that :meth:`current` gives, without moving whole rows."""
        return current_topics(self.state(deliveries), keep=keep)


def deliveries_of(state: DataFrame) -> list:
    """(file, delivery) of each delivering file; the name changes with the file's rows, not with their order."""
    content = F.sum(F.xxhash64(*STATE_COLUMNS).cast("decimal(38,0)")).alias("content")
    files = state.groupBy(F.col("file_name").alias("file")).agg(F.count(F.lit(1)).alias("n"), content)
    # One row for each delivered file. The letter keeps Spark from reading a name as a number.
    return files.select("file", F.concat(F.lit("d"), F.hex(F.xxhash64("file", "n", "content"))).alias("delivery")).collect()
