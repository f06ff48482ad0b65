"""Record sources: each one gives ``(record, topics)`` rows plus the record total.

The network method only needs records that carry a list of labels. A record
source is the list-bearing rows (records without any label are left out) and
``total``, the number of all records, which the significance test needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicnet.functions.pairs import LIST_PIECE


@dataclass
class Records:
    """Label lists per record and the number of records, labelled or not."""

    # record BIGINT, topics ARRAY<STRING>, no null or empty list; one row per record.
    # Or record, piece, pieces, labels ARRAY<STRUCT<topic, cnt>>: different labels with their
    # counts, in one or several rows per record numbered by ``piece`` (0 .. pieces-1).
    topics: DataFrame
    total: DataFrame   # one row: records BIGINT


def citation_records(listed: DataFrame) -> Records:
    """Records from the (pmid, topics) of all current articles, those without topics included."""
    return Records(
        topics=listed.where(F.size("topics") > 0).select(F.col("pmid").alias("record"), "topics"),
        total=listed.agg(F.count(F.lit(1)).alias("records")),
    )


def padded_part(lines: DataFrame, col: str = "l_partkey") -> F.Column:
    """Part keys as text of one length, six digits or the longest key's, so text order equals number order."""
    longest = lines.agg(F.max(F.length(F.col(col).cast("string")))).first()[0] or 0
    return F.lpad(F.col(col).cast("string"), max(longest, 6), "0")


def item_records(lines: DataFrame, record: str, item: F.Column, keep: F.Column | None = None,
                 piece: int = LIST_PIECE) -> Records:
    """Records of a transactions-and-items table: one label per kept line.

    A repeated line repeats its label. Records are all distinct record keys,
    also those without a kept line. Labels are counted within their record
    first, so copies of a line cost one row for each task that reads them. A
    record's different labels are then gathered into sorted lists of about
    ``piece`` at most: a record with more of them is spread over several
    rows (``piece`` numbers them, ``pieces`` says how many there are) by a
    hash of the label, so a repeated task deals them out the same way.
    """
    kept = lines if keep is None else lines.where(keep)
    labels = kept.select(F.col(record).alias("record"), item.alias("topic")).where(F.col("topic").isNotNull())
    counted = labels.groupBy("record", "topic").agg(F.count(F.lit(1)).alias("cnt"))
    long = counted.groupBy("record").agg(F.count(F.lit(1)).alias("_labels")).where(F.col("_labels") > piece)
    dealt = (
        counted.join(long, "record", "left")
        .withColumn("pieces", F.coalesce(F.ceil(F.col("_labels") / F.lit(piece)).cast("int"), F.lit(1)))
        .withColumn("piece", F.pmod(F.xxhash64("topic"), F.col("pieces")).cast("int"))
    )
    gathered = F.sort_array(F.collect_list(F.struct("topic", "cnt"))).alias("labels")
    total = lines.agg(F.countDistinct(record).alias("records"))
    return Records(topics=dealt.groupBy("record", "piece", "pieces").agg(gathered), total=total)


def order_part_records(lineitem: DataFrame) -> Records:
    """Orders as records, padded part keys of their lines as labels."""
    return item_records(lineitem, "l_orderkey", padded_part(lineitem))


def returned_part_records(lineitem: DataFrame) -> Records:
    """Orders as records, parts of returned lines only; every order counts in the total."""
    return item_records(lineitem, "l_orderkey", padded_part(lineitem), keep=F.col("l_returnflag") == F.lit("R"))


# Words: runs of at least nine ASCII letters in the lower-cased opening text.
WORD_PATTERN = "[a-z]{9,}"
OPENING_CHARS = 200


def doc_word_records(documents: DataFrame) -> Records:
    """Documents as records, distinct long words of their opening as labels."""
    opening = F.lower(F.substring(F.col("text"), 1, OPENING_CHARS))
    words = F.array_distinct(F.regexp_extract_all(opening, F.lit(WORD_PATTERN), 0))
    topics = (
        documents.select(F.col("doc_id").alias("record"), F.array_sort(words).alias("topics"))
        .where(F.size("topics") > 0)
    )
    return Records(topics=topics, total=documents.agg(F.count(F.lit(1)).alias("records")))
