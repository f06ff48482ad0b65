"""Helpers shared by the corpus operators."""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicnet.storage import delete_tree, work_root

# Words are runs of anything but ASCII white space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The text's words in order; none for a null or empty text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def whole_row(df: DataFrame, keep: list[str] | None = None) -> Column:
    """The columns ``keep`` (all by default) as one struct named ``doc``."""
    return F.struct(*[df[f"`{name}`"] for name in (keep or df.columns)]).alias("doc")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder and read back.

    What follows reads the written rows, so a lost executor costs a few reads,
    no row is computed twice, and Spark knows the table's size when it plans joins.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    _written.paths = [*getattr(_written, "paths", []), path]
    return spark.read.schema(df.schema).parquet(path)


_written = threading.local()


def discard_stored(spark: SparkSession) -> None:
    """Delete the tables that :func:`stored` has written in this thread so far.

    For jobs of several steps: call it when everything built on those tables has been written elsewhere.
    """
    for path in getattr(_written, "paths", []):
        delete_tree(spark, path)
    _written.paths = []


def numbered(df: DataFrame) -> DataFrame:
    """``df`` stored with a column ``row``, a number of its own for every row."""
    return stored(df.withColumn("row", F.monotonically_increasing_id()))


def running_totals(df: DataFrame, order: list[str], value: Column, group: list[str] | None = None) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the rows of the same group that come earlier in ``order``.

    The rows are range-partitioned by group and order, each range is summed on
    its own, and the sums of earlier ranges (one row for each range and group
    that meet) give every range its start. A group of any size is thus spread
    over many tasks. Group columns must not be null.
    """
    group = group or []
    ranged = stored(
        df.withColumn("_value", value.cast("long"))
        .repartitionByRange(*group, *order)
        .withColumn("_range", F.spark_partition_id())
    )
    sums = ranged.groupBy("_range", *group).agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_range", *group, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    ahead = Window.partitionBy("_range", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_ahead", F.coalesce(F.sum("_value").over(ahead), F.lit(0)))
        .join(starts, ["_range", *group])
        .withColumn("before", F.col("_start") + F.col("_ahead"))
        .drop("_range", "_value", "_start", "_ahead")
    )
