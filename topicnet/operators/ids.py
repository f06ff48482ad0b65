"""Dense ids in sort order without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_ids(df: DataFrame, key: str, id_col: str = "id", partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = 0-based rank of ``key`` (distinct values) in ascending order.

    A global ``row_number()`` window would move every row into a single task.
    Instead the rows are range-partitioned on the key and sorted inside each
    partition; each row takes its position inside its partition, and the
    per-partition row counts (one small row per partition) give the offsets.
    The positions are materialised by a checkpoint before they are reused, so
    the two passes see the same rows in the same places.
    Strings order by their UTF-8 bytes.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        df.repartitionByRange(n, F.col(key))
        .sortWithinPartitions(key)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
        .checkpoint(eager=True)
    )
    sizes = placed.groupBy("_part").agg((F.max("_pos") + 1).alias("_size"))
    # One row per partition: bounded by the partition count, so it is broadcast.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.col("_offset") + F.col("_pos")).cast("int"))
        .drop("_part", "_pos", "_offset")
    )
