"""Typed summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summary(df: DataFrame, col: str, integral: bool = True) -> DataFrame:
    """One row: n, mean, sample stddev (null when n < 2), min, max of ``col``."""
    kind = "long" if integral else "double"
    return df.agg(
        F.count(F.col(col)).alias("n"),
        F.avg(F.col(col)).cast("double").alias("mean"),
        F.when(F.count(F.col(col)) >= 2, F.stddev_samp(F.col(col))).cast("double").alias("stddev"),
        F.min(F.col(col)).cast(kind).alias("min"),
        F.max(F.col(col)).cast(kind).alias("max"),
    )


def distribution_summary(dist: DataFrame, value: str) -> DataFrame:
    """Two rows (measure = ``value`` and 'cnt') summarising a distribution table."""
    first = summary(dist, value).select(F.lit(value).alias("measure"), "*")
    second = summary(dist, "cnt").select(F.lit("cnt").alias("measure"), "*")
    return first.unionByName(second)
