"""Chi-squared scoring of co-occurrence edges and the significance filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicnet.functions.stats import chi_square

# Scores at or below this value are taken as chance co-occurrence.
DEFAULT_THRESHOLD = 19.5


def score_edges(edges: DataFrame, vertices: DataFrame, records: int) -> DataFrame:
    """(src, dst, cnt, chi_sq) for every edge; null score when undefined."""
    freq = vertices.select("id", "cnt")
    a = freq.select(F.col("id").alias("src"), F.col("cnt").alias("_ya"))
    b = freq.select(F.col("id").alias("dst"), F.col("cnt").alias("_yb"))
    return (
        edges.select("src", "dst", "cnt")
        .join(a, "src")
        .join(b, "dst")
        .select("src", "dst", "cnt",
                chi_square(F.col("cnt"), F.col("_ya"), F.col("_yb"), F.lit(records)).alias("chi_sq"))
    )


def kept(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Edges whose score is strictly above the threshold."""
    return scored.where(F.col("chi_sq") > F.lit(threshold))


def removed(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Edges with a null score or a score at or below the threshold."""
    return scored.where(F.col("chi_sq").isNull() | (F.col("chi_sq") <= F.lit(threshold)))
