"""Iterative message passing along directed edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def average_path(vertices: DataFrame, edges: DataFrame, store, rounds: int = 10) -> DataFrame:
    """(id, avg_path) after ``rounds`` rounds of average-path message passing.

    Every vertex starts at 0. In each round a vertex with in-edges takes the
    mean, over its in-edges ``s -> v`` (one message per edge, loops included),
    of ``1 + value(s)`` from the previous round; a vertex without in-edges
    takes 0. Messages are averaged with a partial aggregate, so a vertex with
    many in-edges is combined before the shuffle. Each round is stored, and a
    stopped run continues from the last completed one.
    """
    ids = vertices.select("id")
    arcs = edges.select("src", "dst")
    resumed = store.last()
    if resumed is None:
        k, values = 0, store.save(0, ids.select("id", F.lit(0.0).alias("value")))
    else:
        k, values = resumed
    while k < rounds:
        k += 1
        incoming = (
            arcs.join(values.select(F.col("id").alias("src"), "value"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.avg(F.col("value") + F.lit(1.0)).alias("next"))
        )
        found = ids.join(incoming, "id", "left").select("id", F.coalesce("next", F.lit(0.0)).alias("value"))
        values = store.save(k, found)
    return values.select("id", F.col("value").alias("avg_path"))
