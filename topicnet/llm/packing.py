"""Batches of documents with little padding.

Documents are sorted into length buckets and padded to their bucket's length.
A histogram of all lengths, small at any corpus size, is gathered, and dynamic
programming finds the bucket bounds with the least padding overall. Inside each
bucket, batches take as many documents as a word budget allows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicnet.llm.common import numbered, running_totals, whole_row, words


def _bin(length: Column) -> Column:
    """Lengths up to 127 alone, longer ones with others that share their seven leading bits."""
    cut = F.greatest(F.length(F.bin(length)) - 7, F.lit(0))
    return length - length % F.pow(F.lit(2), cut).cast("long")


def bucket_bounds(counts: np.ndarray, totals: np.ndarray, longest: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least padding.

    The arrays hold each bin's number of documents, their summed length and the greatest length, bins ascending.
    """
    n = len(counts)
    if not n:
        return []
    docs, tokens = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(totals))
    # padding[i, j]: of a bucket with bins i to j
    padding = longest[None, :] * (docs[None, 1:] - docs[:-1, None]) - (tokens[None, 1:] - tokens[:-1, None])
    padding = np.where(np.arange(n)[:, None] <= np.arange(n)[None, :], padding.astype(float), np.inf)
    best, starts = padding[0], [np.zeros(n, int)]
    for _ in range(1, min(buckets, n)):
        through = np.append(np.inf, best[:-1])[:, None] + padding
        start = through.argmin(axis=0)
        value = through[start, np.arange(n)]
        better = value < best
        starts.append(np.where(better, start, -1))
        best = np.where(better, value, best)
    bounds, end, k = [], n - 1, len(starts) - 1
    while end >= 0:
        while starts[k][end] < 0:
            k -= 1
        bounds.append(int(longest[end]))
        end, k = int(starts[k][end]) - 1, k - 1
    return bounds[::-1]


def pack(
    docs: DataFrame,
    text: str = "text",
    order: str = "doc_id",
    keep: list[str] | None = None,
    buckets: int = 16,
    budget: int = 65_536,
    seed: int = 17,
) -> DataFrame:
    """Every input row as ``doc`` with ``length``, ``bucket``, ``padded``, ``batch`` and ``slot``.

    ``length`` counts the words and an end mark. A batch is one of its bucket's, numbered from 0, and
    holds ``budget`` divided by ``padded`` documents, one at least: a document
    above the budget makes a batch alone. Inside a bucket, documents are shuffled by a hash of ``order``.
    Null and empty texts have length 1; repeated rows are packed each time; an
    empty table gives an empty result.
    """
    rows = numbered(
        docs.select(
            whole_row(docs, keep),
            docs[order].alias("id"),
            F.xxhash64(F.lit(seed), docs[order]).alias("shuffled"),
            (F.size(words(docs[text])) + 1).cast("long").alias("length"),
        )
    )
    found = (
        rows.groupBy(_bin(F.col("length")).alias("bin"))
        .agg(F.count(F.lit(1)).alias("docs"), F.sum("length").alias("tokens"), F.max("length").alias("longest"))
        .orderBy("bin")
        .collect()
    )
    columns = (np.array([row[name] for row in found], np.int64) for name in ("docs", "tokens", "longest"))
    bounds = bucket_bounds(*columns, buckets) or [1]
    bucket = sum((F.col("length") > bound).cast("int") for bound in bounds)
    padded = F.get(F.array(*[F.lit(bound).cast("long") for bound in bounds]), F.col("bucket"))
    placed = running_totals(rows.withColumn("bucket", bucket), ["shuffled", "id", "row"], F.lit(1), ["bucket"])
    fits = F.greatest(F.floor(F.lit(budget) / F.col("padded")), F.lit(1))
    return placed.withColumn("padded", padded).select(
        "doc",
        "length",
        "bucket",
        "padded",
        F.floor(F.col("before") / fits).alias("batch"),
        (F.col("before") % fits).alias("slot"),
    )
