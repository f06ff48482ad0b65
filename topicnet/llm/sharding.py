"""Deal documents to shards of nearly equal bytes, copies of one text together.

Copies of a text form a group that can't be divided. Karmarkar-Karp
differencing takes the two partial partitions with the largest spread and joins
them in opposite order, the heaviest part with the lightest, until one is left.
It balances much more tightly than placing groups one by one.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicnet.llm.common import numbered, running_totals, whole_row


def differencing(weights: list[int], parts: int) -> list[int]:
    """The part (0 to ``parts`` - 1) of each weight, so that the parts' sums are nearly equal."""
    # A partial partition lists its parts by weight; members form a tree of pairs.
    heap = [(-w, i, [(0, None)] * (parts - 1) + [(w, i)]) for i, w in enumerate(weights)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, first, heavy = heapq.heappop(heap)
        _, _, light = heapq.heappop(heap)
        joined = sorted(((a + b, (x, y)) for (a, x), (b, y) in zip(heavy, reversed(light))), key=lambda part: part[0])
        least = joined[0][0]
        heapq.heappush(heap, (least - joined[-1][0], first, [(w - least, members) for w, members in joined]))
    placed = [0] * len(weights)
    for part, (_, members) in enumerate(heap[0][2] if heap else []):
        left = [members]
        while left:
            item = left.pop()
            if isinstance(item, tuple):
                left.extend(item)
            elif item is not None:
                placed[item] = part
    return placed


def shard(
    docs: DataFrame,
    shards: int = 40,
    text: str = "text",
    order: str = "doc_id",
    keep: list[str] | None = None,
    overhead: int = 16,
    detail: int = 64,
) -> DataFrame:
    """Every input row as ``doc`` with ``size``, ``text_crc32``, ``shard`` and ``slot``.

    A row's size is its text's UTF-8 bytes plus ``overhead``. Groups of copies
    above a ``detail``-th of a shard are placed one by one; there are at most
    ``shards * detail`` of them. All others are dealt by hash into as many
    bundles, which are placed like groups. So the plan made on the driver has the same bound
    at any input size. A group above a shard's share fills a shard of its own.
    Null and empty texts are copies of one another; repeated rows are copies;
    an empty table gives an empty result. Slots count from 0 in each shard, by
    ``order``.
    """
    content = F.encode(F.coalesce(docs[text], F.lit("")), "UTF-8")
    rows = numbered(
        docs.select(
            whole_row(docs, keep),
            docs[order].alias("id"),
            (F.octet_length(content) + overhead).cast("long").alias("size"),
            F.crc32(content).alias("text_crc32"),
            F.xxhash64(content).alias("copies"),
        )
    )
    bundles = shards * detail
    unit = (rows.agg(F.sum("size")).first()[0] or 0) / bundles
    groups = rows.groupBy("copies").agg(F.sum("size").alias("size"))
    large = F.col("size") > unit
    items = (
        groups.select(
            large.alias("large"),
            F.when(large, F.col("copies")).otherwise(F.pmod("copies", F.lit(bundles))).alias("item"),
            "size",
        )
        .groupBy("large", "item")
        .agg(F.sum("size").alias("size"))
        .orderBy("large", "item")
        .collect()
    )
    placed = differencing([row["size"] for row in items], shards)
    plan = docs.sparkSession.createDataFrame(
        [(row["large"], row["item"], part) for row, part in zip(items, placed)], "large boolean, item long, part int"
    )
    alone = plan.where("large").select(F.col("item").alias("copies"), F.col("part").alias("own_part"))
    bundled = plan.where("not large").select(F.col("item").alias("bundle"), F.col("part").alias("bundle_part"))
    dealt = (
        rows.join(F.broadcast(alone), "copies", "left")
        .withColumn("bundle", F.pmod("copies", F.lit(bundles)))
        .join(F.broadcast(bundled), "bundle", "left")
        .withColumn("shard", F.coalesce("own_part", "bundle_part"))
        .drop("copies", "bundle", "own_part", "bundle_part")
    )
    return running_totals(dealt, ["id", "row"], F.lit(1), ["shard"]).withColumnRenamed("before", "slot").drop("id", "row")
