"""Mix the documents of many sources to target weights by weighted fair queueing.

Each source's documents queue in a shuffled order. A document's virtual finish
time is the number of its source's words up to and with it, divided by the
source's weight; taking documents by finish time serves every source in
proportion to its weight at every moment. A source may queue its documents
again; one that has run out leaves its share to the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicnet.llm.common import numbered, running_totals, stored, whole_row, words

WEIGHTS = (3, 1, 2)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, repeats: int) -> DataFrame:
    """(source, source_size, weight, target) from rows of (source, size).

    Sources in code-point order, null last, take the weights in turn. Together
    they get ``share`` times all words; none gets over ``repeats`` times its own
    size, and what it can't take goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("last", F.col("source").isNull())
    placed = running_totals(sources, ["last", "source"], F.lit(1))
    turn = F.get(F.array(*[F.lit(w) for w in weights]), (F.col("before") % len(weights)).cast("int"))
    placed = stored(
        placed.select("source", "source_size", turn.alias("weight"), (F.col("source_size") * repeats).alias("most"))
    )
    total = placed.agg(F.sum("source_size"), F.sum("weight")).first()
    budget, level = share * (total[0] or 0), 0.0
    open_weight, full = total[1] or 0, 0
    while open_weight and (budget - full) / open_weight > level:
        level = (budget - full) / open_weight
        is_full = F.col("most") <= F.col("weight") * level
        full, open_weight = placed.agg(
            F.coalesce(F.sum(F.when(is_full, F.col("most"))), F.lit(0)),
            F.coalesce(F.sum(F.when(~is_full, F.col("weight"))), F.lit(0)),
        ).first()
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.lit(float(level)))
    return stored(placed.select("source", "source_size", "weight", target.alias("target")))


def mix(
    docs: DataFrame,
    text: str = "text",
    source: str = "source",
    order: str = "doc_id",
    keep: list[str] | None = None,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = 1.5,
    repeats: int = 2,
    seed: int = 17,
) -> tuple[DataFrame, DataFrame]:
    """The sized documents, and the mix as an ordered sequence of takes.

    The first has ``doc``, ``row``, ``size`` (words), ``source``, ``source_size``
    and ``target``; the second ``row``, ``take`` (0 for a document's first time),
    ``size`` and ``finish``, cut where the total budget is spent. The shuffle
    hashes ``order`` with ``seed``, so reruns agree. Documents without words have
    size 0 and may be taken, at no cost; rows without a source form one source; repeated rows
    queue separately; an empty table gives two empty results.
    """
    sized = numbered(
        docs.select(
            whole_row(docs, keep),
            docs[source].alias("source"),
            F.xxhash64(F.lit(seed), docs[order]).alias("shuffled"),
            docs[order].alias("id"),
            F.size(words(docs[text])).cast("long").alias("size"),
        )
    )
    sources = source_targets(sized, weights, share, repeats)
    named = sources.withColumnRenamed("source", "named").withColumn("queue", F.monotonically_increasing_id())
    queued = sized.select("source", "row", "shuffled", "id", "size").join(
        stored(named), F.col("source").eqNullSafe(F.col("named"))
    )
    queued = running_totals(queued.drop("source", "named"), ["shuffled", "id", "row"], F.col("size"), ["queue"])
    takes = queued.withColumn("take", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    served = F.col("before") + F.col("size") + F.col("take") * F.col("source_size")
    takes = takes.select("row", "id", "take", "size", (served / F.col("weight")).alias("finish"))
    budget = sources.agg(F.sum("target")).first()[0] or 0.0
    spent = running_totals(takes, ["finish", "id", "take", "row"], F.col("size"))
    taken = spent.where(F.col("before") + F.col("size") <= F.lit(budget)).drop("before", "id")
    sized = sized.join(
        sources.withColumnRenamed("source", "named").drop("weight"), F.col("source").eqNullSafe(F.col("named"))
    )
    return sized.drop("named", "shuffled", "id"), taken
