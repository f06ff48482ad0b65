"""Find benchmark passages in a corpus, and take them or their documents out.

The benchmark's word windows are broadcast as a hash set. Every window of every
document is looked up by its hash; a hit is confirmed word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicnet.llm.common import numbered, stored, whole_row

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words are runs of letters and digits; everything beyond ASCII counts as a letter.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
LETTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
BROADCAST_BYTES = 64 << 20  # of benchmark windows sent to every executor at once


def plain_words(text: Column) -> Column:
    """The text's words in order, A to Z as a to z; none for a null or empty text."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), f"{GAP}+"), "")


def benchmark_windows(items: DataFrame, size: int, item: str = "item_id", text: str = "text") -> DataFrame:
    """(window, items): each different run of ``size`` words, and the items that hold it.

    An item of fewer words is one window; an item without words has none.
    """
    found = items.select(items[item].cast("string").alias("item"), plain_words(items[text]).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    windows = found.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item").alias("items"))


def _hits(rows: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """(row, start, stop, items) of every place where one of the windows stands in the row's ``plain`` words."""
    every = rows.select("row", F.split("plain", " ").alias("words"))
    # The outer form keeps Spark from splitting each text once more, just to test it for words.
    every = every.select("row", "words", F.posexplode_outer("words").alias("start", "word"))
    every = every.select("row", "words", "start", F.explode(F.array(*map(F.lit, lengths))).alias("length"))
    here = F.slice("words", F.col("start") + 1, F.col("length"))
    every = every.select("row", "start", here.alias("here"), F.xxhash64(here).alias("hash"))
    known = F.broadcast(windows.withColumn("hash", F.xxhash64("window")))
    # Equal, but written so that the join's key is the hash alone.
    same = (F.col("here") <= F.col("window")) & (F.col("here") >= F.col("window"))
    found = every.join(known, (every["hash"] == known["hash"]) & same)
    return found.select("row", "start", (F.col("start") + F.size("window")).alias("stop"), "items")


def _spans(hits: DataFrame) -> DataFrame:
    """(row, spans, n_hit): each row's hits, joined where they touch."""
    order = Window.partitionBy("row").orderBy("start", "stop")
    reached = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = hits.select("row", "start", "stop", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int").alias("new"))
    joined = apart.withColumn("span", F.sum("new").over(order)).groupBy("row", "span").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    return joined.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"), F.sum(F.col("stop") - F.col("start")).alias("n_hit")
    )


def find_passages(
    docs: DataFrame, benchmark: DataFrame, size: int = 10, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Every row of ``docs`` as ``doc`` with ``n_words``, ``n_hit``, ``spans`` and ``items``.

    ``spans`` are the ranges of words (from 0, ends exclusive) that lie in a window of the
    benchmark (``item_id``, ``text``), ``n_hit`` counts their words, and ``items`` are the ids of
    the items with such windows, as sorted texts. Null and empty texts have no
    words and no hits, items without an id are found but not named, repeated rows count each time, and an
    empty table gives an empty result. A benchmark too large for one broadcast is looked up part by part.
    """
    rows = docs.select(whole_row(docs, keep), plain_words(docs[text]).alias("words"))
    rows = numbered(rows.select("doc", F.size("words").cast("long").alias("n_words"), F.array_join("words", " ").alias("plain")))
    windows = stored(benchmark_windows(benchmark, size))
    weight = F.octet_length(F.array_join("window", " ")) + 16 * F.size("items") + 64
    known = windows.agg(F.sum(weight).alias("bytes"), F.collect_set(F.size("window")).alias("lengths")).first()
    parts = -(-(known["bytes"] or 0) // BROADCAST_BYTES)
    # Without a benchmark there is nothing to look up.
    hits = rows.select("row", F.lit(0).alias("start"), F.lit(0).alias("stop"), F.array(F.lit("")).alias("items")).limit(0)
    for part in range(parts):
        some = windows.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part)
        hits = hits.unionByName(stored(_hits(rows, some, sorted(known["lengths"]))))
    named = hits.select("row", "items").distinct().groupBy("row").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return (
        rows.drop("plain")
        .join(_spans(hits).join(named, "row"), "row", "left")
        .select(
            "doc",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("spans", F.array().cast("array<struct<start:int,stop:int>>")).alias("spans"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )


def without_passages(text: Column, spans: Column) -> Column:
    """The text without the words in ``spans`` and the gaps before them."""
    words = F.regexp_extract_all(text, F.lit(f"{GAP}*{LETTER}+"), F.lit(0))
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda span: span["stop"]))
    stops = F.concat(F.transform(spans, lambda span: span["start"]), F.array(F.size(words)))
    kept = F.zip_with(starts, stops, lambda start, stop: F.array_join(F.slice(words, start + 1, stop - start), ""))
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(F.array_join(kept, ""), F.regexp_extract(text, f"{GAP}*$", 0)))
