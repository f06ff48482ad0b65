"""Quality rules for documents and for the hosts that they come from.

Each document is tested against a few rules. Failures are summed by host, and
each host's failure rate is shrunk towards the rate of all hosts with a beta
prior fitted to the hosts themselves, so that a host with two documents isn't
judged by two documents. A host that fails far more often than hosts do loses
its other documents as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicnet.llm.common import stored, whole_row, words

WINDOW = 5
NO_SYMBOLS = r"[^#*$%&|<>]+"
RULES = ("short", "repetitive", "symbols")


def _windows(found: Column) -> Column:
    """A hash of every run of five words."""
    runs = F.transform(found, lambda word, i: F.xxhash64(word, *[F.get(found, i + k) for k in range(1, WINDOW)]))
    return F.slice(runs, 1, F.greatest(F.size(found) - WINDOW + 1, F.lit(0)))


def _covered(windows: Column) -> Column:
    """How many words lie in a window that occurs more than once."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

    def repeated(pairs: Column) -> Column:
        def twice(pair: Column, i: Column) -> Column:
            same = [F.coalesce(F.get(pairs, k)["hash"] == pair["hash"], F.lit(False)) for k in (i - 1, i + 1)]
            return same[0] | same[1]

        return F.sort_array(F.transform(F.filter(pairs, twice), lambda pair: pair["at"]))

    # The sorted pairs are bound to a variable, so that they are sorted once.
    starts = F.get(F.transform(F.array(placed), repeated), F.lit(0))
    nothing = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
    total = F.aggregate(
        starts,
        nothing,
        lambda sofar, at: F.struct(
            (sofar["words"] + F.least(F.lit(WINDOW), at - sofar["last"])).alias("words"), at.alias("last")
        ),
    )["words"]
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(total)


def with_counts(docs: DataFrame, text: str = "text", host: str = "source", keep: list[str] | None = None) -> DataFrame:
    """(doc, host, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words), one row per input row."""
    content = F.coalesce(docs[text], F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    found = docs.select(
        whole_row(docs, keep),
        docs[host].alias("host"),
        words(content).alias("words"),
        lines.alias("lines"),
        F.length(F.regexp_replace(content, NO_SYMBOLS, "")).cast("long").alias("n_symbols"),
    )
    found = found.withColumn("windows", _windows(F.col("words")))
    return found.select(
        "doc",
        "host",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _covered(F.col("windows")).cast("long").alias("n_repeat_words"),
    )


def _odds(rate: Column) -> Column:
    return rate / F.greatest(1 - rate, F.lit(1e-12))


def host_rates(counted: DataFrame) -> DataFrame:
    """Per host: its documents and, for each rule, the failure rate shrunk by the hosts' own beta prior, and that of all hosts.

    The prior has the mean and the spread of the hosts' rates, without the part
    of the spread that chance explains. With equal hosts it is strong and every
    host gets the common rate; with hosts far apart each keeps its own.
    """
    hosts = stored(
        counted.groupBy("host").agg(
            F.count(F.lit(1)).alias("n_docs"), *[F.sum(F.col(rule).cast("long")).alias(rule) for rule in RULES]
        )
    )
    rate = {rule: F.col(rule) / F.col("n_docs") for rule in RULES}
    seen = hosts.agg(
        F.avg(1 / F.col("n_docs")).alias("chance"),
        *[F.avg(rate[rule]).alias(f"mean_{rule}") for rule in RULES],
        *[F.var_pop(rate[rule]).alias(f"spread_{rule}") for rule in RULES],
    ).first()
    shrunk = []
    for rule in RULES:
        mean, spread = seen[f"mean_{rule}"] or 0.0, seen[f"spread_{rule}"] or 0.0
        even = mean * (1 - mean)
        between = max(spread - even * (seen["chance"] or 0.0), even * 1e-4, 1e-12)
        strength = max(even / between - 1, 0.0)
        shrunk.append(((F.col(rule) + mean * strength) / (F.col("n_docs") + strength)).alias(f"{rule}_rate"))
        shrunk.append(F.lit(mean).alias(f"common_{rule}_rate"))
    return hosts.select("host", "n_docs", *shrunk)


def judge(
    docs: DataFrame,
    text: str = "text",
    host: str = "source",
    keep: list[str] | None = None,
    min_words: int = 10,
    max_repeated: int = 20,
    max_host_odds: float = 2.0,
    least_host_rate: float = 0.2,
) -> DataFrame:
    """Every input row as ``doc`` with its counts, ``base_failed``, ``host_rate``, ``host_failed`` and ``kept``.

    A document fails with fewer than ``min_words`` words, or with over
    ``max_repeated`` percent of its words in repeated windows. A host fails if,
    by any rule, its shrunk failure rate is over ``least_host_rate`` and the odds
    of failure are over ``max_host_odds`` times those of all hosts. ``host_rate``
    is the highest of its shrunk rates. Where all hosts are alike, none fails. Documents
    full of symbols count against their host only. Null and empty texts have no
    words and fail; rows without a host are judged together as one host; repeated
    rows count each time; an empty table gives an empty result.
    """
    counted = with_counts(docs, text, host, keep)
    short = F.col("n_words") < min_words
    repetitive = 100 * F.col("n_repeat_words") > max_repeated * F.col("n_words")
    judged = stored(
        counted.withColumns(
            {"short": short, "repetitive": repetitive, "symbols": F.col("n_symbols") > F.col("n_words")}
        )
    )
    rates = {rule: F.col(f"{rule}_rate") for rule in RULES}
    bad = [
        (rate > least_host_rate) & (_odds(rate) > max_host_odds * _odds(F.col(f"common_{rule}_rate"))) for rule, rate in rates.items()
    ]
    hosts = host_rates(judged).select(
        F.col("host").alias("judged_host"), F.greatest(*rates.values()).alias("host_rate"), F.greatest(*bad).alias("host_failed")
    )
    hosts = stored(hosts)
    failed = F.col("short") | F.col("repetitive")
    return (
        judged.join(hosts, F.col("host").eqNullSafe(F.col("judged_host")))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & ~F.col("host_failed"))
        .drop("judged_host", *RULES)
    )
