"""Judge web addresses by rules, and those without a rule by their wording.

Rules name a host and a path and cover the host's subdomains. The addresses
that rules decide are the labelled examples from which gradient-boosted trees
learn what blocked addresses look like; the trees judge all others.

Rules often speak of a suffix as a whole. So that the trees learn what sets
blocked addresses apart within a suffix, and not which suffixes have rules,
both kinds of examples weigh the same in each suffix.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicnet.llm.common import stored, whole_row

RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
FEATURES = ("length", "host_length", "depth", "labels", "digits", "entropy", "parameters", "suffix_urls", "suffix_hosts", "section_blocked")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rule_for(host: Column, path: Column, rules: tuple[tuple[str, str], ...], field: int) -> Column:
    """The text (field 0) or action (field 1) of the longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[0])):
        rule_host, _, rule_path = rule[0].partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(f"/{rule_path}")
        found = F.when(fits, F.lit(rule[field])).otherwise(found)
    return found


def _share(url: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(url, pattern, "")) / F.greatest(F.length(url), F.lit(1))


def _entropy(url: Column) -> Column:
    """Bits per character by the address's own letter frequencies."""
    letters = F.split(url, "")

    def part(letter: Column) -> Column:
        p = (F.length(url) - F.length(F.replace(url, letter, F.lit("")))) / F.greatest(F.length(url), F.lit(1))
        return F.when(p > 0, -p * F.log2(p)).otherwise(0.0)

    return F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, letter: total + part(letter))


def learning_examples(rows: DataFrame, share: float, seed: int) -> DataFrame:
    """A share of the different addresses that rules decide, with ``label``, ``weight`` and ``fold``, half of the hosts each.

    Examples of a suffix that has only one kind are left out, unless no suffix has both.
    """
    chosen = F.pmod(F.xxhash64(F.lit(seed), "url"), F.lit(1_000_000)) < share * 1_000_000
    found = rows.where(F.col("action").isNotNull() & chosen).dropDuplicates(["url"])
    found = found.withColumns(
        {"label": (F.col("action") == "block").cast("double"), "fold": F.pmod(F.xxhash64(F.lit(seed), "host"), F.lit(2))}
    )
    found = stored(found)
    kinds = found.groupBy("suffix").agg(F.sum("label").alias("blocked"), F.sum(1 - F.col("label")).alias("allowed"))
    own = F.when(F.col("label") == 1, F.col("blocked")).otherwise(F.col("allowed"))
    weighed = found.join(kinds, "suffix").withColumn("weight", F.least("blocked", "allowed") / own).drop("blocked", "allowed")
    balanced = stored(weighed.where("weight > 0"))
    return found.withColumn("weight", F.lit(1.0)) if balanced.isEmpty() else balanced


def with_sections(rows: DataFrame, examples: DataFrame, fold: Column) -> DataFrame:
    """Add ``section_blocked``: the blocked share of the examples whose path begins with the same part, drawn towards a half.

    Rows with a ``fold`` of 0 or 1 are compared with the other fold's examples only, so that no example describes itself.
    """
    sums = []
    for part in (0, 1):
        weight = F.when(F.col("fold") == part, F.col("weight")).otherwise(0.0)
        sums += [F.sum(weight * F.col("label")).alias(f"blocked{part}"), F.sum(weight).alias(f"all{part}")]
    sections = examples.groupBy("section").agg(*sums)

    def seen(name: str) -> Column:
        first, second = (F.coalesce(f"{name}{part}", F.lit(0.0)) for part in (0, 1))
        return F.when(fold == 0, second).when(fold == 1, first).otherwise(first + second)

    # At most one short row for each example.
    joined = rows.join(F.broadcast(sections), "section", "left")
    joined = joined.withColumn("section_blocked", (seen("blocked") + 1) / (seen("all") + 2))
    return joined.drop("blocked0", "blocked1", "all0", "all1")


def judge_urls(
    pages: DataFrame,
    url: str = "url",
    keep: list[str] | None = None,
    rules: tuple[tuple[str, str], ...] = RULES,
    max_examples: int = 200_000,
    trees: int = 10,
    seed: int = 17,
) -> DataFrame:
    """Every input row as ``doc`` with ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    The longest fitting rule decides. Without one, the trees do; they learn from
    at most about ``max_examples`` of the addresses that rules decide, chosen by hash.
    Where rules give no example of one kind, everything undecided is allowed.
    Null addresses and those without ``://`` have an empty host and path; repeated
    rows count each time; an empty table gives an empty result.
    """
    address = F.coalesce(pages[url], F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    rows = pages.select(
        whole_row(pages, keep),
        address.alias("url"),
        F.translate(F.regexp_extract(address, parts, 1), UPPER, LOWER).alias("host"),
        F.regexp_extract(address, parts, 2).alias("path"),
    )
    host, path = F.col("host"), F.col("path")
    rows = stored(
        rows.select(
            "*",
            rule_for(host, path, rules, 0).alias("rule"),
            rule_for(host, path, rules, 1).alias("action"),
            F.substring_index(host, ".", -1).alias("suffix"),
            F.xxhash64(F.regexp_extract(path, "^/([^/]*)", 1)).alias("section"),
            F.length("url").alias("length"),
            F.length("host").alias("host_length"),
            F.length(F.regexp_replace(path, "[^/]+", "")).alias("depth"),
            F.size(F.split(host, r"\.")).alias("labels"),
            _share(F.col("url"), "[^0-9]+").alias("digits"),
            _entropy(F.col("url")).alias("entropy"),
            F.length(F.regexp_replace("url", "[^=]+", "")).alias("parameters"),
        )
    )
    suffixes = rows.groupBy("suffix").agg(
        F.log1p(F.count(F.lit(1))).alias("suffix_urls"), F.log1p(F.approx_count_distinct("host")).alias("suffix_hosts")
    )
    labelled = rows.groupBy("action").count().where("action is not null").collect()
    if len(labelled) < 2:
        verdict, judged = F.lit("allow"), rows.withColumn("block_score", F.lit(0.0))
    else:
        described = rows.join(stored(suffixes), "suffix")
        examples = learning_examples(described, max_examples / sum(row["count"] for row in labelled), seed)
        features = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        learned = features.transform(with_sections(examples, examples, F.col("fold"))).select("features", "label", "weight")
        model = GBTClassifier(maxIter=trees, maxDepth=4, seed=seed, weightCol="weight").fit(learned)
        judged = model.transform(features.transform(with_sections(described, examples, F.lit(None))))
        judged = judged.withColumn("block_score", vector_to_array("probability")[1])
        verdict = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return judged.select("doc", "host", "path", "rule", F.coalesce("action", verdict).alias("verdict"), "block_score")
