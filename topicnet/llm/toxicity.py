"""Score texts for toxicity with two Kneser-Ney models, one of toxic and one of ordinary texts.

The models spell each word letter by letter, from up to six letters before and
the word's start. So stems of abusive words stand out whatever their endings, in
any language. Both models lean on a third one, of all documents, which backs off
to shorter contexts by how many different letters precede them; what one class
has rarely seen thus favours neither. A word's evidence is the whole difference
of its two log-likelihoods. A text's score adds up its words, the strongest
first and each next one at half the weight, so ordinary words of a long text
do not drown a few abusive ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicnet.llm.common import stored, whole_row

BEFORE = 6  # letters before each letter
DISCOUNT = 0.75
STRENGTH = 20.0  # how many observations the model of all documents weighs in each context of a class
SPACE = 32
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(BEFORE, -1, -1)], np.uint64)
KINDS = (np.uint64, np.float32, np.uint64, np.float32)  # of a model's arrays
COUNTS = ("toxic", "ordinary", "documents")


def _words(text: str | None) -> set[str]:
    return set((text or "").lower().split())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each word occurs; ``toxic`` is null for texts that stand for all documents."""
    for batch in batches:
        found = {True: Counter(), False: Counter(), None: Counter()}
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            found[toxic].update(_words(text))
        for kind, counter in found.items():
            counts = np.fromiter(counter.values(), np.int64, len(counter))
            columns = [pa.array(counts * (kind is k)) for k in (True, False, None)]
            yield pa.RecordBatch.from_arrays([pa.array(list(counter), pa.string()), *columns], ["word", *COUNTS])


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each letter of each word, and the space that ends it, with the letters before."""
    for batch in batches:
        words = batch.column("word").to_pylist()
        runs = [text[i : i + BEFORE + 1] for w in words for text in (" " * BEFORE + w + " ",) for i in range(len(w) + 1)]
        times = [len(w) + 1 for w in words]
        counts = [pa.array(np.repeat(batch.column(name).to_numpy(), times)) for name in COUNTS]
        yield pa.RecordBatch.from_arrays([pa.array(runs, pa.string()), *counts], ["run", *COUNTS])


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _keys(letters: np.ndarray, before: int) -> tuple[np.ndarray, np.ndarray]:
    """Of rows of letters: a hash of the last one with ``before`` letters before it, and the hash without it."""
    context = np.zeros(len(letters), np.uint64)
    for k in range(BEFORE - before, BEFORE):
        context += letters[:, k].astype(np.uint64) * _FACTORS[k]
    return context + letters[:, BEFORE].astype(np.uint64) * _FACTORS[BEFORE], context


def letter_models(letters: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """For each number of letters before, none first: (runs, their differences, contexts, their differences).

    ``letters`` has a row for each run; ``counts`` its texts: toxic, ordinary and all. A difference is that of the
    letter's log-likelihoods in the two classes; a context's holds for letters that no class has seen in it.
    """
    levels = []
    for before in range(BEFORE, -1, -1):
        runs, first, place = np.unique(_keys(letters, before)[0], return_index=True, return_inverse=True)
        if before < BEFORE:
            # A shorter run counts the different letters before it, but one from the word's start has none.
            whole = letters[:, BEFORE - before] == SPACE if before else np.zeros(len(letters), bool)
            counts = np.where(whole[:, None], counts, counts > 0)
        counts = np.stack([np.bincount(place, c, len(runs)) for c in counts.T], axis=1)
        letters = letters[first]
        levels.append((runs, letters, counts))
    models, shared, shorter = [], None, None
    for before, (runs, letters, counts) in enumerate(reversed(levels)):
        contexts, place = np.unique(_keys(letters, before)[1], return_inverse=True)
        total = np.stack([np.bincount(place, c, len(contexts)) for c in counts.T], axis=1)
        kinds = np.stack([np.bincount(place, c > 0, len(contexts)) for c in counts.T], axis=1)
        lower = shared[np.searchsorted(shorter, _keys(letters, before - 1)[0])] if before else np.full(len(runs), 1 / len(runs))
        known = np.maximum(counts - DISCOUNT, 0)
        shared = (known[:, 2] + DISCOUNT * kinds[place, 2] * lower) / total[place, 2]
        shorter = runs
        left = (STRENGTH + DISCOUNT * kinds[:, :2]) / (total[:, :2] + STRENGTH)
        likelihood = np.log(known[:, :2] / (total[place, :2] + STRENGTH) + left[place] * shared[:, None])
        seen, met = (counts[:, :2] > 0).any(axis=1), (total[:, :2] > 0).any(axis=1)
        left = np.log(left[met])
        models.append((runs[seen], (likelihood[:, 0] - likelihood[:, 1])[seen], contexts[met], left[:, 0] - left[:, 1]))
    return models


def _built(runs: DataFrame) -> list[tuple[np.ndarray, ...]] | None:
    """The models from counted runs, or None without any.

    One task builds them, as each level needs the next shorter one. Their size is that of the different runs of letters in labelled texts. The driver
    gets the finished differences, not the counts.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, counts = [], []
        for batch in batches:
            letters.append(_codes("".join(batch.column("run").to_pylist())).reshape(-1, BEFORE + 1))
            counts.append(np.stack([batch.column(name).to_numpy() for name in COUNTS], axis=1))
        if sum(map(len, letters)):
            letters, counts = np.concatenate(letters), np.concatenate(counts)
            for before, model in enumerate(letter_models(letters, counts)):
                for part, (kind, values) in enumerate(zip(KINDS, model)):
                    for start in range(0, len(values), 1 << 20):
                        found = [before, part, start, values[start : start + (1 << 20)].astype(kind).tobytes()]
                        yield pa.RecordBatch.from_arrays([pa.array([value]) for value in found], ["before", "part", "start", "found"])

    found = runs.repartition(1).mapInArrow(build, "before long, part long, start long, found binary")
    parts = [[[] for _ in KINDS] for _ in range(BEFORE + 1)]
    for before, part, start, values in found.toLocalIterator():
        parts[before][part].append((start, values))
    models = [tuple(np.frombuffer(b"".join(v for _, v in sorted(p)), kind) for kind, p in zip(KINDS, level)) for level in parts]
    return models if len(models[0][0]) else None


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


def word_evidence(words: list[str], models: list[tuple[np.ndarray, ...]]) -> np.ndarray:
    """The difference of each word's log-likelihoods; each letter is judged in the longest context that a class has seen."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    letters = _codes("".join(" " * BEFORE + word + " " for word in words))
    owner = np.repeat(np.arange(len(words)), lengths)
    letters = np.lib.stride_tricks.sliding_window_view(letters, BEFORE + 1)[np.arange(len(owner)) + BEFORE * owner]
    evidence = np.zeros(len(words))
    for before in range(BEFORE, -1, -1):
        runs, differences, contexts, left = models[before]
        keys, context = _keys(letters, before)
        at, known = _find(contexts, context)
        place, seen = _find(runs, keys)
        found = np.where(seen, differences[place], left[at])
        evidence += np.bincount(owner[known], found[known], len(words))
        letters, owner = letters[~known], owner[~known]
        if not len(owner):
            break
    return evidence


def _evidence(text: Column, models: list[tuple[np.ndarray, ...]]) -> Column:
    """The evidence of each text's words, halved from one to the next weaker one."""

    @F.arrow_udf("double")
    def evidence(texts: pa.Array) -> pa.Array:
        known, out = {}, []
        for start in range(0, len(texts), 500):
            found = [_words(text) for text in texts[start : start + 500].to_pylist()]
            new = list(set().union(*found).difference(known))
            if new:
                known.update(zip(new, word_evidence(new, models).tolist()))
            for words in found:
                values = np.sort(np.fromiter(map(known.get, words), float, len(words)))[::-1]
                out.append(float(values @ 0.5 ** np.arange(len(values))))
            if len(known) > 1_000_000:
                known = {}
        return pa.array(out, pa.float64())

    return evidence(text)


def best_cut(evidence: np.ndarray, toxic: np.ndarray) -> float:
    """The value that separates the classes with the fewest errors, in the middle of its gap."""
    order = np.argsort(evidence, kind="stable")
    evidence, toxic = evidence[order], toxic[order]
    errors = np.append(0, np.cumsum(toxic)) + np.append(np.cumsum((~toxic)[::-1])[::-1], 0)
    edges = np.concatenate([[evidence[0]], evidence, [evidence[-1] + 1e-3]])
    gaps = edges[1:] - edges[:-1]
    errors = np.where(gaps > 0, errors, len(toxic) + 1)
    best = int(errors.argmin())
    return float((edges[best] + edges[best + 1]) / 2)


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    order: str = "doc_id",
    keep: list[str] | None = None,
) -> DataFrame:
    """Every input row as ``doc`` with ``score``, 0 to 1; 0.5 and more means toxic.

    ``labels`` has (``order``, ``toxic``) with 0 or 1 for documents to learn from. All of
    them are used: three quarters, by a hash of the text, train the models of the two classes, the rest set the score that
    means 0.5, as a model can't be judged on texts it has learned. Copies among them count once. The model that both lean on counts the words of all documents.
    Without examples of both classes every text scores 0. Null and empty texts have no evidence and
    score lowest; repeated rows score alike; an empty table gives an empty result.
    """
    labels = labels.select(F.col(order).alias("_id"), (F.col("toxic") == 1).alias("toxic")).where("toxic is not null")
    known = docs.select(docs[order].alias("_id"), docs[text].alias("text")).join(labels, "_id")
    known = known.where("text is not null").dropDuplicates(["text"])
    known = stored(known.select("text", "toxic", F.pmod(F.xxhash64("text"), F.lit(4)).alias("place")))
    none = docs.select(whole_row(docs, keep), F.lit(0.0).alias("score"))
    classes = {r.toxic for r in known.where("place > 0").select("toxic").distinct().collect()}
    if len(classes) < 2:
        return none
    texts = known.where("place > 0").select("text", "toxic")
    texts = texts.union(docs.select(docs[text].alias("text"), F.lit(None).cast("boolean").alias("toxic")))
    sums = [F.sum(name).alias(name) for name in COUNTS]
    columns = "toxic long, ordinary long, documents long"
    words = texts.mapInArrow(_count_words, f"word string, {columns}").groupBy("word").agg(*sums)
    runs = stored(words.mapInArrow(_count_runs, f"run string, {columns}").groupBy("run").agg(*sums))
    # Only contexts that the labelled texts hold can tell the classes apart.
    runs = runs.withColumn("context", F.substring("run", 1, BEFORE))
    contexts = runs.where("toxic + ordinary > 0").select("context").distinct()
    models = _built(runs.join(contexts, "context", "left_semi").select("run", *COUNTS))
    if models is None:
        return none
    tested = known.where("place = 0").select(_evidence(F.col("text"), models).alias("e"), "toxic").toArrow()
    evidence, is_toxic = tested["e"].to_numpy(), tested["toxic"].to_numpy().astype(bool)
    if not is_toxic.any() or is_toxic.all():
        return none
    cut = max(best_cut(evidence, is_toxic), 1e-6)
    away = (_evidence(docs[text], models) - F.lit(cut)) / F.lit(cut)
    return docs.select(whole_row(docs, keep), (1 / (1 + F.exp(-4 * away))).alias("score"))
