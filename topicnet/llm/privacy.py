"""Find personal data, and the terms that would give it away.

Addresses and numbers are found by pattern. A term that stands beside one of
them again and again, and seldom anywhere else in the corpus, reveals it even
after the value itself is gone. The same holds for values that belong together,
like the addresses of one mail domain or the numbers of one office, which recur
where a single value doesn't. How much a term reveals is measured as information:
the pointwise mutual information of term and value, as a share of the
information in the value. Terms above a share are hidden wherever they stand.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicnet.llm.common import numbered, stored, whole_row

KINDS = ("email", "ip", "card", "phone", "term")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9][0-9.]*")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = re.compile(r"[^\W_]+")
NOT_IN_TERMS = r"[^\p{L}\p{N}]+"
BESIDE = 80  # characters on each side of a value in which terms count as beside it

SPAN = "struct<kind: string, start: int, end: int>"
SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
BESIDE_TERM = "struct<value: bigint, context: bigint, term: string>"


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        # The part before the @ ends right there; strip finds its start in one pass.
        run = text[end:at]
        start = end + len(run.rstrip(LOCAL_PART))
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every value that has its kind's form, by start and then kind."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for run in DOTTED.finditer(text):
        for m in IP.finditer(text, run.start(), run.end()):
            parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
            if all(len(part) <= 3 and int(part) <= 255 for part in parts):
                found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= sum(c in "0123456789" for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return [(start, end, KINDS[kind]) for start, kind, end in sorted(found)]


def _number(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _names(kind: str, value: str) -> tuple[str, str]:
    """The value itself and what it shares with its neighbours: the mail domain, the network, or all but the last four digits."""
    if kind == "email":
        return value, "@" + value.rpartition("@")[2]
    if kind == "ip":
        return value, value.rpartition(".")[0] + "."
    digits = "".join(c for c in value if c in "0123456789")
    return f"{kind} {digits}", f"{kind} {digits[:-4]}-"


class _Outside:
    """Tells whether a place in a text is free of values."""

    def __init__(self, spans: list[tuple[int, int]]):
        # Spans go by their start, so the furthest end so far tells whether any of them reaches a place.
        self.starts, self.reached = [start for start, _ in spans], list(accumulate((end for _, end in spans), max))

    def __call__(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return not (before and self.reached[before - 1] > start)


def _beside(text: str, spans: list[tuple[int, int, str]]) -> list[dict]:
    """The different whole terms beside each value and each group of values, without those inside any value.

    However often a text holds a value, it is one context of it: the terms beside the first.
    """
    outside, contexts, out = _Outside([(start, end) for start, end, _ in spans]), {}, {}
    for start, end, kind in spans:
        terms = []
        for left, right in ((max(start - BESIDE, 0), start), (end, min(end + BESIDE, len(text)))):
            for m in TERM.finditer(text, left, right):
                cut = m.start() == left > 0 and text[left - 1].isalnum() or m.end() == right < len(text) and text[right].isalnum()
                if not cut and outside(m.start(), m.end()):
                    terms.append(m[0].lower())
        for name in _names(kind, text[start:end].lower()):
            if name not in contexts:
                contexts[name] = (_number(name), _number(" ".join(terms)))
            out.update(dict.fromkeys((*contexts[name], term) for term in terms))
    return [{"value": value, "context": context, "term": term} for value, context, term in out]


def _found(texts: pa.Array) -> pa.Array:
    out = []
    for text in texts.to_pylist():
        spans = base_spans(text or "")
        base = [{"kind": kind, "start": start, "end": end} for start, end, kind in spans]
        out.append({"base": base, "beside": _beside(text or "", spans)})
    term = {"value": pa.int64(), "context": pa.int64(), "term": pa.string()}
    return pa.array(out, pa.struct({"base": pa.list_(SPAN_TYPE), "beside": pa.list_(pa.struct(term))}))


def _marked(texts: pa.Array, bases: pa.Array, terms: pa.Array) -> pa.Array:
    """Every occurrence of the given terms outside the values."""
    out = []
    for text, base, wanted in zip(texts.to_pylist(), bases.to_pylist(), map(set, terms.to_pylist())):
        outside = _Outside([(span["start"], span["end"]) for span in base])
        places = [m.span() for m in TERM.finditer(text) if m[0].lower() in wanted and outside(*m.span())]
        out.append([{"kind": "term", "start": start, "end": end} for start, end in places])
    return pa.array(out, pa.list_(SPAN_TYPE))


def revealing_terms(texts: DataFrame, beside: DataFrame, min_contexts: int, share: float) -> DataFrame:
    """(row, terms): the terms in each row's text that give away at least ``share`` of the information in some value.

    ``texts`` has (row, content). Contexts that read the same, as in copies of a document, count once. A
    term's frequency is the number of documents with it, over the whole corpus.
    """
    total = F.lit(float(max(texts.count(), 2)))

    def reveals(documents: str) -> Column:
        often = F.greatest(documents, "contexts")
        shared = F.log(F.col("contexts") * total / (F.col("value_contexts") * often))
        information = F.log(total / F.col("value_contexts"))
        return (information > 0) & (shared >= share * information)

    values = beside.groupBy("value").agg(F.countDistinct("context").alias("value_contexts"))
    pairs = beside.groupBy("value", "term").agg(F.countDistinct("context").alias("contexts"))
    pairs = pairs.where(F.col("contexts") >= min_contexts).join(values, "value")
    # A term is in at least as many documents as have it beside any value; this rules out common words early.
    near = beside.groupBy("term").agg(F.countDistinct("row").alias("near_documents"))
    pairs = stored(pairs.join(near, "term").where(reveals("near_documents")))
    terms = F.array_distinct(F.split(F.lower("content"), NOT_IN_TERMS))
    named = stored(texts.select("row", F.explode(terms).alias("term")).join(pairs.select("term").distinct(), "term"))
    found = named.groupBy("term").agg(F.count(F.lit(1)).alias("documents"))
    revealing = pairs.join(found, "term").where(reveals("documents")).select("term").distinct()
    return named.join(revealing, "term").groupBy("row").agg(F.collect_set("term").alias("revealing"))


def find_personal_data(
    docs: DataFrame, text: str = "text", keep: list[str] | None = None, min_contexts: int = 5, share: float = 0.9
) -> DataFrame:
    """Every input row as ``doc`` with ``base``, its values by pattern, and ``terms``, the terms that reveal one.

    Both are arrays of (kind, start, end) in code points, ``end`` exclusive. A
    term needs ``min_contexts`` different contexts beside a value or a group of values; then it is marked in all
    documents, also in those without the value. Null and
    empty texts have neither; repeated rows are each searched but
    add no evidence; an empty table gives an empty result.
    """
    find = F.arrow_udf(_found, f"struct<base: array<{SPAN}>, beside: array<{BESIDE_TERM}>>")
    mark = F.arrow_udf(_marked, f"array<{SPAN}>")
    found = docs.select(whole_row(docs, keep), docs[text].alias("content"), find(docs[text]).alias("found"))
    if keep is None or text in keep:  # the text is stored once
        rows = numbered(found.select("doc", "found.*")).withColumn("content", F.col("doc")[text])
    else:
        rows = numbered(found.select("doc", "content", "found.*"))
    beside = rows.select("row", F.explode("beside").alias("near")).select("row", "near.*")
    revealing = stored(revealing_terms(rows.select("row", "content"), beside, min_contexts, share))
    terms = rows.select("row", "content", "base").join(revealing, "row").select("row", mark("content", "base", "revealing").alias("terms"))
    none = F.array().cast(f"array<{SPAN}>")
    return rows.select("row", "doc", "base").join(terms, "row", "left").select("doc", "base", F.coalesce("terms", none).alias("terms"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of the spans by start, then kind in the order of ``KINDS``, joined by commas."""
    order = F.array(*[F.lit(kind) for kind in KINDS])
    placed = F.sort_array(
        F.transform(spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]), s["kind"], s["end"]))
    )
    return F.array_join(F.transform(placed, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def hidden(text: str | None, spans: list[dict]) -> str | None:
    """The text with each value replaced by its kind. Terms with digits keep their form only; others are removed."""
    if not spans:
        return text
    out, done = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], KINDS.index(s["kind"]))):
        if span["start"] >= done:
            out.append(text[done : span["start"]])
            term = text[span["start"] : span["end"]]
            if span["kind"] != "term":
                out.append(f"[{span['kind']}]")
            elif any(c.isdigit() for c in term):
                out.append("".join("0" if c.isdigit() else "x" for c in term))
            else:
                out.append("[term]")
        done = max(done, span["end"])
    return "".join(out) + text[done:]


def _hide(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array([hidden(t, s or []) for t, s in zip(texts.to_pylist(), spans.to_pylist())], pa.string())


def hide(text: Column, spans: Column) -> Column:
    """Each text with its spans hidden."""
    return F.arrow_udf(_hide, "string")(text, spans)
