"""Benchmark passages in a corpus against a search word by word."""

import hashlib
import os
import re

from pyspark.sql import functions as F

from topicnet.llm import leaks, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = str.maketrans(leaks.UPPER, leaks.LOWER)


def words(text):
    return WORD.findall((text or "").translate(CAPITALS))


def brute_force(texts, items, size=10):
    """Per text: its number of words, the places of words that are hit, and the items found."""
    windows = {}
    for item, text in items:
        found = words(text)
        for i in range(max(len(found) - size + 1, 1) if found else 0):
            windows.setdefault(tuple(found[i : i + size]), set()).add(item)
    lengths, out = {len(window) for window in windows}, []
    for text in texts:
        found, hit, named = words(text), set(), set()
        for length in lengths:
            for i in range(len(found) - length + 1):
                items_here = windows.get(tuple(found[i : i + length]), ())
                hit.update(range(i, i + length) if items_here else ())
                named.update(items_here)
        out.append((len(found), hit, sorted(str(item) for item in named if item is not None)))
    return out


# Made up: the first item is a passage, the others are short, empty, null, repeated or without an id.
PASSAGE = "Which of the seven grey birds sang first, and who heard it on the hill?"
ITEMS = [(1, PASSAGE), (2, "the hill"), (10, PASSAGE), (3, ""), (4, None), (1, PASSAGE), (None, "Élan vital"), (5, "...")]
TEXTS = [
    None, "", " .,; ", PASSAGE, f"Intro. {PASSAGE.upper()} {PASSAGE} Outro!", "He ran up the-hill; the hill was steep",
    "which of the seven grey birds sang first and who", "of the seven grey birds sang first and", "élan vital, Élan vital",
    "word " * 30_000 + PASSAGE, "x" * 200_000, "the hill the hill",
]


def test_hits_equal_brute_force_on_odd_rows(spark):
    rows = [(i, text, "s", "r", "w") for i, text in enumerate(TEXTS)] + [(None, PASSAGE, None, None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, row string, words string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = leaks.find_passages(docs, items).collect()
    assert len(found) == len(rows) and found[0].doc.asDict().keys() == {"doc_id", "text", "spans", "row", "words"}
    for row, (n_words, hit, named) in zip(found, brute_force([row.doc.text for row in found], ITEMS)):
        places = [place for span in row.spans for place in range(span.start, span.stop)]
        assert (row.n_words, row.n_hit, row["items"]) == (n_words, len(hit), named) and places == sorted(hit)


def test_parts_of_a_large_benchmark_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(leaks, "BROADCAST_BYTES", 300)
    docs = spark.createDataFrame([(text,) for text in TEXTS], "text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = {row.doc.text: (row.n_hit, row["items"]) for row in leaks.find_passages(docs, items).collect()}
    assert found == {text: (len(hit), named) for text, (_, hit, named) in zip(TEXTS, brute_force(TEXTS, ITEMS))}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(PASSAGE,)], "text string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert leaks.find_passages(docs.limit(0), items).count() == 0
    assert [(row.n_hit, row["items"], row.spans) for row in leaks.find_passages(docs, items.limit(0)).collect()] == [(0, [], [])]


def test_passages_are_cut_out_of_texts(spark):
    texts = [("One, TWO three. Four!",), (None,)]
    spans = F.array(F.struct(F.lit(1).alias("start"), F.lit(3).alias("stop")))
    found = spark.createDataFrame(texts, "text string").select(leaks.without_passages(F.col("text"), spans).alias("text"))
    assert [row.text for row in found.collect()] == ["One. Four!", None]


def test_query_on_tables_with_odd_rows(spark, data_root):
    for folder in (os.path.join(data_root, name) for name in ("sf0.001", "odd")):
        if os.path.isdir(folder):
            docs = {row.doc_id: row.text for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
            items = [tuple(row) for row in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
            wanted = {
                (doc_id, n, len(hit), len(named), hashlib.sha256(",".join(named).encode()).hexdigest(), bool(hit))
                for doc_id, (n, hit, named) in zip(docs, brute_force(docs.values(), items))
            }
            assert {tuple(row) for row in queries.benchmark_leaks(spark, folder).collect()} == wanted
