"""Per-year topic networks against a plain Python computation over the current articles."""

import os

import duckdb
import pytest
from test_snapshot import all_rows

from topicnet.plans import citations
from topicnet.plans.reference_sql import statements

NO_YEAR = "none"


def current_articles(folder):
    """(pmid, pub_year, major topics) of current articles, by the snapshot rules of the SQL statements."""
    sql = statements()["topic_frequency"]
    prelude = sql[: sql.index("art_all AS (")]
    con = duckdb.connect()
    for t in ("citations", "deleted_citations"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    query = prelude + """x AS (SELECT 1)
      SELECT pmid, pub_year, list_transform(
        list_filter(mesh_headings, lambda h: h.descriptor_major = 'Y' AND h.descriptor_name IS NOT NULL),
        lambda h: h.descriptor_name) FROM cur"""
    return con.execute(query).fetchall()


def chi_square(yy, ya, yb, t):
    den = ya * (t - ya) * yb * (t - yb)
    if den == 0:
        return None
    yn, ny = ya - yy, yb - yy
    nn = t - yy - yn - ny
    return t * (abs(yy * nn - yn * ny) - t / 2) ** 2 / den


def largest_component(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    sizes = {}
    for v in vertices:
        sizes[find(v)] = sizes.get(find(v), 0) + 1
    return max(sizes.values(), default=0)


def expected(folder, threshold=19.5):
    years = {}
    for pmid, year, topics in current_articles(folder):
        years.setdefault(year if year is not None else NO_YEAR, []).append(topics or [])
    out = {}
    for year, lists in years.items():
        t = len(lists)
        freq, pairs = {}, {}
        for topics in lists:
            for x in topics:
                freq[x] = freq.get(x, 0) + 1
            for i in range(len(topics)):
                for j in range(i + 1, len(topics)):
                    key = tuple(sorted([topics[i], topics[j]], key=lambda s: s.encode("utf-8")))
                    pairs[key] = pairs.get(key, 0) + 1
        significant = 0
        for (a, b), n in pairs.items():
            score = chi_square(n, freq[a], freq[b], t)
            if score is not None and score > threshold:
                significant += 1
        out[year] = (t, len(freq), len(pairs), significant, largest_component(freq, pairs))
    return out


def test_yearly_counts_read_stored_topic_lists_instead_of_folding_whole_rows(spark, tmp_path):
    for name, rows in zip(("citations", "deleted_citations"), all_rows(spark)):
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    grown = citations.yearly_topic_network_growth(spark, str(tmp_path))
    assert "mesh_headings" not in grown._jdf.queryExecution().toString()
    assert [(r.pub_year, r.articles, r.topics, r.edges) for r in grown.collect()] == [(2020, 3, 5, 2)]
