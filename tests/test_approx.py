"""Approximate estimators against exact figures computed by brute force."""

import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from helpers import edges_of, records_of
from topicnet.operators import approx
from topicnet.operators.graph import degrees
from topicnet.plans import citations


def random_graph(seed, n=60, m=600):
    rng = random.Random(seed)
    pairs = set()
    while len(pairs) < m:
        a, b = rng.randrange(n), rng.randrange(n)
        if a != b:
            pairs.add((min(a, b), max(a, b)))
    return sorted(pairs)


def brute_triangles(pairs):
    adj = {}
    for a, b in pairs:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    per = {v: 0 for v in adj}
    total = 0
    for a, b, c in itertools.combinations(sorted(adj), 3):
        if b in adj[a] and c in adj[a] and c in adj[b]:
            total += 1
            for v in (a, b, c):
                per[v] += 1
    return total, per, adj


def test_distinct_estimate_is_close(spark):
    values = spark.range(0, 20000).select((F.col("id") % 5000).cast("string").alias("topic"))
    estimate = approx.distinct_estimate(values, "topic").first()["estimate"]
    assert abs(estimate - 5000) / 5000 < 0.05


def test_top_pairs_estimate_recounts_its_candidates_exactly(spark):
    rng = random.Random(11)
    # Made-up label lists with a skewed label distribution and repeats.
    rows = [(i, [f"t{int(rng.paretovariate(1.2)) % 40:02d}" for _ in range(rng.randrange(1, 7))])
            for i in range(400)]
    exact = {}
    for _, labels in rows:
        for i, j in itertools.combinations(range(len(labels)), 2):
            key = tuple(sorted([labels[i], labels[j]]))
            exact[key] = exact.get(key, 0) + 1
    got = approx.top_pairs_estimate(records_of(spark, rows).topics).collect()
    assert len(got) == 20
    for r in got:
        assert r.estimate == exact[(r.topic_a, r.topic_b)]
    twentieth = sorted(exact.values(), reverse=True)[19]
    assert min(r.estimate for r in got) >= twentieth
    assert {(r.topic_a, r.topic_b) for r in got} >= {k for k, v in exact.items() if v > twentieth}


def test_triangle_total_exact_within_budget_and_close_beyond(spark):
    pairs = random_graph(5)
    total, _, _ = brute_triangles(pairs)
    e = edges_of(spark, pairs)
    assert approx.triangle_total_estimate(e).first()["estimate"] == total
    sampled = approx.triangle_total_estimate(e, edge_budget=len(pairs) // 3).first()["estimate"]
    assert abs(sampled - total) / total < 0.35


def test_average_clustering_estimate_is_close(spark):
    pairs = random_graph(6)
    _, per, adj = brute_triangles(pairs)
    coefficients = [2 * per[v] / (len(adj[v]) * (len(adj[v]) - 1)) for v in adj if len(adj[v]) >= 2]
    exact = sum(coefficients) / len(coefficients)
    e = edges_of(spark, pairs)
    estimate = approx.average_clustering_estimate(e, degrees(e)).first()["estimate"]
    assert abs(estimate - exact) < 0.03


def test_sampled_mean_distance_with_every_vertex_is_exact(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    exact = citations.mean_distance(spark, folder).first()
    sampled = citations.sampled_mean_distance(spark, folder, sources=10 ** 9).first()
    assert sampled["sources"] == exact["vertices"]
    assert sampled["estimate"] == pytest.approx(exact["mean_distance"])
