"""Components, triangles, clustering, message passing and paths on hand-made graphs."""

import random

import pytest
from pyspark.sql import functions as F

from helpers import as_dict, edges_of, vertices_of
from topicnet.operators import components as cc
from topicnet.operators import triangles as tri
from topicnet.operators.graph import degrees
from topicnet.operators.propagate import average_path
from topicnet.operators.rounds import RoundStore
from topicnet.storage import work_root


def store(spark, name):
    import uuid

    return RoundStore(spark, f"{work_root(spark)}/test-rounds/{name}-{uuid.uuid4().hex}")


def labels(spark, ids, pairs):
    out = cc.connected_components(vertices_of(spark, ids), edges_of(spark, pairs), store(spark, "cc"))
    return as_dict(out, "id", "component")


def test_components_label_with_smallest_id(spark):
    got = labels(spark, [0, 1, 2, 5, 6, 9], [(0, 1), (1, 2), (5, 6)])
    assert got == {0: 0, 1: 0, 2: 0, 5: 5, 6: 5, 9: 9}


def test_long_chain_converges_in_few_rounds(spark):
    st = store(spark, "chain")
    n = 64
    out = cc.connected_components(vertices_of(spark, range(n)), edges_of(spark, [(i, i + 1) for i in range(n - 1)]), st)
    assert set(as_dict(out, "id", "component").values()) == {0}
    steps, _ = st.last()
    # Two stored steps (large star, small star) make one round.
    assert steps // 2 < 16


def union_find(n, pairs):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: find(i) for i in range(n)}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    n = 120
    pairs = [(rng.randrange(n), rng.randrange(n)) for _ in range(90)]
    got = labels(spark, range(n), pairs)
    expected = union_find(n, pairs)
    # union_find roots are the smallest id of each set because the larger root is always hung below.
    assert got == expected


@pytest.mark.parametrize("stop", [1, 2])
def test_resume_continues_from_stored_step(spark, stop):
    """A run stopped after a large-star step (odd) or a whole round (even) resumes there."""
    st = store(spark, f"resume-{stop}")
    pairs = [(i, i + 1) for i in range(30)]
    e = st.save(0, cc._canonical(edges_of(spark, pairs)))
    e = st.save(1, cc.large_star(e))
    if stop == 2:
        st.save(2, cc.small_star(e))
    out = cc.connected_components(vertices_of(spark, range(31)), edges_of(spark, []), st)
    assert set(as_dict(out, "id", "component").values()) == {0}


def triangle_setup(spark, loop=False):
    pairs = [(0, 1), (1, 2), (0, 2), (2, 3)] + ([(0, 0)] if loop else [])
    return vertices_of(spark, range(5)), edges_of(spark, pairs)


@pytest.mark.parametrize("loop", [False, True])
def test_triangle_counts(spark, loop):
    v, e = triangle_setup(spark, loop)
    counts = as_dict(tri.triangle_counts(v, tri.triangle_list(e)), "id", "triangles")
    assert counts == {0: 1, 1: 1, 2: 1, 3: 0, 4: 0}


def test_clustering_with_and_without_loop(spark):
    v, e = triangle_setup(spark)
    counts = tri.triangle_counts(v, tri.triangle_list(e))
    coef = as_dict(tri.clustering(degrees(e), counts), "id", "coefficient")
    assert coef == {0: 1.0, 1: 1.0, 2: 0.333}
    v, e = triangle_setup(spark, loop=True)
    counts = tri.triangle_counts(v, tri.triangle_list(e))
    coef = as_dict(tri.clustering(degrees(e), counts), "id", "coefficient")
    assert coef[0] == 0.167


def test_triangles_match_brute_force(spark):
    rng = random.Random(5)
    n = 40
    pairs = {(min(a, b), max(a, b)) for a, b in ((rng.randrange(n), rng.randrange(n)) for _ in range(260)) if a != b}
    got = {(r.a, r.b, r.c) for r in tri.triangle_list(edges_of(spark, sorted(pairs))).collect()}
    expected = {(a, b, c) for a in range(n) for b in range(a + 1, n) for c in range(b + 1, n)
                if (a, b) in pairs and (b, c) in pairs and (a, c) in pairs}
    assert got == expected


def test_triangles_in_groups_match_one_group_and_move_few_rows(spark):
    rng = random.Random(6)
    pairs = sorted({(a, b) for a, b in ((rng.randrange(60), rng.randrange(60)) for _ in range(700))})
    scored = spark.createDataFrame([(a, b, float(a * 7 + b)) for a, b in pairs], "src int, dst int, chi_sq double")
    whole, dealt = ({tuple(r) for r in tri.weakest_links(scored, group_edges=n).collect()} for n in (10_000, 150))
    assert whole == dealt
    assert sorted(t[:3] for t in dealt) == sorted(map(tuple, tri.triangle_list(scored, 150).collect()))
    best = {}
    for a, b in pairs:
        best[min(a, b), max(a, b)] = max(a * 7 + b, best.get((min(a, b), max(a, b)), 0))
    assert all(weakest == min(best[a, b], best[b, c], best[a, c]) for a, b, c, weakest in dealt)
    # Paths of two edges are never rows of a join.
    assert "Join" not in tri.triangle_list(scored)._jdf.queryExecution().toString()


def test_message_passing_example(spark):
    out = average_path(vertices_of(spark, range(4)), edges_of(spark, [(0, 1), (1, 2), (0, 2)]), store(spark, "mp"))
    assert as_dict(out, "id", "avg_path") == {0: 0.0, 1: 1.0, 2: 1.5, 3: 0.0}


def test_message_passing_stops_after_ten_rounds(spark):
    chain = [(i, i + 1) for i in range(14)]
    out = average_path(vertices_of(spark, range(15)), edges_of(spark, chain), store(spark, "mp10"))
    assert as_dict(out, "id", "avg_path") == {i: float(min(i, 10)) for i in range(15)}


def test_message_passing_resumes_from_stored_round(spark):
    chain = [(i, i + 1) for i in range(14)] + [(3, 1), (7, 7)]
    v, e = vertices_of(spark, range(15)), edges_of(spark, chain)
    st = store(spark, "mp-resume")
    average_path(v, e, st, rounds=3)
    assert [k for k, _ in st._committed()] == [0, 1, 2, 3]
    resumed = as_dict(average_path(v, e, st, rounds=10), "id", "avg_path")
    direct = as_dict(average_path(v, e, store(spark, "mp-direct"), rounds=10), "id", "avg_path")
    assert resumed == pytest.approx(direct)


def names(spark, n):
    return spark.createDataFrame([(i, f"v{i}") for i in range(n)], "id int, topic string")


def requests(spark, rows):
    return spark.createDataFrame(rows, "request_id long, start int, target int")


def paths_of(df):
    return sorted((r.request_id, r.length, tuple(r.path)) for r in df.collect())


def test_degree_counts_loop_twice(spark):
    deg = as_dict(degrees(edges_of(spark, [(0, 0), (0, 1)])), "id", "degree")
    assert deg == {0: 3, 1: 1}
    assert degrees(edges_of(spark, [(0, 1)])).agg(F.sum("degree")).first()[0] == 2


def brute_force_paths(n, arcs, start, target, max_len):
    """Every shortest directed path by enumerating walks level by level."""
    out = {start: [[start]]}
    if start == target:
        return [[start]]
    frontier = {start}
    seen = {start}
    for _ in range(max_len):
        grown = {}
        for u in frontier:
            for a, b in arcs:
                if a == u and b not in seen:
                    grown.setdefault(b, []).extend(p + [b] for p in out[u])
        if not grown:
            return []
        for v, ps in grown.items():
            out[v] = [list(p) for p in {tuple(p) for p in ps}]
        if target in grown:
            return out[target]
        seen |= set(grown)
        frontier = set(grown)
    return []
