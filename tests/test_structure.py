"""Whole-network figures and topic relations against plain Python on a random network."""

import math
import random
from collections import Counter, defaultdict, deque
from itertools import combinations

import pytest

from helpers import edges_of, network_of, vertices_of
from topicnet.operators.communities import communities, modularity
from topicnet.operators.rounds import RoundStore
from topicnet.plans import relations
from topicnet.storage import work_root

THRESHOLD = 3.0


@pytest.fixture(scope="module")
def net(spark):
    # Made up: topics near each other in the alphabet share records; some repeat in a record, some stand alone.
    rng = random.Random(3)
    names = [f"t{i:02d}" for i in range(60)]
    rows = []
    for record in range(400):
        start = rng.randrange(50)
        rows.append((record, [names[start + rng.randrange(7)] for _ in range(rng.choice([1, 2, 2, 3, 4]))]))
    return network_of(spark, [*rows, (900, ["zz"]), (901, ["xa", "xb"])], total=500, threshold=THRESHOLD)


@pytest.fixture(scope="module")
def graph(net):
    """All edges (src, dst, cnt, chi_sq), ids by name, and neighbours by significant edges."""
    edges = [tuple(row) for row in net.scored_edges().select("src", "dst", "cnt", "chi_sq").collect()]
    ids = {row.topic: row.id for row in net.vertices().collect()}
    near = defaultdict(set)
    for a, b, _, score in edges:
        if a != b and score is not None and score > THRESHOLD:
            near[a].add(b)
            near[b].add(a)
    return edges, ids, near


def search(near, start):
    """{vertex: (distance, number of shortest paths)}"""
    found, queue = {start: (0, 1)}, deque([start])
    while queue:
        a = queue.popleft()
        for b in near[a]:
            if b not in found:
                found[b] = (found[a][0] + 1, 0)
                queue.append(b)
            if found[b][0] == found[a][0] + 1:
                found[b] = (found[b][0], found[b][1] + found[a][1])
    return found


def parts(vertices, near):
    left, found = set(vertices), []
    while left:
        found.append(set(search(near, min(left))))
        left -= found[-1]
    return found


def test_connections_count_all_shortest_paths(net, graph, spark):
    edges, ids, near = graph
    asked = [(a, b) for a in list(ids)[::7] for b in list(ids)[::5]] + [("t01", "T02"), ("t01 ", "t01"), ("zz", "zz"), ("t00", "zz")]
    requests = spark.createDataFrame([(i, *pair) for i, pair in enumerate(asked + [(b, a) for a, b in asked])], "request_id long, from_topic string, to_topic string")
    got = {row.request_id: (row.relation, row.shared, row.distance, row.paths) for row in relations.connections(net, requests).collect()}
    shared = {(a, b): cnt for a, b, cnt, _ in edges}
    for i, (a, b) in enumerate(asked):
        wanted = ("unknown", None, None, None)
        if a in ids and b in ids:
            a, b = sorted((ids[a], ids[b]))
            distance, paths = search(near, a).get(b, (None, None))
            relation = "none" if distance is None else ("same", "direct")[distance] if distance < 2 else "indirect"
            wanted = (relation, shared.get((a, b), 0), distance, paths)
        assert got[i] == got[i + len(asked)] == wanted
    one = relations.connection_between(net, "t00", "zz").collect()
    assert [(row.from_topic, row.relation, row.shared) for row in one] == [("t00", "none", 0)]


def test_hidden_links_have_the_most_bridges(net, graph, monkeypatch):
    edges, ids, near = graph
    monkeypatch.setattr(relations, "HUB_PIECE", 3)
    names, shown = {i: name for name, i in ids.items()}, {(a, b) for a, b, _, _ in edges}
    wanted = set()
    for a in ids.values():
        links = [(-len(near[a] & near[b]), len(near[b]), b) for b in ids.values() if a != b and near[a] & near[b] and (min(a, b), max(a, b)) not in shown]
        for rank, (bridges, _, b) in enumerate(sorted(links)[:4], 1):
            wanted.add((a, names[a], rank, b, names[b], -bridges, tuple(sorted(names[v] for v in near[a] & near[b]))))
    assert wanted and {(*row[:6], tuple(row[6])) for row in relations.hidden_links(net, 4).collect()} == wanted


def test_related_topics_leave_out_their_own_branch(spark):
    # Made up: a shares records with all others; b is above it, c beside it with a similar number, d and e elsewhere.
    rows = [(i, ["a", other]) for i, other in enumerate("bcde")] + [(9, ["d", "e"])]
    net = network_of(spark, rows, total=100, threshold=0)
    tree = [("a", ["C04.123.045", "X1"]), ("b", ["Z9", "C04.123"]), ("c", ["C04.1234"]), ("d", None), ("d", ["X1.5"]), ("e", [])]
    vocabulary = spark.createDataFrame(tree, "descriptor_name string, tree_numbers array<string>")
    got = {(row.topic, row["rank"], row.related_topic) for row in relations.related(net, vocabulary, 2).collect()}
    assert got == {("a", 1, "c"), ("a", 2, "e"), ("c", 1, "a"), ("d", 1, "e"), ("e", 1, "d"), ("e", 2, "a")}


def louvain(near):
    """The modularity that the sequential method reaches: single moves until none gains, contraction, and again."""
    total = sum(map(len, near.values()))
    links = {a: Counter(dict.fromkeys(near[a], 1)) for a in sorted(near) if near[a]}
    best = -1.0
    while True:
        weight = {a: sum(to.values()) for a, to in links.items()}
        group, size, moving = {a: a for a in links}, Counter(weight), True
        while moving:
            moving = False
            for a, to in links.items():
                size[group[a]] -= weight[a]
                into = Counter({group[a]: 0})
                for b, w in to.items():
                    into[group[b]] += w if b != a else 0
                gain = {g: w - weight[a] * size[g] / total for g, w in into.items()}
                target = max(gain, key=lambda g: (gain[g], g == group[a]))
                moving |= gain[target] > gain[group[a]] + 1e-9
                group[a] = target if gain[target] > gain[group[a]] + 1e-9 else group[a]
                size[group[a]] += weight[a]
        joined = defaultdict(Counter)
        for a, to in links.items():
            for b, w in to.items():
                joined[group[a]][group[b]] += w
        links = joined
        quality = sum(to[a] / total - (sum(to.values()) / total) ** 2 for a, to in links.items())
        if quality <= best + 1e-9:
            return best
        best = quality


def test_communities_are_as_good_as_louvain_and_connected(spark, net, graph):
    _, ids, near = graph
    got = {row.id: row.community for row in net.communities().collect()}
    assert got.keys() == set(ids.values()) and modularity(net.significant_edges(), net.communities()) >= 0.95 * louvain(near)
    for name in set(got.values()):
        members = {v for v, community in got.items() if community == name}
        inside = {v: near[v] & members for v in members}
        assert name == min(members) and set(search(inside, name)) == members


def test_communities_without_edges(spark):
    store = f"{work_root(spark)}/test-communities"
    got = communities(vertices_of(spark, [3, 4]), edges_of(spark, [(3, 3)]), lambda name: RoundStore(spark, f"{store}/{name}"))
    assert {tuple(row) for row in got.collect()} == {(3, 3), (4, 4)}
