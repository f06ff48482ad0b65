"""Reports of a small network whose figures are worked out by hand."""

import pytest

from helpers import as_dict, network_of
from topicnet.plans import analysis as an


@pytest.fixture(scope="module")
def net(spark):
    # a - b - c, b - d, c - d, and x - y apart; z stands alone. Every edge scores above zero.
    rows = [(1, ["a", "b"]), (2, ["b", "c"]), (3, ["c", "d"]), (4, ["b", "d"]), (5, ["x", "y"]), (6, ["z"])]
    return network_of(spark, rows, total=100, threshold=0)


def test_hubs_above_a_bound(net):
    assert as_dict(an.hub_topics(net, bound=2), "topic", "degree") == {"b": 3}
    assert as_dict(an.hub_topics(net, bound=1), "topic", "degree") == {"b": 3, "c": 2, "d": 2}
    assert [(r["rank"], r.topic, r.degree) for r in an.top_hubs(net, "count", 2).orderBy("rank").collect()] == [
        (1, "b", 3), (2, "c", 2)]


def test_graph_comparison(net):
    assert an.graph_comparison(net).first().asDict() == {
        "vertices": 7, "edges": 5, "significant_edges": 5, "removed_edges": 0,
        "connected_vertices": 6, "significant_connected_vertices": 6}


def test_degree_distribution(net):
    assert as_dict(an.degree_distribution(net, "count"), "degree", "cnt") == {1: 3, 2: 2, 3: 1}


def test_topic_search_is_case_sensitive(net):
    found = an.topic_search(net, "count", ["b", "B", "y"]).collect()
    assert {(r.pattern, r.topic, r.component) for r in found} == {("b", "b", 0), ("y", "y", 4)}


def test_mean_distance(net):
    # a-b, b-c, b-d, c-d are 1 apart, a-c and a-d 2.
    assert an.mean_distance(net).first().asDict() == {
        "vertices": 4, "mean_distance": pytest.approx(8 / 6), "diameter": 2}


def test_paths_between_two_names(net):
    def paths(*args, **options):
        return {(r.length, *r.path) for r in an.paths_between(net, *args, **options).collect()}

    assert paths("a", "d") == {(2, "a", "b", "d")}
    assert paths("d", "a") == paths("a", "x") == paths("a", "unknown") == set()
    assert paths("d", "a", directed=False) == {(2, "d", "b", "a")}
