"""Topic lists, pair counts and vertex ids on hand-made records."""

import pytest
from pyspark.sql import functions as F

from helpers import as_dict, network_of
from topicnet.operators import cooccur as co
from topicnet.plans import analysis as an
from topicnet.sources.records import item_records, order_part_records


def pairs_of(net):
    return {(r.topic_a, r.topic_b): r.cnt for r in an.pair_frequency(net).collect()}


def test_repeated_topic_gives_loop_and_counts_by_position(spark):
    net = network_of(spark, [(1, ["a", "b", "b"])])
    assert pairs_of(net) == {("a", "b"): 2, ("b", "b"): 1}
    deg = as_dict(an.degrees_named(net, "count"), "topic", "degree")
    assert deg == {"a": 1, "b": 3}


def test_single_and_empty_records_give_no_pairs_but_count_in_total(spark):
    net = network_of(spark, [(1, ["a"]), (2, []), (3, None)])
    assert pairs_of(net) == {}
    assert an.topic_total(net).first().asDict() == {"topics": 1, "records": 3}
    assert as_dict(an.topic_frequency(net), "topic", "cnt") == {"a": 1}
    assert [r.topic for r in an.isolated_topics(net, "count").collect()] == ["a"]
    assert [(r.id, r.component) for r in an.components(net, "count").collect()] == [(0, 0)]


def test_pair_order_does_not_matter(spark):
    net = network_of(spark, [(1, ["b", "a"]), (2, ["a", "b"])])
    assert pairs_of(net) == {("a", "b"): 2}


def test_ids_follow_utf8_byte_order(spark):
    # Made-up topic names covering case, accents, U+FFxx and a character beyond the BMP.
    names = ["b", "a", "Z", "c", "é", "－", "\U0001d4b3"]
    net = network_of(spark, [(1, names)])
    ids = as_dict(an.topic_vertex_ids(net), "topic", "id")
    expected = sorted(names, key=lambda s: s.encode("utf-8"))
    assert [t for t, _ in sorted(ids.items(), key=lambda kv: kv[1])] == expected
    assert sorted(ids.values()) == list(range(len(names)))


def test_dense_ids_over_many_partitions(spark):
    rows = [(i, [f"topic{(i * 7919) % 503:04d}", f"topic{(i * 104729) % 503:04d}"]) for i in range(2000)]
    net = network_of(spark, rows)
    audit = an.vertex_id_audit(net).first()
    assert audit.vertices == audit.distinct_ids == audit.distinct_topics == audit.max_id + 1
    assert audit.min_id == 0
    ids = net.vertices().orderBy("id").select("topic").collect()
    topics = [r.topic for r in ids]
    assert topics == sorted(topics)


def test_postings_repeat_record_per_occurrence(spark):
    net = network_of(spark, [(5, ["x", "x"]), (2, ["x", "y"])])
    post = {r.topic: list(r.pmids) for r in an.topic_postings(net).collect()}
    assert post == {"x": [2, 5, 5], "y": [2]}


def test_top_pairs_break_ties_by_names(spark):
    net = network_of(spark, [(1, ["c", "d"]), (2, ["a", "b"]), (3, ["a", "b"]), (4, ["b", "c"])])
    rows = [(r["rank"], r.topic_a, r.topic_b, r.cnt) for r in an.top_pairs(net).orderBy("rank").collect()]
    assert rows == [(1, "a", "b", 2), (2, "b", "c", 1), (3, "c", "d", 1)]


def test_pair_total_counts_loops_and_occurrences(spark):
    net = network_of(spark, [(1, ["a", "b", "b"]), (2, ["c"])])
    row = an.pair_total(net).first().asDict()
    assert row == {"topics": 3, "possible_pairs": 3, "pairs": 2, "loops": 1, "occurrences": 3}


def test_edges_run_from_smaller_to_larger_topic(spark):
    net = network_of(spark, [(1, ["q", "p", "r"])])
    assert all(r.src <= r.dst for r in net.edges().collect())
    assert net.edges().agg(F.sum("cnt")).first()[0] == 3


def brute_force_pairs(rows):
    counts = {}
    for _, labels in rows:
        labels = labels or []
        for i in range(len(labels)):
            for j in range(i + 1, len(labels)):
                a, b = sorted([labels[i], labels[j]], key=lambda s: s.encode("utf-8"))
                counts[(a, b)] = counts.get((a, b), 0) + 1
    return counts


LONG_RECORDS = [
    (1, [("abcdefg" * 4)[(i * 5) % 28] for i in range(23)]),
    (2, ["a", "b", "a"]),
    (3, ["z"]),
    (4, ["x", "x", "x", "x", "y", "x", "x", "a", "x"]),
]


@pytest.mark.parametrize("piece", [1, 2, 4, 100])
def test_long_lists_cut_into_pieces_count_every_position_pair(spark, piece):
    df = spark.createDataFrame(LONG_RECORDS, "record long, topics array<string>")
    got = {(r.topic_a, r.topic_b): r.cnt for r in co.pair_frequency(df, piece).collect()}
    assert got == brute_force_pairs(LONG_RECORDS)


@pytest.mark.parametrize("piece", [1, 3, 100])
def test_item_records_spread_long_records_over_pieces(spark, piece):
    lines = [(r, t) for r, labels in LONG_RECORDS for t in labels] + [(9, None), (2, "a")]
    df = spark.createDataFrame(lines, "k long, t string")
    rec = item_records(df, "k", F.col("t"), piece=piece)
    sizes = rec.topics.groupBy("record").agg(F.max(F.size("labels")).alias("largest")).collect()
    if piece < 100:
        assert all(r.largest <= 3 * piece for r in sizes)
    got = {(r.topic_a, r.topic_b): r.cnt for r in co.pair_frequency(rec.topics, piece).collect()}
    with_extra = LONG_RECORDS[:1] + [(2, ["a", "b", "a", "a"])] + LONG_RECORDS[2:]
    assert got == brute_force_pairs(with_extra)
    assert rec.total.first()["records"] == 5


def multiplicity_pairs(rows):
    """Pair counts from label multiplicities: m_a * m_b across labels, m(m-1)/2 for a loop."""
    counts = {}
    for _, labels in rows:
        mult = {}
        for t in labels:
            mult[t] = mult.get(t, 0) + 1
        names = sorted(mult, key=lambda s: s.encode("utf-8"))
        for i, a in enumerate(names):
            if mult[a] > 1:
                counts[(a, a)] = counts.get((a, a), 0) + mult[a] * (mult[a] - 1) // 2
            for b in names[i + 1:]:
                counts[(a, b)] = counts.get((a, b), 0) + mult[a] * mult[b]
    return counts


def test_hot_record_with_a_third_of_all_lines(spark):
    # One order holds a third of all lines, half of them copies of one part.
    hot = [f"p{7:03d}" if i % 2 == 0 else f"p{i % 50:03d}" for i in range(1000)]
    rest = [(o, [f"p{(o * 13 + j) % 97:03d}" for j in range(4)]) for o in range(2, 502)]
    rows = [(1, hot)] + rest
    lines = spark.createDataFrame([(r, t) for r, labels in rows for t in labels], "k long, t string")
    rec = item_records(lines, "k", F.col("t"))
    hot_labels = rec.topics.where(F.col("record") == 1).select(F.inline("labels"))
    assert hot_labels.agg(F.sum("cnt")).first()[0] == 1000
    got = {(r.topic_a, r.topic_b): r.cnt for r in co.pair_frequency(rec.topics).collect()}
    assert got == multiplicity_pairs(rows)


def test_a_million_copies_of_one_line_cost_one_label(spark):
    copies = 1_000_000
    lines = spark.range(copies).select(F.lit(1).alias("k"), F.lit("p").alias("t"))
    lines = lines.unionByName(spark.createDataFrame([(1, "q"), (2, "p")], "k int, t string"))
    rec = item_records(lines, "k", F.col("t"))
    assert rec.topics.select(F.sum(F.size("labels"))).first()[0] == 3
    got = {(r.topic_a, r.topic_b): r.cnt for r in co.pair_frequency(rec.topics).collect()}
    assert got == {("p", "p"): copies * (copies - 1) // 2, ("p", "q"): copies}
    assert as_dict(co.topic_frequency(rec.topics), "topic", "cnt") == {"p": copies + 1, "q": 1}


def test_labels_are_dealt_by_content(spark):
    labels = [f"p{i % 300:04d}" for i in range(700)]
    found = []
    for order in (labels, labels[::-1]):
        lines = spark.createDataFrame([(1, t) for t in order], "k long, t string").repartition(3)
        rec = item_records(lines, "k", F.col("t"), piece=50)
        found.append({r.piece: [tuple(x) for x in r.labels] for r in rec.topics.collect()})
    assert found[0] == found[1] and len(found[0]) > 1


def test_part_keys_of_seven_digits_stay_apart(spark):
    lines = spark.createDataFrame([(1, 1234567), (1, 1234568), (1, 99)], "l_orderkey long, l_partkey long")
    pairs = co.pair_frequency(order_part_records(lines).topics).collect()
    assert {(r.topic_a, r.topic_b, r.cnt) for r in pairs} == {
        ("0000099", "1234567", 1), ("0000099", "1234568", 1), ("1234567", "1234568", 1)}
