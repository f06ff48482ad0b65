"""Topic names matched to the vocabulary."""

from helpers import network_of
from topicnet.plans.names import matched_names, repaired_topics


def test_spellings_of_one_heading_meet(spark):
    # Made up: one name composed and decomposed, in other case and with other white space; two headings that are alike; one unknown.
    composed, decomposed = "R\u00e9gime  Cells", "Re\u0301gime Cells"
    vocabulary = spark.createDataFrame([(composed,), ("Iron",), ("IRON",), ("Salt",), ("Salt",), (None,)], "descriptor_name string")
    rows = [(1, [decomposed, "Iron", "new"]), (2, [" r\u00e9gime\tcells ", "iron", "Salt", "salt", "salt"]), (3, [composed, "IRON"])]
    net = network_of(spark, rows)
    matched = matched_names(net.vertices().select("topic", "cnt"), vocabulary)
    assert {row.topic: (row.cnt, row.descriptor_name, row.match) for row in matched.collect()} == {
        composed: (1, composed, "exact"), decomposed: (1, composed, "alike"), " r\u00e9gime\tcells ": (1, composed, "alike"),
        "Iron": (1, "Iron", "exact"), "IRON": (1, "IRON", "exact"), "iron": (1, None, "ambiguous"),
        "Salt": (1, "Salt", "exact"), "salt": (2, "Salt", "alike"), "new": (1, None, "none"),
    }
    assert {row.record: row.topics for row in repaired_topics(net, matched).collect()} == {
        1: [composed, "Iron", "new"], 2: [composed, "iron", "Salt", "Salt", "Salt"], 3: [composed, "IRON"]}
