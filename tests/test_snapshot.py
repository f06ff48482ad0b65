"""The current snapshot: revisions, repeats and deletions, batch and merged."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from topicnet.operators.marks import marked, marks_of, unmarked
from topicnet.schemas import CITATION, DELETION
from topicnet.sources import snapshot
from topicnet.sources.snapshot import SnapshotTable, as_state, current_snapshot, current_topics, fold_state
from topicnet.storage import list_dirs, work_root


def ts(day):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day)


def heading(name, flag="Y"):
    return ("D000001", name, flag, [])


def row(pmid, revised, loaded, file_name, names):
    return (pmid, None if revised is None else ts(revised), ts(loaded), file_name, "indexed", "0000001",
            2020, "eng", "A title", [heading(n) for n in names])


# Made-up deliveries: pmid 1 is revised, 2 repeats exactly, 3 is deleted and 4 comes back after a deletion.
DELIVERIES = {
    "cit_base_0001.xml": [row(1, 0, 10, "cit_base_0001.xml", ["a"]), row(2, 0, 10, "cit_base_0001.xml", ["b"]),
                          row(2, 0, 10, "cit_base_0001.xml", ["b"]), row(3, 0, 10, "cit_base_0001.xml", ["c"]),
                          row(4, 0, 10, "cit_base_0001.xml", ["d"]), row(5, None, 10, "cit_base_0001.xml", ["e"])],
    "cit_upd_0002.xml": [row(1, 5, 20, "cit_upd_0002.xml", ["a", "z"])],
    "cit_upd_0004.xml": [row(4, 6, 40, "cit_upd_0004.xml", ["d", "y"])],
    # A late revision: loaded last, but older than the kept version of pmid 1.
    "cit_upd_0005.xml": [row(1, 2, 50, "cit_upd_0005.xml", ["old"])],
}
NOTICES = {"del_0003.xml": [(3, ts(30), "del_0003.xml"), (4, ts(30), "del_0003.xml"), (99, ts(30), "del_0003.xml")]}


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def expected_current():
    return {1: ["a", "z"], 2: ["b"], 4: ["d", "y"]}


def topics_of(df):
    return {r.pmid: [h.descriptor_name for h in r.mesh_headings] for r in df.collect()}


def all_rows(spark):
    cit = frame(spark, [r for rows in DELIVERIES.values() for r in rows], CITATION)
    dels = frame(spark, [r for rows in NOTICES.values() for r in rows], DELETION)
    return cit, dels


def test_fold_keeps_latest_revision_and_applies_deletions(spark):
    cit, dels = all_rows(spark)
    assert topics_of(current_snapshot(cit, dels)) == expected_current()


def test_topics_are_folded_without_moving_whole_rows(spark):
    cit, dels = all_rows(spark)
    listed = current_topics(as_state(cit, dels))
    assert {r.pmid: r.topics for r in listed.collect()} == expected_current()
    assert "Aggregate" not in listed._jdf.queryExecution().toString()


def test_merging_one_delivery_at_a_time_in_any_order_gives_the_fold(spark):
    batches = [("cit", n, r) for n, r in DELIVERIES.items()] + [("del", n, r) for n, r in NOTICES.items()]
    for order in (batches, list(reversed(batches))):
        table = SnapshotTable(spark, f"{work_root(spark)}/test-snapshot-{uuid.uuid4().hex}")
        for kind, name, rows in order:
            if kind == "cit":
                table.merge(citations=frame(spark, rows, CITATION))
            else:
                table.merge(deletions=frame(spark, rows, DELETION))
        assert topics_of(table.current()) == expected_current()


def test_merging_a_delivery_again_changes_nothing(spark):
    table = SnapshotTable(spark, f"{work_root(spark)}/test-snapshot-{uuid.uuid4().hex}")
    rows = DELIVERIES["cit_base_0001.xml"]
    table.merge(citations=frame(spark, rows, CITATION))
    before = sorted(map(str, table.current().collect()))
    assert before
    table.merge(citations=frame(spark, rows, CITATION))
    assert sorted(map(str, table.current().collect())) == before


def test_rows_and_notices_of_one_file_can_be_merged_separately(spark):
    table = SnapshotTable(spark, f"{work_root(spark)}/test-snapshot-{uuid.uuid4().hex}")
    rows = DELIVERIES["cit_base_0001.xml"]
    table.merge(citations=frame(spark, rows, CITATION))
    table.merge(deletions=frame(spark, [(3, ts(30), "cit_base_0001.xml")], DELETION))
    assert topics_of(table.current()) == {1: ["a"], 2: ["b"], 4: ["d"]}


def test_output_keeps_delivered_columns(spark):
    cit, dels = all_rows(spark)
    assert current_snapshot(cit, dels).schema == CITATION
    assert current_snapshot(cit, dels).where(F.col("pmid") == 99).count() == 0


def test_rows_that_tie_are_compared_column_by_column(spark):
    # Made up: per article, the rows that tie, the row to keep first. Heading ids go before names, null before any value.
    def tied(pmid, headings, status="indexed", title="t"):
        return (pmid, ts(1), ts(2), "f", status, "j", 2020, "eng", title, headings)

    rows = [
        [tied(1, [("D2", "a", "Y", [])]), tied(1, [("D1", "z", "Y", [])])],
        [tied(2, [("D1", None, "Y", [])]), tied(2, [(None, "z", "Y", [])])],
        [tied(3, [("D1", "a", "Y", []), ("D0", "a", "Y", [])]), tied(3, [("D1", "a", "Y", [])]), tied(3, [])],
        [tied(4, []), tied(4, None)],
        [tied(5, None, title="b"), tied(5, [("D9", "z", "Y", [])], title="a"), tied(5, [("D9", "z", "Y", [])], title=None)],
        [tied(6, [("D1", "a", "Y", [("Q1", "q", "N")])]), tied(6, [("D1", "a", "Y", [(None, "q", "Y")])]), tied(6, [("D1", "a", "Y", None)])],
    ]
    for order in (1, -1):
        cit = frame(spark, [row for group in rows for row in group][::order], CITATION)
        kept = current_snapshot(cit, frame(spark, [], DELETION)).orderBy("pmid").collect()
        assert kept == frame(spark, [group[0] for group in rows], CITATION).collect()
        listed = {r.pmid: r.topics or [] for r in current_topics(as_state(cit, None)).collect()}
        assert listed == {r.pmid: [h.descriptor_name for h in r.mesh_headings or [] if h.descriptor_name] for r in kept}


def test_a_second_delivery_leaves_the_first_ones_files_untouched(spark):
    path = f"{work_root(spark)}/test-snapshot-{uuid.uuid4().hex}"

    def files():
        listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        return {(r.path, r.modificationTime, r.length) for r in listed.drop("content").collect()}

    table = SnapshotTable(spark, path)
    cit, dels = all_rows(spark)
    base = cit.where("file_name = 'cit_base_0001.xml'")
    first = table.merge(base)
    before = files()
    both = table.merge(cit, dels)
    assert before < files() and set(first) < set(both) == table.deliveries() and len(both) == 5
    assert topics_of(table.current()) == expected_current()
    assert topics_of(table.current(first)) == {1: ["a"], 2: ["b"], 3: ["c"], 4: ["d"]}
    held = files()
    table.merge(cit.repartition(3), dels)
    assert files() == held and len(list_dirs(spark, path)) == 2


def test_a_merge_that_stopped_midway_does_not_count(spark):
    path = f"{work_root(spark)}/test-snapshot-{uuid.uuid4().hex}"
    table = SnapshotTable(spark, path)
    cit, dels = all_rows(spark)
    table.merge(cit.where("file_name = 'cit_base_0001.xml'"))
    # Rows without Spark's mark of a finished write.
    as_state(cit, None).withColumn("delivery", F.lit("d1")).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy(
        "delivery").parquet(f"{path}/merge=stopped")
    assert topics_of(table.current()) == {1: ["a"], 2: ["b"], 3: ["c"], 4: ["d"]}
    table.merge(cit, dels)
    assert topics_of(table.current()) == expected_current()


def test_a_few_ties_are_looked_up_without_shuffling_whole_rows(spark):
    # Made up: more topic lists than a broadcast may hold, and one article whose two rows tie.
    cit = frame(spark, [row(i, 0, 10, "f", [f"topic {i} {i * i}"]) for i in range(2000)] + [row(7, 0, 10, "f", ["other"])], CITATION)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    joined = []
    join = type(cit).join
    try:
        spark.conf.set(limit, "8000")
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(type(cit), "join", lambda *a, **b: joined.append(join(*a, **b)) or joined[-1])
            listed = current_topics(as_state(cit, None))
        plans = [df._jdf.queryExecution().sparkPlan().toString() for df in joined]
        assert len(plans) == 1 and "BroadcastHashJoin" in plans[0]
        assert listed.count() == 2000 and listed.where("pmid = 7").first().topics == ["topic 7 49"]
    finally:
        spark.conf.set(limit, before)


def test_only_articles_with_several_rows_or_notices_are_folded(spark, monkeypatch):
    folded = []
    monkeypatch.setattr(snapshot, "fold_state", lambda state: folded.append({r.pmid for r in state.collect()}) or fold_state(state))
    # Made-up rows: two articles come once, as do one without a number and a notice without an article.
    once = [row(pmid, 0, 10, "cit_base_0001.xml", ["x"]) for pmid in (70, 71, None)]
    cit, dels = all_rows(spark)
    got = topics_of(current_snapshot(cit.unionByName(frame(spark, once, CITATION)), dels))
    assert got == expected_current() | {70: ["x"], 71: ["x"], None: ["x"]}
    assert folded == [{1, 2, 3, 4}]


def test_marks_find_every_key_and_few_others(spark):
    keys = spark.range(0, 300_000, 3).unionByName(spark.sql("SELECT cast(null AS bigint) AS id"))
    rows = spark.range(300_000).unionByName(keys.where("id IS NULL"))
    marks = marks_of(keys, "id")
    found, others = marked(rows, "id", marks), unmarked(rows, "id", marks)
    assert found.where("id IS NULL OR id % 3 = 0").count() == 100_001
    assert found.count() < 100_001 + 2_000 and found.count() + others.count() == 300_001
