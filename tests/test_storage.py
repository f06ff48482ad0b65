"""Stored tables: versions, and fingerprints of input folders."""

import os
import uuid

from topicnet.storage import VERSIONS_KEPT, VersionedTable, file_fingerprint, list_dirs, work_root


def test_newest_version_is_read_and_old_ones_go(spark):
    table = VersionedTable(spark, f"{work_root(spark)}/test-versions-{uuid.uuid4().hex}")
    for n in range(VERSIONS_KEPT + 2):
        table.write(spark.range(n), meta={"n": n})
    assert table.read().count() == table.meta()["n"] == VERSIONS_KEPT + 1
    assert len(list_dirs(spark, table.path)) == VERSIONS_KEPT


def test_two_writers_with_the_same_number_do_not_mix_rows(spark):
    path = f"{work_root(spark)}/test-versions-{uuid.uuid4().hex}"
    one, other = VersionedTable(spark, path), VersionedTable(spark, path)
    other._versions = lambda: []  # it looked before the first had written
    folders = {one.commit(spark.range(3), {}), other.commit(spark.range(3), {})}
    assert len(folders) == 2
    assert one.read().count() == 3


def test_fingerprint_sees_a_nested_file_replaced_by_one_of_equal_size(spark, tmp_path):
    nested = tmp_path / "a" / "b"
    nested.mkdir(parents=True)
    (nested / "part").write_text("one")
    os.utime(nested / "part", (1_700_000_000, 1_700_000_000))
    before = file_fingerprint(spark, [str(tmp_path)])
    assert file_fingerprint(spark, [str(tmp_path)]) == before
    (nested / "part").write_text("two")
    assert file_fingerprint(spark, [str(tmp_path)]) != before
