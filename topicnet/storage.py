"""Stored tables on any Hadoop file system.

Intermediate and final tables are written as Parquet under a work folder in the
cluster's shared checkpoint location (``spark.checkpoint.dir``). A table is a
folder of numbered versions; a version counts once Spark has written its
``_SUCCESS`` marker, and readers always take the newest committed version.
Writing a new version therefore replaces a table atomically, and a job that
stops half way leaves the previous version in force. Each version's folder has
a name of its own, so two jobs writing one table at once never mix their rows.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"v(\d{8,})(-[0-9a-f]+)?")
# Part of every stored stage's folder name; raised whenever the meaning of a
# stored stage changes, so tables written by older code are not reused.
STAGE_FORMAT = 7
# Versions that a writer leaves of those it wrote itself; readers may still be on the older ones.
VERSIONS_KEPT = 3


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def delete_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def file_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Short hash of the path, size and modification time of every input file, nested ones included."""
    parts = []
    for p in paths:
        if exists(spark, p):
            # Only the listing is read, not the files' content.
            files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(p)
            one = F.xxhash64("path", "length", "modificationTime")
            parts.append("|".join(map(str, files.agg(F.count(one), F.bit_xor(one)).first())))
        else:
            parts.append(f"{p}|missing")
    parts.append(f"format={STAGE_FORMAT}")
    return hashlib.sha1("\n".join(parts).encode("utf-8")).hexdigest()[:16]


def work_root(spark: SparkSession) -> str:
    """Shared folder for stored tables: ``spark.checkpoint.dir``, or a folder in the session's warehouse when that isn't set."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


class VersionedTable:
    """A Parquet table kept as numbered, committed versions under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._written: list[str] = []

    def _versions(self) -> list[str]:
        found = [m for m in map(_VERSION.fullmatch, list_dirs(self.spark, self.path)) if m]
        return [m[0] for m in sorted(found, key=lambda m: (int(m[1]), m[0]))]

    def latest_path(self) -> str | None:
        for name in reversed(self._versions()):
            candidate = f"{self.path}/{name}"
            if exists(self.spark, f"{candidate}/_SUCCESS"):
                return candidate
        return None

    def is_committed(self) -> bool:
        return self.latest_path() is not None

    def read(self) -> DataFrame:
        latest = self.latest_path()
        if latest is None:
            raise FileNotFoundError(f"no committed version of {self.path}")
        return self.spark.read.parquet(latest)

    def meta(self) -> dict:
        latest = self.latest_path()
        text = read_text(self.spark, f"{latest}/_meta.json") if latest else None
        return json.loads(text) if text else {}

    def write(self, df: DataFrame, meta: dict | None = None, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next version and return it read back from storage."""
        return self.spark.read.parquet(self.commit(df, meta, partition_by))

    def commit(self, df: DataFrame, meta: dict | None = None, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the next version and return its folder.

        Of the versions written through this object, all but the last few are deleted.
        """
        versions = self._versions()
        nxt = int(_VERSION.fullmatch(versions[-1])[1]) + 1 if versions else 1
        target = f"{self.path}/v{nxt:08d}-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if meta is not None:
            # Metadata goes in first so that a committed version always has it.
            write_text(self.spark, f"{target}/_meta.json", json.dumps(meta, sort_keys=True))
            writer = df.write.mode("append")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        self._written.append(target)
        while len(self._written) > VERSIONS_KEPT:
            delete_tree(self.spark, self._written.pop(0))
        return target

    def get_or_build(self, build, meta_fn=None) -> DataFrame:
        """Read the committed table, or build and store it first."""
        if self.is_committed():
            return self.read()
        df = build()
        meta = meta_fn() if meta_fn else None
        return self.write(df, meta)
