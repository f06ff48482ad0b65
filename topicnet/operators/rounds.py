"""Stored rounds of an iterative job, so that it can resume after a stop.

Each completed round is written as a Parquet folder (committed by Spark's
``_SUCCESS`` marker) under the job's folder in the shared checkpoint location.
Reading the round back starts the next round from a fresh, short plan, which
also keeps the lineage of long iterations from growing. On restart the job
picks up the newest committed round; a round that was being written when the
job stopped is simply ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from topicnet.storage import delete_tree, exists, list_dirs


class RoundStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._saved: list[str] = []

    def _committed(self) -> list[tuple[int, str]]:
        out = []
        for name in list_dirs(self.spark, self.path):
            if not name.startswith("round="):
                continue
            head = name[len("round="):].split("-")[0]
            if head.isdigit() and exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                out.append((int(head), name))
        return sorted(out)

    def last(self) -> tuple[int, DataFrame] | None:
        """Newest committed round and its table, or None."""
        done = self._committed()
        if not done:
            return None
        k, name = done[-1]
        return k, self.spark.read.parquet(f"{self.path}/{name}")

    def save(self, k: int, df: DataFrame) -> DataFrame:
        """Write round ``k`` and return it read back."""
        target = f"{self.path}/round={k:05d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(target)
        self._saved.append(target)
        return self.spark.read.parquet(target)

    def discard(self) -> None:
        """Delete the rounds written through this object, once the job's result is stored elsewhere."""
        while self._saved:
            delete_tree(self.spark, self._saved.pop())
