"""A topic network with its stored stages.

Every stage of the analysis (records, count graph, scores, components,
triangles, ...) is written once as a committed table under a folder named by
the inputs' fingerprint, in the shared checkpoint location, and read back
from there by every later step. Jobs that share a stage therefore compute it
once, each stage starts from a short plan, and a job that stops is resumed
from the stages and iteration rounds already stored.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from topicnet.operators import components as cc
from topicnet.operators import graph as g
from topicnet.operators import significance as sig
from topicnet.operators import triangles as tri
from topicnet.operators.communities import communities
from topicnet.operators.cooccur import pair_frequency
from topicnet.operators.propagate import average_path
from topicnet.operators.rounds import RoundStore
from topicnet.sources.records import Records
from topicnet.storage import VersionedTable, file_fingerprint, work_root

_OPEN: dict[str, "TopicNetwork"] = {}


@dataclass
class TopicNetwork:
    spark: SparkSession
    base: str
    make_records: Callable[[], Records]
    threshold: float = sig.DEFAULT_THRESHOLD
    _cache: dict = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, name: str, inputs: list[str], make_records: Callable[[], Records],
             threshold: float = sig.DEFAULT_THRESHOLD) -> "TopicNetwork":
        """The network of ``name`` over ``inputs``; one instance per inputs and session."""
        base = f"{work_root(spark)}/topicnet/{name}-{file_fingerprint(spark, inputs)}-t{threshold:g}"
        key = f"{id(spark)}|{base}"
        if key not in _OPEN:
            _OPEN[key] = cls(spark, base, make_records, threshold)
        return _OPEN[key]

    @classmethod
    def of_records(cls, spark: SparkSession, records: Records,
                   threshold: float = sig.DEFAULT_THRESHOLD) -> "TopicNetwork":
        """A network over records already in a DataFrame, stored in a fresh folder."""
        base = f"{work_root(spark)}/topicnet/records-{uuid.uuid4().hex}-t{threshold:g}"
        return cls(spark, base, lambda: records, threshold)

    # -- stored stages -------------------------------------------------------------
    def _stage(self, name: str, build: Callable[[], DataFrame], meta: Callable[[], dict] | None = None) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = VersionedTable(self.spark, f"{self.base}/{name}").get_or_build(build, meta)
        return self._cache[name]

    def _stage_in_rounds(self, name: str, build: Callable[[Callable[..., RoundStore]], DataFrame]) -> DataFrame:
        """A stage of several rounds; ``build`` gets a function that opens stores for them. They go once the stage is stored."""
        stores = []

        def store(part: str = "rounds") -> RoundStore:
            stores.append(RoundStore(self.spark, f"{self.base}/{name}_steps/{part}"))
            return stores[-1]

        table = self._stage(name, lambda: build(store))
        for used in stores:
            used.discard()
        return table

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.base}/{name}")

    def _records(self) -> Records:
        if "made" not in self._cache:
            self._cache["made"] = self.make_records()
        return self._cache["made"]

    def topics(self) -> DataFrame:
        """The label lists of records with at least one topic (see :class:`Records`)."""
        return self._stage("topics", lambda: self._records().topics)

    def records(self) -> int:
        """T: number of records, with or without topics."""
        if "records" not in self._cache:
            t = self.table("record_total")
            if not t.is_committed():
                t.write(self._records().total)
            self._cache["records"] = int(t.read().first()["records"])
        return self._cache["records"]

    def vertices(self) -> DataFrame:
        return self._stage("vertices", lambda: g.vertex_table(self.topics()))

    def pairs(self) -> DataFrame:
        """(topic_a, topic_b, cnt) by topic names."""
        return self._stage("pairs", lambda: pair_frequency(self.topics()))

    def edges(self) -> DataFrame:
        return self._stage("edges", lambda: g.encode_pairs(self.pairs(), self.vertices()))

    def scored_edges(self) -> DataFrame:
        return self._stage("scored_edges", lambda: sig.score_edges(self.edges(), self.vertices(), self.records()))

    def significant_edges(self) -> DataFrame:
        return self._stage("significant_edges", lambda: sig.kept(self.scored_edges(), self.threshold))

    def removed_edges(self) -> DataFrame:
        return sig.removed(self.scored_edges(), self.threshold)

    def edge_set(self, which: str) -> DataFrame:
        return self.edges() if which == "count" else self.significant_edges()

    def degrees(self, which: str) -> DataFrame:
        return self._stage(f"{which}_degrees", lambda: g.degrees(self.edge_set(which)))

    def components(self, which: str) -> DataFrame:
        """(id, component) of the count or the significant graph."""
        return self._stage_in_rounds(
            f"{which}_components", lambda store: cc.connected_components(self.vertices(), self.edge_set(which), store()))

    def component_sizes(self, which: str) -> DataFrame:
        return cc.component_sizes(self.components(which))

    def largest_component_ids(self, which: str) -> DataFrame:
        """(id) of the vertices in the largest component."""
        top = cc.largest_component(self.component_sizes(which)).select("component")
        return self.components(which).join(top, "component", "left_semi").select("id")

    def main_subgraph(self, which: str = "significant") -> DataFrame:
        """Edges with both ends in the largest component."""
        return self._stage(_of(which, "main_subgraph"), lambda: g.subgraph(self.largest_component_ids(which), self.edge_set(which)))

    def triangles(self, which: str = "significant") -> DataFrame:
        return self._stage(_of(which, "triangles"), lambda: tri.triangle_list(self.edge_set(which)))

    def triangle_counts(self, which: str = "significant") -> DataFrame:
        return tri.triangle_counts(self.vertices(), self.triangles(which))

    def clustering(self, which: str = "significant") -> DataFrame:
        return self._stage(_of(which, "clustering"), lambda: tri.clustering(self.degrees(which), self.triangle_counts(which)))

    def communities(self) -> DataFrame:
        """(id, community) by the significant edges."""
        return self._stage_in_rounds("communities", lambda store: communities(self.vertices(), self.significant_edges(), store))

    def average_path(self, scope: str = "main", rounds: int = 10) -> DataFrame:
        """Message passing over the main component (``main``) or all vertices (``all``)."""
        def build(store):
            if scope == "main":
                ids, arcs = self.largest_component_ids("significant"), self.main_subgraph()
            else:
                ids, arcs = self.vertices(), self.significant_edges()
            return average_path(ids, arcs, store(), rounds)
        return self._stage_in_rounds(f"avg_path_{scope}_{rounds}", build)

    def vertex_count(self) -> int:
        if "vertex_count" not in self._cache:
            self._cache["vertex_count"] = self.vertices().count()
        return self._cache["vertex_count"]


def _of(which: str, stage: str) -> str:
    return stage if which == "significant" else f"{which}_{stage}"


def names_of(vertices: DataFrame) -> DataFrame:
    return vertices.select("id", "topic")


def with_topic(df: DataFrame, vertices: DataFrame) -> DataFrame:
    return df.join(names_of(vertices), "id")
