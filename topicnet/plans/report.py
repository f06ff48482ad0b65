"""The network report: headline figures of both citation graphs as one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicnet.plans import citations as cit
from topicnet.storage import VersionedTable, work_root


def _graph_figures(net, which: str) -> dict[str, float]:
    edges = net.edge_set(which)
    e = edges.agg(F.count(F.lit(1)).alias("edges"),
                  F.count(F.when(F.col("src") == F.col("dst"), 1)).alias("loops")).first()
    deg = net.degrees(which)
    d = deg.agg(F.count(F.lit(1)).alias("connected"), F.max("degree").alias("max_degree")).first()
    sizes = net.component_sizes(which).agg(F.count(F.lit(1)).alias("components"),
                                           F.max("size").alias("largest")).first()
    vertices = net.vertex_count()
    return {
        "records": net.records(),
        "vertices": vertices,
        "edges": e["edges"],
        "loops": e["loops"],
        "isolated": vertices - d["connected"],
        "components": sizes["components"],
        "largest_component": sizes["largest"] or 0,
        "max_degree": d["max_degree"] or 0,
    }


def network_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """(graph, metric, value) for the count and the significant graph, 18 rows.

    Runs the whole analysis: stores both graphs and their component labels,
    then writes the report table to ``out`` (by default under the shared
    checkpoint location) and returns it.
    """
    net = cit.network(spark, data_dir)
    target = out or f"{work_root(spark)}/topicnet/reports/citations"
    cit.build_topic_graph(spark, data_dir, f"{target}/count_graph")
    cit.significant_topic_graph(spark, data_dir, f"{target}/significant_graph")
    for which in ("count", "significant"):
        VersionedTable(spark, f"{target}/{which}_components").write(net.components(which))
    rows = [("count", k, float(v)) for k, v in _graph_figures(net, "count").items()]
    rows += [("significant", k, float(v)) for k, v in _graph_figures(net, "significant").items()]
    triangles = net.triangles().count()
    average = net.clustering().agg(F.avg("coefficient").alias("a")).first()["a"]
    rows.append(("significant", "triangles", float(triangles)))
    rows.append(("significant", "average_clustering", None if average is None else float(average)))
    report = spark.createDataFrame(rows, "graph string, metric string, value double")
    return VersionedTable(spark, f"{target}/report").write(report)
