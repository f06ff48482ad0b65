"""Jobs over citation deliveries: snapshot, topics, the two topic graphs and reports.

Each public function takes a session and the folder that holds the citation
tables (``citations.parquet``, ``deleted_citations.parquet`` and, where
named, ``descriptors.parquet`` / ``path_requests.parquet``) and returns a
DataFrame.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicnet.functions.topics import major_topic_names, qualifier_only_major_positions
from topicnet.operators import cooccur as co
from topicnet.operators import paths as bfs
from topicnet.operators.significance import DEFAULT_THRESHOLD
from topicnet.plans import analysis as an
from topicnet.plans.network import TopicNetwork, names_of
from topicnet.schemas import PATH_REQUEST
from topicnet.sources.citations import read_citations, read_deletions
from topicnet.sources.records import citation_records
from topicnet.sources.snapshot import SnapshotTable
from topicnet.sources.xml import read_citation_xml, read_xml_deliveries, read_xml_notices, xml_records
from topicnet.storage import VersionedTable, file_fingerprint, work_root


def _inputs(data_dir: str) -> list[str]:
    return [f"{data_dir}/citations.parquet", f"{data_dir}/deleted_citations.parquet"]


def snapshot_table(spark: SparkSession, data_dir: str) -> SnapshotTable:
    """The stored table into which the deliveries found in ``data_dir`` are merged."""
    name = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return SnapshotTable(spark, f"{work_root(spark)}/topicnet/snapshots/{name}")


def _merged(spark: SparkSession, data_dir: str) -> tuple[SnapshotTable, list[str]]:
    """The stored table with everything in ``data_dir`` merged into it, and the names of its deliveries."""
    citations = read_citations(spark, f"{data_dir}/citations.parquet")
    deletions = read_deletions(spark, f"{data_dir}/deleted_citations.parquet")
    table = snapshot_table(spark, data_dir)
    return table, table.merge(citations, deletions)


def current_citation_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current row per article, by all deliveries and deletion notices in ``data_dir``.

    Deliveries that the stored table lacks are merged into it, all in one job; those it
    holds stay as they are.
    """
    table, deliveries = _merged(spark, data_dir)
    return table.current(deliveries)


def network(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> TopicNetwork:
    """The citation topic network of the current articles.

    Its significant graph keeps the edges that score above ``threshold``; the functions of
    :mod:`topicnet.plans.analysis` take it with their own parameters.
    """
    def records():
        table, deliveries = _merged(spark, data_dir)
        return citation_records(table.current_topics(deliveries))

    return TopicNetwork.open(spark, "citations", _inputs(data_dir), records, threshold)


def xml_network(spark: SparkSession, path: str, threshold: float = DEFAULT_THRESHOLD) -> TopicNetwork:
    """The topic network of the citation files in XML under ``path``; every record in them counts."""
    return TopicNetwork.open(
        spark, "xml_citations", [path], lambda: xml_records(read_citation_xml(spark, path)), threshold)


def article_major_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return network(spark, data_dir).topics().withColumnRenamed("record", "pmid")


def qualifier_only_major_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headings of current articles left out because only a qualifier is flagged major."""
    current = current_citation_snapshot(spark, data_dir)
    hits = current.select("pmid", F.explode(qualifier_only_major_positions(F.col("mesh_headings"))).alias("h"))
    return hits.select(
        "pmid",
        F.col("h.position").cast("int").alias("position"),
        F.col("h.heading.descriptor_name").alias("descriptor_name"),
        F.col("h.heading.descriptor_major").alias("descriptor_major"),
    )


def unmatched_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics whose exact name is no vocabulary descriptor name, with counts."""
    vocab = spark.read.parquet(f"{data_dir}/descriptors.parquet").select(F.col("descriptor_name").alias("topic"))
    occ = co.assignments(network(spark, data_dir).topics())
    return (
        occ.join(vocab, "topic", "left_anti")
        .groupBy("topic")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.countDistinct("record").alias("records"))
    )


def store_count_graph(net: TopicNetwork, target: str) -> DataFrame:
    """Write the count graph's edges and vertices under ``target`` as new versions; returns the vertices."""
    meta = {"records": net.records()}
    VersionedTable(net.spark, f"{target}/edges").write(net.edges().select("src", "dst", "cnt"), meta=meta)
    return VersionedTable(net.spark, f"{target}/vertices").write(net.vertices().select("id", "topic", "cnt"), meta=meta)


def store_significant_graph(net: TopicNetwork, target: str) -> DataFrame:
    """Write the significant graph's vertices, removed pairs and named edges under ``target`` as new versions; returns the edges."""
    meta = {"records": net.records(), "threshold": net.threshold}
    VersionedTable(net.spark, f"{target}/vertices").write(net.vertices().select("id", "topic", "cnt"), meta=meta)
    VersionedTable(net.spark, f"{target}/removed_pairs").write(an.removed_pairs(net), meta=meta)
    return VersionedTable(net.spark, f"{target}/edges").write(an.significant_edges_named(net), meta=meta)


def build_topic_graph(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store the count graph: vertices, edges and the record total T.

    The graph is written to ``out`` (by default a folder under the shared
    checkpoint location) as a new committed version of each table, which
    replaces the graph a previous run stored there. Returns the vertices.
    """
    return store_count_graph(network(spark, data_dir), out or f"{work_root(spark)}/topicnet/graphs/citations")


def significant_topic_graph(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store the significant graph: kept edges with names, removed pairs, all vertices."""
    return store_significant_graph(network(spark, data_dir), out or f"{work_root(spark)}/topicnet/graphs/citations_significant")


def xml_topic_network(spark: SparkSession, citations: str, deletions: str, out: str | None = None,
                      threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """From delivered XML files, with revisions and deletion notices, to both stored graphs.

    ``citations`` and ``deletions`` are folders of XML files with whole records and with notices. Returns the significant edges.
    """
    def records():
        table = snapshot_table(spark, citations)
        return citation_records(table.current_topics(table.merge(read_xml_deliveries(spark, citations), read_xml_notices(spark, deletions))))

    net = TopicNetwork.open(spark, "xml_deliveries", [citations, deletions], records, threshold)
    target = out or f"{work_root(spark)}/topicnet/graphs/xml_citations"
    store_count_graph(net, f"{target}/count")
    return store_significant_graph(net, f"{target}/significant")


def path_requests(spark: SparkSession, data_dir: str, net: TopicNetwork) -> DataFrame:
    """Requests with start and target resolved to vertex ids by exact name."""
    req = spark.read.schema(PATH_REQUEST).parquet(f"{data_dir}/path_requests.parquet")
    names = names_of(net.vertices())
    return (
        req.join(names.select(F.col("topic").alias("from_topic"), F.col("id").alias("start")), "from_topic")
        .join(names.select(F.col("topic").alias("to_topic"), F.col("id").alias("target")), "to_topic")
        .select("request_id", "start", "target")
    )


def shortest_topic_paths(spark: SparkSession, data_dir: str, max_len: int = 10) -> DataFrame:
    """All shortest directed paths per request inside the main significant component."""
    net = network(spark, data_dir)
    inside = net.largest_component_ids("significant")
    req = (
        path_requests(spark, data_dir, net)
        .join(inside.withColumnRenamed("id", "start"), "start", "left_semi")
        .join(inside.withColumnRenamed("id", "target"), "target", "left_semi")
    )
    arcs = bfs.directed_arcs(net.main_subgraph())
    return bfs.shortest_paths(arcs, req, names_of(net.vertices()), max_len)


def undirected_shortest_paths(spark: SparkSession, data_dir: str, max_len: int = 10) -> DataFrame:
    """All shortest paths per request in the whole significant graph, edges both ways."""
    net = network(spark, data_dir)
    arcs = bfs.undirected_arcs(net.significant_edges())
    return bfs.shortest_paths(arcs, path_requests(spark, data_dir, net), names_of(net.vertices()), max_len)


def topic_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per occurrence of a major topic in a current article."""
    net = network(spark, data_dir)
    return an.topic_assignments(net)


def topic_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct major topics and the number of current articles T."""
    net = network(spark, data_dir)
    return an.topic_total(net)


def topic_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each major topic over all current articles."""
    net = network(spark, data_dir)
    return an.topic_frequency(net)


def top_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent major topics, ranked."""
    net = network(spark, data_dir)
    return an.top_topics(net)


def frequency_of_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each topic frequency, how many topics have it."""
    net = network(spark, data_dir)
    return an.frequency_of_frequency(net)


def pair_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct co-occurring pairs against the possible pairs."""
    net = network(spark, data_dir)
    return an.pair_total(net)


def pair_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-occurrence count of each topic pair, by names."""
    net = network(spark, data_dir)
    return an.pair_frequency(net)


def top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent topic pairs, ranked."""
    net = network(spark, data_dir)
    return an.top_pairs(net)


def topic_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverted index: the articles of every occurrence of each topic."""
    net = network(spark, data_dir)
    return an.topic_postings(net)


def topic_vertex_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense vertex id of each topic, by byte order of the name."""
    net = network(spark, data_dir)
    return an.topic_vertex_ids(net)


def vertex_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniqueness and density check of vertex ids and names."""
    net = network(spark, data_dir)
    return an.vertex_id_audit(net)


def topic_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges of the count graph with integer ids and counts."""
    net = network(spark, data_dir)
    return an.topic_edges(net)


def edge_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-graph edges with both ends' names and frequencies."""
    net = network(spark, data_dir)
    return an.edge_triplets(net)


def topic_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree of every count-graph vertex that has an edge."""
    net = network(spark, data_dir)
    return an.degrees_named(net, "count")


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices per degree in the count graph, also written for plotting."""
    net = network(spark, data_dir)
    return an.degree_distribution(net, "count")


def degree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the count graph's degree distribution table."""
    net = network(spark, data_dir)
    return an.degree_summary(net, "count")


def hub_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-graph vertices whose degree exceeds the hub bound."""
    net = network(spark, data_dir)
    return an.hub_topics(net)


def isolated_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-graph vertices without any edge."""
    net = network(spark, data_dir)
    return an.isolated_topics(net, "count")


def non_isolated_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-graph vertex table without its isolated vertices."""
    net = network(spark, data_dir)
    return an.non_isolated_vertices(net)


def chi_square_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-squared score of every count-graph edge."""
    net = network(spark, data_dir)
    return an.chi_square_edges(net)


def removed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs dropped by the significance filter, with names and scores."""
    net = network(spark, data_dir)
    return an.removed_pairs(net)


def graph_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the count graph against the significant graph."""
    net = network(spark, data_dir)
    return an.graph_comparison(net)


def significant_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree of every significant-graph vertex that keeps an edge."""
    net = network(spark, data_dir)
    return an.degrees_named(net, "significant")


def significant_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices per degree in the significant graph, also written for plotting."""
    net = network(spark, data_dir)
    return an.degree_distribution(net, "significant")


def significant_degree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the significant graph's degree distribution table."""
    net = network(spark, data_dir)
    return an.degree_summary(net, "significant")


def significant_top_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most connected topics of the significant graph."""
    net = network(spark, data_dir)
    return an.top_hubs(net, "significant")


def significant_isolated_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices left without any edge by the significance filter."""
    net = network(spark, data_dir)
    return an.isolated_topics(net, "significant")


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component label (smallest id) of every count-graph vertex."""
    net = network(spark, data_dir)
    return an.components(net, "count")


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices per component of the count graph."""
    net = network(spark, data_dir)
    return an.component_sizes(net, "count")


def largest_component_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics of the largest count-graph component."""
    net = network(spark, data_dir)
    return an.largest_component_topics(net, "count")


def small_component_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample topics of the three largest small count-graph components."""
    net = network(spark, data_dir)
    return an.small_component_samples(net, "count")


def topic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics containing the search texts, with their count-graph component."""
    net = network(spark, data_dir)
    return an.topic_search(net, "count")


def significant_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component label (smallest id) of every significant-graph vertex."""
    net = network(spark, data_dir)
    return an.components(net, "significant")


def significant_component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices per component of the significant graph."""
    net = network(spark, data_dir)
    return an.component_sizes(net, "significant")


def significant_largest_component_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics of the largest significant-graph component."""
    net = network(spark, data_dir)
    return an.largest_component_topics(net, "significant")


def significant_small_component_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample topics of the three largest small significant-graph components."""
    net = network(spark, data_dir)
    return an.small_component_samples(net, "significant")


def significant_topic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics containing the search texts, with their significant-graph component."""
    net = network(spark, data_dir)
    return an.topic_search(net, "significant")


def component_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components, largest size and singletons of both graphs."""
    net = network(spark, data_dir)
    return an.component_summary(net)


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles through each vertex of the significant graph."""
    net = network(spark, data_dir)
    return an.triangle_counts(net)


def triangle_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every triangle of the significant graph with its topics."""
    net = network(spark, data_dir)
    return an.triangle_list(net)


def wedge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-edge paths centred on each vertex, closed and open."""
    net = network(spark, data_dir)
    return an.wedge_counts(net)


def clustering_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local clustering coefficient per significant-graph vertex."""
    net = network(spark, data_dir)
    return an.clustering_coefficients(net)


def clustering_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices per rounded clustering coefficient."""
    net = network(spark, data_dir)
    return an.clustering_distribution(net)


def clustering_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average clustering coefficient and a summary of its distribution."""
    net = network(spark, data_dir)
    return an.clustering_average(net)


def largest_component_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Significant edges inside the largest significant component."""
    net = network(spark, data_dir)
    return an.largest_component_subgraph(net)


def avg_path_message_passing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average directed path length per main-component vertex, ten rounds."""
    net = network(spark, data_dir)
    return an.avg_path(net, "main")


def avg_path_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the message-passing average path values."""
    net = network(spark, data_dir)
    return an.avg_path_summary(net)


def ingest_citations(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Validate delivered citation rows; write the clean table and the quarantine.

    Both tables go to ``out`` (by default a folder named by the input under
    the shared checkpoint location) as new committed versions; the clean rows
    are returned.
    """
    from topicnet.sources.citations import ingest_citations as ingest

    source = f"{data_dir}/citations.parquet"
    target = out or f"{work_root(spark)}/topicnet/ingest-{file_fingerprint(spark, [source])}"
    return ingest(spark, source, f"{target}/clean", f"{target}/quarantine")


def approx_topic_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct major topics, from a HyperLogLog sketch."""
    from topicnet.operators.approx import distinct_estimate

    return distinct_estimate(co.assignments(network(spark, data_dir).topics()), "topic")


def approx_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent pairs from a frequent-items sketch and a recount of its candidates."""
    from topicnet.operators.approx import top_pairs_estimate

    return top_pairs_estimate(network(spark, data_dir).topics())


def approx_triangle_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of triangles in the significant graph, by colour sampling."""
    from topicnet.operators.approx import triangle_total_estimate

    return triangle_total_estimate(network(spark, data_dir).significant_edges())


def approx_average_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated average clustering coefficient of the significant graph, by wedge sampling."""
    from topicnet.operators.approx import average_clustering_estimate

    net = network(spark, data_dir)
    return average_clustering_estimate(net.significant_edges(), net.degrees("significant"))


def mean_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean and largest undirected distance inside the main significant component."""
    return an.mean_distance(network(spark, data_dir))


def sampled_mean_distance(spark: SparkSession, data_dir: str, sources: int = 100, seed: int = 7) -> DataFrame:
    """Mean undirected distance in the main significant component from sampled sources.

    ``sources`` vertices are drawn uniformly (a seeded random order); their
    searches run together and their distances to every other vertex are
    averaged. With as many sources as vertices the figure is exact.
    """
    net = network(spark, data_dir)
    inside = net.largest_component_ids("significant")
    if sources >= inside.count():
        # Every vertex is a source: no random order needed (and a take-ordered
        # sized by a huge limit would reserve memory for that many rows per task).
        picked = inside.select(F.col("id").alias("key"), "id")
    else:
        picked = inside.orderBy(F.rand(seed), "id").limit(sources).select(F.col("id").alias("key"), "id")
    picked = picked.checkpoint(eager=True)
    s = picked.count()
    totals = an.main_distances(net, picked).agg(F.sum("total").alias("total"), F.sum("reached").alias("pairs")).first()
    estimate = None if not totals["pairs"] else float(totals["total"]) / float(totals["pairs"])
    return spark.createDataFrame([(s, estimate)], "sources long, estimate double")


def journal_topic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per journal and major topic: how many of the journal's current articles list it.

    Columns: journal_id, title (from ``journals.parquet``, null for an unknown
    journal), topic, cnt (articles of the journal listing the topic at least
    once), articles (all current articles of the journal, also those without
    a major topic), share = cnt / articles, and lift = share divided by the
    topic's share of all current articles; a lift well above 1 marks the
    journals that drive a topic. Articles without a journal form one group
    with a null journal_id.

    The counts are partial aggregates keyed by (journal, topic), so a journal
    holding a large share of all articles is combined inside every task and
    spread over the shuffle by topic; the joins that follow see one row per
    (journal, topic), per journal and per topic.
    """
    current = current_citation_snapshot(spark, data_dir).select("pmid", "journal_id", "mesh_headings")
    listed = current.select(
        "journal_id", F.explode(F.array_distinct(major_topic_names(F.col("mesh_headings")))).alias("topic"))
    per = listed.groupBy("journal_id", "topic").agg(F.count(F.lit(1)).alias("cnt"))
    articles = current.groupBy(F.col("journal_id").alias("j")).agg(F.count(F.lit(1)).alias("articles"))
    topic_articles = listed.groupBy("topic").agg(F.count(F.lit(1)).alias("topic_articles"))
    total = float(network(spark, data_dir).records())
    titles = spark.read.parquet(f"{data_dir}/journals.parquet").select(F.col("journal_id").alias("jt"), "title")
    share = F.col("cnt").cast("double") / F.col("articles")
    return (
        per.join(articles, per["journal_id"].eqNullSafe(articles["j"]))
        .join(topic_articles, "topic")
        .join(titles, F.col("journal_id") == F.col("jt"), "left")
        .select("journal_id", "title", "topic", "cnt", "articles", share.alias("share"),
                (share / (F.col("topic_articles").cast("double") / F.lit(total))).alias("lift"))
    )


def topic_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic frequencies rolled up the descriptor hierarchy.

    Every tree number of a vocabulary descriptor (``descriptors.parquet``)
    places it in the hierarchy; each dotted prefix of a tree number is an
    ancestor node (``C20.044.924`` lies under ``C20.044`` and ``C20``). Topics
    are matched to descriptors by exact name. Per node: depth (number of
    segments), topics (distinct topics at or below it) and occurrences (their
    summed frequency over all current articles), so a hub topic's branch can
    be set against its parent's. Topics matching no descriptor are left out.

    Every (topic, node) placement is distinct before it is counted, so a topic
    with several tree numbers under one node counts once there; the counts
    are partial aggregates, so the few top-level nodes, which collect most
    placements, are combined inside every task before the shuffle.
    """
    freq = network(spark, data_dir).vertices().select("topic", "cnt")
    trees = spark.read.parquet(f"{data_dir}/descriptors.parquet").select(
        F.col("descriptor_name").alias("topic"), F.explode("tree_numbers").alias("tree"))
    segments = F.split(F.col("tree"), r"\.")
    ancestors = F.transform(F.sequence(F.lit(1), F.size(segments)),
                            lambda i: F.array_join(F.slice(segments, 1, i), "."))
    placed = (
        trees.where(F.col("tree").isNotNull() & (F.col("tree") != F.lit("")))
        .select("topic", F.explode(ancestors).alias("node"))
        .distinct()
    )
    return (
        placed.join(freq, "topic")
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("topics"), F.sum("cnt").cast("long").alias("occurrences"))
        .select("node", F.size(F.split(F.col("node"), r"\.")).cast("int").alias("depth"), "topics", "occurrences")
    )


# Stands for a missing publication year in composite keys; no real year is this small.
_NO_YEAR = -(2 ** 31)


def yearly_topic_network_growth(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    """The topic network of each publication year, in one set of jobs for all years.

    One row per ``pub_year`` of the current articles (null year included):
    articles (T of that year), topics (distinct major topics), edges
    (distinct co-occurring pairs, loops included), significant_edges (pairs
    whose chi-squared score over that year's articles is above the
    threshold) and largest_component (vertices in the largest connected
    component of that year's count graph; 0 without topics).

    All years are counted together: topic and pair counts are partial
    aggregates keyed by (year, topic) and (year, pair), and the per-year
    graphs are one disjoint graph over composite vertex keys
    ``year * 2**32 + topic id``, so a single components run labels every
    year and a busy year is spread over the cluster like any other key.
    """
    from topicnet.operators import components as cc
    from topicnet.operators.rounds import RoundStore
    from topicnet.operators.significance import DEFAULT_THRESHOLD
    from topicnet.functions.stats import chi_square

    net = network(spark, data_dir)
    limit = DEFAULT_THRESHOLD if threshold is None else threshold
    table, deliveries = _merged(spark, data_dir)
    current = table.current_topics(deliveries, keep=("pub_year",))
    year = F.coalesce(F.col("pub_year"), F.lit(_NO_YEAR)).cast("long").alias("g")
    articles = current.groupBy(year).agg(F.count(F.lit(1)).alias("articles"))
    records = (
        current.select(F.col("pmid").alias("record"), year, "topics")
        .where(F.size("topics") > 0)
    )
    ids = net.vertices().select("topic", "id")
    freq = net.table("yearly_topic_frequency").get_or_build(lambda: (
        records.select("g", F.explode("topics").alias("topic"))
        .groupBy("g", "topic").agg(F.count(F.lit(1)).alias("cnt"))
        .join(ids, "topic")
        .withColumn("key", F.col("g") * F.lit(2 ** 32) + F.col("id"))
    ))
    pairs = net.table("yearly_pair_frequency").get_or_build(lambda: (
        co.pair_occurrences(records, keep=("g",))
        .groupBy("g", "topic_a", "topic_b").agg(F.count(F.lit(1)).alias("cnt"))
    ))
    a = freq.select("g", F.col("topic").alias("topic_a"), F.col("cnt").alias("ya"), F.col("key").alias("src"))
    b = freq.select("g", F.col("topic").alias("topic_b"), F.col("cnt").alias("yb"), F.col("key").alias("dst"))
    scored = (
        pairs.join(a, ["g", "topic_a"]).join(b, ["g", "topic_b"]).join(articles, "g")
        .select("g", "src", "dst", chi_square(F.col("cnt"), F.col("ya"), F.col("yb"), F.col("articles")).alias("chi_sq"))
    )
    edge_counts = scored.groupBy("g").agg(
        F.count(F.lit(1)).alias("edges"),
        F.count(F.when(F.col("chi_sq") > F.lit(limit), 1)).alias("significant_edges"),
    )
    store = RoundStore(spark, f"{net.base}/yearly_component_rounds")
    labels = cc.connected_components(freq.select(F.col("key").alias("id")), scored.select("src", "dst"), store)
    largest = (
        labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
        .groupBy(F.shiftright(F.col("component"), 32).alias("g")).agg(F.max("size").alias("largest_component"))
    )
    topics = freq.groupBy("g").agg(F.count(F.lit(1)).alias("topics"))
    return (
        articles.join(topics, "g", "left").join(edge_counts, "g", "left").join(largest, "g", "left")
        .select(
            F.when(F.col("g") != F.lit(_NO_YEAR), F.col("g").cast("int")).alias("pub_year"),
            "articles",
            F.coalesce("topics", F.lit(0)).cast("long").alias("topics"),
            F.coalesce("edges", F.lit(0)).cast("long").alias("edges"),
            F.coalesce("significant_edges", F.lit(0)).cast("long").alias("significant_edges"),
            F.coalesce("largest_component", F.lit(0)).cast("long").alias("largest_component"),
        )
    )
