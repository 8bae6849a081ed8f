"""Iterative graph algorithms. Every iteration is materialized, so losing an executor recomputes at most one."""

from dataclasses import dataclass
from functools import partial
from itertools import count, cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from courseshelf.operators.skew import (
    LookupTable,
    get_target_partition_count,
    salted_join,
    with_group_totals,
)
from courseshelf.scratch import (
    cached,
    materialize,
    persist_with_metrics,
    create_scratch_folder,
    stage,
)

DAMPING = 0.85
PAGERANK_STEPS = 20
EDGES_PER_LANE = 10_000


@dataclass(frozen=True)
class LinkGraph:
    """Directed graph with works as nodes and recommendations as edges.

    ``nodes`` has a ``link`` with its in-degree (``in_links``) and out-degree (``out_links``). ``edges`` has a
    source ``link``, its ``target`` and a ``lane``, the salt that spreads a hub's outgoing edges across tasks.
    """

    nodes: DataFrame
    edges: DataFrame
    size: int


def build_recommendation_graph(catalog: DataFrame, stored: DataFrame) -> LinkGraph:
    """Build a graph of catalog links, with an edge to each stored neighbor that is another link in the catalog."""
    entry_links = catalog.select("id", "link").filter("link IS NOT NULL")
    links = entry_links.select("link").distinct()
    adjacency = stored.select("id", col("neighbors.link").alias("targets")).join(
        entry_links, "id"
    )
    raw_edges = materialize(
        adjacency.select("link", explode("targets").alias("target"))
        .filter("link != target")
        .distinct()
    )
    valid_edges = materialize(
        salted_join(raw_edges, links.toDF("target"), ["target"], spread_by="link")
    )
    with_degree = with_group_totals(
        valid_edges, "link", "target", out_links=(F.sum, lit(1))
    )
    edges = materialize(
        with_degree.select(
            "link", "target", pmod(xxhash64("target"), _edge_salt_count()).alias("lane")
        )
    )

    endpoints = links.withColumn("end", lit(None).cast("string")).unionByName(
        valid_edges.unpivot([], None, "end", "link")
    )
    degrees = endpoints.groupBy("link").agg(
        count_if(col("end") == "target").alias("in_links"),
        count_if(col("end") == "link").alias("out_links"),
    )
    nodes, metrics = persist_with_metrics(degrees, size=F.count("*"))
    return LinkGraph(nodes, edges, metrics["size"])


def _edge_salt_count() -> Column:
    return ceil(col("out_links") / EDGES_PER_LANE)


def _partition_edges(graph: LinkGraph) -> DataFrame:
    """Partition and sort edges by the ``_send_messages`` join key. Once cached, they need no more shuffles or sorts."""
    num_partitions = get_target_partition_count(graph.edges.sparkSession)
    return graph.edges.repartition(num_partitions, "link", "lane").sortWithinPartitions(
        "link", "lane"
    )


def _send_messages(
    senders: DataFrame, edges: DataFrame, message: Column, name: str
) -> DataFrame:
    """Send each sender's ``message`` along its outgoing edges. Return one row per edge, with the target as ``link``."""
    salts = explode(sequence(lit(0), _edge_salt_count() - 1)).alias("lane")
    outgoing = senders.filter("out_links > 0").select(
        "link", message.alias(name), salts
    )
    return outgoing.join(edges.hint("merge"), ["link", "lane"]).select(
        col("target").alias("link"), name
    )


def pagerank(
    graph: LinkGraph, iterations: int = PAGERANK_STEPS, damping: float = DAMPING
) -> DataFrame:
    """Compute PageRank as ``importance`` in a fixed number of iterations. Dangling nodes' rank is spread evenly."""
    nodes = graph.nodes.withColumn("inflow", lit(0.0))
    num_nodes = max(graph.size, 1)
    state, importance = nodes, lit(1 / num_nodes)
    with cached(_partition_edges(graph)) as edges:
        for _ in range(iterations):
            contributions = _send_messages(
                state, edges, importance / col("out_links"), "inflow"
            )
            aggregated = (
                nodes.unionByName(contributions, allowMissingColumns=True)
                .groupBy("link")
                .agg(
                    *(
                        F.sum(name).alias(name)
                        for name in ("in_links", "out_links", "inflow")
                    )
                )
            )
            state, metrics = persist_with_metrics(aggregated, inflow=F.sum("inflow"))
            # Ranks sum to 1, so any mass not propagated along an edge is redistributed uniformly.
            importance = (
                1 - damping * (metrics["inflow"] or 0.0)
            ) / num_nodes + damping * col("inflow")
    return state.select("link", importance.alias("importance"), "in_links", "out_links")


def shortest_hops(graph: LinkGraph, sources: DataFrame) -> DataFrame:
    """Compute each node's minimum ``hops`` from any ``link`` in ``sources`` by breadth-first search.

    ``nearest_start`` is the closest source, with ties going to the smallest link. Each iteration shuffles and writes
    only its frontier. The edges and visited nodes are only scanned, unless the frontier is too large to broadcast.
    """
    spark = graph.nodes.sparkSession
    frontier_dir = create_scratch_folder(spark, "frontiers")
    hubs = LookupTable(
        graph.nodes.filter(col("out_links") > EDGES_PER_LANE).select(
            "link", "out_links"
        )
    )

    def append_frontier(frontier: DataFrame, hops: int) -> DataFrame:
        frontier.write.parquet(f"{frontier_dir}/hops={hops}")
        return spark.read.schema("link string, nearest_start string, hops int").parquet(
            frontier_dir
        )

    frontier = (
        sources.select("link", col("link").alias("nearest_start")).dropna().distinct()
    )
    with cached(_partition_edges(graph)) as edges:
        for hops in count():
            visited, metrics = persist_with_metrics(
                frontier, keep=partial(append_frontier, hops=hops), size=F.count("*")
            )
            if not metrics["size"]:
                break
            senders = hubs.join(
                visited.filter(col("hops") == hops), ["link"], "link", "left"
            ).fillna({"out_links": 1})
            messages = _send_messages(
                senders, edges, col("nearest_start"), "nearest_start"
            )
            candidates = LookupTable(
                messages.groupBy("link").agg(
                    F.min("nearest_start").alias("nearest_start")
                )
            )
            frontier = candidates.table.subtract(
                candidates.join(visited.select("link"), ["link"], "link")
            )
    return graph.nodes.join(visited, "link", "left").select(
        "link", "hops", "nearest_start"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column undirected edge list to its ``root``, the smallest node in its component.

    Roots have no row of their own. Large-star and small-star steps alternate (Kiveris et al., 2014)
    until neither changes an edge, which takes about log n steps even for one long chain.
    """
    endpoints = [
        greatest(*edges.columns).alias("node"),
        least(*edges.columns).alias("root"),
    ]
    edges = stage(edges.select(*endpoints).filter("node != root").distinct())
    steps = cycle([_large_star, _small_star])
    unchanged_steps = 0
    while unchanged_steps < 2:
        updated_edges = (
            next(steps)(edges)
            .groupBy("node", "root")
            .agg(bool_or("moved").alias("moved"))
        )
        edges, metrics = persist_with_metrics(
            updated_edges, keep=stage, moved=count_if("moved")
        )
        unchanged_steps = 0 if metrics["moved"] else unchanged_steps + 1
    return edges.select("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbor, if it has a smaller one."""
    min_neighbors = (
        edges.groupBy("node")
        .agg(F.min("root").alias("lower"))
        .withColumnRenamed("node", "root")
    )
    joined = salted_join(edges, min_neighbors, ["root"], spread_by="node", how="left")
    return joined.select(
        "node",
        coalesce("lower", "root").alias("root"),
        col("lower").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbors to the smallest of them."""
    edges = with_group_totals(edges, "node", "root", lowest=(F.min, col("root")))
    is_moved = col("root") != col("lowest")
    node = when(is_moved, col("root")).otherwise(col("node"))
    return edges.select(
        node.alias("node"), col("lowest").alias("root"), is_moved.alias("moved")
    )
