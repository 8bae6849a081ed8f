"""Connected components in two phases: contract bounded edge partitions locally, then merge across the cluster."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, count, greatest, least, pmod, xxhash64

from courseshelf.operators.graph import connected_components
from courseshelf.operators.skew import lookup_join, get_target_partition_count
from courseshelf.schemas import record
from courseshelf.scratch import stage
from courseshelf.similarity.selection import merge_roots

LINKS_PER_PORTION = 1_000_000


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node in its connected component.

    ``edges`` has a ``block`` and two endpoint columns. Each block is hash-partitioned, and a task contracts each
    partition to star graphs. Only edges between different stars go through the iterative ``connected_components``.
    """
    endpoints = edges.drop("block").columns
    edges = stage(
        edges.select(
            "block", greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
        )
    )
    partition_counts_df = edges.groupBy("block").agg(
        ceil(count("*") / LINKS_PER_PORTION).alias("portion")
    )
    node_type = edges.schema["node"].dataType
    stars_df = stage(
        lookup_join(edges, partition_counts_df, ["block"], spread_by="node")
        .withColumn("portion", pmod(xxhash64("node"), "portion"))
        .repartition(get_target_partition_count(edges.sparkSession), "block", "portion")
        .groupBy("block", "portion")
        .applyInArrow(_contract_batches, record(node=node_type, center=node_type))
        .withColumn("lowest", F.min("center").over(Window.partitionBy("node")))
    )
    roots_df = connected_components(stars_df.select("center", "lowest")).toDF(
        "lowest", "root"
    )
    nodes_df = lookup_join(
        stage(stars_df.select("node", "lowest").distinct()),
        roots_df,
        ["lowest"],
        "node",
        "left",
    )
    return nodes_df.select("node", coalesce("root", "lowest").alias("root"))


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each ``node`` with its star's ``center``, flushing the edge buffer at twice the target partition size."""
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch)
        if num_edges >= 2 * LINKS_PER_PORTION:
            yield _contract_edges(pa.Table.from_batches(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _contract_edges(pa.Table.from_batches(buffer))


def _contract_edges(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.chunked_array([*edges["node"].chunks, *edges["root"].chunks])
    nodes = endpoints.unique().sort()
    centers = merge_roots(
        np.arange(len(nodes)), *np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    )
    return pa.record_batch({"node": nodes, "center": nodes.take(centers)})
