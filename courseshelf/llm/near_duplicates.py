"""Cluster near-duplicate documents: generate candidates with min-max hashing, then verify them on full shingle sets.

1. Documents with identical shingle sets are deduplicated. The rest are assigned to one LSH bucket per signature band.
2. Buckets with the same minimum document id (their leader) form one candidate group. A task compares a group's full
   shingle sets and returns one edge per document instead of all matching pairs.
3. A group too large for one task is hash-partitioned into blocks twice, with different salts, which connects its near
   duplicates in linear time. Members that are still disconnected and share enough shingles with other components are
   then compared exhaustively, one pair of tiles at a time, so that no edge is lost.
4. Connected components are computed with distributed star contraction.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from courseshelf.llm.batches import find_group_boundaries, rebatch_by_group
from courseshelf.llm.columns import text_or_empty, unique_column_name
from courseshelf.llm.groups import document_key, find_duplicate_groups
from courseshelf.llm.shingles import MinMaxHashing, cluster_similar_sets, shingle_sets
from courseshelf.llm.workers import (
    map_batches,
    iter_and_release_memory,
    limit_arrow_batch_size,
)
from courseshelf.operators.graph import connected_components
from courseshelf.operators.ordering import top_n_per_group
from courseshelf.operators.skew import (
    lookup_join,
    get_target_partition_count,
    repartition_if_small,
)
from courseshelf.scratch import persist_with_metrics, stage

# Fixed overhead added to each document's shingle count when sizing blocks. It also bounds the documents per block.
DOCUMENT_WEIGHT = 100
_SKETCH = pa.struct(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "buckets": pa.list_(pa.int64())}
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two documents match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.
    The false negative rate is at most ``miss_rate``, and there are no false positives. ``block_shingles`` is the
    approximate number of shingles that a task compares at once; it affects only the execution plan.
    """

    width: int = 5
    percent: int = 80
    miss_rate: float = 1e-6
    seed: int = 0
    block_shingles: int = 500_000

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")


def _compute_sketches(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    hasher = MinMaxHashing.finding(
        likeness.percent / 100, likeness.miss_rate, seed=likeness.seed
    )

    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, likeness.width)
        return pa.array(
            [
                (len(shingles), xxh3_128_digest(shingles), hasher.buckets(shingles))
                for shingles in sets
            ],
            _SKETCH,
        )

    @arrow_udf("n_shingles bigint, digest binary, buckets array<bigint>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return iter_and_release_memory(map(sketch_batch, batches))

    columns = (
        "doc_id",
        document_key("text").alias("key"),
        sketch(text_or_empty("text")).alias("sketch"),
    )
    return stage(
        repartition_if_small(docs).select(*columns).select("doc_id", "key", "sketch.*")
    )


def _block_count(weight: Column, likeness: SimilarityConfig) -> Column:
    return ceil(weight / likeness.block_shingles)


def _find_candidates(
    docs: DataFrame, sketches: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the distinct documents that share an LSH bucket, with their ``text`` and candidate ``groups``."""
    distinct_sketches = stage(
        top_n_per_group(sketches, ["digest"], ["key"], 1).select(
            "doc_id", "n_shingles", "buckets"
        )
    )
    buckets = distinct_sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    with_leader = find_duplicate_groups(
        buckets, "bucket", "doc_id", leader=F.min("doc_id")
    )
    members = find_duplicate_groups(
        stage(with_leader.select("leader", "doc_id", "n_shingles").distinct()),
        "leader",
        "doc_id",
        blocks=_block_count(F.sum(col("n_shingles") + DOCUMENT_WEIGHT), likeness),
        smallest=F.min("n_shingles"),
    )
    # The collected set is bounded: a document belongs to at most one group per band.
    memberships = members.groupBy("doc_id").agg(
        collect_set(struct("leader", "blocks", "smallest")).alias("groups")
    )
    texts = docs.select(col("doc_id").cast("long"), "text").filter(
        col("text").rlike(r"\S")
    )
    return texts.join(memberships, "doc_id").dropDuplicates(["doc_id", "text"])


def _link_within_blocks(
    block_members: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Cluster the texts in each ``block`` and return an edge from each non-root ``label`` to its ``root``."""

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "block"):
            sets, labels = (
                shingle_sets(batch["text"], likeness.width),
                batch["label"].to_numpy(),
            )
            blocks = np.split(
                labels, find_group_boundaries(batch["block"].to_numpy())[1:-1]
            )
            roots = np.concatenate(
                [
                    cluster_similar_sets(
                        list(islice(sets, len(block))), block, likeness.percent
                    )
                    for block in blocks
                ]
            )
            yield pa.record_batch({"label": labels, "root": roots}).filter(
                labels != roots
            )

    partitioned = block_members.select("block", "label", "text").repartition(
        get_target_partition_count(block_members.sparkSession), "block"
    )
    return map_batches(
        partitioned.sortWithinPartitions("block", "label"),
        find_edges,
        "label bigint, root bigint",
    )


def _assign_blocks(candidates: DataFrame) -> DataFrame:
    """Assign one block per group, or hash-partition an oversized group with two salts so that its blocks overlap."""
    members = candidates.select(col("doc_id").alias("label"), "text", inline("groups"))
    salted = members.withColumn(
        "deal", explode(sequence(lit(1), least("blocks", lit(2))))
    )
    return salted.withColumn(
        "block", xxhash64("leader", "deal", pmod(xxhash64("label", "deal"), "blocks"))
    )


def _find_unresolved_members(
    split_members: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the members of split groups that share enough shingles with other components to possibly match one."""

    def compute_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [
                shingles.view(np.int64)
                for shingles in shingle_sets(batch["text"], likeness.width)
            ]
            yield batch.drop_columns("text").append_column(
                "shingles", pa.array(sets, pa.list_(pa.int64()))
            )

    texts = split_members.select("doc_id", "label", "text")
    sets = map_batches(
        texts, compute_shingles, "doc_id bigint, label bigint, shingles array<bigint>"
    )
    exploded = sets.selectExpr(
        "doc_id",
        "label",
        "size(shingles) AS n_shingles",
        "explode(shingles) AS shingle",
    )
    shared_shingles = find_duplicate_groups(
        exploded, "shingle", "doc_id", crosses=F.min("label") < F.max("label")
    ).filter("crosses")
    counts = shared_shingles.groupBy("doc_id").agg(
        count("*").alias("crossing"), F.min("n_shingles").alias("n_shingles")
    )

    percent = likeness.percent
    size = col("n_shingles").cast("long")
    min_union_size = greatest(size, size + col("smallest") - col("crossing"))
    members = split_members.join(counts, "doc_id").select(
        *counts.columns, "label", "text", inline("groups")
    )
    return members.filter(
        (col("blocks") > 1) & (100 * col("crossing") >= percent * min_union_size)
    )


def _assign_tile_pairs(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Assign blocks that pair each member outside its group's largest component with every other group member."""
    weights = members.groupBy("leader", "label").agg(
        F.sum(col("n_shingles") + DOCUMENT_WEIGHT).alias("weight")
    )
    layouts = weights.groupBy("leader").agg(
        F.max(struct("weight", "label"))["label"].alias("main"),
        _block_count(F.max("weight"), likeness).alias("main_tiles"),
        _block_count(F.sum("weight") - F.max("weight"), likeness).alias("other_tiles"),
    )
    is_main = col("label") == col("main")
    doc_hash = xxhash64("doc_id")
    main_tiles = col("main_tiles")
    other_tiles = col("other_tiles")
    tile = when(is_main, other_tiles + pmod(doc_hash, main_tiles)).otherwise(
        pmod(doc_hash, other_tiles)
    )
    n_partners = when(is_main, other_tiles).otherwise(other_tiles + main_tiles)
    with_layout = lookup_join(
        members, layouts.filter("other_tiles > 0"), ["leader"], "doc_id"
    )
    paired = with_layout.withColumn(
        "partner", explode(sequence(lit(0), n_partners - 1))
    )
    return paired.withColumn(
        "block", xxhash64("leader", least(tile, "partner"), greatest(tile, "partner"))
    )


def _find_component_roots(
    docs: DataFrame, sketches: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum id in its connected component."""
    valid_sketches = sketches.filter(
        "n_shingles > 0 AND doc_id IS NOT NULL"
    ).withColumn("doc_id", col("key.doc"))
    exact_edges = find_duplicate_groups(
        valid_sketches, "digest", "doc_id", first=F.min("doc_id")
    ).select("doc_id", "first")
    is_split = array_max("groups.blocks") > 1
    candidates, metrics = persist_with_metrics(
        _find_candidates(docs, valid_sketches, likeness),
        keep=stage,
        divided=count_if(is_split),
    )
    roots = connected_components(
        exact_edges.union(_link_within_blocks(_assign_blocks(candidates), likeness))
    )
    if not metrics["divided"]:
        return roots

    split_members = candidates.filter(is_split).join(
        roots.toDF("doc_id", "root"), "doc_id", "left"
    )
    unresolved = stage(
        _find_unresolved_members(
            stage(split_members.withColumn("label", coalesce("root", "doc_id"))),
            likeness,
        )
    )
    edges, metrics = persist_with_metrics(
        _link_within_blocks(_assign_tile_pairs(unresolved, likeness), likeness),
        keep=stage,
        found=count("*"),
    )
    if not metrics["found"]:
        return roots
    merged_roots = connected_components(edges)
    remapped = lookup_join(
        roots, merged_roots.toDF("root", "lower"), ["root"], "node", "left"
    )
    return remapped.select("node", coalesce("lower", "root").alias("root")).union(
        merged_roots
    )


def _assign_components(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    with limit_arrow_batch_size(docs.sparkSession):
        sketches = _compute_sketches(docs, likeness)
        roots = _find_component_roots(docs, sketches, likeness)
    # Avoid skew: joining on doc_id alone would send all rows with a null id to a single task.
    node = coalesce("doc_id", "key.variant")
    joined = sketches.withColumn("node", node).join(roots, "node", "left")
    component_id = when(col("doc_id").isNotNull(), coalesce("root", "node"))
    is_kept = component_id.eqNullSafe(col("doc_id"))
    return joined.select(
        "key",
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def near_duplicate_components(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` for each row.

    A text without words matches nothing. Neither does a row with a null id, which is kept with a null component. Rows
    that share an id form a single node with the edges of all their texts.
    """
    return _assign_components(docs, likeness).drop("key")


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``near_duplicate_components`` keeps, unmodified and deduplicated on id and text."""
    key_col = unique_column_name(docs, "key")
    dropped_keys = (
        _assign_components(docs, likeness)
        .filter("NOT kept")
        .select(col("key").alias(key_col))
    )
    distinct_docs = docs.withColumn(key_col, document_key("text")).dropDuplicates(
        [key_col]
    )
    return distinct_docs.join(dropped_keys, key_col, "left_anti").drop(key_col)
