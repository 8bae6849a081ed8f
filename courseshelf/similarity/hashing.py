"""Locality-sensitive hashing (LSH) schemes that limit comparisons to vectors likely to be similar.

A scheme assigns signatures to each vector. Two vectors in a block are scored exactly if and only if they share one.
Hashing can therefore produce false negatives but no false positives, and results do not depend on catalog size.
"""

from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    posexplode,
    transform,
    xxhash64,
)

from courseshelf.operators.features import NUM_BUCKETS, scale_by_bucket
from courseshelf.operators.skew import LookupTable
from courseshelf.scratch import stage
from courseshelf.similarity.sparse import SparseRows, to_list_array
from courseshelf.similarity.tiles import MAX_TILE_ROWS, MIN_TILE_ROWS

SEED = 42

# Buckets are sampled in proportion to their weight raised to this power, since high weights dominate similarity.
WEIGHT_POWER = 3
SIGNED_AT_ONCE = 512


class Hashing(Protocol):
    """An LSH scheme for candidate generation, with one signature for each of its hash ``tables``."""

    tables: int

    def signatures(self) -> Column:
        """Return a vector's signatures as an integer array column."""


def assign_cells(vectors: DataFrame, hashing: Hashing) -> DataFrame:
    """Add ``signatures`` and, for blocks too large to tile, hash-partition them by signature into a ``cell`` column.

    Tiling reads a vector once per tile in its block. Partitioning shuffles and stores it once per signature, which
    multiplies disk usage, so it is used only for blocks with far more tiles than signatures. Both find the same pairs.
    """
    hashed_df = vectors.withColumn("signatures", array_distinct(hashing.signatures()))
    block_sizes_df = (
        vectors.groupBy("block")
        .count()
        .filter(col("count") > hashing.tables**2 * MAX_TILE_ROWS)
    )
    large_blocks = LookupTable(block_sizes_df, blocks=count("*"))
    if not large_blocks.metrics["blocks"]:
        return hashed_df
    cell_count = coalesce(ceil(col("count") * hashing.tables / MIN_TILE_ROWS), lit(1))

    def get_cell_id(signature: Column) -> Column:
        return pmod(xxhash64(signature), cell_count)

    with_sizes_df = stage(
        large_blocks.join(hashed_df, ["block"], spread_by="key", how="left")
    )
    exploded_df = with_sizes_df.withColumn(
        "cell", explode(array_distinct(transform("signatures", get_cell_id)))
    )
    cell_signatures = F.filter(
        "signatures", lambda signature: get_cell_id(signature) == col("cell")
    )
    return exploded_df.withColumn("signatures", cell_signatures).drop("count")


def combine_projections(bin_ids: np.ndarray, tables: int) -> pa.ListArray:
    """Hash quantized projections (one column per random direction) into one signature per hash table."""
    grouped = bin_ids.astype(np.int64).reshape(
        len(bin_ids), tables, bin_ids.shape[1] // tables
    )
    multipliers = np.random.default_rng(0).integers(2**62, size=grouped.shape[1:])
    return to_list_array((grouped * multipliers).sum(axis=2) + np.arange(tables))


@dataclass(frozen=True)
class WeightedSampling:
    """Weighted MinHash (Moulton and Jiang, 2018), suited to sparse vectors and low similarity thresholds.

    All vectors sample buckets with the same random numbers, so the collision probability approximates their weighted
    overlap. A signature is a set of ``samples`` distinct buckets: more samples prune more pairs, and more ``tables``
    improve recall. Short texts can match on a single word, so any bucket whose weight exceeds ``alone_above`` is
    also emitted as its own signature.
    """

    seed: int = SEED
    samples: int = 2
    tables: int = 48
    alone_above: float = 0.4

    def signatures(self) -> Column:
        return arrow_udf(self._sign, "array<long>")("buckets", "weights")

    def _sign(self, buckets: pa.Array, weights: pa.Array) -> pa.Array:
        sparse = SparseRows.of(buckets, weights)
        row_starts = np.searchsorted(sparse.row, np.arange(sparse.size))
        # A bucket's random values are the same in every batch, regardless of how many buckets the batch uses.
        exponentials = np.random.default_rng(self.seed).exponential(
            size=(sparse.bucket.max() + 1, self.tables)
        )
        bucket_hashes = np.random.default_rng(self.seed).integers(
            2**58, size=len(exponentials)
        )
        sampling_weights = sparse.weight**WEIGHT_POWER
        minhashes = np.zeros((sparse.size, self.tables), dtype=np.int64)
        for table, table_exponentials in enumerate(exponentials.T):
            priority = sampling_weights / table_exponentials[sparse.bucket]
            for _ in range(self.samples):
                sampled = np.flatnonzero(
                    (priority == np.maximum.reduceat(priority, row_starts)[sparse.row])
                    & (priority > 0)
                )
                minhashes[sparse.row[sampled], table] += bucket_hashes[
                    sparse.bucket[sampled]
                ]
                priority[sampled] = 0
        dominant = np.flatnonzero(sparse.weight > self.alone_above)
        row_ids = np.arange(sparse.size + 1)
        values = np.insert(
            minhashes.ravel(),
            sparse.row[dominant] * self.tables,
            bucket_hashes[sparse.bucket[dominant]],
        )
        return pa.ListArray.from_arrays(
            row_ids * self.tables + sparse.row[dominant].searchsorted(row_ids), values
        )


@dataclass(frozen=True)
class RandomProjections:
    """Bucketed random projections (Datar et al., 2004): a signature encodes one bin on each of ``lines`` directions.

    For unit vectors, the default ``bucket_length`` reduces each projection to a sign bit. Three tables with one
    projection each give a compact index for external systems to store, but prune few pairs; ``for_search`` uses
    many more. ``WeightedSampling`` is faster still for search.
    """

    seed: int = SEED
    tables: int = 3
    lines: int = 1
    bucket_length: float = 1.0
    num_buckets: int = NUM_BUCKETS

    @classmethod
    def for_search(cls, seed: int = SEED) -> "RandomProjections":
        """Return a scheme with enough projections to prune most unrelated pairs and enough tables for high recall."""
        return cls(seed, tables=96, lines=8)

    def lsh_buckets(self, vectors: DataFrame) -> DataFrame:
        """Return one row per vector and direction (indexed by ``table_no``) with ``projection`` and ``signature``."""
        products = (
            scale_by_bucket(col("buckets"), col("weights"), axis.tolist())
            for axis in self._directions()
        )
        projections = array(
            *(aggregate(terms, lit(0.0), lambda acc, x: acc + x) for terms in products)
        )
        projected_df = vectors.select(
            "*", posexplode(projections).alias("table_no", "projection")
        )
        return projected_df.withColumn(
            "signature", floor(col("projection") / self.bucket_length).cast("int")
        )

    def signatures(self) -> Column:
        return arrow_udf(self._sign, "array<long>")("buckets", "weights")

    def _sign(self, buckets: pa.Array, weights: pa.Array) -> pa.Array:
        sparse = SparseRows.of(buckets, weights)
        directions = self._directions()
        chunks = (
            sparse.slice(i, min(i + SIGNED_AT_ONCE, sparse.size))
            for i in range(0, sparse.size, SIGNED_AT_ONCE)
        )
        projections = np.vstack(
            [chunk.dense(self.num_buckets) @ directions.T for chunk in chunks]
        )
        return combine_projections(
            np.floor(projections / self.bucket_length), self.tables
        )

    def _directions(self) -> np.ndarray:
        directions = np.random.default_rng(self.seed).standard_normal(
            (self.tables * self.lines, self.num_buckets)
        )
        return directions / np.linalg.norm(directions, axis=1, keepdims=True)
