"""Partition a similarity join into tasks of bounded size.

Vectors can match only within the same ``block`` (usually a category) and ``cell`` (see ``hashing``).
Each such group is hash-partitioned into tiles, which Spark writes once to shared storage. A task loads one
tile and streams the tiles it must be compared with; this sequence is its strip. As a result, a category with a third
of the catalog still uses the whole cluster, no task holds more than two tiles, and vectors are not
replicated for each tile pair. Tasks read through ``pyarrow.fs``, which needs ``libhdfs`` for HDFS.
"""

import logging
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from enum import Enum
from functools import cached_property
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    lit,
    md5,
    pmod,
    sequence,
    sqrt,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courseshelf.operators.skew import LookupTable, get_target_partition_count
from courseshelf.schemas import DOUBLE, record
from courseshelf.scratch import store
from courseshelf.similarity.packing import Packing
from courseshelf.similarity.scoring import TilePair
from courseshelf.similarity.selection import Pairs, select_strip_top_pairs

log = logging.getLogger(__name__)

# Tile size grows with the square root of the block size, which balances parallelism against read I/O.
MIN_TILE_ROWS, MAX_TILE_ROWS = 1024, 16_384
COMPARISONS_PER_TASK = 20_000_000
MAX_TASKS_PER_PARTITION = 16
OUTPUT_BATCH_ROWS = 100_000

_GROUP = ["block", "cell"]
_SEARCHED = {
    "cell",
    "buckets",
    "counts",
    "norm",
    "weights",
    "packed",
    "embedding",
    "signatures",
}
_LEFT, _RIGHT = 1, 2

# Converts a strip (one left tile paired with a sequence of right tiles) to output batches.
StripProcessor = Callable[[Iterable[TilePair]], Iterator[pa.RecordBatch]]


class SearchDirection(Enum):
    """The query (owner) side and the neighbor side of a search over a ``Tiling``."""

    WITHIN = _LEFT, _LEFT
    ACROSS = _LEFT, _RIGHT
    BACK = _RIGHT, _LEFT

    @property
    def comparisons(self) -> Column:
        """The number of pairs to compare in a group."""
        owner_count, neighbor_count = (col(f"rows_{side}") for side in self.value)
        return owner_count.cast("double") * (
            (neighbor_count - 1) / 2
            if self is SearchDirection.WITHIN
            else neighbor_count
        )

    @property
    def tiles(self) -> list[Column]:
        """The owner and neighbor tile counts of a group."""
        return [_tile_count(col(f"rows_{side}")) for side in self.value]

    @property
    def strips_per_tile(self) -> Column:
        """The number of strips per owner tile. Splitting keeps the cluster busy when neighbor tiles outnumber owner tiles."""
        owner_tiles, neighbor_tiles = self.tiles
        return ceil(try_divide(neighbor_tiles, owner_tiles))


class Tiling:
    """Vectors that are shuffled and written to tiles once, then reused for any number of searches.

    Input rows need ``block``, a unique ``key`` and a vector. Each search runs in one of the ``directions``,
    chosen by its ``meeting`` argument and defaulting to the first. Without ``directions``, ``left`` is joined
    with ``right``, or with itself if ``right`` is None. Output pairs retain only the vector columns in ``keep``.
    In a self-join, ``signatures`` are larger than the vectors, so they are computed after the shuffle.
    If given, ``right_folder`` already contains the groups of ``right`` that span multiple tiles.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame | None = None,
        directions: Sequence[SearchDirection] = (),
        keep: Sequence[str] = (),
        signatures: Column | None = None,
        right_folder: str | None = None,
    ):
        self.has_cells = "cell" in left.columns
        self._signatures = signatures
        self._meetings = directions or [
            SearchDirection.WITHIN if right is None else SearchDirection.ACROSS
        ]
        self._carried, self._schema = _pair_schema(left, keep)
        self._packings = {_LEFT: Packing.of(left)}
        rows = self._packings[_LEFT].pack(left).withColumn("side", lit(_LEFT))
        if right is not None:
            self._packings[_RIGHT] = Packing.of(right)
            right_rows = (
                self._packings[_RIGHT].pack(right).withColumn("side", lit(_RIGHT))
            )
            rows = rows.unionByName(right_rows, allowMissingColumns=True)
        if not self.has_cells:
            rows = rows.withColumn("cell", lit(0))
        self._columns, self._sizes = rows.columns, _compute_group_sizes(
            rows, self._meetings
        )
        self._sized = self._sizes.join(rows, _GROUP, spread_by="key")
        self._folders = [right_folder] if right_folder else []
        if any(
            self._sizes.metrics[f"{direction.name}_strips"]
            for direction in self._meetings
        ):
            tile_count = _tile_count(
                when(col("side") == _LEFT, col("rows_1")).otherwise(col("rows_2"))
            )
            tiled = self._sized.where("is_tiled").select(
                *rows.columns, tile_count.alias("tiles")
            )
            if right_folder:
                tiled = tiled.where((col("side") == _LEFT) | (col("tiles") == 1))
            self._folders.append(store(self._signed(_partition_by_tile(tiled)), "tile"))

    def scored_pairs(
        self,
        selector: Callable[[TilePair], Iterator[Pairs]],
        meeting: SearchDirection | None = None,
    ) -> DataFrame:
        """Return the pairs that ``selector`` keeps. See the module-level ``scored_pairs``."""
        return self.map_tile_pairs(
            _make_row_converter(selector, self._carried, self._schema),
            self._schema,
            meeting,
        )

    def nearest_pairs(
        self,
        selector: Callable,
        k: int,
        one_per: str | None = None,
        meeting: SearchDirection | None = None,
    ) -> DataFrame:
        """Return a superset of each owner's top ``k`` pairs. See the module-level ``nearest_pairs``."""
        carried, schema = self._carried, self._schema

        def process_strip(strip: Iterable[TilePair]) -> Iterator[pa.RecordBatch]:
            for rows, pairs in select_strip_top_pairs(
                strip, selector, carried, k, one_per
            ):
                yield from _to_pair_batches(rows, pairs, schema)

        return self._map_strips(
            process_strip, schema, meeting or self._meetings[0], both_ways=True
        )

    def map_tile_pairs(
        self,
        func: Callable[[TilePair], Iterator[pa.RecordBatch]],
        schema: StructType,
        meeting: SearchDirection | None = None,
    ) -> DataFrame:
        """Apply ``func`` to every pair of tiles."""

        def process_strip(strip: Iterable[TilePair]) -> Iterator[pa.RecordBatch]:
            for tiles in strip:
                yield from func(tiles)

        return self._map_strips(
            process_strip, schema, meeting or self._meetings[0], both_ways=False
        )

    def _signed(self, rows: DataFrame) -> DataFrame:
        if self._signatures is None:
            return rows
        packing = self._packings[_LEFT]
        return packing.pack(
            packing.unpack(rows).withColumn("signatures", self._signatures)
        )

    def _map_strips(
        self,
        work: StripProcessor,
        schema: StructType,
        meeting: SearchDirection,
        both_ways: bool,
    ) -> DataFrame:
        """Apply ``work`` to every strip. In a self-join, a tile pair is in one tile's strip, or in both if ``both_ways``."""
        spark = self._sized.sparkSession
        metrics = self._sizes.metrics
        folders = self._folders
        packings = self._packings
        has_pairs = meeting.comparisons > 0

        def process_untiled_group(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(list(batches))
            sides = {
                side: packings[side]
                .unpack_tile(table.filter(table["side"].to_numpy() == side))
                .sort_by("key")
                for side in set(meeting.value)
            }
            yield from work([TilePair.of(*(sides[side] for side in meeting.value))])

        untiled = self._sized.where(
            ~col("is_tiled") & has_pairs & col("side").isin(*meeting.value)
        )
        num_tasks = _estimate_task_count(spark, metrics[f"{meeting.name}_untiled"] or 0)
        untiled = self._signed(untiled.select(self._columns)).repartition(
            num_tasks, *_GROUP
        )
        untiled_result = untiled.groupBy(*_GROUP).applyInArrow(
            process_untiled_group, schema
        )
        if not metrics[f"{meeting.name}_strips"]:
            return untiled_result

        def process_strips(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for strip in batch.to_pylist():
                    yield from work(_read_strip(folders, packings, meeting, **strip))

        num_tasks = min(
            metrics[f"{meeting.name}_strips"],
            _estimate_task_count(spark, metrics[f"{meeting.name}_tiled"]),
        )
        tiled = self._sizes.table.where(col("is_tiled") & has_pairs)
        strips = _strips(
            tiled, meeting, halved=meeting is SearchDirection.WITHIN and not both_ways
        )
        return untiled_result.union(
            strips.repartitionByRange(num_tasks, "order")
            .drop("order")
            .mapInArrow(process_strips, schema)
        )


def scored_pairs(
    left: DataFrame,
    right: DataFrame | None,
    selector: Callable[[TilePair], Iterator[Pairs]],
) -> DataFrame:
    """Join ``left`` with ``right``, or with itself if ``right`` is None, and return the pairs that ``selector`` keeps.

    Each row has the owner's columns, the neighbor's columns prefixed with ``neighbor_``, and their ``score``.
    """
    return Tiling(left, right).scored_pairs(selector)


def nearest_pairs(
    left: DataFrame,
    right: DataFrame | None,
    selector: Callable,
    k: int,
    one_per: str | None = None,
) -> DataFrame:
    """Return a superset of each left vector's top ``k`` ``scored_pairs``, given a ``selector`` like ``best_pairs``.

    Pairs are pruned as each strip is processed, so the output does not grow with the number of tiles compared.
    """
    return Tiling(left, right).nearest_pairs(selector, k, one_per)


class StoredTiles:
    """Vectors that are partitioned into tiles once, then searched by successive batches without reshuffling.

    Small batches are joined with cached tiles, and large ones read tiles from files. Both layouts are built lazily.
    """

    def __init__(self, vectors: DataFrame):
        self._vectors = vectors
        self._packing = Packing.of(vectors)
        self._cache = None
        self._counts = LookupTable(
            vectors.groupBy("block").agg(_tile_count(count("*")).alias("tiles"))
        )
        self._counted = self._counts.join(
            self._packing.pack(vectors), ["block"], spread_by="key"
        )

    def scored_pairs(
        self, batch: DataFrame, selector: Callable, k: int | None = None
    ) -> DataFrame:
        """Join ``batch`` with the stored vectors, as in the module-level ``scored_pairs``.

        A batch with more than ``MAX_TILE_ROWS`` rows in any block is tiled as well. If ``k`` is given,
        the pairs of such a batch are pruned as in ``nearest_pairs``.
        """
        block_sizes = LookupTable(
            batch.groupBy("block").count(), largest=F.max("count")
        )
        if (block_sizes.metrics["largest"] or 0) > MAX_TILE_ROWS:
            tiling = Tiling(batch, self._vectors, right_folder=self._folder)
            return (
                tiling.scored_pairs(selector)
                if k is None
                else tiling.nearest_pairs(selector, k)
            )
        carried, schema = _pair_schema(batch)
        to_batches = _make_row_converter(selector, carried, schema)
        batch_packing = Packing.of(batch)
        stored_packing = self._packing

        def score_cogroup(left: pa.Table, right: pa.Table) -> pa.Table:
            results = (
                left
                and right
                and list(
                    to_batches(
                        TilePair.of(
                            batch_packing.unpack_tile(left),
                            stored_packing.unpack_tile(right),
                        )
                    )
                )
            )
            return (
                pa.Table.from_batches(results)
                if results
                else to_arrow_schema(schema).empty_table()
            )

        tile_index = explode(sequence(lit(0), col("tiles") - 1))
        with_tile_counts = self._counts.join(
            batch_packing.pack(batch), ["block"], spread_by="key"
        )
        replicated = self._dealt(
            with_tile_counts.withColumn("tile", tile_index).drop("tiles")
        )
        matching_tiles = block_sizes.join(
            self._cached(), ["block"], spread_by="key"
        ).drop("count")
        return (
            replicated.groupBy("block", "tile")
            .cogroup(matching_tiles.groupBy("block", "tile"))
            .applyInArrow(score_cogroup, schema)
        )

    def close(self) -> None:
        """Unpersist the cached tiles."""
        if self._cache is not None:
            self._cache.unpersist()

    @cached_property
    def _folder(self) -> str:
        large_blocks = self._counted.where("tiles > 1").withColumns(
            {"side": lit(_RIGHT), "cell": lit(0)}
        )
        return store(_partition_by_tile(large_blocks), "tile")

    def _cached(self) -> DataFrame:
        if self._cache is None:
            tiled = self._counted.withColumn(
                "tile", pmod(xxhash64("key"), "tiles").cast("int")
            ).drop("tiles")
            self._cache = (
                self._dealt(tiled).sortWithinPartitions("block", "tile").persist()
            )
            # The planner uses a cache's partitioning only after the cache is materialized.
            self._cache.count()
        return self._cache

    @staticmethod
    def _dealt(rows: DataFrame) -> DataFrame:
        return rows.repartition(
            get_target_partition_count(rows.sparkSession), "block", "tile"
        )


def _pair_schema(
    left: DataFrame, keep: Sequence[str] = ()
) -> tuple[list[str], StructType]:
    """Return the passthrough columns for both sides of a pair, and the output schema."""
    dropped = _SEARCHED - set(keep)
    carried = {
        field.name: field.dataType
        for field in left.schema.toNullable()
        if field.name not in dropped
    }
    neighbor_fields = {
        f"neighbor_{name}": data_type for name, data_type in carried.items()
    }
    return list(carried), record(**carried, **neighbor_fields, score=DOUBLE)


def _to_pair_batches(
    rows: pa.Table, pairs: Pairs, schema: StructType
) -> Iterator[pa.RecordBatch]:
    columns = [column.combine_chunks() for column in rows.columns]
    for start in range(0, len(pairs.owners), OUTPUT_BATCH_ROWS):
        owners, neighbors, scores = pairs.take(slice(start, start + OUTPUT_BATCH_ROWS))
        arrays = [
            column.take(indices)
            for indices in (owners, neighbors)
            for column in columns
        ]
        yield pa.RecordBatch.from_arrays(
            [*arrays, pa.array(np.minimum(scores, 1.0))], schema.names
        )


def _make_row_converter(
    selector: Callable[[TilePair], Iterator[Pairs]],
    carried: list[str],
    schema: StructType,
) -> Callable:
    """Return a function that converts the selected pairs of two tiles to record batches."""

    def to_batches(tiles: TilePair) -> Iterator[pa.RecordBatch]:
        for pairs in selector(tiles):
            yield from _to_pair_batches(tiles.rows.select(carried), pairs, schema)

    return to_batches


def _group_hash() -> Column:
    return md5(to_json(struct(*_GROUP)))


def _partition_by_tile(rows: DataFrame) -> DataFrame:
    """Hash each row to one of the ``tiles`` of its ``side`` and group, then repartition by ``tile``."""
    tile = concat_ws("-", _group_hash(), "side", pmod(xxhash64("key"), "tiles"))
    return rows.withColumn("tile", tile).drop("side", "tiles").repartition("tile")


def _strips(sizes: DataFrame, meeting: SearchDirection, halved: bool) -> DataFrame:
    """Return one row per strip: the owner ``tile``, the ``others`` to compare it with, and a longest-first ``order`` key."""
    tile, num_parts, (owner_tiles, neighbor_tiles) = (
        col("tile"),
        meeting.strips_per_tile,
        meeting.tiles,
    )
    tiles = sizes.withColumn("tile", explode(sequence(lit(0), owner_tiles - 1)))
    strips = tiles.withColumn("part", explode(sequence(lit(0), num_parts - 1)))
    others = sequence("part", neighbor_tiles - 1, num_parts)
    if halved:
        others = F.filter(
            others, lambda other: (other >= tile) == ((other + tile) % 2 == 0)
        )
    sort_key = struct(
        -meeting.comparisons / owner_tiles / num_parts, *_GROUP, "tile", "part"
    )
    return strips.select(
        _group_hash().alias("group"),
        "tile",
        others.alias("others"),
        sort_key.alias("order"),
    )


def _read_strip(
    folders: list[str],
    packings: dict[int, Packing],
    meeting: SearchDirection,
    group: str,
    tile: int,
    others: list[int],
) -> Iterator[TilePair]:
    locations = [
        FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", folder), safe="/:@"))
        for folder in folders
    ]

    def read_tile(side: int, tile_index: int) -> pa.Table | None:
        for fs, root in locations:
            file_infos = fs.get_file_info(
                FileSelector(
                    f"{root}/tile={group}-{side}-{tile_index}", allow_not_found=True
                )
            )
            if paths := [
                file.path for file in file_infos if file.extension == "parquet"
            ]:
                rows = pq.read_table(
                    paths, filesystem=fs, partitioning=None, use_threads=False
                )
                return packings[side].unpack_tile(rows).sort_by("key")
        # A tile can be missing because no key hashed to it, but an inaccessible folder must fail the task.
        for fs, root in locations:
            fs.get_file_info(FileSelector(root))
        return None

    owner_side, neighbor_side = meeting.value
    if left := read_tile(owner_side, tile):
        for other in others:
            if right := (
                left
                if (neighbor_side, other) == (owner_side, tile)
                else read_tile(neighbor_side, other)
            ):
                yield TilePair.of(left, right)


def _compute_group_sizes(
    rows: DataFrame, directions: Sequence[SearchDirection]
) -> LookupTable:
    """Count the rows on each side of every group with pairs to compare, and collect workload metrics per direction."""
    # A bundle counts once per member, because its pairs are expanded in the task that finds them.
    size = F.size("members") if "members" in rows.columns else lit(1)
    sizes = rows.groupBy(*_GROUP).agg(
        *(
            F.sum(when(col("side") == side, size).otherwise(0)).alias(f"rows_{side}")
            for side in (_LEFT, _RIGHT)
        )
    )
    is_tiled, metrics = col("is_tiled"), {}
    for direction in directions:
        comparisons = direction.comparisons
        strip_count = direction.tiles[0] * direction.strips_per_tile
        metrics[f"{direction.name}_untiled"] = F.sum(when(~is_tiled, comparisons))
        metrics[f"{direction.name}_tiled"] = F.sum(when(is_tiled, comparisons))
        metrics[f"{direction.name}_strips"] = F.sum(
            when(is_tiled & (comparisons > 0), strip_count)
        )
    groups_with_pairs = sizes.where(
        sum(direction.comparisons for direction in directions) > 0
    )
    return LookupTable(
        groups_with_pairs.withColumn(
            "is_tiled", greatest(*SearchDirection.ACROSS.tiles) > 1
        ),
        **metrics,
    )


def _estimate_task_count(spark: SparkSession, comparisons: float) -> int:
    """Derive the task count from ``comparisons``. Spark sizes tasks by bytes, which is a poor proxy for CPU cost here."""
    num_partitions = get_target_partition_count(spark)
    num_tasks = num_partitions * min(
        1 + int(comparisons / num_partitions / COMPARISONS_PER_TASK),
        MAX_TASKS_PER_PARTITION,
    )
    log.info(
        "Searching up to %.3g pairs of distinct vectors in %d tasks",
        comparisons,
        num_tasks,
    )
    return num_tasks


def _tile_count(rows: Column) -> Column:
    return greatest(ceil(sqrt(rows / MIN_TILE_ROWS)), ceil(rows / MAX_TILE_ROWS)).cast(
        "int"
    )
