"""Deduplicate vectors before a search and expand the results back to individual entries.

Repeated harvests store the same text many times. Searching each distinct vector only once means
that a group of duplicates of any size costs the same as a single entry.
"""

from collections.abc import Callable, Sequence
from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from courseshelf.functions.keys import digest
from courseshelf.operators.skew import (
    LookupTable,
    lookup_join,
    get_target_partition_count,
    salted_join,
)
from courseshelf.scratch import persist_with_metrics, stage
from courseshelf.similarity.packing import Packing

COPIES_PER_SLICE, COPIES_PER_BUNDLE = 256, 16


class DistinctVectors:
    """The distinct non-zero vectors in each block.

    ``entries`` must have ``id``, ``buckets``, ``weights`` and a ``fingerprint`` that is the same for equal vectors.
    ``block`` names the blocking key: only entries with the same non-null value can match. None disables blocking.
    ``apart`` lists extra deduplication key columns: entries that differ in any of them are not duplicates.

    ``vectors`` has one row per ``key``, with its entry count in ``copies`` and its smallest id in ``first_id``.
    """

    def __init__(
        self,
        entries: DataFrame,
        block: str | None = "category",
        apart: Sequence[str] = (),
    ):
        blocked_df = entries.withColumn(
            "block", col(block) if block else lit("")
        ).filter("block IS NOT NULL")
        self.members = blocked_df.withColumn(
            "key", digest("block", "fingerprint", *apart)
        )
        self._packing = Packing.of(entries)
        packed_df = self._packing.pack(self.members)
        distinct_df = packed_df.groupBy("key").agg(
            count("*").alias("copies"),
            F.min("id").alias("first_id"),
            *(
                first(name).alias(name)
                for name in ("block", *apart, *self._packing.columns)
            ),
        )
        persisted_df, metrics = persist_with_metrics(
            self._packing.non_zero(distinct_df), most_copies=F.max("copies")
        )
        self.vectors = self._packing.unpack(persisted_df)
        self._has_crowds = (metrics["most_copies"] or 0) > COPIES_PER_SLICE

    def only(self, keys: DataFrame) -> "DistinctVectors":
        """Return a view that expands only ``keys``, selecting their entries without shuffling the rest."""
        view = copy(self)
        key_lookup = LookupTable(keys.toDF("key").distinct())
        view.members = key_lookup.join(self.members, ["key"], spread_by="id")
        return view

    def expand(
        self,
        rows: DataFrame,
        *columns: Column | str,
        side: str = "",
        spread_by: str | None = None,
    ) -> DataFrame:
        """Join each row to every entry with its ``{side}key``, adding that entry's ``columns``.

        The cost depends on the join's output size, which Spark's skew handling cannot detect. The entries
        of a hot key are therefore split into slices, each joined in its own task. If ``rows`` may also be
        skewed, set ``spread_by`` to a column to salt by; ``rows`` is then read twice.
        """
        rows, members, on = self._in_slices(rows, columns, side)
        if self._has_crowds and not spread_by:
            rows = rows.repartition(get_target_partition_count(rows.sparkSession), *on)
        joined_df = (
            salted_join(rows, members, on, spread_by)
            if spread_by
            else rows.join(members.hint("merge"), on)
        )
        return joined_df.drop("slice")

    def share(
        self, rows: DataFrame, aggregate_fn: Callable[[DataFrame, list[str]], DataFrame]
    ) -> DataFrame:
        """Aggregate ``rows`` per key with ``aggregate_fn(df, group_columns)`` and join the result to each ``id``.

        The rows are co-partitioned with the entries first, so the aggregated result is not shuffled.
        """
        rows, members, on = self._in_slices(rows, ["id"], "")
        aggregated_df = aggregate_fn(
            rows.repartition(get_target_partition_count(rows.sparkSession), *on), on
        )
        return aggregated_df.join(members.hint("merge"), on).drop("slice")

    def bundles(self, *columns: str) -> DataFrame:
        """Return the vectors with their entries' ``columns`` nested in ``members``, so that pairs need no join.

        A vector with many duplicates is split into several bundles, each with its own ``key`` and one ``vector_key``.
        """
        members = self._packing.pack(
            self._sliced_members(COPIES_PER_BUNDLE)
        ).withColumnRenamed("key", "vector_key")
        bundles_df = members.groupBy("vector_key", "slice").agg(
            collect_list(struct(*columns)).alias("members"),
            *(first(name).alias(name) for name in ("block", *self._packing.columns)),
        )
        keyed_df = (
            self._packing.non_zero(bundles_df)
            .withColumn("key", digest("vector_key", "slice"))
            .drop("slice")
        )
        return self._packing.unpack(stage(keyed_df))

    def _in_slices(
        self, rows: DataFrame, columns: Sequence[Column | str], side: str
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return ``rows`` replicated per slice of their key, the entries with ``columns``, and the join keys."""
        join_key = col("key").alias(f"{side}key")
        if not self._has_crowds:
            return rows, self.members.select(join_key, *columns), [f"{side}key"]
        members = self._sliced_members(COPIES_PER_SLICE).select(
            join_key, "slice", *columns
        )
        slice_ids = explode(sequence(lit(0), _slice_count(col(f"{side}copies")) - 1))
        return rows.withColumn("slice", slice_ids), members, [f"{side}key", "slice"]

    def _sliced_members(self, size: int) -> DataFrame:
        hot_keys_df = self.vectors.select(
            "key", ceil(col("copies") / size).alias("slices")
        ).filter("slices > 1")
        members = lookup_join(
            self.members, hot_keys_df, ["key"], spread_by="id", how="left"
        )
        return members.withColumn(
            "slice", pmod(xxhash64("id"), coalesce("slices", lit(1)))
        )


def _slice_count(copies: Column) -> Column:
    return ceil(copies / COPIES_PER_SLICE)
