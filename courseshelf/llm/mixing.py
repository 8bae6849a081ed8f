"""Sample from possibly overlapping sources to match target mixture weights.

Documents are aggregated by membership pattern, the set of sources they belong to. A min-cost flow allocates each
pattern's words to its sources while minimizing repetition. Each pattern's documents are then ranked by a seeded hash,
and its sources are assigned consecutive rank ranges, wrapping around for each additional epoch. Only the range
boundaries are computed, so texts are selected within their partitions and never shuffled.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from courseshelf.llm.columns import text_or_empty, unique_column_name
from courseshelf.llm.quotas import (
    Pattern,
    Source,
    allocate_capped_targets,
    solve_min_cost_flow,
)
from courseshelf.operators.skew import get_target_partition_count, repartition_if_small
from courseshelf.scratch import stage

WORD = r"[^\x20\x09-\x0D]+"
# The flow is solved on the driver and its result is broadcast, so inputs with more patterns than this are rejected.
MAX_PATTERNS = 100_000
RANKS = 2**62
PLAN = """pattern string, quotas array<struct<source: string, size: bigint, target: double>>,
    stretches array<struct<source: string, epoch: int, low: bigint, high: bigint>>"""

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


def _source_set_key(docs: DataFrame, sources: str) -> Column:
    column = col(sources)
    source_array = (
        column
        if isinstance(docs.schema[sources].dataType, ArrayType)
        else array(column)
    )
    names = when(
        F.size(source_array) > 0, source_array.cast("array<string>")
    ).otherwise(array(lit(None)))
    return to_json(array_sort(array_distinct(names)))


def _sampling_rank(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 2)


def _ranges_containing_rank(ranges: Column, rank: Column) -> Column:
    return F.filter(
        ranges,
        lambda rank_range: (rank_range["low"] <= rank) & (rank < rank_range["high"]),
    )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan returned by ``plan_mix``. ``targets`` maps each source to its target word count."""

    targets: dict[Source, float]
    _sized: DataFrame
    _plan: DataFrame
    _sources: str
    _seed: int

    def report(self) -> DataFrame:
        """Return each document's ``size``, source ``quotas``, assigned sources (``drawn_for``) and words ``taken``."""
        drawn_for = _ranges_containing_rank(col("stretches"), col("rank"))["source"]
        joined_df = self._sized.join(broadcast(self._plan), "pattern").withColumn(
            "drawn_for", drawn_for
        )
        sampled_words = col("size") * F.size("drawn_for")
        return joined_df.select(
            "doc_id", "size", "quotas", "drawn_for", sampled_words.alias("taken")
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return one row for each time a document is sampled, adding ``drawn_for`` and a zero-based ``epoch``."""
        plan_col = unique_column_name(docs, "plan")
        rank_col = unique_column_name(docs, "rank")
        ranges_df = broadcast(
            self._plan.select(struct("pattern", "stretches").alias(plan_col))
        )
        ranked_df = docs.withColumn(rank_col, _sampling_rank(self._seed))
        joined_df = ranked_df.join(
            ranges_df, _source_set_key(docs, self._sources) == col(plan_col)["pattern"]
        )
        sampled_df = joined_df.withColumn(
            plan_col,
            explode(_ranges_containing_rank(col(plan_col)["stretches"], col(rank_col))),
        )
        return sampled_df.withColumns(
            {"drawn_for": col(plan_col)["source"], "epoch": col(plan_col)["epoch"]}
        ).drop(plan_col, rank_col)


def _split_allocations_by_epoch(
    size: int, allocations: Mapping[Source, int]
) -> list[tuple[Source, int, int, int]]:
    """Split a pattern's allocations into consecutive ``(source, epoch, start, stop)`` word ranges, each in one epoch."""
    word_ranges, start = [], 0
    for source, num_words in allocations.items():
        stop = start + num_words
        for epoch in range(start // size, (stop - 1) // size + 1):
            word_ranges.append(
                (
                    source,
                    epoch,
                    max(start - epoch * size, 0),
                    min(stop - epoch * size, size),
                )
            )
        start = stop
    return word_ranges


def _find_rank_cutoffs(
    sizes_df: DataFrame, offsets: set[tuple[str, int]]
) -> dict[tuple[str, int], int]:
    """Map each ``(pattern, word offset)`` to the exclusive rank cutoff for documents with a midpoint before the offset.

    Word counts are first aggregated by rank bucket, so only the buckets that contain an offset need sorting.
    """
    if not offsets:
        return {}
    spark = sizes_df.sparkSession
    bucketed_df = sizes_df.withColumn(
        "low",
        col("rank") - col("rank") % (RANKS // get_target_partition_count(spark) + 1),
    )
    words_before = F.sum("words").over(
        Window.partitionBy("pattern").orderBy("low")
    ) - col("words")
    bucket_totals = (
        bucketed_df.groupBy("pattern", "low")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", words_before)
    )
    offsets_df = broadcast(
        spark.createDataFrame(sorted(offsets), "pattern string, cut bigint")
    )
    boundary_buckets = broadcast(
        bucket_totals.join(offsets_df, "pattern").filter(
            "before <= cut AND cut < before + words"
        )
    )
    by_rank = bucketed_df.join(boundary_buckets, ["pattern", "low"]).groupBy(
        "pattern", "cut", "low", "before", "rank"
    )
    end_offset = col("before") + F.sum("size").over(
        Window.partitionBy("pattern", "cut").orderBy("rank")
    )
    cutoff = when(
        2 * end_offset - col("size") < 2 * col("cut"), col("rank") + 1
    ).otherwise(col("low"))
    cutoffs_df = (
        by_rank.agg(F.sum("size").alias("size"))
        .withColumn("bound", cutoff)
        .groupBy("pattern", "cut")
        .max("bound")
    )
    return {(pattern, offset): rank for pattern, offset, rank in cutoffs_df.collect()}


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 2,
    sources: str = "source",
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the word count of ``docs``, sampling each document at most ``max_epochs`` times.

    ``sources`` names a column holding one source or an array of sources; nulls and empty arrays form their own source.
    ``weights`` is a mapping from source to weight, or a callable that builds one from all sources in code point order,
    null last. Sources without a weight contribute nothing. Each target is capped at ``max_epochs`` times its source's
    size, and the excess is redistributed to the other sources. Each range is accurate to within one document;
    overlapping sources miss their targets only if their combined word count is too low.

    ``size`` defaults to the word count, which is 0 for null text. Duplicate rows are all counted, and are included or
    excluded together. The mix is deterministic for the same documents and ``seed``, regardless of partitioning.
    """
    size = (
        regexp_count(text_or_empty("text"), lit(WORD))
        if size is None
        else coalesce(size, lit(0))
    )
    columns = (
        _source_set_key(docs, sources).alias("pattern"),
        _sampling_rank(seed).alias("rank"),
        size.cast("long").alias("size"),
    )
    sizes_df = stage(repartition_if_small(docs).select("doc_id", *columns))
    pattern_sizes = dict(
        sorted(
            sizes_df.groupBy("pattern").sum("size").limit(MAX_PATTERNS + 1).collect()
        )
    )
    if len(pattern_sizes) > MAX_PATTERNS:
        raise ValueError(
            f"There are over {MAX_PATTERNS} combinations of sources; mix groups of sources instead"
        )
    patterns: dict[str, Pattern] = {
        key: tuple(json.loads(key)) for key in pattern_sizes
    }

    source_sizes = Counter()
    for key, pattern in patterns.items():
        source_sizes.update(dict.fromkeys(pattern, pattern_sizes[key]))
    if callable(weights):
        weights = weights(
            sorted(source_sizes, key=lambda source: (source is None, source))
        )
    caps = {
        source: max_epochs * num_words for source, num_words in source_sizes.items()
    }
    targets = allocate_capped_targets(
        weights, caps, share * sum(pattern_sizes.values())
    )
    quotas = {source: round(target) for source, target in targets.items()}
    flow = solve_min_cost_flow(
        {patterns[key]: num_words for key, num_words in pattern_sizes.items()},
        quotas,
        max_epochs,
    )

    word_ranges = [
        (key, *word_range)
        for key in pattern_sizes
        for word_range in _split_allocations_by_epoch(
            pattern_sizes[key], flow[patterns[key]]
        )
    ]
    cutoffs = _find_rank_cutoffs(
        sizes_df,
        {(key, stop) for key, *_, stop in word_ranges if stop < pattern_sizes[key]},
    )
    rank_ranges = defaultdict(list)
    for key, source, epoch, start, stop in word_ranges:
        rank_ranges[key].append(
            (
                source,
                epoch,
                cutoffs.get((key, start), 0),
                cutoffs.get((key, stop), RANKS),
            )
        )
    rows = [
        (
            key,
            [(source, source_sizes[source], targets[source]) for source in pattern],
            rank_ranges[key],
        )
        for key, pattern in patterns.items()
    ]
    return MixPlan(
        targets, sizes_df, docs.sparkSession.createDataFrame(rows, PLAN), sources, seed
    )
