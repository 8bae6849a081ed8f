"""Row numbering and ranking within groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    spark_partition_id,
    struct,
)

from courseshelf.operators.skew import lookup_join, get_target_partition_count
from courseshelf.scratch import stage


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    name: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in the column ``name``.

    Spark plans this as a group limit on both sides of the shuffle, so a skewed group shuffles at most
    ``n`` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(name, row_number).filter(col(name) <= n)


def max_row_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values in each group, treating null as the smallest."""
    return top_n_per_group(df, by, [desc(name) for name in order], 1, "_place").drop(
        "_place"
    )


def with_range_partitions(df: DataFrame, *order: str) -> DataFrame:
    """Range-partition the rows by ``order`` and add the partition id as ``range_no``.

    The result is staged because range bounds are resampled on every evaluation.
    """
    partitioned = df.repartitionByRange(
        get_target_partition_count(df.sparkSession), *order
    )
    return stage(partitioned.withColumn("range_no", spark_partition_id()))


def compute_range_offsets(sizes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's row offset per range (``before``) and row count (``total``) from its ``size`` per range."""
    group_window = Window.partitionBy(*by)
    return sizes.select(
        *by,
        "range_no",
        (F.sum("size").over(group_window.orderBy("range_no")) - col("size")).alias(
            "before"
        ),
        F.sum("size").over(group_window).alias("total"),
    )


def number_rows(
    partitioned: DataFrame,
    by: Sequence[str],
    order: str,
    offsets: DataFrame | None = None,
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group, and the group's ``total``.

    ``partitioned`` must come from ``with_range_partitions`` on ``order``; each sort covers only one range of
    one group. Pass a subset of the ``compute_range_offsets`` output to number only those ranges.
    """
    range_key = [*by, "range_no"]
    if offsets is None:
        offsets = compute_range_offsets(
            partitioned.groupBy(*range_key).agg(count("*").alias("size")), by
        )
    local_row_number = F.row_number().over(
        Window.partitionBy(*range_key).orderBy(order)
    )
    with_offsets = lookup_join(partitioned, offsets, range_key, spread_by=order)
    return with_offsets.withColumn(
        "position", col("before") + local_row_number - 1
    ).drop("before", "range_no")


def with_adjacent_values(df: DataFrame, key: str) -> DataFrame:
    """Return each value of the unique column ``key`` with its ``previous`` and ``next`` value, null at the ends."""
    partitioned = with_range_partitions(df.select(key), key)
    bounds = partitioned.groupBy("range_no").agg(
        F.min(key).alias("first"), F.max(key).alias("last")
    )
    global_window = Window.orderBy("range_no")
    adjacent_bounds = bounds.select(
        "range_no",
        lag("last").over(global_window).alias("below"),
        lead("first").over(global_window).alias("above"),
    )
    range_window = Window.partitionBy("range_no").orderBy(key)
    # Safe to broadcast: there is one row of bounds per partition, regardless of data size.
    return partitioned.join(broadcast(adjacent_bounds), "range_no").select(
        key,
        coalesce(lag(key).over(range_window), "below").alias("previous"),
        coalesce(lead(key).over(range_window), "above").alias("next"),
    )


def rank_by_count(
    df: DataFrame, by: Sequence[str], count_col: str, spread_by: str
) -> DataFrame:
    """Add ``rank``: one plus the number of rows in the group with a greater ``count_col``.

    Only the distinct counts are sorted. Counts that sum to N have fewer than sqrt(2N) distinct
    values, however many rows tie. ``df`` is read twice.
    """
    tie_counts = df.groupBy(*by, count_col).agg(count("*").alias("tied"))
    running_total = F.sum("tied").over(Window.partitionBy(*by).orderBy(desc(count_col)))
    ranks = tie_counts.select(
        *by, count_col, (running_total - col("tied") + 1).alias("rank")
    )
    join_key = {"_tie": struct(*by, count_col)}
    ranks = ranks.withColumns(join_key).select("_tie", "rank")
    return lookup_join(df.withColumns(join_key), ranks, ["_tie"], spread_by).drop(
        "_tie"
    )
