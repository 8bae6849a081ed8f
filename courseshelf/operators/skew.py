"""Skew-resistant joins and group aggregations for data with hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from courseshelf.scratch import persist_with_metrics

BROADCAST_BYTES = 32 * 2**20
SALTS_PER_PARTITION = 4
RANGE_CHUNK = 10_000
KEY_BINS = 4096


def get_target_partition_count(spark: SparkSession) -> int:
    """Return the partition count for stages that are more expensive than their input size suggests to Spark."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan too small to use all cores, ahead of heavy per-row work. Other inputs are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    # Count the files in the JVM, because fetching a million paths into Python would take minutes.
    is_small = (
        not df.isStreaming
        and 0 < len(df._jdf.inputFiles()) < num_cores
        and df.rdd.getNumPartitions() < num_cores
    )
    return df.repartition(num_cores) if is_small else df


def _with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    num_salts = SALTS_PER_PARTITION * get_target_partition_count(df.sparkSession)
    return df.withColumn("_salt", pmod(xxhash64(spread_by), lit(num_salts)))


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join ``rows`` to ``table``, using salting to handle join key skew in ``rows``.

    The salt is a hash of the ``spread_by`` column. A table row is replicated only for the salts that occur with
    its key, so rare keys cost nothing extra and a hot key is spread across all tasks. ``rows`` is read twice.
    """
    salted = _with_salt(rows, spread_by)
    replicated = salted.select(*on, "_salt").distinct().join(table, list(on))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def has_hot_key(rows: DataFrame, on: Sequence[str], limit: int) -> bool:
    """Check whether any key may have more than ``limit`` rows.

    Keys are counted in hash buckets to keep the shuffle small, which allows false positives but no false negatives.
    """
    bucket_counts = rows.groupBy(pmod(xxhash64(*on), lit(KEY_BINS))).count()
    return not bucket_counts.filter(col("count") > limit).isEmpty()


class LookupTable:
    """A derived table that is usually small. It is materialized once, recording its size and any extra ``metrics``."""

    def __init__(self, table: DataFrame, **metrics: Column):
        self.table, self.metrics = persist_with_metrics(
            table, bytes=F.sum(octet_length(to_json(struct("*")))), **metrics
        )

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return (self.metrics["bytes"] or 0) <= BROADCAST_BYTES

    def join(
        self, rows: DataFrame, on: Sequence[str], spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to the table, using a broadcast join if it is small enough and ``salted_join`` otherwise."""
        if self.metrics["bytes"] is None:
            return rows.join(self.table.limit(0), list(on), how)
        if self.is_small:
            return rows.join(broadcast(self.table), list(on), how)
        return salted_join(rows, self.table, on, spread_by, how)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Wrap ``table`` in a ``LookupTable`` and join ``rows`` to it."""
    return LookupTable(table).join(rows, on, spread_by, how)


def with_group_totals(
    rows: DataFrame,
    by: str,
    spread_by: str,
    **totals: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without shuffling a whole group to one task.

    Each total is ``(aggregate, value)``, where the aggregate can merge its own partial results: sum, min or
    max. ``by`` must not be null; wrap nullable keys in a struct. ``rows`` is read twice.
    """
    salted = _with_salt(rows, spread_by)
    partials = salted.groupBy(by, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in totals.items())
    )
    window = Window.partitionBy(by)
    merged = partials.withColumns(
        {name: agg_fn(col(name)).over(window) for name, (agg_fn, _) in totals.items()}
    )
    return salted.join(merged, [by, "_salt"]).drop("_salt")


def explode_range(df: DataFrame, start: Column, stop: Column, name: str) -> DataFrame:
    """Emit one row per integer in ``[start, stop)`` as column ``name``. Long ranges are chunked across tasks."""
    with_bounds = df.withColumns(
        {"_start": start.cast("long"), "_last": stop.cast("long") - 1}
    )
    chunks = with_bounds.filter("_start <= _last").withColumn(
        "_start", explode(sequence("_start", "_last", lit(RANGE_CHUNK)))
    )
    chunk_values = sequence("_start", least("_last", col("_start") + (RANGE_CHUNK - 1)))
    repartitioned = chunks.repartition(get_target_partition_count(df.sparkSession))
    return repartitioned.withColumn(name, explode(chunk_values)).drop("_start", "_last")
