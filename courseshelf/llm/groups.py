"""Helpers for joining rows to group-level and document-level data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from courseshelf.operators.skew import lookup_join
from courseshelf.scratch import persist_with_metrics, stage

ROWS_PER_SLICE = 256


def document_key(*columns: str) -> Column:
    """Build a composite key from ``doc_id`` and a hash of ``columns``, to distinguish null and duplicate ids.

    Keys sort by id, nulls last. Rows share a key only if they match on ``doc_id`` and all ``columns``.
    """
    doc_id = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    # Match the type of a stored key, since a cast in the join would cause an extra shuffle.
    return struct(doc_id, xxhash64(*columns)).cast(
        "struct<doc: bigint, variant: bigint>"
    )


def find_duplicate_groups(
    df: DataFrame, key: str, spread_by: str, **aggregates: Column
) -> DataFrame:
    """Return the rows with a duplicate ``key``, each with its ``group_size`` and the group's ``aggregates``.

    Groups are partially aggregated before the shuffle, and large ones are joined back with a salted key, so no single
    task processes all rows of a hot key. ``df`` is read more than once.
    """
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    groups = (
        df.groupBy(key)
        .agg(count("*").alias("group_size"), *agg_exprs)
        .filter("group_size > 1")
    )
    groups, metrics = persist_with_metrics(
        groups, keep=stage, largest=F.max("group_size")
    )
    if (metrics["largest"] or 0) <= ROWS_PER_SLICE:
        return df.join(groups, key)
    num_salts = ceil(col("group_size") / ROWS_PER_SLICE)
    with_num_salts = lookup_join(
        df,
        groups.select(key, num_salts.alias("_slice")).filter("_slice > 1"),
        [key],
        spread_by,
        "left",
    )
    salted_df = with_num_salts.withColumn(
        "_slice", pmod(xxhash64(spread_by), coalesce("_slice", lit(1)))
    )
    replicated_groups = groups.withColumn(
        "_slice", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_groups, [key, "_slice"]).drop("_slice")
