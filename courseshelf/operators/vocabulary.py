"""Statistics on the catalog's unhashed terms. Inputs need the ``terms`` column added by ``with_terms``."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_union, col, count, explode, lit, struct, when

from courseshelf.functions.scores import quantize_score, inverse_document_frequency
from courseshelf.operators.features import count_terms, with_term_bucket
from courseshelf.operators.ordering import top_n_per_group
from courseshelf.operators.skew import with_group_totals
from courseshelf.scratch import stage

VECTOR_SIZES = (1024, 4096, 16_384, 65_536, 262_144)


def count_hash_collisions(
    tokenized: DataFrame, sizes: Sequence[int] = VECTOR_SIZES
) -> DataFrame:
    """Count the colliding terms and the term occurrences masked by collisions for each vector size."""
    term_counts = (
        tokenized.select(explode("terms").alias("term")).groupBy("term").count()
    )
    # Hash once modulo the least common multiple; the bucket for every size can be derived from the result.
    terms_by_size = with_term_bucket(term_counts, math.lcm(*sizes)).withColumn(
        "num_buckets", explode(lit(list(sizes)))
    )
    bucket_stats = terms_by_size.groupBy(
        "num_buckets", (col("bucket") % col("num_buckets")).alias("bucket")
    ).agg(count("*").alias("terms"), (F.sum("count") - F.max("count")).alias("masked"))
    zero_counts = tokenized.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(sizes))).alias("num_buckets"),
        lit(0).alias("terms"),
        lit(0).alias("masked"),
    )
    return (
        bucket_stats.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("num_buckets")
        .agg(
            F.sum("terms").alias("distinct_terms"),
            count("bucket").alias("used_buckets"),
            F.sum(when(col("terms") > 1, col("terms")).otherwise(0)).alias(
                "colliding_terms"
            ),
            F.max("terms").alias("max_terms"),
            F.sum("masked").alias("masked_occurrences"),
        )
    )


def extract_keywords(tokenized: DataFrame, entry_count: int, n: int = 10) -> DataFrame:
    """Return the top ``n`` terms per category by TF-IDF weight, given a catalog of ``entry_count`` entries."""
    counts = (
        count_terms(tokenized, "category")
        .filter("term != ''")
        .groupBy("category", "term")
        .agg(F.sum("term_count").alias("occurrences"), count("*").alias("entries"))
    )
    doc_freq = F.sum("entries").over(Window.partitionBy("term"))
    weighted = counts.withColumn(
        "weight",
        col("occurrences") * inverse_document_frequency(lit(entry_count), doc_freq),
    )
    rank_order = [quantize_score(col("weight")).desc(), "term"]
    top_terms = top_n_per_group(
        weighted.filter("category IS NOT NULL"), ["category"], rank_order, n
    )
    return top_terms.select("category", "rank", "term", "occurrences", "weight")


def find_common_terms(
    tokenized: DataFrame, min_support: float = 0.05, max_error: float = 0.005
) -> DataFrame:
    """Find the frequent terms in each language using approximate counts.

    A term's support is the fraction of the language's entries that contain it. The result includes every term
    with at least ``min_support`` and none below ``min_support - max_error``.

    Each batch emits only the terms whose support in that batch reaches ``max_error``, so the long tail of the
    vocabulary is never shuffled and ``doc_freq`` is undercounted by less than that fraction of the entries.
    """

    def count_terms_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["language"].dictionary_encode(null_encoding="encode")
            language_codes = languages.indices.to_numpy()
            term_language_codes = language_codes[
                pc.list_parent_indices(batch["terms"]).to_numpy()
            ]
            exploded_terms = pa.table(
                {"code": term_language_codes, "term": pc.list_flatten(batch["terms"])}
            )
            counts = exploded_terms.group_by(
                ["code", "term"], use_threads=False
            ).aggregate([([], "count_all")])
            entry_counts = np.bincount(language_codes)[counts["code"].to_numpy()]
            counts = counts.filter(
                counts["count_all"].to_numpy() >= max_error * entry_counts
            )
            columns = [
                pc.take(languages.dictionary, counts["code"]),
                counts["term"],
                counts["count_all"],
            ]
            yield from pa.table(columns, ["language", "term", "doc_freq"]).to_batches()

    # Add an empty sentinel term to every entry, so that its count is the exact number of entries.
    entries = tokenized.select(
        "language", array_union("terms", lit([""])).alias("terms")
    )
    partial_counts = entries.mapInArrow(
        count_terms_per_batch, "language string, term string, doc_freq long"
    )
    totals = partial_counts.groupBy("language", "term").agg(
        F.sum("doc_freq").alias("doc_freq")
    )
    totals = stage(totals.withColumn("group", struct("language")))
    term_stats = with_group_totals(
        totals, "group", "term", entry_count=(F.max, col("doc_freq"))
    ).drop("group")
    return term_stats.filter(
        (col("term") != "")
        & (col("doc_freq") >= (min_support - max_error) * col("entry_count"))
    )
