"""Build L2-normalized TF-IDF vectors from entry text.

A sparse vector is stored as two parallel arrays: ascending ``buckets`` and their ``weights``. Unlike MLlib vectors,
these can be used in SQL expressions, stored in any format and passed to NumPy through Arrow.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    exists,
    explode,
    from_json,
    get,
    inline,
    lit,
    lower,
    map_concat,
    map_from_arrays,
    map_from_entries,
    map_keys,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    unwrap_udt,
    when,
    zip_with,
)

from courseshelf.functions.keys import digest
from courseshelf.functions.scores import inverse_document_frequency, squared_l2_norm
from courseshelf.operators.skew import repartition_if_small
from courseshelf.scratch import stage

NUM_BUCKETS = 1024
TEXT_COLUMNS = ("title", "description")
# Above this many buckets, the IDF weights are too large to store in schema metadata.
MAX_METADATA_BUCKETS = 2**15

# Sentinel bucket added to every entry, so one aggregation yields both document frequencies and the entry count.
_ENTRY_COUNT_BUCKET = -1


class IdfModel(NamedTuple):
    """The ``idf`` weights indexed by bucket, fitted on ``entry_count`` entries."""

    idf: list[float]
    entry_count: int


def english_stop_words() -> list[str]:
    """Return Spark's default English stop words. Requires an active session."""
    return StopWordsRemover.loadDefaultStopWords("english")


def build_text(cols: Sequence[str] = TEXT_COLUMNS) -> Column:
    """Concatenate the non-null values of ``cols`` with spaces and lowercase the result."""
    return lower(concat_ws(" ", *cols))


def tokenize(text: Column) -> Column:
    """Split on each ASCII whitespace character, keeping empty tokens except trailing ones.

    An empty string yields one empty token, and a whitespace-only string yields none.
    """
    trimmed = rtrim(text, lit(" \t\n\x0b\f\r"))
    return when((trimmed == "") & (text != ""), array()).otherwise(
        split(trimmed, r"\s")
    )


def remove_stop_words(words: Column, stop_words: Sequence[str]) -> Column:
    """Remove stop words, preserving order and duplicates."""
    return F.filter(
        words,
        lambda word: ~word.isin(
            sorted({stop_word.lower() for stop_word in stop_words})
        ),
    )


def with_terms(
    df: DataFrame, stop_words: Sequence[str], cols: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Add ``terms``, the tokens of each row's full text with stop words removed."""
    texts = repartition_if_small(df).withColumn("terms", build_text(cols))
    return texts.withColumn(
        "terms", remove_stop_words(tokenize(col("terms")), stop_words)
    )


def count_terms(terms_df: DataFrame, *keep: str) -> DataFrame:
    """Return one row per input row and distinct ``term``, with its ``term_count``. Needs no shuffle."""
    sorted_terms = col("ordered")
    starts = col("starts")
    run_starts = transform(
        sorted_terms,
        lambda term, i: when(~term.eqNullSafe(get(sorted_terms, i - 1)), i),
    )

    def count_run(start: Column, i: Column) -> Column:
        stop = coalesce(get(starts, i + 1), size(sorted_terms))
        return struct(
            get(sorted_terms, start).alias("term"),
            (stop - start).cast("long").alias("term_count"),
        )

    runs = terms_df.withColumn("ordered", sort_array("terms")).withColumn(
        "starts", array_compact(run_starts)
    )
    return runs.select(*keep, inline(transform(starts, count_run)))


def hashed_tf(
    df: DataFrame, terms: Column, num_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Add the ascending hash ``buckets`` of ``terms`` and their ``counts``. Counts of colliding terms are summed.

    A bucket is the term's standard MurmurHash3 (x86, 32 bits, seed 42) modulo ``num_buckets``.
    MLlib is used because the SQL ``hash`` function handles a string's trailing bytes differently.
    """
    hashing_tf = HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=num_buckets)
    hashed = hashing_tf.transform(df.withColumn("_terms", terms)).withColumn(
        "_tf", unwrap_udt("_tf")
    )
    vector_cols = {
        "buckets": col("_tf.indices"),
        "counts": col("_tf.values").cast("array<int>"),
    }
    return hashed.withColumns(vector_cols).drop("_terms", "_tf")


def with_term_bucket(df: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Add the hash ``bucket`` of each row's ``term``."""
    hashed = hashed_tf(df, array("term"), num_buckets)
    return hashed.withColumn("bucket", get("buckets", 0)).drop("buckets", "counts")


def count_bucket_frequencies(hashed: DataFrame) -> DataFrame:
    """Count document frequencies for ``build_idf_table``. They are additive, so a stream can update them."""
    buckets = hashed.select(
        explode(array_append("buckets", _ENTRY_COUNT_BUCKET)).alias("bucket")
    )
    return buckets.groupBy("bucket").agg(count("*").alias("doc_freq"))


def build_idf_table(
    frequencies: DataFrame, num_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Return one row per bucket, including unused ones, with its ``doc_freq``, ``entry_count`` and ``idf``."""
    # The map has at most num_buckets + 1 keys, regardless of catalog size.
    freq_map_df = frequencies.agg(
        map_from_entries(collect_list(struct("bucket", "doc_freq"))).alias("known")
    )
    unused = array_except(sequence(lit(0), lit(num_buckets - 1)), map_keys("known"))
    zeros = map_from_arrays(unused, array_repeat(lit(0).cast("long"), size(unused)))
    all_buckets = freq_map_df.withColumn(
        "entry_count", coalesce(col("known")[_ENTRY_COUNT_BUCKET], lit(0))
    ).select(
        explode(map_concat("known", zeros)).alias("bucket", "doc_freq"), "entry_count"
    )
    idf = inverse_document_frequency(col("entry_count"), col("doc_freq"))
    return all_buckets.filter(col("bucket") != _ENTRY_COUNT_BUCKET).withColumn(
        "idf", idf
    )


def collect_idf_model(idf_df: DataFrame) -> IdfModel:
    """Collect the output of ``build_idf_table`` into a model. It has one row per bucket, regardless of catalog size."""
    rows = sorted(idf_df.select("bucket", "idf", "entry_count").collect())
    if not rows:
        raise ValueError("No weights have been fitted yet")
    return IdfModel([row.idf for row in rows], rows[0].entry_count)


def scale_by_bucket(
    buckets: Column, values: Column, factors: Sequence[float]
) -> Column:
    """Multiply each value by its bucket's factor."""
    # A JSON literal reaches the JVM in a single call, and the optimizer constant-folds it into an array.
    factor_array = from_json(lit(json.dumps(list(factors))), "array<double>")
    return zip_with(
        buckets, values, lambda bucket, value: value * get(factor_array, bucket)
    )


def with_tfidf_weights(tf_df: DataFrame, idf: Sequence[float]) -> DataFrame:
    """Add the unnormalized TF-IDF ``weights``."""
    return tf_df.withColumn(
        "weights", scale_by_bucket(col("buckets"), col("counts"), idf)
    )


def l2_normalize(df: DataFrame) -> DataFrame:
    """Scale ``weights`` to unit length and add their original ``norm``. Zero vectors are left unchanged."""
    norm = sqrt(squared_l2_norm(col("weights")))
    scaled = when(
        col("norm") > 0, transform("weights", lambda weight: weight / col("norm"))
    )
    return df.withColumn("norm", norm).withColumn(
        "weights", scaled.otherwise(col("weights"))
    )


def non_zero(vectors: DataFrame) -> DataFrame:
    """Filter out zero vectors, which cannot be similar to any other vector."""
    return vectors.filter(exists("weights", lambda weight: weight != 0))


def count_buckets(
    entries: DataFrame,
    stop_words: Sequence[str],
    keep: Sequence[str] = (),
    num_buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Return each entry's ``id``, ``keep`` columns, ``buckets``, ``counts`` and a ``fingerprint`` of the last two."""
    hashed = hashed_tf(with_terms(entries, stop_words), col("terms"), num_buckets)
    return hashed.select(
        "id",
        *keep,
        "buckets",
        "counts",
        digest("buckets", "counts").alias("fingerprint")
    )


def apply_idf(tf_df: DataFrame, idf: Sequence[float]) -> DataFrame:
    """Add L2-normalized ``weights`` to the output of ``count_buckets``, using a previously fitted ``idf``."""
    return attach_idf_metadata(l2_normalize(with_tfidf_weights(tf_df, idf)), idf)


def attach_idf_metadata(vectors: DataFrame, idf: Sequence[float]) -> DataFrame:
    """Store ``idf`` in the column metadata of ``weights``, so they can be recomputed instead of shuffled."""
    return (
        vectors.withMetadata("weights", {"idf": json.dumps(list(idf))})
        if len(idf) <= MAX_METADATA_BUCKETS
        else vectors
    )


def get_idf_metadata(vectors: DataFrame) -> list[float] | None:
    """Return the IDF stored by ``attach_idf_metadata``, or None if it is absent or ``weights`` has been replaced."""
    return json.loads(vectors.schema["weights"].metadata.get("idf", "null"))


def fit_vectors(
    catalog: DataFrame,
    stop_words: Sequence[str],
    keep: Sequence[str] = (),
    num_buckets: int = NUM_BUCKETS,
) -> tuple[DataFrame, IdfModel]:
    """Fit IDF weights on the whole ``catalog`` and return its vectors and the model. Texts are read only once."""
    tf_df = stage(count_buckets(catalog, stop_words, keep, num_buckets))
    model = collect_idf_model(
        build_idf_table(count_bucket_frequencies(tf_df), num_buckets)
    )
    return apply_idf(tf_df, model.idf), model


def vectorize(
    catalog: DataFrame,
    stop_words: Sequence[str],
    keep: Sequence[str] = (),
    num_buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Run ``fit_vectors`` and return only the vectors."""
    return fit_vectors(catalog, stop_words, keep, num_buckets)[0]


def explode_vectors(vectors: DataFrame, *keep: str) -> DataFrame:
    """Return one row per vector and ``bucket`` with a positive ``weight``, along with its ``term_count``."""
    components = inline(
        arrays_zip("buckets", col("counts").cast("array<long>"), "weights")
    )
    return vectors.select(
        *keep, components.alias("bucket", "term_count", "weight")
    ).filter("weight > 0")


def compute_group_centroids(vectors: DataFrame, *group_cols: str) -> DataFrame:
    """Return the L2-normalized sum of each group's vectors. Groups that sum to zero are omitted."""
    sums = (
        explode_vectors(vectors, *group_cols)
        .groupBy(*group_cols, "bucket")
        .agg(F.sum("weight").alias("weight"))
    )
    # After the sum, a group has at most one row per bucket, which bounds the collected list.
    centroids = sums.groupBy(*group_cols).agg(
        sort_array(collect_list(struct("bucket", "weight"))).alias("cells")
    )
    vector_cols = {"buckets": col("cells.bucket"), "weights": col("cells.weight")}
    return l2_normalize(centroids.withColumns(vector_cols).drop("cells"))
