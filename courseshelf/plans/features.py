"""Queries on the catalog's terms, weights and vectors."""

from pyspark.sql import DataFrame, SparkSession

from courseshelf.operators import vocabulary
from courseshelf.operators.features import (
    count_bucket_frequencies,
    count_buckets,
    count_terms,
    explode_vectors,
    build_idf_table,
    vectorize,
    with_terms,
)
from courseshelf.similarity.hashing import RandomProjections
from courseshelf.sources.inputs import Inputs


def build_catalog_terms(inputs: Inputs) -> DataFrame:
    """Return the catalog with each entry's text tokenized into a ``terms`` column."""
    return with_terms(inputs.catalog(), inputs.stop_words())


def build_catalog_vectors(inputs: Inputs, *keep: str) -> DataFrame:
    """Return the catalog's TF-IDF vectors, passing through the ``keep`` columns."""
    return vectorize(inputs.catalog(), inputs.stop_words(), keep)


def course_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term frequencies of each entry, excluding stop words."""
    return count_terms(build_catalog_terms(Inputs(spark, data_dir)), "id")


def bucket_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inverse document frequency of each of the 1,024 hashed term buckets."""
    inputs = Inputs(spark, data_dir)
    return build_idf_table(
        count_bucket_frequencies(count_buckets(inputs.catalog(), inputs.stop_words()))
    )


def course_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's L2-normalized TF-IDF vector, as one row per nonzero bucket."""
    return explode_vectors(build_catalog_vectors(Inputs(spark, data_dir)), "id")


def projection_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's three random-projection LSH buckets. Similar entries tend to share at least one."""
    signatures = RandomProjections().lsh_buckets(
        build_catalog_vectors(Inputs(spark, data_dir))
    )
    return signatures.select("id", "table_no", "projection", "signature")


def bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hash collision statistics for five vector sizes, to help choose the size."""
    return vocabulary.count_hash_collisions(
        build_catalog_terms(Inputs(spark, data_dir))
    )


def category_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 terms per category by TF-IDF weight."""
    inputs = Inputs(spark, data_dir)
    return vocabulary.extract_keywords(
        build_catalog_terms(inputs), inputs.catalog().count()
    )


def approx_common_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's frequent terms, as candidates for non-English stop words."""
    return vocabulary.find_common_terms(build_catalog_terms(Inputs(spark, data_dir)))
