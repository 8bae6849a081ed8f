"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark``
tables. All stages except the last preserve the document schema, so each can be run or inspected independently.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from courseshelf.llm.decontamination import drop_contaminated
from courseshelf.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from courseshelf.llm.quality import drop_low_quality
from courseshelf.llm.queries import read_table, plan_training_mix, read_trusted_ids
from courseshelf.llm.repeats import remove_duplicate_substrings
from courseshelf.scratch import stage
from courseshelf.session import build_session

# About 50 tokens, the threshold used by Lee et al. (ACL 2022). A passage of 50 typical words is well above it.
MIN_DUPLICATE_BYTES = 200


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with unusually low likelihood for their language under a model trained on trusted documents."""
    return drop_low_quality(docs, read_trusted_ids(spark, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, using 80% similarity on five-word shingles."""
    return drop_near_duplicates(docs, SimilarityConfig(width=5, percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings, keeping the first occurrence, and drop documents that become empty."""
    deduplicated = remove_duplicate_substrings(
        docs, MIN_DUPLICATE_BYTES, keep_first=True
    )
    return deduplicated.withColumn("n_chars", length("text").cast("long")).filter(
        "n_chars > 0"
    )


def drop_benchmark_material(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix, with one row per sampled document occurrence and its ``drawn_for`` and ``epoch``."""
    return plan_training_mix(docs).apply(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_material),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a directory of input tables in a dedicated Spark session and write the training mix."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "inputs", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new Parquet folder for the mix")
    args = parser.parse_args()
    with build_session() as spark:
        run(spark, args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
