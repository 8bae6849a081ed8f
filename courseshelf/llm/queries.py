"""Queries that run the corpus operators with production parameters on the full tables in ``data_dir``."""

import os
from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import cycle
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, length, sha2, size

from courseshelf.llm import warc
from courseshelf.llm.columns import total_span_length, to_utf8_bytes
from courseshelf.llm.decontamination import find_contamination
from courseshelf.llm.html_text import extract_main_text
from courseshelf.llm.licences import load_builtin_licences, scan_licences
from courseshelf.llm.mixing import MixPlan, plan_mix
from courseshelf.llm.near_duplicates import SimilarityConfig, near_duplicate_components
from courseshelf.llm.quality import classify_quality
from courseshelf.llm.quotas import Source
from courseshelf.llm.repeats import find_repeats, remove_spans
from courseshelf.llm.token_counts import Vocabulary, count_tokens
from courseshelf.scratch import create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
MAX_CONTEXT_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``pages``, ``benchmark`` or ``labels``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back and describe the records."""
    chunks = warc.chunk_pages(read_table(spark, data_dir, "pages"), datetime.now(UTC))
    archives = warc.write_archives(chunks, create_scratch_folder(spark, "archives"))
    return warc.describe_records(warc.read_chunks(archives))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text, with boilerplate removed."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size in at most two epochs, with source weights cycling through 3, 1, 2."""

    def assign_weights(sources: Sequence[Source]) -> dict[Source, float]:
        return dict(zip(sources, cycle((3, 1, 2))))

    return plan_mix(docs, assign_weights, share=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words ``plan_training_mix`` samples from each document, with its source's size and target."""
    quota = col("quotas")[0]
    return (
        plan_training_mix(read_table(spark, data_dir, "documents"))
        .report()
        .select(
            "doc_id",
            "size",
            quota["size"].alias("source_size"),
            quota["target"].alias("target"),
            "taken",
            quota["source"].alias("source"),
        )
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-document effect of removing all occurrences of duplicate 400-byte strings, including the first."""
    with_repeats = find_repeats(
        read_table(spark, data_dir, "documents"), length=400, keep_first=False
    )
    data, spans = col("data"), col("repeats")
    return with_repeats.withColumn("data", to_utf8_bytes("text")).select(
        "doc_id",
        length(data).cast("long").alias("n_bytes"),
        total_span_length(spans).alias("n_removed"),
        size(spans).cast("long").alias("n_spans"),
        sha2(remove_spans(data, spans), 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram from a benchmark item, and the number of items matched."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence whose text each document matches, and a comma-separated list of the licences it mentions."""
    matches = scan_licences(
        read_table(spark, data_dir, "documents"), load_builtin_licences(spark)
    )
    return matches.withColumn("licences", array_join("licences", ","))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    vocabulary = Vocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    )
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        length(to_utf8_bytes("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > MAX_CONTEXT_TOKENS).alias("over_limit"),
    )


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents that are labelled as high quality and not labelled as toxic."""
    return (
        read_table(spark, data_dir, "labels")
        .filter("quality = 1 AND toxic IS DISTINCT FROM 1")
        .select("doc_id")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's perplexity under a model trained on the trusted documents, and flag those to keep."""
    return classify_quality(
        read_table(spark, data_dir, "documents"), read_trusted_ids(spark, data_dir)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively at 80% Jaccard similarity of four-word shingles, and flag the ones to keep."""
    return near_duplicate_components(
        read_table(spark, data_dir, "documents"), SimilarityConfig(width=4, percent=80)
    )
