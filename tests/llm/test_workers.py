"""The corpus operators' Python stages process small batches and release their memory afterwards."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from courseshelf.llm import language_model, near_duplicates, repeats
from courseshelf.llm.workers import (
    ARROW_BATCH_BYTES_CONF,
    iter_and_release_memory,
    limit_arrow_batch_size,
)
from courseshelf.session import setting
from tests.llm.corpus import generate_text

MB = 2**20


def train(docs):
    return language_model.LanguageModel.train(docs, order=1)


@pytest.mark.parametrize(
    ("module", "step", "operator"),
    [
        (language_model, "count_grams", train),
        (
            language_model,
            "weigh_grams",
            lambda docs: train(docs.limit(1)).perplexities(docs),
        ),
        (near_duplicates, "shingle_sets", near_duplicates.near_duplicate_components),
        (repeats, "cut_into_segments", repeats.find_repeats),
    ],
    ids=["training", "scoring", "near_duplicates", "repeats"],
)
def test_large_partition_is_fully_processed_in_small_arrow_batches(
    spark, monkeypatch, module, step, operator
):
    original_step = getattr(module, step)
    total_bytes = spark.sparkContext.accumulator(0)
    oversized_batches = spark.sparkContext.accumulator(0)

    def record_size(batch):
        total_bytes.add(batch.nbytes)
        oversized_batches.add(int(batch.nbytes > 5 * MB))
        return batch

    def step_spy(data, *args, **kwargs):
        return original_step(
            record_size(data) if isinstance(data, pa.Array) else map(record_size, data),
            *args,
            **kwargs
        )

    monkeypatch.setattr(module, step, step_spy)
    text = generate_text(0, 2000)
    ids = spark.range(12 * MB // len(text), numPartitions=1)
    operator(
        ids.select(
            col("id").alias("doc_id"), lit("xx").alias("lang"), lit(text).alias("text")
        )
    )
    assert total_bytes.value >= 12 * MB and oversized_batches.value == 0
    assert spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None


def test_user_configured_batch_size_is_not_overridden(spark):
    with setting(spark, ARROW_BATCH_BYTES_CONF, "1000"), limit_arrow_batch_size(spark):
        assert spark.conf.get(ARROW_BATCH_BYTES_CONF) == "1000"


def test_worker_releases_freed_memory_to_os():
    def get_rss_bytes():
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            * 1024
        )

    def allocate_and_yield(batches):
        # Keep every tenth block alive to fragment the heap: freed blocks lie between live ones.
        blocks = [(np.ones(MB // 128), pa.repeat(1, MB // 128)) for _ in range(1600)]
        snapshots.append((get_rss_bytes(), blocks[::10]))
        yield from batches

    snapshots = []
    assert list(iter_and_release_memory(allocate_and_yield([1, 2]))) == [1, 2]
    assert snapshots[0][0] - get_rss_bytes() > 120 * MB
