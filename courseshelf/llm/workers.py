"""Helpers that limit the off-heap memory used by Python workers.

Spark sends text to Python in batches of up to 64 MB, and both the JVM and the worker hold several off-heap copies of
each. Workers are reused, and their allocators retain the peak memory of the largest batch through all later stages.
"""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from courseshelf.session import setting

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to about ``BATCH_BYTES`` of whole rows in this context, unless a size is already set."""
    return setting(
        spark,
        ARROW_BATCH_BYTES_CONF,
        spark.conf.get(ARROW_BATCH_BYTES_CONF, None) or str(BATCH_BYTES),
    )


def iter_and_release_memory(results: Iterable) -> Iterator:
    """Yield a task's ``results``, then release the memory freed by Arrow and NumPy to the operating system."""
    yield from results
    pa.default_memory_pool().release_unused()
    # NumPy allocates through malloc, and glibc retains freed blocks until malloc_trim is called.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` and release unused worker memory after each task."""
    return df.mapInArrow(lambda batches: iter_and_release_memory(func(batches)), schema)
