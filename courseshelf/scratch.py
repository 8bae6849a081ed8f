"""Persist intermediate results to the cluster's shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from courseshelf.files import Folder
from courseshelf.session import setting

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders of the scratch tables created so far by the active ``stage_and_clean_up`` call.
_scratch_folders: ContextVar[list[Folder]] = ContextVar("steps")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which only local mode may leave unset."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or _get_local_folder(
            context.master
        )
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def _get_local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="courseshelf-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty subfolder of the shared folder. It is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    Folder(spark, folder).create_temporary()
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, truncate its lineage with a reliable checkpoint, and clean up its shuffle files."""
    get_shared_folder(df.sparkSession)
    with setting(df.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
        # Spark reads this setting when a DataFrame is created, so create a new one here.
        return df.select("*").checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back.

    This is slightly more expensive than ``materialize``, but it allows column pruning and gives the planner
    accurate size statistics, whereas a checkpoint inherits an estimate whose error compounds in loops.
    Upstream shuffle files are cleaned up immediately, so a job's peak disk usage is that of its largest step.
    """
    return df.sparkSession.read.schema(df.schema).parquet(store(df))


def store(df: DataFrame, *partition_by: str) -> str:
    """Write ``df`` to a scratch table, clean up its shuffle files, and return the table's path."""
    folder = create_scratch_folder(df.sparkSession, "stage")
    _scratch_folders.get([]).append(Folder(df.sparkSession, folder))
    with setting(df.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.parquet(
            folder, "append", list(partition_by) or None, compression="zstd"
        )
    return folder


def stage_and_clean_up(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``build_fn``, then delete the intermediate scratch tables it created."""
    intermediate_folders = []
    token = _scratch_folders.set(intermediate_folders)
    try:
        result_df = build_fn()
    finally:
        _scratch_folders.reset(token)
    staged_df = stage(result_df)
    for folder in intermediate_folders:
        folder.remove_temporary()
    return staged_df


def persist_with_metrics(
    df: DataFrame,
    keep: Callable[[DataFrame], DataFrame] = materialize,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Persist ``df`` with ``keep`` (``materialize`` or ``stage``) and compute ``metrics`` in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return keep(observed_df), observation.get


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
