"""Build a Spark session tuned for these jobs. The library also works with any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job generates hundreds of classes, so the default cache size of 100 would cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Key-only shuffle partitions are small but compute-heavy, so coalesce them less aggressively than the default.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A feed page is about 70 KB, so the default batch size of 4,096 rows would use 300 MB per task.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Both ``settings`` and the cluster config take precedence over ``SQL_DEFAULTS``."""
    startup_conf = {**STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName("courseshelf")
        .config(map=startup_conf)
        .getOrCreate()
    )
    for name, value in SQL_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value and restore the previous state on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
