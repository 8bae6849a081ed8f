"""Run streaming queries with exactly-once table writes."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from courseshelf.scratch import cached, create_scratch_folder
from courseshelf.sources.tables import FileTable

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamConfig:
    """The checkpoint and table location and the trigger interval for one streaming job.

    Without a ``location``, the job starts in a new scratch directory with no checkpoint. Without an ``interval``
    such as ``"1 minute"``, it processes all available data and then stops.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        interval: str | None = None,
    ):
        self.spark = spark
        self.location = location or create_scratch_folder(spark, "stream")
        self.interval = interval

    def table(
        self, name: str, schema: StructType, key: Sequence[str] = ("id",)
    ) -> FileTable:
        """Return the table ``name`` under this job's location."""
        return FileTable(self.spark, f"{self.location}/{name}", schema, key)

    def start(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
        mode: str = "update",
    ) -> StreamingQuery:
        """Start the query in the given output ``mode``, calling ``write_batch`` with each micro-batch and its label.

        The label is an idempotency key: a batch replayed after a restart reuses it, so tables skip committed writes.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with cached(batch):
                # State is only updated when the batch is computed, so force evaluation even if every write is skipped.
                batch.select().write.format("noop").mode("append").save()
                write_batch(batch, f"{query_id}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(mode).option(
            "checkpointLocation", f"{self.location}/checkpoint"
        )
        with _use_disk_state_store(self.spark):
            return writer.trigger(**trigger).foreachBatch(process_batch).start()


@contextmanager
def _use_disk_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless the session configures a state store. There is no watermark, so state grows without bound."""
    if spark.conf.get(STATE_STORE_SETTING, None) is not None:
        yield
        return
    spark.conf.set(STATE_STORE_SETTING, DISK_STATE_STORE)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_SETTING)
