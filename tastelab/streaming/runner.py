"""Run resumable streaming queries that write to tables with exactly-once semantics.

These jobs use no watermark, because plays must be counted and duplicates dropped no matter how late they arrive.
State therefore grows with the log, so it is kept on disk in RocksDB rather than on the heap.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tastelab.sources.storage import checkpoint

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """The table and checkpoint location of a streaming job, and its trigger settings.

    If ``poll_seconds`` is set, the job polls for new files at that interval until stopped. Otherwise it processes
    the available files and returns. In both modes, the next run with the same ``folder`` resumes from the checkpoint.
    Tables keyed by ID are hashed into ``buckets`` partitions, a number that cannot change after the first run.
    """

    folder: str
    poll_seconds: int = 0
    buckets: int = 16

    def for_each_batch(
        self,
        stream: DataFrame,
        table_name: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Call ``write_batch`` with each micro-batch's new or updated rows and its 1-based version.

        After a restart, the last batch may be replayed with the same version.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Checkpoint so that streaming state is updated exactly once, even if ``write_batch`` reads the batch
            # multiple times or not at all.
            write_batch(checkpoint(batch_df), batch_id + 1)

        writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
        trigger = (
            {"processingTime": f"{self.poll_seconds} seconds"}
            if self.poll_seconds
            else {"availableNow": True}
        )
        with _state_store_defaults(stream.sparkSession):
            query = writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/{table_name}_progress"
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store settings that are not already configured. A query copies them at startup."""
    session_conf = spark.conf.getAll
    defaults = {
        name: value
        for name, value in _STATE_STORE_SETTINGS.items()
        if name not in session_conf
    }
    for name, value in defaults.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in defaults:
            spark.conf.unset(name)
