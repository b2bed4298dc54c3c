"""Source, checkpoint and startup logic shared by all streaming jobs."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linkhealth.sources.folders import Folder
from linkhealth.sources.inputs import TABLE_SCHEMAS

# State is never evicted, so keep it on disk (RocksDB) and checkpoint it incrementally.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_START_LOCK = threading.Lock()

# A backlog is processed in batches of about this size, so a failure reprocesses at most one batch.
MAX_BATCH_BYTES = 64 * 1024**3


def read_landing(
    landing: Folder, table: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read the Parquet files under `<landing>/<table>` recursively as a stream."""
    reader = landing.spark.readStream.schema(TABLE_SCHEMAS[table])
    reader = reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes
    )
    return reader.parquet((landing / table).path)


def pre_deduplicate(stream: DataFrame) -> DataFrame:
    """Drop duplicates map-side within each Arrow batch. Duplicates across batches remain.

    Streaming `distinct` does no partial aggregation before its shuffle, so every copy of a hot row
    would go to the same task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema)


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint and tables in one folder.

    When restarted on the same folder, it resumes from its checkpoint with no loss or duplicates.

    Attributes:
        tables: The input tables that the job reads as streams.
    """

    tables: ClassVar[tuple[str, ...]]

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's query and sink from one stream per entry in `tables`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(
        self,
        *streams: DataFrame,
        interval: str | None = None,
        partitions: int | None = None
    ) -> StreamingQuery:
        """Start the job with one stream per entry in `tables`.

        Args:
            interval: Trigger interval, such as "5 minutes". If omitted, the job processes all
                available data and stops.
            partitions: Number of state partitions; defaults to the session's shuffle partitions.
                Spark fixes this number in the checkpoint on the first start.
        """
        spark = self.folder.spark
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(*streams).trigger(**trigger)
        writer = writer.option("checkpointLocation", (self.folder / "checkpoint").path)
        settings = {
            key: spark.conf.get(key, default)
            for key, default in _STATE_DEFAULTS.items()
        }
        if partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        with _START_LOCK, _override_session_settings(spark, settings):
            return writer.start()

    def follow(
        self,
        landing: Folder,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> None:
        """Call `start` on the files in a landing folder and block until the query terminates."""
        streams = (read_landing(landing, table) for table in self.tables)
        self.start(
            *streams, interval=interval, partitions=partitions
        ).awaitTermination()


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A streaming query snapshots them when it starts."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
