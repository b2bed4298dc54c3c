"""Streaming jobs whose result has one row per key.

Spark's state store holds the per-key state, and update mode emits the rows changed by each batch.
These are upserted into a partitioned Parquet table. The rows are complete results rather than
deltas, so replaying a batch is idempotent.
"""

from abc import abstractmethod
from collections.abc import Callable
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from linkhealth.sources.folders import Folder, VersionStore
from linkhealth.sources.scratch import temporarily_materialize
from linkhealth.sources.tables import VersionedTable
from linkhealth.streaming.job import StreamJob

BUCKET = "bucket"

# Bucket count for jobs that never configured one. Do not change: stored data depends on it.
DEFAULT_BUCKETS = 64

# A reader has this many batches to finish before the files it is reading may be deleted.
RETAINED_VERSIONS = 20


class TableSink:
    """Upserts into a table and deletes its own superseded versions beyond the retention limit.

    Pre-existing versions, including those from earlier runs of the job, are never deleted.
    """

    def __init__(
        self, table: VersionedTable, kept_versions: int = RETAINED_VERSIONS
    ) -> None:
        if kept_versions < 1:
            raise ValueError("the current version must be kept")
        self.table = table
        self._kept_versions = kept_versions
        self._removers: dict[Folder, Callable[[], None]] = {}

    def upsert(self, updates: DataFrame, removed: DataFrame | None = None) -> None:
        """Call `VersionedTable.upsert`, then delete expired versions."""
        version = self.table.next_version()
        delete_version = version.claim()
        self.table.upsert(updates, removed)
        if not version.is_committed():
            return
        self._removers[version] = delete_version
        if len(self._removers) > self._kept_versions:
            oldest_retained = list(self._removers)[-self._kept_versions]
            for expired in self._removers.keys() & self.table.unused_versions(
                oldest_retained
            ):
                self._removers.pop(expired)()


class KeyedStream(StreamJob):
    """Maintains a keyed table by rewriting only the partitions that each batch changes.

    Args:
        name: If given, the result is registered under this name in the Spark catalog.

    Attributes:
        result: The subfolder of the result table.
        columns: The result schema as a DDL string.
        key: The primary key columns. The first is also the partition column.
    """

    result: ClassVar[str]
    columns: ClassVar[str]
    key: ClassVar[tuple[str, ...]]

    def __init__(self, folder: Folder, name: str | None = None) -> None:
        super().__init__(folder)
        self._sink = keyed_sink(folder / self.result, self.columns, self.key, name)

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the update-mode query whose output is passed to `store`."""

    def store(self, changes: DataFrame) -> None:
        """Upsert one batch of `changes` into the result. Overrides must be idempotent."""
        self._sink.upsert(changes)

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build a writer that materializes each batch so that `store` never recomputes it."""

        def store_batch(batch: DataFrame, batch_id: int) -> None:
            with temporarily_materialize(batch, self.folder.spark) as changes:
                self.store(changes)

        return (
            self.changes(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(store_batch)
        )

    def read(self) -> DataFrame:
        """Return the result table without the bucket column."""
        return self._sink.table.read().drop(BUCKET)


class BucketedStream(KeyedStream):
    """A keyed stream whose tables are hash-partitioned because its key has no date column.

    Args:
        n_buckets: Number of buckets. Changing a row rewrites its whole bucket, so a growing table
            needs more. Starting with a new count rebuckets the stored rows once and preserves
            Spark's state. If omitted, the job uses the last configured count.

    Attributes:
        bucket_by: The column to hash.
    """

    bucket_by: ClassVar[str]

    def __init__(
        self, folder: Folder, name: str | None = None, n_buckets: int | None = None
    ) -> None:
        if n_buckets is not None and n_buckets < 1:
            raise ValueError("a table needs at least one bucket")
        super().__init__(folder, name)
        # Empty marker folders, each named after a bucket count and committed after rebucketing.
        self._divisions = VersionStore(folder / "divisions")
        self._n_buckets = n_buckets

    def bucket(self) -> Column:
        """Return the bucket expression. It must be added after the last stateful operator."""
        return pmod(F.hash(self.bucket_by), lit(self._n_buckets or self._last_given()))

    def bucketed_tables(self) -> list[VersionedTable]:
        """Return all of the job's tables that are partitioned by `bucket`."""
        return [self._sink.table]

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the writer, rebucketing first if the count changed or an earlier attempt failed."""
        n_buckets = self._n_buckets or self._last_given()
        if n_buckets != self._last_given() or self._divisions.unfinished():
            marker = self._divisions.following(f".{n_buckets}")
            marker.make()
            for table in filter(VersionedTable.exists, self.bucketed_tables()):
                table.replace(table.read().withColumn(BUCKET, self.bucket()))
            marker.commit()
        return super().writer(*streams)

    def _last_given(self) -> int:
        marker = self._divisions.unfinished() or self._divisions.current()
        return int(marker.name.rpartition(".")[2]) if marker else DEFAULT_BUCKETS


def keyed_sink(
    root: Folder, columns: str, key: tuple[str, ...], name: str | None = None
) -> TableSink:
    """Create a sink for a Parquet table partitioned by its first key column."""
    return TableSink(
        VersionedTable(root, StructType.fromDDL(columns), key[:1], name=name, key=key)
    )
