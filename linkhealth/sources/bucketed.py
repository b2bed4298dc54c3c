"""Bucketed tables, which are shuffled once on write instead of in every join."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_contains, col, isnull, lit
from pyspark.sql.types import StructType

from linkhealth.operators.skew import (
    HOT_KEY_FLAG,
    MAX_SORT_GROUP_ROWS,
    semi_join,
    anti_join,
    find_hot_keys,
)
from linkhealth.sources.external import ExternalTable
from linkhealth.sources.folders import Folder
from linkhealth.sources.scratch import temporarily_materialize
from linkhealth.sources.tables import VersionedTable

# Metadata file with a version's bucket layout, used to re-register it if the metastore is lost.
_BUCKETS = "_BUCKETS"


@dataclass(frozen=True)
class BucketedTable(VersionedTable):
    """An unpartitioned Parquet table whose versions are bucketed and sorted by a join key.

    Each bucket is read by one task, and adaptive query execution cannot split it. To avoid skew,
    rows with a hot key or a null key column are flagged and written to separate files by multiple
    tasks. `linkhealth.operators.skew.bucket_join` shuffles only those rows.

    Attributes:
        n_buckets: Number of buckets for new versions; None disables bucketing. Spark keeps bucket
            metadata only in its catalog, so a bucketed table needs a `name`.
        crowded_rows: Row count above which a key is considered hot.
    """

    bucket_by: Sequence[str] = ()
    n_buckets: int | None = None
    crowded_rows: int = MAX_SORT_GROUP_ROWS

    def __post_init__(self) -> None:
        if self.n_buckets and not self.name:
            raise ValueError("a bucketed table needs a name in the Spark catalog")

    def joinable(self) -> DataFrame:
        """Read the table like `require`, adding the hot-key flag for `bucket_join` if bucketed."""
        version = self.current()
        layout = version and self.name and version.read_note(_BUCKETS)
        if not layout:
            return self.require()
        table = self._external(version)
        table.declare()
        is_hot_key = col(HOT_KEY_FLAG) if layout["any_crowded"] else lit(False)
        annotated_flag = is_hot_key.alias(
            HOT_KEY_FLAG, metadata={"n_buckets": layout["n_buckets"]}
        )
        return table.read().select(*self.schema.names, annotated_flag)

    def append(self, df: DataFrame) -> None:
        """Raise `TypeError`, as mixing unbucketed and bucketed files makes a version unreadable."""
        raise TypeError(f"the table at {self.root.path} can only be replaced")

    def _write(self, df: DataFrame, version: Folder) -> None:
        if not self.n_buckets:
            super()._write(df, version)
            return
        with temporarily_materialize(df, self.root.spark) as materialized:
            regular, skewed = self._calm_and_crowded(materialized)
            repartitioned = regular.repartition(self.n_buckets, *self.bucket_by)
            flagged = repartitioned.withColumn(HOT_KEY_FLAG, lit(False)).union(
                skewed.withColumn(HOT_KEY_FLAG, lit(True))
            )
            writer = flagged.write.bucketBy(self.n_buckets, *self.bucket_by).sortBy(
                *self.bucket_by
            )
            writer.saveAsTable(
                self._external(version).name, "parquet", path=version.uri()
            )
            layout = {"n_buckets": self.n_buckets, "any_crowded": not skewed.isEmpty()}
            version.write_note(_BUCKETS, layout)

    def _calm_and_crowded(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        keys = list(self.bucket_by)
        has_null_key = array_contains(array(*map(isnull, keys)), True)
        keyed_df = df.filter(~has_null_key)
        null_key_df = df.filter(has_null_key)
        hot_keys = find_hot_keys(keyed_df, keys, self.crowded_rows)
        if hot_keys is None:
            return keyed_df, null_key_df
        return anti_join(keyed_df, hot_keys, *keys), semi_join(
            keyed_df, hot_keys, *keys
        ).union(null_key_df)

    def _external(self, version: Folder) -> ExternalTable:
        table = super()._external(version)
        layout = version.read_note(_BUCKETS)
        if not layout:
            return table
        table_with_flag = replace(
            table, schema=StructType(list(self.schema)).add(HOT_KEY_FLAG, "boolean")
        )
        return replace(
            table_with_flag, bucket_by=self.bucket_by, n_buckets=layout["n_buckets"]
        )
