"""Versioned tables that never expose partial writes to readers."""

from __future__ import annotations

import dataclasses
from collections import defaultdict
from collections.abc import Collection, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from linkhealth.sources import external
from linkhealth.sources.folders import Folder, VersionStore
from linkhealth.sources.formats import PARQUET, TABLE_FORMATS, FileFormat
from linkhealth.sources.lookup import filter_by_keys
from linkhealth.sources.partitions import (
    Partition,
    in_partitions,
    parse_partition_path,
    list_partition_paths,
    get_partitions,
    get_candidate_partitions,
)

# Manifest of the partitions inherited from earlier versions, like metastore partition locations.
_LOCATIONS = "_LOCATIONS"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as empty."""
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*columns).limit(0)


@dataclasses.dataclass(frozen=True)
class VersionedTable:
    """A table backed by the latest committed version folder under `root`.

    A job can read the table while writing the next version, stale rows in old partitions are
    never visible, and a failed write leaves the table unchanged. Old versions are retained.

    Write cost scales with the change: `replace` writes a full version, `upsert` rewrites only the
    affected partitions, and `append` only adds files. Each partition is always one folder of plain
    files, so a read is a single scan with no merge-on-read.

    Attributes:
        partition_by: Non-null partition columns.
        file_format: The format written by `replace`. Other writes keep the existing format.
        name: Optional name of a Spark catalog view that exposes the current version.
        key: Non-null columns that `upsert` uses as the merge key.
    """

    root: Folder
    schema: StructType
    partition_by: Sequence[str] = ()
    file_format: FileFormat = PARQUET
    name: str | None = None
    key: Sequence[str] = ()

    def current(self) -> Folder | None:
        """Return the latest committed version, or None before the first commit."""
        return VersionStore(self.root).current()

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.current() is not None

    def read(self) -> DataFrame:
        """Read the current version. A missing table reads as empty; a corrupt one fails."""
        version = self.current()
        return (
            self.read_version(version)
            if version
            else empty_dataframe(self.root.spark, self.schema)
        )

    def read_version(self, version: Folder) -> DataFrame:
        """Read a committed or draft version."""
        if version.read_note(_LOCATIONS):
            return self._read_paths(self._paths(version).values())
        return self._with_empty_values(
            _get_version_format(version).read(version, self.schema)
        )

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the current partitions that may match `df`, without listing any other files.

        A partition column that is missing from `df` matches any value.
        """
        version = self.current()
        if version is None:
            return empty_dataframe(self.root.spark, self.schema)
        paths = self._paths(version)
        candidates = get_candidate_partitions(
            self.placed(df, version), paths, self.levels(version)
        )
        return self._read_paths([paths[partition] for partition in candidates])

    def levels(self, version: Folder) -> Sequence[str]:
        """Return the physical partition columns of a version."""
        return self.partition_by

    def placed(self, df: DataFrame, version: Folder) -> DataFrame:
        """Add the version's derived partition columns to `df`, if there are any."""
        return df

    def require(self) -> DataFrame:
        """Read the current version, raising `FileNotFoundError` if the table does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.root.path} yet")
        return self.read()

    def draft(self, df: DataFrame) -> Folder:
        """Write the next version without committing it."""
        self._require_name()
        version = VersionStore(self.root).following(self._new_suffix())
        self._write(df.select(*self.schema.names), version)
        return version

    def commit(self, draft: Folder) -> DataFrame:
        """Commit a draft as the current version and return its rows."""
        self._switch_to(draft)
        return self.read_version(draft)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df` and read back the new version."""
        return self.commit(self.draft(df))

    def create_if_missing(self, df: DataFrame) -> DataFrame:
        """Read the table, first evaluating and writing `df` only if no version exists."""
        return self.read() if self.exists() else self.replace(df)

    def open_to_readers(self) -> None:
        """Create an empty table if none exists, and register its catalog view if `name` is set."""
        version = self.current()
        if version is None:
            self.replace(self.read())
        elif self.name:
            self._require_name()
            self._declare(version)

    def append(self, df: DataFrame) -> None:
        """Append `df` as new files in the matching partition folders. `df` is read twice.

        The rows become visible when Spark commits the job. Nothing is written if `df` is empty.
        """
        self._require_name()
        version = self.current()
        if version is None:
            if not df.isEmpty():
                self._switch_to(self.draft(df))
            return
        df = self.placed(df.select(*self.schema.names), version)
        partition_cols = self.levels(version)
        inherited_paths = _inherited_partition_paths(version)
        partitions_by_version = defaultdict(list)
        for partition in get_partitions(df, partition_cols):
            partitions_by_version[
                self._holder(inherited_paths.get(partition, version.name))
            ].append(partition)
        for target_version, partitions in partitions_by_version.items():
            append_df = df.filter(in_partitions(partitions, partition_cols))
            _get_version_format(target_version).write(
                append_df, target_version, partition_cols, append=True
            )
        if partitions_by_version and self.name:
            self._declare(version)

    def next_version(self) -> Folder:
        """Return the folder that the next `upsert` will write to, without creating it."""
        version = self.current()
        suffix = "." + version.name.partition(".")[2] if version else self._new_suffix()
        return VersionStore(self.root).following(suffix)

    def upsert(self, df: DataFrame, removed: DataFrame | None = None) -> None:
        """Atomically upsert `df`, replacing all existing rows that have a matching `key`.

        Existing rows whose key is in `removed` are deleted in the same commit. Only affected
        partitions are rewritten. Finding delete-only partitions requires scanning their key
        columns, unless they can be pruned by key. Both arguments are read several times.
        """
        if not self.key:
            raise ValueError(f"the table at {self.root.path} has no key")
        self._require_name()
        keys_df = df.select(*self.key)
        if removed is not None:
            keys_df = keys_df.union(removed.select(*self.key))
        paths = self._paths(self.current())
        version = self.next_version()
        affected_partitions = get_partitions(
            self.placed(df, version), self.levels(version)
        )
        if removed is not None or not set(self.partition_by) <= set(self.key):
            other_paths = {
                partition: paths[partition]
                for partition in paths.keys() - affected_partitions
            }
            affected_partitions |= self._holding(keys_df, other_paths, version)
        if not affected_partitions:
            return

        existing_df = self._read_paths(
            [paths.pop(partition) for partition in affected_partitions & paths.keys()]
        )
        unchanged_df = existing_df.join(keys_df, list(self.key), "left_anti")
        self._write(df.select(*self.schema.names).unionByName(unchanged_df), version)
        if paths:
            version.write_note(_LOCATIONS, sorted(paths.values()))
        self._switch_to(version)

    def unused_versions(self, since: Folder | None = None) -> list[Folder]:
        """List version folders not referenced by `since` (default: current) or later versions."""
        since = since or self.current()
        if since is None:
            return []
        referenced = {
            self._holder(path) for path in _inherited_partition_paths(since).values()
        }
        return [
            folder
            for folder in VersionStore(self.root).before(since)
            if folder not in referenced
        ]

    def _new_suffix(self) -> str:
        """Return the version folder suffix for a full rewrite. Upserts keep the existing suffix."""
        return f".{self.file_format.name}"

    def _write(self, df: DataFrame, version: Folder) -> None:
        _get_version_format(version).write(
            self.placed(df, version), version, self.levels(version)
        )

    def _holding(
        self, keys_df: DataFrame, paths: dict[Partition, str], version: Folder
    ) -> set[Partition]:
        """Find the partitions in `paths` that contain any of the keys, using `version`'s layout."""
        partition_cols = self.levels(version)
        candidates = get_candidate_partitions(
            self.placed(keys_df, version), paths, partition_cols
        )
        if not candidates:
            return set()
        existing_df = self._read_paths([paths[partition] for partition in candidates])
        return get_partitions(
            self.placed(filter_by_keys(existing_df, keys_df, *self.key), version),
            partition_cols,
        )

    def _paths(self, version: Folder | None) -> dict[Partition, str]:
        """Map each partition of a version to its path relative to `root`."""
        if version is None:
            return {}
        own_paths = list_partition_paths(version, self.levels(version))
        return _inherited_partition_paths(version) | {
            parse_partition_path(path): path for path in own_paths
        }

    def _holder(self, path: str) -> Folder:
        return self.root / path.partition("/")[0]

    def _read_paths(self, paths: Collection[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self.root.spark, self.schema)
        # ignoreInvalidPartitionPaths allows reading partitions from different version folders.
        df = _get_version_format(self._holder(min(paths))).read_together(
            [self.root / path for path in paths],
            self.schema,
            basePath=self.root.path,
            ignoreInvalidPartitionPaths="true",
        )
        return self._with_empty_values(df)

    def _with_empty_values(self, df: DataFrame) -> DataFrame:
        """Restore empty partition values and the schema's column order.

        Spark reads empty partition values as null and moves partition columns to the end.
        """
        if not self.partition_by:
            return df
        return df.fillna("", list(self.partition_by)).select(*self.schema.names)

    def _require_name(self) -> None:
        if self.name:
            external.require_replaceable(self.root.spark, self.name)

    def _switch_to(self, version: Folder) -> None:
        """Commit a version, keeping the previous one in the catalog for in-flight queries."""
        previous_version = self.current() if self.name else None
        version.commit()
        if self.name:
            self._declare(version)
            active_tables = {
                self._external(folder).name
                for folder in (version, previous_version)
                if folder
            }
            external.drop_stale_tables(
                self.root.spark, f"{self.name}__v", keep=active_tables
            )

    def _external(self, version: Folder) -> external.ExternalTable:
        """Build a uniquely named external table definition for a version."""
        name = f"{self.name}__v{sha256(version.path.encode()).hexdigest()[:12]}"
        return external.ExternalTable(
            name, version, self.schema, self.partition_by, _get_version_format(version)
        )

    def _declare(self, version: Folder) -> None:
        """Register a version and all its partitions before pointing the view at it."""
        table = self._external(version)
        inherited_paths = _inherited_partition_paths(version)
        table.declare()
        table.add_partitions(
            {partition: self.root / path for partition, path in inherited_paths.items()}
        )
        external.create_or_replace_view(
            self.root.spark, self.name, table.query(self.schema.names)
        )


def _get_version_format(version: Folder) -> FileFormat:
    return TABLE_FORMATS[version.path.rpartition(".")[2]]


def _inherited_partition_paths(version: Folder) -> dict[Partition, str]:
    return {
        parse_partition_path(path): path for path in version.read_note(_LOCATIONS) or ()
    }


def write_if_absent(df: DataFrame, folder: Folder) -> DataFrame:
    """Write `df` to `folder` unless a previous attempt committed, and return the stored rows."""
    return VersionedTable(folder, df.schema).create_if_missing(df)
