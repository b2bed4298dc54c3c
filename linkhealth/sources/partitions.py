"""Helpers for Hive-style partition folders (`<column>=<value>/...`), as written by Spark."""

from collections.abc import Collection, Sequence
from itertools import compress
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit

from linkhealth.sources.folders import Folder

# Partition column values as strings. An unpartitioned table counts as a single partition.
Partition = tuple[str, ...]

# Spark's placeholder in folder names for an empty or null partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_partitions(df: DataFrame, columns: Sequence[str]) -> set[Partition]:
    """Return the distinct partitions that `df` would be written to."""
    return {
        tuple(values)
        for (values,) in df.select(_partition_values(columns)).distinct().collect()
    }


def get_candidate_partitions(
    df: DataFrame, partitions: Collection[Partition], columns: Sequence[str]
) -> set[Partition]:
    """Prune `partitions` to those matching `df` on the partition columns it contains."""
    column_mask = [name in df.columns for name in columns]
    df_partitions = (
        get_partitions(df, list(compress(columns, column_mask)))
        if partitions
        else set()
    )
    return {
        partition
        for partition in partitions
        if tuple(compress(partition, column_mask)) in df_partitions
    }


def in_partitions(partitions: Collection[Partition], columns: Sequence[str]) -> Column:
    """Build a predicate that matches rows in any of the given partitions."""
    return _partition_values(columns).isin(
        [lit(list(partition)) for partition in partitions]
    )


def list_partition_paths(folder: Folder, columns: Sequence[str]) -> list[str]:
    """List the partition paths under `folder`, each prefixed with the folder's name."""
    if not columns:
        return [folder.name]
    return [
        f"{folder.name}/{path}"
        for name in folder.names()
        for path in list_partition_paths(folder / name, columns[1:])
    ]


def parse_partition_path(path: str) -> Partition:
    """Parse the partition values from a path returned by `list_partition_paths`."""
    values = (segment.partition("=")[2] for segment in path.split("/")[1:])
    return tuple(
        "" if value == HIVE_DEFAULT_PARTITION else unquote(value) for value in values
    )


def _partition_values(columns: Sequence[str]) -> Column:
    return array(*(coalesce(col(name).cast("string"), lit("")) for name in columns))
