"""External tables in the Spark catalog, which can be dropped without deleting their data."""

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from linkhealth.sources.folders import Folder
from linkhealth.sources.formats import PARQUET, FileFormat
from linkhealth.sources.partitions import HIVE_DEFAULT_PARTITION, Partition

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*", re.ASCII)

# Marks the views that this library may replace.
_VIEW_COMMENT = "The current version of a linkhealth table"


def validate_identifier(name: str) -> str:
    """Check that a database or table name is safe to interpolate into SQL, and return it."""
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not a plain database or table name")
    return name


def require_replaceable(spark: SparkSession, name: str) -> str | None:
    """Check that a table is safe to replace and return its type, or None if it does not exist.

    Raises:
        ValueError: If it is a managed table or a view not created by this library, since replacing
            it would lose its data or definition.
    """
    if not spark.catalog.tableExists(name):
        return None
    table = spark.catalog.getTable(name)
    if table.tableType != "EXTERNAL" and table.description != _VIEW_COMMENT:
        raise ValueError(f"{name} exists and is not an external table")
    return table.tableType


def create_or_replace_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a view in one statement, so that readers never find the view missing.

    An external table with the same name is dropped first.
    """
    if require_replaceable(spark, validate_identifier(name)) == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} COMMENT {_sql_string_literal(_VIEW_COMMENT)} AS {query}"
    )


def drop_stale_tables(spark: SparkSession, prefix: str, keep: Collection[str]) -> None:
    """Drop external tables whose qualified names start with `prefix`, except those in `keep`.

    Data files are not deleted.
    """
    database, _, table_prefix = validate_identifier(prefix).rpartition(".")
    for table in spark.sql(
        f"SHOW TABLES IN {database} LIKE '{table_prefix}*'"
    ).collect():
        if (name := f"{database}.{table.tableName}") not in keep:
            require_replaceable(spark, name)
            spark.sql(f"DROP TABLE {name}")


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(name: str, folder: Folder) -> None:
    """Create the database at `folder` if it does not exist."""
    folder.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {validate_identifier(name)} LOCATION {_sql_string_literal(folder.path)}"
    )


@dataclass(frozen=True)
class ExternalTable:
    """An external table that exposes the files in `folder` to SQL queries."""

    name: str
    folder: Folder
    schema: StructType
    partition_by: Sequence[str] = ()
    file_format: FileFormat = PARQUET
    bucket_by: Sequence[str] = ()
    n_buckets: int | None = None

    def __post_init__(self) -> None:
        validate_identifier(self.name)

    def declare(self) -> None:
        """Create the table if it does not exist, and register the partitions in its folder."""
        options = ", ".join(
            f"{key} {_sql_string_literal(value)}"
            for key, value in self.file_format.read_options.items()
        )
        partitions = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        keys = ", ".join(self.bucket_by)
        buckets = (
            keys
            and f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.n_buckets} BUCKETS"
        )
        self.folder.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toDDL()}) "
            f"USING {self.file_format.source} OPTIONS ({options}) {partitions} {buckets} "
            f"LOCATION {_sql_string_literal(self.folder.uri())}"
        )
        self.recover_partitions()

    def recover_partitions(self) -> None:
        """Refresh catalog metadata to pick up files written directly to the table location."""
        if self.partition_by and self.folder.exists():
            self.folder.spark.catalog.recoverPartitions(self.name)
        else:
            self.folder.spark.catalog.refreshTable(self.name)

    def add_partitions(self, locations: Mapping[Partition, Folder]) -> None:
        """Register partitions stored outside the table location."""
        clauses = []
        for partition, folder in locations.items():
            values = (
                _sql_string_literal(value or HIVE_DEFAULT_PARTITION)
                for value in partition
            )
            spec = ", ".join(
                f"{name} = {value}" for name, value in zip(self.partition_by, values)
            )
            clauses.append(
                f"PARTITION ({spec}) LOCATION {_sql_string_literal(folder.uri())}"
            )
        if clauses:
            self.folder.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(clauses)}"
            )

    def insert(self, df: DataFrame) -> None:
        """Insert rows into the table, matching columns by name."""
        aligned_df = df.select(*self.folder.spark.table(self.name).columns)
        aligned_df.hint("rebalance", *self.partition_by).write.insertInto(self.name)

    def read(self) -> DataFrame:
        """Read the table. Only registered partitions are included."""
        return self.folder.spark.sql(self.query(self.schema.names))

    def query(self, column_names: Sequence[str]) -> str:
        """Build a SELECT statement for the given columns.

        Spark stores empty string partition values as null, so the query converts them back.
        """
        string_partition_cols = [
            name
            for name in self.partition_by
            if self.schema[name].dataType == StringType()
        ]
        select_exprs = (
            (
                f"coalesce(`{name}`, '') AS `{name}`"
                if name in string_partition_cols
                else f"`{name}`"
            )
            for name in column_names
        )
        return f"SELECT {', '.join(select_exprs)} FROM {self.name}"

    def drop(self) -> None:
        """Drop the table if it exists. Data files are not deleted."""
        require_replaceable(self.folder.spark, self.name)
        self.folder.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
