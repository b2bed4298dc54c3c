"""File formats with reader and writer options that round-trip any string value."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from secrets import randbelow

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from linkhealth.sources.folders import Folder


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its options."""

    name: str
    source: str
    read_options: Mapping[str, str]
    write_options: Mapping[str, str]

    def read(self, folder: Folder, schema: StructType) -> DataFrame:
        """Read the folder with an explicit schema. Corrupt files fail the job."""
        return self.read_together([folder], schema)

    def read_together(
        self, folders: Sequence[Folder], schema: StructType, **options: str
    ) -> DataFrame:
        """Read one or more folders in a single scan, passing extra options to the reader."""
        reader = folders[0].spark.read.format(self.source).options(**self.read_options)
        return (
            reader.options(**options)
            .schema(schema)
            .load([folder.path for folder in folders])
        )

    def write(
        self,
        df: DataFrame,
        folder: Folder,
        partition_by: Sequence[str] = (),
        append: bool = False,
    ) -> None:
        """Write to a new folder or append to an existing one. Never overwrites data."""
        if partition_by:
            # Rebalance to avoid small files and to split large partitions across tasks.
            df = df.hint("rebalance", *partition_by)
        writer = df.write.format(self.source).options(**self.write_options)
        if append:
            # Use a random attempt ID. Jobs writing to the same folder otherwise share a staging
            # directory, so this one would commit files left by an application killed mid-append.
            writer = writer.option(
                "mapreduce.job.application.attempt.id", 1 + randbelow(2**30)
            )
        writer.partitionBy(*partition_by).mode("append" if append else "error").save(
            folder.path
        )


_STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}


def _csv_format(name: str, header: bool) -> FileFormat:
    dialect = {"header": str(header).lower(), "escape": '"', "lineSep": "\n"}
    return FileFormat(
        name,
        source="csv",
        read_options={
            **_STRICT_READ_OPTIONS,
            **dialect,
            "mode": "FAILFAST",
            "multiLine": "true",
            # Null is written as an empty field and an empty string as "". The reader only
            # distinguishes them if nullValue is something else, here two Unicode non-characters.
            "nullValue": "\ufdd0\ufdd1",
        },
        write_options={
            **dialect,
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            # Limit file size because multiline CSV files are not splittable.
            "maxRecordsPerFile": "1000000",
        },
    )


PARQUET = FileFormat(
    "parquet", source="parquet", read_options=_STRICT_READ_OPTIONS, write_options={}
)
CSV = _csv_format("csv", header=True)
DELIMITED = _csv_format("delimited", header=False)

TABLE_FORMATS = {
    file_format.name: file_format for file_format in (PARQUET, CSV, DELIMITED)
}
