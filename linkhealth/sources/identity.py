"""Fingerprint a job's inputs to detect changes without reading the data files."""

import re
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, xxhash64

# Spark's readers interpret these characters in a path as glob syntax.
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def fingerprint_tables(*tables: DataFrame) -> str:
    """Hash each table's query plan and file metadata, or its rows if it has no input files."""
    files_per_table = [sorted(table.inputFiles()) for table in tables]
    files = sorted(set().union(*files_per_table))
    metadata_digest = (
        _digest_file_metadata(tables[0].sparkSession, files) if files else None
    )
    return sha256(
        repr(
            [*map(_table_signature, tables, files_per_table), metadata_digest]
        ).encode()
    ).hexdigest()


def _table_signature(table: DataFrame, files: list[str]) -> tuple:
    if not files:
        return tuple(table.agg(count("*"), F.sum(F.hash(struct("*")))).first())
    return re.sub(r"#\d+", "", table._jdf.queryExecution().analyzed().toString()), files


def _digest_file_metadata(spark: SparkSession, files: list[str]) -> tuple:
    """Checksum the path, size and modification time of every file without opening it."""
    escaped_paths = [_GLOB_CHARACTER.sub(r"\\\g<0>", unquote(file)) for file in files]
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(escaped_paths)
    )
    file_hash = xxhash64("path", "length", "modificationTime").cast("decimal(38, 0)")
    return tuple(files_df.agg(count("*"), F.sum(file_hash)).first())
