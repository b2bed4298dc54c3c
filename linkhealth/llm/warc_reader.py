"""A splittable reader for WARC archives whose records are separate gzip members.

Each task takes a byte range of a file, scans it for the gzip magic bytes, and validates candidates
by decoding their WARC headers. It owns the records that start inside its range and reads the last
one in full, so no index is needed and every record is read exactly once.
"""

import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkhealth.llm.batches import SLICE_BYTES

_RECORD_SCHEMA = (
    "path string, offset long, record_type string, record_id string, target_uri string, "
    "headers map<string, string>, http_status int, payload binary"
)

# Record type of the placeholder row emitted for an unreadable byte range.
CORRUPT = "damaged"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_PREFIX = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_HEADERS = {"warc-type", "warc-record-id", "content-length"}
_HTTP_HEAD = re.compile(rb"(?:HTTP/\S+ +(\d{3}))?.*?(?:\r?\n\r?\n|\Z)", re.DOTALL)

# A payload may be a nested archive, which deflate stores verbatim. Deflate inserts a block header
# after at most this many bytes, so a longer contiguous chain of members cannot be inside a payload.
_MAX_STORED_BLOCK_BYTES = 65_535

_READ_BYTES = 1 << 14

Record = tuple[dict[str, str], bytes]


class CorruptArchiveError(ValueError):
    """Raised when the bytes at an offset are not a gzip member of complete WARC records."""


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = 1 << 26, salvage: bool = False
) -> DataFrame:
    """Read the `.warc.gz` files at or below `path` into one row per record.

    The columns are the file's `path`, the `offset` of the record's gzip member, `record_type`,
    `record_id`, `target_uri`, all `headers` keyed by lowercase name, `http_status` and `payload`.
    The payload of an HTTP message is its body as stored; otherwise it is the whole block.

    Each task reads about `split_bytes`; the split size does not affect the result. Empty files and
    folders produce no rows. Executors open the files through `pyarrow.fs`, so the path must be on
    a file system that it supports.

    A corrupt or truncated archive fails the job. With `salvage`, reading resumes at the next chain
    of valid members that spans 64 KiB or reaches the end of the file. The skipped bytes are
    reported as one row of type `damaged`, with the headers `skipped-bytes` and `reason`.
    """
    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    files = reader.format("binaryFile").load(path)
    starts = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = files.where("length > 0").select(
        "path", "length", explode(starts).alias("start")
    )
    n_tasks = (files.agg(F.sum("length")).first()[0] or 0) // split_bytes + 1
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            file_system, fs_path = resolve_file_system(split["path"])
            with io.BufferedReader(
                file_system.open_input_file(fs_path), 1 << 20
            ) as file:
                archive = ArchiveReader(file, split["length"], split["path"], salvage)
                for offset, record in archive.records(
                    split["start"], split["start"] + split_bytes
                ):
                    rows.append(
                        {
                            "path": split["path"],
                            "offset": offset,
                            **_record_to_row(*record),
                        }
                    )
                    n_bytes += len(record[1]) + 1_000
                    if n_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    partitioned_splits = splits.repartition(
        max(n_tasks, spark.sparkContext.defaultParallelism)
    )
    return partitioned_splits.mapInArrow(read_splits, _RECORD_SCHEMA)


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve an unescaped URI, as Spark reports it, to a file system and a path within it."""
    return FileSystem.from_uri(quote(re.sub(r"\As3a:", "s3:", uri), safe="/:@"))


class ArchiveReader:
    """Random-access reader for the records of an open archive of `size` bytes."""

    def __init__(self, file: BinaryIO, size: int, name: str, salvage: bool = False):
        self._file = file
        self._size = size
        self._name = name
        self._salvage = salvage

    def records(self, start: int, end: int) -> Iterator[tuple[int, Record]]:
        """Yield the offset, headers and block of each record whose member starts in the range.

        The scan for the first member skips corrupt bytes and the members just before them. Those
        are handled by the earlier range that reaches them by reading sequentially.

        Raises:
            CorruptArchiveError: A member is corrupt and `salvage` is disabled.
        """
        end = min(end, self._size)
        offset = self._first_member(start, end) if start else 0
        if offset is None:
            return
        while offset < end or not self._starts_chain(offset):
            try:
                records, next_offset = self._member(offset)
            except CorruptArchiveError as error:
                if not self._salvage:
                    raise
                next_offset = self._first_member(offset + 1, self._size) or self._size
                gap = {
                    "skipped-bytes": str(next_offset - offset),
                    "reason": str(error.__cause__),
                }
                records = [({"warc-type": CORRUPT, **gap}, b"")]
            yield from ((offset, record) for record in records)
            offset = next_offset

    def _first_member(self, start: int, end: int) -> int | None:
        for chunk_start in range(start, end, _READ_BYTES):
            self._file.seek(chunk_start)
            data = self._file.read(
                min(_READ_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1
            )
            for candidate in re.finditer(_GZIP_MAGIC, data):
                if self._starts_chain(chunk_start + candidate.start()):
                    return chunk_start + candidate.start()
        return None

    def _starts_chain(self, offset: int) -> bool:
        min_chain_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        try:
            while offset < min_chain_end:
                _, offset = self._member(offset)
        except CorruptArchiveError:
            return False
        return True

    def _member(self, offset: int) -> tuple[list[Record], int]:
        """Read the gzip member at `offset` and return its records and the next offset."""
        self._file.seek(offset)
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()
        try:
            while not decompressor.eof:
                if not (data := self._file.read(_READ_BYTES)):
                    raise ValueError("the file ends within a member")
                content += decompressor.decompress(data)
                if not _VERSION_PREFIX.startswith(content[: len(_VERSION_PREFIX)]):
                    raise ValueError("the member holds no record")
            return list(_parse_records(bytes(content))), self._file.tell() - len(
                decompressor.unused_data
            )
        except (zlib.error, ValueError) as error:
            raise CorruptArchiveError(
                f"{self._name} at byte {offset}: {error}"
            ) from error


def _parse_records(content: bytes) -> Iterator[Record]:
    position = 0
    while position < len(content):
        head_end = content.index(_BLANK_LINE, position)
        head = re.sub(
            r"\r\n[ \t]+", " ", content[position:head_end].decode(errors="replace")
        )
        fields = (line.partition(":") for line in head.split("\r\n")[1:])
        headers = {
            name.strip().lower(): value.strip(" \t") for name, _, value in fields
        }
        if (
            not content.startswith(_VERSION_PREFIX, position)
            or not _REQUIRED_HEADERS <= headers.keys()
        ):
            raise ValueError("a record lacks its version or a required header")
        start = head_end + len(_BLANK_LINE)
        end = start + int(headers["content-length"])
        if end < start or not content.startswith(_BLANK_LINE, end):
            raise ValueError("a record does not have its declared length")
        yield headers, content[start:end]
        position = end + len(_BLANK_LINE)


def _record_to_row(headers: dict[str, str], block: bytes) -> dict:
    status = None
    if headers.get("content-type", "").lower().startswith("application/http"):
        head = _HTTP_HEAD.match(block)
        status = head[1] and int(head[1])
        block = block[head.end() :]
    return {
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "target_uri": headers.get("warc-target-uri"),
        "headers": headers,
        "http_status": status,
        "payload": block,
    }
