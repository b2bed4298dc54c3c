"""Archiving pages as WARC 1.1 files that store each payload once, and listing such archives."""

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    conv,
    count,
    length,
    lit,
    lpad,
    regexp_extract_all,
    sha1,
    struct,
    transform,
    translate,
    when,
)

from linkhealth.llm.batches import iter_slices
from linkhealth.llm.columns import text_bytes
from linkhealth.llm.warc_reader import resolve_file_system
from linkhealth.operators.skew import skew_join
from linkhealth.sources.folders import Folder
from linkhealth.sources.scratch import materialize

_PAGE_ID = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The digits of base 32 as `conv` writes them, and as RFC 4648 does.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    level: int = 4,
) -> int:
    """Write one record per row of `page_id, url, html` into a new folder; return their number.

    The payload is the html in UTF-8, and null counts as empty. Of equal payloads of at least
    `min_revisit_bytes`, the page with the smallest id is a `response` and the others are `revisit`
    records that refer to it. Rows that share that id are all responses, and a null id counts as
    the largest. A null or empty URL is written as `about:blank`. An empty table gives no files.
    Pages of any length are written whole, and other columns are ignored whatever their names.

    Each task writes one file of gzip members at compression `level`. A file gets its name only
    when it is complete, and a rerun task replaces it, so lost executors double no records.
    """
    folder = Folder(pages.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    rows = pages.select(
        "page_id", text_bytes("url").alias("url"), text_bytes("html").alias("payload")
    ).withColumn("digest", payload_digest("payload"))
    first = F.min(when(col("page_id").isNotNull(), struct("page_id", "url")))
    repeated = (
        rows.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first.alias("first"), count("*").alias("n_pages"))
        .filter(col("n_pages") > 1)
    )
    rows = skew_join(rows, materialize(repeated.drop("n_pages")), "digest", "left")
    folder.make()
    uri = folder.uri()
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (opening := next(batches, None)) is None:
            return
        file_system, inner_path = resolve_file_system(uri)
        draft = f"{inner_path}/.{uuid4().hex}"
        n_records = 0
        with file_system.open_output_stream(draft, buffer_size=1 << 20) as file:
            for batch in chain([opening], batches):
                for part in iter_slices(batch["payload"]):
                    for page in batch[part].to_pylist():
                        file.write(
                            gzip.compress(_serialize_record(page, date), level, mtime=0)
                        )
                n_records += batch.num_rows
        file_system.move(
            draft, f"{inner_path}/part-{TaskContext.get().partitionId():05d}.warc.gz"
        )
        yield pa.record_batch({"n_records": [n_records]})

    n_written = (
        rows.mapInArrow(write, "n_records long").agg(F.sum("n_records")).first()[0]
    )
    folder.commit()
    return n_written or 0


def list_pages(records: DataFrame) -> DataFrame:
    """`page_id, payload_bytes, payload_digest, record_type, refers_to` of archived pages.

    Size and digest are computed from the stored payload. A revisit takes them from the response
    that it refers to, whose page is its `refers_to`; all three are null if that one is missing.
    """
    pages = materialize(
        records.filter(col("record_type").isin("response", "revisit")).select(
            col("headers")[_PAGE_ID.lower()].try_cast("long").alias("page_id"),
            length("payload").cast("long").alias("payload_bytes"),
            payload_digest("payload").alias("payload_digest"),
            "record_type",
            coalesce(col("headers")["warc-refers-to"], "record_id").alias(
                "response_id"
            ),
        )
    )
    is_revisit = col("record_type") == "revisit"
    responses = pages.filter(~is_revisit)
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = pages.filter(is_revisit).select("page_id", "record_type", "response_id")
    resolved = skew_join(revisits, originals, "response_id", "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response_id")


def payload_digest(column: str) -> Column:
    """The SHA-1 of a binary column in upper-case base 32."""
    forty_bits_each = regexp_extract_all(sha1(column), lit(".{10}"), 0)
    digits = transform(forty_bits_each, lambda part: lpad(conv(part, 16, 32), 8, "0"))
    return translate(array_join(digits, ""), _CONV_DIGITS, _BASE32_DIGITS)


def _serialize_record(page: dict, date: str) -> bytes:
    original, payload = page["first"], page["payload"]
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, page["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        _PAGE_ID: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["digest"], date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    return _serialize_headers("WARC/1.1", headers) + block + b"\r\n\r\n"


def _serialize_headers(first_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _target_uri(page: dict) -> str:
    """The page's URL with white space, control characters and non-ASCII bytes escaped."""
    return quote(page["url"], safe=punctuation) or "about:blank"


def _record_id(page: dict, digest: str, date: str) -> str:
    name = f"{_target_uri(page)} {page['page_id']} {digest} {date}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"
