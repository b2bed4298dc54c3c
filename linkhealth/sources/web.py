"""Web sources that return DataFrames from recorded responses or live requests on the executors.

A DataFrame from the live source repeats its requests on every action. Materialize it once and
use the stored result, as `linkhealth.plans.crawl` does.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, pmod, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkhealth import schemas
from linkhealth.functions.statuses import ERROR_STATUSES, needs_fallback
from linkhealth.functions.urls import HTTP_PREFIX, HTTPS_PREFIX, host
from linkhealth.sources.http_client import (
    HttpClient,
    HttpPolicy,
    Transport,
    open_public_url,
)
from linkhealth.sources.lookup import filter_by_keys
from linkhealth.sources.scratch import materialize

# Number of responses a task buffers per thread before yielding a batch to Spark.
_PROBES_PER_THREAD = 64
_DOCUMENTS_PER_THREAD = 1


class WebSource(Protocol):
    """A source of HTTP responses. Input URLs must be distinct and non-null.

    Attributes:
        bucket_size: Approximate number of URLs a stage processes between checkpoints, which limits
            the requests repeated after an interruption. Use None for recorded sources, where each
            bucket would rescan the recording.
    """

    bucket_size: int | None

    def probe(self, urls_df: DataFrame) -> DataFrame:
        """Map `url` to `url, https_status, http_status`. HTTP is tried only if HTTPS fails."""

    def fetch(self, urls_df: DataFrame) -> DataFrame:
        """Map `sitemap_url` to `sitemap_url, body`. A failed fetch has a null body."""

    def tables(self) -> list[DataFrame]:
        """Return the tables that back this source, if any."""


class VisitableWebSource(WebSource, Protocol):
    """A web source that can also resolve an absolute URL to its final destination."""

    def visit(self, urls_df: DataFrame) -> DataFrame:
        """Map `url` to the columns of `schemas.VISITS`. The status is null only on failure."""


class Recording(Protocol):
    """Tables of recorded responses, with one row per URL."""

    probe_results: DataFrame
    documents: DataFrame


@dataclass(frozen=True)
class RecordedWeb:
    """A web source backed by a recording. Unrecorded URLs are omitted from the results."""

    recording: Recording
    bucket_size: int | None = None

    def probe(self, urls_df: DataFrame) -> DataFrame:
        """Look up probe results, setting `http_status` to null where no fallback is needed."""
        probes_df = filter_by_keys(
            self.recording.probe_results, materialize(urls_df), "url"
        )
        return probes_df.withColumn(
            "http_status", when(needs_fallback(), col("http_status"))
        )

    def fetch(self, urls_df: DataFrame) -> DataFrame:
        """Look up recorded documents. Most unrequested bodies are filtered out before a shuffle."""
        return filter_by_keys(self.recording.documents, urls_df, "sitemap_url")

    def tables(self) -> list[DataFrame]:
        """Return the recorded probe and document tables."""
        return [self.recording.probe_results, self.recording.documents]


@dataclass(frozen=True)
class LiveWeb:
    """A web source that makes live HTTP requests from the executors.

    Attributes:
        policy: Request timeouts, limits and throttling.
        lanes_per_host: Maximum number of tasks that share a host's URLs. Each task is rate-limited
            independently, so a host receives at most this many initial requests per
            `policy.host_delay_seconds`.
        threads: Number of concurrent requests per task.
        tasks: Number of tasks; defaults to the session's shuffle partition count. A failed task
            repeats its own requests, so more tasks mean cheaper retries.
        transport: Performs a single request.
        bucket_size: See `WebSource`. Each bucket waits for its slowest URL, so keep buckets large.
    """

    policy: HttpPolicy = HttpPolicy()
    lanes_per_host: int = 2
    threads: int = 16
    tasks: int | None = None
    transport: Transport = open_public_url
    bucket_size: int | None = 500_000

    def probe(self, urls_df: DataFrame) -> DataFrame:
        """Probe each URL over HTTPS, falling back to HTTP on failure."""
        hostname = host(concat(lit(HTTPS_PREFIX), "url"))
        return self._request(
            urls_df.select("url"), hostname, _probe, schemas.PROBES, _PROBES_PER_THREAD
        )

    def fetch(self, urls_df: DataFrame) -> DataFrame:
        """Download each document."""
        requests_df = urls_df.select("sitemap_url")
        hostname = host(col("sitemap_url"))
        return self._request(
            requests_df, hostname, _fetch, schemas.DOCUMENTS, _DOCUMENTS_PER_THREAD
        )

    def visit(self, urls_df: DataFrame) -> DataFrame:
        """Follow redirects from each absolute URL to its final destination."""
        requests_df = urls_df.select("url")
        hostname = host(col("url"))
        return self._request(
            requests_df, hostname, _visit, schemas.VISITS, _PROBES_PER_THREAD
        )

    def tables(self) -> list[DataFrame]:
        """Return an empty list, as a live source has no backing tables."""
        return []

    def _request(
        self,
        urls_df: DataFrame,
        hostname: Column,
        request_fn: Callable[[HttpClient, str], dict],
        schema: StructType,
        rows_per_thread: int,
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(schema)
        chunk_size = self.threads * rows_per_thread

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            client = HttpClient(self.policy, self.transport)
            with ThreadPoolExecutor(self.threads) as pool:
                for batch in batches:
                    for start in range(0, batch.num_rows, chunk_size):
                        chunk = batch.column(0).slice(start, chunk_size).to_pylist()
                        rows = pool.map(
                            lambda address: request_fn(client, address), chunk
                        )
                        yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

        n_partitions = self.tasks or int(
            urls_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        url_hash = xxhash64(*urls_df.columns)
        # Sort by URL hash to interleave hosts, so threads do not all block on the same host.
        return (
            urls_df.repartition(
                n_partitions, hostname, pmod(url_hash, lit(self.lanes_per_host))
            )
            .sortWithinPartitions(url_hash)
            .mapInArrow(process_partition, schema)
        )


def _probe(client: HttpClient, url: str) -> dict:
    https_status = client.status(HTTPS_PREFIX + url)
    https_failed = https_status is None or https_status in ERROR_STATUSES
    http_status = client.status(HTTP_PREFIX + url) if https_failed else None
    return {"url": url, "https_status": https_status, "http_status": http_status}


def _visit(client: HttpClient, url: str) -> dict:
    return {"url": url, **client.visit(url)._asdict()}


def _fetch(client: HttpClient, address: str) -> dict:
    return {"sitemap_url": address, "body": client.text(address)}
