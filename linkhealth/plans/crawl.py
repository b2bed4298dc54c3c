"""The stages that ask the web.

Each stores its answers before anything is decided from them. No later action or lost executor
can then repeat a request or change a verdict. Answers are stored bucket by bucket, and a stage
that is started again on the same folder asks only for the buckets that it has not finished.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod
from pyspark.sql.types import StructType

from linkhealth import schemas
from linkhealth.functions.urls import sitemap_index_url, is_sitemap_index_url
from linkhealth.operators.health import distinct_urls
from linkhealth.operators.sitemaps import (
    list_child_sitemaps,
    list_links,
    parse_documents,
)
from linkhealth.settings import SITEMAP_MARKERS
from linkhealth.sources.folders import Folder
from linkhealth.sources.formats import PARQUET
from linkhealth.sources.lookup import bloom_prefilter
from linkhealth.sources.tables import VersionedTable, write_if_absent
from linkhealth.sources.web import VisitableWebSource, WebSource

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RequestQueue:
    """The requests of one stage, and how far they have come.

    Addresses are dealt to buckets by their own hash and not their host's. So every bucket keeps
    all tasks busy, and a large shop does not make one bucket far slower than the others.

    Attributes:
        addresses: One column of distinct addresses, none of them null.
        ask: Turns addresses into answers with the columns of `schema`.
        bucket_size: About this many addresses share a bucket; None puts all in one. The first
            start stores the division, so the size may differ in a later one.
    """

    addresses: DataFrame
    ask: Callable[[DataFrame], DataFrame]
    schema: StructType
    folder: Folder
    bucket_size: int | None = None

    def pending(self) -> list[str]:
        """The buckets whose answers are not stored yet."""
        return [
            bucket for bucket in self._buckets if not self._answers(bucket).exists()
        ]

    def answer(self, bucket: str) -> None:
        """Make the requests of one pending bucket, and store the answers."""
        stored = self._buckets[bucket]
        addresses = (
            PARQUET.read(stored, self.addresses.schema) if stored else self.addresses
        )
        self._answers(bucket).draft(self.ask(addresses)).commit()

    def finish(self) -> DataFrame:
        """Work off the pending buckets, and return the stored answers of all."""
        pending = self.pending()
        for n_done, bucket in enumerate(pending, len(self._buckets) - len(pending) + 1):
            self.answer(bucket)
            log.info(
                "%s: %d of %d buckets", self.folder.name, n_done, len(self._buckets)
            )
        folders = [self._answers(bucket).current() for bucket in self._buckets]
        return PARQUET.read_together(folders, self.schema)

    def _answers(self, bucket: str) -> VersionedTable:
        return VersionedTable(self.folder / "answers" / bucket, self.schema)

    @cached_property
    def _buckets(self) -> dict[str, Folder | None]:
        """Where the addresses of each bucket are stored. Undivided addresses need no copy."""
        schema = StructType(list(self.addresses.schema)).add("bucket", "integer")
        division = VersionedTable(self.folder / "addresses", schema, ["bucket"])
        if not division.exists():
            if self.bucket_size is None or self._answers("all").exists():
                return {"all": None}
            n_buckets = ceil(self.addresses.count() / self.bucket_size)
            if n_buckets <= 1:
                return {"all": None}
            bucket = pmod(F.hash(*self.addresses.columns), lit(n_buckets))
            division.replace(self.addresses.withColumn("bucket", bucket))
        stored = division.current()
        return {name.partition("=")[2]: stored / name for name in stored.names()}


def build_probe_requests(
    links: DataFrame, web: WebSource, folder: Folder
) -> RequestQueue:
    """One probe for each distinct `url`."""
    urls = distinct_urls(links)
    return RequestQueue(
        urls, web.probe, schemas.PROBES, folder / "probes", web.bucket_size
    )


def probe(links: DataFrame, web: WebSource, folder: Folder) -> DataFrame:
    """Probe each distinct `url` once and return the stored `url, https_status, http_status`."""
    return build_probe_requests(links, web, folder).finish()


def visit(
    links: DataFrame,
    web: VisitableWebSource,
    folder: Folder,
    known: DataFrame | None = None,
) -> DataFrame:
    """Follow each distinct full `url` to its end, and return the stored `schemas.VISITS`.

    Visits that are already `known` are not repeated, and are part of the result.
    """
    urls = distinct_urls(links)
    if known is not None:
        urls = urls.join(bloom_prefilter(known, links, "url"), "url", "left_anti")
    visits = RequestQueue(
        urls, web.visit, schemas.VISITS, folder, web.bucket_size
    ).finish()
    return visits if known is None else visits.union(known)


@dataclass(frozen=True)
class FetchedSitemaps:
    """What `fetch_sitemaps` asked for and found.

    Attributes:
        requests: Each `sitemap_url` once, with `fetch_round` 1 for an index and 2 for a child.
        documents: The stored answers: `sitemap_url, body, entries, outcome, n_bytes`.
        links: The shops' `domain, sitemap_pos, link_pos, url, producthandle`.
    """

    requests: DataFrame
    documents: DataFrame
    links: DataFrame

    def outcomes(self) -> DataFrame:
        """The requests with `outcome` and `n_bytes`; `missing` where a recording had no answer."""
        answers = self.documents.select("sitemap_url", "outcome", "n_bytes")
        return self.requests.join(answers, "sitemap_url", "left").fillna(
            {"outcome": "missing"}
        )


def fetch_sitemaps(
    shops: DataFrame,
    web: WebSource,
    folder: Folder,
    markers: Sequence[str] = SITEMAP_MARKERS,
) -> FetchedSitemaps:
    """Fetch each shop's index, then its children. `shops` has one row per `domain`."""

    def fetch_and_parse(addresses: DataFrame) -> DataFrame:
        n_bytes = octet_length("body").cast("long")
        return parse_documents(web.fetch(addresses)).withColumn("n_bytes", n_bytes)

    def fetch(addresses: DataFrame, stage: Folder) -> DataFrame:
        schema = schemas.PARSED_DOCUMENTS
        return RequestQueue(
            addresses, fetch_and_parse, schema, stage, web.bucket_size
        ).finish()

    # Besides dropping nulls, the filter carries over to the scan of a recording.
    addresses = shops.select(sitemap_index_url(col("domain")).alias("sitemap_url"))
    first = addresses.filter(is_sitemap_index_url(col("sitemap_url")))
    indexes = fetch(first, folder / "index_documents")
    children = list_child_sitemaps(indexes, markers)
    listed = children.select("sitemap_url").distinct()
    second = write_if_absent(
        listed.join(first, "sitemap_url", "left_anti"), folder / "child_addresses"
    )
    documents = indexes.unionByName(fetch(second, folder / "child_documents"))

    requests = first.withColumn("fetch_round", lit(1)).unionByName(
        second.withColumn("fetch_round", lit(2))
    )
    return FetchedSitemaps(
        requests, documents, list_links(children, documents, markers)
    )
