"""Streaming jobs that consume fetched sitemaps and extracted links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode_outer, struct, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from linkhealth import schemas
from linkhealth.functions.preference import url_preference
from linkhealth.functions.sitemap_xml import PAGE_ENTRY, extract_locations
from linkhealth.functions.urls import last_segment
from linkhealth.operators.matching import HANDLE_KEY, find_best_handle_matches
from linkhealth.operators.repairs import with_run_dates
from linkhealth.operators.sitemaps import filter_child_sitemaps, parse_documents
from linkhealth.operators.skew import semi_join, anti_join
from linkhealth.plans.in_place import drop_superseded
from linkhealth.settings import RunSettings
from linkhealth.sources.folders import Folder
from linkhealth.sources.formats import PARQUET
from linkhealth.sources.lookup import bloom_prefilter
from linkhealth.sources.scratch import temporarily_materialize
from linkhealth.sources.tables import VersionedTable
from linkhealth.streaming.job import StreamJob
from linkhealth.streaming.keyed import TableSink


class SitemapLinkStream(StreamJob):
    """Appends the links of each product or collection sitemap and quarantines invalid sitemaps.

    Links and quarantined rows are partitions of the same sink, so a batch commits both atomically.
    """

    tables = ("sitemap_docs",)

    def writer(self, documents: DataFrame) -> DataStreamWriter:
        """Build the writer. An invalid document yields one row with its body instead of a link."""
        is_valid = col("outcome") == "ok"
        links = parse_documents(filter_child_sitemaps(documents)).select(
            "sitemap_url",
            posexplode_outer(extract_locations(col("entries"), PAGE_ENTRY)).alias(
                "link_pos", "url"
            ),
            when(~is_valid, col("body")).alias("body"),
            "outcome",
        )
        links = links.filter(~is_valid | col("url").isNotNull())
        writer = links.withColumn("producthandle", last_segment(col("url"))).writeStream
        return (
            writer.format("parquet")
            .partitionBy("outcome")
            .option("path", self._sink.path)
        )

    def read(self) -> DataFrame:
        """`sitemap_url, link_pos, url, producthandle`."""
        columns = "sitemap_url string, link_pos int, url string, producthandle string"
        return self._stored(columns).filter(col("outcome") == "ok").drop("outcome")

    def quarantine(self) -> DataFrame:
        """Return the failed or malformed documents as `sitemap_url, body, outcome`."""
        return self._stored("sitemap_url string, body string").filter(
            col("outcome") != "ok"
        )

    @property
    def _sink(self) -> Folder:
        return self.folder / "links"

    def _stored(self, columns: str) -> DataFrame:
        return PARQUET.read(
            self._sink, StructType.fromDDL(f"{columns}, outcome string")
        )


class PublicationStream(StreamJob):
    """Upserts the matches from each batch of links into the published table that consumers read.

    The first start compacts the table to one row per product. A product's first match replaces its
    existing row. After that, only a better link replaces it, until the job is started with a
    different run date, which begins a new load. This job must be the only writer while it runs.

    Compaction rewrites only the partitions that contain superseded rows. A batch rewrites the
    current load's partition and any partition in which it replaces a row. The load's partition also
    serves as state, holding the best links so far. If the table is bucketed by shop, a batch reads
    and rewrites only its own shops' buckets within these partitions.

    Args:
        catalog: A stored table. Each batch scans it and shuffles only the rows that may match.
    """

    tables = ("shop_links",)

    def __init__(
        self,
        folder: Folder,
        catalog: DataFrame,
        publication: VersionedTable,
        settings: RunSettings,
    ) -> None:
        super().__init__(folder)
        self._catalog = catalog
        self._settings = settings
        self._publication = TableSink(publication)
        # Rows that already had this load's dates before it began and have not been matched since.
        preexisting_dir = folder / "lookalikes" / settings.run_date.isoformat()
        self._lookalikes = TableSink(
            VersionedTable(preexisting_dir, schemas.REPAIRS, key=("id",))
        )

    def writer(self, links: DataFrame) -> DataStreamWriter:
        """Prepare the published table for this load if not done already, then build the writer."""
        publication = self._publication.table
        compaction_marker = self.folder / "compaction"
        publication.open_to_readers()
        if not compaction_marker.is_committed():
            drop_superseded(publication, self._settings.locales)
            compaction_marker.commit()
        wildcard_row = self.folder.spark.range(1).drop("id")
        self._lookalikes.table.create_if_missing(self._stamped_rows(wildcard_row))
        return links.writeStream.foreachBatch(self._update)

    def read(self) -> DataFrame:
        """Return the published table as `id, url, startdate, enddate`."""
        return self._publication.table.read()

    def _stamped_rows(self, products: DataFrame) -> DataFrame:
        """Read the partitions for this load's dates that may contain the given products."""
        return self._publication.table.read_partitions_of(
            with_run_dates(products, self._settings)
        )

    def _update(self, links: DataFrame, batch_id: int) -> None:
        spark = self.folder.spark
        preexisting = self._lookalikes.table.read()
        catalog = bloom_prefilter(self._catalog, links, *HANDLE_KEY)
        matches = find_best_handle_matches(
            catalog, links, self._settings.locales
        ).select("id", "url")
        with temporarily_materialize(matches, spark) as candidates:
            published = bloom_prefilter(
                self._stamped_rows(candidates), candidates, "id"
            )
            current = anti_join(published, preexisting, "id")
            with temporarily_materialize(
                self._improvements(candidates, current), spark
            ) as changes:
                self._publication.upsert(changes)
                # If this step fails, the replay just upserts the same best links again.
                rematched = semi_join(preexisting, changes, "id")
                self._lookalikes.upsert(rematched.limit(0), removed=rematched)

    def _improvements(self, candidates: DataFrame, current: DataFrame) -> DataFrame:
        """Return each product's best candidate, unless its current link ranks at least as high."""
        preference = url_preference(col("url"), self._settings.locales).alias("link")
        best_links = (
            candidates.withColumn("is_new", lit(True))
            .union(current.select("id", "url", lit(False)))
            .groupBy("id")
            .agg(F.min(struct(preference, "is_new")).alias("best"))
        )
        return with_run_dates(
            best_links.filter("best.is_new").select("id", "best.link.url"),
            self._settings,
        )
