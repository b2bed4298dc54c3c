"""Streaming jobs that consume crawl observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnull, struct
from pyspark.sql.streaming import DataStreamWriter

from linkhealth import schemas
from linkhealth.operators.catalog import build_catalog, filter_complete_observations
from linkhealth.sources.formats import PARQUET
from linkhealth.streaming.job import StreamJob, pre_deduplicate
from linkhealth.streaming.keyed import BUCKET, BucketedStream


class CatalogStream(StreamJob):
    """Appends each catalog row once, as soon as both its listing and observation have arrived."""

    tables = ("product_meta", "product_details")

    def writer(self, products: DataFrame, observations: DataFrame) -> DataStreamWriter:
        """Build the writer, deduplicating first so that join state grows only with the catalog."""
        catalog = build_catalog(
            pre_deduplicate(products.select("id", "domain")),
            pre_deduplicate(
                observations.select("domain", "productid", "producthandle")
            ),
        )
        return catalog.writeStream.format("parquet").option(
            "path", (self.folder / "catalog").path
        )

    def read(self) -> DataFrame:
        """Return the catalog as `id, producthandle, domain`."""
        return PARQUET.read(self.folder / "catalog", schemas.CATALOG)


class LatestHandleStream(BucketedStream):
    """Maintains each product's latest handle by event time rather than arrival time.

    The crawler delivers data one shop at a time, so the table is bucketed by shop.
    """

    tables = ("product_details",)
    result = "latest_handles"
    columns = (
        "domain string, productid string, producthandle string, "
        f"first_seen timestamp, last_seen timestamp, n_handles long, {BUCKET} int"
    )
    key = (BUCKET, "domain", "productid")
    bucket_by = "domain"

    def changes(self, observations: DataFrame) -> DataFrame:
        """Aggregate each product's latest handle, first and last timestamps and handle count.

        Each new handle adds one marker row with a null timestamp. Counting the markers gives the
        distinct handle count without collecting a set.
        """
        complete = filter_complete_observations(observations)
        handle_markers = pre_deduplicate(complete.drop("createdat")).distinct()
        latest = F.max(struct("createdat", "producthandle"))
        return (
            complete.unionByName(handle_markers, allowMissingColumns=True)
            .groupBy("domain", "productid")
            .agg(
                latest["producthandle"].alias("producthandle"),
                F.min("createdat").alias("first_seen"),
                F.max("createdat").alias("last_seen"),
                count_if(isnull("createdat")).alias("n_handles"),
            )
            .withColumn(BUCKET, self.bucket())
        )
