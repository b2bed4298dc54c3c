"""Entry points that backfill each streaming job from the stored tables in multiple batches."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkhealth.operators.catalog import build_catalog
from linkhealth.plans.workspace import Workspace
from linkhealth.queries.defaults import DEFAULT_SETTINGS
from linkhealth.settings import RunSettings
from linkhealth.sources.inputs import Inputs
from linkhealth.sources.scratch import materialize, new_scratch_folder
from linkhealth.sources.shop_buckets import shop_bucket
from linkhealth.streaming.activity import RecentActivityStream
from linkhealth.streaming.backfill import backfill
from linkhealth.streaming.catalog import CatalogStream, LatestHandleStream
from linkhealth.streaming.job import StreamJob
from linkhealth.streaming.links import PublicationStream, SitemapLinkStream
from linkhealth.streaming.probes import (
    DeadAfterCrawlStream,
    DeadStreakStream,
    ShopVoteStream,
)


def _run_backfill(job: StreamJob, data_dir: str) -> DataFrame:
    return backfill(job, Inputs(job.folder.spark, data_dir), job.folder / "landing")


def stream_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog incrementally as listings and observations arrive, in either order."""
    return _run_backfill(CatalogStream(new_scratch_folder(spark)), data_dir)


def stream_latest_handle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each product's current handle, without letting late rows overwrite newer ones."""
    return _run_backfill(LatestHandleStream(new_scratch_folder(spark)), data_dir)


def stream_recent_activity(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate crawl activity per shop and day over a sliding lookback window."""
    return _run_backfill(
        RecentActivityStream(new_scratch_folder(spark), settings.lookback_days),
        data_dir,
    )


def stream_shop_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag broken shops as probe outcomes arrive, with one result per shop and day."""
    return _run_backfill(ShopVoteStream(new_scratch_folder(spark)), data_dir)


def stream_dead_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track URLs that were dead in at least two consecutive probes and have not recovered."""
    return _run_backfill(DeadStreakStream(new_scratch_folder(spark)), data_dir)


def stream_dead_after_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on links found dead within a week after the crawler observed their handle."""
    return _run_backfill(DeadAfterCrawlStream(new_scratch_folder(spark)), data_dir)


def stream_sitemap_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract links and handles from fetched sitemap documents as they arrive."""
    return _run_backfill(SitemapLinkStream(new_scratch_folder(spark)), data_dir)


def stream_publish_upsert(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert matches into the published table as harvested links arrive."""
    with Workspace.scratch(spark).declared() as workspace:
        return _run_backfill(
            _create_publication_stream(workspace, Inputs(spark, data_dir), settings),
            data_dir,
        )


def stream_publish_by_shop(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    shop_buckets: int = 8,
) -> DataFrame:
    """Stream links by shop into a bucketed table, so each batch rewrites only affected buckets."""
    inputs = Inputs(spark, data_dir)
    bucket = shop_bucket(col("domain"), shop_buckets)
    with Workspace.scratch(spark).declared() as workspace:
        job = _create_publication_stream(
            replace(workspace, shop_buckets=shop_buckets), inputs, settings
        )
        return backfill(job, inputs, job.folder / "landing", deal_by=bucket)


def _create_publication_stream(
    workspace: Workspace, inputs: Inputs, settings: RunSettings
) -> PublicationStream:
    """Create a publication stream whose target table is initialized from `inputs.published`."""
    catalog = materialize(build_catalog(inputs.products, inputs.observations))
    workspace.publication.replace(inputs.published)
    folder = new_scratch_folder(workspace.root.spark)
    return PublicationStream(folder, catalog, workspace.publication, settings)
