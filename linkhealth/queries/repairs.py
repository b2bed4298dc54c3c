"""Queries on the repairs made by a run and the status of previous repairs."""

from pyspark.sql import DataFrame, SparkSession

from linkhealth.operators.catalog import build_catalog
from linkhealth.operators.repairs import repair_dead_products
from linkhealth.operators.sitemaps import parse_documents, shop_links
from linkhealth.plans.healing import heal_publication
from linkhealth.plans.verification import find_soft_dead_links, verify_repairs
from linkhealth.plans.workspace import Workspace
from linkhealth.queries.defaults import DEFAULT_SETTINGS
from linkhealth.queries.refresh import build_recorded_refresh
from linkhealth.reports import repairs
from linkhealth.settings import RunSettings
from linkhealth.sources.inputs import Inputs
from linkhealth.sources.scratch import new_scratch_folder
from linkhealth.sources.web import VisitableWebSource


def publication_changes(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a run's change feed so that consumers can update only the affected products."""
    inputs = Inputs(spark, data_dir)
    pipeline = build_recorded_refresh(inputs, settings)
    return repairs.build_change_feed(
        pipeline.catalog, pipeline.sitemaps.links, inputs.published
    )


def repair_coverage(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the fraction of each flagged shop's products that the run can repair."""
    inputs = Inputs(spark, data_dir)
    pipeline = build_recorded_refresh(inputs, settings)
    return repairs.compute_repair_coverage(
        pipeline.flagged, inputs.products, pipeline.catalog, pipeline.links
    )


def unrepaired_products(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List products in flagged shops that have no replacement URL, with the reason."""
    inputs = Inputs(spark, data_dir)
    pipeline = build_recorded_refresh(inputs, settings)
    return repairs.build_follow_up_queue(
        pipeline.flagged,
        inputs.products,
        pipeline.catalog,
        pipeline.links,
        inputs.published,
    )


def repair_dead_links_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair only products with dead links, whether or not their shop is flagged."""
    inputs = Inputs(spark, data_dir)
    catalog = build_catalog(inputs.products, inputs.observations)
    links = shop_links(inputs.products, parse_documents(inputs.documents))
    return repair_dead_products(inputs.products, inputs.probe_results, catalog, links)


def shared_url_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs that would be published for multiple products after loading the stored links."""
    inputs = Inputs(spark, data_dir)
    catalog = build_catalog(inputs.products, inputs.observations)
    return repairs.find_url_conflicts(catalog, inputs.links, inputs.published)


def stale_repairs(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check the published URLs, which never expire, against the shops' current sitemaps."""
    inputs = Inputs(spark, data_dir)
    links = shop_links(inputs.products, parse_documents(inputs.documents))
    return repairs.compute_staleness(inputs.published, links, settings.run_date)


def time_to_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay between each product's first dead probe and its next published repair."""
    inputs = Inputs(spark, data_dir)
    return repairs.compute_repair_delays(
        inputs.products, inputs.probe_log, inputs.published
    )


def verify_published_urls(
    spark: SparkSession, data_dir: str, web: VisitableWebSource | None = None
) -> DataFrame:
    """Classify each published repair as fixed, still dead, needless, harmful or unknown.

    Replays the recorded raw HTTP responses unless `web` is provided.
    """
    inputs = Inputs(spark, data_dir)
    web = web or inputs.replayed_web
    return verify_repairs(
        inputs.published, inputs.products, web, new_scratch_folder(spark)
    )


def soft_dead_links(
    spark: SparkSession, data_dir: str, web: VisitableWebSource | None = None
) -> DataFrame:
    """Find soft 404s: product links that count as alive but resolve to a non-product page."""
    inputs = Inputs(spark, data_dir)
    web = web or inputs.replayed_web
    return find_soft_dead_links(
        inputs.published, inputs.products, web, new_scratch_folder(spark)
    )


def heal_published_urls(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    web: VisitableWebSource | None = None,
) -> DataFrame:
    """Apply permanent redirects, replace dead URLs with working links and retire missing pages.

    Uses recorded pages and sitemaps unless `web` is provided.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace.scratch(spark)
    workspace.publication.replace(inputs.published)
    catalog = build_catalog(inputs.products, inputs.observations)
    page_source = web or inputs.replayed_web
    sitemap_source = web or inputs.recorded_web
    return heal_publication(workspace, catalog, page_source, sitemap_source, settings)
