"""Queries on the sitemaps of all shops, flagged or not."""

from pyspark.sql import DataFrame, SparkSession

from linkhealth.operators.catalog import build_catalog
from linkhealth.operators.sitemaps import (
    list_nested_links,
    parse_documents,
    list_shop_child_sitemaps,
    shop_links,
)
from linkhealth.plans import crawl
from linkhealth.reports.sitemaps import audit_sitemaps, diff_links, find_unclaimed_pages
from linkhealth.sources.inputs import Inputs
from linkhealth.sources.scratch import materialize, new_scratch_folder


def fetch_sitemaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and store each shop's sitemap index and child sitemaps, returning request outcomes."""
    inputs = Inputs(spark, data_dir)
    shops = materialize(inputs.products.select("domain").distinct())
    return crawl.fetch_sitemaps(
        shops, inputs.recorded_web, new_scratch_folder(spark)
    ).outcomes()


def child_sitemaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the product and collection sitemaps referenced by each shop's sitemap index."""
    inputs = Inputs(spark, data_dir)
    return list_shop_child_sitemaps(inputs.products, parse_documents(inputs.documents))


def sitemap_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every page link from the child sitemaps, with its position and handle."""
    inputs = Inputs(spark, data_dir)
    return shop_links(inputs.products, parse_documents(inputs.documents))


def nested_sitemap_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively traverse sitemap indexes of any name to find links the two-level crawl misses."""
    inputs = Inputs(spark, data_dir)
    return list_nested_links(inputs.products, parse_documents(inputs.documents))


def sitemap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per shop whether its sitemaps can be used for repair, and where the crawl fails."""
    inputs = Inputs(spark, data_dir)
    return audit_sitemaps(inputs.products, parse_documents(inputs.documents))


def sitemap_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the links added or removed since the stored crawl."""
    return diff_links(Inputs(spark, data_dir).links, sitemap_links(spark, data_dir))


def unclaimed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pages with no match in the catalog, as candidates for crawling."""
    inputs = Inputs(spark, data_dir)
    links = shop_links(inputs.products, parse_documents(inputs.documents))
    return find_unclaimed_pages(
        links, build_catalog(inputs.products, inputs.observations)
    )
