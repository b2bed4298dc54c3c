"""Queries on recorded redirects."""

from pyspark.sql import DataFrame, SparkSession

from linkhealth.operators.redirects import (
    find_migration_groups,
    find_moved_products,
    resolve_chains,
)
from linkhealth.sources.inputs import Inputs


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect chain to its final URL and detect chains that do not terminate."""
    return resolve_chains(Inputs(spark, data_dir).redirect_hops)


def redirect_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new URLs for links that only work through permanent redirects."""
    inputs = Inputs(spark, data_dir)
    return find_moved_products(inputs.products, resolve_chains(inputs.redirect_hops))


def shop_migration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group domains that belong to the same shop, based on permanent redirects between them."""
    return find_migration_groups(Inputs(spark, data_dir).redirect_hops)
