"""Queries on the product list and the crawl observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkhealth.functions.dates import on_or_after
from linkhealth.operators.catalog import (
    build_catalog,
    describe_catalog_load,
    list_recent_handles,
)
from linkhealth.operators.components import find_relisted_groups
from linkhealth.operators.mirrors import find_mirror_pairs
from linkhealth.operators.timelines import build_handle_versions
from linkhealth.plans.loads import merge_observations
from linkhealth.plans.workspace import Workspace
from linkhealth.queries.defaults import DEFAULT_SETTINGS
from linkhealth.reports import crawl, validation
from linkhealth.settings import RunSettings
from linkhealth.sources.inputs import Inputs


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the catalog table with all observed handles for each known product."""
    inputs = Inputs(spark, data_dir)
    catalog = build_catalog(inputs.products, inputs.observations)
    with Workspace.scratch(spark).declared() as workspace:
        return workspace.catalog.replace(catalog)


def product_catalog_recent(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the catalog from the last seven days only, so that stale handles cannot match."""
    inputs = Inputs(spark, data_dir)
    return build_catalog(
        inputs.products, inputs.observations, seen_after=settings.period_start
    )


def catalog_incremental(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write last week's catalog, merge in this week's observations, and report the changes."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace.scratch(spark)
    is_recent = on_or_after(col("createdat"), settings.period_start)
    history = inputs.observations.filter(~is_recent | col("createdat").isNull())
    merge_observations(workspace, inputs.products, history, load_no=1)
    recent_observations = inputs.observations.filter(is_recent)
    catalog = merge_observations(
        workspace, inputs.products, recent_observations, load_no=2
    )
    return describe_catalog_load(catalog, load_no=2)


def recent_handles(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the past week's handles per product for shops with stored links, ordered by id."""
    inputs = Inputs(spark, data_dir)
    return list_recent_handles(
        inputs.products, inputs.observations, inputs.links, settings.period_start
    )


def validate_crawl_inputs(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Quarantine invalid rows from both crawl tables and count failures per validation rule."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace.scratch(spark)
    products = inputs.products
    observations = inputs.observations

    def validate(name: str, df: DataFrame, rules: validation.Rules) -> DataFrame:
        invalid_df = workspace.store(
            f"quarantined_{name}", validation.find_invalid_rows(df, rules)
        )
        return validation.summarize_rule_failures(name, df, invalid_df, rules)

    return validate("product_meta", products, validation.product_rules()).unionByName(
        validate(
            "product_details",
            observations,
            validation.observation_rules(settings.run_date),
        )
    )


def crawl_reconciliation(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile the product list with the crawl observations and count mismatches per shop."""
    inputs = Inputs(spark, data_dir)
    return crawl.reconcile_products(
        inputs.products, inputs.observations, settings.period_start
    )


def handle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's handle history with validity intervals (SCD Type 2)."""
    return build_handle_versions(Inputs(spark, data_dir).observations)


def handle_rename_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect shops that renamed most products at once, as an early warning of dead links."""
    return crawl.detect_rename_waves(Inputs(spark, data_dir).observations)


def relisted_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the product ids within a shop that are connected by shared handles."""
    return find_relisted_groups(Inputs(spark, data_dir).observations)


def mirror_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shop pairs with nearly identical handle sets; an offline shop may have a live mirror."""
    return find_mirror_pairs(Inputs(spark, data_dir).observations)


def approx_weekly_products(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each week's distinct shops, products and handles from stored daily sketches."""
    summaries = crawl.build_daily_summaries(Inputs(spark, data_dir).observations)
    stored_summaries = Workspace.scratch(spark).store("daily_summaries", summaries)
    return crawl.estimate_period_counts(stored_summaries, settings.lookback_days)


def approx_common_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the generic handles that many shops use, which are weak evidence for a match."""
    return crawl.find_common_handles(Inputs(spark, data_dir).observations)
