"""Queries that load links into the published table and run table maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from linkhealth import schemas
from linkhealth.functions.preference import locale_rank
from linkhealth.operators.catalog import build_catalog
from linkhealth.operators.repairs import resolve_serving_urls
from linkhealth.plans import in_place, loads
from linkhealth.plans.workspace import Workspace
from linkhealth.queries.defaults import DEFAULT_SETTINGS
from linkhealth.reports.repairs import compute_partition_sizes
from linkhealth.settings import RunSettings
from linkhealth.sources.external import ExternalTable
from linkhealth.sources.formats import DELIMITED
from linkhealth.sources.inputs import Inputs
from linkhealth.sources.scratch import materialize


def stage_repairs(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the staging table from all new matches and the existing rows of unmatched products."""
    inputs = Inputs(spark, data_dir)
    catalog = materialize(build_catalog(inputs.products, inputs.observations))
    with Workspace.scratch(spark).declared() as workspace:
        return loads.stage_all_matches(
            workspace, catalog, inputs.links, inputs.published, settings
        )


def load_links_upsert(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert the stored links and republish the external, comma-delimited, partitioned table."""
    inputs = Inputs(spark, data_dir)
    catalog = build_catalog(inputs.products, inputs.observations)
    with Workspace.scratch(spark, publication_format=DELIMITED).declared() as workspace:
        return loads.upsert_links(
            workspace, catalog, inputs.links, settings, inputs.published
        )


def load_links_insert_only(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Append only the matches whose product and URL are both new to the published table."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace.scratch(spark)
    catalog = build_catalog(inputs.products, inputs.observations)
    return loads.insert_new_links(
        workspace, catalog, inputs.links, settings, inputs.published
    )


def load_links_in_place(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert the stored links, rewriting only the partitions in which a row changes."""
    inputs = Inputs(spark, data_dir)
    publication = Workspace.scratch(spark).publication
    catalog = build_catalog(inputs.products, inputs.observations)
    return in_place.merge_links(
        publication, catalog, inputs.links, settings, inputs.published
    )


def preview_link_load(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Dry-run an in-place load, counting the rows it would remove, add and write per partition."""
    inputs = Inputs(spark, data_dir)
    publication = Workspace.scratch(spark).publication
    catalog = build_catalog(inputs.products, inputs.observations)
    return in_place.preview_merge(
        publication, catalog, inputs.links, settings, inputs.published
    )


def compact_published_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove superseded and duplicate rows, rewriting only the affected partitions."""
    publication = Workspace.scratch(spark).publication
    publication.replace(Inputs(spark, data_dir).published)
    return in_place.drop_superseded(publication)


def compact_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove superseded and duplicate rows, keeping the best URL per product."""
    workspace = Workspace.scratch(spark)
    workspace.publication.replace(Inputs(spark, data_dir).published)
    return loads.compact_publication(workspace).withColumn(
        "locale_rank", locale_rank(col("url"))
    )


def recover_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the latest run's partitions after writing them directly to the table location.

    Then drop and recreate the table to simulate metastore loss, and return counts per partition.
    """
    published = Inputs(spark, data_dir).published
    is_latest_run = col("enddate") == lit(published.agg(F.max("enddate")).first()[0])
    with Workspace.scratch(spark).declared() as workspace:
        table = ExternalTable(
            workspace.qualified_name("shared_urls"),
            workspace.root / "shared_urls",
            schemas.REPAIRS,
            schemas.REPAIR_PARTITIONS,
        )
        table.declare()
        table.insert(published.filter(~is_latest_run))
        latest_rows = published.filter(is_latest_run)
        table.file_format.write(
            latest_rows, table.folder, table.partition_by, append=True
        )
        table.recover_partitions()
        table.drop()
        table.declare()
        return materialize(compute_partition_sizes(table.read()))


def current_product_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's published repair URL, falling back to its crawled URL."""
    inputs = Inputs(spark, data_dir)
    return resolve_serving_urls(inputs.products, inputs.published)
