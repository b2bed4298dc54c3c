"""End-to-end entry points for the weekly refresh job."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from linkhealth.plans.loads import upsert_links
from linkhealth.plans.refresh import RefreshPipeline
from linkhealth.plans.workspace import Workspace
from linkhealth.queries.defaults import DEFAULT_SETTINGS
from linkhealth.settings import RunSettings
from linkhealth.sources.inputs import Inputs
from linkhealth.sources.link_files import read_link_file
from linkhealth.sources.scratch import materialize, new_scratch_folder
from linkhealth.sources.web import LiveWeb, WebSource


def build_recorded_refresh(
    inputs: Inputs,
    settings: RunSettings,
    workspace: Workspace | None = None,
    previous_publication: DataFrame | None = None,
) -> RefreshPipeline:
    """Build a refresh pipeline over recorded web responses, in a new workspace by default."""
    workspace = workspace or Workspace.scratch(inputs.spark)
    return RefreshPipeline(
        workspace,
        settings,
        inputs.products,
        inputs.observations,
        inputs.recorded_web,
        previous_publication,
    )


def weekly_refresh(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find shops with dead links, read their sitemaps and publish each product's best URL."""
    inputs = Inputs(spark, data_dir)
    with Workspace.scratch(spark).declared() as workspace:
        return build_recorded_refresh(
            inputs, settings, workspace, inputs.published
        ).run()


def weekly_refresh_first_run(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the weekly job as an initial load, with no previously published data."""
    return build_recorded_refresh(Inputs(spark, data_dir), settings).run()


def weekly_refresh_live(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings | None = None,
    web: WebSource = LiveWeb(),
) -> DataFrame:
    """Run the weekly job against live shops or a custom `web`, by default for today's UTC date."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace.scratch(spark)
    settings = settings or RunSettings(datetime.now(UTC).date())
    return RefreshPipeline(
        workspace, settings, inputs.products, inputs.observations, web, inputs.published
    ).run()


def weekly_refresh_restart(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Simulate failure recovery by stopping the job after probing and again just before commit.

    Each restart relies only on state persisted in the workspace. `rows_while_stopped` counts the
    product's rows visible to readers during the second stop, when the new table was already written.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace.scratch(spark)
    workspace.publication.replace(inputs.published)
    for stage in ("probes", "draft"):
        build_recorded_refresh(inputs, settings, workspace).run_until(stage)
    pre_commit_counts = materialize(
        workspace.publication.read()
        .groupBy("id")
        .agg(count("*").alias("rows_while_stopped"))
    )
    published = build_recorded_refresh(inputs, settings, workspace).run()
    return published.join(pre_commit_counts, "id", "left").fillna(
        {"rows_while_stopped": 0}
    )


def weekly_refresh_next_week(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    next_seed: str = "43",
) -> DataFrame:
    """Run two consecutive weeks, then rerun the second, all against the same published table."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace.scratch(spark)
    workspace.publication.replace(inputs.published)
    next_settings = replace(
        settings, run_date=settings.run_date + timedelta(weeks=1), seed=next_seed
    )
    for run_settings in (settings, next_settings, next_settings):
        published = build_recorded_refresh(inputs, run_settings, workspace).run()
    return published


def harvest_shop_links(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect broken shops, crawl their sitemaps and write the link CSV for the load jobs."""
    return build_recorded_refresh(Inputs(spark, data_dir), settings).harvest()


def load_harvested_links(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the harvest and load phases separately, sharing only the persisted harvest output.

    The load phase reads the link CSV in splits and joins it to the bucketed catalog.
    """
    inputs = Inputs(spark, data_dir)
    link_file = new_scratch_folder(spark)
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with Workspace.scratch(spark).declared() as base_workspace:
        workspace = replace(base_workspace, catalog_buckets=n_buckets)
        crawl_inputs = inputs.products, inputs.observations, inputs.recorded_web
        harvest_pipeline = RefreshPipeline(
            workspace, settings, *crawl_inputs, links_path=link_file
        )
        harvest_pipeline.harvest()
        if not harvest_pipeline.has_sample:
            return workspace.publication.read()
        catalog = workspace.catalog.joinable()
        links = read_link_file(link_file)
        return upsert_links(workspace, catalog, links, settings, inputs.published)
