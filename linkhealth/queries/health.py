"""Queries on URL probes: current link health, sampling accuracy, and run history."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from linkhealth.operators.catalog import get_observed_products
from linkhealth.operators.health import (
    classify_links,
    enrich_probes,
    draw_sample,
    compute_shop_verdicts,
)
from linkhealth.plans import crawl
from linkhealth.queries.defaults import DEFAULT_SETTINGS
from linkhealth.reports import probes
from linkhealth.settings import RunSettings
from linkhealth.sources.inputs import Inputs
from linkhealth.sources.scratch import materialize, new_scratch_folder


def _build_sample(inputs: Inputs, settings: RunSettings) -> DataFrame:
    observed_products = get_observed_products(inputs.products, inputs.observations)
    return draw_sample(
        inputs.products, observed_products, settings.seed, settings.sample_size
    )


def _sample_and_probe(
    inputs: Inputs, settings: RunSettings
) -> tuple[DataFrame, DataFrame]:
    sample = materialize(_build_sample(inputs, settings))
    return sample, crawl.probe(
        sample, inputs.recorded_web, new_scratch_folder(inputs.spark)
    )


def sample_urls(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Draw a reproducible random sample of crawled URLs from each shop in the catalog."""
    return _build_sample(Inputs(spark, data_dir), settings).select("url", "domain")


def probe_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe every crawled URL over HTTPS with an HTTP fallback, and flag dead links."""
    inputs = Inputs(spark, data_dir)
    return enrich_probes(
        crawl.probe(inputs.products, inputs.recorded_web, new_scratch_folder(spark))
    )


def probe_urls_restart(
    spark: SparkSession, data_dir: str, n_buckets: int = 6
) -> DataFrame:
    """Simulate failure recovery: process half of the `probe_urls` buckets, then resume."""
    inputs = Inputs(spark, data_dir)
    folder = new_scratch_folder(spark)
    web = replace(
        inputs.recorded_web, bucket_size=inputs.products.count() // n_buckets + 1
    )
    first_attempt = crawl.build_probe_requests(inputs.products, web, folder)
    for bucket in first_attempt.pending()[::2]:
        first_attempt.answer(bucket)
    return enrich_probes(crawl.probe(inputs.products, web, folder))


def sampled_link_verdicts(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the status codes and broken flag of each sampled link used to classify a shop."""
    link_verdicts = classify_links(
        *_sample_and_probe(Inputs(spark, data_dir), settings)
    )
    return link_verdicts.select(
        "domain", "url", "https_status", "http_status", "is_broken"
    )


def find_broken_shops(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Probe a sample of each shop's links and flag the shops where at least half are dead."""
    return compute_shop_verdicts(*_sample_and_probe(Inputs(spark, data_dir), settings))


def dead_link_census(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count dead links across all URLs of each shop and compare with its sample-based verdict."""
    inputs = Inputs(spark, data_dir)
    verdicts = compute_shop_verdicts(
        _build_sample(inputs, settings), inputs.probe_results
    )
    shop_census = probes.compute_shop_census(inputs.products, inputs.probe_results)
    return probes.compare_with_sample(shop_census, verdicts)


def sample_size_accuracy(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each sample size's request count and its accuracy against probing all URLs."""
    inputs = Inputs(spark, data_dir)
    observed_products = get_observed_products(inputs.products, inputs.observations)
    return probes.accuracy_by_sample_size(
        inputs.products, observed_products, inputs.probe_results, settings.seed
    )


def estimate_dead_links(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the dead link rate across all crawled URLs using a fixed probe budget."""
    inputs = Inputs(spark, data_dir)
    return probes.estimate_dead_share(
        inputs.products, inputs.probe_results, settings.seed
    )


def probe_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count probes by run and outcome, including HTTP errors not classified as dead links."""
    return probes.outcome_breakdown(Inputs(spark, data_dir).probe_log)


def shop_outage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each shop's consecutive flagged runs to separate outages from persistent failures."""
    return probes.find_outage_periods(Inputs(spark, data_dir).probe_log)


def approx_probe_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate probe latency percentiles per run, to set timeouts and size the fetch job."""
    return probes.latency_percentiles(Inputs(spark, data_dir).probe_log)
