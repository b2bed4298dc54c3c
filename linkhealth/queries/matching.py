"""Queries that match products to new URLs in the stored links, from exact to fuzzy matching."""

from pyspark.sql import DataFrame, SparkSession

from linkhealth.operators import matching
from linkhealth.operators.assignment import assign_one_to_one
from linkhealth.operators.catalog import build_catalog
from linkhealth.operators.repairs import with_run_dates
from linkhealth.operators.similar_handles import find_similar_matches
from linkhealth.operators.suggestions import suggest_urls
from linkhealth.plans.loads import append_repair_log
from linkhealth.queries.defaults import DEFAULT_SETTINGS
from linkhealth.reports.matching import evaluate_match_rules, find_suspect_matches
from linkhealth.settings import RunSettings
from linkhealth.sources.folders import Folder
from linkhealth.sources.inputs import Inputs
from linkhealth.sources.scratch import materialize, new_scratch_folder


def _catalog(inputs: Inputs) -> DataFrame:
    return build_catalog(inputs.products, inputs.observations)


def match_handles(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join products to links on shop and handle, and add the run date columns."""
    inputs = Inputs(spark, data_dir)
    return with_run_dates(
        matching.find_all_matches(materialize(_catalog(inputs)), inputs.links), settings
    )


def normalized_handle_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match after normalizing trailing slashes, query strings, URL encoding, padding and case."""
    inputs = Inputs(spark, data_dir)
    return matching.find_normalized_matches(_catalog(inputs), inputs.links)


def substring_repair(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Match each product to the first link containing its handle, product id or old URL slug.

    Every row's id and URL are also appended to the CSV in `log_dir`, a new folder by default.
    """
    inputs = Inputs(spark, data_dir)
    matches = materialize(
        matching.find_substring_matches(
            inputs.products, inputs.observations, inputs.links
        )
    )
    append_repair_log(
        matches, Folder(spark, log_dir) if log_dir else new_scratch_folder(spark)
    )
    return matches


def tiered_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match by exact handle first, then fall back to substring matching for unmatched products."""
    inputs = Inputs(spark, data_dir)
    return matching.find_tiered_matches(inputs.products, _catalog(inputs), inputs.links)


def similar_handle_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use fuzzy matching to suggest a link for products whose handle changed slightly."""
    inputs = Inputs(spark, data_dir)
    return find_similar_matches(_catalog(inputs), inputs.links)


def suggested_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's highest-confidence URL and the matching method that found it."""
    inputs = Inputs(spark, data_dir)
    return suggest_urls(
        inputs.products, _catalog(inputs), inputs.links, inputs.redirect_hops
    )


def match_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision and recall of each matching rule on the hand-labelled pairs."""
    return evaluate_match_rules(Inputs(spark, data_dir).labelled_pairs)


def one_to_one_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign URLs to products one-to-one, falling back to the next-best candidate on conflict."""
    inputs = Inputs(spark, data_dir)
    return assign_one_to_one(_catalog(inputs), inputs.links)


def suspect_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag top-ranked URLs with a false locale match, a non-product path, or a different host."""
    inputs = Inputs(spark, data_dir)
    return find_suspect_matches(_catalog(inputs), inputs.links)
