"""Queries that train a model and apply it."""

from pyspark.sql import DataFrame, SparkSession

from linkhealth.learning import link_matcher
from linkhealth.learning.failure_clusters import (
    cluster_profiles,
    build_failure_profiles,
)
from linkhealth.learning.shop_risk import backtest_latest_run
from linkhealth.learning.url_rewrites import propose_urls
from linkhealth.operators.health import compute_daily_verdicts
from linkhealth.operators.sitemaps import parse_documents, shop_links
from linkhealth.sources.inputs import Inputs
from linkhealth.sources.scratch import new_scratch_folder


def learn_link_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a product-link match classifier on labelled pairs and score the held-out pairs."""
    train_pairs, holdout_pairs = link_matcher.split_pairs(
        Inputs(spark, data_dir).labelled_pairs
    )
    model_folder = new_scratch_folder(spark)
    link_matcher.train(train_pairs, model_folder)
    return link_matcher.score(holdout_pairs, model_folder)


def predict_shop_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the latest run's flagged shops from earlier probes only, to prioritize checks."""
    return backtest_latest_run(
        compute_daily_verdicts(Inputs(spark, data_dir).probe_log)
    )


def cluster_shop_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shops by failure mode: moved pages, closed shop, blocked requests or HTTP only."""
    return cluster_profiles(build_failure_profiles(Inputs(spark, data_dir).probe_log))


def learn_url_rewrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn each shop's URL pattern and propose URLs for products missing from its sitemaps."""
    inputs = Inputs(spark, data_dir)
    links = shop_links(inputs.products, parse_documents(inputs.documents))
    return propose_urls(inputs.products, inputs.observations, inputs.published, links)
