"""Resolve recorded redirect chains and detect moved products and shop migrations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, least, lit, struct, when, zeroifnull

from linkhealth.functions.preference import url_preference
from linkhealth.functions.statuses import is_permanent_redirect
from linkhealth.functions.urls import HTTPS_PREFIX, SCHEME, host, is_product_page
from linkhealth.operators.components import connected_components
from linkhealth.operators.skew import skew_join
from linkhealth.settings import MAX_REDIRECTS
from linkhealth.sources.scratch import materialize


def resolve_chains(hops: DataFrame, max_hops: int = MAX_REDIRECTS) -> DataFrame:
    """Return `from_url, outcome, n_hops, final_url, is_permanent` for every recorded URL.

    The outcome is `resolved`, `no_target` if a hop has no target URL, or `too_many` if the chain
    loops or exceeds `max_hops`. Each iteration extends every unresolved chain with the chain that
    starts at its end (pointer doubling), so 30 hops take five iterations.
    """
    chains = hops.select(
        "from_url",
        "to_url",
        lit(1).alias("n_hops"),
        is_permanent_redirect(col("status")).alias("is_permanent"),
        col("to_url").isNull().alias("ended"),
    )
    is_unresolved = ~col("ended")
    for _ in range(max_hops.bit_length()):
        extended = materialize(_extend_chains(chains.filter(is_unresolved), chains))
        chains = chains.filter("ended").unionByName(extended)
        if extended.filter(is_unresolved).isEmpty():
            break

    outcome = (
        when(is_unresolved | (col("n_hops") > max_hops), "too_many")
        .when(col("to_url").isNull(), "no_target")
        .otherwise("resolved")
    )
    return chains.select(
        "from_url",
        outcome.alias("outcome"),
        least("n_hops", lit(max_hops)).alias("n_hops"),
        when(outcome == "resolved", col("to_url")).alias("final_url"),
        when(outcome == "resolved", col("is_permanent")).alias("is_permanent"),
    )


def _extend_chains(unresolved_chains: DataFrame, chains: DataFrame) -> DataFrame:
    continuations = chains.select(
        col("from_url").alias("to_url"),
        struct("to_url", "n_hops", "is_permanent", "ended").alias("onward"),
    )
    is_terminal = col("onward").isNull()
    return skew_join(unresolved_chains, continuations, "to_url", "left").select(
        "from_url",
        when(is_terminal, col("to_url"))
        .otherwise(col("onward.to_url"))
        .alias("to_url"),
        (col("n_hops") + zeroifnull("onward.n_hops")).alias("n_hops"),
        (col("is_permanent") & (is_terminal | col("onward.is_permanent"))).alias(
            "is_permanent"
        ),
        (is_terminal | col("onward.ended")).alias("ended"),
    )


def find_moved_products(products: DataFrame, chains: DataFrame) -> DataFrame:
    """Return `id, url, n_hops` for each id's best permanent redirect to another product page."""
    final_url = col("final_url")
    product_redirects = chains.filter(col("is_permanent") & is_product_page(final_url))
    source_urls = products.select("id", "url").dropna()
    source_urls = source_urls.withColumn("from_url", concat(lit(HTTPS_PREFIX), "url"))
    return (
        skew_join(source_urls, product_redirects, "from_url")
        .filter(final_url != concat(lit(SCHEME), "url"))
        .groupBy("id")
        .agg(
            F.min(struct(url_preference(final_url).alias("link"), "n_hops")).alias(
                "best"
            )
        )
        .select("id", "best.link.url", "best.n_hops")
    )


def find_migration_groups(hops: DataFrame) -> DataFrame:
    """Return `host, group_id, group_size` for hosts connected by permanent redirects."""
    edges = hops.filter(is_permanent_redirect(col("status"))).select(
        host(col("from_url")).alias("a"), host(col("to_url")).alias("b")
    )
    return connected_components(edges).toDF("host", "group_id", "group_size")
