"""Build, merge and select rows of the repairs table (`id, url, startdate, enddate`)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    desc,
    every,
    lit,
    nullif,
    when,
)

from linkhealth import schemas
from linkhealth.functions.preference import locale_rank
from linkhealth.functions.urls import HTTPS_PREFIX
from linkhealth.operators.health import classify_links
from linkhealth.operators.matching import (
    HANDLE_KEY,
    PRODUCT_KEY,
    find_all_matches,
    find_best_matches,
)
from linkhealth.operators.skew import bucket_join, anti_join, top_k
from linkhealth.settings import PREFERRED_LOCALES, RunSettings
from linkhealth.sources.lookup import bloom_prefilter
from linkhealth.sources.scratch import materialize


def run_dates(settings: RunSettings) -> dict[str, Column]:
    """Return the `startdate` and `enddate` columns. They identify the run and do not filter data."""
    return {
        "startdate": lit(settings.period_start.isoformat()),
        "enddate": lit(settings.run_date.isoformat()),
    }


def with_run_dates(matches: DataFrame, settings: RunSettings) -> DataFrame:
    """Add the `run_dates` columns."""
    return matches.withColumns(run_dates(settings))


def get_retained_repairs(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the rows an upsert retains (ids not in `updates`), with the columns of `updates`."""
    return updates.limit(0).unionByName(
        anti_join(existing, updates, "id"), allowMissingColumns=True
    )


def find_new_matches(
    catalog: DataFrame, links: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return `id, url` for all matches where neither the id nor the URL occurs in `existing`.

    Products and links are filtered before the join, so excluded pairs are never generated. All
    existing rows are scanned, but only those that pass a Bloom filter are shuffled. `links` is
    read several times.
    """

    def exclude_existing(df: DataFrame, key: str) -> DataFrame:
        existing_keys = bloom_prefilter(existing.select(key), df, key)
        return materialize(anti_join(df, existing_keys, key))

    new_links = exclude_existing(links.select(*schemas.LINKS.names), "url")
    handles = new_links.select(*HANDLE_KEY).distinct()
    matching_products = materialize(bucket_join(catalog, handles, HANDLE_KEY))
    return find_all_matches(exclude_existing(matching_products, "id"), new_links)


def select_best_repairs(
    repairs: DataFrame, locales: Sequence[str] = PREFERRED_LOCALES
) -> DataFrame:
    """Keep one row per id, ranked by latest run, then preferred locale, then ascending URL."""
    order_by = [
        desc("startdate"),
        locale_rank(col("url"), locales),
        asc_nulls_last("url"),
        desc("enddate"),
    ]
    return top_k(repairs, ["id"], order_by, 1).drop("place")


def resolve_serving_urls(products: DataFrame, published: DataFrame) -> DataFrame:
    """Return `id, url, origin, repaired_on` per product, using its repair or else its crawled URL."""
    crawled = (
        products.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(
            concat(lit(HTTPS_PREFIX), F.min(nullif("url", lit("")))).alias(
                "crawled_url"
            )
        )
    )
    repaired = select_best_repairs(published).filter(col("url").isNotNull())
    origin = (
        when(col("url").isNotNull(), "published")
        .when(col("crawled_url").isNotNull(), "crawled")
        .otherwise("none")
    )
    return crawled.join(repaired, "id", "left").select(
        "id",
        coalesce("url", "crawled_url").alias("url"),
        origin.alias("origin"),
        col("enddate").alias("repaired_on"),
    )


def repair_dead_products(
    products: DataFrame, probes: DataFrame, catalog: DataFrame, links: DataFrame
) -> DataFrame:
    """Return `id, domain, n_dead_urls, url` for each product whose probed URLs are all dead.

    The shop-level vote is not used. `url` is the product's best match, or null if there is none.
    """
    dead_products = (
        classify_links(products.select(*PRODUCT_KEY, "url").dropna().distinct(), probes)
        .groupBy(*PRODUCT_KEY)
        .agg(count("*").alias("n_dead_urls"), every("is_broken").alias("all_dead"))
        .filter("all_dead")
    )
    repaired = dead_products.join(
        find_best_matches(catalog, links), list(PRODUCT_KEY), "left"
    )
    return repaired.select(*PRODUCT_KEY, "n_dead_urls", "url")
