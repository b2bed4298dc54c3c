"""Reports on repaired products, unmatched products and published URLs that need review."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    lit,
    when,
    zeroifnull,
)

from linkhealth.functions.dates import parse_date, utc_date
from linkhealth.functions.preference import best_url
from linkhealth.functions.statuses import is_dead
from linkhealth.functions.urls import extract_product_domain
from linkhealth.operators.matching import (
    HANDLE_KEY,
    PRODUCT_KEY,
    find_best_handle_matches,
)
from linkhealth.operators.repairs import select_best_repairs
from linkhealth.operators.skew import semi_join, skew_join
from linkhealth.sources.scratch import materialize


def _join_new_and_published(
    catalog: DataFrame, links: DataFrame, published: DataFrame, how: str
) -> DataFrame:
    """Join each product's new match (`new_url`, `is_matched`) to its best published repair."""
    new_matches = (
        find_best_handle_matches(catalog, links)
        .groupBy("id")
        .agg(best_url(col("url")).alias("new_url"), lit(True).alias("is_matched"))
    )
    existing = select_best_repairs(published).withColumnsRenamed(
        {"url": "old_url", "enddate": "old_enddate"}
    )
    return new_matches.join(existing, "id", how)


def build_change_feed(
    catalog: DataFrame, links: DataFrame, published: DataFrame
) -> DataFrame:
    """Compare the products matched by a load with their published repairs.

    Returns `id, change_kind, old_url, old_enddate, new_url`. `change_kind` is `added` (not yet
    published), `confirmed` (same URL) or `changed`.
    """
    change_kind = (
        when(col("old_enddate").isNull(), "added")
        .when(col("old_url") == col("new_url"), "confirmed")
        .otherwise("changed")
    )
    return _join_new_and_published(catalog, links, published, "left").select(
        "id", change_kind.alias("change_kind"), "old_url", "old_enddate", "new_url"
    )


def find_url_conflicts(
    catalog: DataFrame, links: DataFrame, published: DataFrame
) -> DataFrame:
    """Find URLs assigned to more than one product after a load.

    Returns `url, n_ids, n_new, first_id, last_id`.
    """
    url = when(col("is_matched"), col("new_url")).otherwise(col("old_url"))
    return (
        _join_new_and_published(catalog, links, published, "full")
        .filter(url.isNotNull())
        .groupBy(url.alias("url"))
        .agg(
            count("*").alias("n_ids"),
            count("is_matched").alias("n_new"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .filter(col("n_ids") > 1)
    )


def _product_match_counts(
    flagged_shops: DataFrame, products: DataFrame, catalog: DataFrame, links: DataFrame
) -> DataFrame:
    """Compute `n_handles` (null if unobserved) and `n_urls` for each product of a flagged shop."""
    product_keys = semi_join(
        products.select(*PRODUCT_KEY).dropna().distinct(), flagged_shops, "domain"
    )
    url_counts = links.groupBy(*HANDLE_KEY).agg(count_distinct("url").alias("n_urls"))
    match_counts = (
        skew_join(
            semi_join(catalog, flagged_shops, "domain"), url_counts, HANDLE_KEY, "left"
        )
        .groupBy(*PRODUCT_KEY)
        .agg(count("producthandle").alias("n_handles"), F.sum("n_urls").alias("n_urls"))
    )
    return product_keys.join(match_counts, list(PRODUCT_KEY), "left").fillna(
        {"n_urls": 0}
    )


def compute_repair_coverage(
    flagged_shops: DataFrame, products: DataFrame, catalog: DataFrame, links: DataFrame
) -> DataFrame:
    """Count the products that sitemap links can repair for each flagged `domain`.

    Returns `n_products, n_with_handle, n_links, n_matched, n_ambiguous` and the match rate as
    `coverage`. A product is ambiguous if it matches several distinct URLs.
    """
    product_counts = (
        _product_match_counts(flagged_shops, products, catalog, links)
        .groupBy("domain")
        .agg(
            count("*").alias("n_products"),
            count_if(col("n_handles") > 0).alias("n_with_handle"),
            count_if(col("n_urls") > 0).alias("n_matched"),
            count_if(col("n_urls") > 1).alias("n_ambiguous"),
        )
    )
    link_counts = links.groupBy("domain").agg(count_distinct("url").alias("n_links"))
    return product_counts.join(link_counts, "domain", "left").select(
        "domain",
        "n_products",
        "n_with_handle",
        zeroifnull("n_links").alias("n_links"),
        "n_matched",
        "n_ambiguous",
        (col("n_matched") / col("n_products")).alias("coverage"),
    )


def build_follow_up_queue(
    flagged_shops: DataFrame,
    products: DataFrame,
    catalog: DataFrame,
    links: DataFrame,
    published: DataFrame,
) -> DataFrame:
    """List the products of flagged shops that match no link.

    Returns `id, domain, reason, has_old_repair`. `reason` is `no_links`, `never_observed`,
    `no_handle` or `no_match`.
    """
    unmatched = _product_match_counts(flagged_shops, products, catalog, links).filter(
        col("n_urls") == 0
    )
    crawled_shops = links.select("domain", lit(True).alias("has_links")).distinct()
    repair_flags = published.groupBy("id").agg(
        (count("url") > 0).alias("has_old_repair")
    )
    reason = (
        when(col("has_links").isNull(), "no_links")
        .when(col("n_handles").isNull(), "never_observed")
        .when(col("n_handles") == 0, "no_handle")
        .otherwise("no_match")
    )
    return (
        skew_join(
            skew_join(unmatched, crawled_shops, "domain", "left"),
            repair_flags,
            "id",
            "left",
        )
        .select(*PRODUCT_KEY, reason.alias("reason"), "has_old_repair")
        .fillna({"has_old_repair": False})
    )


def compute_staleness(
    published: DataFrame, links: DataFrame, run_date: date
) -> DataFrame:
    """Check whether each published URL is still in its shop's sitemaps.

    Returns `id, url, url_state, age_days`. `url_state` is `no_url`, `unknown` (the shop has no
    links), `listed` or `delisted`.
    """
    sitemap_links = materialize(links.select("domain", "url").distinct())
    crawled_shops = sitemap_links.select(
        "domain", lit(True).alias("has_links")
    ).distinct()
    repairs = select_best_repairs(published).withColumn(
        "domain", extract_product_domain(col("id"))
    )
    repairs = skew_join(repairs, crawled_shops, "domain", "left")
    repairs = skew_join(
        repairs,
        sitemap_links.withColumn("is_listed", lit(True)),
        ["domain", "url"],
        "left",
    )
    url_state = (
        when(col("url").isNull(), "no_url")
        .when(col("has_links").isNull(), "unknown")
        .when(col("is_listed"), "listed")
        .otherwise("delisted")
    )
    age = date_diff(lit(run_date), parse_date(col("enddate")))
    return repairs.select(
        "id", "url", url_state.alias("url_state"), age.alias("age_days")
    )


def compute_repair_delays(
    products: DataFrame, probe_log: DataFrame, published: DataFrame
) -> DataFrame:
    """Compute the time to repair for each product whose URL was ever found dead.

    Returns `id, first_dead, repaired_on, days_to_repair`.
    """
    dead_urls = (
        probe_log.filter(is_dead())
        .groupBy("url")
        .agg(F.min("probedat").alias("first_dead"))
    )
    dead_products = (
        skew_join(products.select("id", "url").dropna(), dead_urls, "url")
        .groupBy("id")
        .agg(utc_date(F.min("first_dead")).alias("first_dead"))
    )
    repair_dates = (
        published.filter(col("url").isNotNull())
        .select("id", parse_date(col("enddate")).alias("published_on"))
        .distinct()
    )
    eligible_date = when(col("published_on") >= col("first_dead"), col("published_on"))
    return (
        dead_products.join(repair_dates, "id", "left")
        .groupBy("id", "first_dead")
        .agg(F.min(eligible_date).alias("repaired_on"))
        .withColumn("days_to_repair", date_diff("repaired_on", "first_dead"))
    )


def compute_partition_sizes(published: DataFrame) -> DataFrame:
    """Count the rows, distinct IDs and distinct URLs in each run's partition.

    Returns `startdate, enddate, n_rows, n_ids, n_urls`.
    """
    return published.groupBy("startdate", "enddate").agg(
        count("*").alias("n_rows"),
        count_distinct("id").alias("n_ids"),
        count_distinct("url").alias("n_urls"),
    )
