"""Reports on sitemap quality, link changes and pages missing from the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from linkhealth.functions.preference import best_url
from linkhealth.functions.urls import is_shop_url, is_product_page
from linkhealth.operators.matching import HANDLE_KEY
from linkhealth.operators.sitemaps import (
    list_links,
    list_shop_child_sitemaps,
    build_index_urls,
)
from linkhealth.operators.skew import semi_join, anti_join, skew_join
from linkhealth.sources.scratch import materialize


def audit_sitemaps(shops: DataFrame, documents: DataFrame) -> DataFrame:
    """Report the sitemap index state and the child sitemap and link counts for each `domain`.

    `index_state` is `missing`, `failed`, `malformed`, `no_children` or `ok`. The counts are
    `n_children`, `n_unreadable` (unreadable child sitemaps), `n_links`, `n_distinct_links` and
    `n_foreign_links` (distinct links that point outside the shop).
    """
    documents = materialize(documents.select("sitemap_url", "outcome", "entries"))
    outcomes = documents.select("sitemap_url", "outcome")
    child_sitemaps = list_shop_child_sitemaps(shops, documents)
    child_counts = (
        skew_join(child_sitemaps, outcomes, "sitemap_url", "left")
        .groupBy("domain")
        .agg(
            count("*").alias("n_children"),
            count_if(~col("outcome").eqNullSafe("ok")).alias("n_unreadable"),
        )
    )
    link_counts = (
        list_links(child_sitemaps, documents)
        .groupBy("domain", "url")
        .count()
        .groupBy("domain")
        .agg(
            F.sum("count").alias("n_links"),
            count("*").alias("n_distinct_links"),
            count_if(~is_shop_url(col("url"), col("domain"))).alias("n_foreign_links"),
        )
    )
    index_state = (
        when(col("outcome").isNull(), "missing")
        .when((col("outcome") == "ok") & col("n_children").isNull(), "no_children")
        .otherwise(col("outcome"))
    )
    counts = child_counts.join(link_counts, "domain", "left")
    return (
        build_index_urls(shops)
        .join(outcomes, "sitemap_url", "left")
        .join(counts, "domain", "left")
        .select(
            "domain", index_state.alias("index_state"), *counts.drop("domain").columns
        )
        .fillna(0)
    )


def diff_links(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Find links that were `added` or `removed` between two crawls.

    Returns `domain, url, change_kind`. Only shops with links in both crawls are compared, so a
    failed crawl is not reported as the removal of all of a shop's links.
    """
    combined = previous.select(
        "domain", "url", lit(False).alias("is_current")
    ).unionByName(current.select("domain", "url", lit(True).alias("is_current")))
    links = materialize(
        combined.dropna()
        .groupBy("domain", "url")
        .agg(
            bool_or(~col("is_current")).alias("then"),
            bool_or("is_current").alias("now"),
        )
    )
    common_shops = (
        links.groupBy("domain")
        .agg((bool_or("then") & bool_or("now")).alias("in_both"))
        .filter("in_both")
    )
    changed_links = semi_join(
        links.filter(col("then") != col("now")), common_shops, "domain"
    )
    change_kind = when(col("now"), "added").otherwise("removed")
    return changed_links.select("domain", "url", change_kind.alias("change_kind"))


def find_unclaimed_pages(links: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find product pages whose handle has no match in the catalog.

    Returns `domain, producthandle, url, n_urls`.
    """
    pages = (
        links.filter(is_product_page(col("url")) & (col("producthandle") != ""))
        .select(*HANDLE_KEY, "url")
        .distinct()
        .groupBy(*HANDLE_KEY)
        .agg(best_url(col("url")).alias("url"), count("*").alias("n_urls"))
    )
    return anti_join(pages, catalog, *HANDLE_KEY)
