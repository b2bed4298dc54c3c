"""Verify published repairs by requesting their URLs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count, every, lit, when

from linkhealth.functions.statuses import visit_outcome
from linkhealth.functions.urls import HTTP_PREFIX, HTTPS_PREFIX, is_product_page
from linkhealth.operators.health import classify_links
from linkhealth.operators.repairs import select_best_repairs
from linkhealth.operators.skew import semi_join, skew_join
from linkhealth.plans import crawl
from linkhealth.sources.folders import Folder
from linkhealth.sources.lookup import filter_by_keys, bloom_prefilter
from linkhealth.sources.tables import write_if_absent
from linkhealth.sources.web import VisitableWebSource


def verify_repairs(
    published: DataFrame, products: DataFrame, web: VisitableWebSource, folder: Folder
) -> DataFrame:
    """Visit each product's best published URL, probe its crawled URLs and compare the results.

    Returns `id, url, outcome, final_status, final_url, crawled_dead, effect`. A working repair is
    `fixed` if all crawled URLs are dead and `needless` otherwise. A broken repair is `still_dead`
    or `harmful`, respectively. The effect is `unknown` if either side has no URL or on an error
    other than 404, since a shop that blocks probes may still serve the page.

    Each distinct URL is requested once, and the responses are persisted in `folder`.
    """
    repairs = write_if_absent(
        select_best_repairs(published).select("id", "url"), folder / "repairs"
    )
    visits = crawl.visit(repairs, web, folder / "visits")
    candidates = bloom_prefilter(products.select("id", "url"), repairs, "id")
    crawled = write_if_absent(semi_join(candidates, repairs, "id"), folder / "crawled")
    verdicts = (
        classify_links(crawled, crawl.probe(crawled, web, folder))
        .groupBy("id")
        .agg(every("is_broken").alias("crawled_dead"))
    )

    outcome = visit_outcome()
    crawled_dead = col("crawled_dead")
    effect = (
        when(crawled_dead.isNull() | outcome.isin("no_url", "error"), "unknown")
        .when(outcome == "ok", when(crawled_dead, "fixed").otherwise("needless"))
        .otherwise(when(crawled_dead, "still_dead").otherwise("harmful"))
    )
    return (
        skew_join(repairs, visits, "url", "left")
        .join(verdicts, "id", "left")
        .withColumns({"outcome": outcome, "effect": effect})
        .select(
            "id",
            "url",
            "outcome",
            "final_status",
            "final_url",
            "crawled_dead",
            "effect",
        )
    )


def find_soft_dead_links(
    published: DataFrame, products: DataFrame, web: VisitableWebSource, folder: Folder
) -> DataFrame:
    """Find soft 404s: product links that appear to work but redirect to a non-product page.

    Returns `origin, url, final_url, n_redirects, n_sharing` for `crawled` URLs and each product's
    best `published` URL. As with probes, crawled URLs fall back to HTTP if HTTPS fails.
    `n_sharing` counts the links with the same `final_url`, which helps identify catch-all pages.
    """

    def select_product_links(df: DataFrame, origin: str, prefix: str) -> DataFrame:
        urls = df.select("url").filter(is_product_page(col("url"))).distinct()
        return urls.select(lit(origin), "url", concat(lit(prefix), "url"))

    all_links = select_product_links(products, "crawled", HTTPS_PREFIX).union(
        select_product_links(select_best_repairs(published), "published", "")
    )
    links = write_if_absent(all_links.toDF("origin", "link", "url"), folder / "links")
    is_ok = visit_outcome() == "ok"
    visits = crawl.visit(links, web, folder / "visits")
    failed_links = filter_by_keys(
        links.filter(col("origin") == "crawled"), visits.filter(~is_ok), "url"
    )
    http_links = failed_links.withColumn("url", concat(lit(HTTP_PREFIX), "link"))
    fallbacks = write_if_absent(http_links, folder / "fallbacks")
    visits = crawl.visit(fallbacks, web, folder / "fallback_visits", known=visits)

    non_product_visits = visits.filter(is_ok & ~is_product_page(col("final_url")))
    candidates = bloom_prefilter(links.union(fallbacks), non_product_visits, "url")
    soft_dead_links = write_if_absent(
        candidates.join(non_product_visits, "url"), folder / "found"
    )
    final_url_counts = soft_dead_links.groupBy("final_url").agg(
        count("*").alias("n_sharing")
    )
    return skew_join(soft_dead_links, final_url_counts, "final_url").select(
        "origin", col("link").alias("url"), "final_url", "n_redirects", "n_sharing"
    )
