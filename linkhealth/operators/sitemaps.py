"""Extract shop links from sitemap documents.

Operators take parsed documents: `sitemap_url, outcome, entries`, with one row per URL. Only the
extracted URLs are shuffled, never the bodies, and a document is parsed once regardless of how many
indexes list it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    lit,
    posexplode,
    posexplode_outer,
    size,
    when,
)

from linkhealth.functions.arrow_batches import limit_arrow_batch_size
from linkhealth.functions.sitemap_xml import (
    PAGE_ENTRY,
    SITEMAP_ENTRY,
    extract_locations,
    sitemap_entries,
)
from linkhealth.functions.text import contains_any
from linkhealth.functions.urls import (
    sitemap_index_url,
    extract_index_domain,
    is_sitemap_index_url,
    last_segment,
)
from linkhealth.operators.skew import semi_join, anti_join, skew_join
from linkhealth.settings import SITEMAP_MARKERS
from linkhealth.sources.scratch import materialize


def parse_documents(documents: DataFrame) -> DataFrame:
    """Add parsed `entries` and an `outcome`: `failed` for a null body, else `malformed` or `ok`.

    Also limits the session's Arrow batch size, so that a worker holds only a few bodies at a time.
    """
    limit_arrow_batch_size(documents.sparkSession)
    outcome = (
        when(col("body").isNull(), "failed")
        .when(col("entries").isNull(), "malformed")
        .otherwise("ok")
    )
    parsed = documents.withColumn("entries", sitemap_entries(col("body")))
    return parsed.withColumn("outcome", outcome)


def build_index_urls(shops: DataFrame) -> DataFrame:
    """Return `domain, sitemap_url` with the sitemap index URL of each distinct, non-null domain."""
    domains = shops.select("domain").filter(col("domain").isNotNull()).distinct()
    return domains.withColumn("sitemap_url", sitemap_index_url(col("domain")))


def filter_child_sitemaps(
    df: DataFrame, markers: Sequence[str] = SITEMAP_MARKERS
) -> DataFrame:
    """Keep the rows whose `sitemap_url` points to a product or collection sitemap."""
    return df.filter(contains_any(col("sitemap_url"), markers))


def list_child_sitemaps(
    indexes: DataFrame, markers: Sequence[str] = SITEMAP_MARKERS
) -> DataFrame:
    """Return `domain, sitemap_pos, sitemap_url` for each index's product and collection sitemaps.

    Documents that are not at a shop's index URL are ignored. `sitemap_pos` is the zero-based
    position among all URLs in the index, including those that are filtered out.
    """
    sitemap_url = col("sitemap_url")
    # A plain posexplode would make Spark infer an empty-array filter that parses the body again.
    index_entries = indexes.filter(is_sitemap_index_url(sitemap_url)).select(
        extract_index_domain(sitemap_url).alias("domain"),
        posexplode_outer("entries.loc").alias("sitemap_pos", "sitemap_url"),
    )
    return filter_child_sitemaps(index_entries, markers)


def list_shop_child_sitemaps(shops: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the `list_child_sitemaps` rows for the domains in `shops`."""
    return semi_join(list_child_sitemaps(documents), shops, "domain")


def extract_page_links(documents: DataFrame) -> DataFrame:
    """`sitemap_url, link_pos, url, producthandle`: every page link of every document."""
    pages = posexplode(extract_locations(col("entries"), PAGE_ENTRY)).alias(
        "link_pos", "url"
    )
    links = documents.select("sitemap_url", pages)
    return links.withColumn("producthandle", last_segment(col("url")))


def list_links(
    child_sitemaps: DataFrame,
    documents: DataFrame,
    markers: Sequence[str] = SITEMAP_MARKERS,
) -> DataFrame:
    """`domain, sitemap_pos, link_pos, url, producthandle` for the result of `list_children`.

    Repeated links stay, and a sitemap that is listed twice gives its links twice.
    """
    links = skew_join(
        extract_page_links(filter_child_sitemaps(documents, markers)),
        child_sitemaps,
        "sitemap_url",
    )
    return links.select("domain", "sitemap_pos", "link_pos", "url", "producthandle")


def shop_links(shops: DataFrame, documents: DataFrame) -> DataFrame:
    """Crawl stored documents two levels deep, using `list_shop_child_sitemaps` and `list_links`."""
    return list_links(list_shop_child_sitemaps(shops, documents), documents)


def list_nested_links(shops: DataFrame, documents: DataFrame) -> DataFrame:
    """Return `domain, url, min_level, n_sitemaps` for page links at any depth below a shop's index.

    Runs a breadth-first search over all shops at once, one iteration per level. Each index is
    visited once per shop, so cycles terminate. The iterations follow only index-to-index edges.
    The far more numerous leaf sitemaps, which list only pages, are joined once at the end.
    """
    documents = materialize(
        documents.select(
            "sitemap_url",
            extract_locations(col("entries"), SITEMAP_ENTRY).alias("children"),
            extract_locations(col("entries"), PAGE_ENTRY).alias("pages"),
        )
    )
    edges = documents.select(
        "sitemap_url", explode(array_distinct("children")).alias("child")
    )
    pages = documents.select(
        "sitemap_url", explode(array_distinct("pages")).alias("url")
    )

    indexes = documents.filter(size("children") > 0).select(
        col("sitemap_url").alias("child")
    )
    index_edges = materialize(semi_join(edges, indexes, "child"))
    visit_key = ("domain", "sitemap_url")

    visited = frontier = roots = materialize(
        build_index_urls(shops).withColumn("level", lit(0))
    )
    while True:
        next_level = _expand_frontier(frontier, index_edges).distinct()
        frontier = materialize(anti_join(next_level, visited, *visit_key))
        if frontier.isEmpty():
            break
        visited = visited.unionByName(frontier)

    reachable = roots.unionByName(_expand_frontier(visited, edges))
    first_visits = reachable.groupBy(*visit_key).agg(F.min("level").alias("level"))
    return (
        skew_join(first_visits, pages, "sitemap_url")
        .groupBy("domain", "url")
        .agg(F.min("level").alias("min_level"), count("*").alias("n_sitemaps"))
    )


def _expand_frontier(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    return skew_join(frontier, edges, "sitemap_url").select(
        "domain", col("child").alias("sitemap_url"), (col("level") + 1).alias("level")
    )
