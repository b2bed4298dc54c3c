"""Match products to the links of their shop.

Only `find_all_matches` pairs every product with every link of its handle. Functions that return one
URL per product first reduce the links to the best one per handle, so a handle shared by m products
and n links costs O(m + n) rather than O(m * n).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    lit,
    min_by,
    nullif,
    when,
)

from linkhealth.functions.preference import best_url
from linkhealth.functions.urls import (
    last_segment,
    extract_page_name,
    extract_product_number,
    normalize_handle,
)
from linkhealth.operators.catalog import with_product_id
from linkhealth.operators.skew import (
    bucket_join,
    semi_join,
    anti_join,
    pair_join,
    skew_join,
)
from linkhealth.operators.substrings import find_first_link_containing
from linkhealth.settings import PREFERRED_LOCALES
from linkhealth.sources.scratch import materialize

HANDLE_KEY = ("domain", "producthandle")
PRODUCT_KEY = ("id", "domain")


def find_all_matches(catalog: DataFrame, links: DataFrame) -> DataFrame:
    """Return `id, url` for every pair of a catalog row and a link with the same domain and handle.

    Both inputs are scanned twice, so pass materialized DataFrames.
    """
    catalog, links = (df.dropna(subset=HANDLE_KEY) for df in (catalog, links))
    return pair_join(catalog, links, HANDLE_KEY).select("id", "url")


def find_best_handle_matches(
    catalog: DataFrame, links: DataFrame, locales: Sequence[str] = PREFERRED_LOCALES
) -> DataFrame:
    """Return each matched catalog row with the best `url` among its `n_links` matching links."""
    best_links = links.groupBy(*HANDLE_KEY).agg(
        best_url(col("url"), locales).alias("url"), count("*").alias("n_links")
    )
    return bucket_join(catalog, best_links, HANDLE_KEY)


def find_best_matches(
    catalog: DataFrame, links: DataFrame, locales: Sequence[str] = PREFERRED_LOCALES
) -> DataFrame:
    """Return `id, domain, url` with each matched product's best link across all its handles."""
    matches = find_best_handle_matches(catalog, filter_valid_links(links), locales)
    return matches.groupBy(*PRODUCT_KEY).agg(best_url(col("url"), locales).alias("url"))


def filter_valid_links(links: DataFrame) -> DataFrame:
    """Keep links with a non-null `domain` and `url`."""
    return links.filter(col("domain").isNotNull() & col("url").isNotNull())


def find_unmatched_products(catalog: DataFrame, links: DataFrame) -> DataFrame:
    """Return the catalog rows of products with no handle matching a link in their shop."""
    return anti_join(catalog, semi_join(catalog, links, *HANDLE_KEY), *PRODUCT_KEY)


def find_normalized_matches(catalog: DataFrame, links: DataFrame) -> DataFrame:
    """Return `id, domain, url, recovered` for the best matches on normalized handles.

    A link's handle is re-extracted from its URL, without query, fragment, trailing slashes or
    percent escapes. `recovered` flags the products that exact matching would have missed.
    """
    normalized_links = (
        links.withColumn("tidy", normalize_handle(extract_page_name(col("url"))))
        .groupBy("domain", "tidy")
        .agg(best_url(col("url")).alias("url"))
    )
    exact_handles = (
        links.select(*HANDLE_KEY).distinct().withColumn("is_exact", lit(True))
    )
    handles = catalog.withColumn(
        "tidy", nullif(normalize_handle(col("producthandle")), lit(""))
    )
    handles = skew_join(handles, normalized_links, ["domain", "tidy"], "left")
    return (
        skew_join(handles, exact_handles, HANDLE_KEY, "left")
        .groupBy(*PRODUCT_KEY)
        .agg(
            best_url(col("url")).alias("url"),
            (count("is_exact") == 0).alias("recovered"),
        )
        .filter(col("url").isNotNull())
    )


def substring_keys() -> list[Column]:
    """Return a product's search keys: its handle, its number and the last segment of `old_url`."""
    return [
        col("producthandle"),
        extract_product_number(col("id")),
        last_segment(col("old_url")),
    ]


def find_substring_matches(
    products: DataFrame, observations: DataFrame, links: DataFrame
) -> DataFrame:
    """Return `id, domain, old_url, producthandle, url` with the first link containing any key.

    All `substring_keys` have equal priority, and an empty key matches every link. `url` is null
    if nothing matches. Shops without links produce no rows.
    """
    links = filter_valid_links(links)
    listings = products.select("id", "domain", col("url").alias("old_url")).distinct()
    handles = with_product_id(observations).select("id", "producthandle").distinct()
    candidates = skew_join(semi_join(listings, links, "domain"), handles, "id")
    return _find_first_matches(
        candidates.withColumn("key", explode(array_distinct(array(*substring_keys())))),
        links,
        ["id", "domain", "old_url", "producthandle"],
    )


def find_tiered_matches(
    products: DataFrame, catalog: DataFrame, links: DataFrame
) -> DataFrame:
    """Return `id, domain, tier, url` for each catalog product of a shop that has links.

    The tier is `handle` for an exact match, else `substring` for the first link that contains a
    non-empty key of the product, else `none`.
    """
    links = filter_valid_links(links)
    catalog = materialize(semi_join(catalog, links, "domain"))
    exact_matches = materialize(
        find_best_matches(catalog.filter(col("producthandle") != ""), links)
    )

    def explode_keys(df: DataFrame, *keys: Column) -> DataFrame:
        non_empty = (nullif(key, lit("")) for key in keys)
        return df.select(*PRODUCT_KEY, explode(array(*non_empty)).alias("key"))

    keys = explode_keys(
        catalog, col("producthandle"), extract_product_number(col("id"))
    ).unionByName(
        explode_keys(
            semi_join(products, catalog, *PRODUCT_KEY), last_segment(col("url"))
        )
    )
    fallback = _find_first_matches(
        anti_join(keys, exact_matches, *PRODUCT_KEY), links, PRODUCT_KEY
    )
    fallback_tier = when(col("url").isNotNull(), "substring").otherwise("none")
    return (
        exact_matches.withColumn("tier", lit("handle"))
        .unionByName(fallback.withColumn("tier", fallback_tier))
        .select(*PRODUCT_KEY, "tier", "url")
    )


def _find_first_matches(
    keys: DataFrame, links: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """For each group, return the `url` of the first link containing any of its keys, or null."""
    keys = materialize(keys)
    return (
        skew_join(
            keys, find_first_link_containing(keys, links), ["domain", "key"], "left"
        )
        .groupBy(*group_cols)
        .agg(min_by("url", "link_no").alias("url"))
    )
