"""Combine several matching methods to suggest one new URL per product."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from linkhealth.functions.preference import url_preference
from linkhealth.operators.matching import find_best_matches, find_normalized_matches
from linkhealth.operators.redirects import find_moved_products, resolve_chains
from linkhealth.operators.similar_handles import find_similar_matches
from linkhealth.operators.skew import anti_join, top_k
from linkhealth.sources.scratch import materialize

# Most reliable first. A permanent redirect is authoritative because the shop itself declares it.
METHODS = ("redirect", "handle", "normalized", "similar")


def suggest_urls(
    products: DataFrame, catalog: DataFrame, links: DataFrame, hops: DataFrame
) -> DataFrame:
    """Return `id, method, url` with each product's best URL from the first of `METHODS` to match.

    Empty handles are excluded from handle matching. The expensive fuzzy match runs only on
    products that the other methods left unmatched.
    """
    catalog = materialize(catalog.filter(col("producthandle") != ""))
    high_confidence_matches = materialize(
        _tag_with_method(
            "redirect", find_moved_products(products, resolve_chains(hops))
        )
        .unionByName(_tag_with_method("handle", find_best_matches(catalog, links)))
        .unionByName(
            _tag_with_method("normalized", find_normalized_matches(catalog, links))
        )
    )
    fuzzy_matches = _tag_with_method(
        "similar",
        find_similar_matches(anti_join(catalog, high_confidence_matches, "id"), links),
    )
    method_rank = array_position(lit(list(METHODS)), col("method"))
    best_matches = top_k(
        high_confidence_matches.unionByName(fuzzy_matches),
        ["id"],
        [method_rank, url_preference(col("url"))],
        1,
    )
    return best_matches.drop("place")


def _tag_with_method(method: str, matches: DataFrame) -> DataFrame:
    return matches.select("id", lit(method).alias("method"), "url")
