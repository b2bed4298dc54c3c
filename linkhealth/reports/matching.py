"""Quality reports for the matching rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    inline,
    lit,
    nullif,
    struct,
    try_divide,
)

from linkhealth.functions.preference import locale_token
from linkhealth.functions.text import contains_any
from linkhealth.functions.urls import (
    is_shop_url,
    is_product_page,
    last_segment,
    extract_page_name,
    normalize_handle,
)
from linkhealth.operators.matching import find_best_matches, substring_keys
from linkhealth.operators.similar_handles import MIN_SIMILARITY, handle_similarity


def find_suspect_matches(catalog: DataFrame, links: DataFrame) -> DataFrame:
    """Return `id, domain, url` for best matches that fail a quality check, with a flag per check.

    `accidental_locale`: the locale token is not a full path segment, as in `green-usb`.
    `not_product`: the URL is not a product page. `other_host`: the URL is not on the shop's domain.
    """
    url = col("url")
    locale_segment = concat(lit("/"), locale_token(url), lit("/"))
    quality_flags = {
        "accidental_locale": coalesce(~url.contains(locale_segment), lit(False)),
        "not_product": ~is_product_page(url),
        "other_host": ~is_shop_url(url, col("domain")),
    }
    return (
        find_best_matches(catalog, links)
        .withColumns(quality_flags)
        .filter(greatest(*quality_flags))
    )


def evaluate_match_rules(labelled_pairs: DataFrame) -> DataFrame:
    """Evaluate each matching rule against the labelled pairs.

    Returns `rule_name, n_accepted, n_correct, precision, recall`. Precision and recall are null
    when their denominator is zero.
    """
    handle = col("producthandle")
    link = col("link_url")
    is_true_match = col("same_product")
    rules = {
        "handle": handle == last_segment(link),
        "normalized": nullif(normalize_handle(handle), lit(""))
        == normalize_handle(extract_page_name(link)),
        "similar": handle_similarity(handle, last_segment(link)) >= MIN_SIMILARITY,
        "substring": contains_any(link, substring_keys()),
    }

    def compute_metrics(rule: str) -> Column:
        n_accepted = count_if(rule)
        n_correct = count_if(col(rule) & is_true_match)
        return struct(
            lit(rule).alias("rule_name"),
            n_accepted.alias("n_accepted"),
            n_correct.alias("n_correct"),
            try_divide(n_correct, n_accepted).alias("precision"),
            try_divide(n_correct, count_if(is_true_match)).alias("recall"),
        )

    return (
        labelled_pairs.filter(is_true_match.isNotNull())
        .withColumns(rules)
        .agg(array(*map(compute_metrics, rules)).alias("tallies"))
        .select(inline("tallies"))
    )
