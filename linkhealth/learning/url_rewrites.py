"""Learn per-shop product URL rewrite rules from previously repaired products.

A rule builds a URL as `prefix + stem + suffix`, where the stem is the product's latest
handle, the handle in its crawled URL, or its product number.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    desc,
    format_string,
    left,
    length,
    lit,
    split_part,
    struct,
)

from linkhealth.functions.preference import url_preference
from linkhealth.functions.text import percent_encode
from linkhealth.functions.urls import (
    extract_page_name,
    extract_product_number,
    normalize_handle,
)
from linkhealth.operators.catalog import with_product_id
from linkhealth.operators.matching import PRODUCT_KEY
from linkhealth.operators.repairs import select_best_repairs
from linkhealth.operators.skew import semi_join, anti_join, skew_join, top_k
from linkhealth.sources.scratch import materialize

# Minimum number of repairs a rule must reproduce, to avoid learning from a coincidental match.
MIN_SUPPORT = 2


def extract_product_stems(products: DataFrame, observations: DataFrame) -> DataFrame:
    """Return each product's candidate URL stems as `id, domain, stem_kind, stem`."""
    latest_handles = (
        with_product_id(observations)
        .filter(normalize_handle(col("producthandle")) != "")
        .groupBy("id")
        .agg(
            F.max(struct("createdat", "producthandle"))["producthandle"].alias("handle")
        )
    )
    valid_products = products.dropna(subset=PRODUCT_KEY)
    product_urls = valid_products.groupBy(*PRODUCT_KEY).agg(F.max("url").alias("url"))
    stem_exprs = {
        "current_handle": _handle_to_stem(col("handle")),
        "old_handle": _handle_to_stem(extract_page_name(col("url"))),
        "product_number": extract_product_number(col("id")),
    }
    return (
        skew_join(product_urls, latest_handles, "id", "left")
        .withColumns(stem_exprs)
        .unpivot(list(PRODUCT_KEY), list(stem_exprs), "stem_kind", "stem")
        .filter(col("stem") != "")
    )


def learn_rules(stems: DataFrame, repairs: DataFrame) -> DataFrame:
    """Return each shop's best rule as `domain, stem_kind, prefix, suffix, support, confidence`.

    `repairs` must have one `url` per `id`. `support` is the number of repairs the rule reproduces,
    and `confidence` is that number as a fraction of the shop's repairs.
    """
    examples = skew_join(stems, repairs.select("id", "url"), "id")
    url, stem = col("url"), col("stem")
    suffix = split_part(url, stem, lit(-1))
    prefix = left(url, length(url) - length(stem) - length(suffix))
    rules = (
        examples.filter(url.contains(stem))
        .groupBy("domain", "stem_kind", prefix.alias("prefix"), suffix.alias("suffix"))
        .agg(count("*").alias("support"))
        .filter(col("support") >= MIN_SUPPORT)
    )
    rank_order = [
        desc("support"),
        col("stem_kind"),
        url_preference(col("prefix")),
        col("suffix"),
    ]
    repair_counts = examples.groupBy("domain").agg(
        count_distinct("id").alias("n_repairs")
    )
    return (
        top_k(rules, ["domain"], rank_order, 1)
        .join(repair_counts, "domain")
        .withColumn("confidence", col("support") / col("n_repairs"))
        .drop("place", "n_repairs")
    )


def apply_rules(stems: DataFrame, rules: DataFrame) -> DataFrame:
    """Build a URL for each product that has the kind of stem its shop's rule requires.

    Returns `id, domain, url, rule, support, confidence`.
    """
    return skew_join(stems, rules, ["domain", "stem_kind"]).select(
        *PRODUCT_KEY,
        concat("prefix", "stem", "suffix").alias("url"),
        format_string("%s{%s}%s", "prefix", "stem_kind", "suffix").alias("rule"),
        "support",
        "confidence",
    )


def propose_urls(
    products: DataFrame, observations: DataFrame, published: DataFrame, links: DataFrame
) -> DataFrame:
    """Apply the rules learned from `published` to unrepaired products with no matching link.

    The proposed URLs are unverified and must be probed before they are published.
    """
    stems = materialize(extract_product_stems(products, observations))
    repairs = materialize(select_best_repairs(published).filter(col("url").isNotNull()))
    link_stems = links.select(
        "domain", _handle_to_stem(extract_page_name(col("url"))).alias("stem")
    )
    unrepaired = anti_join(stems, repairs, "id")
    unmatched = anti_join(
        unrepaired, semi_join(stems, link_stems, "domain", "stem"), *PRODUCT_KEY
    )
    return apply_rules(unmatched, learn_rules(stems, repairs))


def _handle_to_stem(handle: Column) -> Column:
    """Normalize and percent-encode a handle for use in a URL."""
    return percent_encode(normalize_handle(handle))
