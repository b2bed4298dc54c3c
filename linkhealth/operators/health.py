"""Detect broken shops by sampling their links, classifying the probes and aggregating the votes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count, count_if, lit, md5, when

from linkhealth.functions.dates import utc_date
from linkhealth.functions.statuses import (
    at_least_half,
    is_dead,
    needs_fallback,
    request_count,
)
from linkhealth.functions.urls import HTTP_PREFIX, HTTPS_PREFIX
from linkhealth.operators.skew import skew_join, top_k


def draw_sample(
    products: DataFrame, shops: DataFrame, seed: str, size: int
) -> DataFrame:
    """Sample up to `size` rows per domain in `shops`, returning `url, domain, place`.

    Rows are ordered by a hash of seed and URL rather than `rand()`, so the sample is deterministic
    across task retries, repartitioning and reruns. Duplicate rows get separate ranks.
    """
    sample_hash = md5(concat(lit(seed), "url"))
    order_by = [sample_hash.asc_nulls_last(), col("url").asc_nulls_last()]
    sample = top_k(products.select("url", "domain"), ["domain"], order_by, size)
    # Both sides now have few rows per shop, so a plain join can reuse their partitioning.
    domains = shops.select("domain").distinct()
    return sample.join(domains, "domain").select(sample.columns)


def distinct_urls(df: DataFrame) -> DataFrame:
    """Return the distinct non-null `url` values to probe."""
    return df.select("url").filter(col("url").isNotNull()).distinct()


def enrich_probes(probes: DataFrame) -> DataFrame:
    """Add `n_requests`, the `last_request` URL and the `is_broken` flag."""
    last_prefix = when(needs_fallback(), HTTP_PREFIX).otherwise(HTTPS_PREFIX)
    return probes.withColumns(
        {
            "n_requests": request_count(),
            "last_request": concat(last_prefix, "url"),
            "is_broken": is_dead(),
        }
    )


def classify_links(links: DataFrame, probes: DataFrame) -> DataFrame:
    """Inner join links to their probe statuses on `url` and add `is_broken`."""
    return skew_join(links, probes, "url").withColumn("is_broken", is_dead())


def count_votes(votes: DataFrame, *keys: str) -> DataFrame:
    """Aggregate votes by `keys` into `n_sampled`, `n_broken` and the `needs_repair` flag."""
    return (
        votes.groupBy(*keys)
        .agg(count("*").alias("n_sampled"), count_if("is_broken").alias("n_broken"))
        .withColumn("needs_repair", at_least_half(col("n_broken"), col("n_sampled")))
    )


def compute_shop_verdicts(sample: DataFrame, probes: DataFrame) -> DataFrame:
    """Compute the verdict for each domain with at least one probed row in the sample."""
    return count_votes(classify_links(sample, probes), "domain")


def flagged_shops(verdicts: DataFrame) -> DataFrame:
    """Return the `domain` of each shop that needs repair."""
    return verdicts.filter("needs_repair").select("domain")


def extract_votes(probe_log: DataFrame) -> DataFrame:
    """Return deduplicated `probe_id, domain, run_date, is_broken` rows. Supports streaming."""
    return probe_log.select(
        "probe_id",
        "domain",
        utc_date(col("probedat")).alias("run_date"),
        is_dead().alias("is_broken"),
    ).distinct()


def compute_daily_verdicts(probe_log: DataFrame) -> DataFrame:
    """Compute the verdict per domain and `run_date` in the probe log. Supports streaming."""
    return count_votes(extract_votes(probe_log), "domain", "run_date")
