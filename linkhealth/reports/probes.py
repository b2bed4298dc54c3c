"""Reports on the accuracy of sampled verdicts and on probe history."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lead,
    lit,
    max_by,
    nullifzero,
    percentile_approx,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from linkhealth.functions.dates import utc_date
from linkhealth.functions.statuses import (
    at_least_half,
    is_dead,
    needs_fallback,
    probe_outcome,
    request_count,
)
from linkhealth.operators.health import (
    classify_links,
    compute_daily_verdicts,
    distinct_urls,
    draw_sample,
)
from linkhealth.operators.skew import semi_join, skew_join
from linkhealth.sources.scratch import materialize

SAMPLE_SIZES = (1, 3, 5, 10, 20, 50)
PROBE_BUDGET = 20_000

_LATENCY_PERCENTILES = (50, 95, 99)

# The relative rank error of `percentile_approx` is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def compute_shop_census(products: DataFrame, probes: DataFrame) -> DataFrame:
    """Compute dead-link statistics per shop over all crawled rows.

    Returns `domain, n_rows, n_probed, n_dead, dead_share, census_flag`. `dead_share` and
    `census_flag` are null for shops with no probed URLs.
    """
    product_urls = products.select("domain", "url").filter(col("domain").isNotNull())
    n_probed = nullifzero("n_probed")
    n_dead = col("n_dead")
    return (
        skew_join(
            product_urls,
            probes.select("url", is_dead().alias("is_broken")),
            "url",
            "left",
        )
        .groupBy("domain")
        .agg(
            count("*").alias("n_rows"),
            count("is_broken").alias("n_probed"),
            count_if("is_broken").alias("n_dead"),
        )
        .withColumns(
            {
                "dead_share": n_dead / n_probed,
                "census_flag": at_least_half(n_dead, n_probed),
            }
        )
    )


def compare_with_sample(shop_census: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add each shop's sampled verdict to the census as `sample_flag`, null if it has none."""
    sample_flags = verdicts.select("domain", col("needs_repair").alias("sample_flag"))
    return shop_census.join(sample_flags, "domain", "left")


def accuracy_by_sample_size(
    products: DataFrame,
    shops: DataFrame,
    probes: DataFrame,
    seed: str,
    sizes: Sequence[int] = SAMPLE_SIZES,
) -> DataFrame:
    """Compute a confusion matrix and request count for each `sample_size`.

    Sampled verdicts for `shops` are scored using the census as ground truth. Returns
    `n_hit, n_false_alarm, n_missed, n_clear, n_requests`. Smaller samples are prefixes of larger
    ones, so the data is sampled only once.
    """
    labels = (
        compute_shop_census(products, probes).select("domain", "census_flag").dropna()
    )
    labels = materialize(semi_join(labels, shops, "domain"))
    sampled_links = classify_links(
        draw_sample(products, labels, seed, max(sizes)), probes
    )

    def aggregate_sample(size: int) -> Column:
        in_sample = col("place") <= size
        n_sampled = count_if(in_sample)
        n_dead = count_if(in_sample & col("is_broken"))
        return struct(
            ((n_sampled > 0) & at_least_half(n_dead, n_sampled)).alias("flag"),
            F.sum(when(in_sample, request_count())).alias("n_requests"),
        ).alias(f"sample_{size}")

    def compute_metrics(size: int) -> Column:
        sample = col(f"sample_{size}")
        actual = col("census_flag")
        predicted = coalesce(sample["flag"], lit(False))
        return struct(
            lit(size).alias("sample_size"),
            count_if(predicted & actual).alias("n_hit"),
            count_if(predicted & ~actual).alias("n_false_alarm"),
            count_if(~predicted & actual).alias("n_missed"),
            count_if(~predicted & ~actual).alias("n_clear"),
            zeroifnull(F.sum(sample["n_requests"])).alias("n_requests"),
        )

    samples = sampled_links.groupBy("domain").agg(*map(aggregate_sample, sizes))
    return (
        labels.join(samples, "domain", "left")
        .agg(array(*map(compute_metrics, sizes)).alias("tallies"))
        .select(inline("tallies"))
    )


def estimate_dead_share(
    products: DataFrame, probes: DataFrame, seed: str, budget: int = PROBE_BUDGET
) -> DataFrame:
    """Estimate the share of dead URLs from a uniform sample of `budget` distinct URLs.

    Returns one row of `n_urls, n_drawn, dead_share`. The sample consists of the URLs with the
    smallest hashes. Only hashes below a threshold are sorted, and the threshold leaves a margin of
    more than ten standard deviations.
    """
    urls = distinct_urls(products)
    n_urls = urls.count()
    normalized_hash = xxhash64(lit(seed), "url") / 2.0**64 + 0.5
    candidates = urls.filter(
        normalized_hash * n_urls <= budget + 10 * math.sqrt(budget) + 100
    )
    sampled_urls = materialize(candidates.orderBy(normalized_hash, "url").limit(budget))
    return classify_links(sampled_urls, probes).agg(
        lit(n_urls).cast("long").alias("n_urls"),
        lit(sampled_urls.count()).cast("long").alias("n_drawn"),
        try_divide(count_if("is_broken"), count("*")).alias("dead_share"),
    )


def outcome_breakdown(probe_log: DataFrame) -> DataFrame:
    """Count probes and shops by run date and outcome.

    Returns `run_date, outcome, n_probes, n_shops, probe_share`. Rows with a null grouping key hold
    the totals.
    """
    probes = probe_log.select(
        "probe_id",
        "domain",
        utc_date(col("probedat")).alias("run_date"),
        probe_outcome().alias("outcome"),
    ).distinct()
    run_total = F.max("n_probes").over(Window.partitionBy("run_date"))
    return (
        probes.groupBy("run_date", "outcome", "domain")
        .count()
        .cube("run_date", "outcome")
        .agg(
            F.sum("count").alias("n_probes"), count_distinct("domain").alias("n_shops")
        )
        .withColumn("probe_share", col("n_probes") / run_total)
    )


def find_outage_periods(probe_log: DataFrame) -> DataFrame:
    """Group each shop's consecutive flagged checks into outage periods.

    Returns `domain, first_date, last_date, n_checks, recovered_on`. The window functions process
    one row per shop and day, regardless of the number of probes.
    """
    domain_window = Window.partitionBy("domain").orderBy("run_date")
    return (
        compute_daily_verdicts(probe_log)
        .withColumns(
            {
                "healthy_so_far": count_if(~col("needs_repair")).over(domain_window),
                "next_check": lead("run_date").over(domain_window),
            }
        )
        .filter("needs_repair")
        .groupBy("domain", "healthy_so_far")
        .agg(
            F.min("run_date").alias("first_date"),
            F.max("run_date").alias("last_date"),
            count("*").alias("n_checks"),
            max_by("next_check", "run_date").alias("recovered_on"),
        )
        .drop("healthy_so_far")
    )


def latency_percentiles(probe_log: DataFrame) -> DataFrame:
    """Compute approximate latency percentiles for probes with a recorded duration.

    Returns `run_date, used_fallback, n_probes, p50_ms, p95_ms, p99_ms, max_ms`.
    """
    probes = probe_log.filter(col("elapsed_ms").isNotNull()).select(
        "probe_id",
        "elapsed_ms",
        utc_date(col("probedat")).alias("run_date"),
        needs_fallback().alias("used_fallback"),
    )
    quantiles = [percent / 100 for percent in _LATENCY_PERCENTILES]
    values = percentile_approx("elapsed_ms", quantiles, _PERCENTILE_ACCURACY)
    return (
        probes.distinct()
        .groupBy("run_date", "used_fallback")
        .agg(
            count("*").alias("n_probes"),
            *(
                values[i].alias(f"p{percent}_ms")
                for i, percent in enumerate(_LATENCY_PERCENTILES)
            ),
            F.max("elapsed_ms").alias("max_ms"),
        )
    )
