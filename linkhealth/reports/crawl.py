"""Shop and product reports derived from crawl data only."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    struct,
    when,
    xxhash64,
)

from linkhealth.functions.dates import on_or_after, lookback_end_dates, utc_date
from linkhealth.functions.statuses import at_least_half
from linkhealth.operators.catalog import filter_complete_observations, with_product_id
from linkhealth.operators.mirrors import distinct_shop_handles
from linkhealth.settings import LOOKBACK_DAYS

# A sketch with 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
_SKETCH_BITS = 14


def reconcile_products(
    products: DataFrame, observations: DataFrame, recent_since: date
) -> DataFrame:
    """Reconcile the product list with the observations for each `domain`.

    Counts products as `n_both`, `n_listed_only` or `n_observed_only`. `n_not_recent` counts those
    in both sources not observed since `recent_since`. `last_crawl` is the latest observation time.
    """
    listed = products.select("domain", "id", lit(True).alias("is_listing")).dropna()
    observed = with_product_id(observations).select(
        "domain", "id", lit(False).alias("is_listing"), "createdat"
    )
    is_listed = col("is_listed")
    is_observed = col("is_observed")
    is_recent = coalesce(on_or_after(col("last_seen"), recent_since), lit(False))
    return (
        listed.unionByName(observed, allowMissingColumns=True)
        .groupBy("domain", "id")
        .agg(
            bool_or("is_listing").alias("is_listed"),
            bool_or(~col("is_listing")).alias("is_observed"),
            F.max("createdat").alias("last_seen"),
        )
        .groupBy("domain")
        .agg(
            count_if(is_listed & is_observed).alias("n_both"),
            count_if(~is_observed).alias("n_listed_only"),
            count_if(~is_listed).alias("n_observed_only"),
            count_if(is_listed & is_observed & ~is_recent).alias("n_not_recent"),
            F.max("last_seen").alias("last_crawl"),
        )
    )


def detect_rename_waves(observations: DataFrame) -> DataFrame:
    """Find days on which at least half of a shop's comparable products changed handle.

    Returns `domain, crawl_date, n_comparable, n_renamed`. A product is comparable if it was
    observed on an earlier day. Observations are first deduplicated to one per product and day,
    which bounds each window partition by the number of days.
    """
    daily_handles = (
        filter_complete_observations(observations)
        .groupBy("domain", "productid", utc_date(col("createdat")).alias("crawl_date"))
        .agg(
            F.max(struct("createdat", "producthandle"))["producthandle"].alias("handle")
        )
    )
    previous_handle = lag("handle").over(
        Window.partitionBy("domain", "productid").orderBy("crawl_date")
    )
    return (
        daily_handles.withColumn("before", previous_handle)
        .filter(col("before").isNotNull())
        .groupBy("domain", "crawl_date")
        .agg(
            count("*").alias("n_comparable"),
            count_if(col("handle") != col("before")).alias("n_renamed"),
        )
        .filter(at_least_half(col("n_renamed"), col("n_comparable")))
    )


def build_daily_summaries(observations: DataFrame) -> DataFrame:
    """Aggregate to one bounded-size row per UTC `day`, with `n_rows` and HyperLogLog sketches."""
    handle_hash = when(
        col("producthandle").isNotNull(), xxhash64("domain", "producthandle")
    )
    sketch_keys = {
        "shops": xxhash64("domain"),
        "products": xxhash64("domain", "productid"),
        "handles": handle_hash,
    }
    return (
        observations.dropna(subset=["domain", "productid", "createdat"])
        .groupBy(utc_date(col("createdat")).alias("day"))
        .agg(
            count("*").alias("n_rows"),
            *(
                hll_sketch_agg(key, _SKETCH_BITS).alias(name)
                for name, key in sketch_keys.items()
            ),
        )
    )


def estimate_period_counts(
    summaries: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Estimate distinct counts over the lookback window ending on each day in `summaries`.

    Returns `enddate, n_rows, n_shops, n_products, n_handles`.
    """
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(f"n_{name}")
        for name in ("shops", "products", "handles")
    )
    return (
        summaries.withColumn(
            "enddate", explode(lookback_end_dates(col("day"), lookback_days))
        )
        .groupBy("enddate")
        .agg(
            F.max("day").alias("last_day"), F.sum("n_rows").alias("n_rows"), *estimates
        )
        .filter(col("last_day") == col("enddate"))
        .drop("last_day")
    )


def find_common_handles(
    observations: DataFrame, min_share: float = 0.005, min_shops: int = 3
) -> DataFrame:
    """Find handles used by at least `min_share` of all shops and by at least `min_shops` shops.

    Returns `producthandle, n_shops` with exact counts. Nearly every handle belongs to a single
    shop, so a sketch per handle would shuffle more data than the distinct shop-handle pairs.
    """
    shop_handles = distinct_shop_handles(observations)
    threshold = greatest(count_distinct("domain") * min_share, lit(min_shops))
    return (
        shop_handles.groupBy("producthandle")
        .agg(count("*").alias("n_shops"))
        .filter(col("n_shops") >= shop_handles.agg(threshold).scalar())
    )
