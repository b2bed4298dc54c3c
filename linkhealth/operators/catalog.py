"""Build and update the catalog of handles observed for each known product."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    repeat,
    sort_array,
    struct,
    transform,
    when,
)

from linkhealth import schemas
from linkhealth.functions.dates import on_or_after
from linkhealth.functions.urls import product_id
from linkhealth.operators.skew import (
    MAX_SORT_GROUP_ROWS,
    semi_join,
    build_hot_key_filter,
    skew_join,
)

CATALOG_KEY = ("id", "producthandle", "domain")

_HANDLE_SEPARATOR = ", "


def with_product_id(observations: DataFrame) -> DataFrame:
    """Add `id` to the observations, dropping rows with a null domain or product number."""
    domain = col("domain")
    product_number = col("productid")
    valid_observations = observations.filter(
        domain.isNotNull() & product_number.isNotNull()
    )
    return valid_observations.withColumn("id", product_id(domain, product_number))


def filter_complete_observations(observations: DataFrame) -> DataFrame:
    """Keep observations with a non-null domain, product number, handle and timestamp."""
    return observations.select(*schemas.OBSERVATIONS.names).dropna()


def build_catalog(
    products: DataFrame, observations: DataFrame, seen_after: date | None = None
) -> DataFrame:
    """Return the distinct `id, producthandle, domain` rows of observed products.

    The domain comes from the product list, not from the id. Null and empty handles are kept. With
    `seen_after`, only observations from later UTC days are included. Batch inputs are scanned
    several times, so pass materialized DataFrames.
    """
    if seen_after is not None:
        next_day = seen_after + timedelta(days=1)
        observations = observations.filter(on_or_after(col("createdat"), next_day))
    handles = with_product_id(observations).select("id", "producthandle")
    listings = products.select("id", "domain").filter(isnotnull("id"))
    if handles.isStreaming or listings.isStreaming:
        return _build_catalog_by_join(handles, listings)
    is_hot = build_hot_key_filter(
        _union_handles_and_listings(handles, listings), ["id"], MAX_SORT_GROUP_ROWS
    )
    if is_hot is None:
        return _build_catalog_by_grouping(handles, listings)
    hot_rows = _build_catalog_by_join(handles.filter(is_hot), listings.filter(is_hot))
    return _build_catalog_by_grouping(
        handles.filter(~is_hot), listings.filter(~is_hot)
    ).union(hot_rows)


def _build_catalog_by_join(handles: DataFrame, listings: DataFrame) -> DataFrame:
    """Build the catalog with two shuffles per side, allowing a product to span several tasks."""
    return skew_join(handles.distinct(), listings.distinct(), "id").select(*CATALOG_KEY)


def _build_catalog_by_grouping(handles: DataFrame, listings: DataFrame) -> DataFrame:
    """Build the catalog with a single shuffle that sends all rows of a product to one task.

    Range partitioning by id keeps a shop's rows adjacent, so they compress far better than with
    hash partitioning.
    """
    entry = struct("text")
    is_listing = col("is_listing")
    return (
        _union_handles_and_listings(handles, listings)
        .repartitionByRange("id")
        .distinct()
        .groupBy("id")
        .agg(
            collect_list(when(~is_listing, entry))["text"].alias("handles"),
            collect_list(when(is_listing, entry))["text"].alias("domains"),
        )
        .withColumn("producthandle", explode("handles"))
        .withColumn("domain", explode("domains"))
        .select(*CATALOG_KEY)
    )


def _union_handles_and_listings(handles: DataFrame, listings: DataFrame) -> DataFrame:
    """Union observed handles and listing domains into `id, text, is_listing` rows."""
    handle_rows = handles.select("id", "producthandle", lit(False))
    listing_rows = listings.select("id", "domain", lit(True))
    return handle_rows.union(listing_rows).toDF("id", "text", "is_listing")


def get_observed_products(products: DataFrame, observations: DataFrame) -> DataFrame:
    """Return `id, domain` of observed products. This is cheaper than building the catalog."""
    return semi_join(
        products.select("id", "domain"), with_product_id(observations), "id"
    )


def merge_catalog_load(
    catalog: DataFrame, products: DataFrame, observations: DataFrame, load_no: int
) -> DataFrame:
    """Upsert one load of observations into a catalog that tracks timestamps and load numbers.

    Besides `CATALOG_KEY`, the catalog has `first_seen, last_seen, first_load, last_load`. All
    four are min or max aggregates, so the merge is idempotent.
    """
    observed_handles = (
        with_product_id(observations)
        .groupBy("id", "producthandle")
        .agg(
            F.min("createdat").alias("first_seen"),
            F.max("createdat").alias("last_seen"),
        )
        .withColumns({"first_load": lit(load_no), "last_load": lit(load_no)})
    )
    updates = skew_join(
        observed_handles, products.select("id", "domain").distinct(), "id"
    )
    return (
        catalog.unionByName(updates)
        .groupBy(*CATALOG_KEY)
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )
    )


def describe_catalog_load(catalog: DataFrame, load_no: int) -> DataFrame:
    """Label each catalog row `inserted`, `updated` or `unchanged` by the latest load."""
    change_kind = (
        when(col("first_load") == load_no, "inserted")
        .when(col("last_load") == load_no, "updated")
        .otherwise("unchanged")
    )
    return catalog.select(
        *CATALOG_KEY, "first_seen", "last_seen", change_kind.alias("change_kind")
    )


def list_recent_handles(
    products: DataFrame, observations: DataFrame, links: DataFrame, since: date
) -> DataFrame:
    """Return `id, producthandles, domain` with the handles observed on or after `since`.

    Handles are sorted and concatenated, one per observation. Only listed products of shops that
    have links are included. Duplicates are shuffled as counts and expanded only in the final string.
    """
    recent = with_product_id(observations.filter(on_or_after(col("createdat"), since)))
    handle_counts = recent.groupBy("id", "domain", "producthandle").agg(
        count("*").alias("times")
    )
    eligible_counts = semi_join(handle_counts, links, "domain")

    def repeat_handle(entry: Column) -> Column:
        handle = entry["producthandle"]
        suffix = concat(lit(_HANDLE_SEPARATOR), handle)
        return concat(handle, repeat(suffix, (entry["times"] - 1).cast("int")))

    entries = sort_array(collect_list(struct("producthandle", "times")))
    return (
        eligible_counts.groupBy("id", "domain")
        .agg(
            array_join(transform(entries, repeat_handle), _HANDLE_SEPARATOR).alias(
                "producthandles"
            )
        )
        .join(products.select("id", "domain").distinct(), ["id", "domain"])
        .select("id", "producthandles", "domain")
        .orderBy("id", "domain")
    )
