"""Per-key time series operators that avoid sorting a key's full history in a single task.

They run in two stages. The first processes one minute of one key, so its distinct timestamps are
bounded by the number of microseconds in a minute. The second processes at most two rows per
minute and key, so its size depends on the time range rather than the data volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lag,
    lead,
    max_by,
    row_number,
    unix_seconds,
    when,
)

from linkhealth.operators.catalog import filter_complete_observations
from linkhealth.operators.skew import (
    MAX_SORT_GROUP_ROWS,
    semi_join,
    anti_join,
    find_hot_keys,
)
from linkhealth.sources.scratch import materialize

_PRODUCT_KEY = ("domain", "productid")


def _epoch_minute(timestamp_col: str) -> Column:
    return floor(unix_seconds(timestamp_col) / 60)


def with_latest_mark(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `marked_at`, the key's latest marked timestamp at or before each row (as-of lookup).

    `events` must contain the key columns, `at` and `is_marked`, with one row per key and timestamp.
    """
    minute_keys = [*keys, "_minute"]
    events = events.filter(col("at").isNotNull()).withColumn(
        "_minute", _epoch_minute("at")
    )
    latest_mark = F.max(when(col("is_marked"), col("at")))
    preceding_window = Window.partitionBy(*keys).orderBy("_minute")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_marks = (
        events.groupBy(*minute_keys)
        .agg(latest_mark.alias("_carried"))
        .withColumn("_carried", F.max("_carried").over(preceding_window))
    )
    latest_in_minute = latest_mark.over(Window.partitionBy(*minute_keys).orderBy("at"))
    return (
        events.join(previous_marks, minute_keys)
        .withColumn("marked_at", coalesce(latest_in_minute, "_carried"))
        .drop("_minute", "_carried")
    )


def build_handle_versions(
    observations: DataFrame, max_sort_rows: int = MAX_SORT_GROUP_ROWS
) -> DataFrame:
    """Build each product's handle history as numbered, contiguous validity intervals (SCD Type 2).

    Returns `domain, productid, version_no, producthandle, valid_from, valid_to, n_seen`. Timestamp
    ties resolve to the greatest handle. Reverting to an earlier handle starts a new version.
    Only products with more than `max_sort_rows` observations are partitioned by minute.
    """
    complete = filter_complete_observations(observations)
    deduplicated = complete.groupBy(
        *_PRODUCT_KEY, col("createdat").alias("valid_from")
    ).agg(F.max("producthandle").alias("producthandle"))
    hot_keys = find_hot_keys(complete, _PRODUCT_KEY, max_sort_rows)
    if hot_keys is None:
        return _build_group_versions(deduplicated, _PRODUCT_KEY)

    regular_versions = _build_group_versions(
        anti_join(deduplicated, hot_keys, *_PRODUCT_KEY), _PRODUCT_KEY
    )
    hot_rows = semi_join(deduplicated, hot_keys, *_PRODUCT_KEY).withColumn(
        "minute", _epoch_minute("valid_from")
    )
    minute_versions = materialize(
        _build_group_versions(hot_rows, [*_PRODUCT_KEY, "minute"])
    )
    return regular_versions.unionByName(_merge_minute_versions(minute_versions))


def _build_group_versions(
    observations: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Build handle versions independently for each group of observations."""
    window = Window.partitionBy(*group_keys).orderBy("valid_from")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts = observations.withColumns(
        {
            "previous": lag("producthandle").over(window),
            "position": row_number().over(window),
            "end_position": count("*").over(full_window) + 1,
        }
    ).filter(~col("producthandle").eqNullSafe(col("previous")))
    next_position = coalesce(lead("position").over(window), "end_position")
    return version_starts.select(
        *group_keys,
        row_number().over(window).alias("version_no"),
        "producthandle",
        "valid_from",
        lead("valid_from").over(window).alias("valid_to"),
        (next_position - col("position")).alias("n_seen"),
    )


def _merge_minute_versions(segments: DataFrame) -> DataFrame:
    """Merge per-minute version segments into product-level versions.

    Only the first and last segment of a minute can continue across a minute boundary. Interior
    segments are already complete versions and only need renumbering.
    """
    segments = segments.withColumnRenamed("version_no", "piece_no")
    is_first = col("piece_no") == 1
    is_last = col("valid_to").isNull()
    window = Window.partitionBy(*_PRODUCT_KEY).orderBy("valid_from")
    handle_changed = ~col("producthandle").eqNullSafe(lag("producthandle").over(window))
    version_increment = when(is_first, handle_changed.cast("int")).otherwise(
        col("piece_no") - 1
    )
    boundary_segments = segments.filter(is_first | is_last).withColumn(
        "versions_begun", version_increment
    )
    boundary_segments = boundary_segments.withColumns(
        {
            "version_no": F.sum("versions_begun").over(window).cast("int"),
            "valid_to": coalesce("valid_to", lead("valid_from").over(window)),
        }
    )
    merged_versions = boundary_segments.groupBy(
        *_PRODUCT_KEY, "version_no", "producthandle"
    ).agg(
        F.min("valid_from").alias("valid_from"),
        max_by("valid_to", "valid_from").alias("valid_to"),
        F.sum("n_seen").alias("n_seen"),
    )
    first_versions = boundary_segments.filter(is_first).select(
        *_PRODUCT_KEY, "minute", "version_no"
    )
    interior_versions = (
        segments.filter(~is_first & ~is_last)
        .join(first_versions, [*_PRODUCT_KEY, "minute"])
        .withColumn("version_no", col("version_no") + col("piece_no") - 1)
    )
    return merged_versions.unionByName(
        interior_versions.select(merged_versions.columns)
    )
