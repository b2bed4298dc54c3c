"""Skew-tolerant joins and window functions that distribute hot keys across the cluster."""

from collections.abc import Mapping, Sequence
from statistics import median

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from linkhealth.sources.scratch import materialize

# Approximate maximum number of rows per key and side in one cell of a many-to-many join.
PAIR_CELL_ROWS = 2_000

# A window partition with more rows than this is split across several tasks.
MAX_SORT_GROUP_ROWS = 100_000

CELL_COLUMNS = ("_left_slice", "_right_slice")

# Flags the hot-key rows of a bucketed table, which would overload their bucket's task.
HOT_KEY_FLAG = "is_crowded"

# Up to this many hot keys are kept in memory. Larger sets are materialized as a table.
_SMALL_KEY_SET_LIMIT = 1_000

# Number of key hash buckets in which rows are counted to detect hot keys.
_KEY_HASH_BUCKETS = 1_024

# Target number of cells per task in a many-to-many join, until the task limit is reached.
_CELLS_PER_TASK = 4
_MAX_TASKS = 200_000


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an equi-join whose skewed partitions adaptive query execution (AQE) can always split.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and no
    later step relies on the join's partitioning. Joining rows to an aggregate on the same key, or
    grouping by that key afterwards, silently disables the splitting. Adding a redundant hash to
    the join key prevents both. A side that turns out to be small at runtime is still broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if any(dict(left.dtypes)[key] != dict(right.dtypes)[key] for key in keys):
        raise TypeError(
            f"{keys} would hash differently, as their types differ between the sides"
        )
    left, right = (
        side.withColumn("_key_hash", xxhash64(*keys)) for side in (left, right)
    )
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def bucket_join(
    bucketed: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an inner `skew_join` that avoids shuffling a `BucketedTable`.

    `other` must have one row per key, and is repartitioned to match the buckets. Only the table's
    `HOT_KEY_FLAG` rows are shuffled, so that they can be split. Other tables are shuffled in full.
    """
    if HOT_KEY_FLAG not in bucketed.columns:
        return skew_join(bucketed, other, keys)
    # Without an explicit repartition, Spark would shuffle whichever side has fewer partitions.
    repartitioned = other.repartition(
        bucketed.schema[HOT_KEY_FLAG].metadata["n_buckets"], *keys
    )
    non_skewed = bucketed.where(~col(HOT_KEY_FLAG)).join(repartitioned, list(keys))
    return non_skewed.unionByName(
        skew_join(bucketed.where(HOT_KEY_FLAG), other, keys)
    ).drop(HOT_KEY_FLAG)


def semi_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of `left` whose key occurs in `right`. Null keys never match."""
    return skew_join(left, right.select(*keys).distinct(), keys, "left_semi").select(
        left.columns
    )


def anti_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of `left` whose key is not in `right`, including those with a null key."""
    return skew_join(left, right.select(*keys).distinct(), keys, "left_anti").select(
        left.columns
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame | None:
    """Return the keys with more than `limit` rows and their `n_rows`, or None if there are none."""
    key_counts = df.groupBy(*keys).agg(count("*").alias("n_rows"))
    return _materialize_hot_keys(key_counts.where(col("n_rows") > limit))


def build_hot_key_filter(
    df: DataFrame, keys: Sequence[str], limit: int
) -> Column | None:
    """Return a predicate matching hot keys with few false positives, or None if no key is hot.

    Unlike `find_hot_keys`, this does not shuffle the keys. It counts rows per key hash bucket and
    selects the buckets that exceed the median count by more than `limit` rows.
    """
    hash_bucket = pmod(xxhash64(*keys), lit(_KEY_HASH_BUCKETS))
    bucket_sizes = dict(df.groupBy(hash_bucket).count().collect())
    median_size = median(
        bucket_sizes.get(bucket, 0) for bucket in range(_KEY_HASH_BUCKETS)
    )
    hot_buckets = sorted(
        bucket for bucket, size in bucket_sizes.items() if size > median_size + limit
    )
    return hash_bucket.isin(hot_buckets) if hot_buckets else None


def _materialize_hot_keys(hot_keys: DataFrame) -> DataFrame | None:
    """Materialize the hot keys to truncate their lineage. Return None if there are none."""
    collected = hot_keys.limit(_SMALL_KEY_SET_LIMIT + 1).toArrow()
    if collected.num_rows > _SMALL_KEY_SET_LIMIT:
        return materialize(hot_keys)
    return (
        hot_keys.sparkSession.createDataFrame(collected) if collected.num_rows else None
    )


def salt_into_cells(
    left: DataFrame, right: DataFrame, keys: Sequence[str], cell_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Add `CELL_COLUMNS` so that each left/right pair with equal keys shares exactly one cell.

    A key with more than `cell_rows` rows on a side has that side salted into slices and the other
    side replicated once per slice. Every other key stays in a single cell. The salt is a hash of
    the row's content, so rows should be distinct. Both inputs are read twice.
    """
    salt_counts = _compute_salt_counts(left, right, keys, cell_rows)
    if salt_counts is None:
        single_cell = {name: lit(0) for name in CELL_COLUMNS}
        return left.withColumns(single_cell), right.withColumns(single_cell)
    return _salt_and_replicate(
        left, salt_counts, keys, *CELL_COLUMNS
    ), _salt_and_replicate(right, salt_counts, keys, *reversed(CELL_COLUMNS))


def _compute_salt_counts(
    left: DataFrame, right: DataFrame, keys: Sequence[str], cell_rows: int
) -> DataFrame | None:
    """Return the keys that need several cells, with each side's salt count in `CELL_COLUMNS`."""
    left_salt_col, right_salt_col = CELL_COLUMNS
    tagged = left.select(*keys, lit(True).alias("is_left")).unionByName(
        right.select(*keys, lit(False).alias("is_left"))
    )
    salt_counts = tagged.groupBy(*keys).agg(
        ceil(count_if("is_left") / cell_rows).alias(left_salt_col),
        ceil(count_if(~col("is_left")) / cell_rows).alias(right_salt_col),
    )
    return _materialize_hot_keys(salt_counts.where(greatest(*CELL_COLUMNS) > 1))


def _salt_and_replicate(
    side: DataFrame,
    salt_counts: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    replica_col: str,
) -> DataFrame:
    n_salts, n_replicas = (greatest(name, lit(1)) for name in (salt_col, replica_col))
    return (
        skew_join(side, salt_counts, keys, "left")
        .withColumn(salt_col, pmod(xxhash64(*side.columns), n_salts))
        .withColumn(replica_col, explode(sequence(lit(0), n_replicas - 1)))
    )


def pair_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    cell_rows: int = PAIR_CELL_ROWS,
) -> DataFrame:
    """Run a many-to-many inner join. Use only when every matching pair is needed.

    AQE sees only a join's input size, and would broadcast or coalesce small inputs regardless of
    the output size. Hot keys are therefore salted into cells and joined in a fixed number of
    partitions. All other keys use a plain join. Both inputs are read up to three times.
    """
    salt_counts = _compute_salt_counts(left, right, keys, cell_rows)
    if salt_counts is None:
        return left.join(right, list(keys))

    n_cells = salt_counts.agg(
        F.sum(col(CELL_COLUMNS[0]) * col(CELL_COLUMNS[1]))
    ).first()[0]
    shuffle_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(shuffle_partitions, min(n_cells // _CELLS_PER_TASK, _MAX_TASKS))
    chunk_size = max(cell_rows // 16, 1)

    def repartition_hot_rows(
        side: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        # Group duplicate rows into numbered chunks, so that they also get different salts.
        chunks = (
            semi_join(side, salt_counts, *keys)
            .groupBy(side.columns)
            .agg(count("*").alias("_n_left"))
            .withColumn(
                "_n_left", explode(sequence("_n_left", lit(1), lit(-chunk_size)))
            )
        )
        copies = array_repeat(lit(0), least("_n_left", lit(chunk_size)).cast("int"))
        cells = _salt_and_replicate(
            chunks, salt_counts, keys, salt_col, replica_col
        ).repartition(n_partitions, *keys, *CELL_COLUMNS)
        return cells.withColumn("_n_left", explode(copies)).drop("_n_left")

    hot_key_pairs = repartition_hot_rows(left, *CELL_COLUMNS).join(
        repartition_hot_rows(right, *reversed(CELL_COLUMNS)).hint("merge"),
        [*keys, *CELL_COLUMNS],
    )
    non_skewed_left, non_skewed_right = (
        anti_join(side, salt_counts, *keys) for side in (left, right)
    )
    return non_skewed_left.join(non_skewed_right, list(keys)).union(
        hot_key_pairs.drop(*CELL_COLUMNS)
    )


def cogroup_cells(
    left: DataFrame, right: DataFrame, keys: Sequence[str], cell_rows: int
) -> PandasCogroupedOps:
    """Cogroup by key, salting hot keys so that every group fits in memory."""
    left, right = salt_into_cells(left, right, keys, cell_rows)
    return left.groupBy(*keys, *CELL_COLUMNS).cogroup(
        right.groupBy(*keys, *CELL_COLUMNS)
    )


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top `k` rows per key, with their 1-based rank in `place`.

    For `k` up to the window group limit threshold, Spark applies the limit in every task before
    the shuffle. For larger `k`, a salted first pass has the same effect.
    """

    def rank_and_limit(frame: DataFrame, *partition_by: str | Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return frame.withColumn("place", row_number).where(col("place") <= k)

    conf = df.sparkSession.conf
    if k > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        n_salts = lit(int(conf.get("spark.sql.shuffle.partitions")))
        df = rank_and_limit(df, *keys, pmod(xxhash64(*df.columns), n_salts))
    return rank_and_limit(df, *keys)


def with_running_counts(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    conditions: Mapping[str, Column],
    split_groups: bool,
) -> DataFrame:
    """Add a running count per key for each named condition, including the current row.

    Use `split_groups` if a key may be too large for one task: rows are range-partitioned evenly
    and counted within each range, then offset by the totals of the preceding ranges.
    """

    def running_window(*partition_by: str) -> WindowSpec:
        return (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    if not split_groups:
        return df.withColumns(
            {
                name: count_if(condition).over(running_window(*keys))
                for name, condition in conditions.items()
            }
        )

    range_keys = [*keys, "_range"]
    ranges = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        ranges.groupBy(*range_keys)
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
        .withColumns(
            {
                name: zeroifnull(F.sum(name).over(preceding_window))
                for name in conditions
            }
        )
    )
    running_counts = {
        name: col(name) + count_if(condition).over(running_window(*range_keys))
        for name, condition in conditions.items()
    }
    return ranges.join(offsets, range_keys).withColumns(running_counts).drop("_range")
