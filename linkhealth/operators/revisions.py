"""Compute the minimal changes that leave each product with only its best published row.

A *revision key* identifies one product in one partition. A *revision* describes a key whose rows
must change: `startdate, enddate, id, url, is_held, n_removed, n_added`. Once it is applied, the key
has a single row with `url` if `is_held`, and no rows otherwise. Keys that are already correct get
no revision, so the operation is idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    greatest,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from linkhealth import schemas
from linkhealth.operators.repairs import select_best_repairs
from linkhealth.settings import PREFERRED_LOCALES
from linkhealth.sources.lookup import filter_by_keys, bloom_prefilter
from linkhealth.sources.scratch import materialize

REVISION_KEY = (*schemas.REPAIR_PARTITIONS, "id")


def compute_load_revisions(published: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the revisions that replace all published rows of the products in `updates`.

    `updates` must be materialized and have one row per id. Only the published rows of those
    products are shuffled.
    """
    return _diff_rows(filter_by_keys(published, updates, "id"), updates)


def compute_compaction_revisions(
    published: DataFrame, locales: Sequence[str] = PREFERRED_LOCALES
) -> DataFrame:
    """Return the revisions that deduplicate products, keeping the best row of each.

    Products with multiple rows are found by shuffling id hashes, and only their rows are ranked.
    False positives are harmless: such a product keeps its only row.
    """
    hashed = published.withColumn("id_hash", xxhash64("id"))
    duplicate_hashes = materialize(
        hashed.groupBy("id_hash").count().filter("count > 1")
    )
    candidates = materialize(
        bloom_prefilter(hashed, duplicate_hashes, "id_hash").drop("id_hash")
    )
    return _diff_rows(candidates, select_best_repairs(candidates, locales))


def _diff_rows(current: DataFrame, desired: DataFrame) -> DataFrame:
    """Diff rows using map-side counts, not a join, so an id may have any number of duplicates."""
    tagged = (
        df.select(*REVISION_KEY, "url", lit(is_desired).alias("is_wanted"))
        for df, is_desired in ((current, False), (desired, True))
    )
    surplus = count_if(~col("is_wanted")) - count_if("is_wanted")
    return (
        DataFrame.union(*tagged)
        .groupBy(*REVISION_KEY, "url")
        .agg(bool_or("is_wanted").alias("is_wanted"), surplus.alias("surplus"))
        .groupBy(*REVISION_KEY)
        .agg(
            F.max(when(col("is_wanted"), col("url"))).alias("url"),
            bool_or("is_wanted").alias("is_held"),
            F.sum(greatest("surplus", lit(0))).alias("n_removed"),
            count_if(col("surplus") < 0).alias("n_added"),
        )
        .filter("n_removed + n_added > 0")
    )


def compute_partition_effects(
    published: DataFrame, revisions: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Return `n_rows, n_removed, n_added, n_written, effect` for each partition.

    `n_rows` is the row count before the revisions, and `n_written` is the number of rows written
    to apply them. The effect is `untouched`, `created`, `dropped` or `rewritten`.
    """
    count_columns = ("n_rows", "n_removed", "n_added")
    is_untouched = col("n_removed") + col("n_added") == 0
    n_after = col("n_rows") - col("n_removed") + col("n_added")
    effect = (
        when(is_untouched, "untouched")
        .when(col("n_rows") == 0, "created")
        .when(n_after == 0, "dropped")
        .otherwise("rewritten")
    )
    return (
        published.select(*partition_by, lit(1).alias("n_rows"))
        .unionByName(revisions, allowMissingColumns=True)
        .groupBy(*partition_by)
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in count_columns))
        .withColumns(
            {"n_written": when(is_untouched, 0).otherwise(n_after), "effect": effect}
        )
    )
