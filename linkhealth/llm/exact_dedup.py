"""Exact deduplication that avoids shuffling heavily duplicated texts.

A Misra-Gries summary finds candidate heavy-hitter digests, which are then counted exactly. The id
to keep for each confirmed heavy hitter is broadcast, so its duplicates are marked map-side.
All other rows are shuffled by digest. Only DataFrame functions are used.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    inline_outer,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    nth_value,
    pmod,
    row_number,
    sha2,
    shiftright,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from linkhealth.llm.columns import text_bytes
from linkhealth.operators.skew import semi_join, anti_join
from linkhealth.sources.lookup import split_by_bloom_filter
from linkhealth.sources.scratch import materialize

_RESULT_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")

# Each initial summary covers 2 ** _RUN_BITS rows. Each merge level gives the summaries remaining.
_RUN_BITS = 16
_SUMMARY_MERGE_LEVELS = (4_096, 64, 1)


def mark_exact_duplicates(docs: DataFrame, counters: int = 4_096) -> DataFrame:
    """Add `keep_id`, `group_size`, `kept` and `text_sha256` to every row.

    Texts are compared byte for byte, with null treated as empty. Exactly one row is kept per text:
    the one with the largest `doc_id`, even if that id is duplicated. Null ids rank last. Empty
    input gives empty output. Texts are hashed in full regardless of length, and existing columns
    with the same name as a result column are overwritten.

    Args:
        docs: Rows with `doc_id` and `text`.
        counters: Summary size, and the maximum number of rows to broadcast. A duplicated text
            that is still shuffled either accounts for at most `1 / (counters + 1)` of all rows,
            or shuffles only the rows with its `keep_id`, of which there are at most `counters`.
    """
    rows = docs.drop(*_RESULT_COLUMNS).select(
        struct("*").alias("row"),
        "doc_id",
        unhex(sha2(text_bytes(), 256)).alias("digest"),
    )
    digests = materialize(rows.select("doc_id", "digest"))
    heavy_hitters = broadcast(find_heavy_hitters(digests, counters))
    rows = rows.join(heavy_hitters, "digest", "left")

    is_rare = isnull("group_size")
    has_keep_id = col("doc_id").eqNullSafe(col("keep_id"))
    if digests.join(heavy_hitters, "digest").filter(has_keep_id).count() <= counters:
        parts = [_rank_by_digest(rows.filter(is_rare | has_keep_id))]
    else:
        tied = rows.filter(~is_rare & has_keep_id)
        parts = [_rank_by_digest(rows.filter(is_rare)), _break_ties(tied)]
    duplicates = rows.filter(~is_rare & ~has_keep_id).withColumn("kept", lit(False))
    marked = reduce(DataFrame.unionByName, [*parts, duplicates])
    return marked.withColumn("text_sha256", lower(F.hex("digest"))).select(
        "row.*", *_RESULT_COLUMNS
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = 4_096) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` keeps, with all input columns unchanged.

    Duplicates are identified from digests alone. A text is shuffled only if its id may belong to
    a duplicate.
    """
    digest = sha2(text_bytes(), 256).alias("text")
    marked = mark_exact_duplicates(materialize(docs.select("doc_id", digest)), counters)
    # A duplicate whose id is `keep_id` shares the kept row's join key, so one such row must remain.
    has_keep_id = col("doc_id").eqNullSafe(col("keep_id")).alias("repeats_winner")
    duplicates = materialize(
        marked.filter("NOT kept")
        .select("doc_id", struct("doc_id", "text").alias("copy"), has_keep_id)
        .distinct()
    )
    rows = docs.select("doc_id", "text", struct("*").alias("row"))
    candidates, non_candidates = split_by_bloom_filter(rows, duplicates, "doc_id")
    candidates = candidates.select("row", struct("doc_id", digest).alias("copy"))
    tied = semi_join(candidates, duplicates.filter("repeats_winner"), "copy")
    retained = anti_join(candidates, duplicates, "copy").union(
        tied.dropDuplicates(["copy"])
    )
    return non_candidates.select("row.*").union(retained.select("row.*"))


def _rank_by_digest(rows: DataFrame) -> DataFrame:
    """Mark duplicates using a window partitioned by digest."""
    rank_window = Window.partitionBy("digest").orderBy(desc_nulls_last("doc_id"))
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            "keep_id": F.max("doc_id").over(group_window),
            "group_size": coalesce("group_size", count("*").over(group_window)),
            "kept": row_number().over(rank_window) == 1,
        }
    )


def _break_ties(tied: DataFrame) -> DataFrame:
    """Mark one of the rows sharing each heavy hitter's `keep_id` as kept, without shuffling them."""
    # Materialize the generated ids so that they stay stable across task retries.
    numbered = materialize(tied.withColumn("number", monotonically_increasing_id()))
    min_numbers = numbered.groupBy("digest").agg(F.min("number").alias("first"))
    return (
        numbered.join(broadcast(min_numbers), "digest")
        .withColumn("kept", col("number") == col("first"))
        .drop("number", "first")
    )


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return `digest, keep_id, group_size` for each heavy hitter.

    A heavy hitter is a duplicated digest that accounts for more than `1 / (counters + 1)` of all
    rows, so there are at most `counters` of them.
    """
    n_rows = digests.count()
    key = xxhash64("digest")
    candidates = misra_gries(digests, key, counters)
    return materialize(
        digests.join(broadcast(candidates), key == candidates["key"], "left_semi")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .filter(col("group_size") > max(n_rows // (counters + 1), 1))
    )


def misra_gries(rows: DataFrame, key: Column, counters: int) -> DataFrame:
    """Return a summary of at most `counters` `key, weight` rows that includes every heavy hitter.

    A weight underestimates its key's count by at most `1 / (counters + 1)` of all rows. Each chunk
    of rows is summarised, and the summaries are merged as in Agarwal et al., "Mergeable Summaries"
    (2012): sum the counters, then subtract the `counters + 1`-th largest weight from each.
    """
    by_weight = (
        Window.partitionBy("part")
        .orderBy(desc("weight"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    decrement = zeroifnull(nth_value("weight", counters + 1).over(by_weight))
    chunk_id = shiftright(monotonically_increasing_id(), _RUN_BITS)
    summary = rows.select(
        chunk_id.alias("part"), key.alias("key"), lit(1).alias("weight")
    )
    for partition_key in (
        col("part"),
        *(pmod(F.hash("part"), n) for n in _SUMMARY_MERGE_LEVELS),
    ):
        summary = (
            summary.groupBy(partition_key.alias("part"))
            .agg(collect_list(struct("key", "weight")).alias("counters"))
            .select("part", inline_outer("counters"))
            .groupBy("part", "key")
            .agg(F.sum("weight").alias("weight"))
            .withColumn("weight", col("weight") - decrement)
            .filter(col("weight") > 0)
        )
    return summary.select("key", "weight")
