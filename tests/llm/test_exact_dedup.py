"""Test exact deduplication and its Misra-Gries summary."""

import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import coalesce, col, lit, sha2, spark_partition_id

from linkhealth.llm import queries, queries_sql
from linkhealth.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitters,
    mark_exact_duplicates,
    misra_gries,
)
from tests.comparison import assert_matches_sql, assert_rows
from tests.frames import final_plan, make_dataframe
from tests.llm.corpus import documents, edge_case_rows


def brute_force(rows):
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("counters", [3, 4_096])
def test_edge_cases_and_hot_keys_match_brute_force(spark, counters):
    rows = (
        edge_case_rows()
        + [(100 + n // 2, "hot") for n in range(60)]
        + [(None, "nameless")] * 40
    )
    docs = documents(spark, rows, "digest", "row", "Kept", "keep_id", "a.b")
    result = mark_exact_duplicates(docs, counters)
    assert result.columns[:5] == ["doc_id", "text", "digest", "row", "a.b"]
    assert_rows(result.drop("text", "digest", "row", "a.b"), brute_force(rows))


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_row_is_spread_across_partitions(spark, doc_id):
    docs = spark.range(6_000, numPartitions=6).select(
        lit(doc_id).cast("long").alias("doc_id"), lit("hot").alias("text")
    )
    result = mark_exact_duplicates(docs, counters=10)
    rows = result.select(
        "kept", "group_size", spark_partition_id().alias("task")
    ).collect()
    assert Counter(row[:2] for row in rows) == {(True, 6_000): 1, (False, 6_000): 5_999}
    assert max(Counter(row.task for row in rows).values()) <= 3_000


def test_drop_duplicates_keeps_marked_rows_without_full_shuffle(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = (
        edge_case_rows()
        + [(None, "nameless")] * 3
        + [(100 + n, str(n % 990)) for n in range(1_000)]
    )
    result = drop_exact_duplicates(
        documents(spark, rows, "row", "copy", "kept", "_block")
    )
    assert result.columns == ["doc_id", "text", "row", "copy", "kept", "_block"]
    digest = sha2(coalesce("text", lit("")), 256)
    expected = [
        (doc_id, sha) for doc_id, _, _, is_kept, sha in brute_force(rows) if is_kept
    ]
    assert_rows(result.select("doc_id", digest), expected)
    assert "Exchange" not in final_plan(result).partition("LocalTableScan")[0]
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_misra_gries_size_and_error_are_bounded(spark):
    rng, counters = random.Random(0), 9
    keys = [int(rng.paretovariate(0.5)) for _ in range(5_000)]
    keys_df = make_dataframe(spark, [(key,) for key in keys], "n long").repartition(7)
    summary = dict(misra_gries(keys_df, col("n"), counters).collect())
    assert 0 < len(summary) <= counters
    for key, count in Counter(keys).items():
        assert count - len(keys) / (counters + 1) <= summary.get(key, 0) <= count


def test_heavy_hitters_include_only_verified_frequent_digests(spark):
    rows = [(n, b"hot" if n % 3 == 0 else str(n // 4).encode()) for n in range(300)]
    heavy_hitters_df = find_heavy_hitters(
        make_dataframe(spark, rows, "doc_id long, digest binary"), 10
    )
    assert_rows(heavy_hitters_df, [(b"hot", 297, 100)])


def test_empty_input_returns_no_rows(spark):
    assert_rows(mark_exact_duplicates(documents(spark, [])), [])


def test_query_matches_sql_without_python_udfs_or_text_shuffle(spark, small_dir):
    result = queries.exact_duplicates(spark, small_dir)
    plan = final_plan(result)
    assert "Python" not in plan and "Arrow" not in plan and "source" not in plan
    assert "text#" not in plan.partition("Exchange hashpartitioning")[2].splitlines()[1]
    assert_matches_sql(result, queries_sql.EXACT_DUPLICATES, small_dir)
