"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, struct, when

from linkhealth import queries
from linkhealth.operators.matching import find_best_matches
from linkhealth.operators.skew import skew_join
from linkhealth.sources.lookup import MAX_FILTER_BYTES, filter_by_keys, bloom_prefilter
from tests.comparison import assert_rows
from tests.frames import final_plan, make_dataframe


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_when_plain_join_does_not(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    join_key = when(col("id") < 40_000, 0).otherwise(col("id")).alias("k")
    payload = md5(col("id").cast("string")).alias("v")
    skewed_df = spark.range(50_000, numPartitions=8).select(join_key, payload)
    key_counts = spark.range(45_000).groupBy((col("id") * 2).alias("k")).count()

    def get_aggregation_plan(joined_df):
        return final_plan(joined_df.groupBy("k").agg(F.max(struct(*joined_df.columns))))

    assert "skew=true" in get_aggregation_plan(
        skew_join(skewed_df, key_counts, "k", how)
    )
    assert "skew=true" not in get_aggregation_plan(skewed_df.join(key_counts, "k", how))


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="types differ"):
        skew_join(spark.range(1), spark.range(1).select(col("id").cast("int")), "id")


@pytest.mark.parametrize("query", [queries.sample_urls, queries.current_product_urls])
def test_window_group_limit_is_applied_before_shuffle(spark, tiny_dir, query):
    assert re.search(r"WindowGroupLimit .*Partial", final_plan(query(spark, tiny_dir)))


@pytest.mark.parametrize(
    "query, most", [(queries.sample_urls, 5), (queries.recent_handles, 7)]
)
def test_joins_of_bounded_inputs_add_no_exchange(
    spark, tiny_dir, configure, query, most
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert final_plan(query(spark, tiny_dir)).count(" Exchange ") <= most


def test_scan_uses_time_filter_pushdown_and_column_pruning(spark, tiny_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = final_plan(queries.product_catalog_recent(spark, tiny_dir))
    assert "GreaterThanOrEqual(createdat," in plan
    assert "ReadSchema: struct<id:string,domain:string>" in plan


def test_each_sitemap_is_parsed_once_and_no_body_is_shuffled(
    spark, tiny_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = final_plan(queries.sitemap_links(spark, tiny_dir))
    parser_subplans = re.findall(r"ArrowEvalPython.*?FileScan[^\n]*", plan, re.DOTALL)
    assert plan.count("ArrowEvalPython") == len(parser_subplans) == 2
    assert not any("Exchange" in subplan for subplan in parser_subplans)
    assert "StringEndsWith(sitemap_url" in plan and "StringContains(sitemap_url" in plan


@pytest.mark.parametrize(
    "filter_bytes, most_shuffled", [(MAX_FILTER_BYTES, 210), (1, 20_000)]
)
def test_unmatched_documents_are_filtered_before_shuffle(
    spark, configure, filter_bytes, most_shuffled
):
    documents = spark.range(20_000).selectExpr("string(id) AS url", "id AS body")
    lookup_keys = spark.range(0, 20_000, 100).selectExpr("string(id) AS url")
    for threshold in ("10m", "-1"):
        configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
        matched_df = filter_by_keys(
            documents, lookup_keys, "url", max_filter_bytes=filter_bytes
        )
        assert "bit_or" in final_plan(matched_df)
        assert_rows(matched_df, [(str(n), n) for n in range(0, 20_000, 100)])

    shuffle_after_filter = (
        r"Exchange hashpartitioning\(url.*\n(.*Project.*\n)?.*BroadcastHashJoin"
    )
    assert re.search(shuffle_after_filter, final_plan(matched_df))
    prefiltered_df = bloom_prefilter(
        documents, lookup_keys, "url", max_filter_bytes=filter_bytes
    )
    assert prefiltered_df.count() <= most_shuffled


@pytest.mark.parametrize("n_wanted", [0, 1_000, 2_000_000])
def test_bloom_filter_scales_with_key_count(spark, n_wanted):
    lookup_keys = spark.range(n_wanted)
    n_unmatched = 500_000
    n_candidates = bloom_prefilter(
        spark.range(n_wanted + n_unmatched), lookup_keys, "id"
    ).count()
    assert n_wanted <= n_candidates <= n_wanted + 0.002 * n_unmatched


def test_filter_by_keys_preserves_duplicates_and_excludes_null_keys(spark):
    schema = "v int, a string, b string"
    rows = [
        *[(1, "x", "y")] * 2,
        (2, "x", None),
        (3, None, "x"),
        (4, "", ""),
        (5, "y", "x"),
    ]
    lookup_keys = make_dataframe(spark, rows[:-1], schema)
    assert_rows(
        filter_by_keys(make_dataframe(spark, rows, schema), lookup_keys, "a", "b"),
        [*rows[:2], rows[4]],
    )
    with pytest.raises(TypeError, match="types differ"):
        filter_by_keys(spark.range(1).toDF("v"), lookup_keys, "v")


def test_best_match_avoids_join_explosion_on_skewed_handle(spark):
    join_keys = {"domain": lit("a"), "producthandle": lit("")}
    catalog = (
        spark.range(200_000).select(col("id").cast("string")).withColumns(join_keys)
    )
    best = find_best_matches(catalog, catalog.withColumnRenamed("id", "url"))
    assert_rows(best.groupBy("url").count(), [("0", 200_000)])
