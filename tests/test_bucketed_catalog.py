"""Tests that joining the bucketed catalog to links shuffles only catalog rows with hot handles."""

import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from linkhealth import schemas
from linkhealth.operators.matching import HANDLE_KEY, find_best_handle_matches
from linkhealth.operators.skew import HOT_KEY_FLAG
from linkhealth.plans.workspace import Workspace
from linkhealth.sources.lookup import bloom_prefilter
from linkhealth.sources.scratch import materialize
from tests.comparison import row_multiset
from tests.frames import data_file_stats, final_plan


@pytest.fixture(autouse=True)
def as_if_large(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


@pytest.fixture
def links(spark):
    columns = (
        "'a' AS domain",
        "string(id % 200 * 3) AS producthandle",
        "string(id) AS url",
    )
    return materialize(spark.range(600).selectExpr(*columns))


def make_catalog(spark, handle_expr: str):
    df = spark.range(30_000, numPartitions=8)
    return df.selectExpr(
        "md5(string(id)) AS id", f"{handle_expr} AS producthandle", "'a' AS domain"
    )


def catalog_scan_subplans(plan: str) -> list[str]:
    """Return the plan fragment from the join down to the scan for each catalog scan."""
    return re.findall(
        r"SortMergeJoin.*?FileScan[^\n]*product_catalog[^\n]*", plan, re.DOTALL
    )


@pytest.mark.parametrize("n_buckets", [3, 20])
def test_handle_join_does_not_shuffle_bucketed_catalog(spark, named, links, n_buckets):
    catalog = make_catalog(spark, "string(id)")
    table = replace(named, catalog_buckets=n_buckets).catalog
    table.replace(catalog)
    matches = find_best_handle_matches(table.joinable(), links)
    (subplan,) = catalog_scan_subplans(final_plan(matches))
    assert "Bucketed: true" in subplan and "Exchange" not in subplan
    assert len(data_file_stats(table.root)) == n_buckets
    assert row_multiset(matches) == row_multiset(
        find_best_handle_matches(catalog, links)
    )


def test_micro_batch_bloom_prefilter_preserves_bucketing(spark, named, links):
    table = replace(named, catalog_buckets=3).catalog
    table.replace(make_catalog(spark, "string(id)"))
    matches = find_best_handle_matches(
        bloom_prefilter(table.joinable(), links, *HANDLE_KEY), links
    )
    (subplan,) = catalog_scan_subplans(final_plan(matches))
    assert "Exchange" not in subplan and matches.count() == 200


def test_only_hot_handles_are_shuffled_and_use_skew_join(spark, named, links):
    catalog = make_catalog(
        spark, "CASE id % 3 WHEN 0 THEN string(id) WHEN 1 THEN '3' END"
    )
    table = replace(replace(named, catalog_buckets=4).catalog, crowded_rows=1_000)
    table.replace(catalog)
    matches = find_best_handle_matches(table.joinable(), links)
    bucketed_subplan, hot_key_subplan = catalog_scan_subplans(final_plan(matches))
    assert "Exchange" not in bucketed_subplan and "skew=true" in hot_key_subplan
    assert row_multiset(matches) == row_multiset(
        find_best_handle_matches(catalog, links)
    )
    assert table.joinable().filter(HOT_KEY_FLAG).count() == 20_001
    assert (
        max(pq.read_metadata(file).num_rows for file in data_file_stats(table.root))
        < 5_000
    )


def test_bucketing_survives_reregistration_and_is_transparent_to_readers(
    spark, workspace, links
):
    catalog = make_catalog(spark, "string(id)").limit(900)
    with workspace.declared() as first:
        stored_rows = row_multiset(
            replace(first, catalog_buckets=5).catalog.replace(catalog)
        )
        assert spark.table(first.catalog.name).schema == schemas.CATALOG
    with workspace.declared() as second:
        plan = final_plan(find_best_handle_matches(second.catalog.joinable(), links))
        assert "SelectedBucketsCount: 5 out of 5" in plan
    assert row_multiset(workspace.catalog.joinable()) == stored_rows


def test_empty_catalog_can_be_bucketed(spark, named, links):
    table = replace(named, catalog_buckets=2).catalog
    assert table.replace(make_catalog(spark, "''").limit(0)).isEmpty()
    assert find_best_handle_matches(table.joinable(), links).isEmpty()


def test_bucketing_requires_database(folder):
    with pytest.raises(ValueError, match="needs a database"):
        Workspace(folder, catalog_buckets=4)
