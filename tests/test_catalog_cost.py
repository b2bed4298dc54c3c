"""Shuffle volume tests for the catalog rebuild, alone and in a weekly run on synthetic shops."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, when

from linkhealth import schemas
from linkhealth.operators.catalog import build_catalog
from linkhealth.operators.skew import MAX_SORT_GROUP_ROWS
from linkhealth.plans.refresh import RefreshPipeline
from linkhealth.settings import RunSettings
from linkhealth.sources.web import RecordedWeb
from tests.comparison import assert_rows
from tests.frames import make_dataframe
from tests.traffic import count_shuffled_rows


def test_refresh_shuffles_healthy_shop_rows_once(spark, workspace, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    n_products = 50_000
    df = spark.range(n_products).selectExpr(
        "if(id = 0, 'broken', 'healthy') AS domain",
        "string(id) AS productid",
        "string(id) AS producthandle",
        "string(id) AS url",
        "if(id = 0, 404, 200) AS https_status",
        "404 AS http_status",
    )
    products = df.selectExpr("concat(domain, '_', productid) AS id", "domain", "url")
    documents = [
        (
            "https://broken/sitemap.xml",
            "<i><sitemap><loc>sitemap_products</loc></sitemap></i>",
        ),
        ("sitemap_products", "<urlset><url><loc>new/0</loc></url></urlset>"),
    ]
    recording = SimpleNamespace(
        probe_results=df.select(*schemas.PROBES.names),
        documents=make_dataframe(spark, documents, schemas.DOCUMENTS),
    )
    job = RefreshPipeline(
        workspace, RunSettings(date(2024, 1, 30)), products, df, RecordedWeb(recording)
    )
    expected = [("broken_0", "new/0", "2024-01-23", "2024-01-30")]
    assert (
        count_shuffled_rows(spark, lambda: assert_rows(job.run(), expected))
        < 2.5 * n_products
    )
    assert workspace.catalog.read().count() == n_products


@pytest.mark.parametrize("n_sightings", [4, 2 * MAX_SORT_GROUP_ROWS])
def test_build_catalog_deduplicates_hot_product_and_preserves_nulls(spark, n_sightings):
    product_rows = [
        ("a_1", "a"),
        ("a_1", "a"),
        ("a_1", None),
        ("a_2", "b"),
        ("a_3", "a"),
        (None, "a"),
    ]
    observation_rows = [("a", "2", ""), ("a", "4", "cap"), ("a", None, "cap")]
    hot_observations = spark.range(n_sightings).select(
        lit("a"), lit("1"), when(col("id") % 2 == 0, "hat")
    )
    observations = make_dataframe(
        spark, observation_rows, "domain string, productid string, producthandle string"
    )
    expected_hot_rows = [
        ("a_1", handle, shop) for handle in ("hat", None) for shop in ("a", None)
    ]

    def build_and_check_catalog():
        products = make_dataframe(spark, product_rows, "id string, domain string")
        assert_rows(
            build_catalog(products, observations.union(hot_observations)),
            [*expected_hot_rows, ("a_2", "", "b")],
        )

    assert count_shuffled_rows(spark, build_and_check_catalog) < 1_000
