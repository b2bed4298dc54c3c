"""Shuffle cost of resolving links against a large synthetic set of recorded responses."""

import pytest
from pyspark.sql.functions import format_string, lit

from linkhealth import schemas
from linkhealth.plans.verification import find_soft_dead_links, verify_repairs
from linkhealth.sources.replay import ReplayedWeb
from tests.comparison import assert_rows
from tests.frames import make_dataframe
from tests.traffic import count_shuffled_rows

N_PAGES = 10_000
SHOP = "https://www.a"


def recording(spark, responses=()):
    """Build `N_PAGES` HTTP 200 responses plus the given `(address, status, location)` rows."""
    address = format_string(f"{SHOP}/products/%d", "id").alias("address")
    pages_df = spark.range(N_PAGES).select(address, lit(200).alias("status"))
    responses_df = make_dataframe(
        spark,
        [(*response, None, None, None) for response in responses],
        schemas.RESPONSES,
    )
    return responses_df.unionByName(pages_df, allowMissingColumns=True)


def products(spark, n_products=N_PAGES):
    return spark.range(n_products).select(
        format_string("a_%d", "id").alias("id"),
        format_string("a/products/%d", "id").alias("url"),
    )


def test_healthy_links_are_shuffled_only_for_response_lookup(spark, folder, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    responses = [(f"http://www.a/products/{N_PAGES}", 302, SHOP), (SHOP, 200, None)]
    web = ReplayedWeb(recording(spark, responses))
    published_df = make_dataframe(spark, [], schemas.REPAIRS)

    def run_detection():
        soft_dead_df = find_soft_dead_links(
            published_df, products(spark, N_PAGES + 1), web, folder
        )
        assert_rows(soft_dead_df, [("crawled", f"a/products/{N_PAGES}", SHOP, 1, 1)])

    assert count_shuffled_rows(spark, run_detection) < 4.5 * N_PAGES


def test_verifying_a_few_repairs_shuffles_neither_products_nor_pages(
    spark, folder, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    page_url = f"{SHOP}/products/1"
    web = ReplayedWeb(
        recording(spark, [(f"http://www.a/products/{N_PAGES}", 200, None)])
    )
    expected = [
        ("a_0", "needless"),
        (f"a_{N_PAGES}", "needless"),
        (f"a_{N_PAGES + 1}", "fixed"),
    ]
    published_df = make_dataframe(
        spark,
        [(product_id, page_url, "", "") for product_id, _ in expected],
        schemas.REPAIRS,
    )

    def run_verification():
        verified_df = verify_repairs(
            published_df, products(spark, N_PAGES + 2), web, folder
        )
        assert_rows(verified_df.select("id", "effect"), expected)

    assert count_shuffled_rows(spark, run_verification) < N_PAGES / 10
