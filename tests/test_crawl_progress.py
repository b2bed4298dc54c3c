"""Tests that an interrupted crawl stage retries only the requests in its unfinished buckets."""

from collections import Counter
from types import SimpleNamespace

import pytest

from linkhealth import schemas
from linkhealth.plans import crawl
from linkhealth.sources.web import RecordedWeb
from tests.comparison import assert_rows
from tests.frames import make_dataframe
from tests.watched_web import SpyWeb

# Skewed synthetic data: one shop has half of all URLs.
PROBES = [(f"shop{n % 2 * n}/{n}", 200, None) for n in range(200)]
INDEXES = [(f"https://shop{n}/sitemap.xml", "<index/>") for n in range(30)]


@pytest.fixture
def urls(spark):
    return make_dataframe(spark, PROBES, schemas.PROBES)


@pytest.fixture
def web(spark, urls, tmp_path):
    documents = make_dataframe(spark, INDEXES, schemas.DOCUMENTS)
    recording = SimpleNamespace(probe_results=urls, documents=documents)
    return SpyWeb(RecordedWeb(recording), tmp_path / "requests.log", bucket_size=50)


def addresses_by_bucket(queue: crawl.RequestQueue) -> dict[str, set[str]]:
    df = queue.folder.spark.read.parquet(
        f"{queue.folder.path}/addresses/v000001.parquet"
    )
    grouped_urls = df.toPandas().groupby("bucket")["url"]
    return {str(bucket): set(bucket_urls) for bucket, bucket_urls in grouped_urls}


def test_restart_retries_only_failed_bucket(urls, web, folder):
    queue = crawl.build_probe_requests(urls, web, folder)
    buckets = queue.pending()
    failed_bucket_urls = addresses_by_bucket(queue)[buckets[2]]
    web.fatal = min(failed_bucket_urls)
    with pytest.raises(Exception, match="the fetcher is down"):
        queue.finish()
    assert crawl.build_probe_requests(urls, web, folder).pending() == buckets[2:]

    web.fatal = None
    assert_rows(crawl.probe(urls, web, folder), PROBES)
    assert {
        url for url, count in Counter(web.requests()).items() if count > 1
    } <= failed_bucket_urls


def test_large_shop_is_spread_across_all_buckets(urls, web, folder):
    queue = crawl.build_probe_requests(urls, web, folder)
    assert len(queue.pending()) == 4
    for bucket_urls in addresses_by_bucket(queue).values():
        assert 15 <= sum(url.startswith("shop0/") for url in bucket_urls) <= 35


@pytest.mark.parametrize("first_size, next_size", [(70, 20), (70, None), (None, 20)])
def test_restart_with_new_bucket_size_repeats_no_requests(
    urls, web, folder, first_size, next_size
):
    web.bucket_size = first_size
    queue = crawl.build_probe_requests(urls, web, folder)
    queue.answer(queue.pending()[0])
    web.bucket_size = next_size
    assert_rows(crawl.probe(urls, web, folder), PROBES)
    assert web.requests() == sorted(url for url, *_ in PROBES)


def test_sitemaps_are_fetched_in_buckets_and_only_once(spark, web, folder):
    shops, web.bucket_size = (
        spark.range(30).selectExpr("concat('shop', id) AS domain"),
        15,
    )
    for _ in range(2):
        fetched = crawl.fetch_sitemaps(shops, web, folder)
    assert_rows(fetched.documents.select("sitemap_url", "body"), INDEXES)
    assert (folder / "index_documents" / "answers").names() == ["0", "1"]
    assert web.requests() == sorted(url for url, _ in INDEXES)


def test_probe_returns_empty_table_for_empty_input(urls, web, folder):
    assert crawl.probe(urls.limit(0), web, folder).isEmpty()
