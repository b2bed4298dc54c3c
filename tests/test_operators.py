"""Tests for the weekly job's operators using handwritten rows with known results."""

from datetime import UTC, date, datetime

import pytest

from linkhealth import schemas
from linkhealth.operators.catalog import build_catalog, list_recent_handles
from linkhealth.operators.health import draw_sample, compute_shop_verdicts
from linkhealth.operators.matching import find_substring_matches
from linkhealth.operators.repairs import (
    select_best_repairs,
    get_retained_repairs,
    find_new_matches,
)
from linkhealth.operators.sitemaps import list_nested_links, parse_documents, shop_links
from linkhealth.operators.suggestions import suggest_urls
from tests.comparison import assert_rows, row_multiset
from tests.frames import make_dataframe

OLD = ("2024-01-16", "2024-01-23")
NEW = ("2024-01-23", "2024-01-30")


def january(day: int) -> datetime:
    return datetime(2024, 1, day, tzinfo=UTC)


def make_sitemap_xml(tag: str, *urls: str) -> str:
    return (
        "<root>"
        + "".join(f"<{tag}><loc>{url}</loc></{tag}>" for url in urls)
        + "</root>"
    )


def test_catalog_joins_on_id_only_and_keeps_null_handles(spark):
    products = [
        ("a_1", "a", "u"),
        ("a_1", "a", "v"),
        ("a_1", None, "u"),
        ("a_2", "a", "w"),
    ]
    observations = [("a", "1", handle, None) for handle in ("", None, None)]
    observations += [("a", None, "hat", None), ("b", "1", "hat", None)]
    catalog = build_catalog(
        make_dataframe(spark, products, schemas.PRODUCTS),
        make_dataframe(spark, observations, schemas.OBSERVATIONS),
    )
    assert_rows(
        catalog,
        [("a_1", handle, shop) for handle in ("", None) for shop in ("a", None)],
    )


def test_cutoff_date_is_inclusive_for_recent_handles_and_exclusive_for_catalog(spark):
    products = make_dataframe(
        spark, [(f"a_{n}", "a", None) for n in range(5)], schemas.PRODUCTS
    )
    observed_handles = [("0", "x", 22), ("1", "x", 23), ("2", "x", 31), ("3", None, 24)]
    observed_handles += [("4", handle, 24) for handle in ("b", "a", None, "a", "")]
    rows = [
        ("a", number, handle, january(day)) for number, handle, day in observed_handles
    ]
    observations = make_dataframe(spark, rows, schemas.OBSERVATIONS)
    links = make_dataframe(spark, [("a", "u", "h")] * 2, schemas.LINKS)

    recent_handles = list_recent_handles(
        products, observations, links, date(2024, 1, 23)
    ).collect()
    assert [row[:2] for row in recent_handles] == [
        ("a_1", "x"),
        ("a_2", "x"),
        ("a_3", ""),
        ("a_4", ", a, a, b"),
    ]
    recent_catalog = build_catalog(products, observations, seen_after=date(2024, 1, 23))
    assert {row.id for row in recent_catalog.collect()} == {"a_2", "a_3", "a_4"}


def test_sample_is_capped_per_shop_and_depends_on_seed_not_partitioning(spark):
    sizes = {"small": 3, "exact": 10, "large": 300, "unobserved": 20}
    rows = [
        (None, shop, f"{shop}/{n}") for shop, size in sizes.items() for n in range(size)
    ]
    products = make_dataframe(spark, rows, schemas.PRODUCTS)
    shops = products.filter("domain != 'unobserved'")

    sample = draw_sample(products.coalesce(1), shops, "42", 10)
    assert_rows(
        sample.groupBy("domain").count(), [("small", 3), ("exact", 10), ("large", 10)]
    )
    assert row_multiset(
        draw_sample(products.repartition(7), shops, "42", 10)
    ) == row_multiset(sample)
    assert row_multiset(draw_sample(products, shops, "43", 10)) != row_multiset(sample)


def test_shop_is_flagged_when_at_least_half_of_probed_urls_are_dead(spark):
    cases = [(1, 0, False), (1, 1, True), (2, 1, True), (3, 1, False), (3, 2, True)]
    cases += [(10, 4, False), (10, 5, True)]
    sample = [
        (url, f"{n_dead}/{n_probed}")
        for n_probed, n_dead, _ in cases
        for url in ["dead"] * n_dead
        + ["alive"] * (n_probed - n_dead)
        + ["unprobed", None]
    ]
    verdicts = compute_shop_verdicts(
        make_dataframe(
            spark, [*sample, ("unprobed", "silent")], "url string, domain string"
        ),
        make_dataframe(
            spark, [("dead", 404, 404), ("alive", 200, None)], schemas.PROBES
        ),
    )
    assert_rows(verdicts, [(f"{case[1]}/{case[0]}", *case) for case in cases])


def test_malformed_sitemap_does_not_affect_other_sitemaps(spark):
    children = [
        "sitemap_pages",
        "sitemap_products_1",
        "sitemap_products_2",
        "sitemap_collections",
    ]
    documents = [
        ("https://a/sitemap.xml", make_sitemap_xml("sitemap", *children, children[1])),
        ("https://flat/sitemap.xml", make_sitemap_xml("url", "flat/products/hat")),
        (children[0], make_sitemap_xml("url", "a/pages/about")),
        (children[1], make_sitemap_xml("url", "a/products/hat", "a/")),
        (children[2], make_sitemap_xml("url", "a/products/lost")[:-3]),
        (children[3], make_sitemap_xml("url", "a/collections/all")),
    ]
    shops = make_dataframe(
        spark, [("a",), ("a",), ("flat",), ("absent",), (None,)], "domain string"
    )
    links = shop_links(
        shops, parse_documents(make_dataframe(spark, documents, schemas.DOCUMENTS))
    )
    assert_rows(
        links,
        [("a", position, 0, "a/products/hat", "hat") for position in (1, 4)]
        + [("a", position, 1, "a/", "") for position in (1, 4)]
        + [("a", 3, 0, "a/collections/all", "all")],
    )


def test_nested_crawl_handles_arbitrary_depth_and_cycles(spark):
    chain = ["https://a/sitemap.xml", *(f"level{n}" for n in range(1, 7))]
    documents = [
        (url, make_sitemap_xml("sitemap", next_url, chain[0], url, "shared"))
        for url, next_url in zip(chain, chain[1:])
    ]
    documents += [
        (chain[-1], make_sitemap_xml("url", "deep", "both")),
        ("shared", make_sitemap_xml("url", "both")),
    ]
    links = list_nested_links(
        make_dataframe(spark, [("a",)], "domain string"),
        parse_documents(make_dataframe(spark, documents, schemas.DOCUMENTS)),
    )
    assert_rows(links, [("a", "deep", 6, 1), ("a", "both", 1, 2)])


def test_repairs_are_ranked_by_recency_then_locale_then_url(spark):
    ranked_groups = [
        [("/fr/x", *NEW), ("/en-us/x", *OLD)],
        [
            (f"/{locale}/x", *NEW)
            for locale in ("en-us", "us-en", "us/en", "en/us", "a")
        ],
        [("/us/en/x", *NEW), ("/en/us/x", *NEW)],
        [("/collections/x", *NEW), ("/products/x", *NEW)],
        [("/a/x", *NEW), ("/z/EN-US/x", *NEW)],
        [("/products/green-usb", *NEW), ("/a/x", *NEW)],
        [("/z", *NEW), (None, *NEW)],
        [(None, *NEW), ("/a", *OLD)],
        [("/a", OLD[0], NEW[1]), ("/a", *OLD)],
    ]
    rows = [
        (str(n), *row)
        for n, group in enumerate(ranked_groups)
        for row in reversed(group)
    ]
    best = select_best_repairs(make_dataframe(spark, rows * 2, schemas.REPAIRS))
    expected = [(str(n), *group[0]) for n, group in enumerate(ranked_groups)]
    assert_rows(best, expected)
    assert_rows(select_best_repairs(best), expected)


class TestLoadingABatch:
    pairs = [("p1", "u3"), ("p3", "u2"), ("p4", "u4"), ("p4", "u5"), ("p5", None)]

    @pytest.fixture
    def existing(self, spark):
        rows = [("p1", "u1", *OLD), ("p2", "u2", *OLD), ("p2", None, *OLD)]
        return make_dataframe(spark, rows, schemas.REPAIRS)

    def test_upsert_replaces_by_id_and_retains_unmatched_rows(self, spark, existing):
        new_rows = [(*pair, *NEW) for pair in self.pairs]
        retained = get_retained_repairs(
            make_dataframe(spark, new_rows, schemas.REPAIRS), existing
        )
        assert_rows(retained, [("p2", "u2", *OLD), ("p2", None, *OLD)])

    def test_insert_skips_rows_with_existing_id_or_url(self, spark, existing):
        catalog = [(product_id, str(url), "a") for product_id, url in self.pairs]
        links = [("a", url, str(url)) for _, url in self.pairs]
        new_matches = find_new_matches(
            make_dataframe(spark, catalog, schemas.CATALOG),
            make_dataframe(spark, links, schemas.LINKS),
            existing,
        )
        assert_rows(new_matches, self.pairs[2:])


def test_substring_match_selects_first_link_containing_any_key(spark):
    urls = ["/products/hat-123", "/products/hat", "/products/old-cap"]
    cases = [
        ("900", "hat", "zz", urls[0]),
        ("12", "old-cap", "zz", urls[0]),
        ("901", "zz", "old-cap", urls[2]),
        ("902", "zz", "zz", None),
        ("903", "zz", "", urls[0]),
        ("904", None, "old-cap", urls[2]),
    ]
    shops = ("a", "without-links")
    products = [
        (f"{shop}_{n}", shop, f"old/{slug}")
        for shop in shops
        for n, _, slug, _ in cases
    ]
    observations = [
        (shop, n, handle, None) for shop in shops for n, handle, _, _ in cases
    ]
    matches = find_substring_matches(
        make_dataframe(spark, products, schemas.PRODUCTS),
        make_dataframe(spark, observations, schemas.OBSERVATIONS),
        make_dataframe(
            spark,
            [(n, "a", url, None) for n, url in enumerate(urls)],
            schemas.NUMBERED_LINKS,
        ),
    )
    assert_rows(
        matches,
        [(f"a_{n}", "a", f"old/{slug}", handle, url) for n, handle, slug, url in cases],
    )


def test_suggestion_uses_most_reliable_match_method(spark):
    handles = [
        ("1", "hat"),
        ("2", "hat"),
        ("3", "HAT"),
        ("4", "wool-scarf"),
        ("4", ""),
        ("5", ""),
    ]
    links = [("a", f"/{handle}", handle) for handle in ("hat", "wool-scarf-2", "")]
    suggestions = suggest_urls(
        make_dataframe(spark, [("1", "a", "a/hat")], schemas.PRODUCTS),
        make_dataframe(spark, [(*pair, "a") for pair in handles], schemas.CATALOG),
        make_dataframe(spark, links, schemas.LINKS),
        make_dataframe(
            spark, [("https://www.a/hat", 301, "/products/cap")], schemas.REDIRECT_HOPS
        ),
    )
    assert_rows(
        suggestions,
        [
            ("1", "redirect", "/products/cap"),
            ("2", "handle", "/hat"),
            ("3", "normalized", "/hat"),
            ("4", "similar", "/wool-scarf-2"),
        ],
    )
