"""Tests for healing published URLs against synthetic HTTP responses."""

from datetime import date
from types import SimpleNamespace

import pytest

from linkhealth import schemas
from linkhealth.plans.healing import heal_publication
from linkhealth.settings import RunSettings
from linkhealth.sources.folders import Folder
from linkhealth.sources.replay import ReplayedWeb
from linkhealth.sources.web import RecordedWeb
from tests.comparison import assert_rows
from tests.frames import data_file_stats, make_dataframe
from tests.watched_web import SpyWeb

COLD = ("2024-01-09", "2024-01-16")
OLD = ("2024-01-16", "2024-01-23")
NEW_PERIOD = ("2024-01-23", "2024-01-30")
SHOP = "https://a"

# Path -> (HTTP status, redirect target). Unlisted paths return no response.
PAGES = {
    "/products/fine": (200, None),
    "/renamed": (301, "/renamed-again"),
    "/renamed-again": (308, "/products/fine#top"),
    "/on-sale": (302, "/renamed"),
    "/to-home": (301, "/"),
    "/": (200, None),
    "/blocked": (403, None),
    "/gone": (404, None),
    "/en-us/hat": (404, None),
    "/fr/hat": (200, None),
    "/us/en/hat": (200, None),
}

# Product ID -> (handle, published path, expected action, expected path after healing).
PRODUCTS = {
    "moved": ("hat", "/renamed", "moved", "/products/fine"),
    "temporary": ("hat", "/on-sale", "kept", "/on-sale"),
    "soft": ("hat", "/to-home", "kept", "/to-home"),
    "blocked": ("hat", "/blocked", "kept", "/blocked"),
    "dead": ("hat", "/en-us/hat", "replaced", "/us/en/hat"),
    "silent": ("hat", "/silent", "replaced", "/us/en/hat"),
    "outage": ("cap", "/silent", "kept", "/silent"),
    "gone": ("cap", "/gone", "retired", None),
}


def test_interrupted_healing_resumes_without_duplicate_requests(
    spark, named, tmp_path, monkeypatch
):
    responses = [
        (SHOP + path, *response, None, None, None) for path, response in PAGES.items()
    ]
    page_spy = SpyWeb(
        ReplayedWeb(make_dataframe(spark, responses, schemas.RESPONSES)),
        tmp_path / "log",
    )
    links = "".join(f"<url><loc>{SHOP}{path}</loc></url>" for path in PAGES)
    documents = [
        (
            f"{SHOP}/sitemap.xml",
            "<i><sitemap><loc>sitemap_products</loc></sitemap></i>",
        ),
        ("sitemap_products", f"<urlset>{links}</urlset>"),
        ("https://healthy/sitemap.xml", "<i/>"),
    ]
    documents = make_dataframe(spark, documents, schemas.DOCUMENTS)
    recording = SimpleNamespace(documents=documents, probe_results=documents)
    sitemap_spy = SpyWeb(RecordedWeb(recording), tmp_path / "log")

    handles = [(id, handle, "a") for id, (handle, *_) in PRODUCTS.items()]
    catalog = make_dataframe(
        spark, [*handles, ("cold", "x", "healthy")], schemas.CATALOG
    )
    cold_row = ("cold", f"{SHOP}/products/fine", *COLD)
    superseded_row = ("soft", "never asked", "", "")
    published = [(id, SHOP + path, *OLD) for id, (_, path, *_) in PRODUCTS.items()]
    published += [cold_row, superseded_row, ("blank", None, *OLD)]
    named.publication.replace(make_dataframe(spark, published, schemas.REPAIRS))
    heal_args = named, catalog, page_spy, sitemap_spy, RunSettings(date(2024, 1, 30))

    def fail_publication_commit(folder, original_commit=Folder.commit):
        if folder.path.startswith(named.publication.root.path):
            raise OSError("power cut")
        original_commit(folder)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Folder, "commit", fail_publication_commit)
        heal_publication(*heal_args)
    assert_rows(named.publication.read(), published)

    period_by_action = {"kept": OLD, "retired": (None, None)}
    expected = [
        (
            id,
            action,
            SHOP + old,
            new and SHOP + new,
            *period_by_action.get(action, NEW_PERIOD),
        )
        for id, (_, old, action, new) in PRODUCTS.items()
    ]
    expected += [
        ("cold", "kept", cold_row[1], *cold_row[1:]),
        ("blank", "retired", *[None] * 4),
    ]
    assert_rows(heal_publication(*heal_args), expected)
    remaining = [
        (id, *repair) for id, action, _, *repair in expected if action != "retired"
    ]
    assert_rows(spark.table(named.publication.name), remaining)
    archived = [
        ("gone", f"{SHOP}/gone", *OLD, NEW_PERIOD[1]),
        ("blank", None, *OLD, NEW_PERIOD[1]),
    ]
    assert_rows(named.retired.read(), archived)

    requests = page_spy.requests()
    assert (
        len(requests) == len(set(requests))
        and "https://healthy/sitemap.xml" not in requests
    )
    assert (
        sum(COLD[0] in str(file) for file in data_file_stats(named.publication.root))
        == 1
    )
