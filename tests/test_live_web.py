"""Tests for live requests against in-memory fake servers. No sockets are opened."""

import gzip
import http.client
import io
import socket
import time
from datetime import date
from types import SimpleNamespace

import pytest

from linkhealth import queries, schemas
from linkhealth.sources.inputs import TABLE_SCHEMAS
from linkhealth.sources.replay import ReplayedWeb
from tests.comparison import assert_rows
from tests.frames import make_dataframe, write_parquet

SHOP = "http://shop.example.com"
SHOPS = ["moved", "fine", "plain", "down"]


def answer(status: int, body: bytes = b"", **headers: str) -> bytes:
    fields = {"Content_Length": len(body), **headers}
    header_lines = "".join(
        f"{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    return f"HTTP/1.1 {status} Any\r\n{header_lines}\r\n".encode() + body


@pytest.fixture
def network(monkeypatch):
    """Serve fake plain HTTP responses by request path and record the requests sent."""
    state = SimpleNamespace(
        pages={}, sent=[], peers={}, timeouts=[], seconds_per_byte=0
    )

    def connect(address, timeout, *_):
        state.timeouts.append(timeout)

        def makefile(_mode):
            response = state.pages.get(state.sent[-1].split()[1], answer(404))
            if isinstance(response, Exception):
                raise response
            stream = io.BytesIO(response)

            def read1(size):
                if not state.seconds_per_byte:
                    return stream.read(size)
                time.sleep(state.seconds_per_byte)
                return stream.read(1)

            return SimpleNamespace(read1=read1, close=stream.close)

        return SimpleNamespace(
            getpeername=lambda: (
                state.peers.get(address[0], "93.184.216.34"),
                address[1],
            ),
            sendall=lambda data: state.sent.append(data.decode()),
            makefile=makefile,
            setsockopt=lambda *_: None,
            close=lambda: None,
        )

    monkeypatch.setattr(socket, "create_connection", connect)
    return state


@pytest.fixture
def crawl_dir(tmp_path) -> str:
    tables = {
        "product_meta": [(f"{shop}_1", shop, f"{shop}/hat") for shop in SHOPS],
        "product_details": [(shop, "1", "hat", None) for shop in SHOPS],
        "published_urls": [("fine_1", "https://www.moved/hat#top", "", "")],
    }
    for name, rows in tables.items():
        write_parquet(tmp_path / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
    return str(tmp_path)


def test_weekly_refresh_runs_end_to_end_on_replayed_responses(spark, crawl_dir):
    index_xml = "<i><sitemap><loc>sitemap_products</loc><loc>sitemap_products_huge</loc></sitemap></i>"
    responses = [
        ("https://moved/sitemap.xml", 301, "/index#top", None, 0, 1),
        ("https://moved/index", 200, None, index_xml, None, None),
        ("sitemap_products", 200, None, "<s><url><loc>z/hat</loc></url></s>", 9, 1),
        (
            "sitemap_products_huge",
            200,
            None,
            "<s><url><loc>a/hat</loc></url></s>",
            2**40,
            1,
        ),
    ]
    web = ReplayedWeb(make_dataframe(spark, responses, schemas.RESPONSES))
    published = queries.weekly_refresh_live(spark, crawl_dir, web=web)
    assert_rows(published.filter("id = 'moved_1'").select("url"), [("z/hat",)])
