"""Unit tests for the business rules."""

import re
import tracemalloc
from datetime import UTC, date, datetime
from itertools import product
from urllib.parse import unquote

import pyarrow as pa
import pytest
from pyspark.sql.functions import array_join, col

from linkhealth import schemas
from linkhealth.functions import dates, preference, statuses, text, urls
from linkhealth.functions.sitemap_xml import parse_entries
from tests.comparison import assert_rows
from tests.frames import make_dataframe


@pytest.fixture
def check(spark):
    def check_cases(function, cases: dict, input_type: str = "string") -> None:
        input_df = make_dataframe(
            spark, [(value,) for value in cases], f"value {input_type}"
        )
        assert_rows(
            input_df.withColumn("result", function(col("value"))), cases.items()
        )

    return check_cases


def test_link_is_dead_only_if_fallback_is_404_or_unreachable(spark):
    cases = [
        (200, None, False, "https_ok"),
        (200, 404, False, "https_ok"),
        (399, 404, False, "https_ok"),
        (600, 404, False, "https_ok"),
        (404, 200, False, "http_ok"),
        (None, 999, False, "http_ok"),
        (404, 404, True, "not_found"),
        (599, 404, True, "not_found"),
        (404, 500, False, "error_counted_alive"),
        (410, 410, False, "error_counted_alive"),
        (400, None, True, "unreachable"),
        (None, None, True, "unreachable"),
    ]
    probes = make_dataframe(
        spark, [("u", *case[:2]) for case in cases], schemas.PROBES
    ).drop("url")
    assert_rows(probes.select("*", statuses.is_dead(), statuses.probe_outcome()), cases)


def test_last_segment_is_returned_unmodified(check):
    check(
        urls.last_segment,
        {
            "a/products/hat": "hat",
            "a/hat/": "",
            "a/hat?v=1": "hat?v=1",
            "hat": "hat",
            None: None,
        },
    )


def test_page_name_ignores_trailing_slashes_query_and_fragment(check):
    check(
        urls.extract_page_name,
        {
            "a/hat//": "hat",
            "a/hat/?v=1/2": "hat",
            "a/hat#x?y": "hat",
            "a/b%2Fc": "b/c",
            "/": "",
        },
    )


def test_normalize_handle_only_lowercases_ascii_and_trims_spaces_and_tabs(check):
    check(
        urls.normalize_handle,
        {" \tHat\t": "hat", "\u00c9T\u00c9": "\u00c9t\u00c9", "\nA": "\na"},
    )


def test_product_id_splits_at_last_underscore(check):
    check(
        urls.extract_product_domain,
        {"a_b.test_12": "a_b.test", "_12": "", "a_": "a", "12": None},
    )
    check(urls.extract_product_number, {"a_b.test_12": "12", "a_": "", "12": "12"})


def test_host_lowercases_and_strips_one_www_prefix(check):
    check(
        urls.host,
        {
            "https://WWW.Shop.example/x": "shop.example",
            "http://www.www.a.test?x": "www.a.test",
            "a://b:80#c://d": "b:80",
            "https://www./x": None,
            "shop.example/x": None,
        },
    )


def test_locale_rank_uses_case_sensitive_substring_match(check):
    check(
        preference.locale_rank,
        {
            "/en/us/green-usb": 1,
            "/us-en/": 2,
            "/us/en/": 3,
            "/en/us/": 4,
            "/EN-US/": 5,
            None: 5,
        },
    )


def test_percent_decode_matches_strict_decoder(check):
    def decode_strict(value: str) -> str:
        try:
            has_bad_escape = re.search("%(?![0-9A-Fa-f]{2})", value)
            return value if has_bad_escape else unquote(value, errors="strict")
        except UnicodeDecodeError:
            return value

    tokens = [
        "",
        "+",
        "%",
        "%2",
        "5",
        "%25",
        "%C3",
        "%a9",
        "\u00e9",
        "%+1",
        "%C0%80",
        "%ED%A0%80",
    ]
    tokens += ["%F0%9F%A7%A6", "%EF%BF%BD", "\ufffd"]
    values = map("".join, product(tokens, repeat=3))
    check(text.percent_decode, {value: decode_strict(value) for value in values})


def test_percent_encode_preserves_path_safe_punctuation(check):
    check(
        text.percent_encode,
        {"a+b (1,5l)": "a+b%20(1,5l)", "\u00e9/%28?": "%C3%A9%2F%2528%3F"},
    )


def test_ngrams_count_code_points(check):
    check(
        lambda value: array_join(text.ngrams(value, 3), "|"),
        {
            "ab": "",
            "aaaa": "aaa",
            "a\nbc": "a\nb|\nbc",
            "\U0001f9e6a": "",
            "a\U0001f9e6\U0001f9e6b": "a\U0001f9e6\U0001f9e6|\U0001f9e6\U0001f9e6b",
        },
    )


def test_timestamps_convert_to_utc_dates(check):
    check(
        dates.utc_date,
        {
            datetime(2024, 1, 23, tzinfo=UTC): date(2024, 1, 23),
            datetime(2024, 1, 22, 23, 59, 59, 999_999, UTC): date(2024, 1, 22),
            datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC): date(1969, 12, 31),
        },
        "timestamp",
    )


def test_parse_date_accepts_only_valid_yyyy_mm_dd(check):
    invalid_dates = [
        "2023-02-29",
        "2024-1-5",
        "2024-01-05 ",
        "2024-01-05\n",
        "0000-01-01",
        "2024",
        "",
    ]
    check(
        dates.parse_date,
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_dates)},
    )


@pytest.mark.parametrize(
    ("content", "entries"),
    [
        ("<url><loc>\n a?x=1&amp;y=&#50;\t</loc></url>", [("url", "a?x=1&y=2")]),
        ("<url><loc><![CDATA[a&b]]></loc></url>", [("url", "a&b")]),
        (
            "<url><!-- <loc>old</loc> --><loc>ne<!-- x -->w</loc></url>",
            [("url", "new")],
        ),
        (
            "<url><i:image><i:loc>pic</i:loc><loc>pic</loc></i:image><i:loc>pic</i:loc></url>",
            [],
        ),
        (
            "<url/><url><loc/></url><loc>stray</loc><other><loc>x</loc></other>",
            [("url", "")],
        ),
        (
            "<url><loc>a</loc></url><sitemap><loc>b</loc></sitemap><url><loc>a</loc></url>",
            [("url", "a"), ("sitemap", "b"), ("url", "a")],
        ),
    ],
)
def test_parse_entries_returns_direct_loc_children_of_url_and_sitemap(content, entries):
    assert (
        parse_entries(f'\ufeff<urlset xmlns="urn:any">{content}</urlset>\n') == entries
    )


# These documents are intentionally malformed.
@pytest.mark.parametrize(
    "body",
    [
        None,
        "",
        "{}",
        "<urlset><url><loc>a</loc></url>",
        "<urlset><url><loc>a&b</loc></url></urlset>",
        "<urlset/>rubbish",
        "<urlset/><urlset/>",
        ' <?xml version="1.0"?><urlset/>',
    ],
)
def test_parse_entries_returns_none_for_malformed_xml(body):
    assert parse_entries(body) is None


def test_parse_entries_blocks_entity_expansion_and_xxe_attacks(tmp_path):
    # Both attack payloads (billion laughs and XXE) are synthetic test data.
    nested_entities = "".join(
        f'<!ENTITY e{n + 1} "{f"&e{n};" * 10}">' for n in range(9)
    )
    assert (
        parse_entries(f'<!DOCTYPE a [<!ENTITY e0 "boom">{nested_entities}]><a>&e9;</a>')
        is None
    )

    (tmp_path / "private").write_text("private text")
    xxe_doctype = (
        f'<!DOCTYPE a [<!ENTITY e SYSTEM "{(tmp_path / "private").as_uri()}">]>'
    )
    assert parse_entries(f"{xxe_doctype}<a><url><loc>&e;</loc></url></a>") == [
        ("url", "")
    ]


def test_body_is_decoded_as_utf8_regardless_of_declared_encoding():
    body = '<?xml version="1.0" encoding="ISO-8859-1"?><a><url><loc>caf\u00e9</loc></url></a>'
    assert parse_entries(pa.py_buffer(body.encode())) == [("url", "caf\u00e9")]


def test_parsing_max_size_sitemap_keeps_only_links_in_memory():
    images = (
        "<image:image><image:loc>https://cdn/\U0001f9e6.jpg</image:loc></image:image>"
        * 150
    )
    pages = (
        f"<url><loc>https://shop/products/{n}</loc>{images}</url>" for n in range(5_000)
    )
    body = pa.py_buffer(f"<urlset>{''.join(pages)}</urlset>".encode())
    assert body.size > 50 * 1024**2
    tracemalloc.start()
    try:
        entries = parse_entries(body)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        entries[-1] == ("url", "https://shop/products/4999") and len(entries) == 5_000
    )
    assert peak_bytes < 5 * 1024**2
