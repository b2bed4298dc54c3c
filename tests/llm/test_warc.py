"""Test writing WARC archives and reading them in splits. All pages are synthetic."""

import gzip
import io
import random
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1

import pytest

from linkhealth.llm import queries
from linkhealth.llm.warc import list_pages, write_warc
from linkhealth.llm.warc_reader import (
    CORRUPT,
    ArchiveReader,
    CorruptArchiveError,
    read_warc,
)
from tests.comparison import assert_rows
from tests.frames import make_dataframe
from tests.llm.corpus import edge_case_rows

PAGES_SCHEMA = "page_id long, url string, html string, digest int"
NOON = datetime(2024, 1, 30, 12, tzinfo=UTC)


def make_gzip_member(block, level=6):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <a>\r\nContent-Length: {len(block)}"
    return gzip.compress(header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n", level)


def read_in_splits(data, split_bytes, salvage=False):
    """Return the content block of each record and the length of each corrupt byte range."""
    reader = ArchiveReader(io.BytesIO(data), len(data), "memory", salvage)
    starts = range(0, len(data), split_bytes)
    splits = (reader.records(start, start + split_bytes) for start in starts)
    return [
        int(headers["skipped-bytes"]) if headers["warc-type"] == CORRUPT else block
        for split in splits
        for _, (headers, block) in split
    ]


def test_each_record_is_read_once_regardless_of_split_boundaries():
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 9,
        make_gzip_member(b"nested") * 2,
        gzip.compress(b"plain"),
        b"last",
    ]
    data = b"".join(make_gzip_member(block, level=0) for block in blocks)
    for split_bytes in range(1, len(data) + 2, 3):
        assert read_in_splits(data, split_bytes) == blocks


@pytest.mark.parametrize("split_bytes", [20_000, 70_001])
def test_large_nested_archive_is_not_parsed_as_records(split_bytes):
    rng = random.Random(0)
    nested_archive = b"".join(make_gzip_member(rng.randbytes(3_000)) for _ in range(70))
    blocks = [b"first", nested_archive, *(rng.randbytes(9_000) for _ in range(20))]
    data = b"".join(make_gzip_member(block, level=0) for block in blocks)
    assert read_in_splits(data, split_bytes) == blocks


@pytest.mark.parametrize("split_bytes", [50, 130, 10_000])
def test_corrupt_member_raises_without_salvage(split_bytes):
    members = [make_gzip_member(b"record %d" % n) for n in range(6)]
    # The archives are corrupted on purpose.
    for index in range(len(members)):
        data = b"".join([*members[:index], members[index][:-9], *members[index + 1 :]])
        with pytest.raises(CorruptArchiveError):
            read_in_splits(data, split_bytes)


@pytest.mark.parametrize("split_bytes", [7, 50, 130, 10_000])
def test_salvage_skips_only_the_corrupt_member(split_bytes):
    blocks = [b"record %d" % n for n in range(6)]
    members = [make_gzip_member(block) for block in blocks]
    # Corrupt one member on purpose: truncate it, drop its first byte or zero it out.
    for index, valid_member in enumerate(members):
        for corrupt_member in (
            valid_member[:-9],
            valid_member[1:],
            bytes(len(valid_member)),
        ):
            data = b"".join([*members[:index], corrupt_member, *members[index + 1 :]])
            expected = [*blocks[:index], len(corrupt_member), *blocks[index + 1 :]]
            assert read_in_splits(data, split_bytes, salvage=True) == expected


@pytest.mark.parametrize("seed", range(5))
def test_salvage_accounts_for_every_byte_regardless_of_split_boundaries(seed):
    rng = random.Random(seed)
    members = [
        make_gzip_member(rng.randbytes(rng.randint(0, 20_000))) for _ in range(60)
    ]
    # Four members are truncated on purpose.
    for index in rng.sample(range(60), 4):
        members[index] = members[index][: rng.randrange(1, len(members[index]) - 8)]
    data = b"".join(members)
    unsplit_result = read_in_splits(data, len(data), salvage=True)
    assert sum(
        part if isinstance(part, int) else len(make_gzip_member(part))
        for part in unsplit_result
    ) == len(data)
    for split_bytes in (9_000, 70_001, 200_000):
        assert read_in_splits(data, split_bytes, salvage=True) == unsplit_result


def test_salvage_emits_a_row_for_the_corrupt_range(spark, tmp_path):
    # The archive is truncated on purpose.
    valid_member = make_gzip_member(b"sound")
    (tmp_path / "cut.warc.gz").write_bytes(
        valid_member + make_gzip_member(b"lost")[:40]
    )
    records = read_warc(spark, str(tmp_path), split_bytes=30, salvage=True)
    assert_rows(
        records.select("offset", "record_type", "payload", "headers.skipped-bytes"),
        [(0, "resource", b"sound", None), (len(valid_member), CORRUPT, b"", "40")],
    )


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_edge_case_pages_round_trip(spark, tmp_path, min_revisit_bytes):
    urls = [
        "https://a.example/\u00e9 x\r\nWARC-Type: forged",
        None,
        "",
        "http://b.example/?q=%20",
    ]
    texts = [*edge_case_rows(), (70, "HTTP/1.1 404\r\n\r\nWARC/1.1\r\n\r\n")]
    rows = [(page_id, urls[n % 4], html, n) for n, (page_id, html) in enumerate(texts)]
    path = str(tmp_path / "odd pages")
    assert write_warc(
        make_dataframe(spark, rows, PAGES_SCHEMA), path, NOON, min_revisit_bytes
    ) == len(rows)

    expected_pages, expected_records = [], []
    for page_id, html in texts:
        payload = (html or "").encode()
        original_id = min(
            n
            for n, other_html in texts
            if (other_html or "") == (html or "") and n is not None
        )
        is_revisit = page_id != original_id and len(payload) >= min_revisit_bytes
        type_and_ref = ("revisit", original_id) if is_revisit else ("response", None)
        expected_pages.append(
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
        expected_records.append((200, b"" if is_revisit else payload))
    records = read_warc(spark, path, split_bytes=30_000)
    assert_rows(records.select("http_status", "payload"), expected_records)
    assert_rows(list_pages(records), expected_pages)


def test_empty_table_produces_empty_archive(spark, tmp_path):
    assert write_warc(make_dataframe(spark, [], PAGES_SCHEMA), str(tmp_path), NOON) == 0
    assert_rows(list_pages(read_warc(spark, str(tmp_path))), [])


def test_existing_archives_are_not_overwritten(spark, tmp_path):
    (tmp_path / "part-00000.warc.gz").write_bytes(make_gzip_member(b"old"))
    with pytest.raises(FileExistsError):
        write_warc(
            make_dataframe(spark, [(1, "", "", 0)], PAGES_SCHEMA), str(tmp_path), NOON
        )
    assert_rows(read_warc(spark, str(tmp_path)).select("payload"), [(b"old",)])


def test_archived_pages_query_returns_every_page(spark, small_dir):
    pages = (
        queries.read_corpus_table(spark, small_dir, "pages")
        .orderBy("page_id")
        .fillna("")
    )
    first_id_by_html, expected = {}, []
    for page_id, html in pages.select("page_id", "html").collect():
        original_id = first_id_by_html.setdefault(html, page_id)
        payload = html.encode()
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert_rows(queries.archived_pages(spark, small_dir), expected)
