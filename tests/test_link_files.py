"""Tests for reading external link CSV files, split across tasks when it is safe to do so."""

import csv

import pytest
from pyspark.sql.functions import spark_partition_id

from linkhealth import schemas
from linkhealth.sources.folders import Folder
from linkhealth.sources.formats import CSV
from linkhealth.sources.link_files import has_multiline_fields, read_link_file
from tests.comparison import assert_rows
from tests.frames import make_dataframe

LINKS = [(f"shop{n}", f'https://caf\u00e9/{n},"x"\\', f" #{n} ") for n in range(5_000)]


@pytest.fixture
def link_file(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "16k"})

    def write_csv(rows, line_end="\n", header=schemas.LINKS.names):
        with open(tmp_path / "links.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator=line_end).writerows([header, *rows])
        return Folder(spark, file.name)

    return write_csv


def count_nonempty_partitions(df) -> int:
    return df.select(spark_partition_id()).distinct().count()


@pytest.mark.parametrize(
    "line_end, declared", [("\n", False), ("\r\n", False), ("\r\n", None)]
)
def test_large_file_is_split_into_multiple_partitions(link_file, line_end, declared):
    links = read_link_file(link_file(LINKS, line_end), line_breaks=declared)
    assert count_nonempty_partitions(links) > 10
    assert_rows(links, LINKS)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_single_multiline_field_is_detected_and_preserved(link_file, line_end):
    rows = [*LINKS, ("a", "b", 'one "c"\nd,e,f'), *LINKS[:9]]
    file = link_file(rows, line_end)
    assert has_multiline_fields(file)
    assert_rows(read_link_file(file), rows)


@pytest.mark.parametrize("awkward", ['"', "dos\r\nline", "mac\rline"])
def test_link_file_round_trips(spark, folder, awkward):
    rows = [
        ("a", None, ""),
        (None, "", None),
        ("domain", "url", "producthandle"),
        (awkward,) * 3,
    ]
    CSV.write(make_dataframe(spark, rows, schemas.LINKS), folder)
    assert_rows(read_link_file(folder), rows)


def test_read_fails_on_header_mismatch_or_unexpected_multiline_field(link_file):
    with pytest.raises(Exception, match="header does not conform"):
        read_link_file(
            link_file(LINKS[:1], header=["url", "domain", "producthandle"])
        ).collect()
    with pytest.raises(Exception, match="MALFORMED"):
        read_link_file(
            link_file([("a", "two\nlines", "c")]), line_breaks=False
        ).collect()
