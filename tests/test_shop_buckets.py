"""Bucketing a publication by shop preserves its rows and limits I/O to the affected buckets."""

import random
from dataclasses import replace
from datetime import date
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from linkhealth import cli, schemas
from linkhealth.plans.in_place import merge_links, preview_merge
from linkhealth.settings import RunSettings
from linkhealth.sources.folders import Folder
from linkhealth.sources.formats import DELIMITED, PARQUET
from linkhealth.sources.shop_buckets import SHOP_BUCKET, shop_bucket
from linkhealth.streaming.links import PublicationStream
from tests.comparison import assert_rows
from tests.frames import data_file_stats, make_dataframe, write_parquet

SETTINGS = RunSettings(date(2024, 1, 30))
N_BUCKETS = 4
WEEKS = [("2024-01-02", "2024-01-09"), ("2024-01-09", "2024-01-16")]
NEW_PERIOD = ("2024-01-23", "2024-01-30")
STORED = [
    (f"shop_{shop}_{n}", "old", *WEEKS[n % 2]) for shop in range(12) for n in range(3)
]
CATALOG = [(f"shop_0_{n}", f"hat{n}", "shop_0") for n in (0, 1, 9)]
LINKS = [(shop, f"/{handle}", handle) for _, handle, shop in CATALOG]
LOADED = [(id, f"/{handle}", *NEW_PERIOD) for id, handle, _ in CATALOG] + STORED[2:]


@pytest.fixture
def table(spark, named):
    """Return a bucketed publication, opened without the bucket setting as a later job would."""
    df = make_dataframe(spark, STORED, schemas.REPAIRS)
    replace(named, shop_buckets=N_BUCKETS).publication.replace(df)
    return named.publication


@pytest.fixture
def own_folder(spark) -> str:
    """Return the partition directory name of the bucket containing `shop_0`."""
    (bucket,) = spark.range(1).select(shop_bucket(lit("shop_0"), N_BUCKETS)).first()
    return f"{SHOP_BUCKET}={bucket}"


def test_single_shop_load_reads_and_writes_only_its_bucket(spark, table, own_folder):
    catalog_df = make_dataframe(spark, CATALOG, schemas.CATALOG)
    links_df = make_dataframe(spark, LINKS, schemas.LINKS)
    (n_previewed,) = (
        preview_merge(table, catalog_df, links_df, SETTINGS)
        .agg(F.sum("n_written"))
        .first()
    )
    before = data_file_stats(table.root)
    other_bucket_files = {
        file: file.read_bytes() for file in before if file.parent.name != own_folder
    }
    assert len(other_bucket_files) > len(before) / 2

    # Temporarily corrupt these files to verify that the load does not read them.
    for file in other_bucket_files:
        file.write_text("not a Parquet file")
    merge_links(table, catalog_df, links_df, SETTINGS)
    for file, content in other_bucket_files.items():
        file.write_bytes(content)

    new_files = data_file_stats(table.root).keys() - before.keys()
    assert {file.parent.name for file in new_files} == {own_folder}
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == n_previewed
    assert_rows(table.read(), LOADED)
    assert_rows(spark.table(table.name), LOADED)


def test_stream_rewrites_only_affected_bucket_after_crash(
    spark, table, own_folder, tmp_path
):
    landing_dir = tmp_path / "landing"
    catalog_df = make_dataframe(spark, CATALOG, schemas.CATALOG)
    (landing_dir / "shop_links").mkdir(parents=True)
    job = PublicationStream(
        Folder(spark, str(tmp_path / "job")), catalog_df, table, SETTINGS
    )
    before = data_file_stats(table.root)
    job.follow(Folder(spark, str(landing_dir)))

    numbered_links = [(link_no, *link) for link_no, link in enumerate(LINKS)]
    write_parquet(
        landing_dir / "shop_links" / "0.parquet", numbered_links, schemas.NUMBERED_LINKS
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(Folder, "commit", Mock(side_effect=OSError("power cut")))
        job.follow(Folder(spark, str(landing_dir)))
    assert_rows(spark.table(table.name), STORED)

    job.follow(Folder(spark, str(landing_dir)))
    after = data_file_stats(table.root)
    assert before.items() <= after.items()
    assert {file.parent.name for file in after.keys() - before.keys()} == {own_folder}
    assert_rows(spark.table(table.name), LOADED)


def test_compact_command_preserves_bucket_count_unless_overridden(spark, workspace):
    workspace.publication.replace(make_dataframe(spark, STORED * 2, schemas.REPAIRS))
    for extra_args, n_buckets in (
        (["--shop-buckets=2"], 2),
        ([], 2),
        (["--shop-buckets=1"], 1),
    ):
        cli.run(spark, ["compact", "--workspace", workspace.root.path, *extra_args])
        partition_dirs = {
            file.parent for file in data_file_stats(workspace.publication.current())
        }
        assert len(partition_dirs) == len(WEEKS) * n_buckets
        assert_rows(workspace.publication.read(), STORED)


@pytest.mark.parametrize(
    "stored_format", [PARQUET, DELIMITED], ids=lambda fmt: fmt.name
)
def test_mixed_writes_with_edge_case_ids_match_reference_model(
    spark, named, stored_format
):
    rng = random.Random(5)
    ids = ["", "_", "7", "a_1", "a_2", "a_b_1", "b_", "b_1", "c_1", "caf\u00e9_1"]

    def make_random_rows(n_rows):
        urls = [None, "", 'a,"b"\n']
        periods = [*WEEKS, ("", "")]
        samples = (
            [rng.choice(values) for values in (ids, urls, periods)]
            for _ in range(n_rows)
        )
        return [(id, url, *period) for id, url, period in samples]

    def make_repairs_df(rows):
        return make_dataframe(spark, rows, schemas.REPAIRS)

    table, expected = named.publication, make_random_rows(14)
    replace(table, file_format=stored_format, shop_buckets=3).append(
        make_repairs_df(expected)
    )
    for _ in range(2):
        upserts, deletes, appends = (
            make_random_rows(1),
            make_random_rows(1),
            make_random_rows(4),
        )
        table.upsert(make_repairs_df(upserts), make_repairs_df(deletes))
        table.append(make_repairs_df(appends))
        affected_ids = {row[0] for row in upserts + deletes}
        expected = (
            [row for row in expected if row[0] not in affected_ids] + upserts + appends
        )
        assert_rows(table.read(), expected)
        assert_rows(spark.table(table.name), expected)
    assert all(
        file.parent.name.startswith(SHOP_BUCKET) for file in data_file_stats(table.root)
    )
