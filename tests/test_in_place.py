"""Tests that in-place loads and compactions match a full rewrite but write only changed partitions."""

from collections import Counter
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from linkhealth import cli, schemas
from linkhealth.operators.revisions import compute_compaction_revisions
from linkhealth.plans.in_place import drop_superseded, merge_links, preview_merge
from linkhealth.queries import publication_sql
from linkhealth.settings import RunSettings
from linkhealth.sources.folders import Folder
from tests.comparison import assert_matches_sql, assert_rows
from tests.frames import data_file_stats, make_dataframe

SETTINGS = RunSettings(date(2024, 1, 30))
FIRST = ("2024-01-02", "2024-01-09")
SECOND = ("2024-01-09", "2024-01-16")
THIRD = ("2024-01-16", "2024-01-23")
NEW = ("2024-01-23", "2024-01-30")


def count_rows_written(table, files_before: dict) -> Counter:
    """Count rows in new files by `enddate`, asserting that existing files are unchanged."""
    files_after = data_file_stats(table.root)
    row_counts = Counter()
    assert files_before.items() <= files_after.items()
    for file in files_after.keys() - files_before.keys():
        row_counts[file.parent.name.removeprefix("enddate=")] += pq.read_metadata(
            file
        ).num_rows
    return row_counts


def test_merge_matches_preview_and_is_atomic_and_idempotent(spark, named):
    retained = [("cold", "c", *FIRST), ("stays", None, *SECOND)]
    superseded = [
        ("moves", "m", *SECOND),
        ("moves", "m", *THIRD),
        ("moves", None, *THIRD),
    ]
    table = named.publication
    table.replace(make_dataframe(spark, retained + superseded, schemas.REPAIRS))
    catalog = make_dataframe(
        spark, [(id, id, "a") for id in ("moves", "new", "cold")], schemas.CATALOG
    )
    links = [
        ("a", "/a", "moves"),
        ("a", "/en-us", "moves"),
        ("a", None, "new"),
        ("a", "x", None),
    ]
    merge_args = (
        table,
        catalog,
        make_dataframe(spark, links * 2, schemas.LINKS),
        SETTINGS,
    )

    assert_rows(
        preview_merge(*merge_args),
        [
            (*FIRST, 1, 0, 0, 0, "untouched"),
            (*SECOND, 2, 1, 0, 1, "rewritten"),
            (*THIRD, 2, 2, 0, 0, "dropped"),
            (*NEW, 0, 0, 2, 2, "created"),
        ],
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="power cut"
    ):
        patch.setattr(Folder, "commit", Mock(side_effect=OSError("power cut")))
        merge_links(*merge_args)
    assert_rows(spark.table(table.name), retained + superseded)

    files_before = data_file_stats(table.root)
    upserted = [("moves", "/en-us", *NEW), ("new", None, *NEW)]
    merge_links(*merge_args)
    version = table.current()
    assert_rows(merge_links(*merge_args), retained + upserted)
    assert_rows(spark.table(table.name), retained + upserted)
    assert count_rows_written(table, files_before) == {SECOND[1]: 1, NEW[1]: 2}
    assert table.current() == version


def test_compaction_rewrites_only_partitions_with_superseded_rows(spark, workspace):
    retained = [("cold", "c", *FIRST), ("twice", None, *SECOND), ("moved", "new", *NEW)]
    superseded = [
        ("twice", None, *SECOND),
        ("moved", "/en-us", *THIRD),
        ("moved", "", "", ""),
    ]
    table = workspace.publication
    table.replace(make_dataframe(spark, retained + superseded, schemas.REPAIRS))
    files_before = data_file_stats(table.root)
    for _ in range(2):
        assert_rows(drop_superseded(table), retained)
    assert count_rows_written(table, files_before) == {SECOND[1]: 1}


def test_compaction_produces_one_revision_for_skewed_product(spark):
    product_id = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    columns = product_id, (col("id") % 7).cast("string"), *map(lit, FIRST)
    published = spark.range(90_000).select(*columns).toDF(*schemas.REPAIRS.names)
    assert_rows(
        compute_compaction_revisions(published), [(*FIRST, "hot", "0", True, 29_999, 0)]
    )


def test_cli_previews_loads_and_compacts_in_place(spark, workspace, tiny_dir):
    in_place_args = ["--workspace", workspace.root.path, "--in-place"]
    load_args = ["load", "--data", tiny_dir, "--run-date", "2024-01-30"]
    preview = cli.run(
        spark, [*load_args, "--workspace", workspace.root.path, "--dry-run"]
    )
    assert_matches_sql(preview, publication_sql.LOAD_EFFECTS, tiny_dir)
    assert not Path(workspace.root.path).exists()

    cli.run(spark, [*load_args, *in_place_args, "--format", "delimited"])
    files_before = data_file_stats(workspace.root)
    cli.run(spark, ["compact", *in_place_args])
    assert data_file_stats(workspace.root) == files_before
    assert_matches_sql(
        workspace.publication.read(), publication_sql.UPSERTED_PUBLICATION, tiny_dir
    )
