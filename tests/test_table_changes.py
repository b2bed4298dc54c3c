"""Appends and upserts write only affected partitions, and readers never see partial writes."""

import random
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from linkhealth import schemas
from linkhealth.plans.loads import insert_new_links
from linkhealth.settings import RunSettings
from linkhealth.sources.folders import Folder
from linkhealth.sources.formats import DELIMITED, PARQUET
from tests.comparison import assert_rows, row_multiset
from tests.frames import data_file_stats, final_plan, make_dataframe, write_parquet

OLDEST = ("2024-01-09", "2024-01-16")
OLD = ("2024-01-16", "2024-01-23")
NEW_PERIOD = ("2024-01-23", "2024-01-30")
STORED = [("cold", "c", *OLDEST), ("moves", "m", *OLD), ("stays", "s", *OLD)]


@pytest.fixture
def repairs(spark):
    return lambda *rows: make_dataframe(spark, rows, schemas.REPAIRS)


@pytest.fixture
def table(named, repairs):
    named.publication.replace(repairs(*STORED))
    return named.publication


def assert_table_rows(table, expected) -> None:
    assert_rows(table.read(), expected)
    assert_rows(table.root.spark.table(table.name), expected)


def partitions_with_new_files(table, before: dict) -> set[str]:
    """Return the `enddate` partition values with new files; assert existing files are unchanged."""
    after = data_file_stats(table.root)
    assert before.items() <= after.items()
    return {
        file.parent.name.removeprefix("enddate=")
        for file in after.keys() - before.keys()
    }


def test_append_adds_files_without_modifying_existing_ones(table, repairs):
    before = data_file_stats(table.root)
    version = table.current()
    new_rows = [
        ("stays", "again", *OLD),
        ("new", None, *NEW_PERIOD),
        ("new", None, *NEW_PERIOD),
    ]
    table.append(repairs(*new_rows))
    assert_table_rows(table, STORED + new_rows)
    assert partitions_with_new_files(table, before) == {OLD[1], NEW_PERIOD[1]}
    assert table.root.names() == [version.name]


def test_empty_appends_and_upserts_write_nothing(workspace, repairs):
    publication = workspace.publication
    publication.append(repairs())
    publication.upsert(repairs())
    assert not publication.root.exists()

    publication.append(repairs(*STORED))
    before = set(Path(workspace.root.path).rglob("*"))
    publication.append(repairs())
    publication.upsert(repairs(), removed=repairs(("unknown", "u", *NEW_PERIOD)))
    assert set(Path(workspace.root.path).rglob("*")) == before


def test_load_writes_only_new_rows_and_is_idempotent(spark, named, table):
    catalog_df = make_dataframe(
        spark, [(id, id, "a") for id in ("stays", "new", "taken")], schemas.CATALOG
    )
    candidate_links = [("a", "x", "stays"), ("a", "y", "new"), ("a", "c", "taken")]
    load_args = (
        named,
        catalog_df,
        make_dataframe(spark, candidate_links, schemas.LINKS),
        RunSettings(date(2024, 1, 30)),
    )
    before = data_file_stats(table.root)
    assert_rows(insert_new_links(*load_args), [("new", "y", *NEW_PERIOD)])
    assert partitions_with_new_files(table, before) == {NEW_PERIOD[1]}

    before = data_file_stats(table.root)
    assert insert_new_links(*load_args).isEmpty()
    assert data_file_stats(table.root) == before
    assert_table_rows(table, [*STORED, ("new", "y", *NEW_PERIOD)])


def test_rows_from_failed_or_killed_append_are_never_committed(table, repairs):
    failing_expr = when(col("id") == "bad", raise_error("out of order")).otherwise("u")
    with pytest.raises(Exception, match="out of order"):
        table.append(
            repairs(("good", "", *NEW_PERIOD), ("bad", "", *NEW_PERIOD)).withColumn(
                "url", failing_expr
            )
        )
    assert_table_rows(table, STORED)

    # Simulate the output of a completed task left behind by a killed application.
    task_dir = Path(table.current().path, "_temporary/0/task_2024_0001_m_000000")
    orphan_file = (
        task_dir / f"startdate={NEW_PERIOD[0]}/enddate={NEW_PERIOD[1]}/part-0.parquet"
    )
    write_parquet(orphan_file, [("good", "u")], StructType(schemas.REPAIRS[:2]))
    table.append(repairs(("good", "u", *NEW_PERIOD)))
    assert_table_rows(table, [*STORED, ("good", "u", *NEW_PERIOD)])


def test_upsert_rewrites_only_affected_partitions(table, repairs):
    before = data_file_stats(table.root)
    table.upsert(repairs(("moves", "better", *NEW_PERIOD)))
    assert_table_rows(table, [STORED[0], STORED[2], ("moves", "better", *NEW_PERIOD)])
    assert partitions_with_new_files(table, before) == {OLD[1], NEW_PERIOD[1]}

    before = data_file_stats(table.root)
    table.upsert(repairs(("moves", "best", *NEW_PERIOD)), removed=repairs(STORED[0]))
    assert_table_rows(table, [STORED[2], ("moves", "best", *NEW_PERIOD)])
    assert partitions_with_new_files(table, before) == {NEW_PERIOD[1]}


def test_deleting_missing_key_does_not_rewrite_its_partition(table, repairs):
    composite_key_table = replace(table, key=(*table.partition_by, "id"))
    before = data_file_stats(table.root)
    composite_key_table.upsert(
        repairs(), removed=repairs(("absent", None, *OLDEST), STORED[1])
    )
    assert_table_rows(table, [STORED[0], STORED[2]])
    assert partitions_with_new_files(table, before) == {OLD[1]}


def test_read_after_upsert_uses_single_partition_pruned_scan(spark, table, repairs):
    table.upsert(repairs(("moves", "better", *NEW_PERIOD)))
    (pruned_file,) = (
        file
        for file in data_file_stats(table.root)
        if file.parent.name.endswith(OLDEST[1])
    )
    # Corrupt this file to verify that the scan prunes its partition.
    pruned_file.write_text("not a Parquet file")
    for df in (table.read(), spark.table(table.name)):
        plan = final_plan(df.filter(col("enddate") >= OLD[1]))
        assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_readers_see_one_row_per_id_at_every_upsert_step(
    spark, table, repairs, monkeypatch
):
    snapshots = set()

    def with_snapshot(func):
        def wrapper(*args, **kwargs):
            result = func(*args, **kwargs)
            for df in (table.read(), spark.table(table.name)):
                snapshots.add(tuple(sorted(row_multiset(df.select("url")).elements())))
            return result

        return wrapper

    monkeypatch.setattr(spark, "sql", with_snapshot(spark.sql))
    for method_name in ("write_note", "commit"):
        monkeypatch.setattr(
            Folder, method_name, with_snapshot(getattr(Folder, method_name))
        )
    table.upsert(repairs(("moves", "n", *NEW_PERIOD)))
    assert snapshots == {(("c",), ("m",), ("s",)), (("c",), ("n",), ("s",))}


def test_interrupted_upsert_leaves_table_unchanged(table, repairs):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="power cut"
    ):
        patch.setattr(Folder, "commit", Mock(side_effect=OSError("power cut")))
        table.upsert(repairs(("cold", "lost", *NEW_PERIOD)))
    assert_table_rows(table, STORED)
    table.upsert(repairs(("new", "n", *NEW_PERIOD)))
    assert_table_rows(table, [*STORED, ("new", "n", *NEW_PERIOD)])


def test_version_is_unused_only_when_none_of_its_partitions_are_referenced(
    table, repairs
):
    first_version = table.current()
    table.upsert(repairs(("moves", "better", *NEW_PERIOD)))
    assert table.unused_versions() == []
    second_version = table.current()
    table.upsert(repairs(("cold", "warm", *NEW_PERIOD)))
    assert (
        table.unused_versions() == [first_version]
        and table.unused_versions(since=second_version) == []
    )

    table.replace(table.read())
    assert len(table.unused_versions()) == 3
    assert table.root.spark.read.parquet(table.current().path).count() == 3


def test_read_fails_on_missing_partition(table, repairs):
    table.upsert(repairs(("moves", "better", *NEW_PERIOD)))
    next_version = table.next_version()
    next_version.write_note("_LOCATIONS", ["v000000.parquet/startdate=a/enddate=b"])
    next_version.commit()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        table.read()


@pytest.mark.parametrize(
    "stored_format", [PARQUET, DELIMITED], ids=lambda fmt: fmt.name
)
@pytest.mark.parametrize(
    "partition_by", [schemas.REPAIR_PARTITIONS, ()], ids=["dated", "flat"]
)
def test_mixed_writes_match_reference_model(
    named, repairs, stored_format, partition_by
):
    rng = random.Random(3)
    periods = [
        OLD,
        NEW_PERIOD,
        ("", ""),
        ("007", "a/b"),
        ("it's 50%41", "caf\u00e9 = {*}+\n"),
    ]

    def make_random_rows(n_rows):
        urls = [None, "", 'a,"b"\n', "c"]
        ids = (str(rng.randrange(12)) for _ in range(n_rows))
        return [(id, rng.choice(urls), *rng.choice(periods)) for id in ids]

    table, expected = replace(
        named.publication, partition_by=partition_by
    ), make_random_rows(14)
    replace(table, file_format=stored_format).replace(repairs(*expected))
    for _ in range(3):
        upserts, deletes, appends = (
            make_random_rows(1),
            make_random_rows(1),
            make_random_rows(4),
        )
        table.upsert(repairs(*upserts), repairs(*deletes))
        table.append(repairs(*appends))
        affected_ids = {row[0] for row in upserts + deletes}
        expected = (
            [row for row in expected if row[0] not in affected_ids] + upserts + appends
        )
        assert_table_rows(table, expected)
