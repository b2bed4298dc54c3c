"""Tests for the weekly job and CLI using synthetic data for one healthy and one broken shop."""

import logging
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linkhealth import cli, schemas
from linkhealth.plans import loads
from linkhealth.plans.refresh import RefreshPipeline
from linkhealth.settings import RunSettings
from linkhealth.sources.inputs import TABLE_SCHEMAS, Inputs
from tests.comparison import assert_rows, row_multiset
from tests.frames import make_dataframe, write_parquet
from tests.watched_web import SpyWeb

SETTINGS = RunSettings(date(2024, 1, 30))
OLD = ("2024-01-16", "2024-01-23")
NEW = ("2024-01-23", "2024-01-30")
FRENCH_HAT = "https://moved/fr/hat"
BEST_HAT = "https://moved/us/en/hat"
INHERITED = [
    ("moved_1", "https://moved/older", *OLD),
    *[("gone_1", "https://gone/x", *OLD)] * 2,
]
EXPECTED = [("moved_1", BEST_HAT, *NEW), ("gone_1", "https://gone/x", *OLD)]
TABLES = {
    "product_meta": [("moved_1", "moved", "moved/hat"), ("fine_1", "fine", "fine/cap")],
    "product_details": [("moved", "1", "hat", None), ("fine", "1", "cap", None)],
    "probe_results": [
        ("moved/hat", 404, 404),
        ("fine/cap", 200, 404),
        ("unlisted/x", 404, 404),
    ],
    "sitemap_docs": [
        (
            "https://moved/sitemap.xml",
            "<i><sitemap><loc>sitemap_products</loc></sitemap></i>",
        ),
        (
            "https://fine/sitemap.xml",
            "<i><sitemap><loc>sitemap_collections</loc></sitemap></i>",
        ),
        (
            "sitemap_products",
            f"<s><url><loc>{FRENCH_HAT}</loc><loc>{BEST_HAT}</loc></url></s>",
        ),
        ("sitemap_collections", "<s><url><loc>https://fine/cap</loc></url></s>"),
    ],
    "published_urls": INHERITED,
}
ALL_REQUESTS = [
    "fine/cap",
    "https://moved/sitemap.xml",
    "moved/hat",
    "sitemap_products",
]


@pytest.fixture
def inputs(spark, tmp_path):
    for name, rows in TABLES.items():
        write_parquet(
            tmp_path / "inputs" / f"{name}.parquet", rows, TABLE_SCHEMAS[name]
        )
    return Inputs(spark, str(tmp_path / "inputs"))


@pytest.fixture
def web(inputs, tmp_path):
    return SpyWeb(inputs.recorded_web, tmp_path / "requests.log")


@pytest.fixture
def start(inputs, workspace, web):
    workspace.publication.replace(inputs.published)

    def create_pipeline(settings=SETTINGS, observations=inputs.observations):
        return RefreshPipeline(workspace, settings, inputs.products, observations, web)

    return create_pipeline


def test_stopped_run_resumes_without_duplicate_requests(start, workspace, web):
    start().run_until("probes")
    assert web.requests() == ["fine/cap", "moved/hat"]
    start().run_until("draft")
    assert_rows(workspace.publication.read(), INHERITED)
    assert_rows(start().run(), EXPECTED)
    assert web.requests() == ALL_REQUESTS


def test_rerun_after_completion_starts_fresh_and_is_idempotent(start, web):
    start().run()
    assert_rows(start().run(), EXPECTED)
    assert web.requests() == sorted(ALL_REQUESTS * 2)


def test_failed_stage_preserves_publication_and_stored_probes(start, workspace, web):
    web.is_down = True
    with pytest.raises(Exception, match="the fetcher is down"):
        start().run()
    assert_rows(workspace.publication.read(), INHERITED)
    web.is_down = False
    assert_rows(start().run(), EXPECTED)
    assert web.requests() == ALL_REQUESTS


def test_resumed_run_preserves_rows_published_while_stopped(spark, start, workspace):
    start().run_until("draft")
    appended_row = ("other_1", "https://other/x", *OLD)
    workspace.publication.append(make_dataframe(spark, [appended_row], schemas.REPAIRS))
    assert_rows(start().run(), [*EXPECTED, appended_row])


def test_empty_sample_ends_run_with_warning(start, inputs, workspace, web, caplog):
    pipeline = start(observations=inputs.observations.limit(0))
    with caplog.at_level(logging.WARNING):
        assert pipeline.run().isEmpty()
    assert "the sample is empty" in caplog.text
    assert_rows(workspace.publication.read(), INHERITED)
    assert [row.n_rows for row in pipeline.stage_counts().collect()] == [0] * 9
    assert not web.requests() and not workspace.links.exists()
    assert_rows(start().run(), EXPECTED)


def test_incomplete_run_is_not_resumed_with_different_inputs(spark, start, workspace):
    healthy_observations = make_dataframe(
        spark, TABLES["product_details"][1:], schemas.OBSERVATIONS
    )
    start().run_until("probes")
    start(observations=healthy_observations).run_until("links")
    assert workspace.links.read().isEmpty()
    assert_rows(start().run(), EXPECTED)


def test_second_harvest_repeats_requests(start, web):
    for _ in range(2):
        assert start().harvest().count() == 2
    assert web.requests() == sorted(ALL_REQUESTS * 2)


def test_run_fails_on_corrupt_publication(start, workspace, configure):
    configure({"spark.sql.files.ignoreCorruptFiles": "true"})
    corrupt_version = workspace.publication.current()
    partition = next(Path(corrupt_version.path).glob("*/enddate=*"))
    # This file is intentionally corrupt.
    (partition / "part-9.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception, match="part-9.parquet"):
        start().run()
    assert workspace.publication.current() == corrupt_version


def test_locales_and_sitemap_markers_are_configurable(start):
    french_result = start(replace(SETTINGS, locales=("/fr/",))).run()
    assert ("moved_1", FRENCH_HAT, *NEW) in row_multiset(french_result)
    assert start(replace(SETTINGS, sitemap_markers=("sitemap_pages",))).links.isEmpty()


def test_merge_observations_is_idempotent(spark, odd_dir, workspace):
    tables = Inputs(spark, odd_dir)
    first_batch, second_batch = tables.observations.randomSplit([1.0, 1.0], seed=1)
    loads.merge_observations(workspace, tables.products, first_batch, load_no=1)
    merged_once = loads.merge_observations(
        workspace, tables.products, second_batch, load_no=2
    )
    merged_twice = loads.merge_observations(
        workspace, tables.products, second_batch, load_no=2
    )
    assert row_multiset(merged_once) == row_multiset(merged_twice)


class TestCommandLine:
    @pytest.fixture
    def places(self, inputs, workspace):
        return ["--data", inputs.path, "--workspace", workspace.root.path]

    def test_refresh_publishes_with_run_date_and_prints_report(
        self, places, workspace, capsys
    ):
        args = [
            "refresh",
            *places,
            "--run-date=2024-02-01",
            "--sample-size=5",
            "--format=csv",
        ]
        assert cli.main([*args, "--stop-after=links"]) == 0
        assert workspace.links.exists() and not workspace.publication.exists()
        assert cli.main(args) == 0
        repaired_row = ("moved_1", BEST_HAT, "2024-01-25", "2024-02-01")
        assert_rows(workspace.publication.read(), [repaired_row, EXPECTED[1]])
        assert "|matches      |2 " in capsys.readouterr().out

    @pytest.mark.parametrize(
        "bad",
        [
            "--sample-size=0",
            "--sample-size=ten",
            "--run-date=2024-02-30",
            "--timeout=nan",
        ],
    )
    def test_invalid_arguments_are_rejected_before_writing(
        self, places, workspace, bad
    ):
        with pytest.raises(SystemExit) as exc_info:
            cli.main(["refresh", *places, bad])
        assert exc_info.value.code == 2 and not workspace.root.exists()

    @pytest.mark.parametrize("table", TABLES)
    def test_invalid_input_schema_is_rejected_before_writing(
        self, places, inputs, workspace, table
    ):
        pq.write_table(pa.table({"other": [1]}), Path(inputs.path) / f"{table}.parquet")
        assert cli.main(["refresh", *places, "--database=never_made"]) == 1
        assert not workspace.root.exists()

    def test_loading_harvested_link_file_is_idempotent(self, spark, places, workspace):
        assert_rows(cli.run(spark, ["harvest", *places]), [(2,)])
        for _ in range(2):
            cli.run(spark, ["load", *places, "--run-date=2024-01-30"])
            assert_rows(workspace.publication.read(), EXPECTED)

    def test_load_matches_link_file_against_stored_catalog(
        self, spark, places, named, tmp_path
    ):
        common_args = [
            *places[2:],
            f"--database={named.database}",
            "--run-date=2024-01-30",
        ]
        cli.run(spark, ["harvest", *places[:2], *common_args, "--catalog-buckets=3"])
        link_file = tmp_path / "links.csv"
        link_file.write_text("domain,url,producthandle\nfine,u,cap\nmoved,v,hat\n")
        load_args = [
            "load",
            *common_args,
            "--stored-catalog",
            f"--link-file={link_file}",
        ]
        for extra_args in (["--insert-only", "--no-line-breaks"], []):
            cli.run(spark, load_args + extra_args)
            assert_rows(
                named.publication.read(),
                [("fine_1", "u", *NEW), ("moved_1", "v", *NEW)],
            )

    def test_insert_only_load_is_idempotent(self, spark, places, inputs, workspace):
        links = [
            (1, "moved", BEST_HAT, "hat"),
            (2, "fine", "a", "cap"),
            (3, "fine", "b", "cap"),
        ]
        write_parquet(
            Path(inputs.path) / "shop_links.parquet", links, schemas.NUMBERED_LINKS
        )
        load_args = [
            "load",
            *places,
            "--insert-only",
            "--run-date=2024-01-30",
            "--database=inserts",
        ]
        assert_rows(cli.run(spark, load_args), [(*NEW, 2, 1, 2)])
        assert cli.run(spark, load_args).isEmpty()
        expected_rows = [*INHERITED, ("fine_1", "a", *NEW), ("fine_1", "b", *NEW)]
        assert_rows(spark.table("inserts.published_urls"), expected_rows)

        cli.run(spark, ["compact", "--workspace", workspace.root.path])
        assert_rows(workspace.publication.read(), set(expected_rows[:-1]))

    def test_refresh_publishes_valid_inputs_after_empty_run(
        self, spark, places, inputs, workspace
    ):
        details_path = Path(inputs.path) / "product_details.parquet"
        refresh_args = ["refresh", *places, "--run-date=2024-01-30"]
        write_parquet(details_path, [], schemas.OBSERVATIONS)
        cli.run(spark, [*refresh_args, "--stop-after=links"])
        write_parquet(details_path, TABLES["product_details"], schemas.OBSERVATIONS)
        cli.run(spark, refresh_args)
        assert_rows(workspace.publication.read(), EXPECTED)

    def test_reads_named_tables_and_exports_to_fixed_paths(
        self, spark, inputs, workspace, tmp_path
    ):
        links_dir = tmp_path / "links"
        repairs_dir = tmp_path / "repairs"
        args = [
            "refresh",
            f"--workspace={workspace.root.path}",
            f"--deliver-links={links_dir}",
        ]
        with workspace.declared() as warehouse:
            for index, table in enumerate(TABLES):
                inputs.table(table).write.saveAsTable(
                    f"{warehouse.database}.input{index}"
                )
                args.append(f"--table={table}={warehouse.database}.input{index}")
            with pytest.raises(FileExistsError):
                cli.run(spark, [*args, f"--deliver-publication={inputs.path}"])
            for day in ("2024-01-23", "2024-01-30"):
                cli.run(
                    spark,
                    [
                        *args,
                        f"--deliver-publication={repairs_dir}",
                        f"--run-date={day}",
                    ],
                )
        assert_rows(
            spark.read.schema(schemas.REPAIRS).parquet(str(repairs_dir)), EXPECTED
        )
        expected_links = [("moved", url, "hat") for url in (FRENCH_HAT, BEST_HAT)]
        assert_rows(spark.read.csv(str(links_dir), header=True), expected_links)

    def test_verify_reports_repair_outcomes(self, spark, places, inputs, workspace):
        response = ("https://moved/older", 200, None, None, None, None)
        write_parquet(
            Path(inputs.path) / "http_responses.parquet", [response], schemas.RESPONSES
        )
        workspace.publication.replace(inputs.published)
        assert_rows(cli.run(spark, ["verify", *places]), [("fixed", 1), ("unknown", 1)])

    def test_heal_and_soft_dead_report_summary_counts(
        self, spark, places, inputs, workspace
    ):
        responses = [
            (BEST_HAT, 200, None, None, None, None),
            ("https://gone/products/x", 302, BEST_HAT, None, None, None),
        ]
        write_parquet(
            Path(inputs.path) / "http_responses.parquet", responses, schemas.RESPONSES
        )
        redirected_row = ("gone_1", responses[1][0], *OLD)
        workspace.publication.replace(
            make_dataframe(spark, [INHERITED[0], redirected_row], schemas.REPAIRS)
        )
        actions = cli.run(spark, ["heal", *places, "--run-date=2024-01-30"])
        assert_rows(actions, [("replaced", 1), ("kept", 1)])
        assert_rows(workspace.publication.read(), [EXPECTED[0], redirected_row])
        assert_rows(cli.run(spark, ["soft-dead", *places]), [("published", 1)])

    def test_missing_workspace_fails_without_creating_publication(
        self, places, workspace
    ):
        assert cli.main(["compact", *places[2:]]) == cli.main(["load", *places]) == 1
        assert not workspace.root.exists()

    def test_named_query_writes_result(self, spark, inputs, tmp_path):
        output = str(tmp_path / "verdicts")
        cli.run(
            spark,
            ["query", "find_broken_shops", "--data", inputs.path, "--output", output],
        )
        assert_rows(
            spark.read.parquet(output), [("moved", 1, 1, True), ("fine", 1, 0, False)]
        )

    def test_streamed_links_are_published(self, spark, places, workspace, tmp_path):
        landing_dir = tmp_path / "landing"
        link = (1, "fine", "https://fine/cap", "cap")
        write_parquet(
            landing_dir / "shop_links" / "0.parquet", [link], schemas.NUMBERED_LINKS
        )
        stream_args = ["stream", "publication", *places[2:], f"--landing={landing_dir}"]
        with pytest.raises(FileNotFoundError, match="product_catalog"):
            cli.run(spark, stream_args)
        cli.run(spark, ["refresh", *places, "--run-date=2024-01-30"])
        cli.run(spark, [*stream_args, "--run-date=2024-01-30"])
        assert_rows(
            workspace.publication.read(), [*EXPECTED, ("fine_1", link[2], *NEW)]
        )
