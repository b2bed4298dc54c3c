"""Streaming job behavior with late data, restarts and replayed batches."""

import random
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from linkhealth import cli, schemas
from linkhealth.plans.workspace import Workspace
from linkhealth.settings import RunSettings
from linkhealth.sources.folders import Folder
from linkhealth.sources.inputs import TABLE_SCHEMAS
from linkhealth.sources.tables import VersionedTable
from linkhealth.streaming.activity import RecentActivityStream
from linkhealth.streaming.catalog import CatalogStream, LatestHandleStream
from linkhealth.streaming.job import read_landing, pre_deduplicate
from linkhealth.streaming.keyed import TableSink
from linkhealth.streaming.links import PublicationStream, SitemapLinkStream
from linkhealth.streaming.probes import (
    DeadAfterCrawlStream,
    DeadStreakStream,
    ShopVoteStream,
)
from tests.comparison import assert_rows, row_multiset
from tests.frames import data_file_stats, final_plan, make_dataframe, write_parquet
from tests.traffic import count_shuffled_rows


def day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month, tzinfo=UTC)


def probe(probe_id: int, probed_at: datetime, dead: bool, url: str = "a/hat") -> tuple:
    return probe_id, "a", url, probed_at, 404 if dead else 200, None, None


@pytest.fixture
def deliver(spark, tmp_path):
    """Write rows to the landing directory, then run the job until all input is processed."""
    landing_dir = tmp_path / "landing"
    file_counter = count()

    def write_and_run(job, **rows_by_table):
        for table in job.tables:
            (landing_dir / table).mkdir(parents=True, exist_ok=True)
        for table, rows in rows_by_table.items():
            write_parquet(
                landing_dir / table / f"{next(file_counter)}.parquet",
                rows,
                TABLE_SCHEMAS[table],
            )
        job.follow(Folder(spark, str(landing_dir)))
        return job.read()

    return write_and_run


@pytest.fixture(params=["before", "after"])
def deliver_with_crash(request, deliver, monkeypatch):
    """Like `deliver`, but crash the job just before or after a commit, then replay the batch."""
    original_commit = Folder.commit

    def crash_and_recover(job, successful_commits=0, **rows_by_table):
        commit_counter = count()

        def commit_with_failure(version):
            should_fail = next(commit_counter) == successful_commits
            if not should_fail or request.param == "after":
                original_commit(version)
            if should_fail:
                raise RuntimeError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            patch.setattr(Folder, "commit", commit_with_failure)
            deliver(job, **rows_by_table)
        return deliver(job)

    return crash_and_recover


def make_observations(shops: range, days: range) -> list[tuple]:
    return [(f"shop{shop}", "1", "hat", day(n)) for shop in shops for n in days]


def make_dead_probes(shops: range, days: range, first_id: int) -> list[tuple]:
    rows = enumerate(make_observations(shops, days), first_id)
    return [
        (n, shop, f"{shop}/hat", seen_at, 404, None, None)
        for n, (shop, _, _, seen_at) in rows
    ]


@pytest.mark.parametrize(
    "job_type, n_rewritten",
    [
        (LatestHandleStream, 1),
        (ShopVoteStream, 1),
        (RecentActivityStream, 8),
        (DeadStreakStream, 1),
        (DeadAfterCrawlStream, 1),
    ],
)
def test_small_batch_rewrites_only_affected_partitions(
    spark, named, deliver, job_type, n_rewritten
):
    job = job_type(named.root, name=named.qualified_name("result"))

    def run_batch(shops, days, first_id):
        rows_by_table = {
            "product_details": make_observations(shops, days),
            "probe_log": make_dead_probes(shops, days, first_id),
        }
        return deliver(job, **{table: rows_by_table[table] for table in job.tables})

    old_df = run_batch(range(12), range(1, 29), first_id=0)
    before = data_file_stats(job.folder)
    new_df = run_batch(range(1), range(29, 30), first_id=1_000)

    assert before.items() <= data_file_stats(job.folder).items()
    new_files = set(new_df.inputFiles()) - set(old_df.inputFiles())
    assert (
        len({Path(file).parent for file in new_files})
        == n_rewritten
        < len(new_df.inputFiles()) / 3
    )
    assert row_multiset(new_df) != row_multiset(old_df)
    assert "Exchange" not in final_plan(new_df)
    assert row_multiset(
        spark.table(named.qualified_name("result")).select(new_df.columns)
    ) == row_multiset(new_df)


def test_sink_removes_only_its_own_superseded_versions(spark, folder):
    schema = StructType.fromDDL("k string, v int")
    table = VersionedTable(folder, schema, partition_by=["k"], key=["k"])
    table.replace(make_dataframe(spark, [("busy", 0)], schema))
    sink = TableSink(table, kept_versions=2)
    for row in [("quiet", 1), ("busy", 2), ("busy", 3), ("busy", 4)]:
        sink.upsert(make_dataframe(spark, [row], schema))
    snapshot_df = table.read()
    sink.upsert(make_dataframe(spark, [], schema))
    sink.upsert(make_dataframe(spark, [("busy", 5)], schema))

    assert folder.names() == [f"v00000{version}.parquet" for version in (1, 2, 5, 6)]
    assert_rows(snapshot_df, [("quiet", 1), ("busy", 4)])
    assert_rows(table.read(), [("quiet", 1), ("busy", 5)])


def test_pre_deduplicate_reduces_duplicates_and_keeps_all_distinct_rows(spark):
    distinct_rows = [("a", day(1)), ("a", None), (None, None), ("", None)]
    duplicates_df = make_dataframe(
        spark, distinct_rows * 5000, "text string, at timestamp"
    ).coalesce(1)
    row_counts = row_multiset(pre_deduplicate(duplicates_df))
    assert set(row_counts) == set(distinct_rows) and row_counts.total() <= 8


def test_catalog_join_matches_regardless_of_arrival_order(folder, deliver):
    job = CatalogStream(folder)
    first_meta = ("a_1", "a", "u")
    second_meta = ("a_2", None, "u")
    assert deliver(
        job, product_meta=[first_meta], product_details=[("a", "2", None, None)]
    ).isEmpty()
    observations = [("a", "1", "hat", day(1)), ("a", "2", None, day(2))]
    catalog_df = deliver(
        job, product_meta=[first_meta, second_meta], product_details=observations * 2
    )
    assert_rows(catalog_df, [("a_1", "hat", "a"), ("a_2", None, None)])


def test_late_observation_does_not_overwrite_newer_handle(
    folder, deliver, deliver_with_crash
):
    job = LatestHandleStream(folder)
    deliver(job, product_details=[("a", "1", "new", day(20))])
    late_observations = [("a", "1", "old", day(1)), ("a", "1", "new", day(10))]
    handles_df = deliver_with_crash(job, product_details=late_observations)
    assert_rows(handles_df, [("a", "1", "new", day(1), day(20), 2)])


def test_activity_counts_redelivered_row_once(folder, deliver, deliver_with_crash):
    job = RecentActivityStream(folder, lookback_days=1)
    observation = ("a", "1", None, day(2))
    deliver(job, product_details=[observation])
    counts_df = deliver_with_crash(
        job, product_details=[observation, ("a", "1", "hat", day(1))]
    )
    assert_rows(
        counts_df.drop("domain", "startdate"),
        [(date(2024, 1, 1), 1, 1), (date(2024, 1, 2), 2, 1), (date(2024, 1, 3), 1, 1)],
    )


def test_activity_does_not_explode_products_per_window(spark, folder, deliver):
    job = RecentActivityStream(folder)
    rows = [("a", str(n), "hat", day(9)) for n in range(20_000)]
    assert count_shuffled_rows(
        spark, lambda: deliver(job, product_details=rows)
    ) < 4 * len(rows)
    assert folder.size() < 20 * len(rows)
    assert_rows(
        job.read().select("n_observations", "n_products"), [(20_000, 20_000)] * 8
    )


def test_activity_matches_brute_force_after_each_out_of_order_batch(folder, deliver):
    job = RecentActivityStream(folder)
    rng = random.Random(3)
    week = timedelta(days=7)
    column_values = "abc", "123", ["hat", "", None], [day(n) for n in range(1, 25)]
    all_rows = [tuple(map(rng.choice, column_values)) for _ in range(60)]
    seen_rows = set()
    for n_rows in (40, 3, 40):
        rows = rng.choices(all_rows, k=n_rows)
        seen_rows.update(rows)
        products_by_window = {}
        for shop, product, _, seen_at in seen_rows:
            for offset in range(8):
                products_by_window.setdefault(
                    (shop, seen_at.date() + timedelta(offset)), []
                ).append(product)
        expected = [
            (shop, end_date - week, end_date, len(products), len(set(products)))
            for (shop, end_date), products in products_by_window.items()
        ]
        assert_rows(deliver(job, product_details=rows), expected)


def test_late_probes_reverse_daily_shop_vote(
    spark, folder, deliver, deliver_with_crash
):
    job = ShopVoteStream(folder)
    deliver(job, probe_log=[probe(1, day(1), dead=True), probe(2, day(30), dead=True)])
    late_probes = [
        probe(1, day(1), dead=True),
        probe(3, day(1), dead=False),
        probe(4, day(1), dead=False),
    ]
    assert_rows(
        deliver_with_crash(job, probe_log=late_probes),
        [("a", date(2024, 1, 1), 3, 1, False), ("a", date(2024, 1, 30), 1, 1, True)],
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_healthy_probe_shortens_streak_and_new_one_ends_it(
    folder, deliver, deliver_with_crash
):
    job = DeadStreakStream(folder)
    dead_probes = [probe(n, day(n), dead=True) for n in (2, 4, 6)]
    assert_rows(deliver(job, probe_log=dead_probes), [("a/hat", 3, day(2), None)])
    late_probes = [
        probe(3, day(3), dead=False),
        probe(1, day(1), dead=True),
        *dead_probes,
    ]
    assert_rows(
        deliver_with_crash(job, probe_log=late_probes), [("a/hat", 2, day(4), day(3))]
    )
    recovery_probes = [probe(7, day(6), dead=False)]
    assert deliver_with_crash(
        job, successful_commits=1, probe_log=recovery_probes
    ).isEmpty()
    assert deliver(job, probe_log=dead_probes).isEmpty()


def test_streaks_resume_after_interrupted_rebucketing(folder, deliver, monkeypatch):
    urls = [f"a/{n}" for n in range(30)]

    def make_probes(day_of_month, healthy_urls=()):
        numbered_urls = enumerate(urls, 100 * day_of_month)
        return [
            probe(n, day(day_of_month), url not in healthy_urls, url)
            for n, url in numbered_urls
        ]

    deliver(
        DeadStreakStream(folder, n_buckets=2), probe_log=make_probes(1) + make_probes(2)
    )
    original_commit = Folder.commit

    def fail_between_table_commits(version):
        if "open_probes" in version.path:
            raise RuntimeError("power cut")
        original_commit(version)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(Folder, "commit", fail_between_table_commits)
        deliver(DeadStreakStream(folder, n_buckets=5))
    streaks_df = deliver(
        DeadStreakStream(folder), probe_log=make_probes(3, healthy_urls=urls[:5])
    )
    assert_rows(streaks_df, [(url, 3, day(1), None) for url in urls[5:]])
    assert len({Path(file).parent for file in streaks_df.inputFiles()}) == 5


def test_stream_command_rebuckets_once_and_preserves_state(spark, folder, tmp_path):
    landing_dir = tmp_path / "landing"
    common_args = [
        "--workspace",
        folder.path,
        "--landing",
        str(landing_dir),
        "--state-partitions",
        "2",
    ]

    def run_batch(shops, day_of_month, *extra_args):
        rows = make_observations(shops, range(day_of_month, day_of_month + 1))
        write_parquet(
            landing_dir / "product_details" / f"{day_of_month}.parquet",
            rows,
            schemas.OBSERVATIONS,
        )
        return cli.run(spark, ["stream", "latest-handle", *common_args, *extra_args])

    run_batch(range(12), 1)
    rebucketed_df = run_batch(range(6), 2, "--buckets", "3")
    handles_df = run_batch(range(1), 3, "--buckets", "3")
    last_seen_days = enumerate([3] + [2] * 5 + [1] * 6)
    assert_rows(
        handles_df,
        [
            (f"shop{n}", "1", "hat", day(1), day(last_day), 1)
            for n, last_day in last_seen_days
        ],
    )
    assert len(handles_df.inputFiles()) == 3
    assert len(set(handles_df.inputFiles()) - set(rebucketed_df.inputFiles())) == 1
    with pytest.raises(ValueError, match="no buckets"):
        cli.run(spark, ["stream", "shop-votes", *common_args, "--buckets", "3"])


def test_healthy_urls_are_tracked_in_state_without_table_writes(folder, deliver):
    job = DeadStreakStream(folder)
    deliver(
        job, probe_log=[probe(n, day(5), dead=False, url=f"a/{n}") for n in range(100)]
    )
    assert not data_file_stats(folder)
    dead_probes = [probe(100 + n, day(n), dead=True, url="a/7") for n in (4, 6, 7)]
    assert_rows(deliver(job, probe_log=dead_probes), [("a/7", 2, day(6), day(5))])


def test_alert_requires_observation_in_preceding_week(
    folder, deliver, deliver_with_crash
):
    job = DeadAfterCrawlStream(folder)
    epsilon = timedelta(microseconds=1)

    def make_observations_at(*timestamps):
        return [("a", None, "hat", seen_at) for seen_at in timestamps]

    out_of_window_rows = make_observations_at(day(3) - epsilon, day(10) + epsilon)
    assert deliver(
        job,
        probe_log=[probe(1, day(10), dead=True)],
        product_details=out_of_window_rows,
    ).isEmpty()
    assert_rows(
        deliver(job, product_details=make_observations_at(day(3))),
        [(1, "a/hat", day(10), day(3))],
    )
    later_probes = [probe(2, day(17), dead=True), probe(3, day(17), dead=False)]
    assert_rows(
        deliver_with_crash(
            job, probe_log=later_probes, product_details=make_observations_at(day(10))
        ),
        [(1, "a/hat", day(10), day(10)), (2, "a/hat", day(17), day(10) + epsilon)],
    )


def test_observation_batch_skips_stored_observations_and_writes_only_changed_alerts(
    folder, deliver
):
    job = DeadAfterCrawlStream(folder)

    def make_observations_on(*days):
        return [("a", None, "hat", day(n)) for n in days]

    deliver(
        job,
        probe_log=[probe(1, day(12), dead=True)],
        product_details=make_observations_on(8),
    )
    observation_files = [
        file
        for file in data_file_stats(folder / "evidence")
        if "is_probe=false" in file.parts
    ]
    assert observation_files
    # Corrupt these files to verify that later batches do not read them.
    for file in observation_files:
        file.write_text("not a Parquet file")

    before = data_file_stats(folder / job.result)
    assert_rows(
        deliver(job, product_details=make_observations_on(6, 8, 13)),
        [(1, "a/hat", day(12), day(8))],
    )
    assert data_file_stats(folder / job.result) == before
    assert_rows(
        deliver(job, product_details=make_observations_on(9)),
        [(1, "a/hat", day(12), day(9))],
    )


def test_observations_without_matching_dead_probe_are_shuffled_only_on_write(
    spark, folder, deliver, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    other_handle_rows = [("a", None, f"cap{n}", day(28)) for n in range(10_000)]
    out_of_window_rows = [
        ("a", None, "hat", day(1) + timedelta(seconds=n)) for n in range(10_000)
    ]
    observations = [
        *other_handle_rows,
        *out_of_window_rows,
        ("a", None, "hat", day(24)),
    ]

    def run_batch():
        job = DeadAfterCrawlStream(folder)
        probes = [probe(1, day(29), dead=True)]
        alerts_df = deliver(job, probe_log=probes, product_details=observations)
        assert_rows(alerts_df, [(1, "a/hat", day(29), day(24))])

    assert count_shuffled_rows(spark, run_batch) < 1.1 * len(observations)


def test_alerts_match_brute_force_after_each_out_of_order_batch(folder, deliver):
    job = DeadAfterCrawlStream(folder)
    rng = random.Random(7)
    handles = [*"bcdefg", ""]

    def random_timestamp():
        return day(rng.randint(1, 31))

    all_probes = [
        probe(n, random_timestamp(), dead=n % 5 > 0, url=f"a/{rng.choice(handles)}")
        for n in range(90)
    ]
    probes, observations = [], []
    for n_probes, n_observations in ((0, 15), (40, 0), (40, 15), (0, 15)):
        new_probes = rng.choices(all_probes, k=n_probes)
        new_observations = [
            ("a", None, rng.choice(handles), random_timestamp())
            for _ in range(n_observations)
        ]
        probes, observations = probes + new_probes, observations + new_observations
        last_seen_by_alert = {
            (probe_id, url, probed_at): seen_at
            for _, _, handle, seen_at in sorted(observations, key=lambda row: row[3])
            for probe_id, _, url, probed_at, status, _, _ in probes
            if status == 404 and handle and url == f"a/{handle}"
            if probed_at - timedelta(days=7) <= seen_at <= probed_at
        }
        alerts_df = deliver(job, probe_log=new_probes, product_details=new_observations)
        assert_rows(
            alerts_df,
            [(*alert, seen_at) for alert, seen_at in last_seen_by_alert.items()],
        )
    assert len(last_seen_by_alert) > 10


def test_unreadable_documents_are_quarantined_without_stopping_stream(folder, deliver):
    job = SitemapLinkStream(folder)
    # The first body is intentionally truncated.
    invalid_docs = [
        ("sitemap_products_1", "<urlset>"),
        ("sitemap_products_2", None),
        ("other", None),
    ]
    assert deliver(
        job, sitemap_docs=[*invalid_docs, ("sitemap_products_3", "<urlset/>")]
    ).isEmpty()
    valid_doc = ("sitemap_collections", "<urlset><url><loc>a/all</loc></url></urlset>")
    assert_rows(
        deliver(job, sitemap_docs=[valid_doc]),
        [("sitemap_collections", 0, "a/all", "all")],
    )
    assert_rows(
        job.quarantine(),
        [(*invalid_docs[0], "malformed"), (*invalid_docs[1], "failed")],
    )


def test_streamed_match_is_replaced_only_by_higher_ranked_link(
    spark, folder, deliver, deliver_with_crash
):
    period = ("2024-01-23", "2024-01-30")
    unchanged_row = ("a_2", "kept", "2024-01-09", "2024-01-16")
    catalog_df = make_dataframe(spark, [("a_1", "hat", "a")], schemas.CATALOG)
    old_rows = [("a_1", "/en-us/old", *period), unchanged_row, unchanged_row]
    publication = Workspace(folder).publication
    publication.replace(make_dataframe(spark, old_rows, schemas.REPAIRS))

    job = PublicationStream(
        folder, catalog_df, publication, RunSettings(date(2024, 1, 30))
    )
    steps = [(deliver, None, None), (deliver_with_crash, "/us/en/hat", "/us/en/hat")]
    for run_batch, url, expected_url in [*steps, (deliver, "/a/hat", "/us/en/hat")]:
        version = publication.current()
        result_df = run_batch(job, shop_links=[(1, "a", url, "hat")])
        assert_rows(result_df, [("a_1", expected_url, *period), unchanged_row])
    assert publication.current() == version
    partition_dirs = Path(publication.root.path).glob(f"*/startdate={unchanged_row[2]}")
    assert {path.parent.name for path in partition_dirs} == {
        "v000001.parquet",
        "v000002.parquet",
    }

    next_week_job = PublicationStream(
        folder, catalog_df, publication, RunSettings(date(2024, 2, 6))
    )
    result_df = deliver(next_week_job, shop_links=[(2, "a", "/z/hat", "hat")])
    assert_rows(
        result_df, [("a_1", "/z/hat", "2024-01-30", "2024-02-06"), unchanged_row]
    )


def test_first_run_does_not_rewrite_deduplicated_publication(
    spark, workspace, named, deliver
):
    rows = [
        ("a_1", "u", "2024-01-02", "2024-01-09"),
        ("a_2", "v", "2024-01-09", "2024-01-16"),
    ]
    workspace.publication.replace(make_dataframe(spark, rows, schemas.REPAIRS))
    publication = named.publication
    catalog_df = make_dataframe(spark, [], schemas.CATALOG)
    before = data_file_stats(publication.root)
    deliver(
        PublicationStream(
            named.root, catalog_df, publication, RunSettings(date(2024, 1, 30))
        )
    )
    assert data_file_stats(publication.root) == before
    assert_rows(spark.table(publication.name), rows)


def test_first_match_survives_crash_with_existing_row_in_same_period(
    spark, folder, deliver, deliver_with_crash
):
    period = ("2024-01-23", "2024-01-30")
    publication = Workspace(folder).publication
    publication.replace(
        make_dataframe(spark, [("a_1", "/en-us/old", *period)], schemas.REPAIRS)
    )
    catalog_df = make_dataframe(spark, [("a_1", "hat", "a")], schemas.CATALOG)
    job = PublicationStream(
        folder, catalog_df, publication, RunSettings(date(2024, 1, 30))
    )
    deliver(job)
    deliver_with_crash(job, shop_links=[(1, "a", "/b/hat", "hat")])
    assert_rows(
        deliver(job, shop_links=[(2, "a", "/c/hat", "hat")]),
        [("a_1", "/b/hat", *period)],
    )


def test_new_link_is_visible_in_named_table_while_stream_runs(
    spark, workspace, tmp_path
):
    landing_dir = tmp_path / "landing"
    catalog_df = make_dataframe(spark, [("a_1", "hat", "a")], schemas.CATALOG)
    link = (1, "a", "new", "hat")
    write_parquet(
        landing_dir / "shop_links" / "0.parquet", [link], schemas.NUMBERED_LINKS
    )
    with workspace.declared() as named_workspace:
        publication = named_workspace.publication
        publication.replace(
            make_dataframe(spark, [("a_1", "old", "", "")] * 2, schemas.REPAIRS)
        )
        job = PublicationStream(
            named_workspace.root,
            catalog_df,
            publication,
            RunSettings(date(2024, 1, 30)),
        )
        links_df = read_landing(Folder(spark, str(landing_dir)), "shop_links")
        query = job.start(links_df, interval="1 second")
        try:
            query.processAllAvailable()
            assert_rows(
                spark.table(publication.name),
                [("a_1", "new", "2024-01-23", "2024-01-30")],
            )
            assert query.isActive
        finally:
            query.stop()
