"""The command line: `python -m linkhealth <command>`. Every location may be a path or a URI."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from linkhealth import queries
from linkhealth.operators.catalog import build_catalog
from linkhealth.plans import in_place, loads
from linkhealth.plans.healing import heal_publication
from linkhealth.plans.refresh import STAGES, RefreshPipeline
from linkhealth.plans.verification import find_soft_dead_links, verify_repairs
from linkhealth.plans.workspace import Workspace
from linkhealth.reports.repairs import compute_partition_sizes
from linkhealth.settings import RunSettings
from linkhealth.sources.archives import read_text_lines
from linkhealth.sources.folders import Folder
from linkhealth.sources.formats import TABLE_FORMATS
from linkhealth.sources.http_client import HttpPolicy
from linkhealth.sources.inputs import TABLE_SCHEMAS, Inputs
from linkhealth.sources.link_files import read_link_file
from linkhealth.sources.web import LiveWeb
from linkhealth.streaming.activity import RecentActivityStream
from linkhealth.streaming.catalog import CatalogStream, LatestHandleStream
from linkhealth.streaming.keyed import BucketedStream, KeyedStream
from linkhealth.streaming.links import PublicationStream, SitemapLinkStream
from linkhealth.streaming.probes import (
    DeadAfterCrawlStream,
    DeadStreakStream,
    ShopVoteStream,
)

log = logging.getLogger(__name__)

_STREAMS = {
    "catalog": CatalogStream,
    "latest-handle": LatestHandleStream,
    "recent-activity": RecentActivityStream,
    "shop-votes": ShopVoteStream,
    "dead-streaks": DeadStreakStream,
    "dead-after-crawl": DeadAfterCrawlStream,
    "sitemap-links": SitemapLinkStream,
    "publication": PublicationStream,
}

_IN_PLACE_HELP = "rewrite only the partitions that change, in the format that they have"

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 0 on success, 1 on job failure or 2 for bad arguments."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(levelname)s: %(message)s")
    logging.getLogger("linkhealth").setLevel(logging.INFO)
    try:
        report = options.command(
            SparkSession.builder.appName("linkhealth").getOrCreate(), options
        )
        if report is not None:
            report.show(truncate=False)
    except Exception:
        log.exception("the job failed")
        return 1
    return 0


def run(spark: SparkSession, argv: Sequence[str]) -> DataFrame | None:
    """Run one command in an existing session and return its report. Exceptions propagate."""
    options = _build_parser().parse_args(argv)
    return options.command(spark, options)


def _refresh(spark: SparkSession, options: Options) -> DataFrame | None:
    """Find broken shops, read their sitemaps and publish the best URL of each product."""
    pipeline = _build_refresh_job(spark, options)
    if options.stop_after:
        pipeline.run_until(options.stop_after)
        return None
    pipeline.run()
    return pipeline.stage_counts()


def _harvest(spark: SparkSession, options: Options) -> DataFrame:
    """Find broken shops and store the links of their sitemaps, without publishing."""
    return _build_refresh_job(spark, options).harvest().groupBy().count()


def _build_refresh_job(spark: SparkSession, options: Options) -> RefreshPipeline:
    inputs = _build_inputs(spark, options)
    return RefreshPipeline(
        _workspace(spark, options),
        _settings(options),
        inputs.products,
        inputs.observations,
        _build_live_web(options) if options.live else inputs.recorded_web,
        _inherited(inputs),
        options.deliver_links and Folder(spark, options.deliver_links),
        options.deliver_publication and Folder(spark, options.deliver_publication),
    )


def _verify(spark: SparkSession, options: Options) -> DataFrame:
    """Request every published URL and store whether it fixes or harms its product."""
    effects = _run_web_check(spark, options, verify_repairs, "repair_effects")
    return effects.groupBy("effect").count()


def _detect_soft_404s(spark: SparkSession, options: Options) -> DataFrame:
    """Store the product links that a shop forwards to a page that is no product."""
    links = _run_web_check(spark, options, find_soft_dead_links, "soft_dead_links")
    return links.groupBy("origin").count()


def _run_web_check(
    spark: SparkSession,
    options: Options,
    check_fn: Callable[..., DataFrame],
    table_name: str,
) -> DataFrame:
    inputs = _build_inputs(spark, options)
    workspace = _workspace(spark, options)
    web = _build_live_web(options) if options.live else inputs.replayed_web
    input_tables = workspace.publication.require(), inputs.products
    job_name = f"{table_name} {type(web).__name__}"
    settings = RunSettings(options.run_date)
    run_folder = workspace.open_run(job_name, settings, *input_tables, *web.tables())
    results = workspace.store(table_name, check_fn(*input_tables, web, run_folder))
    run_folder.commit()
    return results


def _heal(spark: SparkSession, options: Options) -> DataFrame:
    """Adopt permanent moves of published URLs, replace dead ones and retire those that are gone."""
    inputs = _build_inputs(spark, options)
    workspace = _workspace(spark, options)
    web_sources = (
        [_build_live_web(options)] * 2
        if options.live
        else [inputs.replayed_web, inputs.recorded_web]
    )
    catalog = build_catalog(inputs.products, inputs.observations)
    return (
        heal_publication(workspace, catalog, *web_sources, _settings(options))
        .groupBy("action")
        .count()
    )


def _load(spark: SparkSession, options: Options) -> DataFrame:
    """Match stored links to products and bring them into the publication."""
    inputs = _build_inputs(spark, options)
    workspace = _workspace(spark, options)
    if options.link_file:
        links = read_link_file(Folder(spark, options.link_file), options.line_breaks)
    else:
        links = inputs.links if inputs.has("shop_links") else workspace.links.require()
    load_args = (
        _load_catalog(inputs, workspace, options),
        links,
        _settings(options),
        _inherited(inputs),
    )
    if options.dry_run:
        preview = in_place.preview_merge(workspace.publication, *load_args)
        return preview.orderBy("enddate", ascending=False)
    if options.in_place:
        return _count_rows_per_run(
            in_place.merge_links(workspace.publication, *load_args)
        )
    load_fn = loads.insert_new_links if options.insert_only else loads.upsert_links
    return _count_rows_per_run(load_fn(workspace, *load_args))


def _load_catalog(inputs: Inputs, workspace: Workspace, options: Options) -> DataFrame:
    if not options.stored_catalog:
        catalog = build_catalog(inputs.products, inputs.observations)
        if options.dry_run:
            return catalog
        workspace.catalog.replace(catalog)
    return workspace.catalog.joinable()


def _compact(spark: SparkSession, options: Options) -> DataFrame:
    """Reduce the publication to the best row of each product."""
    workspace = _workspace(spark, options)
    if options.in_place:
        return _count_rows_per_run(in_place.drop_superseded(workspace.publication))
    return _count_rows_per_run(loads.compact_publication(workspace))


def _ingest_links(spark: SparkSession, options: Options) -> DataFrame:
    """Load archived link CSV files and quarantine their damaged lines."""
    lines = read_text_lines(Folder(spark, options.files))
    return (
        loads.ingest_link_lines(_workspace(spark, options), lines)
        .groupBy("verdict")
        .count()
    )


def _import_legacy(spark: SparkSession, options: Options) -> DataFrame:
    """Merge an old comma-delimited, date-partitioned table into the publication."""
    lines = read_text_lines(Folder(spark, options.files))
    return _count_rows_per_run(
        loads.import_legacy_lines(_workspace(spark, options), lines)
    )


def _stream(spark: SparkSession, options: Options) -> DataFrame:
    """Keep a table current from the Parquet files that arrive in a landing folder."""
    workspace = _workspace(spark, options)
    landing = Folder(spark, options.landing)
    stream_cls = _STREAMS[options.name]
    folder = workspace.root / "streams" / options.name
    if options.buckets and not issubclass(stream_cls, BucketedStream):
        raise ValueError(f"the result of {options.name} has no buckets")
    if stream_cls is PublicationStream:
        catalog = workspace.catalog.joinable()
        job = PublicationStream(
            folder, catalog, workspace.publication, _settings(options)
        )
    elif issubclass(stream_cls, KeyedStream):
        table_name = workspace.qualified_name(options.name.replace("-", "_"))
        bucket_kwargs = {"n_buckets": options.buckets} if options.buckets else {}
        job = stream_cls(folder, name=table_name, **bucket_kwargs)
    else:
        job = stream_cls(folder)
    job.follow(landing, options.interval, options.state_partitions)
    return job.read()


def _query(spark: SparkSession, options: Options) -> DataFrame | None:
    """Run one of the named queries on a folder of input tables."""
    query = getattr(queries, options.name)
    takes_settings = "settings" in inspect.signature(query).parameters
    result = query(
        spark, options.data, *([_settings(options)] if takes_settings else [])
    )
    if options.output is None:
        return result
    TABLE_FORMATS[options.format].write(result, Folder(spark, options.output))
    return None


def _build_inputs(spark: SparkSession, options: Options) -> Inputs:
    return Inputs(spark, options.data, options.convert_times, dict(options.table))


def _inherited(inputs: Inputs) -> DataFrame | None:
    return inputs.published if inputs.has("published_urls") else None


def _workspace(spark: SparkSession, options: Options) -> Workspace:
    root = Folder(spark, options.workspace)
    bucket_counts = options.catalog_buckets, options.shop_buckets
    return Workspace(
        root, options.database, TABLE_FORMATS[options.format], *bucket_counts
    )


def _settings(options: Options) -> RunSettings:
    return RunSettings(options.run_date, options.seed, options.sample_size)


def _build_live_web(options: Options) -> LiveWeb:
    policy = HttpPolicy(
        options.timeout, options.deadline, host_delay_seconds=options.host_delay
    )
    return LiveWeb(
        policy, lanes_per_host=options.lanes_per_host, bucket_size=options.bucket_size
    )


def _count_rows_per_run(repairs: DataFrame) -> DataFrame:
    return compute_partition_sizes(repairs).orderBy("enddate", ascending=False)


def _positive_number_parser(number_type: type) -> Callable[[str], float]:
    def positive_number(text: str) -> float:
        if not number_type(text) > 0:
            raise ValueError(text)
        return number_type(text)

    return positive_number


def _parse_named_input(text: str) -> tuple[str, str]:
    input_name, _, table_name = text.partition("=")
    if input_name not in TABLE_SCHEMAS or not table_name:
        raise argparse.ArgumentTypeError(
            f"expected INPUT=NAME for one of {list(TABLE_SCHEMAS)}"
        )
    return input_name, table_name


def _build_parser() -> argparse.ArgumentParser:
    input_args, workspace_args, format_args, run_args, web_args, file_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    input_args.add_argument("--data", help="folder of <table>.parquet inputs")
    input_args.add_argument(
        "--table",
        type=_parse_named_input,
        action="append",
        default=[],
        metavar="INPUT=NAME",
        help="read an input from this catalog table instead; may be repeated",
    )
    input_args.add_argument(
        "--convert-times",
        action="store_true",
        help="accept dates or text as times, taken as UTC",
    )
    live_group = web_args.add_argument_group("live requests")
    live_group.add_argument(
        "--live", action="store_true", help="ask real shops, not the recording"
    )
    for flag, default, help_text in (
        (
            "--timeout",
            HttpPolicy.timeout_seconds,
            "seconds to wait for a connection or more bytes",
        ),
        (
            "--deadline",
            HttpPolicy.deadline_seconds,
            "seconds for an address and its redirects",
        ),
        (
            "--host-delay",
            HttpPolicy.host_delay_seconds,
            "seconds between requests to a host",
        ),
    ):
        live_group.add_argument(
            flag, type=_positive_number_parser(float), default=default, help=help_text
        )
    live_group.add_argument(
        "--lanes-per-host",
        type=_positive_number_parser(int),
        default=LiveWeb.lanes_per_host,
    )
    live_group.add_argument(
        "--bucket-size",
        type=_positive_number_parser(int),
        default=LiveWeb.bucket_size,
        help="addresses after which the answers are stored, and so the most that a stop repeats",
    )
    workspace_args.add_argument(
        "--workspace", required=True, help="folder of the job's own tables"
    )
    workspace_args.add_argument(
        "--database", help="also declare the tables in this Spark database"
    )
    workspace_args.add_argument(
        "--catalog-buckets",
        type=_positive_number_parser(int),
        help="store a rebuilt catalog in this many buckets, for joins without a shuffle of it",
    )
    workspace_args.add_argument(
        "--shop-buckets",
        type=_positive_number_parser(int),
        help="when the publication is written whole, divide it by shop into this many buckets",
    )
    format_args.add_argument(
        "--format",
        choices=TABLE_FORMATS,
        default="parquet",
        help="of the publication or output",
    )
    run_args.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="yyyy-mm-dd",
    )
    run_args.add_argument(
        "--seed", default=RunSettings.seed, help="text that fixes the sample"
    )
    run_args.add_argument(
        "--sample-size",
        type=_positive_number_parser(int),
        default=RunSettings.sample_size,
        help="URLs per shop",
    )
    file_args.add_argument(
        "--files", required=True, help="folder of text files, read recursively"
    )

    parser = argparse.ArgumentParser(prog="linkhealth", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Command, *parents: argparse.ArgumentParser):
        summary = command.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        return subparser

    refresh = add_command(
        "refresh", _refresh, input_args, workspace_args, format_args, run_args, web_args
    )
    refresh.add_argument(
        "--stop-after", choices=STAGES, help="leave the run open at this stage"
    )
    refresh.add_argument(
        "--deliver-publication", help="fixed folder for a copy of the publication"
    )
    harvest = add_command(
        "harvest", _harvest, input_args, workspace_args, run_args, web_args
    )
    harvest.set_defaults(format="parquet", deliver_publication=None)
    for command in (refresh, harvest):
        command.add_argument(
            "--deliver-links", help="fixed folder for a copy of the link CSV"
        )
    for name, handler in (("verify", _verify), ("soft-dead", _detect_soft_404s)):
        add_command(
            name, handler, input_args, workspace_args, run_args, web_args
        ).set_defaults(format="parquet")
    add_command(
        "heal", _heal, input_args, workspace_args, run_args, web_args
    ).set_defaults(format="parquet")

    load = add_command("load", _load, input_args, workspace_args, format_args, run_args)
    mode = load.add_mutually_exclusive_group()
    mode.add_argument(
        "--insert-only", action="store_true", help="add only new products and URLs"
    )
    mode.add_argument("--in-place", action="store_true", help=_IN_PLACE_HELP)
    mode.add_argument(
        "--dry-run", action="store_true", help="only show what --in-place would do"
    )
    load.add_argument(
        "--stored-catalog", action="store_true", help="do not rebuild the catalog"
    )
    load.add_argument("--link-file", help="take the links from this CSV file or folder")
    load.add_argument(
        "--line-breaks",
        action=argparse.BooleanOptionalAction,
        help="whether fields of the link file hold any; saying so saves a pass over it",
    )
    compact = add_command("compact", _compact, workspace_args, format_args)
    compact.add_argument("--in-place", action="store_true", help=_IN_PLACE_HELP)
    add_command("ingest-links", _ingest_links, file_args, workspace_args, format_args)
    add_command("import-legacy", _import_legacy, file_args, workspace_args, format_args)

    stream = add_command("stream", _stream, workspace_args, format_args, run_args)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--landing", required=True, help="folder with one subfolder per table"
    )
    stream.add_argument(
        "--interval", help='such as "5 minutes"; without it, stop when caught up'
    )
    stream.add_argument(
        "--buckets",
        type=_positive_number_parser(int),
        help="from now on, divide the result of latest-handle or dead-streaks into this many",
    )
    stream.add_argument(
        "--state-partitions",
        type=_positive_number_parser(int),
        help="of Spark's state; fixed by the first start",
    )

    query = add_command("query", _query, format_args, run_args)
    query.add_argument("--data", required=True, help="folder of <table>.parquet inputs")
    query.add_argument(
        "name", choices=queries.__all__, metavar="name", help="one of %(choices)s"
    )
    query.add_argument(
        "--output", help="new folder for the result; without it, show a few rows"
    )
    return parser
