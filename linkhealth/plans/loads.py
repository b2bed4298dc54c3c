"""Jobs that load links and observations into workspace tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linkhealth import schemas
from linkhealth.operators.catalog import merge_catalog_load
from linkhealth.operators.matching import find_all_matches, find_best_handle_matches
from linkhealth.operators.repairs import (
    select_best_repairs,
    get_retained_repairs,
    with_run_dates,
    find_new_matches,
)
from linkhealth.plans.workspace import Workspace
from linkhealth.settings import PREFERRED_LOCALES, RunSettings
from linkhealth.sources.archives import parse_legacy_lines, parse_link_lines
from linkhealth.sources.folders import Folder
from linkhealth.sources.formats import DELIMITED
from linkhealth.sources.scratch import materialize

_STAGING_TABLE = "repair_staging"


def stage_best_matches(
    workspace: Workspace,
    catalog: DataFrame,
    links: DataFrame,
    previous_repairs: DataFrame,
    settings: RunSettings,
) -> DataFrame:
    """Rebuild the staging table from the best candidate matches and the retained repairs.

    Each new row is the best of the `n_links` links matching one catalog row. Retained rows have a
    null `n_links`.
    """
    matches = find_best_handle_matches(catalog, links, settings.locales).select(
        "id", "url", "n_links"
    )
    return _write_staging(
        workspace, with_run_dates(matches, settings), previous_repairs
    )


def stage_all_matches(
    workspace: Workspace,
    catalog: DataFrame,
    links: DataFrame,
    previous_repairs: DataFrame,
    settings: RunSettings,
) -> DataFrame:
    """Rebuild the staging table with all matches, so a load's candidates can be inspected."""
    return _write_staging(
        workspace,
        with_run_dates(find_all_matches(catalog, links), settings),
        previous_repairs,
    )


def _write_staging(
    workspace: Workspace, matches: DataFrame, previous_repairs: DataFrame
) -> DataFrame:
    """Write the matches once, then append the previous repairs that they do not supersede."""
    table = workspace.table(_STAGING_TABLE, matches.schema)
    draft = table.draft(matches)
    retained_repairs = get_retained_repairs(table.read_version(draft), previous_repairs)
    table.file_format.write(retained_repairs, draft, append=True)
    return table.commit(draft)


def read_previous_repairs(
    workspace: Workspace, inherited: DataFrame | None
) -> DataFrame:
    """Read the workspace's publication, falling back to `inherited` if it does not exist yet."""
    publication = workspace.publication
    return (
        publication.read() if inherited is None or publication.exists() else inherited
    )


def upsert_links(
    workspace: Workspace,
    catalog: DataFrame,
    links: DataFrame,
    settings: RunSettings,
    inherited: DataFrame | None = None,
) -> DataFrame:
    """Upsert matches by product, replacing existing rows, and return the new publication."""
    previous_repairs = read_previous_repairs(workspace, inherited)
    staged = stage_best_matches(workspace, catalog, links, previous_repairs, settings)
    return workspace.publication.replace(select_best_repairs(staged, settings.locales))


def insert_new_links(
    workspace: Workspace,
    catalog: DataFrame,
    links: DataFrame,
    settings: RunSettings,
    inherited: DataFrame | None = None,
) -> DataFrame:
    """Append and return the matches whose product and URL are both unpublished.

    Existing files are not modified, and a load with no new matches writes nothing.
    """
    publication = workspace.publication
    if inherited is not None:
        publication.create_if_missing(inherited)
    new_repairs = materialize(
        with_run_dates(find_new_matches(catalog, links, publication.read()), settings)
    )
    publication.append(new_repairs)
    return new_repairs


def compact_publication(
    workspace: Workspace, locales: Sequence[str] = PREFERRED_LOCALES
) -> DataFrame:
    """Deduplicate the publication to the best row per product and return it."""
    publication = workspace.publication
    return publication.replace(select_best_repairs(publication.require(), locales))


def merge_observations(
    workspace: Workspace, products: DataFrame, observations: DataFrame, load_no: int
) -> DataFrame:
    """Incrementally merge one load into the catalog without rereading earlier observations."""
    table = workspace.table("dated_catalog", schemas.DATED_CATALOG)
    return table.replace(
        merge_catalog_load(table.read(), products, observations, load_no)
    )


def append_repair_log(matches: DataFrame, folder: Folder) -> None:
    """Append each match's `id, url` to a folder of headerless CSV files."""
    DELIMITED.write(matches.select("id", "url"), folder, append=True)


def ingest_link_lines(workspace: Workspace, lines: DataFrame) -> DataFrame:
    """Load archived link files into `archived_links` and quarantine malformed lines.

    Takes `file_path, line` and returns every line with its `verdict`.
    """
    records = materialize(parse_link_lines(lines))
    is_valid = col("verdict") == "ok"
    workspace.store(
        "archived_links", records.filter(is_valid).select(*schemas.LINKS.names)
    )
    rejected = records.filter(~is_valid).select("file_name", "verdict", "raw_line")
    workspace.store("quarantined_link_lines", rejected)
    return records


def import_legacy_lines(workspace: Workspace, lines: DataFrame) -> DataFrame:
    """Merge the legacy text table into the publication and quarantine invalid lines.

    Takes `file_path, line` and returns the publication. Newer published repairs take precedence.
    """
    records = materialize(parse_legacy_lines(lines))
    is_valid = col("reason").isNull()
    rejected = records.filter(~is_valid).select("file_path", "line", "reason")
    workspace.store("quarantined_legacy_lines", rejected)
    publication = workspace.publication
    imported = records.filter(is_valid).select(*schemas.REPAIRS.names)
    return publication.replace(
        select_best_repairs(imported.unionByName(publication.read()))
    )
