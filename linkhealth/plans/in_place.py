"""Incremental load and compaction jobs that rewrite only the publication's changed partitions.

Changes are atomic for readers. Jobs are idempotent: a rerun writes only what is still missing.
Unchanged partitions stay in their older version folders, so consumers that read the publication
as a single plain folder need the jobs in `linkhealth.plans.loads` instead.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from linkhealth.operators.matching import find_best_handle_matches
from linkhealth.operators.repairs import select_best_repairs, with_run_dates
from linkhealth.operators.revisions import (
    REVISION_KEY,
    compute_compaction_revisions,
    compute_load_revisions,
    compute_partition_effects,
)
from linkhealth.settings import PREFERRED_LOCALES, RunSettings
from linkhealth.sources.scratch import materialize, temporarily_materialize
from linkhealth.sources.tables import VersionedTable


def merge_links(
    publication: VersionedTable,
    catalog: DataFrame,
    links: DataFrame,
    settings: RunSettings,
    inherited: DataFrame | None = None,
) -> DataFrame:
    """Upsert each product's best match, replacing its existing rows, and return the publication.

    Unmatched products are unchanged. A missing publication is seeded with the best `inherited` rows.
    """
    if inherited is not None:
        publication.create_if_missing(select_best_repairs(inherited, settings.locales))
    best_repairs = _compute_best_repairs(catalog, links, settings)
    existing_rows = publication.read_partitions_of(best_repairs.select("id"))
    return _apply_revisions(
        publication, compute_load_revisions(existing_rows, best_repairs)
    )


def preview_merge(
    publication: VersionedTable,
    catalog: DataFrame,
    links: DataFrame,
    settings: RunSettings,
    inherited: DataFrame | None = None,
) -> DataFrame:
    """Dry-run `merge_links` and return the changes reported by `compute_partition_effects`."""
    published = publication.read()
    if inherited is not None and not publication.exists():
        published = materialize(select_best_repairs(inherited, settings.locales))
    revisions = compute_load_revisions(
        published, _compute_best_repairs(catalog, links, settings)
    )
    version = publication.next_version()
    partitioned_dfs = (publication.placed(df, version) for df in (published, revisions))
    return compute_partition_effects(*partitioned_dfs, publication.levels(version))


def drop_superseded(
    publication: VersionedTable, locales: Sequence[str] = PREFERRED_LOCALES
) -> DataFrame:
    """Deduplicate the publication to the best row per product and return it."""
    return _apply_revisions(
        publication, compute_compaction_revisions(publication.require(), locales)
    )


def _compute_best_repairs(
    catalog: DataFrame, links: DataFrame, settings: RunSettings
) -> DataFrame:
    matches = find_best_handle_matches(catalog, links, settings.locales).select(
        "id", "url"
    )
    return materialize(
        select_best_repairs(with_run_dates(matches, settings), settings.locales)
    )


def _apply_revisions(publication: VersionedTable, revisions: DataFrame) -> DataFrame:
    with temporarily_materialize(revisions, publication.root.spark) as materialized:
        rekeyed_table = replace(publication, key=REVISION_KEY)
        rekeyed_table.upsert(
            materialized.filter("is_held"), removed=materialized.filter("NOT is_held")
        )
    return publication.read()
