"""Revalidate and repair published URLs, which otherwise never expire."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, when

from linkhealth import schemas
from linkhealth.functions.preference import best_url
from linkhealth.functions.statuses import visit_outcome
from linkhealth.functions.urls import is_product_page
from linkhealth.operators.matching import HANDLE_KEY, find_best_handle_matches
from linkhealth.operators.repairs import select_best_repairs, run_dates
from linkhealth.operators.skew import semi_join, skew_join
from linkhealth.plans import crawl
from linkhealth.plans.workspace import Workspace
from linkhealth.settings import RunSettings
from linkhealth.sources.folders import Folder
from linkhealth.sources.tables import write_if_absent
from linkhealth.sources.web import VisitableWebSource, WebSource


def heal_publication(
    workspace: Workspace,
    catalog: DataFrame,
    page_source: VisitableWebSource,
    sitemap_source: WebSource,
    settings: RunSettings,
) -> DataFrame:
    """Revalidate each product's best published URL and keep at most one row per product.

    The first matching `action` is applied:

    - `moved`: all redirects are permanent and end at a working product page, which is published.
    - `replaced`: the URL is broken, and a working sitemap link matches a handle of the product.
    - `retired`: the page is not found or the URL is missing. The row is moved to the archive.
    - `kept`: the URL works or the failure may be transient, e.g. a shop blocking the crawler.

    Sitemaps are fetched only for shops with a broken URL, and no URL is requested twice. An
    interrupted run resumes without archiving duplicate rows.

    Returns `id, action, old_url` with the currently published `url, startdate, enddate`.
    """
    publication = workspace.publication
    published = publication.require()
    job_name = f"heal {type(page_source).__name__}"
    run_folder = workspace.open_run(
        job_name,
        settings,
        published,
        catalog,
        *page_source.tables(),
        *sitemap_source.tables(),
    )

    repairs = write_if_absent(
        select_best_repairs(published, settings.locales), run_folder / "repairs"
    )
    visits = crawl.visit(repairs, page_source, run_folder / "visits")
    visited = skew_join(repairs, visits, "url", "left").withColumn(
        "outcome", visit_outcome()
    )
    broken = visited.filter(~col("outcome").isin("ok", "error"))
    handles = write_if_absent(semi_join(catalog, broken, "id"), run_folder / "handles")
    replacements = _find_replacements(
        handles, visits, page_source, sitemap_source, settings, run_folder
    )
    decisions = write_if_absent(
        _choose_actions(visited, replacements, settings), run_folder / "decisions"
    )

    action = col("action")
    retired = decisions.filter(action == "retired")
    workspace.retired.upsert(
        retired.withColumn("retired_on", run_dates(settings)["enddate"])
    )
    row_counts = published.groupBy("id").agg(count("*").alias("n_rows"))
    remaining = decisions.filter(action != "retired").join(row_counts, "id")
    changes = remaining.filter((action != "kept") | (col("n_rows") > 1))
    publication.upsert(
        write_if_absent(changes, run_folder / "changes"), removed=retired
    )
    run_folder.commit()
    return decisions.select("id", "action", "old_url").join(
        publication.read(), "id", "left"
    )


def _find_replacements(
    handles: DataFrame,
    visits: DataFrame,
    page_source: VisitableWebSource,
    sitemap_source: WebSource,
    settings: RunSettings,
    run_folder: Folder,
) -> DataFrame:
    """Return `id, replacement`: the best working sitemap link matching each product's `handles`."""
    shops = write_if_absent(handles.select("domain").distinct(), run_folder / "shops")
    links = crawl.fetch_sitemaps(
        shops, sitemap_source, run_folder, settings.sitemap_markers
    ).links
    candidates = write_if_absent(
        semi_join(links, handles, *HANDLE_KEY), run_folder / "candidates"
    )
    visits = crawl.visit(
        candidates, page_source, run_folder / "candidate_visits", known=visits
    )
    working_links = semi_join(candidates, visits.filter(visit_outcome() == "ok"), "url")
    matches = find_best_handle_matches(handles, working_links, settings.locales)
    return matches.groupBy("id").agg(
        best_url(col("url"), settings.locales).alias("replacement")
    )


def _choose_actions(
    visited: DataFrame, replacements: DataFrame, settings: RunSettings
) -> DataFrame:
    """Return `action, old_url` and the updated repair. Retired repairs keep their URL and dates."""
    outcome = col("outcome")
    final_url = col("final_url")
    is_permanent_redirect = (
        (outcome == "ok") & (col("n_redirects") > 0) & col("all_permanent")
    )
    redirect_url = when(is_permanent_redirect & is_product_page(final_url), final_url)
    new_url = coalesce(redirect_url, "replacement")
    action = (
        when(new_url.isNotNull(), when(outcome == "ok", "moved").otherwise("replaced"))
        .when(outcome.isin("not_found", "no_url"), "retired")
        .otherwise("kept")
    )
    date_columns = {
        name: when(new_url.isNotNull(), date).otherwise(col(name))
        for name, date in run_dates(settings).items()
    }
    action_columns = {
        "action": action,
        "old_url": col("url"),
        "url": coalesce(new_url, "url"),
    }
    return (
        visited.join(replacements, "id", "left")
        .withColumns(action_columns | date_columns)
        .select("action", "old_url", *schemas.REPAIRS.names)
    )
