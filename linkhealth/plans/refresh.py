"""Weekly job: find shops with broken links, fetch sitemaps and publish each product's best URL."""

import logging
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from linkhealth import schemas
from linkhealth.operators.catalog import build_catalog
from linkhealth.operators.health import (
    draw_sample,
    flagged_shops,
    compute_shop_verdicts,
)
from linkhealth.operators.repairs import select_best_repairs
from linkhealth.plans import crawl
from linkhealth.plans.loads import read_previous_repairs, stage_best_matches
from linkhealth.plans.workspace import Workspace
from linkhealth.settings import RunSettings
from linkhealth.sources.delivery import DeliveryFolder
from linkhealth.sources.folders import Folder
from linkhealth.sources.formats import CSV
from linkhealth.sources.lookup import bloom_prefilter
from linkhealth.sources.tables import empty_dataframe, write_if_absent
from linkhealth.sources.web import WebSource

log = logging.getLogger(__name__)

STAGES = (
    "catalog",
    "sample",
    "probes",
    "verdicts",
    "sitemaps",
    "links",
    "staging",
    "draft",
)

# Run report metrics, keyed by the stage whose persisted output they are computed from.
_STAGE_METRICS = {
    "catalog": {"catalog": "count(*)"},
    "sample": {"sample": "count(*)"},
    "verdicts": {
        "votes": "sum(n_sampled)",
        "dead_votes": "sum(n_broken)",
        "flagged_shops": "count_if(needs_repair)",
    },
    "links": {"links": "count(*)"},
    "staging": {
        "matches": "sum(n_links)",
        "staged": "sum(coalesce(n_links, 1))",
        "published": "count(DISTINCT id)",
    },
}


class RefreshPipeline:
    """A single run of the weekly job.

    Each entry in `STAGES` is a cached property that runs the stage and its upstream stages on
    first access and returns the persisted output. The publication only changes when `run` ends.

    Each run checkpoints its sample and HTTP responses in its own folder. If the last run with the
    same settings and inputs did not finish, this run resumes from that folder and skips completed
    requests. Staging is always recomputed because the publication may have changed.

    Args:
        inherited: Repairs to carry over if the workspace has no publication yet.
        links_path: Fixed output folder that also receives the link CSV when the run ends.
        publication_path: Fixed output folder that also receives the publication when the run ends.
    """

    def __init__(
        self,
        workspace: Workspace,
        settings: RunSettings,
        products: DataFrame,
        observations: DataFrame,
        web: WebSource,
        inherited: DataFrame | None = None,
        links_path: Folder | None = None,
        publication_path: Folder | None = None,
    ) -> None:
        self._workspace = workspace
        self._settings = settings
        self._products = products
        self._observations = observations
        self._web = web
        self._inherited = inherited
        self._deliveries = {}
        if links_path:
            self._deliveries["links"] = DeliveryFolder(links_path, CSV)
        if publication_path:
            self._deliveries["publication"] = DeliveryFolder(
                publication_path,
                workspace.publication_format,
                schemas.REPAIR_PARTITIONS,
            )
        for delivery in self._deliveries.values():
            delivery.require_own()

        inputs = products, observations, *web.tables()
        self._folder = workspace.open_run(type(web).__name__, settings, *inputs)

    @cached_property
    def catalog(self) -> DataFrame:
        """The rebuilt catalog table. A resumed run reuses it unless another job overwrote it."""
        table = self._workspace.catalog

        def get_version_marker() -> Folder:
            return self._folder / f"catalog-{table.current().name}"

        if not (table.exists() and get_version_marker().is_committed()):
            table.replace(build_catalog(self._products, self._observations))
            get_version_marker().commit()
        return table.joinable()

    @cached_property
    def sample(self) -> DataFrame:
        """The rows sampled from each shop in the catalog."""
        settings = self._settings
        sampled = draw_sample(
            self._products, self.catalog, settings.seed, settings.sample_size
        )
        return write_if_absent(sampled, self._folder / "sample")

    @cached_property
    def probes(self) -> DataFrame:
        """The probe results for the sampled URLs."""
        probes = crawl.probe(self.sample, self._web, self._folder)
        if probes.dropna(how="all", subset=["https_status", "http_status"]).isEmpty():
            log.warning(
                "no probe got any answer; check that the executors can reach the shops"
            )
        return probes

    @cached_property
    def verdicts(self) -> DataFrame:
        """The link health verdict for each shop."""
        return write_if_absent(
            compute_shop_verdicts(self.sample, self.probes), self._folder / "verdicts"
        )

    @property
    def flagged(self) -> DataFrame:
        """The domains that need repair."""
        return flagged_shops(self.verdicts)

    @cached_property
    def sitemaps(self) -> crawl.FetchedSitemaps:
        """The sitemaps of the flagged shops."""
        markers = self._settings.sitemap_markers
        return crawl.fetch_sitemaps(self.flagged, self._web, self._folder, markers)

    @cached_property
    def links(self) -> DataFrame:
        """The link CSV, overwritten with this run's sitemap links."""
        return self._workspace.links.replace(self.sitemaps.links)

    @cached_property
    def staging(self) -> DataFrame:
        """The rebuilt staging table, containing new matches and retained repairs."""
        previous_repairs = read_previous_repairs(self._workspace, self._inherited)
        # Only flagged shops have links, so prefilter to avoid shuffling the rest of the catalog.
        catalog = bloom_prefilter(self.catalog, self.flagged, "domain")
        return stage_best_matches(
            self._workspace,
            catalog,
            self.sitemaps.links,
            previous_repairs,
            self._settings,
        )

    @cached_property
    def draft(self) -> Folder:
        """The next publication version, written but not yet committed."""
        return self._workspace.publication.draft(
            select_best_repairs(self.staging, self._settings.locales)
        )

    @cached_property
    def has_sample(self) -> bool:
        """Whether there are rows to probe. An empty sample usually means empty upstream input."""
        return not self.sample.isEmpty()

    def run_until(self, stage: str) -> None:
        """Run `STAGES` up to and including `stage`, leaving the run uncommitted.

        If the sample is empty, the run is committed instead, since there is nothing to resume.
        """
        for name in STAGES[: STAGES.index(stage) + 1]:
            getattr(self, name)
            log.info("stage %s is stored", name)
            if name == "sample" and not self.has_sample:
                log.warning("the sample is empty, so the publication is left as it is")
                self._folder.commit()
                return

    def harvest(self) -> DataFrame:
        """End the run with the link CSV and return its rows: none if the sample is empty."""
        self.run_until("links")
        if not self.has_sample:
            return empty_dataframe(self._products.sparkSession, schemas.LINKS)
        self._close(self._prepare(links=self.links))
        return self.links

    def run(self) -> DataFrame:
        """Finish the run and return what it published: nothing if the sample is empty."""
        self.run_until(STAGES[-1])
        if not self.has_sample:
            return empty_dataframe(self._products.sparkSession, schemas.REPAIRS)
        publication = self._workspace.publication
        staged_outputs = self._prepare(
            links=self.links, publication=publication.read_version(self.draft)
        )
        published = publication.commit(self.draft)
        log.info("published %s", self.draft.path)
        self._close(staged_outputs)
        return published

    def _prepare(self, **outputs: DataFrame) -> dict[str, Folder]:
        """Stage all outputs before delivering any, so a failed write changes no destination."""
        output_names = (name for name in outputs if name in self._deliveries)
        return {
            name: self._deliveries[name].prepare(outputs[name]) for name in output_names
        }

    def _close(self, staged_outputs: dict[str, Folder]) -> None:
        for name, folder in staged_outputs.items():
            self._deliveries[name].hand_over(folder)
        self._folder.commit()

    def stage_counts(self) -> DataFrame:
        """Return row counts as `stage, n_rows`, computed from the persisted stage outputs."""
        counts = []
        for stage, metrics in _STAGE_METRICS.items():
            if self.has_sample or stage == "catalog":
                agg_exprs = (
                    expr(sql_expr).alias(name) for name, sql_expr in metrics.items()
                )
                metrics_df = getattr(self, stage).agg(*agg_exprs).fillna(0)
            else:
                zeros = (lit(0).alias(name) for name in metrics)
                metrics_df = self._products.sparkSession.range(1).select(*zeros)
            counts.append(metrics_df.unpivot([], list(metrics), "stage", "n_rows"))
        return reduce(DataFrame.unionByName, counts)
