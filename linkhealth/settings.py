"""Configuration for a single run."""

from dataclasses import dataclass
from datetime import date, timedelta

# URL locale variants for the US English storefront, in order of preference.
PREFERRED_LOCALES = ("en-us", "us-en", "us/en", "en/us")

# A sitemap lists product or collection pages if its URL contains one of these.
SITEMAP_MARKERS = ("sitemap_products", "sitemap_collections")

LOOKBACK_DAYS = 7

# Maximum number of redirects that a client follows.
MAX_REDIRECTS = 30


@dataclass(frozen=True)
class RunSettings:
    """Parameters that, together with the input data, determine the result of a run.

    Attributes:
        run_date: The logical date of the run, in UTC.
        seed: Seed for deterministic sampling. Change it to probe different URLs.
        sample_size: Number of crawled URLs to probe per shop.
        lookback_days: Length of the lookback period that ends on the run date.
        locales: URL substrings used to rank links, in order of preference.
        sitemap_markers: URL substrings that select which sitemaps to read.
    """

    run_date: date
    seed: str = "42"
    sample_size: int = 10
    lookback_days: int = LOOKBACK_DAYS
    locales: tuple[str, ...] = PREFERRED_LOCALES
    sitemap_markers: tuple[str, ...] = SITEMAP_MARKERS

    def __post_init__(self) -> None:
        if self.sample_size < 1:
            raise ValueError(
                f"the sample size must be at least 1, not {self.sample_size}"
            )
        if self.lookback_days < 0:
            raise ValueError(
                f"the look-back must not be negative, not {self.lookback_days}"
            )

    @property
    def period_start(self) -> date:
        """The first day of the lookback period."""
        return self.run_date - timedelta(days=self.lookback_days)
