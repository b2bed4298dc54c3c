"""Ranking rules for choosing among a product's candidate URLs."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, when

from linkhealth.settings import PREFERRED_LOCALES


def locale_token(url: Column, locales: Sequence[str] = PREFERRED_LOCALES) -> Column:
    """Return the first of `locales` that occurs anywhere in the URL, or null if none does."""
    matches = (when(url.contains(locale), locale) for locale in locales)
    return coalesce(*matches, lit(None).cast("string"))


def locale_rank(url: Column, locales: Sequence[str] = PREFERRED_LOCALES) -> Column:
    """Return the 1-based rank of the URL's locale token. Unmatched and null URLs tie for last."""
    ranks = (
        when(url.contains(locale), rank) for rank, locale in enumerate(locales, start=1)
    )
    return coalesce(*ranks, lit(len(locales) + 1))


def url_preference(url: Column, locales: Sequence[str] = PREFERRED_LOCALES) -> Column:
    """Build a struct sort key that orders URLs by locale rank, then by code point, nulls last.

    The preferred URL sorts first. The struct's `url` field holds the original URL.
    """
    return struct(
        locale_rank(url, locales).alias("locale_rank"),
        url.isNull().alias("is_null"),
        url.alias("url"),
    )


def best_url(url: Column, locales: Sequence[str] = PREFERRED_LOCALES) -> Column:
    """Aggregate function: return the most preferred URL in the group."""
    return F.min(url_preference(url, locales))["url"]
