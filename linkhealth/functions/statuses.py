"""HTTP status classification. The probe rules read the `https_status` and `http_status` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnull, lit, when

# Statuses that trigger a probe's HTTP fallback, the fallback status that marks a link as dead, and
# statuses that indicate a permanent redirect.
ERROR_STATUSES = range(400, 600)
NOT_FOUND = 404
PERMANENT_REDIRECTS = (301, 308)

# Statuses for which a client follows the Location header.
REDIRECT_STATUSES = (301, 302, 303, 307, 308)


def is_error(status: Column) -> Column:
    """Check whether a status is a client error (4xx) or a server error (5xx)."""
    return status.between(ERROR_STATUSES[0], ERROR_STATUSES[-1])


def needs_fallback() -> Column:
    """Check whether the HTTPS request failed, so the probe falls back to HTTP. Never null."""
    https_status = col("https_status")
    return https_status.isNull() | is_error(https_status)


def request_count() -> Column:
    """Return the number of requests the probe made, excluding redirects."""
    return when(needs_fallback(), 2).otherwise(1)


def is_dead() -> Column:
    """Check whether HTTPS failed and the HTTP fallback got no response or a 404. Never null.

    Any other final error counts as alive: a shop that blocks probes has not moved its pages.
    """
    http_status = col("http_status")
    return needs_fallback() & (http_status.isNull() | (http_status == NOT_FOUND))


def probe_outcome() -> Column:
    """Classify the probe result in more detail than dead or alive."""
    http_status = col("http_status")
    return (
        when(~needs_fallback(), "https_ok")
        .when(http_status.isNull(), "unreachable")
        .when(http_status == NOT_FOUND, "not_found")
        .when(is_error(http_status), "error_counted_alive")
        .otherwise("http_ok")
    )


def visit_outcome() -> Column:
    """Classify a visit to `url` as `no_url`, its `failure` value, `not_found`, `error` or `ok`."""
    status = col("final_status")
    error_outcome = when(status == NOT_FOUND, "not_found").when(
        is_error(status), "error"
    )
    return coalesce(when(isnull("url"), "no_url"), "failure", error_outcome, lit("ok"))


def at_least_half(count: Column, total: Column) -> Column:
    """Check whether `count` is at least half of `total`, the threshold for a shop's vote."""
    return 2 * count >= total


def is_permanent_redirect(status: Column) -> Column:
    """Check whether a status is a permanent redirect."""
    return status.isin(*PERMANENT_REDIRECTS)
