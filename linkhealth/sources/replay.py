"""Replay recorded HTTP responses with the same redirect handling and limits as the live client."""

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from linkhealth.functions.statuses import (
    REDIRECT_STATUSES,
    is_error,
    is_permanent_redirect,
    needs_fallback,
)
from linkhealth.functions.urls import HTTP_PREFIX, HTTPS_PREFIX
from linkhealth.operators.skew import skew_join
from linkhealth.sources.http_client import HttpPolicy
from linkhealth.sources.lookup import bloom_prefilter
from linkhealth.sources.scratch import materialize


@dataclass(frozen=True)
class ReplayedWeb:
    """A web source backed by a table with one response per URL. Unrecorded URLs get no response.

    A URL times out if the total delay across its redirect chain exceeds the policy's deadline.
    A null delay or body size is treated as zero.

    The response table may be far larger than the set of requested URLs, so it is never shuffled in
    full. Each join prefilters the responses during the scan.
    """

    responses: DataFrame
    policy: HttpPolicy = HttpPolicy()
    bucket_size: int | None = None

    def visit(self, urls_df: DataFrame) -> DataFrame:
        """Follow redirects for each `url` and return the columns of `schemas.VISITS`."""
        visits_df = self._with_visit(materialize(urls_df), col("url"), "visit")
        return visits_df.select("url", "visit.*")

    def probe(self, urls_df: DataFrame) -> DataFrame:
        """Probe each URL over HTTPS, falling back to HTTP on failure."""

        def with_status(df: DataFrame, prefix: str, output_col: str) -> DataFrame:
            visits_df = self._with_visit(df, concat(lit(prefix), "url"), output_col)
            return visits_df.withColumn(output_col, col(output_col)["final_status"])

        https_df = materialize(
            with_status(materialize(urls_df), HTTPS_PREFIX, "https_status")
        )
        fallback_df = with_status(
            https_df.filter(needs_fallback()), HTTP_PREFIX, "http_status"
        )
        return fallback_df.unionByName(
            https_df.filter(~needs_fallback()), allowMissingColumns=True
        )

    def fetch(self, urls_df: DataFrame) -> DataFrame:
        """Return each URL's final response body, or null for errors and oversized bodies."""
        within_limit = zeroifnull("body_bytes") <= self.policy.max_body_bytes
        valid_df = self.responses.filter(
            isnotnull("body") & within_limit & ~is_error(col("status"))
        )
        final_urls_df = self._with_visit(
            materialize(urls_df), col("sitemap_url"), "visit"
        ).select("sitemap_url", col("visit.final_url").alias("address"))
        return skew_join(final_urls_df, valid_df, "address", "left").select(
            "sitemap_url", "body"
        )

    def tables(self) -> list[DataFrame]:
        """Return the table of recorded responses that backs this source."""
        return [self.responses]

    def _with_visit(self, df: DataFrame, url: Column, output_col: str) -> DataFrame:
        """Add each URL's visit result. `df` is read three times, so materialize it first."""
        requests_df = df.withColumn("address", _strip_fragment(url))
        failure = (
            when(col("delay_ms") > 1_000 * self.policy.deadline_seconds, "timeout")
            .when(isnull("status"), "no_response")
            .when(isnotnull("target"), "too_many_redirects")
        )
        visit = struct(
            failure.alias("failure"),
            when(failure.isNull(), col("status")).alias("final_status"),
            when(failure.isNull(), col("last_address")).alias("final_url"),
            when(failure.isNull(), col("n_redirects")).alias("n_redirects"),
            when(failure.isNull(), col("n_temporary") == 0).alias("all_permanent"),
        )
        chains_df = bloom_prefilter(self._chains, requests_df, "address")
        return skew_join(requests_df, chains_df, "address", "left").select(
            *df.columns, visit.alias(output_col)
        )

    @cached_property
    def _chains(self) -> DataFrame:
        """The state of each URL's redirect chain, resolved up to the policy's redirect limit.

        `target` is the next URL of an unresolved chain. Chains are built by pointer doubling, with
        one pass per binary digit of the maximum request count.
        """
        location = col("location")
        origin = regexp_extract("address", r"\A[^/]*//[^/?#]*", 0)
        target = when(location.startswith("/"), concat(origin, location)).otherwise(
            location
        )
        is_redirect = col("status").isin(*REDIRECT_STATUSES) & (location != "")
        single_hop_df = self.responses.select(
            "address",
            zeroifnull("delay_ms").cast("long").alias("delay_ms"),
            when(is_redirect, 1).otherwise(0).alias("n_redirects"),
            when(is_redirect & ~is_permanent_redirect(col("status")), 1)
            .otherwise(0)
            .alias("n_temporary"),
            col("address").alias("last_address"),
            "status",
            when(is_redirect, _strip_fragment(target)).alias("target"),
        )
        chain_dfs = [single_hop_df]
        for bit in f"{self.policy.max_redirects + 1:b}"[1:]:
            chain_dfs = _extend_redirect_chains(
                chain_dfs, reduce(DataFrame.union, chain_dfs)
            )
            chain_dfs = (
                _extend_redirect_chains(chain_dfs, single_hop_df)
                if bit == "1"
                else chain_dfs
            )
        return reduce(DataFrame.union, chain_dfs)


def _extend_redirect_chains(
    chain_dfs: list[DataFrame], suffixes_df: DataFrame
) -> list[DataFrame]:
    """Extend each unresolved chain with the chain in `suffixes_df` that starts at its target.

    In both the input and output lists, only the last DataFrame contains unresolved chains.
    """
    *resolved_dfs, latest_df = chain_dfs
    unresolved_df = latest_df.filter(isnotnull("target"))
    if unresolved_df.isEmpty():
        return chain_dfs
    lookup_df = suffixes_df.select(
        col("address").alias("target"), struct("*").alias("rest")
    )
    last_hop_cols = (
        when(isnull("target"), col(name)).otherwise(col("rest")[name]).alias(name)
        for name in ("last_address", "status", "target")
    )
    cumulative_cols = (
        (col(name) + zeroifnull(col("rest")[name])).alias(name)
        for name in ("delay_ms", "n_redirects", "n_temporary")
    )
    joined_df = skew_join(
        unresolved_df,
        bloom_prefilter(lookup_df, unresolved_df, "target"),
        "target",
        "left",
    )
    extended_df = materialize(
        joined_df.select("address", *cumulative_cols, *last_hop_cols)
    )
    return [*resolved_dfs, latest_df.filter(isnull("target")), extended_df]


def _strip_fragment(url: Column) -> Column:
    return substring_index(url, "#", 1)
