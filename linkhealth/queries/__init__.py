"""All jobs and reports, exposed as functions of a SparkSession and an input data directory.

Queries that persist data write to a new workspace under the session's checkpoint directory, which
is deleted when the application ends. To keep tables across runs, use `linkhealth.plans` or the
CLI instead.
"""

from linkhealth.queries.catalog import (
    approx_common_handles,
    approx_weekly_products,
    catalog_incremental,
    crawl_reconciliation,
    handle_history,
    handle_rename_waves,
    mirror_shops,
    product_catalog,
    product_catalog_recent,
    recent_handles,
    relisted_product_groups,
    validate_crawl_inputs,
)
from linkhealth.queries.health import (
    approx_probe_latency,
    dead_link_census,
    estimate_dead_links,
    find_broken_shops,
    probe_outcome_report,
    probe_urls,
    probe_urls_restart,
    sample_size_accuracy,
    sample_urls,
    sampled_link_verdicts,
    shop_outage_spells,
)
from linkhealth.queries.matching import (
    match_handles,
    match_rule_accuracy,
    normalized_handle_match,
    one_to_one_assignment,
    similar_handle_match,
    substring_repair,
    suggested_repairs,
    suspect_repairs,
    tiered_match,
)
from linkhealth.queries.models import (
    cluster_shop_failures,
    learn_link_matcher,
    learn_url_rewrites,
    predict_shop_flag,
)
from linkhealth.queries.publication import (
    compact_published,
    compact_published_in_place,
    current_product_urls,
    load_links_in_place,
    load_links_insert_only,
    load_links_upsert,
    preview_link_load,
    recover_partitions,
    stage_repairs,
)
from linkhealth.queries.redirects import (
    redirect_repair,
    resolve_redirects,
    shop_migration_groups,
)
from linkhealth.queries.refresh import (
    harvest_shop_links,
    load_harvested_links,
    weekly_refresh,
    weekly_refresh_first_run,
    weekly_refresh_live,
    weekly_refresh_next_week,
    weekly_refresh_restart,
)
from linkhealth.queries.repairs import (
    heal_published_urls,
    publication_changes,
    repair_coverage,
    repair_dead_links_only,
    shared_url_conflicts,
    soft_dead_links,
    stale_repairs,
    time_to_repair,
    unrepaired_products,
    verify_published_urls,
)
from linkhealth.queries.sitemaps import (
    child_sitemaps,
    fetch_sitemaps,
    nested_sitemap_links,
    sitemap_audit,
    sitemap_link_changes,
    sitemap_links,
    unclaimed_links,
)
from linkhealth.queries.streams import (
    stream_dead_after_crawl,
    stream_dead_streaks,
    stream_latest_handle,
    stream_product_catalog,
    stream_publish_by_shop,
    stream_publish_upsert,
    stream_recent_activity,
    stream_shop_votes,
    stream_sitemap_links,
)

__all__ = [
    "approx_common_handles",
    "approx_probe_latency",
    "approx_weekly_products",
    "catalog_incremental",
    "child_sitemaps",
    "cluster_shop_failures",
    "compact_published",
    "compact_published_in_place",
    "crawl_reconciliation",
    "current_product_urls",
    "dead_link_census",
    "estimate_dead_links",
    "fetch_sitemaps",
    "find_broken_shops",
    "handle_history",
    "handle_rename_waves",
    "harvest_shop_links",
    "heal_published_urls",
    "learn_link_matcher",
    "learn_url_rewrites",
    "load_harvested_links",
    "load_links_in_place",
    "load_links_insert_only",
    "load_links_upsert",
    "match_handles",
    "match_rule_accuracy",
    "mirror_shops",
    "nested_sitemap_links",
    "normalized_handle_match",
    "one_to_one_assignment",
    "predict_shop_flag",
    "preview_link_load",
    "probe_outcome_report",
    "probe_urls",
    "probe_urls_restart",
    "product_catalog",
    "product_catalog_recent",
    "publication_changes",
    "recent_handles",
    "recover_partitions",
    "redirect_repair",
    "relisted_product_groups",
    "repair_coverage",
    "repair_dead_links_only",
    "resolve_redirects",
    "sample_size_accuracy",
    "sample_urls",
    "sampled_link_verdicts",
    "shared_url_conflicts",
    "shop_migration_groups",
    "shop_outage_spells",
    "similar_handle_match",
    "sitemap_audit",
    "sitemap_link_changes",
    "sitemap_links",
    "soft_dead_links",
    "stage_repairs",
    "stale_repairs",
    "stream_dead_after_crawl",
    "stream_dead_streaks",
    "stream_latest_handle",
    "stream_product_catalog",
    "stream_publish_by_shop",
    "stream_publish_upsert",
    "stream_recent_activity",
    "stream_shop_votes",
    "stream_sitemap_links",
    "substring_repair",
    "suggested_repairs",
    "suspect_repairs",
    "tiered_match",
    "time_to_repair",
    "unclaimed_links",
    "unrepaired_products",
    "validate_crawl_inputs",
    "verify_published_urls",
    "weekly_refresh",
    "weekly_refresh_first_run",
    "weekly_refresh_live",
    "weekly_refresh_next_week",
    "weekly_refresh_restart",
]
