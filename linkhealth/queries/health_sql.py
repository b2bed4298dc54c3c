"""The probe queries in DuckDB SQL."""

from linkhealth.queries.catalog_sql import PRODUCT_CATALOG
from linkhealth.queries.rules_sql import DEAD, FALLBACK, PROBED_ON

# Template parameter: `seed`.
SHUFFLED_ROWS = f"""
SELECT url, domain,
       row_number() OVER (PARTITION BY domain ORDER BY md5('{{seed}}' || url) NULLS LAST) AS place
FROM product_meta SEMI JOIN ({PRODUCT_CATALOG}) USING (domain)
"""

# Template parameters: `seed` and `size` (the sample size per shop).
SAMPLE_VOTES_TEMPLATE = f"""
SELECT domain, count(*) AS n_sampled, count(*) FILTER ({DEAD}) AS n_broken,
       2 * n_broken >= n_sampled AS needs_repair
FROM ({SHUFFLED_ROWS}) JOIN probe_results USING (url)
WHERE place <= {{size}}
GROUP BY domain
"""

URL_SAMPLE = (
    f"SELECT url, domain FROM ({SHUFFLED_ROWS.format(seed=42)}) WHERE place <= 10"
)

SHOP_VERDICTS = SAMPLE_VOTES_TEMPLATE.format(seed=42, size=10)

FLAGGED_SHOPS = f"SELECT domain FROM ({SHOP_VERDICTS}) WHERE needs_repair"

PROBED_URLS = f"""
SELECT url, https_status, CASE WHEN {FALLBACK} THEN http_status END AS http_status,
       CASE WHEN {FALLBACK} THEN 2 ELSE 1 END AS n_requests,
       CASE WHEN {FALLBACK} THEN 'http' ELSE 'https' END || '://www.' || url AS last_request,
       {DEAD} AS is_broken
FROM probe_results SEMI JOIN product_meta USING (url)
"""

SAMPLED_LINK_VERDICTS = f"""
SELECT domain, url, https_status, http_status, is_broken
FROM ({URL_SAMPLE}) JOIN ({PROBED_URLS}) USING (url)
"""

DEAD_LINK_CENSUS = f"""
WITH census AS (
    SELECT domain, count(*) AS n_rows, count(p.url) AS n_probed,
           count(p.url) FILTER ({DEAD}) AS n_dead
    FROM product_meta m LEFT JOIN probe_results p ON m.url = p.url
    WHERE domain IS NOT NULL GROUP BY domain
)
SELECT census.*, n_dead / nullif(n_probed, 0) AS dead_share,
       2 * n_dead >= nullif(n_probed, 0) AS census_flag, needs_repair AS sample_flag
FROM census LEFT JOIN ({SHOP_VERDICTS}) USING (domain)
"""

SAMPLE_SIZE_ACCURACY = f"""
WITH votes AS (
    SELECT *, unnest([1, 3, 5, 10, 20, 50]) AS sample_size
    FROM ({SHUFFLED_ROWS.format(seed=42)}) JOIN probe_results USING (url)
), shops AS (
    SELECT sample_size, avg(CAST({DEAD} AS INT)) >= 0.5 AS truth,
           coalesce(avg(CAST({DEAD} AS INT)) FILTER (place <= sample_size), 0) >= 0.5 AS flag,
           sum(1 + CAST({FALLBACK} AS INT)) FILTER (place <= sample_size) AS requests
    FROM votes GROUP BY sample_size, domain
)
SELECT sample_size, count(*) FILTER (flag AND truth) AS n_hit,
       count(*) FILTER (flag AND NOT truth) AS n_false_alarm,
       count(*) FILTER (NOT flag AND truth) AS n_missed,
       count(*) FILTER (NOT flag AND NOT truth) AS n_clear,
       CAST(coalesce(sum(requests), 0) AS BIGINT) AS n_requests
FROM (SELECT unnest([1, 3, 5, 10, 20, 50]) AS sample_size) LEFT JOIN shops USING (sample_size)
GROUP BY sample_size
"""

EXACT_DEAD_SHARE = f"""
SELECT count(*) AS n_urls, count(p.url) FILTER ({DEAD}) / nullif(count(p.url), 0) AS dead_share
FROM (SELECT DISTINCT url FROM product_meta WHERE url IS NOT NULL) m
LEFT JOIN probe_results p ON m.url = p.url
"""

LOGGED_PROBES = f"""
SELECT DISTINCT *, {PROBED_ON} AS run_date, {DEAD} AS dead, {FALLBACK} AS used_fallback,
       CASE WHEN NOT {FALLBACK} THEN 'https_ok'
            WHEN http_status IS NULL THEN 'unreachable'
            WHEN http_status = 404 THEN 'not_found'
            WHEN http_status BETWEEN 400 AND 599 THEN 'error_counted_alive'
            ELSE 'http_ok' END AS outcome
FROM probe_log
"""

PROBE_OUTCOMES = f"""
WITH probes AS ({LOGGED_PROBES}), cells AS (
    SELECT run_date, outcome, count(*) AS n_probes, count(DISTINCT domain) AS n_shops
    FROM probes GROUP BY CUBE (run_date, outcome) HAVING n_probes > 0
)
SELECT *, n_probes / (
    SELECT count(*) FROM probes p WHERE c.run_date IS NULL OR p.run_date = c.run_date
) AS probe_share
FROM cells c
"""

DAILY_VERDICTS = f"""
SELECT domain, run_date, count(*) AS n_sampled, count(*) FILTER (dead) AS n_broken,
       2 * n_broken >= n_sampled AS needs_repair
FROM ({LOGGED_PROBES}) GROUP BY domain, run_date
"""

OUTAGE_PERIODS = f"""
WITH checks AS ({DAILY_VERDICTS}), flagged AS (
    SELECT domain, run_date, (
        SELECT min(run_date) FROM checks later
        WHERE later.domain = c.domain AND later.run_date > c.run_date AND NOT later.needs_repair
    ) AS recovered_on
    FROM checks c WHERE needs_repair
)
SELECT domain, min(run_date) AS first_date, max(run_date) AS last_date, count(*) AS n_checks,
       recovered_on
FROM flagged GROUP BY domain, recovered_on
"""

SORTED_LATENCIES = f"""
SELECT run_date, used_fallback, list(elapsed_ms ORDER BY elapsed_ms) AS times
FROM ({LOGGED_PROBES}) WHERE elapsed_ms IS NOT NULL GROUP BY run_date, used_fallback
"""
