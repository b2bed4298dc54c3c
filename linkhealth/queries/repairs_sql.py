"""DuckDB SQL versions of the repair queries."""

from linkhealth.queries.catalog_sql import PRODUCT_CATALOG
from linkhealth.queries.health_sql import FLAGGED_SHOPS
from linkhealth.queries.matching_sql import MATCHING_PAIRS
from linkhealth.queries.publication_sql import BEST_PUBLISHED_ROWS, UPSERTED_PUBLICATION
from linkhealth.queries.refresh_sql import FIRST_PUBLICATION, HARVESTED_LINKS
from linkhealth.queries.rules_sql import BEST_URL, DEAD, PROBED_ON, PARSED_ENDDATE
from linkhealth.queries.sitemaps_sql import SITEMAP_LINKS

PUBLICATION_CHANGES = f"""
SELECT n.id, CASE WHEN o.id IS NULL THEN 'added' WHEN o.url = n.url THEN 'confirmed'
                  ELSE 'changed' END AS change_kind,
       o.url AS old_url, o.enddate AS old_enddate, n.url AS new_url
FROM ({FIRST_PUBLICATION}) n LEFT JOIN ({BEST_PUBLISHED_ROWS}) o ON n.id = o.id
"""

FLAGGED_PRODUCTS = f"""
WITH links AS ({HARVESTED_LINKS})
SELECT m.id, m.domain, count(c.id) > 0 AS is_observed, count(c.producthandle) > 0 AS has_handle,
       count(DISTINCT l.url) AS n_urls,
       (SELECT count(DISTINCT url) FROM links WHERE links.domain = m.domain) AS n_links
FROM (FROM product_meta JOIN ({FLAGGED_SHOPS}) USING (domain) WHERE id IS NOT NULL) m
LEFT JOIN ({PRODUCT_CATALOG}) c ON c.id = m.id AND c.domain = m.domain
LEFT JOIN links l ON l.domain = c.domain AND l.producthandle = c.producthandle
GROUP BY m.id, m.domain
"""

REPAIR_COVERAGE = f"""
SELECT domain, count(*) AS n_products, count(*) FILTER (has_handle) AS n_with_handle, n_links,
       count(*) FILTER (n_urls >= 1) AS n_matched, count(*) FILTER (n_urls >= 2) AS n_ambiguous,
       n_matched / n_products AS coverage
FROM ({FLAGGED_PRODUCTS}) GROUP BY domain, n_links
"""

UNREPAIRED_PRODUCTS = f"""
SELECT id, domain, CASE WHEN n_links = 0 THEN 'no_links' WHEN NOT is_observed THEN 'never_observed'
                        WHEN NOT has_handle THEN 'no_handle' ELSE 'no_match' END AS reason,
       id IN (SELECT id FROM published_urls WHERE url IS NOT NULL) AS has_old_repair
FROM ({FLAGGED_PRODUCTS}) WHERE n_urls = 0
"""

DEAD_PRODUCT_REPAIRS = f"""
SELECT id, domain, n_dead_urls, url
FROM (SELECT id, domain, count(DISTINCT url) AS n_dead_urls
      FROM product_meta JOIN probe_results USING (url)
      WHERE id IS NOT NULL AND domain IS NOT NULL GROUP BY id, domain HAVING bool_and({DEAD}))
LEFT JOIN (SELECT id, domain, {BEST_URL} AS url
           FROM ({PRODUCT_CATALOG}) JOIN ({SITEMAP_LINKS}) USING (domain, producthandle)
           GROUP BY id, domain) USING (id, domain)
"""

SHARED_URL_CONFLICTS = f"""
SELECT url, count(*) AS n_ids, count(*) FILTER (id IN (SELECT id FROM ({MATCHING_PAIRS}))) AS n_new,
       min(id) AS first_id, max(id) AS last_id
FROM ({UPSERTED_PUBLICATION}) WHERE url IS NOT NULL GROUP BY url HAVING n_ids >= 2
"""

STALE_REPAIRS = f"""
WITH links AS ({SITEMAP_LINKS}), repairs AS (
    SELECT *, CASE WHEN contains(id, '_') THEN regexp_extract(id, '(?s)^(.*)_', 1) END AS shop
    FROM ({BEST_PUBLISHED_ROWS})
)
SELECT id, url,
       CASE WHEN url IS NULL THEN 'no_url'
            WHEN NOT EXISTS (FROM links WHERE domain = shop) THEN 'unknown'
            WHEN EXISTS (FROM links WHERE domain = shop AND links.url = repairs.url) THEN 'listed'
            ELSE 'delisted' END AS url_state,
       CAST(DATE '2024-01-30' - {PARSED_ENDDATE} AS INT) AS age_days
FROM repairs
"""

REPAIR_DELAYS = f"""
SELECT *, CAST(repaired_on - first_dead AS INT) AS days_to_repair
FROM (SELECT *, (SELECT min({PARSED_ENDDATE}) FROM published_urls p
                 WHERE p.id = d.id AND url IS NOT NULL AND {PARSED_ENDDATE} >= first_dead)
                AS repaired_on
      FROM (SELECT id, min({PROBED_ON}) AS first_dead FROM product_meta JOIN probe_log USING (url)
            WHERE id IS NOT NULL AND {DEAD} GROUP BY id) d)
"""

# Follow redirects for every published URL, and for every crawled URL over both HTTPS and HTTP.
VISITS = """
WITH RECURSIVE
starts AS (SELECT url AS start FROM published_urls
           UNION SELECT 'https://www.' || url FROM product_meta
           UNION SELECT 'http://www.' || url FROM product_meta {more_starts}),
requests(start, n_requests, delay, address, status, all_permanent, target) AS (
    SELECT start, 0, 0::BIGINT, NULL::VARCHAR, NULL::INT, true, split_part(start, '#', 1)
    FROM starts WHERE start IS NOT NULL
    UNION ALL
    SELECT start, n_requests + 1, delay + coalesce(delay_ms, 0), target, r.status,
           all_permanent AND (n_requests = 0 OR requests.status IN (301, 308)),
           CASE WHEN r.status IN (301, 302, 303, 307, 308) AND location <> '' THEN split_part(
               if(location[1] = '/', regexp_extract(target, '^[^/]*//[^/?#]*'), '') || location,
               '#', 1) END
    FROM requests LEFT JOIN http_responses r ON r.address = target
    WHERE target IS NOT NULL AND n_requests <= 30
)
SELECT start, n_requests - 1 AS n_redirects, all_permanent,
       CASE WHEN delay > 30000 THEN 'timeout' WHEN status IS NULL THEN 'no_response'
            WHEN target IS NOT NULL THEN 'too_many_redirects' END AS failure,
       CASE WHEN failure IS NULL THEN status END AS final_status,
       CASE WHEN failure IS NULL THEN address END AS final_url,
       CASE WHEN failure IS NOT NULL THEN failure WHEN status = 404 THEN 'not_found'
            WHEN status BETWEEN 400 AND 599 THEN 'error' ELSE 'ok' END AS answer
FROM requests QUALIFY n_requests = max(n_requests) OVER (PARTITION BY start)
"""

REPAIR_EFFECTS = f"""
WITH visits AS MATERIALIZED ({VISITS.format(more_starts="")}),
probes AS (
    SELECT id, secure.final_status AS https_status, plain.final_status AS http_status
    FROM product_meta JOIN visits secure ON secure.start = 'https://www.' || url
                      JOIN visits plain ON plain.start = 'http://www.' || url
)
SELECT id, url, coalesce(answer, 'no_url') AS outcome, final_status, final_url, crawled_dead,
       CASE WHEN crawled_dead IS NULL OR outcome IN ('no_url', 'error') THEN 'unknown'
            WHEN outcome = 'ok' THEN if(crawled_dead, 'fixed', 'needless')
            ELSE if(crawled_dead, 'still_dead', 'harmful') END AS effect
FROM ({BEST_PUBLISHED_ROWS}) LEFT JOIN visits ON start = url
LEFT JOIN (SELECT id, bool_and({DEAD}) AS crawled_dead FROM probes GROUP BY id) USING (id)
"""

SOFT_DEAD_LINKS = f"""
WITH visits AS MATERIALIZED ({VISITS.format(more_starts="")}),
links AS (
    SELECT 'crawled' AS origin, url, if(answer = 'ok', start, 'http://www.' || url) AS deciding
    FROM product_meta JOIN visits ON start = 'https://www.' || url
    UNION SELECT 'published', url, url FROM ({BEST_PUBLISHED_ROWS})
)
SELECT origin, url, final_url, n_redirects, count(*) OVER (PARTITION BY final_url) AS n_sharing
FROM links JOIN visits ON start = deciding
WHERE contains(url, '/products/') AND answer = 'ok' AND NOT contains(final_url, '/products/')
"""

HEALED_PUBLICATION = f"""
WITH links AS MATERIALIZED ({SITEMAP_LINKS}),
visits AS MATERIALIZED ({VISITS.format(more_starts="UNION SELECT url FROM links")}),
replacements AS (
    SELECT id, {BEST_URL} AS replacement
    FROM ({PRODUCT_CATALOG}) JOIN links USING (domain, producthandle) JOIN visits ON start = url
    WHERE answer = 'ok' GROUP BY id
),
decisions AS (
    SELECT *, CASE WHEN answer = 'ok' AND n_redirects > 0 AND all_permanent
                        AND contains(final_url, '/products/') THEN 'moved'
                   WHEN answer IN ('ok', 'error') THEN 'kept'
                   WHEN replacement IS NOT NULL THEN 'replaced'
                   WHEN answer = 'not_found' OR url IS NULL THEN 'retired' ELSE 'kept' END AS action
    FROM ({BEST_PUBLISHED_ROWS}) LEFT JOIN visits ON start = url LEFT JOIN replacements USING (id)
)
SELECT id, action, url AS old_url,
       CASE action WHEN 'moved' THEN final_url WHEN 'replaced' THEN replacement
                   WHEN 'kept' THEN url END AS url,
       CASE action WHEN 'kept' THEN startdate WHEN 'retired' THEN NULL
                   ELSE '2024-01-23' END AS startdate,
       CASE action WHEN 'kept' THEN enddate WHEN 'retired' THEN NULL
                   ELSE '2024-01-30' END AS enddate
FROM decisions
"""
