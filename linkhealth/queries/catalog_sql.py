"""The catalog queries in DuckDB SQL."""

from linkhealth.queries.rules_sql import SEEN_ON

PRODUCT_CATALOG = """
SELECT DISTINCT m.id, d.producthandle, m.domain
FROM product_meta m JOIN product_details d ON m.id = d.domain || '_' || d.productid
"""

RECENT_PRODUCT_CATALOG = f"{PRODUCT_CATALOG} WHERE {SEEN_ON} > DATE '2024-01-23'"

CATALOG_CHANGES = f"""
SELECT m.id, d.producthandle, m.domain, min(createdat) AS first_seen, max(createdat) AS last_seen,
       CASE count(*) FILTER ({SEEN_ON} >= DATE '2024-01-23')
            WHEN count(*) THEN 'inserted' WHEN 0 THEN 'unchanged' ELSE 'updated' END AS change_kind
FROM product_meta m JOIN product_details d ON m.id = d.domain || '_' || d.productid
GROUP BY m.id, d.producthandle, m.domain
"""

RECENT_HANDLES = f"""
SELECT id, coalesce(string_agg(producthandle, ', ' ORDER BY producthandle), '') AS producthandles,
       domain
FROM (SELECT *, domain || '_' || productid AS id FROM product_details)
SEMI JOIN product_meta USING (id, domain)
SEMI JOIN shop_links USING (domain)
WHERE {SEEN_ON} >= DATE '2024-01-23'
GROUP BY id, domain
ORDER BY id, domain
"""

RULE_FAILURES = rf"""
WITH products AS (
    SELECT 'product_meta' AS table_name, count(*) AS n_rows,
           count(*) FILTER (coalesce(id, '') = '') AS missing_id,
           count(*) FILTER (coalesce(domain, '') = '') AS missing_domain,
           count(*) FILTER (coalesce(url, '') = '') AS missing_url,
           count(*) FILTER (id <> '' AND domain <> '' AND NOT starts_with(id, domain || '_'))
               AS foreign_id,
           count(*) FILTER (url LIKE 'http://%' OR url LIKE 'https://%' OR url LIKE 'www.%')
               AS prefixed_url,
           count(*) - count(DISTINCT (id, domain, url)) AS repeated_row
    FROM product_meta
), observations AS (
    SELECT 'product_details' AS table_name, count(*) AS n_rows,
           count(*) FILTER (coalesce(domain, '') = '' OR coalesce(productid, '') = '')
               AS missing_key,
           count(*) FILTER (coalesce(producthandle, '') = '') AS missing_handle,
           count(*) FILTER (regexp_matches(producthandle, '[A-Z \t]')) AS untidy_handle,
           count(*) FILTER (createdat IS NULL) AS missing_time,
           count(*) FILTER ({SEEN_ON} > DATE '2024-01-30') AS future_time,
           count(*) - count(DISTINCT (domain, productid, producthandle, createdat)) AS repeated_row
    FROM product_details
)
SELECT table_name, rule_name, n_rows, n_failed
FROM (FROM products UNION ALL BY NAME FROM observations)
UNPIVOT (n_failed FOR rule_name IN (COLUMNS(* EXCLUDE (table_name, n_rows))))
"""

CRAWL_RECONCILIATION = f"""
WITH listed AS (
    SELECT DISTINCT domain, id, true AS is_listed FROM product_meta
), observed AS (
    SELECT domain, domain || '_' || productid AS id, true AS is_observed, max(createdat) AS seen,
           count(*) FILTER ({SEEN_ON} >= DATE '2024-01-23') AS n_recent
    FROM product_details GROUP BY 1, 2
)
SELECT domain, count(*) FILTER (is_listed AND is_observed) AS n_both,
       count(*) FILTER (is_observed IS NULL) AS n_listed_only,
       count(*) FILTER (is_listed IS NULL) AS n_observed_only,
       count(*) FILTER (is_listed AND n_recent = 0) AS n_not_recent, max(seen) AS last_crawl
FROM listed FULL JOIN observed USING (domain, id)
WHERE domain IS NOT NULL AND id IS NOT NULL
GROUP BY domain
"""

COMPLETE_OBSERVATIONS = "SELECT * FROM product_details WHERE COLUMNS(*) IS NOT NULL"

HANDLE_HISTORY = f"""
WITH instants AS (
    SELECT domain, productid, createdat, max(producthandle) AS producthandle
    FROM ({COMPLETE_OBSERVATIONS}) GROUP BY ALL
), changes AS (
    SELECT *, producthandle IS DISTINCT FROM lag(producthandle) OVER (
        PARTITION BY domain, productid ORDER BY createdat) AS is_new
    FROM instants
), numbered AS (
    SELECT *, CAST(sum(CAST(is_new AS INT)) OVER (
        PARTITION BY domain, productid ORDER BY createdat) AS INT) AS version_no
    FROM changes
)
SELECT domain, productid, version_no, producthandle, min(createdat) AS valid_from,
       lead(min(createdat)) OVER (PARTITION BY domain, productid ORDER BY version_no) AS valid_to,
       count(*) AS n_seen
FROM numbered GROUP BY domain, productid, version_no, producthandle
"""

RENAME_WAVES = f"""
WITH daily AS (
    SELECT domain, productid, {SEEN_ON} AS crawl_date,
           last(producthandle ORDER BY createdat, producthandle) AS handle
    FROM ({COMPLETE_OBSERVATIONS}) GROUP BY ALL
), compared AS (
    SELECT *, lag(handle) OVER (PARTITION BY domain, productid ORDER BY crawl_date) AS earlier
    FROM daily
)
SELECT domain, crawl_date, count(earlier) AS n_comparable,
       count(*) FILTER (handle <> earlier) AS n_renamed
FROM compared GROUP BY domain, crawl_date
HAVING n_renamed >= 1 AND 2 * n_renamed >= n_comparable
"""

RELISTED_PRODUCT_GROUPS = """
WITH RECURSIVE owners AS (
    SELECT DISTINCT domain, productid, producthandle FROM product_details
    WHERE domain IS NOT NULL AND productid IS NOT NULL AND producthandle <> ''
), ties AS (
    SELECT DISTINCT domain, a.productid, b.productid AS other
    FROM owners a JOIN owners b USING (domain, producthandle)
), reach AS (
    SELECT * FROM ties
    UNION
    SELECT r.domain, r.productid, t.other
    FROM reach r JOIN ties t ON t.domain = r.domain AND t.productid = r.other
)
SELECT domain, productid, min(other) AS group_id, count(*) AS group_size
FROM reach GROUP BY domain, productid HAVING group_size > 1
"""

SHOP_HANDLES = """
SELECT DISTINCT domain, producthandle FROM product_details
WHERE domain IS NOT NULL AND producthandle <> ''
"""

MIRROR_SHOPS = f"""
WITH handles AS (
    SELECT *, count(*) OVER (PARTITION BY domain) AS size FROM ({SHOP_HANDLES}) QUALIFY size >= 5
)
SELECT a.domain AS domain_a, b.domain AS domain_b, count(*) AS n_shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM handles a JOIN handles b ON a.producthandle = b.producthandle AND a.domain < b.domain
GROUP BY a.domain, b.domain, a.size, b.size HAVING similarity >= 0.6
"""

COMMON_HANDLES = f"""
WITH handles AS ({SHOP_HANDLES})
SELECT producthandle, count(*) AS n_shops FROM handles GROUP BY producthandle
HAVING n_shops >= (SELECT greatest(3, 0.005 * count(DISTINCT domain)) FROM handles)
"""

EXACT_WEEKLY_COUNTS = f"""
WITH seen AS (
    SELECT *, {SEEN_ON} AS day FROM product_details
    WHERE domain IS NOT NULL AND productid IS NOT NULL AND createdat IS NOT NULL
)
SELECT enddate, count(*) AS n_rows, count(DISTINCT domain) AS n_shops,
       count(DISTINCT (domain, productid)) AS n_products,
       count(DISTINCT (domain, producthandle)) FILTER (producthandle IS NOT NULL) AS n_handles
FROM (SELECT DISTINCT day AS enddate FROM seen) JOIN seen ON day BETWEEN enddate - 7 AND enddate
GROUP BY enddate
"""
