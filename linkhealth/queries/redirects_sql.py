"""DuckDB SQL versions of the redirect queries. Redirects are resolved one hop at a time."""

from linkhealth.queries.rules_sql import BEST_URL_ORDER

RESOLVED_REDIRECTS = """
WITH RECURSIVE walks AS (
    SELECT from_url, to_url, 1 AS n_hops, status IN (301, 308) AS permanent FROM redirect_hops
    UNION ALL
    SELECT w.from_url, h.to_url, n_hops + 1, permanent AND h.status IN (301, 308)
    FROM walks w JOIN redirect_hops h ON h.from_url = w.to_url WHERE n_hops < 30
)
SELECT w.from_url, CASE WHEN w.to_url IS NULL THEN 'no_target'
                        WHEN h.from_url IS NULL THEN 'resolved' ELSE 'too_many' END AS outcome,
       n_hops, CASE WHEN outcome = 'resolved' THEN w.to_url END AS final_url,
       CASE WHEN outcome = 'resolved' THEN permanent END AS is_permanent
FROM walks w LEFT JOIN redirect_hops h ON h.from_url = w.to_url
QUALIFY n_hops = max(n_hops) OVER (PARTITION BY w.from_url)
"""

REDIRECT_REPAIRS = f"""
SELECT * FROM (
    SELECT id, final_url AS url, n_hops
    FROM product_meta m JOIN ({RESOLVED_REDIRECTS}) ON from_url = 'https://www.' || m.url
    WHERE id IS NOT NULL AND is_permanent AND contains(final_url, '/products/')
      AND final_url <> 'https://' || m.url
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {BEST_URL_ORDER}, n_hops) = 1
"""

SHOP_MIGRATION_GROUPS = r"""
WITH RECURSIVE ends AS (
    SELECT [regexp_replace(translate(regexp_extract(address, '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '^www\.', '')
            FOR address IN [from_url, to_url]] AS hosts
    FROM redirect_hops WHERE status IN (301, 308)
), ties AS (
    SELECT DISTINCT unnest(hosts) AS host, unnest(list_reverse(hosts)) AS other FROM ends
    WHERE hosts[1] <> '' AND hosts[2] <> '' AND hosts[1] <> hosts[2]
), reach AS (
    SELECT * FROM ties
    UNION SELECT r.host, t.other FROM reach r JOIN ties t ON t.host = r.other
)
SELECT host, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY host
"""
