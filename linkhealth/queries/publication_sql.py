"""The queries on the published table in DuckDB SQL."""

from linkhealth.queries.matching_sql import HANDLE_MATCHES
from linkhealth.queries.rules_sql import BEST_ROW_PER_ID, LOCALE_RANK

STAGED_REPAIRS = f"""
WITH matches AS ({HANDLE_MATCHES})
FROM matches UNION ALL FROM published_urls ANTI JOIN matches USING (id)
"""

UPSERTED_PUBLICATION = f"SELECT * FROM ({STAGED_REPAIRS}) {BEST_ROW_PER_ID}"

INSERTED_REPAIRS = f"""
SELECT * FROM ({HANDLE_MATCHES}) m
WHERE NOT EXISTS (FROM published_urls p WHERE p.id = m.id)
  AND NOT EXISTS (FROM published_urls p WHERE p.url = m.url)
"""

BEST_PUBLISHED_ROWS = f"SELECT * FROM published_urls {BEST_ROW_PER_ID}"

COMPACTED_PUBLICATION = (
    f"SELECT *, {LOCALE_RANK} AS locale_rank FROM ({BEST_PUBLISHED_ROWS})"
)

LOAD_EFFECTS = f"""
WITH old AS ({BEST_PUBLISHED_ROWS}), new AS ({UPSERTED_PUBLICATION}),
counts AS (
    SELECT startdate, enddate, count(*) FILTER (kind = 'old') AS n_rows,
           count(*) FILTER (kind = 'removed') AS n_removed,
           count(*) FILTER (kind = 'added') AS n_added, count(*) FILTER (kind = 'new') AS n_after
    FROM (SELECT *, 'old' AS kind FROM old
          UNION ALL SELECT *, 'new' FROM new
          UNION ALL SELECT *, 'removed' FROM (FROM old EXCEPT FROM new)
          UNION ALL SELECT *, 'added' FROM (FROM new EXCEPT FROM old))
    GROUP BY startdate, enddate)
SELECT * EXCLUDE (n_after), CASE WHEN n_removed + n_added = 0 THEN 0 ELSE n_after END AS n_written,
       CASE WHEN n_removed + n_added = 0 THEN 'untouched' WHEN n_rows = 0 THEN 'created'
            WHEN n_after = 0 THEN 'dropped' ELSE 'rewritten' END AS effect
FROM counts
"""

PARTITION_SIZES = """
SELECT startdate, enddate, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       count(DISTINCT url) AS n_urls
FROM published_urls GROUP BY startdate, enddate
"""

CURRENT_PRODUCT_URLS = f"""
SELECT id, coalesce(url, crawled) AS url,
       CASE WHEN url IS NOT NULL THEN 'published' WHEN crawled IS NOT NULL THEN 'crawled'
            ELSE 'none' END AS origin,
       CASE WHEN url IS NOT NULL THEN enddate END AS repaired_on
FROM (SELECT id, 'https://www.' || min(url) FILTER (url <> '') AS crawled
      FROM product_meta WHERE id IS NOT NULL GROUP BY id)
LEFT JOIN ({BEST_PUBLISHED_ROWS}) USING (id)
"""
