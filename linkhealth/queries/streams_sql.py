"""DuckDB SQL for the final results of streaming jobs that have no batch equivalent."""

from linkhealth.queries.catalog_sql import COMPLETE_OBSERVATIONS
from linkhealth.queries.health_sql import LOGGED_PROBES
from linkhealth.queries.rules_sql import SEEN_ON

LATEST_HANDLES = f"""
SELECT domain, productid, last(producthandle ORDER BY createdat, producthandle) AS producthandle,
       min(createdat) AS first_seen, max(createdat) AS last_seen,
       count(DISTINCT producthandle) AS n_handles
FROM ({COMPLETE_OBSERVATIONS}) GROUP BY domain, productid
"""

RECENT_ACTIVITY = f"""
SELECT domain, enddate - 7 AS startdate, enddate, count(*) AS n_observations,
       count(DISTINCT productid) AS n_products
FROM (SELECT DISTINCT *, {SEEN_ON} + CAST(unnest(range(8)) AS INT) AS enddate FROM product_details
      WHERE domain IS NOT NULL AND productid IS NOT NULL AND createdat IS NOT NULL)
GROUP BY domain, enddate
"""

DEAD_STREAKS = f"""
WITH probes AS (
    SELECT *, bool_and(dead) OVER (PARTITION BY url ORDER BY probedat DESC, probe_id DESC)
        AS in_streak
    FROM ({LOGGED_PROBES})
)
SELECT url, count(*) FILTER (in_streak) AS n_dead, min(probedat) FILTER (in_streak) AS dead_since,
       max(probedat) FILTER (NOT dead) AS last_alive
FROM probes GROUP BY url HAVING n_dead >= 2
"""

DEAD_AFTER_CRAWL = f"""
SELECT probe_id, url, probedat, max(createdat) AS last_seen
FROM ({LOGGED_PROBES}) p
JOIN product_details d ON d.domain = p.domain AND producthandle = split_part(url, '/', -1)
WHERE dead AND producthandle <> '' AND createdat BETWEEN probedat - INTERVAL 168 HOUR AND probedat
GROUP BY probe_id, url, probedat
"""
