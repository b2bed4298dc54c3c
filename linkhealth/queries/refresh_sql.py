"""DuckDB SQL version of the weekly refresh job."""

from linkhealth.queries.catalog_sql import PRODUCT_CATALOG
from linkhealth.queries.health_sql import (
    FLAGGED_SHOPS,
    SHUFFLED_ROWS,
    URL_SAMPLE,
    SAMPLE_VOTES_TEMPLATE,
)
from linkhealth.queries.rules_sql import BEST_ROW_PER_ID, RUN_DATE_COLUMNS
from linkhealth.queries.sitemaps_sql import SITEMAP_LINKS

HARVESTED_LINKS = f"""
SELECT domain, url, producthandle FROM ({SITEMAP_LINKS}) JOIN ({FLAGGED_SHOPS}) USING (domain)
"""

FIRST_PUBLICATION = f"""
SELECT * FROM (SELECT id, url, {RUN_DATE_COLUMNS}
               FROM ({PRODUCT_CATALOG}) JOIN ({HARVESTED_LINKS}) USING (domain, producthandle))
{BEST_ROW_PER_ID}
"""

REFRESHED_PUBLICATION = f"""
WITH matches AS ({FIRST_PUBLICATION})
SELECT * FROM (FROM matches UNION ALL FROM published_urls ANTI JOIN matches USING (id))
WHERE EXISTS ({URL_SAMPLE})
{BEST_ROW_PER_ID}
"""

RESTARTED_PUBLICATION = f"""
SELECT *, (SELECT count(*) FROM published_urls p WHERE p.id = r.id) AS rows_while_stopped
FROM ({REFRESHED_PUBLICATION}) r
"""

NEXT_WEEKS_PUBLICATION = f"""
WITH matches AS (
    SELECT id, url, '2024-01-30' AS startdate, '2024-02-06' AS enddate
    FROM ({PRODUCT_CATALOG}) JOIN ({SITEMAP_LINKS}) USING (domain, producthandle)
    JOIN ({SAMPLE_VOTES_TEMPLATE.format(seed=43, size=10)}) USING (domain) WHERE needs_repair
)
SELECT * FROM (FROM matches UNION ALL FROM ({REFRESHED_PUBLICATION}) ANTI JOIN matches USING (id))
{BEST_ROW_PER_ID}
"""

STAGE_COUNTS = f"""
WITH catalog AS ({PRODUCT_CATALOG}),
     verdicts AS ({SAMPLE_VOTES_TEMPLATE.format(seed=7, size=5)}),
     drawn AS (FROM ({SHUFFLED_ROWS.format(seed=7)}) WHERE place <= 5),
     links AS (FROM ({SITEMAP_LINKS}) JOIN verdicts USING (domain) WHERE needs_repair),
     matches AS (SELECT id FROM catalog JOIN links USING (domain, producthandle)),
     carried AS (SELECT id FROM published_urls ANTI JOIN matches USING (id)),
     staged AS (FROM matches UNION ALL FROM carried WHERE EXISTS (FROM drawn))
SELECT 'catalog' AS stage, count(*) AS n_rows FROM catalog
UNION ALL SELECT 'sample', count(*) FROM drawn
UNION ALL SELECT 'votes', CAST(coalesce(sum(n_sampled), 0) AS BIGINT) FROM verdicts
UNION ALL SELECT 'dead_votes', CAST(coalesce(sum(n_broken), 0) AS BIGINT) FROM verdicts
UNION ALL SELECT 'flagged_shops', count(*) FROM verdicts WHERE needs_repair
UNION ALL SELECT 'links', count(*) FROM links
UNION ALL SELECT 'matches', count(*) FROM matches
UNION ALL SELECT 'staged', count(*) FROM staged
UNION ALL SELECT 'published', count(DISTINCT id) FROM staged
"""
