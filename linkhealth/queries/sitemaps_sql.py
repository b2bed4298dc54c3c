"""DuckDB SQL versions of the sitemap queries."""

from linkhealth.queries.catalog_sql import PRODUCT_CATALOG
from linkhealth.queries.rules_sql import BEST_URL

# Tokenize each document into tags and text nodes, with the nesting depth of their element.
# Supports any XML without an internal document type definition (DTD).
XML_TOKENS = r"""
WITH pieces AS (
    SELECT sitemap_url, unnest(parts) AS piece, generate_subscripts(parts, 1) AS n
    FROM (SELECT sitemap_url, regexp_extract_all(
              ltrim(body, chr(65279)),
              '(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>|<[^<>]*>|<|[^<]+') AS parts
          FROM sitemap_docs)
), typed AS (
    SELECT *, regexp_extract(piece, '^</?([\w:.-]+)', 1) AS name,
           CASE WHEN piece LIKE '<![CDATA[%]]>' THEN 'cdata'
                WHEN piece LIKE '<?xml %' AND n > 1 THEN 'bad'
                WHEN regexp_full_match(piece, '(?s)<!--.*-->|<\?.*\?>|<!DOCTYPE.*>') THEN 'aside'
                WHEN regexp_full_match(piece, '</[\w:.-]+\s*>') THEN 'close'
                WHEN regexp_full_match(piece,
                         '<[\w:.-]+(\s+[\w:.-]+\s*=\s*("[^"]*"|''[^'']*''))*\s*/?>')
                    THEN CASE WHEN piece LIKE '%/>' THEN 'empty' ELSE 'open' END
                WHEN regexp_full_match(piece, '([^<&]|&(amp|lt|gt|quot|apos|#\d+|#x\w+);)*')
                    THEN 'text'
                ELSE 'bad' END AS kind
    FROM pieces
)
SELECT *, CAST(kind IN ('close', 'empty') AS INT) + sum(
    CAST(kind = 'open' AS INT) - CAST(kind = 'close' AS INT)
) OVER (PARTITION BY sitemap_url ORDER BY n) AS depth
FROM typed
"""

WELL_FORMED_DOCUMENTS = rf"""
SELECT sitemap_url
FROM (SELECT *, lag(name) OVER (
          PARTITION BY sitemap_url, depth, kind IN ('open', 'close') ORDER BY n) AS opened
      FROM ({XML_TOKENS}))
GROUP BY sitemap_url
HAVING count(*) FILTER (kind = 'open') = count(*) FILTER (kind = 'close')
   AND count(*) FILTER (kind IN ('open', 'empty') AND depth = 1) = 1
   AND NOT bool_or(kind = 'bad' OR (kind = 'close' AND name IS DISTINCT FROM opened)
                   OR (depth < 1 AND kind <> 'aside' AND regexp_matches(piece, '\S')))
"""

DOCUMENT_ENTRIES = rf"""
WITH placed AS (
    SELECT *, arg_max(name, n) FILTER (kind = 'open' AND depth = 2) OVER so_far AS entry,
           max(n) FILTER (kind IN ('open', 'empty') AND depth = 3) OVER so_far AS field_no,
           CASE kind WHEN 'cdata' THEN piece[10:-4] WHEN 'text' THEN array_to_string([
               CASE WHEN part LIKE '&#%' THEN chr(CAST('0' || part[3:-2] AS INT))
                    WHEN part = '&amp;' THEN '&' WHEN part = '&lt;' THEN '<'
                    WHEN part = '&gt;' THEN '>' WHEN part = '&quot;' THEN '"'
                    WHEN part = '&apos;' THEN '''' ELSE part END
               FOR part IN regexp_extract_all(piece, '&[^;]*;|[^&]+')], '') ELSE '' END AS text
    FROM ({XML_TOKENS}) SEMI JOIN ({WELL_FORMED_DOCUMENTS}) USING (sitemap_url)
    WINDOW so_far AS (PARTITION BY sitemap_url ORDER BY n)
)
SELECT sitemap_url, entry, field_no,
       regexp_replace(string_agg(text, '' ORDER BY n), '^\s+|\s+$', '', 'g') AS loc
FROM placed WHERE depth >= 3 AND entry IN ('sitemap', 'url')
GROUP BY sitemap_url, entry, field_no HAVING arg_min(name, n) = 'loc'
"""

SHOP_INDEXES = """
SELECT DISTINCT domain, 'https://' || domain || '/sitemap.xml' AS sitemap_url
FROM product_meta WHERE domain IS NOT NULL
"""

CHILD_SITEMAPS = f"""
SELECT domain, CAST(row_number() OVER (PARTITION BY domain ORDER BY field_no) - 1 AS INT)
           AS sitemap_pos, loc AS sitemap_url
FROM ({SHOP_INDEXES}) JOIN ({DOCUMENT_ENTRIES}) USING (sitemap_url)
QUALIFY regexp_matches(loc, 'sitemap_products|sitemap_collections')
"""

DOCUMENT_LINKS = f"""
SELECT sitemap_url, CAST(row_number() OVER (PARTITION BY sitemap_url ORDER BY field_no) - 1 AS INT)
           AS link_pos, loc AS url, split_part(loc, '/', -1) AS producthandle
FROM ({DOCUMENT_ENTRIES})
WHERE entry = 'url' AND regexp_matches(sitemap_url, 'sitemap_products|sitemap_collections')
"""

SITEMAP_LINKS = f"""
SELECT domain, sitemap_pos, link_pos, url, producthandle
FROM ({CHILD_SITEMAPS}) JOIN ({DOCUMENT_LINKS}) USING (sitemap_url)
"""

DOCUMENT_OUTCOMES = f"""
SELECT sitemap_url, strlen(body) AS n_bytes,
       CASE WHEN body IS NULL THEN 'failed'
            WHEN sitemap_url IN ({WELL_FORMED_DOCUMENTS}) THEN 'ok' ELSE 'malformed' END AS outcome
FROM sitemap_docs
"""

FETCH_OUTCOMES = f"""
WITH requests AS (
    SELECT sitemap_url, min(step) AS fetch_round
    FROM (SELECT sitemap_url, 1 AS step FROM ({SHOP_INDEXES})
          UNION ALL SELECT sitemap_url, 2 FROM ({CHILD_SITEMAPS}))
    GROUP BY sitemap_url
)
SELECT sitemap_url, fetch_round, coalesce(outcome, 'missing') AS outcome, n_bytes
FROM requests LEFT JOIN ({DOCUMENT_OUTCOMES}) USING (sitemap_url)
"""

SITEMAP_AUDIT = f"""
WITH outcomes AS ({DOCUMENT_OUTCOMES}), children AS (
    SELECT domain, count(*) AS n_children,
           count(*) FILTER (outcome IS DISTINCT FROM 'ok') AS n_unreadable
    FROM ({CHILD_SITEMAPS}) LEFT JOIN outcomes USING (sitemap_url) GROUP BY domain
), links AS (
    SELECT domain, count(*) AS n_links, count(DISTINCT url) AS n_distinct,
           count(DISTINCT url) FILTER (NOT starts_with(url, 'https://' || domain || '/'))
               AS n_foreign
    FROM ({SITEMAP_LINKS}) GROUP BY domain
)
SELECT domain, CASE WHEN outcome = 'ok' AND n_children IS NULL THEN 'no_children'
                    ELSE coalesce(outcome, 'missing') END AS index_state,
       coalesce(n_children, 0) AS n_children, coalesce(n_unreadable, 0) AS n_unreadable,
       coalesce(n_links, 0) AS n_links, coalesce(n_distinct, 0) AS n_distinct_links,
       coalesce(n_foreign, 0) AS n_foreign_links
FROM ({SHOP_INDEXES}) LEFT JOIN outcomes USING (sitemap_url)
LEFT JOIN children USING (domain) LEFT JOIN links USING (domain)
"""

NESTED_SITEMAP_LINKS = f"""
WITH RECURSIVE entries AS MATERIALIZED ({DOCUMENT_ENTRIES}), walks AS (
    SELECT domain, sitemap_url, [sitemap_url] AS trail FROM ({SHOP_INDEXES})
    UNION
    SELECT domain, loc, list_append(trail, loc) FROM walks JOIN entries USING (sitemap_url)
    WHERE entry = 'sitemap' AND NOT list_contains(trail, loc)
)
SELECT domain, loc AS url, CAST(min(len(trail)) - 1 AS INT) AS min_level,
       count(DISTINCT sitemap_url) AS n_sitemaps
FROM walks JOIN entries USING (sitemap_url) WHERE entry = 'url' GROUP BY domain, loc
"""

LINK_CHANGES = f"""
WITH earlier AS (SELECT domain, url FROM shop_links WHERE url IS NOT NULL),
     today AS (SELECT domain, url FROM ({SITEMAP_LINKS}))
SELECT * FROM (SELECT *, 'added' AS change_kind FROM (FROM today EXCEPT FROM earlier)
               UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM today))
SEMI JOIN earlier USING (domain) SEMI JOIN today USING (domain)
"""

UNCLAIMED_LINKS = f"""
SELECT domain, producthandle, {BEST_URL} AS url, count(DISTINCT url) AS n_urls
FROM ({SITEMAP_LINKS}) ANTI JOIN ({PRODUCT_CATALOG}) USING (domain, producthandle)
WHERE contains(url, '/products/') AND producthandle <> ''
GROUP BY domain, producthandle
"""
