"""The matching queries in DuckDB SQL. They compare all pairs within a shop."""

from linkhealth.queries.catalog_sql import PRODUCT_CATALOG
from linkhealth.queries.redirects_sql import REDIRECT_REPAIRS
from linkhealth.queries.rules_sql import (
    BEST_URL,
    BEST_URL_ORDER,
    LOCALE_RANK,
    RUN_DATE_COLUMNS,
    jaccard,
    last_path_segment,
    normalize_handle,
    trigrams,
)

MATCHING_PAIRS = f"""
SELECT id, domain, producthandle, url
FROM ({PRODUCT_CATALOG}) JOIN shop_links USING (domain, producthandle)
"""

HANDLE_MATCHES = f"SELECT id, url, {RUN_DATE_COLUMNS} FROM ({MATCHING_PAIRS})"

NORMALIZED_PAIRS = f"""
SELECT id, domain, url
FROM (SELECT id, domain, {normalize_handle("producthandle")} AS tidy FROM ({PRODUCT_CATALOG}))
JOIN (SELECT url, domain, {normalize_handle(last_path_segment("url"))} AS tidy FROM shop_links) USING (domain, tidy)
WHERE tidy <> ''
"""

NORMALIZED_MATCHES = f"""
SELECT *, NOT EXISTS (
    FROM ({MATCHING_PAIRS}) exact WHERE exact.id = best.id AND exact.domain = best.domain
) AS recovered
FROM (SELECT id, domain, {BEST_URL} AS url FROM ({NORMALIZED_PAIRS}) GROUP BY id, domain) best
"""

SUBSTRING_MATCHES = f"""
SELECT p.id, p.domain, p.old_url, p.producthandle,
       arg_min(l.url, link_no) FILTER (
           contains(l.url, p.producthandle) OR contains(l.url, split_part(p.id, '_', -1))
           OR (old_url IS NOT NULL AND contains(l.url, split_part(old_url, '/', -1)))) AS url
FROM (SELECT DISTINCT id, domain, url AS old_url, producthandle
      FROM product_meta JOIN ({PRODUCT_CATALOG}) USING (id, domain)) p
JOIN shop_links l ON l.domain = p.domain AND l.url IS NOT NULL
GROUP BY p.id, p.domain, p.old_url, p.producthandle
"""

TIERED_MATCHES = f"""
WITH keys AS (
    SELECT DISTINCT id, domain,
           unnest([producthandle, split_part(id, '_', -1), split_part(url, '/', -1)]) AS key
    FROM product_meta JOIN ({PRODUCT_CATALOG}) USING (id, domain)
), loose AS (
    SELECT id, domain, arg_min(url, link_no) FILTER (key <> '' AND contains(url, key)) AS loose_url
    FROM keys JOIN shop_links USING (domain) WHERE url IS NOT NULL GROUP BY id, domain
), exact AS (
    SELECT id, domain, {BEST_URL} AS exact_url FROM ({MATCHING_PAIRS})
    WHERE producthandle <> '' GROUP BY id, domain
)
SELECT id, domain, CASE WHEN exact_url IS NOT NULL THEN 'handle'
                        WHEN loose_url IS NOT NULL THEN 'substring' ELSE 'none' END AS tier,
       coalesce(exact_url, loose_url) AS url
FROM loose LEFT JOIN exact USING (id, domain)
"""

# Template parameter: `settles`, the condition under which an exact match excludes a product.
SIMILAR_LINKS_TEMPLATE = f"""
SELECT id, domain, url, max({jaccard("old_grams", "new_grams")}) AS similarity
FROM (SELECT id, domain, {trigrams("producthandle")} AS old_grams FROM ({PRODUCT_CATALOG})
      ANTI JOIN (FROM ({MATCHING_PAIRS}) WHERE url IS NOT NULL AND {{settles}}) USING (id, domain))
JOIN (SELECT url, domain, {trigrams("producthandle")} AS new_grams FROM shop_links) USING (domain)
WHERE url IS NOT NULL
GROUP BY id, domain, url HAVING similarity >= 0.6
"""

SIMILAR_LINKS = SIMILAR_LINKS_TEMPLATE.format(settles="true")

SUGGESTED_REPAIRS = f"""
SELECT id, method, url FROM (
    SELECT id, url, 'redirect' AS method, 4 AS trust FROM ({REDIRECT_REPAIRS})
    UNION ALL SELECT id, url, 'handle', 3 FROM ({MATCHING_PAIRS}) WHERE producthandle <> ''
    UNION ALL SELECT id, url, 'normalized', 2 FROM ({NORMALIZED_PAIRS})
    UNION ALL SELECT id, url, 'similar', similarity
    FROM ({SIMILAR_LINKS_TEMPLATE.format(settles="producthandle <> ''")})
)
WHERE url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY trust DESC, {BEST_URL_ORDER}) = 1
"""

MATCH_RULE_ACCURACY = f"""
WITH pairs AS (
    SELECT *, split_part(link_url, '/', -1) AS link_handle FROM match_labels
    WHERE same_product IS NOT NULL
), rules AS (
    SELECT unnest(['handle', 'normalized', 'similar', 'substring']) AS rule_name
), verdicts AS (
    SELECT rule_name, same_product, CASE rule_name
        WHEN 'handle' THEN producthandle = link_handle
        WHEN 'normalized' THEN nullif({normalize_handle("producthandle")}, '') = {normalize_handle(last_path_segment("link_url"))}
        WHEN 'similar' THEN {jaccard(trigrams("producthandle"), trigrams("link_handle"))} >= 0.6
        ELSE contains(link_url, producthandle) OR contains(link_url, split_part(id, '_', -1))
             OR (old_url IS NOT NULL AND contains(link_url, split_part(old_url, '/', -1)))
        END AS accepted
    FROM rules LEFT JOIN pairs ON true
)
SELECT rule_name, count(*) FILTER (accepted) AS n_accepted,
       count(*) FILTER (accepted AND same_product) AS n_correct,
       n_correct / nullif(n_accepted, 0) AS "precision",
       n_correct / nullif(count(*) FILTER (same_product), 0) AS recall
FROM verdicts GROUP BY rule_name
"""

# Each iteration accepts the remaining pairs that rank first for both their id and their URL.
ONE_TO_ONE_ASSIGNMENT = f"""
WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT id, url, row_number() OVER (ORDER BY {BEST_URL_ORDER}, id) AS turn,
           CAST(row_number() OVER (PARTITION BY id ORDER BY {BEST_URL_ORDER}) AS INT) AS choice_no
    FROM (SELECT DISTINCT id, url FROM ({MATCHING_PAIRS}) WHERE url IS NOT NULL)
), steps AS (
    SELECT *, false AS accepted FROM pairs
    UNION ALL
    SELECT id, url, turn, choice_no,
           turn = min(turn) OVER (PARTITION BY id) AND turn = min(turn) OVER (PARTITION BY url)
    FROM (FROM steps QUALIFY NOT bool_or(accepted) OVER (PARTITION BY id)
                         AND NOT bool_or(accepted) OVER (PARTITION BY url))
)
SELECT id, url, choice_no
FROM (SELECT DISTINCT id FROM pairs) LEFT JOIN (FROM steps WHERE accepted) USING (id)
"""

SUSPECT_REPAIRS = f"""
SELECT *, coalesce(NOT contains(url, ['/en-us/', '/us-en/', '/us/en/', '/en/us/'][{LOCALE_RANK}]),
                   false) AS accidental_locale,
       NOT contains(url, '/products/') AS not_product,
       NOT starts_with(url, 'https://' || domain || '/') AS other_host
FROM (SELECT id, domain, {BEST_URL} AS url FROM ({MATCHING_PAIRS})
      WHERE url IS NOT NULL GROUP BY id, domain)
WHERE accidental_locale OR not_product OR other_host
"""
