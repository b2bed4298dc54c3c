"""Business rules as DuckDB expressions, shared by the SQL queries.

Each `*_sql` module is a plain SQL reference implementation of its PySpark counterpart, using
default settings and views named after the input tables. The tests compare both versions.
"""

FALLBACK = "(https_status IS NULL OR https_status BETWEEN 400 AND 599)"

DEAD = f"({FALLBACK} AND (http_status IS NULL OR http_status = 404))"

LOCALE_RANK = """coalesce(list_position(
    [contains(url, token) FOR token IN ['en-us', 'us-en', 'us/en', 'en/us']], true), 5)"""

BEST_URL_ORDER = f"{LOCALE_RANK}, url NULLS LAST"

BEST_URL = f"first(url ORDER BY {BEST_URL_ORDER})"

BEST_ROW_PER_ID = f"""QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY startdate DESC, {BEST_URL_ORDER}, enddate DESC) = 1"""

RUN_DATE_COLUMNS = "'2024-01-23' AS startdate, '2024-01-30' AS enddate"

SEEN_ON = "CAST(timezone('UTC', createdat) AS DATE)"

PROBED_ON = "CAST(timezone('UTC', probedat) AS DATE)"

PARSED_ENDDATE = r"""CASE WHEN regexp_full_match(enddate, '\d{4}-\d\d-\d\d')
    THEN TRY_CAST(enddate AS DATE) END"""


def last_path_segment(url: str) -> str:
    """Return SQL that extracts and percent-decodes the last path segment of a URL."""
    segment = f"split_part(rtrim(regexp_extract({url}, '^[^?#]*'), '/'), '/', -1)"
    return f"""CASE WHEN regexp_full_match({segment}, '([^%]|%[0-9A-Fa-f][0-9A-Fa-f])*')
        THEN coalesce(TRY(url_decode({segment})), {segment}) ELSE {segment} END"""


def normalize_handle(handle: str) -> str:
    """Return SQL that trims spaces and tabs from a handle and lowercases its ASCII letters."""
    return f"""translate(trim({handle}, ' ' || chr(9)),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""


def trigrams(text: str) -> str:
    """Return SQL for the distinct trigrams (three consecutive code points) of a string."""
    return (
        f"list_distinct([substr({text}, i, 3) FOR i IN range(1, length({text}) - 1)])"
    )


def jaccard(left: str, right: str) -> str:
    """Return SQL for the Jaccard index of two sets."""
    union = f"list_distinct({left} || {right})"
    return f"len(list_intersect({left}, {right})) / nullif(len({union}), 0)"
