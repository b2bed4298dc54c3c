"""Declared schemas of the tables that the jobs read and maintain."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_TIMESTAMP = TimestampType()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# The crawler's product list. `url` has no scheme and no "www.".
PRODUCTS = _build_schema(id=_STRING, domain=_STRING, url=_STRING)

# One row per observation of a product during a crawl.
OBSERVATIONS = _build_schema(
    domain=_STRING, productid=_STRING, producthandle=_STRING, createdat=_TIMESTAMP
)

# All current and historical handles of each known product.
CATALOG = _build_schema(id=_STRING, producthandle=_STRING, domain=_STRING)

# The incrementally loaded catalog, with each row's first and last observation time and load.
DATED_CATALOG = _build_schema(
    id=_STRING,
    producthandle=_STRING,
    domain=_STRING,
    first_seen=_TIMESTAMP,
    last_seen=_TIMESTAMP,
    first_load=_INT,
    last_load=_INT,
)

# The final status codes of a crawled URL. Null means no response, or that no request was sent.
PROBES = _build_schema(url=_STRING, https_status=_INT, http_status=_INT)

# The final destination of an absolute URL after redirects, or the failure reason.
VISITS = _build_schema(
    url=_STRING,
    failure=_STRING,
    final_status=_INT,
    final_url=_STRING,
    n_redirects=_INT,
    all_permanent=BooleanType(),
)

# The raw response to one request, without following redirects.
RESPONSES = _build_schema(
    address=_STRING,
    status=_INT,
    location=_STRING,
    body=_STRING,
    body_bytes=_LONG,
    delay_ms=_INT,
)

# Probe history from previous runs. Rows with the same `probe_id` are duplicates.
PROBE_LOG = _build_schema(
    probe_id=_LONG,
    domain=_STRING,
    url=_STRING,
    probedat=_TIMESTAMP,
    https_status=_INT,
    http_status=_INT,
    elapsed_ms=_INT,
)

# The response body for a sitemap URL, null if the fetch failed.
DOCUMENTS = _build_schema(sitemap_url=_STRING, body=_STRING)

# The URLs listed in a sitemap, and a fetched document with its parsed entries.
SITEMAP_ENTRIES = ArrayType(_build_schema(kind=_STRING, loc=_STRING))
PARSED_DOCUMENTS = _build_schema(
    sitemap_url=_STRING,
    body=_STRING,
    entries=SITEMAP_ENTRIES,
    outcome=_STRING,
    n_bytes=_LONG,
)

# The link file written by a sitemap crawl and read by the load jobs.
LINKS = _build_schema(domain=_STRING, url=_STRING, producthandle=_STRING)

# Links with a sequence number that records their crawl order.
NUMBERED_LINKS = _build_schema(
    link_no=_LONG, domain=_STRING, url=_STRING, producthandle=_STRING
)

# Replacement URLs. The two dates (yyyy-MM-dd) identify the run that found the URL.
REPAIRS = _build_schema(id=_STRING, url=_STRING, startdate=_STRING, enddate=_STRING)
REPAIR_PARTITIONS = ("startdate", "enddate")

# Repairs retired because their page no longer exists, with the date of the run that retired them.
RETIRED_REPAIRS = StructType([*REPAIRS, StructField("retired_on", _STRING)])

# One row per recorded redirect response.
REDIRECT_HOPS = _build_schema(from_url=_STRING, status=_INT, to_url=_STRING)

# A product and a candidate link, with a manual label if available.
LABELLED_PAIRS = _build_schema(
    pair_id=_LONG,
    id=_STRING,
    old_url=_STRING,
    producthandle=_STRING,
    link_url=_STRING,
    same_product=BooleanType(),
)


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def require_columns(
    actual_schema: StructType, required_schema: StructType, table_name: str
) -> None:
    """Raise `SchemaError` listing any required columns that are missing or have the wrong type."""
    types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in required_schema:
        if field.name not in types:
            errors.append(f"column {field.name} is missing")
        elif types[field.name] != field.dataType:
            actual = types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column {field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
