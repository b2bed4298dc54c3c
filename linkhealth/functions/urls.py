"""Expressions for building and parsing product ids, handles and URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    substring,
    substring_index,
    when,
)

from linkhealth.functions.text import ascii_lower, percent_decode

# Prefixes that a probe prepends to a crawled URL, in the order they are tried.
HTTPS_PREFIX = "https://www."
HTTP_PREFIX = "http://www."

# The scheme of shop URLs, the sitemap index path, and the segment that identifies a product page.
SCHEME = "https://"
INDEX_PATH = "/sitemap.xml"
PRODUCT_PATH = "/products/"


def product_id(domain: Column, number: Column) -> Column:
    """Build the id `<domain>_<number>`, or null if either part is null."""
    return concat(domain, lit("_"), number)


def extract_product_number(product: Column) -> Column:
    """Return the part of a product id after its last underscore."""
    return substring_index(product, "_", -1)


def extract_product_domain(product: Column) -> Column:
    """Return the part of a product id before its last underscore, or null if it has none."""
    domain_length = length(product) - length(extract_product_number(product)) - 1
    return when(product.contains("_"), left(product, domain_length))


def last_segment(url: Column) -> Column:
    """Return the raw text after the last slash, including any query. A trailing slash gives ''."""
    return substring_index(url, "/", -1)


def strip_query(url: Column) -> Column:
    """Strip the query string and fragment, starting at the first "?" or "#"."""
    return substring_index(substring_index(url, "?", 1), "#", 1)


def extract_page_name(url: Column) -> Column:
    """Return the decoded last path segment, ignoring query, fragment and trailing slashes."""
    return percent_decode(last_segment(rtrim(strip_query(url), lit("/"))))


def normalize_handle(handle: Column) -> Column:
    """Trim leading and trailing spaces and tabs from the handle, and lowercase A-Z."""
    return ascii_lower(btrim(handle, lit(" \t")))


def host(address: Column) -> Column:
    """Return the lowercase host of an absolute URL without a leading "www.", or null if absent."""
    authority = ascii_lower(regexp_extract(address, "://([^/?#]*)", 1))
    return nullif(regexp_replace(authority, r"\Awww\.", ""), lit(""))


def sitemap_index_url(domain: Column) -> Column:
    """Build the URL of a shop's sitemap index."""
    return concat(lit(SCHEME), domain, lit(INDEX_PATH))


def is_sitemap_index_url(address: Column) -> Column:
    """Check whether the URL matches the format of a shop's sitemap index URL."""
    has_min_length = length(address) >= len(SCHEME + INDEX_PATH)
    return address.startswith(SCHEME) & address.endswith(INDEX_PATH) & has_min_length


def extract_index_domain(address: Column) -> Column:
    """Return the domain of a sitemap index URL."""
    return substring(
        address, len(SCHEME) + 1, length(address) - len(SCHEME + INDEX_PATH)
    )


def is_shop_url(url: Column, domain: Column) -> Column:
    """Check whether the URL is an HTTPS page on exactly this domain."""
    return url.startswith(concat(lit(SCHEME), domain, lit("/")))


def is_product_page(url: Column) -> Column:
    """Check whether the URL points to a product rather than a collection or another page."""
    return url.contains(PRODUCT_PATH)
