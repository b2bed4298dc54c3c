"""Strict parsing of sitemap documents.

Spark's built-in XML functions are unsuitable: `xpath` fails the job on one malformed document, and
`from_xml` accepts trailing content after the root element and loses the order between `sitemap` and
`url` entries. The standard library's expat parser is event-driven and builds no tree, so a document
needs memory only for its body and its links.
"""

from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type

from linkhealth import schemas

SITEMAP_ENTRY = "sitemap"
PAGE_ENTRY = "url"

# The root element has depth 1.
_ENTRY_DEPTH = 2
_FIELD_DEPTH = 3


def parse_entries(body: str | pa.Buffer | None) -> list[tuple[str, str]] | None:
    """Parse text or UTF-8 bytes into ordered `(kind, loc)` pairs; None if missing or malformed."""
    if body is None:
        return None
    # Without namespace processing a default namespace is just an attribute, and `image:loc`
    # stays distinct from `loc`. The body is already decoded, so ignore its declared encoding.
    parser = expat.ParserCreate("utf-8")
    parser.buffer_text = True
    entries, text_chunks, depth, kind = [], [], 0, None

    def start_element(tag: str, attributes: dict[str, str]) -> None:
        nonlocal depth, kind
        depth += 1
        if depth == _ENTRY_DEPTH:
            kind = tag if tag in (SITEMAP_ENTRY, PAGE_ENTRY) else None
        elif depth == _FIELD_DEPTH and tag == "loc" and kind:
            parser.CharacterDataHandler = text_chunks.append

    def end_element(tag: str) -> None:
        nonlocal depth
        if depth == _FIELD_DEPTH and tag == "loc" and kind:
            parser.CharacterDataHandler = None
            entries.append((kind, "".join(text_chunks).strip()))
            text_chunks.clear()
        depth -= 1

    parser.StartElementHandler, parser.EndElementHandler = start_element, end_element
    try:
        parser.Parse(body, True)
    except expat.ExpatError:
        return None
    finally:
        # Break the handler-parser reference cycle, which would keep buffers and links in memory.
        parser.StartElementHandler = parser.EndElementHandler = None
    return entries


def _parse_batch(bodies: pa.Array) -> pa.Array:
    """Parse directly from Arrow buffers, holding one body's links as Python objects at a time."""
    arrow_type = to_arrow_type(schemas.SITEMAP_ENTRIES)
    parsed = (
        pa.array([parse_entries(body.as_buffer())], arrow_type) for body in bodies
    )
    return pa.concat_arrays([pa.array([], arrow_type), *parsed])


def sitemap_entries(body: Column) -> Column:
    """Apply `parse_entries` as an Arrow UDF that returns `array<struct<kind, loc>>`."""
    return arrow_udf(_parse_batch, schemas.SITEMAP_ENTRIES)(body)


def extract_locations(entries: Column, kind: str) -> Column:
    """Return the URLs of the entries of the given kind, in document order."""
    return F.filter(entries, lambda entry: entry["kind"] == kind)["loc"]
