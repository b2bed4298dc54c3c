"""Readers for text archives from previous runs, which may contain malformed lines.

Spark's CSV reader silently repairs unclosed and misplaced quotes and truncates unquoted URLs at a
comma, so archives are read line by line and validated against their grammar.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    instr,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    substring_index,
    when,
)

from linkhealth import schemas
from linkhealth.functions.dates import parse_date
from linkhealth.functions.text import percent_decode
from linkhealth.sources.folders import Folder

_LINK_HEADER = ",".join(schemas.LINKS.names)

# Possessive quantifiers prevent backtracking, so matching is linear in the line length.
_CSV_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINK_RECORD = rf"\A{_CSV_FIELD},{_CSV_FIELD},{_CSV_FIELD}\z"

_LEGACY_PATH = r"\Astartdate=([^/]*)/enddate=([^/]*)/[^/]+\z"

# Values that represent a null URL in the legacy text table.
_LEGACY_NULLS = ("", r"\N")


def read_text_lines(folder: Folder, line_sep: str | None = None) -> DataFrame:
    """Recursively read text files into `file_path` (relative to `folder`) and `line` columns.

    By default, LF, CR and CRLF are all treated as line separators.
    """
    reader = folder.spark.read.schema("line string")
    lines = reader.text(folder.path, lineSep=line_sep, recursiveFileLookup=True)
    segments = split(
        regexp_replace("_metadata.file_path", r"\A[^/]*(//[^/]*)?/", ""), "/"
    )
    rel_segments = F.slice(segments, folder.depth() + 1, size(segments))
    return lines.select(
        percent_decode(array_join(rel_segments, "/")).alias("file_path"), "line"
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_link_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate link CSV lines, skipping blank lines and headers anywhere in a file.

    Returns `file_name, verdict, domain, url, producthandle, raw_line`. `verdict` is `malformed`
    for bad quoting or a wrong field count, `incomplete` for an empty domain or URL, otherwise `ok`.
    Parsed fields are populated only for valid records, and `raw_line` only for invalid ones.
    """
    line = col("line")
    is_valid = col("verdict") == "ok"
    fields = {
        name: _unquote(regexp_extract(line, _LINK_RECORD, group))
        for group, name in enumerate(schemas.LINKS.names, start=1)
    }
    verdict = (
        when(~line.rlike(_LINK_RECORD), "malformed")
        .when((col("domain") == "") | (col("url") == ""), "incomplete")
        .otherwise("ok")
    )
    return (
        lines.filter(~line.isin("", _LINK_HEADER))
        .withColumns(fields)
        .withColumn("verdict", verdict)
        .select(
            col("file_path").alias("file_name"),
            "verdict",
            *(when(is_valid, col(name)).alias(name) for name in fields),
            when(~is_valid, line).alias("raw_line"),
        )
    )


def parse_legacy_lines(lines: DataFrame) -> DataFrame:
    """Split the unquoted `id,url` lines of the legacy text table at their first comma.

    Adds `id, url`, the `startdate, enddate` partition values from the file path, and a rejection
    `reason`, which is null for valid lines.
    """
    line, path = col("line"), col("file_path")
    url = substr(line, instr(line, ",") + 1)
    startdate, enddate = (regexp_extract(path, _LEGACY_PATH, group) for group in (1, 2))
    reason = (
        when(~path.rlike(_LEGACY_PATH), "stray_path")
        .when(parse_date(startdate).isNull() | parse_date(enddate).isNull(), "bad_date")
        .when(~line.contains(","), "no_comma")
        .when(line.startswith(","), "no_id")
    )
    return lines.withColumns(
        {
            "id": substring_index(line, ",", 1),
            "url": when(~url.isin(*_LEGACY_NULLS), url),
            "startdate": startdate,
            "enddate": enddate,
            "reason": reason,
        }
    )
