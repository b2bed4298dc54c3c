"""Read link CSV files written by the harvest job or by external tools."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, regexp_count

from linkhealth import schemas
from linkhealth.sources.folders import Folder
from linkhealth.sources.formats import CSV


def read_link_file(location: Folder, line_breaks: bool | None = None) -> DataFrame:
    """`domain, url, producthandle` from a CSV file with that header, or a folder of such files.

    A file is split between tasks, however large it is, unless a field holds a line break: then no
    task can tell where a record starts, and each file is read whole. Any line end is accepted. A
    wrong header or a damaged record fails the job.

    Args:
        line_breaks: Whether any field holds one. If the sender has not said so, a first pass over
            the lines finds out, and that pass is always split.
    """
    if line_breaks is None:
        line_breaks = has_multiline_fields(location)
    options = {
        **CSV.read_options,
        "multiLine": str(line_breaks),
        "enforceSchema": "false",
    }
    del options["lineSep"]
    return replace(CSV, read_options=options).read(location, schemas.LINKS)


def has_multiline_fields(location: Folder) -> bool:
    """Return whether any CSV field spans lines, detected by a line with unbalanced quotes."""
    lines_df = location.spark.read.text(location.path)
    return not lines_df.filter(regexp_count("value", lit('"')) % 2 == 1).isEmpty()
