"""Arrow batch size limits for Python workers that parse sitemaps."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, rpad

from linkhealth.functions import sitemap_xml
from linkhealth.operators.sitemaps import parse_documents

MAX_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BODY_BYTES = 200_000


@pytest.mark.parametrize("chosen, batch_bytes", [(None, 4 * 1024**2), ("1m", 1024**2)])
def test_parser_batches_respect_arrow_byte_limit(
    spark, configure, monkeypatch, chosen, batch_bytes
):
    def report_batch_size(bodies: pa.Array) -> pa.Array:
        return pa.array([[{"kind": "url", "loc": str(bodies.nbytes)}]] * len(bodies))

    configure({MAX_BATCH_BYTES_SETTING: chosen or "64m"})
    if chosen is None:
        spark.conf.unset(MAX_BATCH_BYTES_SETTING)
    monkeypatch.setattr(sitemap_xml, "_parse_batch", report_batch_size)
    body = rpad(col("id").cast("string"), BODY_BYTES, " ").alias("body")
    parsed_df = parse_documents(spark.range(100, numPartitions=1).select(body))
    batch_sizes = [
        int(entries[0].loc) for (entries,) in parsed_df.select("entries").collect()
    ]
    assert len(batch_sizes) == 100
    assert batch_bytes - BODY_BYTES <= max(batch_sizes) <= batch_bytes + BODY_BYTES
