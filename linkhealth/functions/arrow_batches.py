"""Size limit for the Arrow batches that Spark sends to Python workers."""

from pyspark.sql import SparkSession

BATCH_BYTES = 4 * 1024**2

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at about `BATCH_BYTES`, unless the session already configures a size.

    By default a batch can reach 64 MB, and an executor holds several copies of it off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
