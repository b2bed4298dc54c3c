"""Backfill a new streaming job from historical data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod

from linkhealth.sources.folders import Folder
from linkhealth.sources.inputs import Inputs
from linkhealth.streaming.job import StreamJob

_HISTORY_BYTES_PER_PARTITION = 8 * 1024**2


def backfill(
    job: StreamJob,
    history: Inputs,
    landing: Folder,
    n_deliveries: int = 3,
    deal_by: Column | None = None,
) -> DataFrame:
    """Replay the full historical tables through a new landing folder and return the job's result.

    The job processes each delivery and stops, then resumes from its checkpoint for the next one.
    Afterwards it can continue to consume live data from the same folder.

    Args:
        deal_by: Non-null integer expression; rows with the same value go to the same delivery.
            Pass the job's bucket expression so that each bucket is written by only one batch.
    """
    staging = landing / "backfill"
    split_key = monotonically_increasing_id() if deal_by is None else deal_by
    delivery_index = pmod(split_key, lit(n_deliveries))
    for table in job.tables:
        (landing / table).make()
        df = history.table(table).withColumn("delivery", delivery_index)
        df.write.partitionBy("delivery").parquet((staging / table).path)

    partitions = _choose_state_partition_count(staging)
    for delivery in range(n_deliveries):
        for table in job.tables:
            delivery_dir = staging / table / f"delivery={delivery}"
            if delivery_dir.exists():
                delivery_dir.move_to(landing / table / f"backfill-{delivery}")
        job.follow(landing, partitions=partitions)
    return job.read()


def _choose_state_partition_count(history: Folder) -> int:
    """Size the state partition count by input: at least one per core, capped at shuffle partitions.

    Every state partition writes files in every batch, and Spark never coalesces small ones.
    """
    spark = history.spark
    count_by_size = history.size() // _HISTORY_BYTES_PER_PARTITION
    target_count = max(count_by_size, spark.sparkContext.defaultParallelism)
    return min(target_count, int(spark.conf.get("spark.sql.shuffle.partitions")))
