"""Count the shuffle records written across all Spark jobs that a callable triggers."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def count_shuffled_rows(spark: SparkSession, func: Callable[[], object]) -> int:
    prior_stages = _shuffle_records_by_stage(spark)
    func()
    return sum(
        n
        for stage_id, n in _shuffle_records_by_stage(spark).items()
        if stage_id not in prior_stages
    )


def _shuffle_records_by_stage(spark: SparkSession) -> dict[int, int]:
    jvm_context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway
    jvm_context.listenerBus().waitUntilEmpty()
    empty_quantiles = gateway.new_array(gateway.jvm.double, 0)
    scala_stages = jvm_context.statusStore().stageList(
        None, False, False, empty_quantiles, None
    )
    java_stages = gateway.jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        scala_stages
    )
    return {stage.stageId(): stage.shuffleWriteRecords() for stage in java_stages}
