"""Crawl activity metrics per shop and lookback window."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    every,
    explode,
    lag,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import StructType

from linkhealth import schemas
from linkhealth.functions.dates import lookback_end_dates, utc_date
from linkhealth.settings import LOOKBACK_DAYS
from linkhealth.sources.folders import Folder
from linkhealth.sources.lookup import bloom_prefilter
from linkhealth.sources.scratch import temporarily_materialize
from linkhealth.sources.tables import VersionedTable
from linkhealth.streaming.job import pre_deduplicate
from linkhealth.streaming.keyed import KeyedStream

_PRODUCT_KEY = ("domain", "productid")
_SHOP_DAY_KEY = ("domain", "day")


class RecentActivityStream(KeyedStream):
    """Maintains exact distinct observation and product counts per shop and lookback window.

    Lateness is unbounded, so state could never be evicted, and a state store would need an entry
    for every product in every window. Instead, deduplicated observations are stored in a Parquet
    table partitioned by day. Each batch appends its new rows and recomputes only the affected
    windows of the affected shops.
    """

    tables = ("product_details",)
    result = "activity"
    columns = "domain string, startdate date, enddate date, n_observations long, n_products long"
    key = ("enddate", "domain")

    def __init__(
        self,
        folder: Folder,
        lookback_days: int = LOOKBACK_DAYS,
        name: str | None = None,
    ) -> None:
        super().__init__(folder, name)
        self._lookback_days = lookback_days
        schema = StructType(list(schemas.OBSERVATIONS)).add("day", "date")
        self._seen = VersionedTable(folder / "observations", schema, ("day",))

    def changes(self, observations: DataFrame) -> DataFrame:
        """Return valid observations with a `day` column, including those without a handle."""
        projected = observations.select(*schemas.OBSERVATIONS.names)
        valid = projected.dropna(subset=[*_PRODUCT_KEY, "createdat"])
        return pre_deduplicate(valid).withColumn("day", utc_date(col("createdat")))

    def store(self, changes: DataFrame) -> None:
        """Append new observations and upsert the counts of the affected windows.

        A replayed batch appends no duplicates but still recomputes all of its windows.
        """
        spark = self.folder.spark
        with temporarily_materialize(
            changes.select(*_SHOP_DAY_KEY).distinct(), spark
        ) as shop_days:
            with temporarily_materialize(
                self._unseen(changes, shop_days), spark
            ) as new_rows:
                self._seen.append(new_rows)
            counts = _period_counts(
                self._seen_around(shop_days), shop_days, self._lookback_days
            )
            with temporarily_materialize(counts, spark) as counts:
                self._sink.upsert(counts)

    def _unseen(self, changes: DataFrame, shop_days: DataFrame) -> DataFrame:
        """Return the distinct rows that are not stored yet, sorted for better compression."""
        columns = schemas.OBSERVATIONS.names
        existing = bloom_prefilter(
            self._seen.read_partitions_of(shop_days), changes, *columns
        )
        return (
            changes.withColumn("is_new", lit(True))
            .unionByName(existing.withColumn("is_new", lit(False)))
            .repartitionByRange(*columns)
            .groupBy(changes.columns)
            .agg(every("is_new").alias("is_new"))
            .filter("is_new")
            .sortWithinPartitions(*columns)
        )

    def _seen_around(self, shop_days: DataFrame) -> DataFrame:
        """Return a superset of the stored rows that share a shop and window with `shop_days`."""
        n_days = self._lookback_days
        nearby_day = explode(sequence(date_sub("day", n_days), date_add("day", n_days)))
        days_to_read = (
            shop_days.select("day").distinct().select(nearby_day.alias("day"))
        )
        return bloom_prefilter(
            self._seen.read_partitions_of(days_to_read), shop_days, "domain"
        )


def _period_counts(
    observations: DataFrame, shop_days: DataFrame, lookback_days: int
) -> DataFrame:
    """Aggregate deduplicated observations for each shop's windows that overlap its `shop_days`.

    A product is counted on its first day in a window, i.e. when its `previous` day precedes the
    window start. Only daily totals per shop are exploded across windows, never product rows.
    """
    prev_day = lag("day").over(Window.partitionBy(*_PRODUCT_KEY).orderBy("day"))
    product_counts = (
        pre_deduplicate(observations.select(*_PRODUCT_KEY, "day"))
        .repartitionByRange(*_PRODUCT_KEY)
        .withColumn(
            "previous", when(datediff("day", prev_day) <= lookback_days, prev_day)
        )
        .groupBy(*_SHOP_DAY_KEY, "previous")
        .agg(count("*").alias("n_products"))
    )
    return (
        observations.groupBy(*_SHOP_DAY_KEY)
        .agg(count("*").alias("n_observations"))
        .unionByName(product_counts, allowMissingColumns=True)
        .unionByName(
            shop_days.withColumn("is_wanted", lit(True)), allowMissingColumns=True
        )
        .repartition("domain")
        .withColumn("enddate", explode(lookback_end_dates(col("day"), lookback_days)))
        .withColumn("startdate", date_sub("enddate", lookback_days))
        .filter("previous IS NULL OR previous < startdate")
        .groupBy("domain", "startdate", "enddate")
        .agg(
            F.sum("n_observations").alias("n_observations"),
            F.sum("n_products").alias("n_products"),
            bool_or("is_wanted").alias("is_wanted"),
        )
        .filter("is_wanted")
    )
