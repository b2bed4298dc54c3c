"""A product table subpartitioned by a hash bucket of the product's shop.

Links arrive per shop, but the rows they replace may be in the date partition of any previous run.
With date partitioning alone, updating a few shops scans every ID and rewrites most of the table.
Adding a bucket level below the dates limits the scan and rewrite to those shops' buckets.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod
from pyspark.sql.types import StructType

from linkhealth.functions.urls import extract_product_domain
from linkhealth.sources.external import ExternalTable
from linkhealth.sources.folders import Folder
from linkhealth.sources.tables import VersionedTable

SHOP_BUCKET = "shop_bucket"

# A bucketed version encodes its bucket count in its name, e.g. `v000007.by64.parquet`.
_BUCKET_COUNT_PATTERN = re.compile(r"\.by(\d+)\.")


def shop_bucket(shop: Column, n_buckets: int) -> Column:
    """Return the zero-based hash bucket that holds all of a shop's products."""
    return pmod(F.hash(shop), lit(n_buckets))


@dataclass(frozen=True)
class ProductTable(VersionedTable):
    """A partitioned table with a product `id`. Bucketing does not change the schema readers see.

    Attributes:
        shop_buckets: Number of buckets per partition written by `replace`; 1 disables bucketing.
            None keeps the existing bucket count, as all other writes do. Each write lists every
            folder, so aim for tens of megabytes per folder.
    """

    shop_buckets: int | None = None

    def __post_init__(self) -> None:
        if self.shop_buckets is not None and self.shop_buckets < 1:
            raise ValueError("a table needs at least one bucket")

    def levels(self, version: Folder) -> Sequence[str]:
        """Return the partition columns, ending with `SHOP_BUCKET` if the version is bucketed."""
        return (
            [*self.partition_by, SHOP_BUCKET]
            if _n_buckets(version) > 1
            else self.partition_by
        )

    def placed(self, df: DataFrame, version: Folder) -> DataFrame:
        """Add the bucket column if applicable. IDs with no shop are hashed whole to avoid skew."""
        if _n_buckets(version) == 1 or "id" not in df.columns:
            return df
        bucket_key = coalesce(extract_product_domain(col("id")), "id")
        return df.withColumn(SHOP_BUCKET, shop_bucket(bucket_key, _n_buckets(version)))

    def _new_suffix(self) -> str:
        n_buckets = self.shop_buckets or _n_buckets(self.current())
        return (f".by{n_buckets}" if n_buckets > 1 else "") + super()._new_suffix()

    def _external(self, version: Folder) -> ExternalTable:
        table = super()._external(version)
        if _n_buckets(version) == 1:
            return table
        schema = StructType(list(self.schema)).add(SHOP_BUCKET, "integer")
        return replace(table, schema=schema, partition_by=self.levels(version))


def _n_buckets(version: Folder | None) -> int:
    bucket_match = version and _BUCKET_COUNT_PATTERN.search(version.name)
    return int(bucket_match[1]) if bucket_match else 1
