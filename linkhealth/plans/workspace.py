"""The workspace folder where jobs persist their tables between runs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkhealth import schemas
from linkhealth.operators.matching import HANDLE_KEY
from linkhealth.settings import RunSettings
from linkhealth.sources.bucketed import BucketedTable
from linkhealth.sources.external import create_database, validate_identifier
from linkhealth.sources.folders import Folder, VersionStore
from linkhealth.sources.formats import CSV, PARQUET, FileFormat
from linkhealth.sources.identity import fingerprint_tables
from linkhealth.sources.scratch import new_scratch_folder
from linkhealth.sources.shop_buckets import ProductTable
from linkhealth.sources.tables import VersionedTable


@dataclass(frozen=True)
class Workspace:
    """A set of tables, each in a subfolder of `root`. Only one job may write to a table at a time.

    Attributes:
        database: If set, every table is also registered in this Spark catalog database.
        publication_format: The file format of the published repairs.
        catalog_buckets: If set, the catalog is bucketed by handle into this many buckets, so batch
            and streaming jobs can join it without shuffling it. Requires `database`.
        shop_buckets: If set, a full write of the publication splits it into this many buckets by
            shop, so later changes touch only the buckets of the affected shops.
    """

    root: Folder
    database: str | None = None
    publication_format: FileFormat = PARQUET
    catalog_buckets: int | None = None
    shop_buckets: int | None = None

    def __post_init__(self) -> None:
        if self.database is not None:
            validate_identifier(self.database)
        elif self.catalog_buckets:
            raise ValueError("a bucketed catalog needs a database")

    @classmethod
    def scratch(
        cls, spark: SparkSession, publication_format: FileFormat = PARQUET
    ) -> Workspace:
        """Create an empty workspace in shared scratch storage, kept until the application ends."""
        return cls(new_scratch_folder(spark), None, publication_format)

    @contextmanager
    def declared(self) -> Iterator[Workspace]:
        """Yield a copy of this workspace with a temporary database that is dropped on exit."""
        spark = self.root.spark
        database = f"linkhealth_{uuid4().hex}"
        create_database(database, new_scratch_folder(spark))
        try:
            yield replace(self, database=database)
        finally:
            spark.sql(f"DROP DATABASE {database} CASCADE")

    def table(
        self,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
    ) -> VersionedTable:
        """Return a reference to the named table, which may not exist yet."""
        return VersionedTable(
            self.root / name,
            schema,
            partition_by,
            file_format,
            self.qualified_name(name),
        )

    def qualified_name(self, table_name: str) -> str | None:
        """Return the table's qualified Spark catalog name, creating the database on first use."""
        if self.database is None:
            return None
        create_database(self.database, self.root)
        return f"{self.database}.{table_name}"

    @property
    def catalog(self) -> BucketedTable:
        """The product catalog, containing all handles of every known product."""
        return BucketedTable(
            self.root / "product_catalog",
            schemas.CATALOG,
            name=self.qualified_name("product_catalog"),
            bucket_by=HANDLE_KEY,
            n_buckets=self.catalog_buckets,
        )

    @property
    def links(self) -> VersionedTable:
        """The link CSV, containing the sitemap links of the shops flagged in the latest crawl."""
        return self.table("links", schemas.LINKS, file_format=CSV)

    @property
    def publication(self) -> ProductTable:
        """The replacement URLs published to consumers, partitioned by their run dates."""
        return ProductTable(
            self.root / "published_urls",
            schemas.REPAIRS,
            schemas.REPAIR_PARTITIONS,
            self.publication_format,
            self.qualified_name("published_urls"),
            key=("id",),
            shop_buckets=self.shop_buckets,
        )

    @property
    def retired(self) -> VersionedTable:
        """The archive of retired repairs, partitioned by retirement date."""
        table = self.table("retired_urls", schemas.RETIRED_REPAIRS, ["retired_on"])
        return replace(table, key=("retired_on", "id"))

    def open_run(
        self, job_name: str, settings: RunSettings, *inputs: DataFrame
    ) -> Folder:
        """Return the run's checkpoint folder, which the caller commits when the run ends.

        If the job's last run with the same settings and inputs did not finish, reuse its folder.
        """
        fingerprint = sha256(
            f"{settings} {job_name} {fingerprint_tables(*inputs)}".encode()
        ).hexdigest()
        runs = VersionStore(
            self.root / "runs" / f"{settings.run_date}-{fingerprint[:12]}"
        )
        return runs.unfinished() or runs.following()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table with `df` and return the rows read back from storage."""
        return self.table(name, df.schema).replace(df)
