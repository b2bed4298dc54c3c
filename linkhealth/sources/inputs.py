"""Read input tables from the catalog or from Parquet files or folders named `<table>.parquet`."""

import dataclasses
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType, TimestampType

from linkhealth import schemas
from linkhealth.functions.dates import as_utc_timestamp
from linkhealth.sources.folders import Folder
from linkhealth.sources.formats import PARQUET
from linkhealth.sources.replay import ReplayedWeb
from linkhealth.sources.web import RecordedWeb

TABLE_SCHEMAS = {
    "product_meta": schemas.PRODUCTS,
    "product_details": schemas.OBSERVATIONS,
    "probe_results": schemas.PROBES,
    "sitemap_docs": schemas.DOCUMENTS,
    "published_urls": schemas.REPAIRS,
    "shop_links": schemas.NUMBERED_LINKS,
    "probe_log": schemas.PROBE_LOG,
    "redirect_hops": schemas.REDIRECT_HOPS,
    "match_labels": schemas.LABELLED_PAIRS,
    "http_responses": schemas.RESPONSES,
}

_WALL_CLOCK_TYPES = ("date", "string", "timestamp_ntz")


def read_table(
    folder: Folder, schema: StructType, convert_times: bool = False
) -> DataFrame:
    """Read the columns in `schema` from a Parquet table.

    Spark would fill a missing column with nulls, so the source schema is validated first. With
    `convert_times`, a timestamp column may also be stored as `date`, `timestamp_ntz` or
    `string`, all interpreted as UTC.

    Raises:
        SchemaError: A column is missing or has the wrong type.
    """
    source_schema = folder.spark.read.parquet(folder.path).schema
    read_schema = _resolve_read_schema(
        source_schema, schema, folder.path, convert_times
    )
    return _conform_to_schema(PARQUET.read(folder, read_schema), schema)


def _resolve_read_schema(
    source_schema: StructType, schema: StructType, table_name: str, convert_times: bool
) -> StructType:
    """Build and validate the read schema, keeping source types for convertible timestamps."""
    timestamp_cols = {
        field.name for field in schema if field.dataType == TimestampType()
    }
    cols_to_convert = [
        field.name
        for field in source_schema
        if convert_times
        and field.name in timestamp_cols
        and field.dataType.typeName() in _WALL_CLOCK_TYPES
    ]
    read_schema = StructType(
        [source_schema[f.name] if f.name in cols_to_convert else f for f in schema]
    )
    schemas.require_columns(source_schema, read_schema, table_name)
    return read_schema


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    cols_to_convert = [
        f.name for f in schema if f.dataType != df.schema[f.name].dataType
    ]
    converted_cols = {name: as_utc_timestamp(col(name)) for name in cols_to_convert}
    return df.select(*schema.names).withColumns(converted_cols)


@dataclasses.dataclass(frozen=True)
class Inputs:
    """A job's input tables. Each is loaded and its schema validated on first access.

    Attributes:
        path: Base folder for tables that have no entry in `names`.
        names: Maps some or all inputs to qualified table or view names in the Spark catalog.
    """

    spark: SparkSession
    path: str | None = None
    convert_times: bool = False
    names: Mapping[str, str] = dataclasses.field(default_factory=dict)

    def has(self, name: str) -> bool:
        """Return whether the input was provided. Catalog names are not validated until read."""
        return (
            name in self.names
            or self.path is not None
            and self._location(name).exists()
        )

    def table(self, name: str) -> DataFrame:
        """Load the named input and conform it to its declared schema."""
        schema = TABLE_SCHEMAS[name]
        if name not in self.names:
            return read_table(self._location(name), schema, self.convert_times)
        df = self.spark.table(self.names[name])
        _resolve_read_schema(df.schema, schema, self.names[name], self.convert_times)
        return _conform_to_schema(df, schema)

    def _location(self, name: str) -> Folder:
        if self.path is None:
            raise ValueError(f"the input {name} needs a table name or a data folder")
        return Folder(self.spark, str(self.path)) / f"{name}.parquet"

    @cached_property
    def products(self) -> DataFrame:
        """The crawler's product list."""
        return self.table("product_meta")

    @cached_property
    def observations(self) -> DataFrame:
        """Product observations from all crawls."""
        return self.table("product_details")

    @cached_property
    def probe_results(self) -> DataFrame:
        """Recorded probe results for crawled URLs, one row per URL."""
        return self.table("probe_results")

    @cached_property
    def documents(self) -> DataFrame:
        """Recorded sitemap responses, one row per sitemap URL."""
        return self.table("sitemap_docs")

    @cached_property
    def published(self) -> DataFrame:
        """Replacement URLs published by previous runs."""
        return self.table("published_urls")

    @cached_property
    def links(self) -> DataFrame:
        """Harvested sitemap links staged for loading."""
        return self.table("shop_links")

    @cached_property
    def probe_log(self) -> DataFrame:
        """Probe history from previous runs."""
        return self.table("probe_log")

    @cached_property
    def redirect_hops(self) -> DataFrame:
        """Recorded redirect responses, one row per requested URL."""
        return self.table("redirect_hops")

    @cached_property
    def labelled_pairs(self) -> DataFrame:
        """Product-link pairs, most with a match label."""
        return self.table("match_labels")

    @property
    def recorded_web(self) -> RecordedWeb:
        """An offline web source backed by recorded probe results and sitemap documents."""
        return RecordedWeb(self)

    @cached_property
    def replayed_web(self) -> ReplayedWeb:
        """An offline web source that replays recorded raw HTTP responses."""
        return ReplayedWeb(self.table("http_responses"))
