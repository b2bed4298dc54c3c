"""Shared pytest fixtures: the Spark session, input folders and small helpers."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from linkhealth.plans.workspace import Workspace
from linkhealth.sources.folders import Folder
from tests.odd_tables import write_edge_case_tables

# On small tables, compilation and query planning take longer than processing the data.
_SMALL_DATA_SPARK_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.leafNodeDefaultParallelism": "3",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local session with a time zone far from UTC to expose time zone dependencies."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=_SMALL_DATA_SPARK_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_data_path(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("odd tables")
    write_edge_case_tables(path)
    return str(path)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "data"))


@pytest.fixture
def workspace(folder) -> Workspace:
    return Workspace(folder)


@pytest.fixture
def named(workspace):
    """Yield the workspace with its own database."""
    with workspace.declared() as registered_workspace:
        yield registered_workspace


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
