"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from serieslake.sources.database import Database
from serieslake.sources.lake import Lake
from tests.awkward import generate_edge_case_tables
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone where DST once skipped midnight, to catch time zone dependence."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


class DataDirs(dict):
    """Generated data directories by name. Other names resolve to samples in ``TEST_DATA_DIR``."""

    def __missing__(self, name: str) -> str:
        sample_dir = Path(os.environ["TEST_DATA_DIR"]) / name
        if name == "odd" and not sample_dir.exists():
            pytest.skip("there is no sample with nulls and repeated rows")
        return str(sample_dir)


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> DataDirs:
    """Return directories for the sample data and for generated edge-case and empty tables."""
    return DataDirs(
        awkward=write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        empty=write_tables(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture(params=["sf0.01", "awkward"])
def data_dir(request, data_dirs) -> str:
    return data_dirs[request.param]


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def database(spark) -> Database:
    return Database.embedded(spark)
