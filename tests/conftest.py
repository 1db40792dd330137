"""Shared fixtures for the Spark session and input tables."""

import os

import pytest

from ledgerloom.catalog import all_queries
from ledgerloom.session import build_session
from ledgerloom.sources.store import Store
from ledgerloom.sources.tables import INPUT_SCHEMAS, create_small_dataframe
from tests.awkward import generate_edge_case_tables
from tests.support import collect_sorted_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with DST to expose time zone dependencies."""
    os.environ.setdefault(
        "JAVA_TOOL_OPTIONS", "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
    )
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.retainedStages": "100",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(data_dir):
    return f"{data_dir}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def store(spark, tmp_path):
    """Return a store at a temporary path that doesn't exist yet."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame with the schema of the named input table."""
    return lambda name, rows: create_small_dataframe(spark, rows, INPUT_SCHEMAS[name])


@pytest.fixture
def answer(spark, tmp_path_factory):
    """Return a query runner that takes tables as kwargs and collects rows with floats rounded."""

    def run_query(name, **tables):
        tables_dir = write_tables(tmp_path_factory.mktemp("tables"), tables)
        return [
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in collect_sorted_rows(all_queries()[name](spark, tables_dir))
        ]

    return run_query
