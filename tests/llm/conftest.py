"""Fixtures for building small input DataFrames."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.session import settings
from ledgerloom.sources.tables import create_small_dataframe
from tests.llm.texts import DOCUMENT_SCHEMA

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "count",
    "words",
    "score",
    "fingerprint",
    "position",
    "path",
    "level",
]


@pytest.fixture(scope="package", autouse=True)
def few_tasks(spark):
    """Use three shuffle partitions: enough to split every input with few Python workers."""
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="package")
def frame(spark):
    """Return a DataFrame factory (document schema by default) that adds conflicting columns."""

    def create_df(rows, schema=DOCUMENT_SCHEMA):
        extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
        return (
            create_small_dataframe(spark, rows, schema)
            .coalesce(3)
            .withColumns(extra_columns)
        )

    return create_df
