"""Read input tables stored as ``<name>.parquet`` and create small in-memory DataFrames."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom import schemas

INPUT_SCHEMAS = {
    "watchlist": schemas.WATCHLIST_SCHEMA,
    "payloads": schemas.PAYLOADS_SCHEMA,
    "ingest_runs": schemas.INGEST_RUNS_SCHEMA,
    "companies": schemas.COMPANIES_SCHEMA,
    "financial_statements": schemas.FACTS_SCHEMA,
    "staged_facts": schemas.STAGED_FACTS_SCHEMA,
    "export_lines": schemas.EXPORT_LINES_SCHEMA,
    "expected_fields": schemas.EXPECTED_FIELDS_SCHEMA,
    "quarantined_reports": schemas.QUARANTINED_REPORTS_SCHEMA,
    "quarantine_reviews": schemas.QUARANTINE_REVIEWS_SCHEMA,
}


def table_location(tables_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        table_location(tables_dir, name)
    )


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the order given."""
    return [read_table(spark, tables_dir, name) for name in names]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small or empty DataFrame, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
