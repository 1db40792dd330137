"""Helpers for building inputs and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from itertools import count, takewhile
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.schemas import INCOME_STATEMENT
from ledgerloom.sources.folders import Folder
from ledgerloom.sources.tables import INPUT_SCHEMAS, table_location

START_TIME = datetime(2025, 3, 1)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<STRUCT<field_name:STRING,new_value:STRING>>": pa.list_(
        pa.struct({"field_name": pa.string(), "new_value": pa.string()})
    ),
}


def at(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def year_end(year: int) -> date:
    return date(year, 12, 31)


def report(year: int, **metrics) -> dict:
    return {
        "fiscalDateEnding": f"{year}-12-31",
        **{k: str(v) for k, v in metrics.items()},
    }


def statement_body(*reports: dict) -> str:
    return json.dumps({"annualReports": reports})


def response(
    response_id, ticker, body, function=INCOME_STATEMENT, run=1, attempt=1, minute=None
):
    """Build a payloads row, fetched ``response_id`` minutes after ``START_TIME`` by default."""
    fetched_at = at(response_id if minute is None else minute)
    return (response_id, run, ticker, function, attempt, fetched_at, body)


def staged_row(
    row_id, value, company=1, date="2024-12-31", metric="totalRevenue", minute=None
):
    """Build a staged income statement row in its own batch.

    The staging time defaults to ``row_id`` minutes after ``START_TIME``.
    """
    staged_at = at(row_id if minute is None else minute)
    return (row_id, row_id, staged_at, company, INCOME_STATEMENT, date, metric, value)


def make_fact_rows(
    company: int, year: int, statement: str = INCOME_STATEMENT, **metrics
) -> list[tuple]:
    """Build the fact table rows for one statement. Use ``add_row_ids`` to assign their IDs."""
    return [
        (company, statement, year_end(year), name, value)
        for name, value in metrics.items()
    ]


def add_row_ids(rows: Iterable[tuple]) -> list[tuple]:
    """Prepend a sequential ID to each row, starting at 1."""
    return [(row_id, *row) for row_id, row in enumerate(rows, start=1)]


def write_tables(tables_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write all input tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in INPUT_SCHEMAS.items():
        columns = dict(column.split() for column in ddl.split(", "))
        schema = pa.schema(
            {column: _ARROW_TYPES[sql_type] for column, sql_type in columns.items()}
        )
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_location(str(tables_dir), name)
        )
    return str(tables_dir)


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``tables_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(table_location(tables_dir, name)).create_view(name)
        return pa.table(connection.sql(sql))


def collect_sorted_rows(df: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only ``columns``."""
    table = df if isinstance(df, pa.Table) else df.toArrow()
    rows = zip(*[table[column].to_pylist() for column in columns or table.column_names])
    return sorted(rows, key=_sort_key)


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that the column names, types and rows match the SQL result, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(sql, tables_dir)
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_before_commit(table_name: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` commits to a table, then fail the next one after its files are written."""
    original_mark = Folder.mark
    commit_counter = count()

    def mark_or_raise(folder: Folder, name: str) -> None:
        if f"/{table_name}/" in folder.location and next(commit_counter) >= after:
            raise Stopped("Stopped before the commit")
        original_mark(folder, name)

    with mock.patch.object(Folder, "mark", mark_or_raise):
        with pytest.raises(
            (Stopped, StreamingQueryException), match="Stopped before the commit"
        ):
            yield


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for each Spark stage run in the block."""
    context = spark.sparkContext._jsc.sc()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)

    def iter_stages_descending() -> Iterator:
        context.listenerBus().waitUntilEmpty()
        stage_iterator = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, [])
            .iterator()
        )
        while stage_iterator.hasNext():
            yield stage_iterator.next()

    stages = []
    last_stage_id = next((stage.stageId() for stage in iter_stages_descending()), -1)
    yield stages
    stages += takewhile(
        lambda stage: stage.stageId() > last_stage_id, iter_stages_descending()
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After execution, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_schemas(df: DataFrame) -> list[str]:
    """Return the schema of each shuffle exchange in a DataFrame that has not been executed yet."""
    plan = df._jdf.queryExecution().executedPlan()
    nodes = [plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    schemas = []
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            schemas.append(node.schema().catalogString())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return schemas
