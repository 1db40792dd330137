"""End-to-end tests for the command-line interface."""

import pytest

from ledgerloom.cli import main
from tests.support import report, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that converts keyword arguments to path options under ``tmp_path``."""

    def run_command(*args, **paths):
        options = [f"--{name}={tmp_path / path}" for name, path in paths.items()]
        return main([*args, *options])

    return run_command


def test_failed_command_returns_nonzero_exit_code(run, tmp_path):
    write_tables(tmp_path, {})
    assert (
        run("ingest", store="store", landing="absent", watchlist="watchlist.parquet")
        == 1
    )
    assert run("export", store="mistyped", csv="csv") == 1


def test_import_does_not_overwrite_existing_store(run, tmp_path):
    write_tables(tmp_path, {})
    assert [run("import-tables", store="store", tables=".") for _ in range(2)] == [0, 1]


def test_query_writes_output_and_fails_if_it_already_exists(spark, run, tmp_path):
    write_tables(tmp_path, {"watchlist": [(1, "AAA")]})
    exit_codes = [
        run("query", "--name=request_manifest", tables=".", output="out")
        for _ in range(2)
    ]
    assert exit_codes == [0, 1]
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4
