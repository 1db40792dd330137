"""Test store tables, scratch space, and the CSV and JSON exchange formats."""

import json
import shutil
from datetime import date
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from ledgerloom.schemas import LONG_ROWS_SCHEMA
from ledgerloom.sources.folders import Folder
from ledgerloom.sources.long_csv import (
    read_long_csv,
    list_superseded_exports,
    write_export,
)
from ledgerloom.sources.scratch import materialize, scratch_scope, get_shared_folder
from ledgerloom.sources.store import create_scratch_store
from ledgerloom.sources.tables import create_small_dataframe
from ledgerloom.sources.versions import list_superseded_locations
from tests.awkward import LONG_MIN
from tests.support import collect_sorted_rows, stop_before_commit, write_tables

KEY_VALUE_SCHEMA = "key BIGINT, value STRING"


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_dataframe(spark, rows, KEY_VALUE_SCHEMA)


def test_appends_and_upserts_apply_to_latest_snapshot(store, pairs):
    table = store.table("pairs", KEY_VALUE_SCHEMA, ["key"])
    assert collect_sorted_rows(table.read()) == []
    table.append(pairs((9, "gone")))
    assert table.replace(pairs((1, "a"), (2, "b"))) == 2
    assert table.upsert(pairs((2, "c"), (3, "c"))) == 2
    assert table.append(pairs((4, "d"))) == 1
    assert table.upsert(pairs((3, "e"))) == 1
    assert table.insert_absent(pairs((3, "f"), (5, "f"))) == 1
    assert collect_sorted_rows(table.read()) == [
        (1, "a"),
        (2, "c"),
        (3, "e"),
        (4, "d"),
        (5, "f"),
    ]


def test_uncommitted_write_is_invisible_and_earlier_reads_stay_valid(
    spark, store, pairs
):
    table = store.table("pairs", KEY_VALUE_SCHEMA, ["key"])
    table.replace(pairs((1, "old")))
    snapshot_df = table.read()
    with stop_before_commit("pairs"):
        table.replace(pairs((1, "half written")))
    assert collect_sorted_rows(table.read()) == [(1, "old")]
    table.replace(pairs((1, "new")))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(1, "old")],
        [(1, "new")],
    )
    superseded = [
        Path(location).name
        for location in list_superseded_locations(spark, table.location)
    ]
    assert superseded == ["000001-full", "000002-full"]


def test_upserts_and_compaction_do_not_flag_unchanged_rows(store, pairs):
    table = store.table("pairs", KEY_VALUE_SCHEMA, ["key"])
    table.replace(pairs((1, "a"), (2, "b"), (3, "c")))
    for i in range(20):
        table.upsert(pairs((2, str(i))), label=f"step-{i}")
    expected = [(1, "a", False), (2, "19", True), (3, "c", False)]
    assert (
        collect_sorted_rows(table.read_flagging_changes("changed", since=1)) == expected
    )

    table.compact()
    assert [(version.kind, version.label) for version in table.versions()] == [
        ("compacted", "step-19")
    ]
    assert (
        collect_sorted_rows(table.read_flagging_changes("changed", since=1)) == expected
    )
    assert not table.replaced_since(1)
    shutil.rmtree(Path(table.location, "000002-changed-step-0"))
    assert table.replaced_since(1) and not table.replaced_since(2)


def test_insert_without_new_rows_creates_no_version_directory(store, pairs):
    table = store.table("pairs", KEY_VALUE_SCHEMA, ["key"])
    batches = [pairs((1, "a")), pairs((1, "b")), pairs()]
    assert [table.insert_absent(batch_df) for batch_df in batches] == [1, 0, 0]
    assert len(list(Path(table.location).iterdir())) == 1


def test_create_tables_preserves_existing_rows(store, table):
    store.create_tables()
    store.companies.append(table("companies", [(1, "AAA", None, None)]))
    store.create_tables()
    assert (store.companies.read().count(), store.facts.read().count()) == (1, 0)


def test_scratch_store_does_not_modify_input_tables(spark, table, tmp_path):
    tables_dir = write_tables(tmp_path, {"companies": [(1, "AAA", None, None)]})
    original_contents = {file: file.read_bytes() for file in tmp_path.iterdir()}
    companies = create_scratch_store(spark, tables_dir).companies
    companies.upsert(table("companies", [(1, "AAA", "Named", None)]))
    assert collect_sorted_rows(companies.read(), "name") == [("Named",)]
    assert {file: file.read_bytes() for file in tmp_path.iterdir()} == original_contents


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_file = materialize(spark.range(3)).inputFiles()[0]
    assert urlparse(scoped_file).path.startswith(
        urlparse(get_shared_folder(spark)).path
    )
    assert not Folder(spark, scoped_file).exists()
    assert unscoped_df.count() == 3


def test_cluster_session_requires_checkpoint_dir():
    session = mock.Mock(conf={"spark.master": "yarn"})
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_local_session_defaults_to_temporary_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = mock.Mock(conf={"spark.master": "local[2]"})
    checkpoint_dirs = [None]
    session.sparkContext = mock.Mock(
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
    )
    assert get_shared_folder(session) == get_shared_folder(session)
    assert Path(get_shared_folder(session)).parent == tmp_path


def test_export_round_trips_arbitrary_text(spark, tmp_path):
    texts = [
        "NA",
        "null",
        "#1",
        " pad ",
        " ",
        "\t",
        "a,b",
        '"',
        '""',
        '"a"',
        'a"b',
        "\\",
        '\\"',
    ]
    texts += [
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\r",
        "é\U0001f600",
        "\ufeffa",
        "a\0b",
        "ticker",
    ]
    rows = [(text, text, date(1, 1, 1), text, LONG_MIN) for text in texts] + [
        (None,) * 5
    ]
    write_export(
        create_small_dataframe(
            spark, [("OLD", "", None, None, None)], LONG_ROWS_SCHEMA
        ),
        str(tmp_path),
    )
    assert write_export(
        create_small_dataframe(spark, rows * 2, LONG_ROWS_SCHEMA), str(tmp_path)
    ) == 2 * len(rows)
    expected_df = create_small_dataframe(spark, rows * 2, LONG_ROWS_SCHEMA)
    assert collect_sorted_rows(
        read_long_csv(spark, str(tmp_path))
    ) == collect_sorted_rows(expected_df)

    manifest = json.loads((tmp_path / "_manifest.json").read_text())
    (copy_dir := tmp_path / "some copy").mkdir()
    for file in manifest["files"]:
        shutil.copy(tmp_path / file, copy_dir)
    assert collect_sorted_rows(
        read_long_csv(spark, str(copy_dir))
    ) == collect_sorted_rows(expected_df)
    assert [
        Path(location).name
        for location in list_superseded_exports(spark, str(tmp_path))
    ] == ["000001-full"]


def test_uncommitted_export_is_not_read(spark, tmp_path):
    location = str(tmp_path / "export")
    with stop_before_commit("export"):
        write_export(
            create_small_dataframe(
                spark, [("A", "A", date.min, "m", 1)], LONG_ROWS_SCHEMA
            ),
            location,
        )
    assert collect_sorted_rows(read_long_csv(spark, location)) == []


def test_export_writes_standard_csv_with_header(spark, tmp_path):
    row = ("AAA", 'A "B", Inc.', date(2024, 1, 2), "", None)
    write_export(create_small_dataframe(spark, [row], LONG_ROWS_SCHEMA), str(tmp_path))
    (file,) = tmp_path.glob("*/*.csv")
    assert file.read_text().splitlines() == [
        "ticker,company_name,fiscal_date_ending,metric_name,metric_value",
        'AAA,"A ""B"", Inc.",2024-01-02,,',
    ]


def test_standalone_csv_rejects_only_lines_with_unbalanced_quotes(
    spark, tmp_path, caplog
):
    file = tmp_path / "edited.csv"
    file.write_bytes(b'AAA,"open,2024-12-31,m,1\r\nBBB,B,2024-12-31,m,2\r\n')
    assert collect_sorted_rows(
        read_long_csv(spark, str(file)), "ticker", "metric_value"
    ) == [("BBB", 2)]
    file.write_bytes(
        b'AAA,"open,2024-12-31,m,1\nBBB,B,2024-12-31,m,2\nCCC,C,2024-12-31,m",3\n'
    )
    assert collect_sorted_rows(
        read_long_csv(spark, str(file)), "ticker", "metric_value"
    ) == [("BBB", 2)]
    assert "Rejected 2 lines" in caplog.text
