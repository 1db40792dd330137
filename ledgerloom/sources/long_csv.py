"""Read and write the long-format fact CSV used by reports: ticker, name, date, metric and value.

Each export is written to a new folder. ``_manifest.json``, next to those folders, lists the files
of the current export and is replaced with a single rename once a new export is complete.
"""

import json
import logging
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.evaluation import with_pushdown_barrier
from ledgerloom.functions.parsing import csv_text, parse_date, parse_integer, split_csv
from ledgerloom.schemas import LONG_COLUMNS, LONG_ROWS_SCHEMA
from ledgerloom.sources import versions
from ledgerloom.sources.folders import Folder
from ledgerloom.sources.store import observe_row_count
from ledgerloom.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

# RFC 4180 with a header: quotes are doubled, backslashes are literal and whitespace is preserved.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Names may contain line breaks, so files aren't splittable across tasks and must stay small.
ROWS_PER_FILE = 500_000

MANIFEST_FILE = "_manifest.json"

_TEXT_COLUMNS = ("ticker", "company_name", "metric_name")


@dataclass(frozen=True)
class Export:
    """A completed export: its version number, writer-supplied label, record count and files."""

    number: int
    label: str
    records: int
    files: list[str]


@dataclass(frozen=True)
class CsvReadResult:
    """The valid records read from CSV files, and the number of rejected lines."""

    records: DataFrame
    rejected: int


def write_export(long_rows: DataFrame, location: str, label: str = "") -> int:
    """Write an export that supersedes any previous one, and return its row count."""
    spark = long_rows.sparkSession
    observed_df, observation = observe_row_count(long_rows.select(*LONG_COLUMNS))
    with versions.new_version(spark, location, versions.FULL, label) as folder:
        observed_df.write.options(
            **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
        ).csv(folder)
    manifest = {
        "number": versions.Version.at(folder).number,
        "label": label,
        "records": observation.get["rows"],
        "files": [
            "/".join(file.split("/")[-2:])
            for file in Folder(spark, folder).find("*.csv")
        ],
    }
    Folder(spark, location).publish_text(MANIFEST_FILE, json.dumps(manifest, indent=1))
    log.info(
        "Exported %d rows to %s, as %s lists",
        manifest["records"],
        folder,
        MANIFEST_FILE,
    )
    return manifest["records"]


def get_current_export(spark: SparkSession, location: str) -> Export | None:
    """Return the export listed in the location's manifest, or None if there is no manifest."""
    if not (manifest_json := Folder(spark, location).read_text(MANIFEST_FILE)):
        return None
    manifest = json.loads(manifest_json)
    return Export(
        **manifest | {"files": [f"{location}/{file}" for file in manifest["files"]]}
    )


def list_superseded_exports(spark: SparkSession, location: str) -> list[str]:
    """List the folders of exports older than the current one, for a retention policy to delete."""
    export = get_current_export(spark, location)
    all_versions = versions.list_all_versions(spark, location) if export else []
    return [
        version.location for version in all_versions if version.number < export.number
    ]


def copy_export(spark: SparkSession, export: Export, destination: str) -> None:
    """Copy an export's files byte for byte to a new folder, in parallel across executors."""
    files = spark.read.format("binaryFile").load(export.files)
    # Each row is an entire file. Strip its trailing newline, since the text writer appends one.
    content = F.substring("content", F.lit(1), F.length("content") - 1).cast("string")
    files.select(content).write.option("maxRecordsPerFile", 1).text(
        destination, lineSep="\n"
    )


def read_long_csv(
    spark: SparkSession, location: str, by_line: bool = False
) -> DataFrame:
    """Read the current export at a location, or read it as external CSV if it has no manifest.

    For external files, ``by_line`` parses each line as one record and keeps only complete records.
    Otherwise the rejected line count is logged as a warning. A missing location logs a warning and
    returns an empty DataFrame.
    """
    if not Folder(spark, location).exists():
        log.warning("No CSV found at %s. Run the export first.", location)
        return create_small_dataframe(spark, [], LONG_ROWS_SCHEMA)
    if export := get_current_export(spark, location):
        return (
            spark.read.schema(LONG_ROWS_SCHEMA)
            .options(**_CSV_OPTIONS, multiLine=True)
            .csv(export.files)
        )
    if by_line:
        return parse_complete_lines(_read_lines(spark, location)).select(*LONG_COLUMNS)
    result = read_external_csv(spark, location)
    if result.rejected:
        log.warning("Rejected %d lines of the CSV at %s", result.rejected, location)
    return result.records


def read_external_csv(spark: SparkSession, location: str) -> CsvReadResult:
    """Read CSV files from any source, which may contain multiline or malformed records.

    A file with quoted fields that span lines is read in multiline mode if that yields no corrupt
    records. Other files are parsed line by line, so an unmatched quote can't corrupt later lines.
    """
    lines = parse_lines(_read_lines(spark, location))
    has_unbalanced_quotes = F.regexp_count("line_text", F.lit('"')) % 2 == 1
    is_rejected = F.col("line_status") == "rejected"
    rejected_counts_df = (
        lines.where(is_rejected)
        .groupBy("file")
        .agg(F.count("*"), F.count_if(has_unbalanced_quotes))
    )
    rejected_counts = rejected_counts_df.collect()
    multiline_files = {
        file
        for file, _, unbalanced in rejected_counts
        if unbalanced and unbalanced % 2 == 0
    }
    if multiline_files:
        # Count every column: pruned columns aren't parsed, so corrupt values in them would be missed.
        count_exprs = [F.count(name) for name in ("corrupt", *LONG_COLUMNS)]
        file_counts_df = (
            _read_records(spark, multiline_files).groupBy("file").agg(*count_exprs)
        )
        multiline_files -= {
            file
            for file, corrupt_count, *_ in file_counts_df.collect()
            if corrupt_count
        }
    records = lines.where(
        (F.col("line_status") == "ok") & ~F.col("file").isin(multiline_files)
    )
    records = records.select(*LONG_COLUMNS)
    if multiline_files:
        records = records.union(
            _read_records(spark, multiline_files).select(*LONG_COLUMNS)
        )
    return CsvReadResult(
        records,
        sum(count for file, count, _ in rejected_counts if file not in multiline_files),
    )


def _read_records(spark: SparkSession, file_uris: set[str]) -> DataFrame:
    """Read files in multiline mode, dropping headers and keeping malformed text in ``corrupt``."""
    options = _CSV_OPTIONS | {"header": "false", "columnNameOfCorruptRecord": "corrupt"}
    reader = spark.read.schema(f"{LONG_ROWS_SCHEMA}, corrupt STRING").options(
        **options, multiLine=True
    )
    header = F.struct(
        *[F.lit(name if name in _TEXT_COLUMNS else None) for name in LONG_COLUMNS]
    )
    records = reader.csv([unquote(uri) for uri in file_uris])
    is_header = F.struct(*LONG_COLUMNS) == header.cast(f"STRUCT<{LONG_ROWS_SCHEMA}>")
    return records.where(~is_header).withColumn("file", F.col("_metadata.file_path"))


def _read_lines(spark: SparkSession, location: str) -> DataFrame:
    lines = spark.read.schema("line_text STRING").text(location)
    return lines.select(F.col("_metadata.file_path").alias("file"), "line_text")


def _with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Add the ``raw`` field array and five typed columns, which are null if empty or unparsable."""
    ticker, name, date, metric, value = _raw_field_columns()
    typed_fields = with_pushdown_barrier(
        ticker=ticker,
        company_name=name,
        fiscal_date_ending=parse_date(date),
        metric_name=metric,
        metric_value=parse_integer(value),
    )
    return lines.select(
        "*", with_pushdown_barrier(raw=split_csv(F.col("line_text")))
    ).select("*", typed_fields)


def _raw_field_columns() -> list[Column]:
    return [csv_text(F.get("raw", index)) for index in range(len(LONG_COLUMNS))]


def _has_expected_field_count() -> Column:
    return F.array_size("raw").eqNullSafe(len(LONG_COLUMNS))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_status`` ('header', 'ok' or 'rejected') and the five typed fields of 'ok' lines.

    A line is 'ok' if it has five fields and its date and integer are each valid or empty. Empty
    fields become null.
    """
    raw_fields = dict(zip(LONG_COLUMNS, _raw_field_columns()))

    def is_valid_or_empty(name: str) -> Column:
        return F.col(name).isNotNull() | raw_fields[name].isNull()

    status = (
        F.when(~_has_expected_field_count(), "rejected")
        .when(
            is_valid_or_empty("fiscal_date_ending") & is_valid_or_empty("metric_value"),
            "ok",
        )
        .when(F.array(*raw_fields.values()) == F.lit(LONG_COLUMNS), "header")
        .otherwise("rejected")
    )
    is_ok = F.col("line_status") == "ok"
    return (
        _with_parsed_fields(lines)
        .select("*", with_pushdown_barrier(line_status=status))
        .select(
            *lines.columns,
            "line_status",
            *[F.when(is_ok, F.col(name)).alias(name) for name in LONG_COLUMNS],
        )
    )


def parse_complete_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed rows for reports, keeping only those with five valid, non-empty fields."""
    return (
        _with_parsed_fields(lines)
        .where(_has_expected_field_count())
        .drop("raw")
        .dropna(subset=LONG_COLUMNS)
    )
