"""The production report, which reads long-format CSV files and averages duplicate metrics.

The files have no company IDs, and one ticker may appear under several names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.kpis import format_report, with_kpis
from ledgerloom.operators.ordering import OrderedGroups, add_row_numbers, previous
from ledgerloom.operators.statements import pivot_mean
from ledgerloom.schemas import NAMED_PERIOD_KEY
from ledgerloom.sources.long_csv import parse_complete_lines, read_long_csv
from ledgerloom.sources.scratch import materialize, scratch_location
from ledgerloom.sources.tables import read_table

_PERIOD_ORDER = ["fiscal_date_ending", "company_name"]


def compute_kpis_from_long_rows(long_rows: DataFrame) -> DataFrame:
    """Compute measures and KPIs per ticker, name and date. Growth uses (date, name) ordering."""
    wide = materialize(pivot_mean(long_rows, NAMED_PERIOD_KEY))
    history = OrderedGroups.of(wide, ["ticker"], _PERIOD_ORDER)
    lagged = history.with_columns(previous_revenue=previous("total_revenue")).rows
    return with_kpis(lagged, F.col("previous_revenue")).drop("previous_revenue")


def build_report_from_csv(
    spark: SparkSession, path: str, ticker: str | None = None, by_line: bool = False
) -> DataFrame:
    """Build the formatted report from the CSV at ``path``, optionally filtered to one ticker."""
    long_rows = read_long_csv(spark, path, by_line)
    if ticker is not None:
        long_rows = long_rows.where(F.col("ticker") == ticker)
    return format_report(compute_kpis_from_long_rows(long_rows))


def list_companies(long_rows: DataFrame) -> DataFrame:
    """List tickers in order for the report's selector, labeled with their earliest company name."""
    periods = long_rows.select(*NAMED_PERIOD_KEY).distinct()
    earliest_name = F.min(F.struct(*_PERIOD_ORDER))["company_name"]
    tickers = periods.groupBy("ticker").agg(
        F.concat(earliest_name, F.lit(" ("), "ticker", F.lit(")")).alias("heading"),
        F.count_distinct("fiscal_date_ending").alias("periods"),
    )
    numbered = add_row_numbers(tickers, ["ticker"], "list_position")
    return numbered.select("ticker", "list_position", "heading", "periods")


def csv_kpi_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the exported lines as CSV files and build the formatted KPIs for all companies."""
    path = scratch_location(spark, "csv")
    read_table(spark, tables_dir, "export_lines").select("line_text").write.text(path)
    return build_report_from_csv(spark, path, by_line=True)


def wide_statements_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the six averaged measures per ticker, name and date, numbered in report order."""
    wide = pivot_mean(
        parse_complete_lines(read_table(spark, tables_dir, "export_lines")),
        NAMED_PERIOD_KEY,
    )
    return add_row_numbers(wide, ["ticker", *_PERIOD_ORDER], "sort_position")


def company_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the companies available in the report."""
    return list_companies(
        parse_complete_lines(read_table(spark, tables_dir, "export_lines"))
    )
