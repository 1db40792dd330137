"""Trailing four-quarter measures, which keep revenue and margins current between annual reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.arithmetic import exact_sum, positive
from ledgerloom.functions.bodies import QUARTERLY_REPORTS_KEY, report_integer
from ledgerloom.operators.facts import all_not_null
from ledgerloom.operators.responses import decoded_reports, explode_parsed_reports
from ledgerloom.schemas import INCOME_STATEMENT, MARGINS, MEASURES
from ledgerloom.sources.tables import read_table

TRAILING_QUARTERS = 4
# Minimum and maximum gap, in days, for two quarter ends to count as consecutive.
QUARTER_DAYS_RANGE = (80, 100)

_MARGIN_NUMERATORS = dict(
    zip(MARGINS, ["gross_profit", "operating_income", "net_income"])
)
INCOME_MEASURES = ["total_revenue", *_MARGIN_NUMERATORS.values()]


def get_latest_income_measures(payloads: DataFrame, reports_key: str) -> DataFrame:
    """Return the ``INCOME_MEASURES`` of the latest fetched report with revenue, per ticker and date.

    ``reports_key`` selects the annual or quarterly reports array of the income statement.
    """
    responses = payloads.where(F.col("api_function") == INCOME_STATEMENT)
    position_tiebreaker = (-F.col("report_position")).alias("earliness")
    return (
        explode_parsed_reports(responses, decoded_reports(key=reports_key))
        .withColumns(
            {
                name: report_integer(F.col("report"), MEASURES[name])
                for name in INCOME_MEASURES
            }
        )
        .where(all_not_null("fiscal_date_ending", "total_revenue"))
        .groupBy("ticker", "fiscal_date_ending")
        .agg(
            F.max(
                F.struct(
                    "fetched_at", "response_id", position_tiebreaker, *INCOME_MEASURES
                )
            ).alias("latest")
        )
        .select(
            "ticker",
            "fiscal_date_ending",
            *[f"latest.{name}" for name in INCOME_MEASURES],
        )
    )


def get_latest_quarters(payloads: DataFrame) -> DataFrame:
    """Return the latest income measures for each ticker and ``quarter_end``."""
    body = F.col("body")
    # Skip parsing unless the body contains the key, or Unicode escapes that could encode it.
    may_have_quarters = body.contains(QUARTERLY_REPORTS_KEY) | body.contains("\\u00")
    quarters = get_latest_income_measures(
        payloads.where(may_have_quarters), QUARTERLY_REPORTS_KEY
    )
    return quarters.withColumnRenamed("fiscal_date_ending", "quarter_end")


def with_trailing_sums(quarters: DataFrame) -> DataFrame:
    """Add a ``trailing`` struct with each measure's sum over the current and previous three quarters.

    A sum is null unless all four quarters are consecutive and have a value for the measure. Each
    ticker has one row per date, so the number of dates bounds the window partition size.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("quarter_end")
    trailing_window = ticker_window.rowsBetween(1 - TRAILING_QUARTERS, 0)
    is_consecutive = F.datediff(
        "quarter_end", F.lag("quarter_end").over(ticker_window)
    ).between(*QUARTER_DAYS_RANGE)
    no_gaps = (
        F.count_if("follows").over(ticker_window.rowsBetween(2 - TRAILING_QUARTERS, 0))
        == TRAILING_QUARTERS - 1
    )

    def build_trailing_sum(measure: str) -> Column:
        is_complete = no_gaps & (
            F.count(measure).over(trailing_window) == TRAILING_QUARTERS
        )
        return F.when(
            is_complete, exact_sum(F.col(measure)).over(trailing_window)
        ).alias(measure)

    trailing_sums = F.struct(*map(build_trailing_sum, INCOME_MEASURES))
    return (
        quarters.withColumn("follows", is_consecutive)
        .withColumn("trailing", trailing_sums)
        .drop("follows")
    )


def compute_trailing_year_kpis(quarters: DataFrame) -> DataFrame:
    """Compute trailing four-quarter revenue and margins, which are null if any quarter is missing."""
    trailing_sums = F.col("trailing")
    divisor = positive(trailing_sums["total_revenue"]).cast("double")
    return with_trailing_sums(quarters).select(
        "ticker",
        "quarter_end",
        F.col("total_revenue").alias("quarter_revenue"),
        trailing_sums["total_revenue"].alias("trailing_revenue"),
        *[
            (trailing_sums[profit] / divisor * 100).alias(kpi)
            for kpi, profit in _MARGIN_NUMERATORS.items()
        ],
    )


def trailing_year_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return trailing revenue and margins for every quarter with an ingested income statement."""
    return compute_trailing_year_kpis(
        get_latest_quarters(read_table(spark, tables_dir, "payloads"))
    )
