"""Validation and deduplication rules for facts."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.parsing import has_date_shape, parse_date
from ledgerloom.schemas import FACT_KEY


def all_not_null(*columns: str) -> Column:
    """Test that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return reduce(and_, [F.col(column).isNotNull() for column in columns])


def with_parsed_date(staged: DataFrame) -> DataFrame:
    """Parse ``fiscal_date_ending`` as a date, setting invalid values to null."""
    return staged.withColumn(
        "fiscal_date_ending", parse_date(F.col("fiscal_date_ending"))
    )


def filter_valid_dates(staged: DataFrame) -> DataFrame:
    """Parse ``fiscal_date_ending`` and drop rows without a valid date."""
    date = F.col("fiscal_date_ending")
    well_formed = staged.where(has_date_shape(date))
    return well_formed.withColumn("fiscal_date_ending", date.try_cast("date")).where(
        date.isNotNull()
    )


def first_per_key(
    incoming: DataFrame, order_by: Sequence[str], company_col: str = "company_id"
) -> DataFrame:
    """Deduplicate by fact key, keeping the value of the first row in ``order_by`` order.

    The first ``order_by`` column identifies the row's source and is returned as ``source_id``.
    ``company_col`` is the key column that identifies the company.
    """
    sort_key = F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)
    return incoming.groupBy(company_col, *FACT_KEY[1:]).agg(
        F.min_by("metric_value", sort_key).alias("metric_value"),
        F.min(order_by[0]).alias("source_id"),
    )


def latest_per_key(staged: DataFrame) -> DataFrame:
    """Return the ``metric_value`` and ``row_id`` of the latest staged row for each fact key."""
    latest = F.max(F.struct("staged_at", "row_id", "metric_value")).alias("newest")
    deduplicated = staged.groupBy(*FACT_KEY).agg(latest)
    return deduplicated.select(*FACT_KEY, "newest.metric_value", "newest.row_id")


def filter_new_facts(incoming: DataFrame, facts: DataFrame) -> DataFrame:
    """Drop incoming rows whose fact key already exists, even if the stored value is null."""
    return incoming.join(facts, FACT_KEY, "left_anti")
