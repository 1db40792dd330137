"""Look up the expected metrics for each statement type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import prepare_for_skew_join


def with_expectations(reports: DataFrame, expected_fields: DataFrame) -> DataFrame:
    """Add arrays of the ``expected`` and ``required`` metrics for each report's statement type.

    Array size is bounded by the number of metrics in one complete report.
    """
    metric_sets = expected_fields.groupBy(
        F.col("statement_type").alias("api_function")
    ).agg(
        F.collect_set("metric_name").alias("expected"),
        F.collect_set(F.when(F.col("is_required"), F.col("metric_name"))).alias(
            "required"
        ),
    )
    return reports.join(
        prepare_for_skew_join(metric_sets), "api_function", "left"
    ).withColumns(
        {name: F.coalesce(name, F.array()) for name in ("expected", "required")}
    )
