"""Check accounting identities to detect incorrect values that look plausible in isolation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.arithmetic import to_decimal
from ledgerloom.functions.rules import ACCOUNTING_IDENTITIES, AccountingIdentity
from ledgerloom.operators.statements import filter_valid_facts
from ledgerloom.schemas import PERIOD_KEY
from ledgerloom.sources.tables import read_table

# Published values are rounded, so a total may differ by this fraction of the largest value involved.
TOLERANCE = 0.001


def find_identity_violations(
    facts: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return one row per period and total that differs from the sum of its components.

    Identities with missing values and differences within the relative ``tolerance`` are ignored.
    """

    def get_metric_value(statement: str, metric: str) -> Column:
        is_target_metric = (F.col("statement_type") == statement) & (
            F.col("metric_name") == metric
        )
        return to_decimal(F.max(F.when(is_target_metric, F.col("metric_value"))))

    def build_check(rule: AccountingIdentity) -> Column:
        abs_values = [
            F.abs(get_metric_value(rule.statement, metric))
            for metric in (rule.total, *rule.parts)
        ]
        return F.struct(
            F.lit(rule.statement).alias("statement_type"),
            F.lit(rule.total).alias("metric_name"),
            *rule.sides(get_metric_value),
            F.greatest(*abs_values).alias("scale"),
        )

    checks = [build_check(rule) for rule in ACCOUNTING_IDENTITIES]
    identity_metrics = [
        metric for rule in ACCOUNTING_IDENTITIES for metric in (rule.total, *rule.parts)
    ]
    abs_diff = F.abs(F.col("reported") - F.col("derived"))
    return (
        filter_valid_facts(facts)
        .where(F.col("metric_name").isin(identity_metrics))
        .groupBy(*PERIOD_KEY)
        .agg(F.array(*checks).alias("checks"))
        .select(*PERIOD_KEY, F.inline("checks"))
        .where(abs_diff > tolerance * F.col("scale"))
        .drop("scale")
    )


def accounting_identity_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the stored totals that violate an accounting identity."""
    return find_identity_violations(
        read_table(spark, tables_dir, "financial_statements")
    )
