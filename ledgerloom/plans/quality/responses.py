"""Data quality audits of landed responses, where API changes surface first."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import bodies
from ledgerloom.functions.arithmetic import change_pct
from ledgerloom.functions.evaluation import with_pushdown_barrier
from ledgerloom.functions.parsing import is_integer, parse_integer
from ledgerloom.operators.expectations import with_expectations
from ledgerloom.operators.joins import prepare_for_skew_join, with_company_id
from ledgerloom.operators.responses import (
    deduplicate_responses,
    extract_distinct_reports,
    extract_valid_reports,
    extract_report_facts,
    filter_statement_payloads,
)
from ledgerloom.schemas import FACT_KEY
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import read_table, read_tables


def find_schema_violations(
    payloads: DataFrame, expected_fields: DataFrame
) -> DataFrame:
    """Return one row per report field that is 'missing', 'empty', 'not_integer' or 'unexpected'.

    Redeliveries are deduplicated on the small set of violations to avoid shuffling response bodies.
    """
    reports = with_expectations(
        extract_valid_reports(filter_statement_payloads(payloads)), expected_fields
    )
    keys = F.map_keys("report")
    # Missing field names are appended last, so their index is past the end of the values array.
    fields = reports.select(
        "*",
        F.map_values("report").alias("values"),
        F.posexplode(F.concat(keys, F.array_except("expected", keys))).alias(
            "place", "field_name"
        ),
    )
    name = F.col("field_name")
    value = F.get("values", F.col("place"))
    violation_type = (
        F.when(F.col("place") >= F.size("values"), "missing")
        .when(
            ~F.array_contains("expected", name),
            F.when(~name.isin(bodies.DATE_KEY, bodies.CURRENCY_KEY), "unexpected"),
        )
        .when(
            bodies.is_empty_value(value),
            F.when(F.array_contains("required", name), "empty"),
        )
        .when(parse_integer(value, padded=True).isNull(), "not_integer")
    )
    violations = fields.withColumn("problem", violation_type).where(
        F.col("problem").isNotNull()
    )
    return deduplicate_responses(
        violations, "report_position", name, "ticker", "api_function", "problem"
    )


def _classify_value(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(value == bodies.NO_VALUE, "none")
        .when(~is_integer(value, padded=True), "not_integer")
        .when(value.try_cast("bigint").isNull(), "out_of_range")
        .otherwise("kept")
    )


def value_verdicts(payloads: DataFrame) -> DataFrame:
    """Count values per statement, field and integer parsing outcome (kept, or the drop reason)."""
    field_key = ["api_function", "field_name"]
    verdict_counts = (
        extract_distinct_reports(payloads)
        .select(
            "ticker", "api_function", F.explode("report").alias("field_name", "value")
        )
        .where(F.col("field_name") != bodies.DATE_KEY)
        .groupBy(*field_key, _classify_value(F.col("value")).alias("verdict"))
        .agg(F.count("*").alias("entries"), F.count_distinct("ticker").alias("tickers"))
    )
    total_entries = F.sum("entries").over(Window.partitionBy(*field_key))
    return verdict_counts.withColumn(
        "share_pct", F.col("entries") / total_entries * 100
    )


def _count_keys_by_week(payloads: DataFrame) -> DataFrame:
    """Count responses with reports per statement, week and key; the null key holds the total."""
    keys_per_report = F.transform(bodies.parse_reports(F.col("body")), F.map_keys)
    responses = deduplicate_responses(
        filter_statement_payloads(payloads)
        .select("*", with_pushdown_barrier(keys=keys_per_report))
        .where(F.array_size("keys") > 0),
        "api_function",
        F.trunc(F.to_date("fetched_at"), "week").alias("week_start"),
        F.array_distinct(F.flatten("keys")).alias("keys"),
    )
    return (
        responses.withColumn(
            "field_name", F.explode(F.array_append("keys", F.lit(None)))
        )
        .groupBy("api_function", "week_start", "field_name")
        .agg(F.count("*").alias("with_field"))
    )


def detect_schema_drift(payloads: DataFrame) -> DataFrame:
    """Count weekly responses per observed statement field and flag when it appears or vanishes."""
    counts = materialize(_count_keys_by_week(payloads))
    field_key = ["api_function", "field_name"]
    week = F.struct("week_start", F.col("with_field").alias("responses"))
    # The collected array has one element per calendar week, regardless of response volume.
    weekly_totals = (
        counts.where(F.col("field_name").isNull())
        .groupBy("api_function")
        .agg(F.collect_list(week).alias("weeks"))
    )
    time_series = (
        counts.select(*field_key)
        .dropna()
        .distinct()
        .join(prepare_for_skew_join(weekly_totals), "api_function")
        .select(*field_key, F.inline("weeks"))
        .join(counts, [*field_key, "week_start"], "left")
        .fillna({"with_field": 0})
    )
    is_present = F.col("with_field") > 0
    was_present = F.lag(is_present).over(
        Window.partitionBy(*field_key).orderBy("week_start")
    )
    drift = F.when(is_present & ~was_present, "appeared").when(
        ~is_present & was_present, "vanished"
    )
    return time_series.select(
        "api_function",
        "week_start",
        "field_name",
        "responses",
        "with_field",
        drift.alias("drift"),
    )


def find_restated_facts(
    payloads: DataFrame, companies: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return stored facts whose value differs from the one in the provider's latest response."""
    key_cols = ["ticker", *FACT_KEY[1:]]
    recency = F.struct(
        "fetched_at",
        "response_id",
        (-F.col("report_position")).alias("earliness"),
        "metric_value",
    )
    latest_facts = (
        extract_report_facts(extract_valid_reports(filter_statement_payloads(payloads)))
        .groupBy(*key_cols)
        .agg(F.max(recency).alias("latest"))
    )
    stored_value = F.col("metric_value")
    latest_value = F.col("latest.metric_value")
    restated = (
        with_company_id(latest_facts, companies)
        .join(facts, FACT_KEY)
        .where(stored_value != latest_value)
    )
    return restated.select(
        *key_cols,
        stored_value.alias("stored_value"),
        latest_value.alias("latest_value"),
        "latest.response_id",
        change_pct(latest_value, stored_value).alias("change_pct"),
    )


def summarize_currencies(payloads: DataFrame) -> DataFrame:
    """Summarize periods per ticker and reported currency, flagging multi-currency tickers."""
    date = F.col("fiscal_date_ending")
    currency_stats = materialize(
        extract_valid_reports(filter_statement_payloads(payloads))
        .select("ticker", F.col("report")[bodies.CURRENCY_KEY].alias("currency"), date)
        .where(date.isNotNull() & ~bodies.is_empty_value(F.col("currency")))
        .groupBy("ticker", "currency")
        .agg(
            F.count_distinct(date).alias("periods"),
            F.min(date).alias("first_period"),
            F.max(date).alias("last_period"),
        )
    )
    mixed_flags = currency_stats.groupBy("ticker").agg(
        (F.count("*") > 1).alias("is_mixed")
    )
    return currency_stats.join(prepare_for_skew_join(mixed_flags), "ticker")


def validate_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return report fields that are missing, empty, non-integer or unexpected."""
    return find_schema_violations(
        *read_tables(spark, tables_dir, "payloads", "expected_fields")
    )


def dropped_values_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the report values that the load silently drops."""
    return value_verdicts(read_table(spark, tables_dir, "payloads"))


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the weeks in which fields are added to or removed from the API responses."""
    return detect_schema_drift(read_table(spark, tables_dir, "payloads"))


def ignored_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the restatements skipped by the insert-only load."""
    tables = read_tables(
        spark, tables_dir, "payloads", "companies", "financial_statements"
    )
    return find_restated_facts(*tables)


def reporting_currencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List reporting currencies. The store omits them, so totals and growth can mix currencies."""
    return summarize_currencies(read_table(spark, tables_dir, "payloads"))
