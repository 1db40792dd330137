"""Parse raw API responses into reports, and reports into facts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import bodies
from ledgerloom.functions.evaluation import let
from ledgerloom.functions.parsing import is_integer, parse_date
from ledgerloom.schemas import REQUEST_KEY, STATEMENT_TYPES

# Number of most recent reports that a regular load keeps per response.
LATEST_REPORTS = 3
# Parsed reports are many times their stored size, so tasks are sized by response count, not bytes.
RESPONSES_PER_TASK = 20_000
# Responses delivered more often than this are hot keys and are deduplicated before the shuffle.
MANY_DELIVERIES = 1_000


def filter_statement_payloads(payloads: DataFrame) -> DataFrame:
    """Keep the responses to statement requests, excluding overviews."""
    return payloads.where(F.col("api_function").isin(*STATEMENT_TYPES))


def deduplicate_responses(payloads: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per response, with its id and the given columns.

    Redeliveries are exact duplicates, so any number of them are combined before the shuffle.
    """
    return payloads.select("response_id", *columns).distinct()


def loadable() -> Column:
    """Return the ``loadable`` flag for a payload."""
    return bodies.is_loadable(F.col("body")).alias("loadable")


def has_all_statements(condition: Column) -> Column:
    """Return an aggregate that checks whether all three statements have a matching response."""
    api_function = F.col("api_function")
    return F.least(
        *[
            F.bool_or(condition & (api_function == statement_type))
            for statement_type in STATEMENT_TYPES
        ]
    )


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Return one row per statement response, with its status flags and skip reason."""
    body = F.col("body")

    def summarize_parse_result(reports: Column) -> Column:
        failure = F.when(reports.isNull(), bodies.failure(body))
        return F.struct(
            F.array_size(reports).alias("reports"), failure.alias("failure")
        )

    parse_summary = let(
        bodies.parse_reports(body, bodies.REPORT_WITHOUT_ENTRIES),
        summarize_parse_result,
    )
    return deduplicate_responses(
        filter_statement_payloads(payloads).select(
            "*", F.inline(F.array(parse_summary))
        ),
        "ticker",
        "api_function",
        F.col("reports").isNotNull().alias("loadable"),
        bodies.is_throttled(body).alias("throttled"),
        F.coalesce("failure.malformed", F.lit(False)).alias("malformed"),
        "reports",
        "failure.skip_reason",
    )


def apply_retry_rule(payloads: DataFrame, carry: Sequence[str | Column]) -> DataFrame:
    """Select one response per statement request, returning its id and ``carry`` columns.

    Use the first attempt or, if it was throttled, the single retry regardless of its outcome.
    ``resolution`` is 'first', 'retried', 'retry_owed' or 'no_first'; the last two have no response.
    If a restarted run repeats a request, the earliest response for each attempt is used.
    """

    def get_earliest_value(attempt: int, column: str) -> Column:
        return F.min_by(
            column, F.when(F.col("attempt") == attempt, F.col("response_id"))
        )

    attempts = filter_statement_payloads(payloads).select(
        *REQUEST_KEY,
        "attempt",
        "response_id",
        bodies.is_throttled(F.col("body")).alias("throttled"),
        F.struct("response_id", *carry).alias("response"),
    )
    requests = attempts.groupBy(*REQUEST_KEY).agg(
        get_earliest_value(1, "throttled").alias("throttled"),
        get_earliest_value(1, "response").alias("first"),
        get_earliest_value(2, "response").alias("retry"),
        F.min("response_id").alias("earliest_response_id"),
    )
    resolution = (
        F.when(F.col("first").isNull(), "no_first")
        .when(~F.col("throttled"), "first")
        .when(F.col("retry").isNotNull(), "retried")
        .otherwise("retry_owed")
    )
    selected_response = F.when(F.col("throttled"), F.col("retry")).otherwise(
        F.col("first")
    )
    resolved = requests.withColumns(
        {"resolution": resolution, "chosen": selected_response}
    )
    return resolved.select(
        *REQUEST_KEY, "earliest_response_id", "resolution", "chosen.*"
    )


def explode_reports(responses: DataFrame, latest: int | None = None) -> DataFrame:
    """Explode ``body`` into one row per report, or a single row with a ``skip_reason``.

    Each report has a 1-based ``report_position``, a ``report`` map of its entries, and a
    ``fiscal_date_ending`` that is null if the date is invalid. ``latest`` keeps the top N reports
    by descending date string, with missing dates last and ties in list order; unusable reports
    count toward the limit. No shuffle is needed, and each loadable body is parsed once.
    """
    return explode_parsed_reports(responses, decoded_reports(latest)).drop("body")


def decoded_reports(
    latest: int | None = None, key: str = bodies.ANNUAL_REPORTS_KEY
) -> Column:
    """Parse ``body`` into the array of structs that ``explode_reports`` expands into rows."""
    body = F.col("body")

    def build_row(position: Column, report: Column, skip_reason: Column) -> Column:
        return F.struct(
            position.alias("report_position"),
            report.alias("report"),
            skip_reason.alias("skip_reason"),
        )

    def build_report_rows(reports: Column) -> Column:
        return F.transform(
            _latest_report_indexes(reports, latest),
            lambda index: build_row(
                index + 1, bodies.deduplicate_keys(reports[index]), F.lit(None)
            ),
        )

    skip_row = build_row(F.lit(None), F.lit(None), bodies.failure(body)["skip_reason"])
    return F.coalesce(
        let(bodies.parse_reports(body, key=key), build_report_rows), F.array(skip_row)
    )


def explode_parsed_reports(responses: DataFrame, parsed_reports: Column) -> DataFrame:
    """Explode a ``decoded_reports`` array into rows; a null array yields one row of nulls."""
    date = parse_date(F.col("report")[bodies.DATE_KEY])
    return responses.select("*", F.inline_outer(parsed_reports)).withColumn(
        "fiscal_date_ending", date
    )


def _latest_report_indexes(reports: Column, latest: int | None) -> Column:
    if latest is None:
        return F.transform(reports, lambda _, index: index)

    def sort_key(report: Column, index: Column) -> Column:
        date = bodies.last_value(report, bodies.DATE_KEY)
        return F.struct(date.alias("date"), (-index).alias("earliness"))

    top_keys = F.slice(
        F.sort_array(F.transform(reports, sort_key), asc=False), 1, latest
    )
    return F.transform(top_keys, lambda key: -key["earliness"])


def extract_valid_reports(responses: DataFrame, latest: int | None = None) -> DataFrame:
    """Return the rows from ``explode_reports`` that have a non-null report."""
    return (
        explode_reports(responses, latest)
        .where(F.col("report").isNotNull())
        .drop("skip_reason")
    )


def extract_distinct_reports(
    payloads: DataFrame, latest: int | None = None
) -> DataFrame:
    """Extract and deduplicate valid statement reports. Only the retained reports are shuffled.

    Reports are repartitioned before deduplication so that no task sorts the entire parsed output
    of its files. Responses are counted first to bound the number per task.
    """
    responses = filter_statement_payloads(payloads).select(
        "response_id", "ticker", "api_function", "body"
    )
    delivery_counts = responses.groupBy("response_id").count()
    total_deliveries, max_deliveries = delivery_counts.agg(
        F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
    ).first()
    parallelism = payloads.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, total_deliveries // RESPONSES_PER_TASK + 1)
    dedup_keys = ["response_id", "report_position"]

    def extract_and_deduplicate(df: DataFrame) -> DataFrame:
        reports = extract_valid_reports(df, latest)
        return reports.repartition(num_partitions, "response_id").dropDuplicates(
            dedup_keys
        )

    if max_deliveries <= MANY_DELIVERIES:
        return extract_and_deduplicate(responses)
    hot_keys = F.broadcast(delivery_counts.where(F.col("count") > MANY_DELIVERIES))
    hot_reports = extract_valid_reports(
        responses.join(hot_keys, "response_id", "left_semi"), latest
    )
    regular_reports = extract_and_deduplicate(
        responses.join(hot_keys, "response_id", "left_anti")
    )
    return regular_reports.unionByName(hot_reports.dropDuplicates(dedup_keys))


def extract_report_facts(reports: DataFrame) -> DataFrame:
    """Return one row per integer entry in each dated report, with its key as ``metric_name``."""
    text = F.col("text")
    return (
        reports.where(F.col("fiscal_date_ending").isNotNull())
        .select("*", F.explode("report").alias("metric_name", "text"))
        .where(is_integer(text, padded=True))
        .withColumn("metric_value", text.try_cast("bigint"))
        .where(F.col("metric_value").isNotNull())
        .withColumnRenamed("api_function", "statement_type")
        .drop("report", "text")
    )
