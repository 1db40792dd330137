"""Parse and classify API response bodies. The API returns errors as ordinary responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.evaluation import let
from ledgerloom.functions.parsing import json_object, parse_integer

# Keys and phrases of the provider's response format.
ANNUAL_REPORTS_KEY = "annualReports"
QUARTERLY_REPORTS_KEY = "quarterlyReports"
DATE_KEY = "fiscalDateEnding"
CURRENCY_KEY = "reportedCurrency"
NAME_KEY = "Name"
NOTICE_KEY = "Information"
ERROR_KEY = "Error Message"
THROTTLE_PHRASE = "API call frequency"
NO_VALUE = "None"

# Fallback skip reasons for responses that don't provide one.
MALFORMED = "Malformed"
NO_DATA = "No data"

# Metric names vary, so a report is a map. An empty struct validates a report but drops its entries.
REPORT_WITH_ENTRIES = "MAP<STRING, STRING>"
REPORT_WITHOUT_ENTRIES = "STRUCT<>"


def parse_reports(
    body: Column, report_type: str = REPORT_WITH_ENTRIES, key: str = ANNUAL_REPORTS_KEY
) -> Column:
    """Parse the reports; null unless the body is a JSON object with an array of objects at ``key``.

    A duplicate key takes its last value, but an earlier value of another type fails the typed
    parse. Only those bodies are reparsed with the value as a string. Quoted values are first
    prefixed with ``!`` so that they can't be mistaken for an array.
    """
    array_type = f"ARRAY<{report_type} >"
    prefixed_body = F.regexp_replace(body, rf'"{key}"\s*:\s*"', "$0!")
    last_json = json_object(prefixed_body, f"{key}: STRING")[key]
    reparsed = json_object(
        F.concat(F.lit('{"last":'), last_json, F.lit("}")), f"last: {array_type}"
    )
    parsed_reports = F.coalesce(
        json_object(body, f"{key}: {array_type}")[key],
        F.when(F.regexp_count(body, F.lit(f'"{key}"')) > 1, reparsed["last"]),
    )
    return let(
        parsed_reports, lambda reports: F.when(~F.exists(reports, F.isnull), reports)
    )


def is_loadable(body: Column) -> Column:
    """Return whether the body has an array of reports, even an empty one. Never null."""
    return parse_reports(body, REPORT_WITHOUT_ENTRIES).isNotNull()


def is_throttled(body: Column) -> Column:
    """Return whether the body has the rate-limit notice, with or without reports. Never null."""
    # Only parse bodies that contain the phrase, or Unicode escapes that could encode it.
    is_candidate = body.contains(THROTTLE_PHRASE) | body.contains("\\u00")
    notice = json_object(body, f"{NOTICE_KEY}: STRING")[NOTICE_KEY]
    return F.coalesce(is_candidate & notice.contains(THROTTLE_PHRASE), F.lit(False))


def failure(body: Column) -> Column:
    """Return a struct of ``malformed`` and ``skip_reason`` for a body that isn't loadable."""

    def classify(notices: Column) -> Column:
        malformed = notices.isNull() | F.array_contains(
            F.json_object_keys(body), ANNUAL_REPORTS_KEY
        )
        message = F.coalesce(notices[NOTICE_KEY], notices[ERROR_KEY], F.lit(NO_DATA))
        reason = F.when(malformed, MALFORMED).otherwise(message)
        return F.struct(malformed.alias("malformed"), reason.alias("skip_reason"))

    return let(
        json_object(body, f"{NOTICE_KEY}: STRING, `{ERROR_KEY}`: STRING"), classify
    )


def overview_name(body: Column) -> Column:
    """Extract an overview's top-level name as a variant, to tell JSON null from a missing key."""
    return json_object(body, f"{NAME_KEY}: VARIANT")[NAME_KEY]


def last_value(report: Column, key: str) -> Column:
    """Return the last value of a possibly duplicated key, or null if the key is missing."""
    values = F.map_values(F.map_filter(report, lambda name, _: name == key))
    return F.try_element_at(values, F.lit(-1))


def deduplicate_keys(report: Column) -> Column:
    """Deduplicate a report's keys, keeping the last value. ``from_json`` preserves duplicates."""
    keys = F.map_keys(report)
    deduped = last_entries(F.map_entries(report))
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), report).otherwise(
        deduped
    )


def last_entries(entries: Column) -> Column:
    """Build a map from an array of ``(key, value)`` structs, keeping the last value per key."""

    def is_last(entry: Column, index: Column) -> Column:
        return ~F.array_contains(
            F.slice(entries, index + 2, F.size(entries))["key"], entry["key"]
        )

    return F.map_from_entries(F.filter(entries, is_last))


def is_empty_value(value: Column) -> Column:
    """Return whether a report value is null or the provider's ``NO_VALUE`` placeholder."""
    return value.isNull() | (value == NO_VALUE)


def report_integer(report: Column, metric: str | Column) -> Column:
    """Parse a report's metric value, quoted or not, as a 64-bit integer; null if invalid."""
    return parse_integer(report[metric], padded=True)
