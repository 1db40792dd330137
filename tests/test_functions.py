"""Tests for column expressions against Python's arithmetic, formatting and parsing."""

import csv
import io
import math
import random
from datetime import date
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.functions import bodies
from ledgerloom.functions.arithmetic import change_pct, exact_mean
from ledgerloom.functions.parsing import csv_text, parse_date, parse_integer, split_csv
from ledgerloom.sources.tables import create_small_dataframe
from tests.awkward import INVALID_DATES, LONG_MAX, LONG_MIN

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def apply(spark, column_fn, values, data_type="STRING"):
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


def test_parse_integer_allows_sign_and_leading_zeros_but_rejects_other_formats(spark):
    valid = {
        "+5": 5,
        "007": 7,
        "-1": -1,
        "0": 0,
        str(LONG_MAX): LONG_MAX,
        str(LONG_MIN): LONG_MIN,
    }
    invalid = [
        "1.5",
        "1e3",
        "1,000",
        "--",
        "",
        "None",
        " 12 ",
        "7\n",
        "٣",
        str(LONG_MAX + 1),
        None,
    ]
    assert apply(spark, parse_integer, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_integer_padding_allows_only_leading_and_trailing_spaces(spark):
    parsed = apply(
        spark, lambda text: parse_integer(text, padded=True), [" -12 ", "\t12", "1 2"]
    )
    assert parsed == [-12, None, None]


def test_parse_date_requires_valid_full_iso_date(spark):
    parsed = apply(spark, parse_date, ["2024-02-29", *INVALID_DATES])
    assert parsed == [date(2024, 2, 29), *[None] * len(INVALID_DATES)]


@few_examples
@given(st.lists(st.lists(st.text('a,"\\ é'), min_size=3, max_size=3), min_size=20))
def test_csv_fields_round_trip_through_python_csv_writer(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    parsed = apply(
        spark,
        lambda line: F.transform(split_csv(line), csv_text),
        buffer.getvalue().splitlines(),
    )
    assert parsed == [[field or None for field in record] for record in records]


def test_split_csv_rejects_malformed_quotes_and_preserves_field_count(spark):
    field_counts = {
        '"open,b': None,
        'mid"dle,b': None,
        '"a"x,b': None,
        "a": 1,
        "a,b,": 3,
        '"a,b"': 1,
    }
    assert apply(spark, lambda line: F.array_size(split_csv(line)), field_counts) == [
        *field_counts.values()
    ]


def test_split_csv_does_not_truncate_long_quoted_field(spark):
    line = '"' + 'x"",' * 100_000 + '",b'
    assert apply(spark, lambda text: csv_text(split_csv(text)[0]), [line]) == [
        'x",' * 100_000
    ]


def test_exact_mean_preserves_precision_with_extreme_values(spark):
    df = create_small_dataframe(
        spark, [(LONG_MAX,), (7,), (None,), (LONG_MIN,)], "value BIGINT"
    )
    assert df.agg(exact_mean(F.col("value"))).first()[0] == 2.0


def test_change_pct_avoids_overflow_and_catastrophic_cancellation(spark):
    pairs = [(LONG_MAX, LONG_MIN), (LONG_MAX, LONG_MAX - 1), (0, LONG_MIN), (-50, -100)]
    df = create_small_dataframe(
        spark, [*pairs, (5, 0), (5, None)], "new BIGINT, old BIGINT"
    )
    changes = [change for (change,) in df.select(change_pct(df.new, df.old)).collect()]
    expected = [float(Fraction(new - old, abs(old)) * 100) for new, old in pairs]
    assert changes[:-2] == pytest.approx(expected, rel=1e-12, abs=0)
    assert changes[-2:] == [None, None]


def test_unloadable_body_reports_first_matching_failure_reason(spark):
    # Synthetic error responses, some intentionally malformed.
    expected_failures = {
        '{"Error Message": "Failed", "Information": "Closed"}': (False, "Closed"),
        '{"Information": null, "Error Message": "Failed"}': (False, "Failed"),
        '{"inner": {"annualReports": []}}': (False, "No data"),
        '{"annualReports": null, "Information": "Closed"}': (True, "Malformed"),
        '{"annualReports": [null]}': (True, "Malformed"),
        '{"annualReports": []} trailing': (True, "Malformed"),
        '{"annualReports": []}]': (True, "Malformed"),
        '{"annualReports": []}, {}': (True, "Malformed"),
        '{"annualReports": [],}': (True, "Malformed"),
        '{"annualReports": [{"a": NaN}]}': (True, "Malformed"),
        None: (True, "Malformed"),
    }
    assert apply(spark, bodies.is_loadable, expected_failures) == [False] * len(
        expected_failures
    )
    assert apply(spark, bodies.failure, expected_failures) == list(
        expected_failures.values()
    )


def test_parse_reports_handles_sentinel_injection_duplicate_keys_and_oversized_numbers(
    spark,
):
    # Synthetic response bodies, intentionally corrupted.
    digits = "9" * 1200
    expected_first_reports = {
        '{"annualReports": 5, "annualReports": [{"a": "1"}]}': {"a": "1"},
        '{"annualReports": [{"a": "1"}], "annualReports": 5}': None,
        '{"annualReports": 5, "annualReports": "[{}]"}': None,
        '{"annualReports": [{}]},{"end of text":true}]}': None,
        '{"annualReports": [{"a": "1"}], "end of text": "x"}': {"a": "1"},
        f'{{"annualReports": [{{"a": {digits}, "b": 2, "c": "{digits}"}}]}}': {
            "a": digits[:30],
            "b": "2",
            "c": digits,
        },
    }
    result = apply(
        spark, lambda body: F.get(bodies.parse_reports(body), 0), expected_first_reports
    )
    assert result == list(expected_first_reports.values())


def test_exact_mean_preserves_precision_over_millions_of_rows(spark):
    df = spark.range(6_000_000).select((2**32 - 1 - F.col("id") % 3).alias("value"))
    assert df.coalesce(1).agg(exact_mean(F.col("value"))).first()[0] == 2**32 - 2
