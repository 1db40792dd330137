"""Strict parsers for untrusted text. Invalid input yields null."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.evaluation import let

_INTEGER = r"^[+-]?[0-9]+\z"
_PADDED_INTEGER = r"^ *[+-]?[0-9]+ *\z"
_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# One RFC 4180 field. Possessive quantifiers keep the match linear on long lines.
_CSV_FIELD = r'(?:(?:"[^"]*+")++|[^",]*+)'

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# The sentinel key is random so that untrusted input can't forge it.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"
# The JSON parser rejects 1,000-digit numbers. Truncated to 30 digits, they still overflow 64 bits.
_LONG_NUMBER = "([0-9]{30})[0-9]{300,}"
_JSON_STRING = r'("(?:[^"\\]++|\\.)*+"?)'


def is_integer(text: Column, padded: bool = False) -> Column:
    """Check for an optional sign followed by ASCII digits. ``padded`` allows surrounding spaces."""
    return text.rlike(_PADDED_INTEGER if padded else _INTEGER)


def parse_integer(text: Column, padded: bool = False) -> Column:
    """Parse the text as a 64-bit integer; null if invalid or out of range."""
    return F.when(is_integer(text, padded), text.try_cast("bigint"))


def has_date_shape(text: Column) -> Column:
    """Return whether the text matches yyyy-MM-dd. A plain cast would also accept '2024'."""
    return text.rlike(_DATE)


def parse_date(text: Column) -> Column:
    """Parse the text as yyyy-MM-dd; null unless it is a valid calendar date."""
    return F.when(has_date_shape(text), text.try_cast("date"))


def split_csv(line: Column) -> Column:
    """Split one RFC 4180 record into raw fields; null if its quoting is malformed.

    ``from_csv`` repairs malformed quotes and hides the field count, but both need to be validated
    in manually edited files.
    """
    well_formed = line.rlike(rf"^{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z")
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD}),"))
    return F.when(line.contains('"'), F.when(well_formed, fields)).otherwise(
        F.split(line, ",")
    )


def csv_text(field: Column) -> Column:
    """Unquote and unescape a raw CSV field without trimming it; null if it is empty."""
    unquoted = F.substring(field, F.lit(2), F.length(field) - 2)
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"')))
        .otherwise(field)
    )


def json_object(text: Column, fields: str) -> Column:
    """Parse the top-level ``fields`` of exactly one well-formed JSON object into a struct.

    Return null for any other input, or if a field doesn't match its declared type.
    """
    return _parse_strict_json(text, f"STRUCT<{fields}, {_END_SENTINEL}: STRING>")


def json_entries(text: Column) -> Column:
    """Parse exactly one JSON object into a string map, keeping duplicate keys; null if invalid."""
    return _parse_strict_json(text, "MAP<STRING, STRING>")


def _parse_strict_json(text: Column, data_type: str) -> Column:
    """Parse exactly one JSON value as ``data_type``, rejecting trailing content.

    ``from_json`` ignores anything after the first value, so the text is wrapped in an array with
    a sentinel as its second element, which the parser must reach.

    If parsing fails and the text has an oversized number, retry with that number truncated.
    """

    def unwrap(parsed: Column) -> Column:
        items = parsed["items"]
        has_sentinel = (F.size(items) == 2) & F.get(items, 1)[_END_SENTINEL].isNotNull()
        return F.when(parsed["corrupt"].isNull() & has_sentinel, items[0])

    def parse(candidate: Column) -> Column:
        wrapped = F.concat(
            F.lit('{"items":['), candidate, F.lit(f',{{"{_END_SENTINEL}":""}}]}}')
        )
        schema = f"items ARRAY<{data_type} >, corrupt STRING"
        return let(F.from_json(wrapped, schema, _STRICT_JSON), unwrap)

    truncated = F.regexp_replace(text, f"{_JSON_STRING}|{_LONG_NUMBER}", "$1$2")
    return F.coalesce(parse(text), F.when(text.rlike(_LONG_NUMBER), parse(truncated)))
