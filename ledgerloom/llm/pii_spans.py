"""Find potential PII in text: base spans from deterministic rules and lower-precision candidates."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    "account",
    "national_id",
    "birth_date",
    "secret",
    "address",
    "name",
)

_EMAIL_LOCAL = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Anchoring to the start of a digit run finds the same matches in linear time.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Line prefilter: names are the only kind that can match a line with none of these characters.
_TRIGGER = re.compile(r"[0-9@:=(\[]")
# Candidate patterns in descending priority. The first capture group is the span.
_CANDIDATES = [
    (kind, re.compile(pattern))
    for kind, pattern in [
        (
            "email",
            r"(?<!\S)([\w.+-]{1,64} ?[(\[]at[)\]] ?(?:[\w-]+(?:\.| ?[(\[]dot[)\]] ?))+\w+)",
        ),
        (
            "account",
            r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?)\b",
        ),
        ("national_id", r"\b([0-9]{3}-[0-9]{2}-[0-9]{4})\b"),
        (
            "birth_date",
            r"\b([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        ),
        ("secret", r"""[:=] ?["']?((?=[^\s"']{0,200}[0-9])[^\s"'/][^\s"']{5,200})"""),
        (
            "secret",
            r"\b((?=\w{16})(?=[A-Za-z_]*[0-9])(?=[0-9_]*[A-Za-z])[A-Za-z0-9_]{16,200})\b",
        ),
        ("address", r"\b([0-9]{1,5}(?: [A-Z][a-z]+){2,4})\b"),
        ("phone", r"(\(?\b[0-9][0-9 ().-]{5,18}[0-9])\b"),
    ]
]
_CAPITALISED = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+"
_CAPITALISED_RUN = re.compile(
    rf"{_CAPITALISED}(?:(?<=\bMr|\bMs|\bDr)\.)?(?: {_CAPITALISED})+"
)
_SALUTATIONS = re.compile(
    r"(?:(?:Mr|Mrs|Ms|Dr|Dear|Contact|Call|Ask|Herr|Frau|Madame|Señor)\.? )*"
)
_MAX_NAME_WORDS = 3


class Span(NamedTuple):
    """A text span with offsets in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    is_base: bool


def propose_spans(text: str) -> list[Span]:
    """Return all base spans, which may overlap across kinds, then non-overlapping candidates."""
    line_ranges = list(_lines_with_trigger(text))
    spans = [
        span
        for start, end in line_ranges
        for span in _find_base_spans(text, start, end)
    ]
    covered_mask = bytearray(len(text))
    for span in spans:
        covered_mask[span.start : span.end] = b"\1" * (span.end - span.start)
    for kind, start, end in _find_candidates(text, line_ranges):
        if covered_mask.find(1, start, end) < 0:
            covered_mask[start:end] = b"\1" * (end - start)
            spans.append(Span(kind, start, end, False))
    return spans


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in string.digits]


def passes_luhn(digits: list[int]) -> bool:
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + doubled_sum) % 10 == 0


def _lines_with_trigger(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while trigger := _TRIGGER.search(text, end):
        end = text.find("\n", trigger.start())
        end = len(text) if end < 0 else end
        yield text.rfind("\n", 0, trigger.start()) + 1, end


def _find_base_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield each kind's leftmost non-overlapping matches, skipping any that fail validation."""
    # Scan backwards from the @ for the local part; searching from every letter would be quadratic.
    min_start = start
    for domain in _EMAIL_DOMAIN.finditer(text, start, end):
        min_start = max(min_start, text.rfind("@", min_start, domain.start()))
        email_start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL)
        )
        if email_start < domain.start():
            min_start = domain.end()
            yield Span("email", email_start, domain.end(), True)
    for match in _IP.finditer(text, start, end):
        octets = [octet.lstrip("0").zfill(3) for octet in match[0].split(".")]
        if all(len(octet) == 3 and octet <= "255" for octet in octets):
            yield Span("ip", *match.span(), True)
    for match in _CARD.finditer(text, start, end):
        if 13 <= len(digits := extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span(), True)
    for match in _PHONE.finditer(text, start, end):
        if 9 <= len(extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span(), True)


def _find_candidates(
    text: str, line_ranges: list[tuple[int, int]]
) -> Iterator[tuple[str, int, int]]:
    for kind, pattern in _CANDIDATES:
        for start, end in line_ranges:
            for match in pattern.finditer(text, start, end):
                yield kind, *match.span(1)
    for match in _CAPITALISED_RUN.finditer(text):
        start = _SALUTATIONS.match(text, *match.span()).end()
        if text.count(" ", start, match.end()) < _MAX_NAME_WORDS:
            yield "name", start, match.end()
