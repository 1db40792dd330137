"""Labeling functions that vote on whether a span is PII, and features for the classifier."""

import re
import zlib
from dataclasses import dataclass

from ledgerloom.llm.pii_spans import Span, extract_digits, passes_luhn

YES, ABSTAIN, NO = 1, 0, -1
FEATURE_CELLS = 1 << 14
CONTEXT_CHARACTERS = 40
CONTEXT_WORDS = 3

# Strict validation patterns for each kind of candidate.
STRICT_FORMATS = {
    "email": re.compile(r".*(?:com|org|net|edu|gov|\W[a-z]{2})"),
    "phone": re.compile(
        r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|0\d{1,4}(?:[ .-]\d{2,8}){1,4}"
    ),
    "account": re.compile(r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]){4}(?: ?\d){7,}[A-Z0-9 ]*"),
    "national_id": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}"),
    "secret": re.compile(
        r"[A-Z]{4}[A-Z0-9]{16}|[0-9a-f]{16,64}|(?=.*[a-z])(?=.*[A-Z])\S{8,}"
    ),
}

# Gazetteers: common given and family names, street types, e-mail providers and API key prefixes.
PERSON_NAMES = frozenset(
    """james john robert michael william david richard joseph thomas charles daniel matthew paul
    mary patricia jennifer linda elizabeth barbara susan jessica sarah karen emma olivia alice jane
    hans peter klaus jürgen stefan ursula monika petra jean pierre michel philippe marie nathalie
    isabelle sophie josé juan carlos luis antonio manuel maria maría carmen laura smith johnson
    williams brown jones miller davis wilson taylor müller schmidt schneider fischer weber martin
    bernard dubois durand garcia garcía rodríguez gonzález fernández lópez martínez""".split()
)
STREET_WORDS = frozenset(
    "street avenue road lane drive boulevard court square way rue calle avenida straße".split()
)
MAIL_HOSTS = frozenset("gmail yahoo outlook hotmail icloud protonmail gmx mail".split())
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "sk_live_", "xoxb", "xoxp")
# Words indicating that a capitalised phrase names a thing, place or date rather than a person.
PUBLIC_WORDS = frozenset(
    """license licence public general version university institute company inc ltd bank street
    avenue road new north south east west united states republic the monday tuesday wednesday
    thursday friday saturday sunday january february september october november december""".split()
)

# Context keywords that precede each kind of PII, and those that precede non-PII numbers or codes.
CUES = {
    kind: frozenset(words.split())
    for kind, words in {
        "email": "email mail contact write courriel correo",
        "ip": "ip host address client server",
        "card": "card visa mastercard amex karte carte tarjeta",
        "phone": "phone tel telephone call mobile fax telefon téléphone teléfono",
        "account": "iban account konto compte cuenta",
        "national_id": "ssn social security taxpayer",
        "birth_date": "born birth birthday dob geboren naissance nacimiento",
        "secret": "password passwd pwd token secret key apikey passwort contraseña",
        "address": "address lives living resides ship deliver adresse dirección",
        "name": "mr mrs ms dr dear name signed contact herr frau madame señor",
    }.items()
}
TECHNICAL_CUES = frozenset(
    "version release build commit sha md5 checksum isbn order invoice serial published".split()
)

_WORD = re.compile(r"[^\W_]+")
_CHARACTER_CLASSES = [(re.compile(r"[A-Z]+"), "A"), (re.compile(r"[a-z]+"), "a")]
_CHARACTER_CLASSES += [(re.compile(r"[0-9]+"), "9")]


@dataclass(frozen=True)
class Mention:
    """A span with its text, its lowercased words, and the context words that precede it."""

    span: Span
    value: str
    words: list[str]
    before: list[str]

    @classmethod
    def of(cls, text: str, span: Span) -> "Mention":
        value = text[span.start : span.end]
        context = text[max(span.start - CONTEXT_CHARACTERS, 0) : span.start]
        preceding_words = _WORD.findall(context.lower())[-CONTEXT_WORDS:]
        return cls(span, value, _WORD.findall(value.lower()), preceding_words)

    def votes(self) -> list[int]:
        return [labeler(self) for labeler in LABELERS]

    def features(self) -> list[int]:
        """Return hashed shape, word and context features.

        These let the classifier generalise beyond the labelers' votes.
        """
        shape = self.value[:32]
        for pattern, symbol in _CHARACTER_CLASSES:
            shape = pattern.sub(symbol, shape)
        names = [
            f"base {self.span.is_base}",
            f"shape {shape[:8]}",
            f"classes {sorted(set(shape))}",
            f"length {min(len(self.value), 64) // 4}",
            f"start {self.value[:4]}",
            f"checksum {checksum(self)}",
            f"listed {known_term(self)} {public_term(self)}",
            f"announced {announced(self)} {technical_context(self)}",
            f"form {strict_format(self)} {placeholder(self)}",
            *[f"word {word}" for word in self.words[:4] if word.isalpha()],
            *[f"before {word}" for word in self.before],
        ]
        return [
            zlib.crc32(f"{self.span.kind} {name}".encode()) % FEATURE_CELLS
            for name in names
        ]


def strict_format(mention: Mention) -> int:
    if mention.span.is_base:
        return YES
    if mention.span.kind not in STRICT_FORMATS:
        return ABSTAIN
    return YES if STRICT_FORMATS[mention.span.kind].fullmatch(mention.value) else NO


def checksum(mention: Mention) -> int:
    if mention.span.kind == "card":
        return YES if passes_luhn(extract_digits(mention.value)) else NO
    if mention.span.kind == "account":
        iban = mention.value.replace(" ", "")
        numeric_iban = int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4]))
        return YES if numeric_iban % 97 == 1 else NO
    return ABSTAIN


def placeholder(mention: Mention) -> int:
    is_repetitive = len(set("".join(mention.words))) <= 2
    return (
        NO
        if is_repetitive or len(set(mention.words)) == 1 < len(mention.words)
        else ABSTAIN
    )


def known_term(mention: Mention) -> int:
    match mention.span.kind:
        case "name" if not PERSON_NAMES.isdisjoint(mention.words):
            return YES
        case "name" if len(mention.words) > 1:
            return NO
        case "address":
            return NO if STREET_WORDS.isdisjoint(mention.words) else YES
        case "email" if not MAIL_HOSTS.isdisjoint(mention.words):
            return YES
        case "secret" if mention.value.startswith(KEY_PREFIXES):
            return YES
    return ABSTAIN


def public_term(mention: Mention) -> int:
    is_public = mention.span.kind == "name" and not PUBLIC_WORDS.isdisjoint(
        mention.words
    )
    return NO if is_public else ABSTAIN


def announced(mention: Mention) -> int:
    if not CUES[mention.span.kind].isdisjoint(mention.before):
        return YES
    return NO if mention.span.kind == "birth_date" else ABSTAIN


def technical_context(mention: Mention) -> int:
    return ABSTAIN if TECHNICAL_CUES.isdisjoint(mention.before) else NO


PATTERN_LABELERS = (strict_format, checksum, placeholder)
GAZETTEER_LABELERS = (known_term, public_term)
CONTEXT_LABELERS = (announced, technical_context)
LABELERS = (*PATTERN_LABELERS, *GAZETTEER_LABELERS, *CONTEXT_LABELERS)
