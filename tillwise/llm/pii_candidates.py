"""Candidate span generation and feature extraction for the PII classifier.

Strict generators match well-formed values. Ambiguous generators favour recall: they produce loose,
overlapping matches, most of which are dates, amounts or reference numbers.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "national_id", "iban")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class CandidateGenerator(NamedTuple):
    """A span generator. ``propose`` runs only on texts that match the RE2 prefilter ``hint``."""

    hint: str
    propose: Callable[[str], Iterator[Span]]


_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_AT_WORD_START = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = r"(?: ?[\[({<](?:at|AT|@)[\])}>] ?| (?:at|AT|@) |@)"
_DOT = r"(?: ?[\[({<](?:dot|DOT|\.)[\])}>] ?| (?:dot|DOT) |\.)"
_OBFUSCATED_EMAIL = re.compile(
    rf"(?<![\w.+-])(?=([\w+-]++(?:{_DOT}[\w+-]++){{0,4}}{_AT}[\w-]++(?:{_DOT}[\w-]++){{1,8}}))"
)
_LOOSE_IP = (
    r"[0-9]{1,3}(?:\[?\.\]?[0-9]{1,3}){3}|[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}"
)
_IBAN = r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
_DIGIT_GROUP = re.compile(
    r"\+?(?:\([0-9]++\)(?:[.-]?[0-9]++)*+|[0-9]++(?:[./-][0-9]++)*+)"
)

# Valid digit counts per PII kind, and the maximum number of digit groups in a candidate.
_DIGIT_COUNTS = {
    "card": range(13, 20),
    "phone": range(7, 16),
    "national_id": range(9, 10),
}
_MAX_DIGIT_GROUPS = 6

# Context keywords that precede each PII kind, in English, French, German and Spanish, and keywords
# that precede or follow non-PII numbers.
CUES = {
    "email": "email mail contact write reach courriel correo",
    "ip": "ip address client host login from adresse",
    "card": "card visa mastercard amex credit paid carte karte tarjeta",
    "phone": "phone tel call mobile fax cell téléphone telefon teléfono",
    "national_id": "ssn social security taxpayer",
    "iban": "iban account bank transfer compte konto cuenta",
}
NEGATIVE_CUES = "order invoice isbn version build serial tracking ref sku total id timestamp population"
UNITS = "bytes ms km usd eur users people rows views"
_COMMON_DOMAINS = "com org net edu gov io info uk de fr es".split()

_CUE_SETS = {kind: frozenset(words.split()) for kind, words in CUES.items()}
_COUNTER_SET = frozenset(NEGATIVE_CUES.split())
_UNIT_SET = frozenset(UNITS.split())
_CONTEXT_CHARS = 32
_LETTERS = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile(r"[0-9]+")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the IBAN's mod-97 checksum, which is 1 if the check digits are valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _extract_digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans. Matching is only attempted at the start of a word or the end of the
    previous match, which keeps the search linear on long words."""
    end = 0
    while match := _EMAIL.match(text, end) or _EMAIL_AT_WORD_START.search(text, end):
        end = match.end()
        yield Span("email", *match.span())


def _find_ips(text: str) -> Iterator[Span]:
    for match in _IP.finditer(text):
        octets = (octet.lstrip("0") for octet in match[0].split("."))
        if all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets):
            yield Span("ip", *match.span())


def _find_cards(text: str) -> Iterator[Span]:
    for match in _CARD.finditer(text):
        if 16 <= len(digits := _extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())


def _find_phones(text: str) -> Iterator[Span]:
    matches = _PHONE.finditer(text)
    return (
        Span("phone", *match.span())
        for match in matches
        if 8 <= len(_extract_digits(match[0])) <= 15
    )


def _find_obfuscated_emails(text: str) -> Iterator[Span]:
    return (Span("email", *match.span(1)) for match in _OBFUSCATED_EMAIL.finditer(text))


def _make_regex_generator(kind: str, pattern: str) -> CandidateGenerator:
    def find_spans(text: str) -> Iterator[Span]:
        return (
            Span(kind, *match.span()) for match in re.finditer(pattern, text, re.ASCII)
        )

    return CandidateGenerator(pattern, find_spans)


def _find_numeric_candidates(text: str) -> Iterator[Span]:
    """Yield every contiguous sequence of digit groups, once per PII kind its digit count fits."""
    window: list[tuple[int, int, int]] = []
    for group in _DIGIT_GROUP.finditer(text):
        is_adjacent = window and text[window[-1][1] : group.start()] == " "
        window = window[1 - _MAX_DIGIT_GROUPS :] if is_adjacent else []
        window.append((*group.span(), len(_extract_digits(group[0]))))
        digit_count = 0
        for start, _, group_size in reversed(window):
            digit_count += group_size
            yield from (
                Span(kind, start, group.end())
                for kind, valid_counts in _DIGIT_COUNTS.items()
                if digit_count in valid_counts
            )


STRICT_GENERATORS = (
    CandidateGenerator(r"@[A-Za-z0-9-]", _find_emails),
    CandidateGenerator(r"[0-9](?:\.[0-9]+){3}", _find_ips),
    CandidateGenerator(r"[0-9](?:[ -]?[0-9]){15}", _find_cards),
    CandidateGenerator(r"\+[0-9]", _find_phones),
)
AMBIGUOUS_GENERATORS = (
    CandidateGenerator(rf"{_AT}[^\s.]+{_DOT}\S", _find_obfuscated_emails),
    CandidateGenerator(r"[0-9](?:[ ()+./-]{0,3}[0-9]){6}", _find_numeric_candidates),
    _make_regex_generator("ip", _LOOSE_IP),
    _make_regex_generator("iban", _IBAN),
)


def features(text: str, span: Span) -> list[float]:
    """Build a feature vector from a span's kind, format and surrounding context."""
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    return [
        *(span.kind == kind for kind in KINDS),
        *_format_features(span.kind, text[span.start : span.end]),
        *_context_features(span.kind, before.lower(), after.lower()),
    ]


def _format_features(kind: str, value: str) -> list[float]:
    digits = _extract_digits(value)
    group_sizes = [len(group) for group in _DIGITS.findall(value)] or [0]
    words = _LETTERS.findall(value.lower()) or [""]
    return [
        len(value),
        len(digits),
        len(group_sizes),
        group_sizes[0],
        sum(group_sizes[1:2]),
        group_sizes[-1],
        min(group_sizes),
        max(group_sizes),
        int(digits[:1] or 0),
        *map(value.count, " -./:(+@["),
        kind == "card" and passes_luhn(digits),
        kind == "iban" and iban_remainder(value.replace(" ", "")) == 1,
        kind == "ip" and all(int(part) <= 255 for part in _DIGITS.findall(value)),
        words[-1] in _COMMON_DOMAINS,
        "dot" in words,
        " at " in value,
    ]


def _context_features(kind: str, before: str, after: str) -> list[float]:
    words_before = _LETTERS.findall(before)[-3:]
    words_after = _LETTERS.findall(after)[:1]
    return [
        not _CUE_SETS[kind].isdisjoint(words_before),
        not _COUNTER_SET.isdisjoint(words_before),
        not _UNIT_SET.isdisjoint(words_after),
        "dot" in words_before[-1:],
        before[-1:].isalnum(),
        after[:1].isalnum(),
        before.endswith(("/", "#", "=", "$", "€", "£", "-", ".", ",")),
        before.rstrip(" )")[-1:].isdigit(),
        after.lstrip(" (:.,")[:1].isdigit(),
    ]
