"""Detect personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, plus signs, digits, URL schemes and
keywords. A parser for each PII type then expands its anchor into a candidate span and validates it.
Parsers never rescan consumed text, valid or not, so spans of the same type do not overlap and the
runtime is linear in the text length.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerpulse.llm.runtime import apply_text_udf
from ledgerpulse.llm.spans import SPANS_SCHEMA, redact_spans


class ParseResult(NamedTuple):
    """The span a parser consumed and whether it is a valid PII match."""

    start: int
    end: int
    valid: bool


# A parser takes the ASCII-lowercased text, the anchor's start and end offsets (`at`, `after`), and
# the lower bound for leftward expansion (`floor`).
Parser = Callable[[str, int, int, int], ParseResult]

_LOCAL_PART_CHARS = frozenset(string.ascii_lowercase + string.digits + "._%+-")
_IPV6_CHARS = frozenset("0123456789abcdef:")
_DOMAIN = re.compile(r"[a-z0-9-]+(?:\.[a-z0-9-]+)+")
_OBFUSCATED_DOMAIN = re.compile(r" ?[a-z0-9-]+(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]+)+")
_DOTTED_QUAD = re.compile(r"[0-9]+((?:\.[0-9]+){3})?")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IPV6_REST = re.compile(r"[0-9a-f:]*")
_URL_CREDENTIALS = re.compile(r"[^\s/:@]++:[^\s/@]++(?=@[a-z0-9\[])")
_ADDRESS_PREFIX = re.compile(r"(?<![\w.,+-])[0-9]{1,5}[a-z]?(?: [^\W\d_]{2,20}){1,3}$")
_MAX_ADDRESS_PREFIX_LENGTH = 70
# Stop words indicate an ordinary phrase, such as "3 cars on the road", rather than a street name.
_STOP_WORDS = frozenset(
    "a an the this that each every my your his her its our their and or of on in at to by for from "
    "with per up down off onto into along across".split()
)
# Optional text between a keyword and its value, as in "account no.: ".
_KEYWORD_SUFFIX = r"(?: ?(?:number|num|no|nr|id)\b)?(?: is)?[ .:#=]{0,4}"


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in string.digits]


def _expand_left(text: str, start: int, floor: int, allowed_chars: frozenset) -> int:
    while start > floor and text[start - 1] in allowed_chars:
        start -= 1
    return start


def _has_word_boundaries(text: str, start: int, end: int) -> bool:
    return not (
        text[max(start - 1, 0) : start].isalnum() or text[end : end + 1].isalnum()
    )


def _parse_email(text: str, at: int, after: int, floor: int) -> ParseResult:
    start = _expand_left(text, at, floor, _LOCAL_PART_CHARS)
    domain = _DOMAIN.match(text, after)
    return (
        ParseResult(start, domain.end(), True)
        if domain and start < at
        else ParseResult(at, after, False)
    )


def _parse_obfuscated_email(text: str, at: int, after: int, floor: int) -> ParseResult:
    local_end = at - text.endswith(" ", floor, at)
    start = _expand_left(text, local_end, floor, _LOCAL_PART_CHARS)
    domain = _OBFUSCATED_DOMAIN.match(text, after)
    return (
        ParseResult(start, domain.end(), True)
        if domain and start < local_end
        else ParseResult(at, after, False)
    )


def _parse_ipv4(text: str, at: int, after: int, floor: int) -> ParseResult:
    match = _DOTTED_QUAD.match(text, at)
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    valid = bool(match[1]) and all(
        (len(octet), octet) <= (3, "255") for octet in octets
    )
    return ParseResult(at, match.end(), valid)


def _parse_card_number(text: str, at: int, after: int, floor: int) -> ParseResult:
    match = _GROUPED_DIGITS.match(text, at)
    digits = _extract_digits(match[0])[::-1] if len(match[0]) >= 14 else []
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return ParseResult(at, match.end(), 14 <= len(digits) <= 19 and luhn_sum % 10 == 0)


def _parse_phone(text: str, at: int, after: int, floor: int) -> ParseResult:
    match = _INTERNATIONAL_PHONE.match(text, at)
    if not match:
        return ParseResult(at, after, False)
    return ParseResult(at, match.end(), 10 <= len(_extract_digits(match[0])) <= 15)


def _parse_ipv6(text: str, at: int, after: int, floor: int) -> ParseResult:
    start = _expand_left(text, at, floor, _IPV6_CHARS)
    end = _IPV6_REST.match(text, after).end()
    address = text[start:end]
    if sum(map(bool, address.split(":"))) < 3 or not _has_word_boundaries(
        text, start, end
    ):
        return ParseResult(start, end, False)
    try:
        return ParseResult(
            start,
            end,
            bool(ipaddress.IPv6Address(address) and _extract_digits(address)),
        )
    except ValueError:
        return ParseResult(start, end, False)


def _parse_url_credentials(text: str, at: int, after: int, floor: int) -> ParseResult:
    match = _URL_CREDENTIALS.match(text, after)
    return (
        ParseResult(after, match.end(), True)
        if match
        else ParseResult(at, after, False)
    )


def _parse_street_address(text: str, at: int, after: int, floor: int) -> ParseResult:
    match = _ADDRESS_PREFIX.search(
        text, max(floor, at - _MAX_ADDRESS_PREFIX_LENGTH), at
    )
    start = match.start() if match else at
    is_street_name = bool(match) and _STOP_WORDS.isdisjoint(match[0].split())
    return ParseResult(
        start, after, is_street_name and _has_word_boundaries(text, start, after)
    )


def _make_keyword_parser(value: str, is_valid: Callable[[str], bool]) -> Parser:
    """Build a parser for an identifier that follows a keyword and matches the regex `value`."""
    pattern = re.compile(rf"{_KEYWORD_SUFFIX}({value})(?![a-z0-9])")

    def parse(text: str, at: int, after: int, floor: int) -> ParseResult:
        match = not text[max(at - 1, 0) : at].isalnum() and pattern.match(text, after)
        return (
            ParseResult(*match.span(1), is_valid(match[1]))
            if match
            else ParseResult(at, after, False)
        )

    return parse


_parse_iban_candidate = _make_keyword_parser(
    r"[a-z]{2}[0-9]{2}(?: ?[a-z0-9]{4}){2,7}(?: ?[a-z0-9]{1,3})?", bool
)


def _parse_iban(text: str, at: int, after: int, floor: int) -> ParseResult:
    """Parse an IBAN, finding its end by checksum since short trailing words resemble IBAN groups."""
    start, end, _ = _parse_iban_candidate(text, at, after, floor)
    while len(iban := text[start:end].replace(" ", "")) >= 15:
        if int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1:
            return ParseResult(start, end, True)
        end = max(start, text.rfind(" ", start, end))
    return ParseResult(at, after, False)


def _is_routing_number(value: str) -> bool:
    return (
        sum(
            weight * digit
            for weight, digit in zip((3, 7, 1) * 3, _extract_digits(value))
        )
        % 10
        == 0
    )


def _is_social_security_number(value: str) -> bool:
    return not re.match(r"000|666|9|...[ -]?00|.*0000$", value)


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


# Maps each PII type to its anchors and parser. Spans with the same start are sorted in this order.
PII_DETECTORS: dict[str, tuple[Sequence[str], Parser]] = {
    "email": (["@"], _parse_email),
    "ip": (string.digits, _parse_ipv4),
    "card": (string.digits, _parse_card_number),
    "phone": (["+"], _parse_phone),
    "spelt_email": (["[at]", "(at)"], _parse_obfuscated_email),
    "ipv6": ([":"], _parse_ipv6),
    "url_login": (["://"], _parse_url_credentials),
    "local_phone": (
        ["tel", "telephone", "phone", "mobile", "fax", "sms:", "callto:"],
        _make_keyword_parser(
            r"\(?[0-9][ ()./0-9-]{5,22}[0-9]", _make_digit_count_validator(7, 15)
        ),
    ),
    "street_address": (
        [" street", " avenue", " road", " boulevard", " lane", " ave", " blvd"],
        _parse_street_address,
    ),
    "iban": (["iban"], _parse_iban),
    "account": (
        ["account", "acct", "a/c"],
        _make_keyword_parser(
            r"[0-9](?:[ -]?[0-9])*+", _make_digit_count_validator(8, 17)
        ),
    ),
    "routing_number": (
        ["routing", "aba"],
        _make_keyword_parser(r"[0-9]{9}", _is_routing_number),
    ),
    "social_security": (
        ["ssn", "social security"],
        _make_keyword_parser(
            r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}", _is_social_security_number
        ),
    ),
    "passport": (["passport"], _make_keyword_parser(r"[a-z]{0,2}[0-9]{6,9}", bool)),
}


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an automaton mapping each anchor to its length and (detector index, parser) pairs."""
    automaton = ahocorasick.Automaton()
    for detector_idx, (anchors, parser) in enumerate(PII_DETECTORS.values()):
        for anchor in anchors:
            _, parsers = automaton.get(anchor, (0, ()))
            automaton.add_word(
                anchor, (len(anchor), (*parsers, (detector_idx, parser)))
            )
    automaton.make_automaton()
    return automaton


def _find_pii_spans(text: str) -> list[tuple[str, int, int]]:
    pii_types = list(PII_DETECTORS)
    cursors = [0] * len(PII_DETECTORS)
    spans = []
    for last_idx, (anchor_length, parsers) in _build_anchor_automaton().iter(text):
        anchor_start = last_idx + 1 - anchor_length
        for detector_idx, parser in parsers:
            if anchor_start >= cursors[detector_idx]:
                start, cursors[detector_idx], valid = parser(
                    text, anchor_start, last_idx + 1, cursors[detector_idx]
                )
                if valid:
                    spans.append((start, detector_idx, cursors[detector_idx]))
    return [
        (pii_types[detector_idx], start, end)
        for start, detector_idx, end in sorted(spans)
    ]


def scan_texts(texts: pa.Array) -> list[list[tuple[str, int, int]]]:
    """Return the PII spans for each text in a batch."""
    return list(map(_find_pii_spans, pc.ascii_lower(texts).to_pylist()))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a `spans` column of all `PII_DETECTORS` matches in `text`, sorted by start and type.

    Spans of different types may overlap. Null or empty text has no spans. Rows are scanned
    independently, regardless of ID or duplicates. An existing `spans` column is overwritten, and
    empty input produces empty output.
    """
    return docs.withColumn("spans", apply_text_udf(scan_texts, SPANS_SCHEMA, "text"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace PII in the `text` column with placeholders such as `[EMAIL]`."""
    return docs.withColumn(
        "text", redact_spans("text", apply_text_udf(scan_texts, SPANS_SCHEMA, "text"))
    )
