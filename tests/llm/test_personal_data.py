"""Tests for PII detection and redaction. All addresses, numbers and accounts are fictitious."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerpulse.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    scan_texts,
)
from ledgerpulse.llm.queries import personal_data, read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import collect_by_key, collect_records, sample_folder


def is_valid_card_number(digits: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return (
        14 <= len(digits) <= 19
        and sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, _: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", lambda _, digits: is_valid_card_number(digits)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 10 <= len(digits) <= 15),
}
FRAGMENTS = [
    *"@@..--++  ()0159aZ_é😀İ٣\n",
    "255",
    "256",
    "1.2.3",
    "x.org",
    "4111 1111 1111 1111",
]


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def listed(spans: list[tuple]) -> str:
    return ",".join(":".join(map(str, span)) for span in spans)


@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=40).map("".join))
@settings(deadline=None, max_examples=1000)
def test_anchor_expansion_matches_reference_regexes(text):
    [spans] = scan_texts(pa.array([text]))
    assert [span for span in spans if span[0] in REFERENCE_RULES] == reference_spans(
        text
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("a@b.c@d.e.", {"email": "a@b.c"}),
        ("😀 999.1.2.3.4 and 010.0.0.0255", {"ip": "010.0.0.0255"}),
        ("+1 (555) 010-0199, 4111-1111-1111-1112", {"phone": "+1 (555) 010-0199"}),
        (
            "write to jo [at] example [dot] org",
            {"spelt_email": "jo [at] example [dot] org"},
        ),
        (
            "from 2001:DB8::8a2e:1 at 12:30:45, std::abc::def",
            {"ipv6": "2001:DB8::8a2e:1"},
        ),
        ("ftp://jo:letmein@host/ and http://host:80/a@b", {"url_login": "jo:letmein"}),
        (f"ftp://jo:{'x' * 200}@host/", {"url_login": f"jo:{'x' * 200}"}),
        ("Tel.: (020) 7946 0018, hotel 12345678", {"local_phone": "(020) 7946 0018"}),
        ("at 12b Old Mill Road, 3 on average", {"street_address": "12b Old Mill Road"}),
        ("IBAN: GB82 WEST 1234 5698 7654 32.", {"iban": "GB82 WEST 1234 5698 7654 32"}),
        ("iban BE68 5390 0754 7034 with me", {"iban": "BE68 5390 0754 7034"}),
        ("IBAN GB83WEST12345698765432", {}),
        ("Account no. 1234-5678 holds 99999999", {"account": "1234-5678"}),
        ("routing 123456780, routing 123456789", {"routing_number": "123456780"}),
        ("SSN 123-45-6789, SSN 666-45-6789", {"social_security": "123-45-6789"}),
        ("passport number X1234567", {"passport": "X1234567"}),
    ],
)
def test_span_boundaries_and_validation(text, expected):
    [spans] = scan_texts(pa.array([text]))
    assert [(kind, text[start:end]) for kind, start, end in spans] == list(
        expected.items()
    )


def test_scans_long_anchor_runs_in_linear_time():
    texts = [fragment * 100_000 for fragment in ("1", "1.", "a@", "+1", ":", "1 ")]
    assert list(map(len, scan_texts(pa.array(texts)))) == [0, 25_000, 0, 0, 0, 0]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "é a@b.c, 1.2.3.4@d.e!")] * 2]
    docs = with_clashing_columns(documents(spark, rows), "spans")
    span_counts = sorted(
        len(row["spans"]) for row in collect_records(find_personal_data(docs))
    )
    assert span_counts == [0] * len(EDGE_CASE_TEXTS) + [3, 3]
    assert (
        collect_by_key(redact_personal_data(docs), "doc_id", "text")[None]
        == "é [EMAIL], [EMAIL]!"
    )
    assert not collect_records(find_personal_data(documents(spark, [])))


def test_sample_corpus_spans_match_reference(spark):
    texts = collect_by_key(
        read_table(spark, sample_folder(), "documents"), "doc_id", "text"
    )
    for row in collect_records(personal_data(spark, sample_folder())):
        spans = reference_spans(texts.pop(row["doc_id"]))
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        digest = hashlib.sha256(listed(spans).encode()).hexdigest()
        assert list(row.values())[1:] == [*counts, digest, listed(spans)]
    assert not texts


def test_street_address_requires_street_name():
    texts = [
        "3 cars on the road",
        "2 miles down this lane",
        "9 km of road, to 12 Old Mill Road",
    ]
    assert scan_texts(pa.array(texts)) == [[], [], [("street_address", 17, 33)]]
