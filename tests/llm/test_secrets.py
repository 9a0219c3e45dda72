"""Tests for secret scanning and redaction. All credentials are fake."""

import hashlib
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerpulse.llm.queries import read_table, secret_scan
from ledgerpulse.llm.secret_ledger import SecretLedger
from ledgerpulse.llm.secret_rules import RULES, Rule, apply_rules
from ledgerpulse.sources.workspace import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.llm.test_parking import shuffled_columns
from tests.llm.test_personal_data import listed
from tests.support import SimulatedCrash, collect_by_key, collect_records, sample_folder

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(passw(?:or)?d|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        8,
    ),
    "access": (r"()(AKIA[A-Z0-9]+)", 16),
    "hex": (r"()([0-9a-f]+)", 32),
}
FRAGMENTS = [
    *"=: \"'\nxé😀",
    "token",
    "ſecret",
    "API_key",
    "AKIA",
    "ABC123",
    "0123456789abcdef",
]


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[2]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_secret_spans(text: str) -> list[tuple]:
    [findings] = apply_rules(
        RULES, pa.array([text]), pa.array([[rule.version for rule in RULES]])
    )
    return sorted(
        ((rule.split("@")[0], *span) for rule, *span in findings), key=lambda s: s[1]
    )


@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=40).map("".join))
@settings(deadline=None, max_examples=400)
def test_rules_match_reference_regexes(text):
    assert detect_secret_spans(text) == reference_spans(text)


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        (
            "private_key",
            "-----BEGIN MADE UP PRIVATE KEY-----" + "\nxxxx" * 9 + "-----END KEY-----",
        ),
        ("github_token", "ghp_" + "x" * 36),
        ("slack_token", "xoxb-" + "x" * 12),
        ("stripe_key", "sk_test_" + "x" * 24),
        ("google_key", "AIza" + "x" * 35),
        ("web_token", ".".join(["eyJ" + "x" * 9] * 3)),
        ("bearer", "Bearer " + "x" * 20),
        ("url_password", "://jo:letmein@"),
    ],
)
def test_detects_known_credential_formats(kind, secret):
    assert detect_secret_spans(f"é {secret} é") == [(kind, 2, 2 + len(secret))]


def test_scans_only_new_blobs_and_rule_versions(spark, tmp_path, crash_before_commit):
    def scan(rules: list[Rule], *rows: tuple) -> tuple[dict, Counter]:
        ledger = SecretLedger(
            spark, f"{tmp_path}/ledger", rules, identity=("path", "commit")
        )
        findings_df = ledger.scan(
            create_small_dataframe(spark, rows, "path string, commit int, text string")
        )
        span_kinds = {
            (r["path"], r["commit"]): [s["kind"] for s in r["spans"]]
            for r in collect_records(findings_df)
        }
        entries = collect_records(ledger.entries())
        return span_kinds, Counter(
            (entry["blob"], rule) for entry in entries for rule in entry["rules"]
        )

    pin_rule = Rule("pin", "[0-9]{4}")
    longer_pin_rule = Rule("pin", "[0-9]{6}")
    word_rule = Rule("word", "sesame")
    history = [("a", 1, "1234 sesame"), ("a", 2, "removed"), ("copy", 1, "1234 sesame")]
    span_kinds, scan_counts = scan([pin_rule], *history)
    assert span_kinds == {("a", 1): ["pin"], ("a", 2): [], ("copy", 1): ["pin"]}
    assert scan_counts.total() == 2

    history += [("a", 3, "1234 sesame"), ("b", 1, "123456")]
    crash_before_commit("ledger")
    with pytest.raises(SimulatedCrash):
        scan([pin_rule, word_rule], *history)
    span_kinds, scan_counts = scan([pin_rule, word_rule], *history)
    assert (span_kinds["a", 3], span_kinds["b", 1], scan_counts.total()) == (
        ["pin", "word"],
        ["pin"],
        6,
    )

    span_kinds, scan_counts = scan([longer_pin_rule, word_rule], *history)
    assert (
        span_kinds["a", 3],
        span_kinds["b", 1],
        scan_counts.total(),
        len(scan_counts),
    ) == (["word"], ["pin"], 9, 9)
    assert scan([longer_pin_rule, word_rule], *history) == (span_kinds, scan_counts)


def test_handles_edge_case_rows_and_heavily_duplicated_blob(
    spark, tmp_path, as_if_huge
):
    secret_text = f"é token = '{'ab' * 20}' end"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, secret_text)] * 2,
        *((n, secret_text) for n in range(10, 70)),
    ]
    rows.append((99, "x " * 1_500_000 + secret_text))
    docs = with_clashing_columns(documents(spark, rows), "spans", "blob", "rules")
    ledger = SecretLedger(spark, str(tmp_path))
    assert not collect_records(ledger.scan(documents(spark, [])))
    assert Counter(len(row["spans"]) for row in collect_records(ledger.scan(docs))) == {
        0: 6,
        2: 63,
    }
    redacted_df = ledger.redact(docs)
    assert redacted_df.columns == docs.columns
    expected = [
        (doc_id, text and text.replace(secret_text, "é [ASSIGN]' end"))
        for doc_id, text in rows
    ]
    assert Counter(
        (row["doc_id"], row["text"]) for row in collect_records(redacted_df)
    ) == Counter(expected)


def test_sample_corpus_spans_match_reference(spark):
    texts = collect_by_key(
        read_table(spark, sample_folder(), "documents"), "doc_id", "text"
    )
    for row in collect_records(secret_scan(spark, sample_folder())):
        spans = reference_spans(texts.pop(row["doc_id"]))
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        digest = hashlib.sha256(listed(spans).encode()).hexdigest()
        assert list(row.values())[1:] == [*counts, digest, listed(spans)]
    assert not texts


def test_detects_long_url_password():
    text = f"https://{'u' * 100}:{'x' * 2000}@host"
    rule_versions = pa.array([[rule.version for rule in RULES]])
    [[(version, *span)]] = apply_rules(RULES, pa.array([text]), rule_versions)
    assert version.startswith("url_password") and span == [5, len(text) - 4]


def test_redaction_scans_each_blob_once_without_shuffling_text(
    spark, tmp_path, as_if_huge, capsys
):
    ledger = SecretLedger(spark, str(tmp_path))
    rows = [(1, "token=made-up-token"), (2, "clean")]
    for new_rows, expected_blob_count in (
        ([], 2),
        ([], 2),
        ([(3, "secret: made-up-too")], 3),
    ):
        redacted_df = ledger.redact(documents(spark, rows * 30 + new_rows))
        expected = {1: "[ASSIGN]", 2: "clean"} | {
            doc_id: "[ASSIGN]" for doc_id, _ in new_rows
        }
        assert set(map(tuple, redacted_df.collect())) == set(expected.items())
        assert ledger.entries().count() == expected_blob_count
    assert "text" not in shuffled_columns(redacted_df, capsys)
