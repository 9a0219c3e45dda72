"""Secret detection rules. Each rule's version is derived from its definition."""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Rule:
    """Finds leftmost, non-overlapping `pattern` matches whose `group` is at least `min_length` long.

    The pattern must behave identically in RE2, which prefilters texts, and Python's `re` in ASCII
    mode, which extracts spans. Lookarounds and backreferences are not supported.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """The rule's kind and a hash of its definition, so any change produces a new version."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each full match."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if match.end(self.group) - match.start(self.group) >= self.min_length:
                yield match.span()


# Matches secret assignments and the published formats of common credentials.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]{32,}(?:-----END [A-Z ]+-----)?",
    ),
    Rule("github_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"\b[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    Rule("google_key", r"\bAIza[\w-]{35}"),
    Rule("web_token", r"\beyJ[\w-]{8,1000}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"\bBearer [\w.~+/-]{20,}=*"),
    Rule("url_password", r"://[^\s/:@]+:[^\s/@]{4,}@"),
)


def apply_rules(
    rules: Sequence[Rule], texts: pa.Array, wanted: pa.Array
) -> list[list[tuple]]:
    """Return each text's (rule version, start, end) findings for its rule versions in `wanted`."""
    findings: list[list[tuple]] = [[] for _ in range(len(texts))]
    versions = wanted.flatten()
    row_indices = pc.list_parent_indices(wanted)
    for rule in rules:
        candidate_indices = row_indices.filter(pc.equal(versions, rule.version))
        matched_indices = candidate_indices.filter(
            pc.match_substring_regex(texts.take(candidate_indices), rule.pattern)
        )
        for row_idx in np.asarray(matched_indices):
            findings[row_idx] += [
                (rule.version, *span) for span in rule.spans(texts[row_idx].as_py())
            ]
    return findings
