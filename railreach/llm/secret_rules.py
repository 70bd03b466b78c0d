"""Secret detection rules and a function that applies them to one chunk of texts."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import pyarrow as pa
import pyarrow.compute as pc
import xxhash

FINDINGS_SCHEMA = "array<struct<start: long, end: long, rule_version: long>>"
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct({name: pa.int64() for name in ("start", "end", "rule_version")})
)


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects one kind of secret using leftmost, non-overlapping matches.

    A match is dropped if its last group (or the full match, if there are no groups) is shorter than
    `min_length`. The pattern must behave identically in RE2 and in Python's `re` in ASCII mode.
    """

    kind: str
    pattern: str
    min_length: int = 0

    @property
    def version(self) -> int:
        """A hash of the rule's fields, so any edit produces a new version."""
        return xxhash.xxh3_64_intdigest(repr(astuple(self)).encode()) >> 1

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the (start, end) code point offsets of each full match, with `end` exclusive."""
        pattern = re.compile(self.pattern, re.ASCII)
        for match in pattern.finditer(text):
            if len(match[pattern.groups] or "") >= self.min_length:
                yield match.span()


#: Password and token assignments, cloud access key IDs, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Match a private key through its END line, regardless of indentation, escapes and headers. If the
# END line is missing, match the headers and all the Base64 lines that follow.
_KEY_LABEL_PATTERN = "[A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_UNTIL_KEY_END_PATTERN = f"(?:-{{0,4}}[^-])*-----END {_KEY_LABEL_PATTERN}"
_MARGIN_PATTERN = r"""[ \t"'#*>,]*(?:\+[ \t"']*)?"""
_LINE_BREAK_PATTERN = rf"{_MARGIN_PATTERN}(?:[\r\n]|\\+[rn])"
_KEY_LINE_PATTERN = r"[A-Za-z-]+: [^\r\n\\]*|(?:[A-Za-z0-9+/=]|\\/)+"
_KEY_BODY_PATTERN = rf"(?:(?:{_LINE_BREAK_PATTERN})+{_MARGIN_PATTERN}(?:{_KEY_LINE_PATTERN})| *[A-Za-z0-9+/=]{{16,}})*"

#: Credentials that can be identified by a documented format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        f"-----BEGIN {_KEY_LABEL_PATTERN}(?:{_UNTIL_KEY_END_PATTERN}|{_KEY_BODY_PATTERN})",
    ),
    SecretRule(
        "web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
    ),
    SecretRule("bearer", r"\bBearer [A-Za-z0-9+/_.~=-]{24,}"),
    SecretRule("url_login", r"://[A-Za-z0-9._%+-]+:[A-Za-z0-9._%+!$&*=~-]+@"),
    SecretRule(
        "service_key",
        r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
)

RULES = GENERIC_RULES + FORMAT_RULES


def scan_texts(
    rules: Sequence[SecretRule], texts: pa.Array, versions: pa.ListArray
) -> pa.ListArray:
    """Scan each text with the rules in its `versions` list and return `FINDINGS_SCHEMA` values."""
    findings = [[] for _ in range(len(texts))]
    row_indices = pc.list_parent_indices(versions)
    flat_versions = versions.flatten()
    for rule in rules:
        version = rule.version
        rows_to_scan = row_indices.filter(pc.equal(flat_versions, version))
        # Prefilter with RE2, which rules out most texts in linear time; extract spans from the rest.
        has_match = pc.match_substring_regex(
            texts.take(rows_to_scan).cast(pa.binary()), rule.pattern
        )
        for row in rows_to_scan.filter(has_match).to_pylist():
            findings[row] += [
                (*span, version) for span in rule.spans(texts[row].as_py())
            ]
    return pa.array(findings, _FINDINGS_ARROW_TYPE)
