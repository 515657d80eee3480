"""Secret scanning that pairs the components of a credential: identifier, secret and endpoint.

Strong patterns are specific enough to be reported anywhere. Weak matches, such as a username, an address or a
random-looking string, are reported only if a match with a complementary role is nearby in the same scope.
Scopes never span documents, so the interval join runs inside the scan and needs no shuffle.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.arrays import map_text_slices
from reeltally.llm.corpus import select_texts

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
COMPLEMENTARY_ROLES = {
    IDENTIFIER: {SECRET},
    ENDPOINT: {SECRET},
    SECRET: {IDENTIFIER, ENDPOINT},
}

MAX_PAIR_DISTANCE = 200
REDACTION_MASK = "<REDACTED>"
# A scope ends at a blank line or before a section header in a configuration file.
SCOPE_END_PATTERN = re.compile(r"\n(?=[ \t\r]*\n|\[[\w .-]+\][ \t\r]*\n)")

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, linked: boolean, match_start: bigint>>"
ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "linked": pa.bool_(),
            "match_start": pa.int64(),
        }
    )
)


@dataclass(frozen=True)
class CredentialRule:
    """A detection rule. The span is the pattern's only capture group, and is kept if ``accept`` matches at its start.

    Matches are leftmost and non-overlapping. Patterns must behave identically in Python and RE2.
    """

    name: str
    role: str
    pattern: str
    accept: str = ""
    weak: bool = True


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR_PATTERN = r"[A-Za-z0-9+/_.=-]"
CREDENTIAL_RULES = (
    CredentialRule(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}({_VALUE_CHAR_PATTERN}+)",
        ".{6}",
        weak=False,
    ),
    CredentialRule("access", IDENTIFIER, r"(AKIA[A-Z0-9]{16,})", weak=False),
    CredentialRule("hex", SECRET, r"([0-9a-f]{24,})", weak=False),
    CredentialRule(
        "opaque",
        SECRET,
        r"([A-Za-z0-9+/_-]{32,}={0,2})",
        r"(?=.*[a-z])(?=.*[A-Z])(?=.*\d)(?!.*/[a-z]{4,}/)",
    ),
    CredentialRule(
        "passcode",
        SECRET,
        rf"""(?i:password|passwd|passphrase|pwd|(?:secret|access)_?key){_ASSIGNMENT_PATTERN}([^\s"',;<]{{3,}})""",
    ),
    CredentialRule("url_password", SECRET, r"://[\w.%+-]*:([^\s/@<]+)@"),
    CredentialRule(
        "account",
        IDENTIFIER,
        rf"(?i:user(?:_?name|[_ ]?id)?|login|(?:client|account|app)_?id){_ASSIGNMENT_PATTERN}([\w.@+-]+)",
    ),
    CredentialRule("url_account", IDENTIFIER, r"://([\w.%+-]+):[^\s/@]+@"),
    CredentialRule(
        "host",
        ENDPOINT,
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}([\w.-]+(?::\d+|://)?)",
        r"[^/]+$",
    ),
    CredentialRule(
        "url_host", ENDPOINT, r"://(?:[^\s/@]+@)?([\w-]+(?:\.[\w-]+)*(?::\d+)?)"
    ),
)


class CredentialMatch(NamedTuple):
    kind: CredentialRule
    start: int
    end: int
    linked: bool
    match_start: int


def scan_secrets(
    docs: DataFrame,
    max_distance: int = MAX_PAIR_DISTANCE,
    rules: Sequence[CredentialRule] = CREDENTIAL_RULES,
) -> DataFrame:
    """Scan each row for credentials and return ``(doc_id, spans)``. Null, empty or clean text has no spans.

    A span is ``(kind, start, end, linked, match_start)`` in code points, end exclusive, sorted by start and then by
    rule order. It is ``linked`` if a complementary match in the same scope is within ``max_distance`` code points.
    ``start`` is the offset of the value, and ``match_start`` that of the full match, e.g. an assignment's keyword.
    """

    def scan(texts: pa.Array) -> pa.Array:
        spans = [[] for _ in range(len(texts))]
        for row_index, text in _find_candidate_texts(texts, rules):
            spans[row_index] = [
                (match.kind.name, *match[1:])
                for match in _find_reportable_matches(text, rules, max_distance)
            ]
        return pa.array(spans, ARROW_SPANS_TYPE)

    return select_texts(docs).select(
        "doc_id", map_text_slices(scan, SPANS_TYPE, F.col("text")).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    mask: str = REDACTION_MASK,
    max_distance: int = MAX_PAIR_DISTANCE,
    rules: Sequence[CredentialRule] = CREDENTIAL_RULES,
) -> DataFrame:
    """Replace the spans reported by ``scan_secrets`` with ``mask``, merging overlapping or adjacent spans.

    All rows and columns are preserved. Null text and text without spans are left unchanged.
    """

    def redact(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for row_index, text in _find_candidate_texts(texts, rules):
            segments, cursor = [], 0
            for match in _find_reportable_matches(text, rules, max_distance):
                if match.start > cursor or not segments:
                    segments.append(text[cursor : match.start])
                cursor = max(cursor, match.end)
            redacted[row_index] = mask.join([*segments, text[cursor:]])
        return pa.array(redacted, pa.string())

    return docs.withColumn(
        "text", F.coalesce(map_text_slices(redact, "string", F.col("text")), "text")
    )


def _find_candidate_texts(
    texts: pa.Array, rules: Sequence[CredentialRule]
) -> Iterator[tuple[int, str]]:
    """Prefilter in one pass for texts matching a strong rule or any secret rule. Others have nothing to report."""
    pattern = "|".join(
        rule.pattern for rule in rules if rule.role == SECRET or not rule.weak
    )
    for row_index in pc.indices_nonzero(
        pc.match_substring_regex(texts, pattern)
    ).to_pylist():
        yield row_index, texts[row_index].as_buffer().to_pybytes().decode(
            errors="replace"
        )


def _find_reportable_matches(
    text: str, rules: Sequence[CredentialRule], max_distance: int
) -> list[CredentialMatch]:
    matches = [
        CredentialMatch(
            rule, *regex_match.span(1), linked=False, match_start=regex_match.start()
        )
        for rule in rules
        for regex_match in re.finditer(rule.pattern, text, re.ASCII)
        if re.match(rule.accept, regex_match[1], re.ASCII)
    ]
    strong_spans = {
        (match.start, match.end) for match in matches if not match.kind.weak
    }
    matches = [
        match
        for match in matches
        if not match.kind.weak or (match.start, match.end) not in strong_spans
    ]
    matches.sort(key=lambda match: match.start)
    linked_flags = _flag_paired_matches(
        matches,
        [regex_match.start() for regex_match in SCOPE_END_PATTERN.finditer(text)],
        max_distance,
    )
    return [
        match._replace(linked=is_linked)
        for match, is_linked in zip(matches, linked_flags)
        if is_linked or not match.kind.weak
    ]


def _flag_paired_matches(
    matches: list[CredentialMatch], scope_ends: list[int], max_distance: int
) -> list[bool]:
    """Flag matches with a complementary match shortly before or after, using a binary-search interval semi-join."""
    # Shift scopes more than max_distance apart so that matches can't pair across them.
    shifts = np.array(
        [
            bisect_right(scope_ends, match.start) * (max_distance + 1)
            for match in matches
        ],
        np.int64,
    )
    starts = shifts + [match.start for match in matches]
    ends = shifts + [match.end for match in matches]
    linked_flags = np.zeros(len(matches), bool)
    for role, complements in COMPLEMENTARY_ROLES.items():
        has_role = np.array([match.kind.role == role for match in matches], bool)
        is_complement = np.array(
            [match.kind.role in complements for match in matches], bool
        )
        for positions, lower_bounds in (
            (np.sort(ends[is_complement]), starts[has_role] - max_distance),
            (starts[is_complement], ends[has_role]),
        ):
            linked_flags[has_role] |= np.searchsorted(
                positions, lower_bounds
            ) < np.searchsorted(positions, lower_bounds + max_distance, "right")
    return linked_flags.tolist()
