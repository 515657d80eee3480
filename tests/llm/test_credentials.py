"""Tests for secret scanning and redaction. All credentials, users and hosts are fake."""

import random
import re

import pytest

from reeltally.llm.credentials import REDACTION_MASK, redact_secrets, scan_secrets
from tests.llm.corpora import to_multiset, create_docs_df, build_edge_case_rows

FAKE_AWS_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_BASE64_SECRET = "madeUp0+" * 5
FAKE_HEX_SECRET = "0123abcd" * 3


def collect_detected_credentials(spark, texts):
    rows = (
        scan_secrets(create_docs_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(span.kind, text[span.start : span.end]) for span in row.spans]
        for text, row in zip(texts, rows)
    ]


def test_high_confidence_spans_match_reference_regexes(spark):
    reference_patterns = {
        "assign": (
            r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        "access": (r"(AKIA[A-Z0-9]+)", 20),
        "hex": (r"([0-9a-f]+)", 24),
    }
    fragments = [
        "Token",
        "toKen",
        "API_KEY",
        "passwd",
        "=",
        ":",
        " ",
        '"',
        "\n",
        "😀",
        "ab1",
        "AKIA",
        FAKE_AWS_ACCESS_KEY_ID,
        FAKE_HEX_SECRET[1:],
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=40)) for seed in range(400)
    ]
    for row in scan_secrets(create_docs_df(spark, list(enumerate(texts)))).collect():
        expected = [
            (kind, *match.span(1))
            for kind, (pattern, min_length) in reference_patterns.items()
            for match in re.finditer(pattern, texts[row.doc_id], re.ASCII)
            if len(match[1]) >= min_length
        ]
        assert [
            span[:3] for span in row.spans if span.kind in reference_patterns
        ] == sorted(expected, key=lambda span: span[1])


def test_low_confidence_match_requires_nearby_supporting_match_in_same_scope(spark):
    cases = {
        FAKE_BASE64_SECRET: [],
        "user: ann at https://db.example.test": [],
        f"{FAKE_BASE64_SECRET} pwd=abc": [],
        f"{FAKE_AWS_ACCESS_KEY_ID}\n{FAKE_BASE64_SECRET}": [
            ("access", FAKE_AWS_ACCESS_KEY_ID),
            ("opaque", FAKE_BASE64_SECRET),
        ],
        f"{FAKE_BASE64_SECRET}{' ' * 200}{FAKE_AWS_ACCESS_KEY_ID}": [
            ("opaque", FAKE_BASE64_SECRET),
            ("access", FAKE_AWS_ACCESS_KEY_ID),
        ],
        f"{FAKE_BASE64_SECRET}{' ' * 201}{FAKE_AWS_ACCESS_KEY_ID}": [
            ("access", FAKE_AWS_ACCESS_KEY_ID)
        ],
        f"{FAKE_AWS_ACCESS_KEY_ID}\n\n{FAKE_BASE64_SECRET}": [
            ("access", FAKE_AWS_ACCESS_KEY_ID)
        ],
        "[one]\nuser = ann\n[two]\npwd = abc\n": [],
        "Server=db:5432;User Id=ann;Pwd=a!c": [
            ("host", "db:5432"),
            ("account", "ann"),
            ("passcode", "a!c"),
        ],
        "sql://ann:pw@db.test/x": [
            ("url_account", "ann"),
            ("url_password", "pw"),
            ("url_host", "db.test"),
        ],
    }
    assert dict(zip(cases, collect_detected_credentials(spark, list(cases)))) == cases


def test_links_thousands_of_matches_in_one_scope(spark):
    assert collect_detected_credentials(spark, ["user=ann pwd=abc " * 5000]) == [
        [("account", "ann"), ("passcode", "abc")] * 5000
    ]


def test_redaction_merges_overlapping_spans_and_leaves_no_secrets(spark):
    docs_df = create_docs_df(
        spark,
        [
            (
                1,
                f'{FAKE_AWS_ACCESS_KEY_ID} é token = "x{FAKE_HEX_SECRET}y" user=ann.pwd',
            ),
            *build_edge_case_rows(),
        ],
    )
    redacted_df = redact_secrets(docs_df)
    assert to_multiset(redacted_df) == to_multiset(
        create_docs_df(
            spark,
            [
                (
                    1,
                    f'{REDACTION_MASK} é token = "{REDACTION_MASK}" user={REDACTION_MASK}',
                ),
                *build_edge_case_rows(),
            ],
        )
    )
    assert scan_secrets(redacted_df).filter("size(spans) > 0").isEmpty()


@pytest.mark.parametrize("rows", [build_edge_case_rows(), []])
def test_edge_case_rows_have_no_spans(spark, rows):
    assert to_multiset(scan_secrets(create_docs_df(spark, rows))) == to_multiset(
        (doc_id, []) for doc_id, _ in rows
    )
