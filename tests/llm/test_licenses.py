import textwrap

import pytest

from reeltally.llm import license_texts
from reeltally.llm.licenses import scan_licenses
from tests.llm.corpora import (
    to_multiset,
    create_docs_df,
    build_edge_case_rows,
    generate_text,
)


def collect_license_scan_results(spark, texts, **options):
    return (
        scan_licenses(create_docs_df(spark, list(enumerate(texts))), **options)
        .orderBy("doc_id")
        .collect()
    )


def format_as_comment(text):
    return textwrap.fill(text, 60, initial_indent="   * ", subsequent_indent="   * ")


def test_identifies_each_template_regardless_of_position_or_formatting(spark):
    cases = [
        (license_id, text)
        for seed, (license_id, template) in enumerate(license_texts.TEMPLATES)
        for text in (
            template,
            f"{generate_text(seed, 300)}\n{template.upper()}",
            f"{generate_text(seed, 30)}\n{format_as_comment(template)}\n{generate_text(seed + 1, 300)}",
        )
    ]
    assert [
        row.licenses
        for row in collect_license_scan_results(spark, [text for _, text in cases])
    ] == [[license_id] for license_id, _ in cases]


def test_finding_reports_offsets_and_exact_differences(spark):
    modified_license = (
        license_texts.MIT.strip()
        .replace("free of charge", "for a fee")
        .replace("merge, ", "")
    )
    text = f"😀 {modified_license}\nAll rights reserved."
    mit, all_rights_reserved = collect_license_scan_results(spark, [text])[0].findings
    assert (mit.license, text[mit.start : mit.end + 1]) == ("MIT", modified_license)
    assert mit.differences == [("free of charge", "for a fee"), ("merge", "")]
    assert (
        text[all_rights_reserved.start : all_rights_reserved.end],
        all_rights_reserved.differences,
    ) == ("All rights reserved", [])
    assert mit.saved_bytes > all_rights_reserved.saved_bytes > 0


def test_ignores_mentions_negations_and_other_versions(spark):
    texts = [
        "She lost her driving licence and all her rights.",
        "This file is not licensed under the MIT License.",
        "Licensed under the Apache License, Version 1.1.",
        "Compare the GNU Lesser General Public License, Version 2.1, the GNU Affero General Public License, Version 3.",
        "Shared under the terms of the Mozilla Public License 1.0, or under the terms of the BSD 4-Clause License.",
        license_texts.GNU_HEADER.format(name="General Public", version="1"),
        license_texts.MIT.replace("hereby granted", "hereby not granted"),
    ]
    assert [row.findings for row in collect_license_scan_results(spark, texts)] == [
        []
    ] * len(texts)


def test_negation_scope_ends_at_sentence_boundary(spark):
    cases = {
        "Creo que no.\nAll rights reserved.": ["LicenseRef-All-Rights-Reserved"],
        "Why not? Released under the MIT License.": ["MIT"],
        "Tested: no\nReleased under the MIT License.": ["MIT"],
        "now or never\n\nreleased under the MIT License": ["MIT"],
        "# This file is not\n# licensed under the MIT License.": [],
        "THIS FILE IS NOT\nLICENSED UNDER THE MIT LICENSE.": [],
        "Sorry. Not under the MIT License.": [],
    }
    assert [row.licenses for row in collect_license_scan_results(spark, cases)] == list(
        cases.values()
    )


def test_identifies_full_license_by_its_header(spark):
    headers = {
        "Apache-2.0": "  Apache License\n  Version 2.0, January 2004\n https://www.apache.org/licenses/\n\n TERMS AND",
        "LGPL-3.0": "    GNU LESSER GENERAL PUBLIC LICENSE\n        Version 3, 29 June 2007\n\n Copyright (C) 2007",
    }
    assert [
        row.licenses for row in collect_license_scan_results(spark, headers.values())
    ] == [[license_id] for license_id in headers]


def test_comparison_covers_full_license_text(spark):
    license_ids_by_template = {
        template: license_id for license_id, template in license_texts.TEMPLATES
    }
    full_licenses = [
        (license_ids_by_template[prefix], full_text.split())
        for prefix, full_text in license_texts.FULL_TEXTS.items()
    ]
    # The inserted words are synthetic.
    for inserted_words, differences in [
        ([], []),
        (["on", "tuesdays"], [("", "on tuesdays")]),
    ]:
        texts = [
            " ".join([*words[:-6], *inserted_words, *words[-6:]])
            for _, words in full_licenses
        ]
        rows = collect_license_scan_results(
            spark, [f"{text}\n{generate_text(0, 50)}" for text in texts]
        )
        actual = [
            (row.findings[0].license, row.findings[0].end, row.findings[0].differences)
            for row in rows
        ]
        assert actual == [
            (license_id, len(text.rstrip(".!/>]")), differences)
            for (license_id, _), text in zip(full_licenses, texts)
        ]


def test_extra_clause_changes_license_or_is_reported_as_difference(spark):
    mit = license_texts.MIT
    disclaimer = license_texts.MIT_DISCLAIMER
    bsd_4_clause = license_texts.FULL_TEXTS[
        license_texts.BSD_TWO_CLAUSES + license_texts.BSD_ADVERTISING_CLAUSE
    ]
    # The resale restriction is synthetic.
    cases = {
        f"{mit}The Software shall be used for Good, not Evil.{disclaimer}": [
            ("JSON", [])
        ],
        f"{mit}Resale is not allowed.{disclaimer}": [
            ("MIT", [("", "resale is not allowed")])
        ],
        bsd_4_clause: [("BSD-4-Clause", [])],
        mit
        + bsd_4_clause
        + mit
        + disclaimer: [("MIT", []), ("BSD-4-Clause", []), ("MIT", [])],
    }
    actual = [
        [(finding.license, finding.differences) for finding in row.findings]
        for row in collect_license_scan_results(spark, cases)
    ]
    assert actual == list(cases.values())


def test_detects_each_notice_in_long_text_exactly_once(spark):
    text = "".join(
        f"{generate_text(seed, seed % 30)} Released under the MIT Licence.\n"
        for seed in range(400)
    )
    assert [
        finding.license
        for finding in collect_license_scan_results(spark, [text])[0].findings
    ] == ["MIT"] * 400


def test_custom_templates_require_cue_keyword(spark):
    templates = [("House", "Members of the club may share this recipe")]
    with pytest.raises(ValueError, match="cue"):
        collect_license_scan_results(spark, [], templates=templates)
    assert collect_license_scan_results(
        spark, [templates[0][1]], templates=templates, cues="recipe"
    )[0].licenses == ["House"]


@pytest.mark.parametrize("rows", [build_edge_case_rows(), []])
def test_edge_case_rows_have_no_findings(spark, rows):
    assert to_multiset(scan_licenses(create_docs_df(spark, rows))) == to_multiset(
        (doc_id, [], []) for doc_id, _ in rows
    )
