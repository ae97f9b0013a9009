"""License detection tests. The documents and reworded notices are synthetic."""

import textwrap

import pytest

from cardledger.llm.licenses import (
    LicenseTemplate,
    scan_licenses,
    get_standard_templates,
)
from cardledger.llm.queries import license_notices
from tests.llm.corpus import documents, make_edge_case_records, generate_prose
from tests.support import rows

TEMPLATES = get_standard_templates()
MIT_GRANT = next(
    template.text
    for template in TEMPLATES
    if template.text.startswith("Permission is hereby")
)


def run_license_scan(spark, *texts, templates=None):
    return scan_licenses(documents(spark, enumerate(texts)), templates).orderBy(
        "doc_id"
    )


def test_distinguishes_similar_templates_regardless_of_offset_and_line_wrapping(spark):
    wrap_as_comment = textwrap.TextWrapper(50, subsequent_indent=" * ").fill
    cases = [
        (
            template.license,
            "\n".join(
                [
                    generate_prose(offset, offset),
                    wrap_as_comment(template.text),
                    generate_prose(1, 40 * (offset % 2)),
                ]
            ),
        )
        for template in TEMPLATES
        for offset in (0, 3, 13, 30, 61, 122, 255)
    ]
    actual = rows(
        run_license_scan(spark, *(text for _, text in cases)), "licenses needs_review"
    )
    assert actual == [([name], False) for name, _ in cases]


def test_confirms_minor_rewording_but_not_material_changes(spark):
    expected = {
        "This code is RELEASED under the terms of the MIT licence": ("MIT", True),
        MIT_GRANT.replace("and/or sell", "but not sell"): ("MIT", False),
        "It is not licensed under the MIT License.": ("MIT", False),
        "Licensed under the Apache License, Version 1.1": ("Apache-2.0", False),
        "Distributed under the GPLv3.": ("GPL-3.0", True),
    }
    notices = [
        notice for ((notice,),) in rows(run_license_scan(spark, *expected), "notices")
    ]
    assert [(notice["license"], notice["confirmed"]) for notice in notices] == list(
        expected.values()
    )
    assert notices[1]["differences"] == ["-and", "-or", "+but", "+not"]


def test_locates_multiple_notices_in_long_text_and_reports_strictest_terms(spark):
    cc_notice = "Licensed under CC BY-NC 4.0"
    mit_notice = "Released under the MIT License"
    text = f"😀 İ {generate_prose(0, 20_000)} {cc_notice}. {mit_notice}. {mit_notice}."
    ((notices, licenses, terms),) = rows(
        run_license_scan(spark, text), "notices licenses terms"
    )
    assert [text[notice["start"] : notice["end"]] for notice in notices] == [
        cc_notice,
        mit_notice,
        mit_notice,
    ]
    assert (licenses, terms) == (["CC-BY-NC-4.0", "MIT"], "non_commercial")


def test_edge_cases_and_keyword_only_texts_yield_no_notices(spark):
    keyword_texts = [
        "She lost her driving license and reserved a table without permission.",
        "license " * 3_000,
    ]
    result_df = scan_licenses(
        documents(spark, [*make_edge_case_records(), *enumerate(keyword_texts)])
    )
    actual = rows(result_df, "notices licenses terms needs_review")
    assert actual == [([], [], None, False)] * (
        len(make_edge_case_records()) + len(keyword_texts)
    )
    assert rows(run_license_scan(spark)) == []


def test_custom_templates_require_cue_word(spark):
    custom_template = LicenseTemplate(
        "House", "reserved", "Copyright stays with the house at all times"
    )
    assert rows(
        run_license_scan(spark, custom_template.text, templates=[custom_template]),
        "licenses",
    ) == [(["House"],)]
    with pytest.raises(ValueError, match="cue word"):
        run_license_scan(
            spark, "", templates=[LicenseTemplate("Quiet", "reserved", "hands off")]
        )


def test_query_matches_license_lines_in_sample_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    markers = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "General Public License, version 3",
        "MIT": "MIT License",
    }
    texts = rows(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id text")
    expected = {
        doc_id: ",".join(name for name, marker in markers.items() if marker in text)
        for doc_id, text in texts
    }
    assert dict(rows(license_notices(spark, folder), "doc_id licenses")) == expected
