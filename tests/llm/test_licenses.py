import re

import pytest

from docketry.llm.license_templates import NOTICES, LicenseTemplate
from docketry.llm.licenses import scan_licenses
from docketry.llm.queries import license_findings, read_table
from tests.llm.support import EDGE_CASE_TEXTS, ascii_lower, make_corpus
from tests.support import assert_rows_equal, get_executed_plan

FAMILIES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def reference_license_matches(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    phrases = [(phrase.split(), label) for phrase, label in FAMILIES.items()]
    matches = {
        i: label
        for i in range(len(words))
        for tokens, label in phrases
        if words[i : i + len(tokens)] == tokens
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        doc_id,
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def test_license_families_match_brute_force_without_python_udfs(
    spark, sample, tmp_path
):
    # Synthetic license lines.
    lines = [
        "CC-BY cc_by, MIT\nLICENSE",
        "mit licensed; apache licenſe; cc\u00a0by; MİT license",
        "cc cc by by",
    ]
    rows = read_table(spark, sample, "documents").select("doc_id", "text").collect()
    rows += [
        *EDGE_CASE_TEXTS,
        *enumerate([*lines, EDGE_CASE_TEXTS[3][1] + " Apache License"]),
        (0, lines[0]),
        (None, lines[0]),
    ]
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    findings = license_findings(spark, str(tmp_path))
    assert_rows_equal(
        findings.drop("labels", "score"),
        [reference_license_matches(*row) for row in rows],
    )
    for row in findings.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 < row.score <= 1 if row.labels else row.score == 0
    assert not any(
        marker in get_executed_plan(findings)
        for marker in ("Python", "Arrow", "Pandas")
    )


def test_every_notice_matches_at_correct_word_offset(spark):
    documents = make_corpus(
        spark,
        [
            (i, f"Three words first. {notice.wording}")
            for i, notice in enumerate(NOTICES)
        ],
    )
    for row in scan_licenses(documents, NOTICES).collect():
        assert (
            3,
            row.doc_id,
            NOTICES[row.doc_id].label,
            NOTICES[row.doc_id].confidence,
        ) in row.matches


def test_key_phrases_are_required_and_remaining_text_is_fuzzy_matched(spark):
    # A synthetic license.
    templates = [
        LicenseTemplate(
            "pond", "any [purple heron] may freely wade across this [quiet pond] today"
        )
    ]
    texts = [
        "any purple heron may gladly wade across this quiet pond today",
        "purple heron may freely wade across this quiet pond",
        "any purple stork may freely wade across this quiet pond today",
        "any purple heron may very freely wade across this quiet pond today",
        "one purple heron two three four five six quiet pond seven",
    ]
    findings = scan_licenses(make_corpus(spark, enumerate(texts)), templates).where(
        "score BETWEEN 0.6 AND 0.99"
    )
    assert_rows_equal(
        findings.select("doc_id", "labels", "matches.start"),
        [(0, ["pond"], [0]), (1, ["pond"], [-1])],
    )


def test_accepts_empty_input_and_rejects_template_without_key_phrase(spark):
    assert scan_licenses(make_corpus(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="no key phrase"):
        scan_licenses(make_corpus(spark, []), [LicenseTemplate("vague", "some words")])
