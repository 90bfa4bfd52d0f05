"""Test licence scanning against a brute-force phrase search."""

import pytest

from hazeline.llm import jobs
from hazeline.llm.licence_templates import NOTICES
from hazeline.llm.licences import scan_licences
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    tokenize_alphanumeric,
    generate_text,
    sort_canonically,
)

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]


def expected_base_result(doc_id, text):
    words = tokenize_alphanumeric(text)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first_start = min(starts, default=None)
    last_start = max(starts, default=None)
    return doc_id, len(words), len(matches), first_start, last_start, labels


def test_finds_base_phrases_at_any_position(documents):
    rows = [
        (1, "CC-BY, cc cc by by; ALL\nrights_reserved"),
        (2, "rights reserved all. General public licence, ccby, cc é by, cc\u00a0by"),
        (3, f"{generate_text(1, 50_000)} general public license"),
        (3, "cc by " * 3_000),
        (None, "all rights reserved"),
        *EDGE_CASE_ROWS,
    ]
    result_df = scan_licences(documents(rows)).select(BASE_COLUMNS)
    assert sort_canonically(result_df.collect()) == sort_canonically(
        expected_base_result(*row) for row in rows
    )


def test_notices_require_key_phrases_and_are_scored_on_remaining_words(documents):
    notice_texts = [
        text.translate({ord("{"): "", ord("}"): "", ord("_"): "4"})
        for _, text in NOTICES
    ]
    other_texts = [
        "distributed with an MIT license",
        "Released under the MIT roof",
        None,
    ]
    results = (
        scan_licences(documents(enumerate(notice_texts + other_texts)))
        .orderBy("doc_id")
        .collect()
    )
    for (label, _), row in zip(NOTICES, results):
        assert label in row.labels.split(",") and row.score == 1
    reworded, no_key_phrase, empty = results[len(NOTICES) :]
    assert reworded.labels == "mit" and 0 < reworded.score < 1
    assert [(match.start, match.end) for match in reworded.matches] == [(3, 5)]
    assert (
        (no_key_phrase.labels, no_key_phrase.score)
        == (empty.labels, empty.score)
        == ("", 0)
    )


def test_empty_table_returns_no_licences(documents):
    assert scan_licences(documents([])).collect() == []


def test_rejects_template_without_key_phrase(documents):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licences(documents([]), notices=[("vague", "some words")])


def test_licence_report_finds_base_phrases_and_preserves_their_labels(
    spark, medium_dir
):
    rows = jobs.read(spark, medium_dir, "documents").select("doc_id", "text").collect()
    results = jobs.licence_report(spark, medium_dir).collect()
    assert sort_canonically(row[:6] for row in results) == sort_canonically(
        expected_base_result(*row) for row in rows
    )
    for row in results:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
    assert {"mit", "apache-2.0"} <= {row.labels for row in results}
