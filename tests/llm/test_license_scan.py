import re
from collections import Counter

import pytest

from rowloom.llm import queries
from rowloom.llm.license_scan import (
    WINDOW_SHINGLES,
    band_count,
    find_licenses,
    licenses_by_document,
)
from rowloom.llm.license_templates import TEMPLATES, Template
from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    count_by_columns,
)


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def reference_licenses(text):
    """Detect licenses by brute force, scoring each template's shingle containment in the full text."""
    text_shingles = shingles(text)
    scores = [
        (t, len(shingles(t.text) & text_shingles) / len(shingles(t.text)))
        for t in TEMPLATES
    ]
    max_by_family = {
        t.family: max(score for other, score in scores if other.family == t.family)
        for t in TEMPLATES
    }
    return {
        t.license: score
        for t, score in scores
        if 0.8 <= score == max_by_family[t.family]
    }


def test_query_matches_brute_force_reference(spark, given_shop, given_documents):
    actual = {
        row.doc_id: row.licenses
        for row in queries.document_licenses(spark, given_shop).collect()
    }
    assert actual == {
        row["doc_id"]: ",".join(sorted(reference_licenses(row["text"])))
        for row in given_documents
    }
    assert any(actual.values())


def test_detects_every_template_at_every_offset(spark):
    cases = [
        (template, prefix_len, suffix_len)
        for template in TEMPLATES
        for prefix_len in range(10)
        for suffix_len in (0, 17)
    ]
    texts = [
        f"{random_text(prefix_len, n)} {t.text.upper()}! {random_text(suffix_len, -n)}"
        for n, (t, prefix_len, suffix_len) in enumerate(cases)
    ]
    actual = count_by_columns(find_licenses(documents(spark, enumerate(texts))), "*")
    assert actual == Counter(
        (n, template.license, 1.0) for n, (template, _, _) in enumerate(cases)
    )


def test_matches_edited_notice_but_not_scattered_or_truncated_notices(spark):
    notice = max((t.text for t in TEMPLATES if t.license == "MIT"), key=len)
    edited = notice.replace("any person", "any natural person")
    scattered = " ".join(
        f"{' '.join(shingle)} {random_text(40, n)}"
        for n, shingle in enumerate(shingles(notice))
    )
    rows = [
        (1, f"{random_text(90_000, 1)} {edited}"),
        (2, scattered),
        (3, notice[: len(notice) // 2]),
    ]
    assert count_by_columns(find_licenses(documents(spark, rows)), "*") == {
        (1, "MIT", reference_licenses(edited)["MIT"]): 1
    }


def test_custom_templates_and_band_size(spark):
    custom_templates = [Template("House", "House", "for use within this house only")]
    docs = documents(
        spark,
        [(None, "Note: For use within this house only."), (2, "All rights reserved")]
        * 2,
    )
    assert count_by_columns(
        find_licenses(docs, custom_templates, band_rows=2), "*"
    ) == {(None, "House", 1.0): 1}
    with pytest.raises(ValueError):
        find_licenses(docs, [Template("Short", "Short", "two words")])


@pytest.mark.parametrize("band_rows", [1, 2])
def test_band_count_bounds_false_negative_rate(band_rows):
    assert (1 - WINDOW_SHINGLES**-band_rows) ** band_count(1e-4, band_rows) <= 1e-4


def test_edge_case_and_empty_inputs_have_no_licenses(odd_docs, no_docs):
    rows = licenses_by_document(odd_docs, find_licenses(odd_docs)).collect()
    assert {row.doc_id: (row.licenses, row.containment) for row in rows} == {
        row[0]: ([], 0) for row in EDGE_CASE_ROWS
    }
    assert licenses_by_document(no_docs, find_licenses(no_docs)).collect() == []
