"""Tests for detecting plain and obfuscated PII and mapping spans to source text offsets.

All addresses and numbers here, including their obfuscated forms, are synthetic test data.
"""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cairnwatch.llm.personal_data import detect_pii, find_pii_spans
from cairnwatch.llm.queries import personal_data_spans
from tests.comparison import assert_rows
from tests.llm.corpora import documents, read_sample_rows


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(text):
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (
        sum(
            doubled[d] if n % 2 else d for n, d in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}
FRAGMENTS = [
    *"a_@.-+( 019",
    "255",
    "256",
    "b.c",
    "10.0.",
    "4111 1111 ",
    "+49 30 ",
    "one",
    "\u200b",
]


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=30).map("".join))
def test_plain_spans_match_reference_patterns(text):
    assert [
        span[:3] for span in find_pii_spans(text) if not span.disguised
    ] == find_reference_spans(text)


def test_detects_adjacent_matches():
    assert [span[:3] for span in find_pii_spans("a@b.c_d@e.f")] == [
        ("email", 0, 5),
        ("email", 5, 11),
    ]


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "anna [at] example [dot] org"),
        ("email", "Anna dot Berg AT mail dot example DOT com"),
        ("email", "anna(at)example.org"),
        ("email", "anna @ example.org"),
        ("email", "anna at mail2.example.org"),
        ("email", "anna&#64;example&#46;org"),
        ("email", "аnnа@еxample.оrg"),
        ("email", "ａｎｎａ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
        ("email", "ﬁona@\u200bexample\xad.org"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot 17"),
        ("card", "four one one one 1111 1111 one-one-one-one"),
        ("card", "٤١١١ ١١١١ ١١١١ ١١١١"),
        ("phone", "plus one two oh two five five five zero one four three"),
        ("phone", "two oh two, five five five 0143"),
        ("phone", "+vier neun drei null eins zwei drei vier fünf sechs"),
        ("phone", "+1\xa0202‑555–0143"),
    ],
)
def test_obfuscated_pii_maps_to_source_offsets(kind, disguise):
    text = f"İ 🏔 ﬂy\u200b [dot] seven, then {disguise}; nine ½."
    (span,) = find_pii_spans(text)
    assert (span.kind, text[span.start : span.end], span.disguised) == (
        kind,
        disguise,
        True,
    )


@pytest.mark.parametrize(
    "text",
    [
        "We met at noon. Maps are at example.org.",
        "Look at the dot com years, or at that dot over there.",
        "One, two, three, four: version 1.2.3 and 999.1.1.1 and 4111 1111 1111 1112.",
        "Un refuge, un lac, un col. Горы и реки. +1 202, order 2025550143, one",
    ],
)
def test_clean_text_has_no_spans(text):
    assert find_pii_spans(text) == []


@pytest.mark.parametrize(
    "run", ["a", "1", " ", "one ", "a.", "x at ", "+1 (", "[", "\u200b"]
)
def test_long_repetitive_text_is_fully_scanned_in_linear_time(run):
    text = f"{run * 100_000}! anna@example.org 192.0.2.1"
    assert [span.kind for span in find_pii_spans(text)] == ["email", "ip"]


def test_redaction_covers_overlapping_spans_and_preserves_clean_rows(spark):
    texts_and_redactions = [
        (None, None),
        ("", ""),
        ("Nothing ｈｅｒｅ.", "Nothing ｈｅｒｅ."),
        ("To jоhn@example.org or 192.0.2.1.", "To [EMAIL] or [IP]."),
    ]
    docs_df = documents(spark, [text for text, _ in texts_and_redactions])
    result_df = detect_pii(docs_df.union(docs_df))
    assert_rows(result_df.select("text", "redacted"), 2 * texts_and_redactions)
    spans = [("email", 3, 19, True), ("email", 5, 19, False), ("ip", 23, 32, False)]
    assert_rows(result_df.selectExpr("inline(pii_spans)"), 2 * spans)
    assert_rows(detect_pii(documents(spark, [])), [])


def test_query_reports_only_plain_spans(spark, data_dir):
    def build_expected_row(doc):
        spans = find_reference_spans(doc["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        return (
            doc["doc_id"],
            *counts,
            sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    docs = read_sample_rows(data_dir, "documents")
    assert_rows(personal_data_spans(spark, data_dir), map(build_expected_row, docs))
