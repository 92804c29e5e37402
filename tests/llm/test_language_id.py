"""Tests for rank-order n-gram profiles: parity with a Python reference and held-out accuracy."""

import re
from collections import Counter
from zlib import crc32

import pytest

from cairnwatch.llm import language_id
from cairnwatch.llm.language_id import identify_language, fit_language_profiles
from cairnwatch.llm.queries import document_languages
from cairnwatch.llm.tables import SCHEMAS
from tests.builders import make_df
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import (
    documents,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
    words,
)

SIZE, DOCUMENT_SIZE = 60, 25


def generate_german_like_text(n_words, seed):
    return " ".join(words(n_words, seed, ("ach", "öst", "sch", "zig", "Ruß", "ne")))


def build_ngram_profile(text, size):
    counts = Counter()
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        padded = f" {word} "
        counts.update(word)
        counts.update(
            padded[i : i + n] for n in (2, 3) for i in range(len(padded) - n + 1)
        )
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def nearest(text, profiles):
    doc_profile = build_ngram_profile(text or "", DOCUMENT_SIZE)
    if not doc_profile:
        return "und", 0.0
    distance, language = min(
        (
            sum(
                abs(profile.index(g) - n) if g in profile else SIZE
                for n, g in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, profile in profiles.items()
    )
    return language, 1 - distance / (SIZE * len(doc_profile))


def make_labelled_documents(spark, *examples):
    rows = [(doc_id, *example) for doc_id, example in enumerate(examples)]
    return with_clashing_columns(make_df(spark, SCHEMAS["documents"], rows))


def test_predictions_and_scores_match_reference(spark):
    default_text = generate_text(300, 1)
    german_text = generate_german_like_text(300, 2)
    examples = [
        (default_text, "soft"),
        (german_text, "hard"),
        (german_text, "twin"),
        (None, "none"),
        ("xyz", None),
    ]
    model = fit_language_profiles(make_labelled_documents(spark, *examples), SIZE)
    assert model.languages == ["hard", "soft", "twin"]

    # The long text switches language late, so truncating it would give the wrong result.
    texts = [
        None,
        "",
        "12 ?!",
        "x",
        "山",
        generate_text(30, 3).upper(),
        generate_german_like_text(30, 4),
    ]
    texts += [
        texts[-1],
        f"{generate_text(12_000, 5)} {generate_german_like_text(40_000, 6)}",
    ]
    profiles = {lang: build_ngram_profile(text, SIZE) for text, lang in examples[:3]}
    result_df = identify_language(documents(spark, texts), model, DOCUMENT_SIZE)
    expected = [(doc_id, *nearest(text, profiles)) for doc_id, text in enumerate(texts)]
    assert_rows(result_df.select("doc_id", "lang_pred", "score"), expected)
    assert [language for _, language, _ in expected[-4:]] == [
        "soft",
        "hard",
        "hard",
        "hard",
    ]


def test_predicts_undetermined_without_training_data(spark):
    empty_model = fit_language_profiles(documents(spark, []))
    result_df = identify_language(documents(spark, ["Some words"]), empty_model)
    assert_rows(result_df.select("lang_pred", "score"), [("und", 0.0)])
    assert_rows(identify_language(documents(spark, []), empty_model), [])


def test_rejects_too_many_distinct_language_labels(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_profiles(
            make_labelled_documents(spark, *(("text", lang) for lang in "abc"))
        )


def test_accuracy_on_held_out_documents(spark, data_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_rows(data_dir, "documents")
    }
    rows = collect_rows(document_languages(spark, data_dir))
    assert sorted(row[:2] for row in rows) == [
        (n, crc32(b"%d" % n) % 4 == 2) for n in labels
    ]
    assert all(0 <= score <= 1 for *_, score in rows)
    correct = [
        language == labels[doc_id] for doc_id, held_out, language, _ in rows if held_out
    ]
    assert sum(correct) >= 0.98 * len(correct)
