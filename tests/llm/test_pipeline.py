"""Tests that each pipeline stage handles injected test documents and preserves clean ones."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cairnwatch.llm.byte_bpe import read_vocabulary
from cairnwatch.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from cairnwatch.sources.workspace import stage
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import (
    documents,
    replace_random_words,
    read_sample_rows,
    with_clashing_columns,
)

NULL, EMPTY, DIGITS, FOREIGN, COPY, NEAR_COPY, PRIVATE, UNLABELLED, LONG = range(
    10**6, 10**6 + 9
)


@pytest.fixture(scope="module")
def corpus_dir(data_dir, tmp_path_factory):
    """Write the sample corpus with injected test documents and return its directory."""
    docs, output_dir = read_sample_rows(data_dir, "documents"), tmp_path_factory.mktemp(
        "corpus"
    )
    english_texts = [
        doc["text"] for doc in docs if doc["lang"] == "en" and doc["n_chars"] > 1200
    ]
    reversed_texts = [" ".join(text.split()[::-1]) for text in english_texts]
    injected_texts = {
        NULL: None,
        EMPTY: "",
        DIGITS: "12 34 !?",
        FOREIGN: "山の天気は変わりやすい",
        COPY: english_texts[0],
        NEAR_COPY: replace_random_words(english_texts[0], 1, seed=0),
        # The email address is synthetic test data.
        PRIVATE: f"{reversed_texts[1]} anna [at] example [dot] org",
        UNLABELLED: reversed_texts[2],
        LONG: " ".join(reversed_texts[3:100]),
    }
    docs += [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()
    ]
    pq.write_table(
        pa.Table.from_pylist([*docs, docs[-2]]), output_dir / "documents.parquet"
    )
    (output_dir / "labels.parquet").symlink_to(
        Path(data_dir, "labels.parquet").resolve()
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def outputs(spark, corpus_dir):
    """Map each stage name to its input and output rows, both keyed by document ID."""

    def collect_by_id(df):
        return {row["doc_id"]: row for row in df.toArrow().to_pylist()}

    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    stage_results = {}
    for name, transform in corpus_pipeline.STAGES:
        assert docs_df.columns == list(DOCUMENT_COLUMNS)
        input_df = docs_df
        docs_df = stage(transform(spark, with_clashing_columns(docs_df), corpus_dir))
        stage_results[name] = collect_by_id(input_df), collect_by_id(docs_df)
    return stage_results


def test_language_id_drops_only_texts_without_a_known_language(outputs):
    input_docs, output_docs = outputs["language_id"]
    assert input_docs.keys() - output_docs.keys() == {NULL, EMPTY, DIGITS, FOREIGN}
    assert output_docs[UNLABELLED]["lang"] == "en"


def test_near_dedup_keeps_one_document_per_group(outputs):
    input_docs, output_docs = outputs["near_dedup"]
    assert {
        doc_id for doc_id in input_docs.keys() - output_docs.keys() if doc_id >= NULL
    } == {COPY, NEAR_COPY}
    assert (
        len({doc["text"] for doc in output_docs.values()})
        == len(output_docs)
        > 0.8 * len(input_docs)
    )
    assert all(doc == input_docs[doc_id] for doc_id, doc in output_docs.items())


def test_redaction_changes_only_documents_with_pii(outputs):
    input_docs, output_docs = outputs["personal_data"]
    assert output_docs.keys() == input_docs.keys()
    assert output_docs[PRIVATE]["text"].endswith(" [EMAIL]")
    changed_docs = [
        doc for doc_id, doc in output_docs.items() if doc != input_docs[doc_id]
    ]
    assert all(
        "[" in doc["text"] and doc["n_chars"] == len(doc["text"])
        for doc in changed_docs
    )
    assert not [doc for doc in output_docs.values() if "@" in doc["text"]]


def test_mixing_downsamples_low_quality_and_toxic_documents(outputs, corpus_dir):
    input_docs, output_docs = outputs["mixing"]
    labels = [
        label
        for label in read_sample_rows(corpus_dir, "labels")
        if label["doc_id"] in input_docs
    ]

    def retention_rate(quality, toxic):
        ids = {
            x["doc_id"]
            for x in labels
            if (x["quality"], x["toxic"]) == (quality, toxic)
        }
        return len(ids & output_docs.keys()) / len(ids)

    assert retention_rate(1, 0) > 0.95
    assert retention_rate(0, 0) < 0.6
    assert retention_rate(1, 1) < 0.3


def test_end_to_end_run_tokenizes_retained_documents(spark, outputs, corpus_dir):
    (input_docs, _), vocabulary = outputs["byte_bpe"], read_vocabulary()
    encoded = collect_rows(
        corpus_pipeline.run(spark, corpus_dir), "doc_id", "token_ids", "round_trip"
    )
    texts = {
        doc_id: b"".join(vocabulary[n] for n in token_ids).decode()
        for doc_id, token_ids, _ in encoded
    }
    assert texts == {doc_id: doc["text"] for doc_id, doc in input_docs.items()}
    assert all(round_trip for *_, round_trip in encoded)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_no_rows_for_empty_input(spark, corpus_dir, name):
    assert_rows(
        dict(corpus_pipeline.STAGES)[name](spark, documents(spark, []), corpus_dir), []
    )
