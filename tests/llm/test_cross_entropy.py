"""Tests for cross-entropy difference against brute-force leave-one-out n-gram models."""

from collections import Counter
from math import log2
from statistics import fmean

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cairnwatch.llm.cross_entropy import cross_entropy_difference
from cairnwatch.llm.ngram_counts import HEAD_WORDS
from cairnwatch.llm.queries import target_likeness
from cairnwatch.llm.tasks import lengths_to_offsets
from cairnwatch.llm.varints import encode_varints, decode_varints
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import documents, read_sample_rows, words
from tests.settings import changed_setting

PRIOR_WEIGHT = 3.0


def ngrams(tokens, order):
    """Return the n-grams of length 1 to ``order`` that end at each token."""
    padded = ["<end>"] * (order - 1) + tokens
    ends = range(order, len(padded) + 1)
    return [[tuple(padded[end - n : end]) for n in range(1, order + 1)] for end in ends]


def reference_cross_entropy(tokens, corpus, order, scale, vocabulary_size):
    ngram_counts = Counter(
        ngram for doc in corpus for grams in ngrams(doc, order) for ngram in grams
    )
    context_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())
    losses = []
    for grams in ngrams(tokens, order):
        probability = 1 / vocabulary_size
        weight = vocabulary_size
        for ngram in grams:
            probability = scale * ngram_counts[ngram] + weight * probability
            probability /= scale * context_counts[ngram[:-1]] + weight
            weight = PRIOR_WEIGHT
        losses.append(-log2(probability))
    return fmean(losses)


def brute_force_scores(texts, target_ids, order):
    tokenized = [(text or "").lower().split() for text in texts]
    counts = Counter(word for doc_id in target_ids for word in tokenized[doc_id])
    vocab = {word for word, count in counts.items() if count >= 2}
    docs = [
        [word if word in vocab else "<unknown>" for word in doc] + ["<end>"]
        for doc in tokenized
    ]
    target_fraction = sum(len(docs[doc_id]) for doc_id in target_ids) / sum(
        map(len, docs)
    )
    for doc_id, tokens in enumerate(docs):
        target_entropy, corpus_entropy = (
            reference_cross_entropy(
                tokens,
                [docs[n] for n in ids if n != doc_id],
                order,
                scale,
                len(vocab) + 2,
            )
            for ids, scale in ((target_ids, 1), (range(len(docs)), target_fraction))
        )
        yield doc_id, len(
            tokens
        ), target_entropy, corpus_entropy, target_entropy - corpus_entropy


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1)), min_size=1))
def test_varint_encoding_round_trips(int_lists):
    values = np.array([value for row in int_lists for value in row], np.int64)
    offsets = lengths_to_offsets([len(row) for row in int_lists])
    decoded_values, decoded_offsets = decode_varints(
        encode_varints(values, offsets)[1:]
    )
    assert list(decoded_values) == list(values[offsets[1] :])
    assert list(decoded_offsets) == list(offsets[1:] - offsets[1])


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_leave_one_out_reference(spark, order):
    texts = [
        " ".join(words(60, seed, "ab" if seed % 2 else "bcD")) for seed in range(16)
    ]
    texts += [None, "", "lone", texts[1], "\n".join(words(4000, 99, "abc"))]
    in_target = F.when(F.col("doc_id") < 10, F.col("doc_id") % 2 == 1)
    with changed_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "2"):
        result_df = cross_entropy_difference(
            documents(spark, texts), in_target, order, PRIOR_WEIGHT
        )
    expected = list(brute_force_scores(texts, range(1, 10, 2), order))
    assert_rows(result_df, expected)
    assert [score < 0 for *_, score in expected[10:16]] == [False, True] * 3


def test_word_seen_twice_stays_in_vocabulary_for_large_target(spark):
    texts = ["scree", "talus", "scree", "scree", *["c " * 450_000] * 10]
    result_df = cross_entropy_difference(documents(spark, texts), F.col("doc_id") >= 2)
    # The target has 12 documents and a vocabulary of four: c, scree, <unknown> and <end>.
    p_word, p_end = ((count + 1) / (4_500_014 + 4) for count in (2, 12))
    losses = [
        -log2((2 + 100 * p_word) / (12 + 100)),
        -log2((2 + 100 * p_end) / (2 + 100)),
    ]
    entropies = dict(collect_rows(result_df, "doc_id", "target_entropy"))
    assert entropies[0] == pytest.approx(fmean(losses))
    assert entropies[0] < entropies[1]


@pytest.mark.parametrize(("order", "head_words"), [(2, 1), (3, 40), (12, HEAD_WORDS)])
def test_scores_are_independent_of_head_size_and_key_width(spark, order, head_words):
    ranks = np.random.default_rng(0).zipf(1.2, (12, 80)) % 150
    texts = [
        *(" ".join(f"w{rank}" for rank in row) for row in ranks),
        None,
        "",
        "w1",
        "w1 w1",
    ]
    texts += texts[:2]
    docs_df = documents(spark, texts)
    in_target = F.col("doc_id") < 8
    with changed_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "2"):
        result_df = cross_entropy_difference(
            docs_df, in_target, order, PRIOR_WEIGHT, 2, head_words
        )
    assert_rows(result_df, list(brute_force_scores(texts, range(8), order)))


def test_handles_empty_target_and_empty_corpus(spark):
    result_df = cross_entropy_difference(
        documents(spark, ["a b a", "c " * 500_000]), F.lit(False)
    )
    assert_rows(result_df.select("n_tokens", "score"), [(4, 0.0), (500_001, 0.0)])
    assert_rows(cross_entropy_difference(documents(spark, []), F.lit(True)), [])


def test_clean_documents_score_lower_than_junk(spark, data_dir):
    scores = dict(collect_rows(target_likeness(spark, data_dir), "doc_id", "score"))
    assert len(scores) == len(read_sample_rows(data_dir, "documents"))
    labels = read_sample_rows(data_dir, "labels")
    junk_scores, clean_scores = (
        [scores[x["doc_id"]] for x in labels if x["quality"] == q] for q in (0, 1)
    )
    assert fmean(clean < junk for clean in clean_scores for junk in junk_scores) > 0.75
