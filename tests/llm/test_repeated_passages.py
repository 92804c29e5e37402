"""Tests for suffix sorting against ``sorted`` and passage removal against brute force."""

import re
from collections import Counter
from hashlib import sha256
from itertools import compress, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cairnwatch.llm.queries import repeated_passage_removal
from cairnwatch.llm.repeated_passages import remove_repeated_passages
from cairnwatch.llm.segments import split_into_segments
from cairnwatch.llm.suffix_array import SuffixArray
from cairnwatch.llm.tables import SCHEMAS
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_text,
    read_sample_rows,
)

many_examples = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)
repetitive_bytes = st.lists(
    st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab" * 8, b"a" * 15]),
    min_size=1,
    max_size=25,
).map(b"".join)


def brute_force_deduplicate(rows, window):
    contents = [(text or "").encode() for _, text in rows]
    ngrams_by_doc = [
        [raw[i : i + window] for i in range(len(raw) - window + 1)] for raw in contents
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), content, ngrams in zip(rows, contents, ngrams_by_doc, strict=True):
        keep_mask = bytearray(b"\1" * len(content))
        for i, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                keep_mask[i : i + window] = bytes(window)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        yield doc_id, len(content), spans, bytes(compress(content, keep_mask))


@many_examples
@given(repetitive_bytes, st.integers(1, 40), st.sampled_from([0.3, 1.0]))
def test_two_stage_suffix_sort_matches_builtin_sort(content, depth, sample_fraction):
    mask = np.random.default_rng(depth).random(len(content)) < sample_fraction
    suffixes = SuffixArray(np.frombuffer(content, np.uint8), mask, depth)
    prefixes = [content[i : i + depth].ljust(depth, b"\0") for i in suffixes.order]
    assert sorted(suffixes.order) == list(np.flatnonzero(mask))
    assert prefixes == sorted(prefixes)
    assert list(suffixes.common_prefixes()) == [
        len(commonprefix(p)) for p in pairwise(prefixes)
    ]


@many_examples
@given(repetitive_bytes, st.integers(1, 12))
def test_each_window_has_one_segment_and_a_content_defined_anchor(
    content, anchor_length
):
    window, starts, anchors = 12, [], {}
    for segments in split_into_segments(content, window, anchor_length):
        for start, length, anchor, may_repeat in zip(*segments, strict=True):
            offsets = range(start, start + length - window + 1)
            ngrams = {content[i : i + window] for i in offsets}
            assert all(anchors.setdefault(ngram, anchor) == anchor for ngram in ngrams)
            assert may_repeat or len(ngrams) == len(offsets)
            starts += offsets
    assert starts == list(range(len(content) - window + 1))


def test_edge_case_texts_and_window_length_boundary(spark):
    passage, other = (generate_text(200, seed).replace("é", "e") for seed in (1, 2))
    long_text = generate_text(12_000, seed=3)
    texts = [None, "", "short", "short", f"<{passage[:400]}>", f"[{passage[:400]}]"]
    texts += [
        f"<{other[:399]}>",
        f"[{other[:399]}]",
        "x" * 400,
        "y" * 401,
        "zü" * 20_000,
    ]
    # The first two would duplicate the third if matches could cross document boundaries.
    texts += [other[500:750], other[750:1000], other[500:1000]]
    # The match ends mid-character because both accented letters share a leading UTF-8 byte.
    texts += [f"{passage[500:950]}é or {passage[500:950]}è"]
    texts += [long_text, long_text[16_000:17_000], long_text[-500:]]
    expected = list(brute_force_deduplicate(list(enumerate(texts)), 400))
    assert [spans for _, _, spans, _ in expected[5:10]] == [
        [(1, 401)],
        [],
        [],
        [],
        [(0, 401)],
    ]
    assert_rows(remove_repeated_passages(documents(spark, texts)), expected)


@pytest.mark.usefixtures("no_broadcasts")
def test_oversized_anchor_buckets_are_split(spark):
    passage = generate_text(25, seed=4)
    texts = [
        f"{generate_text(8, seed)} {passage} {generate_text(8, -seed)}"
        for seed in range(10, 160)
    ]
    texts += [
        replace_random_words(generate_text(60, seed=5), 3, seed) for seed in range(100)
    ] + [generate_text(30, 6)] * 100
    result_df = remove_repeated_passages(
        documents(spark, texts), window=75, bucket_bytes=1000
    )
    assert_rows(result_df, brute_force_deduplicate(list(enumerate(texts)), 75))


def test_handles_duplicate_rows_duplicate_or_null_ids_and_empty_input(spark):
    first, second, third = (generate_text(20, seed) for seed in (7, 8, 9))
    rows = [(1, first), (1, first), (2, second), (2, third), (None, f"Also {third}")]
    result_df = remove_repeated_passages(
        make_df(spark, SCHEMAS["documents"], rows), window=30
    )
    assert_rows(result_df, brute_force_deduplicate(rows, 30))
    assert_rows(remove_repeated_passages(documents(spark, [])), [])


def test_query_matches_brute_force(spark, tiny_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_sample_rows(tiny_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_deduplicate(rows, 400)
    ]
    assert_rows(repeated_passage_removal(spark, tiny_dir), expected)
