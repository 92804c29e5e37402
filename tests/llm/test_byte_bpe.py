"""Tests that backtracking BPE matches merge-based BPE and that decoding restores the text."""

import random
from base64 import b64encode
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cairnwatch.llm import byte_bpe
from cairnwatch.llm.queries import token_round_trip
from tests.builders import make_df
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import documents, generate_text, read_sample_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's   they'RE\r\n\n  <|endoftext|> 1234567 \x00\x1c\x85\xa0 x",
    "Größe, 山小屋, горы 🏔️👩‍👩‍👧 é",
    "a" * 5000,
    "=-" * 3000,
    generate_text(40_000, seed=1),
]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.read_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return byte_bpe.PieceEncoder(vocabulary)


@pytest.fixture(scope="module")
def merging(vocabulary):
    return make_reference_encoder(vocabulary, byte_bpe.SPLIT_PATTERN)


@pytest.fixture(scope="module")
def merging_whole(vocabulary):
    return make_reference_encoder(vocabulary, "(?s).+")


def make_reference_encoder(vocabulary, pattern):
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def encode_to_ids(encoder, piece):
    return np.frombuffer(encoder.encode_piece(piece), np.int32).tolist()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(piece=st.text() | st.text("aeinst é.-0"))
def test_encode_piece_matches_reference_encoder(encoder, merging_whole, piece):
    assert encode_to_ids(encoder, piece) == merging_whole(piece)


def test_backtracks_when_longest_match_is_unreachable_by_merges():
    vocabulary = (
        *(bytes([byte]) for byte in range(256)),
        b"bc",
        b"ab",
        b"cd",
        b"aa",
        b"aaaa",
    )
    encoder = byte_bpe.PieceEncoder(vocabulary)
    reference = make_reference_encoder(vocabulary, ".+")
    assert [vocabulary[i] for i in encode_to_ids(encoder, "abcd")] == [
        b"a",
        b"bc",
        b"d",
    ]
    for seed in range(200):
        piece = "".join(random.Random(seed).choices("aabcd", k=30))
        assert encode_to_ids(encoder, piece) == reference(piece)


def test_bounded_cache_returns_correct_values_within_size_limit():
    cache = byte_bpe.BoundedCache(lambda x: 2 * x, size=4)
    assert [cache[n % 9] for n in range(30)] == [2 * (n % 9) for n in range(30)]
    assert len(cache) <= 4


def test_caches_only_short_pieces(encoder):
    assert encoder.encode_piece(" glacier") is encoder.encode_piece(" glacier")
    first, second = (encoder.encode_piece("glacier" * 100) for _ in range(2))
    assert first == second
    assert first is not second


def test_encodes_large_piece_in_linear_time(vocabulary, encoder):
    piece = "".join(random.Random(0).choices("ab", k=300_000))
    assert (
        b"".join(vocabulary[i] for i in encode_to_ids(encoder, piece)) == piece.encode()
    )


def test_round_trips_edge_case_and_duplicate_texts(spark, vocabulary, merging):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    two_step_df = byte_bpe.decode(byte_bpe.encode(docs_df, vocabulary), vocabulary)
    result_df = two_step_df.union(
        byte_bpe.encode_and_decode(docs_df.union(docs_df), vocabulary)
    )
    expected = [
        (n, merging(text or ""), (text or "").encode())
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert sorted(collect_rows(result_df, "doc_id", "token_ids", "decoded")) == sorted(
        3 * expected
    )


def test_unknown_and_missing_ids_decode_to_null(spark, vocabulary):
    rows = [
        (0, [64, 65]),
        (1, None),
        (2, [64, None]),
        (3, [len(vocabulary)]),
        (4, [-1]),
        (5, []),
    ]
    decoded_df = byte_bpe.decode(
        make_df(spark, "n int, token_ids array<int>", rows), vocabulary
    )
    expected = [(0, b"ab"), (1, None), (2, None), (3, None), (4, None), (5, b"")]
    assert_rows(decoded_df.select("n", "decoded"), expected)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert_rows(
        byte_bpe.decode(byte_bpe.encode(documents(spark, []), vocabulary), vocabulary),
        [],
    )


def test_rejects_rank_file_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_bytes(b64encode(b"a") + b" 0\n")
    with pytest.raises(ValueError, match="every byte"):
        byte_bpe.read_vocabulary(tmp_path / "ranks")


def test_token_round_trip_hashes_every_document(spark, tiny_dir, merging):
    def build_expected_row(doc):
        token_ids = merging(doc["text"])
        texts = (" ".join(map(str, token_ids)), doc["text"])
        return (
            doc["doc_id"],
            len(token_ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    assert_rows(
        token_round_trip(spark, tiny_dir),
        map(build_expected_row, read_sample_rows(tiny_dir, "documents")),
    )
