"""Byte-level byte-pair encoding (BPE): a backtracking encoder and a decoder.

A token sequence matches standard BPE output if and only if every adjacent pair is compatible,
meaning that BPE on the pair's bytes alone yields the same two tokens (van Antwerpen and Neubeck,
2024). The encoder therefore picks the longest token compatible with the previous one and
backtracks if there is none. Each position is exhausted at most once, so encoding takes linear time
in the length of the text.
"""

import os
from array import array
from base64 import b64decode
from collections.abc import Callable, Hashable, Sequence
from functools import cached_property
from itertools import islice, pairwise
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnwatch.llm.tasks import (
    list_array,
    lengths_to_offsets,
    sanitized_text,
    with_fields,
)

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern used to train the public rank files. Tokens never cross piece boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PIECE_CACHE_SIZE = 2**18
PAIR_CACHE_SIZE = 2**18
# Longer pieces rarely repeat, and caching them would make memory usage unbounded.
MAX_CACHED_PIECE_LENGTH = 32

Vocabulary = tuple[bytes, ...]


def read_vocabulary(path: str | Path | None = None) -> Vocabulary:
    """Read a rank file's tokens in rank order. The default file is in ``$TOKENIZER_DIR``."""
    rank_file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
    entries = filter(None, map(bytes.split, rank_file.read_bytes().splitlines()))
    tokens = {int(rank): b64decode(token) for token, rank in entries}
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError(f"The ranks in {rank_file} have gaps.")
    if len({token for token in tokens.values() if len(token) == 1}) < 256:
        raise ValueError(f"{rank_file} does not have a token for every byte.")
    return tuple(tokens[rank] for rank in range(len(tokens)))


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``token_ids`` for the full ``text``, encoding each match of ``pattern`` independently.

    Null or empty text produces no tokens, and special tokens are treated as ordinary text. Rows
    are encoded within their partitions, without a shuffle or deduplication.
    """
    codec = BatchCodec(docs_df.sparkSession, vocabulary, pattern)

    def encode_batch(texts: pa.Array) -> Sequence[pa.Array]:
        return [codec.encode(texts)]

    return with_fields(docs_df, encode_batch, sanitized_text(), "token_ids array<int>")


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, which may end mid-character.

    The result is null if the array is null or contains a null or unknown ID.
    """
    codec = BatchCodec(df.sparkSession, vocabulary)

    def decode_batch(token_ids: pa.Array) -> Sequence[pa.Array]:
        return [codec.decode(token_ids)]

    return with_fields(df, decode_batch, F.col("token_ids"), "decoded binary")


def encode_and_decode(
    docs_df: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Apply ``encode`` then ``decode``, using one Python worker per task instead of two."""
    codec = BatchCodec(docs_df.sparkSession, vocabulary, pattern)

    def round_trip_batch(texts: pa.Array) -> Sequence[pa.Array]:
        token_ids = codec.encode(texts)
        return [token_ids, codec.decode(token_ids)]

    return with_fields(
        docs_df,
        round_trip_batch,
        sanitized_text(),
        "token_ids array<int>, decoded binary",
    )


class BatchCodec:
    """Encodes and decodes Arrow batches. Each worker builds its own lookup tables once."""

    def __init__(
        self, spark: SparkSession, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
    ) -> None:
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)
        self._splitter = regex.compile(pattern)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each string as a list of token IDs."""
        pieces = (
            self._splitter.findall(text, concurrent=False) for text in texts.to_pylist()
        )
        packed_rows = [
            b"".join(map(self._encoder.encode_piece, row_pieces))
            for row_pieces in pieces
        ]
        flat_ids = np.frombuffer(b"".join(packed_rows), np.int32)
        return list_array(
            flat_ids,
            lengths_to_offsets([len(row) // flat_ids.itemsize for row in packed_rows]),
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes, or null if any ID is not in the vocabulary."""
        flat_ids = token_ids.values
        in_vocabulary = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_vocabulary, flat_ids, None))
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(token_ids.offsets, tokens), b""
        )
        return pc.if_else(token_ids.is_valid(), decoded, None)

    @cached_property
    def _encoder(self) -> "PieceEncoder":
        return PieceEncoder(self._vocabulary.value)

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(self._vocabulary.value, pa.binary())


class BoundedCache(dict):
    """Memoizes a function using half the memory of an LRU cache.

    When full, it evicts the newer half of its entries, since frequent keys tend to appear early.
    Only keys that satisfy ``should_cache`` are stored; other results are recomputed on each lookup.
    """

    def __init__(
        self, function: Callable, size: int, should_cache: Callable = lambda _: True
    ) -> None:
        self._function = function
        self._size = size
        self._admits = should_cache

    def __missing__(self, key: Hashable):
        if not self._admits(key):
            return self._function(key)
        if len(self) >= self._size:
            oldest_entries = list(islice(self.items(), self._size // 2))
            self.clear()
            self.update(oldest_entries)
        self[key] = result = self._function(key)
        return result


class PieceEncoder:
    """Encodes individual pieces. Bytes are stored as Latin-1 strings for Aho-Corasick matching."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._ranks = {
            token.decode("latin-1"): rank for rank, token in enumerate(vocabulary)
        }
        self._automaton = ahocorasick.Automaton()
        self._shorter = {}
        for token in self._ranks:
            self._automaton.add_word(token, token)
            prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
            self._shorter[token] = next(filter(self._ranks.__contains__, prefixes), "")
        self._automaton.make_automaton()
        self._compatible = BoundedCache(self._survive_merging, PAIR_CACHE_SIZE)
        self.encode_piece = BoundedCache(
            self._packed_ids,
            PIECE_CACHE_SIZE,
            lambda text: len(text) <= MAX_CACHED_PIECE_LENGTH,
        ).__getitem__

    def _packed_ids(self, piece: str) -> bytes:
        """Encode a piece and pack its token IDs as 32-bit integers."""
        tokens = self._backtrack(piece.encode().decode("latin-1"))
        return array("i", [self._ranks[token] for token in tokens]).tobytes()

    def _backtrack(self, piece: str) -> list[str]:
        # The longest untried token at each position; empty once the position is exhausted.
        candidates = [""] * len(piece)
        for end_index, token in self._automaton.iter(piece):
            candidates[end_index + 1 - len(token)] = token

        tokens, position = [], 0
        while position < len(piece):
            token = candidates[position]
            if not token:
                position -= len(tokens.pop())
                continue
            candidates[position] = self._shorter[token]
            if not tokens or self._compatible[tokens[-1], token]:
                tokens.append(token)
                position += len(token)
        return tokens

    def _survive_merging(self, pair: tuple[str, str]) -> bool:
        """Check whether BPE merges on the pair's bytes, lowest rank first, reproduce the pair."""
        parts = list("".join(pair))
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, inf) for left, right in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == inf:
                break
            merge_index = ranks.index(min_rank)
            parts[merge_index : merge_index + 2] = [
                parts[merge_index] + parts[merge_index + 1]
            ]
        return tuple(parts) == pair
