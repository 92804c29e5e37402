"""Compute exact corpus-wide n-gram counts for each block of documents.

The count tables grow with the corpus, so they are never collected. Documents are stored as blocks
of word ids. Each block pre-aggregates its n-grams and shuffles the partial counts to shards, which
sum them and return the totals. A frequent n-gram therefore adds one entry per block to its shard,
rather than one per occurrence.

The vocabulary also grows with the corpus. Only the most frequent words (the head) are broadcast;
each block resolves the ids of its remaining words through a sharded lookup.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnwatch.llm.tally import KeyCounts, find_key_indices
from cairnwatch.llm.tasks import (
    Batches,
    list_array,
    map_batches,
    map_groups,
    lengths_to_offsets,
)
from cairnwatch.llm.varints import encode_varints, decode_varints
from cairnwatch.llm.words import hash_words
from cairnwatch.sources.workspace import stage

# Word ids start at 1, so that n-grams of different lengths never have the same key.
BOUNDARY, UNKNOWN, FIRST_WORD = 1, 2, 3
NGRAMS_PER_SHARD = 2**20
HEAD_WORDS = 2_000_000
BLOCK_SCHEMA = "doc_ids array<long>, in_target array<boolean>, words binary"


class Block(NamedTuple):
    """Concatenated word ids for a batch of documents, each terminated by ``BOUNDARY``."""

    doc_ids: pa.Array
    words: np.ndarray
    # Per word: its document's index in the block, and whether that document is in the target set.
    owners: np.ndarray
    in_target: np.ndarray

    @classmethod
    def read(cls, row: pa.RecordBatch | pa.Table) -> Self:
        """Decode a block from a single-row batch or table."""
        word_ids, _ = decode_varints(row["words"])
        doc_indices = lengths_to_offsets(word_ids == BOUNDARY)[:-1]
        in_target = row["in_target"][0].values.to_numpy(False)
        return cls(
            row["doc_ids"][0].values, word_ids, doc_indices, in_target[doc_indices]
        )

    def ngrams(self, order: int, radix: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct keys of n-grams of 1 to ``order`` words, and their inverse indices.

        For each n-gram length, the indices identify the key that ends at each word. Documents are
        left-padded with ``BOUNDARY``. N-grams too long to pack into one integer key are hashed.
        """
        is_doc_start = np.roll(self.words == BOUNDARY, 1)
        keys, lagged_ids = [self.words], self.words
        for lag in range(1, order):
            lagged_ids = np.where(is_doc_start, BOUNDARY, np.roll(lagged_ids, 1))
            if radix ** (lag + 1) < 2**63:
                keys.append(keys[-1] + lagged_ids * radix**lag)
            else:
                keys.append(_pair_hashes(keys[-1], lagged_ids))
        return np.unique(np.stack(keys), return_inverse=True)


@dataclass(frozen=True)
class EncodedCorpus:
    """Staged ``blocks`` of word ids below ``radix``. The ids are not necessarily contiguous."""

    blocks: DataFrame
    radix: int
    # Includes ``BOUNDARY`` and ``UNKNOWN``.
    vocabulary_size: int
    # Token counts for the target set and the full corpus.
    sizes: tuple[int, int]

    def ngram_totals(
        self, order: int, ngrams_per_shard: int = NGRAMS_PER_SHARD
    ) -> DataFrame:
        """Return corpus-wide n-gram counts for each ``block``, to be decoded by ``read_totals``."""
        shards = _shard_count(
            self.blocks, self.sizes[1] * (order - 1), ngrams_per_shard
        )
        schema = "block long, shard long, target binary, total binary"
        count_fn = partial(
            _count_block_ngrams, order=order, radix=self.radix, shards=shards
        )
        partial_counts = map_batches(self.blocks, count_fn, f"{schema}, gaps binary")
        return map_groups(
            partial_counts, ["shard"], _sum_shard_counts, schema
        ).withColumn("shards", F.lit(shards))


def encode_corpus(
    texts: DataFrame, min_count: int, head_words: int = HEAD_WORDS
) -> EncodedCorpus:
    """Encode rows of ``doc_id``, ``text`` and ``in_target`` using the target set's vocabulary.

    Every word that occurs at least ``min_count`` times in the target set gets a unique id. At most
    ``head_words`` of them are broadcast.
    """
    vocabulary = _vocabulary(texts.filter("in_target").select("text"), min_count)
    num_words, occurrences = vocabulary.agg(F.count("*"), F.sum("count")).first()
    frequent_words = vocabulary.filter(
        F.col("count") >= (occurrences or 0) / head_words
    ).toArrow()
    head_hashes = frequent_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )["word"].to_numpy()
    head_broadcast = texts.sparkSession.sparkContext.broadcast(head_hashes)
    schema = f"{BLOCK_SCHEMA}, rare array<long>, n_rare long"
    encoded = map_batches(
        texts, lambda batches: _encode(batches, head_broadcast.value), schema
    )
    draft_blocks = stage(encoded.withColumn("block", F.monotonically_increasing_id()))

    blocks = stage(
        _assign_rare_word_ids(draft_blocks, vocabulary, FIRST_WORD + len(head_hashes))
    )
    stats = blocks.agg(F.max("radix"), F.sum("target"), F.sum("total"))
    radix, target_tokens, total_tokens = (value or 0 for value in stats.first())
    return EncodedCorpus(
        blocks, radix, FIRST_WORD - 1 + num_words, (target_tokens, total_tokens)
    )


def read_totals(answers: pa.Table, keys: np.ndarray) -> np.ndarray:
    """Decode the target (row 0) and full-corpus (row 1) counts of a block's distinct ``keys``."""
    answers = answers.sort_by("shard")
    shard_order, _ = _sort_by_shard(keys, answers["shards"][0].as_py())
    totals = np.empty((2, len(keys)), np.int64)
    totals[:, shard_order] = [
        decode_varints(answers[name])[0] for name in ("target", "total")
    ]
    return totals


def _vocabulary(target_texts: DataFrame, min_count: int) -> DataFrame:
    """Return the hash (``word``) and ``count`` of words that occur at least ``min_count`` times."""
    partial_counts = map_batches(target_texts, _count_hashes, "word long, count long")
    counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    return stage(counts.filter(F.col("count") >= min_count))


def _count_hashes(batches: Batches) -> Batches:
    for batch in batches:
        hashes, counts = KeyCounts.of(hash_words(batch["text"])[0])
        yield pa.record_batch({"word": hashes, "count": counts})


def _encode(batches: Batches, head_hashes: np.ndarray) -> Batches:
    """Encode each batch as a block of word ids.

    Words outside ``head_hashes`` get block-local ids from their index in the ``rare`` hash list.
    """
    sort_order = np.argsort(head_hashes)
    sorted_hashes = head_hashes[sort_order]
    head_ids = np.append(sort_order + FIRST_WORD, UNKNOWN)
    for batch in batches:
        hashes, offsets = hash_words(batch["text"])
        encoded_hashes = pa.array(hashes).dictionary_encode()
        distinct_hashes = encoded_hashes.dictionary.to_numpy()
        word_ids = head_ids[find_key_indices(sorted_hashes, distinct_hashes)]
        rare_hashes, rare_indices = np.unique(
            distinct_hashes[word_ids == UNKNOWN], return_inverse=True
        )
        word_ids[word_ids == UNKNOWN] = FIRST_WORD + len(head_hashes) + rare_indices
        word_ids = np.insert(
            word_ids[encoded_hashes.indices.to_numpy()], offsets[1:], BOUNDARY
        )
        block_offsets = lengths_to_offsets([len(batch)])
        doc_columns = {"doc_ids": batch["doc_id"], "in_target": batch["in_target"]}
        block = {
            name: list_array(values, block_offsets)
            for name, values in doc_columns.items()
        }
        block["words"] = encode_varints(word_ids, lengths_to_offsets([len(word_ids)]))
        rare_column = list_array(rare_hashes, lengths_to_offsets([len(rare_hashes)]))
        yield pa.record_batch(
            {**block, "rare": rare_column, "n_rare": [len(rare_hashes)]}
        )


def _assign_rare_word_ids(
    draft_blocks: DataFrame, vocabulary: DataFrame, first_rare: int
) -> DataFrame:
    """Replace block-local word ids (``first_rare`` and above) with global ids."""
    shards = _shard_count(
        draft_blocks,
        draft_blocks.agg(F.sum("n_rare")).first()[0] or 0,
        NGRAMS_PER_SHARD,
    )
    shard_schema = "shard long, hashes array<long>"
    request_fn, shard_fn = (
        partial(function, shards=shards)
        for function in (_build_lookup_requests, _shard_vocabulary)
    )
    requests = map_batches(
        draft_blocks.select("block", "rare"), request_fn, f"block long, {shard_schema}"
    )
    sharded_vocabulary = map_batches(vocabulary.select("word"), shard_fn, shard_schema)
    by_shard = requests.groupBy("shard").cogroup(sharded_vocabulary.groupBy("shard"))
    lookup_fn = partial(_look_up_word_ids, first_rare=first_rare, shards=shards)
    responses = by_shard.applyInArrow(
        lookup_fn, "block long, shard long, numbers binary"
    )
    by_block = (
        draft_blocks.drop("rare", "n_rare")
        .groupBy("block")
        .cogroup(responses.groupBy("block"))
    )
    schema = f"{BLOCK_SCHEMA}, block long, radix long, target long, total long"
    return by_block.applyInArrow(
        partial(_remap_word_ids, first_rare=first_rare), schema
    )


def _build_lookup_requests(batches: Batches, shards: int) -> Batches:
    for row in _iter_rows(batches):
        requests = _range_partition(row["rare"][0].values.to_numpy(), shards)
        yield requests.add_column(0, "block", pa.repeat(row["block"][0], len(requests)))


def _shard_vocabulary(batches: Batches, shards: int) -> Batches:
    return (
        _range_partition(np.sort(batch["word"].to_numpy()), shards) for batch in batches
    )


def _range_partition(hashes: np.ndarray, shards: int) -> pa.RecordBatch:
    """Range-partition ascending hashes into shards, preserving their order."""
    shard_ids, shard_sizes = KeyCounts.of(((hashes >> 32) + 2**31) * shards >> 32)
    return pa.record_batch(
        {
            "shard": shard_ids,
            "hashes": list_array(hashes, lengths_to_offsets(shard_sizes)),
        }
    )


def _look_up_word_ids(
    asked: pa.Table, known: pa.Table, first_rare: int, shards: int
) -> pa.Table:
    """Look up the global ids of the requested hashes in one vocabulary shard.

    Ids are interleaved across shards, so no shard needs to know the size of the others.
    """
    vocabulary_hashes = np.sort(known["hashes"].combine_chunks().flatten().to_numpy())
    requested_hashes = asked["hashes"].combine_chunks()
    ranks = find_key_indices(vocabulary_hashes, requested_hashes.flatten().to_numpy())
    first_id = first_rare + asked["shard"][0].as_py() if len(asked) else first_rare
    word_ids = np.where(
        ranks < len(vocabulary_hashes), first_id + ranks * shards, UNKNOWN
    )
    encoded_ids = encode_varints(
        word_ids, lengths_to_offsets(requested_hashes.value_lengths().to_numpy())
    )
    return pa.table(
        {"block": asked["block"], "shard": asked["shard"], "numbers": encoded_ids}
    )


def _remap_word_ids(draft: pa.Table, answers: pa.Table, first_rare: int) -> pa.Table:
    block = Block.read(draft)
    local_to_global = np.arange(first_rare)
    if len(answers):
        local_to_global = np.append(
            local_to_global, decode_varints(answers.sort_by("shard")["numbers"])[0]
        )
    word_ids = local_to_global[block.words]
    return pa.table(
        {
            "doc_ids": draft["doc_ids"],
            "in_target": draft["in_target"],
            "words": encode_varints(word_ids, lengths_to_offsets([len(word_ids)])),
            "block": draft["block"],
            "radix": [word_ids.max() + 1],
            "target": [block.in_target.sum()],
            "total": [len(word_ids)],
        }
    )


def _count_block_ngrams(
    batches: Batches, order: int, radix: int, shards: int
) -> Batches:
    """Yield one row of partial counts per block and shard, with sorted, delta-encoded keys."""
    for row in _iter_rows(batches):
        block = Block.read(row)
        keys, key_indices = block.ngrams(order, radix)
        shard_order, key_shards = _sort_by_shard(keys, shards)
        shard_ids, shard_sizes = KeyCounts.of(key_shards)
        keys, offsets = keys[shard_order], lengths_to_offsets(shard_sizes)
        deltas = np.diff(keys, prepend=0)
        deltas[offsets[:-1]] = keys[offsets[:-1]]
        counts = {
            name: encode_varints(
                np.bincount(indices.ravel(), minlength=len(keys))[shard_order], offsets
            )
            for name, indices in (
                ("target", key_indices[:, block.in_target]),
                ("total", key_indices),
            )
        }
        id_columns = {
            "block": pa.repeat(row["block"][0], len(shard_ids)),
            "shard": shard_ids.astype(int),
        }
        yield pa.record_batch(
            {**id_columns, **counts, "gaps": encode_varints(deltas, offsets)}
        )


def _sum_shard_counts(sent: pa.Table) -> pa.Table:
    deltas, offsets = decode_varints(sent["gaps"])
    prefix_sums = lengths_to_offsets(deltas)
    keys = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    _, key_indices = np.unique(keys, return_inverse=True)
    totals = {
        name: encode_varints(
            np.bincount(key_indices, decode_varints(sent[name])[0]).astype(np.int64)[
                key_indices
            ],
            offsets,
        )
        for name in ("target", "total")
    }
    return pa.table({"block": sent["block"], "shard": sent["shard"], **totals})


def _shard_count(df: DataFrame, num_entries: int, entries_per_shard: int) -> int:
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(ceil(num_entries / entries_per_shard), shuffle_partitions)


def _pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compute a 63-bit hash of each pair using the SplitMix64 mixing steps."""
    hashes = np.zeros(len(first), np.uint64)
    for part in (first, second):
        hashes += part.astype(np.uint64)
        hashes = (hashes ^ hashes >> 30) * np.uint64(0xBF58476D1CE4E5B9)
        hashes = (hashes ^ hashes >> 27) * np.uint64(0x94D049BB133111EB)
        hashes ^= hashes >> 31
    return (hashes >> 1).astype(np.int64)


def _sort_by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort the keys by shard, and each key's shard id."""
    hashes = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 32
    key_shards = (hashes * shards >> 32).astype(np.min_scalar_type(shards))
    return np.argsort(key_shards, kind="stable"), key_shards


def _iter_rows(batches: Batches) -> Batches:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
