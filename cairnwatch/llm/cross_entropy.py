"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

A target n-gram model is trained on the target documents and a background model on all documents.
Both use the same vocabulary, order and smoothing. Background counts are scaled to the size of the
target instead of downsampling the corpus. Lower scores indicate greater similarity to the target.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnwatch.llm.ngram_counts import (
    BOUNDARY,
    HEAD_WORDS,
    Block,
    encode_corpus,
    read_totals,
)
from cairnwatch.llm.tasks import sanitized_text

RESULT_SCHEMA = "doc_id long, n_tokens long, target_entropy double, background_entropy double, score double"


def cross_entropy_difference(
    docs: DataFrame,
    in_target: Column,
    order: int = 2,
    prior_weight: float = 100.0,
    min_count: int = 2,
    head_words: int = HEAD_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, both cross-entropies and their difference for each row.

    Text is lowercased and split on whitespace, and an end-of-document token is appended.
    ``target_entropy`` and ``background_entropy`` are in bits per token, and ``score`` is the mean
    per-token target loss minus background loss.

    The vocabulary contains every word that occurs at least ``min_count`` times in the target; all
    others map to a single unknown token. At most ``head_words`` entries are broadcast, which does
    not affect results. Each n-gram order is smoothed towards the next lower order with a
    pseudocount of ``prior_weight``. Scoring is leave-one-out: a row's own n-grams are subtracted
    from the counts, so being in the target gives it no advantage.

    Null or empty text has only the end-of-document token. Duplicate rows are all counted and get
    the same score. A null ``in_target`` is treated as false. If the target is empty, every score
    is 0.
    """
    if order < 2 or prior_weight <= 0 or head_words <= 0:
        raise ValueError(
            "order must be at least 2, and prior_weight and head_words positive."
        )
    target_flag = F.coalesce(in_target, F.lit(False)).alias("in_target")
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text(), target_flag)
    corpus = encode_corpus(texts, min_count, head_words)
    radix = corpus.radix
    vocabulary_size = corpus.vocabulary_size
    sizes = corpus.sizes

    def score_cogroup(block_row: pa.Table, block_totals: pa.Table) -> pa.Table:
        block = Block.read(block_row)
        keys, ngram_indices = block.ngrams(order, radix)
        counts = read_totals(block_totals, keys)
        return _score_block(
            block, counts, ngram_indices, sizes, vocabulary_size, prior_weight
        )

    totals = corpus.ngram_totals(order).groupBy("block")
    return (
        corpus.blocks.groupBy("block")
        .cogroup(totals)
        .applyInArrow(score_cogroup, RESULT_SCHEMA)
    )


def _score_block(
    block: Block,
    counts: np.ndarray,
    ngram_indices: np.ndarray,
    corpus_sizes: tuple[int, int],
    vocabulary_size: int,
    prior_weight: float,
) -> pa.Table:
    # Per order: the index into counts of the n-gram ending at each token, and its term frequency.
    by_order = [
        (indices, _term_frequencies(block.owners, indices)) for indices in ngram_indices
    ]
    # A block ends with a boundary token, which occurs once per document.
    n_tokens = np.bincount(block.owners)
    n_documents = counts[:, ngram_indices[0, -1]]
    is_doc_start = np.roll(block.words == BOUNDARY, 1)

    def compute_losses(model: int, is_counted: np.ndarray | bool) -> np.ndarray:
        scale = corpus_sizes[0] / max(corpus_sizes[model], 1)
        n_other_docs = n_documents[model] - is_counted
        context = corpus_sizes[model] - n_tokens[block.owners] * is_counted
        probability = 1 / vocabulary_size
        weight = vocabulary_size
        for indices, term_freqs in by_order:
            freqs = counts[model][indices] - term_freqs * is_counted
            probability = (scale * freqs + weight * probability) / (
                scale * context + weight
            )
            context = np.where(is_doc_start, n_other_docs, np.roll(freqs, 1))
            weight = prior_weight
        return -np.log2(probability)

    target_loss = compute_losses(0, block.in_target)
    background_loss = compute_losses(1, True)
    per_token = {
        "target_entropy": target_loss,
        "background_entropy": background_loss,
        "score": target_loss - background_loss,
    }
    means = {
        name: np.bincount(block.owners, bits) / n_tokens
        for name, bits in per_token.items()
    }
    return pa.table({"doc_id": block.doc_ids, "n_tokens": n_tokens, **means})


def _term_frequencies(doc_indices: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Count how often each term occurs in its own document."""
    pair_keys = doc_indices * (terms.max() + 1) + terms
    _, inverse, counts = np.unique(pair_keys, return_inverse=True, return_counts=True)
    return counts[inverse]
