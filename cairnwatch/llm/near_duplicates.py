"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute all signatures in one pass and deduplicate documents with identical shingle sets.
2. Generate candidate pairs with an LSH forest and verify them against the full shingle sets.
3. Run an exact search in crowded regions that still span multiple connected components.

Texts are read again only for documents that share a region with another document.
"""

from collections.abc import Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cairnwatch.llm.crowded_regions import find_cross_group_edges
from cairnwatch.llm.linked_groups import EDGE_SCHEMA, find_min_reachable_ids
from cairnwatch.llm.lsh_forest import (
    find_candidate_pairs,
    compute_forest_positions,
    find_region_collisions,
    required_tree_count,
)
from cairnwatch.llm.shingles import are_similar, build_shingle_sets
from cairnwatch.llm.tasks import (
    Batches,
    list_array,
    map_batches,
    sanitized_text,
    with_fields,
)
from cairnwatch.operators.joins import lookup_join, salted_join
from cairnwatch.sources.workspace import stage

SIGNATURE_SCHEMA = (
    "n_shingles long, digest binary, regions array<long>, paths array<long>"
)


def find_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    miss_probability: float = 1e-7,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Two documents match if their sets of ``width``-word shingles have a similarity of at least
    ``threshold``. Each connected component is identified by its smallest id, and that document is
    kept. Every match is verified, and a pair exactly at the threshold is missed with probability
    ``miss_probability``.

    A text shorter than ``width`` words has one shingle. Rows with a null id, null text or no words
    match nothing and are kept. Rows with the same id are treated as the same document.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1."
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text())
    signature_fn = partial(
        _compute_signatures,
        width=width,
        trees=required_tree_count(threshold, miss_probability),
    )
    signatures = stage(
        with_fields(texts, signature_fn, F.col("text"), SIGNATURE_SCHEMA).drop("text")
    )

    is_eligible = F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
    position_aggs = [F.first(name).alias(name) for name in ("regions", "paths")]
    by_digest = signatures.filter(is_eligible).groupBy("digest")
    deduplicated = stage(by_digest.agg(F.min("doc_id").alias("doc_id"), *position_aggs))
    components = _find_duplicate_components(deduplicated, texts, width, min_similarity)

    label = F.coalesce("other_id", "doc_id").alias("name")
    digest_labels = stage(
        deduplicated.join(components, "doc_id", "left").select("digest", label)
    )
    labelled = salted_join(
        signatures.select("doc_id", "n_shingles", "digest"),
        digest_labels,
        ["digest"],
        "left",
    )
    component_id = F.when(is_eligible, F.col("name")).otherwise(F.col("doc_id"))
    is_canonical = component_id.eqNullSafe(F.col("doc_id"))
    return labelled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def _find_duplicate_components(
    signatures: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Map each matched ``doc_id`` to the smallest id in its component, as ``other_id``."""
    collisions = stage(find_region_collisions(signatures))
    texts = stage(
        lookup_join(
            texts, stage(collisions.select("doc_id").distinct()), ["doc_id"], "semi"
        )
    )
    other_texts = texts.select(
        F.col("doc_id").alias("other_id"), F.col("text").alias("other_text")
    )
    pairs = (
        find_candidate_pairs(collisions)
        .join(texts, "doc_id")
        .join(other_texts, "other_id")
    )
    verify_fn = partial(_verify_candidate_pairs, width=width, threshold=threshold)
    components = find_min_reachable_ids(map_batches(pairs, verify_fn, EDGE_SCHEMA))

    crowded_collisions = collisions.filter("crowded")
    if crowded_collisions.isEmpty():
        return components
    cross_edges = find_cross_group_edges(
        crowded_collisions, components, texts, width, threshold
    )
    return find_min_reachable_ids(components.unionByName(cross_edges))


def _compute_signatures(texts: pa.Array, width: int, trees: int) -> Sequence[pa.Array]:
    shingle_sets = build_shingle_sets(texts, width)
    offsets = np.arange(len(shingle_sets) + 1) * trees
    return [
        pa.array([len(shingles) for shingles in shingle_sets], pa.int64()),
        pa.array([xxh3_128_digest(shingles) for shingles in shingle_sets], pa.binary()),
        *(
            list_array(matrix.ravel(), offsets)
            for matrix in compute_forest_positions(shingle_sets, trees)
        ),
    ]


def _verify_candidate_pairs(
    batches: Batches, width: int, threshold: Fraction
) -> Batches:
    for pairs in batches:
        texts = pa.concat_arrays(
            [pairs["text"], pairs["other_text"]]
        ).dictionary_encode()
        shingle_sets = build_shingle_sets(texts.dictionary, width)
        pair_indices = texts.indices.to_numpy().reshape(2, -1)
        overlaps = [
            len(np.intersect1d(shingle_sets[a], shingle_sets[b], assume_unique=True))
            for a, b in pair_indices.T
        ]
        total_sizes = np.array([len(shingles) for shingles in shingle_sets])[
            pair_indices
        ].sum(axis=0)
        is_similar = are_similar(np.array(overlaps), total_sizes, threshold)
        yield pairs.select(["doc_id", "other_id"]).filter(is_similar)
