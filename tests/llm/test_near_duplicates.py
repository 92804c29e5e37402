"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from cairnwatch.llm import lsh_forest
from cairnwatch.llm.crowded_regions import find_cross_group_edges
from cairnwatch.llm.linked_groups import EDGE_SCHEMA, find_min_reachable_ids
from cairnwatch.llm.near_duplicates import find_near_duplicates
from cairnwatch.llm.queries import near_duplicate_groups
from cairnwatch.llm.tables import SCHEMAS
from tests.builders import make_df
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_text,
    read_sample_rows,
    words,
)


def make_shingles(text, width):
    tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width, 0) + 1)
        if tokens
    }


def brute_force_duplicate_groups(texts, width):
    shingles, group_ids = [make_shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 5 * overlap >= 4 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            min_id, max_id = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (n, len(shingles[n]), group_id, group_id == n)
        for n, group_id in enumerate(group_ids)
    ]


def generate_text_variants(count):
    """Generate variants of one text above and below the similarity threshold."""
    return [
        replace_random_words(generate_text(120, seed=0), 1 + i % 5, i)
        for i in range(count)
    ]


def test_edge_case_texts_transitive_matches_and_threshold_boundary(spark):
    tokens = words(400, seed=1)
    long_text = generate_text(30_000, seed=2)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "Two Words",
        "two\vwords ",
        "two\xa0words",
        "É",
        "é",
    ]
    # The first pair shares 80 of 100 shingles and matches; the second shares 79 and does not.
    texts += [
        " ".join(tokens[a:b]) for a, b in ((0, 104), (0, 84), (200, 304), (200, 283))
    ]
    texts += [
        " ".join(words(300, seed=3)[start : start + 100]) for start in range(0, 200, 8)
    ]
    texts += [
        long_text,
        replace_random_words(long_text, 200, 4),
        f"{long_text[:100_000]} {generate_text(15_000, 5)}",
    ]
    expected = brute_force_duplicate_groups(texts, 5)
    assert [group_id for _, _, group_id, _ in expected[9:13]] == [9, 9, 11, 12]
    assert_rows(find_near_duplicates(documents(spark, texts)), expected)


@pytest.mark.usefixtures("no_broadcasts")
def test_large_groups_of_copies_variants_and_shared_passages(spark):
    overlapping_texts = [
        f"{generate_text(80, seed=6)} {generate_text(20, seed)}"
        for seed in range(100, 200)
    ]
    texts = [
        *generate_text_variants(300),
        *overlapping_texts,
        *[generate_text(50, seed=7)] * 200,
    ]
    expected = brute_force_duplicate_groups(texts, 4)
    assert 20 < len({group_id for _, _, group_id, _ in expected[:300]}) < 200
    assert_rows(find_near_duplicates(documents(spark, texts), width=4), expected)


def test_tiling_finds_connected_components_without_emitting_all_pairs(spark):
    texts = generate_text_variants(150)
    docs_df = documents(spark, texts).select("doc_id", "text")
    regions_df = docs_df.selectExpr("doc_id", "0 AS region")
    empty_groups_df = make_df(spark, EDGE_SCHEMA, [])
    edges_df = find_cross_group_edges(
        regions_df, empty_groups_df, docs_df, 4, Fraction(4, 5), block_bytes=2**17
    )
    expected = {
        (n, group_id)
        for n, _, group_id, is_canonical in brute_force_duplicate_groups(texts, 4)
        if not is_canonical
    }
    assert (
        set(collect_rows(find_min_reachable_ids(edges_df).filter("doc_id != other_id")))
        == expected
    )
    assert edges_df.count() < 5 * len(texts)


def test_lsh_forest_splits_only_oversized_buckets():
    def find_candidate_pairs(regions, paths):
        left, right, _ = lsh_forest.find_prefix_neighbours(
            np.array(regions), np.array(paths) << 56
        )
        return set(zip(left.tolist(), right.tolist(), strict=True))

    assert find_candidate_pairs([1, 1, 1, 2], [0, 16, 32, 0]) == {
        (0, 1),
        (0, 2),
        (1, 2),
    }
    within_leaf_pairs = {*combinations(range(3), 2), *combinations(range(3, 6), 2)}
    assert find_candidate_pairs([1] * 6, [0, 1, 2, 16, 17, 18]) == within_leaf_pairs | {
        (2, 3)
    }
    assert find_candidate_pairs([1] * 50, [7] * 50) == {(i, i + 1) for i in range(49)}


def test_connected_components_merge_across_tasks(spark):
    edges_df = make_df(
        spark, EDGE_SCHEMA, [(doc_id + 2, doc_id) for doc_id in range(60)]
    )
    assert_rows(
        find_min_reachable_ids(edges_df, links_per_task=20),
        [(n, n % 2) for n in range(62)],
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(5, "a b"), (5, "a b"), (-3, "A B"), (None, "a b")]
    result_df = find_near_duplicates(make_df(spark, SCHEMAS["documents"], rows))
    assert_rows(
        result_df, [*2 * [(5, 1, -3, False)], (-3, 1, -3, True), (None, 1, None, True)]
    )
    assert_rows(find_near_duplicates(documents(spark, [])), [])


def test_query_matches_brute_force(spark, tiny_dir):
    texts = [doc["text"] for doc in read_sample_rows(tiny_dir, "documents")]
    assert_rows(
        near_duplicate_groups(spark, tiny_dir), brute_force_duplicate_groups(texts, 4)
    )
