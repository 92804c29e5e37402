"""Tests for exact and approximate vector search against brute-force scoring."""

import numpy as np
import pytest

from cairnwatch.llm.collision_search import (
    ProjectionIndex,
    approximate_top_k,
    collision_threshold,
)
from cairnwatch.llm.queries import approximate_neighbours, exact_neighbours
from cairnwatch.llm.tables import SCHEMAS
from cairnwatch.llm.threshold_search import SortedListIndex, exact_top_k
from tests.builders import NAN, make_df
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import read_sample_rows, with_clashing_columns

INVALID_EMBEDDINGS = [
    (90, None),
    (91, [1.0, None]),
    (92, [NAN, 1.0]),
    (93, [-np.inf]),
    (None, [9.0, 9.0]),
]

parametrize_search = pytest.mark.parametrize("search", [exact_top_k, approximate_top_k])


def make_embeddings_df(spark, vectors, *extra_rows):
    rows = [(vec_id, list(map(float, vector))) for vec_id, vector in vectors.items()]
    return with_clashing_columns(
        make_df(spark, SCHEMAS["embeddings"], [*rows, *extra_rows])
    )


def brute_force_top_k(vectors, query_stride, k):
    results = []
    for query_id in (vec_id for vec_id in vectors if vec_id % query_stride == 0):
        scores = {
            vec_id: np.dot(vector, vectors[query_id]).item()
            for vec_id, vector in vectors.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def assert_recall(result_df, vectors, query_stride, k):
    actual = sorted(collect_rows(result_df))
    expected = brute_force_top_k(vectors, query_stride, k)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    dot_products = [
        np.dot(vectors[query_id], vectors[vec_id]) for query_id, _, vec_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(dot_products, rel=1e-12)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def test_threshold_search_is_exact_across_tiles_and_ties(spark):
    vectors = dict(
        enumerate(np.random.default_rng(0).integers(-2, 3, (600, 5)).astype(float))
    )
    vectors |= dict.fromkeys(range(0, 600, 3), vectors[1]) | {10: np.zeros(5)}
    embeddings_df = make_embeddings_df(spark, vectors)
    result_df = exact_top_k(
        embeddings_df, embeddings_df.filter("vec_id % 5 = 0"), 7, tile_side=100
    )
    assert_rows(result_df, brute_force_top_k(vectors, 5, 7))


def test_threshold_search_terminates_early():
    vectors = np.random.default_rng(1).normal(size=(5000, 3))
    index = SortedListIndex(vectors)
    query = np.array([1.0, -2.0, 0.0])
    assert list(index.top(query, 5)[0]) == list(np.argsort(-vectors @ query)[:5])
    assert index.scored < len(vectors) / 5


def test_collision_counting_finds_neighbours_with_varying_norms(spark):
    rng = np.random.default_rng(2)
    vectors = dict(
        enumerate(rng.normal(size=(1500, 24)) * rng.lognormal(size=(1500, 1)))
    )
    embeddings_df = make_embeddings_df(spark, vectors)
    result_df = approximate_top_k(
        embeddings_df, embeddings_df.filter("vec_id % 30 = 0"), 10, tile_side=400
    )
    assert_recall(result_df, vectors, 30, 10)


def test_collision_counting_verifies_only_candidates_in_query_cluster():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(50, 32)).repeat(40, axis=0) + rng.normal(
        0, 0.2, (2000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = ProjectionIndex(vectors, 128, seed=0)
    matches = index.top(vectors[::40], 10, collision_threshold(128, 0.9))
    assert all(
        set(neighbour_ids // 40) == {cluster}
        for cluster, (neighbour_ids, _) in enumerate(matches)
    )
    assert index.verified < 0.05 * 50 * len(vectors)


@parametrize_search
def test_skips_invalid_rows_and_returns_all_neighbours_when_fewer_than_k(spark, search):
    vectors = {0: [1.0, 2.0], 1: [3.0, 0.0], 2: [3.0, 0.0], 3: [-1.0, -1.0]}
    embeddings_df = make_embeddings_df(
        spark, vectors | {2: [3.0], 4: [0.0, 0.0]}, (1, vectors[1]), *INVALID_EMBEDDINGS
    )
    vectors |= {4: [0.0, 0.0]} if search is exact_top_k else {}
    assert_rows(
        search(embeddings_df, embeddings_df, 20), brute_force_top_k(vectors, 1, 20)
    )


@parametrize_search
def test_returns_no_rows_without_candidates_or_queries(spark, search):
    single_df = make_embeddings_df(spark, {0: [1.0]})
    empty_df = make_embeddings_df(spark, {})
    for embeddings_df, queries_df in (
        (empty_df, empty_df),
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ):
        assert_rows(search(embeddings_df, queries_df, 3), [])


def test_queries_match_brute_force(spark, tiny_dir):
    rows = read_sample_rows(tiny_dir, "embeddings")
    vectors = {row["vec_id"]: np.array(row["embedding"]) for row in rows}
    assert_recall(approximate_neighbours(spark, tiny_dir), vectors, 20, 20)

    quantized = {
        vec_id: np.floor(256 * vector).astype(int) for vec_id, vector in vectors.items()
    }
    exact_df = exact_neighbours(spark, tiny_dir)
    assert [dtype for _, dtype in exact_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_rows(exact_df, brute_force_top_k(quantized, 50, 5))


def test_plan_shuffles_tiles_once_and_has_no_joins(spark, capsys):
    embeddings_df = make_embeddings_df(spark, {vec_id: [1.0] for vec_id in range(9)})
    exact_top_k(embeddings_df, embeddings_df, 1, tile_side=3).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 3
    assert "Join" not in plan
