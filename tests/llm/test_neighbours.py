"""Tests for vantage-point tree nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from shelfline.llm import neighbours, queries, vp_tree
from shelfline.sources.parquet import create_report_df
from tests.llm.support import with_clashing_columns
from tests.support.tables import read_rows


def table(spark, rows):
    return with_clashing_columns(
        create_report_df(spark, rows, "vec_id bigint, embedding array<double>")
    )


def brute_force_neighbours(vectors, query_ids, k):
    def cosine_similarity(left, right):
        return (
            math.sumprod(left, right)
            / math.sqrt(math.sumprod(left, left))
            / math.sqrt(math.sumprod(right, right))
        )

    results = []
    for query_id in query_ids:
        scores = sorted(
            (-cosine_similarity(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return results


def assert_same_neighbours(actual, expected):
    actual = sorted(map(tuple, actual.collect()))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-12
    )


@pytest.mark.parametrize("dimension", [3, 40])
def test_relaxation_one_is_exact_across_shards_and_blocks_and_breaks_ties_by_lowest_id(
    spark, dimension
):
    matrix = np.random.default_rng(1).normal(size=(900, dimension))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = table(spark, vectors.items())
    index = neighbours.build_index(vectors_df, shard_rows=300)
    result_df = neighbours.search(
        index, vectors_df.filter("vec_id % 20 = 0"), 5, relaxation=1, block_queries=20
    )
    assert_same_neighbours(
        result_df, brute_force_neighbours(vectors, range(0, 900, 20), 5)
    )


def test_higher_relaxation_reduces_comparisons_and_stays_within_approximation_bound():
    matrix = np.random.default_rng(2).normal(size=(4_000, 6))
    order, radii = vp_tree.build_tree(matrix)
    searches = [
        vp_tree.TreeSearch(order, matrix[order], radii, np.arange(50), matrix[:50], 5)
        for _ in range(2)
    ]
    for search, relaxation in zip(searches, (1, 3), strict=True):
        search.run(relaxation)
    exact, relaxed = searches
    assert relaxed.n_compared < exact.n_compared < 0.3 * 50 * len(matrix)
    assert np.all(
        1 - relaxed.best_scores[:, -1] <= 3**2 * (1 - exact.best_scores[:, -1])
    )


def test_query_recall_is_at_least_90_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(data_dir, "embeddings")
    }
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    result_df = queries.nearest_embeddings(spark, data_dir)
    assert (
        neighbours.recall(
            result_df, create_report_df(spark, expected, result_df.schema)
        )
        >= 0.9
    )


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1e200, 1e200]),
        (2, [1e200, 1e200]),
        (3, [-1e-200, 0.0]),
        (4, [1.0, 2.0, 3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    vectors_df = table(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    )
    cos_45 = math.sqrt(0.5)
    expected = [
        (1, 1, 2, cos_45),
        (1, 2, 3, -1),
        (2, 1, 1, cos_45),
        (2, 2, 3, -cos_45),
        (3, 1, 2, -cos_45),
        (3, 2, 1, -1),
    ]
    assert_same_neighbours(
        neighbours.nearest_neighbours(vectors_df, vectors_df, 5), expected
    )


def test_empty_table_has_no_neighbours(spark):
    assert (
        neighbours.nearest_neighbours(
            table(spark, []), table(spark, [(1, [1.0])]), 5
        ).collect()
        == []
    )
