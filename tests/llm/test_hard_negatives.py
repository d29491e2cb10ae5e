"""Tests for hard negative mining against brute force, and for the score bounds that prune most candidates."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapledger.llm.hard_negatives import (
    AngleFilter,
    build_angle_index,
    mine_hard_negatives,
    score_bounds,
)
from tests.llm.corpora import VECTOR_SHAPES, brute_force_hard_negatives, make_vectors
from tests.support.tables import create_df, collect_sorted_tuples

VECTORS = st.lists(
    st.lists(st.integers(-3, 3) | st.integers(-(2**29), 2**29), min_size=3, max_size=3),
    min_size=1,
)


def table(spark, rows):
    rows_with_ids = [(vec_id, *row) for vec_id, row in enumerate(rows)]
    df = create_df(
        spark, rows_with_ids, "vec_id bigint, embedding array<bigint>, label int"
    )
    return df.selectExpr(
        "*", "1 AS id", "2 AS vector", "3 AS norm", "4 AS low", "5 AS anchor_id"
    )


def run_mining(
    df, anchor_stride: int, shard_vectors: int = 1000, **options
) -> list[tuple]:
    index_df = build_angle_index(df, shard_vectors=shard_vectors)
    return collect_sorted_tuples(
        mine_hard_negatives(
            index_df, index_df.filter(f"id % {anchor_stride} = 0"), **options
        )
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(VECTORS)
def test_rounded_bounds_contain_true_score(vectors):
    # Angles are least precise for parallel and antiparallel vectors, so include both.
    vectors = np.array([[1, 1, 1], *vectors, *-np.array(vectors)])
    norms = np.linalg.norm(vectors, axis=1)
    references = vectors[norms > 0][:4] / norms[norms > 0][:4, None]
    angles = np.arccos(
        (references @ vectors.T / np.maximum(norms, 1)).clip(-1, 1)
    ).astype(np.float32)
    for anchor, vector in enumerate(vectors):
        lower, upper = score_bounds(angles, angles[:, anchor], norms * norms[anchor])
        assert (lower <= vectors @ vector).all() and (vectors @ vector <= upper).all()


def test_score_range_is_inclusive(spark):
    rows = [
        ([1], 0),
        ([100], 0),
        ([91], 1),
        ([90], 1),
        ([90], 2),
        ([30], 1),
        ([29], 1),
        ([-10], 0),
        ([-5], 1),
    ]
    assert run_mining(table(spark, rows), 9) == [
        (0, 1, 1, 3, 100, 90),
        (0, 1, 2, 4, 100, 90),
        (0, 1, 3, 5, 100, 30),
    ]


@pytest.mark.parametrize("shape", VECTOR_SHAPES)
def test_multi_round_shard_search_matches_brute_force(spark, shape):
    vectors = np.floor(4 * make_vectors(shape, 1500, 4)).astype(int).tolist()
    rows = [(vector, max(vec_id % 7 - 2, 0)) for vec_id, vector in enumerate(vectors)]
    expected = brute_force_hard_negatives(dict(enumerate(rows)), 25)
    assert (
        expected and run_mining(table(spark, rows), 25, shard_vectors=300) == expected
    )


def test_bounds_prune_most_inner_products_on_clustered_vectors(spark):
    vectors = np.floor(256 * make_vectors("clustered", 6000, 32)).astype(int)
    index_df = build_angle_index(
        table(spark, [(row, n % 5) for n, row in enumerate(vectors.tolist())]),
        references=32,
    )
    bound_exprs = (
        "bigint(0.3 * norm * norm) AS low",
        "bigint(0.9 * norm * norm) AS high",
        "bigint(NULL) AS floor",
    )
    angle_filter = AngleFilter(index_df.toArrow(), 10, same_label=False)
    match_indices, _, _ = angle_filter.search(
        index_df.filter("id < 100")
        .selectExpr("*", "id AS anchor_id", *bound_exprs)
        .toArrow()
    )
    assert len(match_indices) > 500 and angle_filter.scored < 0.1 * 100 * 6000


def test_edge_case_rows_match_brute_force(spark):
    valid_rows = [
        ([1, 2], 0),
        ([0, 0], 0),
        ([], 1),
        ([0], 1),
        ([3], 0),
        ([1, 1, 9], 1),
        ([2**40, 0], 0),
        ([2, -1], 1),
    ]
    df = table(spark, [*valid_rows, (None, 0), ([1, None], 1), ([1, 1], None)])
    df = df.union(df).union(df.limit(1).selectExpr("NULL", *df.columns[1:]))
    assert run_mining(df, 1, positives=2, negatives=3) == brute_force_hard_negatives(
        dict(enumerate(valid_rows)), 1, 2, 3
    )


def test_scores_beyond_double_precision_are_exact_and_overflowing_negatives_are_excluded(
    spark,
):
    rows = [
        ([2**31, 1], 0),
        ([2**31, 7], 0),
        ([2**30, 1], 1),
        ([2**30, 2], 1),
        ([2**60, 0], 1),
        ([-(2**60), 0], 1),
    ]
    assert run_mining(table(spark, rows), 6) == brute_force_hard_negatives(
        dict(enumerate(rows)), 6
    )


def test_raises_when_score_of_positive_overflows_int64(spark):
    with pytest.raises(Exception, match="vector 1 doesn't fit 64 bits"):
        run_mining(table(spark, [([2**40], 0), ([2**40], 0), ([100], 0), ([50], 1)]), 4)


@pytest.mark.parametrize("rows", [[], [([0], 0)], [([1], 0), ([2], 0)]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert run_mining(table(spark, rows), 1) == []
