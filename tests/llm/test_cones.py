"""Tests for sharding vectors by direction: balanced shard sizes, shard pruning and exact search results."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lit

from snapledger.llm.cones import Cones, assign_cones
from snapledger.llm.hard_negatives import build_angle_index, mine_hard_negatives
from snapledger.llm.metric_tree import build_metric_trees, search_metric_trees
from snapledger.llm.vector_search import to_matrix
from tests.llm.corpora import VECTOR_SHAPES, brute_force_hard_negatives, make_vectors
from tests.llm.test_vector_search import brute_force_top_k
from tests.support.tables import create_df, collect_sorted_tuples

EDGE_CASE_VECTORS = [[], [0, 0], [-3], [1, 2, 9, 4, -7], [2**30, 1], [-(2**30), 1]]


def table(spark, vectors):
    return create_df(spark, list(enumerate(vectors)), "id bigint, vector array<bigint>")


@pytest.mark.parametrize("shape", VECTOR_SHAPES)
def test_shards_are_balanced_and_bounds_hold_after_filtering(spark, shape):
    vectors = np.floor(64 * make_vectors(shape, 3000, 6)).astype(int)
    index_df = assign_cones(table(spark, vectors.tolist()), 200)
    shard_sizes = [
        size for _, size in collect_sorted_tuples(index_df.groupBy("shard").count())
    ]
    assert sum(shard_sizes) == 3000 and max(shard_sizes) < 280

    filtered_df = index_df.filter("cone IS NOT NULL AND id % 3 = 0")
    lower, upper = Cones.of(filtered_df).score_bounds(pa.array(vectors[:100].tolist()))
    arrow_table = filtered_df.select("vector", "cone.number").toArrow()
    cone_indices = np.unique(arrow_table["number"].to_numpy(), return_inverse=True)[1]
    scores = vectors[:100] @ to_matrix(arrow_table["vector"]).T
    assert (lower[:, cone_indices] <= scores).all() and (
        scores <= upper[:, cone_indices]
    ).all()


def test_min_score_prunes_most_shards_of_clustered_vectors(spark):
    vectors_df = table(
        spark, np.floor(256 * make_vectors("clustered", 6000, 32)).astype(int).tolist()
    )
    index_df = assign_cones(vectors_df, 150)
    probe_range = range(4, 36)
    cones = Cones.of(index_df)
    squared_norm = expr("aggregate(vector, 0L, (total, x) -> total + x * x)")

    def avg_shards_probed(min_score) -> float:
        return vectors_df.agg(
            avg(F.size(cones.worth_visiting(probe_range, min_score, lit(None))))
        ).first()[0]

    assert avg_shards_probed(lit(None)) == len(probe_range)
    assert 0 < avg_shards_probed(0.9 * squared_norm) < 0.25 * len(probe_range)


def test_both_exact_searches_match_brute_force_on_sharded_edge_case_vectors(spark):
    vectors = (
        np.floor(8 * make_vectors("clustered", 120, 3)).astype(int).tolist()
        + 10 * EDGE_CASE_VECTORS
    )
    vectors_df = table(spark, vectors).selectExpr(
        "id AS vec_id", "vector AS embedding", "id % 5 AS label", "1 AS cone"
    )
    neighbors_df = search_metric_trees(
        build_metric_trees(vectors_df, shard_vectors=12),
        vectors_df.filter("vec_id % 7 = 0"),
        4,
    )
    assert collect_sorted_tuples(neighbors_df) == brute_force_top_k(
        dict(enumerate(vectors)), 7, 4
    )

    index_df = build_angle_index(vectors_df, shard_vectors=12)
    labelled_vectors = {
        vec_id: (vector, vec_id % 5) for vec_id, vector in enumerate(vectors)
    }
    assert collect_sorted_tuples(
        mine_hard_negatives(index_df, index_df.filter("id % 7 = 0"))
    ) == brute_force_hard_negatives(labelled_vectors, 7)


def test_zero_and_empty_vectors_share_one_cone(spark):
    index_df = assign_cones(table(spark, 30 * [[0], []]), 5)
    assert collect_sorted_tuples(
        index_df.filter("cone IS NOT NULL").select("cone.number").distinct()
    ) == [(0,)]
    lower, upper = Cones.of(index_df).score_bounds(pa.array([[1, 2]]))
    assert lower.tolist() == upper.tolist() == [[0]]
