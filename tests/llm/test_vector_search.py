"""Test exact and approximate vector search against a brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from snapledger.llm.metric_tree import (
    MetricTree,
    TreeSearch,
    build_metric_trees,
    quantize_vector,
    search_metric_trees,
)
from snapledger.llm.prefix_forest import PrefixForest, find_approximate_neighbours
from snapledger.llm.queries import (
    TOP_INNER_PRODUCTS_SQL,
    nearest_embeddings,
    top_inner_products,
)
from snapledger.llm.vector_search import search_shards, iter_shard_waves, assign_shards
from tests.llm.corpora import VECTOR_SHAPES, make_vectors
from tests.support.tables import (
    assert_tables_equal,
    create_df,
    read_rows,
    run_sql,
    collect_sorted_tuples,
)


def table(spark, vectors, element_type: str):
    df = create_df(
        spark,
        list(enumerate(vectors)),
        f"vec_id bigint, embedding array<{element_type}>",
    )
    return df.selectExpr("*", "1 AS id", "2 AS vector", "3 AS shard", "4 AS score")


def inner_product(left: list, right: list) -> float:
    total = 0
    for a, b in zip(left, right):
        total += a * b
    return total


def brute_force_top_k(
    vectors: dict[int, list], query_stride: int, k: int
) -> list[tuple]:
    rows = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % query_stride == 0):
        scores = sorted(
            (-inner_product(vectors[query_id], vector), i)
            for i, vector in vectors.items()
            if i != query_id
        )
        rows += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(scores[:k], start=1)
        ]
    return rows


def assert_recall(
    actual: list[tuple], vectors: dict[int, list], query_stride: int, k: int
) -> None:
    expected = brute_force_top_k(vectors, query_stride, k)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == inner_product(vectors[query_id], vectors[neighbour_id])
        for query_id, _, neighbour_id, score in actual
    )
    assert len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) >= 0.9 * len(expected)


parametrize_vector_shapes = pytest.mark.parametrize("shape", VECTOR_SHAPES)


def test_exact_search_matches_reference_sql(spark, data_dir):
    assert_tables_equal(
        top_inner_products(spark, data_dir).toArrow(),
        run_sql(data_dir, TOP_INNER_PRODUCTS_SQL),
    )


@parametrize_vector_shapes
def test_deep_trees_in_many_shards_match_brute_force(spark, shape):
    vectors = np.floor(3 * make_vectors(shape, 900, 4)).astype(int).tolist()
    vectors_df = table(spark, vectors, "bigint")
    trees_df = build_metric_trees(vectors_df, page_size=4, shard_vectors=200)
    result_df = search_metric_trees(
        trees_df, vectors_df.filter("vec_id % 9 = 0"), 5, block_queries=30
    )
    assert collect_sorted_tuples(result_df) == brute_force_top_k(
        dict(enumerate(vectors)), 9, 5
    )
    assert trees_df.groupBy("shard", "page").count().filter("count > 4").isEmpty()


def test_bounds_prune_most_inner_products_on_clustered_vectors(spark):
    vectors_df = table(
        spark,
        np.floor(256 * make_vectors("clustered", 6000, 16)).astype(int).tolist(),
        "bigint",
    )
    queries_df = vectors_df.filter("vec_id < 100").selectExpr(
        "vec_id AS id", "embedding AS vector", "bigint(NULL) AS floor"
    )
    search = TreeSearch(
        MetricTree(build_metric_trees(vectors_df, page_size=32).toArrow()),
        queries_df.toArrow(),
        5,
        True,
    )
    search.run()
    assert search.computed < 0.2 * 100 * 6000


def test_score_threshold_prunes_tree_and_keeps_ties(spark):
    vectors_df = table(
        spark,
        np.floor(256 * make_vectors("uniform", 3000, 6)).astype(int).tolist(),
        "bigint",
    )
    queries = (
        vectors_df.filter("vec_id < 40")
        .selectExpr("vec_id AS id", "embedding AS vector")
        .toArrow()
    )
    tree = MetricTree(build_metric_trees(vectors_df, page_size=16).toArrow())
    baseline = TreeSearch(
        tree, queries.append_column("floor", pa.nulls(40, pa.int64())), 50, True
    )
    baseline.run()
    thresholded = TreeSearch(
        tree, queries.append_column("floor", pa.array(baseline.scores[:, 1])), 50, True
    )
    assert thresholded.run()[1].tolist() == baseline.ids[:, :2].ravel().tolist()
    assert thresholded.computed < baseline.computed


def test_waves_cover_every_shard_once():
    assert list(iter_shard_waves(1)) == [range(1)] and list(iter_shard_waves(4)) == [
        range(4)
    ]
    assert list(iter_shard_waves(70)) == [
        range(4),
        range(4, 16),
        range(16, 64),
        range(64, 70),
    ]


def test_ties_and_partial_results_are_preserved_across_waves(spark):
    vectors = np.floor(make_vectors("one_common_vector", 120, 3)).astype(int).tolist()
    vectors_df = table(spark, vectors, "bigint")
    result_df = search_metric_trees(
        build_metric_trees(vectors_df, shard_vectors=1),
        vectors_df.filter("vec_id % 4 = 0"),
        6,
    )
    assert collect_sorted_tuples(result_df) == brute_force_top_k(
        dict(enumerate(vectors)), 4, 6
    )


def test_exact_search_handles_edge_case_vectors(spark):
    valid_vectors = [
        [1, 2],
        [0, 0],
        [],
        [-3],
        [1, 2, 9],
        [2**31 + 1, 1],
        [2**31 + 1, 2],
        [2**31 + 1, 3],
    ]
    vectors_df = table(spark, [*valid_vectors, None, [1, None]], "bigint")
    vectors_df = vectors_df.union(vectors_df).union(
        vectors_df.limit(1).selectExpr("NULL", *vectors_df.columns[1:])
    )
    result_df = search_metric_trees(
        build_metric_trees(vectors_df, page_size=2), vectors_df, 10
    )
    assert collect_sorted_tuples(result_df) == brute_force_top_k(
        dict(enumerate(valid_vectors)), 1, 10
    )


def test_large_magnitude_vectors_are_ranked_unless_returned_scores_overflow(spark):
    vectors_df = table(spark, [[0.5, 0.5], [1.0, 1.0], [2e7, 0.0]], "float")
    vectors_df = vectors_df.withColumn("embedding", quantize_vector("embedding", 256))
    result_df = search_metric_trees(
        build_metric_trees(vectors_df), vectors_df.filter("vec_id = 0"), 5
    )
    assert collect_sorted_tuples(result_df) == [
        (0, 1, 2, 655_360_000_000),
        (0, 2, 1, 65_536),
    ]

    vectors = [
        [2**61, 2**61 + 1],
        [-(2**61), 2**61],
        [1, 0],
        [-(2**61), 0],
        [0, 2],
        [-1, 0],
    ]
    vectors_df = table(spark, vectors, "bigint")
    trees_df = build_metric_trees(vectors_df, page_size=2)
    query_df = vectors_df.filter("vec_id = 0")
    assert collect_sorted_tuples(
        search_metric_trees(trees_df, query_df, 4)
    ) == brute_force_top_k(dict(enumerate(vectors)), 6, 4)
    with pytest.raises(Exception, match="vector 3 doesn't fit 64 bits"):
        search_metric_trees(trees_df, query_df, 5).collect()


def test_each_shard_is_transferred_and_opened_once_for_all_query_blocks(spark):
    shards_opened, rows_transferred, blocks_searched = (
        spark.sparkContext.accumulator(0) for _ in range(3)
    )

    def open_shard(shard):
        shards_opened.add(1)
        rows_transferred.add(len(shard))

        def search(block):
            blocks_searched.add(1)
            max_ids = np.full(len(block), shard["id"].to_numpy().max())
            return np.arange(len(block)), max_ids, max_ids

        return search

    result_df = search_shards(
        assign_shards(spark.range(600), 100),
        spark.range(200),
        open_shard,
        1,
        "bigint",
        10,
    )
    assert collect_sorted_tuples(result_df) == [
        (query_id, 1, 599, 599) for query_id in range(200)
    ]
    assert (shards_opened.value, rows_transferred.value, blocks_searched.value) == (
        6,
        600,
        6 * 20,
    )


def test_quantization_rounds_down_and_nulls_non_finite_or_overflowing_values(spark):
    vectors_df = table(
        spark, [[0.999, -0.001, math.nan, -math.inf, 1e30, None]], "float"
    )
    assert collect_sorted_tuples(
        vectors_df.select(quantize_vector("embedding", 256))
    ) == [([255, -1, None, None, None, None],)]
    with pytest.raises(ValueError, match="integers"):
        build_metric_trees(vectors_df)


def test_approximate_search_meets_recall_target_on_sample_data(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(sf_dir, "embeddings")
    }
    assert_recall(
        collect_sorted_tuples(nearest_embeddings(spark, sf_dir)), vectors, 20, 20
    )


@parametrize_vector_shapes
@pytest.mark.parametrize("shard_vectors", [100, 500, 5000])
def test_recall_holds_across_distributions_and_shard_sizes(spark, shape, shard_vectors):
    vectors = make_vectors(shape, 2400, 16).tolist()
    vectors_df = table(spark, vectors, "double")
    queries_df = vectors_df.filter("vec_id % 30 = 0")
    result_df = find_approximate_neighbours(
        vectors_df, queries_df, 10, shard_vectors=shard_vectors, block_queries=50
    )
    assert_recall(collect_sorted_tuples(result_df), dict(enumerate(vectors)), 30, 10)


def test_forest_scores_few_candidates_on_clustered_vectors():
    vectors = make_vectors("clustered", 6000, 32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = PrefixForest(vectors, 32, 0)
    for i, hashes in enumerate(forest.hashes(vectors[:50])):
        forest.search(vectors[i], hashes, 10, 0.92, np.arange(6000) == i)
    assert forest.scored < 0.05 * 50 * 6000


def test_score_threshold_prunes_forest_candidates():
    vectors = make_vectors("uniform", 6000, 32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    baseline = PrefixForest(vectors, 64, 0)
    thresholded = PrefixForest(vectors, 64, 0)
    scores = []
    for i, hashes in enumerate(baseline.hashes(vectors[:200])):
        baseline.search(vectors[i], hashes, 20, 0.92, np.arange(6000) == i)
        scores.extend(
            thresholded.search(vectors[i], hashes, 20, 0.92, np.arange(6000) == i, 0.6)[
                1
            ]
        )
    assert min(scores) >= 0.6 and len(scores) >= 0.9 * (
        (vectors[:200] @ vectors.T >= 0.6).sum() - 200
    )
    assert thresholded.scored < 0.6 * baseline.scored


def test_approximate_search_handles_edge_case_vectors(spark):
    valid_vectors = [
        [1.0, 2.0],
        [1.0, 2.0],
        [-1.0, -2.0],
        [3.0],
        [0.0, 0.0, 0.5],
        [1.0, 2.0],
    ]
    vectors_df = table(
        spark,
        [
            *valid_vectors,
            None,
            [],
            [0.0, 0.0],
            [1.0, None],
            [math.nan, 1.0],
            [math.inf, 1.0],
        ],
        "float",
    )
    vectors_df = vectors_df.union(vectors_df).union(
        vectors_df.limit(1).selectExpr("NULL", *vectors_df.columns[1:])
    )
    result_df = find_approximate_neighbours(vectors_df, vectors_df, 20, shard_vectors=2)
    assert collect_sorted_tuples(result_df) == brute_force_top_k(
        dict(enumerate(valid_vectors)), 1, 20
    )


@pytest.mark.parametrize(
    ("indexed", "asked"), [([], []), ([], [[1]]), ([[1]], []), ([[1]], [[1]])]
)
def test_empty_input_or_only_self_match_returns_no_rows(spark, indexed, asked):
    vectors_df = table(spark, indexed, "bigint")
    queries_df = table(spark, asked, "bigint")
    assert search_metric_trees(build_metric_trees(vectors_df), queries_df, 3).isEmpty()
    assert find_approximate_neighbours(vectors_df, queries_df, 3).isEmpty()
