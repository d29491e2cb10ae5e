"""Exact top-k inner product search using M-trees (Ciaccia, Patella and Zezula, 1997).

The inner product is not a metric, so vectors are mapped onto the unit sphere: each is divided by the
maximum norm in its shard and given an extra coordinate that brings its norm to 1. Queries are only
normalized. Distance then decreases as the inner product increases.

The index is a table with one row per page entry. An entry holds a vector and its distance to the page's
routing vector. A routing entry also holds its child page and the covering radius of its subtree.
Before any tree is searched, `cones` prune the shards that cannot improve a query's results.
"""

import heapq
from collections import deque
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnotnull, lit, transform, when

from snapledger.llm.cones import CONE_SCHEMA, Cones, assign_cones
from snapledger.llm.vector_search import (
    QUERIES_PER_BLOCK,
    SCORE_LIMIT,
    VECTORS_PER_SHARD,
    BlockSearch,
    clip_to_scores,
    exact_inner_products,
    to_integer_vector,
    search_shards,
    to_matrix,
    select_valid_vectors,
    fail_on_score_overflow,
)
from snapledger.operators.arrow import pickle_by_value
from snapledger.operators.sizes import get_task_count
from snapledger.sources.scratch import stage

_ENTRY_SCHEMA = (
    f"id bigint, vector array<bigint>, shard int, cone {CONE_SCHEMA}, "
    "page bigint, parent_distance double, child bigint, radius double"
)
_NO_CHILD = -1
# Well above the rounding error of a distance, so that pruning never drops a true result or a tie.
_DISTANCE_TOLERANCE = 1e-6
_SENTINEL_SCORE = -SCORE_LIMIT - 1


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x), or null if the result is not finite or overflows 64 bits."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    return transform(scaled, lambda x: when(F.abs(x) < 2.0**63, floor(x)))


def _select_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    return select_valid_vectors(
        rows, id_column, to_integer_vector(rows, vector_column), isnotnull
    )


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _lengths(vectors: np.ndarray) -> np.ndarray:
    """Return the vector norms, clamped to at least 1. Among integer vectors, this affects only the zero vector."""
    return np.maximum(np.linalg.norm(vectors, axis=1), 1)


def _split_node(
    points: np.ndarray, members: np.ndarray, page_size: int
) -> list[tuple[int, np.ndarray]]:
    """Partition ``members`` by nearest routing vector and return (routing vector index, member indices) pairs."""
    seed_count = min(page_size, 2 * len(members) // page_size)
    seeds = members[np.linspace(0, len(members) - 1, seed_count).astype(int)]
    nearest = (points[members] @ points[seeds].T).argmax(axis=1)
    if np.bincount(nearest).max() > 0.9 * len(members):
        # Duplicate vectors cannot be separated by distance, so fall back to an even split.
        return [
            (part[0], part)
            for part in np.array_split(
                members[np.argsort(nearest, kind="stable")], seed_count
            )
        ]
    return [(seeds[seed], members[nearest == seed]) for seed in np.unique(nearest)]


def bulk_load(vectors: np.ndarray, page_size: int) -> Iterator[dict[str, np.ndarray]]:
    """Build a tree and yield its pages breadth-first. ``row`` is each entry's index into ``vectors``."""
    scaled = vectors / _lengths(vectors).max()
    points = np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )
    queue = deque([(0, np.arange(len(points)))])
    page = 0
    while queue:
        parent, rows = queue.popleft()
        children = np.full(len(rows), _NO_CHILD)
        radii = np.zeros(len(rows))
        if len(rows) > page_size or page == 0:
            clusters = (
                _split_node(points, rows, page_size) if page else [(parent, rows)]
            )
            rows = np.array([pivot for pivot, _ in clusters])
            children = page + len(queue) + 1 + np.arange(len(clusters))
            radii = np.array(
                [
                    _chord_distance(points[members] @ points[pivot]).max()
                    for pivot, members in clusters
                ]
            )
            queue.extend(clusters)
        parent_distances = _chord_distance(points[rows] @ points[parent])
        pages = np.full(len(rows), page)
        yield {
            "row": rows,
            "page": pages,
            "parent_distance": parent_distances,
            "child": children,
            "radius": radii,
        }
        page += 1


class MetricTree:
    """The M-tree of one shard: its ``entries`` sorted by page, their ``vectors`` and their norms (``lengths``)."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("page", "ascending"), ("id", "ascending")])
        self.entries = {
            name: rows[name].to_numpy()
            for name in rows.column_names
            if name not in ("vector", "cone")
        }
        self.vectors = to_matrix(rows["vector"])
        self.lengths = _lengths(self.vectors)


class TreeSearch:
    """A best-first traversal of one shard's tree, shared by a block of queries.

    Each query has an ``id``, a ``vector`` and a nullable ``floor``, the minimum score that it accepts.

    Attributes:
        ids, scores: The current top-k results for each query.
        computed: The number of inner products computed after pruning.
    """

    def __init__(self, tree: MetricTree, queries: pa.Table, k: int, skip_own_id: bool):
        self._tree, self._entries = tree, tree.entries
        self._queries = query_vectors = to_matrix(
            queries["vector"], tree.vectors.shape[1]
        )
        self._lengths = _lengths(query_vectors)
        self._scales = self._lengths * tree.lengths.max()
        self._query_ids = queries["id"].to_numpy()
        self._skip_own_id = skip_own_id
        self._floors = queries["floor"].fill_null(_SENTINEL_SCORE).to_numpy()
        self.ids = np.zeros((len(query_vectors), k), np.int64)
        self.scores = np.full((len(query_vectors), k), _SENTINEL_SCORE)
        self._reach = self._reach_of(np.arange(len(query_vectors)))
        self.computed = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Visit pages in order of their lower distance bound, each only for queries whose results it may improve."""
        queue = [
            (0.0, 0, 0.0, np.arange(len(self._queries)), np.zeros(len(self._queries)))
        ]
        while queue:
            _, page, radius, active_queries, parent_distances = heapq.heappop(queue)
            in_range = parent_distances - radius <= self._reach[active_queries]
            for child in self._visit(
                page, active_queries[in_range], parent_distances[in_range]
            ):
                heapq.heappush(queue, child)
        query_indices, ranks = np.nonzero(self.scores != _SENTINEL_SCORE)
        return (
            query_indices,
            self.ids[query_indices, ranks],
            self.scores[query_indices, ranks],
        )

    def _visit(
        self, page: int, active_queries: np.ndarray, parent_distances: np.ndarray
    ) -> Iterator[tuple]:
        rows = np.arange(*np.searchsorted(self._entries["page"], [page, page + 1]))
        radii = self._entries["radius"]
        children = self._entries["child"]
        # The triangle inequality gives a lower bound from precomputed distances alone.
        lower_bounds = (
            np.abs(parent_distances[:, None] - self._entries["parent_distance"][rows])
            - radii[rows]
        )
        is_candidate = lower_bounds <= self._reach[active_queries, None]
        active_queries = active_queries[is_candidate.any(axis=1)]
        rows = rows[is_candidate.any(axis=0)]
        product_bound = self._lengths[active_queries].max(
            initial=0
        ) * self._tree.lengths[rows].max(initial=0)
        products = exact_inner_products(
            self._queries[active_queries], self._tree.vectors[rows], product_bound
        )
        self.computed += products.size
        if (children[rows] == _NO_CHILD).all():
            self._offer(
                active_queries, self._entries["id"][rows], clip_to_scores(products)
            )
            return
        for row, distances in zip(
            rows,
            _chord_distance(products.T.astype(float) / self._scales[active_queries]),
        ):
            in_range = distances - radii[row] <= self._reach[active_queries]
            if in_range.any():
                yield distances[in_range].min() - radii[row], children[row], radii[
                    row
                ], active_queries[in_range], distances[in_range]

    def _offer(
        self, active_queries: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        if self._skip_own_id:
            scores[self._query_ids[active_queries, None] == ids] = _SENTINEL_SCORE
        scores[scores < self._floors[active_queries, None]] = _SENTINEL_SCORE
        kth_score = self.scores[active_queries, -1:]
        kth_id = self.ids[active_queries, -1:]
        is_improved = (
            (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
        ).any(axis=1)
        active_queries = active_queries[is_improved]
        scores = scores[is_improved]
        ids = np.hstack([self.ids[active_queries], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[active_queries], scores])
        top_k = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.ids[active_queries], self.scores[active_queries] = np.take_along_axis(
            ids, top_k, 1
        ), np.take_along_axis(scores, top_k, 1)
        self._reach[active_queries] = self._reach_of(active_queries)

    def _reach_of(self, active_queries: np.ndarray) -> np.ndarray:
        """Return each query's search radius: the maximum distance at which a vector can still enter its top k."""
        threshold = np.maximum(
            self.scores[active_queries, -1], self._floors[active_queries]
        )
        return np.where(
            threshold == _SENTINEL_SCORE,
            np.inf,
            _chord_distance(threshold / self._scales[active_queries])
            + _DISTANCE_TOLERANCE,
        )


def build_metric_trees(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    page_size: int = 128,
    shard_vectors: int = VECTORS_PER_SHARD,
) -> DataFrame:
    """Index integer vectors with one M-tree per shard. The index can be persisted and reused.

    Rows with a null id, vector or vector component are dropped. Rows are deduplicated by id, keeping the
    greatest vector. Zero, empty and very large vectors are included, and shorter vectors are treated as
    zero-padded. Other columns are not read.
    """
    if page_size < 2:
        raise ValueError("a page must hold at least two entries")

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        pages = pa.concat_tables(
            map(pa.table, bulk_load(to_matrix(shard["vector"]), page_size))
        ).combine_chunks()
        entries = shard.take(pages["row"])
        return pa.table(
            entries.columns + pages.columns[1:],
            entries.column_names + pages.column_names[1:],
        )

    sharded_df = assign_cones(
        stage(_select_valid_vectors(vectors, id_column, vector_column)), shard_vectors
    )
    by_shard = sharded_df.repartition(
        get_task_count(vectors.sparkSession), "shard"
    ).groupBy("shard")
    return stage(
        by_shard.applyInArrow(pickle_by_value(build_shard_tree), _ENTRY_SCHEMA)
    )


def search_metric_trees(
    trees: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product, or all if there are fewer; ties go to the smaller id.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Queries are filtered and
    deduplicated as in `build_metric_trees`. The result is empty if either input is empty. The job fails only if
    a score that it would return overflows 64 bits.
    """

    def create_searcher(entries: pa.Table) -> BlockSearch:
        tree = MetricTree(entries)
        return lambda block: TreeSearch(tree, block, k, skip_own_id).run()

    valid_queries_df = stage(_select_valid_vectors(queries, id_column, vector_column))
    route = partial(Cones.of(trees).worth_visiting, low=col("floor"), high=lit(None))
    return fail_on_score_overflow(
        search_shards(
            trees.drop("cone"),
            valid_queries_df,
            create_searcher,
            k,
            "bigint",
            block_queries,
            route,
        )
    )
