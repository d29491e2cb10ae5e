"""Approximate nearest neighbour search by inner product using an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree hashes a vector to a long bit string, one bit per random hyperplane, and stores the hashes in
a sorted array. Vectors that share a prefix with a query form a contiguous range of that array. A search
descends to the longest prefix matched in any tree, then ascends in all trees at once. It stops once
a vector as good as the current k-th best would have been found with the target probability
(Aumüller et al., 2019). The recall guarantee therefore holds for any data; only the cost is data-dependent.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from snapledger.llm.arrays import ranges
from snapledger.llm.vector_search import (
    QUERIES_PER_BLOCK,
    VECTORS_PER_SHARD,
    BlockSearch,
    search_shards,
    to_matrix,
    select_valid_vectors,
    assign_shards,
)
from snapledger.sources.scratch import stage

HASH_BITS = 48
_MAX_COSINE = 1 - 1e-9
_SCORING_BATCH_SIZE = 512


class PrefixForest:
    """LSH forest over one shard. All trees share one sorted array, with the tree index in each hash's high bits.

    Attributes:
        scored: Total number of candidates scored across all searches.
    """

    def __init__(self, vectors: np.ndarray, num_trees: int, seed: int):
        norms = np.linalg.norm(vectors, axis=1)
        self._vectors = vectors
        self._longest = float(norms.max())
        self._shortest = norms.min() / norms.max()
        # Candidates are first scored in single precision; the rounding error stays well within the `_slack` tolerance.
        self._rough = (vectors / norms.max()).astype(np.float32)
        self._slack = (vectors.shape[1] + 2) * 2.0**-22
        self._planes = np.random.default_rng(seed).standard_normal(
            (num_trees, vectors.shape[1], HASH_BITS), np.float32
        )
        hashes = self.hashes(vectors).T
        order = np.argsort(hashes, axis=1)
        self._sorted = np.take_along_axis(hashes, order, 1).ravel()
        self._rows = order.ravel().astype(np.int32)
        self.scored = 0

    def hashes(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the hash of each vector in each tree."""
        directions = (
            vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=1e-300)
        ).astype(np.float32)
        packed = np.zeros((len(self._planes), len(vectors), 8), np.uint8)
        for tree, planes in enumerate(self._planes):
            packed[tree, :, : HASH_BITS // 8] = np.packbits(
                directions @ planes > 0
            ).reshape(len(vectors), -1)
        return packed.view("<i8")[:, :, 0].T | np.arange(len(self._planes)) << HASH_BITS

    def longest_match(self, hashes: np.ndarray) -> int:
        """Return the length of the longest prefix that a query shares with an indexed vector in any tree."""
        insertion_points = np.searchsorted(self._sorted, hashes)
        neighbours = self._sorted.take(
            [insertion_points - 1, insertion_points], mode="clip"
        )
        return HASH_BITS - int((neighbours ^ hashes).min()).bit_length()

    def spans(self, hashes: np.ndarray, depth: int) -> np.ndarray:
        """Return each tree's start and end offsets of the vectors that share a ``depth``-bit prefix with a query."""
        lower_bounds = hashes >> (HASH_BITS - depth) << (HASH_BITS - depth)
        return np.searchsorted(
            self._sorted, [lower_bounds, lower_bounds + (1 << (HASH_BITS - depth))]
        )

    def _gained(self, inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
        """Return the row indices added by widening the spans from ``inner`` to ``outer``; may contain duplicates."""
        return self._rows[
            ranges(np.append(outer[0], inner[1]), np.append(inner[0], outer[1]))
        ]

    def _projections(
        self, rows: np.ndarray, direction: np.ndarray
    ) -> Iterator[np.ndarray]:
        for start in range(0, len(rows), _SCORING_BATCH_SIZE):
            yield self._rough.take(
                rows[start : start + _SCORING_BATCH_SIZE], axis=0
            ) @ direction

    def sufficient_depth(self, projection: float, recall: float) -> int:
        """Return the maximum prefix length that finds a vector with this query projection with probability ``recall``."""
        cosine = projection if projection > 0 else projection / self._shortest
        p_bit_match = (
            1 - math.acos(min(max(cosine, -_MAX_COSINE), _MAX_COSINE)) / math.pi
        )
        per_tree_recall = 1 - (1 - recall) ** (1 / len(self._planes))
        return int(math.log(per_tree_recall) / math.log(p_bit_match))

    def search(
        self,
        query: np.ndarray,
        hashes: np.ndarray,
        k: int,
        recall: float,
        exclude_mask: np.ndarray,
        min_score: float = -math.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and scores of the top ``k`` candidates, breaking ties by lower row index.

        Rows flagged in ``exclude_mask`` or scoring below ``min_score`` are omitted.
        """
        norm = float(np.linalg.norm(query))
        is_seen = exclude_mask
        direction = (query / (norm or 1)).astype(np.float32)
        rows = np.empty(0, np.int64)
        scores = np.empty(0, np.float32)
        threshold = min(max(min_score / norm / self._longest, -1), 1) if norm else -1
        depth = self.longest_match(hashes)
        visited_spans = np.searchsorted(self._sorted, [hashes, hashes])
        while True:
            is_candidate = is_seen.copy()
            spans = self.spans(hashes, depth)
            is_candidate[self._gained(visited_spans, spans)] = True
            new_rows = np.flatnonzero(is_candidate != is_seen)
            is_seen = is_candidate
            visited_spans = spans
            self.scored += len(new_rows)
            rows = np.append(rows, new_rows)
            scores = np.concatenate([scores, *self._projections(new_rows, direction)])
            if len(rows) >= k and norm:
                threshold = max(threshold, float(np.partition(scores, -k)[-k]))
            meets_threshold = scores >= threshold - self._slack
            rows = rows[meets_threshold]
            scores = scores[meets_threshold]
            target_depth = self.sufficient_depth(threshold, recall)
            if depth <= target_depth:
                break
            depth = (depth + target_depth) // 2
        # Sum strictly left to right so that identical vectors get identical scores regardless of their position.
        scores = np.cumsum(self._vectors[rows] * query, axis=1)[:, -1]
        top_k = np.lexsort((rows, -scores))[
            : min(k, np.count_nonzero(scores >= min_score))
        ]
        return rows[top_k], scores[top_k]


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    def is_valid_norm(squared_norm):
        return (squared_norm > 0) & (squared_norm < math.inf)

    return stage(select_valid_vectors(df, id_column, col(vector_column), is_valid_norm))


def find_approximate_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    recall: float = 0.92,
    num_trees: int = 128,
    seed: int = 0,
    skip_own_id: bool = True,
    shard_vectors: int = VECTORS_PER_SHARD,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query by inner product, breaking ties by smaller id.

    The output columns are ``query_id``, ``rank`` (starting at 1), ``vec_id`` and ``score``, the exact inner
    product in double precision. Every vector is indexed. Each task builds the index for its shard once, locally,
    because a forest is larger than its vectors and faster to build than to transfer.

    In both inputs, rows with a null id are ignored, as are vectors that are null, zero, empty or have a null or
    non-finite component. Duplicate ids are resolved by keeping the maximum vector. Shorter vectors are
    treated as zero-padded. Other columns are not read, and empty input gives empty output.

    Args:
        recall: Minimum probability of finding each true neighbour.
        num_trees: Number of trees. More trees need fewer candidates for the same recall.
    """
    if not (0 < recall < 1 and 0 < num_trees < 2 ** (63 - HASH_BITS)):
        raise ValueError(
            "recall must lie between 0 and 1, and trees between 1 and 32767"
        )

    def build_index(shard: pa.Table) -> BlockSearch:
        shard = shard.sort_by("id")
        ids = shard["id"].to_numpy()
        shard_matrix = to_matrix(shard["vector"]).astype(float)
        forest = PrefixForest(shard_matrix, num_trees, seed)

        def search_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            query_ids = block["id"].to_numpy()
            query_matrix = to_matrix(block["vector"], shard_matrix.shape[1]).astype(
                float
            )
            min_scores = block["floor"].fill_null(-math.inf).to_pylist()
            results = (
                forest.search(
                    query, hashes, k, recall, (ids == query_id) & skip_own_id, min_score
                )
                for query_id, query, hashes, min_score in zip(
                    query_ids, query_matrix, forest.hashes(query_matrix), min_scores
                )
            )
            rows, scores = zip(*results)
            query_indices = np.repeat(np.arange(len(block)), list(map(len, rows)))
            return query_indices, ids[np.concatenate(rows)], np.concatenate(scores)

        return search_block

    shards = assign_shards(
        _select_valid_vectors(vectors, id_column, vector_column), shard_vectors
    )
    return search_shards(
        shards,
        _select_valid_vectors(queries, id_column, vector_column),
        build_index,
        k,
        "double",
        block_queries,
    )
