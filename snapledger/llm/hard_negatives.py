"""Hard negative mining: find rows with a different label that score just below a positive.

The index stores each vector's norm and its angles to a few reference directions. By the triangle inequality,
these bound the angle between an anchor and a row. The cosines of those bounds, multiplied by both norms and
rounded outward, bound the score. The exact integer score is computed only if the bounds overlap the target
score window, whose lower bound rises as soon as it holds enough rows. Results are exact for any choice of
references, which affects only the fraction of rows scored. Similar bounds on whole `cones` prune the shards
that have no candidates for a window.
"""

from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, coalesce, col, floor, lit, sqrt, struct

from snapledger.llm.arrays import matrix_to_list_array
from snapledger.llm.cones import (
    COSINE_TOLERANCE,
    Cones,
    sample_unit_vectors,
    farthest_point_sample,
    assign_cones,
)
from snapledger.llm.frames import deduplicate_by_id
from snapledger.llm.vector_search import (
    QUERIES_PER_BLOCK,
    SCORE_LIMIT,
    VECTORS_PER_SHARD,
    BlockSearch,
    clip_to_scores,
    exact_inner_products,
    to_integer_vector,
    search_shards,
    squared_norm,
    to_matrix,
    fail_on_score_overflow,
)
from snapledger.operators.arrow import portable_arrow_udf
from snapledger.sources.scratch import stage

_INITIAL_SCORING_BATCH_SIZE = 64
_MAX_SCORING_BATCH_SIZE = 2048


def _angles(vector_column: str, norm_column: str, references: np.ndarray) -> Column:
    @portable_arrow_udf("array<float>")
    def compute_reference_angles(vectors: pa.Array, norms: pa.Array) -> pa.Array:
        cosines = (
            to_matrix(vectors, references.shape[1])
            @ references.T
            / np.maximum(norms.to_numpy(), 1)[:, None]
        )
        return matrix_to_list_array(np.arccos(cosines.clip(-1, 1)).astype(np.float32))

    return compute_reference_angles(vector_column, norm_column)


def score_bounds(
    angles: np.ndarray, anchor_angles: np.ndarray, scales: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each row's score against an anchor.

    ``angles`` has a row per reference and a column per indexed row. ``scales`` holds the products of the norms.
    """
    min_angle = np.abs(angles - anchor_angles[:, None]).max(axis=0)
    # The opposite of a reference direction may give a tighter bound than the reference itself.
    max_angle = np.pi - np.abs(angles + (anchor_angles[:, None] - np.pi)).max(axis=0)
    lower = scales * (np.cos(max_angle) - COSINE_TOLERANCE)
    upper = scales * (np.cos(min_angle) + COSINE_TOLERANCE)
    return np.floor(lower).clip(max=SCORE_LIMIT), np.ceil(upper).clip(min=-SCORE_LIMIT)


class AngleFilter:
    """Searches one index shard for the top ``k`` rows within each score window.

    A window holds its anchor's ``anchor_id``, ``label``, ``vector``, ``norm`` and ``angles``, the inclusive bounds
    ``low`` and ``high``, and a nullable ``floor``. Depending on ``same_label``, its candidates are either the other
    rows with the anchor's label or the rows with any other label.

    Attributes:
        scored: The number of inner products computed after pruning.
    """

    def __init__(self, shard: pa.Table, k: int, same_label: bool):
        self._ids = shard["id"].to_numpy()
        self._norms = shard["norm"].to_numpy()
        self._vectors = to_matrix(shard["vector"])
        self._angles = np.ascontiguousarray(to_matrix(shard["angles"]).T)
        labels = shard["label"].combine_chunks().dictionary_encode()
        self._labels = labels.indices.to_numpy()
        self._codes = {
            label: code for code, label in enumerate(labels.dictionary.to_pylist())
        }
        self._k = k
        self._same_label = same_label
        self.scored = 0

    def search(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a `BlockSearch`, reusing bounds and scores across consecutive windows of the same anchor."""
        vectors = to_matrix(block["vector"], self._vectors.shape[1])
        angles = to_matrix(block["angles"])
        results = []
        for _, windows in groupby(
            block.drop_columns(["vector", "angles"]).to_pylist(),
            lambda row: row["anchor_id"],
        ):
            results += self._serve_anchor(
                list(windows), vectors[len(results)], angles[len(results)]
            )
        ids, scores = zip(*results)
        return (
            np.repeat(np.arange(len(block)), list(map(len, ids))),
            np.concatenate(ids),
            np.concatenate(scores),
        )

    def _serve_anchor(
        self, windows: list[dict], vector: np.ndarray, angles: np.ndarray
    ) -> list[tuple]:
        """Return the top ids and scores for each window, scoring candidates in descending order of upper bound."""
        anchor = windows[0]
        shares_label = self._labels == self._codes.get(anchor["label"], -1)
        candidates = np.flatnonzero(
            (shares_label == self._same_label) & (self._ids != anchor["anchor_id"])
        )
        ids = self._ids[candidates]
        scales = self._norms[candidates] * anchor["norm"]
        lower, upper = score_bounds(
            self._angles.take(candidates, axis=1), angles, scales
        )
        order = np.argsort(-upper)
        scores = np.zeros(len(candidates), np.int64)
        is_scored = np.zeros(len(candidates), bool)

        def get_exact_scores(indices: np.ndarray) -> np.ndarray:
            unscored = indices[~is_scored[indices]]
            products = exact_inner_products(
                vector,
                self._vectors[candidates[unscored]],
                scales[unscored].max(initial=0),
            )
            scores[unscored], is_scored[unscored] = clip_to_scores(products), True
            self.scored += len(unscored)
            return scores[indices]

        def find_top_k(low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
            pending = order[((lower <= high) & (upper >= low))[order]]
            top_k = candidates[:0]
            batch_size = _INITIAL_SCORING_BATCH_SIZE
            while len(pending):
                batch = pending[:batch_size]
                pending = pending[batch_size:]
                batch_size = min(4 * batch_size, _MAX_SCORING_BATCH_SIZE)
                batch_scores = get_exact_scores(batch)
                if (in_window := (batch_scores >= low) & (batch_scores <= high)).any():
                    top_k = np.append(top_k, batch[in_window])
                    top_k = top_k[np.lexsort((ids[top_k], -scores[top_k]))[: self._k]]
                    low = scores[top_k[-1]] if len(top_k) == self._k else low
                    pending = pending[upper[pending] >= low]
            return ids[top_k], scores[top_k]

        return [
            find_top_k(
                window["low"] if window["floor"] is None else window["floor"],
                window["high"],
            )
            for window in windows
        ]


def build_angle_index(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    references: int = 16,
    sample_rows: int = 2048,
    shard_vectors: int = VECTORS_PER_SHARD,
) -> DataFrame:
    """Index integer vectors as ``id``, ``label`` (string), ``vector``, ``norm``, ``shard``, ``cone`` and ``angles``.

    The index can be persisted and reused. Rows with a null id, label, vector or vector component are dropped.
    Rows are deduplicated by id, keeping the greatest vector and label. Zero and empty vectors are included,
    and shorter vectors are treated as zero-padded. Other columns are not read.

    Args:
        references: The number of reference directions. One per cluster of vectors prunes well.
        sample_rows: The maximum number of vectors sampled to select the references. All rows are still indexed.
    """
    projected_df = df.select(
        col(id_column).cast("bigint").alias("id"),
        col(label_column).cast("string").alias("label"),
        to_integer_vector(df, vector_column).alias("vector"),
    )
    valid_df = projected_df.filter(
        "label IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
    )
    vectors_df = stage(
        deduplicate_by_id(valid_df, "id", "vector", "label").withColumn(
            "norm", sqrt(squared_norm("vector"))
        )
    )
    directions = farthest_point_sample(
        sample_unit_vectors(vectors_df, sample_rows), references
    )
    return stage(
        assign_cones(vectors_df, shard_vectors).withColumn(
            "angles", _angles("vector", "norm", directions)
        )
    )


def _top_k_in_score_ranges(
    index: DataFrame, cones: Cones, windows: DataFrame, k: int, same_label: bool
) -> DataFrame:
    def create_searcher(shard: pa.Table) -> BlockSearch:
        return AngleFilter(shard, k, same_label).search

    route = partial(
        cones.worth_visiting, low=coalesce("floor", "low"), high=col("high")
    )
    return fail_on_score_overflow(
        search_shards(
            index.drop("cone"),
            windows,
            create_searcher,
            k,
            "bigint",
            QUERIES_PER_BLOCK,
            route,
        )
    )


def mine_hard_negatives(
    index: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
) -> DataFrame:
    """For each anchor's top ``positives``, find the top ``negatives`` within a percentage range of the positive score.

    ``anchors`` is any subset of the index. Positives are the other rows with the anchor's label, and negatives are
    rows with a different label. Both are ranked by integer inner product, with ties broken by the smaller id, and
    all are returned if there are fewer than requested. The range is inclusive, and a positive that scores below 0
    has no negatives.

    The output columns are ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score``
    and ``negative_score``. The result is empty if the index or the anchors are empty. The job fails only if the
    score of a selected positive overflows 64 bits.
    """
    if not 0 <= low_percent < high_percent <= 100:
        raise ValueError(
            "the window must lie between 0 and 100 percent, with its lower end first"
        )
    anchors = stage(
        anchors.select(
            col("id").alias("anchor_id"), "label", "vector", "norm", "angles"
        )
    )
    unbounded_window = {
        "id": col("anchor_id"),
        "low": lit(-SCORE_LIMIT),
        "high": lit(SCORE_LIMIT),
    }
    cones = Cones.of(index)
    positives_df = _top_k_in_score_ranges(
        index, cones, anchors.withColumns(unbounded_window), positives, same_label=True
    )

    one_percent = col("positive_score").cast("decimal(19, 0)") / 100
    negative_window = {
        "id": struct("anchor_id", "positive_id", "positive_score"),
        "low": ceil(one_percent * low_percent).cast("bigint"),
        "high": floor(one_percent * high_percent).cast("bigint"),
    }
    pairs_df = positives_df.selectExpr(
        "query_id AS anchor_id", "vec_id AS positive_id", "score AS positive_score"
    )
    windows_df = stage(
        pairs_df.join(anchors, "anchor_id")
        .withColumns(negative_window)
        .filter("low <= high")
    )
    return _top_k_in_score_ranges(
        index, cones, windows_df, negatives, same_label=False
    ).selectExpr(
        "query_id.anchor_id",
        "query_id.positive_id",
        "rank",
        "vec_id AS negative_id",
        "query_id.positive_score",
        "score AS negative_score",
    )
