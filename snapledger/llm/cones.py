"""Shard vectors by direction so that an exact search can prune whole shards.

The first wave of shards is a random sample of all vectors. Every query searches it to get an initial score floor.
Each remaining vector is assigned to the *cone* (angular cluster) of its nearest medoid, out of a bounded number.
Cones are concatenated and split into evenly sized shards, so small cones share a shard and large ones span many.

A cone's angular radius and its minimum and maximum norm bound every score within it. A query is routed only to the
shards of cones whose bounds overlap its current score range. Pruning does not affect the results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, floor, lit, pmod, xxhash64

from snapledger.llm.arrays import sizes_to_offsets, find_run_starts, to_list_array
from snapledger.llm.vector_search import SCORE_LIMIT, to_matrix, iter_shard_waves
from snapledger.operators.arrow import portable_arrow_udf
from snapledger.sources.scratch import stage

MAX_CONES = 1024
# Maximum number of vectors sampled for medoid selection.
SAMPLE_ROWS = 8192
# Well above the rounding error of a cosine, given single-precision angles and up to a million dimensions.
COSINE_TOLERANCE = 1e-4
CONE_SCHEMA = "struct<number int, angle double, length double>"
_CONES_PER_SHARD = 16
_REFINEMENT_ITERATIONS = 3
_ROWS_PER_BLOCK = 256


def sample_unit_vectors(vectors: DataFrame, count: int) -> np.ndarray:
    """Sample up to ``count`` nonzero vectors by the hash of their ``id`` and normalize them."""
    nonzero_df = vectors.filter(
        "array_max(vector) != 0 OR array_min(vector) != 0"
    ).orderBy(xxhash64("id"), "id")
    sample = to_matrix(nonzero_df.limit(count).toArrow()["vector"])
    return (
        sample / np.linalg.norm(sample, axis=1, keepdims=True)
        if len(sample)
        else np.ones((1, 1))
    )


def farthest_point_sample(directions: np.ndarray, count: int) -> np.ndarray:
    """Greedily select up to ``count`` directions, each the farthest from those already selected."""
    selected = [0]
    max_cosines = directions @ directions[0]
    while len(selected) < min(count, len(directions)):
        selected.append(max_cosines.argmin())
        max_cosines = np.maximum(max_cosines, directions @ directions[selected[-1]])
    return directions[selected]


def _select_medoids(directions: np.ndarray, count: int) -> np.ndarray:
    """Seed medoids by farthest-point sampling, then iteratively move each to its cluster's most central direction."""
    medoids = farthest_point_sample(directions, count)
    for _ in range(_REFINEMENT_ITERATIONS):
        cluster_sums = np.zeros_like(medoids)
        np.add.at(cluster_sums, (directions @ medoids.T).argmax(axis=1), directions)
        medoids = directions[np.unique((cluster_sums @ directions.T).argmax(axis=1))]
    return medoids


def _order_by_nearest_neighbour(medoids: np.ndarray) -> np.ndarray:
    """Order medoids by greedy nearest-neighbour traversal so that cones sharing a shard are similar."""
    cosines, order = medoids @ medoids.T, [0]
    while len(order) < len(medoids):
        cosines[:, order[-1]] = -np.inf
        order.append(cosines[order[-1]].argmax())
    return medoids[order]


def _compute_angles_and_norms(
    axes: np.ndarray, vectors: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's angles to all axes, and its norm. A zero vector is orthogonal to every axis."""
    norms = np.linalg.norm(to_matrix(vectors), axis=1)
    cosines = to_matrix(vectors, axes.shape[1]) @ axes.T / np.maximum(norms, 1)[:, None]
    return np.arccos(cosines.clip(-1, 1)), norms


def _iter_row_blocks(row_count: int) -> Iterator[slice]:
    return (
        slice(start, start + _ROWS_PER_BLOCK)
        for start in range(0, row_count, _ROWS_PER_BLOCK)
    )


def _find_nearest_cone(medoids: np.ndarray) -> Column:
    @portable_arrow_udf(CONE_SCHEMA)
    def find_nearest_medoid(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for block in _iter_row_blocks(len(vectors)):
                angles, norms = _compute_angles_and_norms(medoids, vectors[block])
                cone = {
                    "number": angles.argmin(axis=1).astype(np.int32),
                    "angle": angles.min(axis=1),
                }
                yield pa.record_batch(cone | {"length": norms}).to_struct_array()

    return find_nearest_medoid("vector")


def assign_cones(vectors: DataFrame, shard_size: int) -> DataFrame:
    """Assign each integer vector a ``shard`` of about ``shard_size`` rows and a ``cone`` (null in the first wave)."""
    shard_count = max(1, math.ceil(vectors.count() / shard_size))
    first_wave_size = len(next(iter_shard_waves(shard_count)))
    hash_shard = pmod(xxhash64("id"), lit(shard_count)).cast("int")
    hashed_df = vectors.withColumns(
        {"shard": hash_shard, "cone": lit(None).cast(CONE_SCHEMA)}
    )
    if shard_count == first_wave_size:
        return hashed_df
    remaining_df = hashed_df.filter(col("shard") >= first_wave_size)
    cone_count = min(_CONES_PER_SHARD * shard_count, MAX_CONES)
    medoids = _order_by_nearest_neighbour(
        _select_medoids(sample_unit_vectors(remaining_df, SAMPLE_ROWS), cone_count)
    )
    clustered_df = stage(remaining_df.withColumn("cone", _find_nearest_cone(medoids)))
    counts_by_cone = dict(clustered_df.groupBy("cone.number").count().collect())
    sizes = np.array(
        [counts_by_cone.get(cone_id, 0) for cone_id in range(len(medoids))]
    )
    cone_offset, cone_size = (
        lit(values)[col("cone.number")] for values in (np.cumsum(sizes) - sizes, sizes)
    )
    position = cone_offset + pmod(xxhash64("id", "cone.number"), cone_size)
    resharded_df = clustered_df.withColumn(
        "shard", (first_wave_size + floor(position / shard_size)).cast("int")
    )
    return hashed_df.filter(col("shard") < first_wave_size).union(resharded_df)


@dataclass(frozen=True, eq=False)
class Cones:
    """Pruning statistics for each cone of an index. An index has at most `MAX_CONES` cones.

    Attributes:
        axes: The unit axis of each cone, one per row.
        radii: An upper bound on the angle between each cone's axis and its vectors.
        lengths: The minimum and maximum vector norm of each cone, as two rows.
        shards: The first and last shard that holds vectors of each cone, as two rows.
    """

    axes: np.ndarray
    radii: np.ndarray
    lengths: np.ndarray
    shards: np.ndarray

    @classmethod
    def of(cls, index: DataFrame) -> "Cones":
        """Compute cone statistics from the output of `assign_cones`, even if rows have since been removed."""
        stats_df = (
            index.filter("cone IS NOT NULL")
            .groupBy("cone.number")
            .agg(
                expr("min_by(vector, cone.angle) AS axis"),
                expr("min(cone.angle) + max(cone.angle) AS radius"),
                expr("array(min(cone.length), max(cone.length)) AS lengths"),
                expr("array(min(shard), max(shard)) AS shards"),
            )
        )
        stats = stats_df.toArrow().sort_by("number")
        axes = to_matrix(stats["axis"])
        ranges = (to_matrix(stats[name], 2).T for name in ("lengths", "shards"))
        return cls(
            axes / np.maximum(np.linalg.norm(axes, axis=1, keepdims=True), 1),
            stats["radius"].to_numpy(),
            *ranges
        )

    def score_bounds(self, queries: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds, each with a row per query and a column per cone."""
        angles, norms = _compute_angles_and_norms(self.axes, queries)
        min_cos = np.cos(np.minimum(angles + self.radii, np.pi)) - COSINE_TOLERANCE
        max_cos = np.cos(np.maximum(angles - self.radii, 0)) + COSINE_TOLERANCE
        min_scale, max_scale = norms[:, None] * self.lengths[:, None]
        lower = np.minimum(min_cos * min_scale, min_cos * max_scale)
        upper = np.maximum(max_cos * min_scale, max_cos * max_scale)
        return lower.clip(max=SCORE_LIMIT), upper.clip(min=-SCORE_LIMIT)

    def worth_visiting(self, wave: range, low: Column, high: Column) -> Column:
        """Return the shards in ``wave`` that may hold a score from ``low`` to ``high`` for a query's ``vector``.

        A null bound leaves that side of the range unbounded.
        """
        shard_ranges = (
            range(max(first, wave.start), min(last + 1, wave.stop))
            for first, last in self.shards.T
        )
        shard_cone_pairs = sorted(
            (shard, cone)
            for cone, shard_range in enumerate(shard_ranges)
            for shard in shard_range
        )
        if not shard_cone_pairs:
            return array().cast("array<int>")
        shards, cones = np.array(shard_cone_pairs, np.int32).T
        starts = find_run_starts(shards)

        @portable_arrow_udf("array<int>")
        def find_candidate_shards(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for vectors, lows, highs in batches:
                for block in _iter_row_blocks(len(vectors)):
                    lower, upper = self.score_bounds(vectors[block])
                    overlaps = (upper >= lows[block].to_numpy()[:, None]) & (
                        lower <= highs[block].to_numpy()[:, None]
                    )
                    shard_mask = np.logical_or.reduceat(
                        overlaps[:, cones], starts, axis=1
                    )
                    yield to_list_array(
                        shards[starts][np.nonzero(shard_mask)[1]],
                        sizes_to_offsets(shard_mask.sum(axis=1)),
                    )

        return find_candidate_shards(
            "vector", coalesce(low, lit(-math.inf)), coalesce(high, lit(math.inf))
        )
