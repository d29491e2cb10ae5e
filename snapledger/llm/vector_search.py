"""Shared vector search utilities: validation, exact scoring, sharding and merging per-shard results.

Vectors are hash-partitioned by id into shards of bounded size, so neither dense clusters nor heavily
duplicated vectors cause skew. Each task receives one shard and loads its index once. Queries are then
streamed through it in blocks, and only the top few rows per query are shuffled downstream.

Shards are searched in *waves* of increasing size. Each query carries its k-th best score so far into the
next wave as ``floor``, a lower bound on the score of any result. An index can therefore prune using the
results of all earlier shards rather than just its own, and a wave adds about 3 * k rows per query
regardless of its shard count.
The exact searches partition their later shards by direction instead, and skip some of them; see `cones`.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    col,
    desc,
    explode,
    expr,
    format_string,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from snapledger.llm.arrays import flatten_list_array
from snapledger.llm.frames import deduplicate_by_id
from snapledger.operators.arrow import map_batches
from snapledger.sources.scratch import stage

VECTORS_PER_SHARD = 16_384
QUERIES_PER_BLOCK = 4096
# Overflow sentinel: represents any integer score of this magnitude or greater.
SCORE_LIMIT = 2**63 - 2
_FLOAT64_EXACT_LIMIT = 2.0**52
_INT64_EXACT_LIMIT = 2.0**62
_WAVE_GROWTH_FACTOR = 4

# Takes a block of queries and returns, per result, the query's index in the block, the vector id and the score.
BlockSearch = Callable[[pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]]


def squared_norm(vector: Column | str) -> Column:
    """Return the squared L2 norm in double precision. Null, NaN and infinite components propagate to the result."""
    return aggregate(
        vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")
    )


def select_valid_vectors(
    df: DataFrame,
    id_column: str,
    vector: Column,
    is_valid_norm: Callable[[Column], Column],
) -> DataFrame:
    """Select ``id`` and ``vector`` from rows with a valid `squared_norm`, keeping the greatest vector per id."""
    vectors = df.select(
        col(id_column).cast("bigint").alias("id"), vector.alias("vector")
    )
    return deduplicate_by_id(
        vectors.filter(is_valid_norm(squared_norm("vector"))), "id", "vector"
    )


def to_integer_vector(df: DataFrame, column: str) -> Column:
    """Cast a vector column to ``array<bigint>``, raising ``ValueError`` if its element type is not integral."""
    if df.schema[column].dataType.elementType.typeName() not in (
        "byte",
        "short",
        "integer",
        "long",
    ):
        raise ValueError("exact scores need vectors of integers; see quantized()")
    return col(column).cast("array<bigint>")


def exact_inner_products(
    queries: np.ndarray, vectors: np.ndarray, max_magnitude: float
) -> np.ndarray:
    """Compute pairwise inner products of integer rows in the fastest dtype that is exact up to ``max_magnitude``."""
    exact_dtype = (
        np.float64
        if max_magnitude < _FLOAT64_EXACT_LIMIT
        else np.int64 if max_magnitude < _INT64_EXACT_LIMIT else object
    )
    return queries.astype(exact_dtype) @ vectors.astype(exact_dtype).T


def clip_to_scores(products: np.ndarray) -> np.ndarray:
    """Convert `exact_inner_products` results to int64, clipping overflowing values to +/- `SCORE_LIMIT`."""
    return (
        products.clip(-SCORE_LIMIT, SCORE_LIMIT)
        if products.dtype == object
        else products
    ).astype(np.int64)


def fail_on_score_overflow(results: DataFrame) -> DataFrame:
    """Return the rows unchanged, but fail the job if any ``score`` overflowed 64 bits."""
    overflow_error = raise_error(
        format_string(
            "a score of vector %d doesn't fit 64 bits; scale it down", "vec_id"
        )
    )
    return results.withColumn(
        "score",
        when(F.abs("score") < SCORE_LIMIT, col("score")).otherwise(overflow_error),
    )


def assign_shards(vectors: DataFrame, shard_size: int) -> DataFrame:
    """Add a ``shard`` column that hashes ids into shards of about ``shard_size`` rows."""
    shard_count = max(1, math.ceil(vectors.count() / shard_size))
    return vectors.withColumn(
        "shard", pmod(xxhash64("id"), lit(shard_count)).cast("int")
    )


def to_matrix(
    vectors: pa.ChunkedArray | pa.Array, width: int | None = None
) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``width`` (default: the longest vector's length)."""
    values, offsets = flatten_list_array(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = np.diff(offsets)
    matrix = np.zeros(
        (len(lengths), max(lengths.max(initial=0), width or 0)), values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def iter_shard_waves(shard_count: int) -> Iterator[range]:
    """Yield consecutive, geometrically growing ranges that cover all shards."""
    start, stop = 0, _WAVE_GROWTH_FACTOR
    while start < shard_count:
        yield range(start, min(stop, shard_count))
        start, stop = stop, stop * _WAVE_GROWTH_FACTOR


def every_shard(wave: range) -> Column:
    """Route a query to every shard in the wave."""
    return sequence(lit(wave[0]), lit(wave[-1]))


def _best(results: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _unpack_struct_column(batch: pa.RecordBatch, name: str) -> pa.Table:
    return pa.Table.from_struct_array(batch[name].drop_null())


def search_shards(
    index: DataFrame,
    queries: DataFrame,
    open_shard: Callable[[pa.Table], BlockSearch],
    k: int,
    score_type: str,
    block_queries: int,
    route: Callable[[range], Column] = every_shard,
) -> DataFrame:
    """Return each query's top ``k`` results across all shards: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``open_shard`` is called once per ``shard`` with that shard's rows. The search function it returns receives
    queries in ``id`` order and may omit scores below a query's ``floor``, which is null until ``k`` results have
    been found. For each wave after the first, ``route`` returns the array of that wave's shards a query must search.
    """
    if min(k, block_queries) < 1:
        raise ValueError("k and block_queries must be positive")
    null_score = lit(None).cast(score_type)
    result_schema = (
        queries.select("id", expr("bigint(NULL)"), null_score)
        .toDF("query_id", "vec_id", "score")
        .schema
    )

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, search = [], None
        for batch in batches:
            batch_entries = _unpack_struct_column(batch, "entry")
            batch_queries = _unpack_struct_column(batch, "query")
            if len(batch_entries):
                entries.append(batch_entries)
            for start in range(0, len(batch_queries) if entries else 0, block_queries):
                search = search or open_shard(pa.concat_tables(entries))
                block = batch_queries.slice(start, block_queries)
                query_indices, ids, scores = search(block)
                yield pa.record_batch(
                    [block["id"].combine_chunks().take(query_indices), ids, scores],
                    result_schema.names,
                )

    def search_wave(
        shards: range, wave_queries: DataFrame, target_shards: Column
    ) -> DataFrame:
        entries = index.filter(col("shard").between(shards[0], shards[-1])).selectExpr(
            "shard", "struct(*) AS entry"
        )
        routed_queries = wave_queries.select(
            explode(target_shards).alias("shard"),
            struct(*wave_queries.columns).alias("query"),
        )
        partitioned = entries.unionByName(
            routed_queries, allowMissingColumns=True
        ).repartitionById(len(shards), "shard")
        return map_batches(
            partitioned.sortWithinPartitions(asc_nulls_first("query.id")),
            search_shard,
            result_schema,
        )

    first_wave, *later_waves = iter_shard_waves(
        index.selectExpr("coalesce(max(shard), 0) + 1").first()[0]
    )
    results = search_wave(
        first_wave, queries.withColumn("floor", null_score), every_shard(first_wave)
    )
    for shards in later_waves:
        top_k = stage(_best(results, k))
        score_floors = top_k.filter(col("rank") == k).selectExpr(
            "query_id AS id", "score AS floor"
        )
        results = top_k.drop("rank").union(
            search_wave(shards, queries.join(score_floors, "id", "left"), route(shards))
        )
    return _best(results, k)
