"""Size heuristics that choose an execution strategy and never affect results."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length, struct

BROADCAST_ROWS_SETTING = "spark.snapledger.broadcastRows"
DEFAULT_BROADCAST_ROWS = 20_000
SORTED_ROWS_SETTING = "spark.snapledger.sortedRows"
DEFAULT_SORTED_ROWS = 200_000
_MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_MIN_BYTES_PER_ROW = 10
_TYPICAL_BYTES_PER_ROW = 400
_MIN_REPARTITION_BYTES = 2 * 1024 * 1024
_MAX_REPARTITION_BYTES_PER_CORE = 32 * 1024 * 1024


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks the session uses for a large stage."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, based on input file sizes. It greatly overestimates after a join."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def input_bytes(table: DataFrame) -> int:
    """Return the total size of a table's input files, ignoring column pruning."""
    sources = table._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def _get_broadcast_row_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def is_quick_to_scan(table: DataFrame) -> bool:
    """Check whether a table's input is so small that pre-aggregating it would cost more than it saves."""
    return (
        input_bytes(table)
        < _get_broadcast_row_limit(table.sparkSession) * _TYPICAL_BYTES_PER_ROW
    )


def is_broadcastable(table: DataFrame) -> bool:
    """Check whether a table can be broadcast: its size estimate is tiny, or its actual rows and bytes fit the limits."""
    row_limit = _get_broadcast_row_limit(table.sparkSession)
    if estimate_size_bytes(table) < row_limit * _MIN_BYTES_PER_ROW:
        return True
    row_sizes = table.select(
        octet_length(struct("*").cast("string")).alias("width")
    ).limit(row_limit + 1)
    row_count, size_bytes = row_sizes.selectExpr(
        "count(*)", "coalesce(sum(width), 0)"
    ).first()
    return row_count <= row_limit and size_bytes <= _MAX_BROADCAST_BYTES


def estimate_sort_partitions(table: DataFrame, weight: int = 1) -> int | None:
    """Return a partition count that bounds the rows sorted per task, or None if one task could sort the whole table.

    Spark sizes tasks by compressed bytes and caps them at the session's shuffle partitions, so per-task sorts grow
    with the table. Each row counts ``weight`` times, to account for operations that explode rows before sorting.
    """
    spark = table.sparkSession
    row_limit = (
        int(spark.conf.get(SORTED_ROWS_SETTING, str(DEFAULT_SORTED_ROWS))) / weight
    )
    if (
        input_bytes(table) < row_limit * _MIN_BYTES_PER_ROW
        or (row_count := table.count()) <= row_limit
    ):
        return None
    return max(math.ceil(row_count / row_limit), spark.sparkContext.defaultParallelism)


def ensure_parallelism(table: DataFrame) -> DataFrame:
    """Repartition a table across all cores before expensive per-row work, if it has too few input splits.

    This only applies to moderately sized tables with few files; a large table is never shuffled.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    is_medium_sized = (
        _MIN_REPARTITION_BYTES
        < estimate_size_bytes(table)
        < cores * _MAX_REPARTITION_BYTES_PER_CORE
    )
    return (
        table.repartition(cores)
        if is_medium_sized and len(table.inputFiles()) < cores / 2
        else table
    )
