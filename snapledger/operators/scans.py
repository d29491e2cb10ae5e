"""Skew-tolerant window functions over ordered groups: row numbers, lag/lead and running aggregates.

A plain window processes a whole group in one task. Each `Scan` therefore also defines how to aggregate
a slice (range partition) of a group and carry the result into other slices, which lets `scan_sliced`
distribute a very large group across the cluster. `snapledger.operators.lanes` picks the strategy per key.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    dense_rank,
    greatest,
    isnotnull,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from snapledger.sources.scratch import stage


class Scan(NamedTuple):
    """Definition of one output column of an ordered scan.

    Attributes:
        local: Computes the value over a window of ordered rows.
        summary: Aggregates a slice, given the rows' sort key.
        carry: Computes the value carried in from other slices, given the summary and a window of ordered slices.
        merge: Combines the local and carried values into the final result.
    """

    local: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _additive_scan(
    local: Callable[[WindowSpec], Column], summary: Callable[[Column], Column]
) -> Scan:
    return Scan(
        local,
        summary,
        carry=lambda total, slice_window: F.sum(total).over(_before(slice_window)),
        merge=lambda local_value, carried: local_value + coalesce(carried, lit(0)),
    )


def _last_non_null_scan(
    value: Column | str, frame: Callable[[WindowSpec], WindowSpec]
) -> Scan:
    return Scan(
        local=lambda window: last(value, ignorenulls=True).over(frame(window)),
        summary=lambda sort_key: max_by(value, when(isnotnull(value), sort_key)),
        carry=lambda last_value, slice_window: last(last_value, ignorenulls=True).over(
            _before(slice_window)
        ),
        merge=coalesce,
    )


def _extremum_scan(value: Column | str, agg_func: Callable, merge: Callable) -> Scan:
    return Scan(
        local=lambda window: agg_func(value).over(_cumulative_frame(window)),
        summary=lambda _: agg_func(value),
        carry=lambda extremum, slice_window: agg_func(extremum).over(
            _before(slice_window)
        ),
        merge=merge,
    )


def position() -> Scan:
    """Compute the 1-based row number within the group."""
    return _additive_scan(
        lambda window: row_number().over(window).cast("bigint"), count
    )


def dense_position() -> Scan:
    """Compute the dense rank: like `position`, but tied rows share a rank."""
    return _additive_scan(
        lambda window: dense_rank().over(window).cast("bigint"), count_distinct
    )


def running_sum(value: Column | str) -> Scan:
    """Compute the sum up to and including the current row. ``value`` must not be null."""
    return _additive_scan(
        lambda window: F.sum(value).over(_cumulative_frame(window)),
        lambda _: F.sum(value),
    )


def running_min(value: Column | str) -> Scan:
    """Compute the minimum up to and including the current row."""
    return _extremum_scan(value, F.min, least)


def running_max(value: Column | str) -> Scan:
    """Compute the maximum up to and including the current row."""
    return _extremum_scan(value, F.max, greatest)


def latest(value: Column | str) -> Scan:
    """Forward-fill with the last non-null value up to and including the current row."""
    return _last_non_null_scan(value, _cumulative_frame)


def previous(value: Column | str) -> Scan:
    """Get the last non-null value before the current row. Wrap the value in a struct to preserve nulls."""
    return _last_non_null_scan(value, _before)


def lead_value(value: Column | str) -> Scan:
    """Get the next row's value, or null for the last row. ``value`` must not be null."""
    return Scan(
        local=lambda window: lead(value).over(window),
        summary=lambda sort_key: min_by(value, sort_key),
        carry=lambda first_value, slice_window: lead(first_value).over(slice_window),
        merge=coalesce,
    )


def scan_unsliced(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], scans: dict[str, Scan]
) -> DataFrame:
    """Add the scan columns using one window partition per group. Use only for groups known to be small."""
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {name: scan.local(group_window) for name, scan in scans.items()}
    )


def scan_sliced(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: dict[str, Scan],
    slice_count: int,
) -> DataFrame:
    """Add the scan columns for groups of any size by range-partitioning the rows into similarly sized slices."""
    # Every job resamples the range boundaries, so the slice ids must be materialized.
    partitioned = df.repartitionByRange(slice_count, *keys, *order_by)
    sliced = stage(partitioned.withColumn("_slice", spark_partition_id()))
    join_key = struct(*keys, "_slice").alias("_piece")

    sort_key = struct(*order_by)
    summaries = sliced.groupBy(*keys, "_slice").agg(
        *(s.summary(sort_key).alias(n) for n, s in scans.items())
    )
    group_window = Window.partitionBy(*keys)
    carried = struct(
        *(
            s.carry(col(n), group_window.orderBy("_slice")).alias(n)
            for n, s in scans.items()
        )
    )
    # Only a slice's first and last groups can span other slices, so at most two rows per slice are broadcast.
    carries = summaries.select(
        join_key,
        carried.alias("_carried"),
        count("*").over(group_window).alias("_pieces"),
    )
    carries = broadcast(carries.filter("_pieces > 1").drop("_pieces"))

    scanned = scan_unsliced(sliced, [*keys, "_slice"], order_by, scans).select(
        "*", join_key
    )
    merged = {
        name: scan.merge(col(name), col("_carried")[name])
        for name, scan in scans.items()
    }
    return (
        scanned.join(carries, "_piece", "left")
        .withColumns(merged)
        .drop("_piece", "_slice", "_carried")
    )
