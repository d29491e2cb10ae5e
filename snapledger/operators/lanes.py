"""Skew handling for per-key operations.

Skew arises when unrelated applicants share a placeholder id, one county is far larger than the rest, or one
defect affects a whole file. `split_by_skew` samples the key column and routes rows to one of two lanes:

* Regular keys are shuffled once, by key. Subsequent windows, aggregations and joins are partition-local.
* Hot keys are never collected into one partition. They use map-side partial aggregation, broadcast
  lookups, and ordered scans that run in slices.

Operators are written once against the `Lane` interface, and both lanes produce the same results: the
sample affects only the execution strategy.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from snapledger.operators.rows import first_per_key
from snapledger.operators.scans import Scan, position, scan_sliced, scan_unsliced
from snapledger.operators.sizes import (
    input_bytes,
    estimate_sort_partitions,
    get_task_count,
)

HOT_KEY_ROWS_SETTING = "spark.snapledger.hotKeyRows"
HOT_KEY_SHARE_SETTING = "spark.snapledger.hotKeyShare"
DEFAULT_HOT_KEY_ROWS = 100_000
# Once this many hot keys are isolated, no remaining key can hold more than 1/4096 of the rows.
MAX_HOT_KEYS = 4096
MAX_SLICES = 20_000
_NUM_SALTS = 64
_SAMPLED_ROWS_PER_HOT_KEY = 100
_STORED_BYTES_PER_ROW = 50


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys)


@dataclass(frozen=True)
class Lane:
    """Execution strategy for regular keys, whose rows easily fit in a single task."""

    keys: tuple[str, ...]
    hot_hashes: tuple[int, ...]
    buckets: int | None = field(default=None, kw_only=True)

    def rows(self, table: DataFrame) -> DataFrame:
        """Filter any table that has the key columns to the rows in this lane."""
        return table.filter(~self._is_hot()) if self.hot_hashes else table

    def gather(self, table: DataFrame) -> DataFrame:
        """Return this lane's rows, partitioned to minimize further shuffles in per-key operations."""
        rows = self.rows(table)
        return (
            rows.repartition(self.buckets, *self.keys)
            if self.buckets
            else rows.repartition(*self.keys)
        )

    def portioned(self, rows: DataFrame) -> DataFrame:
        """Return `gather` output with the partition count from `split_by_skew_for_sort`, for sort-based aggregation."""
        return rows

    def thinned(
        self, table: DataFrame, per: Sequence[str], order: Sequence[str]
    ) -> DataFrame:
        """Return this lane's rows, reduced if needed so each ``per`` group fits in a task. Its first row is always kept."""
        return self.rows(table)

    def scan(
        self,
        rows: DataFrame,
        order: Sequence[str],
        per: Sequence[str] = (),
        **scans: Scan,
    ) -> DataFrame:
        """Add ordered scan columns, partitioned by the key and the ``per`` columns."""
        return scan_unsliced(rows, [*self.keys, *per], order, scans)

    def lookup(
        self, rows: DataFrame, table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join this lane's rows to a table with at most one row per key."""
        return rows.join(table, list(self.keys), how)

    def extend(self, table: DataFrame, rows: DataFrame) -> DataFrame:
        """Left join a table with one row per key to the rows that were sampled for skew."""
        return self.rows(table).join(rows, list(self.keys), "left")

    def meet(self, rows: DataFrame, table: DataFrame) -> DataFrame:
        """Join this lane's rows to a table with any number of rows per key."""
        return rows.join(table, list(self.keys))

    def totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add per-key aggregates to each row."""
        window = Window.partitionBy(*self.keys)
        return rows.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )

    def _is_hot(self) -> Column:
        return _key_hash(self.keys).isin(*self.hot_hashes)


@dataclass(frozen=True)
class HotLane(Lane):
    """Execution strategy for hot keys, whose rows must stay distributed across many tasks."""

    slice_count: int

    def rows(self, table: DataFrame) -> DataFrame:
        return table.filter(self._is_hot())

    def gather(self, table: DataFrame) -> DataFrame:
        return self.rows(table)

    def portioned(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self.buckets) if self.buckets else rows

    def thinned(
        self, table: DataFrame, per: Sequence[str], order: Sequence[str]
    ) -> DataFrame:
        return first_per_key(self.rows(table), per, order)

    def scan(
        self,
        rows: DataFrame,
        order: Sequence[str],
        per: Sequence[str] = (),
        **scans: Scan,
    ) -> DataFrame:
        return scan_sliced(rows, [*self.keys, *per], order, scans, self.slice_count)

    def lookup(
        self, rows: DataFrame, table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        # Safe to broadcast: one row per key and at most MAX_HOT_KEYS keys.
        return rows.join(broadcast(self.rows(table)), list(self.keys), how)

    def extend(self, table: DataFrame, rows: DataFrame) -> DataFrame:
        # Every hot key has matching rows, so an inner join is equivalent to the left join.
        return self.lookup(rows, table)

    def meet(self, rows: DataFrame, table: DataFrame) -> DataFrame:
        salted_df = rows.withColumn(
            "_salt", pmod(F.hash(*rows.columns), lit(_NUM_SALTS))
        )
        replicated_df = self.rows(table).withColumn(
            "_salt", explode(sequence(lit(0), lit(_NUM_SALTS - 1)))
        )
        return salted_df.join(replicated_df, [*self.keys, "_salt"]).drop("_salt")

    def totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        # A struct key makes the join null-safe, so null keys also get their totals.
        keyed_df = rows.withColumn("_key", struct(*self.keys))
        totals_df = keyed_df.groupBy("_key").agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )
        return keyed_df.join(broadcast(totals_df), "_key").drop("_key")


@dataclass(frozen=True)
class Lanes:
    """A set of lanes that together cover all keys."""

    lanes: tuple[Lane, ...]

    def run(self, transform: Callable[[Lane], DataFrame]) -> DataFrame:
        """Apply ``transform`` to each lane and union the results."""
        return reduce(DataFrame.unionByName, map(transform, self.lanes))

    def scan(self, rows: DataFrame, order: Sequence[str], **scans: Scan) -> DataFrame:
        """Apply `Lane.scan` across all lanes."""
        return self.run(lambda lane: lane.scan(lane.rows(rows), order, **scans))

    def lookup(
        self, rows: DataFrame, table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Apply `Lane.lookup` across all lanes."""
        return self.run(lambda lane: lane.lookup(lane.rows(rows), table, how))

    def totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Apply `Lane.totals` across all lanes."""
        return self.run(lambda lane: lane.totals(lane.rows(rows), **aggregates))


def _estimate_hot_key_sizes(
    rows: DataFrame, keys: Sequence[str], row_threshold: int, share_threshold: float
) -> dict[int, float]:
    """Return the estimated row count of each hot key, keyed by its hash."""
    if input_bytes(rows) < row_threshold * _STORED_BYTES_PER_ROW:
        return {}
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / row_threshold)
    counts_df = (
        rows.select(_key_hash(keys).alias("hash"))
        .sample(fraction, seed=0)
        .rollup("hash")
        .count()
    )
    top_counts = (
        counts_df.filter(f"count > {row_threshold * fraction}")
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS + 1)
    )
    key_sizes = {row["hash"]: row["count"] / fraction for row in top_counts}
    total_rows = key_sizes.pop(None, 0)
    return {
        key_hash: size
        for key_hash, size in key_sizes.items()
        if size > total_rows * share_threshold
    }


def split_by_skew(rows: DataFrame, *keys: str, buckets: int | None = None) -> Lanes:
    """Detect hot keys and return the lanes, using one small sampling job that reads only the key columns.

    A key is hot if it exceeds the row threshold and is larger than an average shuffle partition. Inputs of
    only a few megabytes are assumed to have no hot keys. With no keys, the whole table is one group. Pass the
    ``buckets`` count of a table bucketed by these keys to co-partition the regular lane with it.
    """
    return _build_lanes(rows, keys, buckets=buckets)


def split_by_skew_for_sort(rows: DataFrame, *keys: str, weight: int = 1) -> Lanes:
    """Like `split_by_skew`, for sort-heavy work. Each lane uses the partition count from `estimate_sort_partitions`."""
    return _build_lanes(rows, keys, tasks=estimate_sort_partitions(rows, weight))


def _build_lanes(
    rows: DataFrame,
    keys: tuple[str, ...],
    buckets: int | None = None,
    tasks: int | None = None,
) -> Lanes:
    spark = rows.sparkSession
    row_threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    share_threshold = float(
        spark.conf.get(
            HOT_KEY_SHARE_SETTING, str(1 / max(tasks or 0, get_task_count(spark)))
        )
    )
    hot_key_sizes = _estimate_hot_key_sizes(rows, keys, row_threshold, share_threshold)
    regular_lane = Lane(keys, tuple(hot_key_sizes), buckets=buckets or tasks)
    if not hot_key_sizes:
        return Lanes((regular_lane,))
    slice_count = max(
        int(sum(hot_key_sizes.values()) / row_threshold),
        2 * spark.sparkContext.defaultParallelism,
    )
    hot_lane = HotLane(
        keys, tuple(hot_key_sizes), min(slice_count, MAX_SLICES), buckets=tasks
    )
    return Lanes((regular_lane, hot_lane) if keys else (hot_lane,))


def add_row_numbers(
    rows: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global row number starting at 1. All but small inputs are processed in slices."""
    return split_by_skew(rows).scan(rows, order, **{output_col: position()})
