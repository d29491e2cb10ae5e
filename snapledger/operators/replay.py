"""Reconstruct records by replaying a change log.

Replay is last-write-wins per field. As an aggregation, it needs no sequential fold over a key's
full log, and a hot key's changes are partially aggregated before the shuffle.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    isnotnull,
    lit,
    map_from_entries,
    max_by,
    sort_array,
    struct,
    to_json,
    when,
)

from snapledger.functions.records import (
    parse_json_record,
    get_field_entry,
    extract_json_members,
)
from snapledger.operators.joins import join_lookup, prefilter_by_batch_keys
from snapledger.operators.lanes import Lane, Lanes, split_by_skew_for_sort
from snapledger.operators.rows import compute_once
from snapledger.operators.scans import position, running_sum
from snapledger.operators.sizes import ensure_parallelism

# Order by effective time, then adds before modifications, then position in the source.
LOG_ORDER = ("snapshot_dt", "op_code", "file_id", "file_lineno", "change_id")
# Ingestion order. It differs from the log order when a snapshot arrives late.
STORED_ORDER = ("created", "file_id", "file_lineno", "change_id")
# A change exploded into one row per field is about the size of this many unexploded rows.
_CHANGE_WEIGHT = 5


def split_log_by_skew(log: DataFrame, key: str = "ncid") -> Lanes:
    """Split a change log into lanes for per-field sorting. A larger log gets more tasks rather than larger ones."""
    return split_by_skew_for_sort(log, key, weight=_CHANGE_WEIGHT)


def with_arrival_times(log: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``created``, the arrival time of each change's file, as required by `STORED_ORDER`."""
    return join_lookup(log, files.select("file_id", "created"), "file_id")


def as_of(log: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the changes effective at or before ``timestamp``, regardless of when their file arrived."""
    return log.filter(col("snapshot_dt") <= timestamp)


def with_field_updates(log: DataFrame, **fields: str) -> DataFrame:
    """Replace ``data`` with one column per field: ``struct(value)`` if the change sets the field, otherwise null.

    Each keyword argument maps an output column name to a field name.
    """
    parsed = compute_once(ensure_parallelism(log), "_record", parse_json_record("data"))
    record = col("_record")
    return parsed.withColumns(
        {name: get_field_entry(record, f) for name, f in fields.items()}
    ).drop("data", "_record")


def last_field_value(update_column: str, condition: Column | None = None) -> Column:
    """Aggregate a `with_field_updates` column to its latest value, optionally over changes matching ``condition``."""
    is_eligible = (
        isnotnull(update_column)
        if condition is None
        else isnotnull(update_column) & condition
    )
    return max_by(f"{update_column}.value", when(is_eligible, struct(*LOG_ORDER)))


def _get_latest_field_values(changes: DataFrame, key: str) -> DataFrame:
    values = changes.select(
        key, *LOG_ORDER, explode(parse_json_record("data")).alias("field", "value")
    )
    latest = values.groupBy(key, "field").agg(
        F.max(struct(*LOG_ORDER, "value")).alias("last")
    )
    return latest.selectExpr(
        key, "field", "last.value", "last.change_id", "last.snapshot_dt AS set_at"
    )


def replay_fields(
    log: DataFrame,
    key: str = "ncid",
    versions_back: int = 0,
    drop_tombstones: bool = False,
) -> DataFrame:
    """Return the latest ``value`` per key and ``field``, with the ``change_id`` and time of the change that set it.

    Args:
        versions_back: Number of most recent changes to exclude for each key.
        drop_tombstones: Exclude deleted fields; by default they appear as ``''`` or null.
    """
    if versions_back < 0:
        raise ValueError("versions_back must not be negative")

    def replay_lane(lane: Lane) -> DataFrame:
        changes = lane.gather(log)
        if versions_back:
            numbered = lane.scan(changes, LOG_ORDER, version_no=position())
            with_counts = lane.totals(numbered, versions=count("*"))
            changes = with_counts.filter(f"version_no <= versions - {versions_back}")
        return _get_latest_field_values(lane.portioned(changes), key)

    fields = split_log_by_skew(log, key).run(replay_lane)
    return fields.filter("value != ''") if drop_tombstones else fields


def replay_records(
    changes: DataFrame, key: str = "ncid", order_by: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Return one row per key with the replayed record as JSON in ``data``, preserving each member's original text."""
    fields = explode_outer(extract_json_members("data")).alias("field", "member")
    members = changes.select(key, *order_by, fields).groupBy(key, "field")
    latest = members.agg(max_by("member", struct(*order_by)).alias("member"))
    # Each key now has one row per field, so the collected list is bounded by the size of one record.
    sorted_members = sort_array(collect_list(struct("field", "member")))["member"]
    return latest.groupBy(key).agg(
        concat(lit("{"), array_join(sorted_members, ","), lit("}")).alias("data")
    )


def compact_changes(log: DataFrame, key: str = "ncid") -> DataFrame:
    """Compact a change log so that each change keeps only the fields no later change overwrites, as strings.

    The ordering columns are preserved, so the result replays the same as the full log, even when combined with
    earlier or later changes. Each key's last empty change is retained so that no key is lost.
    """

    def compact_lane(lane: Lane) -> DataFrame:
        changes = lane.portioned(lane.gather(log))
        values = changes.select(
            key,
            *LOG_ORDER,
            explode_outer(parse_json_record("data")).alias("field", "value"),
        )
        latest = values.groupBy(key, "field").agg(
            F.max(struct(*LOG_ORDER, "value")).alias("last")
        )
        entries = sort_array(
            collect_list(expr("if(field IS NULL, NULL, struct(field, value))"))
        )
        by_change = latest.select(key, "field", "last.*").groupBy(key, *LOG_ORDER)
        return by_change.agg(to_json(map_from_entries(entries)).alias("data"))

    return split_log_by_skew(log, key).run(compact_lane)


def apply_changes(
    state: DataFrame, changes: DataFrame, order_by: Sequence[str], key: str = "ncid"
) -> DataFrame:
    """Apply a batch of inserts and partial updates, and return the new ``data`` for the keys in the batch.

    An ``A`` inserts its record unless the key exists. An ``M`` overwrites the fields it contains, including
    tombstones, and is ignored if the key doesn't exist yet. ``state`` has the key column and ``data``.
    """
    existing = prefilter_by_batch_keys(state, changes, key).join(
        changes.select(key).distinct(), key, "left_semi"
    )
    # Treat each existing record as an add that precedes the whole batch.
    events = changes.selectExpr(
        key, "op_code", "data", "true AS _in_batch", *order_by
    ).unionByName(
        existing.selectExpr(key, "'A' AS op_code", "data", "false AS _in_batch"),
        allowMissingColumns=True,
    )
    event_order = ["_in_batch", *order_by]

    def apply_to_lane(lane: Lane) -> DataFrame:
        with_add_counts = lane.scan(
            lane.gather(events),
            event_order,
            adds=running_sum(expr("int(op_code = 'A')")),
        )
        effective = with_add_counts.filter(
            "if(op_code = 'A', adds = 1, adds > 0) AND data IS NOT NULL"
        )
        return replay_records(lane.portioned(effective), key, event_order)

    return split_log_by_skew(changes, key).run(apply_to_lane)


def replay_keys(log: DataFrame, keys: DataFrame, key: str = "ncid") -> DataFrame:
    """Run `replay_records` for a table of distinct keys. Keys without changes get an empty record."""
    changes = join_lookup(log, keys.select(key), key, "left_semi")
    replayed = split_log_by_skew(changes, key).run(
        lambda lane: replay_records(lane.portioned(lane.gather(changes)), key)
    )
    return keys.drop("data").join(replayed, key, "left").fillna({"data": "{}"})
