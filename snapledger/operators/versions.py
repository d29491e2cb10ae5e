"""Ordered operations on each key's change log: predecessor links, version history and field transitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    expr,
    first,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from snapledger.functions.records import parse_json_record
from snapledger.functions.text import to_integer
from snapledger.functions.times import to_utc_date
from snapledger.operators.lanes import Lane, split_by_skew
from snapledger.operators.replay import LOG_ORDER, with_field_updates
from snapledger.operators.rows import explode_fields, with_json_fields
from snapledger.operators.scans import (
    lead_value,
    latest,
    position,
    previous,
    running_sum,
)
from snapledger.sources.scratch import stage


def _with_last_peer(changes: DataFrame, log: DataFrame, key: str) -> DataFrame:
    """Add ``_peer``, a struct holding the last change with the same key and timestamp."""
    last_peer = max_by(struct(*changes.columns), struct(*LOG_ORDER))
    return split_by_skew(log, key, "snapshot_dt").totals(changes, _peer=last_peer)


def link_changes(log: DataFrame, key: str = "ncid", peers: bool = False) -> DataFrame:
    """Link each change to its predecessor, adding ``prev_change_id``, ``prev_snapshot_dt`` and ``is_latest``.

    With ``peers``, the predecessor is the last other change at or before the same timestamp, so changes
    that share a timestamp may reference each other.
    """
    linked = split_by_skew(log, key).scan(
        log.select(key, *LOG_ORDER),
        LOG_ORDER,
        prev_change_id=previous("change_id"),
        prev_snapshot_dt=previous("snapshot_dt"),
        _next=lead_value("change_id"),
    )
    if peers:
        linked = _with_last_peer(linked, log, key).withColumns(
            {
                f"prev_{name}": expr(
                    f"if(_peer.change_id = change_id, prev_{name}, _peer.{name})"
                )
                for name in ("change_id", "snapshot_dt")
            }
        )
    return linked.withColumn("is_latest", isnull("_next")).drop("_next", "_peer")


def join_change_log(
    entities: DataFrame, log: DataFrame, key: str = "ncid"
) -> DataFrame:
    """Return one row per entity and change, numbered by ``seq``; an entity with no changes gets one with ``seq`` 0."""
    changes = log.select(key, *LOG_ORDER)

    def join_and_number(lane: Lane) -> DataFrame:
        return lane.scan(
            lane.extend(entities, lane.rows(changes)), LOG_ORDER, seq=position()
        )

    return (
        split_by_skew(log, key)
        .run(join_and_number)
        .withColumn("seq", expr("if(change_id IS NULL, 0, seq)"))
    )


def compare_versions(
    entities: DataFrame, log: DataFrame, versions_back: int, key: str = "ncid"
) -> DataFrame:
    """Return one row per entity and ``field``, comparing the stored value with two versions replayed from the log.

    Replaces ``data`` with ``change_count``, ``stored_value``, ``current_value`` (all changes applied) and
    ``earlier_value`` (all but the last ``versions_back``). An entity with no fields gets one row with field ``''``.
    """
    if versions_back < 0:
        raise ValueError("versions_back must not be negative")

    def replay_versions(lane: Lane) -> DataFrame:
        entity_changes = lane.lookup(
            lane.gather(log), entities.select(key), "left_semi"
        )
        versioned = lane.totals(
            lane.scan(entity_changes, LOG_ORDER, version_no=position()),
            versions=count("*"),
        )
        return (
            explode_fields(versioned)
            .groupBy(key, "field", "versions")
            .agg(
                expr("max_by(value, version_no) AS current_value"),
                expr(
                    f"max_by(value, if(version_no <= versions - {versions_back}, version_no, NULL)) AS earlier_value"
                ),
            )
        )

    stored_values = explode_fields(entities.select(key, "data")).withColumnRenamed(
        "value", "stored_value"
    )
    field_values = stored_values.join(
        split_by_skew(log, key).run(replay_versions), [key, "field"], "full"
    )
    # Each key now has one row per field, so this window is not skewed.
    key_window = Window.partitionBy(key)
    compared = field_values.withColumns(
        {
            "change_count": F.max("versions").over(key_window),
            "_last_field": F.max("field").over(key_window),
        }
    )
    filtered = compared.filter("field != '' OR _last_field = ''").drop(
        "versions", "_last_field"
    )
    return entities.drop("data").join(filtered, key).fillna({"change_count": 0})


def _compute_change_deltas(
    lane: Lane, changes: DataFrame, output_fields: Sequence[str]
) -> DataFrame:
    """Return each change's updates to ``output_fields`` and its net effect on the number of non-empty fields."""
    fields = explode_outer(parse_json_record("data")).alias("field", "value")
    values = changes.select(*lane.keys, *LOG_ORDER, fields)
    is_output = col("field").isin(*output_fields)
    values = values.withColumns(
        {"live": expr("if(value != '', 1, 0)"), "value": when(is_output, col("value"))}
    )
    lagged = lane.scan(values, LOG_ORDER, per=["field"], was_live=previous("live"))
    # Aggregating strings requires a sort, so first pre-aggregate the many non-output fields without one.
    deltas = lagged.groupBy(
        *lane.keys, *LOG_ORDER, when(is_output, col("field")).alias("field"), "value"
    ).agg(expr("sum(live - coalesce(was_live, 0)) AS _growth"))
    updates = [
        first(when(col("field") == f, struct("value")), True).alias(f)
        for f in output_fields
    ]
    return deltas.groupBy(*lane.keys, *LOG_ORDER).agg(
        F.sum("_growth").alias("_growth"), *updates
    )


def build_version_history(
    log: DataFrame, output_fields: Sequence[str], key: str = "ncid", peers: bool = False
) -> DataFrame:
    """Return one row per change with the state of the record after that change.

    Each row has ``version_no``, the validity period ``valid_from`` to ``valid_to``, the ``output_fields``, and
    ``field_count``, the number of non-empty fields. With ``peers``, the state includes all changes
    with the same timestamp, even those later in the log.
    """

    def build_versions(lane: Lane) -> DataFrame:
        return lane.scan(
            _compute_change_deltas(lane, lane.gather(log), output_fields),
            LOG_ORDER,
            version_no=position(),
            valid_to=lead_value("snapshot_dt"),
            field_count=running_sum("_growth"),
            **{field: latest(field) for field in output_fields},
        )

    versions = split_by_skew(log, key).run(build_versions)
    if peers:
        peer_columns = {
            name: col("_peer")[name] for name in (*output_fields, "field_count")
        }
        versions = _with_last_peer(stage(versions), log, key).withColumns(peer_columns)
    return versions.selectExpr(
        "change_id",
        key,
        "version_no",
        "snapshot_dt AS valid_from",
        "valid_to",
        *(f"{field}.value AS {field}" for field in output_fields),
        "int(field_count) AS field_count",
    )


def find_transitions(lane: Lane, changes: DataFrame, value: Column) -> DataFrame:
    """Return the changes whose ``value`` differs from the previous one, with ``old_value`` and ``new_value``.

    Null values are skipped, and a key's first value does not count as a transition.
    """
    non_null = changes.select(*lane.keys, *LOG_ORDER, value.alias("new_value")).filter(
        "new_value IS NOT NULL"
    )
    return lane.scan(non_null, LOG_ORDER, old_value=previous("new_value")).filter(
        "old_value != new_value"
    )


def find_county_moves(lane: Lane, changes: DataFrame) -> DataFrame:
    """Apply `find_transitions` to county IDs, skipping tombstones and malformed IDs."""
    return find_transitions(
        lane, with_json_fields(changes, "county_id"), to_integer(col("county_id"))
    )


def join_as_of(
    events: DataFrame, date_col: str, log: DataFrame, key: str = "ncid", **fields: str
) -> DataFrame:
    """Join each event to the given fields of its key's record as of the end of the event's UTC day.

    Each keyword argument maps an output column to a record field; tombstones become null. ``known_since``
    is the timestamp of the last change up to that point. Events and changes are unioned into one
    timeline per key, so the cost scales with the sum of their row counts rather than the product.
    """
    # Events sort after the same day's changes. The hash is only a tiebreaker so slices can split one day's events.
    event_rows = events.selectExpr(
        key,
        f"{date_col} AS _day",
        "1 AS _turn",
        "xxhash64(*) AS change_id",
        "struct(*) AS _event",
    )
    changes = with_field_updates(log, **fields).select(
        key,
        *LOG_ORDER,
        *fields,
        to_utc_date("snapshot_dt").alias("_day"),
        lit(0).alias("_turn"),
    )
    lanes = split_by_skew(events.select(key).union(log.select(key)), key)
    timeline = lanes.scan(
        event_rows.unionByName(changes, allowMissingColumns=True),
        ["_day", "_turn", *LOG_ORDER],
        known_since=latest("snapshot_dt"),
        **{f"_{name}": latest(name) for name in fields},
    )
    value_exprs = [f"nullif(_{name}.value, '') AS {name}" for name in fields]
    return timeline.filter("_turn = 1").selectExpr(
        "_event.*", *value_exprs, "known_since"
    )
