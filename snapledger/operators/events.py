"""Per-voter event timelines of record changes and votes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from snapledger.functions.times import to_utc_date
from snapledger.operators.history import FACT_KEY
from snapledger.operators.lanes import Lane, split_by_skew
from snapledger.operators.replay import LOG_ORDER
from snapledger.operators.rows import explode_fields, first_per_key
from snapledger.operators.scans import position, previous
from snapledger.operators.sizes import ensure_parallelism

_EVENT_ORDER = ("day", "is_vote", *LOG_ORDER, "subject")
_FIELD_EVENT_EXPR = "CASE WHEN old_value IS NULL THEN 'set' WHEN new_value IS NULL THEN 'cleared' ELSE 'changed' END"


def _extract_field_events(log: DataFrame, fields: Sequence[str]) -> DataFrame:
    updates_df = explode_fields(ensure_parallelism(log), keep_empty=False).filter(
        col("field").isin(list(fields))
    )
    return updates_df.withColumn("day", to_utc_date("snapshot_dt")).selectExpr(
        "ncid",
        "day",
        "false AS is_vote",
        *LOG_ORDER,
        "field AS subject",
        "nullif(value, '') AS new_value",
    )


def _extract_vote_events(history: DataFrame) -> DataFrame:
    votes_df = history.select(*FACT_KEY, "history_id", "election_lbl", "voting_method")
    deduped_df = first_per_key(votes_df, FACT_KEY, ["history_id"])
    detail_exprs = (
        "election_desc AS subject",
        "nullif(voting_method, '') AS new_value",
    )
    return deduped_df.selectExpr(
        "ncid", "election_lbl AS day", "true AS is_vote", *detail_exprs
    )


def build_event_timeline(
    log: DataFrame, history: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return each voter's events, numbered in ``seq`` by UTC ``day``. Within a day, changes sort before votes.

    For field changes, ``event`` is ``set``, ``changed`` or ``cleared``, ``subject`` is one of ``fields``, and the
    values are in ``old_value`` and ``new_value``. Tombstones become null, and no-op changes are dropped. For votes,
    ``event`` is ``voted``, ``subject`` is the election and ``new_value`` is the voting method. Duplicate votes keep
    the first record. ``days_since_vote`` is the number of days since the voter's previous vote, or null if none.

    Records are pruned to the requested fields before the shuffle, and both sort orders reuse that shuffle.
    """
    raw_events_df = _extract_field_events(log, fields).unionByName(
        _extract_vote_events(history), allowMissingColumns=True
    )

    def build_lane_timeline(lane: Lane) -> DataFrame:
        value_struct = struct("new_value")
        lagged_df = lane.scan(
            lane.gather(raw_events_df),
            LOG_ORDER,
            per=["is_vote", "subject"],
            before=previous(value_struct),
        )
        events_df = lagged_df.withColumn("old_value", col("before.new_value"))
        last_vote_day = previous(when(col("is_vote"), col("day")))
        effective_df = events_df.filter("is_vote OR NOT old_value <=> new_value")
        return lane.scan(
            effective_df, _EVENT_ORDER, seq=position(), last_voted=last_vote_day
        )

    timeline_df = split_by_skew(
        log.select("ncid").union(history.select("ncid")), "ncid"
    ).run(build_lane_timeline)
    return timeline_df.selectExpr(
        "ncid",
        "seq",
        "day",
        f"if(is_vote, 'voted', {_FIELD_EVENT_EXPR}) AS event",
        "subject",
        "old_value",
        "new_value",
        "datediff(day, last_voted) AS days_since_vote",
    )
