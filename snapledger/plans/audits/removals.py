"""Audit of voter removals from the roll."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from snapledger.functions.times import to_utc_date
from snapledger.operators.lanes import Lane, split_by_skew
from snapledger.operators.replay import LOG_ORDER, with_field_updates
from snapledger.operators.scans import (
    lead_value,
    latest,
    previous,
    running_max,
    running_min,
)
from snapledger.sources.ledger import open_tables


def _find_removals(lane: Lane, log: DataFrame) -> DataFrame:
    changes = with_field_updates(
        lane.rows(log), status="status_cd", county="county_id", reason="reason_cd"
    )
    changes = changes.withColumn("status", expr("nullif(status.value, '')"))
    replayed = lane.scan(
        changes.dropna("all", subset=["status", "county", "reason"]),
        LOG_ORDER,
        old_status=previous("status"),
        county=latest("county"),
        reason=latest("reason"),
    )
    # Removals and reinstatements alternate, so the row after a removal is its reinstatement.
    transitions = replayed.filter("(status = 'R') != (old_status = 'R')")
    return lane.scan(
        transitions, LOG_ORDER, restored_at=lead_value("snapshot_dt")
    ).filter("status = 'R'")


def removal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every transition to removed status, with its reason, the previous and next vote, and any reinstatement.

    Removals and votes are unioned into one timeline per voter, which is scanned once in each direction.
    """
    tables = open_tables(spark, data_dir)
    log = tables.read("voter_changes")
    history = tables.read("voter_history")
    votes = history.selectExpr(
        "ncid", "election_lbl AS voted", "election_lbl AS day"
    ).distinct()

    def build_timeline(lane: Lane) -> DataFrame:
        removals = _find_removals(lane, log).withColumn(
            "day", to_utc_date("snapshot_dt")
        )
        # A vote sorts before a removal on the same day.
        timeline = removals.unionByName(
            lane.rows(votes), allowMissingColumns=True
        ).selectExpr(
            "*",
            "2 * unix_date(day) + int(voted IS NULL) AS onward",
            "-onward AS backward",
        )
        timeline = lane.scan(
            timeline, ["onward", "change_id"], last_voted=running_max("voted")
        )
        return lane.scan(
            timeline, ["backward", "change_id"], next_voted=running_min("voted")
        )

    enriched_removals = (
        split_by_skew(log, "ncid").run(build_timeline).filter("voted IS NULL")
    )
    return enriched_removals.selectExpr(
        "change_id",
        "ncid",
        "snapshot_dt AS removed_at",
        "old_status",
        "nullif(county.value, '') AS county_id",
        "nullif(reason.value, '') AS reason_cd",
        "restored_at",
        "last_voted",
        "next_voted",
    )
