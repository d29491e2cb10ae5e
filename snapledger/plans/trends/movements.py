"""Voter transitions between parties, counties and statuses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lead,
    sequence,
)

from snapledger.functions.times import to_utc_date, utc_year
from snapledger.operators.facets import with_label
from snapledger.operators.lanes import Lane, split_by_skew, add_row_numbers
from snapledger.operators.replay import LOG_ORDER, with_field_updates
from snapledger.operators.scans import position, previous
from snapledger.operators.versions import find_county_moves, find_transitions
from snapledger.sources.ledger import open_tables


def party_switch_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count party switches per year, old party and new party. A missing party is reported as ``''``."""
    change_log = open_tables(spark, data_dir).read("voter_changes")
    party = expr("if(party IS NULL, NULL, coalesce(party.value, ''))")
    switches = split_by_skew(change_log, "ncid").run(
        lambda lane: find_transitions(
            lane, with_field_updates(lane.rows(change_log), party="party_cd"), party
        )
    )
    return (
        switches.filter("op_code = 'M'")
        .groupBy(
            utc_year("snapshot_dt").alias("change_year"),
            col("old_value").alias("old_party"),
            col("new_value").alias("new_party"),
        )
        .agg(
            count("*").alias("switch_count"),
            count_distinct("ncid").alias("voter_count"),
        )
    )


def county_move_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count moves into and out of each county per year, with the most common county of origin."""
    tables = open_tables(spark, data_dir)
    change_log = tables.read("voter_changes")
    moves = split_by_skew(change_log, "ncid").run(
        lambda lane: find_county_moves(lane, lane.rows(change_log))
    )
    move_counts = moves.groupBy(
        utc_year("snapshot_dt").alias("move_year"), "old_value", "new_value"
    ).count()
    unpivot_expr = """
        stack(2, new_value, count, 0L, old_value,
                 old_value, 0L, count, NULL) AS (county_id, arrivals, departures, origin)
    """
    flows = (
        move_counts.selectExpr("move_year", unpivot_expr)
        .groupBy("move_year", "county_id")
        .agg(
            expr("sum(arrivals) AS moves_in"),
            expr("sum(departures) AS moves_out"),
            expr("sum(arrivals - departures) AS net_moves"),
            expr("min_by(origin, (-arrivals, origin)) AS top_origin"),
        )
    )
    labelled = with_label(
        flows, tables.read("code_labels"), "county_id", col("county_id"), "county_label"
    )
    return labelled.select(
        "move_year",
        "county_id",
        "county_label",
        "moves_in",
        "moves_out",
        "net_moves",
        "top_origin",
    )


def _compute_group_deltas(lane: Lane, change_log: DataFrame) -> DataFrame:
    """Emit -1 for the (party, status) group a voter leaves and +1 for the one they join, which may be the same."""
    changes = with_field_updates(
        lane.rows(change_log).drop("md5_hash"), party="party_cd", status="status_cd"
    )
    changes = lane.scan(
        changes,
        LOG_ORDER,
        version_no=position(),
        old_party=previous("party"),
        old_status=previous("status"),
    )
    deltas_expr = """
        stack(2, old_party, old_status, if(version_no = 1, 0, -1),
                 coalesce(party, old_party), coalesce(status, old_status), 1) AS (party, status, shift)
    """
    relevant_changes = changes.filter(
        "version_no = 1 OR party IS NOT NULL OR status IS NOT NULL"
    )
    return relevant_changes.selectExpr("snapshot_dt", deltas_expr)


def registration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count voters by party and status as of every snapshot date.

    Uses a running sum of per-group deltas, so the log is replayed once rather than once per date.
    """
    change_log = open_tables(spark, data_dir).read("voter_changes")
    snapshot_date = to_utc_date("snapshot_dt").alias("as_of")
    dates = add_row_numbers(
        change_log.select(snapshot_date).distinct(), ["as_of"], "date_no"
    )
    daily_deltas = (
        split_by_skew(change_log, "ncid")
        .run(lambda lane: _compute_group_deltas(lane, change_log))
        .groupBy(
            snapshot_date,
            expr("coalesce(party.value, '') AS party_cd"),
            expr("coalesce(status.value, '') AS status_cd"),
        )
        .agg(F.sum("shift").alias("shift"))
    )
    # After aggregation, each window partition has at most one row per calendar day.
    group_window = Window.partitionBy("party_cd", "status_cd").orderBy("date_no")
    last_date_no = coalesce(lead("date_no").over(group_window) - 1, col("date_count"))
    running_totals = (
        daily_deltas.join(dates, "as_of")
        .withColumn("date_count", dates.agg(count("*")).scalar())
        .withColumns(
            {
                "voter_count": F.sum("shift").over(group_window),
                "last_date_no": last_date_no,
            }
        )
        .filter("voter_count > 0")
    )
    forward_filled = running_totals.withColumn(
        "date_no", explode(sequence("date_no", "last_date_no"))
    ).drop("as_of")
    return forward_filled.join(dates, "date_no").select(
        "as_of", "party_cd", "status_cd", "voter_count"
    )
