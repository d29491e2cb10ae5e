"""Turnout by precinct, measured against the roll as of each election day.

To avoid replaying the roll for every election, each voter's changes and votes are scanned once as a single timeline.
A change decrements the voter's old precinct and increments the new one, and a vote counts toward the voter's precinct
at that time. These deltas are summed per precinct and day, and their running total is the number of registered voters.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, expr, lit, try_divide

from snapledger.functions.times import to_utc_date
from snapledger.operators.lanes import Lane, split_by_skew
from snapledger.operators.replay import LOG_ORDER, with_field_updates
from snapledger.operators.scans import lead_value, latest, previous, running_sum
from snapledger.sources.ledger import open_tables
from snapledger.sources.scratch import stage

# Active, inactive and temporary registrations.
REGISTERED_STATUSES = ("A", "I", "S")
_PRECINCT_KEY = ("county_id", "precinct_abbrv")
_FIELDS = (*_PRECINCT_KEY, "status_cd")


def _precinct_delta_sql(prefix: str, delta: str, voted: str = "false") -> str:
    """Build SQL for a timeline row's deltas to the voter's precinct before or after it, as selected by ``prefix``."""
    precinct_fields = ", ".join(
        f"'{field}', coalesce({prefix}_{field}.value, '')" for field in _PRECINCT_KEY
    )
    is_registered = (
        f"coalesce({prefix}_status_cd.value IN {REGISTERED_STATUSES}, false)"
    )
    return f"""
        named_struct({precinct_fields}, 'gain', if({is_registered}, {delta}, 0),
                     'voted', int({voted} AND {is_registered}), 'unmatched', int({voted} AND NOT {is_registered}))
    """


def aggregate_daily_totals(log: DataFrame, history: DataFrame) -> DataFrame:
    """Sum the net registration change (``gain``) and ``voted`` and ``unmatched`` counts per precinct and ``day``."""
    changes = with_field_updates(
        log.drop("md5_hash"), **{field: field for field in _FIELDS}
    )
    changes = changes.filter(coalesce(*_FIELDS).isNotNull()).withColumns(
        {"day": to_utc_date("snapshot_dt"), "is_vote": lit(False)}
    )
    votes = history.selectExpr(
        "ncid", "election_lbl AS day", "true AS is_vote"
    ).distinct()
    timeline = changes.unionByName(votes, allowMissingColumns=True)
    state_scans = {
        f"{prefix}_{f}": scan_fn(f)
        for prefix, scan_fn in (("before", previous), ("after", latest))
        for f in _FIELDS
    }

    def compute_deltas(lane: Lane) -> DataFrame:
        states = lane.scan(
            lane.rows(timeline), ["day", "is_vote", *LOG_ORDER], **state_scans
        )
        return states.selectExpr(
            "day",
            f"inline(array({_precinct_delta_sql('before', '-1')}, {_precinct_delta_sql('after', '1', 'is_vote')}))",
        )

    sums = (F.sum(name).alias(name) for name in ("gain", "voted", "unmatched"))
    daily_totals = (
        split_by_skew(log, "ncid")
        .run(compute_deltas)
        .groupBy(*_PRECINCT_KEY, "day")
        .agg(*sums)
    )
    return daily_totals.filter("gain != 0 OR voted > 0 OR unmatched > 0")


def precinct_turnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnout per precinct and election against the roll as of election day, and count unmatched votes.

    ``unmatched_count`` counts those who voted but weren't registered by the end of the UTC day. A missing county or
    precinct is reported as ``''``, and votes are deduplicated by voter and day.
    """
    tables = open_tables(spark, data_dir)
    history = tables.read("voter_history")
    daily_totals = stage(aggregate_daily_totals(tables.read("voter_changes"), history))
    periods = split_by_skew(daily_totals, *_PRECINCT_KEY).scan(
        daily_totals, ["day"], registered=running_sum("gain"), until=lead_value("day")
    )
    # The collected set stays small, as it holds only one date per election day.
    with_elections = periods.withColumn(
        "elections", history.agg(collect_set("election_lbl")).scalar()
    )
    election_date = expr(
        "explode(filter(elections, held -> held >= day AND (held < until OR until IS NULL)))"
    )
    counts = with_elections.withColumn("election_lbl", election_date).selectExpr(
        "election_lbl",
        *_PRECINCT_KEY,
        "registered AS registered_count",
        "if(election_lbl = day, voted, 0) AS voted_count",
        "if(election_lbl = day, unmatched, 0) AS unmatched_count",
    )
    nonzero_counts = counts.filter("registered_count > 0 OR unmatched_count > 0")
    return nonzero_counts.withColumn(
        "turnout", try_divide("voted_count", "registered_count")
    )
