"""Distinguishing redrawn precincts from moves. Both change a voter's precinct, but only a move changes the address."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, struct

from snapledger.functions.addresses import (
    ADDRESS_FIELDS,
    extract_zip5,
    build_residential_address,
)
from snapledger.functions.text import null_if_empty
from snapledger.functions.times import to_utc_date
from snapledger.operators.lanes import Lane, split_by_skew
from snapledger.operators.replay import LOG_ORDER, with_field_updates
from snapledger.operators.scans import latest, previous
from snapledger.sources.ledger import open_tables

_FIELDS = (*ADDRESS_FIELDS, "zip_code", "county_id", "precinct_abbrv")


def find_precinct_changes(lane: Lane, change_log: DataFrame) -> DataFrame:
    """Return the changes that assign a voter to a different precinct, with ``old`` and ``new`` location structs.

    Each struct holds the replayed ``county_id``, ``precinct_abbrv`` and ``home``, which is null if the address or zip
    code is missing. Versions without a county or precinct, such as while a voter is removed, are skipped.
    """
    updates = with_field_updates(
        lane.rows(change_log), **{field: field for field in _FIELDS}
    ).dropna("all", subset=_FIELDS)
    replayed = lane.scan(
        updates, LOG_ORDER, **{field: latest(field) for field in _FIELDS}
    )
    versions = replayed.withColumns(
        {field: null_if_empty(col(field)["value"]) for field in _FIELDS}
    )
    address_key = concat(
        extract_zip5("zip_code"), null_if_empty(build_residential_address())
    ).alias("home")
    locations = versions.dropna(subset=["county_id", "precinct_abbrv"]).select(
        *lane.keys,
        *LOG_ORDER,
        struct("county_id", "precinct_abbrv", address_key).alias("new")
    )
    with_previous = lane.scan(locations, LOG_ORDER, old=previous("new"))
    return with_previous.filter(
        "old.county_id != new.county_id OR old.precinct_abbrv != new.precinct_abbrv"
    )


def precinct_reassignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count precinct changes per day, old precinct and new precinct, split by whether the address changed.

    A change is ``reassigned`` if the address is unchanged, so the voter must be notified of the new polling place.
    It is ``moved`` if the address differs and ``unclear`` if either address is unknown. Zip code and address are
    compared across both file layouts, so a layout change does not count as a move.
    """
    change_log = open_tables(spark, data_dir).read("voter_changes")
    changes = split_by_skew(change_log, "ncid").run(
        lambda lane: find_precinct_changes(lane, change_log)
    )
    return changes.groupBy(
        to_utc_date("snapshot_dt").alias("changed_on"),
        expr("old.county_id AS old_county_id"),
        expr("old.precinct_abbrv AS old_precinct"),
        expr("new.county_id AS new_county_id"),
        expr("new.precinct_abbrv AS new_precinct"),
    ).agg(
        expr("count_if(old.home = new.home) AS reassigned"),
        expr("count_if(old.home != new.home) AS moved"),
        expr("count_if(old.home IS NULL OR new.home IS NULL) AS unclear"),
    )
