"""Complete lists of voters: contact details, new residents, and full records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from snapledger.operators.facets import with_contact_details, with_facets, with_label
from snapledger.operators.filters import Between, Equals, Filter, combine_filters
from snapledger.operators.lanes import Lane, split_by_skew
from snapledger.operators.replay import LOG_ORDER
from snapledger.operators.rows import explode_fields, last_per_key
from snapledger.operators.versions import find_county_moves
from snapledger.sources.exports import export
from snapledger.sources.ledger import Tables, open_tables
from snapledger.sources.scratch import new_scratch_path, stage

YOUNGER_UNAFFILIATED = (
    Equals("party_cd", "UNA"),
    Equals("status_cd", "A"),
    Between("age", high=49),
)


def _filter_voters(tables: Tables, filters: Sequence[Filter]) -> DataFrame:
    return (
        with_facets(tables.read("voters"))
        .filter(combine_filters(filters))
        .select("voter_id", "ncid", "data")
    )


def contact_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the name, demographic labels, address and phone of every voter with a stored record."""
    tables = open_tables(spark, data_dir)
    voters = tables.read("voters").filter("data IS NOT NULL").select("ncid", "data")
    return with_contact_details(voters, tables.read("code_labels"))


def new_resident_roster(
    spark: SparkSession, data_dir: str, county: int = 41
) -> DataFrame:
    """List active voters who moved into a county and still live there, with their previous county."""
    tables = open_tables(spark, data_dir)
    change_log = tables.read("voter_changes")
    labels = tables.read("code_labels")
    residents = stage(
        _filter_voters(tables, [Equals("status_cd", "A"), Equals("county_id", county)])
    )

    def get_latest_arrivals(lane: Lane) -> DataFrame:
        moves = find_county_moves(
            lane,
            lane.lookup(lane.rows(change_log), residents.select("ncid"), "left_semi"),
        )
        return last_per_key(
            moves.filter(col("new_value") == county), ["ncid"], LOG_ORDER
        )

    arrivals = (
        split_by_skew(change_log, "ncid")
        .run(get_latest_arrivals)
        .join(residents, "ncid")
    )
    arrivals = arrivals.selectExpr(
        "ncid", "snapshot_dt AS moved_at", "old_value AS from_county_id", "data"
    )
    labelled = with_label(
        arrivals, labels, "county_id", col("from_county_id"), "from_county_label"
    )
    return with_contact_details(labelled, labels).drop("race_label", "gender_label")


def selection_export(
    spark: SparkSession,
    data_dir: str,
    export_dir: str | None = None,
    filters: Sequence[Filter] = YOUNGER_UNAFFILIATED,
) -> DataFrame:
    """Export the full stored records of voters matching ``filters``, and return one row per voter and field."""
    selected = _filter_voters(open_tables(spark, data_dir), filters)
    exported = export(
        selected, export_dir or new_scratch_path(spark, "selection"), "parquet"
    )
    return explode_fields(exported).select("voter_id", "field", "value", "ncid")
