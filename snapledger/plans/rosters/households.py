"""Voters grouped by household, so that a mailing or canvass reaches each address once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, min_by

from snapledger.functions.addresses import (
    ADDRESS_FIELDS,
    extract_zip5,
    build_residential_address,
)
from snapledger.functions.text import null_if_empty
from snapledger.operators.facets import FULL_NAME_EXPR, NAME_FIELDS
from snapledger.operators.rows import with_json_fields
from snapledger.sources.exports import export
from snapledger.sources.ledger import open_tables
from snapledger.sources.scratch import new_scratch_path

_FIELDS = (*NAME_FIELDS, *ADDRESS_FIELDS, "zip_code", "party_cd", "status_cd")


def households(voters: DataFrame) -> DataFrame:
    """Aggregate active voters to one row per ``zip5`` and ``address``, excluding voters missing either.

    The contact is the first-seen voter. ``party_cd`` is the party shared by all members, or null if there is none.
    Members are aggregated, never collected into a list, so large households such as shelters or dormitories are safe.
    """
    parsed = with_json_fields(voters, *_FIELDS).withColumns(
        {name: null_if_empty(name) for name in _FIELDS}
    )
    active_voters = parsed.filter("status_cd = 'A'").withColumns(
        {"zip5": extract_zip5("zip_code"), "address": build_residential_address()}
    )
    shared_party_expr = "if(count(party_cd) = count(*) AND min(party_cd) = max(party_cd), min(party_cd), NULL)"
    return (
        active_voters.filter("zip5 IS NOT NULL AND address != ''")
        .groupBy("zip5", "address")
        .agg(
            count("*").alias("voter_count"),
            min_by("ncid", "voter_id").alias("contact_ncid"),
            min_by(expr(FULL_NAME_EXPR), "voter_id").alias("contact_name"),
            expr(shared_party_expr).alias("party_cd"),
        )
    )


def household_mailing_list(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export and return one row per household of active voters, with its size, contact and any shared party."""
    mailing_list = households(open_tables(spark, data_dir).read("voters"))
    return export(
        mailing_list, export_dir or new_scratch_path(spark, "households"), "parquet"
    )
