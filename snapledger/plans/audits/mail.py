"""Audit of out-of-county mailing addresses, which are often the first sign of an unreported move."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr

from snapledger.functions.addresses import extract_zip5
from snapledger.functions.text import null_if_empty, to_integer
from snapledger.operators.joins import join_lookup
from snapledger.operators.rows import with_json_fields
from snapledger.sources.ledger import open_tables
from snapledger.sources.scratch import stage

_FIELDS = (
    "status_cd",
    "county_id",
    "state_cd",
    "zip_code",
    "mail_addr1",
    "mail_state",
    "mail_zipcode",
)
_FINDING_SQL = """
    CASE WHEN mail_state != state_cd THEN 'other_state'
         WHEN mail_zip5 IS NULL THEN 'no_zip'
         WHEN mail_county_id IS NULL THEN 'unknown_zip'
         WHEN county_id IS NOT NULL AND is_local IS NULL THEN 'other_county' END AS finding
"""


def _extract_addresses(voters: DataFrame) -> DataFrame:
    parsed = with_json_fields(voters, *_FIELDS).withColumns(
        {name: null_if_empty(name) for name in _FIELDS}
    )
    return parsed.select(
        "voter_id",
        "ncid",
        "state_cd",
        "mail_state",
        to_integer(col("county_id")).alias("county_id"),
        extract_zip5("zip_code").alias("zip5"),
        extract_zip5("mail_zipcode").alias("mail_zip5"),
        expr(
            "status_cd = 'A' AND coalesce(mail_addr1, mail_state, mail_zipcode) IS NOT NULL AS is_audited"
        ),
    )


def mail_address_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List active voters whose mailing address is outside their county, as candidates for a confirmation card.

    The zip-to-county mapping is derived from the roll: a zip code maps to every county where a voter of any status
    resides in it. ``mail_county_id`` is the county with the most such voters, with ties broken by lowest ID.
    ``finding`` is the first match of ``other_state``, ``no_zip``, ``unknown_zip`` (no residents) or ``other_county``.
    """
    addresses = stage(_extract_addresses(open_tables(spark, data_dir).read("voters")))
    zip_counties = stage(
        addresses.dropna(subset=["zip5", "county_id"])
        .groupBy("zip5", "county_id")
        .count()
    )
    primary_counties = zip_counties.groupBy(col("zip5").alias("mail_zip5")).agg(
        expr("min_by(county_id, (-count, county_id)) AS mail_county_id")
    )
    candidates = addresses.filter("is_audited").withColumn(
        "area", concat("mail_zip5", "county_id")
    )
    flagged = join_lookup(
        candidates,
        zip_counties.selectExpr("concat(zip5, county_id) AS area", "true AS is_local"),
        "area",
        "left",
    )
    classified = join_lookup(flagged, primary_counties, "mail_zip5", "left").selectExpr(
        "voter_id",
        "ncid",
        "county_id",
        "mail_state",
        "mail_zip5",
        "mail_county_id",
        _FINDING_SQL,
    )
    return classified.filter("finding IS NOT NULL")
