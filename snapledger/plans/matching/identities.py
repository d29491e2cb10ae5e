"""Extract each voter id's current and historical identities, normalized across both file layouts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, regexp_replace, upper

from snapledger.functions.text import null_if_empty, extract_phone_number
from snapledger.functions.times import utc_year
from snapledger.operators.lanes import Lane, split_by_skew
from snapledger.operators.replay import LOG_ORDER
from snapledger.operators.rows import with_json_fields
from snapledger.operators.scans import latest
from snapledger.sources.scratch import stage

MATCH_ATTRIBUTES = ("first", "middle", "last", "home", "phone")

_TEXT_FIELDS = (
    "first_name",
    "midl_name",
    "middle_name",
    "last_name",
    "gender_code",
    "sex_code",
    "res_street_address",
    "house_num",
    "zip_code",
    "full_phone_number",
    "area_cd",
    "phone_num",
)
_BIRTH_FIELDS = ("birth_year", "age", "load_dt")


def _candidate_birth_years(as_of_year: str) -> Column:
    """Return the possible birth years (two if derived from age), or null if the record has no plausible age."""
    return expr(f"""
        CASE WHEN {as_of_year} - try_cast(birth_year AS smallint) BETWEEN 16 AND 110
                 THEN array(try_cast(birth_year AS int))
             WHEN try_cast(age AS int) BETWEEN 16 AND 110
                 THEN array({as_of_year} - try_cast(age AS int) - 1, {as_of_year} - try_cast(age AS int))
        END
    """)


def _coalesce_normalized(*fields: str) -> Column:
    """Return the first non-empty field, uppercased and stripped of whitespace and punctuation."""
    value = coalesce(*map(null_if_empty, fields))
    return null_if_empty(regexp_replace(upper(value), r"[^\p{L}\p{N}]", ""))


def _identity_columns() -> list[Column]:
    house_number_sql = (
        "coalesce(regexp_substr(res_street_address, '^[0-9]+'), nullif(house_num, ''))"
    )
    return [
        _coalesce_normalized("first_name").alias("first"),
        _coalesce_normalized("middle_name", "midl_name").alias("middle"),
        _coalesce_normalized("last_name").alias("last"),
        expr(f"concat({house_number_sql}, ' ', nullif(zip_code, '')) AS home"),
        extract_phone_number(col).alias("phone"),
        _coalesce_normalized("gender_code", "sex_code").alias("gender"),
        col("born"),
    ]


def extract_voter_identities(voters: DataFrame, change_log: DataFrame) -> DataFrame:
    """Return each ``voter_id``'s distinct identities: `MATCH_ATTRIBUTES`, ``gender`` and possible birth years ``born``.

    Identities come from the current record and from every version in the change log.
    """
    json_fields = (*_TEXT_FIELDS, *_BIRTH_FIELDS)
    tracked_fields = (*_TEXT_FIELDS, "born")

    def extract_historical_identities(lane: Lane) -> DataFrame:
        changes = (
            with_json_fields(lane.rows(change_log), *json_fields)
            .drop("data")
            .withColumn("year", utc_year("snapshot_dt"))
        )
        changes = changes.withColumn("born", _candidate_birth_years("year")).dropna(
            "all", subset=tracked_fields
        )
        versions = lane.scan(
            changes, LOG_ORDER, **{name: latest(name) for name in tracked_fields}
        )
        return versions.select("ncid", *_identity_columns()).distinct()

    historical = stage(
        split_by_skew(change_log, "ncid").run(extract_historical_identities)
    )
    historical = (
        split_by_skew(historical, "ncid")
        .lookup(historical, voters.select("ncid", "voter_id"))
        .drop("ncid")
    )

    latest_year = change_log.agg(utc_year(F.max("snapshot_dt"))).scalar()
    current = with_json_fields(voters, *json_fields).withColumn("year", latest_year)
    current = current.withColumn(
        "born",
        _candidate_birth_years("coalesce(try_cast(left(load_dt, 4) AS int), year)"),
    )
    return (
        current.select("voter_id", *_identity_columns())
        .unionByName(historical)
        .filter("first IS NOT NULL")
        .distinct()
    )
