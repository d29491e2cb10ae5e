"""Derive the nine voter search facets and contact details from either file layout."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from snapledger.functions.text import to_integer
from snapledger.operators.joins import join_lookup
from snapledger.operators.rows import with_json_fields

# Source fields for each facet. Where two are listed, the first is from the current layout and the
# second is the historical fallback, except for race and ethnicity, which are merged.
FACET_FIELDS = {
    "party_cd": ("party_cd",),
    "county_id": ("county_id",),
    "race_ethnicity_code": ("race_code", "ethnic_code"),
    "status_cd": ("status_cd",),
    "birth_state": ("birth_state", "birth_place"),
    "gender_code": ("gender_code", "sex_code"),
    "age": ("birth_age", "age"),
    "res_city_desc": ("res_city_desc",),
    "zip_code": ("zip_code",),
}
FACETS = tuple(FACET_FIELDS)
INTEGER_FACETS = ("county_id", "age")

NAME_FIELDS = ("first_name", "midl_name", "middle_name", "last_name")
# SQL expression for the full name. Missing name parts must be null.
FULL_NAME_EXPR = (
    "concat_ws(' ', first_name, coalesce(midl_name, middle_name), last_name)"
)
_CONTACT_FIELDS = (
    *NAME_FIELDS,
    "race_code",
    "ethnic_code",
    "gender_code",
    "sex_code",
    "party_cd",
    "res_street_address",
    "house_num",
    "street_name",
    "street_type_cd",
    "res_city_desc",
    "zip_code",
    "full_phone_number",
    "area_cd",
    "phone_num",
)
CONTACT_COLUMNS = (
    "full_name",
    "race_label",
    "gender_label",
    "party_label",
    "address",
    "city",
    "zip_code",
    "phone",
)


def get_source_fields(*facets: str) -> list[str]:
    """Return the record fields that the given facets are derived from."""
    return [field for facet in facets for field in FACET_FIELDS[facet]]


def derive_facet(facet: str, get_field: Callable[[str], Column] = col) -> Column:
    """Derive a facet column, reading source fields with ``get_field``. Missing fields yield null, with no default."""
    if facet == "race_ethnicity_code":
        return when(get_field("ethnic_code") == "HL", "H").otherwise(
            get_field("race_code")
        )
    raw_value = coalesce(*map(get_field, FACET_FIELDS[facet]))
    return to_integer(raw_value) if facet in INTEGER_FACETS else raw_value


def with_facets(voters: DataFrame, *facets: str) -> DataFrame:
    """Add the given facet columns (all nine by default), parsing the JSON ``data`` column once."""
    facets = facets or FACETS
    parsed_df = with_json_fields(voters, *get_source_fields(*facets))
    return parsed_df.select(
        *voters.columns, *(derive_facet(facet).alias(facet) for facet in facets)
    )


def with_label(
    df: DataFrame, labels: DataFrame, facet: str, code: Column, output_col: str
) -> DataFrame:
    """Add the display label for ``code`` from the facet's lookup table. Unmatched codes get a null label."""
    lookup_df = labels.filter(col("facet") == facet).selectExpr(
        "code AS _code", f"label AS {output_col}"
    )
    return join_lookup(
        df.withColumn("_code", code.cast("string")), lookup_df, "_code", "left"
    ).drop("_code")


def with_contact_details(voters: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace the JSON ``data`` column with `CONTACT_COLUMNS`.

    Unlike facets, labels have defaults: undesignated race and gender, and no party affiliation.
    """
    passthrough_cols = [name for name in voters.columns if name != "data"]
    parsed_df = with_json_fields(voters, *_CONTACT_FIELDS)
    details_df = parsed_df.selectExpr(
        *passthrough_cols,
        *(f"nullif({name}, '') AS {name}" for name in _CONTACT_FIELDS),
    )
    details_df = details_df.selectExpr(
        *passthrough_cols,
        f"{FULL_NAME_EXPR} AS full_name",
        "coalesce(res_street_address, concat_ws(' ', house_num, street_name, street_type_cd)) AS address",
        "coalesce(res_city_desc, '') AS city",
        "coalesce(zip_code, '') AS zip_code",
        "coalesce(full_phone_number, concat_ws(' ', area_cd, phone_num)) AS phone",
        *get_source_fields("race_ethnicity_code", "gender_code", "party_cd"),
    )
    for name, facet, default in (
        ("race_label", "race_ethnicity_code", "U"),
        ("gender_label", "gender_code", "U"),
        ("party_label", "party_cd", "UNA"),
    ):
        details_df = with_label(
            details_df, labels, facet, coalesce(derive_facet(facet), lit(default)), name
        )
    return details_df.select(*passthrough_cols, *CONTACT_COLUMNS)
