"""Match a table of filter sets against voters in a single pass.

A filter set is a JSON object in the ``qs_filters`` column. A key named after a facet is an equality
filter, ``race_ethnicity_code__in`` is an IN filter, and ``age__gte`` and ``age__lte`` are
inclusive bounds. An empty filter set matches all voters.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    get_json_object,
    struct,
    to_json,
)

from snapledger.operators.counts import CUBE_FACETS
from snapledger.operators.facets import FACETS
from snapledger.operators.filters import AnyOf, Between, Equals, Filter
from snapledger.operators.joins import fan_out
from snapledger.operators.sizes import is_quick_to_scan
from snapledger.sources.scratch import stage

# Facets compared by equality, ordered from highest to lowest cardinality.
EQUALITY_FACETS = (
    "zip_code",
    "res_city_desc",
    "county_id",
    "birth_state",
    "party_cd",
    "gender_code",
    "status_cd",
)
_LOCATION_FACETS = ("zip_code", "res_city_desc")
_AGE_BAND_YEARS = 10
_MAX_BUCKETED_AGE = 110
_MEMBER_TYPES = {
    **dict.fromkeys(EQUALITY_FACETS, "string"),
    "race_ethnicity_code__in": "array<string>",
    "age__gte": "bigint",
    "age__lte": "bigint",
}
_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in _MEMBER_TYPES.items())


def build_filter_set(members: dict[str, Column]) -> Column:
    """Serialize a filter set to canonical JSON, omitting null members."""
    ordered_struct = struct(*(members[name].alias(name) for name in _MEMBER_TYPES))
    return to_json(ordered_struct, {"ignoreNullFields": "true"})


def canonicalize_filter_set(qs_filters: Column | str) -> Column:
    """Normalize a filter set so that sets with the same members and values have identical JSON."""
    return to_json(from_json(qs_filters, _SCHEMA), {"ignoreNullFields": "true"})


def _filter_to_members(facet_filter: Filter) -> dict:
    match facet_filter:
        case Equals(field, value) if field in EQUALITY_FACETS:
            return {field: str(value)}
        case Equals("race_ethnicity_code", value):
            return {"race_ethnicity_code__in": [value]}
        case AnyOf("race_ethnicity_code", values):
            return {"race_ethnicity_code__in": list(values)}
        case Equals("age", value):
            return {"age__gte": int(value), "age__lte": int(value)}
        case Between("age", low, high):
            return dict(
                zip(
                    ("age__gte", "age__lte"),
                    (low, high) if None in (low, high) else sorted((low, high)),
                )
            )
    raise ValueError(f"a filter set can't hold {facet_filter}")


def build_prefix_filter_sets(filters: Sequence[Filter]) -> list[str]:
    """Return the filter set for each prefix of the chain, starting with the empty one. Each facet may appear only once."""
    if len({facet_filter.field for facet_filter in filters}) < len(filters):
        raise ValueError("a filter set can hold only one filter for each facet")
    filter_sets = [{}]
    for facet_filter in filters:
        filter_sets.append(filter_sets[-1] | _filter_to_members(facet_filter))
    return list(map(json.dumps, filter_sets))


def _filter_value_sql(facet: str) -> str:
    return (
        "try_cast(_set.county_id AS int)" if facet == "county_id" else f"_set.{facet}"
    )


def _age_band_sql(age: str) -> str:
    return f"least(greatest({age}, 0), {_MAX_BUCKETED_AGE}) DIV {_AGE_BAND_YEARS}"


def _filter_set_index_keys_sql() -> str:
    """Return SQL for a filter set's index keys. A row matches at most one of them, so the join adds no duplicates."""
    equality_keys = ", ".join(
        f"concat({i}, {_filter_value_sql(facet)})"
        for i, facet in enumerate(EQUALITY_FACETS)
    )
    age_bands = f"sequence({_age_band_sql('_set.age__gte')}, {_age_band_sql(f'nvl(_set.age__lte, {_MAX_BUCKETED_AGE})')})"
    race_codes = "_set.race_ethnicity_code__in"
    return f"""
        CASE WHEN coalesce({equality_keys}) IS NOT NULL THEN array(coalesce({equality_keys}))
             WHEN nvl(_set.age__gte, _set.age__lte) IS NOT NULL THEN transform({age_bands}, band -> concat('age', band))
             WHEN {race_codes} IS NOT NULL THEN transform(array_distinct({race_codes}), code -> concat('race', code))
             ELSE array('') END
    """


def _row_lookup_keys_sql() -> str:
    equality_keys = ", ".join(
        f"concat({i}, {facet})" for i, facet in enumerate(EQUALITY_FACETS)
    )
    return f"array({equality_keys}, concat('age', {_age_band_sql('age')}), concat('race', race_ethnicity_code), '')"


def match_filter_sets(
    facets: DataFrame, filter_sets: DataFrame, within: str | None = None
) -> DataFrame:
    """Join each row of ``facets`` to every row of ``filter_sets`` whose filters it satisfies.

    Each set is indexed by its most selective equality filter, falling back to its age bands or race codes, and
    a row probes only the index keys for its own values. For example, a set that filters on a zip code is compared
    only with rows in that zip code. ``within`` names an integer column in both tables to add to the join key.
    """

    def explode_join_keys(df: DataFrame, keys_sql: str) -> DataFrame:
        exploded_df = df.selectExpr("*", f"explode({keys_sql}) AS _entry")
        return (
            exploded_df.withColumn(
                "_entry", expr(f"concat({within}, ':', _entry)")
            ).drop(within)
            if within
            else exploded_df
        )

    index_df = explode_join_keys(
        filter_sets.withColumn("_set", from_json("qs_filters", _SCHEMA)),
        _filter_set_index_keys_sql(),
    )
    probe_df = explode_join_keys(facets, _row_lookup_keys_sql())
    predicates = [
        f"_set.{facet} IS NULL OR {facet} = {_filter_value_sql(facet)}"
        for facet in EQUALITY_FACETS
    ] + [
        "_set.race_ethnicity_code__in IS NULL OR array_contains(_set.race_ethnicity_code__in, race_ethnicity_code)",
        "_set.age__gte IS NULL OR age >= _set.age__gte",
        "_set.age__lte IS NULL OR age <= _set.age__lte",
    ]
    join_condition = expr(" AND ".join(f"({predicate})" for predicate in predicates))
    return fan_out(probe_df, index_df, "_entry", join_condition).drop("_entry", "_set")


def _count_facet_matches(
    facets: DataFrame, filter_sets: DataFrame, weight: str
) -> DataFrame:
    """Return rows of ``qs_filters`` and a partial ``count`` that sum to each filter set's voter total.

    Sets that filter on zip code or city are selective, so they are joined directly to the voter rows. For large
    inputs, the other sets are joined to counts pre-aggregated by the remaining facets, whose cardinality doesn't
    grow with the number of voters.
    """
    voters = facets.selectExpr(*FACETS, f"{weight} AS count")
    if is_quick_to_scan(facets):
        return match_filter_sets(voters, filter_sets)
    filter_sets = stage(filter_sets)
    has_location = coalesce(
        *(get_json_object("qs_filters", f"$.{facet}") for facet in _LOCATION_FACETS)
    ).isNotNull()
    cells_df = voters.groupBy(
        *(name for name in FACETS if name not in _LOCATION_FACETS)
    ).agg(F.sum("count").alias("count"))
    cells_df = cells_df.withColumns(
        dict.fromkeys(_LOCATION_FACETS, expr("string(NULL)"))
    )
    return match_filter_sets(cells_df, filter_sets.filter(~has_location)).unionByName(
        match_filter_sets(voters, filter_sets.filter(has_location))
    )


def _lookup_cube_counts(cube: DataFrame, filter_sets: DataFrame) -> DataFrame:
    """Like `_count_facet_matches`, for sets that use only cube facets. Reads one cell per listed race/ethnicity code."""
    lookup_keys_df = filter_sets.withColumn("_set", from_json("qs_filters", _SCHEMA))
    lookup_keys_df = lookup_keys_df.filter(
        f"_set.county_id IS NULL OR {_filter_value_sql('county_id')} IS NOT NULL"
    ).selectExpr(
        "qs_filters",
        *(
            f"{_filter_value_sql(facet)} AS {facet}"
            for facet in CUBE_FACETS
            if facet in EQUALITY_FACETS
        ),
        "explode(nvl(array_distinct(array_compact(_set.race_ethnicity_code__in)), array(NULL))) AS race_ethnicity_code",
    )
    # A struct key makes the join null-safe, so unfiltered facets match the cube's rolled-up nulls.
    join_key = struct(*CUBE_FACETS).alias("cell")
    cells_df = cube.select(join_key, col("voter_count").alias("count"))
    return (
        lookup_keys_df.select("qs_filters", join_key)
        .join(cells_df, "cell")
        .drop("cell")
    )


def _count_from_cube_or_facets(
    facets: DataFrame, cube: DataFrame, filter_sets: DataFrame
) -> DataFrame:
    """Get counts from the cube where possible. ``facets`` is scanned only if a set filters on a non-cube facet."""
    filter_sets = stage(filter_sets)
    members = from_json("qs_filters", _SCHEMA)
    non_cube_members = [
        members[name].cast("string")
        for name in _MEMBER_TYPES
        if name.partition("__")[0] not in CUBE_FACETS
    ]
    is_cube_eligible = coalesce(*non_cube_members).isNull()
    cube_counts_df = _lookup_cube_counts(cube, filter_sets.filter(is_cube_eligible))
    non_cube_sets = filter_sets.filter(~is_cube_eligible)
    if non_cube_sets.isEmpty():
        return cube_counts_df
    return cube_counts_df.union(
        _count_facet_matches(facets, non_cube_sets, "1").select(cube_counts_df.columns)
    )


def with_voter_counts(
    rows: DataFrame, facets: DataFrame, weight: str = "1", cube: DataFrame | None = None
) -> DataFrame:
    """Add ``voter_count``, the number of voters matching each row's filter set, or null if the filter set is null.

    Filter sets are deduplicated before counting.

    Args:
        weight: SQL expression for the number of voters each row of ``facets`` represents; may be negative.
        cube: Optional precomputed counts of the same voters by `CUBE_FACETS`.
    """
    filter_sets = rows.select("qs_filters").filter("qs_filters IS NOT NULL").distinct()
    matches_df = (
        _count_facet_matches(facets, filter_sets, weight)
        if cube is None
        else _count_from_cube_or_facets(facets, cube, filter_sets)
    )
    counts_df = matches_df.groupBy("qs_filters").agg(F.sum("count").alias("_count"))
    voter_count = expr("if(qs_filters IS NULL, NULL, coalesce(_count, 0))")
    return (
        rows.join(counts_df, "qs_filters", "left")
        .withColumn("voter_count", voter_count)
        .drop("_count")
    )
