"""Drilldown funnels: the number of voters remaining after each filter in a chain."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    expr,
    get,
    inline,
    lit,
    some,
    struct,
    try_divide,
    when,
)

from snapledger.functions.text import null_if_empty
from snapledger.operators.counts import (
    compute_funnel_from_cube,
    can_use_cube,
    compute_funnel,
)
from snapledger.operators.facets import derive_facet, get_source_fields
from snapledger.operators.filters import AnyOf, Between, Equals, Filter
from snapledger.operators.replay import last_field_value, with_field_updates
from snapledger.plans.drilldown.serving import get_serving_cube, get_serving_facets
from snapledger.plans.versions.states import read_log_since_state
from snapledger.sources.ledger import Tables, open_tables

_FACET_NAMES = {
    "party_cd": "party",
    "county_id": "county",
    "race_ethnicity_code": "race or ethnicity",
    "status_cd": "status",
    "birth_state": "state of birth",
    "gender_code": "gender",
    "res_city_desc": "city",
    "zip_code": "zip code",
}

WORKING_AGE_DEMOCRATIC_WOMEN = (
    Equals("status_cd", "A"),
    Between("age", 18, 64),
    AnyOf("race_ethnicity_code", ("B", "H", "W")),
    Equals("gender_code", "F"),
    Equals("party_cd", "DEM"),
    Equals("county_id", 41),
)
UNAFFILIATED_WOMEN = (
    Equals("status_cd", "A"),
    Equals("gender_code", "F"),
    Equals("party_cd", "UNA"),
    Equals("county_id", 41),
)


def _compute_serving_funnel(tables: Tables, filters: Sequence[Filter]) -> DataFrame:
    cube = get_serving_cube(tables) if can_use_cube(filters) else None
    return (
        compute_funnel(get_serving_facets(tables), filters)
        if cube is None
        else compute_funnel_from_cube(cube, filters)
    )


def drilldown_funnel(
    spark: SparkSession,
    data_dir: str,
    filters: Sequence[Filter] = WORKING_AGE_DEMOCRATIC_WOMEN,
) -> DataFrame:
    """Count all voters, then those remaining after each filter in an ordered chain.

    If the cube is up to date and supports every filter, the counts are read from the cube alone.
    """
    return _compute_serving_funnel(open_tables(spark, data_dir), filters)


def _describe_steps(steps: Sequence[Filter], labels: DataFrame) -> list[str]:
    """Describe each step. A first pass collects the required codes so their labels can be fetched in one query."""
    label_cache: dict[str, str] = {}

    def describe(step: Filter) -> str:
        description = step.describe(
            lambda code: label_cache.setdefault(f"{step.field}={code}", code)
        )
        return f"{_FACET_NAMES.get(step.field, step.field)} is {description}"

    for step in steps:
        describe(step)
    keyed_labels = labels.select(concat_ws("=", "facet", "code").alias("name"), "label")
    label_cache.update(keyed_labels.filter(col("name").isin(*label_cache)).collect())
    return list(map(describe, steps))


def drilldown_in_words(
    spark: SparkSession,
    data_dir: str,
    filters: Sequence[Filter] = WORKING_AGE_DEMOCRATIC_WOMEN,
) -> DataFrame:
    """Return a drilldown for display, with each step's description, count and share of all voters."""
    tables = open_tables(spark, data_dir)
    descriptions = lit(
        ["all voters", *_describe_steps(filters, tables.read("code_labels"))]
    )
    share = try_divide(
        "voter_count",
        _compute_serving_funnel(tables, []).agg(F.max("voter_count")).scalar(),
    )
    return _compute_serving_funnel(tables, filters).select(
        "step",
        "field",
        get(descriptions, "step").alias("description"),
        "voter_count",
        share.alias("share"),
    )


def drilldown_as_of(
    spark: SparkSession,
    data_dir: str,
    filters: Sequence[Filter] = UNAFFILIATED_WOMEN,
    moment: datetime = datetime(2017, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Run the same drilldown on the roll as of ``moment`` and on the roll with the full log applied.

    Both states are built in a single pass over the log, replaying only the fields the filters need. The replay
    starts from the latest stored state at or before ``moment``.
    """
    facets = list(dict.fromkeys(step.field for step in filters))
    fields = {field: field for field in get_source_fields(*facets)}
    changes = with_field_updates(
        read_log_since_state(open_tables(spark, data_dir), moment), **fields
    )

    def replay_facets(population: str, condition: Column) -> Column:
        values = [
            derive_facet(
                f, lambda field: null_if_empty(last_field_value(field, condition))
            ).alias(f)
            for f in facets
        ]
        return struct(when(some(condition), population).alias("population"), *values)

    states = array(
        replay_facets("then", col("snapshot_dt") <= moment),
        replay_facets("now", lit(True)),
    )
    rolls = changes.groupBy("ncid").agg(states.alias("both")).select(inline("both"))
    return compute_funnel(
        rolls,
        filters,
        count_then=expr("population = 'then'"),
        count_now=expr("population = 'now'"),
    )
