"""Parse and validate the query parameters of user requests in batch.

Each request has a ``request_id`` and ``params``, its ``(name, value)`` pairs in the order they were sent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    exists,
    expr,
    isnull,
    lit,
    size,
    when,
)

from snapledger.functions.text import to_integer
from snapledger.operators.facets import FACETS
from snapledger.operators.filter_sets import EQUALITY_FACETS, build_filter_set
from snapledger.operators.rows import compute_once

DEFAULT_FEED_LIMIT = 10

_IS_FACET_SQL = "p.name IN ({})".format(", ".join(f"'{facet}'" for facet in FACETS))


def _param_values_sql(name: str) -> str:
    return f"filter(params, p -> p.name = '{name}').value"


def _validation_error(problem: str, parameter: str) -> Column:
    return expr(
        f"named_struct('is_warning', false, 'problem', '{problem}', 'parameter', '{parameter}')"
    )


def parse_drilldown_requests(requests: DataFrame) -> DataFrame:
    """Add ``fields``, the facets in order of first non-empty occurrence, and ``refusal``, any validation error.

    A request that filters on ``age`` must give two bounds, each an integer or empty. If it filters on
    ``county_id``, the first value must be an integer.
    """
    fields = expr(
        f"array_distinct(filter(params, p -> p.value != '' AND {_IS_FACET_SQL}).name)"
    )
    ages = expr(_param_values_sql("age"))
    invalid_age = (size(ages) != 2) | exists(
        ages, lambda age: (age != "") & to_integer(age).isNull()
    )
    invalid_county = to_integer(
        expr(f"get({_param_values_sql('county_id')}, 0)")
    ).isNull()
    error = coalesce(
        when(
            array_contains("fields", "age") & invalid_age,
            _validation_error("malformed", "age"),
        ),
        when(
            array_contains("fields", "county_id") & invalid_county,
            _validation_error("malformed", "county_id"),
        ),
    )
    return compute_once(requests.withColumn("fields", fields), "refusal", error)


def _filter_set_from_params(facets_sql: str) -> Column:
    """Build a filter set from a valid request's parameters, limited to the facets in the array ``facets_sql``."""

    def value_if_selected(facet: str, value_sql: str) -> Column:
        return expr(f"if(array_contains({facets_sql}, '{facet}'), {value_sql}, NULL)")

    first, second = (
        f"try_cast(get({_param_values_sql('age')}, {index}) AS int)" for index in (0, 1)
    )
    # The form sends 0 or an empty value for an open bound. Reversed bounds are swapped before 0 becomes null.
    min_age = f"nullif(if({second} < {first}, {second}, {first}), 0)"
    max_age = f"nullif(if({second} < {first}, {first}, {second}), 0)"
    return build_filter_set(
        {
            facet: value_if_selected(facet, f"get({_param_values_sql(facet)}, 0)")
            for facet in EQUALITY_FACETS
        }
        | {
            "race_ethnicity_code__in": value_if_selected(
                "race_ethnicity_code", _param_values_sql("race_ethnicity_code")
            )
        }
        | {
            "age__gte": value_if_selected("age", min_age),
            "age__lte": value_if_selected("age", max_age),
        }
    )


def with_final_filter_sets(drilldowns: DataFrame) -> DataFrame:
    """Return the valid requests from `parse_drilldown_requests`, each with its full filter set as ``qs_filters``."""
    valid = drilldowns.filter("refusal IS NULL")
    return compute_once(valid, "qs_filters", _filter_set_from_params("fields")).drop(
        "params", "fields", "refusal"
    )


def explode_drilldown_steps(drilldowns: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode `parse_drilldown_requests` output into one row per ``step``, with cumulative ``qs_filters``.

    Step 0 has no filters. An invalid request has only that step, with a null filter set.
    """
    fields_sql = "concat(array(''), if(refusal IS NULL, fields, array()))"
    steps = drilldowns.selectExpr("*", f"posexplode({fields_sql}) AS (step, field)")
    step_filters = when(
        isnull("refusal"), _filter_set_from_params("slice(fields, 1, step)")
    )
    return compute_once(steps, "qs_filters", step_filters).select(
        "request_id", "step", "field", "qs_filters", *extra_columns
    )


def parse_change_queries(requests: DataFrame) -> DataFrame:
    """Parse each request into ``field``, ``wanted`` (the new value, ``''`` for any), ``row_limit`` and ``refusal``.

    The last value of a repeated parameter is used. The field is required, and a limit of 0 means no limit.
    """
    field, new_value, limit = (
        expr(f"try_element_at({_param_values_sql(n)}, -1)")
        for n in ("changed", "new", "limit")
    )
    queries = requests.select(
        "request_id",
        field.alias("field"),
        coalesce(new_value, lit("")).alias("wanted"),
        to_integer(coalesce(limit, lit(str(DEFAULT_FEED_LIMIT)))).alias("row_limit"),
    )
    error = coalesce(
        when(isnull("field"), _validation_error("missing", "changed")),
        when(
            expr("row_limit IS NULL OR row_limit < 0"),
            _validation_error("malformed", "limit"),
        ),
    )
    return queries.withColumn("refusal", error)


def get_request_errors(requests: DataFrame) -> DataFrame:
    """Return one error row per parsed request that failed validation."""
    return requests.filter("refusal IS NOT NULL").select("request_id", "refusal.*")


def find_unknown_parameters(drilldowns: DataFrame) -> DataFrame:
    """Return one warning per request and parameter name that is not a facet. Such parameters are ignored."""
    unknown_names_sql = f"explode(array_distinct(filter(params, p -> NOT {_IS_FACET_SQL}).name)) AS parameter"
    return drilldowns.selectExpr(
        "request_id", "true AS is_warning", "'unknown' AS problem", unknown_names_sql
    )
