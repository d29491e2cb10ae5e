"""Voter counts by facet."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    expr,
    grouping_id,
    inline,
    lit,
    struct,
    when,
)

from snapledger.operators.filters import AnyOf, Between, Equals, Filter, combine_filters

CUBE_FACETS = (
    "status_cd",
    "party_cd",
    "gender_code",
    "race_ethnicity_code",
    "county_id",
)


def _aggregate_funnel_steps(
    df: DataFrame,
    filters: Sequence[Filter],
    build_aggs: Callable[[Sequence[Filter]], list[Column]],
) -> DataFrame:
    """Return one row per prefix of the filter chain, with the aggregates that ``build_aggs`` returns for it."""
    steps = [
        struct(
            lit(step).alias("step"),
            lit(field).alias("field"),
            *build_aggs(filters[:step]),
        )
        for step, field in enumerate(["", *(f.field for f in filters)])
    ]
    return df.agg(array(*steps).alias("steps")).select(inline("steps"))


def compute_funnel(
    df: DataFrame, filters: Sequence[Filter], **populations: Column
) -> DataFrame:
    """Count the rows remaining after each filter in a chain, in a single scan.

    Returns one row per ``step`` with the filter's ``field``; step 0 is unfiltered. Each keyword argument maps
    a count column name to a predicate selecting the rows to count. By default, ``voter_count`` counts all rows.
    """
    populations = populations or {"voter_count": lit(True)}

    def build_aggs(applied_filters: Sequence[Filter]) -> list[Column]:
        return [
            count_if(combine_filters(applied_filters) & predicate).alias(name)
            for name, predicate in populations.items()
        ]

    return _aggregate_funnel_steps(df, filters, build_aggs)


def can_use_cube(filters: Sequence[Filter]) -> bool:
    """Return whether the filter chain can be evaluated from the cube.

    Custom filter types are excluded because they might read other facets or match nulls.
    """
    return all(
        type(f) in (Equals, AnyOf, Between) and f.field in CUBE_FACETS for f in filters
    )


def _matches_grouping_set(facets: set[str]) -> Column:
    """Return a predicate for cube rows grouped by exactly these facets, with all others rolled up."""
    return expr(
        " AND ".join(
            f"{facet} IS {'NOT' if facet in facets else ''} NULL"
            for facet in CUBE_FACETS
        )
    )


def compute_funnel_from_cube(cube: DataFrame, filters: Sequence[Filter]) -> DataFrame:
    """Compute the `compute_funnel` result from the cube alone. The filters must satisfy `can_use_cube`."""

    def build_aggs(applied_filters: Sequence[Filter]) -> list[Column]:
        predicate = _matches_grouping_set(
            {f.field for f in applied_filters}
        ) & combine_filters(applied_filters)
        return [
            coalesce(F.sum(when(predicate, col("voter_count"))), lit(0)).alias(
                "voter_count"
            )
        ]

    return _aggregate_funnel_steps(cube, filters, build_aggs)


def compute_drilldown_counts(cube: DataFrame, filters: Sequence[Filter]) -> DataFrame:
    """Return the ``voter_count`` for each ``code`` of each unfiltered cube ``facet``, if applied as the next filter."""
    filtered_facets = {f.field for f in filters}
    split_exprs = (
        when(_matches_grouping_set(filtered_facets | {facet}), facet)
        for facet in CUBE_FACETS
        if facet not in filtered_facets
    )
    cells_df = cube.filter(combine_filters(filters)).withColumn(
        "split", coalesce(expr("string(NULL)"), *split_exprs)
    )
    codes_df = explode_facet_codes(
        cells_df, CUBE_FACETS, "split", "voter_count"
    ).filter("facet = split")
    return codes_df.groupBy("facet", "code").agg(
        F.sum("voter_count").alias("voter_count")
    )


def explode_facet_codes(
    df: DataFrame, facets: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Unpivot to one row per input row and ``facet``, with its ``code`` as a string. Null codes become ``''``."""
    stack_args = ", ".join(
        f"'{facet}', coalesce(string({facet}), '')" for facet in facets
    )
    return df.selectExpr(
        *passthrough_cols, f"stack({len(facets)}, {stack_args}) AS (facet, code)"
    )


def count_facet_values(df: DataFrame, facets: Sequence[str]) -> DataFrame:
    """Return the ``voter_count`` for each ``facet`` and ``code`` present in the input."""
    return (
        explode_facet_codes(df, facets)
        .groupBy("facet", "code")
        .agg(count("*").alias("voter_count"))
    )


def build_count_cube(df: DataFrame, weight: str = "1") -> DataFrame:
    """Compute ``voter_count`` for every value combination in every grouping set of `CUBE_FACETS`.

    A null marks a rolled-up facet, and ``depth`` is the number of non-null facets. Filters never match nulls,
    so voters with a missing value are counted only where that facet is rolled up. ``weight`` is a SQL
    expression for the number of voters each row represents.
    """
    # Pre-aggregate so the cube expands counts instead of raw rows. The zero row gives empty input a grand total.
    zero_count_df = df.sparkSession.sql("SELECT 0L AS count")
    cells_df = df.groupBy(*CUBE_FACETS).agg(expr(f"sum({weight}) AS count"))
    cube = (
        cells_df.unionByName(zero_count_df, allowMissingColumns=True)
        .cube(*CUBE_FACETS)
        .agg(
            (len(CUBE_FACETS) - bit_count(grouping_id())).alias("depth"),
            F.sum("count").alias("voter_count"),
        )
    )
    return cube.filter(
        "depth = " + " + ".join(f"int({facet} IS NOT NULL)" for facet in CUBE_FACETS)
    )


def merge_cubes(cube: DataFrame, other: DataFrame) -> DataFrame:
    """Sum two cubes, one of which may have negative counts. Zero-count cells are dropped, except the grand total."""
    merged_df = (
        cube.unionByName(other)
        .groupBy(*CUBE_FACETS, "depth")
        .agg(F.sum("voter_count").alias("voter_count"))
    )
    return merged_df.filter("voter_count != 0 OR depth = 0")
