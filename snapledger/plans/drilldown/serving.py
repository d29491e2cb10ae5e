"""Serving tables for drilldowns: facets, saved counts, filter menus and the count cube.

The ledger tracks whether each table is up to date. A load updates current tables incrementally, for its own voters
only, and stale tables are rebuilt.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from snapledger.operators.counts import (
    CUBE_FACETS,
    merge_cubes,
    build_count_cube,
    compute_drilldown_counts,
    can_use_cube,
    count_facet_values,
)
from snapledger.operators.facets import FACETS, with_facets
from snapledger.operators.filter_sets import with_voter_counts
from snapledger.operators.filters import AnyOf, Equals, Filter
from snapledger.sources.buckets import choose_bucket_count
from snapledger.sources.ledger import Draft, Tables, open_for_update, open_tables
from snapledger.sources.scratch import stage

ACTIVE_PARTY_MEMBERS = (Equals("status_cd", "A"), AnyOf("party_cd", ("DEM", "REP")))


def _extract_facets(voters: DataFrame) -> DataFrame:
    return with_facets(voters).select("voter_id", "ncid", *FACETS)


def get_current_facets(tables: Tables) -> DataFrame:
    """Return the facet table if it was refreshed since the voters last changed, else derive it from the records."""
    return (
        tables.read("facets")
        if tables.is_current("facets")
        else _extract_facets(tables.read("voters"))
    )


def get_serving_facets(tables: Tables) -> DataFrame:
    """Return the facet table for drilldowns, even if stale, or derive it from the records if it doesn't exist yet."""
    return (
        tables.read("facets")
        if tables.has("facets")
        else _extract_facets(tables.read("voters"))
    )


def get_serving_cube(tables: Tables) -> DataFrame | None:
    """Return the count cube if it is in sync with `get_serving_facets`, else None."""
    return tables.read("facet_cube") if tables.is_current("facet_cube") else None


def with_serving_counts(tables: Tables, rows: DataFrame) -> DataFrame:
    """Add the ``voter_count`` for each row's filter set, using the cube where possible."""
    return with_voter_counts(
        rows, get_serving_facets(tables), cube=get_serving_cube(tables)
    )


def _write_serving_tables(draft: Draft, **tables: DataFrame) -> dict[str, DataFrame]:
    written = draft.write(replace=tables)
    draft.mark_current(*tables)
    return written


def refresh_serving_tables(draft: Draft) -> None:
    """Rebuild any stale serving tables in dependency order: facets, cube, then saved counts."""
    if not draft.is_current("facets"):
        _write_serving_tables(draft, facets=_extract_facets(draft.read("voters")))
    if draft.has("facet_cube") and not draft.is_current("facet_cube"):
        _write_serving_tables(draft, facet_cube=build_count_cube(draft.read("facets")))
    if draft.has("saved_counts") and not draft.is_current("saved_counts"):
        _write_serving_tables(
            draft, saved_counts=with_serving_counts(draft, draft.read("saved_counts"))
        )


def update_facets_incrementally(draft: Draft, voters: DataFrame) -> None:
    """Upsert the facets of ``voters``, which must include every voter row whose stored facets may be stale.

    Only those records are parsed. Each contributes -1 for its old facets and +1 for its new ones, and the
    net deltas are applied to the saved counts and the cube, if those were up to date.
    """
    stored_facets = draft.bucketed("facets")
    new_facets = stage(_extract_facets(voters))
    stored_facets = stored_facets.sized_for(
        choose_bucket_count(stored_facets.rows, new_facets)
    )
    signed = new_facets.withColumn("sign", lit(1)).unionByName(
        stored_facets.matching(new_facets).withColumn("sign", lit(-1))
    )
    deltas = stage(
        signed.groupBy(*FACETS).agg(F.sum("sign").alias("gain")).filter("gain != 0")
    )
    updated_tables = {"facets": stored_facets.upserted(new_facets)}
    if draft.is_current("facet_cube"):
        updated_tables["facet_cube"] = merge_cubes(
            draft.read("facet_cube"), build_count_cube(deltas, weight="gain")
        )
    if draft.is_current("saved_counts"):
        old_counts = draft.read("saved_counts").withColumnRenamed(
            "voter_count", "before"
        )
        count_deltas = with_voter_counts(old_counts, deltas, weight="gain")
        updated_tables["saved_counts"] = count_deltas.withColumn(
            "voter_count", expr("before + voter_count")
        )
    _write_serving_tables(draft, **updated_tables)


def facet_refresh(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Rebuild the narrow table of nine search facets from the stored records of both layouts."""
    with open_for_update(spark, data_dir, ledger_dir).transaction() as draft:
        return _write_serving_tables(
            draft, facets=_extract_facets(draft.read("voters"))
        )["facets"]


def saved_counts_refresh(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Rebuild the facets, recompute every saved count, and return the old and new counts."""
    with open_for_update(spark, data_dir, ledger_dir).transaction() as draft:
        old_counts = draft.read("saved_counts").selectExpr(
            "saved_id", "voter_count AS old_count"
        )
        draft.clear("facets")
        refresh_serving_tables(draft)
        return old_counts.join(draft.read("saved_counts"), "saved_id").drop(
            "qs_filters"
        )


def facet_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count voters for every value of every facet, with labels, to populate the filter menus."""
    tables = open_tables(spark, data_dir)
    counts = count_facet_values(get_serving_facets(tables), FACETS)
    labelled_counts = tables.read("code_labels").join(counts, ["facet", "code"], "full")
    return labelled_counts.withColumn("voter_count", expr("coalesce(voter_count, 0)"))


def facet_count_cube(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Write the count for every combination of the common filters to ``facet_cube``; null means any value."""
    with open_for_update(spark, data_dir, ledger_dir).transaction() as draft:
        return _write_serving_tables(
            draft, facet_cube=build_count_cube(get_serving_facets(draft))
        )["facet_cube"]


def drilldown_next_steps(
    spark: SparkSession,
    data_dir: str,
    ledger_dir: str | None = None,
    filters: Sequence[Filter] = ACTIVE_PARTY_MEMBERS,
) -> DataFrame:
    """Return the label and remaining voter count for each common filter value that could extend a drilldown.

    Counts are read from the cube alone, which is built first if it is missing or stale.
    """
    if not can_use_cube(filters):
        raise ValueError(f"filter only by values of {', '.join(CUBE_FACETS)}")
    ledger = open_for_update(spark, data_dir, ledger_dir)
    cube = get_serving_cube(ledger)
    if cube is None:
        cube = facet_count_cube(spark, data_dir, ledger.location)
    next_steps = compute_drilldown_counts(cube, filters).join(
        ledger.read("code_labels"), ["facet", "code"], "left"
    )
    return next_steps.select("facet", "code", "label", "voter_count")
