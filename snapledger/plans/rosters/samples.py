"""Random samples of filtered voters. Sampling is deterministic for a given seed and dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from snapledger.operators.facets import CONTACT_COLUMNS, with_contact_details
from snapledger.operators.filter_sets import match_filter_sets, with_voter_counts
from snapledger.operators.filters import Between, Equals, Filter, combine_filters
from snapledger.operators.joins import join_lookup
from snapledger.operators.requests import (
    with_final_filter_sets,
    parse_drilldown_requests,
)
from snapledger.operators.sampling import (
    sample_rows,
    sample_contiguous_block,
    sample_overlapping_groups,
)
from snapledger.plans.drilldown.serving import get_current_facets
from snapledger.sources.ledger import Tables, open_tables
from snapledger.sources.scratch import stage

SAMPLE_SIZE = 20
ACTIVE_THIRTY_AND_OVER = (Equals("status_cd", "A"), Between("age", low=30))
WOMEN = (Equals("gender_code", "F"),)


def _stage_matching_voters(tables: Tables, filters: Sequence[Filter]) -> DataFrame:
    return stage(
        get_current_facets(tables)
        .filter(combine_filters(filters))
        .select("voter_id", "ncid")
    )


def sample_roster(
    spark: SparkSession,
    data_dir: str,
    filters: Sequence[Filter] = ACTIVE_THIRTY_AND_OVER,
    size: int = SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return a random sample of the voters matching ``filters``, with their contact details."""
    tables = open_tables(spark, data_dir)
    matching_voters = _stage_matching_voters(tables, filters)
    sampled = sample_rows(matching_voters.select("voter_id"), "voter_id", size, seed)
    roster = with_contact_details(
        join_lookup(tables.read("voters"), sampled, "voter_id"),
        tables.read("code_labels"),
    )
    return roster.selectExpr(
        "int(seq) AS seq",
        f"{matching_voters.count()}L AS match_count",
        "ncid",
        *CONTACT_COLUMNS,
    )


def sample_block(
    spark: SparkSession,
    data_dir: str,
    filters: Sequence[Filter] = WOMEN,
    size: int = SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Sample one contiguous block, in id order and at a random offset, from the voters matching ``filters``."""
    block = sample_contiguous_block(
        _stage_matching_voters(open_tables(spark, data_dir), filters),
        "voter_id",
        size,
        seed,
    )
    return block.withColumn("seq", expr("int(seq)"))


def sample_requests(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Draw a sample for each valid sample request from the voters matching that request's filters."""
    tables = open_tables(spark, data_dir)
    facets = get_current_facets(tables)
    requests = with_final_filter_sets(
        parse_drilldown_requests(tables.read("web_requests").filter("page = 'sample'"))
    )
    requests = stage(
        with_voter_counts(requests.select("request_id", "qs_filters"), facets)
    )

    def match_voters(voters: DataFrame, filter_sets: DataFrame) -> DataFrame:
        return match_filter_sets(voters, filter_sets, within="lot").select(
            "request_id", "voter_count", "voter_id", "ncid"
        )

    sampled = sample_overlapping_groups(
        facets,
        "voter_id",
        requests,
        "request_id",
        "voter_count",
        match_voters,
        size,
        seed,
    )
    return sampled.selectExpr(
        "request_id",
        "int(seq) AS seq",
        "voter_count AS match_count",
        "voter_id",
        "ncid",
    )
