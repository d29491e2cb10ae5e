"""Turnout and per-voter participation reports built on the voting history fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from snapledger.operators.counts import explode_facet_codes, count_facet_values
from snapledger.operators.history import FACT_KEY, summarize_votes
from snapledger.operators.joins import fan_out
from snapledger.operators.versions import join_as_of
from snapledger.plans.drilldown.serving import get_current_facets
from snapledger.sources.ledger import open_tables

TURNOUT_FACETS = ("party_cd", "gender_code", "race_ethnicity_code")


def turnout_by_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of current voters who voted in each election, by party, gender and race or ethnicity."""
    tables = open_tables(spark, data_dir)
    history = tables.read("voter_history")
    voters = get_current_facets(tables)

    votes = history.select(*FACT_KEY).distinct().join(voters, "ncid")
    group_counts = votes.groupBy("election_desc", *TURNOUT_FACETS).count()
    vote_counts = (
        explode_facet_codes(group_counts, TURNOUT_FACETS, "election_desc", "count")
        .groupBy("election_desc", "facet", "code")
        .agg(F.sum("count").alias("voted_count"))
    )

    # Build every combination of election and facet value so that groups with no votes are included.
    elections = (
        history.select("election_desc")
        .distinct()
        .withColumn("facet", explode(lit(list(TURNOUT_FACETS))))
    )
    all_groups = fan_out(
        count_facet_values(voters, TURNOUT_FACETS), elections, "facet", lit(True)
    )
    counts = all_groups.join(
        vote_counts, ["election_desc", "facet", "code"], "left"
    ).fillna({"voted_count": 0})
    return counts.withColumn("turnout", expr("voted_count / voter_count"))


def party_at_election(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each vote to the voter's party and status as of election day, and flag crossover ballots."""
    tables = open_tables(spark, data_dir)
    votes = tables.read("voter_history").select(
        "history_id", "ncid", "election_lbl", "voted_party_cd"
    )
    enriched_votes = join_as_of(
        votes,
        "election_lbl",
        tables.read("voter_changes"),
        party_then="party_cd",
        status_then="status_cd",
    )
    crossover_sql = "nullif(voted_party_cd, '') != party_then AS crossed"
    return enriched_votes.selectExpr(
        "history_id", "ncid", "party_then", "status_then", "known_since", crossover_sql
    )


def voter_participation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each voter's voting history, including voters who never voted."""
    tables = open_tables(spark, data_dir)
    summaries = summarize_votes(tables.read("voter_history"))
    return (
        tables.read("voters")
        .select("ncid")
        .join(summaries, "ncid", "left")
        .fillna({"election_count": 0})
    )
