"""Approximate aggregates for previews and filter suggestions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx

from snapledger.functions.text import empty_if_null
from snapledger.operators.filter_sets import with_voter_counts
from snapledger.operators.sampling import sample_bernoulli
from snapledger.plans.drilldown.serving import get_current_facets
from snapledger.sources.ledger import open_tables

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate age quartiles per county and party, to suggest ranges for the age filter."""
    voters = get_current_facets(open_tables(spark, data_dir)).dropna(
        subset=["age", "county_id"]
    )
    quartiles = voters.groupBy(
        "county_id", empty_if_null("party_cd").alias("party_cd")
    ).agg(
        count("*").alias("voter_count"),
        percentile_approx("age", [0.25, 0.5, 0.75], _QUANTILE_ACCURACY).alias("ages"),
    )
    return quartiles.selectExpr(
        "county_id",
        "party_cd",
        "voter_count",
        "ages[0] AS age_p25",
        "ages[1] AS age_p50",
        "ages[2] AS age_p75",
    )


def approx_saved_counts(
    spark: SparkSession, data_dir: str, sample_one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate all saved counts from a single Bernoulli sample of the voters (10% by default)."""
    tables = open_tables(spark, data_dir)
    sample = sample_bernoulli(
        get_current_facets(tables), "voter_id", sample_one_in, seed
    )
    sample_counts = with_voter_counts(tables.read("saved_counts"), sample)
    return sample_counts.select(
        "saved_id", (col("voter_count") * sample_one_in).alias("voter_estimate")
    )
