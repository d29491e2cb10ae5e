"""Detect duplicate registrations by exact matching on name, zip code and phone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from snapledger.functions.text import extract_phone_number
from snapledger.operators.components import link_to_hubs, assign_clusters
from snapledger.operators.rows import with_json_fields
from snapledger.sources.ledger import open_tables
from snapledger.sources.scratch import stage

_FIELDS = (
    "first_name",
    "last_name",
    "zip_code",
    "full_phone_number",
    "area_cd",
    "phone_num",
)


def duplicate_registration_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the voter ids that probably belong to the same person.

    Two voters are linked if they share first name and phone, or first name, last name and zip code.
    Each cluster is a connected component of these links, identified by its minimum ``voter_id``.
    """
    voters = open_tables(spark, data_dir).read("voters")
    attributes = with_json_fields(voters, *_FIELDS).withColumn(
        "phone", extract_phone_number(col)
    )
    phone_key = "array(first_name, phone)"
    name_key = "array(first_name, last_name, zip_code)"
    match_keys = attributes.selectExpr(
        "voter_id AS node",
        "first_name",
        f"explode(array({phone_key}, {name_key})) AS trait",
    )
    complete_keys = stage(match_keys.filter("forall(trait, part -> part != '')"))
    # Linked voters share a first name, so a partition with all edges for that name resolves its clusters locally.
    edges = link_to_hubs(complete_keys, "trait").hint("rebalance", "first_name")
    return assign_clusters(voters.select("voter_id", "ncid"), "voter_id", edges)
