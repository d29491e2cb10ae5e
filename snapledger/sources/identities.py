"""Deduplication key tables: each voter's record hashes, and the elections each voter took part in.

Every load checks incoming rows against these keys. They are stored separately from the change log and the history,
bucketed by the full composite key, so the lookup shuffles no stored rows and a hot voter is spread over all buckets.
"""

from pyspark.sql import DataFrame

from snapledger.sources.buckets import Bucketed, choose_bucket_count
from snapledger.sources.ledger import Draft, Tables
from snapledger.sources.schemas import BUCKET_KEYS, DERIVED_FROM

IDENTITY_TABLES = ("change_identities", "fact_identities")


def read_identities(tables: Tables, name: str) -> Bucketed:
    """Read one of the `IDENTITY_TABLES`, falling back to its source table's key columns if it is missing or stale."""
    if tables.is_current(name):
        return tables.bucketed(name)
    return Bucketed(
        tables.read(DERIVED_FROM[name]).select(*BUCKET_KEYS[name]), BUCKET_KEYS[name]
    )


def prepare_identity_append(
    draft: Draft, name: str, existing: Bucketed, added_df: DataFrame
) -> Bucketed:
    """Return the rows to append to an identity table when ``added_df`` is added to its source table.

    Usually these are just the distinct keys of the new rows. If the table is stale or has outgrown its buckets,
    it is cleared and the result also includes all ``existing`` keys.
    """
    resized = existing.sized_for(
        choose_bucket_count(draft.read(DERIVED_FROM[name]), added_df)
    )
    if resized is existing:
        return existing.holding(added_df.select(*existing.keys).distinct())
    draft.clear(name)
    return resized.holding(
        existing.rows.union(added_df.select(*existing.keys)).distinct()
    )
