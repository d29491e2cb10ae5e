"""Bucket the ledger's tables by the join keys that loads use."""

from pyspark.sql import DataFrame, SparkSession

from snapledger.plans.snapshots.fingerprints import refresh_latest_fingerprints
from snapledger.sources.buckets import Bucketed, choose_bucket_count
from snapledger.sources.identities import IDENTITY_TABLES
from snapledger.sources.ledger import Draft, open_for_update
from snapledger.sources.schemas import BUCKET_KEYS, DERIVED_FROM


def rebuild_identities(draft: Draft, *names: str) -> None:
    """Rebuild identity tables from their source tables, each compacted and bucketed for its current size."""

    def build_identity_table(name: str) -> Bucketed:
        distinct_keys = (
            draft.read(DERIVED_FROM[name]).select(*BUCKET_KEYS[name]).distinct()
        )
        return Bucketed(distinct_keys, BUCKET_KEYS[name]).sized_for(
            choose_bucket_count(distinct_keys)
        )

    draft.write(replace={name: build_identity_table(name) for name in names})
    draft.mark_current(*names)


def ledger_index(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Bucket the voters and identity tables so that the next load does not shuffle any stored rows.

    Loads maintain the bucketing automatically. Run this after an import, purge or rollback to save the next load
    that work. Returns each table's row count, distinct identity count, and maximum identities per voter.
    """
    with open_for_update(spark, data_dir, ledger_dir).transaction() as draft:
        rebuild_identities(
            draft, *(name for name in IDENTITY_TABLES if not draft.is_current(name))
        )
        voters = draft.bucketed("voters")
        if (
            rebucketed := voters.sized_for(choose_bucket_count(voters.rows))
        ) is not voters:
            with draft.same_content():
                draft.write(replace={"voters": rebucketed})
        refresh_latest_fingerprints(draft)

    def summarize(name: str) -> DataFrame:
        source_table = DERIVED_FROM.get(name, name)
        return (
            draft.read(name)
            .select(*BUCKET_KEYS[name])
            .distinct()
            .groupBy("ncid")
            .count()
            .selectExpr(
                f"'{source_table}' AS table_name",
                f"{draft.totals(source_table)['rows']}L AS row_count",
                "coalesce(sum(count), 0) AS identity_count",
                "coalesce(max(count), 0) AS most_of_one_voter",
            )
        )

    return (
        summarize("voters")
        .union(summarize("change_identities"))
        .union(summarize("fact_identities"))
    )
