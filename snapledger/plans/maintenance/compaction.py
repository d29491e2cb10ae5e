"""Compact the tables that every load appends to."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from snapledger.operators.joins import join_lookup
from snapledger.operators.replay import LOG_ORDER
from snapledger.plans.maintenance.indexes import rebuild_identities
from snapledger.plans.snapshots.fingerprints import (
    LATEST_FINGERPRINTS,
    refresh_latest_fingerprints,
)
from snapledger.plans.versions.states import state_period, append_late_changes
from snapledger.sources.buckets import Bucketed, choose_bucket_count
from snapledger.sources.identities import IDENTITY_TABLES
from snapledger.sources.ledger import open_for_update
from snapledger.sources.schemas import BUCKET_KEYS, FileStatus

# Each sort key is unique, so range partitioning splits a hot voter or a very large file without skew.
_SORT_ORDERS = {
    "voter_changes": ("period", "ncid", *LOG_ORDER),
    "voter_history": ("ncid", "history_id"),
    "snapshot_lines": ("file_id", "line_no"),
    "history_rows": ("file_id", "line_no"),
}
_STAGING_TABLE_NAMES = ("snapshot_lines", "history_rows")
_MERGE_ONLY_TABLES = (
    "archive_members",
    "corrupt_archives",
    "unrecognised_archives",
    "bad_line_ranges",
    "rejected_history_rows",
    "snapshot_tallies",
    "history_tallies",
    "feed_mentions",
    "crowded_mentions",
    "voter_groups",
)


def _bucket_if_configured(name: str, df: DataFrame) -> DataFrame | Bucketed:
    return (
        Bucketed(df, BUCKET_KEYS[name]).sized_for(choose_bucket_count(df))
        if name in BUCKET_KEYS
        else df
    )


def ledger_compact(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Compact appended data into tables sorted by voter, and delete the staged rows of processed files.

    The change log is sorted separately for each period between stored states, so `voter_lookup` can skip nearly all
    data files and a replay can still skip those before its starting state. Processed files cannot be reloaded
    afterwards. Returns each table's row count before and after compaction.
    """
    with open_for_update(spark, data_dir, ledger_dir).transaction() as draft:
        tables_before = {name: draft.read(name) for name in _SORT_ORDERS}
        files = draft.read("source_files")
        is_processed = expr(f"file_status = {FileStatus.PROCESSED:d}")
        processed_ids = files.filter(is_processed).select("file_id")
        retained = tables_before | {
            name: join_lookup(
                tables_before[name], processed_ids, "file_id", "left_anti"
            )
            for name in _STAGING_TABLE_NAMES
        }
        retained["voter_changes"] = retained["voter_changes"].withColumn(
            "period", state_period(draft)
        )
        sorted_tables = {
            name: retained[name]
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            for name, sort_keys in _SORT_ORDERS.items()
        }
        manifest = files.withColumn(
            "header_line", when(~is_processed, col("header_line"))
        )
        fragmented_names = (
            name for name in _MERGE_ONLY_TABLES if len(draft.folders.get(name, [])) > 1
        )
        merged_tables = {
            name: _bucket_if_configured(name, draft.read(name))
            for name in fragmented_names
        }
        append_late_changes(draft)
        if draft.has(LATEST_FINGERPRINTS):
            refresh_latest_fingerprints(draft)
        with draft.same_content():
            tables_after = draft.write(
                replace=sorted_tables | merged_tables | {"source_files": manifest}
            )
        rebuild_identities(draft, *filter(draft.has, IDENTITY_TABLES))

    def compare_row_counts(name: str) -> DataFrame:
        tagged_rows = (
            tables_before[name]
            .selectExpr("true AS old")
            .union(tables_after[name].selectExpr("false"))
        )
        return tagged_rows.selectExpr(
            f"'{name}' AS table_name",
            "count_if(old) AS rows_before",
            "count_if(NOT old) AS rows_after",
        )

    return reduce(DataFrame.union, map(compare_row_counts, _SORT_ORDERS))
