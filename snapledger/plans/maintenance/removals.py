"""Delete rows from the ledger. Each operation updates all affected tables atomically, in a single version."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    every,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from snapledger.operators.facets import with_facets
from snapledger.operators.joins import join_lookup
from snapledger.operators.manifest import filter_files_by_kind, filter_by_status
from snapledger.operators.replay import LOG_ORDER, replay_keys
from snapledger.operators.rows import explode_fields
from snapledger.sources.ledger import Tables, open_for_update
from snapledger.sources.schemas import VOTER_FILE, FileStatus
from snapledger.sources.scratch import stage


def _get_retained_load_metadata(
    tables: Tables, is_rolled_back: Column
) -> dict[str, DataFrame]:
    """Return the bad line ranges and tallies of the files that are not rolled back.

    A range without a file id is dropped if every voter file with its filename is rolled back.
    """
    files_by_name = filter_files_by_kind(
        tables.read("source_files"), VOTER_FILE
    ).groupBy("filename")
    ranges = join_lookup(
        tables.read("bad_line_ranges"),
        files_by_name.agg(every(is_rolled_back).alias("by_name")),
        "filename",
        "left",
    )
    return {
        "bad_line_ranges": ranges.filter(
            ~coalesce(is_rolled_back, "by_name", lit(False))
        ),
        "snapshot_tallies": tables.read("snapshot_tallies").filter(~is_rolled_back),
    }


def file_rollback(
    spark: SparkSession,
    data_dir: str,
    ledger_dir: str | None = None,
    file_id: int | None = None,
) -> DataFrame:
    """Roll back a bad load: delete the changes from ``file_id`` and all higher ids, and rebuild the affected voters.

    Defaults to the last processed voter file. A voter with no earlier change is deleted;
    `history_relink` then unlinks their votes. The files' bad line ranges and tallies are deleted but their
    status is unchanged, so only a resumed load or a new delivery to the stream reprocesses them, starting
    from the first line. Returns the rebuilt records.
    """
    ledger = open_for_update(spark, data_dir, ledger_dir)
    if file_id is None:
        processed_files = filter_by_status(
            filter_files_by_kind(ledger.read("source_files"), VOTER_FILE),
            FileStatus.PROCESSED,
        )
        file_id = processed_files.agg(F.max("file_id")).first()[0]
    is_rolled_back = lit(False) if file_id is None else col("file_id") >= file_id
    change_log = ledger.read("voter_changes")
    voters = ledger.read("voters")
    retained_changes = change_log.filter(~is_rolled_back)

    rollback_stats = change_log.groupBy("ncid").agg(
        count_if(is_rolled_back).alias("changes_removed"),
        every(is_rolled_back).alias("dropped"),
    )
    rebuilt_voters = stage(
        replay_keys(
            retained_changes, stage(rollback_stats.filter("changes_removed > 0"))
        )
    )
    updates = rebuilt_voters.selectExpr("ncid", "dropped", "data AS rebuilt")
    retained_voters = voters.join(updates, "ncid", "left").filter("dropped IS NOT TRUE")
    retained_voters = retained_voters.withColumn("data", coalesce("rebuilt", "data"))
    with ledger.transaction() as draft:
        draft.write(
            replace={"voter_changes": retained_changes, "voters": retained_voters}
            | _get_retained_load_metadata(draft, is_rolled_back)
        )
    return explode_fields(rebuilt_voters).select(
        "ncid", "field", "value", "dropped", "changes_removed"
    )


def purge_voters(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None, status: str = "R"
) -> DataFrame:
    """Delete the voters with the given status (removed by default), along with their changes and linked votes.

    Stored identities and states contain data derived from these voters, so they are cleared until the next rebuild.
    Returns the remaining rows of the voter, change and history tables.
    """
    with open_for_update(spark, data_dir, ledger_dir).transaction() as draft:
        voters = with_facets(draft.read("voters"), "status_cd")
        is_purged = col("status_cd").eqNullSafe(status)
        purged_ncids = stage(voters.filter(is_purged).select("ncid"))
        purged_history_keys = purged_ncids.toDF("voter_ncid")
        updated_tables = draft.write(
            replace={
                "voters": voters.filter(~is_purged),
                "voter_changes": join_lookup(
                    draft.read("voter_changes"), purged_ncids, "ncid", "left_anti"
                ),
                "voter_history": join_lookup(
                    draft.read("voter_history"),
                    purged_history_keys,
                    "voter_ncid",
                    "left_anti",
                ),
            }
        )
        draft.clear(
            "change_identities", "fact_identities", "latest_fingerprints", "roll_states"
        )

    def select_row_ids(table: str, id_column: str) -> DataFrame:
        return updated_tables[table].selectExpr(
            f"'{table}' AS table_name", f"{id_column} AS row_id", "ncid"
        )

    return (
        select_row_ids("voters", "voter_id")
        .union(select_row_ids("voter_changes", "change_id"))
        .union(select_row_ids("voter_history", "history_id"))
    )


def purge_files(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Delete cancelled files from the manifest along with their changes, and return the affected voters."""
    with open_for_update(spark, data_dir, ledger_dir).transaction() as draft:
        files = draft.read("source_files").selectExpr(
            "*", f"file_status = {FileStatus.CANCELLED:d} AS purged"
        )
        change_log = join_lookup(
            draft.read("voter_changes"),
            files.select("file_id", "purged"),
            "file_id",
            "left",
        )
        change_log = change_log.fillna({"purged": False})
        draft.write(
            replace={
                "source_files": files.filter("NOT purged"),
                "voter_changes": change_log.filter("NOT purged"),
            }
        )
    purge_stats = change_log.groupBy("ncid").agg(
        expr("count_if(purged) AS changes_removed"),
        expr("count_if(NOT purged) AS changes_kept"),
        max_by("change_id", when(~col("purged"), struct(*LOG_ORDER))).alias(
            "last_change_id"
        ),
        expr(
            "any(op_code = 'A') AND NOT any(op_code = 'A' AND NOT purged) AS add_lost"
        ),
    )
    return purge_stats.filter("changes_removed > 0")
