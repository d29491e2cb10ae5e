"""Register files that were manually copied into a folder."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from snapledger.operators.joins import join_lookup
from snapledger.operators.manifest import (
    filter_files_by_kind,
    filter_by_status,
    build_manifest_entries,
    classify_paths,
)
from snapledger.operators.rows import last_per_key
from snapledger.plans.intake.progress import last_file_id
from snapledger.sources.archives import DELIVERY_ORDER
from snapledger.sources.decoding import decode_headers
from snapledger.sources.history_files import read_history_rows
from snapledger.sources.landed_files import BYTES_COLUMNS, read_landed_lines
from snapledger.sources.ledger import Draft, Ledger, open_for_update
from snapledger.sources.schemas import (
    STAGING_TABLES,
    VOTER_FILE,
    FileStatus,
    validate_file_kind,
)
from snapledger.sources.scratch import stage
from snapledger.sources.text_files import describe_files, list_files, read_lines

DEFAULT_FOLDERS = ("slices",)


def _read_landed_files(draft: Draft, folders: Sequence[str]) -> DataFrame:
    if isinstance(folders, str) or not folders:
        raise ValueError("give a list of at least one folder")
    folder_filters = (
        col("path").startswith(folder.rstrip("/") + "/") for folder in folders
    )
    return draft.read("landing_files").filter(reduce(or_, folder_filters))


def _find_files_to_stage(
    draft: Draft, listing: DataFrame, kind: str = VOTER_FILE
) -> DataFrame:
    """Return manifest rows for new paths and for listed, unprocessed files that have no staged rows.

    New files share one creation timestamp, so their ids determine the load order.
    """
    new_files = listing.filter("outcome = 'new'").selectExpr(
        "*",
        "path AS filename",
        "'' AS etag",
        f"'{kind}' AS data_file_kind",
        "current_timestamp() AS created",
    )
    unprocessed = filter_by_status(
        filter_files_by_kind(draft.read("source_files"), kind), FileStatus.UNPROCESSED
    )
    staged_ids = draft.read(STAGING_TABLES[kind]).select("file_id").distinct()
    unstaged = unprocessed.join(listing, expr("filename = path")).join(
        staged_ids, "file_id", "left_anti"
    )
    return build_manifest_entries(
        new_files, "load_order", last_file_id(draft)
    ).unionByName(unstaged, allowMissingColumns=True)


def _with_headers(files: DataFrame, headers: DataFrame) -> DataFrame:
    return files.drop("header_line").join(
        headers.select("file_id", "header_line"), "file_id"
    )


def _write_staged_files(
    draft: Draft, files: DataFrame, staging_rows: DataFrame, kind: str = VOTER_FILE
) -> None:
    manifest = draft.read("source_files")
    updated_manifest = manifest.join(files, "file_id", "left_anti").unionByName(
        files.select(manifest.columns)
    )
    draft.write(
        replace={"source_files": updated_manifest},
        append={STAGING_TABLES[kind]: staging_rows},
    )


def _register_landed_files(draft: Draft, landed_files: DataFrame) -> DataFrame:
    """Register the new paths among the landed files, stage their lines, and return the classified listing."""
    latest_copies = last_per_key(
        landed_files.select("path", *DELIVERY_ORDER), ["path"], DELIVERY_ORDER
    )
    listing = stage(classify_paths(latest_copies, draft.read("source_files")))
    files = stage(_find_files_to_stage(draft, listing))
    contents = join_lookup(
        landed_files, files.select("landing_id", "file_id"), "landing_id"
    ).select("file_id", *BYTES_COLUMNS)
    lines = read_landed_lines(contents, "file_id").filter("line_no > 0")
    _write_staged_files(draft, _with_headers(files, decode_headers(contents)), lines)
    return listing.drop(*DELIVERY_ORDER)


def _requeue_files(draft: Draft, paths: DataFrame) -> DataFrame:
    """Requeue the listed files and clear their bad line ranges, cancel all other files, and return the manifest."""
    requeue_flags = paths.selectExpr("path AS filename", "true AS requeued").distinct()
    status_sql = (
        f"smallint(if(requeued, {FileStatus.UNPROCESSED:d}, {FileStatus.CANCELLED:d}))"
    )
    manifest = draft.read("source_files").join(requeue_flags, "filename", "left")
    manifest = manifest.withColumns(
        {"old_status": col("file_status"), "file_status": expr(status_sql)}
    )
    requeued_filenames = manifest.filter("requeued").select("filename").distinct()
    retained_ranges = join_lookup(
        draft.read("bad_line_ranges"), requeued_filenames, "filename", "left_anti"
    )
    draft.write(replace={"source_files": manifest, "bad_line_ranges": retained_ranges})
    return manifest


def add_files(
    ledger: Ledger, folders: Sequence[str], reset: bool = False, kind: str = VOTER_FILE
) -> DataFrame:
    """Register snapshot or history files of any size from file system folders.

    Behaves like `folder_register`, or like `folder_reset_requeue` if ``reset`` is set, and returns the listing.
    """
    validate_file_kind(kind)
    paths = list_files(ledger.spark, folders).select("path")
    with ledger.transaction() as draft:
        if reset:
            _requeue_files(draft, paths)
        listing = stage(classify_paths(paths, draft.read("source_files")))
        files = stage(_find_files_to_stage(draft, listing, kind))
        file_metadata = describe_files(files.select("file_id", "path"))
        if kind == VOTER_FILE:
            _write_staged_files(
                draft, _with_headers(files, file_metadata), read_lines(file_metadata)
            )
        else:
            _write_staged_files(draft, files, read_history_rows(file_metadata), kind)
    return listing


def folder_register(
    spark: SparkSession,
    data_dir: str,
    ledger_dir: str | None = None,
    folders: Sequence[str] = DEFAULT_FOLDERS,
) -> DataFrame:
    """Add the landed files in the given folders to the manifest, ordered by the dates in their paths.

    Returns each path with its outcome: ``new``, ``repeat`` or ``undated``.
    """
    with open_for_update(spark, data_dir, ledger_dir).transaction() as draft:
        return _register_landed_files(draft, _read_landed_files(draft, folders))


def folder_reset_requeue(
    spark: SparkSession,
    data_dir: str,
    ledger_dir: str | None = None,
    folders: Sequence[str] = DEFAULT_FOLDERS,
) -> DataFrame:
    """Cancel every file in the manifest and requeue the landed files in the given folders.

    Requeued files have their bad line ranges cleared but keep their changes. Unknown paths are registered.
    Returns the outcome for each file that was already in the manifest.
    """
    with open_for_update(spark, data_dir, ledger_dir).transaction() as draft:
        range_counts = (
            draft.read("bad_line_ranges")
            .groupBy("filename")
            .agg(count("*").alias("ranges"))
        )
        change_counts = (
            draft.read("voter_changes")
            .groupBy("file_id")
            .agg(count("*").alias("changes_kept"))
        )
        landed_files = _read_landed_files(draft, folders)
        manifest = _requeue_files(draft, landed_files)
        _register_landed_files(draft, landed_files)
    manifest_with_counts = manifest.join(range_counts, "filename", "left").join(
        change_counts, "file_id", "left"
    )
    return manifest_with_counts.fillna(0, ["ranges", "changes_kept"]).selectExpr(
        "file_id",
        "filename",
        "old_status",
        "file_status",
        "if(requeued, ranges, 0) AS ranges_cleared",
        "if(requeued, 0, ranges) AS ranges_kept",
        "changes_kept",
    )
