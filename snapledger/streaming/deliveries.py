"""Streaming ingestion of deliveries. Each micro-batch runs the same steps as the corresponding batch job."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from snapledger.operators.manifest import filter_files_by_kind
from snapledger.plans.drilldown.serving import refresh_serving_tables
from snapledger.plans.history.loads import load_history_rows, waiting_history_files
from snapledger.plans.intake.archives import register_archives
from snapledger.plans.intake.landing import (
    list_delivered_archives,
    land,
    to_landing_listing,
)
from snapledger.plans.intake.progress import last_file_id
from snapledger.plans.snapshots.loader import LoadRules, load_files
from snapledger.plans.snapshots.loads import scheduled_load
from snapledger.sources.ledger import Draft, Ledger
from snapledger.sources.schemas import HISTORY_FILE, VOTER_FILE, validate_file_kind
from snapledger.streaming.batches import start_ledger_stream, read_listing


def _filter_delivered_files(files: DataFrame, rows: DataFrame) -> DataFrame:
    return files.join(rows.select("file_id").distinct(), "file_id", "left_semi")


def _land_and_register(draft: Draft, listing: DataFrame) -> None:
    register_archives(
        draft,
        land(draft, listing)
        .drop("size_bytes", "content_md5")
        .withColumn("content", lit(b"")),
    )


def _stream_name(prefix: str, folder: str) -> str:
    return f"{prefix}-{hashlib.md5(folder.encode()).hexdigest()}"


def watch_deliveries(
    ledger: Ledger,
    folder: str,
    every: str | None = None,
    *,
    downloads: DataFrame | None = None,
) -> StreamingQuery:
    """Load voter and history archives for all counties as they appear under a folder, and refresh the serving tables.

    Kind and county are parsed from file names, and ``downloads`` is the downloader's metadata; see `land_delivery`.
    Other archives go to ``unrecognised_archives``, and corrupt ones to ``corrupt_archives``. A fact is linked to
    its voter only if the voter arrived first, so the result doesn't depend on micro-batch boundaries.
    Download elsewhere and rename into the folder, so that partially written archives are never read.
    """

    def ingest_batch(draft: Draft, _: DataFrame) -> None:
        # The stream is only a trigger. It skips empty and hidden files, which must be reported too, so list again.
        archives = list_delivered_archives(draft.spark, folder, downloads)
        unrecognised_df = archives.filter("data_file_kind IS NULL")
        reported_df = draft.read("unrecognised_archives")
        draft.append(
            "unrecognised_archives",
            unrecognised_df.join(reported_df, ["path", "fetched_at"], "left_anti"),
        )
        last_id = last_file_id(draft)
        _land_and_register(draft, archives.filter("data_file_kind IS NOT NULL"))
        new_files = draft.read("source_files").filter(col("file_id") > last_id)
        voter_files = filter_files_by_kind(new_files, VOTER_FILE)
        history_files = filter_files_by_kind(new_files, HISTORY_FILE)
        changes = load_files(
            draft, voter_files, draft.read("snapshot_lines"), LoadRules(), serve=True
        )
        load_history_rows(
            draft,
            history_files,
            draft.read("history_rows"),
            adds=changes.filter("op_code = 'A'"),
        )
        refresh_serving_tables(draft)

    listing_stream = read_listing(ledger.spark, folder, recursive=True)
    return start_ledger_stream(
        ledger, _stream_name("deliveries", folder), listing_stream, ingest_batch, every
    )


def watch_downloads(
    ledger: Ledger,
    folder: str,
    kind: str = VOTER_FILE,
    county: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Land, extract, load and serve each new archive in a folder that holds one file kind and county.

    Download elsewhere and rename into the folder, so that partially written archives are never read.
    """
    validate_file_kind(kind)

    def ingest_batch(draft: Draft, batch_df: DataFrame) -> None:
        _land_and_register(
            draft, to_landing_listing(batch_df, "modificationTime", kind, county)
        )
        if kind == VOTER_FILE:
            scheduled_load(draft, serve=True)
        else:
            load_history_rows(
                draft, waiting_history_files(draft), draft.read("history_rows")
            )

    return start_ledger_stream(
        ledger,
        _stream_name("downloads", folder),
        read_listing(ledger.spark, folder),
        ingest_batch,
        every,
    )


def watch_archives(
    ledger: Ledger, landed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Extract and register each new archive in a stream of landed files. Corrupt archives are recorded and skipped."""
    return start_ledger_stream(ledger, "archives", landed, register_archives, every)


def watch_snapshots(
    ledger: Ledger, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Capture changes from a stream of snapshot lines, and keep the facets and stored counts up to date.

    Each file must be in the manifest and arrive in a single batch. Files already loaded into this ledger are skipped.
    """

    def load_batch(draft: Draft, batch_df: DataFrame) -> None:
        unloaded_files = draft.read("source_files").join(
            draft.read("snapshot_tallies"), "file_id", "left_anti"
        )
        load_files(
            draft,
            _filter_delivered_files(unloaded_files, batch_df),
            batch_df,
            LoadRules(),
            serve=True,
        )
        refresh_serving_tables(draft)

    return start_ledger_stream(ledger, "snapshots", lines, load_batch, every)


def watch_history(
    ledger: Ledger, rows: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append new facts from a stream of history rows. Each file must be unprocessed and arrive in a single batch."""

    def load_batch(draft: Draft, batch_df: DataFrame) -> None:
        load_history_rows(
            draft,
            _filter_delivered_files(waiting_history_files(draft), batch_df),
            batch_df,
        )

    return start_ledger_stream(ledger, "history", rows, load_batch, every)
