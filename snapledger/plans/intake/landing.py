"""Ingest downloaded files into the ledger's landing zone.

Each file, regardless of size, is streamed by a Spark task to the ledger's ``landed`` folder, and the path of
the copy is recorded in ``landing_files.stored_at``. The original download can then be deleted.
"""

from collections.abc import Iterable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    substring_index,
    when,
)

from snapledger.operators.arrow import flat_map
from snapledger.operators.lanes import add_row_numbers
from snapledger.operators.rows import max_id_subquery
from snapledger.operators.sizes import get_task_count
from snapledger.sources.byte_streams import open_path, read_through
from snapledger.sources.ledger import Draft, Ledger
from snapledger.sources.schemas import HISTORY_FILE, VOTER_FILE, validate_file_kind
from snapledger.sources.scratch import stage
from snapledger.sources.text_files import list_files

_COUNTY_ARCHIVE_PATTERN = r"\A(roll|ballots)_([1-9][0-9]?|100|all)\.zip\z"


def _checksum_and_copy(files: DataFrame, target_folder: str | None) -> DataFrame:
    """Add ``size_bytes`` and ``content_md5`` for each ``path``, and ``stored_at`` if it is copied to a target folder."""

    def process_file(path: str) -> Iterable[tuple]:
        # Use a unique name per task attempt so that an interrupted write cannot corrupt another attempt's copy.
        target_path = target_folder and f"{target_folder}/{uuid4().hex}"
        with open_path(path) as source:
            return [(path, *read_through(source, target_path), target_path)]

    output_schema = (
        "path string, size_bytes bigint, content_md5 string, stored_at string"
    )
    return stage(
        flat_map(
            files.repartition(get_task_count(files.sparkSession)),
            ["path"],
            process_file,
            output_schema,
        )
    )


def land(draft: Draft, found: DataFrame) -> DataFrame:
    """Copy new files to the landing zone, given rows of ``path``, ``fetched_at``, ``data_file_kind`` and ``county_num``.

    A missing ``etag`` defaults to the MD5 of the file's content, and a missing ``landing_id`` is generated.
    Returns the newly landed rows with ``size_bytes`` and ``content_md5``.
    """
    landed_files = draft.read("landing_files")
    key_columns = ["fetched_at", "path"]
    found = found.unionByName(
        landed_files.select("landing_id", "etag").limit(0), allowMissingColumns=True
    )
    new_files = add_row_numbers(
        found.join(landed_files, key_columns, "left_anti"), key_columns, "place"
    )
    used_ids = landed_files.select("landing_id").union(found.select("landing_id"))
    column_defaults = {
        "landing_id": coalesce(
            "landing_id", max_id_subquery(used_ids, "landing_id") + col("place")
        ),
        "etag": coalesce("etag", "content_md5"),
    }
    copied_files = (
        _checksum_and_copy(new_files, f"{draft.location}/landed")
        .withColumns(column_defaults)
        .drop("place")
    )
    draft.append("landing_files", copied_files.withColumn("content", lit(b"")))
    return copied_files


def to_landing_listing(
    found: DataFrame, time_column: str, kind: str, county: int | None
) -> DataFrame:
    """Convert a file listing to the schema that `land` expects."""
    metadata_columns = (col(time_column), lit(kind), lit(county).cast("int"))
    return found.select("path", *metadata_columns).toDF(
        "path", "fetched_at", "data_file_kind", "county_num"
    )


def land_files(
    ledger: Ledger,
    folders: Sequence[str],
    kind: str = VOTER_FILE,
    county: int | None = None,
) -> DataFrame:
    """Land the new or re-downloaded files in the given download folders and return their listing.

    A file's etag is the MD5 of its content, so a delivery that is downloaded twice is extracted only once.
    """
    validate_file_kind(kind)
    with ledger.transaction() as draft:
        return land(
            draft,
            to_landing_listing(
                list_files(ledger.spark, folders), "modified", kind, county
            ),
        )


def list_delivered_archives(
    spark: SparkSession, folder: str, downloads: DataFrame | None
) -> DataFrame:
    """List the archives under a folder in the schema that `land` expects. Unrecognised names get a null kind."""
    archives = list_files(spark, [folder], recursive=True, hidden=True).filter(
        "endswith(path, '.zip')"
    )
    if downloads is None:
        archives = archives.withColumnRenamed("modified", "fetched_at")
    else:
        archives = archives.join(downloads.fillna("", "etag"), "relative_path", "left")
        archives = archives.withColumn("fetched_at", coalesce("fetched_at", "modified"))
    filename = substring_index("path", "/", -1)
    prefix, county = (
        regexp_extract(filename, _COUNTY_ARCHIVE_PATTERN, group) for group in (1, 2)
    )
    kind = when((prefix == "roll") | filename.startswith("snapshot_"), VOTER_FILE).when(
        prefix == "ballots", HISTORY_FILE
    )
    return archives.withColumns(
        {
            "short_filename": filename,
            "data_file_kind": kind,
            "county_num": county.try_cast("int"),
        }
    )


def land_delivery(
    ledger: Ledger, folder: str, *, downloads: DataFrame | None = None
) -> DataFrame:
    """Land all voter and history archives under a folder, inferring kind and county from the file names.

    ``roll_N.zip`` holds voters and ``ballots_N.zip`` holds history, where N is a county from 1 to 100 or ``all``.
    ``snapshot_*.zip`` is a statewide roll. Returns one row per newly ``landed`` or ``unrecognised`` archive.

    Args:
        downloads: Download metadata: ``landing_id``, ``etag`` and ``fetched_at``, keyed by ``relative_path``.
    """
    archives = list_delivered_archives(ledger.spark, folder, downloads)
    with ledger.transaction() as draft:
        landed_files = land(draft, archives.filter("data_file_kind IS NOT NULL"))
    unrecognised_files = _checksum_and_copy(
        archives.filter("data_file_kind IS NULL"), None
    )
    return landed_files.unionByName(
        unrecognised_files, allowMissingColumns=True
    ).selectExpr(
        "landing_id",
        "short_filename",
        "if(data_file_kind IS NULL, 'unrecognised', 'landed') AS outcome",
        "data_file_kind",
        "county_num",
        "size_bytes",
        "content_md5",
    )
