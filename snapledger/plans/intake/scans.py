"""Read raw delivered files without registering them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from snapledger.functions.text import cell_count
from snapledger.operators.manifest import filter_files_by_kind
from snapledger.operators.parsing import validate_lines, with_headers
from snapledger.operators.sizes import ensure_parallelism
from snapledger.sources.history_files import read_history_rows
from snapledger.sources.landed_files import read_landed_history, read_landed_lines
from snapledger.sources.ledger import open_tables
from snapledger.sources.schemas import HISTORY_FILE, VOTER_FILE
from snapledger.sources.text_files import (
    DEFAULT_RANGE_BYTES,
    describe_files,
    read_lines,
)


def _read_landed_text_files(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    landed_files = filter_files_by_kind(
        open_tables(spark, data_dir).read("landing_files"), kind
    )
    return ensure_parallelism(landed_files).filter("endswith(path, '.txt')")


def landing_decode_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the landed voter text files (Latin-1 or UTF-16) into numbered lines with their cell counts."""
    lines = read_landed_lines(
        _read_landed_text_files(spark, data_dir, VOTER_FILE), "landing_id"
    )
    return lines.withColumn("cell_count", cell_count("line"))


def history_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed history text files using each file's header, dropping invalid UTF-8 bytes."""
    return read_landed_history(
        _read_landed_text_files(spark, data_dir, HISTORY_FILE), "landing_id"
    )


def scan_snapshot_files(
    files: DataFrame, range_bytes: int = DEFAULT_RANGE_BYTES
) -> DataFrame:
    """Read snapshot files of any size, given as ``file_id`` and ``path``.

    Returns each line after the header with its line number ``seq``, its file's ``encoding``, and its
    record's ``ncid`` if present.
    """
    file_metadata = describe_files(files)
    lines = with_headers(
        read_lines(file_metadata, range_bytes),
        file_metadata.withColumn("created", current_timestamp()),
    )
    return validate_lines(lines).selectExpr(
        "file_id", "line_no AS seq", "encoding", "line", "ncid"
    )


def scan_history_files(
    files: DataFrame, range_bytes: int = DEFAULT_RANGE_BYTES
) -> DataFrame:
    """Read quoted history files of any size, given as ``file_id`` and ``path``, into numbered rows."""
    return read_history_rows(describe_files(files), range_bytes)
