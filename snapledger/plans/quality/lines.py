"""Pending snapshot lines at each ingestion stage: parsed, typed, fingerprinted and quarantined."""

from pyspark.sql import DataFrame, SparkSession

from snapledger.operators.parsing import (
    validate_lines,
    extract_line_problems,
    filter_valid_lines,
    parse_raw_records,
    with_headers,
)
from snapledger.operators.rows import explode_fields
from snapledger.sources.ledger import Tables, open_for_update, open_tables
from snapledger.spec import VOTER_ROLL


def read_pending_lines(tables: Tables) -> DataFrame:
    """Return the lines of all voter files whose raw text is available, with headers attached for parsing."""
    return with_headers(tables.read("snapshot_lines"), tables.read("source_files"))


def snapshot_parse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse pending lines into one row per non-blank field, repairing known ragged-row patterns."""
    records = parse_raw_records(read_pending_lines(open_tables(spark, data_dir)))
    return explode_fields(
        records.select("file_id", "line_no", "data"), keep_empty=False
    )


def snapshot_type_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid pending record with its typed fields and effective timestamp."""
    typed_fields = (
        VOTER_ROLL.integer_fields + VOTER_ROLL.flag_fields + VOTER_ROLL.day_fields
    )
    return filter_valid_lines(
        validate_lines(read_pending_lines(open_tables(spark, data_dir)), data=True)
    ).selectExpr(
        "file_id",
        "line_no",
        "ncid",
        "snapshot_dt",
        *(f"record.{field}" for field in typed_fields),
        "size(json_object_keys(data)) AS field_count",
    )


def snapshot_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the content hash that identifies each pending record, valid or not, in the change log."""
    validated = validate_lines(
        read_pending_lines(open_tables(spark, data_dir)), fingerprint=True
    )
    return validated.filter("has_record").select(
        "file_id", "line_no", "ncid", "md5_hash"
    )


def snapshot_quarantine(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Write every repaired or rejected pending line, with its reason and raw text, to ``quarantine``."""
    ledger = open_for_update(spark, data_dir, ledger_dir)
    return ledger.replace(
        "quarantine", extract_line_problems(validate_lines(read_pending_lines(ledger)))
    )
