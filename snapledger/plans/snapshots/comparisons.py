"""Comparisons between pending snapshots, independent of the stored ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_zip, col, desc, inline, lit

from snapledger.operators.capture import (
    diff_files,
    filter_changed_records,
    assign_version_numbers,
)
from snapledger.operators.facets import FACETS, derive_facet, get_source_fields
from snapledger.operators.lanes import split_by_skew
from snapledger.operators.manifest import (
    ARRIVAL_ORDER,
    FILE_ORDER,
    get_statewide_line_counts,
)
from snapledger.operators.parsing import validate_lines, filter_valid_lines
from snapledger.operators.scans import previous
from snapledger.plans.quality.lines import read_pending_lines
from snapledger.sources.ledger import open_tables
from snapledger.sources.scratch import stage
from snapledger.spec import VOTER_ROLL

# Exclude age: it increases over time, so a difference is not a meaningful change.
_STABLE_FACETS = [facet for facet in FACETS if facet != "age"]


def capture_keep_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each voter's versions, comparing each record only with the preceding one, and flag reverts."""
    records = filter_valid_lines(
        validate_lines(
            read_pending_lines(open_tables(spark, data_dir)), fingerprint=True
        )
    )
    records = stage(records.select(*ARRIVAL_ORDER, "ncid", "md5_hash", "snapshot_dt"))
    versions = split_by_skew(records, "ncid").run(
        lambda lane: assign_version_numbers(
            lane, filter_changed_records(lane, records, ARRIVAL_ORDER), ARRIVAL_ORDER
        )
    )
    return versions.select(
        "file_id",
        "line_no",
        "ncid",
        "version_no",
        "op_code",
        "md5_hash",
        "snapshot_dt",
        "is_revert",
    )


def layout_neutral_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List facet changes between each voter's consecutive records. File layout changes do not affect facets."""
    facet_values = array(
        *(derive_facet(f, col("record").getItem).cast("string") for f in _STABLE_FACETS)
    )
    lines = read_pending_lines(open_tables(spark, data_dir))
    records = filter_valid_lines(
        validate_lines(lines, fields=get_source_fields(*_STABLE_FACETS))
    )
    records = stage(
        records.select(
            *ARRIVAL_ORDER, "ncid", "snapshot_dt", facet_values.alias("new_value")
        )
    )
    with_previous = split_by_skew(records, "ncid").scan(
        records, ["snapshot_dt", *ARRIVAL_ORDER], old_value=previous("new_value")
    )
    exploded_facets = inline(
        arrays_zip(lit(_STABLE_FACETS).alias("facet"), "old_value", "new_value")
    )
    return (
        with_previous.filter("old_value != new_value")
        .select("file_id", "line_no", "ncid", "snapshot_dt", exploded_facets)
        .filter("NOT old_value <=> new_value")
        .select(
            "file_id",
            "line_no",
            "facet",
            "ncid",
            "old_value",
            "new_value",
            "snapshot_dt",
        )
    )


def snapshot_pair_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the two largest statewide snapshots, reporting added voters, removed voters and changed fields."""
    tables = open_tables(spark, data_dir)
    line_counts = get_statewide_line_counts(
        tables.read("source_files"), tables.read("snapshot_lines")
    )
    largest_files = (
        line_counts.orderBy(desc("line_count"), "file_id").limit(2).orderBy(*FILE_ORDER)
    )
    file_ids = [row["file_id"] for row in largest_files.select("file_id").take(2)]
    old_id, new_id = file_ids if len(file_ids) == 2 else (None, None)
    lines = read_pending_lines(tables).filter(col("file_id").isin(old_id, new_id))
    return diff_files(
        filter_valid_lines(validate_lines(lines, data=True)), old_id, new_id, VOTER_ROLL
    )
