"""Load problems stored as line ranges, since one defect often affects thousands of consecutive lines."""

from pyspark.sql import DataFrame, SparkSession

from snapledger.operators.parsing import validate_lines, extract_line_problems
from snapledger.operators.ranges import (
    collapse_to_ranges,
    expand_ranges,
    build_file_problem_ranges,
)
from snapledger.plans.quality.lines import read_pending_lines
from snapledger.sources.ledger import open_for_update
from snapledger.sources.scratch import stage


def snapshot_bad_ranges(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Write the problems in pending files to ``quarantine_ranges``, as line ranges with one example each.

    They are kept separate from ``bad_line_ranges``, where they would be counted as loaded lines.
    """
    ledger = open_for_update(spark, data_dir, ledger_dir)
    problems = stage(extract_line_problems(validate_lines(read_pending_lines(ledger))))
    return ledger.replace(
        "quarantine_ranges",
        build_file_problem_ranges(problems, ledger.read("source_files")),
    )


def bad_lines_collapse(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Collapse the per-line problems in ``bad_lines`` into ranges and write them to ``collapsed_bad_lines``."""
    ledger = open_for_update(spark, data_dir, ledger_dir)
    return ledger.replace(
        "collapsed_bad_lines", collapse_to_ranges(ledger.read("bad_lines"), "filename")
    )


def bad_ranges_expand(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Expand ``bad_line_ranges`` to one row per line and write the result to ``expanded_bad_ranges``."""
    ledger = open_for_update(spark, data_dir, ledger_dir)
    return ledger.replace(
        "expanded_bad_ranges", expand_ranges(ledger.read("bad_line_ranges"))
    )
