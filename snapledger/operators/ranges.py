"""Collapse load problems into ranges of consecutive lines, and expand ranges back into lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, min_by, replace, struct

from snapledger.operators.joins import join_lookup
from snapledger.operators.lanes import split_by_skew
from snapledger.operators.scans import dense_position
from snapledger.operators.sizes import get_task_count

_LINES_PER_CHUNK = 50_000


def collapse_to_ranges(problems: DataFrame, file_column: str) -> DataFrame:
    """Merge problems on consecutive ``line_no`` values that share file, ``message`` and ``is_warning``.

    Each range has ``first_line_no``, ``last_line_no`` and its first ``line`` as ``example_line``.
    """
    group_keys = [file_column, "message", "is_warning"]
    lines = problems.select(*group_keys, "line_no", "line")
    ranked = split_by_skew(lines, *group_keys).scan(
        lines, ["line_no"], place=dense_position()
    )
    # Gaps and islands: line number minus dense rank is constant within a run of consecutive lines.
    runs = ranked.groupBy(*group_keys, expr("line_no - place AS run"))
    return runs.agg(
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        min_by("line", struct("line_no", "line")).alias("example_line"),
    ).drop("run")


def build_file_problem_ranges(problems: DataFrame, files: DataFrame) -> DataFrame:
    """Collapse problems into ranges per ``file_id`` and join in the file's columns, such as ``filename``.

    NUL characters in the example lines are escaped, since many tools truncate text at the first one.
    """
    ranges = join_lookup(collapse_to_ranges(problems, "file_id"), files, "file_id")
    return ranges.withColumn(
        "example_line", replace("example_line", lit("\x00"), lit("\\x00"))
    )


def expand_ranges(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per line. Only a range's first line has text; the others get ``''``.

    Long ranges are first split into chunks and repartitioned, so that no single task has to expand one.
    """
    chunks = ranges.filter("last_line_no >= first_line_no").selectExpr(
        "*",
        f"explode(sequence(first_line_no, last_line_no, {_LINES_PER_CHUNK})) AS piece_start",
    )
    chunk_end_sql = (
        f"piece_start + least(last_line_no - piece_start, {_LINES_PER_CHUNK - 1})"
    )
    return (
        chunks.repartition(
            get_task_count(ranges.sparkSession), "range_id", "piece_start"
        )
        .selectExpr("*", f"explode(sequence(piece_start, {chunk_end_sql})) AS line_no")
        .withColumn("line", expr("if(line_no = first_line_no, example_line, '')"))
        .select("range_id", "line_no", "filename", "line", "message", "is_warning")
    )
