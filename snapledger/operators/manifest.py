"""Operators on the source file manifest: load queue, high-water marks and file registration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from snapledger.operators.lanes import Lane, split_by_skew, add_row_numbers
from snapledger.operators.scans import position, running_sum
from snapledger.sources.schemas import VOTER_FILE, FileStatus

FILE_ORDER = ("created", "file_id")
ARRIVAL_ORDER = (*FILE_ORDER, "line_no")


def filter_files_by_kind(
    files: DataFrame, kind: str, county: int | None = None
) -> DataFrame:
    """Return the files of the given kind (voter or history), optionally filtered to one county."""
    filtered = files.filter(col("data_file_kind") == kind)
    return filtered if county is None else filtered.filter(col("county_num") == county)


def filter_by_status(files: DataFrame, status: FileStatus) -> DataFrame:
    """Return the files with the given status."""
    return files.filter(f"file_status = {status:d}")


def update_file_status(
    files: DataFrame, target_files: DataFrame, status: FileStatus
) -> DataFrame:
    """Return the full manifest with the status updated for each ``file_id`` in ``target_files``."""
    updates = target_files.selectExpr("file_id", f"smallint({status:d}) AS _status")
    updated = files.join(updates, "file_id", "left")
    return updated.withColumn("file_status", coalesce("_status", "file_status")).drop(
        "_status"
    )


def with_high_water_marks(
    files: DataFrame, log: DataFrame, bad_ranges: DataFrame
) -> DataFrame:
    """Add each file's high-water ``mark``: the last line that produced a change or a problem, or 0 if none did."""
    change_marks = log.groupBy("file_id").agg(
        F.max("file_lineno").alias("last_change_line")
    )
    problem_marks = bad_ranges.groupBy("filename").agg(
        F.max("last_line_no").alias("last_bad_line")
    )
    joined = files.join(change_marks, "file_id", "left").join(
        problem_marks, "filename", "left"
    )
    return joined.withColumn(
        "mark", expr("coalesce(greatest(last_change_line, last_bad_line), 0)")
    )


def with_line_spans(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``line_count`` and ``line_offset`` to files of one kind.

    ``line_offset + line_no`` numbers all their lines in arrival order, starting at 1 and possibly with gaps.
    This gives loads a single-column sort key and deterministic new ids without sorting the lines.
    """
    line_stats = lines.groupBy("file_id").agg(
        count("*").alias("line_count"),
        F.max("line_no").alias("_last"),
        expr("max(line_no) - min(line_no) + 1 AS _span"),
    )
    with_stats = files.join(line_stats, "file_id", "left").fillna(
        0, ["line_count", "_last", "_span"]
    )
    cumulative = split_by_skew(files, "data_file_kind").scan(
        with_stats, FILE_ORDER, _end=running_sum("_span")
    )
    return cumulative.withColumn("line_offset", expr("_end - _last")).drop(
        "_last", "_span", "_end"
    )


def get_file_id_range(files: DataFrame) -> range:
    """Return the range from the minimum to the maximum ``file_id``, inclusive; empty if there are no files."""
    min_id, max_id = files.selectExpr(
        "coalesce(min(file_id), 0)", "coalesce(max(file_id), -1)"
    ).first()
    return range(min_id, max_id + 1)


def filter_by_file_id_range(df: DataFrame, id_range: range) -> DataFrame:
    """Filter rows to a ``file_id`` range. The predicate allows data skipping, and an empty range avoids the scan."""
    return df.filter(
        col("file_id").between(id_range.start, id_range.stop - 1)
        if id_range
        else lit(False)
    )


def _count_lines_per_file(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_id").agg(count("*").alias("line_count"))


def get_statewide_line_counts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the non-empty statewide voter files with their ``line_count``."""
    return (
        filter_files_by_kind(files, VOTER_FILE)
        .filter("county_num IS NULL")
        .join(_count_lines_per_file(lines), "file_id")
    )


def build_load_queue(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the unprocessed files with their queue positions per kind and per county.

    Adds ``seq``, ``county_seq``, ``line_count`` and ``lines_ahead``, the number of lines queued before the file.
    """
    pending = filter_by_status(files, FileStatus.UNPROCESSED)
    with_counts = pending.join(_count_lines_per_file(lines), "file_id", "left").fillna(
        {"line_count": 0}
    )

    def assign_positions(lane: Lane) -> DataFrame:
        queued = lane.scan(
            lane.rows(with_counts),
            FILE_ORDER,
            seq=position(),
            _end=running_sum("line_count"),
        )
        return lane.scan(queued, FILE_ORDER, per=["county_num"], county_seq=position())

    queue = split_by_skew(pending, "data_file_kind").run(assign_positions)
    return queue.withColumn("lines_ahead", expr("_end - line_count")).drop("_end")


def classify_paths(paths: DataFrame, files: DataFrame) -> DataFrame:
    """Determine whether, and in which order, each distinct ``path`` should be registered.

    ``outcome`` is ``repeat`` if the path is already in the manifest, ``undated`` if it has no eight-digit date,
    and ``new`` otherwise. ``load_order`` numbers the new paths by that date, then by path.
    """
    registered = files.selectExpr("filename AS path", "true AS _known").distinct()
    parsed = paths.selectExpr(
        "*",
        "substring_index(path, '/', -1) AS short_filename",
        "regexp_substr(path, '[0-9]{8}') AS path_date",
    )
    outcome_sql = "CASE WHEN _known THEN 'repeat' WHEN path_date IS NULL THEN 'undated' ELSE 'new' END"
    classified = (
        parsed.join(registered, "path", "left")
        .withColumn("outcome", expr(outcome_sql))
        .drop("_known")
    )
    new_paths = add_row_numbers(
        classified.filter("outcome = 'new'"), ["path_date", "path"], "load_order"
    )
    return new_paths.unionByName(
        classified.filter("outcome != 'new'"), allowMissingColumns=True
    )


def build_manifest_entries(
    entries: DataFrame, row_number_column: str, last_id: int
) -> DataFrame:
    """Build unprocessed manifest rows whose ``file_id`` is ``last_id`` plus the 1-based ``row_number_column``."""
    status = lit(int(FileStatus.UNPROCESSED))
    return entries.withColumns(
        {"file_id": last_id + col(row_number_column), "file_status": status}
    )
