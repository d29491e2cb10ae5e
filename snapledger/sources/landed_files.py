"""Readers for landed files. Inline bytes are decoded without a shuffle; stored copies are read in byte ranges."""

from pyspark.sql import DataFrame

from snapledger.sources.decoding import decode_history, decode_snapshots
from snapledger.sources.history_files import read_history_rows
from snapledger.sources.text_files import describe_files, read_lines

BYTES_COLUMNS = ("path", "content", "stored_at")


def _split_by_storage_location(
    landed_df: DataFrame, id_column: str
) -> tuple[DataFrame, DataFrame]:
    inline_df = landed_df.filter("stored_at IS NULL").select(id_column, *BYTES_COLUMNS)
    return inline_df, landed_df.filter("stored_at IS NOT NULL").select(
        id_column, "stored_at"
    ).toDF("file_id", "path")


def read_landed_lines(landed_df: DataFrame, id_column: str) -> DataFrame:
    """Return the ID, ``line_no``, ``encoding`` and ``line`` for each snapshot line; line 0 is the header."""
    inline_df, stored_df = _split_by_storage_location(landed_df, id_column)
    lines = decode_snapshots(inline_df)
    if stored_df.isEmpty():
        return lines
    return lines.unionByName(
        read_lines(describe_files(stored_df), header=True).withColumnRenamed(
            "file_id", id_column
        )
    )


def read_landed_history(landed_df: DataFrame, id_column: str) -> DataFrame:
    """Return the ID, ``row_no`` and the history columns for each record in the given history files."""
    inline_df, stored_df = _split_by_storage_location(landed_df, id_column)
    rows = decode_history(inline_df)
    return (
        rows
        if stored_df.isEmpty()
        else rows.union(read_history_rows(describe_files(stored_df)))
    )
