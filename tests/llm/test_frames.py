"""Tests for deduplicating rows by ID."""

from snapledger.llm import frames
from snapledger.llm.frames import deduplicate_by_id
from tests.support.tables import create_df, collect_sorted_tuples


def test_keeps_max_row_per_id_despite_column_name_collisions(spark):
    rows = [
        (1, "a", 1),
        (1, "b", 2),
        (1, None, 3),
        (2, None, None),
        (2, None, None),
        (3, "c", 4),
        (None, "d", 5),
    ]
    input_df = create_df(spark, rows, "doc_id int, text string, id int").selectExpr(
        "*", "0 AS row", "0 AS _bucket"
    )
    deduplicated_df = deduplicate_by_id(input_df, "doc_id", "text")
    assert deduplicated_df.dtypes == input_df.dtypes
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text", "id") == [
        (1, "b", 2),
        (2, None, None),
        (3, "c", 4),
    ]
    assert deduplicate_by_id(input_df.limit(0), "doc_id", "text").isEmpty()


def test_shuffles_only_rows_with_duplicate_ids(spark, monkeypatch):
    split_dfs = []
    original_set_apart = frames.set_apart

    def spy_set_apart(*args):
        split_dfs.extend(original_set_apart(*args))
        return split_dfs

    monkeypatch.setattr(frames, "set_apart", spy_set_apart)
    input_df = spark.range(3000).selectExpr(
        "greatest(id, 999) AS doc_id", "id AS version"
    )
    assert collect_sorted_tuples(deduplicate_by_id(input_df, "doc_id", "version")) == [
        (doc_id, doc_id) for doc_id in range(999, 3000)
    ]
    assert [df.count() for df in split_dfs] == [1000, 2000]
