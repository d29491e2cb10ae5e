"""Tests that the operators are independent of the voter schema, using a synthetic vehicle registry."""

import json

from snapledger import RecordSpec
from snapledger.operators.capture import build_change_records, filter_changed_records
from snapledger.operators.lanes import split_by_skew
from snapledger.operators.parsing import (
    validate_lines,
    filter_valid_lines,
    with_headers,
)
from snapledger.operators.replay import replay_fields
from snapledger.operators.versions import build_version_history
from tests.support.tables import day, create_df, collect_sorted_tuples

VEHICLE_SPEC = RecordSpec(
    key="plate", integer_fields=("seats", "miles"), unlogged_fields=("miles",)
)
ARRIVAL_ORDER_COLUMNS = ["file_id", "line_no"]


def test_change_capture_and_replay_support_custom_record_spec(spark):
    files_df = create_df(
        spark,
        [
            (1, "Plate\tseats\tmiles\tcolour", day(1)),
            (2, "miles\tplate\tseats", day(2)),
        ],
        "file_id bigint, header_line string, created timestamp",
    )
    lines_df = create_df(
        spark,
        [
            (1, 1, "AB 1\t05\t100\tred"),
            (1, 2, "AB 1\t05\t100\tred"),
            (2, 1, "900\tAB 1\t7"),
        ],
        "file_id bigint, line_no bigint, line string",
    )
    records_df = filter_valid_lines(
        validate_lines(
            with_headers(lines_df, files_df), VEHICLE_SPEC, fingerprint=True, data=True
        )
    )
    empty_baseline_df = create_df(spark, [], "plate string, baseline string")
    changes_df = split_by_skew(records_df, "plate").run(
        lambda lane: build_change_records(
            lane,
            filter_changed_records(lane, records_df, ARRIVAL_ORDER_COLUMNS),
            empty_baseline_df,
            ARRIVAL_ORDER_COLUMNS,
            VEHICLE_SPEC,
        )
    )
    assert [
        (op_code, json.loads(data))
        for op_code, data in collect_sorted_tuples(changes_df, "op_code", "data")
    ] == [
        ("A", {"plate": "AB 1", "seats": 5, "miles": 100, "colour": "red"}),
        ("M", {"seats": 7, "colour": ""}),
    ]

    change_log_df = changes_df.selectExpr(
        "*", "line_no AS file_lineno", "file_id AS change_id"
    )
    replayed_fields = collect_sorted_tuples(
        replay_fields(change_log_df, key="plate", drop_tombstones=True),
        "field",
        "value",
    )
    assert replayed_fields == [("miles", "100"), ("plate", "AB 1"), ("seats", "7")]
    versions = collect_sorted_tuples(
        build_version_history(change_log_df, ["seats"], key="plate"),
        "version_no",
        "seats",
        "field_count",
        "valid_to",
    )
    assert versions == [(1, "5", 4, day(2)), (2, "7", 3, None)]
