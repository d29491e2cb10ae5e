"""Tests for line-level cleaning, repair, type casting and hashing."""

import hashlib
import json
from datetime import UTC, datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from snapledger import RecordSpec
from snapledger.operators.parsing import validate_lines, parse_raw_records
from tests.support.sequential import compute_record_hash, parse_raw_record
from tests.support.tables import day, collect_dicts, create_df

WIDE_HEADER = "\t".join(["ncid", *(f"c{index}" for index in range(1, 50))])


def create_lines_df(spark, *header_line_pairs):
    rows = [
        (line_no, header, line, day(0))
        for line_no, (header, line) in enumerate(header_line_pairs)
    ]
    return create_df(
        spark,
        rows,
        "line_no bigint, header_line string, line string, created timestamp",
    ).coalesce(1)


def parse_and_validate_lines(spark, header, *lines, **options):
    results = collect_dicts(
        validate_lines(
            create_lines_df(spark, *((header, line) for line in lines)), **options
        )
    )
    return sorted(results, key=lambda row: row["line_no"])


def wide_line(strays):
    cells = ["K1", *map(str, range(1, 50))]
    return "\t".join(cells[:45] + ["stray"] * strays + cells[45:])


def test_drops_one_or_three_extra_cells_and_rejects_other_count_mismatches(spark):
    rows = parse_and_validate_lines(
        spark, WIDE_HEADER, *map(wide_line, range(5)), "K1\t1", "", fingerprint=True
    )
    assert [(row["warning"], row["error"]) for row in rows] == [
        (None, None),
        ("extra_1", None),
        (None, "too_many"),
        ("extra_3", None),
        (None, "too_many"),
        (None, "too_few"),
        (None, "too_few"),
    ]
    assert rows[0]["md5_hash"] == rows[1]["md5_hash"] == rows[3]["md5_hash"]


def test_record_hash_ignores_formatting_and_snapshot_date_but_not_content(spark):
    expected_hash = hashlib.md5(b"d3:age1:74:ncid2:K1e").hexdigest()
    equivalent_row, zero_padded_row = parse_and_validate_lines(
        spark,
        'NCID\t"age"\tsnapshot_dt\tx',
        '"K1 "\t7\t2016-01-01\t ',
        "K1\t07\t\t",
        fingerprint=True,
    )
    assert equivalent_row["md5_hash"] == expected_hash != zero_padded_row["md5_hash"]


def test_record_is_serialized_with_typed_values(spark):
    header = "ncid\tage\tdrivers_lic\tregistr_dt\tzip_code\tsnapshot_dt"
    (row,) = parse_and_validate_lines(
        spark,
        header,
        "K1\t+045\ty\t2010-05-06 00:00:00\t01000\t2016-07-01 13:00:00",
        data=True,
    )
    assert json.loads(row["data"]) == {
        "ncid": "K1",
        "age": 45,
        "drivers_lic": True,
        "confidential_ind": False,
        "registr_dt": "2010-05-06",
        "zip_code": "01000",
    }
    assert row["snapshot_dt"] == datetime(2016, 7, 1, 4, tzinfo=UTC)


def test_missing_key_error_takes_precedence_over_bad_value(spark):
    rows = parse_and_validate_lines(
        spark,
        "ncid\tage\tsnapshot_dt",
        "\tUNK\t",
        "K1\tUNK\t",
        "K1\t7\t2015-02-29",
        "K1\t7\t",
    )
    assert [row["error"] for row in rows] == ["no_ncid", "bad_value", "bad_value", None]
    assert rows[3]["snapshot_dt"] == day(0)


def test_parsing_supports_custom_record_spec(spark):
    spec = RecordSpec(key="plate", time_field="seen", integer_fields=("seats",))
    valid_row, missing_key_row = parse_and_validate_lines(
        spark,
        "plate\tseats\tseen\tage",
        "AB 1\t05\t2020-02-02\told",
        "\t5\t\t",
        spec=spec,
        data=True,
    )
    assert json.loads(valid_row["data"]) == {"plate": "AB 1", "seats": 5, "age": "old"}
    assert (valid_row["snapshot_dt"], missing_key_row["error"]) == (
        datetime(2020, 2, 2, tzinfo=UTC),
        "no_plate",
    )


CELL_STRATEGY = st.text(st.sampled_from('aB7é𝔸"\\,:{ \xa0\x1c\u3000\0\x01'), max_size=5)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.lists(CELL_STRATEGY, min_size=3, max_size=4),
            st.lists(CELL_STRATEGY, min_size=3, max_size=5),
        ),
        min_size=40,
    )
)
def test_cleaning_and_hashing_match_sequential_reference(spark, cell_lists):
    header_line_pairs = [
        ("\t".join(column_names), "\t".join(cells))
        for column_names, cells in cell_lists
    ]
    expected = {
        line_no: record
        for line_no, pair in enumerate(header_line_pairs)
        if (record := parse_raw_record(*pair)) is not None
    }
    lines_df = create_lines_df(spark, *header_line_pairs)
    assert {
        row["line_no"]: json.loads(row["data"])
        for row in collect_dicts(parse_raw_records(lines_df))
    } == expected
    hashed_rows = collect_dicts(
        validate_lines(lines_df, fingerprint=True).filter("has_record")
    )
    assert {row["line_no"]: row["md5_hash"] for row in hashed_rows} == {
        line_no: compute_record_hash(record) for line_no, record in expected.items()
    }
