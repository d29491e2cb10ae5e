"""Tests for the command-line interface."""

import argparse

import pytest

from snapledger.cli import facet_filter, main
from snapledger.operators.filters import AnyOf, Between, Equals
from tests.support.rows import make_change
from tests.support.tables import collect_sorted_tuples, write_tables


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("zip_code=01000", Equals("zip_code", "01000")),
        ("county_id=7,41", AnyOf("county_id", [7, 41])),
        ("age=18..64", Between("age", 18, 64)),
        ("age=..0", Between("age", None, 0)),
    ],
)
def test_facet_filter_parses_expressions(text, expected):
    assert facet_filter(text) == expected


def test_facet_filter_rejects_unknown_facet():
    with pytest.raises(argparse.ArgumentTypeError):
        facet_filter("shoe_size=9")


def test_stream_processes_available_files_and_show_table_prints_result(
    spark, tmp_path, capsys
):
    write_tables(
        tmp_path / "inbox/first",
        voter_changes=[make_change(1, "K1", "A", {"party_cd": "GRE"})],
    )
    main(
        ["watch_group_counts", str(tmp_path / "ledger"), str(tmp_path / "inbox")], spark
    )
    main(["show_table", str(tmp_path / "ledger"), "group_counts"], spark)
    assert "GRE" in capsys.readouterr().out
