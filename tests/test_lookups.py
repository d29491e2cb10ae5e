"""Tests for voter point lookups and change feed pagination, including predicate pushdown and data skipping."""

import pytest

from snapledger import Ledger
from snapledger.operators import lookups
from snapledger.operators.feed import get_first_page_voters
from snapledger.plans.feed.changes import (
    change_feed,
    change_feed_new_value,
    change_feed_requests,
)
from snapledger.plans.versions.timelines import voter_lookup, voter_with_log
from snapledger.sources.schemas import WRITE_OPTIONS
from tests.support.odd_tables import HOT_ID
from tests.support.plans import get_scan_row_counts
from tests.support.rows import make_change, voter, make_web_request
from tests.support.tables import day, get_physical_plan, collect_sorted_tuples


@pytest.fixture
def folder(tables):
    return tables(
        voters=[
            voter(7, "K1", {"last_name": "ELM", "zip_code": "01000"}),
            voter(8, "K2", None),
            voter(9, "K3", {}),
        ],
        voter_changes=[
            make_change(3, "K1", "M", {"last_name": "", "party_cd": "DEM"}),
            make_change(1, "K1", "A", {"last_name": "OAK", "age": 30}),
            make_change(2, "K1", "M", {"age": None}),
            make_change(4, "K2", "A", {"drivers_lic": True}),
            make_change(5, "K2", "M", {}),
        ],
    )


def test_lookup_returns_stored_current_and_earlier_values(spark, folder):
    assert collect_sorted_tuples(
        voter_lookup(spark, folder, ["K1", "K2", "K3", "k1", "K1"])
    ) == [
        ("K1", "age", 7, 3, None, None, None),
        ("K1", "last_name", 7, 3, "ELM", "", "OAK"),
        ("K1", "party_cd", 7, 3, None, "DEM", None),
        ("K1", "zip_code", 7, 3, "01000", None, None),
        ("K2", "drivers_lic", 8, 2, None, "true", "true"),
        ("K3", "", 9, 0, None, None, None),
        ("k1", "", None, 0, None, None, None),
    ]


def test_lookup_accepts_single_or_no_key_and_non_negative_version_offset(spark, folder):
    def get_earlier_values(versions_back: int) -> list[tuple]:
        return collect_sorted_tuples(
            voter_lookup(spark, folder, "K1", versions_back)
            .select("field", "earlier_value")
            .dropna()
        )

    assert (
        get_earlier_values(2) == [("age", "30"), ("last_name", "OAK")]
        and get_earlier_values(3) == []
    )
    assert voter_lookup(spark, folder, []).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        voter_lookup(spark, folder, "K1", -1)


def test_voter_with_log_returns_ordered_changes_for_given_keys(spark, folder):
    assert collect_sorted_tuples(
        voter_with_log(spark, folder, ["K1", "K3", "K4"]),
        "ncid",
        "seq",
        "voter_id",
        "change_id",
    ) == [
        *(("K1", seq, 7, seq) for seq in (1, 2, 3)),
        ("K3", 0, 9, None),
        ("K4", 0, None, None),
    ]


def test_results_are_unchanged_above_pushdown_key_limit_with_hot_key(
    spark, strained, odd_dir, monkeypatch
):
    def run_queries(session) -> list[list[tuple]]:
        keys = [HOT_ID, "K1", "K1 ", "Ü7", "nobody"]
        page_df = change_feed(session, odd_dir, limit=5, peers=True)
        return [
            collect_sorted_tuples(page_df),
            *(
                collect_sorted_tuples(job(session, odd_dir, keys))
                for job in (voter_lookup, voter_with_log)
            ),
        ]

    pushdown_results = run_queries(spark)
    monkeypatch.setattr(lookups, "MAX_PUSHED_KEYS", 2)
    assert run_queries(strained) == pushdown_results


@pytest.mark.parametrize(("has_filters", "rows_read"), [(True, 5_000), (False, 60_000)])
def test_lookup_skips_row_groups_with_bloom_filters(
    unbroadcast, tmp_path, monkeypatch, has_filters, rows_read
):
    if not has_filters:
        monkeypatch.delitem(WRITE_OPTIONS, "voter_changes")
    # Write twelve row groups that each span the full key range, so min/max statistics cannot prune them.
    changes_df = unbroadcast.range(0, 60_000, numPartitions=12).selectExpr(
        "id AS change_id", "md5(string(id)) AS ncid"
    )
    Ledger(unbroadcast, str(tmp_path)).replace("voter_changes", changes_df)
    result_df = voter_with_log(
        unbroadcast, str(tmp_path), [changes_df.first()["ncid"], "8 unknown"]
    )
    assert get_scan_row_counts(result_df, "voter_changes") == [rows_read]
    assert collect_sorted_tuples(result_df, "seq", "change_id") == [(0, None), (1, 0)]


@pytest.fixture
def leavers(tables):
    """Create 40 voters whose feed order is descending by NCID suffix; the even-numbered ones switch party to UNA."""
    voters, changes = [], []
    for i in range(40):
        ncid = f"K{i}"
        initial_record = {
            "first_name": "ANA",
            "last_name": "OAK",
            "party_cd": "DEM",
            "age": i,
        }
        voters.append(voter(100 - i, ncid, None))
        changes += [
            make_change(
                i, ncid, "A", initial_record | ({"party_cd": "UNA"} if i == 39 else {})
            ),
            make_change(
                100 + i,
                ncid,
                "M",
                {"last_name": "UNA"} if i % 2 else {"party_cd": "UNA"},
            ),
        ]
    changes += [
        make_change(200, "K38", "M", {"party_cd": "REP", "last_name": "ASH"}),
        make_change(201, "K36", "M", {"party_cd": "GRE"}),
        make_change(202, "K36", "M", {"party_cd": "UNA"}),
        make_change(203, "K37", "M", {}) | {"data": r'{"party_cd": "UNA"}'},
        make_change(204, "K35", "M", {"party_cd": "UNAX"}),
    ]
    return tables(voters=voters, voter_changes=changes)


def test_new_value_feed_returns_first_page_of_switches_to_unaffiliated(spark, leavers):
    assert sorted(
        collect_sorted_tuples(change_feed_new_value(spark, leavers)),
        key=lambda row: row[-1],
    ) == [
        ("K38", "DEM", "UNA", day(138), "ANA  ASH", "38", 1),
        ("K37", "DEM", "UNA", day(203), "ANA  UNA", "37", 2),
        ("K36", "GRE", "UNA", day(202), "ANA  OAK", "36", 3),
        ("K34", "DEM", "UNA", day(134), "ANA  OAK", "34", 4),
        ("K32", "DEM", "UNA", day(132), "ANA  OAK", "32", 5),
        ("K30", "DEM", "UNA", day(130), "ANA  OAK", "30", 6),
        ("K28", "DEM", "UNA", day(128), "ANA  OAK", "28", 7),
        ("K26", "DEM", "UNA", day(126), "ANA  OAK", "26", 8),
        ("K24", "DEM", "UNA", day(124), "ANA  OAK", "24", 9),
        ("K22", "DEM", "UNA", day(122), "ANA  OAK", "22", 10),
    ]


def test_feed_pushes_down_filters_and_replays_only_voters_on_page(unbroadcast, leavers):
    def get_change_log_pushed_filters(df) -> str:
        (scan,) = (
            line
            for line in get_physical_plan(df).splitlines()
            if "voter_changes.parquet" in line
        )
        return scan.partition("PushedFilters: ")[2]

    ledger = Ledger(unbroadcast, leavers)
    pushed_filters = get_change_log_pushed_filters(
        get_first_page_voters(
            ledger.read("voter_changes"), ledger.read("voters"), "party_cd", "UNA", 10
        )
    )
    assert (
        "EqualTo(op_code,M)" in pushed_filters
        and 'StringContains(data,"party_cd")' in pushed_filters
    )
    page_ncids = "K22,K24,K26,K28,K30,K32,K34,K36,K37,K38"
    assert f"In(ncid, [{page_ncids}])" in get_change_log_pushed_filters(
        change_feed_new_value(unbroadcast, leavers)
    )


def test_cursor_pagination_covers_entire_feed(spark, leavers):
    def fetch_page(cursor: str | None) -> list[tuple]:
        return sorted(
            collect_sorted_tuples(
                change_feed(spark, leavers, "party_cd", "UNA", 12, after=cursor)
            ),
            key=lambda row: row[-1],
        )

    first_page = fetch_page(None)
    second_page = fetch_page(first_page[-1][0])
    assert [row[-1] for row in second_page] == list(range(1, 10)) and fetch_page(
        second_page[-1][0]
    ) == []
    assert sorted(
        row[:-1] for row in first_page + second_page
    ) == collect_sorted_tuples(change_feed(spark, leavers, "party_cd", "UNA"))
    with pytest.raises(ValueError, match="unknown voter"):
        fetch_page("nobody")
    with pytest.raises(ValueError, match="needs a limit"):
        change_feed(spark, leavers, after="K1")


def test_request_batch_sorts_changes_only_for_returned_voters(
    unbroadcast, tables, leavers, written_plans
):
    party_request = make_web_request(
        1, "changes", ("changed", "party_cd"), ("new", "UNA"), ("limit", "3")
    )
    tables(
        web_requests=[
            party_request,
            make_web_request(2, "changes", ("changed", "last_name"), ("limit", "1")),
        ]
    )
    assert collect_sorted_tuples(change_feed_requests(unbroadcast, leavers)) == [
        (1, "K36", "GRE", "UNA", day(202), "ANA  OAK", "36", 3),
        (1, "K37", "DEM", "UNA", day(203), "ANA  UNA", "37", 2),
        (1, "K38", "DEM", "UNA", day(138), "ANA  ASH", "38", 1),
        (2, "K39", "OAK", "UNA", day(139), "ANA  UNA", "39", 1),
    ]
    selection_plan, ordering_plan = (
        plan for plan in written_plans if "voter_changes.parquet" in plan
    )
    assert "EqualTo(op_code,M)" in selection_plan and "Window" not in selection_plan
    assert "In(ncid, [K36,K37,K38,K39])" in ordering_plan
