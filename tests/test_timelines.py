"""Tests for timelines of changes and votes, and for replays filtered by voter key."""

from datetime import date

import pytest

from snapledger import Ledger
from snapledger.operators import lookups
from snapledger.plans.versions.replays import (
    replay_as_of,
    replay_current,
    replay_versions_back,
)
from snapledger.plans.versions.timelines import (
    previous_change,
    version_history,
    voter_timeline,
)
from tests.support.odd_tables import HOT_ID
from tests.support.plans import get_scan_row_counts
from tests.support.rows import make_change, make_history_fact
from tests.support.tables import get_physical_plan, collect_sorted_tuples

KEYS = [HOT_ID, "K1", "K1", "K1 ", "nobody"]


def test_timeline_merges_changes_and_votes_chronologically(spark, tables):
    location = tables(
        voter_changes=[
            make_change(1, "K1", "A", {"status_cd": "A", "party_cd": "DEM", "age": 30}),
            make_change(
                4, "K1", "M", {"party_cd": "UNA", "status_cd": "A", "zip_code": ""}
            ),
            make_change(20, "K1", "M", {"party_cd": ""}),
        ],
        voter_history=[
            make_history_fact(
                2, "K1", "SPRING", election_lbl=date(2016, 1, 9), voting_method="MAIL"
            ),
            make_history_fact(
                1, "K1", "SPRING", election_lbl=date(2016, 1, 5), voting_method="EARLY"
            ),
            make_history_fact(3, "K2", "SPRING", election_lbl=date(2016, 1, 5)),
        ],
    )
    assert collect_sorted_tuples(voter_timeline(spark, location)) == [
        ("K1", 1, date(2016, 1, 2), "set", "party_cd", None, "DEM", None),
        ("K1", 2, date(2016, 1, 2), "set", "status_cd", None, "A", None),
        ("K1", 3, date(2016, 1, 5), "changed", "party_cd", "DEM", "UNA", None),
        ("K1", 4, date(2016, 1, 5), "voted", "SPRING", None, "EARLY", None),
        ("K1", 5, date(2016, 1, 21), "cleared", "party_cd", "UNA", None, 16),
        ("K2", 1, date(2016, 1, 5), "voted", "SPRING", None, None, None),
    ]


@pytest.mark.parametrize(
    "job",
    [
        replay_current,
        replay_versions_back,
        replay_as_of,
        version_history,
        previous_change,
        voter_timeline,
    ],
)
def test_key_filter_is_pushed_down_to_every_scan_and_returns_matching_subset(
    unbroadcast, odd_dir, job
):
    full_df = job(unbroadcast, odd_dir)
    filtered_df = job(unbroadcast, odd_dir, keys=KEYS)
    assert (
        collect_sorted_tuples(filtered_df)
        == [
            row
            for row in collect_sorted_tuples(full_df)
            if row[full_df.columns.index("ncid")] in KEYS
        ]
        != []
    )
    scans = [
        line
        for line in get_physical_plan(filtered_df).splitlines()
        if "FileScan" in line
    ]
    assert scans and all("In(ncid, " in scan for scan in scans)


def test_keys_over_pushdown_limit_fall_back_to_exact_join(
    spark, strained, odd_dir, monkeypatch
):
    pushdown_rows = collect_sorted_tuples(replay_current(spark, odd_dir, keys=KEYS))
    monkeypatch.setattr(lookups, "MAX_PUSHED_KEYS", 2)
    assert (
        collect_sorted_tuples(replay_current(strained, odd_dir, keys=KEYS))
        == pushdown_rows
    )
    assert replay_current(spark, odd_dir, keys=[]).isEmpty()


def test_timeline_skips_history_row_groups_using_bloom_filters(unbroadcast, tmp_path):
    # Twelve row groups, each spanning the full key range, so min/max statistics cannot prune them.
    facts_df = unbroadcast.range(0, 60_000, numPartitions=12).selectExpr(
        "id AS history_id", "md5(string(id)) AS ncid"
    )
    Ledger(unbroadcast, str(tmp_path)).replace("voter_history", facts_df)
    timeline_df = voter_timeline(
        unbroadcast, str(tmp_path), keys=facts_df.first()["ncid"]
    )
    assert get_scan_row_counts(timeline_df, "voter_history") == [5_000]
