"""Tests for the change feed and replays, using small handwritten change logs."""

import json
from pathlib import Path

import pytest

from snapledger import Ledger
from snapledger.plans.feed.changes import (
    change_feed,
    change_feed_json_export,
    change_feed_requests,
)
from snapledger.plans.versions.replays import replay_current, replay_versions_back
from snapledger.plans.versions.timelines import previous_change, version_history
from snapledger.sources.exports import get_current_export_path
from tests.support.rows import make_change, voter, make_web_request
from tests.support.tables import day, get_physical_plan, collect_sorted_tuples


@pytest.fixture
def folder(tables):
    return tables(
        voters=[voter(2, "K1", None), voter(1, "K2", None), voter(3, "K3", None)],
        voter_changes=[
            make_change(
                1, "K1", "A", {"first_name": "ANA", "last_name": "OAK", "age": 30}
            ),
            make_change(2, "K1", "M", {"last_name": "ASH"}),
            make_change(
                3,
                "K1",
                "M",
                {"last_name": ' É"LM', "age": None},
                snapshot_dt=day(3 + 0.25 / 86400),
            ),
            make_change(4, "K2", "M", {"last_name": "ASH"}),
            make_change(5, "K2", "M", {"last_name": ""}),
            make_change(6, "K3", "A", {"last_name": "FIR"}),
        ],
        web_requests=[
            make_web_request(1, "changes", ("new", "ASH")),
            make_web_request(2, "changes", ("changed", "age"), ("limit", "-1")),
            make_web_request(3, "changes", ("changed", "age")),
        ],
    )


def test_feed_returns_latest_modification_excluding_removals(spark, folder):
    assert collect_sorted_tuples(change_feed(spark, folder).drop("changed_at")) == [
        ("K1", "ASH", ' É"LM', 'ANA   É"LM', None),
        ("K2", "", "ASH", "  ", ""),
    ]


def test_feed_matches_superseded_values_and_limits_in_voter_id_order(spark, folder):
    assert collect_sorted_tuples(
        change_feed(spark, folder, new="ASH"), "ncid", "old_value"
    ) == [("K1", "OAK"), ("K2", "")]
    assert collect_sorted_tuples(
        change_feed(spark, folder, new="ASH", limit=1), "seq", "ncid"
    ) == [(1, "K2")]
    assert collect_sorted_tuples(
        change_feed(spark, folder, new="ASH", limit=5000), "seq", "ncid"
    ) == [(1, "K2"), (2, "K1")]


@pytest.mark.parametrize("arguments", [{"field": ""}, {"field": None}, {"limit": -1}])
def test_feed_rejects_missing_field_or_negative_limit(spark, folder, arguments):
    with pytest.raises(ValueError):
        change_feed(spark, folder, **arguments)


def test_feed_shuffles_once(spark, folder):
    assert get_physical_plan(change_feed(spark, folder)).count("Exchange") == 1


def test_invalid_requests_are_reported(spark, folder):
    assert collect_sorted_tuples(
        change_feed_requests(spark, folder, folder),
        "request_id",
        "old_value",
        "new_value",
    ) == [(3, "30", None)]
    problems = collect_sorted_tuples(
        Ledger(spark, folder).read("feed_request_problems")
    )
    assert problems == [
        (1, False, "missing", "changed"),
        (2, False, "malformed", "limit"),
    ]


def test_json_export_includes_all_fields(strained, folder, tmp_path):
    change_feed_json_export(strained, folder, str(tmp_path / "feed"), field="last_name")
    part_files = Path(
        get_current_export_path(strained, str(tmp_path / "feed")).removeprefix("file:")
    ).glob("*.json")
    documents = [
        json.loads(line)
        for path in part_files
        for line in path.read_text("utf-8").splitlines()
    ]
    assert min(documents, key=lambda document: document["ncid"]) == {
        "ncid": "K1",
        "new": ' É"LM',
        "old": "ASH",
        "when": "2016-01-04T00:00:00.250000+00:00",
        "voter": {"full_name": 'ANA   É"LM', "age": None},
    }


def test_replay_keeps_tombstones_by_default(spark, folder):
    current_rows = collect_sorted_tuples(
        replay_current(spark, folder), "ncid", "field", "value"
    )
    assert {("K1", "age", None), ("K2", "last_name", "")} <= set(current_rows)
    assert (
        collect_sorted_tuples(replay_versions_back(spark, folder, versions=0))
        == current_rows
    )
    live_rows = collect_sorted_tuples(
        replay_current(spark, folder, drop_tombstones=True), "ncid", "field", "value"
    )
    assert live_rows == [row for row in current_rows if row[2]]
    assert replay_versions_back(spark, folder, versions=3).isEmpty()


def test_same_timestamp_changes_are_peers_only_when_enabled(spark, tables):
    name_changes = [
        ("A", "OAK", 1),
        ("M", "ASH", 2),
        ("M", "ELM", 2),
        ("M", None, 2),
        ("M", None, 3),
    ]
    folder = tables(
        voter_changes=[
            make_change(
                change_id,
                "K1",
                op_code,
                {"last_name": name} if name else {},
                snapshot_dt=day(day_offset),
            )
            for change_id, (op_code, name, day_offset) in enumerate(
                name_changes, start=1
            )
        ]
    )
    assert collect_sorted_tuples(
        change_feed(spark, folder), "old_value", "new_value"
    ) == [("ASH", "ELM")]
    assert collect_sorted_tuples(
        change_feed(spark, folder, peers=True), "old_value", "new_value"
    ) == [("ELM", "ELM")]
    change_id_pairs = collect_sorted_tuples(
        previous_change(spark, folder, peers=True), "change_id", "prev_change_id"
    )
    assert change_id_pairs == [(1, None), (2, 4), (3, 4), (4, 3), (5, 4)]
    versions = collect_sorted_tuples(
        version_history(spark, folder, peers=True), "change_id", "last_name"
    )
    assert versions == [(1, "OAK"), (2, "ELM"), (3, "ELM"), (4, "ELM"), (5, "ELM")]
