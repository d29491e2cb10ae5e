"""Tests that change stream state is bucketed, so a micro-batch shuffles only the rows of its own voters."""

import pytest

from snapledger import Ledger
from snapledger.plans.maintenance.compaction import ledger_compact
from snapledger.streaming.changes import MAX_MENTIONS, update_feed, update_group_counts
from tests.support.plans import iter_scan_operator_paths
from tests.support.rows import make_change
from tests.support.tables import collect_sorted_tuples, write_tables


@pytest.fixture
def ledger(unbroadcast, tmp_path) -> Ledger:
    return Ledger(unbroadcast, str(tmp_path / "ledger"))


@pytest.fixture
def deliver(ledger, tmp_path_factory):
    """Return a function that runs a micro-batch handler on a list of changes in one transaction."""

    def run_batch(process_batch, changes: list[dict], *args) -> None:
        batch_ledger = Ledger(
            ledger.spark,
            write_tables(tmp_path_factory.mktemp("batch"), voter_changes=changes),
        )
        with ledger.transaction() as txn:
            process_batch(txn, batch_ledger.read("voter_changes"), *args)

    return run_batch


def status(change_id: int, ncid: str, value: str, op_code: str = "M") -> dict:
    return make_change(change_id, ncid, op_code, {"status_cd": value})


def assert_not_shuffled(plans: list[str], *tables: str) -> None:
    for table in tables:
        operator_paths = [
            path for plan in plans for path in iter_scan_operator_paths(plan, table)
        ]
        assert operator_paths and not any(
            "Exchange" in operator for path in operator_paths for operator in path
        )


def test_feed_applies_late_changes_without_shuffling_stored_state(
    ledger, deliver, written_plans
):
    deliver(
        update_feed,
        [status(1, "K1", "A", "A"), status(5, "K1", "R"), status(2, "K2", "I")],
        "status_cd",
    )
    written_plans.clear()
    deliver(update_feed, [status(3, "K1", "I")], "status_cd")
    deliver(update_feed, [make_change(4, "K1", "M", {"party_cd": "UNA"})], "party_cd")
    assert_not_shuffled(written_plans, "feed", "feed_mentions")
    assert collect_sorted_tuples(
        ledger.read("feed"), "ncid", "old_value", "new_value"
    ) == [
        ("K1", "", "UNA"),
        ("K1", "I", "R"),
        ("K2", "", "I"),
    ]
    deliver(update_feed, [make_change(9, "K1", "M", {"age": 40})], "status_cd")
    assert ledger.version == 3


def test_hot_key_is_excluded_from_buckets_but_still_uses_its_full_history(
    ledger, deliver
):
    hot_key_changes = [status(2 * i, "K0", str(i)) for i in range(MAX_MENTIONS + 1)]
    deliver(update_feed, [*hot_key_changes, status(1, "K1", "A", "A")], "status_cd")
    assert collect_sorted_tuples(ledger.read("feed_mentions"), "ncid") == [("K1",)]
    deliver(update_feed, [status(2 * MAX_MENTIONS - 1, "K0", "late")], "status_cd")
    assert collect_sorted_tuples(
        ledger.read("feed"), "ncid", "old_value", "new_value"
    ) == [("K0", "late", str(MAX_MENTIONS))]


def test_voter_groups_update_without_shuffle_before_and_after_compaction(
    ledger, deliver, written_plans
):
    deliver(update_group_counts, [status(1, "K1", "A", "A"), status(5, "K2", "R")])
    written_plans.clear()
    deliver(
        update_group_counts,
        [status(2, "K1", "I"), status(3, "K2", "A"), make_change(4, "K3", "M", {})],
    )
    assert_not_shuffled(written_plans, "voter_groups")
    ledger_compact(ledger.spark, ledger.location, ledger.location)
    ledger.refresh()
    written_plans.clear()
    deliver(update_group_counts, [status(6, "K3", "R")])
    assert_not_shuffled(written_plans, "voter_groups")
    assert collect_sorted_tuples(
        ledger.read("group_counts"), "status_cd", "voter_count"
    ) == [("I", 1), ("R", 2)]
