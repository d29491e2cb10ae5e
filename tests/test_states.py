"""Tests that a replay resumed from a stored state snapshot matches a replay of the full change log."""

import pytest

from snapledger import Ledger
from snapledger.plans.drilldown.funnels import drilldown_as_of
from snapledger.plans.maintenance.compaction import ledger_compact
from snapledger.plans.versions.replays import replay_as_of, replay_current
from snapledger.plans.versions.states import store_roll_states
from snapledger.statements import load_statement
from tests.support.plans import get_scan_row_counts
from tests.support.rows import make_change
from tests.support.tables import (
    assert_tables_equal,
    day,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)


def reads_roll_state(df) -> bool:
    return any("/roll_states/" in file for file in df.inputFiles())


@pytest.fixture(scope="module")
def with_states(spark, odd_dir, tmp_path_factory) -> str:
    location = str(tmp_path_factory.mktemp("states"))
    store_roll_states(spark, odd_dir, location, [day(365.99), day(-0.01)])
    return location


@pytest.mark.parametrize("job", [replay_as_of, replay_current, drilldown_as_of])
def test_replay_of_edge_case_and_skewed_changes_resumes_from_stored_state(
    strained, odd_dir, with_states, job
):
    result_df = job(strained, with_states)
    assert reads_roll_state(result_df)
    assert_tables_equal(
        result_df.toArrow(), run_sql(odd_dir, load_statement(job.__name__))
    )


@pytest.mark.parametrize("days", [-1, -0.01, 365.99, 366])
def test_replay_as_of_before_at_and_after_stored_state(
    spark, odd_dir, with_states, days
):
    result_df = replay_as_of(spark, with_states, day(days))
    assert reads_roll_state(result_df) == (days > -1) and collect_sorted_tuples(
        result_df
    ) == collect_sorted_tuples(replay_as_of(spark, odd_dir, day(days)))


def test_replay_scans_only_changes_after_stored_state(unbroadcast, tmp_path):
    location = str(tmp_path / "ledger")
    with Ledger(unbroadcast, location).transaction() as txn:
        for start_id in (0, 100, 200, 300):
            changes = [
                make_change(change_id, f"K{change_id % 5}", "M", {"age": change_id})
                for change_id in range(start_id, start_id + 100)
            ]
            source_ledger = Ledger(
                unbroadcast,
                write_tables(tmp_path / str(start_id), voter_changes=changes),
            )
            txn.append("voter_changes", source_ledger.read("voter_changes"))
    report_df = store_roll_states(unbroadcast, location, location, [day(99), day(199)])
    assert collect_sorted_tuples(report_df) == [(day(99), 5, 5, 5), (day(199), 5, 5, 5)]

    result_df = replay_as_of(unbroadcast, location, day(201))
    assert sum(
        get_scan_row_counts(result_df, "voter_changes")
    ) == 100 and get_scan_row_counts(result_df, "roll_states") == [5]
    assert collect_sorted_tuples(result_df, "value") == [
        (str(age),) for age in range(197, 202)
    ]

    ledger_compact(unbroadcast, location, location)
    compacted_df = replay_as_of(unbroadcast, location, day(201))
    assert sum(
        get_scan_row_counts(compacted_df, "voter_changes")
    ) < 260 and collect_sorted_tuples(compacted_df) == collect_sorted_tuples(result_df)
