"""Tests that serving tables are updated incrementally and drilldowns read the smallest one that covers the query."""

import pyarrow.parquet as pq
import pytest

from snapledger import Ledger
from snapledger.operators.filters import AnyOf, Between, Equals
from snapledger.plans.drilldown import serving
from snapledger.plans.drilldown.funnels import drilldown_funnel, drilldown_in_words
from snapledger.plans.drilldown.requests import (
    drilldown_cached_funnel,
    drilldown_cached_steps,
    drilldown_requests,
)
from snapledger.plans.drilldown.serving import (
    facet_count_cube,
    saved_counts_refresh,
)
from snapledger.statements import load_statement
from snapledger.streaming.batches import read_inbox
from snapledger.streaming.deliveries import watch_snapshots
from tests.support.rows import make_lines, make_source_file, voter, make_web_request
from tests.support.tables import assert_tables_equal, run_sql, collect_sorted_tuples

SERVING_TABLES = ("facets", "saved_counts", "facet_cube")
DEMOCRAT_FILTER_JSON = '{"party_cd": "DEM"}'


@pytest.fixture
def parsed_voters(monkeypatch) -> list[set[str]]:
    """Spy on `with_facets` and record the set of NCIDs passed to each call."""
    calls, with_facets = [], serving.with_facets

    def with_facets_spy(voters_df):
        calls.append({ncid for (ncid,) in collect_sorted_tuples(voters_df, "ncid")})
        return with_facets(voters_df)

    monkeypatch.setattr(serving, "with_facets", with_facets_spy)
    return calls


@pytest.fixture
def folder(tables):
    return tables(
        voters=[
            voter(1, "K1", {"party_cd": "DEM", "age": 30}),
            voter(2, "K2", {"party_cd": "DEM", "age": 70}),
        ],
        source_files=[make_source_file(1, "ncid\tparty_cd")],
        snapshot_lines=make_lines(1, "K1\tUNA"),
        saved_counts=[
            {"saved_id": 1, "qs_filters": DEMOCRAT_FILTER_JSON, "voter_count": 99}
        ],
        web_requests=[
            make_web_request(
                1, "drilldown", ("party_cd", "DEM"), ("age", "65"), ("age", "")
            ),
            make_web_request(2, "sample", ("age", "0"), ("age", "")),
            make_web_request(3, "drilldown", ("status_cd", "A"), ("age", "x")),
        ],
    )


@pytest.fixture(scope="module")
def cubed(spark, odd_dir, tmp_path_factory) -> str:
    location = str(tmp_path_factory.mktemp("cubed"))
    facet_count_cube(spark, odd_dir, location)
    return location


def test_incremental_update_parses_only_changed_voters_and_matches_full_refresh(
    spark, odd_dir, tmp_path, parsed_voters
):
    location = str(tmp_path / "ledger")
    facet_count_cube(spark, odd_dir, location)
    saved_counts_refresh(spark, location, location)
    # The last file has no header, so that batch loads nothing.
    for file_id in (9, 7, 11):
        (tmp_path / f"inbox/{file_id}").mkdir(parents=True)
        lines = run_sql(odd_dir, f"FROM snapshot_lines WHERE file_id = {file_id}")
        pq.write_table(lines, tmp_path / f"inbox/{file_id}/rows.parquet")
        parsed_voters.clear()
        inbox_df = read_inbox(spark, f"{tmp_path}/inbox", "snapshot_lines")
        watch_snapshots(Ledger(spark, location), inbox_df).awaitTermination()

        ledger = Ledger(spark, location)
        changed_ncids = {
            ncid
            for (ncid,) in collect_sorted_tuples(
                ledger.read("voter_changes").filter(f"file_id = {file_id}"), "ncid"
            )
        }
        assert parsed_voters == ([changed_ncids] if file_id != 11 else []) and all(
            map(ledger.is_current, SERVING_TABLES)
        )
        saved_counts_refresh(spark, location, f"{tmp_path}/full-{file_id}")
        refreshed_ledger = Ledger(spark, f"{tmp_path}/full-{file_id}")
        for name in SERVING_TABLES:
            assert refreshed_ledger.folders[name] != ledger.folders[name]
            assert collect_sorted_tuples(ledger.read(name)) == collect_sorted_tuples(
                refreshed_ledger.read(name)
            )


@pytest.mark.parametrize(
    "filters",
    [
        [],
        [
            Equals("status_cd", "A"),
            AnyOf("race_ethnicity_code", ["H", "H", "W"]),
            Between("county_id", 50, 8),
        ],
        [
            AnyOf("party_cd", ["UNA", "DEM", ""]),
            Equals("party_cd", "UNA"),
            Equals("gender_code", "nobody's"),
        ],
    ],
)
def test_funnel_with_common_filters_reads_only_the_cube(spark, odd_dir, cubed, filters):
    funnel_df = drilldown_funnel(spark, cubed, filters)
    assert all("/facet_cube/" in file for file in funnel_df.inputFiles())
    assert collect_sorted_tuples(funnel_df) == collect_sorted_tuples(
        drilldown_funnel(spark, odd_dir, filters)
    )
    assert collect_sorted_tuples(
        drilldown_in_words(spark, cubed, filters)
    ) == collect_sorted_tuples(drilldown_in_words(spark, odd_dir, filters))


@pytest.mark.parametrize(
    "job",
    [
        drilldown_funnel,
        drilldown_requests,
        drilldown_cached_steps,
        saved_counts_refresh,
    ],
)
def test_queries_not_covered_by_cube_fall_back_to_facets(strained, odd_dir, cubed, job):
    assert_tables_equal(
        job(strained, cubed).toArrow(), run_sql(odd_dir, load_statement(job.__name__))
    )


def test_each_step_is_cached_once_and_rerun_skips_recomputation(
    spark, folder, parsed_voters
):
    assert collect_sorted_tuples(drilldown_cached_steps(spark, folder, folder)) == [
        (1, 0, "", "computed", 2),
        (1, 1, "party_cd", "saved", 99),
        (1, 2, "age", "computed", 1),
        (2, 0, "", "reused", 2),
        (2, 1, "age", "reused", 2),
    ]
    assert (
        collect_sorted_tuples(drilldown_cached_steps(spark, folder, folder), "origin")
        == [("saved",)] * 5
    )
    ad_hoc_df = drilldown_cached_funnel(
        spark, folder, folder, [Equals("party_cd", "DEM"), Between("age", low=65)]
    )
    assert collect_sorted_tuples(ad_hoc_df) == [
        (0, "", "saved", 2),
        (1, "party_cd", "saved", 99),
        (2, "age", "saved", 1),
    ]

    ledger = Ledger(spark, folder)
    assert len(parsed_voters) == 1 and collect_sorted_tuples(
        ledger.read("saved_counts"), "saved_id"
    ) == [(1,), (2,), (3,)]
    assert collect_sorted_tuples(ledger.read("drilldown_request_problems")) == [
        (3, False, "malformed", "age")
    ]


@pytest.mark.parametrize(
    "filters",
    [[AnyOf("party_cd", ["DEM", "UNA"])], [Between("age", 18), Between("age", 21)]],
)
def test_cached_funnel_rejects_filters_not_expressible_as_filter_set(
    spark, folder, filters
):
    with pytest.raises(ValueError, match="filter set"):
        drilldown_cached_funnel(spark, folder, filters=filters)
