"""Tests for drilldown filters, saved counts and approximate aggregations."""

from dataclasses import dataclass

import pytest
from pyspark.sql.functions import col

from snapledger import Ledger
from snapledger.operators.filters import AnyOf, Between, Equals
from snapledger.plans.drilldown.estimates import (
    approx_age_quantiles,
    approx_saved_counts,
)
from snapledger.plans.drilldown.funnels import drilldown_funnel
from snapledger.plans.drilldown.requests import (
    drilldown_requests,
    saved_counts_read_through,
)
from snapledger.plans.drilldown.serving import facet_refresh
from snapledger.plans.trends.fields import approx_changed_voters
from snapledger.statements import load_statement
from tests.support.rows import voter, make_web_request
from tests.support.tables import (
    collect_dicts,
    get_physical_plan,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture
def folder(tables):
    return tables(
        voters=[
            voter(1, "K1", {"party_cd": "DEM", "age": 0, "zip_code": "Ü10"}),
            voter(2, "K2", {"party_cd": "DEM", "birth_age": 40, "age": 99}),
            voter(3, "K3", {"party_cd": "UNA", "age": "045"}),
            voter(4, "K4", None),
        ],
        saved_counts=[
            {
                "saved_id": 8,
                "qs_filters": '{"age__lte": 50, "party_cd": "DEM"}',
                "voter_count": 23,
            }
        ],
        web_requests=[
            make_web_request(
                1, "drilldown", ("party_cd", "DEM"), ("age", "50"), ("age", "0")
            ),
            make_web_request(2, "sample", ("party_cd", "UNA"), ("shoe_size", "9")),
            make_web_request(3, "drilldown", ("party_cd", "UNA")),
            make_web_request(4, "drilldown", ("age", "50")),
        ],
    )


@dataclass
class IsEven:
    field: str

    def condition(self):
        return col(self.field) % 2 == 0


@pytest.mark.parametrize(
    ("filters", "counts"),
    [
        ([], [4]),
        ([Between("age", 45, 40), Equals("party_cd", "DEM")], [4, 2, 1]),
        ([Between("age", high=0)], [4, 1]),
        ([AnyOf("party_cd", ["DEM", "UNA"]), Equals("zip_code", "Ü10")], [4, 3, 1]),
        ([IsEven("age")], [4, 2]),
    ],
)
def test_funnel_applies_chained_filters_in_single_scan(spark, folder, filters, counts):
    funnel_df = drilldown_funnel(spark, folder, filters)
    assert get_physical_plan(funnel_df).count("FileScan") == 1
    assert collect_sorted_tuples(funnel_df, "step", "voter_count") == list(
        enumerate(counts)
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: Between("age"),
        lambda: AnyOf("party_cd", []),
        lambda: AnyOf("party_cd", "DEM"),
    ],
)
def test_filter_rejects_missing_or_invalid_values(build):
    with pytest.raises(ValueError):
        build()


def test_drilldown_reads_stale_facets_until_refresh(spark, folder):
    facet_refresh(spark, folder, folder)
    assert all(
        "/facets/" in file for file in drilldown_funnel(spark, folder, []).inputFiles()
    )
    ledger = Ledger(spark, folder)
    initial_facets = collect_sorted_tuples(ledger.read("facets"))
    ledger.replace("voters", ledger.read("voters").filter("voter_id = 1"))
    assert collect_sorted_tuples(
        ledger.read("facets")
    ) == initial_facets and not ledger.is_current("facets")
    assert collect_sorted_tuples(
        drilldown_funnel(spark, folder, []), "voter_count"
    ) == [(len(initial_facets),)]
    facet_refresh(spark, folder, folder)
    assert Ledger(spark, folder).is_current("facets")
    assert collect_sorted_tuples(
        drilldown_funnel(spark, folder, []), "voter_count"
    ) == [(1,)]


def test_read_through_saves_missing_counts_once_and_keeps_stale_counts(spark, folder):
    assert collect_sorted_tuples(saved_counts_read_through(spark, folder, folder)) == [
        (1, "saved", 23),
        (2, "computed", 1),
        (3, "reused", 1),
    ]
    assert (
        collect_sorted_tuples(
            saved_counts_read_through(spark, folder, folder), "origin"
        )
        == [("saved",)] * 3
    )
    saved_counts = collect_sorted_tuples(Ledger(spark, folder).read("saved_counts"))
    assert saved_counts == [
        (8, '{"age__lte": 50, "party_cd": "DEM"}', 23),
        (9, '{"party_cd":"UNA"}', 1),
    ]


def test_invalid_requests_and_unknown_parameters_are_reported(spark, folder):
    drilldown_requests(spark, folder, folder)
    problems = collect_sorted_tuples(
        Ledger(spark, folder).read("drilldown_request_problems")
    )
    assert problems == [
        (2, True, "unknown", "shoe_size"),
        (4, False, "malformed", "age"),
    ]


@pytest.mark.parametrize("inputs", ["data_dir", "odd_dir"])
def test_approx_age_quantiles_are_within_rank_tolerance(request, spark, inputs):
    inputs = request.getfixturevalue(inputs)
    ages_sql = f"""
        SELECT county_id, coalesce(party_cd, '') AS party, list(age ORDER BY age) AS ages
        FROM ({load_statement("facet_refresh")}) WHERE age IS NOT NULL AND county_id IS NOT NULL GROUP BY ALL
    """
    ages_by_group = {
        (row["county_id"], row["party"]): row["ages"]
        for row in run_sql(inputs, ages_sql).to_pylist()
    }
    estimates = collect_sorted_tuples(approx_age_quantiles(spark, inputs))
    assert [row[:2] for row in estimates] == sorted(ages_by_group)
    for county, party, count, *quartiles in estimates:
        ages = ages_by_group[county, party]
        assert count == len(ages)
        for quantile, age in zip((0.25, 0.5, 0.75), quartiles):
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1
                for rank, a in enumerate(ages, 1)
                if a == age
            )


@pytest.mark.parametrize("inputs", ["data_dir", "odd_dir"])
def test_approx_changed_voters_are_within_five_percent(request, spark, inputs):
    inputs = request.getfixturevalue(inputs)
    counts_sql = f"""
        SELECT field, coalesce(year, 0) AS year, count(*) AS changes, count(DISTINCT ncid) AS voters
        FROM (SELECT *, year(snapshot_dt AT TIME ZONE 'UTC') AS year FROM ({load_statement("logged_fields")}))
        WHERE op_code = 'M' GROUP BY field, ROLLUP (year)
    """
    exact = sorted(
        tuple(row.values()) for row in run_sql(inputs, counts_sql).to_pylist()
    )
    estimates = collect_sorted_tuples(approx_changed_voters(spark, inputs))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert all(
        abs(estimate[3] - expected[3]) <= max(2, 0.05 * expected[3])
        for estimate, expected in zip(estimates, exact)
    )


def test_approx_saved_counts_are_within_tolerance_and_deterministic(spark, data_root):
    inputs = str(data_root / "sf0.1")
    exact = {
        row["saved_id"]: row["voter_count"]
        for row in run_sql(inputs, load_statement("saved_counts_refresh")).to_pylist()
    }
    estimates = {
        row["saved_id"]: row["voter_estimate"]
        for row in collect_dicts(approx_saved_counts(spark, inputs))
    }
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[key] - expected) <= (30 + 15 * expected**0.5 if expected else 0)
        for key, expected in exact.items()
    )
    assert dict(collect_sorted_tuples(approx_saved_counts(spark, inputs))) == estimates
    assert (
        dict(collect_sorted_tuples(approx_saved_counts(spark, inputs, seed=1)))
        != estimates
    )
