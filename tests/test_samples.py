"""Tests for sampling: the sampled voters are random, while all other output is deterministic."""

import json
from collections import Counter, defaultdict

import pytest

from snapledger.operators import filter_sets
from snapledger.operators.filters import Equals
from snapledger.operators.sampling import sample_rows, sample_overlapping_groups
from snapledger.plans.rosters.samples import (
    sample_block,
    sample_requests,
    sample_roster,
)
from snapledger.statements import load_statement
from tests.support.tables import (
    collect_dicts,
    create_df,
    get_physical_plan,
    read_rows,
    run_sql,
    collect_sorted_tuples,
)

NO_MATCH_FILTERS = [Equals("party_cd", "no such party")]


def select_matching_rows(folder, condition):
    sql = f"SELECT voter_id, ncid FROM ({load_statement('facet_refresh')}) WHERE {condition} ORDER BY voter_id"
    return [tuple(row.values()) for row in run_sql(folder, sql).to_pylist()]


def test_roster_contains_twenty_distinct_matching_voters(spark, data_dir):
    matching_ncids = {
        ncid
        for _, ncid in select_matching_rows(data_dir, "status_cd = 'A' AND age >= 30")
    }
    contacts = {
        tuple(row.values())
        for row in run_sql(data_dir, load_statement("contact_roster")).to_pylist()
    }
    roster = collect_sorted_tuples(sample_roster(spark, data_dir))
    assert [row[:2] for row in roster] == [
        (seq, len(matching_ncids)) for seq in range(1, 21)
    ]
    assert len({row[2] for row in roster} & matching_ncids) == 20
    assert {row[2:] for row in roster} <= contacts
    assert (
        collect_sorted_tuples(sample_roster(spark, data_dir))
        == roster
        != collect_sorted_tuples(sample_roster(spark, data_dir, seed=1))
    )


def test_small_selection_returns_all_rows_and_empty_selection_returns_none(
    spark, odd_dir
):
    female_voters = select_matching_rows(odd_dir, "gender_code = 'F'")
    assert collect_sorted_tuples(
        sample_block(spark, odd_dir, size=99), "voter_id", "ncid", "start_offset"
    ) == [(*row, 0) for row in female_voters]
    assert sample_roster(
        spark, odd_dir, [Equals("gender_code", "F")], size=99
    ).count() == len(female_voters)
    assert (
        sample_roster(spark, odd_dir, NO_MATCH_FILTERS).isEmpty()
        and sample_block(spark, odd_dir, NO_MATCH_FILTERS).isEmpty()
    )


@pytest.mark.parametrize(
    ("session", "seed"), [("spark", 0), ("strained", 1), ("strained", 2)]
)
def test_block_sample_returns_consecutive_rows(request, data_dir, session, seed):
    female_voters = select_matching_rows(data_dir, "gender_code = 'F'")
    block = collect_sorted_tuples(
        sample_block(request.getfixturevalue(session), data_dir, seed=seed)
    )
    offset = block[0][2]
    assert block == [
        (seq, len(female_voters), offset, *female_voters[offset + seq - 1])
        for seq in range(1, 21)
    ]


@pytest.mark.parametrize(
    ("session", "folder"), [("spark", "data_dir"), ("strained", "odd_dir")]
)
def test_each_request_samples_from_its_own_selection(request, session, folder):
    session, folder = request.getfixturevalue(session), request.getfixturevalue(folder)
    all_ncids = {row["ncid"] for row in read_rows(folder, "voters")}
    selections = {
        row["request_id"]: set(all_ncids)
        for row in read_rows(folder, "web_requests")
        if row["page"] == "sample"
    }
    for row in run_sql(folder, load_statement("request_failures")).to_pylist():
        selections.get(row["request_id"], set()).discard(row["ncid"])
    malformed_ids = {
        row["request_id"]
        for row in run_sql(folder, load_statement("requested_filters")).to_pylist()
        if row["malformed"]
    }

    samples = defaultdict(list)
    for row in collect_dicts(sample_requests(session, folder)):
        samples[row["request_id"]].append(row)
    assert (
        samples.keys()
        == {request_id for request_id, selection in selections.items() if selection}
        - malformed_ids
    )
    for request_id, rows in samples.items():
        size = min(20, len(selections[request_id]))
        assert sorted(row["seq"] for row in rows) == list(range(1, size + 1))
        assert len({row["ncid"] for row in rows} & selections[request_id]) == size
        assert {row["match_count"] for row in rows} == {len(selections[request_id])}


def test_sampling_is_approximately_uniform(spark):
    groups_df = spark.range(40_000).selectExpr(
        "id DIV 20 AS trial", "id % 20 AS member"
    )
    sample_counts = Counter(
        member
        for (member,) in collect_sorted_tuples(
            sample_rows(groups_df, "member", 5, seed=3, per=["trial"]), "member"
        )
    )
    assert len(sample_counts) == 20 and all(
        420 < count < 580 for count in sample_counts.values()
    )


def test_sampling_applies_partial_top_k_before_shuffle(spark):
    groups_df = spark.range(100).selectExpr("id % 2 AS trial", "id AS member")
    assert (
        "Partial"
        in get_physical_plan(
            sample_rows(groups_df, "member", 5, seed=0, per=["trial"])
        ).partition("Exchange")[2]
    )
    assert "TakeOrderedAndProject" in get_physical_plan(
        sample_rows(groups_df, "member", 5, seed=0)
    )


def sample_by_parity(
    spark, row_count: int, group_count: int, seed: int = 0
) -> tuple[list[tuple], int]:
    """Sample five rows of matching parity per group and return them with the number of candidate pairs."""
    rows_df = spark.range(row_count).toDF("member")
    groups_df = spark.range(group_count).selectExpr(
        "id AS trial", f"{row_count // 2} AS members"
    )
    candidate_dfs = []

    def match_parity(bucketed_rows_df, bucketed_groups_df):
        candidate_dfs.append(bucketed_rows_df.join(bucketed_groups_df, "lot"))
        return candidate_dfs[-1].filter("member % 2 = trial % 2")

    sampled_df = sample_overlapping_groups(
        rows_df, "member", groups_df, "trial", "members", match_parity, 5, seed
    )
    return collect_sorted_tuples(sampled_df, "trial", "member"), sum(
        pairs_df.count() for pairs_df in candidate_dfs
    )


@pytest.mark.parametrize("row_count", [2_000, 500_000])
def test_candidates_per_group_are_bounded_regardless_of_table_size(spark, row_count):
    sampled_rows, candidate_count = sample_by_parity(spark, row_count, 100)
    assert len(set(sampled_rows)) == 500 and all(
        trial % 2 == member % 2 for trial, member in sampled_rows
    )
    assert candidate_count < 100 * 170


def test_bucketed_sampling_covers_all_rows_without_id_range_bias(spark):
    sampled_rows, _ = sample_by_parity(spark, 400, 4000)
    assert len({member for _, member in sampled_rows}) == 400
    assert all(
        4300 < count < 5700
        for count in Counter(member // 100 for _, member in sampled_rows).values()
    )
    assert sampled_rows != sample_by_parity(spark, 400, 4000, seed=1)[0]


def test_filter_sets_without_equality_prune_candidates_by_age_or_race(
    spark, monkeypatch
):
    voters = [
        (age, race)
        for age in (None, -3, 0, 29, 30, 39, 40, 110, 999)
        for race in (None, "B", "W")
    ]
    null_facet_exprs = (
        f"string(NULL) AS {facet}" for facet in filter_sets.EQUALITY_FACETS
    )
    facets_df = create_df(
        spark, voters, "age int, race_ethnicity_code string"
    ).selectExpr("*", *null_facet_exprs)
    # Each case is (filter set, number of matching voters, number of candidate voters evaluated).
    cases = [
        ({}, 27, 27),
        ({"age__gte": 30, "age__lte": 35}, 3, 6),
        ({"age__gte": 500}, 3, 6),
        ({"age__lte": -1}, 3, 9),
        ({"age__gte": 40, "race_ethnicity_code__in": ["W"]}, 3, 9),
        ({"race_ethnicity_code__in": ["B", "B", None, "X"]}, 9, 9),
    ]
    filter_sets_df = create_df(
        spark,
        [(n, json.dumps(case[0])) for n, case in enumerate(cases)],
        "n int, qs_filters string",
    )

    def count_pairs() -> list[int]:
        return [
            count
            for _, count in collect_sorted_tuples(
                filter_sets.match_filter_sets(facets_df, filter_sets_df)
                .groupBy("n")
                .count()
            )
        ]

    assert count_pairs() == [match_count for _, match_count, _ in cases]
    monkeypatch.setattr(
        filter_sets,
        "fan_out",
        lambda rows, table, key, condition: rows.join(table, key),
    )
    assert count_pairs() == [candidate_count for _, _, candidate_count in cases]
