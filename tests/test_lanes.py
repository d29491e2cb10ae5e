"""Tests that skew handling for hot keys produces the same results as the regular execution path."""

from collections import Counter
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from snapledger.operators import scans
from snapledger.operators.joins import (
    join_lookup,
    fan_out,
    prefilter_by_batch_keys,
    anti_join_batch,
)
from snapledger.operators.lanes import HotLane, split_by_skew, add_row_numbers
from snapledger.operators.sizes import is_broadcastable
from tests.support.tables import create_df, get_physical_plan, collect_sorted_tuples

SCHEMA = "key string, turn int, value int"


@pytest.fixture(scope="module")
def rows():
    rng = Random(5)
    keys = ["hot"] * 150 + [None] * 60 + [f"cold{i % 40}" for i in range(200)]
    sort_keys = rng.sample(range(10_000), len(keys))
    return [
        (key, sort_key, rng.randrange(99) if rng.random() < 0.05 else None)
        for key, sort_key in zip(keys, sort_keys)
    ]


def expected_scans(rows):
    for _, group in groupby(
        sorted(rows, key=lambda row: (row[0] or "", row[1])), key=lambda row: row[0]
    ):
        group = list(group)
        for index, row in enumerate(group):
            preceding_values = [
                value for *_, value in group[:index] if value is not None
            ]
            frame_values = preceding_values + [row[2]] * (row[2] is not None)
            next_sort_key = group[index + 1][1] if index + 1 < len(group) else None
            min_max = min(frame_values, default=None), max(frame_values, default=None)
            yield *row, index + 1, sum(frame_values), *min_max, (
                frame_values or [None]
            )[-1], (preceding_values or [None])[-1], next_sort_key


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_scans_match_sequential_reference(request, session, rows):
    df = create_df(request.getfixturevalue(session), rows, SCHEMA)
    result_df = split_by_skew(df, "key").scan(
        df,
        ["turn"],
        place=scans.position(),
        total=scans.running_sum(expr("nvl(value, 0)")),
        least=scans.running_min("value"),
        greatest=scans.running_max("value"),
        latest=scans.latest("value"),
        previous=scans.previous("value"),
        following=scans.lead_value("turn"),
    )
    assert collect_sorted_tuples(result_df) == list(expected_scans(rows))


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_totals_adds_per_key_aggregate_to_every_row(request, session, rows):
    df = create_df(request.getfixturevalue(session), rows, SCHEMA)
    key_counts = Counter(key for key, *_ in rows)
    result_df = split_by_skew(df, "key").totals(df, size=F.count("*"))
    assert set(collect_sorted_tuples(result_df)) == {
        (*row, key_counts[row[0]]) for row in rows
    }


def test_only_skewed_keys_are_routed_to_hot_lane(strained, rows):
    df = create_df(strained, rows, SCHEMA)
    regular_lane, hot_lane = split_by_skew(df, "key").lanes
    assert isinstance(hot_lane, HotLane)
    assert collect_sorted_tuples(hot_lane.rows(df).select("key").distinct()) == [
        (None,),
        ("hot",),
    ]
    assert regular_lane.rows(df).count() == 200


def test_default_threshold_flags_only_keys_exceeding_partition_size(spark):
    df = spark.range(1_500_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 9 = 1 THEN -2 ELSE id END AS key"
    )
    _, hot_lane = split_by_skew(df, "key").lanes
    assert collect_sorted_tuples(hot_lane.rows(df).distinct()) == [(-1,)]


def test_hot_key_is_split_into_small_slices(strained):
    df = strained.range(3000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id AS turn")
    _, hot_lane = split_by_skew(df, "key").lanes
    slices_df = strained.read.parquet(
        *hot_lane.scan(hot_lane.rows(df), ["turn"], place=scans.position()).inputFiles()
    )
    assert (
        max(
            count
            for _, count in collect_sorted_tuples(slices_df.groupBy("_slice").count())
        )
        < 50
    )


def test_row_numbers_are_global_across_slices(strained):
    numbered_df = add_row_numbers(
        strained.range(200).selectExpr("-id AS value"), ["value"], "place"
    )
    assert collect_sorted_tuples(numbered_df) == [
        (row_number - 200, row_number) for row_number in range(1, 201)
    ]


def test_lookup_table_is_broadcast_only_within_size_limit(spark, strained):
    assert is_broadcastable(spark.range(100))
    assert not is_broadcastable(spark.range(1_000_000))
    no_auto_broadcast = strained.newSession()
    no_auto_broadcast.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookup(no_auto_broadcast.range(9), no_auto_broadcast.range(100), "id")
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        join_lookup(
            no_auto_broadcast.range(9), no_auto_broadcast.range(1_000_000), "id"
        )
    )


def test_salted_join_emits_each_matching_pair_once(strained):
    left_df = strained.range(90).selectExpr("id % 2 AS key", "id")
    right_df = strained.range(6).selectExpr("id % 2 AS key", "id AS partner")
    joined_df = fan_out(left_df, right_df, "key", expr("partner < id"))
    assert collect_sorted_tuples(joined_df, "id", "partner") == [
        (i, p) for i in range(90) for p in range(6) if p < i and (i - p) % 2 == 0
    ]


def test_prefilter_prunes_stored_rows_without_dropping_batch_keys(spark):
    stored_df = spark.range(100_000).selectExpr("id % 50000 AS key")
    batch_df = spark.range(7, 27).toDF("key")
    retained_keys = [
        key
        for (key,) in collect_sorted_tuples(
            prefilter_by_batch_keys(stored_df, batch_df, "key")
        )
    ]
    assert len(retained_keys) < 50 and all(
        retained_keys.count(key) == 2 for key in range(7, 27)
    )
    assert prefilter_by_batch_keys(stored_df, stored_df, "key") is stored_df


def test_anti_join_removes_exactly_the_batch_keys(spark):
    stored_df = spark.range(400_000).toDF("key")
    batch_df = spark.range(0, 400_000, 40).toDF("key")
    assert (
        prefilter_by_batch_keys(stored_df, batch_df, "key").count() > batch_df.count()
    ), "some other keys must share a bucket"
    assert collect_sorted_tuples(
        anti_join_batch(stored_df, batch_df, "key"),
        "count(*)",
        "count_if(key % 40 = 0)",
    ) == [(390_000, 0)]
