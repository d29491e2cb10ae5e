"""Tests that every prefix of a source mix is proportional to the source weights."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapledger.llm.mixing import (
    interleave_sources,
    mix_sources,
    count_surplus_by_source,
    compute_temperature_weights,
)
from snapledger.llm.pfair import SourceShares, split_slot_ranges, build_pfair_schedule
from snapledger.llm.queries import source_mix
from tests.support.tables import (
    collect_dicts,
    create_df,
    read_rows,
    collect_sorted_tuples,
)


def corpus(spark, **sizes: int):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return create_df(spark, list(enumerate(sources)), "doc_id bigint, source string")


def assert_proportional(sequence: list, weights: dict) -> None:
    counts = Counter()
    total_weight = sum(weights.values())
    for num_slots, source in enumerate(sequence, start=1):
        counts[source] += 1
        assert all(
            abs(counts[name] - Fraction(weight * num_slots, total_weight)) < 1
            for name, weight in weights.items()
        )


def slot_sources(mix_df) -> list[str]:
    slots = collect_sorted_tuples(
        mix_df.filter("slot IS NOT NULL").select("slot", "source").distinct()
    )
    assert [slot for slot, _ in slots] == list(range(len(slots)))
    return [source for _, source in slots]


def scheduled_sources(weights: list[int], num_slots: int) -> list[int]:
    return [block.source for _, block in SourceShares(weights).served(range(num_slots))]


def reference_schedule(
    weights: list[int], num_slots: int
) -> list[tuple[int, int, int]]:
    """Return (slot, source, block) for each slot by scanning all sources for the released block with the earliest deadline."""
    periods = [Fraction(sum(weights), weight) for weight in weights]
    block_counts = [0] * len(weights)
    schedule = []
    for slot in range(num_slots):
        released = [
            source
            for source, period in enumerate(periods)
            if math.floor(block_counts[source] * period) <= slot
        ]
        selected = min(
            released,
            key=lambda source: math.ceil((block_counts[source] + 1) * periods[source]),
        )
        schedule.append((slot, selected, block_counts[selected]))
        block_counts[selected] += 1
    return schedule


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=12))
def test_absolute_lag_stays_below_one_block(weights):
    assert_proportional(
        scheduled_sources(weights, 2 * sum(weights)), dict(enumerate(weights))
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(
    st.lists(st.integers(1, 9) | st.integers(1, 400), min_size=1, max_size=12),
    st.integers(0, 300),
    st.integers(1, 60),
)
def test_concatenated_slot_ranges_match_sequential_schedule(
    weights, num_slots, num_ranges
):
    shares, backlog, schedule = SourceShares(weights), [], []
    for slot_range in split_slot_ranges(num_slots, num_ranges):
        schedule += [
            (slot, block.source, block.number)
            for slot, block in shares.served(slot_range, backlog)
        ]
        backlog = shares.left_waiting(
            slot_range, backlog, shares.least_backlogs(slot_range)
        )
    assert schedule == reference_schedule(weights, num_slots)


def test_distributed_schedule_matches_sequential_for_weights_beyond_64_bits(spark):
    weights = [10**30 + 1, 3 * 10**29, 7 * 10**28 + 3, 10**28, 1]
    schedule_df = build_pfair_schedule(
        spark, {str(source): weight for source, weight in enumerate(weights)}, 501
    )
    assert collect_sorted_tuples(
        schedule_df, "slot", "int(source)", "block"
    ) == reference_schedule(weights, 501)


def test_long_schedule_is_proportional_and_includes_every_block(spark):
    weights = {"web": 400_009, "books": 150_001, "code": 70_003, "letters": 3}
    num_slots = sum(weights.values())
    sources = (
        build_pfair_schedule(spark, weights, num_slots)
        .toArrow()
        .sort_by("slot")["source"]
        .to_numpy()
    )
    assert Counter(sources) == weights
    for name, weight in weights.items():
        assert (
            np.abs(
                np.cumsum(sources == name) * num_slots
                - weight * np.arange(1, num_slots + 1)
            ).max()
            < num_slots
        )


def test_high_weight_source_respects_release_times():
    assert scheduled_sources([4, 1, 1, 1, 1], 8) == [0, 1, 0, 2, 0, 3, 0, 4]


def test_weights_are_normalized_to_integer_ratios():
    assert SourceShares([0.5, 0.3, 0.2]).parts == [5, 3, 2] and SourceShares(
        [40, 60]
    ).parts == [2, 3]
    assert SourceShares([1, 1e-12]).parts == [10**12, 1]


def test_mix_ends_when_first_source_is_exhausted(spark):
    docs_df = corpus(spark, web=900, books=60, code=100)
    weights = {"web": 5, "books": 3, "code": 2}
    mix_df = mix_sources(docs_df, weights, block_rows=4)
    assert_proportional(slot_sources(mix_df), weights)
    assert Counter(slot_sources(mix_df)) == {"web": 26, "books": 15, "code": 10}
    assert mix_df.count() == 1060 and collect_sorted_tuples(
        mix_df.dropna(), "position"
    ) == [(position,) for position in range(204)]
    assert mix_df.filter("slot < release OR slot >= deadline").isEmpty()
    assert collect_sorted_tuples(
        mix_sources(docs_df.repartition(7), weights, block_rows=4)
    ) == collect_sorted_tuples(mix_df)
    assert collect_sorted_tuples(
        mix_sources(docs_df, weights, block_rows=4, seed=1)
    ) != collect_sorted_tuples(mix_df)


def test_small_source_is_repeated_across_epochs(spark):
    mix_df = mix_sources(
        corpus(spark, web=100, books=6), {"web": 1, "books": 1}, epochs=3, block_rows=2
    )
    assert slot_sources(mix_df) == ["books", "web"] * 9
    assert collect_sorted_tuples(
        mix_df.groupBy("source", "doc_id").count().drop("doc_id").distinct()
    ) == [("books", 3), ("web", 1)]


def test_edge_case_rows_get_well_defined_positions(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (2, None),
        (3, ""),
        (4, "unweighted"),
        (5, "zero"),
    ]
    colliding_df = create_df(spark, rows, "doc_id bigint, source string")
    colliding_df = colliding_df.selectExpr("*", "'x' AS SLOT", "7 AS ticket", "8 `a.b`")
    mix_df = mix_sources(
        colliding_df, {"a": 1, "": 1, "zero": 0, "absent": 5}, slots=99, block_rows=1
    )
    assert mix_df.columns[:5] == ["doc_id", "source", "slot", "ticket", "a.b"]
    expected_positions = [
        ("", 0),
        ("", 2),
        ("a", 1),
        ("a", 3),
        ("a", 5),
        ("unweighted", None),
        ("zero", None),
    ]
    assert (
        collect_sorted_tuples(
            mix_df.filter("ticket = 7"), "coalesce(source, '')", "position"
        )
        == expected_positions
    )


def test_handles_empty_inputs_and_rejects_negative_weights(spark):
    assert mix_sources(corpus(spark), {"a": 1}).isEmpty()
    assert collect_sorted_tuples(mix_sources(corpus(spark, a=1), {}), "position") == [
        (None,)
    ]
    with pytest.raises(ValueError):
        mix_sources(corpus(spark, a=1), {"a": -1})


def test_mix_without_weights_includes_every_row_of_skewed_sources(spark):
    mix_df = mix_sources(corpus(spark, web=901, books=17, code=40, news=1))
    assert (
        mix_df.dropna().select("position").distinct().count() == 959
        and mix_df.filter("is_surplus").isEmpty()
    )
    assert_proportional(
        slot_sources(mix_df), {"web": 113, "books": 3, "code": 5, "news": 1}
    )


def test_reports_surplus_by_source_for_explicit_weights(spark, data_dir):
    sizes = Counter(row["source"] for row in read_rows(data_dir, "documents"))
    weights = dict.fromkeys(sizes, 1) | dict(zip(sorted(sizes), (4, 2)))
    mix_df = source_mix(spark, data_dir, weights)
    assert_proportional(slot_sources(mix_df), weights)
    scheduled_counts = Counter(
        source for (source,) in collect_sorted_tuples(mix_df.dropna(), "source")
    )
    assert collect_sorted_tuples(count_surplus_by_source(mix_df)) == sorted(
        (name, scheduled_counts[name], n - scheduled_counts[name])
        for name, n in sizes.items()
    )


def test_default_mix_uses_non_uniform_weights_and_includes_every_document(
    spark, data_dir
):
    rows = read_rows(data_dir, "documents")
    char_counts = Counter()
    for row in rows:
        char_counts[row["source"]] += max(row["n_chars"], 1)
    mix_df = source_mix(spark, data_dir)
    assert mix_df.dropna().select("position").distinct().count() == len(rows)
    assert (
        mix_df.filter("slot < release OR slot >= deadline").isEmpty()
        and len(set(char_counts.values())) > 1
    )
    assert_proportional(
        slot_sources(mix_df.filter("NOT is_surplus")),
        {name: Fraction(n**0.5) for name, n in char_counts.items()},
    )


def test_temperature_weights_treat_missing_size_as_one(spark):
    df = create_df(
        spark, [("a", 8), ("a", None), (None, -5)], "source string, size int"
    )
    assert compute_temperature_weights(df, "size") == {"a": 3, "": 1}


def test_interleave_returns_full_rows_in_mix_order(strained):
    docs_df = corpus(strained, a=400, b=24).selectExpr(
        "*", "'x' AS position", "'y' AS key"
    )
    interleaved_df = interleave_sources(docs_df, {"a": 2, "b": 1})
    assert interleaved_df.columns == docs_df.columns
    assert (
        "".join(row["source"] for row in collect_dicts(interleaved_df))
        == ("a" * 16 + "b" * 8) * 3 + "a" * 16
    )
    assert collect_sorted_tuples(interleave_sources(docs_df)) == collect_sorted_tuples(
        docs_df
    )
