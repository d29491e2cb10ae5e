"""Deterministic sampling. Results depend on the seed and the row ids, never on how the data is partitioned."""

import random
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    lit,
    log2,
    pmod,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from snapledger.operators.joins import join_lookup
from snapledger.operators.lanes import split_by_skew, add_row_numbers
from snapledger.operators.scans import position
from snapledger.sources.scratch import stage

# Below this many rows, each task keeps only its local top k before the shuffle.
_TOP_K_ROWS = 1000
# Oversampling margin: a hash bucket is expected to hold twice the sample size plus this many of a group's members.
SPARE_ROWS = 30
_RANDOM_KEY_BITS = 62


def _ticket(seed: int, *id_columns: str) -> Column:
    return xxhash64(lit(seed), *id_columns)


def take_first_rows(
    rows: DataFrame, order_by: Sequence[str], size: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``size`` rows, overall or for each ``per`` group, numbered from 1 in ``seq``."""
    if size >= _TOP_K_ROWS:
        return (
            split_by_skew(rows, *per)
            .scan(rows, order_by, seq=position())
            .filter(f"seq <= {size}")
        )
    candidates = rows if per else rows.orderBy(*order_by).limit(size)
    numbered = candidates.withColumn(
        "seq", row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    )
    return numbered.filter(f"seq <= {size}").withColumn("seq", expr("bigint(seq)"))


def sample_rows(
    rows: DataFrame, id_column: str, size: int, seed: int, per: Sequence[str] = ()
) -> DataFrame:
    """Sample ``size`` rows without replacement from each ``per`` group, or all rows if the group has fewer."""
    hashed = rows.withColumn("_ticket", _ticket(seed, *per, id_column))
    return take_first_rows(hashed, ["_ticket", id_column], size, per).drop("_ticket")


def _random_key(seed: int, column: str) -> Column:
    """Hash a column to random bits with a leading 1, so that prefixes of different lengths never collide."""
    return (
        shiftrightunsigned(
            xxhash64(lit(seed), lit(column), column), 64 - _RANDOM_KEY_BITS
        )
        + 2**_RANDOM_KEY_BITS
    )


def _random_key_prefix(number: Column, prefix_bits: Column | int) -> Column:
    return call_function("shiftright", number, lit(_RANDOM_KEY_BITS) - prefix_bits)


def sample_overlapping_groups(
    rows: DataFrame,
    id_column: str,
    groups: DataFrame,
    group_column: str,
    member_count_column: str,
    match: Callable[[DataFrame, DataFrame], DataFrame],
    size: int,
    seed: int,
) -> DataFrame:
    """Sample ``size`` rows from each of many possibly overlapping groups, without materializing large groups.

    Rows and groups get random keys, and each group samples the members whose keys share the longest prefix with its
    own. Rows with the same prefix form a hash bucket (the ``lot`` column). A group is therefore joined only to the
    smallest bucket expected to hold enough of its members, and falls back to all rows only in the extremely unlikely
    case that this bucket has too few.

    Args:
        member_count_column: The column of ``groups`` that holds each group's member count.
        match: Takes rows and groups, and joins each group to its members that have the same ``lot``.
    """
    row_key = _random_key(seed, id_column)
    group_key = _random_key(seed, group_column)

    def find_candidates(target_groups: DataFrame, prefix_bits: Column) -> DataFrame:
        target_groups = target_groups.withColumn(
            "lot", _random_key_prefix(group_key, prefix_bits)
        )
        # Safe to collect: there is at most one prefix length per bit of the key.
        prefix_lengths = target_groups.agg(collect_set(prefix_bits)).first()[0] or [0]
        bucketed = rows.withColumn(
            "lot",
            explode(
                array(
                    *(_random_key_prefix(row_key, length) for length in prefix_lengths)
                )
            ),
        )
        return match(
            join_lookup(
                bucketed, target_groups.select("lot").distinct(), "lot", "left_semi"
            ),
            target_groups,
        )

    bucket_bits = greatest(
        log2(col(member_count_column) / max(2 * size + SPARE_ROWS, 1)).cast("int"),
        lit(0),
    )
    candidates = stage(
        find_candidates(groups.filter(col(member_count_column) > 0), bucket_bits)
    )
    with_counts = groups.join(
        candidates.groupBy(group_column).agg(count("*").alias("_found")),
        group_column,
        "left",
    )
    underfilled = stage(
        with_counts.filter(
            f"coalesce(_found, 0) < least({member_count_column}, {size})"
        ).drop("_found")
    )
    if not underfilled.isEmpty():
        candidates = candidates.join(
            underfilled, group_column, "left_anti"
        ).unionByName(find_candidates(underfilled, lit(0)))
    with_distance = candidates.withColumn("_ticket", row_key.bitwiseXOR(group_key))
    return take_first_rows(
        with_distance, ["_ticket", id_column], size, [group_column]
    ).drop("_ticket", "lot")


def sample_bernoulli(
    rows: DataFrame, id_column: str, one_in: int, seed: int
) -> DataFrame:
    """Keep each row independently with probability ``1 / one_in``."""
    return rows.filter(pmod(_ticket(seed, id_column), lit(one_in)) == 0)


def sample_contiguous_block(
    rows: DataFrame, id_column: str, size: int, seed: int
) -> DataFrame:
    """Sample ``size`` consecutive rows in id order, beginning at a random ``start_offset``.

    Also adds ``seq`` and ``match_count``, the total number of input rows.
    """
    total = rows.count()
    offset = random.Random(seed).randint(0, max(total - size, 0))
    block = add_row_numbers(rows, [id_column], "_place").filter(
        f"_place - {offset} BETWEEN 1 AND {size}"
    )
    return block.selectExpr(
        f"_place - {offset} AS seq",
        f"{total}L AS match_count",
        f"{offset}L AS start_offset",
        *rows.columns,
    )
