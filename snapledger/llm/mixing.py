"""Interleave sources according to target proportions.

Each source is shuffled and split into blocks, and the mix is a sequence of slots holding one block each.
`snapledger.llm.pfair` assigns blocks to slots so that, in every prefix of the mix, each source deviates
from its target by less than one block. Rows are then joined to this schedule on source and block.
"""

import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    struct,
    xxhash64,
)

from snapledger.llm.frames import unpack_row, pack_row
from snapledger.llm.pfair import SourceShares, build_pfair_schedule
from snapledger.operators.joins import join_lookup
from snapledger.operators.lanes import MAX_SLICES
from snapledger.operators.scans import position, scan_sliced
from snapledger.operators.sizes import get_task_count
from snapledger.sources.scratch import stage

BLOCK_ROWS = 8
MAX_SOURCES = 10_000


def _source_key(source_column: str) -> Column:
    return coalesce(col(source_column).cast("string"), lit("")).alias("source")


def _aggregate_by_source(
    df: DataFrame, source_column: str, agg_expr: Column
) -> dict[str, float]:
    aggregates = (
        df.groupBy(_source_key(source_column)).agg(agg_expr).take(MAX_SOURCES + 1)
    )
    if len(aggregates) > MAX_SOURCES:
        raise ValueError(
            f"a mix can have at most {MAX_SOURCES} sources; group them first"
        )
    return dict(aggregates)


def count_blocks_by_source(
    df: DataFrame, source_column: str = "source", block_rows: int = BLOCK_ROWS
) -> dict[str, int]:
    """Return the number of blocks per source. Raises ValueError if there are more than `MAX_SOURCES` sources."""
    return _aggregate_by_source(df, source_column, ceil(F.count("*") / block_rows))


def compute_temperature_weights(
    df: DataFrame,
    size_column: str,
    exponent: float = 0.5,
    source_column: str = "source",
) -> dict[str, float]:
    """Raise each source's total size to ``exponent`` to upweight small sources. Row sizes are clamped to at least 1."""
    size = greatest(col(size_column).cast("bigint"), lit(1))
    return _aggregate_by_source(df, source_column, F.pow(F.sum(size), exponent))


def _schedule_available_blocks(
    sizes: DataFrame,
    weights: Mapping[str, float],
    supply: Mapping[str, int],
    slots: float | None,
) -> DataFrame:
    """Build the Pfair schedule for the block counts in ``supply``, limited to ``slots`` or, if None, to the first gap."""
    shares = SourceShares(list(weights.values()))
    block_counts = [supply[name] for name in weights]
    first_missing_deadline = min(
        (shares.block(*missing).deadline for missing in enumerate(block_counts)),
        default=0,
    )
    last_deadline = max(
        (
            shares.block(source, count - 1).deadline
            for source, count in enumerate(block_counts)
        ),
        default=0,
    )
    num_slots = first_missing_deadline if slots is None else min(slots, last_deadline)
    schedule = stage(build_pfair_schedule(sizes.sparkSession, weights, num_slots))
    gaps = schedule.join(sizes, "source").filter("block >= supply")
    first_gap = gaps.agg(coalesce(F.min("slot"), lit(num_slots))).first()[0]
    flagged = schedule.withColumn("is_surplus", col("slot") >= first_gap)
    return flagged.filter("NOT is_surplus") if slots is None else flagged


def mix_sources(
    df: DataFrame,
    weights: Mapping[str, float] | None = None,
    slots: float | None = None,
    epochs: int = 1,
    block_rows: int = BLOCK_ROWS,
    source_column: str = "source",
    id_column: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Assign each row a ``position`` in the mix, or null if it is excluded. Sort by that column to read the mix.

    Adds ``epoch`` and ``block`` and, for rows in the mix, ``release``, ``deadline``, ``slot`` and ``position``,
    all zero-based. ``is_surplus`` flags rows that are not scheduled before the first source is exhausted.
    Existing columns with these names are overwritten. A source's last block may be partial, which leaves a gap in
    the positions. A null source is treated as ``''``. Duplicate rows and rows with a null id each get their own
    position. Sources without a positive weight are excluded, weights of sources without rows are ignored, and
    empty input gives empty output. All columns are shuffled, so join large text columns afterwards.

    Args:
        weights: Target share of blocks per source; need not sum to 1. Defaults to each source's block count,
            so that every row is in the mix and none is surplus.
        slots: Length of the mix in blocks. By default the mix ends when the first source is exhausted. In a longer
            mix, exhausted sources leave their slots empty, and an infinite length schedules all surplus rows.
        epochs: Maximum number of passes over a source. A row appears once for each epoch that uses it.
        id_column: Column hashed with ``seed`` to order the rows within a source.
    """
    if min(block_rows, epochs) < 1 or (slots or 0) < 0:
        raise ValueError(
            "block_rows and epochs must be positive, and slots must not be negative"
        )
    if not all(0 <= weight < math.inf for weight in (weights or {}).values()):
        raise ValueError("weights must be finite and not negative")
    spark = df.sparkSession
    blocks = count_blocks_by_source(df, source_column, block_rows)
    weights = blocks if weights is None else weights
    supply = {source: count * epochs for source, count in blocks.items()}
    schema = pa.schema(
        {"source": pa.string(), "blocks": pa.int64(), "supply": pa.int64()}
    )
    # Safe to broadcast: at most MAX_SOURCES rows.
    sizes = broadcast(
        spark.createDataFrame(
            pa.table([[*blocks], [*blocks.values()], [*supply.values()]], schema)
        )
    )
    schedule = _schedule_available_blocks(
        sizes,
        {name: weights[name] for name in sorted(blocks) if weights.get(name, 0) > 0},
        supply,
        slots,
    )

    hashed = df.select(
        pack_row(),
        _source_key(source_column),
        xxhash64(lit(seed), id_column).alias("ticket"),
    )
    ranked = scan_sliced(
        hashed,
        ["source"],
        ["ticket"],
        {"number": position()},
        min(get_task_count(spark), MAX_SLICES),
    )
    with_epoch = ranked.join(sizes, "source").withColumn(
        "epoch", explode(sequence(lit(0), lit(epochs - 1)))
    )
    with_block = with_epoch.withColumn(
        "block", expr(f"epoch * blocks + (number - 1) div {block_rows}")
    )
    with_slot = with_block.join(schedule, ["source", "block"], "left").filter(
        "epoch = 0 OR slot IS NOT NULL"
    )
    with_position = with_slot.withColumn(
        "position", expr(f"slot * {block_rows} + (number - 1) % {block_rows}")
    )
    flagged = with_position.withColumn("is_surplus", expr("is_surplus IS NOT FALSE"))
    return unpack_row(
        flagged,
        "epoch",
        "block",
        "release",
        "deadline",
        "slot",
        "position",
        "is_surplus",
    )


def count_surplus_by_source(mix: DataFrame, source_column: str = "source") -> DataFrame:
    """Count the ``on_target`` and ``surplus`` rows for each ``source`` in a mix."""
    counts = expr("count_if(NOT is_surplus) AS on_target"), expr(
        "count_if(is_surplus) AS surplus"
    )
    return mix.groupBy(_source_key(source_column)).agg(*counts)


def interleave_sources(
    df: DataFrame,
    weights: Mapping[str, float] | None = None,
    source_column: str = "source",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return the input rows in mix order, excluding surplus rows; see `mix_sources`.

    Only ids and sources are ranked, so rows with the same id and source share a position. Partition ids are computed
    from the position, which avoids the extra sampling pass that a global sort would make over the text data.
    """
    keyed = df.select(
        struct(col(id_column).alias("id"), _source_key(source_column)).alias("key"),
        pack_row(),
    )
    mix = mix_sources(
        stage(keyed.select("key", "key.*").distinct()), weights, id_column="id"
    )
    positions = stage(mix.filter("NOT is_surplus").select("key", "position"))
    num_tasks = get_task_count(df.sparkSession)
    max_position = positions.selectExpr("coalesce(max(position), 0)").first()[0]
    partitioned = join_lookup(keyed, positions, "key").repartitionById(
        num_tasks, expr(f"int(position div {max_position // num_tasks + 1})")
    )
    return partitioned.sortWithinPartitions("position").select("row.*")
