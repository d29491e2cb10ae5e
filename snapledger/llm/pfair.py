"""Parallel Pfair scheduling of blocks from weighted sources (Baruah et al., 1996).

Block j (zero-based) of a source with share w is released at slot floor(j / w) and is due before slot
ceil((j + 1) / w). Each slot is assigned the released block with the earliest deadline. After any number t
of slots, each source's block count then differs from w t by less than one. Shares are exact ratios of
arbitrary-precision integers, so this bound holds for a mix of any length.

Each task schedules one *slot range*. The only state it needs from earlier ranges is which sources have a
block pending at its start. The number of pending blocks, the *backlog*, depends only on the releases. A
first pass therefore computes each range's minimum backlogs, which determine the blocks carried over to the next.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Collection, Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from snapledger.operators.arrow import flat_map
from snapledger.operators.sizes import get_task_count

# The driver collects one value per slot range and source, regardless of the length of the mix.
MAX_SLOT_RANGES = 512
_MAX_DEADLINE = 2**63 - 1


class Block(NamedTuple):
    """A block from one source. Blocks sort by scheduling priority: by deadline, with ties broken by source."""

    deadline: int
    source: int
    number: int
    release: int


class SourceShares:
    """Positive weights reduced to the smallest integer ``parts`` with the same ratios. Sources are identified by index."""

    def __init__(self, weights: Sequence[float]):
        exact_weights = [Fraction(str(weight)) for weight in weights]
        total = sum(exact_weights)
        self._period = math.lcm(
            *((weight / total).denominator for weight in exact_weights)
        )
        self.parts = [int(weight / total * self._period) for weight in exact_weights]

    def block(self, source: int, number: int) -> Block:
        """Return the given block of a source, with its release slot and deadline."""
        part = self.parts[source]
        return Block(
            -(-(number + 1) * self._period // part),
            source,
            number,
            number * self._period // part,
        )

    def _released_before(self, slot: int) -> list[int]:
        return [-(-slot * part // self._period) for part in self.parts]

    def _straddling(self, slot: int) -> list[Block]:
        """Return blocks released before ``slot`` but not yet due, sorted by release; at most one per source."""
        latest = (
            self.block(source, count - 1)
            for source, count in enumerate(self._released_before(slot))
        )
        return sorted(
            (block for block in latest if block.deadline > slot),
            key=lambda block: block.release,
        )

    def _releases(self, slot_range: range) -> Iterator[tuple[int, list[Block]]]:
        """Yield each slot with the blocks released at that slot."""
        first_blocks = (
            self.block(*block_key)
            for block_key in enumerate(self._released_before(slot_range.start))
        )
        release_queue = sorted((block.release, block) for block in first_blocks)
        for slot in slot_range:
            released = []
            while release_queue[0][0] == slot:
                released.append(release_queue[0][1])
                next_block = self.block(released[-1].source, released[-1].number + 1)
                heapq.heapreplace(release_queue, (next_block.release, next_block))
            yield slot, released

    def served(
        self, slot_range: range, pending: Collection[int] = ()
    ) -> Iterator[tuple[int, Block]]:
        """Yield each slot with its block, earliest deadline first, given the sources ``pending`` at the start."""
        pending = set(pending)
        ready_queue = sorted(
            block
            for block in self._straddling(slot_range.start)
            if block.source in pending
        )
        for slot, released in self._releases(slot_range):
            for block in released:
                heapq.heappush(ready_queue, block)
            yield slot, heapq.heappop(ready_queue)

    def least_backlogs(self, slot_range: range) -> list[int]:
        """For each block straddling the end of the range, return the minimum backlog in the range since its release."""
        backlog = sum(self._released_before(slot_range.start)) - slot_range.start
        last_slot_by_backlog = [-1] * len(self.parts)
        for slot, released in self._releases(slot_range):
            backlog += len(released) - 1
            last_slot_by_backlog[backlog] = slot
        running_max = list(accumulate(last_slot_by_backlog, max))
        return [
            bisect_left(running_max, max(block.release, slot_range.start))
            for block in self._straddling(slot_range.stop)
        ]

    def left_waiting(
        self, slot_range: range, pending: Collection[int], min_backlogs: Sequence[int]
    ) -> list[int]:
        """Return the sources still pending at the end of the range, without iterating over its slots.

        Blocks that straddle the end have later deadlines than all others. One of them is therefore scheduled
        only when the backlog drops below their count, and it is always the one with the earliest deadline.
        """
        pending, remaining = set(pending), []
        for block, backlog in zip(self._straddling(slot_range.stop), min_backlogs):
            if block.release >= slot_range.start or block.source in pending:
                heapq.heappush(remaining, block)
                if len(remaining) > backlog:
                    heapq.heappop(remaining)
        return [block.source for block in remaining]


def split_slot_ranges(num_slots: int, max_ranges: int) -> list[range]:
    """Split ``range(num_slots)`` into at most ``max_ranges`` non-empty ranges of similar length."""
    return [
        range(*bounds)
        for bounds in pairwise(
            sorted({num_slots * i // max_ranges for i in range(max_ranges + 1)})
        )
    ]


def build_pfair_schedule(
    spark: SparkSession, weights: Mapping[str, float], num_slots: int
) -> DataFrame:
    """Return one row per ``slot`` with its assigned ``source``, ``block``, ``release`` and ``deadline``.

    Weights must be positive. Deadline ties are broken by the order of sources in ``weights``. The result is
    empty if there are no sources. Deadlines are clamped to the maximum signed 64-bit integer.
    """
    names = list(weights)
    shares = SourceShares(list(weights.values()))
    slot_ranges = split_slot_ranges(
        num_slots if names else 0, min(get_task_count(spark), MAX_SLOT_RANGES)
    )
    range_ids = spark.range(0, len(slot_ranges), numPartitions=max(len(slot_ranges), 1))

    def summarize_range(range_id: int) -> list[tuple]:
        return [(range_id, shares.least_backlogs(slot_ranges[range_id]))]

    summaries = (
        flat_map(range_ids, ["id"], summarize_range, "id bigint, backlogs array<int>")
        .toArrow()
        .sort_by("id")
    )
    pending = [[]]
    for slot_range, backlogs in zip(slot_ranges, summaries["backlogs"]):
        pending.append(shares.left_waiting(slot_range, pending[-1], backlogs.as_py()))

    def schedule_range(range_id: int) -> Iterator[tuple]:
        for slot, block in shares.served(slot_ranges[range_id], pending[range_id]):
            yield slot, names[block.source], block.number, block.release, min(
                block.deadline, _MAX_DEADLINE
            )

    return flat_map(
        range_ids,
        ["id"],
        schedule_range,
        "slot bigint, source string, block bigint, release bigint, deadline bigint",
    )
