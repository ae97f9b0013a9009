"""Parallel earliest-deadline-first (EDF) scheduling of one-slot blocks, with the same result as sequential EDF.

Time is partitioned into *ranges* (the `stretch` column), and blocks are partitioned by priority into *bands*.
The algorithm makes three passes:

1. Each range schedules the blocks released in it. A block that gets no slot even without the backlog from
   earlier ranges is deferred to the next one. A range then only has to serve its highest-priority eligible blocks.
2. Each block, in priority order, is therefore assigned to the first eligible range with free capacity. The
   capacity left by earlier bands depends only on their counts, so all bands can be assigned in parallel.
3. Each range schedules the blocks assigned to it.
"""

import heapq
import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.tasks import map_partitions
from cardledger.operators.ordering import with_row_numbers
from cardledger.operators.sizes import get_shuffle_partitions
from cardledger.sinks.scratch import materialize

LAST_SLOT = 2**63 - 1
# These control the size of tasks and of the table of counts per band and range. They do not affect the result.
MIN_BAND_BLOCKS = 200
MAX_BANDS = 512

# (priority, release, deadline, stream, turn)
Block = tuple[int, int, int, str, int]
_BLOCK_SCHEMA = (
    "priority bigint, release bigint, deadline bigint, stream string, turn bigint"
)
_BLOCK_COLUMNS = ["priority", "release", "deadline", "stream", "turn"]


def assign_slots(blocks: DataFrame) -> DataFrame:
    """Add `slot` to rows of `stream`, `turn`, `release` and `deadline`. Deadline ties are broken by `stream`."""
    blocks = materialize(blocks, "block-windows")
    num_blocks = blocks.count()
    band_size = max(
        math.ceil(num_blocks / min(4 * get_shuffle_partitions(blocks), MAX_BANDS)),
        MIN_BAND_BLOCKS,
    )
    starts = _compute_range_starts(blocks, num_blocks, band_size)
    stops = [*starts[1:], LAST_SLOT]

    def assign_release_range(rows: Iterator[Block]) -> Iterator[tuple]:
        return ((bisect_right(starts, block[1]) - 1, *block) for block in rows)

    def find_earliest_range(range_id: int, rows: Iterator[Block]) -> Iterator[tuple]:
        return (
            (range_id + (slot is None), *block)
            for slot, block in _schedule_blocks(rows, starts[range_id], stops[range_id])
        )

    ranked = with_row_numbers(
        blocks, "priority", ["deadline", "stream"], start=0, slice_rows=band_size
    ).select(_BLOCK_COLUMNS)
    released = map_partitions(
        ranked, assign_release_range, f"stretch int, {_BLOCK_SCHEMA}"
    )
    pending = _apply_per_group(
        released, "stretch", "release", find_earliest_range, "stretch int"
    )
    pending = materialize(
        pending.withColumn("band", F.expr(f"priority div {band_size}")),
        "waiting-blocks",
    )
    capacity_by_band = _free_slots_by_band(
        pending, [stop - start for start, stop in zip(starts, stops)]
    )

    def assign_first_fit(band: int, rows: Iterator[tuple]) -> Iterator[tuple]:
        capacity = list(capacity_by_band[band])
        available_ranges = [
            range_id for range_id, free_slots in enumerate(capacity) if free_slots
        ]
        for earliest_range, *block in rows:
            range_id = available_ranges[bisect_left(available_ranges, earliest_range)]
            capacity[range_id] -= 1
            if not capacity[range_id]:
                available_ranges.remove(range_id)
            yield range_id, *block

    def schedule_range(range_id: int, rows: Iterator[Block]) -> Iterator[tuple]:
        return (
            (slot, *block)
            for slot, block in _schedule_blocks(rows, starts[range_id], stops[range_id])
        )

    assigned = _apply_per_group(
        pending, "band", "priority", assign_first_fit, "stretch int"
    )
    return _apply_per_group(
        assigned, "stretch", "release", schedule_range, "slot bigint"
    ).drop("priority")


def _compute_range_starts(
    blocks: DataFrame, num_blocks: int, range_size: int
) -> list[int]:
    """Split time evenly over the slots of a gapless schedule, and at release quantiles, which may lie far beyond."""
    uniform_starts = range(0, max(num_blocks, 1), range_size)
    quantiles = F.percentile_approx(
        "release", [start / max(num_blocks, 1) for start in uniform_starts]
    )
    return sorted({*uniform_starts, *(blocks.agg(quantiles).first()[0] or ())})


def _schedule_blocks(
    blocks: Iterator[Block], slot: int, stop: int
) -> Iterator[tuple[int | None, Block]]:
    """Yield each block with its slot, or `None` if it gets none before `stop`. Input must be sorted by release."""
    ready_heap: list[Block] = []
    for block in blocks:
        while ready_heap and slot < block[1]:
            yield slot, heapq.heappop(ready_heap)
            slot += 1
        slot = max(slot, block[1])
        heapq.heappush(ready_heap, block)
        if len(ready_heap) > 2 * (stop - slot):
            # Evict blocks that cannot fit in the remaining slots to bound memory. A sorted list is still a valid heap.
            ready_heap.sort()
            yield from ((None, evicted) for evicted in ready_heap[stop - slot :])
            del ready_heap[stop - slot :]
    for next_slot, block in enumerate(sorted(ready_heap), start=slot):
        yield (next_slot if next_slot < stop else None), block


def _free_slots_by_band(
    pending: DataFrame, range_lengths: Sequence[int]
) -> dict[int, list[int]]:
    """Return, for each band, the number of free slots per range after all earlier bands are assigned."""
    counts = defaultdict(dict)
    for band, range_id, count in pending.groupBy("band", "stretch").count().collect():
        counts[band][range_id] = count
    capacity_by_band = {}
    capacity = list(range_lengths)
    for band in sorted(counts):
        capacity_by_band[band], backlog = list(capacity), 0
        for range_id, free_slots in enumerate(capacity_by_band[band]):
            backlog += counts[band].get(range_id, 0)
            capacity[range_id], backlog = max(free_slots - backlog, 0), max(
                backlog - free_slots, 0
            )
    return capacity_by_band


def _apply_per_group(
    df: DataFrame,
    group_col: str,
    order: str,
    func: Callable[[int, Iterator[tuple]], Iterable[tuple]],
    output_field: str,
) -> DataFrame:
    """Stream each group's non-key columns, sorted by `order`, through `func`, which yields `output_field` and a block."""

    def process_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group_rows in groupby(rows, itemgetter(0)):
            yield from func(key, (row[1:] for row in group_rows))

    partitioned = df.select(group_col, *df.drop(group_col).columns).repartition(
        get_shuffle_partitions(df), group_col
    )
    return map_partitions(
        partitioned.sortWithinPartitions(group_col, order),
        process_partition,
        f"{output_field}, {_BLOCK_SCHEMA}",
    )
