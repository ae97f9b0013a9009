"""Row numbers and running totals that scale to groups of any size, including the whole table.

Results match the standard window functions; see `cardledger.operators.slices` for the algorithm.
The input is scanned up to four times (only once with all columns), so materialize expensive inputs first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.operators.slices import (
    GROUP_TOTAL_COLUMN,
    SLICE_OFFSET_COLUMN,
    SLICE_COLUMN,
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    RangeSlicer,
)


def with_running_total(
    df: DataFrame,
    amount: Column,
    output_col: str,
    order: Sequence[str],
    group_keys: Sequence[str] = (),
    total: str | None = None,
    slice_rows: int | None = None,
) -> DataFrame:
    """Add `output_col`, the inclusive running total of a non-null `amount` within each group.

    Args:
        order: sort columns, ascending with nulls first. Only identical rows should tie.
        total: optional name of an additional column for the group total.
    """
    slicer = RangeSlicer(df, group_keys, order, slice_rows)
    sliced = slicer.with_slices(df)
    slice_sums = {
        output_col: F.sum(amount).over(slicer.window.rowsBetween(*CUMULATIVE_FRAME))
    }
    corrections = {
        output_col: F.col(output_col) + F.coalesce(SLICE_OFFSET_COLUMN, F.lit(0))
    }
    if total:
        slice_sums[total] = F.sum(amount).over(
            slicer.window.rowsBetween(*UNBOUNDED_FRAME)
        )
        corrections[total] = F.coalesce(GROUP_TOTAL_COLUMN, total)
    summed = sliced.withColumns(slice_sums)
    if slicer.has_cuts:
        summed = slicer.join_per_slice(
            summed, slicer.across_slices(sliced, F.sum, amount)
        ).withColumns(corrections)
    return summed.drop(SLICE_COLUMN, SLICE_OFFSET_COLUMN, GROUP_TOTAL_COLUMN)


def with_row_numbers(
    df: DataFrame,
    output_col: str,
    order: Sequence[str],
    group_keys: Sequence[str] = (),
    start: int = 1,
    slice_rows: int | None = None,
) -> DataFrame:
    """Add `output_col`, consecutive 64-bit row numbers from `start` within each group, sorted by `order`."""
    numbered = with_running_total(
        df, F.lit(1), output_col, order, group_keys, slice_rows=slice_rows
    )
    return numbered.withColumn(output_col, F.col(output_col) + (start - 1))
