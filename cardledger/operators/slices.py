"""Range-partition large ordered groups into task-sized slices.

A window function sends each group to a single task, which fails under skew, e.g. when most cards share
one currency or the group is the whole table. Large groups are therefore split at sampled boundary keys.
The window runs within each slice, and a table with one row per slice supplies the cross-slice aggregates.

Boundaries are collected up front and embedded as literals, so a row's slice depends only on its values
and is deterministic across task retries. Boundaries affect load balancing, never the result.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

SLICE_COLUMN = "_slice"
SLICE_OFFSET_COLUMN = "_before_slice"
GROUP_TOTAL_COLUMN = "_all_slices"

CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

MIN_SLICE_ROWS = 10_000
MAX_SLICE_ROWS = 2_000_000
SLICES_PER_CORE = 8
# Caps the size of the sample, the boundary list and every per-slice table. Past this limit, slices grow instead.
MAX_BOUNDARIES = 30_000
SAMPLES_PER_SLICE = 20

_KEY = "_key"
# Lower bound of the first slice, as JSON: the key whose columns are all null.
_LOWEST_KEY = "{}"
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


class RangeSlicer:
    """Split a DataFrame's large groups into ordered slices. The constructor eagerly counts and samples rows.

    Args:
        order: sort columns within a group, ascending with nulls first. Tied rows stay in the same slice.
        slice_rows: target rows per slice; by default derived from the row count and cluster parallelism.

    Attributes:
        window: the ordered window over a single slice, for use on the output of `with_slices`.
    """

    def __init__(
        self,
        df: DataFrame,
        group_keys: Sequence[str],
        order: Sequence[str],
        slice_rows: int | None = None,
    ) -> None:
        # Lead with a hash: Spark's sort is fastest when the first key's 8-byte prefix differs, and card numbers share it.
        self.window = Window.partitionBy(
            F.xxhash64(SLICE_COLUMN, *group_keys), SLICE_COLUMN, *group_keys
        ).orderBy(*order)
        self._group = list(group_keys)
        self._key = F.struct(*group_keys, *order)
        keys_df = df.select(self._key.alias(_KEY))
        row_count = df.count()
        slice_rows = max(
            slice_rows or _default_slice_rows(df, row_count),
            math.ceil(row_count / MAX_BOUNDARIES),
        )
        self._cuts, self._cut_groups = (
            self._sample_cuts(keys_df, slice_rows)
            if row_count > 2 * slice_rows
            else ([], [])
        )
        self._cuts_type = ArrayType(keys_df.schema[_KEY].dataType)

    @property
    def has_cuts(self) -> bool:
        """Whether any group is split into multiple slices."""
        return bool(self._cuts)

    @property
    def has_long_ties(self) -> bool:
        """Whether any sort key has roughly enough tied rows to fill a whole slice."""
        return len(set(self._cuts)) < len(self._cuts)

    def with_slices(self, df: DataFrame) -> DataFrame:
        """Add `SLICE_COLUMN`, which increases with a group's sort order and is constant in an unsplit group.

        Use `in_cut_groups` instead of filtering on this column, or the optimizer will inline the chained projections.
        """
        lower_bounds = [_LOWEST_KEY, *self._cuts]
        df = df.withColumns({_KEY: self._key, SLICE_COLUMN: F.lit(0)})
        # Binary search that stays within codegen: each projection resolves one more bit of the slice number.
        for bit in reversed(range(len(lower_bounds).bit_length())):
            pivots = F.lit(f"[{','.join(lower_bounds[2**bit - 1 :: 2 ** (bit + 1)])}]")
            pivot = F.get(
                F.from_json(pivots, self._cuts_type, _JSON_OPTIONS), F.col(SLICE_COLUMN)
            )
            df = df.withColumn(
                SLICE_COLUMN,
                2 * F.col(SLICE_COLUMN) + F.when(pivot <= F.col(_KEY), 1).otherwise(0),
            )
        return df.drop(_KEY)

    def in_cut_groups(self, df: DataFrame) -> DataFrame:
        """Filter to the groups that are split into multiple slices."""
        return df.filter(
            _group_hash([F.col(column) for column in self._group]).isin(
                set(self._cut_groups)
            )
        )

    def across_slices(
        self, sliced: DataFrame, agg_func: Callable[[Column], Column], value: Column
    ) -> DataFrame:
        """For each slice of a split group, compute a sum or max over the preceding slices and the whole group.

        Returns the group keys, `SLICE_COLUMN`, `SLICE_OFFSET_COLUMN` and `GROUP_TOTAL_COLUMN`.
        """
        slice_aggregates = (
            self.in_cut_groups(sliced)
            .groupBy(*self._group, SLICE_COLUMN)
            .agg(agg_func(value).alias("_own"))
        )
        group_window = Window.partitionBy(*self._group).orderBy(SLICE_COLUMN)
        return slice_aggregates.select(
            *self._group,
            SLICE_COLUMN,
            agg_func(F.col("_own"))
            .over(group_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias(SLICE_OFFSET_COLUMN),
            agg_func(F.col("_own"))
            .over(group_window.rowsBetween(*UNBOUNDED_FRAME))
            .alias(GROUP_TOTAL_COLUMN),
        )

    def join_per_slice(self, df: DataFrame, per_slice: DataFrame) -> DataFrame:
        """Left join a table with one row per split group and `SLICE_COLUMN`; unmatched rows get nulls."""
        join_keys = [*self._group, SLICE_COLUMN]
        lookup = per_slice.withColumn(_KEY, F.struct(*join_keys)).drop(*join_keys)
        # Split groups have at most two slices per boundary, so MAX_BOUNDARIES caps the broadcast size.
        return (
            df.withColumn(_KEY, F.struct(*join_keys))
            .join(F.broadcast(lookup), _KEY, "left")
            .drop(_KEY)
        )

    def _sample_cuts(
        self, keys_df: DataFrame, slice_rows: int
    ) -> tuple[list[str], list[int]]:
        """Sample evenly spaced boundary keys within large groups. Return them as JSON, with their group hashes."""
        stride = min(SAMPLES_PER_SLICE, slice_rows)

        def hash_group(key: Column) -> Column:
            return _group_hash([key[column] for column in self._group])

        def is_boundary(key: Column, index: Column) -> Column:
            group_spans_stride = hash_group(
                F.get("sample", index - stride)
            ) == hash_group(key)
            return (index > 0) & (index % stride == 0) & group_spans_stride

        sample = keys_df.sample(stride / slice_rows, seed=0).agg(
            F.sort_array(F.collect_list(_KEY)).alias("sample")
        )
        boundaries = sample.select(F.filter("sample", is_boundary).alias("cuts"))
        boundaries_json = F.transform("cuts", lambda key: F.to_json(key, _JSON_OPTIONS))
        return tuple(
            boundaries.select(boundaries_json, F.transform("cuts", hash_group)).first()
        )


def _default_slice_rows(df: DataFrame, row_count: int) -> int:
    num_slices = SLICES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    return min(max(row_count // num_slices, MIN_SLICE_ROWS), MAX_SLICE_ROWS)


def _group_hash(columns: Sequence[Column]) -> Column:
    return F.xxhash64(*columns) if columns else F.lit(0)
