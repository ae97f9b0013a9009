"""Array expressions that use only Spark built-in functions and run in near-linear time in the array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `body`.

    A named column does not guarantee this: the optimizer may inline its expression into a filter, or into a
    lambda, where it would be re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return the integers in [0, `count`), or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def array_sum(values: Column, data_type: str = "bigint") -> Column:
    """Sum an array, returning 0 if it is empty. The array must not contain nulls."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with `combine`, in O(log n) passes."""

    def scan_step(acc: Column, offset: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < offset, x).otherwise(combine(acc[i - offset], x)),
        )

    def scan(arr: Column) -> Column:
        steps = index_range(F.ceil(F.log2(F.size(arr) + 1)).cast("int"))
        return F.aggregate(
            F.transform(steps, lambda step: F.pow(2, step).cast("int")), arr, scan_step
        )

    return let(values, scan)


def value_counts(values: Column) -> Column:
    """Return a map from each distinct value in an array to its count. The array must not contain nulls."""

    def count_runs(sorted_values: Column) -> Column:
        def build_count_map(starts: Column) -> Column:
            ends = F.transform(
                starts,
                lambda _, i: F.coalesce(F.get(starts, i + 1), F.size(sorted_values)),
            )
            lengths = F.zip_with(starts, ends, lambda start, end: end - start)
            return F.map_from_arrays(
                F.transform(starts, lambda start: sorted_values[start]), lengths
            )

        run_starts = F.filter(
            index_range(F.size(sorted_values)),
            lambda i: ~sorted_values[i].eqNullSafe(F.get(sorted_values, i - 1)),
        )
        return let(run_starts, build_count_map)

    return let(F.sort_array(values), count_runs)


def merge_overlapping_spans(spans: Column) -> Column:
    """Sort structs whose first fields are `start` and `end` (exclusive), and merge those that overlap.

    A merged span takes its remaining fields from the first span in its group.
    """

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        def merge_groups(group_starts: Column) -> Column:
            def last_index(group: Column) -> Column:
                return (
                    F.coalesce(F.get(group_starts, group + 1), F.size(sorted_spans)) - 1
                )

            return F.transform(
                group_starts,
                lambda i, group: sorted_spans[i].withField(
                    "end", max_ends[last_index(group)]
                ),
            )

        def is_group_start(i: Column) -> Column:
            return F.coalesce(
                sorted_spans[i]["start"] >= F.get(max_ends, i - 1), F.lit(True)
            )

        return let(
            F.filter(index_range(F.size(sorted_spans)), is_group_start), merge_groups
        )

    return let(
        F.sort_array(spans),
        lambda sorted_spans: let(
            running(sorted_spans["end"], F.greatest),
            lambda max_ends: merge(sorted_spans, max_ends),
        ),
    )
