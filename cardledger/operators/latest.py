"""Latest-record selection and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions.nulls import all_not_null
from cardledger.operators.joins import skew_lookup_join
from cardledger.operators.slices import (
    SLICE_OFFSET_COLUMN,
    CUMULATIVE_FRAME,
    RangeSlicer,
)

_RANK = "_rank"
_ENTRY = "_entry"
_BEST = "_best"
_IS_PROBE = "_is_probe"
_SPREAD = "_spread"


def get_latest_records(
    history: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, as ranked by the `order` columns descending.

    Spark keeps only each task's top row per key before the shuffle, so hot keys add no extra cost.
    """
    latest_first_window = Window.partitionBy(*keys).orderBy(
        [F.desc(column) for column in order]
    )
    return (
        history.withColumn(_RANK, F.row_number().over(latest_first_window))
        .filter(F.col(_RANK) == 1)
        .drop(_RANK)
    )


def get_latest_records_with_ties(
    history: DataFrame, keys: Sequence[str], time_col: str, row_id: str
) -> DataFrame:
    """Return all rows at each key's latest `time_col`, with `ties` (their count) and `last_id` (their max id).

    Ties are aggregated and joined back, so this scales to any number of tied rows.
    """
    tie_counts = history.groupBy(*keys, time_col).agg(
        F.count("*").alias("ties"), F.max(row_id).alias("last_id")
    )
    return skew_lookup_join(
        history,
        get_latest_records(tie_counts, keys, [time_col]),
        [*keys, time_col],
        "inner",
        row_id,
    )


def as_of_join(
    probes: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order: Sequence[str],
    slice_rows: int | None = None,
) -> DataFrame:
    """Join each probe row to its key's history row at or before `time_col` that is greatest in `order`.

    The remaining history columns are added, and are null when there is no match. Null keys and times
    never match. Both sides are unioned into one timeline per key and resolved with a running maximum,
    which takes a single shuffle and avoids pairing each probe row with every earlier history row.
    """
    value_columns = [
        column for column in history.columns if column not in [*keys, time_col]
    ]
    sortable_record = F.struct(
        *order, *(column for column in value_columns if column not in order)
    )
    # The hashes act as a salt, so that many rows with the same timestamp can still be split across slices.
    history_rows = history.filter(all_not_null(*keys, time_col)).select(
        *keys,
        time_col,
        F.lit(False).alias(_IS_PROBE),
        F.xxhash64(*order).alias(_SPREAD),
        sortable_record.alias(_ENTRY)
    )
    probe_rows = probes.withColumns(
        {_IS_PROBE: F.lit(True), _SPREAD: F.xxhash64(*probes.columns)}
    )

    timeline_order = [time_col, _IS_PROBE, _SPREAD]
    slicer = RangeSlicer(
        probe_rows.unionByName(history_rows, allowMissingColumns=True),
        keys,
        timeline_order,
        slice_rows,
    )
    if slicer.has_long_ties:
        history_rows = history_rows.distinct()
    timeline = slicer.with_slices(probe_rows).unionByName(
        slicer.with_slices(history_rows), allowMissingColumns=True
    )
    joined = timeline.withColumn(
        _BEST, F.max(_ENTRY).over(slicer.window.rowsBetween(*CUMULATIVE_FRAME))
    ).filter(_IS_PROBE)
    if slicer.has_cuts:
        joined = slicer.join_per_slice(
            joined, slicer.across_slices(timeline, F.max, F.col(_ENTRY))
        )
        joined = joined.withColumn(_BEST, F.greatest(_BEST, SLICE_OFFSET_COLUMN))
    return joined.select(
        *probes.columns,
        *(F.col(_BEST)[column].alias(column) for column in value_columns)
    )
