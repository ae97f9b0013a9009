"""Build SCD Type 2 version histories from ordered records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.operators.slices import SLICE_COLUMN, RangeSlicer


def build_bounded_version_history(
    records: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Collapse each key's consecutive records with equal `tracked_columns` (null-safe) into one version.

    Returns the keys, a 1-based `version_no`, `valid_from` (the version's first `sequence_col` value),
    `valid_to` (the next version's `valid_from`, or null), `record_count` and the tracked columns.

    All records of a key go to one window partition, so use this only when their number is bounded, e.g.
    one per day. Records with the same key and sequence value must be duplicates, and are counted once.
    """
    # The hash only speeds up the sort, by letting most keys be compared on their sort prefix alone.
    key_window = Window.partitionBy("_hash", *keys).orderBy(sequence_col)
    tracked_values = F.struct(*tracked_columns)
    flagged = records.withColumn("_hash", F.xxhash64(*keys)).withColumns(
        {
            "_starts": ~tracked_values.eqNullSafe(
                F.lag(tracked_values).over(key_window)
            ),
            "_ends_series": F.lead(sequence_col).over(key_window).isNull(),
            "_record_no": F.dense_rank().over(key_window).cast("bigint"),
        }
    )
    # Keep each key's last record as well as the version starts; it determines the last version's record count.
    is_version_start = F.col("_starts")
    record_no = F.col("_record_no")
    next_start = F.lead(
        F.when(is_version_start, record_no).otherwise(record_no + 1)
    ).over(key_window)
    versions = flagged.filter(is_version_start | F.col("_ends_series")).select(
        *keys,
        F.row_number().over(key_window).cast("bigint").alias("version_no"),
        F.col(sequence_col).alias("valid_from"),
        F.lead(F.when(is_version_start, F.col(sequence_col)))
        .over(key_window)
        .alias("valid_to"),
        F.coalesce(next_start - record_no, F.lit(1)).alias("record_count"),
        *tracked_columns,
        is_version_start,
    )
    return versions.filter(is_version_start).drop("_starts")


def build_version_history(
    records: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    tracked_columns: Sequence[str],
    slice_rows: int | None = None,
) -> DataFrame:
    """Like `build_bounded_version_history`, but for keys with any number of records.

    Hot keys are split into slices and versions are built within each slice. Versions that span a slice
    boundary are then merged, and all versions are renumbered.
    """
    records = records.select(*keys, sequence_col, *tracked_columns)
    slicer = RangeSlicer(records, keys, [sequence_col], slice_rows)
    if slicer.has_long_ties:
        # Duplicates cannot be split across slices, so with this many, deduplicating is worth the extra shuffle.
        records = records.distinct()
    versions = build_bounded_version_history(
        slicer.with_slices(records),
        [SLICE_COLUMN, *keys],
        sequence_col,
        tracked_columns,
    )
    if not slicer.has_cuts:
        return versions.drop(SLICE_COLUMN)

    corrections = _compute_boundary_corrections(
        slicer.in_cut_groups(versions), keys, tracked_columns
    )
    is_continuation = (F.col("version_no") == 1) & F.col("_first_continues").eqNullSafe(
        True
    )
    merged_count = F.when(F.col("valid_to").isNull(), F.col("_last_count"))
    return (
        slicer.join_per_slice(versions, corrections)
        .filter(~is_continuation)
        .select(
            *keys,
            (F.col("version_no") + F.coalesce("_versions_before", F.lit(0))).alias(
                "version_no"
            ),
            "valid_from",
            F.coalesce("valid_to", "_last_valid_to").alias("valid_to"),
            F.coalesce(merged_count, "record_count").alias("record_count"),
            *tracked_columns,
        )
    )


def _compute_boundary_corrections(
    versions: DataFrame, keys: Sequence[str], tracked_columns: Sequence[str]
) -> DataFrame:
    """Compute per-slice corrections from the first and last version in each of a key's slices."""
    is_first = F.col("version_no") == 1
    is_last = F.col("valid_to").isNull()
    boundary_versions = versions.filter(is_first | is_last)

    key_window = Window.partitionBy(*keys).orderBy("valid_from")
    tracked_values = F.struct(*tracked_columns)
    boundary_versions = boundary_versions.withColumns(
        {
            "continues": is_first
            & tracked_values.eqNullSafe(F.lag(tracked_values).over(key_window)),
            "ends_at": F.coalesce("valid_to", F.lead("valid_from").over(key_window)),
        }
    )
    version_increment = (
        F.when(F.col("continues"), 0)
        .when(is_first, 1)
        .otherwise(F.col("version_no") - 1)
    )
    boundary_versions = boundary_versions.withColumn(
        "true_no", F.sum(version_increment).over(key_window)
    )

    version_window = Window.partitionBy(*keys, "true_no")
    boundary_versions = boundary_versions.withColumns(
        {
            "true_count": F.sum("record_count").over(version_window),
            "true_end": F.max_by("ends_at", "valid_from").over(version_window),
        }
    )
    return boundary_versions.groupBy(*keys, SLICE_COLUMN).agg(
        F.bool_or("continues").alias("_first_continues"),
        F.max(F.col("true_no") - F.col("version_no")).alias("_versions_before"),
        F.max_by("true_count", "version_no").alias("_last_count"),
        F.max_by("true_end", "version_no").alias("_last_valid_to"),
    )
