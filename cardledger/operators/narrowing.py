"""Prefilter large history tables to the rows a batch or month needs, before any shuffle."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Caps the broadcast Bloom filter's size. With 64-bit cells, the false positive rate is about 10% at 50 million keys.
FILTER_CELLS = 1 << 22
MAX_ID_RANGES = 64

_CELL = "_cell"
_BITS = "_bits"


def bloom_filter_by_keys(
    history: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the history rows whose key appears in `keys_df`, plus any Bloom filter false positives.

    Only the filter's non-empty cells are stored, so it is small for few keys and bounded for any number.
    """
    key_hash = F.xxhash64(*keys)
    cell_index = F.pmod(key_hash, F.lit(FILTER_CELLS))
    bit_mask = _bloom_bit_mask(key_hash, 40).bitwiseOR(_bloom_bit_mask(key_hash, 52))
    bloom_filter = keys_df.groupBy(cell_index.alias(_CELL)).agg(
        F.bit_or(bit_mask).alias(_BITS)
    )
    might_contain = (cell_index == F.col(_CELL)) & (
        F.col(_BITS).bitwiseAND(bit_mask) == bit_mask
    )
    return history.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def compute_id_ranges(df: DataFrame, serial_id: str) -> list[tuple[int, int]]:
    """Return at most `MAX_ID_RANGES` inclusive ranges that cover all ids in `df` and skip large gaps."""
    min_id, max_id = df.agg(F.min(serial_id), F.max(serial_id)).first()
    if min_id is None:
        return []
    bucket = F.shiftright(
        serial_id, ((max_id - min_id) // (MAX_ID_RANGES - 1)).bit_length()
    )
    return sorted(
        row[1:]
        for row in df.groupBy(bucket).agg(F.min(serial_id), F.max(serial_id)).collect()
    )


def find_candidate_duplicate_ids(
    batch: DataFrame, existing: DataFrame, serial_id: str
) -> DataFrame:
    """Return the existing ids that also appear in the batch, plus a few false positives.

    Serial ids increase in load order, so Parquet statistics prune the scan to the row groups that overlap
    the batch's id ranges. A resent old record adds only its own row group, not every later one.
    """
    in_id_ranges = reduce(
        or_,
        (
            F.col(serial_id).between(*bounds)
            for bounds in compute_id_ranges(batch, serial_id)
        ),
        F.lit(False),
    )
    return bloom_filter_by_keys(
        existing.select(serial_id).filter(in_id_ranges), batch, [serial_id]
    )


def _bloom_bit_mask(key_hash: Column, shift: int) -> Column:
    bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
