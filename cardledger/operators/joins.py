"""Skew-resistant joins.

Dimension tables can also grow large, so a side is broadcast only if its estimated size is below
`spark.sql.autoBroadcastJoinThreshold`; otherwise, hot keys are salted. AQE skew join handling alone is
not enough, because it skips joins where one side was just aggregated, as is the case for most lookups.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.operators.sizes import (
    estimate_size_bytes,
    can_broadcast,
    get_shuffle_partitions,
)
from cardledger.sinks.scratch import materialize

# Target number of rows per salt bucket for a hot key.
ROWS_PER_SALT = 20_000
# Target maximum number of right-side rows per key and salt bucket in a many-to-many join.
PARTNERS_PER_SALT = 100
# Fraction of rows sampled to detect hot keys.
SAMPLE_FRACTION = 0.002
# Caps the number of salted keys, while ensuring any unsalted key has under half of an average task's rows.
HOT_KEYS_PER_PARTITION = 2
# Inputs smaller than this skip skew detection.
NEGLIGIBLE_BYTES = 512 * 1024

_ROW_ID = "_row_id"
_RIGHT_ID = "_partner_id"
_SALT = "_salt"
_RIGHT_SALT = "_partner_salt"
_UPDATE = "_update"


def skew_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    row_id: str | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table that has few rows per key.

    Equivalent to `df.join(lookup_df, keys, how)` for a left, inner, semi or anti join. Unless the lookup table
    can be broadcast or `df` is tiny, the join keys are eagerly sampled and counted. Hot keys, including null,
    are then salted across several tasks, and their lookup rows are replicated for each salt.

    Args:
        row_id: a column that identifies rows, hashed to salt them evenly. If omitted, rows are salted
            by their input partition ID, which also spreads out duplicate rows.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if can_broadcast(lookup_df) or estimate_size_bytes(df) < NEGLIGIBLE_BYTES:
        return df.join(lookup_df, list(keys), how)
    hot_keys = _detect_hot_keys(
        df.select(*keys).sample(SAMPLE_FRACTION, seed=0),
        ROWS_PER_SALT * SAMPLE_FRACTION,
    )
    if not hot_keys:
        return df.join(lookup_df, list(keys), how)
    num_salts = _salt_count(keys, hot_keys)
    return (
        _spread(df, _SALT, num_salts, row_id)
        .join(_replicate_per_salt(lookup_df, _SALT, num_salts), [*keys, _SALT], how)
        .drop(_SALT)
    )


def skew_many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    row_id: str | None = None,
    right_id: str | None = None,
) -> DataFrame:
    """Inner join two DataFrames whose keys may be skewed on either or both sides.

    Hot keys on the right are salted into buckets, which reduces the join to a `skew_lookup_join` on key and salt.
    The output can be far larger than the input, so rows are distributed by ID; a side without an ID column
    is materialized with a generated one.
    """
    hot_keys = _detect_hot_keys(right.select(*keys), PARTNERS_PER_SALT)
    if not hot_keys:
        return skew_lookup_join(left, right, keys, "inner", row_id)
    if row_id is None:
        left = _with_materialized_id(left, _ROW_ID)
        row_id = _ROW_ID
    if right_id is None:
        right = _with_materialized_id(right, _RIGHT_ID)
        right_id = _RIGHT_ID
    if can_broadcast(right):
        joined_df = left.repartition(get_shuffle_partitions(left), row_id).join(
            right, list(keys)
        )
    else:
        num_salts = _salt_count(keys, hot_keys)
        salted_right = _spread(right, _RIGHT_SALT, num_salts, right_id)
        joined_df = skew_lookup_join(
            _replicate_per_salt(left, _RIGHT_SALT, num_salts),
            salted_right,
            [*keys, _RIGHT_SALT],
            "inner",
            row_id,
        )
    return joined_df.drop(_RIGHT_SALT, _ROW_ID, _RIGHT_ID)


def update_from(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update target rows with the values of the source row that matches on `keys`.

    The source must be unique on `keys`. Source nulls overwrite target values; unmatched rows are unchanged.
    """
    update_columns = [column for column in source.columns if column not in keys]
    update = F.col(_UPDATE)
    joined_df = skew_lookup_join(
        target, source.select(*keys, F.struct(*update_columns).alias(_UPDATE)), keys
    )
    assignments = {
        column: F.when(update.isNull(), F.col(column)).otherwise(update[column])
        for column in update_columns
    }
    return joined_df.withColumns(assignments).select(target.columns)


def not_in(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of `left` whose key is not in `right`, using a null-aware anti join.

    As with SQL's NOT IN, any null key in `right` makes the result empty. Rows of `left` with a null key
    are always dropped. Spark's own NOT IN broadcasts the right side regardless of its size.
    """
    right_keys = right.select(key).distinct()
    unmatched_df = skew_lookup_join(
        left.filter(F.col(key).isNotNull()), right_keys, [key], "left_anti"
    )
    null_key_count = right.filter(F.col(key).isNull()).agg(F.count("*")).scalar()
    return unmatched_df.filter(null_key_count == 0)


def _detect_hot_keys(keys_df: DataFrame, rows_per_salt: float) -> dict[int, int]:
    """Map each hot key's hash to its number of salt buckets, in descending order of row count."""
    num_partitions = get_shuffle_partitions(keys_df)
    key_counts = (
        keys_df.groupBy(F.xxhash64(*keys_df.columns))
        .count()
        .filter(F.col("count") > rows_per_salt)
    )
    top_keys = key_counts.orderBy(F.desc("count")).take(
        HOT_KEYS_PER_PARTITION * num_partitions
    )
    return {
        key_hash: min(math.ceil(count / rows_per_salt), 4 * num_partitions)
        for key_hash, count in top_keys
    }


def _with_materialized_id(df: DataFrame, name: str) -> DataFrame:
    """Add a unique ID column and materialize the result so the IDs are stable across task retries."""
    return materialize(
        df.withColumn(name, F.monotonically_increasing_id()), "identified-rows"
    )


def _salt_count(keys: Sequence[str], hot: dict[int, int]) -> Column:
    key_hash = F.xxhash64(*keys)
    salt_counts = F.map_from_arrays(F.lit(list(hot)), F.lit(list(hot.values())))
    return F.when(key_hash.isin(list(hot)), salt_counts[key_hash]).otherwise(1)


def _spread(
    df: DataFrame, salt_col: str, num_salts: Column, row_id: str | None
) -> DataFrame:
    # Unlike a random salt, both options give a row the same salt when its task is retried.
    salt_source = F.xxhash64(row_id) if row_id else F.spark_partition_id()
    return df.withColumn(salt_col, F.pmod(salt_source, num_salts).cast("int"))


def _replicate_per_salt(df: DataFrame, salt_col: str, num_salts: Column) -> DataFrame:
    return df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1)))
