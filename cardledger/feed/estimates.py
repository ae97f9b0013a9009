"""Approximate feed statistics, computed with mergeable sketches to avoid shuffling every card number."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.money import coalesce_zero
from cardledger.functions.nulls import all_not_null
from cardledger.plans.feed import get_dated_imports

# HyperLogLog sketches of 2^14 registers have a standard error of 0.8%, and are near exact for small sets.
HLL_LG_CONFIG_K = 14
# Frequent-item sketches are merged in this many groups, so that no single task merges them all.
SKETCH_GROUPS = 256


def estimate_cards_per_client(feed_detail: DataFrame) -> DataFrame:
    """Return each client's exact row count (`feed_rows`) and approximate distinct card count (`approx_cards`)."""
    return (
        feed_detail.filter(all_not_null("client_id"))
        .groupBy("client_id")
        .agg(
            F.count("*").alias("feed_rows"),
            F.hll_sketch_estimate(_card_sketch()).alias("approx_cards"),
        )
    )


def estimate_rolling_active_cards(
    feed_detail: DataFrame, feed_header: DataFrame, window_days: int = 30
) -> DataFrame:
    """Return the exact row count and approximate distinct card count of the rolling window ending on each feed day.

    One sketch is built per import; only the sketches are replicated across the windows that contain them.
    """
    sketches = feed_detail.groupBy("header_id").agg(
        F.count("*").alias("rows"), _card_sketch().alias("sketch")
    )
    imports = get_dated_imports(feed_header).join(sketches, "header_id", "left")
    exploded = imports.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    )
    windows = exploded.groupBy(F.date_add("work_date", "age").alias("work_date")).agg(
        (F.min("age") == 0).alias("is_feed_day"),
        coalesce_zero(F.sum("rows")).alias("window_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_cards"),
    )
    return windows.filter("is_feed_day").drop("is_feed_day")


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float, tolerance: float
) -> DataFrame:
    """Return the non-null values estimated, in a single pass, to occur in at least `min_share` of all rows.

    The output columns are `key_name`, `key_value` and `approx_rows`. The error in `approx_rows` is at most
    `tolerance` times the total row count.
    """
    # A sketch tracking m items has an error below 3/m of its rows; an item outside its top k has under 1/k of them.
    top_k = math.ceil(2 / tolerance)
    max_items_tracked = 3 * top_k

    def top_values(column: str) -> Column:
        top = F.call_function(
            "approx_top_k",
            F.col(column).cast("string"),
            F.lit(top_k),
            F.lit(max_items_tracked),
        )
        return F.struct(F.lit(column).alias("key_name"), top.alias("top"))

    sketches = F.array(*map(top_values, columns))
    groups = df.withColumn("_group", F.spark_partition_id() % SKETCH_GROUPS).groupBy(
        "_group"
    )
    values = (
        groups.agg(sketches.alias("sketches"))
        .select(F.inline("sketches"))
        .select("key_name", F.inline("top"))
    )
    estimates = values.groupBy("key_name", F.col("item").alias("key_value")).agg(
        F.sum("count").alias("approx_rows")
    )
    threshold = df.agg(F.count("*") * min_share).scalar()
    return estimates.filter(
        all_not_null("key_value") & (F.col("approx_rows") >= threshold)
    )


def _card_sketch() -> Column:
    # Hash the values first: the sketch ignores empty strings, which are valid values here.
    proxy = F.col("proxy_number")
    return F.hll_sketch_agg(
        F.when(proxy.isNotNull(), F.xxhash64(proxy)), HLL_LG_CONFIG_K
    )
