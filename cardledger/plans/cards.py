"""Shared transformations for expired cards."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.money import money_sum
from cardledger.functions.text import prefix_before

# Sentinel values that the processor sends for missing data.
PLACEHOLDER_PROXY = "0000000000000"
PLACEHOLDER_CLIENT_KEY = "000000000"

# Rows that share this key are loads of the same physical card, provided that `is_identified` is true.
PHYSICAL_CARD_KEY = ["proxy_number", "expiration_date"]


def is_identified() -> Column:
    """Return whether a row has a valid physical card key. Never null."""
    has_valid_key = (F.col("proxy_number") != PLACEHOLDER_PROXY) & F.col(
        "expiration_date"
    ).isNotNull()
    return has_valid_key.eqNullSafe(True)


def is_unused() -> Column:
    """Return whether a funded card expired with nothing spent."""
    return (F.col("value_load") > 0) & (F.col("breakage") >= F.col("value_load"))


def order_id() -> Column:
    """Extract a card's order id from `address3`, where it is often followed by '_' and a batch suffix."""
    return prefix_before(F.col("address3"), "_")


def reloaded_cards(cards: DataFrame) -> DataFrame:
    """Return the physical cards with multiple rows, with `times_loaded` and `first_row_id`."""
    loads_by_card = cards.filter(is_identified()).groupBy(*PHYSICAL_CARD_KEY)
    load_counts = loads_by_card.agg(
        F.count("*").alias("times_loaded"), F.min("row_id").alias("first_row_id")
    )
    return load_counts.filter(F.col("times_loaded") > 1)


def aggregate_card_totals(
    cards: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate `total_cards`, `total_load`, `breakage` (nulls as 0) and any `extra_aggs` per key."""
    return cards.groupBy(*keys).agg(
        F.count("*").alias("total_cards"),
        money_sum("value_load").alias("total_load"),
        money_sum("breakage").alias("breakage"),
        *extra_aggs,
    )
