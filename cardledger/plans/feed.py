"""Shared transformations for the card processor's daily feed of profile records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.nulls import all_not_null
from cardledger.operators.joins import skew_lookup_join
from cardledger.operators.latest import get_latest_records
from cardledger.sources.schemas import PROFILE_COLUMNS

# Aliases that distinguish the registered profile's columns from the card's own after a join.
REGISTERED_PROFILE_COLUMNS = {column: f"reg_{column}" for column in PROFILE_COLUMNS}


def get_dated_imports(feed_header: DataFrame) -> DataFrame:
    """Return the `header_id` and `work_date` of every import with a non-null date."""
    work_date = F.col("work_of_date").cast("date").alias("work_date")
    return feed_header.filter(all_not_null("work_of_date")).select(
        "header_id", work_date
    )


def get_latest_daily_imports(feed_header: DataFrame) -> DataFrame:
    """Return the most recently loaded import for each `work_date`."""
    return (
        get_dated_imports(feed_header)
        .groupBy("work_date")
        .agg(F.max("header_id").alias("header_id"))
    )


def with_work_date(records: DataFrame, feed_header: DataFrame) -> DataFrame:
    """Add the `work_date` of each record's import; null if the import is missing or undated."""
    return skew_lookup_join(records, get_dated_imports(feed_header), ["header_id"])


def latest_profiles(
    records: DataFrame, columns: Sequence[str] = tuple(PROFILE_COLUMNS)
) -> DataFrame:
    """Return `detail_id` and `columns` from the latest record per `proxy_number`, including null values."""
    valid_records = records.select("proxy_number", "detail_id", *columns).filter(
        all_not_null("proxy_number")
    )
    return get_latest_records(valid_records, ["proxy_number"], ["detail_id"])


def registered_profiles(feed_detail: DataFrame) -> DataFrame:
    """Return the latest profile per `proxy_number`, with the profile columns prefixed by `reg_`."""
    return (
        latest_profiles(feed_detail)
        .drop("detail_id")
        .withColumnsRenamed(REGISTERED_PROFILE_COLUMNS)
    )


def with_registered_profile(cards: DataFrame, feed_detail: DataFrame) -> DataFrame:
    """Add each card's latest registered profile as `reg_` columns; null if it has no feed record."""
    return skew_lookup_join(
        cards, registered_profiles(feed_detail), ["proxy_number"], row_id="row_id"
    )
