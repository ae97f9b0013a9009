"""Predefined queries on the profile feed. Any writes go to new scratch directories."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardledger.defaults import PERIOD
from cardledger.feed import estimates, profiles
from cardledger.feed.audit import audit_imports
from cardledger.feed.landing import LandingZone
from cardledger.sinks.scratch import new_scratch_path
from cardledger.sources.warehouse import Tables, read_table, read_tables


def feed_landing(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Land the full feed and return each stored record's work date, copy count and outcome."""
    zone = LandingZone(spark, new_scratch_path(spark, "landing"))
    zone.land(*read_tables(spark, data_dir, "feed_detail", "feed_header"))
    return zone.records().select("detail_id", "work_date", "copies", "outcome")


def profile_snapshot_merge(
    spark: SparkSession, data_dir: Tables, cutoff: date = PERIOD.start
) -> DataFrame:
    """Snapshot the profiles as of `cutoff`, upsert the remaining records and return each profile's merge action."""
    before_cutoff, remaining = profiles.split_at_cutoff(
        *read_tables(spark, data_dir, "feed_detail", "feed_header"), cutoff
    )
    path = new_scratch_path(spark, "profiles")
    profiles.merge_into_snapshot(spark, path, before_cutoff)
    return profiles.merge_into_snapshot(spark, path, remaining)


def profile_change_history(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return the version history of each card's registered name and address."""
    return profiles.build_profile_history(read_table(spark, data_dir, "feed_detail"))


def profile_at_expiry(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return each card's registered profile as of its expiration date."""
    return profiles.get_profiles_at_expiry(
        *read_tables(spark, data_dir, "cards", "feed_detail", "feed_header")
    )


def feed_import_audit(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Report whether each day's import is missing, duplicated or late, and how many of its rows are read."""
    return audit_imports(*read_tables(spark, data_dir, "feed_header", "feed_detail"))


def approx_cards_per_client(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Estimate the number of distinct cards per client in the feed."""
    return estimates.estimate_cards_per_client(
        read_table(spark, data_dir, "feed_detail")
    )


def approx_rolling_active_cards(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """For each feed day, estimate the number of distinct cards with a record in the last 30 days."""
    return estimates.estimate_rolling_active_cards(
        *read_tables(spark, data_dir, "feed_detail", "feed_header")
    )


def approx_hot_feed_keys(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Find hot client ids and proxy numbers: all with at least 0.4% of the feed's rows, none with under 0.2%."""
    feed_detail = read_table(spark, data_dir, "feed_detail")
    return estimates.find_frequent_values(
        feed_detail, ["client_id", "proxy_number"], min_share=0.003, tolerance=0.001
    )
