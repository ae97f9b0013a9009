"""Predefined client dimension queries. Any writes go to a new scratch directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardledger.defaults import RUN_DATE
from cardledger.dimension.job import run_catch_up, run_daily_sync
from cardledger.dimension.sync import (
    imported_programs,
    build_name_history,
    find_pending_changes,
)
from cardledger.sinks.scratch import materialize
from cardledger.sources.warehouse import Tables, Warehouse, read_tables


def daily_client_sync(
    spark: SparkSession, data_dir: Tables, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the client dimension after inserting new programs and updating client names from one day's import."""
    return run_daily_sync(Warehouse.with_scratch_store(spark, data_dir), run_date)


def daily_client_sync_catch_up(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return the client dimension after backfilling the entire feed in date order."""
    return run_catch_up(Warehouse.with_scratch_store(spark, data_dir))


def daily_client_sync_preview(
    spark: SparkSession, data_dir: Tables, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the inserts and name updates that one day's import would apply to the dimension (dry run)."""
    feed_header, feed_detail, client_dim = read_tables(
        spark, data_dir, "feed_header", "feed_detail", "client_dim"
    )
    incoming_programs = materialize(
        imported_programs(feed_header, feed_detail, run_date, run_date),
        "imported-programs",
    )
    return find_pending_changes(client_dim, incoming_programs)


def client_name_history(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return the effective-dated history of client names, which the daily sync does not retain."""
    return build_name_history(
        *read_tables(spark, data_dir, "feed_header", "feed_detail")
    )
