"""Predefined streaming queries. Each ingests a table's files, writes to a new scratch folder and returns the result."""

from pyspark.sql import DataFrame, SparkSession

from cardledger.operators.sizes import estimate_size_bytes
from cardledger.sinks.scratch import new_scratch_path
from cardledger.sources.warehouse import Tables, Warehouse
from cardledger.streaming.base import StreamJob
from cardledger.streaming.cards import CardEnrichmentStream, ProgramTotalsStream
from cardledger.streaming.feed import (
    ClientDimensionStream,
    DailyCountsStream,
    LatestProfilesStream,
)
from cardledger.streaming.ledger import LedgerBalancesStream

BYTES_PER_PARTITION = 64 * 1024 * 1024


def stream_client_dimension(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return the client dimension, updated with every incoming feed record."""
    return _run_stream_to_completion(ClientDimensionStream, spark, data_dir)


def stream_latest_profiles(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return each card's latest registered name and address from the feed stream."""
    return _run_stream_to_completion(LatestProfilesStream, spark, data_dir)


def stream_feed_daily_counts(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Count the feed stream's distinct records per work day and client."""
    return _run_stream_to_completion(DailyCountsStream, spark, data_dir)


def stream_program_month_totals(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Aggregate the card stream into monthly totals per program."""
    return _run_stream_to_completion(ProgramTotalsStream, spark, data_dir)


def stream_card_enrichment(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Enrich each incoming card with its currency, order id and latest registered profile."""
    return _run_stream_to_completion(CardEnrichmentStream, spark, data_dir)


def stream_ledger_balances(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return each report's carried negative balance from the ledger stream."""
    return _run_stream_to_completion(LedgerBalancesStream, spark, data_dir)


def _run_stream_to_completion(
    job_cls: type[StreamJob], spark: SparkSession, data_dir: Tables
) -> DataFrame:
    warehouse = Warehouse.of(spark, data_dir)
    # Each partition opens its own state store, so size the partition count of a one-off run to its backlog.
    backlog_partitions = (
        estimate_size_bytes(warehouse.table(job_cls.SOURCE)) // BYTES_PER_PARTITION
    )
    partitions = max(backlog_partitions, spark.sparkContext.defaultParallelism)
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return job_cls(warehouse, new_scratch_path(spark, "stream")).catch_up(
        partitions=min(partitions, max_partitions)
    )
