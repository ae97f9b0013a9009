"""Predefined breakage analytics queries."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.analytics import breakdowns, trends
from cardledger.analytics.name_search import aggregate_by_name_fragment
from cardledger.defaults import PERIOD
from cardledger.functions.periods import Period
from cardledger.sources.catalog import staged
from cardledger.sources.warehouse import Tables, read_table, read_tables

# Maps each table that is searchable by client name to its load amount column.
LOAD_COLUMNS = {"cards": "value_load", "program_month": "total_load"}


def order_breakage(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return card count, load and breakage per card order."""
    return breakdowns.aggregate_by_order(read_table(spark, data_dir, "cards"))


def breakage_subtotals(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return monthly totals per program, with subtotals per client and currency."""
    return breakdowns.compute_subtotals(
        *read_tables(spark, data_dir, "cards", "client_dim")
    )


def top_clients_by_breakage(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return the top ten clients by breakage for each month and currency."""
    return breakdowns.rank_top_clients(
        *read_tables(spark, data_dir, "cards", "client_dim")
    )


def breakage_by_issue_cohort(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return load and breakage by issue month and months to expiration."""
    return breakdowns.aggregate_by_issue_cohort(
        *read_tables(spark, data_dir, "cards", "client_dim")
    )


def breakage_by_registered_region(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return positive breakage by the cardholder's last known country and state."""
    return breakdowns.aggregate_by_region(
        *read_tables(spark, data_dir, "cards", "feed_detail", "client_dim")
    )


def approx_breakage_quantiles(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return the approximate median and upper percentiles of per-card breakage."""
    return breakdowns.estimate_breakage_quantiles(
        *read_tables(spark, data_dir, "cards", "client_dim")
    )


def program_report_history(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return each program's monthly and cumulative totals for all stored months."""
    return trends.build_program_history(read_table(spark, data_dir, "program_month"))


def breakage_period_comparison(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return each client's monthly breakage with month-over-month and year-over-year changes."""
    return trends.compare_periods(read_table(spark, data_dir, "program_month"))


def parameterized_period_totals(
    spark: SparkSession,
    data_dir: Tables,
    period: Period = PERIOD,
    fragments: Sequence[str] = ("Rewards", "'", "%", ""),
) -> DataFrame:
    """Return the period's row count and load per client name fragment, for both the card and fact tables."""

    def aggregate_table(table: str) -> DataFrame:
        fragment_totals = aggregate_by_name_fragment(
            spark, f"staged_{table}", LOAD_COLUMNS[table], period, fragments
        )
        return fragment_totals.select(F.lit(table).alias("table_name"), "*")

    with staged(
        spark,
        {
            f"staged_{table}": read_table(spark, data_dir, table)
            for table in LOAD_COLUMNS
        },
    ):
        return reduce(DataFrame.unionByName, map(aggregate_table, LOAD_COLUMNS))
