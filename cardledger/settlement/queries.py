"""Built-in queries on reports and their ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardledger.defaults import PERIOD, RUN_DATE
from cardledger.functions.periods import Period
from cardledger.plans.reports import live_reports
from cardledger.settlement import balances, coverage
from cardledger.settlement.calculation import DefaultFees, compute_settlements
from cardledger.settlement.packages import export_report_packages
from cardledger.sinks.scratch import materialize, new_scratch_path
from cardledger.sources.catalog import scratch_database
from cardledger.sources.warehouse import Tables, Warehouse, read_table, read_tables


def client_settlement_calculation(
    spark: SparkSession,
    data_dir: Tables,
    period: Period = PERIOD,
    fees: DefaultFees = DefaultFees(),
) -> DataFrame:
    """Compute each live report's reissues, fees, adjustments, share and amount owed for the period."""
    warehouse = Warehouse.of(spark, data_dir)
    return compute_settlements(
        live_reports(warehouse.table("report_defs")), warehouse, period, fees
    )


def client_report_export(
    spark: SparkSession,
    data_dir: Tables,
    run_date: date = RUN_DATE,
    report_id: str | None = None,
) -> DataFrame:
    """Settle reports that have no summary, write one package per report, and return the package manifest."""
    warehouse = Warehouse.with_scratch_store(spark, data_dir)
    return export_report_packages(
        warehouse, new_scratch_path(spark, "packages"), run_date, report_id
    ).drop("folder")


def latest_ledger_entries(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return each report's latest ledger entries by transaction date, including ties."""
    return balances.get_closing_entries(read_table(spark, data_dir, "ledger"))


def carry_forward_history(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return the negative ledger balance carried forward into each report month."""
    return balances.build_carried_balance_history(
        *read_tables(spark, data_dir, "report_month", "ledger")
    )


def negative_balance_rollover(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Compute each report's monthly payouts, assuming losses are carried forward until offset."""
    return balances.compute_rollover_payouts(
        read_table(spark, data_dir, "report_month")
    )


def report_client_pairs(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Explode each summary's client ids and names into rows, paired by position."""
    return coverage.explode_client_pairs(read_table(spark, data_dir, "report_month"))


def report_overlap_groups(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return groups of live reports connected by common clients, directly or transitively."""
    return coverage.find_overlap_groups(read_table(spark, data_dir, "report_defs"))


def external_report_owners(
    spark: SparkSession,
    data_dir: Tables,
    database: str | None = None,
    period: Period = PERIOD,
) -> DataFrame:
    """Return report freshness per company, reading `report_defs` and `companies` from an external database.

    If `database` is not given, both tables are loaded from `data_dir` into a temporary database for the query.
    """
    report_month = read_table(spark, data_dir, "report_month")
    if database:
        return coverage.report_owners(report_month, database, period)
    tables = {
        name: read_table(spark, data_dir, name) for name in ("report_defs", "companies")
    }
    with scratch_database(spark, tables) as database:
        return materialize(
            coverage.report_owners(report_month, database, period), "report-owners"
        )


def client_share_coverage(
    spark: SparkSession, data_dir: Tables, period: Period = PERIOD
) -> DataFrame:
    """Compute how much of each client's breakage is allocated to companies across all live reports."""
    return coverage.compute_share_coverage(
        *read_tables(spark, data_dir, "report_defs", "program_month"), period
    )
