"""Predefined data quality queries for the warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardledger.defaults import CLOSE_DATE, PERIOD
from cardledger.functions.periods import Period
from cardledger.plans.reports import join_summaries_to_owners
from cardledger.quality import integrity, reconciliation
from cardledger.quality.closing import close_month
from cardledger.quality.outliers import find_breakage_outliers
from cardledger.sinks.scratch import new_scratch_path
from cardledger.sources.warehouse import Tables, Warehouse, read_table, read_tables


def month_close_audit(
    spark: SparkSession, data_dir: Tables, run_date: date = CLOSE_DATE
) -> DataFrame:
    """Run a month-end close in a scratch store and return each review query's row count and affected amount."""
    return close_month(
        Warehouse.with_scratch_store(spark, data_dir),
        new_scratch_path(spark, "close"),
        run_date,
    ).summary


def dimension_conflicts(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return the clients whose dimension rows would duplicate report lines or have conflicting currencies or names."""
    return integrity.find_conflicting_clients(read_table(spark, data_dir, "client_dim"))


def orphan_references(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Count the rows in each table that the report's joins would drop because they have no parent row."""
    return integrity.count_warehouse_orphans(Warehouse.of(spark, data_dir))


def program_fact_gaps(
    spark: SparkSession, data_dir: Tables, period: Period = PERIOD
) -> DataFrame:
    """Return the ranges of months in which a listed program has no facts."""
    return integrity.find_fact_gaps(
        *read_tables(spark, data_dir, "client_dim", "program_month"), period
    )


def card_currency_mismatches(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Summarize the cards reported on another currency's sheet, by month and currency pair."""
    return integrity.summarize_currency_mismatches(
        *read_tables(spark, data_dir, "cards", "client_dim")
    )


def facts_to_cards_reconciliation(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return the program months whose stored facts do not match their card totals."""
    return reconciliation.reconcile_facts_to_cards(
        *read_tables(spark, data_dir, "program_month", "cards")
    )


def summaries_to_facts_reconciliation(
    spark: SparkSession, data_dir: Tables
) -> DataFrame:
    """Reconcile each report's monthly breakage against the facts of the clients it lists."""
    return reconciliation.reconcile_summaries_to_facts(
        *read_tables(spark, data_dir, "report_month", "program_month")
    )


def payables_to_payments_reconciliation(
    spark: SparkSession, data_dir: Tables
) -> DataFrame:
    """Reconcile the amounts booked in the payables file against the payments sheet."""
    tables = read_tables(spark, data_dir, "report_month", "report_defs", "companies")
    return reconciliation.reconcile_payables_to_payments(
        join_summaries_to_owners(*tables)
    )


def unbooked_summaries(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return the summaries, across all months, that the payables file omits or books incompletely, with the reason."""
    return reconciliation.find_unbooked_summaries(
        *read_tables(spark, data_dir, "report_month", "report_defs", "companies")
    )


def program_breakage_outliers(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return the months in which a program's breakage percentage is an outlier relative to its own median."""
    return find_breakage_outliers(read_table(spark, data_dir, "program_month"))
