"""Predefined queries for the monthly report and its steps. All writes go to new scratch folders."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.defaults import PERIOD, REPORT_TIMESTAMP, RUN_DATE
from cardledger.functions.periods import Period, filter_by_period, with_report_calendar
from cardledger.monthly import (
    card_sheets,
    facts,
    payables,
    programs,
    statements,
    summaries,
)
from cardledger.monthly.environment import Environment
from cardledger.monthly.job import ReportOptions, run_monthly_report
from cardledger.plans.programs import with_currency
from cardledger.plans.reports import join_summaries_to_owners
from cardledger.sinks.scratch import materialize, new_scratch_path
from cardledger.sources.schemas import PROGRAM_MONTH_KEY, REPORT_MONTH_KEY
from cardledger.sources.warehouse import Tables, Warehouse, read_table, read_tables


def monthly_breakage_report(
    spark: SparkSession, data_dir: Tables, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the full monthly job and return the row count and control total of each output."""
    warehouse = Warehouse.with_scratch_store(spark, data_dir)
    options = ReportOptions(clock=REPORT_TIMESTAMP)
    return run_monthly_report(
        warehouse, new_scratch_path(spark, "report"), run_date, options=options
    ).contents


def program_facts_backfill(
    spark: SparkSession, data_dir: Tables, period: Period = PERIOD
) -> DataFrame:
    """Backfill the period and return all its facts, each with its `origin`: 'stored', 'fetched' or 'zero'."""
    warehouse = Warehouse.with_scratch_store(spark, data_dir)
    stored_facts = filter_by_period(
        warehouse.stored_copy("program_month").read(), period
    ).withColumn("origin", F.lit("stored"))
    return stored_facts.unionByName(
        facts.fill_facts(warehouse, period, clock=REPORT_TIMESTAMP)
    )


def report_summaries_backfill(
    spark: SparkSession, data_dir: Tables, period: Period = PERIOD
) -> DataFrame:
    """Backfill summaries for active reports that have none for the period, and return the new rows."""
    new_summaries = summaries.fill_summaries(
        Warehouse.with_scratch_store(spark, data_dir), period
    )
    return new_summaries.select(
        *REPORT_MONTH_KEY, "currency", "total_cards", "total_load", "total_breakage"
    )


def late_card_restatement(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Restate the monthly facts for late-arriving cards, and return every fact with its `merge_action`."""
    restated_facts = facts.restate_facts(
        Warehouse.with_scratch_store(spark, data_dir), REPORT_TIMESTAMP
    )
    return restated_facts.select(
        *PROGRAM_MONTH_KEY, *facts.MEASURE_COLUMNS, "merge_action"
    )


def program_totals_to_date(
    spark: SparkSession, data_dir: Tables, period: Period = PERIOD
) -> DataFrame:
    """Return each program's to-date totals in both `SAME_MONTHS` and `CHRONOLOGICAL` mode."""
    return programs.compute_totals_to_date_by_mode(
        read_table(spark, data_dir, "program_month"), period
    )


def program_sheet(
    spark: SparkSession, data_dir: Tables, period: Period = PERIOD
) -> DataFrame:
    """Write and return the sheet of card counts, load and breakage per program, with per-currency totals."""
    report = programs.build_program_report(
        *read_tables(spark, data_dir, "program_month", "client_dim"), period
    )
    sheet = programs.build_program_sheet_rows(report)
    programs.write_program_sheet(sheet, new_scratch_path(spark, "program-sheet"))
    return sheet


def client_statement(
    spark: SparkSession, data_dir: Tables, period: Period = PERIOD
) -> DataFrame:
    """Return each active report's revenue-share statement, with the debt carried forward from the ledger."""
    ledger = read_table(spark, data_dir, "ledger")
    return statements.statements(
        _load_period_summaries(spark, data_dir, period), ledger, period
    )


def client_statement_sheet(
    spark: SparkSession, data_dir: Tables, period: Period = PERIOD
) -> DataFrame:
    """Write and return the statement sheet, with per-currency totals."""
    sheet = statements.build_statement_sheet_rows(
        client_statement(spark, data_dir, period)
    )
    statements.write_statement_sheet(sheet, new_scratch_path(spark, "statement-sheet"))
    return sheet


def payments_sheet(
    spark: SparkSession, data_dir: Tables, period: Period = PERIOD
) -> DataFrame:
    """Write and return the sheet of payments due, with remittance instructions."""
    payments = materialize(
        payables.get_payments_due(_load_period_summaries(spark, data_dir, period)),
        "payments",
    )
    payables.write_payments_sheet(payments, new_scratch_path(spark, "payments-sheet"))
    return payments


def payables_export(
    spark: SparkSession, data_dir: Tables, period: Period = PERIOD
) -> DataFrame:
    """Write the period's accounts-payable import file, and return its invoices and credit memos."""
    documents = materialize(
        payables.build_payable_documents(
            _load_period_summaries(spark, data_dir, period)
        ),
        "payables",
    )
    payables.export_payables(
        documents, new_scratch_path(spark, "payables"), Environment.TEST
    )
    return documents.drop("month_year")


def payables_history(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Write an import file for every stored month, and return all their documents."""
    output_folder = new_scratch_path(spark, "payables")
    return payables.export_payables_history(
        Warehouse.of(spark, data_dir), output_folder, Environment.TEST
    )


def card_detail_export(
    spark: SparkSession,
    data_dir: Tables,
    period: Period = PERIOD,
    page_size: int = card_sheets.PAGE_SIZE,
    leave_out: Collection[str] = (),
) -> DataFrame:
    """Write the period's paginated card sheets, and return each card with its sheet name and line number."""
    tables = read_tables(spark, data_dir, "cards", "client_dim", "feed_detail")
    card_rows = materialize(
        card_sheets.build_card_sheet_rows(*tables, period, page_size), "card-rows"
    )
    card_sheets.export_card_sheets(
        card_rows, new_scratch_path(spark, "card-sheets"), leave_out
    )
    return card_sheets.with_line_numbers(card_rows).drop(*leave_out)


def card_page_numbers(
    spark: SparkSession, data_dir: Tables, page_size: int = 100
) -> DataFrame:
    """Return each card's page number within its month and currency."""
    cards = with_currency(
        *read_tables(spark, data_dir, "cards", "client_dim"), "row_id"
    )
    return card_sheets.paginate(
        materialize(cards.select("row_id", "month_year", "currency"), "cards"),
        page_size,
    )


def report_card_lines(
    spark: SparkSession, data_dir: Tables, period: Period = PERIOD
) -> DataFrame:
    """Write and return the card-level line items for each active report's statement."""
    line_items = card_sheets.report_lines(
        *read_tables(spark, data_dir, "report_defs", "cards"), period
    )
    return card_sheets.store_report_lines(
        line_items, new_scratch_path(spark, "report-lines")
    )


def report_calendar(
    spark: SparkSession, data_dir: Tables, today: date = RUN_DATE
) -> DataFrame:
    """Return the period, sweep date and labels for each ledger entry, using its date as the run date."""
    entries = read_table(spark, data_dir, "ledger").select(
        "transaction_id", "transaction_date"
    )
    return with_report_calendar(entries, F.col("transaction_date"), today).drop(
        "transaction_date"
    )


def _load_period_summaries(
    spark: SparkSession, data_dir: Tables, period: Period
) -> DataFrame:
    report_month, report_defs, companies = read_tables(
        spark, data_dir, "report_month", "report_defs", "companies"
    )
    return join_summaries_to_owners(
        filter_by_period(report_month, period), report_defs, companies
    )
