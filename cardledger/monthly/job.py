"""End-to-end monthly report job.

Backfills the period's missing facts and summaries, then publishes under `<output>/<environment>/`::

    All Client Breakage Summary_2020 February_20200403/version=000001/
        Contents/  All_Client_IDs/  Client_Breakage/  Payments/
        Card_Detail/sheet_name=CARD_DETAIL_USD/ ...
    payables/version=000001/GP_Breakage.csv/

Each step derives its pending work from stored state and commits atomically, so a failed job is safe to
rerun. A rerun adds no duplicate facts and publishes a new version with no sheets left over from the last.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from cardledger.feed.profiles import read_snapshot_with_delta
from cardledger.functions.periods import Period, filter_by_period
from cardledger.monthly import contents
from cardledger.monthly.card_sheets import (
    PAGE_SIZE,
    get_card_headings,
    build_card_sheet_rows,
    validate_page_size,
    write_card_sheets,
)
from cardledger.monthly.environment import Environment
from cardledger.monthly.facts import FactSource, fill_facts
from cardledger.monthly.payables import (
    next_payables_file,
    build_payable_documents,
    get_payments_due,
    write_payables,
    write_payments_sheet,
)
from cardledger.monthly.programs import (
    ToDateMode,
    build_program_report,
    build_program_sheet_rows,
    write_program_sheet,
)
from cardledger.monthly.statements import (
    build_statement_sheet_rows,
    statements,
    write_statement_sheet,
)
from cardledger.monthly.summaries import SummarySource, fill_summaries
from cardledger.outcome import reported
from cardledger.plans.reports import join_summaries_to_owners
from cardledger.session import run_concurrently
from cardledger.sinks.csv_files import write_sheet
from cardledger.sinks.versions import VersionedFolder
from cardledger.sources.warehouse import Warehouse

REPORT_TITLE = "All Client Breakage Summary"

INPUT_TABLES = [
    "client_dim",
    "program_names",
    "program_month",
    "cards",
    "feed_detail",
    "report_defs",
    "report_month",
    "companies",
    "ledger",
]


@dataclass(frozen=True)
class ReportOptions:
    """Configuration for a monthly report run.

    Attributes:
        page_size: maximum number of cards per card sheet.
        leave_out: columns to exclude from the card sheets, such as the sensitive `client_key`.
        to_date: which months the program sheet includes in its to-date totals.
        fact_source: source of missing facts; defaults to aggregating the cards.
        summary_source: source of missing summaries; defaults to aggregating the cards.
        clock: the `insert_date` of backfilled facts; defaults to the current time.
        profile_snapshot: path to a snapshot of the feed, merged up to some record. If set, the card
            sheets read the snapshot plus newer records instead of the full feed history.
    """

    page_size: int = PAGE_SIZE
    leave_out: Collection[str] = ()
    to_date: ToDateMode = ToDateMode.SAME_MONTHS
    fact_source: FactSource | None = None
    summary_source: SummarySource | None = None
    clock: datetime | None = None
    profile_snapshot: str | None = None

    def __post_init__(self) -> None:
        validate_page_size(self.page_size)
        get_card_headings(self.leave_out)


@dataclass(frozen=True)
class MonthlyReport:
    """A run's output paths and table of contents, plus the superseded version folders that can be expired."""

    folder: str
    payables_path: str
    contents: DataFrame
    superseded: list[str]


def report_name(period: Period) -> str:
    """For example 'All Client Breakage Summary_2020 February_20200403'."""
    return f"{REPORT_TITLE}_{period.report_label}"


def run_monthly_report(
    warehouse: Warehouse,
    output_folder: str,
    run_date: date | None = None,
    environment: Environment = Environment.TEST,
    options: ReportOptions = ReportOptions(),
) -> MonthlyReport:
    """Run the report for the month two months before `run_date`, which defaults to today.

    The environment only isolates the outputs. Backfilled facts and summaries are written to the warehouse's
    store, so use a separate store for test runs.

    Raises:
        JobFailed: wraps the underlying error, such as an input that does not match its declared schema.
    """
    spark = warehouse.spark
    period = Period.for_run_date(run_date)
    environment = Environment(environment)
    report_versions = VersionedFolder(
        spark, f"{output_folder}/{environment}/{report_name(period)}"
    )
    with reported(f"monthly report for {period.folder_label}"):
        warehouse.check(*INPUT_TABLES)
        # The report commits first, so payables are never published without their supporting sheets.
        with next_payables_file(
            spark, output_folder, environment
        ) as payables_path, report_versions.publish() as folder:
            run_concurrently(
                spark,
                lambda: _write_card_detail(warehouse, period, options, folder),
                lambda: _backfill_and_write_summaries(
                    warehouse, period, options, folder, payables_path
                ),
            )
            contents_df = contents.summarize_outputs(
                spark, folder, payables_path, get_card_headings(options.leave_out)
            )
            write_sheet(
                contents_df,
                contents.CONTENTS_HEADINGS,
                ["output_no"],
                f"{folder}/{contents.CONTENTS}",
            )
        return MonthlyReport(
            folder, payables_path, contents_df, report_versions.superseded()
        )


def backfill_tables(
    warehouse: Warehouse, period: Period, options: ReportOptions = ReportOptions()
) -> None:
    """Append the period's missing facts and summaries to the stored tables. This is idempotent."""
    backfill_facts = partial(
        fill_facts, warehouse, period, options.fact_source, options.clock
    )
    backfill_summaries = partial(
        fill_summaries, warehouse, period, options.summary_source
    )
    if options.summary_source:
        # A custom summary source may read the facts, so backfill those first.
        backfill_facts()
        backfill_summaries()
    else:
        run_concurrently(warehouse.spark, backfill_facts, backfill_summaries)


def _write_card_detail(
    warehouse: Warehouse, period: Period, options: ReportOptions, folder: str
) -> None:
    cards, client_dim, feed_records = warehouse.tables(
        "cards", "client_dim", "feed_detail"
    )
    if options.profile_snapshot:
        feed_records = read_snapshot_with_delta(options.profile_snapshot, feed_records)
    card_rows = build_card_sheet_rows(
        cards, client_dim, feed_records, period, options.page_size
    )
    write_card_sheets(card_rows, f"{folder}/{contents.CARD_SHEETS}", options.leave_out)


def _backfill_and_write_summaries(
    warehouse: Warehouse,
    period: Period,
    options: ReportOptions,
    folder: str,
    payables_path: str,
) -> None:
    """Backfill the tables, then write the three summary sheets and the payables file from them."""
    backfill_tables(warehouse, period, options)
    report_month, report_defs, companies = warehouse.tables(
        "report_month", "report_defs", "companies"
    )
    summaries = join_summaries_to_owners(
        filter_by_period(report_month, period), report_defs, companies
    )

    def write_programs() -> None:
        report = build_program_report(
            *warehouse.tables("program_month", "client_dim"), period, options.to_date
        )
        write_program_sheet(
            build_program_sheet_rows(report), f"{folder}/{contents.PROGRAM_SHEET}"
        )

    def write_statements() -> None:
        sheet = build_statement_sheet_rows(
            statements(summaries, warehouse.table("ledger"), period)
        )
        write_statement_sheet(sheet, f"{folder}/{contents.STATEMENT_SHEET}")

    run_concurrently(
        warehouse.spark,
        write_programs,
        write_statements,
        lambda: write_payments_sheet(
            get_payments_due(summaries), f"{folder}/{contents.PAYMENTS_SHEET}"
        ),
        lambda: write_payables(build_payable_documents(summaries), payables_path),
    )
