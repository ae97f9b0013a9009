"""Run a breakage reporting job. The exit status is 0 on success, and 1 on failure with the cause logged."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path

from pyspark.sql import SparkSession

from cardledger.cards.handover import export_cards
from cardledger.cards.validation import validate_cards
from cardledger.dimension.job import run_catch_up, run_daily_sync
from cardledger.feed.landing import LandingZone
from cardledger.feed.profiles import merge_into_snapshot
from cardledger.functions.periods import Period
from cardledger.migration.declarations import TableDeclaration
from cardledger.migration.job import run_migration
from cardledger.monthly.card_sheets import CARD_HEADINGS, PAGE_SIZE
from cardledger.monthly.environment import Environment
from cardledger.monthly.facts import restate_facts
from cardledger.monthly.job import ReportOptions, run_monthly_report
from cardledger.monthly.payables import export_payables_history
from cardledger.monthly.programs import ToDateMode
from cardledger.outcome import JobFailed, logger, reported
from cardledger.quality.closing import close_month
from cardledger.registry import discover_queries, run_query
from cardledger.session import build_session
from cardledger.settlement.calculation import (
    DefaultFees,
    make_settlement_summary_source,
)
from cardledger.settlement.packages import export_report_packages
from cardledger.sinks.scratch import scratch_scope
from cardledger.sources.warehouse import Warehouse
from cardledger.streaming.cards import CardEnrichmentStream, ProgramTotalsStream
from cardledger.streaming.feed import (
    ClientDimensionStream,
    DailyCountsStream,
    LatestProfilesStream,
)
from cardledger.streaming.ledger import LedgerBalancesStream

STREAMS = {
    "client-dimension": ClientDimensionStream,
    "latest-profiles": LatestProfilesStream,
    "daily-counts": DailyCountsStream,
    "program-totals": ProgramTotalsStream,
    "card-enrichment": CardEnrichmentStream,
    "ledger-balances": LedgerBalancesStream,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session(f"cardledger {arguments.command}")
    try:
        with reported(arguments.command), scratch_scope(spark):
            arguments.run(spark, arguments)
    except JobFailed as exc:
        logger.error("%s", exc)
        return 1
    return 0


def _handle_daily_sync(spark: SparkSession, arguments: Namespace) -> None:
    """Apply one day's import to the client dimension."""
    run_daily_sync(_open_warehouse(spark, arguments), arguments.run_date)


def _handle_catch_up(spark: SparkSession, arguments: Namespace) -> None:
    """Apply a span of imports to the client dimension."""
    run_catch_up(
        _open_warehouse(spark, arguments), arguments.first_date, arguments.last_date
    )


def _handle_monthly_report(spark: SparkSession, arguments: Namespace) -> None:
    """Fill the period's tables, then publish its sheets and payables."""
    warehouse = _open_warehouse(spark, arguments)
    options = ReportOptions(
        arguments.page_size,
        arguments.leave_out,
        arguments.to_date,
        summary_source=(
            make_settlement_summary_source(warehouse, _build_fees(arguments))
            if arguments.settle
            else None
        ),
        profile_snapshot=arguments.profile_snapshot,
    )
    report = run_monthly_report(
        warehouse, arguments.output, arguments.run_date, arguments.environment, options
    )
    print(report.folder, report.payables_path, sep="\n")


def _handle_client_reports(spark: SparkSession, arguments: Namespace) -> None:
    """Settle reports that lack a summary, then publish each one's own statement and card lines."""
    packages = export_report_packages(
        _open_warehouse(spark, arguments),
        arguments.output,
        arguments.run_date,
        arguments.report_id,
        arguments.environment,
        _build_fees(arguments),
    )
    if arguments.report_id is not None:
        print(packages.first().folder)


def _handle_close_month(spark: SparkSession, arguments: Namespace) -> None:
    """Bring the stored tables up to date for a period, then publish its statement and checks for review."""
    result = close_month(
        _open_warehouse(spark, arguments),
        arguments.output,
        arguments.run_date,
        arguments.environment,
    )
    print(result.folder)
    result.summary.show(truncate=False)


def _handle_payables_history(spark: SparkSession, arguments: Namespace) -> None:
    """Rebuild the payables files of stored months."""
    warehouse = _open_warehouse(
        spark, arguments, "report_month", "report_defs", "companies"
    )
    export_payables_history(
        warehouse, arguments.output, arguments.environment, arguments.months
    )


def _handle_restate_facts(spark: SparkSession, arguments: Namespace) -> None:
    """Correct the stored monthly facts from the cards."""
    restate_facts(_open_warehouse(spark, arguments, "program_month", "cards"))


def _handle_land_feed(spark: SparkSession, arguments: Namespace) -> None:
    """Store the feed's new records, setting the unusable ones aside."""
    input_tables = ["feed_detail", "feed_header"]
    LandingZone(spark, arguments.output).land(
        *_open_warehouse(spark, arguments, *input_tables).tables(*input_tables)
    )


def _handle_merge_profiles(spark: SparkSession, arguments: Namespace) -> None:
    """Merge the feed into a stored table of each card's latest profile."""
    merge_into_snapshot(
        spark,
        arguments.output,
        _open_warehouse(spark, arguments, "feed_detail").table("feed_detail"),
    )


def _handle_validate_cards(spark: SparkSession, arguments: Namespace) -> None:
    """Store the valid cards and quarantine the others."""
    validate_cards(
        _open_warehouse(spark, arguments, "cards").table("cards"), arguments.output
    )


def _handle_export_cards(spark: SparkSession, arguments: Namespace) -> None:
    """Write all cards as CSV files, one folder per month."""
    print(
        export_cards(
            _open_warehouse(spark, arguments, "cards").table("cards"), arguments.output
        )
    )


def _handle_migrate(spark: SparkSession, arguments: Namespace) -> None:
    """Turn a table exported as text into a typed table."""
    declaration = TableDeclaration.from_json(
        arguments.declaration.read_text(encoding="utf-8")
    )
    print(
        run_migration(
            spark.read.parquet(arguments.source), declaration, arguments.output
        ).folder
    )


def _stream(spark: SparkSession, arguments: Namespace) -> None:
    """Start or resume a stream."""
    stream_cls = STREAMS[arguments.name]
    job = stream_cls(
        _open_warehouse(spark, arguments, stream_cls.SOURCE), arguments.output
    )
    job.start(arguments.interval, arguments.files_per_batch).awaitTermination()


def _handle_query(spark: SparkSession, arguments: Namespace) -> None:
    """Run a ready-made query on the current tables and write its result to a new Parquet folder."""
    run_query(
        arguments.name, _open_warehouse(spark, arguments), arguments.run_date
    ).write.parquet(arguments.output)


def _open_warehouse(
    spark: SparkSession, arguments: Namespace, *tables_to_validate: str
) -> Warehouse:
    store_path = arguments.store and f"{arguments.store}/{arguments.environment}"
    warehouse = Warehouse(
        spark,
        arguments.tables,
        store_path,
        dict(pair.split("=") for pair in arguments.catalog_table),
    )
    warehouse.check(*tables_to_validate)
    return warehouse


def _build_fees(arguments: Namespace) -> DefaultFees:
    return DefaultFees(arguments.card_fee, arguments.unfunded_card_fee)


def _parse_period(text: str) -> Period:
    return Period(*map(int, text.split("-")))


def _build_parser() -> ArgumentParser:
    warehouse_args = ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "--tables", required=True, help="the folder that holds the source tables"
    )
    warehouse_args.add_argument(
        "--store", help="the folder for the tables that jobs change"
    )
    warehouse_args.add_argument(
        "--environment", type=Environment, choices=Environment, default=Environment.TEST
    )
    warehouse_args.add_argument(
        "--catalog-table",
        action="append",
        default=[],
        metavar="TABLE=NAME",
        help="read a table from the catalog",
    )
    output_args = ArgumentParser(add_help=False)
    output_args.add_argument("--output", required=True, help="the folder to write to")
    date_args = ArgumentParser(add_help=False)
    date_args.add_argument("--run-date", type=date.fromisoformat, help="default: today")
    fee_args = ArgumentParser(add_help=False)
    for option in ("--card-fee", "--unfunded-card-fee"):
        fee_args.add_argument(
            option,
            type=Decimal,
            default=Decimal(0),
            help="for reports without a rate; default: 0",
        )

    parser = ArgumentParser(prog="cardledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], None],
        *parents: ArgumentParser,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("daily-sync", _handle_daily_sync, warehouse_args, date_args)

    catch_up_parser = add_command("catch-up", _handle_catch_up, warehouse_args)
    catch_up_parser.add_argument(
        "--first-date", type=date.fromisoformat, help="default: the first import"
    )
    catch_up_parser.add_argument(
        "--last-date", type=date.fromisoformat, help="default: the last import"
    )

    monthly_parser = add_command(
        "monthly-report",
        _handle_monthly_report,
        warehouse_args,
        output_args,
        date_args,
        fee_args,
    )
    monthly_parser.add_argument(
        "--page-size", type=int, default=PAGE_SIZE, help="the most cards on one sheet"
    )
    monthly_parser.add_argument(
        "--leave-out", nargs="+", default=[], choices=CARD_HEADINGS, metavar="COLUMN"
    )
    monthly_parser.add_argument(
        "--to-date", type=ToDateMode, choices=ToDateMode, default=ToDateMode.SAME_MONTHS
    )
    monthly_parser.add_argument(
        "--settle",
        action="store_true",
        help="work out the amounts of missing summaries too",
    )
    monthly_parser.add_argument(
        "--profile-snapshot",
        help="the output of merge-profiles, to spare reading the whole feed",
    )

    client_reports_parser = add_command(
        "client-reports",
        _handle_client_reports,
        warehouse_args,
        output_args,
        date_args,
        fee_args,
    )
    client_reports_parser.add_argument("--report-id", help="default: all live reports")

    add_command(
        "close-month", _handle_close_month, warehouse_args, output_args, date_args
    )

    history_parser = add_command(
        "payables-history", _handle_payables_history, warehouse_args, output_args
    )
    history_parser.add_argument(
        "--months",
        nargs="+",
        type=_parse_period,
        metavar="YYYY-MM",
        help="default: all stored months",
    )

    add_command("restate-facts", _handle_restate_facts, warehouse_args)
    add_command("land-feed", _handle_land_feed, warehouse_args, output_args)
    add_command("merge-profiles", _handle_merge_profiles, warehouse_args, output_args)
    add_command("validate-cards", _handle_validate_cards, warehouse_args, output_args)
    add_command("export-cards", _handle_export_cards, warehouse_args, output_args)

    migrate_parser = add_command("migrate", _handle_migrate, output_args)
    migrate_parser.add_argument(
        "--source", required=True, help="the export, as Parquet with text columns"
    )
    migrate_parser.add_argument(
        "--declaration",
        required=True,
        type=Path,
        help="a JSON file that declares its columns",
    )

    stream_parser = add_command("stream", _stream, warehouse_args, output_args)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--interval",
        help="keep running and look for files this often, like '5 minutes'",
    )
    stream_parser.add_argument("--files-per-batch", type=int)

    query_parser = add_command(
        "query", _handle_query, warehouse_args, output_args, date_args
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    return parser
