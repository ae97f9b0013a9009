"""Client-facing export job: writes each report's statement and card lines as a deliverable package.

Output layout under `<output>/<environment>/client_reports/February2020/`::

    version=000001/packages/package=BR-17/part=statement/    part=card_lines/ (omitted if there are no cards)
    version=000001/contents/                                 Parquet manifest: one row per package in this run

A report's current package is the one in the latest version that contains it, so re-exporting one report
does not affect the others. Use `get_current_packages` to look them up.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.money import MONEY, money_sum, coalesce_zero
from cardledger.functions.periods import Period, filter_by_period
from cardledger.monthly.card_sheets import CARD_HEADINGS, LINE_COLUMNS, report_lines
from cardledger.monthly.environment import Environment
from cardledger.monthly.statements import STATEMENT_HEADINGS, statements
from cardledger.monthly.summaries import build_missing_summaries
from cardledger.operators.joins import skew_lookup_join
from cardledger.operators.latest import get_latest_records
from cardledger.outcome import reported
from cardledger.plans.reports import live_reports, join_summaries_to_owners
from cardledger.settlement import calculation
from cardledger.settlement.calculation import (
    DefaultFees,
    make_settlement_summary_source,
)
from cardledger.sinks.package_files import PackageFolder
from cardledger.sinks.scratch import materialize
from cardledger.sinks.versions import APPEND_TAG, VERSION_COLUMN, VersionedFolder
from cardledger.sources.warehouse import Warehouse

INPUTS = ["report_defs", "companies", "report_month", *calculation.INPUT_TABLES]

# Column-to-header mappings for the two parts of a package.
STATEMENT_PART_HEADINGS = {"report_id": "Report ID", **STATEMENT_HEADINGS}
LINES_PART_HEADINGS = {
    "report_id": "Report ID",
    "line_no": "Line",
    "row_id": "Card Row",
    **{column: CARD_HEADINGS[column] for column in LINE_COLUMNS},
}


def export_report_packages(
    warehouse: Warehouse,
    output_folder: str,
    run_date: date | None = None,
    report_id: str | None = None,
    environment: Environment = Environment.TEST,
    fees: DefaultFees = DefaultFees(),
) -> DataFrame:
    """Write a package for every live report with a known company, or only for `report_id` if given.

    Reports with no summary for the period are settled first, and the new summaries are appended to the store.

    Returns:
        One row per package, computed from the written files: `report_id`, `company_id`, `origin` ('settled' by this run
        or 'stored'), `statement_rows`, `card_rows`, `stated_breakage`, `card_breakage`, `breakage_owed` and `folder`.

    Raises:
        JobFailed: wraps the cause, such as an invalid input column or a `report_id` that matches no eligible report.
    """
    spark = warehouse.spark
    period = Period.for_run_date(run_date)
    with reported(f"client reports for {period.folder_label}"):
        warehouse.check(*INPUTS)
        reports = _get_reports_to_export(warehouse, report_id)
        summary_table = warehouse.stored_copy("report_month")
        summary_source = make_settlement_summary_source(warehouse, fees)
        new_summaries = summary_table.append(
            build_missing_summaries(
                reports, summary_table.read(), period, summary_source
            )
        )

        companies, ledger, cards = warehouse.tables("companies", "ledger", "cards")
        statement_df = statements(
            join_summaries_to_owners(
                filter_by_period(summary_table.read(), period), reports, companies
            ),
            ledger,
            period,
        )
        with _get_versioned_folder(spark, output_folder, environment, period).publish(
            APPEND_TAG
        ) as version_path:
            packages_path = f"{version_path}/packages"
            written_parts = _write_parts(
                statement_df, report_lines(reports, cards, period), packages_path
            )
            manifest = _summarize_packages(
                reports, new_summaries, *written_parts, packages_path
            )
            manifest.write.parquet(f"{version_path}/contents")
        return spark.read.schema(manifest.schema).parquet(f"{version_path}/contents")


def get_current_packages(
    spark: SparkSession,
    output_folder: str,
    period: Period,
    environment: Environment = Environment.TEST,
) -> DataFrame:
    """Return the latest `export_report_packages` row for each exported report. `folder` is the package to deliver."""
    versions = _get_versioned_folder(spark, output_folder, environment, period)
    base_path = versions.current().rpartition("/")[0]
    manifests = spark.read.option("basePath", base_path).parquet(
        *(f"{version.path}/contents" for version in versions.live())
    )
    return get_latest_records(manifests, ["report_id"], [VERSION_COLUMN]).drop(
        VERSION_COLUMN
    )


def _get_versioned_folder(
    spark: SparkSession, output_folder: str, environment: Environment, period: Period
) -> VersionedFolder:
    return VersionedFolder(
        spark,
        f"{output_folder}/{Environment(environment)}/client_reports/{period.folder_label}",
    )


def _get_reports_to_export(warehouse: Warehouse, report_id: str | None) -> DataFrame:
    report_defs, companies = warehouse.tables("report_defs", "companies")
    requested_reports = live_reports(
        report_defs
        if report_id is None
        else report_defs.filter(F.col("report_id") == report_id)
    )
    reports = materialize(
        skew_lookup_join(
            requested_reports, companies, ["company_id"], "left_semi", "report_id"
        ),
        "reports",
    )
    if report_id is not None and reports.isEmpty():
        raise LookupError(f"{report_id!r} is no live report of a known company")
    return reports


def _package_name() -> Column:
    """Return the report id if it is a safe folder name on any file system, otherwise its SHA-256 hash."""
    report_id = F.col("report_id")
    return F.when(report_id.rlike(r"\A[A-Z][A-Z0-9-]{0,62}\z"), report_id).otherwise(
        F.sha2(report_id, 256)
    )


def _write_parts(
    statement_df: DataFrame, lines_df: DataFrame, packages_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write the statement and card lines of every package, and return both as read back from the files."""
    folder = PackageFolder(statement_df.sparkSession, packages_path)
    statement_df = statement_df.withColumns(
        {"package": _package_name(), "content": F.xxhash64(*STATEMENT_PART_HEADINGS)}
    )
    return (
        folder.add_part(
            "statement",
            materialize(statement_df, "statements"),
            STATEMENT_PART_HEADINGS,
            ["content"],
        ),
        folder.add_part(
            "card_lines",
            lines_df.withColumn("package", _package_name()),
            LINES_PART_HEADINGS,
            ["line_no"],
        ),
    )


def _summarize_packages(
    reports: DataFrame,
    new_summaries: DataFrame,
    statement_records: DataFrame,
    line_records: DataFrame,
    packages_path: str,
) -> DataFrame:
    def sum_as_money(column: str) -> Column:
        return money_sum(F.col(column).cast(MONEY))

    statement_totals = statement_records.groupBy("report_id").agg(
        F.count("*").alias("statement_rows"),
        sum_as_money("total_breakage").alias("stated_breakage"),
        sum_as_money("breakage_owed").alias("breakage_owed"),
    )
    line_totals = line_records.groupBy("report_id").agg(
        F.count("*").alias("card_rows"), sum_as_money("breakage").alias("card_breakage")
    )
    origins = new_summaries.select("report_id", F.lit("settled").alias("origin"))
    report_metrics = reports
    for lookup_df in (origins, statement_totals, line_totals):
        report_metrics = report_metrics.join(lookup_df, "report_id", "left")
    metric_columns = [
        "statement_rows",
        "card_rows",
        "stated_breakage",
        "card_breakage",
        "breakage_owed",
    ]
    return report_metrics.select(
        "report_id",
        "company_id",
        F.coalesce("origin", F.lit("stored")).alias("origin"),
        *(coalesce_zero(name).alias(name) for name in metric_columns),
        F.concat(F.lit(f"{packages_path}/package="), _package_name()).alias("folder"),
    )
