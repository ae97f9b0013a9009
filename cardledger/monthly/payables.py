"""Build and export the accounts-payable import file and the payments sheet.

The import file books each month's own breakage. The payments sheet lists the amounts owed net of prior
debts. All `summaries` arguments are expected to come from `join_summaries_to_owners`.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.money import strict_cast
from cardledger.functions.periods import Period, period_start
from cardledger.monthly.environment import Environment
from cardledger.plans.reports import join_summaries_to_owners
from cardledger.session import run_concurrently
from cardledger.sinks.csv_files import write_sheet, write_sheets
from cardledger.sinks.folders import Folder
from cardledger.sinks.scratch import materialize
from cardledger.sinks.versions import VersionedFolder
from cardledger.sources.warehouse import Warehouse

# Currency codes, shipping method and file names used by the payables system.
CURRENCY_CODES = {
    "USD": "Z-US$",
    "CAD": "Z-C$",
    "GBP": "Z-UK",
    "EUR": "Z-EURO",
    "AUD": "Z-AUD",
    "HKD": "Z-HKD",
    "JPY": "Z-JPY",
    "ZAR": "Z-SA",
    "INR": "Z-INR",
}
SHIPPING_METHOD = "BEST WAY"
FILE_NAMES = {
    Environment.PRODUCTION: "GP_Breakage.csv",
    Environment.TEST: "GP_Breakage_Test.csv",
}

# Maps import file columns to the headers that the payables system expects.
PAYABLES_HEADINGS = {
    "doc_type": "TYPE",
    "doc_number": "DOCNUMBER",
    "doc_date": "DOC. DATE",
    "doc_description": "DESCRIPTION",
    "vendor_id": "VENDOR ID",
    "shipping_method": "SHIPPING METHOD",
    "purchases": "PURCHASES",
    "currency_code": "CURRENCY",
}
DOCUMENT_KEY = ["doc_number", "doc_type", "vendor_id", "currency_code"]

# Maps payments sheet columns to their headers.
PAYMENT_HEADINGS = {
    "company_id": "Company ID",
    "company_name": "Company Name",
    "report_name": "Breakage Report Name",
    "currency": "Currency",
    "breakage_owed": "Breakage Owed",
    "remittance": "Remittance",
}


def currency_code(currency: Column) -> Column:
    """Map a currency to its payables system code, or to an empty string if it has none."""
    code_map = F.map_from_arrays(
        F.lit(list(CURRENCY_CODES)), F.lit(list(CURRENCY_CODES.values()))
    )
    return F.coalesce(F.try_element_at(code_map, currency), F.lit(""))


def build_payable_documents(summaries: DataFrame) -> DataFrame:
    """Aggregate breakage into payable documents by month, company, currency and vendor.

    Positive amounts become an invoice and negative amounts a credit memo. The two are never netted.
    """
    amount = F.col("current_month_breakage")
    last_day = F.last_day(period_start(F.col("month_year")))
    doc_date = F.format_string(
        "%02d%02d%04d", F.month(last_day), F.day(last_day), F.year(last_day)
    )
    nonzero_df = summaries.filter(amount != 0).withColumn("doc_date", doc_date)
    documents = nonzero_df.groupBy(
        "month_year",
        "doc_date",
        F.when(amount > 0, "INVOICE").otherwise("CREDIT MEMO").alias("doc_type"),
        F.concat("doc_date", F.lit(" "), "company_id", F.lit(" "), "currency").alias(
            "doc_number"
        ),
        F.upper("vendor_id").alias("vendor_id"),
        currency_code(F.col("currency")).alias("currency_code"),
    ).agg(strict_cast(F.sum(F.abs(amount))).alias("purchases"))
    extra_columns = {
        "doc_description": F.col("doc_number"),
        "shipping_method": F.lit(SHIPPING_METHOD),
    }
    return documents.withColumns(extra_columns).select("month_year", *PAYABLES_HEADINGS)


def get_payments_due(summaries: DataFrame) -> DataFrame:
    """Return the summaries with a positive amount owed. Null amounts are kept so they can be investigated."""
    owed = F.col("breakage_owed")
    uppercase_columns = {
        column: F.upper(column)
        for column in ("company_name", "report_name", "remittance")
    }
    return (
        summaries.filter(owed.isNull() | (owed > 0))
        .withColumns(uppercase_columns)
        .select(*PAYMENT_HEADINGS)
    )


def write_payments_sheet(payments: DataFrame, path: str) -> None:
    """Write the payments sheet, sorted by company."""
    write_sheet(payments, PAYMENT_HEADINGS, list(PAYMENT_HEADINGS), path)


def write_payables(documents: DataFrame, path: str) -> None:
    """Write one month's documents as an import file."""
    write_sheet(documents, PAYABLES_HEADINGS, DOCUMENT_KEY, path)


@contextmanager
def next_payables_file(
    spark: SparkSession, output_folder: str, environment: Environment
) -> Iterator[str]:
    """Yield the path for a new import file, which supersedes the previous version if the block succeeds."""
    with VersionedFolder(
        spark, f"{output_folder}/{environment}/payables"
    ).publish() as folder:
        yield f"{folder}/{FILE_NAMES[environment]}"


def export_payables(
    documents: DataFrame, output_folder: str, environment: Environment
) -> str:
    """Publish one month's documents as the current import file, and return its path."""
    with next_payables_file(documents.sparkSession, output_folder, environment) as path:
        write_payables(documents, path)
    return path


def export_payables_history(
    warehouse: Warehouse,
    output_folder: str,
    environment: Environment,
    periods: Sequence[Period] | None = None,
) -> DataFrame:
    """Rebuild the import files for `periods` (default: all months with summaries) and return their documents.

    Each month is published to its own folder, e.g. 'November2019'; other months are left unchanged.
    A single partitioned write stages all months, then each partition is moved into place.
    """
    spark = warehouse.spark
    report_month, report_defs, companies = warehouse.tables(
        "report_month", "report_defs", "companies"
    )
    if periods is None:
        # Safe to collect: there is only one row per calendar month.
        periods = [
            Period.from_month_year(month_year)
            for (month_year,) in report_month.select("month_year").distinct().collect()
        ]
    summaries = report_month.filter(
        F.col("month_year").isin([period.month_year for period in periods])
    )
    documents = materialize(
        build_payable_documents(
            join_summaries_to_owners(summaries, report_defs, companies)
        ),
        "payables",
    )

    history_folder = Folder(spark, f"{output_folder}/{environment}/payables_history")

    def publish_month(period: Period, staging_path: str) -> None:
        partition_folder = (
            Folder(spark, staging_path) / f"month_year={period.month_year}"
        )
        with VersionedFolder(
            spark, (history_folder / period.folder_label).path
        ).publish() as folder:
            target = Folder(spark, folder) / FILE_NAMES[environment]
            if partition_folder.find("*.csv"):
                partition_folder.move_to(target)
            else:
                write_payables(documents.limit(0), target.path)

    with VersionedFolder(
        spark, (history_folder / "_runs").path
    ).publish() as staging_path:
        write_sheets(
            documents, PAYABLES_HEADINGS, DOCUMENT_KEY, staging_path, "month_year"
        )
        run_concurrently(
            spark,
            *(partial(publish_month, period, staging_path) for period in set(periods)),
        )
    return documents
