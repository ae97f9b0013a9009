"""Report coverage by client and report freshness by company."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.money import strict_cast, coalesce_zero
from cardledger.functions.periods import (
    Period,
    filter_by_period,
    month_index,
    month_year_from_index,
)
from cardledger.functions.text import integer_items
from cardledger.operators.components import group_linked_items
from cardledger.operators.lists import explode_delimited_lists
from cardledger.plans.programs import aggregate_fact_totals
from cardledger.plans.reports import explode_client_ids, live_reports
from cardledger.sources.schemas import REPORT_MONTH_KEY


def explode_client_pairs(report_month: DataFrame) -> DataFrame:
    """Explode each summary's client ids and names into rows, paired by position. Names containing a comma are split."""
    return explode_delimited_lists(
        report_month,
        REPORT_MONTH_KEY,
        {"client_ids": "client_id", "client_names": "client_name"},
    )


def find_overlap_groups(report_defs: DataFrame) -> DataFrame:
    """Group live reports that have clients in common, since those clients' breakage may be allocated twice."""
    reports = live_reports(report_defs).select(
        "report_id", integer_items(F.col("client_ids")).alias("clients")
    )
    groups = group_linked_items(reports, "report_id", "clients")
    return groups.withColumnsRenamed(
        {"group_size": "group_reports", "shared_links": "shared_clients"}
    )


def compute_share_coverage(
    report_defs: DataFrame, program_month: DataFrame, period: Period
) -> DataFrame:
    """Compute total breakage and the amount allocated by live reports for each client with facts in the period.

    `coverage` is 'unlisted' if no live report lists the client, 'overshared' if the shares of the reports
    that list it sum to more than 100%, and 'shared' otherwise.
    """
    allocated_shares = (
        explode_client_ids(live_reports(report_defs), "client_share")
        .groupBy("client_id")
        .agg(
            F.count("*").alias("live_reports"),
            F.sum("client_share").alias("total_share"),
        )
    )
    total_share = coalesce_zero("total_share")
    coverage = (
        F.when(F.isnull("live_reports"), "unlisted")
        .when(total_share > 100, "overshared")
        .otherwise("shared")
    )
    client_totals = aggregate_fact_totals(
        filter_by_period(program_month, period), ["client_id"]
    ).join(allocated_shares, "client_id", "left")
    return client_totals.select(
        "client_id",
        "breakage",
        coalesce_zero("live_reports").alias("live_reports"),
        total_share.alias("total_share"),
        strict_cast(F.col("breakage") * total_share * Decimal("0.01")).alias(
            "shared_breakage"
        ),
        coverage.alias("coverage"),
    )


def report_owners(report_month: DataFrame, database: str, period: Period) -> DataFrame:
    """Return the live report count, number summarized for the period and latest month per company with live reports.

    Args:
        database: name of the catalog database that contains `report_defs` and `companies`.
    """
    spark = report_month.sparkSession
    summary_status = report_month.groupBy("report_id").agg(
        F.bool_or(F.col("month_year") == period.month_year).alias("is_summarized"),
        F.max(month_index(F.col("month_year"))).alias("latest_month"),
    )
    reports = live_reports(spark.table(f"{database}.report_defs")).join(
        summary_status, "report_id", "left"
    )
    company_stats = reports.groupBy("company_id").agg(
        F.count("*").alias("live_reports"),
        F.count_if("is_summarized").alias("summarized_reports"),
        month_year_from_index(F.max("latest_month")).alias("latest_month_year"),
    )
    return (
        spark.table(f"{database}.companies")
        .select("company_id", "company_name")
        .join(company_stats, "company_id")
    )
