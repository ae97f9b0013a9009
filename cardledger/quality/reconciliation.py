"""Reconciliation checks between adjacent reporting levels. Nulls and missing rows are treated as 0."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.money import MONEY, money_sum, coalesce_zero
from cardledger.functions.nulls import all_not_null
from cardledger.monthly.payables import currency_code
from cardledger.operators.joins import skew_lookup_join
from cardledger.plans.cards import aggregate_card_totals
from cardledger.plans.programs import aggregate_fact_totals
from cardledger.plans.reports import is_live, explode_client_ids
from cardledger.sources.schemas import PROGRAM_KEY, PROGRAM_MONTH_KEY, REPORT_MONTH_KEY


def reconcile_facts_to_cards(program_month: DataFrame, cards: DataFrame) -> DataFrame:
    """Return program months whose fact and card totals differ, with `finding` 'no_fact', 'no_cards' or 'differs'."""
    fact_columns = ["fact_cards", "fact_load", "fact_breakage"]
    detail_columns = ["detail_cards", "detail_load", "detail_breakage"]
    facts = aggregate_fact_totals(program_month, PROGRAM_MONTH_KEY).toDF(
        *PROGRAM_MONTH_KEY, *fact_columns
    )
    details = aggregate_card_totals(
        cards.filter(all_not_null(*PROGRAM_KEY)), PROGRAM_MONTH_KEY
    ).toDF(*PROGRAM_MONTH_KEY, *detail_columns)
    finding = F.when(F.isnull("fact_cards"), "no_fact").when(
        F.isnull("detail_cards"), "no_cards"
    )
    comparison = facts.join(details, PROGRAM_MONTH_KEY, "full").select(
        *PROGRAM_MONTH_KEY,
        *(
            coalesce_zero(column).alias(column)
            for column in [*fact_columns, *detail_columns]
        ),
        finding.otherwise("differs").alias("finding"),
    )
    return comparison.filter(F.struct(*fact_columns) != F.struct(*detail_columns))


def reconcile_summaries_to_facts(
    report_month: DataFrame, program_month: DataFrame
) -> DataFrame:
    """Compare each report month's stated breakage with the fact table total for its listed clients."""
    join_keys = ["client_id", "month_year"]
    facts = aggregate_fact_totals(program_month, join_keys).select(
        *join_keys, "breakage"
    )
    client_facts = skew_lookup_join(
        explode_client_ids(report_month, *REPORT_MONTH_KEY).distinct(),
        facts,
        join_keys,
        row_id="report_id",
    )
    summary_totals = report_month.select(*REPORT_MONTH_KEY, "total_breakage")
    comparison = (
        client_facts.unionByName(summary_totals, allowMissingColumns=True)
        .groupBy(*REPORT_MONTH_KEY)
        .agg(
            F.count("client_id").alias("client_count"),
            money_sum("total_breakage").alias("stated_breakage"),
            money_sum("breakage").alias("fact_breakage"),
        )
    )
    return comparison.withColumn(
        "difference", (F.col("stated_breakage") - F.col("fact_breakage")).cast(MONEY)
    )


def reconcile_payables_to_payments(summaries: DataFrame) -> DataFrame:
    """Compare booked and paid amounts per company, currency and month. Expects `join_summaries_to_owners` output."""
    booked_amount = F.col("current_month_breakage")
    owed_amount = F.col("breakage_owed")
    comparison = summaries.groupBy("company_id", "currency", "month_year").agg(
        money_sum(F.when(booked_amount > 0, booked_amount)).alias("invoiced"),
        money_sum(F.when(booked_amount < 0, -booked_amount)).alias("credited"),
        money_sum(F.when(owed_amount > 0, owed_amount)).alias("paid"),
        F.count_if(owed_amount.isNull()).alias("unknown_rows"),
    )
    return comparison.withColumn(
        "difference",
        (F.col("invoiced") - F.col("credited") - F.col("paid")).cast(MONEY),
    )


def find_unbooked_summaries(
    report_month: DataFrame, report_defs: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return the summaries that cannot be booked correctly, each with the first matching `reason`.

    'unknown_report', 'not_live' and 'unknown_company' exclude a summary from all outputs. 'no_amount' excludes
    it from the payables file. 'no_vendor' and 'unknown_currency' leave its payables document incomplete.
    """
    reports = skew_lookup_join(
        report_defs,
        companies.withColumn("has_company", F.lit(True)),
        ["company_id"],
        row_id="report_id",
    )
    amount = F.col("current_month_breakage")
    summaries = report_month.filter(~amount.eqNullSafe(0)).select(
        *REPORT_MONTH_KEY, "currency", amount
    )
    reason = (
        F.when(F.isnull("has_report"), "unknown_report")
        .when(~is_live().eqNullSafe(True), "not_live")
        .when(F.isnull("has_company"), "unknown_company")
        .when(amount.isNull(), "no_amount")
        .when(F.isnull("vendor_id"), "no_vendor")
        .when(currency_code(F.col("currency")) == "", "unknown_currency")
    )
    enriched_summaries = skew_lookup_join(
        summaries, reports.withColumn("has_report", F.lit(True)), ["report_id"]
    )
    return enriched_summaries.select(
        *summaries.columns, "company_id", reason.alias("reason")
    ).filter(all_not_null("reason"))
