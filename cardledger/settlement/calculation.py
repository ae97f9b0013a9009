"""Monthly settlement calculation: the earnings and the amount owed to each report's company.

    current_month_breakage = (total_breakage - shared_reissue_total) * client_share / 100
                             - card fees - client_reissue_total - additional_adjustments
    breakage_owed          = current_month_breakage + the negative balance carried forward from the ledger

- Earnings and fees are computed from the same rows: the period's cards for the clients listed on the report.
- A card's fee depends on whether it is funded (load above 0). The rates in effect at the start of the
  period are used, so a mid-month change applies from the following month.
- Reissues are those made in the period for the listed clients' cards. Issuer-paid ones are not charged to the company.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.dates import timestamp_ntz_literal
from cardledger.functions.money import MONEY, strict_cast, money_sum, coalesce_zero
from cardledger.functions.periods import Period, filter_by_period
from cardledger.monthly.summaries import SummarySource
from cardledger.operators.joins import skew_lookup_join
from cardledger.operators.latest import get_latest_records
from cardledger.operators.narrowing import bloom_filter_by_keys
from cardledger.plans.cards import aggregate_card_totals
from cardledger.plans.programs import currencies
from cardledger.plans.reports import get_carried_balances, explode_client_ids
from cardledger.sources.warehouse import Warehouse

INPUT_TABLES = [
    "cards",
    "client_dim",
    "card_accounts",
    "card_reissues",
    "report_fees",
    "report_adjustments",
    "ledger",
]
# Chargeable `cost_bearer` values, matched exactly: the cost is shared by both parties or paid by the company alone.
COST_BEARERS = ("shared", "client")

_COUNT_COLUMNS = [
    "total_cards",
    "funded_cards",
    "shared_reissue_count",
    "client_reissue_count",
]
_AMOUNT_COLUMNS = [
    "total_load",
    "total_breakage",
    "shared_reissue_total",
    "client_reissue_total",
]


@dataclass(frozen=True)
class DefaultFees:
    """Fallback issuer fees per expired card, used when the fee schedule has no rate for a report."""

    funded_card: Decimal = Decimal(0)
    unfunded_card: Decimal = Decimal(0)


def aggregate_client_reissues(
    card_reissues: DataFrame, card_accounts: DataFrame, period: Period
) -> DataFrame:
    """Aggregate the period's reissue count and cost per client for each of the `COST_BEARERS`."""
    reissue_date = F.col("reissue_date")
    cost_bearer = F.col("cost_bearer")
    chargeable_reissues = card_reissues.filter(
        (reissue_date >= timestamp_ntz_literal(period.start))
        & (reissue_date < timestamp_ntz_literal(period.shifted(1).start))
        & cost_bearer.isin(*COST_BEARERS)
    )
    client_lookup = bloom_filter_by_keys(
        card_accounts.select("card_id", "client_id"), chargeable_reissues, ["card_id"]
    )
    return (
        skew_lookup_join(
            chargeable_reissues, client_lookup, ["card_id"], "inner", "reissue_id"
        )
        .groupBy("client_id")
        .agg(
            *(
                F.count_if(cost_bearer == name).alias(f"{name}_reissue_count")
                for name in COST_BEARERS
            ),
            *(
                money_sum(F.when(cost_bearer == name, F.col("amount"))).alias(
                    f"{name}_reissue_total"
                )
                for name in COST_BEARERS
            ),
        )
    )


def get_effective_rates(report_fees: DataFrame, period: Period) -> DataFrame:
    """Return each report's `card_fee` and `unfunded_card_fee` as of the period start, breaking ties by highest `fee_id`."""
    candidate_rates = report_fees.filter(
        F.col("valid_from") <= timestamp_ntz_literal(period.start)
    )
    return get_latest_records(
        candidate_rates, ["report_id"], ["valid_from", "fee_id"]
    ).drop("valid_from", "fee_id")


def compute_settlements(
    reports: DataFrame,
    warehouse: Warehouse,
    period: Period,
    fees: DefaultFees = DefaultFees(),
) -> DataFrame:
    """Compute one settlement row per report definition, including reports with no expired cards.

    If `client_share` is null, the earnings and amount owed are unknown and returned as null.
    """
    cards, client_dim, accounts, reissues, report_fees, adjustments, ledger = (
        warehouse.tables(*INPUT_TABLES)
    )
    funded_count = F.count_if(F.col("value_load") > 0).alias("funded_cards")
    expired_card_totals = aggregate_card_totals(
        filter_by_period(cards, period), ["client_id"], funded_count
    )
    client_totals = (
        expired_card_totals.withColumnRenamed("breakage", "total_breakage")
        .join(
            aggregate_client_reissues(reissues, accounts, period), "client_id", "full"
        )
        .join(currencies(client_dim, ["client_id"]), "client_id", "full")
    )
    report_clients = skew_lookup_join(
        explode_client_ids(reports, "report_id"),
        client_totals,
        ["client_id"],
        "inner",
        "report_id",
    )
    report_totals = report_clients.groupBy("report_id").agg(
        F.max("currency").alias("currency"),
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        *(money_sum(name).alias(name) for name in _AMOUNT_COLUMNS),
    )
    adjustment_sum = money_sum("amount").alias("additional_adjustments")
    adjustment_totals = (
        filter_by_period(adjustments, period).groupBy("report_id").agg(adjustment_sum)
    )
    zero_fill_columns = [
        *_COUNT_COLUMNS,
        *_AMOUNT_COLUMNS,
        "additional_adjustments",
        "previous_month_negative",
    ]
    settlement_inputs = (
        reports.select("report_id", "client_share")
        .join(report_totals, "report_id", "left")
        .join(get_effective_rates(report_fees, period), "report_id", "left")
        .join(adjustment_totals, "report_id", "left")
        .join(get_carried_balances(ledger, period), "report_id", "left")
        .withColumns({name: coalesce_zero(name) for name in zero_fill_columns})
    )
    return _with_settlement_amounts(settlement_inputs, fees).select(
        "report_id",
        F.lit(period.month_year).alias("month_year"),
        "currency",
        "total_cards",
        "total_load",
        "total_breakage",
        "shared_reissue_count",
        "shared_reissue_total",
        "client_reissue_count",
        "client_reissue_total",
        "card_fee_deduction",
        "unfunded_card_fee_deduction",
        "additional_adjustments",
        "current_month_breakage",
        "previous_month_negative",
        "breakage_owed",
    )


def make_settlement_summary_source(
    warehouse: Warehouse, fees: DefaultFees = DefaultFees()
) -> SummarySource:
    """Return a `SummarySource` that settles each due report, so that the monthly job books and pays it."""
    return lambda reports, period: compute_settlements(reports, warehouse, period, fees)


def _with_settlement_amounts(
    settlement_inputs: DataFrame, fees: DefaultFees
) -> DataFrame:
    funded_count = F.col("funded_cards")
    unfunded_count = F.col("total_cards") - F.col("funded_cards")
    funded_rate = F.coalesce("card_fee", F.lit(fees.funded_card).cast(MONEY))
    unfunded_rate = F.coalesce(
        "unfunded_card_fee", F.lit(fees.unfunded_card).cast(MONEY)
    )
    card_fees = {
        "card_fee_deduction": funded_count * funded_rate,
        "unfunded_card_fee_deduction": unfunded_count * unfunded_rate,
    }
    gross_earnings = strict_cast(
        (F.col("total_breakage") - F.col("shared_reissue_total"))
        * F.col("client_share")
        * Decimal("0.01")
    )
    deductions = sum(
        map(F.col, [*card_fees, "client_reissue_total", "additional_adjustments"])
    )
    return (
        settlement_inputs.withColumns(
            {name: strict_cast(fee) for name, fee in card_fees.items()}
        )
        .withColumn("current_month_breakage", strict_cast(gross_earnings - deductions))
        .withColumn(
            "breakage_owed",
            strict_cast(
                F.col("current_month_breakage") + F.col("previous_month_negative")
            ),
        )
    )
