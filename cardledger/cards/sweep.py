"""Derive each expired card's swept balance from its transactions and reconcile it with the reported cards."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.money import money_sum, coalesce_zero
from cardledger.functions.nulls import all_not_null
from cardledger.functions.periods import to_month_year, period_start, sweep_date
from cardledger.operators.joins import skew_lookup_join
from cardledger.plans.accounts import (
    LOAD,
    is_before_sweep,
    get_distinct_transactions_through,
    sweepable_amount,
    with_sweep_date,
)
from cardledger.plans.cards import PLACEHOLDER_PROXY
from cardledger.sources.schemas import PROGRAM_KEY


def compute_sweep_balances(
    card_accounts: DataFrame, card_transactions: DataFrame, run_date: date
) -> DataFrame:
    """Return one row per card swept by the run date. Cards are swept on the 3rd of the second month after expiration.

    Only transactions before the sweep date count: `value_load` sums loads net of reversals and `balance`
    sums all amounts. `breakage` is the balance floored at 0. `month_year` is the expiration month.
    """
    swept_accounts = with_sweep_date(card_accounts, run_date).filter(
        all_not_null("sweep_date")
    )
    transactions = get_distinct_transactions_through(card_transactions, run_date)
    enriched_transactions = skew_lookup_join(
        transactions,
        swept_accounts.select("card_id", "sweep_date"),
        ["card_id"],
        "inner",
        "txn_id",
    )
    card_totals = (
        enriched_transactions.filter(is_before_sweep())
        .groupBy("card_id")
        .agg(
            money_sum(F.when(F.col("kind") == LOAD, F.col("amount"))).alias(
                "value_load"
            ),
            money_sum("amount").alias("balance"),
        )
    )
    return swept_accounts.join(card_totals, "card_id", "left").select(
        "card_id",
        "proxy_number",
        *PROGRAM_KEY,
        "currency",
        to_month_year(F.col("expiration_date")).alias("month_year"),
        "sweep_date",
        coalesce_zero("value_load").alias("value_load"),
        coalesce_zero("balance").alias("balance"),
        sweepable_amount(coalesce_zero("balance")).alias("breakage"),
    )


def audit_reported_cards(
    cards: DataFrame, derived_balances: DataFrame, run_date: date
) -> DataFrame:
    """Return mismatches between the reported cards and `compute_sweep_balances`, per proxy number and swept month.

    `finding` is 'unreported' (the card expired but was never reported), 'unsupported' (the processor has no
    matching expiration), 'count_differs' or 'amount_differs'. Cards with a null or placeholder proxy number
    cannot be matched and are excluded.
    """
    group_keys = ["proxy_number", "month_year"]
    sides = ["derived", "reported"]
    reported_cards = cards.filter(
        sweep_date(period_start(F.col("month_year"))) <= F.lit(run_date)
    )
    derived_rows, reported_rows = (
        df.select(*group_keys, "value_load", "breakage", F.lit(side).alias("side"))
        for side, df in zip(sides, (derived_balances, reported_cards))
    )
    metrics_by_side = {
        side: {
            f"{side}_cards": F.count_if(F.col("side") == side),
            f"{side}_load": money_sum(
                F.when(F.col("side") == side, F.col("value_load"))
            ),
            f"{side}_breakage": money_sum(
                F.when(F.col("side") == side, F.col("breakage"))
            ),
        }
        for side in sides
    }
    comparison = (
        derived_rows.unionByName(reported_rows)
        .filter(F.col("proxy_number") != PLACEHOLDER_PROXY)
        .groupBy(*group_keys)
        .agg(
            *(
                metric.alias(name)
                for metrics in metrics_by_side.values()
                for name, metric in metrics.items()
            )
        )
    )
    finding = (
        F.when(F.col("reported_cards") == 0, "unreported")
        .when(F.col("derived_cards") == 0, "unsupported")
        .when(F.col("derived_cards") != F.col("reported_cards"), "count_differs")
        .otherwise("amount_differs")
    )
    is_mismatch = F.struct(*metrics_by_side["derived"]) != F.struct(
        *metrics_by_side["reported"]
    )
    return comparison.filter(is_mismatch).withColumn("finding", finding)
