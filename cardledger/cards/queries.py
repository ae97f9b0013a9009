"""Predefined card-level queries. Any writes go to new scratch directories."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.cards.handover import export_cards, import_cards
from cardledger.cards.holders import assign_holder_groups
from cardledger.cards.liability import build_liability_rollforward
from cardledger.cards.sampling import select_audit_sample
from cardledger.cards.sweep import audit_reported_cards, compute_sweep_balances
from cardledger.cards.validation import validate_cards
from cardledger.defaults import PERIOD, RUN_DATE
from cardledger.functions.periods import Period, filter_by_period
from cardledger.plans.programs import with_currency
from cardledger.sinks.scratch import new_scratch_path
from cardledger.sources.warehouse import Tables, read_table, read_tables

# Columns most prone to corruption in a CSV round trip: zero-padded IDs, timestamps, decimals and free text.
ROUND_TRIP_COLUMNS = [
    "row_id",
    "month_year",
    "client_id",
    "client_name",
    "acct_ending",
    "proxy_number",
    "create_date",
    "expiration_date",
    "value_load",
    "breakage",
    "address3",
    "client_key",
    "card_comment",
    "last_name",
    "address2",
    "postal_code",
]


def card_validation(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Write the valid and quarantined cards, and return every card with its validation errors."""
    result = validate_cards(
        read_table(spark, data_dir, "cards"), new_scratch_path(spark, "validation")
    )
    cards = result.valid.unionByName(result.quarantine)
    return cards.select(
        "row_id", "problems", (F.col("problems") == "").alias("is_valid")
    )


def card_breakage_derivation(
    spark: SparkSession, data_dir: Tables, run_date: date = RUN_DATE
) -> DataFrame:
    """Derive each expired card's load and balance as of its sweep date from its transactions."""
    return compute_sweep_balances(
        *read_tables(spark, data_dir, "card_accounts", "card_transactions"), run_date
    )


def reported_card_audit(
    spark: SparkSession, data_dir: Tables, run_date: date = RUN_DATE
) -> DataFrame:
    """Return unreported expired cards and reported totals that do not reconcile with the transactions."""
    derived_balances = card_breakage_derivation(spark, data_dir, run_date)
    return audit_reported_cards(
        read_table(spark, data_dir, "cards"), derived_balances, run_date
    )


def card_liability_rollforward(
    spark: SparkSession, data_dir: Tables, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the monthly cardholder liability rollforward per client and currency."""
    return build_liability_rollforward(
        *read_tables(spark, data_dir, "card_accounts", "card_transactions"), run_date
    )


def card_audit_sample(
    spark: SparkSession, data_dir: Tables, period: Period = PERIOD
) -> DataFrame:
    """Return the period's audit sample of cards for each currency, weighted by breakage."""
    cards, client_dim = read_tables(spark, data_dir, "cards", "client_dim")
    return select_audit_sample(
        with_currency(filter_by_period(cards, period), client_dim, "row_id")
    )


def cardholder_groups(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return each card's cardholder group, resolved transitively through shared cardholder IDs."""
    return assign_holder_groups(read_table(spark, data_dir, "cards"))


def card_csv_round_trip(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Export all cards to CSV and return the re-imported rows."""
    path = export_cards(
        read_table(spark, data_dir, "cards"), new_scratch_path(spark, "card-files")
    )
    return import_cards(spark, path).select(ROUND_TRIP_COLUMNS)
