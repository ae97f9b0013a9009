"""Breakage breakdowns aggregated from card-level data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions.dates import count_month_boundaries, truncate_to_unit
from cardledger.functions.money import MONEY, money_sum, percent
from cardledger.functions.nulls import all_not_null
from cardledger.functions.periods import period_year
from cardledger.operators.joins import skew_lookup_join
from cardledger.plans.cards import aggregate_card_totals, is_unused, order_id
from cardledger.plans.feed import latest_profiles
from cardledger.plans.programs import with_currency
from cardledger.sources.schemas import PROGRAM_KEY, PROGRAM_MONTH_KEY

MONTH_CURRENCY_KEYS = ["month_year", "currency"]
REGION_KEYS = ["country_code", "state_code"]

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def aggregate_by_order(cards: DataFrame) -> DataFrame:
    """Aggregate card count, load, breakage and expiration date range per client and order."""
    return aggregate_card_totals(
        cards,
        ["client_id", order_id().alias("order_id")],
        F.min("expiration_date").alias("first_expiration"),
        F.max("expiration_date").alias("last_expiration"),
    ).withColumnRenamed("total_cards", "card_count")


def compute_subtotals(cards: DataFrame, client_dim: DataFrame) -> DataFrame:
    """Roll up monthly totals by program, client and currency; `row_level` identifies the grouping set."""
    program_totals = with_currency(
        aggregate_card_totals(cards, PROGRAM_MONTH_KEY), client_dim
    )
    grouping_sets = [
        [*MONTH_CURRENCY_KEYS, *PROGRAM_KEY],
        [*MONTH_CURRENCY_KEYS, "client_id"],
        MONTH_CURRENCY_KEYS,
    ]
    row_level = (
        F.when(F.grouping("client_id") == 1, "currency")
        .when(F.grouping("subprogram_id") == 1, "client")
        .otherwise("program")
    )
    totals = program_totals.groupingSets(
        grouping_sets, *MONTH_CURRENCY_KEYS, *PROGRAM_KEY
    ).agg(
        row_level.alias("row_level"),
        F.sum("total_cards").alias("card_count"),
        money_sum("total_load").alias("total_load"),
        money_sum("breakage").alias("breakage"),
    )
    return totals.select(
        "row_level",
        *MONTH_CURRENCY_KEYS,
        *PROGRAM_KEY,
        "card_count",
        "total_load",
        "breakage",
    )


def rank_top_clients(
    cards: DataFrame, client_dim: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top N clients by breakage per month and currency, with their share of total positive breakage."""
    breakage = F.col("breakage")
    client_totals = cards.groupBy("month_year", "client_id").agg(
        money_sum(breakage).alias("breakage")
    )
    clients = with_currency(client_totals, client_dim).filter(all_not_null("currency"))
    # Aggregate the totals separately so that each task can apply the top-N limit before the shuffle.
    currency_totals = clients.groupBy(*MONTH_CURRENCY_KEYS).agg(
        money_sum(F.when(breakage > 0, breakage)).alias("market_breakage")
    )
    rank = F.row_number().over(
        Window.partitionBy(*MONTH_CURRENCY_KEYS).orderBy(breakage.desc(), "client_id")
    )
    top_clients = clients.withColumn("rank_no", rank).filter(F.col("rank_no") <= top_n)
    share = F.when(breakage > 0, percent(breakage, F.col("market_breakage")))
    return top_clients.join(currency_totals, MONTH_CURRENCY_KEYS).select(
        *MONTH_CURRENCY_KEYS,
        "rank_no",
        "client_id",
        "breakage",
        share.alias("share_pct"),
    )


def aggregate_by_issue_cohort(cards: DataFrame, client_dim: DataFrame) -> DataFrame:
    """Aggregate card totals and cumulative breakage by currency, issue month and term (months to expiration)."""
    create_date = F.col("create_date")
    expiration_date = F.col("expiration_date")
    term_totals = aggregate_card_totals(
        with_currency(
            cards.filter(create_date <= expiration_date), client_dim, "row_id"
        ),
        [
            "currency",
            truncate_to_unit(create_date, "month").alias("issue_month"),
            count_month_boundaries(create_date, expiration_date).alias("term_months"),
        ],
        F.count_if(is_unused()).alias("unused_cards"),
    )
    # Each cohort's window partition has only one row per term.
    cohort_window = Window.partitionBy("currency", "issue_month").orderBy("term_months")
    return term_totals.select(
        "currency",
        "issue_month",
        "term_months",
        F.col("total_cards").alias("card_count"),
        "unused_cards",
        "total_load",
        "breakage",
        F.sum("breakage")
        .over(cohort_window)
        .cast(MONEY)
        .alias("cohort_breakage_to_date"),
    )


def aggregate_by_region(
    cards: DataFrame, feed_detail: DataFrame, client_dim: DataFrame
) -> DataFrame:
    """Aggregate positive breakage by year, currency and the cardholder's last known country and state.

    Uses the latest registered address, falling back to the address at issuance for cards with no feed record.
    """
    addresses = latest_profiles(feed_detail, REGION_KEYS).select(
        "proxy_number", F.struct(*REGION_KEYS).alias("registered")
    )
    cards_with_balance = with_currency(
        cards.filter(F.col("breakage") > 0), client_dim, "row_id"
    )
    address = F.coalesce("registered", F.struct(*REGION_KEYS))
    return (
        skew_lookup_join(
            cards_with_balance, addresses, ["proxy_number"], row_id="row_id"
        )
        .groupBy(
            period_year(F.col("month_year")).alias("report_year"),
            "currency",
            *(F.upper(F.trim(address[key])).alias(key) for key in REGION_KEYS),
        )
        .agg(
            F.count("*").alias("card_count"),
            F.count("registered").alias("registered_cards"),
            money_sum("breakage").alias("breakage"),
        )
    )


def estimate_breakage_quantiles(cards: DataFrame, client_dim: DataFrame) -> DataFrame:
    """Approximate per-card breakage quantiles by month and currency. Values are observed, not interpolated."""
    non_null_cards = with_currency(
        cards.filter(all_not_null("breakage")), client_dim, "row_id"
    )
    estimates = F.percentile_approx(
        "breakage", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return non_null_cards.groupBy(*MONTH_CURRENCY_KEYS).agg(
        F.count("*").alias("card_count"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )
