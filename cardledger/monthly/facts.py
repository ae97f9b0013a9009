"""Backfill and restate the monthly program facts."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.dates import timestamp_ntz_literal
from cardledger.functions.money import MONEY, coalesce_zero
from cardledger.functions.nulls import all_not_null
from cardledger.functions.periods import Period, filter_by_period
from cardledger.operators.joins import skew_lookup_join
from cardledger.plans.cards import aggregate_card_totals
from cardledger.plans.programs import get_listed_programs
from cardledger.sinks.scratch import materialize
from cardledger.sources.schemas import PROGRAM_KEY, PROGRAM_MONTH_KEY, SCHEMAS
from cardledger.sources.warehouse import Warehouse

# Takes the `client_id` of every client with missing facts and returns the period's `total_cards`, `total_load`
# and `breakage` per `client_id` and `subprogram_id`. It is called once for all clients.
FactSource = Callable[[DataFrame, Period], DataFrame]

MEASURE_COLUMNS = ["total_cards", "total_load", "breakage"]
NAME_COLUMNS = ["client_name", "subprogram_name"]


def make_card_fact_source(cards: DataFrame) -> FactSource:
    """Create a fact source that aggregates the period's cards."""

    def fetch(clients: DataFrame, period: Period) -> DataFrame:
        totals = aggregate_card_totals(
            filter_by_period(cards, period).filter(all_not_null(*PROGRAM_KEY)),
            PROGRAM_KEY,
        )
        return skew_lookup_join(
            totals, clients, ["client_id"], "left_semi", "subprogram_id"
        )

    return fetch


def find_missing_programs(
    client_dim: DataFrame, program_month: DataFrame, period: Period
) -> DataFrame:
    """Return the programs in the client dimension that have no fact row for the period."""
    return get_listed_programs(client_dim).join(
        _get_programs_with_facts(program_month, period), PROGRAM_KEY, "left_anti"
    )


def build_missing_facts(
    client_dim: DataFrame,
    program_month: DataFrame,
    program_names: DataFrame,
    period: Period,
    source: FactSource,
    clock: datetime | None = None,
) -> DataFrame:
    """Build the fact rows to backfill for a period, each tagged with its `origin`.

    Facts are fetched per client, so subprograms absent from the dimension are 'fetched' too. A program in
    the dimension with no source data gets a 'zero' placeholder row so that it is not fetched again.
    """
    missing = find_missing_programs(client_dim, program_month, period)
    fetched = source(missing.select("client_id").distinct(), period).select(
        *PROGRAM_KEY, *MEASURE_COLUMNS
    )
    new_facts = fetched.join(
        _get_programs_with_facts(program_month, period), PROGRAM_KEY, "left_anti"
    )
    names = program_names.groupBy(*PROGRAM_KEY).agg(
        *(F.max(name).alias(name) for name in NAME_COLUMNS)
    )
    facts = (
        new_facts.withColumn("origin", F.lit("fetched"))
        .join(missing, PROGRAM_KEY, "full")
        .join(names, PROGRAM_KEY, "left")
    )
    return facts.select(
        *PROGRAM_KEY,
        F.lit(period.month_year).alias("month_year"),
        *NAME_COLUMNS,
        coalesce_zero("total_cards").cast("bigint").alias("total_cards"),
        coalesce_zero("total_load").cast(MONEY).alias("total_load"),
        coalesce_zero("breakage").cast(MONEY).alias("breakage"),
        timestamp_ntz_literal(clock).alias("insert_date"),
        F.coalesce("origin", F.lit("zero")).alias("origin"),
    )


def fill_facts(
    warehouse: Warehouse,
    period: Period,
    source: FactSource | None = None,
    clock: datetime | None = None,
) -> DataFrame:
    """Append a period's missing facts to the stored `program_month`, and return the rows added.

    The default source aggregates the cards table. If the source fails, the run fails and nothing is appended.
    """
    table = warehouse.stored_copy("program_month")
    client_dim, program_names = warehouse.tables("client_dim", "program_names")
    source = source or make_card_fact_source(warehouse.table("cards"))
    return table.append(
        build_missing_facts(
            client_dim, table.read(), program_names, period, source, clock
        )
    )


def restated_facts(
    program_month: DataFrame, cards: DataFrame, clock: datetime | None = None
) -> DataFrame:
    """Upsert the card totals into the facts and return the result, tagging each row with its `merge_action`.

    Each program month with cards ends up with one fact row: 'inserted' if it had none, 'kept' if it had exactly
    one and the totals matched, otherwise 'replaced' with its names preserved. Facts without cards are 'kept' unchanged.
    """
    existing = program_month.groupBy(*PROGRAM_MONTH_KEY).agg(
        F.count("*").alias("fact_rows"),
        F.struct(*(F.max(measure).alias(measure) for measure in MEASURE_COLUMNS)).alias(
            "stated"
        ),
        *(F.max(name).alias(name) for name in NAME_COLUMNS),
    )
    joined = aggregate_card_totals(
        cards.filter(all_not_null(*PROGRAM_KEY)), PROGRAM_MONTH_KEY
    ).join(existing, PROGRAM_MONTH_KEY, "left")
    is_unchanged = F.col("fact_rows").eqNullSafe(1) & F.col("stated").eqNullSafe(
        F.struct(*MEASURE_COLUMNS)
    )
    action = F.when(F.col("fact_rows").isNull(), "inserted").otherwise("replaced")
    changes = joined.filter(~is_unchanged).withColumns(
        {"insert_date": timestamp_ntz_literal(clock), "merge_action": action}
    )
    changes = materialize(
        changes.select(*SCHEMAS["program_month"].names, "merge_action"),
        "restated-facts",
    )
    unchanged = skew_lookup_join(
        program_month, changes.select(PROGRAM_MONTH_KEY), PROGRAM_MONTH_KEY, "left_anti"
    )
    return changes.unionByName(unchanged.withColumn("merge_action", F.lit("kept")))


def restate_facts(warehouse: Warehouse, clock: datetime | None = None) -> DataFrame:
    """Atomically overwrite the stored `program_month` with the restated facts, and return them."""
    table = warehouse.stored_copy("program_month")
    return table.replace(restated_facts(table.read(), warehouse.table("cards"), clock))


def _get_programs_with_facts(program_month: DataFrame, period: Period) -> DataFrame:
    return filter_by_period(program_month, period).select(PROGRAM_KEY).distinct()
