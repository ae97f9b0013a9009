"""Integrity checks for data that would make the report's joins duplicate, drop or misattribute rows."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions.money import money_sum, coalesce_zero
from cardledger.functions.nulls import all_not_null
from cardledger.functions.periods import Period, month_index, month_year_from_index
from cardledger.plans.cards import aggregate_card_totals
from cardledger.plans.programs import (
    currencies,
    get_listed_programs,
    with_currency,
    with_integer_ids,
)
from cardledger.sources.schemas import PROGRAM_KEY, PROGRAM_MONTH_KEY
from cardledger.sources.warehouse import Warehouse

# Maps each child table to its parent table and join keys.
FOREIGN_KEYS = {
    "feed_detail": ("feed_header", ["header_id"]),
    "cards": ("client_dim", ["client_id"]),
    "program_month": ("client_dim", PROGRAM_KEY),
    "report_month": ("report_defs", ["report_id"]),
    "ledger": ("report_defs", ["report_id"]),
    "report_defs": ("companies", ["company_id"]),
}


def find_conflicting_clients(client_dim: DataFrame) -> DataFrame:
    """Return the clients with duplicate programs, multiple currencies or multiple names.

    `folded_name_count` ignores case and trailing spaces, to distinguish real renames from formatting differences.
    """
    valid_dim = with_integer_ids(client_dim).filter(all_not_null("client_id"))
    is_duplicate = F.col("subprogram_id").isNotNull() & (F.col("count") > 1)
    duplicate_counts = (
        valid_dim.groupBy(*PROGRAM_KEY)
        .count()
        .groupBy("client_id")
        .agg(
            F.sum("count").alias("dimension_rows"),
            F.count_if(is_duplicate).alias("repeated_programs"),
        )
    )
    distinct_counts = valid_dim.groupBy("client_id").agg(
        F.count_distinct("currency").alias("currency_count"),
        F.count_distinct("client_name").alias("name_count"),
        F.count_distinct(F.lower(F.rtrim("client_name"))).alias("folded_name_count"),
    )
    has_conflict = (
        (F.col("repeated_programs") > 0)
        | (F.col("currency_count") > 1)
        | (F.col("name_count") > 1)
    )
    return duplicate_counts.join(distinct_counts, "client_id").filter(has_conflict)


def count_orphans(
    child: DataFrame, parent: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return one row with the child table's counts of total rows, null-key rows, orphan rows and orphan keys."""
    parent_keys = (
        parent.select(join_keys).distinct().withColumn("has_parent", F.lit(True))
    )
    key_counts = child.groupBy(*join_keys).count().join(parent_keys, join_keys, "left")
    has_null_key = ~all_not_null(*join_keys)
    is_orphan = ~has_null_key & F.col("has_parent").isNull()
    return key_counts.agg(
        coalesce_zero(F.sum("count")).alias("child_rows"),
        coalesce_zero(F.sum(F.when(has_null_key, F.col("count")))).alias(
            "null_key_rows"
        ),
        coalesce_zero(F.sum(F.when(is_orphan, F.col("count")))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )


def count_warehouse_orphans(warehouse: Warehouse) -> DataFrame:
    """Run `count_orphans` for every table in `FOREIGN_KEYS`, labeling each result with `child_table`."""

    def count_table_orphans(child_table: str) -> DataFrame:
        parent_table, join_keys = FOREIGN_KEYS[child_table]
        parent = (
            with_integer_ids(warehouse.table(parent_table))
            if parent_table == "client_dim"
            else warehouse.table(parent_table)
        )
        return count_orphans(warehouse.table(child_table), parent, join_keys).select(
            F.lit(child_table).alias("child_table"), "*"
        )

    return reduce(DataFrame.unionByName, map(count_table_orphans, FOREIGN_KEYS))


def find_fact_gaps(
    client_dim: DataFrame, program_month: DataFrame, period: Period
) -> DataFrame:
    """Return each listed program's ranges of months with no facts, from its first fact through `period`."""
    month = F.col("month")
    fact_months = program_month.select(
        *PROGRAM_KEY, month_index(F.col("month_year")).alias("month")
    )
    # After `distinct`, each program has at most one row per calendar month.
    listed_months = (
        fact_months.filter(month <= period.index)
        .distinct()
        .join(get_listed_programs(client_dim), PROGRAM_KEY)
    )
    next_fact_month = F.lead(month, default=period.index + 1).over(
        Window.partitionBy(*PROGRAM_KEY).orderBy(month)
    )
    gaps = listed_months.withColumn(
        "missing_months", next_fact_month - month - 1
    ).filter(F.col("missing_months") > 0)
    return gaps.select(
        *PROGRAM_KEY,
        month_year_from_index(month + 1).alias("first_month_year"),
        month_year_from_index(month + F.col("missing_months")).alias("last_month_year"),
        "missing_months",
    )


def summarize_currency_mismatches(cards: DataFrame, client_dim: DataFrame) -> DataFrame:
    """Aggregate the cards whose program currency differs from the client currency that determines their sheet."""
    program_currencies = currencies(client_dim, PROGRAM_KEY).withColumnRenamed(
        "currency", "program_currency"
    )
    currency_pairs = with_currency(
        program_currencies, client_dim, "subprogram_id"
    ).withColumnRenamed("currency", "sheet_currency")
    mismatches = currency_pairs.filter(
        F.col("sheet_currency") != F.col("program_currency")
    )
    return (
        aggregate_card_totals(cards, PROGRAM_MONTH_KEY)
        .join(mismatches, PROGRAM_KEY)
        .groupBy("month_year", "sheet_currency", "program_currency")
        .agg(
            F.sum("total_cards").alias("card_count"),
            F.count_distinct("client_id").alias("client_count"),
            money_sum("total_load").alias("total_load"),
            money_sum("breakage").alias("breakage"),
        )
    )
