"""Predefined queries that migrate the legacy card orders and apply migrated expressions to the cards."""

from datetime import datetime
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.defaults import MIGRATION_TIMESTAMP
from cardledger.functions.dates import day_start, shift_months, shift_period
from cardledger.functions.json_values import (
    get_json_array_length,
    get_json_integer,
    json_kind,
    get_json_string,
)
from cardledger.functions.money import round_to_int
from cardledger.migration.conform import (
    apply_defaults,
    summarize_conversion_errors,
    conform_to_schema,
    find_constraint_violations,
)
from cardledger.migration.control import compute_control_totals
from cardledger.migration.conversions import cast_to_target_type
from cardledger.migration.declarations import ColumnDeclaration, TableDeclaration
from cardledger.migration.job import run_migration
from cardledger.operators.ordering import with_row_numbers
from cardledger.sinks.scratch import new_scratch_path
from cardledger.sources.warehouse import Tables, read_table

LEGACY_ORDERS = TableDeclaration.from_json(
    (resources.files(__package__) / "legacy_orders.json").read_text()
)
ORDER_TRACKING = TableDeclaration.from_json(
    (resources.files(__package__) / "order_tracking.json").read_text()
)


def legacy_table_migration(
    spark: SparkSession, data_dir: Tables, clock: datetime = MIGRATION_TIMESTAMP
) -> DataFrame:
    """Migrate the legacy orders to a scratch table and return it with `has_options` replacing `options_json`."""
    export_df = read_table(spark, data_dir, "legacy_orders")
    orders = run_migration(
        export_df, LEGACY_ORDERS, new_scratch_path(spark, "orders"), clock
    ).rows
    flagged = orders.withColumn("options_json", F.col("options_json").isNotNull())
    return flagged.withColumnRenamed("options_json", "has_options")


def migration_control_totals(
    spark: SparkSession, data_dir: Tables, clock: datetime = MIGRATION_TIMESTAMP
) -> DataFrame:
    """Migrate the orders with amounts declared as MONEY, and reconcile the result with the export per currency."""
    export_df = read_table(spark, data_dir, "legacy_orders")
    table = LEGACY_ORDERS.redeclared(ColumnDeclaration("order_amount", "MONEY"))
    migrated_df = run_migration(
        export_df, table, new_scratch_path(spark, "orders"), clock
    ).rows
    return compute_control_totals(
        export_df, migrated_df, table.position, "currency", "order_amount"
    )


def migration_column_losses(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Count conversion errors per order column, to validate the declarations before migrating."""
    return summarize_conversion_errors(
        read_table(spark, data_dir, "legacy_orders"), LEGACY_ORDERS
    )


def conform_strings(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Convert the orders' character and LOB columns to strings, flagging values over the declared length."""
    columns = [
        "order_guid",
        "company_id",
        "contact_name",
        "currency",
        "order_status",
        "notes",
        "artwork",
    ]
    return _load_conformed_orders(spark, data_dir, *columns)


def conform_numbers(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Cast the orders' numeric columns to widened types, flagging non-numeric and out-of-range values."""
    return _load_conformed_orders(
        spark, data_dir, "order_no", "card_count", "order_amount", "fee_rate"
    )


def conform_times_and_flags(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Cast the orders' datetimes, dates and bits to timestamps, dates and booleans. Zero dates become null."""
    return _load_conformed_orders(spark, data_dir, "ordered_at", "ship_date", "is_rush")


def conform_json(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Parse each order's options and return the JSON type along with typed fields extracted from the value."""
    raw_json = F.col("options_json")
    options = F.col("options")
    orders = read_table(spark, data_dir, "legacy_orders")
    return orders.withColumn(
        "options", cast_to_target_type(raw_json, *LEGACY_ORDERS.named("options_json"))
    ).select(
        "export_line",
        json_kind(raw_json, options).alias("json_kind"),
        get_json_string(options, "$.channel").alias("channel"),
        get_json_integer(options, "$.shipping.days").alias("shipping_days"),
        get_json_array_length(options, "$.tags").alias("tag_count"),
    )


def apply_column_defaults(
    spark: SparkSession, data_dir: Tables, clock: datetime = MIGRATION_TIMESTAMP
) -> DataFrame:
    """Return the order tracking columns, filling those missing from the export with their defaults."""
    export_df = read_table(spark, data_dir, "legacy_orders").select(
        "export_line", "card_count"
    )
    return apply_defaults(export_df, ORDER_TRACKING, clock)


def check_key_constraints(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return the exported orders that violate a primary key, unique or not-null constraint."""
    return find_constraint_violations(
        read_table(spark, data_dir, "legacy_orders"), LEGACY_ORDERS
    ).drop("columns")


def assign_identity(
    spark: SparkSession, data_dir: Tables, start: int = 100
) -> DataFrame:
    """Assign consecutive surrogate keys to all cards in creation order."""
    cards = read_table(spark, data_dir, "cards")
    return with_row_numbers(
        cards, "card_key", ["create_date", "row_id"], start=start
    ).select("row_id", "card_key")


def prior_period_dates(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return the start dates of calendar periods relative to each card's creation date."""
    create_date = F.col("create_date")
    return read_table(spark, data_dir, "cards").select(
        "row_id",
        day_start(create_date).alias("day_start"),
        *(
            shift_period(create_date, unit, -1).alias(f"prior_{unit}")
            for unit in ("day", "month", "quarter", "year")
        ),
        shift_period(create_date, "month", 1).alias("next_month"),
        shift_months(create_date, "month", -5).alias("five_months_back"),
    )


def integer_amounts(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Round each card's load and breakage to integers, flagging rows where either overflows."""
    load = F.col("value_load")
    breakage = F.col("breakage")
    load_overflow, breakage_overflow = (
        amount.isNotNull() & round_to_int(amount).isNull()
        for amount in (load, breakage)
    )
    return read_table(spark, data_dir, "cards").select(
        "row_id",
        round_to_int(load).alias("load_units"),
        round_to_int(breakage).alias("breakage_units"),
        (load_overflow | breakage_overflow).alias("overflowed"),
    )


def _load_conformed_orders(
    spark: SparkSession, data_dir: Tables, *columns: str
) -> DataFrame:
    return conform_to_schema(
        read_table(spark, data_dir, "legacy_orders"), LEGACY_ORDERS.only(*columns)
    )
