"""Shared transformations for the client dimension, whose ids are strings, and the monthly facts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.money import money_sum, coalesce_zero
from cardledger.functions.nulls import all_not_null
from cardledger.functions.text import integer_value
from cardledger.operators.joins import skew_lookup_join, update_from
from cardledger.sources.schemas import PROGRAM_KEY


def with_integer_ids(client_dim: DataFrame) -> DataFrame:
    """Cast the dimension's ids to integers to match the other tables; non-integer strings become null."""
    return client_dim.withColumns(
        {column: integer_value(F.col(column)) for column in PROGRAM_KEY}
    )


def get_listed_programs(client_dim: DataFrame) -> DataFrame:
    """Return the distinct non-null program keys in the dimension."""
    return (
        with_integer_ids(client_dim)
        .filter(all_not_null(*PROGRAM_KEY))
        .select(PROGRAM_KEY)
        .distinct()
    )


def currencies(client_dim: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one `currency` per client or program, taking the maximum if the dimension has several."""
    return (
        with_integer_ids(client_dim)
        .filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(F.max("currency").alias("currency"))
    )


def with_currency(
    df: DataFrame, client_dim: DataFrame, row_id: str | None = None
) -> DataFrame:
    """Add the `currency` of each row's client; null for an unknown client."""
    return skew_lookup_join(
        df, currencies(client_dim, ["client_id"]), ["client_id"], row_id=row_id
    )


def with_client_names(client_dim: DataFrame, client_names: DataFrame) -> DataFrame:
    """Update `client_name` on all of a client's rows. `client_names` has one row per integer `client_id`."""
    keyed_dim = client_dim.withColumn("client_no", integer_value(F.col("client_id")))
    updates = client_names.select(F.col("client_id").alias("client_no"), "client_name")
    return update_from(keyed_dim, updates, ["client_no"]).drop("client_no")


def aggregate_fact_totals(program_month: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum `total_cards`, `total_load` and `breakage` per key, including duplicates and treating nulls as 0."""
    return program_month.groupBy(*keys).agg(
        coalesce_zero(F.sum("total_cards")).alias("total_cards"),
        money_sum("total_load").alias("total_load"),
        money_sum("breakage").alias("breakage"),
    )
