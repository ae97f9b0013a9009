"""Data quality validation of card records before reporting."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.nulls import all_not_null
from cardledger.functions.periods import to_month_year
from cardledger.functions.text import join_true_labels
from cardledger.operators.joins import skew_lookup_join
from cardledger.plans.cards import PHYSICAL_CARD_KEY, reloaded_cards
from cardledger.sinks.scratch import materialize
from cardledger.sinks.tables import StoredTable


@dataclass(frozen=True)
class ValidationResult:
    """Persisted validation output: valid cards, and quarantined cards with their errors in `problems`."""

    valid: DataFrame
    quarantine: DataFrame


def with_validation_errors(cards: DataFrame) -> DataFrame:
    """Add a `problems` column with the comma-separated labels of all failed checks; empty for valid rows."""
    # Duplicate cards are rare. Materializing them lets the optimizer see their small size and avoid shuffling the wide rows.
    with_first_row_id = skew_lookup_join(
        cards,
        materialize(reloaded_cards(cards), "reloaded-cards"),
        PHYSICAL_CARD_KEY,
        row_id="row_id",
    )
    error_conditions = {
        "missing_id": ~all_not_null("client_id", "subprogram_id", "proxy_number"),
        "missing_amount": ~all_not_null("value_load", "breakage"),
        "bad_amount": (F.col("breakage") < 0)
        | (F.col("breakage") > F.col("value_load")),
        "missing_date": ~all_not_null("create_date", "expiration_date"),
        "bad_dates": F.col("create_date") > F.col("expiration_date"),
        "wrong_month": to_month_year(F.col("expiration_date")) != F.col("month_year"),
        "repeat": F.col("row_id") > F.col("first_row_id"),
    }
    return with_first_row_id.select(
        *cards.columns, join_true_labels(error_conditions).alias("problems")
    )


def validate_cards(cards: DataFrame, path: str) -> ValidationResult:
    """Validate the cards and overwrite the `area=valid` and `area=quarantine` partitions in a single write."""
    area = F.col("area")
    validated_cards = with_validation_errors(cards).withColumn(
        "area", F.when(F.col("problems") == "", "valid").otherwise("quarantine")
    )
    stored_cards = StoredTable(
        cards.sparkSession, path, validated_cards.schema, ["area"]
    ).replace(validated_cards)
    return ValidationResult(
        stored_cards.filter(area == "valid").drop("area"),
        stored_cards.filter(area == "quarantine").drop("area"),
    )
