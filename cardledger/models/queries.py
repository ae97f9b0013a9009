"""Predefined queries that run the card and program models on warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from cardledger.defaults import PERIOD
from cardledger.functions.periods import Period
from cardledger.models.card_models import predict_share_left, predict_unused
from cardledger.models.program_models import (
    forecast_breakage,
    cluster_programs,
    spending_habits,
)
from cardledger.sources.warehouse import Tables, read_table

# The card models train on prior years and score the reporting year.
CUTOFF = Period(PERIOD.year, 1)


def card_breakage_model(
    spark: SparkSession, data_dir: Tables, cutoff: Period = CUTOFF
) -> DataFrame:
    """Return the predicted and actual breakage share for each card from the cutoff onward."""
    return predict_share_left(read_table(spark, data_dir, "cards"), cutoff)


def unused_card_model(
    spark: SparkSession, data_dir: Tables, cutoff: Period = CUTOFF
) -> DataFrame:
    """Return the probability of expiring unused and the actual outcome for each card from the cutoff onward."""
    return predict_unused(read_table(spark, data_dir, "cards"), cutoff)


def program_breakage_forecast(
    spark: SparkSession, data_dir: Tables, period: Period = PERIOD
) -> DataFrame:
    """Return each program's breakage trend and its forecast for the month after `period`."""
    return forecast_breakage(read_table(spark, data_dir, "program_month"), period)


def program_segments(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Cluster programs into four segments by cardholder spending behavior."""
    return cluster_programs(spending_habits(read_table(spark, data_dir, "cards")))
