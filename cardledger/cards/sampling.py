"""Monetary-unit sampling: every monetary unit has an equal probability of being selected for audit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.money import MONEY
from cardledger.operators.ordering import with_running_total
from cardledger.sinks.scratch import materialize

AUDIT_SAMPLE_POINTS = 50


def select_audit_sample(
    cards: DataFrame, num_points: int = AUDIT_SAMPLE_POINTS
) -> DataFrame:
    """Sample cards within each `currency` with probability proportional to their breakage.

    Positive amounts are accumulated in `row_id` order and the total is split into `num_points` equal intervals.
    A card is selected if its cumulative range contains an interval midpoint; `hits` counts those midpoints.
    The sample is deterministic, so an auditor can reproduce it.
    """
    amounts = materialize(
        cards.filter(F.col("breakage") > 0).select("row_id", "currency", "breakage"),
        "balances",
    )
    cumulative_amounts = with_running_total(
        amounts, F.col("breakage"), "running", ["row_id"], ["currency"], total="total"
    )
    running_total = F.col("running").cast(MONEY)
    total = F.col("total").cast(MONEY)

    def count_points_up_to(amount: Column) -> Column:
        return F.call_function("div", amount * (2 * num_points) + total, total * 2)

    hits = count_points_up_to(running_total) - count_points_up_to(
        running_total - F.col("breakage")
    )
    candidates = cumulative_amounts.select(
        *amounts.columns,
        running_total.alias("running_breakage"),
        hits.cast("int").alias("hits")
    )
    return candidates.filter(F.col("hits") > 0)
