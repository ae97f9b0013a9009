"""Control totals for the stored monthly tables, to verify that a restart did not drop or duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.money import money_sum, coalesce_zero


def compute_control_totals(
    program_month: DataFrame, report_month: DataFrame
) -> DataFrame:
    """Return the row count and the card, load and breakage totals per table and month, treating nulls as 0."""
    summaries = report_month.withColumnRenamed("total_breakage", "breakage")
    return _aggregate_monthly_totals(program_month, "program_month").unionByName(
        _aggregate_monthly_totals(summaries, "report_month")
    )


def _aggregate_monthly_totals(df: DataFrame, table_name: str) -> DataFrame:
    return df.groupBy(F.lit(table_name).alias("table_name"), "month_year").agg(
        F.count("*").alias("row_count"),
        coalesce_zero(F.sum("total_cards")).alias("total_cards"),
        money_sum("total_load").alias("total_load"),
        money_sum("breakage").alias("breakage"),
    )
