"""Detect outliers in each program's monthly breakage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.money import percent
from cardledger.plans.programs import aggregate_fact_totals
from cardledger.sources.schemas import PROGRAM_KEY, PROGRAM_MONTH_KEY


def find_breakage_outliers(
    program_month: DataFrame, min_months: int = 6, max_deviations: int = 5
) -> DataFrame:
    """Return funded months whose breakage percentage is more than `max_deviations` MADs from the program's median.

    The median absolute deviation (MAD), returned as `typical_deviation`, is robust to the outliers themselves.
    Programs with fewer than `min_months` funded months or a MAD of zero are skipped.
    """
    funded_months = aggregate_fact_totals(program_month, PROGRAM_MONTH_KEY).filter(
        F.col("total_load") > 0
    )
    breakage_pct = percent(
        F.col("breakage"), F.col("total_load"), data_type="decimal(19,2)"
    ).alias("breakage_pct")
    # The collected list is bounded: one entry per calendar month for each program.
    series = funded_months.groupBy(*PROGRAM_KEY).agg(
        F.collect_list(F.struct("month_year", breakage_pct)).alias("months")
    )
    monthly_pcts = F.col("months.breakage_pct")
    median = F.col("median_pct")
    mad = F.col("typical_deviation")
    program_stats = (
        series.filter(F.array_size("months") >= min_months)
        .withColumn("median_pct", _exact_median(monthly_pcts))
        .withColumn(
            "distances", F.transform(monthly_pcts, lambda value: F.abs(value - median))
        )
        .withColumn("typical_deviation", _exact_median(F.col("distances")))
    )
    months = program_stats.select(*PROGRAM_KEY, F.inline("months"), median, mad)
    return months.filter(
        F.abs(F.col("breakage_pct") - median) > F.nullif(mad, F.lit(0)) * max_deviations
    )


def _exact_median(values: Column) -> Column:
    """Return the exact median of an array of decimals. Spark's built-in `median` uses floating point."""
    sorted_values = F.sort_array(values)
    size = F.array_size(values)
    lower = F.get(sorted_values, F.shiftright(size - 1, 1))
    upper = F.get(sorted_values, F.shiftright(size, 1))
    return ((lower + upper) / 2).cast("decimal(19,4)")
