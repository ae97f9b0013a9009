"""Exact money arithmetic. Amounts are decimals throughout and round half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(19,4)"
PERCENT_TYPE = "decimal(8,2)"


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount or count with 0."""
    return F.coalesce(amount, F.lit(0))


def money_sum(amount: Column | str) -> Column:
    """Sum an amount as `MONEY`, treating nulls as 0."""
    return coalesce_zero(F.sum(amount)).cast(MONEY)


def strict_cast(value: Column, data_type: str = MONEY) -> Column:
    """Cast a value to `data_type` with rounding, failing the job on overflow even if ANSI mode is off."""
    overflow = F.raise_error(f"a value overflows its column type {data_type}")
    return F.coalesce(value.try_cast(data_type), F.when(value.isNotNull(), overflow))


def money_average(amount: Column, count: Column) -> Column:
    """Return `amount / count` as `MONEY`, or null if `count` is 0."""
    return strict_cast(F.try_divide(amount, count))


def percent(
    numerator: Column,
    denominator: Column,
    places: int = 2,
    data_type: str = PERCENT_TYPE,
) -> Column:
    """Return `numerator` as a percentage of `denominator`, rounded to `places`, or null if `denominator` is 0.

    Cast sums back to `MONEY` first: Spark reduces the scale when dividing high-precision decimals.
    """
    return strict_cast(
        F.round(F.try_divide(numerator, denominator), places + 2) * 100, data_type
    )


def truncated_percent(numerator: Column, denominator: Column) -> Column:
    """Return a percentage truncated toward zero at 2 places (200 of 300 is 66.66), or null if `denominator` is 0."""
    basis_points = F.call_function(
        "div", numerator * 10000, F.nullif(denominator, F.lit(0))
    )
    return strict_cast(basis_points.cast("decimal(20,0)") / 100, PERCENT_TYPE)


def round_to_int(amount: Column) -> Column:
    """Round (rather than truncate) an amount to a 32-bit integer, returning null on overflow."""
    return F.round(amount).try_cast("int")
