"""Date expressions that preserve wall-clock times.

Spark's `date_trunc`, `date_format` and timestamp literals convert through the session time zone, which
shifts times that fall in a daylight saving gap. These expressions use only dates and `timestamp_ntz`.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_MINUTES_PER_UNIT = {"minute": 1, "hour": 60}
_DAYS_PER_UNIT = {"day": 1, "week": 7}
_MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}


def timestamp_ntz_literal(value: date | None = None) -> Column:
    """Return a `timestamp_ntz` literal, defaulting to the current time. A date is treated as midnight."""
    return F.lit((value or datetime.now()).isoformat()).cast("timestamp_ntz")


def format_date(timestamp: Column, separator: str) -> Column:
    """Format as year, month and day joined by `separator`, e.g. '2020/02/29'."""
    return F.replace(
        timestamp.cast("date").cast("string"), F.lit("-"), F.lit(separator)
    )


def truncate_to_unit(timestamp: Column, unit: str) -> Column:
    """Truncate a timestamp to the first date of its day, week, month, quarter or year."""
    if unit not in _DAYS_PER_UNIT and unit not in _MONTHS_PER_UNIT:
        raise ValueError(f"unknown calendar unit {unit!r}")
    day = timestamp.cast("date")
    return day if unit == "day" else F.trunc(day, unit)


def day_start(timestamp: Column) -> Column:
    """Truncate a timestamp to midnight."""
    return truncate_to_unit(timestamp, "day").cast("timestamp_ntz")


def shift_months(timestamp: Column, unit: str, months: int) -> Column:
    """Truncate a timestamp to `unit` and add `months` months, returning a date."""
    return F.add_months(truncate_to_unit(timestamp, unit), months)


def shift_period(timestamp: Column, unit: str, periods: int) -> Column:
    """Truncate a timestamp to `unit` (minute through year) and shift it by `periods` of that unit."""
    if unit in _MINUTES_PER_UNIT:
        minutes = F.hour(timestamp) * 60 + F.minute(timestamp)
        unit_minutes = _MINUTES_PER_UNIT[unit]
        return day_start(timestamp) + F.make_dt_interval(
            mins=minutes - minutes % unit_minutes + periods * unit_minutes
        )
    if unit in _MONTHS_PER_UNIT:
        day = shift_months(timestamp, unit, periods * _MONTHS_PER_UNIT[unit])
    else:
        day = F.date_add(
            truncate_to_unit(timestamp, unit), periods * _DAYS_PER_UNIT[unit]
        )
    return day.cast("timestamp_ntz")


def count_month_boundaries(start: Column, end: Column) -> Column:
    """Count the month boundaries between two dates or timestamps: 31 January to 1 February is 1."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
