"""The reporting calendar.

A report covers the calendar month two months before its run date. Tables identify that month by
`month_year`, encoded as month * 10000 + year. This key does not sort chronologically: use `month_index`
to order months or to compute the difference between them.
"""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.dates import format_date

REPORT_LAG_MONTHS = 2
SWEEP_DAY = 3

# Output names are always in English, regardless of locale.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


@dataclass(frozen=True, order=True)
class Period:
    """A reporting month."""

    year: int
    month: int

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"month must be from 1 to 12, not {self.month}")

    @classmethod
    def for_run_date(cls, run_date: date | None = None) -> Self:
        """Return the reporting period for `run_date`, which defaults to today."""
        run_date = run_date or date.today()
        return cls(run_date.year, run_date.month).shifted(-REPORT_LAG_MONTHS)

    @classmethod
    def from_month_year(cls, month_year: int) -> Self:
        """Decode a `month_year` key into a period."""
        month, year = divmod(month_year, 10000)
        return cls(year, month)

    def shifted(self, months: int) -> Self:
        """Return the period `months` months later."""
        year, month = divmod(self.index + months, 12)
        return type(self)(year, month + 1)

    @property
    def month_year(self) -> int:
        return self.month * 10000 + self.year

    @property
    def index(self) -> int:
        return self.year * 12 + self.month - 1

    @property
    def start(self) -> date:
        return date(self.year, self.month, 1)

    @property
    def sweep_date(self) -> date:
        """The date on which the balances of this month's expired cards are swept."""
        return self.shifted(REPORT_LAG_MONTHS).start.replace(day=SWEEP_DAY)

    @property
    def report_label(self) -> str:
        """For example '2020 February_20200403'."""
        return f"{self.year} {MONTH_NAMES[self.month - 1]}_{self.sweep_date:%Y%m%d}"

    @property
    def folder_label(self) -> str:
        """The label used in folder names, e.g. 'February2020'."""
        return f"{MONTH_NAMES[self.month - 1]}{self.year}"


def filter_by_period(df: DataFrame, period: Period) -> DataFrame:
    """Filter to a single period. Comparing with a literal lets Spark prune partitions and row groups."""
    return df.filter(F.col("month_year") == period.month_year)


def to_month_year(day: Column) -> Column:
    """Return the `month_year` key of a date or timestamp."""
    return F.month(day) * 10000 + F.year(day)


def period_year(month_year: Column) -> Column:
    """Extract the year from a `month_year` key."""
    return month_year % 10000


def period_month(month_year: Column) -> Column:
    """Extract the month number from a `month_year` key."""
    return (month_year / 10000).cast("int")


def period_start(month_year: Column) -> Column:
    """Return the first day of the month for a `month_year` key."""
    return F.make_date(period_year(month_year), period_month(month_year), F.lit(1))


def month_index(month_year: Column) -> Column:
    """Convert a `month_year` key to a sequential month index, matching `Period.index`."""
    return period_year(month_year) * 12 + period_month(month_year) - 1


def month_year_from_index(index: Column) -> Column:
    """Convert a month index back to a `month_year` key; the inverse of `month_index`."""
    return (index % 12 + 1) * 10000 + (index / 12).cast("int")


def sweep_date(day: Column) -> Column:
    """Return the sweep date of the period containing a date or timestamp."""
    month = F.trunc(day.cast("date"), "month")
    return F.date_add(F.add_months(month, REPORT_LAG_MONTHS), SWEEP_DAY - 1)


def with_report_calendar(
    df: DataFrame, run_date: Column, today: date | None = None
) -> DataFrame:
    """Add the period, sweep date and output labels for each row's run date. A null run date defaults to today."""
    day = F.coalesce(run_date.cast("date"), F.lit(today or date.today()))
    start = F.col("period_start")
    year = F.year(start).cast("string")
    month_name = F.element_at(F.lit(list(MONTH_NAMES)), F.month(start))
    return df.withColumn(
        "period_start", F.add_months(F.trunc(day, "month"), -REPORT_LAG_MONTHS)
    ).withColumns(
        {
            "period_end": F.last_day(start).cast("timestamp_ntz")
            + F.expr("INTERVAL '23:59:59' HOUR TO SECOND"),
            "month_year": to_month_year(start),
            "sweep_date": sweep_date(start),
            "report_label": F.concat(
                year,
                F.lit(" "),
                month_name,
                F.lit("_"),
                format_date(sweep_date(start), ""),
            ),
            "folder_label": F.concat(month_name, year),
        }
    )
